"""Reading the upload tables a sheet-cleaning service keeps.

``batches``, ``uploads``, ``sheets``, ``sheet_headers`` and ``sheet_rows``
hold what users submitted, as text: one row per batch, file, sheet, header
cell and data row. Every job in this package starts from these tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("batches", "uploads", "sheets", "sheet_headers", "sheet_rows")


@dataclass(frozen=True)
class UploadTables:
    """The five upload tables as DataFrames."""

    batches: DataFrame
    uploads: DataFrame
    sheets: DataFrame
    sheet_headers: DataFrame
    sheet_rows: DataFrame

    def filter_batches(self, batch_ids) -> "UploadTables":
        """Restrict every table to some batches (the rows of other batches are not read)."""
        ids = list(batch_ids)
        batches = self.batches.filter(self.batches.batch_id.isin(ids))
        uploads = self.uploads.filter(self.uploads.batch_id.isin(ids))
        sheets = self.sheets.join(uploads.select("file_id"), "file_id", "left_semi")
        headers = self.sheet_headers.join(sheets.select("sheet_id"), "sheet_id", "left_semi")
        rows = self.sheet_rows.join(sheets.select("sheet_id"), "sheet_id", "left_semi")
        return UploadTables(batches, uploads, sheets, headers, rows)

    def of_files(self, files: DataFrame) -> "UploadTables":
        """Cut the tables down to the files named by ``file_id``, with every tab of those files."""
        files = files.select("file_id")
        sheets = self.sheets.join(files, "file_id", "left_semi")
        ids = sheets.select("sheet_id")
        return UploadTables(self.batches, self.uploads.join(files, "file_id", "left_semi"), sheets,
                            self.sheet_headers.join(ids, "sheet_id", "left_semi"),
                            self.sheet_rows.join(ids, "sheet_id", "left_semi"))


def read_upload_tables(spark: SparkSession, folder: str) -> UploadTables:
    """Read the five tables from ``<folder>/<name>.parquet``."""
    folder = folder.rstrip("/")
    return UploadTables(*(spark.read.parquet(f"{folder}/{name}.parquet") for name in TABLE_NAMES))
