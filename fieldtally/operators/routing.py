"""File routing: which uploads are processed, and which of their sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldtally.design import COVER_MODE, DEFAULT_DESIGN, Design

SHEET_EXTENSIONS = ("csv", "xlsx", "xls")
WORKBOOK_EXTENSIONS = ("xlsx", "xls")


def file_extension(name):
    """Text after the last '.', lowercased; '' when the name has no dot."""
    return F.when(F.instr(name, ".") > 0,
                  F.lower(F.regexp_extract(name, r"\.([^.]*)$", 1))).otherwise(F.lit(""))


def file_stem(name):
    """File name without its last '.' and what follows; the whole name if it has no dot."""
    return F.regexp_replace(name, r"\.[^.]*$", "")


def chosen_sheets(sheets: DataFrame) -> DataFrame:
    """One sheet per file: the tab the user selected (lowest index if several), else the first tab."""
    key = F.struct(F.when(F.col("selected"), 0).otherwise(1).alias("not_selected"),
                   F.col("sheet_index"), F.col("sheet_id"))
    return (sheets.groupBy("file_id")
            .agg(F.min(key).alias("k"), F.count(F.lit(1)).alias("n_sheets"))
            .select("file_id", F.col("k.sheet_id").alias("sheet_id"), "n_sheets"))


def file_routing(batches: DataFrame, uploads: DataFrame, sheets: DataFrame,
                 design: Design = DEFAULT_DESIGN) -> DataFrame:
    """Every upload with its status ('ok', 'unsupported', 'unreadable'), chosen sheet and mode.

    Columns: file_id, batch_id, ext, status, sheet_id, mode, empty_hit_label.
    """
    chosen = chosen_sheets(sheets)
    up = uploads.select("file_id", "batch_id", "file_name", "uploaded_at",
                        file_extension(F.col("file_name")).alias("ext"))
    b = batches.select("batch_id", "mode", F.col("empty_hit_label").alias("_label"))
    out = up.join(chosen, "file_id", "left").join(b, "batch_id", "left")
    status = (F.when(~F.col("ext").isin(*SHEET_EXTENSIONS), "unsupported")
              .when(F.col("sheet_id").isNull(), "unreadable").otherwise("ok"))
    label = F.when(F.col("mode") == COVER_MODE,
                   F.coalesce(F.col("_label"), F.lit(design.empty_hit_label)))
    return out.select(
        "file_id", "batch_id", "ext", status.alias("status"),
        F.when(status == "ok", F.col("sheet_id")).alias("sheet_id"),
        "mode", label.alias("empty_hit_label"))


def sheet_catalog(uploads: DataFrame, sheets: DataFrame) -> DataFrame:
    """Tabs of every workbook upload in workbook order, as offered for choosing a sheet."""
    books = uploads.filter(file_extension(F.col("file_name")).isin(*WORKBOOK_EXTENSIONS)).select("file_id")
    s = sheets.join(books, "file_id", "left_semi")
    per_file = s.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_sheets"),
                                        F.min("sheet_index").alias("first_index"))
    return s.join(per_file, "file_id").select(
        "file_id", "sheet_index", "sheet_name", "n_sheets",
        (F.col("sheet_index") == F.col("first_index")).alias("is_default"))


def output_names(manifest_in: DataFrame) -> DataFrame:
    """Name each successful file's cleaned workbook, unique within its batch.

    Input columns: file_id, batch_id, file_name, mode. The file with the
    smallest id among those sharing a name keeps the plain name; the others
    get ``(2)``, ``(3)``, ... before the extension.
    """
    suffix = F.when(F.col("mode") == COVER_MODE, F.lit("_cover_cleaned")).otherwise(F.lit("_density_cleaned"))
    stem_mode = F.concat(file_stem(F.col("file_name")), suffix)
    base = F.concat(stem_mode, F.lit(".xlsx"))
    w = Window.partitionBy("batch_id", "output_name_base").orderBy("file_id")
    named = manifest_in.select("file_id", "batch_id", base.alias("output_name_base"),
                               stem_mode.alias("_stem_mode"))
    n = F.row_number().over(w)
    return named.select(
        "file_id", "batch_id", "output_name_base",
        F.when(n == 1, F.col("output_name_base"))
        .otherwise(F.concat(F.col("_stem_mode"), F.lit(" ("), n.cast("string"), F.lit(").xlsx")))
        .alias("output_name"))
