"""Raw sheet rows: redelivered copies, empty rows and empty columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldtally.functions.cells import is_missing


# Raw rows that a task sorts at once when copies are dropped.
ROWS_PER_SORT = 1_000_000


def dedup_rows(sheet_rows: DataFrame, n_rows: int = 0) -> DataFrame:
    """Each (sheet_id, row_no) once. Copies are identical, so any one serves.

    The shuffle is keyed on (sheet_id, row_no), so a hot sheet spreads over
    all tasks. With the number of rows, there are enough tasks for each to
    sort a bounded share. Several other columns travel as one value, which is
    cheaper than to pick the first of each.
    """
    keys = ["sheet_id", "row_no"]
    values = [c for c in sheet_rows.columns if c not in keys]
    if n_rows > ROWS_PER_SORT:
        tasks = max(int(sheet_rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-n_rows // ROWS_PER_SORT))
        sheet_rows = sheet_rows.repartition(tasks, *keys)
    if len(values) < 2 or sheet_rows.isStreaming:
        return sheet_rows.dropDuplicates(keys)
    once = sheet_rows.select(*keys, F.struct(*values).alias("_values")).dropDuplicates(keys)
    return once.select(*[c if c in keys else F.col("_values")[c].alias(c) for c in sheet_rows.columns])


def distinct_rows(sheet_rows: DataFrame) -> DataFrame:
    """As ``dedup_rows``, for narrow rows: copies are identical, so equal rows are found by hashing and nothing is sorted."""
    return sheet_rows.repartition("sheet_id", "row_no").distinct()


def counted_rows(sheet_rows: DataFrame) -> DataFrame:
    """Rows that are equal but for their number as one: with ``n``, how many numbers they have, and the first of these as row_no.

    Every number sets one of 64 bits, and copies of a row set the same one. So rows are added up before the shuffle, and
    copies needn't be found first. Equal rows further apart than 64 numbers stay apart, so ``n`` is still to be summed.
    """
    keys = [c for c in sheet_rows.columns if c != "row_no"]
    bit = F.expr("shiftleft(1L, CAST(row_no & 63 AS INT))")
    counted = sheet_rows.groupBy(*keys, F.shiftright("row_no", 6).alias("_numbers")).agg(F.min("row_no").alias("row_no"), F.bit_or(bit).alias("_bits"))
    return counted.select(*keys, "row_no", F.coalesce(F.bit_count("_bits"), F.lit(1)).cast("long").alias("n"))


def first_rows(sheet_rows: DataFrame, *cells: str) -> DataFrame:
    """Each sheet's distinct values of these cells with the first row_no that has them."""
    return sheet_rows.groupBy("sheet_id", *cells).agg(F.min("row_no").alias("row_no"))


def grouped_rows(sheet_rows: DataFrame, total: str) -> DataFrame:
    """Distinct rows that are equal but for their number and ``total`` as one: with ``n``, their first row_no and the sum of ``total``.

    Copies of a row are identical, so they are in one group, and a single shuffle by group serves to drop them and to
    add up the rest. A hot sheet is spread over its groups. Nothing is sorted, as only numbers are added up.
    """
    keys = [c for c in sheet_rows.columns if c not in ("row_no", total)]
    return sheet_rows.repartition(*keys).distinct().groupBy(*keys).agg(
        F.min("row_no").alias("row_no"), F.count(F.lit(1)).alias("n"), F.sum(total).alias(total))


def redelivered_rows(sheet_rows: DataFrame) -> DataFrame:
    """(sheet_id, row_no) pairs delivered more than once, with their number of deliveries."""
    return (sheet_rows.groupBy("sheet_id", "row_no").agg(F.count(F.lit(1)).alias("n_deliveries"))
            .filter(F.col("n_deliveries") > 1))


def filled_count(cells) -> F.Column:
    """Number of non-missing cells of an array."""
    return F.size(F.filter(cells, lambda c: ~is_missing(c)))


def drop_empty_rows(sheet_rows: DataFrame) -> DataFrame:
    """Rows with at least one non-missing cell, each (sheet_id, row_no) once, with n_filled."""
    narrow = sheet_rows.select("sheet_id", "row_no", filled_count(F.col("cells")).alias("n_filled"))
    return dedup_rows(narrow).filter(F.col("n_filled") > 0)


def column_fill(sheet_headers: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Per header column, the number of distinct rows whose cell there is not missing.

    Only a boolean per cell crosses the dedup shuffle, never the cell text,
    so long notes cells cost nothing here. Columns: sheet_id, pos, n_filled, kept.
    """
    flags = sheet_rows.select("sheet_id", "row_no",
                              F.transform("cells", lambda c: ~is_missing(c)).alias("filled"))
    counts = (dedup_rows(flags)
              .select("sheet_id", F.posexplode("filled").alias("pos", "is_filled"))
              .filter("is_filled")
              .groupBy("sheet_id", "pos").agg(F.count(F.lit(1)).alias("n_filled")))
    headers = sheet_headers.select("sheet_id", "pos").dropDuplicates(["sheet_id", "pos"])
    return (headers.join(counts, ["sheet_id", "pos"], "left")
            .select("sheet_id", "pos", F.coalesce("n_filled", F.lit(0)).alias("n_filled"))
            .withColumn("kept", F.col("n_filled") > 0))


def filled_columns(sheet_rows: DataFrame) -> DataFrame:
    """The columns (sheet_id, pos) with a cell that isn't missing. Copies of rows make no difference to that."""
    cells = sheet_rows.select("sheet_id", F.posexplode("cells").alias("pos", "cell"))
    return cells.filter(~is_missing(F.col("cell"))).select("sheet_id", "pos").distinct()


def repeated_entry_rows(sheet_rows: DataFrame) -> DataFrame:
    """Groups of rows of one sheet with identical cells under different row numbers.

    Grouping by (sheet_id, cells) splits a hot sheet by content, and the
    aggregation is partial, so no group gathers in one task.
    """
    d = dedup_rows(sheet_rows.select("sheet_id", "row_no", "cells"))
    d = d.filter(F.exists("cells", lambda c: c.isNotNull()))
    return (d.groupBy("sheet_id", "cells")
            .agg(F.min("row_no").alias("first_row_no"), F.count(F.lit(1)).alias("n_rows"))
            .filter(F.col("n_rows") > 1)
            .select("sheet_id", "first_row_no", "n_rows", "cells"))


def last_preview_row(rows: DataFrame, n: int = 10) -> DataFrame:
    """The ``n``-th distinct row number of every sheet, or its last one (sheet_id, last_row_no); reads no cells."""
    w = Window.partitionBy("sheet_id").orderBy("row_no")
    first = rows.select("sheet_id", "row_no").withColumn("_r", F.dense_rank().over(w)).filter(F.col("_r") <= n)
    return first.groupBy("sheet_id").agg(F.max("row_no").alias("last_row_no"))


def preview_rows(rows: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` distinct rows of every sheet in ``rows``, with their rank.

    ``dense_rank <= n`` lets Spark insert a partial per-task group limit
    before the shuffle, so only ``n`` rows per sheet and task move.
    """
    w = Window.partitionBy("sheet_id").orderBy("row_no")
    first = rows.withColumn("_r", F.dense_rank().over(w)).filter(F.col("_r") <= n)
    return (dedup_rows(first.select("sheet_id", "row_no", "cells", "_r"))
            .select("sheet_id", "row_no", F.col("_r").cast("int").alias("rank"), "cells"))
