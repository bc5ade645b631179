"""What corrected re-uploads changed: finding the earlier sheet that each sheet revises, and comparing their cells.

A sheet revises another if both have the same headers and nearly all of their rows agree. Sheets are never compared all
with all: identical ones are taken as one, and the others must share one of their rarest rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldtally.operators.joins import join_per_key
from fieldtally.operators.rows import dedup_rows
from fieldtally.plans.checks import numbered
from fieldtally.plans.workspace import Workspace
from fieldtally.session import checkpointed

# The percentage of all row numbers of two sheets that must be in both with equal cells.
SHARED_PERCENT = 90


def _trimmed(cells: Column) -> Column:
    """The cells without the empty ones at the end, which some deliveries leave off."""
    filled = F.array_max(F.transform(cells, lambda c, i: F.when(c.isNotNull(), i + 1)))
    return F.slice(cells, 1, F.coalesce(filled, F.lit(0)))


def _row_hashes(ws: Workspace) -> DataFrame:
    """(sheet_id, row_no, h1, h2) of chosen sheets that have the same headers as another: only hashes are shuffled."""
    headers = ws.tables.sheet_headers.dropDuplicates(["sheet_id", "pos"]).groupBy("sheet_id").agg(
        F.sha2(F.to_json(F.array_sort(F.collect_list(F.struct("pos", "header")))), 256).alias("layout"))
    layouts = ws.chosen.select("sheet_id").join(headers, "sheet_id", "left").fillna("", "layout")
    several = layouts.groupBy("layout").agg(F.count("*").alias("n")).filter("n > 1").select("layout")
    text = F.to_json(_trimmed(F.col("cells")))
    hashes = [F.xxhash64(F.lit(seed), "layout", "row_no", "text").alias(f"h{seed}") for seed in (1, 2)]
    raw = ws.tables.sheet_rows.select("sheet_id", "row_no", text.alias("text"))
    return dedup_rows(ws.join_sheets(raw, layouts.join(several, "layout")).select("sheet_id", "row_no", *hashes))


def _candidates(ws: Workspace, rows: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b), a < b, that may agree in enough rows.

    Put in order from the rarest row to the most frequent, two such sheets share one of their first rows: as many as may
    differ, and one more. Rows that no other sheet has come first, so most sheets drop out before any are put in order.
    """
    shared = rows.join(rows.groupBy("h1").agg(F.count("*").alias("sheets")).filter("sheets > 1"), "h1")
    first = sizes.join(shared.groupBy("sheet_id").agg(F.count("*").alias("n_shared")), "sheet_id").withColumn(
        "first", F.floor(F.col("n") * (100 - percent) / 100) + 1 - (F.col("n") - F.col("n_shared"))).filter("first > 0")
    placed = numbered(ws.join_sheets(shared, first.select("sheet_id", "n", "first")), ["sheet_id"], ["sheets", "h1"], "place")
    keys = placed.filter("place <= first").select("h1", "sheet_id", "n")
    a, b = (keys.select("h1", F.col("sheet_id").alias(s), F.col("n").alias(f"n_{s}")) for s in "ab")
    alike = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent
    return a.join(b, "h1").filter((F.col("a") < F.col("b")) & alike).select("a", "b", "n_a", "n_b").distinct()


def _linked(ws: Workspace, rows: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b), a < b, of which enough rows are equal, counted exactly."""
    pairs = checkpointed(_candidates(ws, rows, sizes, percent), rows.sparkSession)
    of_a = join_per_key(rows, pairs.withColumn("sheet_id", F.col("a")), "sheet_id", pairs.count(), [F.col("row_no")],
                        ws.hot_sheets, broadcast_max_rows=ws.broadcast_max_rows).drop("sheet_id")
    of_b = rows.select(F.col("sheet_id").alias("b"), "row_no", F.col("h1").alias("g1"), F.col("h2").alias("g2"))
    equal = (F.col("h1") == F.col("g1")) & (F.col("h2") == F.col("g2"))
    counts = of_a.join(of_b, ["b", "row_no"]).groupBy("a", "b", "n_a", "n_b").agg(
        F.count("*").alias("both"), F.sum(equal.cast("long")).alias("equal"))
    return counts.filter(F.col("equal") * 100 >= (F.col("n_a") + F.col("n_b") - F.col("both")) * percent).select("a", "b")


def _revisions(ws: Workspace, rows: DataFrame, percent: int) -> DataFrame:
    """(sheet_id, revises): the latest earlier upload that each sheet revises, if their cells differ."""
    spark = rows.sparkSession
    prints = rows.groupBy("sheet_id").agg(F.count("*").alias("n"), F.bit_xor("h1").alias("x1"), F.bit_xor("h2").alias("x2"))
    content = prints.groupBy("n", "x1", "x2").agg(F.min("sheet_id").alias("content"))
    prints = checkpointed(prints.join(content, ["n", "x1", "x2"]).select("sheet_id", "n", "content"), spark)
    one_each = prints.filter("sheet_id = content").select("sheet_id", "n")
    links = checkpointed(_linked(ws, ws.join_sheets(rows, one_each.select("sheet_id"), "left_semi"), one_each, percent), spark)
    same = one_each.select(F.col("sheet_id").alias("a"), F.col("sheet_id").alias("b"))
    links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).unionByName(same)
    files = prints.join(ws.chosen.select("sheet_id", "file_id"), "sheet_id").join(
        ws.tables.uploads.select("file_id", "uploaded_at"), "file_id").select("content", F.struct("uploaded_at", "file_id", "sheet_id", "content").alias("upload"))
    # Both contents' uploads in order of time: the one before a sheet's own place is what it may revise.
    asks = links.join(files.withColumnRenamed("content", "b"), "b").select("a", "b", "upload", F.lit(False).alias("earlier"))
    answers = links.join(files.withColumnRenamed("content", "a"), "a").select("a", "b", "upload", F.lit(True).alias("earlier"))
    before = Window.partitionBy("a", "b").orderBy("upload", "earlier").rowsBetween(Window.unboundedPreceding, -1)
    last = F.last(F.when(F.col("earlier"), F.col("upload")), ignorenulls=True).over(before)
    found = asks.unionByName(answers).withColumn("last", last).filter("not earlier and last is not null")
    latest = found.groupBy("upload").agg(F.max("last").alias("last")).filter("upload.content != last.content")
    return latest.select("upload.sheet_id", F.col("last.sheet_id").alias("revises"))


def sheet_corrections(ws: Workspace, percent: int = SHARED_PERCENT) -> DataFrame:
    """Every cell that differs between a sheet and the earlier upload that it revises.

    A sheet revises an earlier one with the same headers if at least ``percent`` of the row numbers found in either are in
    both with equal cells; of several, the latest counts. Texts are compared as they are, and a missing row like an
    empty one. Columns: sheet_id, revises, row_no, pos (from 0), old_value, new_value.
    """
    spark = ws.tables.sheet_rows.sparkSession
    rows = checkpointed(_row_hashes(ws), spark)
    revisions = checkpointed(_revisions(ws, rows, percent), spark)

    def side(sheet: str, name: str) -> DataFrame:
        pairs = revisions.withColumn("pair", F.col("sheet_id")).withColumn("sheet_id", F.col(sheet)).select("sheet_id", "pair")
        return ws.join_sheets(rows, pairs).select("pair", "row_no", F.struct("h1", "h2").alias(name))
    changed = side("revises", "old").join(side("sheet_id", "new"), ["pair", "row_no"], "full").filter(~F.col("old").eqNullSafe(F.col("new")))
    changed = checkpointed(changed.select(F.col("pair").alias("sheet_id"), "row_no").join(revisions, "sheet_id"), spark)
    # Only the cells of changed rows are fetched.
    wanted = changed.select("sheet_id", "row_no").union(changed.select("revises", "row_no")).distinct()
    raw = ws.join_sheets(ws.tables.sheet_rows.select("sheet_id", "row_no", "cells"), wanted.select("sheet_id").distinct(), "left_semi")
    cells = checkpointed(dedup_rows(raw.join(wanted, ["sheet_id", "row_no"], "left_semi")), spark)
    none = F.array().cast("array<string>")
    both = changed.join(cells.withColumnRenamed("cells", "new"), ["sheet_id", "row_no"], "left").join(
        cells.select(F.col("sheet_id").alias("revises"), "row_no", F.col("cells").alias("old")), ["revises", "row_no"], "left").select(
        "sheet_id", "revises", "row_no", F.coalesce("old", none).alias("old_value"), F.coalesce("new", none).alias("new_value"))
    return both.select("sheet_id", "revises", "row_no", F.posexplode(F.arrays_zip("old_value", "new_value")).alias("pos", "cell")).select(
        "sheet_id", "revises", "row_no", "pos", "cell.old_value", "cell.new_value").filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
