"""Check tables beside the cleaned workbooks: what field crews look through to find what to correct."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldtally.plans.exports import workbook_paths
from fieldtally.plans.workspace import Workspace
from fieldtally.session import checkpointed
from fieldtally.sources.sheet_files import write_sheet_files

COLUMNS = ["block", "plot", "species", "value", "code"]


def numbered(rows: DataFrame, keys: list[str], order: list[str], name: str) -> DataFrame:
    """The rows with their place from 1 within their group, in the given order (nulls first).

    Rows are put in order across all partitions, so a group of any size is numbered by several tasks: each
    partition counts its own rows, and only those counts are added up for a group.
    """
    part = F.shiftright("_id", 33)  # the number of the partition
    placed = checkpointed(rows.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order).withColumn(
        "_id", F.monotonically_increasing_id()), rows.sparkSession).withColumn("_part", part)
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(*keys, "_part").agg(F.min("_id").alias("_first"), F.count("*").alias("_n")).withColumn(
        "_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    return placed.join(starts, [*keys, "_part"]).withColumn(name, F.col("_id") - F.col("_first") + F.col("_before") + 1).drop(
        "_id", "_part", "_first", "_before")


def check_tables(ws: Workspace) -> DataFrame:
    """Every line of each good file's check tables: file_id, check_table, line, and ``COLUMNS``.

    Cover files have ``point_counts`` (points of each plot, by block and plot), density files ``row_totals`` (each tally's
    sum, in row order), and both ``warnings`` (by code; ``OK`` for a density file without any).
    """
    good = ws.output_manifest.select("file_id").join(ws.chosen.select("file_id", "sheet_id"), "file_id")
    none = F.lit(None)

    def lines(rows: DataFrame, table: str, at=none, rank=none, **columns) -> DataFrame:
        return rows.select("sheet_id", F.lit(table).alias("check_table"), at.cast("long").alias("at"), rank.cast("long").alias("rank"), *[
            columns.get(c, none).cast("double" if c == "value" else "string").alias(c) for c in COLUMNS])
    cover_warnings = ws.issues.filter("severity = 'warning'").join(ws.cover_valid_sheets, "sheet_id", "left_semi")
    found = lines(ws.point_counts, "point_counts", F.col("block"), ws.design.plot_rank(F.col("plot")), block=F.col("block"),
                  plot=F.col("plot"), value=F.col("total_points"))
    found = found.unionByName(lines(ws.density_row_totals, "row_totals", F.col("row_no"), block=F.col("block"), plot=F.col("plot"),
                                    species=F.col("species"), value=F.col("row_total")))
    for warnings in (cover_warnings, ws.density_warnings):
        found = found.unionByName(lines(warnings, "warnings", code=F.col("code")))
    small = ws.sheet_bound <= ws.broadcast_max_rows
    found = found.join(F.broadcast(good) if small else good, "sheet_id")
    return numbered(found, ["file_id", "check_table"], ["at", "rank", "code"], "line").select(
        "file_id", "check_table", "line", *COLUMNS)


def export_sheet_quality(ws: Workspace, out_dir: str) -> DataFrame:
    """Write each check table as a CSV file beside its workbook (see ``exports.write_workbooks``); returns all lines."""
    tables = checkpointed(check_tables(ws), ws.tables.sheet_rows.sparkSession)
    stem = F.regexp_replace("path", "[.]xlsx$", "")
    paths = workbook_paths(ws).join(ws.chosen.select("sheet_id", "file_id"), "sheet_id").select("file_id", stem.alias("stem"))
    place = F.concat("stem", F.lit("_"), "check_table", F.lit(".csv")).alias("path")
    tab = [F.lit(0).alias("tab_no"), F.lit("").alias("tab")]

    def cells(values: list) -> F.Column:
        return F.array(*[F.struct(v.cast("string").alias("text")) for v in values]).alias("cells")
    heads = tables.filter("line = 1").join(paths, "file_id").select(place, *tab, F.lit(0).cast("long").alias("line"), cells([F.lit(c.upper()) for c in COLUMNS]))
    body = tables.join(paths, "file_id").select(place, *tab, "line", cells([F.col(c) for c in COLUMNS]))
    write_sheet_files(heads.unionByName(body), out_dir)
    return tables
