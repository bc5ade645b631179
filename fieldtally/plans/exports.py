"""Writing cleaned outputs: one workbook per file, report tables, and the report store.

A workbook's lines are built as rows of cells by Spark and written by the tasks; the files move to their places
once all are written. A run of batches writes everything into folders of its own and then becomes the current
run of its batches in a single step, so readers see either all of its outputs or none, and nothing of the
run before.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.plans.workspace import Workspace
from fieldtally.session import checkpointed, path_exists, shared_dir
from fieldtally.sources.files import file_name
from fieldtally.sources.sheet_files import write_sheet_files
from fieldtally.sources.uploads_folder import decode_uploads
from fieldtally.sources.workbook import decode_workbooks

COVER_TABS = ("Cover Proportion", "Cover Percent")
DENSITY_TAB = "Species Totals Wide"
COVER_HEADINGS = (["YEAR", "BLOCK", "PLOT", "FIRE", "RODENTS"], ["TOTAL_HITS", "ROW_SUM"])
DENSITY_HEADINGS = ["DATE", "BLOCK", "PLOT", "FIRE", "RODENTS"]
# Output tables of a run that are written at the same time.
TABLES_AT_ONCE = 4


# ---- workbooks ------------------------------------------------------------------------------

def _cell(text: Column | None = None, number: Column | None = None) -> Column:
    none = F.lit(None)
    return F.struct((none if text is None else text).cast("string").alias("text"),
                    (none if number is None else number).cast("double").alias("number"))


def _stamp(text: Column) -> Column:
    """Whole numbers are written as numbers, up to the 15 digits that a spreadsheet keeps; all else as text."""
    whole = text.rlike("^-?[0-9]{1,15}$")
    return _cell(F.when(~whole, text), F.when(whole, text))


def _headings(names: list[str]) -> Column:
    return F.array(*[_cell(F.lit(n)) for n in names])


def cover_lines(ws: Workspace) -> DataFrame:
    """The lines of every cover workbook: sheet_id, tab_no, tab, line (0: headings), cells.

    Both tabs have a column for each hit. A sheet without usable points has only the fixed headings.
    """
    before, after = map(_headings, COVER_HEADINGS)
    keys = ["sheet_id", "block", "plot", "year", "fire", "rodents", "total_hits", "row_sum"]
    # The report is a full grid, so every row has all of its sheet's hits.
    wide = ws.cover_report.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("hit", "proportion", "percent"))).alias("hits"))
    wide = wide.join(ws.cover_order, ["sheet_id", "block", "plot"])
    fixed = F.array(_stamp(F.col("year")), _cell(number=F.col("block")), *[_cell(F.col(c)) for c in ("plot", "fire", "rodents")])
    heads = F.concat(before, F.transform("hits", lambda h: _cell(h["hit"])), after)

    def tab(i: int, line: Column, cells: Column) -> Column:
        return F.struct(F.lit(i + 1).alias("tab_no"), F.lit(COVER_TABS[i]).alias("tab"), line.cast("long").alias("line"), cells.alias("cells"))

    def row(i: int, value: str, scale: float) -> Column:
        return tab(i, F.col("position"), F.concat(fixed, F.transform("hits", lambda h: _cell(number=h[value])),
                                                  F.array(_cell(number=F.col("total_hits")), _cell(number=F.col("row_sum") * scale))))
    rows = F.array(row(0, "proportion", 1.0), row(1, "percent", 100.0))
    lines = wide.select("sheet_id", F.inline(_after_headings(F.array(*[tab(i, F.lit(0), heads) for i in range(2)]), rows)))
    empty = ws.cover_valid_sheets.join(ws.point_counts.select("sheet_id"), "sheet_id", "left_anti")
    return lines.unionByName(empty.select("sheet_id", F.inline(F.array(*[tab(i, F.lit(0), F.concat(before, after)) for i in range(2)]))))


def _after_headings(headings: Column, rows: Column) -> Column:
    """The lines that a row of a report gives: a sheet's first row comes with its headings."""
    return F.when(F.col("position") == 1, F.concat(headings, rows)).otherwise(rows)


def density_lines(ws: Workspace) -> DataFrame:
    """The lines of every density workbook: sheet_id, tab_no, tab, line (0: headings), cells.

    A sheet without usable rows has the rows of its default blocks, but no species.
    """
    keys, design = ["sheet_id", "block", "plot"], ws.design
    totals = ws.density_report.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("species", "total_count"))).alias("totals"))
    wide = (ws.density_order.join(totals, keys, "left").join(ws.density_date, "sheet_id", "left")
            .withColumn("totals", F.coalesce("totals", F.array().cast(totals.schema["totals"].dataType))))
    fixed = F.array(*map(_stamp, (F.col("date"), F.col("block"))), *map(_cell, (
        F.col("plot"), design.fire_of(F.col("plot")), design.rodents_of(F.col("plot")))))
    def line(number: Column, cells: Column) -> Column:
        return F.array(F.struct(number.cast("long").alias("line"), cells.alias("cells")))
    heads = line(F.lit(0), F.concat(_headings(DENSITY_HEADINGS), F.transform("totals", lambda t: _cell(t["species"]))))
    rows = line(F.col("position"), F.concat(fixed, F.transform("totals", lambda t: _cell(number=t["total_count"]))))
    return wide.select("sheet_id", F.lit(1).alias("tab_no"), F.lit(DENSITY_TAB).alias("tab"), F.inline(_after_headings(heads, rows)))


def workbook_paths(ws: Workspace) -> DataFrame:
    """(sheet_id, output_name, path): where the workbook of each successful file belongs, by batch."""
    folder = F.concat(F.lit("batch_id="), F.col("batch_id").cast("string"), F.lit("/"))
    return ws.output_manifest.join(ws.chosen.select("file_id", "sheet_id"), "file_id").select(
        "sheet_id", "output_name", F.concat(folder, file_name(F.col("output_name"))).alias("path"))


def write_workbooks(ws: Workspace, lines: DataFrame, out_dir: str) -> DataFrame:
    """Write the workbooks of these lines under ``out_dir``.

    Returns a row for each tab: sheet_id, output_name, tab_no, tab, n_rows (without headings), n_columns.
    """
    lines = checkpointed(lines.join(workbook_paths(ws), "sheet_id"), lines.sparkSession)
    write_sheet_files(lines, out_dir)
    return lines.groupBy("sheet_id", "output_name", "tab_no", "tab").agg(
        F.sum((F.col("line") > 0).cast("long")).alias("n_rows"), F.max(F.size("cells")).cast("long").alias("n_columns"))


def export_cover(ws: Workspace, out_dir: str) -> DataFrame:
    """Write one workbook per valid cover sheet; returns the tabs written that have rows."""
    return write_workbooks(ws, cover_lines(ws), out_dir).filter("n_rows > 0")


def export_density(ws: Workspace, out_dir: str) -> DataFrame:
    """Write one workbook per valid density sheet; returns the tabs written."""
    return write_workbooks(ws, density_lines(ws), out_dir).drop("tab_no")


# ---- runs of batches --------------------------------------------------------------------------

def _commits(spark: SparkSession, out_dir: str) -> list[tuple[int, str]]:
    """(number, run) of all finished runs, in order."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{out_dir}/_commits")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in files.listStatus(path)] if files.exists(path) else []
    return sorted((int(number), run) for number, _, run in (n.partition("-") for n in names if n[0].isdigit()))


def run_batches(spark: SparkSession, ws: Workspace, out_dir: str) -> DataFrame:
    """Run every batch of ``ws`` and write its reports, issues, manifest, status and workbooks.

    The tables can be read with ``read_current``, which also is what is returned for the status of each
    file. A run replaces all earlier outputs of its batches, and leaves other batches alone; one that stops early
    changes nothing.
    """
    run = f"r{uuid.uuid4().hex}"
    # Nearly all outputs need the routing, and each report makes both a table and the workbooks.
    ws.share("routing", "cover_report", "density_report")
    batch_of = ws.routing.select("file_id", "sheet_id", "batch_id")
    of_sheet = batch_of.select("sheet_id", "batch_id").filter("sheet_id is not null")
    workbooks = f"{out_dir}/workbooks/run={run}"
    tabs = write_workbooks(ws, cover_lines(ws).unionByName(density_lines(ws)), workbooks)
    paths = workbook_paths(ws).select("sheet_id", F.concat(F.lit(f"workbooks/run={run}/"), "path").alias("path"))
    manifest = ws.output_manifest.join(batch_of.select("file_id", "sheet_id"), "file_id").join(paths, "sheet_id").drop("sheet_id")
    ok = ws.output_manifest.select("file_id").join(batch_of, "file_id").select("sheet_id")
    outputs = {
        "cover_report": ws.cover_report.join(ok, "sheet_id", "left_semi").join(of_sheet, "sheet_id"),
        "density_report": ws.density_report.join(ok, "sheet_id", "left_semi").join(of_sheet, "sheet_id"),
        "issues_log": ws.issues.join(batch_of.select("file_id", "batch_id"), "file_id"),
        "output_manifest": manifest,
        "workbook_tabs": tabs.join(of_sheet, "sheet_id"),
        "batch_reports": ws.batch_status,
        "batches": ws.tables.batches.select("batch_id"),
    }

    def write(name: str) -> None:
        # Sorted by batch, so that reading one batch skips most of the rest.
        outputs[name].repartitionByRange("batch_id").sortWithinPartitions("batch_id").write.parquet(f"{out_dir}/{name}/run={run}")
    # The tables don't depend on each other, and small ones would leave most of the cluster idle.
    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        list(pool.map(inheritable_thread_target(write), outputs))
    number = max((n for n, _ in _commits(spark, out_dir)), default=0) + 1
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{out_dir}/_commits/{number:012d}-{run}")
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker, False).close()
    return read_current(spark, out_dir, "batch_reports")


def read_current(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """An output table of ``run_batches``, with the rows of each batch's latest finished run."""
    commits = _commits(spark, out_dir)

    def read(name: str) -> DataFrame:
        paths = [f"{out_dir}/{name}/run={run}" for _, run in commits]
        return spark.read.option("basePath", f"{out_dir}/{name}").parquet(*paths)
    numbers = spark.createDataFrame(commits, "number long, run string")
    latest = read("batches").join(F.broadcast(numbers), "run").groupBy("batch_id").agg(F.max(F.struct("number", "run"))["run"].alias("run"))
    rows = read(table)
    return rows.join(latest, ["batch_id", "run"], "left_semi").select([c for c in rows.columns if c != "run"])


def report_folder(spark: SparkSession, folder: str, batches: DataFrame, uploads: DataFrame, choices: DataFrame, out_dir: str) -> DataFrame:
    """Turn a folder of uploaded files into cleaned workbooks: decode, bind, report and write every file.

    The tables are those of ``decode_uploads``, the outputs and the result those of ``run_batches``: a row for each
    file with its status, and the code of its error if it failed.
    """
    return run_batches(spark, Workspace(decode_uploads(spark, folder, batches, uploads, choices)), out_dir)


def workbook_cells(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every cell of the current workbooks, read back: file_id, tab_no, row_pos, col_pos (from 1), text, number.

    Headings are text. Below them, numbers and whole numbers typed as text are in ``number``, all else is in ``text``,
    which is empty for an empty cell.
    """
    manifest = read_current(spark, out_dir, "output_manifest").select("file_id", F.concat(F.lit(f"{out_dir}/"), "path").alias("path"))
    _, headers, rows = decode_workbooks(manifest)
    tabs = ["_source", "sheet_index"]
    heads = headers.groupBy(*tabs).agg(F.array_sort(F.collect_list(F.struct("pos", "header"))).alias("heads"))
    width = heads.select(*tabs, F.size("heads").alias("width"))
    first = heads.select(*tabs, F.lit(0).cast("long").alias("row_no"), F.size("heads").alias("width"), F.transform("heads", lambda h: h["header"]).alias("cells"))
    lines = first.unionByName(rows.join(width, tabs).select(*tabs, "row_no", "width", "cells"))
    cells = lines.select("*", F.explode(F.sequence(F.lit(1), "width")).alias("col_pos")).withColumn(
        "text", F.coalesce(F.get("cells", F.col("col_pos") - 1), F.lit("")))
    # The first columns hold stamps, blocks and names; those after them hold numbers.
    is_number = (F.col("row_no") > 0) & F.when(F.col("col_pos") > len(DENSITY_HEADINGS), ~F.col("text").isin("", "inf", "-inf")).otherwise(
        F.col("text").rlike("^-?[0-9]+$"))
    return cells.join(manifest, F.col("_source") == F.col("path")).select(
        "file_id", (F.col("sheet_index") + 1).alias("tab_no"), (F.col("row_no") + 1).alias("row_pos"), "col_pos",
        F.when(~is_number, F.col("text")).alias("text"), F.when(is_number, F.col("text").cast("double")).alias("number"))


# ---- report store -------------------------------------------------------------------------

def long_reports(ws: Workspace) -> DataFrame:
    """Rows of all cover and density reports in one form: sheet_id, kind, stamp, block, plot, label, value."""
    cover = ws.cover_report.select("sheet_id", F.lit("cover").alias("kind"), F.col("year").alias("stamp"),
                                   F.col("block").cast("string").alias("block"), "plot",
                                   F.col("hit").alias("label"), F.col("proportion").alias("value"))
    dens = ws.density_report.select("sheet_id", F.lit("density").alias("kind"), F.col("date").alias("stamp"),
                                    "block", "plot", F.col("species").alias("label"), F.col("total_count").alias("value"))
    return cover.unionByName(dens)


def store_rows(ws: Workspace) -> DataFrame:
    """Report rows of every successful file, keyed by output name, with the file's upload time.

    A file whose report has no rows gives one row without a label, so that it still replaces older files.
    """
    files = (ws.output_manifest.select("file_id", "output_name_base")
             .join(ws.chosen.select("file_id", "sheet_id", "mode"), "file_id")
             .join(ws.tables.uploads.select("file_id", "uploaded_at"), "file_id"))
    return files.join(long_reports(ws), "sheet_id", "left").select(
        "output_name_base", "file_id", "uploaded_at", "kind", "stamp", "block", "plot", "label", "value")


def latest_reports(rows: DataFrame) -> DataFrame:
    """Keep, per output name, only the rows of the newest file (ties: larger file_id).

    The winner is a max over (uploaded_at, file_id), which is associative and
    commutative, so merging batches in any order gives the same store.
    """
    win = rows.groupBy("output_name_base").agg(F.max(F.struct("uploaded_at", "file_id")).alias("w"))
    return rows.join(win, "output_name_base").filter(
        (F.col("uploaded_at") == F.col("w.uploaded_at")) & (F.col("file_id") == F.col("w.file_id"))).drop("w")


STORE_BUCKETS = 64


def merge_into_store(spark: SparkSession, new_rows: DataFrame, store_path: str) -> None:
    """Upsert report rows into a stored table keyed by output name, block, plot and label.

    The store is partitioned by a hash bucket of the output name; only
    buckets the new rows touch are rewritten (dynamic partition overwrite),
    and a replaced report's rows disappear with it. Applying the same rows
    twice changes nothing.
    """
    bucket = F.pmod(F.xxhash64("output_name_base"), F.lit(STORE_BUCKETS)).cast("int")
    new_rows = new_rows.withColumn("bucket", bucket)
    combined = new_rows
    if path_exists(spark, store_path):
        touched = new_rows.select("bucket").distinct()
        old = (spark.read.schema(new_rows.schema).parquet(store_path)
               .join(F.broadcast(touched), "bucket", "left_semi"))
        combined = old.unionByName(new_rows)
    merged = latest_reports(combined).dropDuplicates(["output_name_base", "block", "plot", "label"])
    # Materialize in the shared folder before overwriting partitions the plan reads.
    shared_dir(spark)
    merged = merged.checkpoint(eager=True)
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(store_path))


# ---- the deduplicated row table -----------------------------------------------------------

ROW_BUCKETS = 256


def write_dedup_rows(rows: DataFrame, path: str, buckets: int = ROW_BUCKETS) -> None:
    """Write each delivered row once, partitioned by sheet bucket and sorted by (sheet_id, row_no).

    A folder per sheet would mean millions of tiny folders, so sheets are
    hashed into ``buckets`` partitions; within files a sheet's rows are
    contiguous, so Parquet statistics prune by sheet_id. Overwriting makes a
    rerun on the same input produce the same table.
    """
    from fieldtally.operators.rows import dedup_rows
    d = dedup_rows(rows).withColumn("sheet_bucket", F.pmod(F.xxhash64("sheet_id"), F.lit(buckets)).cast("int"))
    (d.repartition("sheet_bucket").sortWithinPartitions("sheet_id", "row_no")
     .write.mode("overwrite").partitionBy("sheet_bucket").parquet(path))
