"""Reports delivered after all: other tabs and modes of made-up files, and columns bound anew."""

import os
from dataclasses import replace

from pyspark.sql import functions as F

from fieldtally.plans.exports import long_reports
from fieldtally.plans.repairs import rebound_reports, recover_failed_uploads, working_tabs
from fieldtally.plans.workspace import Workspace
from fieldtally.sources.tables import read_upload_tables
from sheet_builder import make_tables

COVER_HEADERS, DENSITY_HEADERS = ["Block", "Plot", "Basal"], ["Block", "Plot", "Species", "1"]


def _with_tabs(tables, spark, tabs):
    """The tables with more tabs: (sheet_id, file_id, sheet_index, headers, rows)."""
    sheets = spark.createDataFrame([(s, f, i, "tab", None) for s, f, i, _, _ in tabs], tables.sheets.schema)
    headers = spark.createDataFrame([(s, p, h) for s, _, _, hs, _ in tabs for p, h in enumerate(hs)], tables.sheet_headers.schema)
    rows = spark.createDataFrame([(s, n, None, r) for s, _, _, _, rs in tabs for n, r in enumerate(rs, 1)], tables.sheet_rows.schema)
    return replace(tables, sheets=tables.sheets.union(sheets), sheet_headers=tables.sheet_headers.union(headers), sheet_rows=tables.sheet_rows.union(rows))


def test_recovered_reports_equal_those_of_the_right_choice(spark, data_dir, tmp_path):
    """If users had chosen the working tabs and modes themselves, the usual run would give the same reports."""
    tables = read_upload_tables(spark, os.path.join(data_dir, "sf0.01"))
    ws = Workspace(tables)
    got = recover_failed_uploads(ws, f"{tmp_path}/out")
    works = working_tabs(ws)
    assert works.count() > 0
    pick = works.select("file_id", F.col("sheet_id").alias("picked"), F.col("mode").alias("right_mode"))
    chosen = tables.of_files(works)
    chosen = replace(chosen, sheets=chosen.sheets.join(pick, "file_id").withColumn("selected", F.col("sheet_id") == F.col("picked")).drop("picked", "right_mode"),
                     uploads=chosen.uploads.withColumn("batch_id", F.col("file_id")),
                     batches=works.select(F.col("file_id").alias("batch_id"), "mode", "empty_hit_label", F.lit(None).cast("timestamp").alias("submitted_at")))
    columns = ["sheet_id", "stamp", "block", "plot", "label", "value"]
    got, want = (sorted(map(str, df.select(columns).collect())) for df in (got, long_reports(Workspace(chosen))))
    assert got == want != []


def test_rebound_reports(spark, tmp_path):
    headers = ["Subplot", "Block", "Plot", "Basal"]
    rows = [["XX", "1", "BN", "L"], ["XX", "1", "BN", "S"]]
    files = [{"mode": "Cover Data", "name": "moved.csv", "headers": headers, "rows": rows},
             {"mode": "Cover Data", "name": "fails.csv", "headers": ["Subplot", "Block", "Basal"], "rows": [["BN", "1", "L"]]},
             {"mode": "Cover Data", "name": "same.csv", "headers": ["Plot", "Subplot", "Block", "Basal"], "rows": [["BN", "XX", "1", "L"]]},
             {"mode": "Density Data", "name": "ids.csv", "headers": ["Plant ID", "Plant", "Block", "Plot", "1"], "rows": [["17", "Zea", "1", "BN", "3"]]}]
    tables = make_tables(spark, files)
    found = {(r.file_id, r.block, r.plot, r.label): r.value for r in rebound_reports(Workspace(tables), f"{tmp_path}/a").collect()}
    assert {f for f, *_ in found} == {1, 4} and found[1, "1", "BN", "L"] == 0.5 and found[4, "1", "BN", "Zea"] == 3 and len(found) == 8 + 20
    changed = {tuple(r) for r in spark.read.parquet(f"{tmp_path}/a/changed_bindings").collect()}
    assert changed == {(1001, "plot", 0, "SUBPLOT", 2, "PLOT"), (1002, "plot", 0, "SUBPLOT", None, None), (1004, "species", 0, "PLANT ID", 1, "PLANT")}
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/a/failed").collect()] == [(2, 1002, "MISSING_ROLE")]
    rules = spark.createDataFrame([("species", "plant id"), ("species", "PLANT ID")], "role string, term string")
    assert {r.file_id for r in rebound_reports(Workspace(tables), f"{tmp_path}/b", rules).collect()} == {4}
    assert rebound_reports(Workspace(tables), f"{tmp_path}/c", rules.limit(0)).count() == 0
