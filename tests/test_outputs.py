"""Written outputs: batch runs replace their outputs, workbooks read back, the report store merges."""

import os
import tempfile
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from fieldtally.plans import exports
from fieldtally.plans.workspace import Workspace
from fieldtally.sources.tables import read_upload_tables
from sheet_builder import make_tables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


COVER = {"mode": "Cover Data", "headers": ["Block", "Plot", "Basal", "1st Foliar", "Year"]}
DENSITY = {"mode": "Density Data", "headers": ["Block", "Plot", "Species", "1", "2", "Date"]}


def test_a_batch_run_makes_each_report_once(spark, tmp_path):
    """Made-up sheets with empty cells, of which one upload is listed twice and one row delivered twice."""
    t = make_tables(spark, [COVER | {"name": "a.csv", "rows": [["2", "BN", "L", "ABCD", None], [None] * 5, ["3", None, "L", None, "2023"]]},
                            DENSITY | {"name": "b.csv", "rows": [["1", "US", "Zea", "2", "0.5", None], ["1", "BN", None, "1", None, "May 3"]]},
                            {"mode": "Cover Data", "name": "c.pdf"}])
    t = replace(t, uploads=t.uploads.union(t.uploads.filter("file_id = 1")), sheet_rows=t.sheet_rows.union(t.sheet_rows.filter("row_no = 1")))
    ws, out = Workspace(t), str(tmp_path)
    status = exports.run_batches(spark, ws, out).distinct().collect()
    assert ws.routing.is_cached and ws.cover_report.is_cached and ws.density_report.is_cached
    assert {(r.file_id, r.error_code) for r in status} == {(1, None), (2, None), (3, "UNSUPPORTED_FORMAT")}
    cover = exports.read_current(spark, out, "cover_report").distinct().collect()
    assert sorted((r.block, r.plot, r.hit, r.hits) for r in cover) == [(2, "BN", "ABCD", 1), (2, "BS", "ABCD", 0), (2, "UN", "ABCD", 0), (2, "US", "ABCD", 0)]
    density = exports.read_current(spark, out, "density_report").collect()
    assert len(density) == 20 and [(r.block, r.plot, r.species, r.total_count) for r in density if r.total_count] == [("1", "US", "Zea", 2.5)]
    ws.close()


def test_export_tabs_match_report_shape(spark, data_dir):
    ws = Workspace(read_upload_tables(spark, os.path.join(data_dir, "sf0.001")))
    listing = {(r.sheet_id, r.tab_no): r for r in exports.export_cover(ws, tempfile.mkdtemp(prefix="wb-")).collect()}
    labels = {r.sheet_id: r.n for r in ws.hit_counts.groupBy("sheet_id").agg(F.countDistinct("hit").alias("n")).collect()}
    blocks = {r.sheet_id: r.n for r in ws.point_counts.groupBy("sheet_id").agg(F.countDistinct("block").alias("n")).collect()}
    assert {s for s, _ in listing} == set(labels)
    for (s, tab_no), r in listing.items():
        assert r.n_rows == 4 * blocks[s] and r.n_columns == 7 + labels[s]
    dens = exports.export_density(ws, tempfile.mkdtemp(prefix="wb-")).collect()
    assert all(r.n_rows >= 20 and r.n_columns >= 5 for r in dens)


def test_report_store_merge_is_order_free_and_idempotent(spark, data_dir):
    tables = read_upload_tables(spark, os.path.join(data_dir, "sf0.001"))
    batches = [r.batch_id for r in tables.batches.select("batch_id").orderBy("batch_id").collect()][:6]
    per_batch = {b: exports.store_rows(Workspace(tables.filter_batches([b]))) for b in batches}
    forward, backward = tempfile.mkdtemp(prefix="store-"), tempfile.mkdtemp(prefix="store-")
    for b in batches:
        exports.merge_into_store(spark, per_batch[b], forward)
    for b in reversed(batches):
        exports.merge_into_store(spark, per_batch[b], backward)
    exports.merge_into_store(spark, per_batch[batches[0]], backward)
    cols = ["output_name_base", "file_id", "kind", "stamp", "block", "plot", "label", "value"]
    whole = exports.latest_reports(exports.store_rows(Workspace(tables.filter_batches(batches)))).select(*cols)
    schema = per_batch[batches[0]].withColumn("bucket", F.lit(0)).schema
    assert _rows(spark.read.schema(schema).parquet(forward).select(*cols)) == _rows(whole)
    assert _rows(spark.read.schema(schema).parquet(backward).select(*cols)) == _rows(whole)


def test_dedup_rows_table_is_stable(spark, data_dir):
    tables = read_upload_tables(spark, os.path.join(data_dir, "sf0.001"))
    out = os.path.join(tempfile.mkdtemp(prefix="dedup-"), "rows")
    exports.write_dedup_rows(tables.sheet_rows, out, buckets=8)
    once = _rows(spark.read.parquet(out).drop("sheet_bucket"))
    exports.write_dedup_rows(tables.sheet_rows, out, buckets=8)
    assert _rows(spark.read.parquet(out).drop("sheet_bucket")) == once
    assert len(once) == tables.sheet_rows.select("sheet_id", "row_no").distinct().count()
