"""The skew-safe paths give the same answers as the plain ones, and plans keep their shape."""

import os
from dataclasses import replace

from pyspark.sql import functions as F

from fieldtally.plans.workspace import Workspace
from fieldtally.sources.tables import read_upload_tables
from sheet_builder import make_tables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_salted_join_matches_broadcast(spark, data_dir):
    tables = read_upload_tables(spark, os.path.join(data_dir, "sf0.001"))
    plain = Workspace(tables)
    # Force the salted path: nothing may be broadcast and any sheet over 50 rows is hot.
    salted = Workspace(tables, broadcast_max_rows=0, rows_per_task=50)
    assert salted.hot_sheets.count() > 0
    for name in ["hit_counts", "species_totals", "cover_year", "density_date", "fractional"]:
        assert _rows(getattr(plain, name)) == _rows(getattr(salted, name)), name


def test_reports_do_not_use_python_or_cartesian_products(spark, data_dir):
    ws = Workspace(read_upload_tables(spark, os.path.join(data_dir, "sf0.001")))
    for df in [ws.cover_report, ws.density_report, ws.issues]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_repartitioning_changes_nothing(spark, data_dir):
    tables = read_upload_tables(spark, os.path.join(data_dir, "sf0.001"))
    shuffled = tables.__class__(tables.batches, tables.uploads, tables.sheets, tables.sheet_headers,
                                tables.sheet_rows.repartition(7, F.rand(3)))
    assert _rows(Workspace(tables).cover_report) == _rows(Workspace(shuffled).cover_report)


def test_batch_equals_files_run_singly(spark, data_dir):
    tables = read_upload_tables(spark, os.path.join(data_dir, "sf0.001"))
    whole = Workspace(tables).batch_status
    batch_ids = [r.batch_id for r in tables.batches.select("batch_id").limit(3).collect()]
    for b in batch_ids:
        one = Workspace(tables.filter_batches([b])).batch_status
        assert _rows(one) == _rows(whole.filter(F.col("batch_id") == b))


def test_entry_sessions_do_not_depend_on_range_count(spark, data_dir):
    from fieldtally.operators import summaries
    from fieldtally.operators.rows import dedup_rows
    tables = read_upload_tables(spark, os.path.join(data_dir, "sf0.001"))
    entered = dedup_rows(tables.sheet_rows.filter(F.col("entered_at").isNotNull())
                         .select("sheet_id", "row_no", "entered_at"))
    one = _rows(summaries.entry_sessions(entered, n_ranges=1))
    assert one == _rows(summaries.entry_sessions(entered, n_ranges=7))
    assert one == _rows(summaries.entry_sessions(entered, n_ranges=64))


def test_entry_sessions_do_not_depend_on_exchange_reuse(spark, data_dir):
    from fieldtally.operators import summaries
    tables = read_upload_tables(spark, os.path.join(data_dir, "sf0.001"))
    entered = tables.sheet_rows.select("sheet_id", "row_no", "entered_at").dropna().dropDuplicates(["sheet_id", "row_no"])
    shared = _rows(summaries.entry_sessions(entered))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        assert _rows(summaries.entry_sessions(entered)) == shared
        assert sum(r[3] for r in shared) == entered.count()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_cover_rows_are_cleaned_once(spark):
    ws = Workspace(make_tables(spark, [dict(mode="Cover Data", name="a.csv", headers=["Block", "Plot", "Basal"], rows=[["1", "bn ", " l"], ["1", "BN", "NaN"]])]))
    assert ws.cover_rows.is_cached
    assert sorted((r.plot, r.hit) for r in ws.cover_points.collect()) == [("BN", "L"), ("BN", "NO_HIT")]
    ws.close()


def test_dropping_copies_takes_more_tasks_for_more_rows(spark, monkeypatch):
    from fieldtally.operators import rows
    monkeypatch.setattr(rows, "ROWS_PER_SORT", 10)
    copies = spark.range(400).selectExpr("id div 100 AS sheet_id", "id div 2 AS row_no", "array(string(id div 2)) AS cells")
    once = rows.dedup_rows(copies, copies.count())
    assert once.rdd.getNumPartitions() == 40 and once.count() == 200


def test_previews_find_their_last_row_without_cells(spark):
    from fieldtally.operators.rows import last_preview_row
    rows = spark.range(60).selectExpr("id % 2 AS sheet_id", "id div 4 AS row_no")
    assert _rows(last_preview_row(rows, 10)) == [(0, 9), (1, 9)]


def test_cells_become_numbers_before_copies_are_dropped(spark):
    from fieldtally.operators.classify import cell_marks
    marks = cell_marks(spark.sql("SELECT 1L AS sheet_id, 1L AS row_no, array(' BN ', NULL, '12', 'NA') AS cells"))
    assert marks.dtypes[2] == ("marks", "array<bigint>")
    assert marks.first().marks == [2 * 64 + 2, None, 2 * 64 + 1, None]


def test_training_uses_a_bounded_number_of_tasks():
    from fieldtally.operators import classify
    assert classify.TRAINING_TASKS <= 16


def test_reports_keep_equal_points_and_tallies_as_one_row(spark):
    counts = [str(n) for n in range(1, 13)]
    tables = make_tables(spark, [
        dict(mode="Cover Data", name="a.csv", headers=["Date", "Year", "Block", "Plot", "Basal"],
             rows=[["May", None, "1", "BN", "L"], *[["May", "2020", "1", "bn ", "l"]] * 40]),
        dict(mode="Density Data", name="b.csv", headers=["Date", "Year", "Block", "Plot", "Species", *counts],
             rows=[["NAN", "2021", "1", "BN", "Poa", *["1"] * 12]] * 40)])
    twice = replace(tables, sheet_rows=tables.sheet_rows.unionByName(tables.sheet_rows))
    ws = Workspace(twice)
    assert [r.n for r in ws.hit_counts.collect()] == [41]
    assert [r.total_count for r in ws.species_totals.collect()] == [480.0]
    assert (ws.cover_year.first().year, ws.density_date.first().date) == ("2020", "2021")
    assert _rows(ws.used_rows) == [(1001, 41), (1002, 40)]
    assert {r.status for r in ws.batch_status.collect()} == {"ok"}
    assert max(kept.filter("sheet_id = 1001").count() for kept in ws._persisted if "row_no" in kept.columns) == 2
    ws.close()


def _logical_plan(df):
    return df._jdf.queryExecution().analyzed().toString()


def test_only_the_cell_of_the_hit_is_cleaned(spark):
    from fieldtally.operators.cover import LAYERS, clean_cover_rows
    cells = dict(block=["1", "2.5", "x", "1.0"], plot=["bn ", "BN", "BN", "BN"], foliar_1=["nan", None, " a", "NA"], foliar_2=[" b ", " ", "c", None],
                 foliar_3=["c", "NaN ", None, None], basal=["l", None, "l", None])
    rows = spark.createDataFrame([(1, i, 0, "2020", None, LAYERS, "NO_HIT", *row) for i, row in enumerate(zip(*cells.values()))],
                                 "sheet_id long, row_no long, n_filled int, year_cell string, date_cell string, bound_layers array<string>, empty_hit_label string, "
                                 + ", ".join(f"{c}_cell string" for c in cells))
    cleaned = clean_cover_rows(rows)
    assert _rows(cleaned.select("row_no", "block", "plot", "hit", "fractional")) == [
        (0, 1, "BN", "B", False), (1, None, "BN", "NO_HIT", True), (2, None, "BN", "A", False), (3, 1, "BN", "NO_HIT", False)]
    assert _logical_plan(cleaned).count("upper(") == 2  # the plot and the hit


def test_later_steps_start_from_a_settled_plan(spark):
    ws = Workspace(make_tables(spark, [dict(mode="Cover Data", name="a.csv", headers=["Block", "Plot", "Basal"], rows=[["1", "BN", "L"]])]))
    assert len(_logical_plan(ws.plan).strip().splitlines()) == 1
    assert [r.hit for r in ws.hit_counts.collect()] == ["L"]
    ws.close()


def test_equal_points_are_counted_before_they_are_shuffled(spark):
    from fieldtally.operators.rows import counted_rows
    rows = spark.createDataFrame([(1, n, "a") for n in [*range(-3, 130), None]] * 2 + [(1, 5, "b")], "sheet_id long, row_no long, cell string")
    counted = counted_rows(rows)
    assert sorted((r.cell, r.row_no or 0, r.n) for r in counted.collect()) == [
        ("a", -3, 3), ("a", 0, 1), ("a", 0, 64), ("a", 64, 64), ("a", 128, 2), ("b", 5, 1)]
    shuffled = counted._jdf.queryExecution().sparkPlan().toString()
    assert "partial_bit_or" in shuffled and "REPARTITION" not in shuffled


def test_each_kind_of_point_is_cleaned_once(spark):
    ws = Workspace(make_tables(spark, [dict(mode="Cover Data", name="a.csv", headers=["Block", "Plot", "Basal"], rows=[["1", "BN", "L"], ["1.5", "BN", "L"]])]), reuse=False)
    plan = _logical_plan(ws._point_groups)
    assert plan.index("upper(") < plan.index("Aggregate")  # the plan's last step comes first
    assert _rows(ws.fractional) == [(1001, 1, 2)]
    ws.close()


def test_output_names_need_no_warnings(spark):
    counts = [str(n) for n in range(1, 13)]
    ws = Workspace(make_tables(spark, [
        dict(mode="Cover Data", name="a.csv", headers=["Block", "Plot", "Basal"], rows=[["1", "BN", "L"]]),
        dict(mode="Cover Data", name="b.csv", headers=["Block", "Plot", "Basal"], rows=[["1.5", "BN", "L"]]),
        dict(mode="Density Data", name="c.csv", headers=["Block", "Plot", "Species", *counts], rows=[["1", "BN", "Poa", *["1"] * 12]])]))
    manifest = ws.output_manifest
    assert sorted(r.file_id for r in manifest.collect()) == [1, 3]
    assert "row_total" not in manifest._jdf.queryExecution().optimizedPlan().toString()
    assert {(r.file_id, r.code) for r in ws.issues.collect()} == {(1, "POINT_COUNT"), (2, "FRACTIONAL_BLOCK")}
    ws.close()


def _checked_sheets(spark):
    """Made-up sheets with empty cells and rows delivered twice; the second has a fractional block."""
    t = make_tables(spark, [
        dict(mode="Cover Data", name="a.csv", headers=["Block", "Plot", "Basal"], rows=[["1", "bn", " l"], [None] * 3, ["x", "BN", "L"], ["1", None, "L"], ["2", "US", "nan"]]),
        dict(mode="Cover Data", name="b.csv", headers=["Block", "Plot", "Basal"], rows=[["1", "BN", "L"], ["1.5", "XX", None]]),
        dict(mode="Density Data", name="c.csv", headers=["Block", "Plot", "Species", "1"], rows=[["1", "BN", "Poa", "2"], ["B1", "US", None, "1"], [None, "US", "Poa", "1"], [None] * 4])])
    return replace(t, sheet_rows=t.sheet_rows.union(t.sheet_rows.filter("row_no < 3")))


def test_rows_are_read_once_for_their_quality(spark):
    from fieldtally.operators.summaries import quality_classes
    ws = Workspace(_checked_sheets(spark))
    classes = quality_classes(ws.cover_valid_rows, ws.density_rows)
    assert len(ws._persisted) == 1  # fractional blocks are found in the same rows
    assert _rows(classes) == [(1001, "bad_block", 1), (1001, "bad_plot", 1), (1001, "blank", 1), (1001, "used", 2),
                              (1003, "bad_block", 1), (1003, "blank", 1), (1003, "no_species", 1), (1003, "used", 1)]
    ws.close()


def test_layer_codes_need_cover_rows_only(spark):
    from fieldtally.operators.cover import layer_codes_with_default
    ws = Workspace(_checked_sheets(spark))
    codes = layer_codes_with_default(ws.cover_kept, "none")
    assert _rows(codes) == [(1001, 1, "basal", "L"), (1001, 5, "basal", "none")]
    assert [_rows(kept.select("sheet_id").distinct()) for kept in ws._persisted] == [[(1001,), (1002,)]]
    ws.close()
