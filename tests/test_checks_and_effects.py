"""Check tables of made-up sheets, numbering across partitions, and treatment effects of hand-worked blocks."""

import os
import statistics

from fieldtally.operators.effects import treatment_effects
from fieldtally.plans.checks import export_sheet_quality, numbered
from fieldtally.plans.workspace import Workspace
from sheet_builder import make_tables


def test_numbers_run_on_across_partitions(spark):
    rows = spark.range(5000).selectExpr("if(id % 10 < 8, 'hot', 'cold') as k", "(id * 7919) % 5000 as at")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = numbered(rows, ["k"], ["at"], "line").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for key in ("hot", "cold"):
        lines = sorted((r.line, r["at"]) for r in found if r.k == key)
        assert [n for n, _ in lines] == list(range(1, len(lines) + 1)) and [a for _, a in lines] == sorted(a for _, a in lines)


def test_check_tables(spark, tmp_path):
    files = [{"mode": "Cover Data", "name": "a.csv", "headers": ["Block", "Plot", "Basal"], "rows": [["10", "BN", "L"], ["2", "US", "L"], ["2", "BN", "S"], ["2", "US", "S"]]},
             {"mode": "Density Data", "name": "b.csv", "headers": ["Block", "Plot", "Species", "1"], "rows": [["B2", "BN", "Zea", "2"], ["1", "XX", "Zea", "2"], ["1", "US", "Abc", "1,5"]]},
             {"mode": "Density Data", "name": "bad.csv", "headers": ["Block", "Plot"], "rows": [["1", "BN"]]}]
    found = export_sheet_quality(Workspace(make_tables(spark, files)), str(tmp_path)).collect()
    assert {tuple(r) for r in found} == {
        (1, "point_counts", 1, "2", "BN", None, 1.0, None), (1, "point_counts", 2, "2", "US", None, 2.0, None), (1, "point_counts", 3, "10", "BN", None, 1.0, None),
        (1, "warnings", 1, None, None, None, None, "POINT_COUNT"), (2, "warnings", 1, None, None, None, None, "COUNT_COLUMNS"),
        (2, "row_totals", 1, "B2", "BN", "Zea", 2.0, None), (2, "row_totals", 2, "1", "US", "Abc", found and next(r.value for r in found if r.species == "Abc"), None)}
    assert sorted(os.listdir(tmp_path / "batch_id=1")) == ["a_cover_cleaned_point_counts.csv", "a_cover_cleaned_warnings.csv"]
    assert (tmp_path / "batch_id=1/a_cover_cleaned_point_counts.csv").read_text().splitlines()[:2] == ["BLOCK,PLOT,SPECIES,VALUE,CODE", "2,BN,,1.0,"]


def test_treatment_effects(spark):
    """Two full blocks and one that lacks a plot; ABCD grows in one block only."""
    shares = {("r", "1"): {"BN": (0.5, 0.5), "BS": (0.25, 0.75), "UN": (1.0, 0.0), "US": (0.0, 1.0)},
              ("s", "7"): {p: (0.0, 1.0) for p in ("BN", "BS", "UN", "US")},
              ("s", "8"): {p: (1.0, 0.0) for p in ("BN", "BS", "UN")}}
    rows = [(name, stamp, block, plot, label, value) for (name, block), plots in shares.items() for stamp in ("2023", None)
            for plot, both in plots.items() for label, value in zip(("ABCD", "S"), both)]
    found = {(r.stamp, r.label): r for r in treatment_effects(spark.createDataFrame(
        rows, "output_name_base string, stamp string, block string, plot string, label string, value double")).collect()}
    assert found.keys() == {(stamp, label) for stamp in ("2023", None) for label in ("ABCD", "S")}
    for i, label in enumerate(("ABCD", "S")):
        want = []
        for block in (("r", "1"), ("s", "7")):
            bn, bs, un, us = (shares[block][p][i] for p in ("BN", "BS", "UN", "US"))
            want.append(((bn + bs - un - us) / 2, (bs + us - bn - un) / 2, (bs - bn) - (us - un)))
        expected = [2]
        for values in zip(*want):
            expected += [round(statistics.mean(values), 9), round(statistics.stdev(values) / 2**0.5, 9)]
        assert list(found["2023", label])[2:] == list(found[None, label])[2:] == expected
