"""Hand-worked cover and density sheets with their expected reports."""

import pytest

from sheet_builder import make_tables
from fieldtally.plans.workspace import Workspace

COVER_HEADERS = [" year ", "Block #", "plot", "Transect", "Basal", "1st  Foliar", "2nd Foliar", "3rd Foliar", "Notes"]
COVER_ROWS = [
    ["1999", "total", "BN", "1", "L", None, None, None, None],
    ["spring", "1", "bn", "1", "L", "brte", "POSE", None, None],
    ["2023", "1", " BN ", "1", "S", None, "pose", "ARTR", None],
    ["2024", "1.0", "BN", "2", "L", None, None, "artr", None],
    [None, "1", "BN", "2", None, None, None, None, None],
    [None, None, None, None, None, None, None, None, None],
    ["2023", "1", "US", "1", "l", "NA", None, None, None],
    ["2023", "1", "US", "1", "S", "BRTE", None, None, None],
    ["2023", "3", "BS", "1", "S", "Nan", None, None, None],
    ["2023", "4", "XX", "1", "L", "BRTE", None, None, None],
]
DENSITY_HEADERS = ["Date", "Block", "Plot", "Plant Species", "1", "2", "3", "4", "13"]
DENSITY_ROWS = [
    ["2022", None, "BN", "BRTE", "9", "9", "9", None, "9"],
    ["2023", "1", "bn", "BRTE", "2*", "*", "3", None, "100"],
    ["2023", "1.0", "BN", " BRTE ", "1,200", None, "x", None, "100"],
    ["2023", "2", "US", "Unknown", "0.5", "1", None, None, None],
    ["2023", "2", "US", "unknown", "-1", "2*3", None, None, None],
    ["2023", "0", "BS", "Poa sp.", None, None, None, None, None],
    ["2023", "10", "UN", "BRTE", "1e1", None, None, None, None],
    ["2023", "1d", "UN", "BRTE", "4", None, None, None, None],
    ["2023", "7", "XX", "ARTR", "5", None, None, None, None],
    ["2023", "8", "BN", None, "5", None, None, None, None],
]


@pytest.fixture(scope="module")
def ws(spark):
    return Workspace(make_tables(spark, [
        dict(mode="Cover Data", name="site.2023.CSV", headers=COVER_HEADERS, rows=COVER_ROWS),
        dict(mode="Density Data", name="counts.csv", headers=DENSITY_HEADERS, rows=DENSITY_ROWS),
    ]))


def test_cover_report(ws):
    rows = ws.cover_report.collect()
    wide = {}
    for r in rows:
        wide.setdefault((r.block, r.plot), {})[r.hit] = r
    assert sorted(wide) == [(1, p) for p in ["BN", "BS", "UN", "US"]] + [(3, p) for p in ["BN", "BS", "UN", "US"]]
    assert {h for cell in wide.values() for h in cell} == {"ARTR", "BRTE", "L", "NO_HIT", "POSE", "S"}
    bn = wide[(1, "BN")]
    assert {h: r.proportion for h, r in bn.items()} == {"ARTR": .25, "BRTE": .25, "L": 0, "NO_HIT": .25, "POSE": .25, "S": 0}
    assert bn["ARTR"].total_hits == 4 and bn["ARTR"].row_sum == pytest.approx(1.0)
    assert bn["ARTR"].fire == "Burned" and bn["ARTR"].rodents == "Excluded"
    us = wide[(1, "US")]
    assert us["BRTE"].proportion == .5 and us["L"].percent == 50.0 and us["L"].total_hits == 2
    assert wide[(3, "BS")]["S"].proportion == 1.0
    assert wide[(1, "BS")]["S"].total_hits == 0 and wide[(1, "BS")]["S"].row_sum == 0
    assert {r.year for r in rows} == {"2023"}


def test_cover_point_counts_and_audit(ws):
    counts = {(r.block, r.plot): r.total_points for r in ws.point_counts.collect()}
    assert counts == {(1, "BN"): 4, (1, "US"): 2, (3, "BS"): 1}
    assert {(r.block, r.plot, r.diff) for r in ws.point_count_audit.collect()} == {
        (1, "BN", -32), (1, "US", -34), (3, "BS", -35)}


def test_cover_order(ws):
    order = sorted((r.position, r.block, r.plot) for r in ws.cover_order.collect())
    assert [(b, p) for _, b, p in order] == [(1, "BN"), (1, "BS"), (1, "UN"), (1, "US"),
                                             (3, "BN"), (3, "BS"), (3, "UN"), (3, "US")]


def test_density_totals(ws):
    got = {(r.block, r.plot, r.species): r.total_count for r in ws.species_totals.collect()}
    assert got == {("1", "BN", "BRTE"): 1205, ("0", "BS", "Poa sp."): 0, ("10", "UN", "BRTE"): 10,
                   ("1D", "UN", "BRTE"): 4, ("2", "US", "Unknown"): 1.5, ("2", "US", "unknown"): 22}
    totals = [r.row_total for r in sorted(ws.density_row_totals.collect(), key=lambda r: r.row_no)]
    assert totals == [5, 1200, 1.5, 22, 0, 10, 4]


def test_density_report_grid_and_order(ws):
    rep = ws.density_report.collect()
    assert len({(r.block, r.plot) for r in rep}) == 32
    assert {r.species for r in rep} == {"BRTE", "Poa sp.", "Unknown", "unknown"}
    assert {r.date for r in rep} == {"2022"}
    order = sorted((r.position, r.plot, r.block) for r in ws.density_order.collect())
    assert [b for _, p, b in order if p == "BN"] == ["1", "2", "3", "4", "5", "0", "10", "1D"]
    assert [p for _, p, _ in order][::8] == ["BN", "BS", "UN", "US"]


def test_density_warnings_and_narrowing(ws):
    w = {(r.code, r.n_count_columns) for r in ws.density_warnings.collect()}
    assert w == {("COUNT_COLUMNS", 3)}
    from fieldtally.operators.density import narrow_integers
    integral = {r.species: r.integral for r in narrow_integers(ws.species_totals).collect()}
    assert integral == {"BRTE": True, "Poa sp.": True, "Unknown": False, "unknown": True}


def test_issues_and_manifest(ws):
    issues = {(r.file_id, r.severity, r.code) for r in ws.issues.collect()}
    assert issues == {(1, "warning", "POINT_COUNT"), (2, "warning", "COUNT_COLUMNS")}
    names = {r.file_id: r.output_name for r in ws.output_manifest.collect()}
    assert names == {1: "site.2023_cover_cleaned.xlsx", 2: "counts_density_cleaned.xlsx"}
    status = {r.file_id: (r.status, r.n_warnings, r.report_rows) for r in ws.batch_status.collect()}
    assert status == {1: ("ok", 1, 8 * 6), 2: ("ok", 1, 32 * 4)}
