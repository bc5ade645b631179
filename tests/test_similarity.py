"""Copy and variant detection checked against brute-force versions on the sf0.01 tables."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fieldtally.plans import queries
from fieldtally.plans.workspace import Workspace
from fieldtally.sources.tables import read_upload_tables


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _chosen_rows(spark, folder):
    ws = Workspace(read_upload_tables(spark, folder))
    chosen = {r.sheet_id: r.file_id for r in ws.chosen.collect()}
    rows = defaultdict(dict)
    for r in ws.tables.sheet_rows.collect():
        if r.sheet_id in chosen:
            rows[r.sheet_id][r.row_no] = tuple(r.cells)
    return ws, chosen, rows


def _edit1(a, b):
    if a == b:
        return True
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    s, t = (a, b) if len(a) < len(b) else (b, a)
    return any(t[:i] + t[i + 1:] == s for i in range(len(t)))


def test_audit_sample_is_reproducible_and_sized(spark, folder):
    a = queries.audit_sample(spark, folder)
    b = queries.audit_sample(spark, folder)
    assert sorted(a.collect()) == sorted(b.repartition(5).collect())
    n = queries.cover_points(spark, folder).count()
    assert abs(a.count() - 0.01 * n) <= 4 * (0.01 * n) ** 0.5


def test_row_total_quantiles_are_actual_values_with_close_ranks(spark, folder):
    totals = defaultdict(list)
    for r in queries.density_row_totals(spark, folder).collect():
        totals[r.species].append(r.row_total)
    for r in queries.approx_row_total_quantiles(spark, folder).collect():
        vals = sorted(totals[r.species])
        n = len(vals)
        assert r.n_rows == n
        tol = max(1, 0.01 * n)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            import math
            want_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - want_rank) for k in ranks) <= tol
