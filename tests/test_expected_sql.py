"""Jobs compared with DuckDB statements of what they return, on the sf0.01 tables."""

import datetime as dt
import os

import duckdb
import pytest

from fieldtally.plans import queries
from fieldtally.plans.expected_sql import ORACLE_SQL

TABLES = ["batches", "uploads", "sheets", "sheet_headers", "sheet_rows"]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def con(folder):
    c = duckdb.connect()
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return c


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_expected_sql(spark, con, folder, name):
    df = getattr(queries, name)(spark, folder)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)
    res = con.execute(ORACLE_SQL[name])
    cols = [d[0] for d in res.description]
    assert cols == df.columns
    want = sorted((tuple(_norm(v) for v in r) for r in res.fetchall()), key=repr)
    assert got == want
