"""Every report with reference SQL returns what its SQL returns (DuckDB, same tables)."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from listingkit import reports, sql

TABLES = ["listing_pages", "bronze_listings", "silver_listings", "search_points", "bronze_feed"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else float(f"{v:.10g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(table):
    rows = [tuple(_norm(x) for x in rec.values()) for rec in table.to_pylist()]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sql.available())
def test_report_matches_reference_sql(spark, sf001, duck, name):
    got = getattr(reports, name)(spark, sf001).toArrow()
    want = duck.sql(sql.load(name)).to_arrow_table()
    assert got.column_names == want.column_names
    assert _rows(got) == _rows(want)
