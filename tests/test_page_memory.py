"""Pages go to Python a few at a time, and each only once."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from listingkit import reports

BLOCK = '<div class="ListingCell-AllInfo ListingUnit" data-sku="a" data-price="5" data-geo-point="[123.4, 15.85]"></div>'
PAGE = f'<div class="row ListingCell-row ListingCell-agent-redesign">{BLOCK}</div>'


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, "u", 200, dt.datetime(2026, 5, 1, i), PAGE) for i in range(12)]
    schema = "page_id long, url string, status_code int, fetched_at timestamp_ntz, html string"
    spark.createDataFrame(rows, schema).write.parquet(f"{root}/listing_pages.parquet")
    return root


def _python_steps(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"\b(BatchEvalPython|ArrowEvalPython|MapInPandas|MapInArrow)\b", plan.split("Initial Plan")[0])


def test_cards_per_page_parses_row_by_row(spark, tables):
    assert _python_steps(reports.cards_per_page(spark, tables)) == ["BatchEvalPython"]


def test_page_changes_parse_row_by_row(spark, tables):
    assert _python_steps(reports.result_page_changes(spark, tables)) == ["BatchEvalPython"]


@pytest.mark.parametrize(("report", "rows"), [("bronze_listings_load", 12), ("listing_layers_refresh", 1)])
def test_stored_layers_parse_without_large_batches(spark, tables, monkeypatch, report, rows):
    def refuse(*_args, **_options):
        raise AssertionError("whole Arrow batches of pages would be held in Python")

    monkeypatch.setattr(type(spark.range(0)), "mapInPandas", refuse)
    assert getattr(reports, report)(spark, tables).count() == rows
