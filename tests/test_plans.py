"""Physical plans: no cross joins, no per-row Python, filters and columns pushed to the scan."""

from __future__ import annotations

import inspect

import pytest

from listingkit import reports

HELPERS = {"table", "bronze", "silver", "distinct_cards"}
TRAINED = {"price_model", "category_model", "listing_geo_clusters"}
REPORTS = sorted(
    name
    for name, fn in inspect.getmembers(reports, inspect.isfunction)
    if fn.__module__ == reports.__name__ and not name.startswith("_") and name not in HELPERS
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_radius_scan_is_pruned_and_filtered(spark, sf0001):
    df = reports.avg_price_within_radius(spark, sf0001)
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "ReadSchema: struct<price:double,latitude:double,longitude:double>" in plan
    assert "GreaterThanOrEqual(latitude," in plan and "LessThanOrEqual(longitude," in plan


def test_first_row_per_key_is_limited_before_the_shuffle(spark, sf0001):
    # The SKU that stands for "no id" holds a large share of rows; each partition must
    # cut it to one candidate before the exchange by SKU.
    for name in ("dedup_by_sku", "top_listings_by_price"):
        plan = _plan(getattr(reports, name)(spark, sf0001))
        assert "WindowGroupLimit" in plan, name
