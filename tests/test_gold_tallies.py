"""Counts and mean price from one pass equal those of the separate reports."""

from __future__ import annotations

import pytest

from listingkit.operators.metrics import category_counts, price_metrics, subcategory_counts
from listingkit.operators.radius import avg_price_within_radius
from listingkit.plans.gold import GoldPaths, gold_job
from listingkit.schemas import SILVER_SCHEMA

NOW = "2025-01-01 00:00:00"


def _silver(spark):
    """Made-up listings with NULL and repeated labels, NULL and empty lists, odd prices and places."""
    odd = [
        ("House", ["a", "a", None], 10.0, 15.0, 121.0),
        ("House", [], 20.0, 15.1, 121.0),
        (None, None, None, 15.0, 121.1),
        ("near", ["near"], 90.0, 40.0, 10.0),
        ("", ["House"], 30.0, None, 121.0),
        ("house", ["category"], 33.0, 15.0, 121.0),
    ]
    names = ["category", "subcategory", "price", "latitude", "longitude"]
    rows = [dict(zip(names, row), index=i, sku=str(i)) for i, row in enumerate(odd)]
    return spark.createDataFrame([tuple(row.get(f.name) for f in SILVER_SCHEMA) for row in rows], SILVER_SCHEMA)


@pytest.mark.parametrize("radius_km", [100.0, 0.0])
@pytest.mark.parametrize("source", ["odd", "empty", "stored"])
def test_gold_job_equals_separate_reports(spark, sf0001, scratch, source, radius_km):
    stored = f"{sf0001}/silver_listings.parquet"
    if source != "stored":
        stored = f"{scratch}/silver"
        _silver(spark).limit(0 if source == "empty" else 100).write.parquet(stored)
    silver, paths = spark.read.parquet(stored), GoldPaths.under(f"{scratch}/gold")
    average = gold_job(spark, stored, paths, 15.0, 121.0, radius_km, NOW)
    want = avg_price_within_radius(silver, 15.0, 121.0, radius_km)
    assert average.schema == want.schema and average.count() == 1
    assert average.first().AveragePrice == pytest.approx(want.first().AveragePrice, nan_ok=True)
    for path, want in [
        (paths.metrics, price_metrics(silver, NOW)),
        (paths.category_counts, category_counts(silver, NOW)),
        (paths.subcategory_counts, subcategory_counts(silver, NOW)),
    ]:
        found = spark.read.parquet(path)
        assert found.columns == want.columns and found.dtypes == want.dtypes
        assert found.exceptAll(want).count() == want.exceptAll(found).count() == 0
