"""A hand-worked listing history through silver and gold.

Seven raw rows over two days: a listing seen twice (A), rows without an id,
a 2.5 bathroom count, a 10+ bedroom count, zero and missing land sizes.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from listingkit.operators import clean, metrics, radius
from listingkit.schemas import BRONZE_SCHEMA

D1, D2 = dt.date(2024, 5, 1), dt.date(2024, 5, 2)
NOW = "2024-05-03 00:00:00"


def _row(day, pos, sku, price, category, subs, bed, bath, bsize, lsize, geo):
    return (price, category, subs, "2015", "Yes", bed, bath, bsize, lsize, "Oak & Pine", sku, geo, "false", day, 1 if day == D1 else 2, pos)


ROWS = [
    _row(D1, 0, "A", "5000000", "house", ["house", "detached"], "3", "2", "100", "200", [14.6, 121.0]),
    _row(D1, 1, "B", "3000000", "house", ["house", "townhouse"], "2", "2.5", "60", "0", [14.0, 121.0]),
    _row(D1, 2, "C", "N/A", "condo", [], "N/A", "1", "40", "N/A", [14.6, 121.5]),
    _row(D2, 0, "A", "5500000", "house", ["house", "detached"], "3", "2", "100", "200", [14.6, 121.0]),
    _row(D2, 1, "D", "10000000", "house", ["villa", "villa"], "10+", "4", "250", "400", [10.3, 123.9]),
    _row(D2, 2, "N/A", "2000000", "N/A", ["lot"], "N/A", "N/A", "N/A", "62.5", None),
    _row(D2, 3, "N/A", "9000000", "land", ["lot"], "N/A", "N/A", "N/A", "900", [14.6, 121.0]),
]


@pytest.fixture(scope="module")
def silver(spark):
    bronze = spark.createDataFrame(ROWS, BRONZE_SCHEMA)
    return clean.build_silver(bronze, NOW).cache()


def test_silver_rows(silver):
    got = {r.sku: r for r in silver.collect()}
    assert sorted(got) == ["A", "B", "C", "D", "N/A"]
    assert [got[s]["index"] for s in ["A", "B", "C", "D", "N/A"]] == [0, 1, 2, 4, 5]
    assert got["A"].price == 5000000.0 and got["B"].bathrooms == 2 and got["D"].bedrooms is None
    assert got["C"].price is None and got["C"].bedrooms is None
    assert got["N/A"].latitude is None and got["N/A"].land_sizes == 62.5
    assert got["A"].time_of_processing == dt.datetime(2024, 5, 3)


def test_gold_metrics(silver):
    rows = {r.sku: r for r in metrics.price_metrics(silver, NOW).collect()}
    expect = {
        "A": (5000000, 200, 25000, 50000),
        "B": (4000000, 100, None, 50000),
        "C": (4000000, 100, None, None),
        "D": (6000000, 200, 25000, 40000),
        "N/A": (5000000, 165.625, 32000, None),
    }
    for sku, (rp, rl, ppl, ppb) in expect.items():
        r = rows[sku]
        assert r.run_avg_price == pytest.approx(rp)
        assert r.run_avg_land_size == pytest.approx(rl)
        assert r.price_per_land_size == (pytest.approx(ppl) if ppl is not None else None)
        assert r.price_per_bldg_size == (pytest.approx(ppb) if ppb is not None else None)


def test_counts(silver):
    cats = {r.category: r["count"] for r in metrics.category_counts(silver, NOW).collect()}
    assert cats == {"house": 3, "condo": 1, "N/A": 1}
    subs = {r.subcategory: r["count"] for r in metrics.subcategory_counts(silver, NOW).collect()}
    assert subs == {"house": 2, "villa": 2, "detached": 1, "townhouse": 1, "lot": 1}


def test_distances_and_radius(silver):
    km = {r.sku: r.distance_km for r in radius.with_distance(silver, 14.6, 121.0).collect()}
    assert km["A"] == 0.0
    assert km["B"] == pytest.approx(66.717, abs=1e-3)
    assert km["C"] == pytest.approx(53.802, abs=1e-3)
    assert km["D"] == pytest.approx(572.462, abs=1e-3)
    assert km["N/A"] is None
    assert radius.avg_price_within_radius(silver, 14.6, 121.0).first()[0] == pytest.approx(4000000)
    assert radius.avg_price_within_radius(silver, 0.0, 0.0).first()[0] is None


def test_centre_must_be_in_range(silver):
    with pytest.raises(ValueError):
        radius.avg_price_within_radius(silver, 123.123, 456.456)


def test_running_average_waits_for_first_value(spark):
    bronze = spark.createDataFrame([_row(D1, i, f"S{i}", p, "house", [], "1", "1", "1", "1", None) for i, p in enumerate(["N/A", "N/A", "10", "20"])], BRONZE_SCHEMA)
    rows = metrics.price_metrics(clean.build_silver(bronze, NOW), NOW).orderBy("index").collect()
    assert [r.run_avg_price for r in rows] == [None, None, 10.0, 15.0]


def test_dedup_is_idempotent(silver):
    again = clean.dedup_by_sku(silver)
    assert again.exceptAll(silver).count() == 0 and silver.exceptAll(again).count() == 0


def test_notebook_profile(spark):
    bronze = spark.createDataFrame(ROWS, BRONZE_SCHEMA)
    rows = {r.sku: r for r in clean.build_silver_notebook(bronze, "2024-06-01", NOW).collect()}
    assert rows["A"].price == 5000000 and rows["B"].bathrooms == "2.5" and rows["N/A"].land_sizes == 62
    assert rows["A"].date_ingested == dt.date(2024, 6, 1) and rows["A"].geo_points == [14.6, 121.0]
    assert "latitude" not in clean.build_silver_notebook(bronze, "2024-06-01", NOW).columns


def test_search_point_checks(spark):
    from listingkit.operators.quality import search_point_check

    # Made-up centres covering each check in order.
    rows = [
        (1, 15.0, 123.0, None),
        (2, None, 123.0, 5.0),
        (3, float("nan"), 123.0, 5.0),
        (4, 95.0, 123.0, 5.0),
        (5, 15.0, 483.0, 5.0),
        (6, 15.0, 123.0, 0.0),
        (7, 15.0, 123.0, -2.0),
        (8, 15.0, 123.0, float("nan")),
        (9, 95.0, 123.0, -1.0),
    ]
    pts = spark.createDataFrame(rows, "point_id long, latitude double, longitude double, radius_km double")
    got = {r.point_id: (r.valid, r.reason, r.radius_km) for r in search_point_check(pts).collect()}
    assert got[1] == (True, None, 100.0)
    assert [got[i][1] for i in range(2, 10)] == [
        "missing_centre",
        "missing_centre",
        "centre_out_of_range",
        "centre_out_of_range",
        "bad_radius",
        "bad_radius",
        "bad_radius",
        "centre_out_of_range",
    ]


def test_year_built_decades_edges(spark):
    from listingkit.operators.market import year_built_decades

    # Made-up listings: padded years, short or lettered years, N/A and empty text.
    rows = [(" 1995 ", 10.0), ("1990", float("nan")), ("199", 5.0), ("19a5", 5.0), ("N/A", None), ("", 1.0), ("2001", 3.0)]
    silver = spark.createDataFrame(rows, "year_built string, price double")
    got = {r.decade: (r.listings, r.priced, r.avg_price) for r in year_built_decades(silver).collect()}
    assert got == {1990: (2, 1, 10.0), 2000: (1, 1, 3.0), None: (4, 3, 11.0 / 3)}


def test_new_development_share_edges(spark):
    from listingkit.operators.market import furnished_share_by_category, new_development_share

    # Made-up listings: padded and mixed-case flags, other words, and a NULL category.
    rows = [("house", " TRUE ", "Yes"), ("house", "True", "No"), ("house", "yes", "Yes"), ("house", "", "Yes"), (None, "true", "N/A")]
    silver = spark.createDataFrame(rows, "category string, new_development string, furnished string")
    got = {r.category: (r.listings, r.new_listings, r.share) for r in new_development_share(silver).collect()}
    assert got == {"house": (4, 2, 0.5), None: (1, 1, 1.0)}
    shares = {(r.category, r.furnished): (r.listings, r.share) for r in furnished_share_by_category(silver).collect()}
    assert shares == {("house", "Yes"): (3, 0.75), ("house", "No"): (1, 0.25), (None, "N/A"): (1, 1.0)}
