"""Reports without exact SQL, checked against brute-force answers on small tables."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F


from listingkit.functions.geo import great_circle_km, valid_coordinates
from listingkit.operators import approx, groups, quality, search


def test_approx_distinct_skus_daily(spark, sf001):
    bronze = spark.read.parquet(f"{sf001}/bronze_listings.parquet")
    est = {r.date_ingested: r.approx_skus for r in approx.approx_distinct_skus_daily(bronze).collect()}
    exact = {
        r.date_ingested: r.n
        for r in bronze.groupBy("date_ingested")
        .agg(F.count_distinct(F.when(~F.col("sku").isin("N/A", ""), F.col("sku"))).alias("n"))
        .collect()
    }
    assert est.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(est[day] - n) <= (3 if n < 60 else 0.05 * n)


def test_approx_price_quantiles_rank_error(spark, sf001):
    silver = spark.read.parquet(f"{sf001}/silver_listings.parquet")
    got = {r.category: r for r in approx.approx_price_quantiles(silver).collect()}
    prices = defaultdict(list)
    for r in silver.select("category", "price").collect():
        if r.price is not None and not math.isnan(r.price):
            prices[r.category].append(r.price)
    assert got.keys() == prices.keys()
    for cat, values in prices.items():
        values.sort()
        n = len(values)
        assert got[cat].priced == n
        for name, q in approx.DECILES.items():
            v = got[cat][name]
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            target = math.ceil(q * n)
            err = max(1, 0.01 * n)
            assert lo - err <= target <= hi + err


def test_approx_top_subdivisions(spark, sf001):
    bronze = spark.read.parquet(f"{sf001}/bronze_listings.parquet")
    got = {r.subdivision_name: r.approx_rows for r in approx.approx_top_subdivisions(bronze).collect()}
    n = bronze.count()
    exact = {r.subdivision_name: r["count"] for r in bronze.groupBy("subdivision_name").count().collect()}
    for name, c in exact.items():
        if c >= 0.01 * n:
            assert name in got
        if c < 0.005 * n:
            assert name not in got
    for name, c in got.items():
        assert abs(c - exact[name]) <= 0.001 * n


def _union_find_groups(bronze_rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    at_point = {}
    for sku, g in bronze_rows:
        if sku in ("N/A", "") or g is None or len(g) != 2:
            continue
        a, b = g
        if a is None or b is None or not math.isfinite(a) or not math.isfinite(b) or (a == 0 and b == 0):
            continue
        key = (a + 0.0, b + 0.0)
        find(sku)
        if key in at_point:
            ra, rb = find(at_point[key]), find(sku)
            if ra != rb:
                parent[ra] = rb
        else:
            at_point[key] = sku
    members = defaultdict(set)
    for sku in list(parent):
        members[find(sku)].add(sku)
    out = {}
    for group in members.values():
        if len(group) >= 2:
            gid = min(group)
            for sku in group:
                out[sku] = (gid, len(group))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_duplicate_listing_groups(spark, data_root, folder):
    bronze = spark.read.parquet(f"{data_root}/{folder}/bronze_listings.parquet")
    got = {r.sku: (r.group_id, r.group_size) for r in groups.duplicate_listing_groups(bronze).collect()}
    assert got == _union_find_groups([(r.sku, r.geo_point) for r in bronze.select("sku", "geo_point").collect()])


def test_connected_components_on_a_chain(spark):
    edges = spark.createDataFrame([(f"n{i:03d}", f"n{i + 1:03d}") for i in range(40)] + [("x", "y")], "src string, dst string")
    labels = {r.node: r.label for r in groups.connected_components(edges).collect()}
    assert {labels[f"n{i:03d}"] for i in range(41)} == {"n000"}
    assert labels["x"] == labels["y"] == "x"


def _brute_pairs(spark, silver, points):
    """All (point, listing) distances, computed the slow way for checking."""
    valid_points = [p for p in points.collect()]
    rows = silver.where(valid_coordinates("latitude", "longitude")).select("index", "latitude", "longitude").collect()
    out = defaultdict(list)
    for p in valid_points:
        d = spark.createDataFrame([(r["index"], r.latitude, r.longitude) for r in rows], "index long, latitude double, longitude double")
        dist = d.select("index", great_circle_km("latitude", "longitude", float(p.latitude), float(p.longitude)).alias("km"))
        out[p.point_id] = sorted((r.km, r["index"]) for r in dist.collect())
    return out


def test_nearest_listings_match_brute_force(spark, sf0001):
    silver = spark.read.parquet(f"{sf0001}/silver_listings.parquet")
    points = spark.read.parquet(f"{sf0001}/search_points.parquet")
    valid = quality.search_point_check(points).where("valid")
    got = defaultdict(list)
    for r in search.nearest_listings(silver, points, k=5).collect():
        got[r.point_id].append((r["rank"], r["index"], r.distance_km))
    brute = _brute_pairs(spark, silver, valid)
    assert set(got) == set(brute)
    for pid, ranked in brute.items():
        want = ranked[:5]
        have = sorted(got[pid])
        assert [rank for rank, _, _ in have] == list(range(1, len(want) + 1))
        for (_, idx, km), (wkm, widx) in zip(have, want):
            assert km == pytest.approx(wkm, abs=1e-3)
            if abs(km - wkm) < 1e-9:
                assert idx == widx


def test_radius_search_needs_no_cross_join(spark, sf001):
    silver = spark.read.parquet(f"{sf001}/silver_listings.parquet")
    points = spark.read.parquet(f"{sf001}/search_points.parquet")
    plan = search.radius_price_by_point(silver, points)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def _km(lat, lon, lat0, lon0):
    a, b, a0, b0 = map(math.radians, (lat, lon, lat0, lon0))
    x = math.sin(a0) * math.sin(a) + math.cos(a0) * math.cos(a) * math.cos(b - b0)
    return 6371.0 * math.acos(max(-1.0, min(1.0, x)))


def test_nearest_listings_far_from_everything(spark):
    # Made-up listings and centres: a cluster, a lone listing across the date line, and
    # centres in an empty ocean, at the date line and near a pole.
    listings = [(i, 15.0 + 0.001 * i, 123.0 + 0.001 * i) for i in range(20)] + [(99, 10.0, -179.99), (98, None, 1.0)]
    silver = spark.createDataFrame(listings, "index long, latitude double, longitude double")
    points = spark.createDataFrame(
        [(1, -45.0, -120.0, None), (2, 10.0, 179.99, None), (3, 89.9, 0.0, None), (4, 15.0, 123.0, None)],
        "point_id long, latitude double, longitude double, radius_km double",
    )
    got = {}
    for r in search.nearest_listings(silver, points, k=25).collect():
        got.setdefault(r.point_id, []).append((r["rank"], r["index"], r.distance_km))
    rows = silver.where(valid_coordinates("latitude", "longitude")).collect()
    for p in points.collect():
        want = sorted((_km(x.latitude, x.longitude, p.latitude, p.longitude), x["index"]) for x in rows)
        have = sorted(got[p.point_id])
        assert len(have) == len(want) == 21
        assert [i for _, i, _ in have] == [i for _, i in want]
    assert sorted(got[2])[0][1] == 99


def test_radius_aggregates_match_brute_force(spark):
    # Made-up listings: a dense cluster, a polar group, a group across the date line and a
    # scatter over the globe; centres with radii from half a kilometre to most of the sphere.
    rng = random.Random(11)
    listings = []
    for i in range(3000):
        kind = i % 4
        if kind == 0:
            lat, lon = 15.85 + rng.gauss(0, 0.2), 123.4 + rng.gauss(0, 0.2)
        elif kind == 1:
            lat, lon = 89.0 + rng.random(), rng.uniform(-180, 180)
        elif kind == 2:
            lat, lon = rng.uniform(-5, 5), rng.choice([-1, 1]) * rng.uniform(179.0, 180.0)
        else:
            lat, lon = rng.uniform(-90, 90), rng.uniform(-180, 180)
        price = None if i % 13 == 0 else float(rng.randint(1, 1000) * 1000)
        listings.append((price, lat, lon))
    silver = spark.createDataFrame(listings, "price double, latitude double, longitude double")
    centres = [
        (1, 15.85, 123.4, 0.5), (2, 15.85, 123.4, 25.0), (3, 15.9, 123.3, 150.0), (4, 89.5, 10.0, 300.0),
        (5, 0.0, 179.9, 200.0), (6, -30.0, -60.0, 1500.0), (7, 10.0, 0.0, 15000.0), (8, 15.85, 123.4, 1999.0),
    ]
    points = spark.createDataFrame(centres, "point_id long, latitude double, longitude double, radius_km double")
    got = {r.point_id: r for r in search.radius_aggregates(silver, points).collect()}
    for pid, lat0, lon0, radius in centres:
        inside = [p for p, la, lo in listings if _km(la, lo, lat0, lon0) <= radius]
        priced = [p for p in inside if p is not None]
        if not inside:
            assert pid not in got
            continue
        assert got[pid].listings == len(inside), pid
        assert got[pid].priced == len(priced), pid
        assert (got[pid].psum or 0.0) == pytest.approx(sum(priced)), pid
