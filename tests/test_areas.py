"""Listings inside drawn areas, against testing every listing with every area."""

from __future__ import annotations

import random

from listingkit.operators.areas import listings_by_area


def _inside(corners, lat, lon):
    """Ray casting in plain Python; points on an edge count as inside."""
    odd = False
    for (y1, x1), (y2, x2) in zip(corners, corners[1:] + corners[:1]):
        side = (x2 - x1) * (lat - y1) - (lon - x1) * (y2 - y1)
        if abs(side) < 1e-12 and min(y1, y2) <= lat <= max(y1, y2) and min(x1, x2) <= lon <= max(x1, x2):
            return True
        if (y1 > lat) != (y2 > lat) and lon < x1 + (lat - y1) * (x2 - x1) / (y2 - y1):
            odd = not odd
    return odd


def test_listings_by_area_against_every_pair(spark):
    rng = random.Random(3)
    areas = {
        1: [(0.0, 0.0), (0.0, 10.0), (10.0, 10.0), (10.0, 0.0)],
        2: [(12.0, 5.0), (-2.0, 9.0), (4.0, 5.0), (-2.0, 1.0)],  # dented
        3: [(-5.0, 175.0), (5.0, 175.0), (5.0, 186.0), (-5.0, 186.0)],  # beyond 180°
        4: [(-3.0, -184.0), (3.0, -184.0), (0.0, -176.0)],  # beyond -180°
        5: [(0.5, 0.5), (0.5, 0.5), (0.51, 0.5), (0.5, 0.51)],  # small, one corner twice
        6: [(80.0, -170.0), (95.0, 0.0), (80.0, 170.0)],
        7: [(50.0, 50.0), (51.0, 50.0), (51.0, 51.0)],  # empty
        8: [(-90.0, -180.0), (90.0, -180.0), (90.0, 179.0), (-90.0, 179.0)],  # nearly everything
        9: [],
    }
    areas |= {10 + k: corners[k:] + corners[:k] for k, corners in enumerate([areas[2]] * 4)}
    areas[20] = areas[2][::-1]
    points = [(rng.uniform(-3, 13), rng.uniform(-3, 13)) for _ in range(1500)]
    points += [(rng.uniform(-6, 6), rng.choice([-1, 1]) * rng.uniform(173, 180)) for _ in range(500)]
    points += [(rng.uniform(0.49, 0.52), rng.uniform(0.49, 0.52)) for _ in range(200)]
    points += [(rng.uniform(78, 90), rng.uniform(-180, 180)) for _ in range(200)]
    # Corners, edges, both ends of the 180° meridian and the poles.
    points += [(0.0, 0.0), (10.0, 10.0), (0.0, 5.0), (5.0, 10.0), (12.0, 5.0), (0.0, 180.0), (0.0, -180.0), (90.0, 0.0), (-90.0, 3.0)]
    listings = [(rng.choice([None, float("nan"), 10.0, 30.0]), *point) for point in points]
    impossible = [(5.0, None, 1.0), (5.0, 1.0, float("nan")), (5.0, 95.0, 0.0), (5.0, 1.0, 365.0)]
    df = spark.createDataFrame(listings + impossible, "price double, latitude double, longitude double")
    schema = "area_id int, corners array<struct<latitude: double, longitude: double>>"
    got = {r.area_id: r for r in listings_by_area(df, spark.createDataFrame(list(areas.items()), schema)).collect()}
    assert set(got) == set(areas)
    for area, corners in areas.items():
        found = [p for p, lat, lon in listings if any(_inside(corners, lat, lon + turn) for turn in (-360, 0, 360))]
        prices = [p for p in found if p is not None and p == p]
        assert (got[area].listings, got[area].priced) == (len(found), len(prices)), area
        assert got[area].avg_price == (sum(prices) / len(prices) if prices else None)
    assert got[7].listings == got[9].listings == 0 < got[5].listings


def test_no_areas_or_no_listings(spark):
    areas = "area_id int, corners array<struct<latitude: double, longitude: double>>"
    listings = "price double, latitude double, longitude double"
    square = [(1, [(0.0, 0.0), (0.0, 1.0), (1.0, 1.0)])]
    one = spark.createDataFrame([(1.0, 0.5, 0.6)], listings)
    assert listings_by_area(one, spark.createDataFrame([], areas)).collect() == []
    empty = listings_by_area(spark.createDataFrame([], listings), spark.createDataFrame(square, areas))
    assert [tuple(r) for r in empty.collect()] == [(1, 0, 0, None)]
