"""Search centres meet few listings beyond those they ask for, also in and beside dense places."""

from __future__ import annotations

import random

from listingkit.operators import search


def _city(spark):
    # Made-up listings: 6000 within about a kilometre.
    rng = random.Random(2)
    rows = [(i, 15.0 + rng.random() / 100, 123.0 + rng.random() / 100) for i in range(6000)]
    return spark.createDataFrame(rows, "index long, latitude double, longitude double")


def test_nearest_listings_meet_few_others(spark):
    city = _city(spark)
    centres = spark.createDataFrame([(1, 15.005, 123.005), (2, 15.3, 123.3)], "point_id long, latitude double, longitude double")
    radii = search.knn_search_radius(centres, search.cell_summary(city), 5)
    assert {r.point_id: r.radius_km < 0.5 for r in radii.collect()} == {1: True, 2: False}
    # The second centre's circle holds the whole city, but its nearest listings are in one corner.
    met = {r.point_id: r["count"] for r in search.pairs_within(city, radii, ["index"], 5).groupBy("point_id").count().collect()}
    assert 5 <= met[1] < 3000 and 5 <= met[2] < 3000


def test_pairs_carry_what_is_known_of_the_centre(spark):
    centres = [(1, 15.005, 123.005, 0.3, "a"), (2, 15.0, 123.0, 50.0, None)]
    points = spark.createDataFrame(centres, "point_id long, latitude double, longitude double, radius_km double, label string")
    city = _city(spark)
    got = search.pairs_within(city, points, ["index"])
    assert set(got.columns) == {"point_id", "radius_km", "label", "index", "distance_km"}
    found = {(r.point_id, r.label, r["index"]) for r in got.collect()}
    near = {p: search.great_circle_km("latitude", "longitude", lat, lon) <= km for p, lat, lon, km, _ in centres}
    assert found == {(p, label, r["index"]) for p, *_, label in centres for r in city.where(near[p]).collect()}
    assert 0 < sum(p == 1 for p, _, _ in found) < 6000
