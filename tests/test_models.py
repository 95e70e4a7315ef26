"""Learned models measured on listings held out of training."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from listingkit.operators import models


@pytest.fixture(scope="module")
def silver(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/silver_listings.parquet").cache()


def test_price_model_beats_the_mean_on_held_out_listings(silver):
    scored = models.price_model(silver, num_trees=20)
    assert scored.count() == silver.count()
    held = scored.where("held_out AND price > 0 AND NOT isnan(price) AND price < 'Infinity'").select(
        F.log("price").alias("y"), F.log("predicted_price").alias("p")
    )
    mean = held.agg(F.avg("y")).first()[0]
    sse, sst = held.agg(F.sum((F.col("y") - F.col("p")) ** 2), F.sum((F.col("y") - F.lit(mean)) ** 2)).first()
    r2 = 1 - sse / sst
    # Clearly better than predicting the mean log price (measured about 0.26 at this scale).
    assert r2 > 0.15, r2


def test_category_model_beats_the_majority_on_held_out_listings(silver):
    scored = models.category_model(silver, num_trees=20)
    assert scored.count() == silver.count()
    held = scored.where("held_out AND category <> 'N/A'").withColumn("category", F.lower(F.trim("category")))
    accuracy = held.agg(F.avg((F.col("category") == F.col("predicted_category")).cast("double"))).first()[0]
    majority = held.groupBy("category").count().agg(F.max("count")).first()[0] / held.count()
    assert accuracy > majority + 0.2, (accuracy, majority)
    filled = scored.where("category = 'N/A'")
    assert filled.where(F.col("filled_category") == "N/A").count() == 0


def test_anomalies_are_far_from_their_peers(silver):
    out = models.price_anomaly_model(silver).cache()
    flagged = out.where("is_anomaly").collect()
    for r in flagged:
        assert r.peers >= 5 and (r.ratio > 3 or r.ratio < 1 / 3)
    assert out.where("NOT is_anomaly AND (ratio > 3 OR ratio < 1.0 / 3)").count() == 0
    assert out.where("typical_price_per_sqm is null").count() == 0


def test_thin_cells_take_their_peers_from_a_wider_area(spark):
    schema = "index long, sku string, category string, price double, building_sizes double, latitude double, longitude double"
    near = [(i, f"a{i}", "House", 100.0, 1.0, 14.51, 121.01) for i in range(5)]
    thin = [(5, "b", " house", 1000.0, 1.0, 14.71, 121.01), (6, "c", "HOUSE", 100.0, 1.0, -30.0, 20.0)]
    out = models.price_anomaly_model(spark.createDataFrame(near + thin, schema)).collect()
    found = {r.sku: (r.typical_price_per_sqm, r.peers, r.is_anomaly) for r in out}
    assert found["a0"] == (100.0, 5, False)
    assert found["b"] == (100.0, 6, True)
    assert found["c"] == (100.0, 7, False)


def test_clusters_assign_nearest_centre(silver):
    out = models.listing_geo_clusters(silver, k=6).cache()
    assert out.select("cluster").distinct().count() == 6
    centres = {r.cluster: (r.centre_latitude, r.centre_longitude) for r in out.select("cluster", "centre_latitude", "centre_longitude").distinct().collect()}
    assert len(centres) == 6
    rows = out.select("latitude", "longitude", "cluster").collect()

    def dist2(lat, lon, c):
        """Grows with the great-circle distance."""
        a, b = math.radians(lat), math.radians(c[0])
        return math.sin((a - b) / 2) ** 2 + math.cos(a) * math.cos(b) * math.sin(math.radians(lon - c[1]) / 2) ** 2

    # Most listings sit with the centre closest to them (centres are member means).
    nearest = sum(1 for r in rows if min(centres, key=lambda k: dist2(r.latitude, r.longitude, centres[k])) == r.cluster)
    assert nearest / len(rows) > 0.95


def test_no_label_is_dropped(spark):
    labels = spark.range(300).selectExpr("transform(sequence(0, 999), i -> concat(id, '-', i)) as f_labels")
    assert len(models._label_counts().fit(labels).vocabulary) == 300_000
