"""The daily run, merges that stopped half-way, the silver audit and the property table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from listingkit.operators.audit import audit_silver
from listingkit.operators.clean import build_silver
from listingkit.operators.properties import property_master
from listingkit.plans import silver as silver_plans
from listingkit.plans.bronze import create_day_partitioned_bronze, read_day_partitioned_bronze
from listingkit.plans.daily import run_day
from listingkit.plans.refresh import LayerPaths
from listingkit.schemas import BRONZE_SCHEMA
from listingkit.sources.layers import read_bronze, read_silver, write_layer
from listingkit.sources.pages import scan_pages

NOW = "2026-09-02 00:00:00"


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _cards(spark, *cards):
    """Made-up bronze rows; what a card leaves out is absent."""
    absent = {f.name: "N/A" for f in BRONZE_SCHEMA.fields if f.dataType.simpleString() == "string"}
    base = absent | {"subcategory": [], "geo_point": None, "date_ingested": dt.date(2026, 3, 2), "page_id": 1, "pos": 0}
    return spark.createDataFrame([tuple((base | c)[f.name] for f in BRONZE_SCHEMA.fields) for c in cards], BRONZE_SCHEMA)


def test_daily_run_twice_gives_the_same_tables(spark, sf0001, scratch):
    paths = LayerPaths.under(scratch)
    bronze = read_bronze(spark, f"{sf0001}/bronze_listings.parquet")
    silver = read_silver(spark, f"{sf0001}/silver_listings.parquet")
    create_day_partitioned_bronze(bronze, paths.bronze)
    write_layer(silver, paths.silver)
    pages = scan_pages(spark, f"{sf0001}/listing_pages.parquet", extra=("fetched_at",))
    day = pages.agg(F.max(F.to_date("fetched_at"))).first()[0]

    rows = sorted(map(repr, run_day(spark, pages, paths, now=NOW).collect()))
    stored = read_day_partitioned_bronze(spark, paths.bronze)
    assert _same(stored.where(F.col("date_ingested") != day), bronze.where(F.col("date_ingested") != day))
    merged = read_silver(spark, paths.silver)
    assert silver.exceptAll(merged).count() == 0
    new = {r.sku for r in stored.where(F.col("date_ingested") == day).select("sku").collect()}
    assert {r.sku for r in merged.collect()} == {r.sku for r in silver.collect()} | new
    failed = pages.where((F.to_date("fetched_at") == day) & ~F.col("status_code").eqNullSafe(200))
    assert spark.read.parquet(paths.failed_pages).count() == failed.count()

    assert sorted(map(repr, run_day(spark, pages, paths, day, NOW).collect())) == rows


def test_merge_finishes_a_half_published_one(spark, scratch, monkeypatch):
    day = dt.date(2026, 3, 3)
    old = _cards(spark, {"sku": "a"})
    bronze = old.union(_cards(spark, *({"sku": s, "date_ingested": day, "pos": i} for i, s in enumerate("abcd"))))
    for name in ("whole", "stopped"):
        write_layer(build_silver(old, NOW), f"{scratch}/{name}")
    silver_plans.merge_silver_day(spark, f"{scratch}/whole", bronze, day, NOW)

    def publish_one_row_and_stop(spark, silver_path, additions):
        spark.read.parquet(additions).where("sku = 'd'").write.mode("append").parquet(silver_path)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(silver_plans, "_append_missing", publish_one_row_and_stop)
        try:
            silver_plans.merge_silver_day(spark, f"{scratch}/stopped", bronze, day, NOW)
        except RuntimeError:
            pass
    for _ in range(2):
        silver_plans.merge_silver_day(spark, f"{scratch}/stopped", bronze, day, NOW)
        assert _same(read_silver(spark, f"{scratch}/stopped"), read_silver(spark, f"{scratch}/whole"))


def test_audit_names_what_differs(spark):
    bronze = _cards(spark, *({"sku": s, "price": "NaN", "pos": i} for i, s in enumerate(["same", "gone", "twice", "other"])))
    built = build_silver(bronze, NOW)
    assert audit_silver(built, bronze).count() == 0
    other = F.col("sku") == "other"
    stored = (
        built.where("sku != 'gone'")
        .union(built.where("sku = 'twice'"))
        .union(built.where("sku = 'same'").withColumn("sku", F.lit("new")))
        .withColumns({"price": F.when(other, 1.0).otherwise(F.col("price")), "bedrooms": F.when(other, 2)})
    )
    found = {r.sku: (r.status, r.changed_columns) for r in audit_silver(stored, bronze).collect()}
    assert found == {
        "gone": ("missing", None),
        "twice": ("repeated", None),
        "new": ("extra", None),
        "other": ("changed", ["bedrooms", "price"]),
    }


def test_property_keeps_latest_known_values(spark):
    later = dt.date(2026, 4, 1)
    bronze = _cards(
        spark,
        {"sku": "b", "geo_point": [14.5, 121.0], "price": "100", "category": "house", "bedrooms": "3"},
        {"sku": "a", "geo_point": [14.5, 121.0], "price": "0", "category": " ", "bedrooms": "2.5", "date_ingested": later},
        {"sku": "c", "geo_point": [0.0, 0.0], "price": "5", "pos": 7},
        {"sku": "c", "price": "6", "pos": 8},
        {"sku": "N/A", "price": "9"},
    )
    found = {r.property_id: r for r in property_master(bronze.union(bronze)).collect()}
    assert set(found) == {"a", "c"}
    a, c = found["a"], found["c"]
    assert (a.skus, a.first_seen, a.last_seen) == (2, dt.date(2026, 3, 2), later)
    assert (a.category, a.price, a.bedrooms, a.latitude, a.longitude) == ("house", 100.0, 2, 14.5, 121.0)
    assert (c.skus, c.price, c.category, c.latitude) == (1, 6.0, None, None)
