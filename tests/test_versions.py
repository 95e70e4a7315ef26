"""Versioned layers: whole versions only, conflicts, restoring, and withdrawing a day."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from listingkit.operators.clean import build_silver
from listingkit.plans.versions import LayerStore, VersionConflict
from listingkit.plans.withdraw import create_layers, withdraw_day
from listingkit.schemas import BRONZE_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA

NOW = "2026-09-02 00:00:00"


def _ids(store, version=None):
    return sorted(r.id for r in store.read("t", "id long, day string", version).collect())


def test_readers_see_whole_versions_only(spark, scratch):
    store = LayerStore(spark, f"{scratch}/store")
    assert _ids(store) == [] and store.version().number == 0
    rows = spark.range(6).withColumn("day", F.concat(F.lit("d"), F.col("id") % 3))
    first = store.commit(store.version(), {"t": store.write(rows, "t", "day"), "other": store.write(rows, "other")})
    assert _ids(store) == list(range(6)) and sorted(p.key for p in first.of("t")) == ["d0", "d1", "d2"]
    assert sorted(r.id for r in store.read("t", "id long", keys=["d1"]).collect()) == [1, 4]

    # A run that stops before its commit changes nothing for readers.
    more = store.write(spark.range(6, 8).withColumn("day", F.lit("d9")), "t", "day")
    assert _ids(store) == list(range(6))
    second = store.commit(first, {"t": first.of("t") + more})
    assert _ids(store) == list(range(8)) and _ids(store, first) == list(range(6)) and len(second.of("other")) == 1

    # Two runs from the same version: the later one must start again.
    with pytest.raises(VersionConflict):
        store.commit(first, {"t": []})
    assert _ids(store) == list(range(8)) and store.numbers() == [1, 2]
    store.restore(1)
    assert _ids(store) == list(range(6)) and store.numbers() == [1, 2, 3]


def _bronze(spark):
    """Made-up sightings: listings seen on one to three days, one id on every page."""
    rows = []
    for day in range(4):
        for page in range(3):
            for pos in range(6):
                sku = "N/A" if pos == 0 else f"S{(day * 5 + page * 7 + pos * 3) % 17}"
                text = {f.name: "1" for f in BRONZE_SCHEMA.fields if f.dataType.simpleString() == "string"}
                row = text | {"sku": sku, "price": str(100 * day + 10 * page + pos), "subcategory": ["a"], "geo_point": [14.0, 121.0]}
                rows.append(row | {"date_ingested": dt.date(2026, 3, 2 + day), "page_id": page, "pos": pos})
    return spark.createDataFrame([[row[f.name] for f in BRONZE_SCHEMA.fields] for row in rows], BRONZE_SCHEMA)


@pytest.mark.parametrize("day", [None, dt.date(2026, 3, 2), dt.date(2026, 3, 3)])
def test_withdrawing_a_day(spark, scratch, day):
    bronze = _bronze(spark)
    before = {r.sku: r for r in build_silver(bronze, NOW).collect()}
    store = create_layers(spark, f"{scratch}/layers", bronze, build_silver(bronze, NOW), NOW)
    version = withdraw_day(store, day, NOW)
    gone = day or max(r.date_ingested for r in before.values())

    rest = sorted((r for r in bronze.collect() if r.date_ingested != gone), key=lambda r: (r.date_ingested, r.page_id, r.pos))
    first = {}
    for r in rest:
        first.setdefault(r.sku, r)
    want = {}
    for sku, r in before.items():
        if r.date_ingested != gone:
            want[sku] = (r["index"], r.date_ingested, r.price)
        elif sku in first:
            want[sku] = (r["index"], first[sku].date_ingested, float(first[sku].price))
    silver = store.read("silver", SILVER_SCHEMA)
    assert silver.columns == SILVER_COLUMNS
    assert {r.sku: (r["index"], r.date_ingested, r.price) for r in silver.collect()} == want
    assert store.read("bronze", BRONZE_SCHEMA).count() == len(rest)
    assert store.read("gold_price_metrics", SILVER_SCHEMA).count() == len(want)

    # Again: nothing left to do.  Restored: everything as before.
    assert withdraw_day(store, gone, NOW) == version
    store.restore(1)
    assert {r.sku: r for r in store.read("silver", SILVER_SCHEMA).collect()} == before
    assert store.read("bronze", BRONZE_SCHEMA).count() == bronze.count()


def test_withdrawing_from_empty_layers(spark, scratch):
    nothing = spark.createDataFrame([], BRONZE_SCHEMA)
    store = create_layers(spark, f"{scratch}/layers", nothing, build_silver(nothing, NOW), NOW)
    assert withdraw_day(store).number == 1
