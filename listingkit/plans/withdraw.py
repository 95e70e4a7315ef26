"""Taking a bad scrape day back out of stored bronze, silver and gold.

The layers live in a :class:`~listingkit.plans.versions.LayerStore`, with
bronze and silver split by day.  Withdrawing a day leaves out its parts, adds
what takes the place of its silver rows and rebuilds gold.  One commit
publishes all of it, and ``store.restore`` brings the day back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingkit.operators.clean import keep_first_per_key, type_listings
from listingkit.operators.metrics import category_counts, price_metrics, subcategory_counts
from listingkit.plans.bronze import date_text
from listingkit.plans.gold import _fixed_now
from listingkit.plans.versions import LayerStore, Part, Version
from listingkit.schemas import BRONZE_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA

GOLD = {
    "gold_price_metrics": price_metrics,
    "gold_category_counts": category_counts,
    "gold_subcategory_counts": subcategory_counts,
}


def _gold_parts(store: LayerStore, silver: DataFrame, now) -> dict[str, list[Part]]:
    return {table: store.write(build(silver, now), table) for table, build in GOLD.items()}


def create_layers(spark: SparkSession, root: str, bronze: DataFrame, silver: DataFrame, now=None) -> LayerStore:
    """A new store with bronze and silver by day, and the gold tables of that silver."""
    store = LayerStore(spark, root)
    now = now if now is not None else _fixed_now(silver)
    parts = {"bronze": store.write(bronze, "bronze", "date_ingested"), "silver": store.write(silver, "silver", "date_ingested")}
    stored = store.read("silver", SILVER_SCHEMA, Version(0, tuple(parts["silver"])))
    store.commit(store.version(), parts | _gold_parts(store, stored, now))
    return store


def next_sightings(gone: DataFrame, bronze: DataFrame, now) -> DataFrame:
    """What takes the place of silver rows: their SKUs' earliest rows in ``bronze``, typed, under the old index."""
    wanted = gone.select("sku", "index")
    seen = bronze.join(wanted.select("sku"), "sku", "left_semi")
    first = keep_first_per_key(seen, "sku", ["date_ingested", "page_id", "pos"])
    return type_listings(first.join(wanted, "sku"), now).select(*SILVER_COLUMNS)


def withdraw_day(store: LayerStore, day=None, now=None) -> Version:
    """Take ``day`` (silver's latest when None) out of all layers, as if it had never been loaded.

    Silver rows of that day give way to their SKU's earliest remaining bronze
    row, or go if there is none; all other silver rows stay as they are.  Only
    the day's silver rows are replaced, and no other part is rewritten but for
    gold.  Readers see either all old tables or all new ones.  After a stop the
    run is simply started again.  If nothing of the day is stored, nothing
    changes, and the current version is returned.
    """
    spark, base = store.spark, store.version()
    silver = store.read("silver", SILVER_SCHEMA, base)
    if day is None:
        day = silver.agg(F.max("date_ingested")).first()[0]
    if day is None:
        return base
    day = date_text(day)
    kept = {table: [p for p in base.of(table) if p.key != day] for table in ("bronze", "silver")}
    if all(len(parts) == len(base.of(table)) for table, parts in kept.items()):
        return base
    now = now if now is not None else _fixed_now(silver)
    remaining = Version(base.number, tuple(kept["bronze"]))
    replacing = next_sightings(
        store.read("silver", SILVER_SCHEMA, base, [day]), store.read("bronze", BRONZE_SCHEMA, remaining), now
    )
    kept["silver"] += store.write(replacing, "silver", "date_ingested")
    new_silver = store.read("silver", SILVER_SCHEMA, Version(base.number, tuple(kept["silver"])))
    return store.commit(base, kept | _gold_parts(store, new_silver, now))
