"""The silver table kept by a stream: one stored row per SKU, in buckets of SKUs.

The table is a :class:`~listingkit.plans.versions.LayerStore` split by a hash of
the SKU.  A batch reads the buckets that its SKUs fall into and rewrites those
in which a row changes.  A listing is seen on many days and only its earliest
sighting counts, so most batches change few rows.  The stored table itself says
what was seen before; the stream keeps no state of its own.

Each version also names the stream's batch that made it.  A batch that is
delivered again after a stop is recognised by that and changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listingkit.plans.versions import LayerStore, Part, Version

SILVER = "silver"
# Entries of a version that name no files: how many buckets there are, and the last batch merged.
BUCKETS = "silver_buckets"
BATCH = "silver_batch"


def _noted(version: Version, name: str) -> str | None:
    return next((p.key for p in version.of(name)), None)


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("sku"), F.lit(buckets)).cast("int").alias("bucket")


def merge_first_sightings(
    store: LayerStore,
    first: DataFrame,
    batch: str,
    on_change: Callable[[DataFrame, DataFrame], None] | None = None,
    buckets: int = 32,
) -> Version:
    """Bring each SKU's earliest sighting of a batch into the stored table.

    ``first`` has one row per SKU: ``sku`` and the struct ``best``, whose first
    fields order sightings.  A row takes the place of the stored one if it
    precedes it.  ``on_change(old, new)`` gets the rows that give way and those
    that come in, before they are published; it may run twice for the same
    batch and must then replace what it wrote.  ``buckets`` counts when the table
    is first written and stays as it is from then on.
    """
    base = store.version()
    if _noted(base, BATCH) == batch:
        return base
    buckets = int(_noted(base, BUCKETS) or buckets)
    fields = first.schema["best"].dataType
    schema = T.StructType([T.StructField("bucket", T.IntegerType()), first.schema["sku"], *fields.fields])
    first = first.select(_bucket(buckets), "sku", "best")
    concerned = [str(r.bucket) for r in first.select("bucket").distinct().collect()]
    stored = store.read(SILVER, schema, base, concerned)
    old = stored.select(F.col("sku").alias("old_sku"), F.struct(*fields.names).alias("old"))
    compared = first.join(old, F.col("sku").eqNullSafe(F.col("old_sku")), "left").drop("old_sku")
    changes = compared.where(F.col("old").isNull() | (F.col("best") < F.col("old")))
    # Stored, since all that follows works from these rows.
    found = Version(0, tuple(store.write(changes, "silver_changes")))
    changes = store.read("silver_changes", changes.schema, found)
    if on_change is not None:
        on_change(changes.where("old is not null").select("sku", F.col("old").alias("best")), changes.select("sku", "best"))
    rewritten = {str(r.bucket) for r in changes.select("bucket").distinct().collect()}
    parts = [p for p in base.of(SILVER) if p.key not in rewritten]
    if rewritten:
        gone = changes.select(F.col("sku").alias("new_sku"))
        staying = store.read(SILVER, schema, base, rewritten).join(
            gone, F.col("sku").eqNullSafe(F.col("new_sku")), "left_anti"
        )
        rows = staying.unionByName(changes.select("bucket", "sku", "best.*"))
        parts += store.write(rows.repartition("bucket"), SILVER, "bucket")
    noted = {BUCKETS: [Part(BUCKETS, str(buckets), "")], BATCH: [Part(BATCH, batch, "")]}
    return store.commit(base, {SILVER: parts} | noted)
