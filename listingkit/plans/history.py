"""A stored price history that later days extend without rewriting closed spells.

Layout under the history root:

* ``closed/day=<D>`` - spells that ended because day D brought a new price;
  written once per day and never touched again;
* ``open/day=<D>``   - every listing's current (open) spell as of day D.

Extending by day D reads the latest open snapshot *before* D, closes the
spells whose price changed, and writes both folders for D with overwrite, so
a rerun of D (or a restart after a failure) replaces only D's own output.
Days are applied in date order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingkit.operators.clean import date_value
from listingkit.operators.history import day_prices, sku_price_history
from listingkit.plans.storage import path_exists

SPELL_COLUMNS = ["sku", "valid_from", "last_seen", "price", "valid_to"]


def _day_folder(root: str, part: str, day) -> str:
    return f"{root.rstrip('/')}/{part}/day={day}"


def initialise_price_history(bronze: DataFrame, root: str, day) -> None:
    """Store the spells of all bronze rows up to ``day`` as the starting history."""
    spells = sku_price_history(bronze.where(F.col("date_ingested") <= date_value(day))).cache()
    try:
        spells.where(F.col("valid_to").isNotNull()).select(*SPELL_COLUMNS).write.mode("overwrite").parquet(
            _day_folder(root, "closed", day)
        )
        spells.where(F.col("valid_to").isNull()).select("sku", "valid_from", "last_seen", "price").write.mode(
            "overwrite"
        ).parquet(_day_folder(root, "open", day))
    finally:
        spells.unpersist()


def _open_before(spark: SparkSession, root: str, day) -> DataFrame | None:
    folder = f"{root.rstrip('/')}/open"
    if not path_exists(spark, folder):
        return None
    snapshots = spark.read.parquet(folder).where(F.col("day") < date_value(day))
    latest = snapshots.agg(F.max("day")).scalar()
    return snapshots.where(F.col("day") == latest).drop("day")


def extend_price_history(spark: SparkSession, root: str, bronze: DataFrame, day) -> None:
    """Apply day ``day`` of bronze to the stored history.

    A listing whose day price equals its open spell's price extends that
    spell; a different price closes the open spell (``valid_to`` = day - 1,
    appended to the closed spells) and opens a new one; a listing without a
    day price that day is carried over unchanged.
    """
    d = date_value(day)
    today = day_prices(bronze.where(F.col("date_ingested") == d)).select("sku", F.col("price").alias("today"))
    before = _open_before(spark, root, day)
    if before is None:
        before = spark.createDataFrame([], "sku string, valid_from date, last_seen date, price double")
    merged = before.join(today, "sku", "full_outer")
    changed = F.col("price").isNotNull() & F.col("today").isNotNull() & (F.col("price") != F.col("today"))
    closed = merged.where(changed).select(
        "sku", "valid_from", "last_seen", "price", F.date_sub(d, 1).alias("valid_to")
    )
    still_open = merged.select(
        "sku",
        F.when(F.col("price").isNull() | changed, d).otherwise(F.col("valid_from")).alias("valid_from"),
        F.when(F.col("today").isNotNull(), d).otherwise(F.col("last_seen")).alias("last_seen"),
        F.coalesce(F.col("today"), F.col("price")).alias("price"),
    )
    closed.write.mode("overwrite").parquet(_day_folder(root, "closed", day))
    still_open.write.mode("overwrite").parquet(_day_folder(root, "open", day))


def read_price_history(spark: SparkSession, root: str) -> DataFrame:
    """All spells: the closed ones and the latest open snapshot (``valid_to`` NULL)."""
    closed = spark.read.parquet(f"{root.rstrip('/')}/closed").drop("day")
    snapshots = spark.read.parquet(f"{root.rstrip('/')}/open")
    latest = snapshots.agg(F.max("day")).scalar()
    open_spells = snapshots.where(F.col("day") == latest).drop("day").withColumn("valid_to", F.lit(None).cast("date"))
    return closed.select(*SPELL_COLUMNS).unionByName(open_spells.select(*SPELL_COLUMNS))
