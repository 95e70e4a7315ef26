"""Listing history over bronze: daily levels, first sightings, price changes.

Bronze holds one row per card seen per day, so a listing id (SKU) appears
on many days.  SKU texts ``N/A`` and ``''`` mean "no id" and are left out of
per-listing histories; other SKUs compare exactly.  Per-listing windows are
partitioned by SKU and hold one row per day the listing was seen, which is
bounded by the length of the history rather than by the table size.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listingkit.functions.parse import lenient_double, positive_finite
from listingkit.operators.clean import keep_first_per_key
from listingkit.operators.quantiles import exact_quantiles
from listingkit.schemas import NO_SKU_TEXTS


def has_sku(col: str = "sku"):
    return ~F.col(col).isin(*NO_SKU_TEXTS) & F.col(col).isNotNull()


def distinct_cards(bronze: DataFrame) -> DataFrame:
    """One row per (date_ingested, page_id, pos); rows equal in these are copies."""
    return bronze.dropDuplicates(["date_ingested", "page_id", "pos"])


def sku_days(bronze: DataFrame) -> DataFrame:
    """Distinct (sku, date_ingested) pairs of listings with an id."""
    return bronze.where(has_sku()).select("sku", "date_ingested").distinct()


def daily_price_index(bronze: DataFrame) -> DataFrame:
    """Per day: distinct cards, cards with a positive finite price, mean and lower median."""
    cards = distinct_cards(bronze.select("date_ingested", "page_id", "pos", "price")).select(
        "date_ingested", positive_finite(lenient_double("price")).alias("p")
    )
    agg = cards.groupBy("date_ingested").agg(
        F.count(F.lit(1)).alias("cards"), F.count("p").alias("priced"), F.avg("p").alias("avg_price")
    )
    med = exact_quantiles(cards, ["date_ingested"], "p", {"median_price": Fraction(1, 2)}).drop("n")
    return agg.join(med, "date_ingested", "left").select("date_ingested", "cards", "priced", "avg_price", "median_price")


def daily_new_listings(bronze: DataFrame) -> DataFrame:
    """Per day: distinct SKUs seen, SKUs seen for the first time, rows without an id."""
    per_day = bronze.groupBy("date_ingested").agg(
        F.count(F.when(~has_sku(), 1)).alias("no_sku_rows")
    )
    pairs = sku_days(bronze)
    seen = pairs.groupBy("date_ingested").agg(F.count(F.lit(1)).alias("seen_skus"))
    first = pairs.groupBy("sku").agg(F.min("date_ingested").alias("date_ingested"))
    new = first.groupBy("date_ingested").agg(F.count(F.lit(1)).alias("new_skus"))
    out = per_day.join(seen, "date_ingested", "left").join(new, "date_ingested", "left")
    return out.select(
        "date_ingested",
        F.coalesce("seen_skus", F.lit(0)).alias("seen_skus"),
        F.coalesce("new_skus", F.lit(0)).alias("new_skus"),
        "no_sku_rows",
    )


def days_on_market(bronze: DataFrame, active_days: int = 7) -> DataFrame:
    """Per SKU: first and last day seen, days seen, span, and whether still listed."""
    pairs = sku_days(bronze)
    last_day = bronze.agg(F.max("date_ingested")).scalar()
    per = pairs.groupBy("sku").agg(
        F.min("date_ingested").alias("first_seen"),
        F.max("date_ingested").alias("last_seen"),
        F.count(F.lit(1)).cast("int").alias("days_seen"),
    )
    return per.select(
        "sku",
        "first_seen",
        "last_seen",
        "days_seen",
        (F.datediff("last_seen", "first_seen") + 1).cast("int").alias("span_days"),
        (F.col("last_seen") >= F.date_sub(last_day, active_days - 1)).alias("active"),
    )


def relisted_after_gap(bronze: DataFrame, min_gap_days: int = 14) -> DataFrame:
    """Each time a SKU was absent for more than ``min_gap_days`` days and came back."""
    pairs = sku_days(bronze)
    nxt = F.lead("date_ingested").over(Window.partitionBy("sku").orderBy("date_ingested"))
    gaps = pairs.select("sku", F.col("date_ingested").alias("gone_after"), nxt.alias("back_on"))
    gaps = gaps.withColumn("gap_days", F.datediff("back_on", "gone_after").cast("int"))
    return gaps.where(F.col("gap_days") > min_gap_days)


def weekly_active_listings(bronze: DataFrame) -> DataFrame:
    """Distinct SKUs per (Monday-starting week, category)."""
    d = F.col("date_ingested")
    week_start = F.date_sub(d, ((F.dayofweek(d) + 5) % 7).cast("int"))
    return (
        bronze.where(has_sku())
        .select(week_start.alias("week_start"), "category", "sku")
        .groupBy("week_start", "category")
        .agg(F.count_distinct("sku").alias("active_skus"))
    )


def sku_conflicts(bronze: DataFrame) -> DataFrame:
    """(sku, day) pairs shown with more than one distinct price text."""
    per = bronze.where(has_sku()).groupBy("sku", "date_ingested").agg(
        F.array_sort(F.collect_set("price")).alias("prices"), F.count(F.lit(1)).alias("rows")
    )
    return per.where(F.size("prices") > 1)


def day_prices(bronze: DataFrame) -> DataFrame:
    """Per (sku, day): the counting price of the day's first card (by page, position) that has one."""
    priced = bronze.where(has_sku()).select(
        "sku", "date_ingested", "page_id", "pos", positive_finite(lenient_double("price")).alias("p")
    ).where(F.col("p").isNotNull())
    return priced.groupBy("sku", "date_ingested").agg(
        F.min_by("p", F.struct("page_id", "pos")).alias("price")
    )


def sku_price_changes(bronze: DataFrame) -> DataFrame:
    """Every day on which a SKU's day price differs from its previous priced day."""
    dp = day_prices(bronze)
    w = Window.partitionBy("sku").orderBy("date_ingested")
    prev = dp.select(
        "sku",
        "date_ingested",
        F.lag("date_ingested").over(w).alias("prev_date"),
        F.lag("price").over(w).alias("prev_price"),
        "price",
    )
    changed = prev.where(F.col("prev_price").isNotNull() & (F.col("price") != F.col("prev_price")))
    return changed.withColumn("change_pct", (F.col("price") - F.col("prev_price")) / F.col("prev_price") * 100)


def sku_price_history(bronze: DataFrame) -> DataFrame:
    """Price spells per SKU: runs of consecutive priced days with the same day price.

    ``valid_to`` is the day before the next spell starts (NULL for the
    latest spell).
    """
    dp = day_prices(bronze)
    w = Window.partitionBy("sku").orderBy("date_ingested")
    starts = dp.withColumn(
        "__new", F.when(F.lag("price").over(w).eqNullSafe(F.col("price")), 0).otherwise(1)
    ).withColumn("__spell", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    spells = starts.groupBy("sku", "__spell").agg(
        F.min("date_ingested").alias("valid_from"),
        F.max("date_ingested").alias("last_seen"),
        F.first("price").alias("price"),
    )
    nxt = F.lead("valid_from").over(Window.partitionBy("sku").orderBy("valid_from"))
    return spells.select("sku", "valid_from", "last_seen", "price", F.date_sub(nxt, 1).alias("valid_to"))


def price_drop_listings(bronze: DataFrame, min_drop_pct: float = 10.0) -> DataFrame:
    """Listings whose latest day price is at least ``min_drop_pct`` percent below their first.

    Day prices are as in :func:`day_prices`.  One row per SKU priced on at
    least two days: first and latest priced day, both prices and the drop in
    percent of the first price.
    """
    dp = day_prices(bronze)
    per = dp.groupBy("sku").agg(
        F.min("date_ingested").alias("first_priced"),
        F.min_by("price", "date_ingested").alias("first_price"),
        F.max("date_ingested").alias("last_priced"),
        F.max_by("price", "date_ingested").alias("last_price"),
    )
    drop = (F.col("first_price") - F.col("last_price")) / F.col("first_price") * 100
    return (
        per.where(F.col("last_priced") > F.col("first_priced"))
        .withColumn("drop_pct", drop)
        .where(F.col("drop_pct") >= min_drop_pct)
    )


def stale_silver_listings(silver: DataFrame, bronze: DataFrame, stale_days: int = 30) -> DataFrame:
    """Silver listings whose SKU has not appeared in bronze for ``stale_days`` days or more.

    The reference day is the latest ``date_ingested`` of bronze.  Listings
    without an id are left out; a SKU never seen in bronze is stale with
    NULL ``last_seen`` and ``days_since_seen``.
    """
    last_day = bronze.agg(F.max("date_ingested")).scalar()
    seen = bronze.where(has_sku()).groupBy("sku").agg(F.max("date_ingested").alias("last_seen"))
    kept = silver.where(has_sku()).select("sku", "index", "category", "price").join(seen, "sku", "left")
    since = F.datediff(last_day, F.col("last_seen"))
    return kept.withColumn("days_since_seen", since.cast("int")).where(
        F.col("last_seen").isNull() | (F.col("days_since_seen") >= stale_days)
    ).select("sku", "index", "category", "price", "last_seen", "days_since_seen")


def listing_supply_by_cell_week(bronze: DataFrame, cells_per_degree: int = 10) -> DataFrame:
    """New listings per Monday-starting week and grid cell, for supply maps.

    A listing is new in the week of its first sighting (its earliest row by
    date_ingested, page_id, pos) and is placed by that row's geo point; a
    point that is not two finite in-range coordinates puts it in the NULL
    cell, so the counts of a week add up to its new listings.
    """
    first = keep_first_per_key(
        bronze.where(has_sku()).select("sku", "date_ingested", "page_id", "pos", "geo_point"),
        "sku",
        ["date_ingested", "page_id", "pos"],
    )
    lat, lon = F.get("geo_point", 0), F.get("geo_point", 1)
    ok = (F.size("geo_point") == 2) & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
    d = F.col("date_ingested")
    return (
        first.select(
            F.date_sub(d, ((F.dayofweek(d) + 5) % 7).cast("int")).alias("week_start"),
            F.when(ok, F.floor(lat * float(cells_per_degree))).cast("long").alias("lat_cell"),
            F.when(ok, F.floor(lon * float(cells_per_degree))).cast("long").alias("lon_cell"),
        )
        .groupBy("week_start", "lat_cell", "lon_cell")
        .agg(F.count(F.lit(1)).alias("new_listings"))
    )


def days_on_market_by_category_month(bronze: DataFrame) -> DataFrame:
    """Per category and month of first sighting: listings and lower-median days on market.

    A listing's category is that of its first sighting (earliest row by
    date_ingested, page_id, pos); days on market is the span from its first
    to its last day seen, both included, as in :func:`days_on_market`.
    """
    first = keep_first_per_key(
        bronze.where(has_sku()).select("sku", "date_ingested", "page_id", "pos", "category"),
        "sku",
        ["date_ingested", "page_id", "pos"],
    ).select("sku", "category")
    spans = days_on_market(bronze).select("sku", F.trunc("first_seen", "month").alias("month"), "span_days")
    placed = spans.join(first, "sku")
    med = exact_quantiles(placed, ["category", "month"], "span_days", {"median_days": Fraction(1, 2)})
    return med.select(
        "category", "month", F.col("n").alias("listings"), F.col("median_days").cast("int").alias("median_days")
    )
