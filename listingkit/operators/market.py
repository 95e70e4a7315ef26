"""Market summaries over silver listings (one row per listing id).

Unless stated otherwise, group values compare exactly (case and spaces
count, ``N/A`` is a value, NULL is its own group), and a price *counts* when
it is neither NULL nor NaN.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listingkit.functions.geo import valid_coordinates
from listingkit.functions.parse import counted_price, positive_finite
from listingkit.operators.ordering import running_means
from listingkit.operators.quantiles import exact_quantiles

INDEX_BUCKET_WIDTH = 50_000
HALF = Fraction(1, 2)


def _join_on(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` treating NULL keys as equal (NULL is a group here)."""
    right = right.select(*[F.col(k).alias(f"{k}__r") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(right[f"{k}__r"])
        cond = term if cond is None else cond & term
    return left.join(right, cond, how).drop(*[f"{k}__r" for k in keys])


def _priced_aggs(price: Column) -> list[Column]:
    counted = counted_price(price)
    return [
        F.count(counted).alias("priced"),
        F.avg(counted).alias("avg_price"),
    ]


def furnished_share_by_category(silver: DataFrame) -> DataFrame:
    """Listings per (category, furnished) and their share of the category."""
    per = silver.groupBy("category", "furnished").agg(F.count(F.lit(1)).alias("listings"))
    total = F.sum("listings").over(Window.partitionBy("category"))
    return per.select("category", "furnished", "listings", (F.col("listings") / total).alias("share"))


def bedroom_distribution(silver: DataFrame) -> DataFrame:
    """Listings and exact lower-median counted price per (category, bedrooms)."""
    keys = ["category", "bedrooms"]
    counts = silver.groupBy(*keys).agg(F.count(F.lit(1)).alias("listings"))
    medians = exact_quantiles(silver, keys, counted_price("price"), {"median_price": HALF}).drop("n")
    return _join_on(counts, medians, keys).select(*keys, "listings", "median_price")


def year_built_decades(silver: DataFrame) -> DataFrame:
    """Listings and mean counted price per decade of construction (NULL: unknown year)."""
    year_text = F.regexp_replace("year_built", r"^\s+|\s+$", "")
    year = F.when(year_text.rlike("^[0-9]{4}$"), year_text.cast("int"))
    decade = (year - year % 10).alias("decade")
    return (
        silver.select(decade, "price")
        .groupBy("decade")
        .agg(F.count(F.lit(1)).alias("listings"), *_priced_aggs(F.col("price")))
    )


def price_outliers_by_category(silver: DataFrame, fence: float = 3.0) -> DataFrame:
    """Listings priced below q1 - fence*iqr or above q3 + fence*iqr of their category.

    Only positive counted prices take part; q1 and q3 are exact lower
    quartiles per category.
    """
    priced = silver.select("index", "sku", "category", "price").where(
        (F.col("price") > 0) & ~F.isnan("price")
    )
    quart = exact_quantiles(priced, ["category"], "price", {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}).drop("n")
    joined = _join_on(priced, quart, ["category"], "inner")
    iqr = F.col("q3") - F.col("q1")
    side = F.when(F.col("price") < F.col("q1") - fence * iqr, "low").when(F.col("price") > F.col("q3") + fence * iqr, "high")
    return joined.withColumn("side", side).where(F.col("side").isNotNull()).select(
        "index", "sku", "category", "price", "q1", "q3", "side"
    )


def category_price_stats(silver: DataFrame) -> DataFrame:
    """Count and counted-price statistics per category."""
    counted = counted_price("price")
    return silver.groupBy("category").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count(counted).alias("priced"),
        F.min(counted).alias("min_price"),
        F.max(counted).alias("max_price"),
        F.avg(counted).alias("avg_price"),
        F.stddev_samp(counted).alias("stddev_price"),
    )


def _unit_price(area: str) -> Column:
    return F.when(positive_finite("price").isNotNull() & positive_finite(area).isNotNull(), F.col("price") / F.col(area))


def price_per_area_by_category(silver: DataFrame) -> DataFrame:
    """Mean and exact lower-median price per m² of building and of land, per category."""
    base = silver.select("category", _unit_price("building_sizes").alias("bldg"), _unit_price("land_sizes").alias("land"))
    agg = base.groupBy("category").agg(
        F.count("bldg").alias("bldg_listings"),
        F.avg("bldg").alias("avg_price_per_bldg"),
        F.count("land").alias("land_listings"),
        F.avg("land").alias("avg_price_per_land"),
    )
    # Both medians in one quantile computation: the two measures are stacked
    # under a measure key and split apart again afterwards.
    stacked = base.select(
        "category",
        F.inline(
            F.array(
                F.struct(F.lit("bldg").alias("measure"), F.col("bldg").alias("v")),
                F.struct(F.lit("land").alias("measure"), F.col("land").alias("v")),
            )
        ),
    )
    med = exact_quantiles(stacked, ["category", "measure"], "v", {"m": HALF})
    med = med.groupBy("category").agg(
        F.max(F.when(F.col("measure") == "bldg", F.col("m"))).alias("median_price_per_bldg"),
        F.max(F.when(F.col("measure") == "land", F.col("m"))).alias("median_price_per_land"),
    )
    out = _join_on(agg, med, ["category"])
    return out.select(
        "category",
        "bldg_listings",
        "avg_price_per_bldg",
        "median_price_per_bldg",
        "land_listings",
        "avg_price_per_land",
        "median_price_per_land",
    )


def price_per_area_by_subdivision(silver: DataFrame) -> DataFrame:
    """Building price per m² across subdivisions (qualifying listings only)."""
    v = _unit_price("building_sizes")
    return (
        silver.select("subdivision_names", v.alias("v"))
        .where(F.col("v").isNotNull())
        .groupBy("subdivision_names")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.avg("v").alias("avg_price_per_sqm"),
            F.min("v").alias("min_price_per_sqm"),
            F.max("v").alias("max_price_per_sqm"),
        )
    )


def top_listings_by_price(silver: DataFrame, k: int = 10) -> DataFrame:
    """The k highest counted prices per category (ties: lower index first).

    The ranked filter is planned with a per-partition top-k before the
    shuffle, so a large category ships at most k rows per input partition.
    """
    priced = silver.select("category", "index", "sku", "price").where(counted_price("price").isNotNull())
    w = Window.partitionBy("category").orderBy(F.col("price").desc(), F.col("index").asc())
    ranked = priced.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("category", F.col("rank").cast("int"), "index", "sku", "price")


def top_subdivisions_by_price(silver: DataFrame, k: int = 20, min_listings: int = 5) -> DataFrame:
    """Subdivisions with the highest mean counted price among those with enough listings."""
    per = (
        silver.select("subdivision_names", counted_price("price").alias("p"))
        .where(F.col("p").isNotNull())
        .groupBy("subdivision_names")
        .agg(F.count(F.lit(1)).alias("listings"), F.avg("p").alias("avg_price"))
        .where(F.col("listings") >= min_listings)
    )
    order = [F.col("avg_price").desc(), F.col("subdivision_names").asc()]
    top = per.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "subdivision_names", "listings", "avg_price")


def new_development_share(silver: DataFrame) -> DataFrame:
    """Share of listings marked as new developments, per category."""
    flag = F.lower(F.regexp_replace("new_development", r"^\s+|\s+$", "")) == "true"
    return (
        silver.select("category", F.coalesce(flag, F.lit(False)).alias("is_new"))
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("listings"), F.count(F.when(F.col("is_new"), 1)).alias("new_listings"))
        .withColumn("share", F.col("new_listings") / F.col("listings"))
    )


def subcategory_pair_counts(silver: DataFrame) -> DataFrame:
    """Listings carrying each unordered pair of two different labels.

    Pairs are formed within one listing's own label set, which is bounded by
    the size of one card's label list.
    """
    labels = F.array_sort(F.array_distinct(F.filter("subcategory", lambda x: x.isNotNull())))
    sized = silver.select(labels.alias("labels")).where(F.size("labels") >= 2)
    pairs = F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.size("labels") - 1),
            lambda i: F.transform(
                F.slice("labels", i + 1, F.size("labels")),
                lambda b: F.struct(F.element_at("labels", i).alias("label_a"), b.alias("label_b")),
            ),
        )
    )
    return (
        sized.select(F.explode(pairs).alias("p"))
        .groupBy("p.label_a", "p.label_b")
        .agg(F.count(F.lit(1)).alias("listings"))
    )


def running_avg_price_by_category(silver: DataFrame) -> DataFrame:
    """Running mean counted price within each category in (date_ingested, index) order."""
    base = silver.select("index", "category", "date_ingested", "price")
    out = running_means(
        base,
        ["date_ingested", "index"],
        [F.col("date_ingested"), F.floor(F.col("index") / INDEX_BUCKET_WIDTH)],
        {"run_avg_price": counted_price("price")},
        partition_by=["category"],
        with_counts={"run_avg_price": "run_count"},
    )
    return out.select("index", "category", "date_ingested", "price", "run_avg_price", "run_count")


def rolling_avg_price_7d(silver: DataFrame, days: int = 7) -> DataFrame:
    """Rows and mean counted price of listings first kept in the last ``days`` days, per day.

    Daily totals (one row per day) are computed first; the calendar of all
    days between the first and last day is generated from them, and the
    rolling sums run over that small day table.
    """
    daily = silver.groupBy(F.col("date_ingested").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(counted_price("price")).alias("c"),
        F.sum(counted_price("price")).alias("s"),
    )
    span = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    filled = calendar.join(daily, "day", "left").withColumn("__d", F.unix_date("day"))
    w = Window.orderBy("__d").rangeBetween(-(days - 1), 0)
    listings = F.coalesce(F.sum("n").over(w), F.lit(0))
    priced = F.coalesce(F.sum("c").over(w), F.lit(0))
    total = F.sum("s").over(w)
    return filled.select(
        "day",
        listings.cast("long").alias("listings"),
        priced.cast("long").alias("priced"),
        F.when(priced > 0, total / priced).alias("avg_price"),
    )


def listing_density_grid(silver: DataFrame, cells_per_degree: int = 10) -> DataFrame:
    """Listings, counted prices and mean price per grid cell of 1/cells_per_degree degrees."""
    valid = silver.where(valid_coordinates("latitude", "longitude"))
    return (
        valid.select(
            F.floor(F.col("latitude") * float(cells_per_degree)).cast("long").alias("lat_cell"),
            F.floor(F.col("longitude") * float(cells_per_degree)).cast("long").alias("lon_cell"),
            "price",
        )
        .groupBy("lat_cell", "lon_cell")
        .agg(F.count(F.lit(1)).alias("listings"), *_priced_aggs(F.col("price")))
    )


def cross_sku_duplicates(silver: DataFrame) -> DataFrame:
    """Properties posted under several listing ids: equal coordinates and sizes.

    NULL sizes match each other.  One row per group with at least two
    distinct SKUs, the SKUs sorted by code point.
    """
    keys = ["latitude", "longitude", "building_sizes", "land_sizes"]
    located = silver.where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & ~F.isnan("latitude") & ~F.isnan("longitude")
    )
    groups = located.groupBy(*keys).agg(F.count(F.lit(1)).alias("listings"))
    multi = groups.where(F.col("listings") >= 2)
    # Only groups that can hold two SKUs are gathered into lists.
    members = _join_on(located.select(*keys, "sku"), multi.select(*keys), keys, "inner")
    lists = members.groupBy(*keys).agg(
        F.array_sort(F.collect_list("sku")).alias("skus"), F.count(F.lit(1)).alias("listings")
    )
    return lists.where(F.size(F.array_distinct("skus")) >= 2).select(*keys, "skus", "listings")


def subdivision_monthly_price_trend(silver: DataFrame) -> DataFrame:
    """Per subdivision and month of ``date_ingested``: qualifying listings and the lower
    median building price per m² (price and building size finite and above 0)."""
    base = silver.select(
        "subdivision_names",
        F.trunc("date_ingested", "month").alias("month"),
        _unit_price("building_sizes").alias("v"),
    ).where(F.col("v").isNotNull())
    med = exact_quantiles(base, ["subdivision_names", "month"], "v", {"median_price_per_sqm": HALF})
    return med.select("subdivision_names", "month", F.col("n").alias("listings"), "median_price_per_sqm")
