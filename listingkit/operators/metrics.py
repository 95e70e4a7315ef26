"""Gold-layer metrics: running averages, unit prices and label counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingkit.operators.clean import timestamp_value
from listingkit.operators.ordering import running_means
from listingkit.schemas import GOLD_METRIC_COLUMNS, SILVER_COLUMNS

# Indexes per running-average bucket.
INDEX_BUCKET_WIDTH = 50_000


def price_metrics(silver: DataFrame, now=None) -> DataFrame:
    """Silver plus running mean price and land size and prices per unit area.

    Rows are ordered by (date_ingested, index); the running means include the
    row itself and skip NULLs.  Unit prices are NULL when either side is NULL
    or the area is 0.  ``time_of_processing`` is replaced by ``now``.
    """
    with_runs = running_means(
        silver,
        ["date_ingested", "index"],
        [F.col("date_ingested"), F.floor(F.col("index") / INDEX_BUCKET_WIDTH)],
        {"run_avg_price": F.col("price"), "run_avg_land_size": F.col("land_sizes")},
    )
    out = with_runs.withColumns(
        {
            "price_per_land_size": F.try_divide(F.col("price"), F.when(F.col("land_sizes") != 0, F.col("land_sizes"))),
            "price_per_bldg_size": F.try_divide(
                F.col("price"), F.when(F.col("building_sizes") != 0, F.col("building_sizes"))
            ),
            "time_of_processing": timestamp_value(now),
        }
    )
    return out.select(*SILVER_COLUMNS, *GOLD_METRIC_COLUMNS)


def explode_subcategories(silver: DataFrame) -> DataFrame:
    """One row per label of each listing, in list order, with its index and category.

    Repeated labels give repeated rows; NULL or empty lists give none.
    """
    return silver.select("index", "category", F.explode("subcategory").alias("subcategory"))


def category_counts(silver: DataFrame, now=None) -> DataFrame:
    """Silver rows per exact category value, with the processing time."""
    return (
        silver.groupBy("category")
        .agg(F.count(F.lit(1)).alias("count"))
        .withColumn("time_of_processing", timestamp_value(now))
    )


def subcategory_counts(silver: DataFrame, now=None) -> DataFrame:
    """Occurrences of every label across all listings, with the processing time."""
    return (
        silver.select(F.explode("subcategory").alias("subcategory"))
        .groupBy("subcategory")
        .agg(F.count(F.lit(1)).alias("count"))
        .withColumn("time_of_processing", timestamp_value(now))
    )


def market_tallies(silver: DataFrame, near: Column) -> DataFrame:
    """Category counts, label counts and a mean price, all from one pass over silver.

    Returns (kind, value, count, average): a row of kind ``category`` per
    category, one of kind ``label`` per label, and one of kind ``near`` with
    the mean price of the rows for which ``near`` is true, if there are any.
    """

    def entry(kind: str, value: Column, price: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), value.cast("string").alias("value"), price.cast("double").alias("price"))

    nothing = F.lit(None)
    labels = F.transform("subcategory", lambda label: entry("label", label, nothing))
    entries = F.concat(
        F.array(entry("category", F.col("category"), nothing)),
        F.coalesce(labels, F.array()),
        F.when(near, F.array(entry("near", nothing, F.col("price")))).otherwise(F.array()),
    )
    return (
        silver.select(F.explode(entries).alias("e"))
        .groupBy("e.kind", "e.value")
        .agg(F.count(F.lit(1)).alias("count"), F.avg("e.price").alias("average"))
    )


def category_subcategory_counts(silver: DataFrame) -> DataFrame:
    """Occurrences of every label within each category."""
    return (
        silver.select("category", F.explode("subcategory").alias("subcategory"))
        .groupBy("category", "subcategory")
        .agg(F.count(F.lit(1)).alias("count"))
    )
