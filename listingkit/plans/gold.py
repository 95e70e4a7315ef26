"""Gold jobs: price metrics, category and label counts, the radius average."""

from __future__ import annotations

from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listingkit.operators.clean import timestamp_value
from listingkit.operators.metrics import market_tallies, price_metrics
from listingkit.operators.radius import within_radius
from listingkit.sources.layers import check_targets, read_silver, write_layer
from listingkit.schemas import DEFAULT_RADIUS_KM


@dataclass(frozen=True)
class GoldPaths:
    """Where the three stored gold tables go."""

    metrics: str
    category_counts: str
    subcategory_counts: str

    @classmethod
    def under(cls, root: str) -> "GoldPaths":
        root = root.rstrip("/")
        return cls(f"{root}/gold_price_metrics", f"{root}/gold_category_counts", f"{root}/gold_subcategory_counts")


def gold_job(
    spark: SparkSession,
    silver_path: str,
    paths: GoldPaths,
    lat: float,
    lon: float,
    radius_km: float = DEFAULT_RADIUS_KM,
    now=None,
    mode: str = "errorifexists",
) -> DataFrame:
    """Write the three gold tables from stored silver and return the radius average.

    Silver is checked against its schema.  All three tables carry the same
    processing time.
    """
    near = within_radius(lat, lon, radius_km)
    return gold_from_silver(read_silver(spark, silver_path), paths, now, mode, near)


def gold_from_silver(
    silver: DataFrame, paths: GoldPaths, now=None, mode: str = "errorifexists", near: Column | None = None
) -> DataFrame:
    """Write price metrics, category counts and label counts with one processing time.

    Returns one row, AveragePrice: the mean price of the listings for which
    ``near`` is true, or NULL.  It comes from the same pass as the counts.
    """
    spark = silver.sparkSession
    check_targets(spark, astuple(paths), mode)
    stamp = now if now is not None else _fixed_now(silver)
    write_layer(price_metrics(silver, stamp), paths.metrics, mode)
    tallies = market_tallies(silver, F.lit(False) if near is None else near).persist()
    for kind, column, path in (("category", "category", paths.category_counts), ("label", "subcategory", paths.subcategory_counts)):
        counts = tallies.where(F.col("kind") == kind).select(F.col("value").alias(column), "count")
        write_layer(counts.withColumn("time_of_processing", timestamp_value(stamp)), path, mode)
    average = tallies.where("kind = 'near'").agg(F.max("average")).first()[0]
    tallies.unpersist()
    return spark.createDataFrame([(average,)], "AveragePrice double")


def _fixed_now(silver: DataFrame) -> str:
    """The current wall-clock time, read once so that every table shares it."""
    return silver.sparkSession.range(1).select(timestamp_value(None).cast("string")).first()[0]
