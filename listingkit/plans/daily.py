"""The scheduled daily run: one day's fetched pages through the stored layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingkit.plans.bronze import append_bronze_day, date_text, fetch_day, read_day_partitioned_bronze
from listingkit.plans.gold import _fixed_now, gold_from_silver
from listingkit.plans.refresh import LayerPaths
from listingkit.plans.silver import merge_silver_day
from listingkit.sources.layers import read_silver, write_layer
from listingkit.sources.pages import split_page_status


def run_day(spark: SparkSession, pages: DataFrame, paths: LayerPaths, day=None, now=None) -> DataFrame:
    """Bring the pages fetched on ``day`` (the latest one when None) into stored bronze, silver and gold.

    Bronze must be partitioned by day; only the day's partition is replaced.
    The day's failed pages are set aside in a partition of their own.  Silver
    gains the listings it lacks, and the gold tables are rebuilt from it.
    Every step gives the same tables when repeated, so after a stop the run is
    simply started again.  Returns the stored price metrics.
    """
    if day is None:
        day = pages.agg(F.max(F.to_date("fetched_at"))).first()[0]
    stamp = now if now is not None else _fixed_now(pages)
    if day is not None:
        append_bronze_day(pages, paths.bronze, day)
        _, failed = split_page_status(fetch_day(pages, day))
        write_layer(failed, f"{paths.failed_pages}/date_fetched={date_text(day)}", "overwrite")
        merge_silver_day(spark, paths.silver, read_day_partitioned_bronze(spark, paths.bronze), day, stamp)
    gold_from_silver(read_silver(spark, paths.silver), paths.gold, stamp, "overwrite")
    return spark.read.parquet(paths.gold.metrics)
