"""Approximate summaries for dashboards over very large histories.

Each of these is a single aggregation whose per-group state is a small,
mergeable sketch, so it runs with map-side partial aggregation and a tiny
shuffle however many rows a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingkit.functions.parse import counted_price
from listingkit.operators.history import has_sku

# HyperLogLog++ relative standard deviation: 1% (16,384 registers, about
# 12 KB per group), so a 5% error is five standard deviations away.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1 / ACCURACY of the group.
QUANTILE_ACCURACY = 10_000
DECILES = {"p10": 0.10, "p25": 0.25, "p50": 0.50, "p75": 0.75, "p90": 0.90}


def approx_distinct_skus_daily(bronze: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct SKUs per day (HyperLogLog++), ids ``N/A`` and ``''`` left out.

    Repeated rows never change a sketch, and days whose rows all lack an id
    still appear with 0.
    """
    sku = F.when(has_sku(), F.col("sku"))
    return bronze.groupBy("date_ingested").agg(F.approx_count_distinct(sku, rsd).alias("approx_skus"))


def approx_price_quantiles(silver: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate price quantiles per category from a mergeable quantile sketch."""
    priced = silver.select("category", counted_price("price").alias("p")).where(F.col("p").isNotNull())
    agg = priced.groupBy("category").agg(
        F.count(F.lit(1)).alias("priced"),
        F.percentile_approx("p", list(DECILES.values()), accuracy).alias("__q"),
    )
    return agg.select(
        "category", "priced", *[F.col("__q")[i].alias(name) for i, name in enumerate(DECILES)]
    )


def approx_top_subdivisions(bronze: DataFrame, share: float = 0.0075) -> DataFrame:
    """Subdivisions holding at least ``share`` of all raw rows, with their row counts.

    One aggregation with map-side combine: each task ships one partial count
    per distinct subdivision it saw, so a subdivision holding a third of all
    rows costs no more than a rare one.  The total row count is summed from
    the grouped counts, whose shuffle Spark reuses, so bronze is read once.
    The counts are exact (within any error a heavy-hitter sketch would be
    allowed); the cut-off at 0.75% sits between the 0.5% that must never be
    reported and the 1% that must be.
    """
    counts = bronze.groupBy("subdivision_name").agg(F.count(F.lit(1)).alias("approx_rows"))
    total = counts.agg(F.sum("approx_rows")).scalar()
    return counts.where(F.col("approx_rows") >= total * share).select("subdivision_name", "approx_rows")
