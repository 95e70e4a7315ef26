"""Distinct listings of any period, from one stored summary per day.

A day's summary is a theta sketch of its listing ids: a sample by hash value,
of fixed size, that can be united and intersected with others.  Up to
``2 ** SKETCH_BITS`` ids it is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listingkit.operators.history import has_sku

# 16,384 hash values, at most 128 KB a day; the standard error is 0.8% of the ids of a period.
SKETCH_BITS = 14


def add_days(bronze: DataFrame, root: str) -> None:
    """Store a summary of each day in ``bronze``; those of other days are neither read nor changed.

    A day that is added again replaces its summary, so ``bronze`` must hold all
    rows of its days.  Days without listing ids get none.
    """
    days = bronze.where(has_sku()).groupBy("date_ingested").agg(F.theta_sketch_agg("sku", SKETCH_BITS).alias("skus"))
    days.repartition("date_ingested").write.partitionBy("date_ingested").option("partitionOverwriteMode", "dynamic").mode(
        "overwrite"
    ).parquet(root)


def read_days(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema("skus binary, date_ingested date").parquet(root)


def distinct_in_period(days: DataFrame, first_day, last_day) -> DataFrame:
    """One row: about how many distinct listings were seen from ``first_day`` to ``last_day``, both included."""
    period = days.where(F.col("date_ingested").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    estimate = F.theta_sketch_estimate(F.theta_union_agg("skus", SKETCH_BITS))
    return period.agg(F.coalesce(estimate, F.lit(0)).cast("long").alias("approx_skus"))


def distinct_by_weeks(days: DataFrame) -> DataFrame:
    """For each pair of weeks: listings seen from one to the other, and those seen in both.

    Weeks start on Monday; those without listing ids are left out.
    """
    week = F.trunc("date_ingested", "week").alias("to_week")
    weeks = days.groupBy(week).agg(F.theta_union_agg("skus", SKETCH_BITS).alias("skus"))
    first = days.agg(F.trunc(F.min("date_ingested"), "week")).scalar()
    starts = F.explode(F.sequence(first, F.col("to_week"), F.expr("interval 7 days"))).alias("from_week")
    since = Window.partitionBy("from_week").orderBy("to_week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = weeks.select(starts, "to_week", "skus").select(
        "from_week",
        "to_week",
        F.theta_sketch_estimate(F.theta_union_agg("skus", SKETCH_BITS).over(since)).alias("approx_skus"),
        F.theta_sketch_estimate(F.theta_intersection(F.first("skus").over(since), F.col("skus"))).alias("approx_stayed"),
        F.first("to_week").over(since).alias("begins"),
    )
    # A run whose first week has no listings begins later than it should.
    return runs.where("begins = from_week").drop("begins")
