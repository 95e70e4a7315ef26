"""A price index that compares each listing only with itself."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingkit.operators.history import day_prices


def _linked_to_first(shared: np.ndarray) -> np.ndarray:
    """Which weeks a chain of weeks with listings in common links to the first."""
    linked = np.zeros(len(shared), bool)
    linked[:1] = True
    while True:
        more = linked | shared[linked].any(axis=0)
        if (more == linked).all():
            return linked
        linked = more


def repeat_listing_price_index(bronze: DataFrame) -> DataFrame:
    """Weekly index of asking prices, 100 in the first week, that a changing mix of listings can't move.

    The logarithm of a listing's week price (its latest day price in the week)
    is fitted as the listing's own level plus the week's, by least squares.  Each
    listing's level drops out of the equations, which leaves one equation a week.
    Spark sums those over all listings; only a table of weeks by weeks reaches
    the driver.  Weeks start on Monday.  A week that shares no listings with the
    first, directly or through other weeks, has a NULL index.
    """
    week = F.trunc("date_ingested", "week").alias("week")
    latest = F.max_by("price", "date_ingested")
    prices = day_prices(bronze).groupBy("sku", week).agg(F.log(latest).alias("y"))
    # One row per listing, with no more entries than there are weeks.
    listings = prices.groupBy("sku").agg(
        F.sort_array(F.collect_list(F.struct("week", "y"))).alias("weeks"), F.count(F.lit(1)).alias("n"), F.avg("y").alias("mean")
    )
    per_week = listings.select("n", "mean", F.explode("weeks").alias("w")).groupBy("w.week").agg(
        F.count(F.lit(1)).alias("listings"),
        F.sum(1 - 1 / F.col("n")).alias("weight"),
        F.sum(F.col("w.y") - F.col("mean")).alias("excess"),
    )
    one = listings.where("n > 1").select("n", "weeks", F.explode("weeks.week").alias("a"))
    shared = one.select("n", "a", F.explode("weeks.week").alias("b")).where("a < b").groupBy("a", "b").agg(
        F.sum(1 / F.col("n")).alias("weight")
    )
    weeks = per_week.orderBy("week").collect()
    place = {r.week: i for i, r in enumerate(weeks)}
    normal = np.zeros((len(weeks), len(weeks)))
    for r in shared.collect():
        normal[place[r.a], place[r.b]] = normal[place[r.b], place[r.a]] = -r.weight
    linked = _linked_to_first(normal < 0)
    np.fill_diagonal(normal, [r.weight for r in weeks])
    level = np.full(len(weeks), np.nan)
    level[:1] = 0.0
    free = np.flatnonzero(linked)[1:]
    level[free] = np.linalg.solve(normal[np.ix_(free, free)], np.array([weeks[i].excess for i in free]))
    rows = [(r.week, r.listings, float(100 * np.exp(b)) if ok else None) for r, b, ok in zip(weeks, level, linked)]
    return bronze.sparkSession.createDataFrame(rows, "week_start date, listings long, price_index double")
