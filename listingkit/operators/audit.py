"""Stored silver compared with what the bronze history gives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingkit.operators.clean import build_silver
from listingkit.schemas import SILVER_COLUMNS

# Numbers and times of a build, which differ between equally right tables.
NOT_COMPARED = ("sku", "index", "time_of_processing")


def audit_silver(stored: DataFrame, bronze: DataFrame) -> DataFrame:
    """(sku, status, changed_columns) of every listing id on which silver and bronze disagree.

    ``extra`` ids are stored but not in bronze, ``missing`` ones the other way
    round, ``repeated`` ones stored more than once, and ``changed`` ones hold
    other values than a rebuild, in the columns named.
    """
    compared = sorted(set(SILVER_COLUMNS) - set(NOT_COMPARED))
    row = F.struct(*compared)
    found = stored.groupBy("sku").agg(F.count(F.lit(1)).alias("times"), F.first(row).alias("found"))
    expected = build_silver(bronze).select("sku", row.alias("expected"))
    both = found.join(expected, "sku", "full")
    differing = F.array_compact(
        F.array(*[F.when(~F.col(f"found.{c}").eqNullSafe(F.col(f"expected.{c}")), F.lit(c)) for c in compared])
    )
    status = (
        F.when(F.col("expected").isNull(), "extra")
        .when(F.col("found").isNull(), "missing")
        .when(F.col("times") > 1, "repeated")
        .when(F.size("differing") > 0, "changed")
    )
    judged = both.withColumn("differing", differing).withColumn("status", status).where("status IS NOT NULL")
    return judged.select("sku", "status", F.when(F.col("status") == "changed", F.col("differing")).alias("changed_columns"))
