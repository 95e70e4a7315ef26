"""Fetched result pages: scan, status split and failure reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listingkit.sources.layers import SchemaMismatch

_REQUIRED = {"page_id": T.LongType(), "url": T.StringType(), "html": T.StringType()}


def scan_pages(spark: SparkSession, path: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Read a stored page table as (page_id, url, status_code, html).

    A table with no ``status_code`` column counts every page as a success
    (200).  Raises :class:`SchemaMismatch` when page_id, url or html is
    missing or of another type.  ``extra`` columns (such as ``fetched_at``)
    are appended when present.
    """
    return conform_pages(spark.read.parquet(path), extra)


def conform_pages(df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Project any page frame to the declared page columns (see :func:`scan_pages`)."""
    found = {f.name: f.dataType for f in df.schema.fields}
    for name, dtype in _REQUIRED.items():
        if name not in found:
            raise SchemaMismatch(f"page table lacks column {name}")
        if found[name] != dtype:
            raise SchemaMismatch(f"page column {name} is {found[name].simpleString()}, expected {dtype.simpleString()}")
    status = F.col("status_code").cast("int") if "status_code" in found else F.lit(200).cast("int")
    cols = [F.col("page_id"), F.col("url"), status.alias("status_code"), F.col("html")]
    cols += [F.col(c) for c in extra if c in found]
    return df.select(*cols)


def is_ok(status: str = "status_code"):
    """True exactly when the status is 200 (NULL status gives false)."""
    return F.col(status).eqNullSafe(200)


def split_page_status(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pages to parse (status exactly 200) and pages to report as failed."""
    return pages.where(is_ok()), pages.where(~is_ok())


def page_status_flags(pages: DataFrame) -> DataFrame:
    """Every page row with an ``ok`` flag; ok and not-ok rows partition the input."""
    return pages.withColumn("ok", is_ok())


def failed_pages_report(pages: DataFrame) -> DataFrame:
    """One row per distinct page_id whose status is not exactly 200 (NULL included)."""
    failed = pages.where(~is_ok()).select(
        "page_id", "url", "status_code", "fetched_at", F.col("html").isNotNull().alias("has_body")
    )
    return failed.dropDuplicates(["page_id"])


def page_status_summary(pages: DataFrame) -> DataFrame:
    """Distinct pages per (fetch date, status) with the share of that day's pages."""
    distinct = pages.select(
        "page_id",
        F.to_date("fetched_at").alias("fetch_date"),
        "status_code",
        F.col("html").isNotNull().alias("has_body"),
    ).dropDuplicates(["page_id"])
    per = distinct.groupBy("fetch_date", "status_code").agg(
        F.count(F.lit(1)).alias("pages"), F.count(F.when(F.col("has_body"), 1)).alias("with_body")
    )
    day_total = F.sum("pages").over(Window.partitionBy("fetch_date"))
    return per.select("fetch_date", "status_code", "pages", "with_body", (F.col("pages") / day_total).alias("share"))
