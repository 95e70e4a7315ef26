"""Bronze jobs: fetched pages to dated raw listing rows."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listingkit.functions.parse import parse_number_list, parse_string_list
from listingkit.operators.clean import date_value
from listingkit.sources.cards import explode_cards, page_cards
from listingkit.sources.layers import conform, write_layer
from listingkit.sources.pages import split_page_status
from listingkit.plans.storage import recover_interrupted_replace, remove_own_folder, replace_table
from listingkit.schemas import (
    BRONZE_COLUMNS,
    BRONZE_SCHEMA,
    GEO_POINT_ATTRIBUTE,
    SUBCATEGORY_ATTRIBUTE,
    TEXT_ATTRIBUTES,
)


def _attr(name: str) -> Column:
    return F.try_element_at(F.col("attrs"), F.lit(name))


def listing_fields(cards: DataFrame, keep: tuple[str, ...] = ("page_id", "pos")) -> DataFrame:
    """Listing-block attribute maps (``attrs``) to the 13 bronze listing columns.

    Absent text attributes become ``N/A`` (``false`` for new development); an
    absent label list is empty and malformed list text is NULL; an absent or
    malformed geo point is NULL.  The ``keep`` columns are carried along.
    """
    cols = {name: F.coalesce(_attr(attr), F.lit(default)) for attr, name, default in TEXT_ATTRIBUTES}
    subcats = _attr(SUBCATEGORY_ATTRIBUTE)
    cols["subcategory"] = F.when(subcats.isNull(), F.array().cast("array<string>")).otherwise(
        parse_string_list(subcats)
    )
    cols["geo_point"] = parse_number_list(_attr(GEO_POINT_ATTRIBUTE))
    return cards.select(*keep, *[c.alias(n) for n, c in cols.items()])


def distinct_ok_pages(pages: DataFrame) -> DataFrame:
    """Pages to parse: status exactly 200 with a body."""
    ok, _ = split_page_status(pages)
    return ok.where(F.col("html").isNotNull())


def pages_to_bronze(pages: DataFrame, ingest_date: dt.date | str | None = None, day_from_fetch: bool = False) -> DataFrame:
    """Bronze rows for the successfully fetched pages, one per card with a block.

    Each page_id is parsed once even when its fetch was stored twice (copies
    are identical, so one parsed copy per page_id is kept).  Rows are dated
    ``ingest_date`` (today when None), or with the calendar date of the
    page's ``fetched_at`` when ``day_from_fetch`` is set.  The date is applied
    after parsing, so only page_id, html (and fetched_at) reach Python.
    """
    carry = ("fetched_at",) if day_from_fetch else ()
    per_page = page_cards(distinct_ok_pages(pages), carry).dropDuplicates(["page_id"])
    return parsed_to_bronze(per_page, None if day_from_fetch else date_value(ingest_date))


def parsed_to_bronze(per_page: DataFrame, day: Column | None = None) -> DataFrame:
    """Bronze rows of parsed pages (see ``page_cards``), dated ``day`` or, when None, the day of ``fetched_at``."""
    carry = ("fetched_at",) if day is None else ()
    day = F.to_date("fetched_at") if day is None else day
    rows = listing_fields(explode_cards(per_page, carry), ("page_id", "pos", *carry))
    return rows.withColumn("date_ingested", day.cast("date")).select(*BRONZE_COLUMNS)


def load_bronze(
    pages: DataFrame,
    bronze_path: str,
    failed_path: str | None = None,
    ingest_date=None,
    mode: str = "errorifexists",
) -> None:
    """Parse pages into bronze Parquet at ``bronze_path``.

    Pages that were not a success go to ``failed_path`` (when given) as a
    table of (page_id, url, status_code, html).  The default mode refuses
    existing targets.
    """
    write_layer(pages_to_bronze(pages, ingest_date), bronze_path, mode)
    if failed_path is not None:
        _, failed = split_page_status(pages)
        write_layer(failed, failed_path, mode)


def date_text(day) -> str:
    """A day as ISO text (``YYYY-MM-DD``), as partition folders name it."""
    return str(dt.date.fromisoformat(str(day)[:10]))


def fetch_day(pages: DataFrame, day) -> DataFrame:
    """Pages whose ``fetched_at`` falls on ``day``."""
    return pages.where(F.to_date("fetched_at") == date_value(day))


def create_day_partitioned_bronze(bronze: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store a bronze table partitioned by ``date_ingested``.

    In this layout one day can be replaced without touching the others.
    """
    conform(bronze, BRONZE_SCHEMA).write.mode(mode).partitionBy("date_ingested").parquet(path)


def read_day_partitioned_bronze(spark: SparkSession, path: str) -> DataFrame:
    return conform(spark.read.parquet(path), BRONZE_SCHEMA)


def append_bronze_day(pages: DataFrame, bronze_path: str, day) -> None:
    """Replace day ``day`` of a day-partitioned bronze table with that day's pages.

    The day's pages are parsed once into a staging folder inside the table
    (its name starts with an underscore, so readers skip it).  If the day
    yields rows, only the ``date_ingested = day`` partition is rewritten from
    the staging copy (dynamic partition overwrite, published by Spark's commit
    protocol when the whole job succeeds); if it yields none, that one
    partition is overwritten with nothing.  A failed run leaves the table as
    it was, and a rerun of the same day gives the same table.  The staging
    folder is removed at the end.
    """
    spark = pages.sparkSession
    staging = f"{bronze_path.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    pages_to_bronze(fetch_day(pages, day), day).write.parquet(staging)
    try:
        rows = spark.read.schema(BRONZE_SCHEMA).parquet(staging)
        if rows.isEmpty():
            empty = spark.createDataFrame([], BRONZE_SCHEMA).drop("date_ingested")
            empty.write.mode("overwrite").parquet(f"{bronze_path.rstrip('/')}/date_ingested={date_text(day)}")
        else:
            (
                rows.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("date_ingested")
                .parquet(bronze_path)
            )
    finally:
        remove_own_folder(spark, staging)


def compact_bronze(spark: SparkSession, bronze_path: str) -> str:
    """Remove pages appended twice, rewriting the stored table all or nothing.

    Rows equal in (date_ingested, page_id, pos) are identical, so one row per
    key is kept.  Returns the path of the replaced copy, kept for the caller.
    """
    recover_interrupted_replace(spark, bronze_path)
    stored = spark.read.parquet(bronze_path)
    distinct = conform(stored, BRONZE_SCHEMA).dropDuplicates(["date_ingested", "page_id", "pos"])
    return replace_table(spark, distinct, bronze_path)
