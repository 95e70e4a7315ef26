"""Typing, renaming, indexing and de-duplication of raw listing rows.

These are the steps that turn bronze rows (attribute text as scraped) into
silver rows (one typed row per listing id).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listingkit.functions.parse import lenient_double, split_geo_point, truncating_int
from listingkit.operators.ordering import global_row_index
from listingkit.schemas import NOTEBOOK_RENAMES, NOTEBOOK_SILVER_COLUMNS, SILVER_COLUMNS, SILVER_RENAMES

# Pages per index bucket.  A bucket holds at most this many pages of one
# day, each with a bounded number of cards.
PAGE_BUCKET_WIDTH = 2048


def timestamp_value(now: dt.datetime | str | None) -> Column:
    """A processing-time column: the given wall-clock time, or the query time."""
    if now is None:
        return F.localtimestamp()
    if isinstance(now, dt.datetime):
        now = now.isoformat(sep=" ")
    return F.lit(str(now)).cast("timestamp_ntz")


def date_value(day: dt.date | str | None) -> Column:
    """A date column: the given day, or the current date."""
    if day is None:
        return F.current_date()
    return F.lit(str(day)).cast("date")


def add_row_index(bronze: DataFrame, name: str = "index") -> DataFrame:
    """Number bronze rows 0..n-1 by (date_ingested, page_id, pos).

    Identical rows (pages appended twice) get consecutive numbers.  The
    numbering does not depend on file layout or partitioning.
    """
    return global_row_index(
        bronze,
        ["date_ingested", "page_id", "pos"],
        [F.col("date_ingested"), F.floor(F.col("page_id") / PAGE_BUCKET_WIDTH)],
        name,
    )


def cast_measures_double(df: DataFrame) -> DataFrame:
    """Parse price, building size and land size text to doubles (renamed as in silver)."""
    return df.withColumns(
        {
            "price": lenient_double("price"),
            "building_sizes": lenient_double("building_size"),
            "land_sizes": lenient_double("land_size"),
        }
    )


def cast_rooms_int(df: DataFrame) -> DataFrame:
    """Parse bedroom and bathroom text to ints, truncating fractions."""
    return df.withColumns({"bedrooms": truncating_int("bedrooms"), "bathrooms": truncating_int("bathrooms")})


def cast_measures_int(df: DataFrame) -> DataFrame:
    """Parse price and sizes to ints by truncation (alternative silver profile)."""
    return df.withColumns(
        {
            "price": truncating_int("price"),
            "building_sizes": truncating_int("building_size"),
            "land_sizes": truncating_int("land_size"),
        }
    )


def add_coordinates(df: DataFrame, geo: str = "geo_point") -> DataFrame:
    """Split the geo point into latitude and longitude columns."""
    lat, lon = split_geo_point(geo)
    return df.withColumns({"latitude": lat, "longitude": lon})


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns by a {bronze name: layer name} mapping."""
    return df.withColumnsRenamed(mapping)


def type_listings(indexed: DataFrame, now=None) -> DataFrame:
    """Type and rename indexed bronze rows into silver columns (no de-duplication)."""
    renamed = rename_columns(add_coordinates(indexed), SILVER_RENAMES)
    typed = cast_rooms_int(renamed).withColumns(
        {
            "price": lenient_double("price"),
            "building_sizes": lenient_double("building_sizes"),
            "land_sizes": lenient_double("land_sizes"),
            "time_of_processing": timestamp_value(now),
        }
    )
    return typed.select(*SILVER_COLUMNS)


def keep_first_per_key(df: DataFrame, key: str | list[str], order_by: list[str]) -> DataFrame:
    """Keep one row per key: the first in ``order_by`` order.

    Written as a ranked window filtered to rank 1, which Spark plans with a
    per-partition group limit before the shuffle, so a key that holds a large
    share of all rows (such as the missing-id placeholder) is cut down to one
    candidate per input partition before it is exchanged.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    return df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1).drop("__rank")


def dedup_by_sku(df: DataFrame, order_by: str = "index") -> DataFrame:
    """One row per exact sku text: the row with the lowest ``order_by``."""
    return keep_first_per_key(df, "sku", [order_by])


def first_sightings(bronze: DataFrame, number: Callable[[DataFrame], DataFrame] = add_row_index) -> DataFrame:
    """The earliest raw row of each SKU, with its ``index`` among all rows.

    Rows are cut down to one per SKU before anything is parsed.  ``number``
    adds the index, and only the three columns that give the order go through
    it.
    """
    order = ["date_ingested", "page_id", "pos"]
    numbers = number(bronze.select(*order)).groupBy(*order).agg(F.min("index").alias("index"))
    return keep_first_per_key(bronze, "sku", order).join(numbers, order)


def build_silver(bronze: DataFrame, now=None) -> DataFrame:
    """Bronze rows to silver: keep and number the earliest row per SKU, then type and rename it."""
    return type_listings(first_sightings(bronze), now)


def build_silver_notebook(bronze: DataFrame, ingest_date=None, now=None) -> DataFrame:
    """The alternative silver profile.

    Integer measures, room counts kept as text, ``geo_point`` renamed to
    ``geo_points``, no coordinates, ``date_ingested`` overwritten with
    ``ingest_date`` and a ``time_of_ingestion`` column.
    """
    typed = rename_columns(first_sightings(bronze), NOTEBOOK_RENAMES).withColumns(
        {
            "price": truncating_int("price"),
            "building_sizes": truncating_int("building_sizes"),
            "land_sizes": truncating_int("land_sizes"),
            "date_ingested": date_value(ingest_date),
            "time_of_ingestion": timestamp_value(now),
        }
    )
    return typed.select(*NOTEBOOK_SILVER_COLUMNS)
