"""Silver jobs: typed, de-duplicated listings from bronze."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingkit.operators.clean import (
    PAGE_BUCKET_WIDTH,
    build_silver,
    build_silver_notebook,
    date_value,
    first_sightings,
    type_listings,
)
from listingkit.operators.ordering import global_row_index
from listingkit.plans.storage import mark_finished, remove_own_folder, unfinished_folders
from listingkit.sources.layers import check_schema, conform, read_bronze, write_layer
from listingkit.schemas import BRONZE_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA

# Folders inside a silver table that hold the rows of a merge until all are appended.
ADDITIONS = "_additions-"


def silver_job(spark: SparkSession, bronze_path: str, silver_path: str, now=None, mode: str = "errorifexists") -> None:
    """Check stored bronze against its schema, build silver and write it."""
    bronze = read_bronze(spark, bronze_path)
    write_layer(build_silver(bronze, now), silver_path, mode)


def notebook_silver_job(
    spark: SparkSession, bronze_path: str, silver_path: str, ingest_date=None, now=None, mode: str = "errorifexists"
) -> None:
    """The alternative silver profile, written to its own path."""
    bronze = read_bronze(spark, bronze_path)
    write_layer(build_silver_notebook(bronze, ingest_date, now), silver_path, mode)


def silver_as_of(bronze: DataFrame, as_of, now=None) -> DataFrame:
    """Silver as it stood at the end of day ``as_of``: built from rows up to that day only."""
    return build_silver(bronze.where(F.col("date_ingested") <= date_value(as_of)), now)


def day_candidates(bronze: DataFrame, existing: DataFrame, day, now=None) -> DataFrame:
    """One day of bronze typed as silver rows and numbered after the existing table.

    Candidates are numbered ``max(existing index, or -1) + 1 +`` their
    position in (page_id, pos) order; the first candidate per SKU is kept.
    """
    rows = bronze.where(F.col("date_ingested") == date_value(day))
    base = existing.agg(F.coalesce(F.max("index"), F.lit(-1))).scalar()

    def number(keys: DataFrame) -> DataFrame:
        placed = global_row_index(keys, ["page_id", "pos"], [F.floor(F.col("page_id") / PAGE_BUCKET_WIDTH)], "__pos")
        return placed.withColumn("index", (base + 1 + F.col("__pos")).cast("long")).drop("__pos")

    return type_listings(first_sightings(rows, number), now)


def merge_day_rows(existing: DataFrame, bronze: DataFrame, day, now=None) -> DataFrame:
    """Rows a merge of day ``day`` adds: candidates whose SKU is not yet in silver."""
    candidates = day_candidates(bronze, existing, day, now)
    return candidates.join(existing.select("sku"), "sku", "left_anti").select(*SILVER_COLUMNS)


def merge_silver_day(spark: SparkSession, silver_path: str, bronze: DataFrame, day, now=None) -> None:
    """Upsert one day of bronze into the stored silver table.

    Known SKUs keep their stored rows, so the merge only ever *adds* rows.
    The new rows are first stored, with their numbers, in a folder inside the
    table that readers skip, and then appended.  If a run stops between the
    two, or with only some files published, the next one first appends what is
    missing of them, with the same numbers.
    """
    for additions in unfinished_folders(spark, silver_path, ADDITIONS):
        _append_missing(spark, silver_path, additions)
        mark_finished(spark, additions)
    existing = spark.read.parquet(silver_path)
    check_schema(existing, SILVER_SCHEMA, "silver")
    added = merge_day_rows(conform(existing, SILVER_SCHEMA), conform(bronze, BRONZE_SCHEMA), day, now)
    additions = f"{silver_path.rstrip('/')}/{ADDITIONS}{uuid.uuid4().hex}"
    added.write.parquet(additions)
    _append_missing(spark, silver_path, additions)
    remove_own_folder(spark, additions)


def _append_missing(spark: SparkSession, silver_path: str, additions: str) -> None:
    """Append the stored additions whose SKU the silver table lacks."""
    stored = spark.read.parquet(silver_path).select("sku")
    missing = spark.read.schema(SILVER_SCHEMA).parquet(additions).join(stored, "sku", "left_anti")
    missing.select(*SILVER_COLUMNS).write.mode("append").parquet(silver_path)
