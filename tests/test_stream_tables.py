"""Streams read a table stored as a folder of files as they do one stored as a single file."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from listingkit import reports
from listingkit.schemas import BRONZE_SCHEMA


def _bronze(spark):
    cards = [(f"s{i % 7}", dt.date(2026, 5, 1 + i), 1, i, str(100 - 9 * (i // 7)), "House" if i % 2 else "Land") for i in range(21)]
    df = spark.createDataFrame(cards, "sku string, date_ingested date, page_id long, pos int, price string, category string")
    rest = {f.name: F.lit(None).cast(f.dataType) for f in BRONZE_SCHEMA.fields if f.name not in df.columns}
    return df.withColumns(rest | {"geo_point": F.array(F.lit(123.4), F.lit(15.85))}).select(*BRONZE_SCHEMA.names)


def _pages(spark):
    block = '<div class="ListingCell-AllInfo ListingUnit" data-sku="a"></div>'
    page = f'<div class="row ListingCell-row ListingCell-agent-redesign">{block}</div>'
    rows = [(i, "u", 200 if i % 3 else 404, dt.datetime(2026, 5, 1, i), page) for i in range(12)]
    return spark.createDataFrame(rows, "page_id long, url string, status_code int, fetched_at timestamp_ntz, html string")


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """The same tables twice: each a folder of three files, and each a single file."""
    root = tmp_path_factory.mktemp("tables")
    (root / "files").mkdir()
    tables = {"bronze_listings": _bronze(spark), "bronze_feed": _bronze(spark), "listing_pages": _pages(spark)}
    for name, df in tables.items():
        df.repartition(3).write.parquet(str(root / "folders" / f"{name}.parquet"))
        df.coalesce(1).write.parquet(str(root / "one" / name))
        shutil.copy(next((root / "one" / name).glob("part-*.parquet")), root / "files" / f"{name}.parquet")
    return str(root / "folders"), str(root / "files")


@pytest.mark.parametrize(
    "report",
    [
        "category_counts_stream",
        "daily_listing_counts_stream",
        "fetch_status_windows_stream",
        "pages_to_bronze_stream",
        "price_drop_alerts_stream",
        "radius_average_stream",
        "silver_listings_stream",
    ],
)
def test_folder_and_file_give_the_same(spark, stored, report):
    folders, files = (sorted(map(str, getattr(reports, report)(spark, path).collect())) for path in stored)
    assert folders and folders == files
