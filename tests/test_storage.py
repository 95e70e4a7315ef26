"""Stored layers: save modes, schema checks, day replacement, merges and compaction."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from listingkit.operators import clean
from listingkit.plans import bronze as bronze_plans
from listingkit.plans import silver as silver_plans
from listingkit.plans.gold import GoldPaths, gold_job
from listingkit.plans.storage import path_exists
from listingkit.plans.refresh import LayerPaths, refresh_layers
from listingkit.schemas import BRONZE_SCHEMA, SILVER_COLUMNS
from listingkit.sources.layers import SchemaMismatch, read_bronze, read_silver, write_and_read_back, write_layer
from listingkit.sources.pages import scan_pages

NOW = "2026-09-02 00:00:00"


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_sink_refuses_existing_path_and_overwrites_on_request(spark, sf0001, scratch):
    silver = spark.read.parquet(f"{sf0001}/silver_listings.parquet").select(*SILVER_COLUMNS)
    path = f"{scratch}/silver"
    back = write_and_read_back(spark, silver, path)
    assert _same(back, silver) and back.schema == silver.schema
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_layer(silver.limit(3), path)
    assert spark.read.parquet(path).count() == silver.count()
    write_layer(silver.limit(3), path, "overwrite")
    assert spark.read.parquet(path).count() == 3


def test_silver_job_checks_bronze_schema(spark, sf0001, scratch):
    bad = spark.read.parquet(f"{sf0001}/bronze_listings.parquet").withColumn("pos", F.col("pos").cast("string"))
    bad.write.parquet(f"{scratch}/bad")
    with pytest.raises(SchemaMismatch, match="pos"):
        silver_plans.silver_job(spark, f"{scratch}/bad", f"{scratch}/silver", NOW)


def test_page_scan_without_status_and_with_bad_schema(spark, sf0001, scratch):
    pages = spark.read.parquet(f"{sf0001}/pages.parquet")
    pages.write.parquet(f"{scratch}/pages")
    scanned = scan_pages(spark, f"{scratch}/pages")
    assert scanned.columns == ["page_id", "url", "status_code", "html"]
    assert scanned.where(F.col("status_code") != 200).count() == 0 and scanned.count() == pages.count()
    pages.withColumn("page_id", F.col("page_id").cast("string")).write.parquet(f"{scratch}/bad_pages")
    with pytest.raises(SchemaMismatch):
        scan_pages(spark, f"{scratch}/bad_pages")


def test_day_append_replaces_only_that_day(spark, sf001, scratch):
    bronze = read_bronze(spark, f"{sf001}/bronze_listings.parquet")
    pages = spark.read.parquet(f"{sf001}/listing_pages.parquet")
    path = f"{scratch}/bronze"
    bronze_plans.create_day_partitioned_bronze(bronze, path)
    day = pages.where("status_code = 200").agg(F.max(F.to_date("fetched_at"))).first()[0]
    bronze_plans.append_bronze_day(pages, path, day)
    first = bronze_plans.read_day_partitioned_bronze(spark, path).cache()
    others = bronze.where(F.col("date_ingested") != F.lit(day))
    assert _same(first.where(F.col("date_ingested") != F.lit(day)), others)
    expected_day = bronze_plans.pages_to_bronze(bronze_plans.fetch_day(pages, day), day)
    assert _same(first.where(F.col("date_ingested") == F.lit(day)), expected_day)
    bronze_plans.append_bronze_day(pages, path, day)
    assert _same(bronze_plans.read_day_partitioned_bronze(spark, path), first)


def test_compaction_is_idempotent(spark, sf001, scratch):
    bronze = read_bronze(spark, f"{sf001}/bronze_listings.parquet")
    path = f"{scratch}/bronze"
    write_layer(bronze, path)
    bronze_plans.compact_bronze(spark, path)
    once = read_bronze(spark, path).cache()
    assert once.count() == bronze.dropDuplicates(["date_ingested", "page_id", "pos"]).count()
    assert once.count() == once.distinct().count()
    bronze_plans.compact_bronze(spark, path)
    assert _same(read_bronze(spark, path), once)


def test_merge_day_adds_new_skus_once(spark, sf001, scratch):
    bronze = read_bronze(spark, f"{sf001}/bronze_listings.parquet")
    existing = read_silver(spark, f"{sf001}/silver_listings.parquet")
    path = f"{scratch}/silver"
    write_layer(existing, path)
    day = bronze.agg(F.max("date_ingested")).first()[0]
    silver_plans.merge_silver_day(spark, path, bronze, day, NOW)
    merged = read_silver(spark, path).cache()
    assert _same(merged.join(existing.select("sku"), "sku", "left_semi").select(*existing.columns), existing)
    added = merged.join(existing.select("sku"), "sku", "left_anti")
    day_skus = bronze.where(F.col("date_ingested") == F.lit(day)).select("sku").distinct()
    assert added.count() == day_skus.join(existing.select("sku"), "sku", "left_anti").count()
    assert added.agg(F.min("index")).first()[0] > existing.agg(F.max("index")).first()[0]
    silver_plans.merge_silver_day(spark, path, bronze, day, NOW)
    assert _same(read_silver(spark, path), merged)


def test_as_of_ignores_later_rows(spark, sf001):
    bronze = read_bronze(spark, f"{sf001}/bronze_listings.parquet")
    cut = dt.date(2026, 5, 1)
    a = silver_plans.silver_as_of(bronze, cut, NOW)
    b = clean.build_silver(bronze.where(F.col("date_ingested") <= F.lit(cut)), NOW)
    changed_later = bronze.withColumn("price", F.when(F.col("date_ingested") > F.lit(cut), F.lit("1")).otherwise(F.col("price")))
    c = silver_plans.silver_as_of(changed_later, cut, NOW)
    assert _same(a, b) and _same(a, c)


def test_gold_job_and_refresh_rerun(spark, sf0001, scratch):
    paths = GoldPaths.under(f"{scratch}/gold")
    avg = gold_job(spark, f"{sf0001}/silver_listings.parquet", paths, 15.85, 123.4, now=NOW).first()[0]
    stamps = {spark.read.parquet(p).select("time_of_processing").distinct().first()[0] for p in (paths.metrics, paths.category_counts, paths.subcategory_counts)}
    assert stamps == {dt.datetime(2026, 9, 2)}
    with pytest.raises(AnalysisException):
        gold_job(spark, f"{sf0001}/silver_listings.parquet", paths, 15.85, 123.4, now=NOW)
    assert avg is not None
    # The last target exists, so the first isn't written either.
    half = GoldPaths(f"{scratch}/new_metrics", f"{scratch}/new_counts", paths.subcategory_counts)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        gold_job(spark, f"{sf0001}/silver_listings.parquet", half, 15.85, 123.4, now=NOW)
    assert not path_exists(spark, half.metrics)
    pages = scan_pages(spark, f"{sf0001}/listing_pages.parquet", ("fetched_at",))
    layer_paths = LayerPaths.under(f"{scratch}/run")
    first = refresh_layers(spark, pages, layer_paths, 15.85, 123.4, ingest_date="2026-09-02", now=NOW).first()[0]
    tables = {p: spark.read.parquet(p).collect() for p in (layer_paths.bronze, layer_paths.silver, layer_paths.gold.metrics)}
    again = refresh_layers(spark, pages, layer_paths, 15.85, 123.4, ingest_date="2026-09-02", now=NOW, mode="overwrite").first()[0]
    assert first == again
    for p, rows in tables.items():
        assert sorted(map(str, spark.read.parquet(p).collect())) == sorted(map(str, rows))
    with pytest.raises(ValueError):
        refresh_layers(spark, pages, layer_paths, 95.0, 0.0, mode="overwrite")


def test_price_history_extends_day_by_day(spark, sf001, scratch):
    from listingkit.operators.history import sku_price_history
    from listingkit.plans import history as history_plans

    bronze = read_bronze(spark, f"{sf001}/bronze_listings.parquet").cache()
    days = [r[0] for r in bronze.select("date_ingested").distinct().orderBy("date_ingested").collect()]
    root = f"{scratch}/history"
    history_plans.initialise_price_history(bronze, root, days[-5])
    closed_before = spark.read.parquet(f"{root}/closed").collect()
    for day in days[-4:]:
        history_plans.extend_price_history(spark, root, bronze, day)
    history_plans.extend_price_history(spark, root, bronze, days[-1])  # a rerun changes nothing
    got = history_plans.read_price_history(spark, root)
    assert _same(got, sku_price_history(bronze).select(*history_plans.SPELL_COLUMNS))
    closed_after = spark.read.parquet(f"{root}/closed").where(F.col("day") == F.lit(days[-5])).collect()
    assert sorted(map(str, closed_after)) == sorted(map(str, closed_before))


def test_replace_recovers_after_a_stop_between_renames(spark, sf0001, scratch):
    from listingkit.plans.storage import recover_interrupted_replace

    bronze = read_bronze(spark, f"{sf0001}/bronze_listings.parquet")
    path = f"{scratch}/bronze"
    # A stop after the old copy was moved aside and before the new one was published.
    bronze.dropDuplicates(["date_ingested", "page_id", "pos"]).write.parquet(f"{path}.staging-abc")
    bronze.write.parquet(f"{path}.replaced-abc")
    assert recover_interrupted_replace(spark, path)
    bronze_plans.compact_bronze(spark, path)
    assert read_bronze(spark, path).count() == bronze.dropDuplicates(["date_ingested", "page_id", "pos"]).count()


def test_day_append_with_no_pages_that_day_empties_it(spark, sf001, scratch):
    bronze = read_bronze(spark, f"{sf001}/bronze_listings.parquet")
    pages = spark.read.parquet(f"{sf001}/listing_pages.parquet")
    path = f"{scratch}/bronze"
    bronze_plans.create_day_partitioned_bronze(bronze, path)
    day = bronze.agg(F.min("date_ingested")).first()[0]
    no_pages = pages.where(F.to_date("fetched_at") != F.lit(day))
    bronze_plans.append_bronze_day(no_pages, path, day)
    after = bronze_plans.read_day_partitioned_bronze(spark, path)
    assert after.where(F.col("date_ingested") == F.lit(day)).count() == 0
    assert _same(after, bronze.where(F.col("date_ingested") != F.lit(day)))
    assert not [p for p in os.listdir(path) if p.startswith("_staging")]


def test_merge_day_into_empty_silver_numbers_from_zero(spark, sf001, scratch):
    from listingkit.schemas import SILVER_SCHEMA

    bronze = read_bronze(spark, f"{sf001}/bronze_listings.parquet")
    path = f"{scratch}/silver"
    spark.createDataFrame([], SILVER_SCHEMA).write.parquet(path)
    day = bronze.agg(F.min("date_ingested")).first()[0]
    silver_plans.merge_silver_day(spark, path, bronze, day, NOW)
    merged = read_silver(spark, path)
    rows_that_day = bronze.where(F.col("date_ingested") == F.lit(day)).count()
    assert merged.agg(F.min("index")).first()[0] == 0
    assert merged.agg(F.max("index")).first()[0] <= rows_that_day - 1
    assert merged.count() == bronze.where(F.col("date_ingested") == F.lit(day)).select("sku").distinct().count()
