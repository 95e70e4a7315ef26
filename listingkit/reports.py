"""Runnable jobs over a folder of stored tables.

Every function here takes a Spark session and the folder that holds the
stored tables (``listing_pages``, ``bronze_listings``, ``silver_listings``,
``search_points``, each ``<name>.parquet``) and returns a DataFrame.  Jobs
that store tables write them under a fresh folder inside the cluster's shared
checkpoint folder and return what they read back.

The fixed parameters below are the defaults a scheduled run uses: the market
centre for radius questions, the processing time and the ingestion day of
the stored runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingkit.operators import (
    approx,
    audit,
    clean,
    comparables,
    groups,
    history,
    market,
    metrics,
    models,
    page_changes,
    price_index,
    properties,
    quality,
    radius,
    search,
)
from listingkit.plans import bronze as bronze_plans
from listingkit.plans import daily, day_sketches
from listingkit.plans import gold as gold_plans
from listingkit.plans import history as history_plans
from listingkit.plans import refresh as refresh_plans
from listingkit.plans import silver as silver_plans
from listingkit.plans import storage, withdraw
from listingkit.sources import cards, layers, pages
from listingkit.streaming import streams
from listingkit.sources.layers import read_bronze, read_silver, schema_report, write_layer
from listingkit.schemas import BRONZE_SCHEMA, DEFAULT_RADIUS_KM, GOLD_METRICS_SCHEMA

# Centre of the main metro market (degrees) used by the radius reports.
CENTRE_LAT = 15.85
CENTRE_LON = 123.40
RADIUS_KM = DEFAULT_RADIUS_KM
# Processing time and ingestion day stamped by the stored runs.
RUN_TIME = "2026-09-02 00:00:00"
RUN_DAY = "2026-09-02"
# Day at whose end silver is rebuilt by the point-in-time report.
AS_OF_DAY = "2026-06-01"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table as it is."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored bronze table, checked against and projected to the bronze schema."""
    return read_bronze(spark, f"{tables_dir.rstrip('/')}/bronze_listings.parquet")


def silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored silver table, checked against and projected to the silver schema."""
    return read_silver(spark, f"{tables_dir.rstrip('/')}/silver_listings.parquet")


def distinct_cards(bronze_rows: DataFrame) -> DataFrame:
    """One bronze row per (date_ingested, page_id, pos); such rows are copies."""
    return bronze_rows.dropDuplicates(["date_ingested", "page_id", "pos"])


# --- radius -----------------------------------------------------------------


def avg_price_within_radius(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean asking price of the listings within RADIUS_KM of the market centre."""
    return radius.avg_price_within_radius(silver(spark, tables_dir), CENTRE_LAT, CENTRE_LON, RADIUS_KM)


def radius_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings within RADIUS_KM of the market centre, with their distance."""
    kept = radius.radius_filter(silver(spark, tables_dir), CENTRE_LAT, CENTRE_LON, RADIUS_KM)
    return kept.select("index", "sku", "price", "latitude", "longitude", "distance_km")


def great_circle_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance from every listing to the market centre."""
    s = silver(spark, tables_dir).select("index", "latitude", "longitude")
    return radius.with_distance(s, CENTRE_LAT, CENTRE_LON)


# --- typing and de-duplication ------------------------------------------------


def row_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bronze row numbered in ingestion order."""
    b = bronze(spark, tables_dir).select("date_ingested", "page_id", "pos", "sku", "price")
    return clean.add_row_index(b).select("index", "date_ingested", "page_id", "pos", "sku", "price")


def dedup_by_sku(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earliest bronze row of every SKU text, with its row number."""
    b = bronze(spark, tables_dir).select("sku", "date_ingested", "page_id", "pos", "price", "category")
    return clean.dedup_by_sku(clean.add_row_index(b)).select(
        "sku", "index", "date_ingested", "page_id", "pos", "price", "category"
    )


def cast_measures_double(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price and sizes of every distinct card parsed to doubles."""
    b = distinct_cards(bronze(spark, tables_dir).select("date_ingested", "page_id", "pos", "price", "building_size", "land_size"))
    return clean.cast_measures_double(b).select(
        "date_ingested", "page_id", "pos", "price", "building_sizes", "land_sizes"
    )


def cast_rooms_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bedroom and bathroom counts of every distinct card parsed to ints."""
    b = distinct_cards(bronze(spark, tables_dir).select("date_ingested", "page_id", "pos", "bedrooms", "bathrooms"))
    return clean.cast_rooms_int(b).select("date_ingested", "page_id", "pos", "bedrooms", "bathrooms")


def cast_measures_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price and sizes of every distinct card truncated to ints."""
    b = distinct_cards(bronze(spark, tables_dir).select("date_ingested", "page_id", "pos", "price", "building_size", "land_size"))
    return clean.cast_measures_int(b).select("date_ingested", "page_id", "pos", "price", "building_sizes", "land_sizes")


def split_geo_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latitude and longitude of every distinct card's geo point."""
    b = distinct_cards(bronze(spark, tables_dir).select("date_ingested", "page_id", "pos", "geo_point"))
    return clean.add_coordinates(b).select("date_ingested", "page_id", "pos", "latitude", "longitude")


# --- gold metrics and counts -------------------------------------------------


def explode_subcategories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per label of every silver listing."""
    return metrics.explode_subcategories(silver(spark, tables_dir))


def category_subcategory_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label occurrences within each category."""
    return metrics.category_subcategory_counts(silver(spark, tables_dir))


# --- market summaries over silver -------------------------------------------


def furnished_share_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings per (category, furnished) and their share of the category."""
    return market.furnished_share_by_category(silver(spark, tables_dir))


def bedroom_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings and exact lower-median counted price per (category, bedrooms)."""
    return market.bedroom_distribution(silver(spark, tables_dir))


def year_built_decades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings and mean counted price per decade of construction (NULL: unknown year)."""
    return market.year_built_decades(silver(spark, tables_dir))


def price_outliers_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings priced below q1 - fence*iqr or above q3 + fence*iqr of their category."""
    return market.price_outliers_by_category(silver(spark, tables_dir))


def category_price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and counted-price statistics per category."""
    return market.category_price_stats(silver(spark, tables_dir))


def price_per_area_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and exact lower-median price per m² of building and of land, per category."""
    return market.price_per_area_by_category(silver(spark, tables_dir))


def price_per_area_by_subdivision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Building price per m² across subdivisions (qualifying listings only)."""
    return market.price_per_area_by_subdivision(silver(spark, tables_dir))


def top_listings_by_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The k highest counted prices per category (ties: lower index first)."""
    return market.top_listings_by_price(silver(spark, tables_dir), k=10)


def top_subdivisions_by_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subdivisions with the highest mean counted price among those with enough listings."""
    return market.top_subdivisions_by_price(silver(spark, tables_dir), k=20, min_listings=5)


def new_development_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of listings marked as new developments, per category."""
    return market.new_development_share(silver(spark, tables_dir))


def subcategory_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings carrying each unordered pair of two different labels."""
    return market.subcategory_pair_counts(silver(spark, tables_dir))


def running_avg_price_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running mean counted price within each category in (date_ingested, index) order."""
    return market.running_avg_price_by_category(silver(spark, tables_dir))


def rolling_avg_price_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and mean counted price of listings first kept in the last ``days`` days, per day."""
    return market.rolling_avg_price_7d(silver(spark, tables_dir))


def listing_density_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings, counted prices and mean price per grid cell of 1/cells_per_degree degrees."""
    return market.listing_density_grid(silver(spark, tables_dir))


def cross_sku_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Properties posted under several listing ids: equal coordinates and sizes."""
    return market.cross_sku_duplicates(silver(spark, tables_dir))


# --- listing history over bronze --------------------------------------------


def daily_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: distinct cards, cards with a positive finite price, mean and lower median."""
    return history.daily_price_index(bronze(spark, tables_dir))


def daily_new_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: distinct SKUs seen, SKUs seen for the first time, rows without an id."""
    return history.daily_new_listings(bronze(spark, tables_dir))


def days_on_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per SKU: first and last day seen, days seen, span, and whether still listed."""
    return history.days_on_market(bronze(spark, tables_dir))


def relisted_after_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each time a SKU was absent for more than ``min_gap_days`` days and came back."""
    return history.relisted_after_gap(bronze(spark, tables_dir), min_gap_days=14)


def weekly_active_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct SKUs per (Monday-starting week, category)."""
    return history.weekly_active_listings(bronze(spark, tables_dir))


def sku_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(sku, day) pairs shown with more than one distinct price text."""
    return history.sku_conflicts(bronze(spark, tables_dir))


def sku_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day on which a SKU's day price differs from its previous priced day."""
    return history.sku_price_changes(bronze(spark, tables_dir))


def sku_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price spells kept as a stored history: built up to the day before the
    last bronze day, then extended by the last day; read back."""
    b = bronze(spark, tables_dir)
    days = [r[0] for r in b.select("date_ingested").distinct().orderBy(F.col("date_ingested").desc()).limit(2).collect()]
    root = _run_root(spark, "sku_price_history")
    if len(days) < 2:
        history_plans.initialise_price_history(b, root, days[0])
    else:
        history_plans.initialise_price_history(b, root, days[1])
        history_plans.extend_price_history(spark, root, b, days[0])
    return history_plans.read_price_history(spark, root)


# --- data quality -------------------------------------------------------------


def bronze_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw text column: rows, N/A, empty, blank, padded, NULL and distinct values."""
    return quality.bronze_field_profile(bronze(spark, tables_dir))


def cast_failure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per numeric raw field: rows marked absent, parsed, failed and parsed as NaN."""
    return quality.cast_failure_report(bronze(spark, tables_dir))


def geo_point_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct SKU texts per geo-point class."""
    return quality.geo_point_anomalies(bronze(spark, tables_dir))


def search_point_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate search centres and radii; ``reason`` names the first failing check."""
    return quality.search_point_check(table(spark, tables_dir, "search_points"))


def search_point_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store usable and rejected search points as two tables; read back the rejected ones with their reason."""
    root = _run_root(spark, "search_point_quarantine")
    accepted, rejected = quality.split_search_points(table(spark, tables_dir, "search_points"))
    write_layer(accepted, f"{root}/accepted")
    return layers.write_and_read_back(spark, rejected, f"{root}/quarantine")


def bronze_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored bronze table's columns against the declared bronze schema."""
    stored = table(spark, tables_dir, "bronze_listings")
    return schema_report(spark, stored, BRONZE_SCHEMA)


# --- pages --------------------------------------------------------------------


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored pages in the declared page columns, with their fetch time."""
    return pages.scan_pages(spark, f"{tables_dir.rstrip('/')}/listing_pages.parquet", ("fetched_at",))


def page_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored pages projected to the declared page columns."""
    return pages.scan_pages(spark, f"{tables_dir.rstrip('/')}/listing_pages.parquet")


def page_status_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page row with an ``ok`` flag; ok and not-ok rows partition the input."""
    return pages.page_status_flags(page_scan(spark, tables_dir))


def failed_pages_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct page_id whose status is not exactly 200 (NULL included)."""
    return pages.failed_pages_report(_pages(spark, tables_dir))


def page_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct pages per (fetch date, status) with the share of that day's pages."""
    return pages.page_status_summary(_pages(spark, tables_dir))


def cards_per_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards and cards with a listing block on every successfully fetched page."""
    ok = bronze_plans.distinct_ok_pages(_pages(spark, tables_dir))
    per_page = cards.page_cards(ok, ("url", "fetched_at")).dropDuplicates(["page_id"])
    return cards.card_counts(per_page, ("url", "fetched_at"))


def listing_card_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing-block attributes of every card on every successfully fetched page."""
    ok = bronze_plans.distinct_ok_pages(_pages(spark, tables_dir))
    per_page = cards.page_cards(ok).dropDuplicates(["page_id"])
    return cards.explode_cards(per_page)


# --- stored runs ----------------------------------------------------------------


def _run_root(spark: SparkSession, name: str) -> str:
    return storage.new_location(spark, name)


def bronze_listings_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the stored pages into a new bronze table (and failed-pages table); read it back."""
    root = _run_root(spark, "bronze_listings_load")
    bronze_plans.load_bronze(_pages(spark, tables_dir), f"{root}/bronze", f"{root}/failed_pages", RUN_DAY)
    return read_bronze(spark, f"{root}/bronze")


def _last_fetch_day(pages_df: DataFrame):
    return pages_df.where(pages.is_ok()).agg(F.max(F.to_date("fetched_at"))).first()[0]


def bronze_day_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the last fetch day of a day-partitioned copy of bronze with that day's pages."""
    root = _run_root(spark, "bronze_day_append")
    path = f"{root}/bronze"
    bronze_plans.create_day_partitioned_bronze(bronze(spark, tables_dir), path)
    page_df = _pages(spark, tables_dir)
    bronze_plans.append_bronze_day(page_df, path, _last_fetch_day(page_df))
    return bronze_plans.read_day_partitioned_bronze(spark, path)


def bronze_exact_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact a stored copy of bronze in place, removing pages appended twice."""
    root = _run_root(spark, "bronze_exact_dedup")
    path = f"{root}/bronze"
    write_layer(bronze(spark, tables_dir), path)
    bronze_plans.compact_bronze(spark, path)
    return read_bronze(spark, path)


def silver_listings_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build silver from stored bronze, write it, and read it back."""
    root = _run_root(spark, "silver_listings_build")
    silver_plans.silver_job(spark, f"{tables_dir.rstrip('/')}/bronze_listings.parquet", f"{root}/silver", RUN_TIME)
    return read_silver(spark, f"{root}/silver")


def silver_listings_notebook_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alternative silver profile of stored bronze."""
    return clean.build_silver_notebook(bronze(spark, tables_dir), RUN_DAY, RUN_TIME)


def silver_notebook_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the alternative silver profile as a table of its own and read it back."""
    path = f"{_run_root(spark, 'silver_notebook_store')}/silver"
    silver_plans.notebook_silver_job(spark, f"{tables_dir}/bronze_listings.parquet", path, RUN_DAY, RUN_TIME)
    return spark.read.parquet(path)


def silver_as_of_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver as it stood at the end of AS_OF_DAY, rebuilt from the bronze history."""
    return silver_plans.silver_as_of(bronze(spark, tables_dir), AS_OF_DAY, RUN_TIME)


def silver_merge_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the last bronze day into a stored copy of silver; read the result back."""
    root = _run_root(spark, "silver_merge_day")
    path = f"{root}/silver"
    write_layer(silver(spark, tables_dir), path)
    b = bronze(spark, tables_dir)
    last_day = b.agg(F.max("date_ingested")).first()[0]
    silver_plans.merge_silver_day(spark, path, b, last_day, RUN_TIME)
    return read_silver(spark, path)


def gold_price_metrics_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the gold price metrics of stored silver; read them back."""
    root = _run_root(spark, "gold_price_metrics_build")
    write_layer(metrics.price_metrics(silver(spark, tables_dir), RUN_TIME), f"{root}/gold_price_metrics")
    return spark.read.parquet(f"{root}/gold_price_metrics")


def gold_category_counts_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the category counts of stored silver; read them back."""
    root = _run_root(spark, "gold_category_counts_build")
    write_layer(metrics.category_counts(silver(spark, tables_dir), RUN_TIME), f"{root}/gold_category_counts")
    return spark.read.parquet(f"{root}/gold_category_counts")


def gold_subcategory_counts_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the label counts of stored silver; read them back."""
    root = _run_root(spark, "gold_subcategory_counts_build")
    write_layer(metrics.subcategory_counts(silver(spark, tables_dir), RUN_TIME), f"{root}/gold_subcategory_counts")
    return spark.read.parquet(f"{root}/gold_subcategory_counts")


def gold_layer_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all three gold tables from stored silver and return the radius average."""
    root = _run_root(spark, "gold_layer_build")
    return gold_plans.gold_job(
        spark,
        f"{tables_dir.rstrip('/')}/silver_listings.parquet",
        gold_plans.GoldPaths.under(root),
        CENTRE_LAT,
        CENTRE_LON,
        RADIUS_KM,
        RUN_TIME,
    )


def listing_layers_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages to bronze, silver and gold in one run; the radius average of the new silver."""
    root = _run_root(spark, "listing_layers_refresh")
    return refresh_plans.refresh_layers(
        spark,
        _pages(spark, tables_dir),
        refresh_plans.LayerPaths.under(root),
        CENTRE_LAT,
        CENTRE_LON,
        RADIUS_KM,
        RUN_DAY,
        RUN_TIME,
    )


def listing_layers_daily_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the latest day's pages into stored copies of bronze, silver and gold; the new price metrics."""
    paths = refresh_plans.LayerPaths.under(_run_root(spark, "listing_layers_daily_run"))
    bronze_plans.create_day_partitioned_bronze(bronze(spark, tables_dir), paths.bronze)
    write_layer(silver(spark, tables_dir), paths.silver)
    return daily.run_day(spark, _pages(spark, tables_dir), paths, now=RUN_TIME)


def listing_layers_withdraw_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Withdraw silver's latest day from versioned copies of all layers; the new price metrics."""
    root = _run_root(spark, "listing_layers_withdraw_day")
    store = withdraw.create_layers(spark, root, bronze(spark, tables_dir), silver(spark, tables_dir), RUN_TIME)
    version = withdraw.withdraw_day(store, now=RUN_TIME)
    return store.read("gold_price_metrics", GOLD_METRICS_SCHEMA, version)


def property_master_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store one record per physical property and read the table back."""
    path = f"{_run_root(spark, 'property_master_build')}/properties"
    return layers.write_and_read_back(spark, properties.property_master(bronze(spark, tables_dir)), path)


def silver_bronze_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing ids on which stored silver and the bronze history disagree."""
    return audit.audit_silver(silver(spark, tables_dir), bronze(spark, tables_dir))


def layer_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write stored silver to a new path as unpartitioned Parquet and read it back."""
    root = _run_root(spark, "layer_sink")
    return layers.write_and_read_back(spark, silver(spark, tables_dir), f"{root}/silver")


# --- buyer searches -------------------------------------------------------------


def radius_price_by_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings and mean price within every valid search centre's radius."""
    return search.radius_price_by_point(silver(spark, tables_dir), table(spark, tables_dir, "search_points"))


def nearest_listings_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five listings nearest to every valid search centre."""
    return search.nearest_listings(silver(spark, tables_dir), table(spark, tables_dir, "search_points"), k=5)


def search_point_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest day's new listings within every valid search centre's radius."""
    return search.search_point_alerts(silver(spark, tables_dir), table(spark, tables_dir, "search_points"))


# --- approximate summaries and property groups ----------------------------------


def approx_distinct_skus_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct SKUs per day (HyperLogLog++), ids ``N/A`` and ``''`` left out."""
    return approx.approx_distinct_skus_daily(bronze(spark, tables_dir))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate price quantiles per category from a mergeable quantile sketch."""
    return approx.approx_price_quantiles(silver(spark, tables_dir))


def approx_top_subdivisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subdivisions holding at least ``share`` of all raw rows, with their row counts."""
    return approx.approx_top_subdivisions(bronze(spark, tables_dir))


def duplicate_listing_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SKUs in groups of two or more linked by shared exact points."""
    return groups.duplicate_listing_groups(bronze(spark, tables_dir))


# --- models ---------------------------------------------------------------------


def price_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict asking price from category, sizes, rooms, year, location and labels."""
    return models.price_model(silver(spark, tables_dir))


def category_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infer the property category from sizes, rooms, labels and price."""
    return models.category_model(silver(spark, tables_dir))


def price_anomaly_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag listings whose building price per m² departs strongly from their peers'."""
    return models.price_anomaly_model(silver(spark, tables_dir))


def listing_geo_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster listing locations into k market areas with k-means."""
    return models.listing_geo_clusters(silver(spark, tables_dir), k=8)


# --- streams --------------------------------------------------------------------
# Each report runs its stream over the stored table until everything available
# has been processed, then returns the sink's current state.


def pages_to_bronze_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bronze rows a page stream has produced so far."""
    root = _run_root(spark, "pages_to_bronze_stream")
    streams.pages_to_bronze_stream(
        spark, f"{tables_dir.rstrip('/')}/listing_pages.parquet", f"{root}/bronze", f"{root}/failed_pages", f"{root}/_checkpoint"
    )
    return streams.read_stream_bronze(spark, f"{root}/bronze")


def silver_listings_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The silver table a listing stream maintains: one row per SKU."""
    root = _run_root(spark, "silver_listings_stream")
    streams.silver_listings_stream(
        spark, f"{tables_dir.rstrip('/')}/bronze_listings.parquet", f"{root}/silver", f"{root}/_checkpoint"
    )
    return streams.read_stream_silver(spark, f"{root}/silver")


def category_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current distinct listings per category from the stored deltas."""
    root = _run_root(spark, "category_counts_stream")
    streams.category_counts_stream(spark, f"{tables_dir.rstrip('/')}/bronze_listings.parquet", root)
    return streams.read_category_counts(spark, root)


def radius_average_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the current average price within the circle (NULL when none, NaN when a kept price is NaN)."""
    root = _run_root(spark, "radius_average_stream")
    streams.radius_average_stream(
        spark, f"{tables_dir.rstrip('/')}/bronze_listings.parquet", root, CENTRE_LAT, CENTRE_LON, RADIUS_KM
    )
    return streams.read_radius_average(spark, root)


def price_drop_alerts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Falls of watched listings' prices to 10% or more below their first, maintained from the feed."""
    root = _run_root(spark, "price_drop_alerts_stream")
    streams.price_drop_alerts_stream(spark, f"{tables_dir.rstrip('/')}/bronze_feed.parquet", root, min_drop_pct=10.0)
    return streams.read_price_drop_alerts(spark, root)


def daily_listing_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct cards and listing ids per day, maintained from the bronze stream."""
    root = _run_root(spark, "daily_listing_counts_stream")
    streams.daily_listing_counts_stream(spark, f"{tables_dir.rstrip('/')}/bronze_listings.parquet", root)
    return streams.read_daily_listing_counts(spark, root)


def fetch_status_windows_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly fetched pages per status from the page stream, late fetches dropped."""
    root = _run_root(spark, "fetch_status_windows_stream")
    streams.fetch_status_windows_stream(spark, f"{tables_dir.rstrip('/')}/listing_pages.parquet", root)
    return spark.read.parquet(f"{root}/windows")


# --- further market and history reports --------------------------------------------


def price_drop_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings priced at least 10% below their first day price on their latest priced day."""
    return history.price_drop_listings(bronze(spark, tables_dir), min_drop_pct=10.0)


def stale_silver_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver listings not seen in bronze for 30 days or more."""
    return history.stale_silver_listings(silver(spark, tables_dir), bronze(spark, tables_dir), stale_days=30)


def subdivision_monthly_price_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly lower-median building price per m² of every subdivision."""
    return market.subdivision_monthly_price_trend(silver(spark, tables_dir))


def listing_supply_by_cell_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New listings per week and tenth-of-a-degree grid cell."""
    return history.listing_supply_by_cell_week(bronze(spark, tables_dir))


def days_on_market_by_category_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings and lower-median days on market per category and month of first sighting."""
    return history.days_on_market_by_category_month(bronze(spark, tables_dir))


def listing_comparable_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each listing is worth by the ten most comparable ones near it, and how its price compares."""
    return comparables.comparable_values(silver(spark, tables_dir))


def repeat_listing_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly asking-price index that compares each listing only with itself."""
    return price_index.repeat_listing_price_index(bronze(spark, tables_dir))


def result_page_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings that appeared, vanished or got another price between two fetches of a result page."""
    return page_changes.result_page_changes(pages.scan_pages(spark, f"{tables_dir.rstrip('/')}/listing_pages.parquet", ("fetched_at",)))


def approx_distinct_skus_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About how many distinct listings each span of weeks saw, and how many stayed, from stored daily summaries."""
    root = _run_root(spark, "approx_distinct_skus_by_period")
    day_sketches.add_days(bronze(spark, tables_dir), root)
    return day_sketches.distinct_by_weeks(day_sketches.read_days(spark, root))
