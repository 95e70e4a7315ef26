"""Streaming jobs: results independent of batching and arrival order; restarts safe."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from listingkit.operators import clean
from listingkit.operators.radius import avg_price_within_radius
from listingkit.plans.bronze import pages_to_bronze
from listingkit.plans.upserts import merge_first_sightings
from listingkit.plans.versions import LayerStore
from listingkit.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA
from listingkit.sources.pages import scan_pages
from listingkit.streaming import streams


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _split_by_month(df, folder, months, column="date_ingested"):
    """Write the rows of each month to its own file, latest month first."""
    for m in months:
        part = df.where(F.month(column) == m).coalesce(1)
        part.write.parquet(f"{folder}/m{m:02d}")


@pytest.fixture(scope="module")
def bronze(spark, sf001):
    return spark.read.parquet(f"{sf001}/bronze_listings.parquet").select(*BRONZE_COLUMNS).cache()


def test_silver_stream_restarts_and_ignores_order(spark, bronze, tmp_path):
    source, out, ck = str(tmp_path / "in"), str(tmp_path / "silver"), str(tmp_path / "ck")
    _split_by_month(bronze, source + "/a", [9, 8, 7, 6])
    streams.silver_listings_stream(spark, source + "/a/*", out, ck, max_files_per_trigger=1)
    batch_silver = clean.build_silver(bronze.where(F.month("date_ingested") >= 6)).drop("index", "time_of_processing")
    assert _same(streams.read_stream_silver(spark, out), batch_silver.select(*streams.STREAM_SILVER_COLUMNS))
    # Earlier months arrive late, after a restart from the same checkpoint.
    _split_by_month(bronze, source + "/a", [5, 4, 3])
    streams.silver_listings_stream(spark, source + "/a/*", out, ck, max_files_per_trigger=2)
    full = clean.build_silver(bronze).drop("index", "time_of_processing").select(*streams.STREAM_SILVER_COLUMNS)
    assert _same(streams.read_stream_silver(spark, out), full)


def test_counts_and_radius_streams_converge(spark, bronze, tmp_path):
    source = str(tmp_path / "in")
    _split_by_month(bronze, source, [3, 5, 4, 9, 8, 7, 6])
    streams.category_counts_stream(spark, source + "/*", str(tmp_path / "c"), max_files_per_trigger=3)
    streams.radius_average_stream(spark, source + "/*", str(tmp_path / "r"), 15.85, 123.4, max_files_per_trigger=3)
    silver = clean.build_silver(bronze)
    counts = streams.read_category_counts(spark, str(tmp_path / "c"))
    assert _same(counts, silver.groupBy("category").agg(F.count(F.lit(1)).alias("count")))
    got = streams.read_radius_average(spark, str(tmp_path / "r")).first()[0]
    assert got == pytest.approx(avg_price_within_radius(silver, 15.85, 123.4).first()[0])


def test_daily_counts_with_repeated_deliveries(spark, bronze, tmp_path):
    source = str(tmp_path / "in")
    _split_by_month(bronze, source + "/x", [3, 4, 5, 6, 7, 8, 9])
    _split_by_month(bronze, source + "/y", [4, 8])  # the same rows delivered again
    root = str(tmp_path / "d")
    streams.daily_listing_counts_stream(spark, source + "/*/*", root, max_files_per_trigger=2)
    streams.daily_listing_counts_stream(spark, source + "/*/*", root, max_files_per_trigger=2)
    got = streams.read_daily_listing_counts(spark, root)
    want = bronze.groupBy("date_ingested").agg(
        F.count_distinct("page_id", "pos").alias("cards"),
        F.count_distinct(F.when(~F.col("sku").isin("N/A", ""), F.col("sku"))).alias("skus"),
    )
    assert _same(got, want)


def test_price_drop_alerts_follow_late_and_repeated_rows(spark, tmp_path):
    def cards(*rows):
        """(sku, day of May, position, price) as bronze rows."""
        made = [(sku, dt.date(2026, 5, day), 1, pos, price) for sku, day, pos, price in rows]
        df = spark.createDataFrame(made, "sku string, date_ingested date, page_id long, pos int, price string")
        rest = [f for f in BRONZE_SCHEMA.fields if f.name not in df.columns]
        return df.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in rest]).coalesce(1)

    source, root = str(tmp_path / "in"), str(tmp_path / "out")

    def alerts():
        streams.price_drop_alerts_stream(spark, source + "/*", root, max_files_per_trigger=1)
        return sorted((r.sku, r.drop_date.day, r.first_price, r.price) for r in streams.read_price_drop_alerts(spark, root).collect())

    first = [("a", 3, 0, "100"), ("a", 5, 0, "90"), ("a", 5, 1, "10"), ("a", 6, 0, "90"), ("a", 7, 0, "80"), ("b", 3, 0, "100"), ("b", 4, 0, "N/A"), ("b", 5, 0, "91"), ("N/A", 3, 0, "9"), ("N/A", 4, 0, "1")]
    cards(*first).write.parquet(source + "/1")
    assert alerts() == [("a", 5, 100.0, 90.0), ("a", 7, 100.0, 80.0)]
    # An earlier, lower first price withdraws one alert; a further fall adds one; repeats change nothing.
    cards(("a", 1, 0, "89"), ("b", 6, 0, "50"), *first).write.parquet(source + "/2")
    assert alerts() == [("a", 7, 89.0, 80.0), ("b", 6, 100.0, 50.0)]


def test_page_stream_parses_each_page_once(spark, sf001, tmp_path):
    pages = spark.read.parquet(f"{sf001}/listing_pages.parquet")
    source = str(tmp_path / "pages")
    _split_by_month(pages, source + "/p", [3, 4, 5, 6, 7, 8, 9], "fetched_at")
    _split_by_month(pages, source + "/q", [5], "fetched_at")  # a month fetched twice
    root = str(tmp_path / "b")
    streams.pages_to_bronze_stream(spark, source + "/*/*", f"{root}/bronze", f"{root}/failed", f"{root}/ck", max_files_per_trigger=2)
    got = streams.read_stream_bronze(spark, f"{root}/bronze")
    want = pages_to_bronze(scan_pages(spark, f"{sf001}/listing_pages.parquet", ("fetched_at",)), day_from_fetch=True)
    assert got.count() == want.count() and _same(got, want)
    failed = spark.read.parquet(f"{root}/failed")
    assert failed.select("page_id").distinct().count() == failed.count()
    others = {tuple(r) for r in pages.where("status_code IS NULL OR status_code <> 200").collect()}
    assert {tuple(r) for r in failed.select(pages.columns).collect()} == others
    assert any(status is None for _, _, status, *_ in others)


def test_fetch_windows_drop_late_fetches(spark, tmp_path):
    base = dt.datetime(2026, 5, 1, 10, 0)
    schema = "page_id bigint, url string, status_code int, fetched_at timestamp_ntz, html string"
    on_time = [(i, "u", 200 if i % 3 else 404, base + dt.timedelta(minutes=20 * i), None) for i in range(12)]
    late = [(100, "u", 200, base - dt.timedelta(hours=5), None)]
    source = str(tmp_path / "pages")
    root = str(tmp_path / "w")
    spark.createDataFrame(on_time, schema).coalesce(1).write.parquet(source + "/a")
    streams.fetch_status_windows_stream(spark, source + "/*", root, max_files_per_trigger=1)
    # The late fetch arrives after a restart; the stored watermark drops it.
    spark.createDataFrame(late, schema).coalesce(1).write.parquet(source + "/b")
    streams.fetch_status_windows_stream(spark, source + "/*", root, max_files_per_trigger=1)
    rows = spark.read.parquet(f"{root}/windows").collect()
    assert rows and all(r.window_start >= base for r in rows)
    assert sum(r.pages for r in rows) <= len(on_time)


def test_long_running_trigger_returns_the_query(spark, bronze, tmp_path):
    source = str(tmp_path / "in")
    _split_by_month(bronze, source, [3, 4])
    query = streams.silver_listings_stream(
        spark, source + "/*", str(tmp_path / "silver"), str(tmp_path / "ck"), trigger={"processingTime": "1 second"}
    )
    try:
        assert query.isActive
        query.processAllAvailable()
    finally:
        query.stop()
    got = streams.read_stream_silver(spark, str(tmp_path / "silver"))
    want = clean.build_silver(bronze.where(F.month("date_ingested") <= 4)).drop("index", "time_of_processing")
    assert _same(got, want.select(*streams.STREAM_SILVER_COLUMNS))


def test_stored_silver_has_one_row_per_sku_and_counts_follow(spark, bronze, tmp_path):
    source, root = str(tmp_path / "in"), str(tmp_path / "c")
    silver = clean.build_silver(bronze)
    # Later and earlier months arrive after restarts.
    for months in ([6, 7], [8, 3, 9], [4, 5]):
        _split_by_month(bronze, source + "/a", months)
        streams.category_counts_stream(spark, source + "/a/*", root, max_files_per_trigger=1)
        paths = [p.path for p in LayerStore(spark, f"{root}/silver").version().of("silver")]
        stored = spark.read.parquet(*paths)
        assert stored.count() == stored.select("sku").distinct().count()
    got_silver = streams.read_stream_silver(spark, f"{root}/silver")
    assert _same(got_silver, silver.drop("index", "time_of_processing").select(*streams.STREAM_SILVER_COLUMNS))
    counts = streams.read_category_counts(spark, root)
    assert _same(counts, silver.groupBy("category").agg(F.count(F.lit(1)).alias("count")))


def test_merge_rewrites_only_buckets_with_changes(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path / "silver"))
    seen = []

    def merge(batch, *rows):
        schema = "sku string, best struct<day: int, price: double, labels: array<string>>"
        first = spark.createDataFrame([(sku, (day, price, ["x"])) for sku, day, price in rows], schema)

        def note(old, new):
            seen.append((sorted((r.sku, r.best.day) for r in old.collect()), len(new.collect())))

        merge_first_sightings(store, first, batch, note, buckets=16)
        version = store.version()
        parts = {p.key: p.path for p in version.of("silver")}
        return parts, {r.sku: (r.day, r.price) for r in store.read("silver", table, version).collect()}

    table = "bucket int, sku string, day int, price double, labels array<string>"
    table = spark.createDataFrame([], table).schema
    many = [(f"s{i}", 5, 1.0) for i in range(60)]
    before, rows = merge("a/0", *many, (None, 5, None))
    assert len(rows) == 61 and len(before) > 10
    # A later sighting changes nothing; an earlier one replaces its row and rewrites one bucket.
    after, rows = merge("a/1", ("s1", 3, None), ("s2", 9, 2.0), (None, 6, 1.0))
    assert rows["s1"] == (3, None) and rows["s2"] == (5, 1.0) and rows[None] == (5, None) and len(rows) == 61
    assert sum(before[key] != after[key] for key in before) == 1
    # The same batch once more is recognised; another without changes keeps every file.
    assert merge("a/1", ("s1", 1, 7.0)) == (after, rows)
    assert merge("b/0", ("s1", 4, 7.0)) == (after, rows)
    assert seen == [([], 61), ([("s1", 5)], 1), ([], 0)]


def test_merge_stopped_before_its_commit_is_done_again(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path / "silver"))
    first = spark.createDataFrame([("s", (1, 2.0))], "sku string, best struct<day: int, price: double>")

    def stop(old, new):
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError, match="stopped"):
        merge_first_sightings(store, first, "a/0", stop)
    assert store.version().number == 0
    assert len(merge_first_sightings(store, first, "a/0").of("silver")) == 1
