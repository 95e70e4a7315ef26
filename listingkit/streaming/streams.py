"""Structured Streaming jobs that keep the listing layers current.

Sinks are written from ``foreachBatch`` into one folder per micro-batch
(``batch=<id>``), each written with overwrite.  A batch that is replayed after
a failure (same id, same input, recorded in the checkpoint) therefore
replaces its own output instead of adding to it, which makes every sink
exactly-once.  Progress and operator state live in the checkpoint folder, so
a stopped query restarts where it left off.  The silver table is merged into
instead (see ``plans.upserts``), and each of its versions names its batch.

Every job takes an optional ``trigger``: by default it processes everything
available and returns when done (scheduled runs); with, for example,
``{"processingTime": "1 minute"}`` it keeps running and returns the
streaming query.

Tables read from a stream are plain folders of Parquet files, whatever their
name; a table stored as one file is streamed through its folder with a
file-name filter.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listingkit.functions.parse import lenient_double, positive_finite, split_geo_point, truncating_int
from listingkit.operators.history import has_sku
from listingkit.functions.geo import check_centre, great_circle_km
from listingkit.plans.bronze import parsed_to_bronze
from listingkit.plans.storage import is_folder
from listingkit.plans.upserts import SILVER, merge_first_sightings
from listingkit.plans.versions import LayerStore
from listingkit.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA, DEFAULT_RADIUS_KM
from listingkit.sources.cards import page_cards
from listingkit.sources.pages import conform_pages, is_ok

PAGE_STREAM_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("html", T.StringType()),
    ]
)

# Silver columns kept by the streaming silver table (no index, no processing time).
STREAM_SILVER_COLUMNS = [
    "price",
    "category",
    "subcategory",
    "year_built",
    "furnished",
    "bedrooms",
    "bathrooms",
    "building_sizes",
    "land_sizes",
    "subdivision_names",
    "sku",
    "geo_point",
    "new_development",
    "date_ingested",
    "latitude",
    "longitude",
]


def read_table_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream a Parquet table: a folder of files, or a single file through its folder."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.endswith(".parquet") and not is_folder(spark, path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id}"


def _run(writer, checkpoint: str, trigger: dict | None = None):
    """Start a streaming write.

    With no ``trigger`` everything available is processed, then the query
    stops and this call returns when it has; with a trigger such as
    ``{"processingTime": "1 minute"}`` the query keeps running and is returned
    for the caller to manage.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(**trigger).start()


# --- pages to bronze -------------------------------------------------------------


def pages_to_bronze_stream(
    spark: SparkSession,
    pages_path: str,
    bronze_root: str,
    failed_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
):
    """Parse pages into bronze rows as they arrive, each page_id exactly once.

    Pages are parsed where they are read.  Only then does the stream drop the
    page_ids it has already seen (Spark's streaming de-duplication, with the seen
    ids in the checkpointed state store), so cards are shuffled for it and
    not whole pages.  Successful pages give rows with ``date_ingested`` = the
    calendar date of the fetch; the others go to the failed-pages sink.
    """
    stream = read_table_stream(spark, pages_path, PAGE_STREAM_SCHEMA, max_files_per_trigger)
    pages = conform_pages(stream, ("fetched_at",)).withColumns(
        {"failed_html": F.when(~is_ok(), F.col("html")), "html": F.when(is_ok(), F.col("html"))}
    )
    parsed = page_cards(pages, ("url", "status_code", "fetched_at", "failed_html"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        parsed_to_bronze(batch).write.mode("overwrite").parquet(_batch_path(f"{bronze_root.rstrip('/')}/rows", batch_id))
        failed = batch.where(~is_ok()).withColumnRenamed("failed_html", "html")
        failed.select("page_id", "url", "status_code", "fetched_at", "html").write.mode("overwrite").parquet(
            _batch_path(failed_root, batch_id)
        )
        batch.unpersist()

    return _run(parsed.dropDuplicates(["page_id"]).writeStream.foreachBatch(handle), checkpoint, trigger)


def read_stream_bronze(spark: SparkSession, bronze_root: str) -> DataFrame:
    """The bronze rows a page stream has produced so far."""
    return spark.read.parquet(f"{bronze_root.rstrip('/')}/rows").select(*BRONZE_COLUMNS)


# --- silver and what depends on it ----------------------------------------------


def typed_stream_rows(bronze: DataFrame) -> DataFrame:
    """Bronze rows typed and renamed as silver, with their ingestion-order key."""
    lat, lon = split_geo_point("geo_point")
    return bronze.select(
        "sku",
        F.struct(
            F.col("date_ingested"),
            F.col("page_id"),
            F.col("pos"),
            lenient_double("price").alias("price"),
            F.col("category"),
            F.col("subcategory"),
            F.col("year_built"),
            F.col("furnished"),
            truncating_int("bedrooms").alias("bedrooms"),
            truncating_int("bathrooms").alias("bathrooms"),
            lenient_double("building_size").alias("building_sizes"),
            lenient_double("land_size").alias("land_sizes"),
            F.col("subdivision_name").alias("subdivision_names"),
            F.col("geo_point"),
            F.col("new_development"),
            lat.alias("latitude"),
            lon.alias("longitude"),
        ).alias("best"),
    )


def _earliest_per_sku(rows: DataFrame) -> DataFrame:
    """Per SKU, the candidate earliest in (date_ingested, page_id, pos) order."""
    return rows.groupBy("sku").agg(F.min("best").alias("best"))


def read_stream_silver(spark: SparkSession, silver_root: str) -> DataFrame:
    """The silver table a listing stream maintains, as stored: one row per SKU."""
    schema = typed_stream_rows(spark.createDataFrame([], BRONZE_SCHEMA)).schema
    columns = T.StructType([schema["sku"], *schema["best"].dataType.fields])
    return LayerStore(spark, silver_root).read(SILVER, columns).select(*STREAM_SILVER_COLUMNS)


def silver_listings_stream(
    spark: SparkSession,
    bronze_path: str,
    silver_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    on_change=None,
):
    """Keep a silver table current from bronze rows arriving as a stream.

    Each micro-batch merges its SKUs' earliest rows into the stored table, so a
    late row that precedes the kept one replaces it, and the result does not
    depend on batch boundaries or arrival order.  Readers see the table as it
    was before a batch or after it.

    ``on_change(old, new, batch_id)`` receives the kept rows that a batch
    replaces (``old``, absent for new SKUs) and those it brings (``new``), both
    as (sku, best) frames.
    """
    stream = read_table_stream(spark, bronze_path, BRONZE_SCHEMA, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Batch numbers start again with a new checkpoint, whose id tells them apart.
        stream_id = json.loads(spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0])["id"]
        report = None if on_change is None else lambda old, new: on_change(old, new, batch_id)
        store = LayerStore(batch.sparkSession, silver_root)
        merge_first_sightings(store, _earliest_per_sku(typed_stream_rows(batch)), f"{stream_id}/{batch_id}", report)

    return _run(stream.writeStream.foreachBatch(handle), checkpoint, trigger)


def _tracked_silver_stream(
    spark: SparkSession,
    bronze_path: str,
    root: str,
    on_change,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
):
    """Run the silver stream under ``root`` and report each batch's changes."""
    root = root.rstrip("/")
    return silver_listings_stream(
        spark, bronze_path, f"{root}/silver", f"{root}/_checkpoint", max_files_per_trigger, trigger, on_change
    )


def category_counts_stream(
    spark: SparkSession,
    bronze_path: str,
    root: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
):
    """Keep per-category counts of distinct listings current as bronze rows arrive.

    Each micro-batch turns the changes of kept rows into count deltas (+1 for
    the new category, -1 for the old one) and appends them; the current
    counts are the sums of all deltas.  The shuffled work per batch grows
    with the number of listings the batch touches, not with the table.
    """
    deltas_root = f"{root.rstrip('/')}/category_deltas"

    def on_change(old: DataFrame, new: DataFrame, batch_id: int) -> None:
        plus = new.select(F.col("best.category").alias("category"), F.lit(1).alias("delta"))
        minus = old.select(F.col("best.category").alias("category"), F.lit(-1).alias("delta"))
        plus.unionByName(minus).groupBy("category").agg(F.sum("delta").alias("delta")).write.mode(
            "overwrite"
        ).parquet(_batch_path(deltas_root, batch_id))

    return _tracked_silver_stream(spark, bronze_path, root, on_change, max_files_per_trigger, trigger)


def read_category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current distinct listings per category from the stored deltas."""
    deltas = spark.read.parquet(f"{root.rstrip('/')}/category_deltas")
    return (
        deltas.groupBy("category")
        .agg(F.sum("delta").cast("long").alias("count"))
        .where(F.col("count") > 0)
    )


def radius_average_stream(
    spark: SparkSession,
    bronze_path: str,
    root: str,
    lat: float,
    lon: float,
    radius_km: float = DEFAULT_RADIUS_KM,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
):
    """Keep the average price near a fixed centre current as bronze rows arrive.

    Each micro-batch appends the change in (price sum, priced count, NaN
    count, infinite counts) of kept rows inside the circle; the average is
    read from the sums.
    """
    check_centre(lat, lon)
    deltas_root = f"{root.rstrip('/')}/radius_deltas"

    def contribution(rows: DataFrame, sign: int) -> DataFrame:
        km = great_circle_km("best.latitude", "best.longitude", float(lat), float(lon))
        price = F.col("best.price")
        keep = F.coalesce(km <= float(radius_km), F.lit(False)) & price.isNotNull()
        high, low = price == float("inf"), price == float("-inf")
        return rows.agg(
            F.sum(F.when(keep & ~F.isnan(price) & ~high & ~low, price * sign)).alias("psum"),
            F.sum(F.when(keep & ~F.isnan(price), sign)).alias("priced"),
            F.sum(F.when(keep & high, sign)).alias("high"),
            F.sum(F.when(keep & low, sign)).alias("low"),
            F.sum(F.when(keep & F.isnan(price), sign)).alias("nan"),
        )

    def on_change(old: DataFrame, new: DataFrame, batch_id: int) -> None:
        contribution(new, 1).unionByName(contribution(old, -1)).write.mode("overwrite").parquet(
            _batch_path(deltas_root, batch_id)
        )

    return _tracked_silver_stream(spark, bronze_path, root, on_change, max_files_per_trigger, trigger)


def read_radius_average(spark: SparkSession, root: str) -> DataFrame:
    """One row: the current average price within the circle (NULL when none, NaN when a kept price is NaN)."""
    deltas = spark.read.parquet(f"{root.rstrip('/')}/radius_deltas")
    totals = deltas.agg(
        F.coalesce(F.sum("psum"), F.lit(0.0)).alias("psum"),
        F.coalesce(F.sum("priced"), F.lit(0)).alias("priced"),
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("nan", "high", "low")],
    )
    return totals.select(
        F.when((F.col("nan") > 0) | ((F.col("high") > 0) & (F.col("low") > 0)), F.lit(float("nan")))
        .when(F.col("high") > 0, F.lit(float("inf")))
        .when(F.col("low") > 0, F.lit(float("-inf")))
        .when(F.col("priced") > 0, F.col("psum") / F.col("priced"))
        .alias("AveragePrice")
    )


# --- price drops -------------------------------------------------------------------


def _price_drops(cards: DataFrame, min_drop_pct: float) -> DataFrame:
    """(sku, alerts) from each SKU's distinct priced ``cards``, in any order."""

    def before(column: str, i):
        return F.get(F.col(column), i - 1)

    ordered = cards.select("sku", F.sort_array("cards").alias("cards"))
    # The first card of each day carries the day's price.
    first = F.filter("cards", lambda c, i: (i == 0) | (c["date_ingested"] != before("cards", i)["date_ingested"]))
    days = ordered.select("sku", first.alias("days"))
    start = F.get("days", 0)
    fell = F.filter(
        "days",
        lambda d, i: (i > 0)
        & (d["price"] < before("days", i)["price"])
        & (100 * d["price"] <= (100 - min_drop_pct) * start["price"]),
    )
    alerts = F.transform(
        fell,
        lambda d: F.struct(
            start["date_ingested"].alias("first_date"),
            start["price"].alias("first_price"),
            d["date_ingested"].alias("drop_date"),
            d["price"].alias("price"),
            ((start["price"] - d["price"]) / start["price"] * 100).alias("drop_pct"),
        ),
    )
    return days.select("sku", alerts.alias("alerts"))


def price_drop_alerts_stream(
    spark: SparkSession,
    bronze_path: str,
    root: str,
    min_drop_pct: float = 10.0,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
):
    """Keep an alert for every fall of a listing's price to ``min_drop_pct`` percent or more below its first.

    The state store keeps each SKU's distinct priced cards, whose number
    follows the days that the listing was seen.  A batch writes all alerts of
    the SKUs that it touched, none included, so late rows correct or withdraw
    earlier alerts and no batch reads what others wrote.
    """
    stream = read_table_stream(spark, bronze_path, BRONZE_SCHEMA, max_files_per_trigger)
    price = positive_finite(lenient_double("price")).alias("price")
    priced = stream.where(has_sku()).select("sku", "date_ingested", "page_id", "pos", price).where("price is not null")
    cards = priced.groupBy("sku").agg(F.collect_set(F.struct("date_ingested", "page_id", "pos", "price")).alias("cards"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        _price_drops(batch, min_drop_pct).write.mode("overwrite").parquet(_batch_path(f"{root.rstrip('/')}/alerts", batch_id))

    return _run(cards.writeStream.outputMode("update").foreachBatch(handle), f"{root.rstrip('/')}/_checkpoint", trigger)


def read_price_drop_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Current alerts, one per SKU and day of a fall: each SKU's latest batch holds all of its alerts."""
    latest = spark.read.parquet(f"{root.rstrip('/')}/alerts").groupBy("sku").agg(F.max_by("alerts", "batch").alias("alerts"))
    return latest.select("sku", F.inline("alerts"))


# --- daily counts ----------------------------------------------------------------


def daily_listing_counts_stream(
    spark: SparkSession,
    bronze_path: str,
    root: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
):
    """Per day, distinct cards and listing ids seen, kept current as bronze rows arrive.

    Two streaming de-duplications keep the (day, page, position) cards and
    the (day, sku) pairs already seen in the state store and write only first
    sightings to Parquet file sinks (exactly once through the sinks' own
    commit logs).  No row is dropped for lateness.  The counts are read from
    the sinks.
    """
    stream = read_table_stream(spark, bronze_path, BRONZE_SCHEMA, max_files_per_trigger)
    cards = stream.select("date_ingested", "page_id", "pos").dropDuplicates(["date_ingested", "page_id", "pos"])
    skus = stream.where(has_sku()).select("date_ingested", "sku").dropDuplicates(["date_ingested", "sku"])
    queries = []
    for name, frame in (("cards", cards), ("skus", skus)):
        writer = frame.writeStream.outputMode("append").format("parquet").option("path", f"{root.rstrip('/')}/{name}")
        queries.append(_run(writer, f"{root.rstrip('/')}/_checkpoint_{name}", trigger))
    return queries


def read_daily_listing_counts(spark: SparkSession, root: str) -> DataFrame:
    cards = spark.read.parquet(f"{root.rstrip('/')}/cards").groupBy("date_ingested").agg(
        F.count(F.lit(1)).alias("cards")
    )
    skus = spark.read.parquet(f"{root.rstrip('/')}/skus").groupBy("date_ingested").agg(
        F.count(F.lit(1)).alias("skus")
    )
    return cards.join(skus, "date_ingested", "left").select(
        "date_ingested", "cards", F.coalesce("skus", F.lit(0)).alias("skus")
    )


# --- fetch status windows ----------------------------------------------------------


def fetch_status_windows_stream(
    spark: SparkSession,
    pages_path: str,
    root: str,
    lateness: str = "2 hours",
    window: str = "1 hour",
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
):
    """Hourly counts of fetched pages per status, dropping fetches later than ``lateness``.

    A page fetched twice within the lateness limit counts once.  Windows are
    written once the watermark has passed them (append mode).
    """
    stream = read_table_stream(spark, pages_path, PAGE_STREAM_SCHEMA, max_files_per_trigger)
    ts = F.col("fetched_at").cast("timestamp")
    counted = (
        stream.withColumn("fetch_time", ts)
        .withWatermark("fetch_time", lateness)
        .dropDuplicatesWithinWatermark(["page_id"])
        .groupBy(F.window("fetch_time", window).alias("w"), "status_code")
        .agg(F.count(F.lit(1)).alias("pages"))
        .select(
            F.col("w.start").cast("timestamp_ntz").alias("window_start"),
            F.col("w.end").cast("timestamp_ntz").alias("window_end"),
            "status_code",
            "pages",
        )
    )
    writer = counted.writeStream.outputMode("append").format("parquet").option("path", f"{root.rstrip('/')}/windows")
    return _run(writer, f"{root.rstrip('/')}/_checkpoint", trigger)
