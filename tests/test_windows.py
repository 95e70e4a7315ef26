"""Bucketed whole-table windows equal the single-partition windows they replace."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from listingkit.operators import clean
from listingkit.operators.ordering import global_row_index, running_means


def test_row_index_matches_plain_window(spark, sf001):
    bronze = spark.read.parquet(f"{sf001}/bronze_listings.parquet")
    ours = clean.add_row_index(bronze).select("index", "date_ingested", "page_id", "pos", "sku")
    plain = bronze.select(
        (F.row_number().over(Window.orderBy("date_ingested", "page_id", "pos")) - 1).alias("index"),
        "date_ingested",
        "page_id",
        "pos",
        "sku",
    )
    assert ours.exceptAll(plain).count() == 0 and plain.exceptAll(ours).count() == 0
    assert ours.agg(F.min("index"), F.max("index"), F.countDistinct("index")).first() == (0, bronze.count() - 1, bronze.count())


def test_row_index_ignores_partitioning(spark, sf001):
    bronze = spark.read.parquet(f"{sf001}/bronze_listings.parquet").dropDuplicates(["date_ingested", "page_id", "pos"])
    a = clean.add_row_index(bronze).select("index", "page_id", "pos")
    b = clean.add_row_index(bronze.repartition(13, "sku")).select("index", "page_id", "pos")
    assert a.exceptAll(b).count() == 0


def test_small_buckets_match_plain_running_mean(spark, sf001):
    silver = spark.read.parquet(f"{sf001}/silver_listings.parquet")
    ours = running_means(
        silver,
        ["date_ingested", "index"],
        [F.col("date_ingested"), F.floor(F.col("index") / 97)],
        {"m": F.col("land_sizes")},
    ).select("index", "m")
    w = Window.orderBy("date_ingested", "index").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    plain = silver.select("index", F.avg("land_sizes").over(w).alias("p"))
    joined = ours.join(plain, "index")
    bad = joined.where(~(F.col("m").eqNullSafe(F.col("p")) | (F.abs(F.col("m") - F.col("p")) <= 1e-9 * F.abs(F.col("p")))))
    assert bad.count() == 0


def test_tiny_buckets_number_rows(spark):
    df = spark.range(0, 1000).select(F.col("id").alias("k"), (F.col("id") % 7).alias("g"))
    out = global_row_index(df, ["k"], [F.floor(F.col("k") / 3)], "i")
    assert out.where(F.col("i") != F.col("k")).count() == 0


def test_null_keys_are_numbered_first(spark):
    # Made-up rows: two without a date, which sort first as in a plain window.
    rows = [(None, 5, 0), ("2026-03-02", 1, 0), (None, 1, 1), ("2026-03-01", 9, 3), ("2026-03-02", 1, 1)]
    df = spark.createDataFrame(rows, "d string, p long, pos int").withColumn("d", F.col("d").cast("date"))
    ours = global_row_index(df, ["d", "p", "pos"], [F.col("d"), F.floor(F.col("p") / 4)], "i")
    plain = df.withColumn(
        "i", F.row_number().over(Window.orderBy(F.col("d").asc_nulls_first(), "p", "pos")) - 1
    )
    assert sorted(map(tuple, ours.select("d", "p", "pos", "i").collect()), key=str) == sorted(
        map(tuple, plain.select("d", "p", "pos", "i").collect()), key=str
    )
    means = running_means(
        df.withColumn("v", F.col("p").cast("double")),
        ["d", "p", "pos"],
        [F.col("d")],
        {"m": F.col("v")},
    ).orderBy(F.col("d").asc_nulls_first(), "p", "pos")
    # Values in order 1, 5, 9, 1, 1.
    assert [r.m for r in means.collect()] == [1.0, 3.0, 5.0, 4.0, 17.0 / 5]
