"""Learned models over silver listings, trained and applied with Spark ML.

Training runs as distributed Spark ML jobs (tree ensembles and k-means
aggregate statistics per partition; nothing is collected to the driver
except the fitted model), and scoring is a plain projection over every
listing.  Each model keeps a held-out share of the listings, chosen by a
hash of the listing index so that the split does not depend on partitioning,
and reports whether each listing was used for training.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingkit.functions.geo import valid_coordinates
from listingkit.functions.parse import positive_finite
from listingkit.operators.quantiles import exact_quantiles

HOLDOUT_BUCKETS = 5  # one listing in five is held out
SEED = 17


def holdout_flag(index: Column | str = "index") -> Column:
    """True for the listings held out of training (a stable hash of the index)."""
    col = F.col(index) if isinstance(index, str) else index
    return F.pmod(F.xxhash64(col), F.lit(HOLDOUT_BUCKETS)) == 0


def _year(col: str = "year_built") -> Column:
    text = F.regexp_replace(col, r"^\s+|\s+$", "")
    return F.when(text.rlike("^[0-9]{4}$"), text.cast("double"))


def _numeric(df: DataFrame) -> DataFrame:
    """Numeric model inputs; missing values become -1 (trees split them apart)."""
    def fill(c: Column) -> Column:
        return F.coalesce(F.when(~F.isnan(c), c), F.lit(-1.0))

    return df.withColumns(
        {
            "f_building": fill(positive_finite("building_sizes")),
            "f_land": fill(positive_finite("land_sizes")),
            "f_bed": fill(F.col("bedrooms").cast("double")),
            "f_bath": fill(F.col("bathrooms").cast("double")),
            "f_year": fill(_year()),
            "f_lat": fill(F.when(valid_coordinates("latitude", "longitude"), F.col("latitude"))),
            "f_lon": fill(F.when(valid_coordinates("latitude", "longitude"), F.col("longitude"))),
            "f_labels": F.coalesce(F.filter("subcategory", lambda x: x.isNotNull()), F.array().cast("array<string>")),
            "f_category": F.coalesce(F.col("category"), F.lit("")),
        }
    )


def _label_counts() -> CountVectorizer:
    """Counts of every label, however many there are."""
    return CountVectorizer(inputCol="f_labels", outputCol="label_vec", vocabSize=2**31 - 1)


def price_model(silver: DataFrame, num_trees: int = 40) -> DataFrame:
    """Predict asking price from category, sizes, rooms, year, location and labels.

    A random forest (all trees grown together, one pass over the data per
    tree level) is fitted on the log of positive finite
    prices of the training listings; every listing is scored.  Returns index,
    sku, price, predicted_price and held_out.
    """
    data = _numeric(silver).withColumn("held_out", holdout_flag())
    data = data.withColumn("label", F.log(positive_finite("price")))
    stages = [
        StringIndexer(inputCol="f_category", outputCol="cat_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["cat_idx"], outputCols=["cat_vec"], handleInvalid="keep"),
        _label_counts(),
        VectorAssembler(
            inputCols=["cat_vec", "label_vec", "f_building", "f_land", "f_bed", "f_bath", "f_year", "f_lat", "f_lon"],
            outputCol="features",
        ),
        RandomForestRegressor(featuresCol="features", labelCol="label", numTrees=num_trees, maxDepth=10, seed=SEED),
    ]
    train = data.where(~F.col("held_out") & F.col("label").isNotNull())
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(data)
    return scored.select("index", "sku", "price", F.exp("prediction").alias("predicted_price"), "held_out")


def category_model(silver: DataFrame, missing: str = "N/A", num_trees: int = 40) -> DataFrame:
    """Infer the property category from sizes, rooms, labels and price.

    A random forest is fitted on listings with a known category (not
    ``missing``), whose spellings count as one category whatever their case
    and surrounding space; every listing gets a predicted category (in lower case), and
    ``filled_category`` replaces ``missing`` with the prediction.  Returns
    index, sku, category, predicted_category, filled_category and held_out.
    """
    data = _numeric(silver).withColumns(
        {
            "held_out": holdout_flag(),
            "f_price": F.coalesce(F.log(positive_finite("price")), F.lit(-1.0)),
        }
    )
    data = data.withColumn("f_category", F.lower(F.trim("category")))
    known = data.where(~F.col("f_category").isin("", missing.lower()))
    indexer = StringIndexer(inputCol="f_category", outputCol="label", handleInvalid="skip").fit(known)
    stages = [
        _label_counts(),
        VectorAssembler(
            inputCols=["label_vec", "f_building", "f_land", "f_bed", "f_bath", "f_year", "f_price"],
            outputCol="features",
        ),
        RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=num_trees, maxDepth=10, seed=SEED),
    ]
    train = indexer.transform(known.where(~F.col("held_out")))
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(data)
    labels = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=indexer.labels)
    scored = labels.transform(scored)
    filled = F.when(F.col("category").isNull() | (F.col("category") == missing), F.col("predicted_category")).otherwise(
        F.col("category")
    )
    return scored.select(
        "index", "sku", "category", "predicted_category", filled.alias("filled_category"), "held_out"
    )


def price_anomaly_model(silver: DataFrame, cell_deg: float = 0.1, factor: float = 3.0, min_peers: int = 5) -> DataFrame:
    """Flag listings whose building price per m² departs strongly from their peers'.

    Peers are the listings of the same category in the same grid cell of
    ``cell_deg`` degrees.  Where these are fewer than ``min_peers``, the cell
    of ten times the width counts, and then all listings of the category.
    The typical value is the peers' exact lower median; a listing is an
    anomaly when its value is more than ``factor`` times above or below it.
    Returns index, sku,
    category, lat_cell, lon_cell, price_per_sqm, typical_price_per_sqm, peers,
    ratio and is_anomaly for every listing with a value.
    """
    value = F.when(
        positive_finite("price").isNotNull() & positive_finite("building_sizes").isNotNull(),
        F.col("price") / F.col("building_sizes"),
    )
    located = silver.where(valid_coordinates("latitude", "longitude")).select(
        "index",
        "sku",
        "category",
        F.floor(F.col("latitude") / cell_deg).cast("long").alias("lat_cell"),
        F.floor(F.col("longitude") / cell_deg).cast("long").alias("lon_cell"),
        value.alias("price_per_sqm"),
    ).where(F.col("price_per_sqm").isNotNull())
    located = located.withColumns(
        {
            "category_key": F.coalesce(F.lower(F.trim("category")), F.lit("")),
            "lat_area": F.floor(F.col("lat_cell") / 10),
            "lon_area": F.floor(F.col("lon_cell") / 10),
        }
    )
    areas = [["lat_cell", "lon_cell"], ["lat_area", "lon_area"], []]
    joined = located
    for i, area in enumerate(areas):
        keys = ["category_key", *area]
        typical = exact_quantiles(located, keys, "price_per_sqm", {f"typical{i}": Fraction(1, 2)})
        joined = joined.join(typical.withColumnRenamed("n", f"n{i}"), keys, "left")
    # The smallest area with enough peers, or else the whole category.
    enough = [F.when(F.col(f"n{i}") >= min_peers, F.lit(i)) for i in range(len(areas))]
    chosen = F.coalesce(*enough, F.lit(len(areas) - 1))
    for name, source in (("typical_price_per_sqm", "typical"), ("peers", "n")):
        joined = joined.withColumn(name, F.get(F.array(*[f"{source}{i}" for i in range(len(areas))]), chosen))
    ratio = F.col("price_per_sqm") / F.col("typical_price_per_sqm")
    return joined.select(
        "index",
        "sku",
        "category",
        "lat_cell",
        "lon_cell",
        "price_per_sqm",
        "typical_price_per_sqm",
        "peers",
        ratio.alias("ratio"),
        F.coalesce((ratio > factor) | (ratio < 1.0 / factor), F.lit(False)).alias("is_anomaly"),
    )


def listing_geo_clusters(silver: DataFrame, k: int = 8, max_iter: int = 30) -> DataFrame:
    """Cluster listing locations into k market areas with k-means.

    Coordinates are projected to a plane around the data's mean longitude
    (degrees from it shrunk by the cosine of latitude) so that distances are
    comparable in every direction.  Returns index, sku, latitude, longitude,
    cluster and the cluster centre's latitude and longitude.
    """
    located = silver.where(valid_coordinates("latitude", "longitude")).select("index", "sku", "latitude", "longitude")
    middle = located.agg(F.avg("longitude")).first()[0] or 0.0
    plane = located.withColumns(
        {"x": (F.col("longitude") - middle) * F.cos(F.radians("latitude")), "y": F.col("latitude")}
    )
    features = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(plane)
    model = KMeans(k=k, maxIter=max_iter, seed=SEED, featuresCol="features", predictionCol="cluster").fit(features)
    clustered = model.transform(features)
    centres = clustered.groupBy("cluster").agg(
        F.avg("latitude").alias("centre_latitude"), F.avg("longitude").alias("centre_longitude")
    )
    return clustered.join(centres, "cluster").select(
        "index", "sku", "latitude", "longitude", F.col("cluster").cast("int"), "centre_latitude", "centre_longitude"
    )
