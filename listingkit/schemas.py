"""Declared schemas of every layer, the listing attributes and the column renames.

The layers are:

* pages  - fetched result pages (one row per fetch),
* bronze - one row per listing card seen, attribute text as scraped,
* silver - one typed row per listing id (SKU),
* gold   - listing metrics and category / label counts.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Pages as the extractor reads them.
PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]
)

# Listing-block attributes, the bronze column each one fills, and the value
# used when the attribute is absent.  Subcategories and the geo point are
# parsed into arrays and handled separately.
TEXT_ATTRIBUTES: list[tuple[str, str, str]] = [
    ("data-price", "price", "N/A"),
    ("data-category", "category", "N/A"),
    ("data-year_built", "year_built", "N/A"),
    ("data-furnished", "furnished", "N/A"),
    ("data-bedrooms", "bedrooms", "N/A"),
    ("data-bathrooms", "bathrooms", "N/A"),
    ("data-building_size", "building_size", "N/A"),
    ("data-land_size", "land_size", "N/A"),
    ("data-subdivisionname", "subdivision_name", "N/A"),
    ("data-sku", "sku", "N/A"),
    ("data-listing-new-development", "new_development", "false"),
]
SUBCATEGORY_ATTRIBUTE = "data-subcategories"
GEO_POINT_ATTRIBUTE = "data-geo-point"

# Class tokens that mark a listing card and the listing block inside it.
CARD_CLASS = "row ListingCell-row ListingCell-agent-redesign"
INFO_CLASS = "ListingCell-AllInfo ListingUnit"

BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("price", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("subcategory", T.ArrayType(T.StringType())),
        T.StructField("year_built", T.StringType()),
        T.StructField("furnished", T.StringType()),
        T.StructField("bedrooms", T.StringType()),
        T.StructField("bathrooms", T.StringType()),
        T.StructField("building_size", T.StringType()),
        T.StructField("land_size", T.StringType()),
        T.StructField("subdivision_name", T.StringType()),
        T.StructField("sku", T.StringType()),
        T.StructField("geo_point", T.ArrayType(T.DoubleType())),
        T.StructField("new_development", T.StringType()),
        T.StructField("date_ingested", T.DateType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
    ]
)
BRONZE_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("price", T.DoubleType()),
        T.StructField("category", T.StringType()),
        T.StructField("subcategory", T.ArrayType(T.StringType())),
        T.StructField("year_built", T.StringType()),
        T.StructField("furnished", T.StringType()),
        T.StructField("bedrooms", T.IntegerType()),
        T.StructField("bathrooms", T.IntegerType()),
        T.StructField("building_sizes", T.DoubleType()),
        T.StructField("land_sizes", T.DoubleType()),
        T.StructField("subdivision_names", T.StringType()),
        T.StructField("sku", T.StringType()),
        T.StructField("geo_point", T.ArrayType(T.DoubleType())),
        T.StructField("new_development", T.StringType()),
        T.StructField("date_ingested", T.DateType()),
        T.StructField("index", T.LongType()),
        T.StructField("time_of_processing", T.TimestampNTZType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)
SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]

# The alternative ("notebook") silver profile: integer measures, room counts
# kept as text, the geo point renamed and no coordinates.
NOTEBOOK_SILVER_COLUMNS = [
    "price",
    "category",
    "subcategory",
    "year_built",
    "furnished",
    "bedrooms",
    "building_sizes",
    "land_sizes",
    "subdivision_names",
    "sku",
    "new_development",
    "date_ingested",
    "index",
    "bathrooms",
    "geo_points",
    "time_of_ingestion",
]

GOLD_METRIC_COLUMNS = [
    "run_avg_price",
    "run_avg_land_size",
    "price_per_land_size",
    "price_per_bldg_size",
]
GOLD_METRICS_SCHEMA = T.StructType(SILVER_SCHEMA.fields + [T.StructField(c, T.DoubleType()) for c in GOLD_METRIC_COLUMNS])

# Bronze text columns that the silver layer renames.
SILVER_RENAMES = {
    "building_size": "building_sizes",
    "land_size": "land_sizes",
    "subdivision_name": "subdivision_names",
}
NOTEBOOK_RENAMES = {
    "building_size": "building_sizes",
    "land_size": "land_sizes",
    "subdivision_name": "subdivision_names",
    "geo_point": "geo_points",
}

# Text columns of bronze, the ones profiled for missing / empty values.
BRONZE_TEXT_COLUMNS = [
    "price",
    "category",
    "year_built",
    "furnished",
    "bedrooms",
    "bathrooms",
    "building_size",
    "land_size",
    "subdivision_name",
    "sku",
    "new_development",
]

# SKU texts that mean "no listing id on the card".
NO_SKU_TEXTS = ("N/A", "")

DEFAULT_RADIUS_KM = 100.0
EARTH_RADIUS_KM = 6371.0
