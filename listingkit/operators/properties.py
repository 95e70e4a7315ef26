"""One record per physical property, merged from all its listing ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingkit.functions.geo import valid_coordinates
from listingkit.functions.parse import lenient_double, positive_finite, split_geo_point, truncating_int
from listingkit.operators.groups import duplicate_listing_groups
from listingkit.operators.history import has_sku


def _known_values() -> dict[str, Column]:
    """Each attribute's value in a bronze row, NULL where the row has none."""
    lat, lon = split_geo_point("geo_point")
    located = (F.size("geo_point") == 2) & valid_coordinates(lat, lon) & ~((lat == 0) & (lon == 0))
    rooms = {c: truncating_int(c) for c in ("bedrooms", "bathrooms")}
    return {
        "category": F.when(F.col("category").rlike(r"\S") & (F.col("category") != "N/A"), F.col("category")),
        "price": positive_finite(lenient_double("price")),
        "building_sizes": positive_finite(lenient_double("building_size")),
        "land_sizes": positive_finite(lenient_double("land_size")),
        **{c: F.when(n >= 0, n) for c, n in rooms.items()},
        "place": F.when(located, F.struct(lat.alias("latitude"), lon.alias("longitude"))),
    }


def property_master(bronze: DataFrame) -> DataFrame:
    """One row per property, each attribute with its latest known value.

    Listing ids that share an exact point, directly or through others, are
    one property, named by its smallest id.  Rows are first reduced to one
    per listing id, so a property with very many sightings never meets in one
    task.  Rows without a listing id are left out.
    """
    values = _known_values()
    dated = [
        F.max(F.when(v.isNotNull(), F.struct("date_ingested", "page_id", "pos", v.alias("value")))).alias(name)
        for name, v in values.items()
    ]
    days = [F.min("date_ingested").alias("first_seen"), F.max("date_ingested").alias("last_seen")]
    listings = bronze.where(has_sku()).groupBy("sku").agg(*days, *dated)
    groups = duplicate_listing_groups(bronze).select("sku", "group_id")
    merged = (
        listings.join(groups, "sku", "left")
        .groupBy(F.coalesce("group_id", "sku").alias("property_id"))
        .agg(
            F.count(F.lit(1)).alias("skus"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            *[F.max(name)["value"].alias(name) for name in values],
        )
    )
    return merged.select(*[c for c in merged.columns if c != "place"], "place.latitude", "place.longitude")
