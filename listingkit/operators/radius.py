"""Distance and radius queries around one fixed centre."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingkit.functions.geo import bounding_box, check_centre, great_circle_km, valid_coordinates, within_box
from listingkit.schemas import DEFAULT_RADIUS_KM


def with_distance(silver: DataFrame, lat: float, lon: float, name: str = "distance_km") -> DataFrame:
    """Add the great-circle distance (km) from every listing to the centre."""
    check_centre(lat, lon)
    return silver.withColumn(name, great_circle_km("latitude", "longitude", float(lat), float(lon)))


def radius_filter(silver: DataFrame, lat: float, lon: float, radius_km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    """Listings whose distance to the centre is at most ``radius_km`` (edge included).

    A degree bounding box is applied first; it is a plain range predicate on
    the coordinate columns, so Parquet row groups outside it are skipped,
    while the exact distance test decides membership.
    """
    check_centre(lat, lon)
    box = bounding_box(lat, lon, radius_km)
    kept = silver.where(valid_coordinates("latitude", "longitude") & within_box("latitude", "longitude", box))
    kept = with_distance(kept, lat, lon)
    return kept.where(F.col("distance_km") <= F.lit(float(radius_km)))


def within_radius(lat: float, lon: float, radius_km: float = DEFAULT_RADIUS_KM) -> Column:
    """True for the listings that ``radius_filter`` keeps, NULL or false for all others."""
    check_centre(lat, lon)
    box = within_box("latitude", "longitude", bounding_box(lat, lon, radius_km))
    distance = great_circle_km("latitude", "longitude", float(lat), float(lon))
    return valid_coordinates("latitude", "longitude") & box & (distance <= F.lit(float(radius_km)))


def avg_price_within_radius(
    silver: DataFrame, lat: float, lon: float, radius_km: float = DEFAULT_RADIUS_KM
) -> DataFrame:
    """One row: the mean non-NULL price of the listings within the radius."""
    return radius_filter(silver.select("price", "latitude", "longitude"), lat, lon, radius_km).agg(
        F.avg("price").alias("AveragePrice")
    )
