"""Spherical distance and coordinate checks as column expressions.

Distances use the spherical law of cosines on a sphere of radius 6371 km,
with the cosine argument clamped to [-1, 1] so that a listing at the centre
has distance 0 rather than NaN.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from listingkit.schemas import EARTH_RADIUS_KM


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def check_centre(lat: float, lon: float) -> None:
    """Raise ``ValueError`` unless (lat, lon) is a valid centre in degrees."""
    if lat is None or lon is None or math.isnan(lat) or math.isnan(lon):
        raise ValueError("centre latitude and longitude are required")
    if not (-90.0 <= lat <= 90.0) or not (-180.0 <= lon <= 180.0):
        raise ValueError(f"centre ({lat}, {lon}) is outside ±90 / ±180 degrees")


def valid_coordinates(lat: Column | str, lon: Column | str) -> Column:
    """True when both coordinates are present, not NaN and within range."""
    lat, lon = _col(lat), _col(lon)
    return (
        lat.isNotNull()
        & lon.isNotNull()
        & ~F.isnan(lat)
        & ~F.isnan(lon)
        & lat.between(-90.0, 90.0)
        & lon.between(-180.0, 180.0)
    )


def great_circle_km(
    lat: Column | str,
    lon: Column | str,
    lat0: Column | str | float,
    lon0: Column | str | float,
) -> Column:
    """Great-circle distance in km between (lat, lon) and (lat0, lon0), degrees.

    NULL when either point has a NULL, NaN or out-of-range coordinate.  The
    centre may be a constant or a column (for per-point searches).
    """
    lat, lon = _col(lat), _col(lon)
    c_lat = F.lit(lat0) if isinstance(lat0, (int, float)) else _col(lat0)
    c_lon = F.lit(lon0) if isinstance(lon0, (int, float)) else _col(lon0)
    a, b = F.radians(lat), F.radians(lon)
    a0, b0 = F.radians(c_lat), F.radians(c_lon)
    x = F.sin(a0) * F.sin(a) + F.cos(a0) * F.cos(a) * F.cos(b - b0)
    clamped = F.when(x > 1.0, F.lit(1.0)).when(x < -1.0, F.lit(-1.0)).otherwise(x)
    ok = valid_coordinates(lat, lon) & valid_coordinates(c_lat, c_lon)
    return F.when(ok, F.lit(EARTH_RADIUS_KM) * F.acos(clamped))


def bounding_box(lat0: float, lon0: float, radius_km: float, pad: float = 1e-6):
    """Degree bounds that contain every point within ``radius_km`` of the centre.

    Returns ``(lat_min, lat_max, lon_min, lon_max)``; the longitude bounds are
    ``None`` when the circle reaches a pole or crosses the ±180° meridian, and
    everything is ``None`` when the circle covers the whole sphere.  Used only
    as an extra, pushed-down filter in front of the exact distance test.
    """
    delta = radius_km / EARTH_RADIUS_KM
    if delta >= math.pi:
        return None, None, None, None
    dlat = math.degrees(delta) * (1 + pad) + pad
    lat_min, lat_max = lat0 - dlat, lat0 + dlat
    if lat_min <= -90.0 or lat_max >= 90.0:
        return max(lat_min, -90.0), min(lat_max, 90.0), None, None
    s = math.sin(delta) / math.cos(math.radians(lat0))
    if s >= 1.0:
        return lat_min, lat_max, None, None
    dlon = math.degrees(math.asin(s)) * (1 + pad) + pad
    lon_min, lon_max = lon0 - dlon, lon0 + dlon
    if lon_min < -180.0 or lon_max > 180.0:
        return lat_min, lat_max, None, None
    return lat_min, lat_max, lon_min, lon_max


def within_box(lat: Column | str, lon: Column | str, box) -> Column:
    """Filter expression for :func:`bounding_box` bounds (always true if unbounded)."""
    lat, lon = _col(lat), _col(lon)
    lat_min, lat_max, lon_min, lon_max = box
    cond = F.lit(True)
    if lat_min is not None:
        cond = cond & (lat >= lat_min) & (lat <= lat_max)
    if lon_min is not None:
        cond = cond & (lon >= lon_min) & (lon <= lon_max)
    return cond
