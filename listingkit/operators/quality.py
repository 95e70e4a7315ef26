"""Data-quality reports over raw listings, pages and search centres."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingkit.functions.parse import lenient_double, truncating_int
from listingkit.schemas import BRONZE_TEXT_COLUMNS, DEFAULT_RADIUS_KM


def _stack(columns: list[str], name: str = "column_name", value: str = "value") -> F.Column:
    """An ``inline`` expression turning the given columns into (name, value) rows."""
    return F.inline(F.array(*[F.struct(F.lit(c).alias(name), F.col(c).alias(value)) for c in columns]))


def bronze_field_profile(bronze: DataFrame, columns: list[str] = BRONZE_TEXT_COLUMNS) -> DataFrame:
    """Per raw text column: rows, N/A, empty, blank, padded, NULL and distinct values.

    The columns are unpivoted into (column_name, value) rows so that one
    aggregation profiles them all; the distinct count is planned as a
    grouping by (column_name, value) first, which spreads every column's
    values over the cluster.
    """
    long = bronze.select(_stack(columns))
    v = F.col("value")
    blank = (v != "") & v.rlike(r"^\s+$")
    padded = v.rlike(r"^\s|\s$") & ~blank
    return long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(v == "N/A", 1)).alias("na_rows"),
        F.count(F.when(v == "", 1)).alias("empty_rows"),
        F.count(F.when(blank, 1)).alias("blank_rows"),
        F.count(F.when(padded, 1)).alias("padded_rows"),
        F.count(F.when(v.isNull(), 1)).alias("null_rows"),
        F.count_distinct(v).alias("distinct_values"),
    )


_DOUBLE_FIELDS = ["price", "building_size", "land_size"]
_INT_FIELDS = ["bedrooms", "bathrooms"]


def cast_failure_report(bronze: DataFrame) -> DataFrame:
    """Per numeric raw field: rows marked absent, parsed, failed and parsed as NaN.

    One pass over bronze computes every field's counts; the one-row result is
    then unpivoted to one row per field.
    """
    aggs = []
    for field in _DOUBLE_FIELDS + _INT_FIELDS:
        raw = F.col(field)
        parsed = lenient_double(raw) if field in _DOUBLE_FIELDS else truncating_int(raw).cast("double")
        absent = raw == "N/A"
        aggs += [
            F.count(F.when(absent, 1)).alias(f"{field}__absent"),
            F.count(parsed).alias(f"{field}__parsed"),
            F.count(F.when(~F.coalesce(absent, F.lit(False)) & parsed.isNull(), 1)).alias(f"{field}__failed"),
            F.count(F.when(F.isnan(parsed), 1)).alias(f"{field}__nan"),
        ]
    totals = bronze.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    per_field = F.array(
        *[
            F.struct(
                F.lit(f).alias("field"),
                F.col("rows").alias("rows"),
                F.col(f"{f}__absent").alias("absent_rows"),
                F.col(f"{f}__parsed").alias("parsed_rows"),
                F.col(f"{f}__failed").alias("failed_rows"),
                F.col(f"{f}__nan").alias("nan_rows"),
            )
            for f in _DOUBLE_FIELDS + _INT_FIELDS
        ]
    )
    return totals.select(F.inline(per_field))


def geo_class(geo: str = "geo_point") -> F.Column:
    """What is wrong with a geo point: the first class that applies, else 'ok'."""
    g = F.col(geo)
    a, b = F.get(g, 0), F.get(g, 1)
    inf = F.lit(float("inf"))

    def bad(x):
        return x.isNull() | F.isnan(x) | (F.abs(x) == inf)

    return (
        F.when(g.isNull(), "missing")
        .when(F.size(g) < 2, "short")
        .when(F.size(g) > 2, "long")
        .when(bad(a) | bad(b), "non_finite")
        .when((a == 0) & (b == 0), "zero")
        .when(~a.between(-90.0, 90.0) | ~b.between(-180.0, 180.0), "out_of_range")
        .otherwise("ok")
    )


def geo_point_anomalies(bronze: DataFrame) -> DataFrame:
    """Rows and distinct SKU texts per geo-point class."""
    return (
        bronze.select(geo_class().alias("geo_class"), "sku")
        .groupBy("geo_class")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("sku").alias("distinct_skus"))
    )


def _search_radius(default_radius_km: float) -> Column:
    return F.coalesce(F.col("radius_km"), F.lit(float(default_radius_km)))


def _search_point_fault(default_radius_km: float) -> Column:
    """The first check that a search centre fails, or NULL."""
    lat, lon, r = F.col("latitude"), F.col("longitude"), _search_radius(default_radius_km)
    missing = lat.isNull() | lon.isNull() | F.isnan(lat) | F.isnan(lon)
    out_of_range = ~lat.between(-90.0, 90.0) | ~lon.between(-180.0, 180.0)
    return (
        F.when(missing, "missing_centre")
        .when(out_of_range, "centre_out_of_range")
        .when(~(r > 0) | F.isnan(r), "bad_radius")
    )


def search_point_check(points: DataFrame, default_radius_km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    """Validate search centres and radii; ``reason`` names the first failing check."""
    radius, reason = _search_radius(default_radius_km).alias("radius_km"), _search_point_fault(default_radius_km)
    checked = points.select("point_id", "latitude", "longitude", radius, reason.alias("reason"))
    return checked.select(
        "point_id", "latitude", "longitude", "radius_km", F.col("reason").isNull().alias("valid"), "reason"
    )


def split_search_points(points: DataFrame, default_radius_km: float = DEFAULT_RADIUS_KM) -> tuple[DataFrame, DataFrame]:
    """The usable search points as stored, and the others with the ``reason`` why not."""
    checked = points.withColumn("reason", _search_point_fault(default_radius_km))
    return checked.where("reason is null").drop("reason"), checked.where("reason is not null")
