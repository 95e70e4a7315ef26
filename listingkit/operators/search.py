"""Buyer-search questions: listings near many search centres at once.

Pairing every centre with every listing would be a cross join.  Instead
listings lie in blocks of near neighbours (see ``operators.blocks``), and a
centre meets only the blocks that its circle may touch.  Counts and averages
need no pairs at all but near the circle's edge.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listingkit.functions.geo import great_circle_km, valid_coordinates
from listingkit.operators.blocks import KM_PER_DEGREE, block_bounds, circles, in_blocks, meet_blocks, totals_by_region
from listingkit.operators.quality import search_point_check
from listingkit.plans.storage import shared_folder
from listingkit.schemas import EARTH_RADIUS_KM

# Listings per block where centres are paired with single listings.
PAIR_BLOCK = 256
# Cells of level 0 have this many to a degree (about 100 m each), a binary fraction, so cell
# indexes are exact multiplications.  Each level doubles the side, up to one cell for all.
CELLS_PER_DEGREE = 1024
BASE_CELL_DEG = 1.0 / CELLS_PER_DEGREE
MAX_LEVEL = 19
# Half the circumference: a radius that reaches every point of the sphere.
WHOLE_SPHERE_KM = math.pi * EARTH_RADIUS_KM
# Distances of nearly equal points are only good to some centimetres.
MARGIN_KM = 1e-4


def base_cells(lat: Column, lon: Column) -> tuple[Column, Column]:
    """Base-cell indexes of a coordinate."""
    return (
        F.floor(lat * F.lit(float(CELLS_PER_DEGREE))).cast("long"),
        F.floor(lon * F.lit(float(CELLS_PER_DEGREE))).cast("long"),
    )


def coarsen(base: Column, level: Column) -> Column:
    """Cell index at ``level`` of a base-cell index (floor division by 2**level)."""
    return F.call_function("shiftright", base, level.cast("int"))


def _corner_km(lat: Column, lon: Column) -> Column:
    """Distance from the centre to a cell corner (both known to be valid)."""
    a, a0 = F.radians(lat), F.radians("latitude")
    x = F.sin(a0) * F.sin(a) + F.cos(a0) * F.cos(a) * F.cos(F.radians(lon) - F.radians("longitude"))
    return F.lit(EARTH_RADIUS_KM) * F.acos(F.least(F.greatest(x, F.lit(-1.0)), F.lit(1.0)))


def _boxes(points: DataFrame) -> DataFrame:
    """``points`` with the degrees that each circle stays within: south, north, west, east."""
    lat, lon, r = F.col("latitude"), F.col("longitude"), F.col("radius_km")
    delta = r / EARTH_RADIUS_KM
    dlat = F.degrees(delta) * 1.000001 + 1e-9
    lat_lo, lat_hi = lat - dlat, lat + dlat
    s = F.sin(delta) / F.cos(F.radians(lat))
    reaches_pole = (lat_lo <= -90.0) | (lat_hi >= 90.0) | (s >= 1.0) | (delta >= math.pi)
    dlon = F.degrees(F.asin(F.least(s, F.lit(1.0)))) * 1.000001 + 1e-9
    wraps = reaches_pole | (lon - dlon < -180.0) | (lon + dlon > 180.0)
    lon_lo = F.when(wraps, F.lit(-180.0)).otherwise(lon - dlon)
    lon_hi = F.when(wraps, F.lit(180.0)).otherwise(lon + dlon)
    return points.withColumns(
        {"south": F.greatest(lat_lo, F.lit(-90.0)), "north": F.least(lat_hi, F.lit(90.0)), "west": lon_lo, "east": lon_hi}
    )


def cell_summary(listings: DataFrame) -> DataFrame:
    """Listings per (level, lat_cell, lon_cell), counted in the smallest cells and rolled up to the others."""
    lat_b, lon_b = base_cells(F.col("latitude"), F.col("longitude"))
    base = listings.groupBy(lat_b.alias("lat_base"), lon_b.alias("lon_base")).agg(F.count(F.lit(1)).alias("n"))
    rolled = base.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(MAX_LEVEL))))
    return rolled.groupBy(
        "level",
        coarsen(F.col("lat_base"), F.col("level")).alias("lat_cell"),
        coarsen(F.col("lon_base"), F.col("level")).alias("lon_cell"),
    ).agg(F.sum("n").alias("n"))


def pairs_within(listings: DataFrame, points: DataFrame, listing_cols: list[str], nearest: int | None = None) -> DataFrame:
    """(centre, listing) pairs with the listing within the centre's radius.

    ``points`` has point_id, latitude, longitude, radius_km and perhaps more;
    ``listings`` has latitude and longitude plus ``listing_cols``.  Listings
    with invalid coordinates never match.  With ``nearest``, pairs may be left
    out that are surely not among a centre's so many nearest.  Returns the
    points' other columns, the listing columns and distance_km.
    """
    valid = listings.where(valid_coordinates("latitude", "longitude")).select(*listing_cols, "latitude", "longitude")
    blocks = in_blocks(valid, PAIR_BLOCK)
    tasks = int(listings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = meet_blocks(_boxes(points).repartition(tasks, "point_id"), block_bounds(blocks, F.count(F.lit(1)).alias("held")))
    middle = great_circle_km("b_lat", "b_lon", "latitude", "longitude")
    half = F.col("half") * KM_PER_DEGREE + MARGIN_KM
    met = met.where(middle - half <= F.col("radius_km"))
    if nearest is not None:
        # A block with enough listings bounds the distance of the last one wanted.
        enough = F.min(F.when(F.col("held") >= nearest, middle + half)).over(Window.partitionBy("point_id"))
        met = met.withColumn("radius_km", F.least("radius_km", enough)).where(middle - half <= F.col("radius_km"))
    # Half of the distance formula is the same for all pairs of a listing or a centre.
    a, b, a0, b0 = (F.radians(c) for c in ("latitude", "longitude", "latitude", "longitude"))
    centres = met.select(
        *[c for c in points.columns if c not in ("latitude", "longitude")],
        "b_block", F.sin(a0).alias("sin0"), F.cos(a0).alias("cos0"), b0.alias("lon0"),
    )
    placed = blocks.select(*listing_cols, "block", F.sin(a).alias("sin"), F.cos(a).alias("cos"), b.alias("lon"))
    x = F.col("sin0") * F.col("sin") + F.col("cos0") * F.col("cos") * F.cos(F.col("lon") - F.col("lon0"))
    distance = F.lit(EARTH_RADIUS_KM) * F.acos(F.least(F.greatest(x, F.lit(-1.0)), F.lit(1.0)))
    pairs = centres.repartition(tasks, "b_block").join(placed.repartition(tasks, "block"), F.col("b_block") == F.col("block"))
    found = pairs.withColumn("distance_km", distance).where(F.col("distance_km") <= F.col("radius_km"))
    return found.drop("b_block", "block", "sin0", "cos0", "lon0", "sin", "cos", "lon")


def radius_aggregates(silver: DataFrame, points: DataFrame) -> DataFrame:
    """Per centre: listings within its radius, priced listings and their price sum.

    Centres with nothing in range are absent.
    """
    placed = _boxes(points.select("point_id", "latitude", "longitude", "radius_km"))
    beyond = great_circle_km("b_lat", "b_lon", "latitude", "longitude") - F.col("radius_km")
    found = totals_by_region(silver, placed, "point_id", beyond <= 0, F.abs(beyond) / KM_PER_DEGREE, circles)
    return found.withColumnRenamed("n", "listings")


def radius_price_by_point(silver: DataFrame, points: DataFrame) -> DataFrame:
    """For every valid search centre: listings within its radius, priced ones and mean price.

    Invalid centres (see :func:`search_point_check`) are left out; a centre
    with no listing in range still gets a row.
    """
    valid_points = search_point_check(points).where("valid").select("point_id", "latitude", "longitude", "radius_km")
    agg = radius_aggregates(silver.select("price", "latitude", "longitude"), valid_points)
    out = valid_points.select("point_id", "radius_km").join(agg, "point_id", "left")
    priced = F.coalesce("priced", F.lit(0))
    return out.select(
        "point_id",
        "radius_km",
        F.coalesce("listings", F.lit(0)).cast("long").alias("listings"),
        priced.cast("long").alias("priced"),
        F.when(priced > 0, F.col("psum") / priced).alias("avg_price"),
    )


def search_point_alerts(silver: DataFrame, points: DataFrame, day=None) -> DataFrame:
    """Every new listing of ``day`` within each valid search centre's radius.

    ``day`` is a date, by default the latest one in ``silver``; the filter on
    it comes first, so only that day's listings meet the centres.
    """
    latest = silver.agg(F.max("date_ingested")).scalar() if day is None else F.lit(day).cast("date")
    new = silver.where(F.col("date_ingested") == latest)
    valid_points = search_point_check(points).where("valid").select("point_id", "latitude", "longitude", "radius_km")
    labelled = valid_points.join(points.select("point_id", "label"), "point_id")
    return pairs_within(new, labelled, ["index", "sku", "price"]).select(
        "point_id", "label", "index", "sku", "price", "distance_km"
    )


def knn_search_radius(points: DataFrame, summary: DataFrame, k: int) -> DataFrame:
    """A radius per centre that surely holds its k nearest listings.

    For every level, the 3 x 3 block of cells around the centre's own cell is
    looked up in the per-cell summary.  If the block holds at least k
    listings, the k nearest all lie within the distance to the block's
    farthest corner.  The smallest such distance over all levels is kept.
    A centre for which no block qualifies (fewer than k listings reachable
    this way) searches the whole sphere.  This is one small pass over
    centres x levels x 9 cells, whatever the number of listings.
    """
    lat_b, lon_b = base_cells(F.col("latitude"), F.col("longitude"))
    levels = F.array(*[F.lit(v) for v in range(MAX_LEVEL + 1)])
    steps = F.array(F.lit(-1), F.lit(0), F.lit(1))
    around = points.select(
        "point_id", "latitude", "longitude", F.explode(levels).alias("level"), lat_b.alias("lat_base"), lon_b.alias("lon_base")
    ).select(
        "point_id",
        "latitude",
        "longitude",
        "level",
        coarsen(F.col("lat_base"), F.col("level")).alias("c_lat"),
        coarsen(F.col("lon_base"), F.col("level")).alias("c_lon"),
    )
    block = around.withColumn("d_lat", F.explode(steps)).withColumn("d_lon", F.explode(steps))
    block = block.withColumns(
        {"lat_cell": F.col("c_lat") + F.col("d_lat"), "lon_cell": F.col("c_lon") + F.col("d_lon")}
    )
    counted = block.join(summary.select("level", "lat_cell", "lon_cell", "n"), ["level", "lat_cell", "lon_cell"], "left")
    per_level = counted.groupBy("point_id", "latitude", "longitude", "level", "c_lat", "c_lon").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n")
    )
    width = F.lit(BASE_CELL_DEG) * F.pow(F.lit(2.0), F.col("level"))
    south = F.greatest((F.col("c_lat") - 1) * width, F.lit(-90.0))
    north = F.least((F.col("c_lat") + 2) * width, F.lit(90.0))
    west = F.greatest((F.col("c_lon") - 1) * width, F.lit(-180.0))
    east = F.least((F.col("c_lon") + 2) * width, F.lit(180.0))
    far = F.greatest(*[_corner_km(a, b) for a in (south, north) for b in (west, east)])
    corners_bound = (F.abs(west - F.col("longitude")) < 90.0) & (F.abs(east - F.col("longitude")) < 90.0)
    radius = F.when((F.col("n") >= k) & corners_bound, far * (1 + 1e-9) + MARGIN_KM)
    best = per_level.groupBy("point_id", "latitude", "longitude").agg(F.min(radius).alias("radius_km"))
    return best.withColumn("radius_km", F.least(F.coalesce("radius_km", F.lit(WHOLE_SPHERE_KM)), F.lit(WHOLE_SPHERE_KM)))


def nearest_listings(silver: DataFrame, points: DataFrame, k: int = 5) -> DataFrame:
    """The k listings nearest to every valid search centre (ties: lower index first).

    A per-centre search radius that surely holds the k nearest comes from
    the per-cell summary (:func:`knn_search_radius`).  Blocks of listings
    within it narrow it further, so that a centre outside a city doesn't
    pair with all of the city's listings.
    """
    located = silver.where(valid_coordinates("latitude", "longitude")).select("index", "latitude", "longitude")
    summary = cell_summary(located)
    centres = search_point_check(points).where("valid").select("point_id", "latitude", "longitude")
    # One small row per centre, used twice below: computed once and stored in
    # the shared checkpoint folder.
    shared_folder(silver.sparkSession)
    radii = knn_search_radius(centres, summary, k).checkpoint()
    pairs = pairs_within(located, radii, ["index"], k)
    w = Window.partitionBy("point_id").orderBy(F.col("distance_km").asc(), F.col("index").asc())
    ranked = pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("point_id", F.col("rank").cast("int"), "index", "distance_km")
