"""Listings inside market areas drawn on the map.

An area is a simple polygon, dented or not, whose edges are straight in
latitude and longitude.  Blocks of neighbouring listings that no edge comes
near lie wholly inside or outside, and only their totals are read.  Only
listings near an edge are tested one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingkit.operators.blocks import polygons, totals_by_region

# A listing this close to an edge, in degrees, counts as on it.
EDGE_TOLERANCE = 1e-9


def _side(edge: Column, lat: Column, lon: Column) -> Column:
    """Above 0 on one side of the edge's line, below 0 on the other."""
    return (edge.x2 - edge.x1) * (lat - edge.y1) - (lon - edge.x1) * (edge.y2 - edge.y1)


def _gap(edge: Column, lat: Column, lon: Column) -> Column:
    """Distance from the edge in degrees."""
    dx, dy = edge.x2 - edge.x1, edge.y2 - edge.y1
    along = F.try_divide((lon - edge.x1) * dx + (lat - edge.y1) * dy, dx * dx + dy * dy)
    # Corners given twice make an edge without length.
    along = F.least(F.greatest(F.coalesce(along, F.lit(0.0)), F.lit(0.0)), F.lit(1.0))
    return F.hypot(lon - edge.x1 - along * dx, lat - edge.y1 - along * dy)


def _inside(edges: Column, lat: Column, lon: Column) -> Column:
    """True if a line from the point to the east crosses an odd number of edges."""

    def crosses(edge: Column) -> Column:
        return ((edge.y1 > lat) != (edge.y2 > lat)) & ((_side(edge, lat, lon) > 0) == (edge.y2 > edge.y1))

    return F.aggregate(edges, F.lit(False), lambda odd, edge: odd != crosses(edge))


def _outlines(areas: DataFrame) -> DataFrame:
    """Each area's corners (``lats``, ``lons``), edges and box.

    An area that goes on beyond the 180° meridian comes once more, a full turn
    away, where its listings have their coordinates.
    """
    turned = areas.withColumn("turn", F.explode(F.array(*[F.lit(t) for t in (-360.0, 0.0, 360.0)])))
    lats, lons = F.col("corners.latitude"), F.transform("corners.longitude", lambda lon: lon + F.col("turn"))
    corners = turned.select("area_id", lats.alias("lats"), lons.alias("lons"))

    def edge(y1: Column, i: Column) -> Column:
        following = (i + 1) % F.size("lats")
        ends = {"y1": y1, "x1": F.get("lons", i), "y2": F.get("lats", following), "x2": F.get("lons", following)}
        return F.struct(*[value.alias(name) for name, value in ends.items()])

    boxes = {
        "south": F.greatest(F.array_min("lats") - EDGE_TOLERANCE, F.lit(-90.0)),
        "north": F.least(F.array_max("lats") + EDGE_TOLERANCE, F.lit(90.0)),
        "west": F.greatest(F.array_min("lons") - EDGE_TOLERANCE, F.lit(-180.0)),
        "east": F.least(F.array_max("lons") + EDGE_TOLERANCE, F.lit(180.0)),
    }
    return corners.withColumns(boxes | {"edges": F.transform("lats", edge)}).where("south <= north and west <= east")


def listings_by_area(listings: DataFrame, areas: DataFrame) -> DataFrame:
    """Per area: listings inside it or on its edge, those with a price, and their mean price.

    ``areas`` has ``area_id``, each once, and ``corners``, an array of structs
    (latitude, longitude) in order around the area, from any corner in either
    direction.  Longitudes run on beyond 180 or -180 where an area crosses that
    meridian; an area is less than a full turn wide.  Areas may overlap.  One
    without listings, or without corners, gets a row of zeros.  Listings with
    missing or impossible coordinates are in no area; NaN prices don't count.
    """
    outlines = _outlines(areas.where(F.size("corners") > 0))
    lat, lon = F.col("b_lat"), F.col("b_lon")
    gap = F.array_min(F.transform("edges", lambda edge: _gap(edge, lat, lon)))
    inside = _inside(F.col("edges"), lat, lon)
    totals = totals_by_region(listings, outlines, "area_id", inside, gap, polygons, EDGE_TOLERANCE)
    return areas.select("area_id").join(totals, "area_id", "left").select(
        "area_id",
        F.coalesce("n", F.lit(0)).cast("long").alias("listings"),
        F.coalesce("priced", F.lit(0)).cast("long").alias("priced"),
        F.when(F.col("priced") > 0, F.col("psum") / F.col("priced")).alias("avg_price"),
    )
