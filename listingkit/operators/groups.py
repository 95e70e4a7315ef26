"""Listing ids that describe the same property, as connected components.

Two SKUs are linked when rows of both carry the same exact geo point.  Each
point first links its SKUs to the point's smallest SKU (a star, never all
pairs).  Every task first reduces its own links to stars, which settles a graph
that one task can hold.  The components of a larger one are found by alternating
two steps that hang every node's neighbours on its smallest one, until only
stars are left.  A chain shrinks by half or more per round, whatever the order
of its ids.
Every round is checkpointed to the shared folder, so the lineage stays short
and a lost executor only repeats one round.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingkit.operators.history import has_sku
from listingkit.plans.storage import forget_finished_plans, shared_folder

LINKS_PER_TASK = 250_000
# Tasks that the links of one node may be dealt to.
SALTS = 64


def _finite(x):
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def point_links(bronze: DataFrame) -> DataFrame:
    """Edges (sku, rep): rep is the smallest SKU seen at the same exact point."""
    g = F.col("geo_point")
    a, b = F.get(g, 0), F.get(g, 1)
    finite = _finite
    located = bronze.where(
        has_sku() & g.isNotNull() & (F.size(g) == 2) & finite(a) & finite(b) & ~((a == 0) & (b == 0))
    ).select("sku", a.alias("lat"), b.alias("lon"))
    # Normalise -0.0 so that equal points group together.
    located = located.withColumns({"lat": F.col("lat") + 0.0, "lon": F.col("lon") + 0.0}).distinct()
    reps = located.groupBy("lat", "lon").agg(F.min("sku").alias("rep"))
    return located.join(reps, ["lat", "lon"]).select("sku", "rep").where(F.col("sku") != F.col("rep")).distinct()


def _with_least(edges: DataFrame) -> DataFrame:
    """Every edge with ``least``, the smallest neighbour of its ``src``.

    The centre of a large group has nearly all of the group's edges.  They
    are dealt out by salts, and ``least`` goes to the salts that a node has.
    """
    salted = edges.withColumn("salt", F.pmod(F.xxhash64("dst"), F.lit(SALTS)))
    least = salted.groupBy("src").agg(F.min("dst").alias("least"), F.collect_set("salt").alias("salts"))
    return salted.join(least.select("src", "least", F.explode("salts").alias("salt")), ["src", "salt"]).drop("salt")


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Every node's larger neighbours, linked to the smallest of the node and its neighbours.

    Edges run from a node ``src`` to a smaller one ``dst``, here and in the result.
    """
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    larger = _with_least(both).where(F.col("dst") > F.col("src"))
    return larger.select(F.col("dst").alias("src"), F.least("src", "least").alias("dst")).distinct()


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours, linked to the smallest of them."""
    least = edges.groupBy("src").agg(F.min("dst").alias("dst"))
    smaller = _with_least(edges).where(F.col("dst") != F.col("least"))
    return least.unionByName(smaller.select(F.col("dst").alias("src"), F.col("least").alias("dst"))).distinct()


def _reduced_per_task(links: DataFrame) -> DataFrame:
    """The links of each task replaced by one per node, to the smallest node that the task's links lead to.

    What hung together still does.
    """

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        above: dict = {}

        def top(node):
            found = node
            while (up := above.setdefault(found, found)) != found:
                found = up
            while node != found:
                above[node], node = found, above[node]
            return found

        schema = None
        for batch in batches:
            schema = batch.schema
            for a, b in zip(batch["src"].to_pylist(), batch["dst"].to_pylist(), strict=True):
                a, b = top(a), top(b)
                above[max(a, b)] = min(a, b)
        if above:
            rows = [(node, top(node)) for node in above]
            src, dst = zip(*[row for row in rows if row[0] != row[1]], strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(src, schema.field("src").type), pa.array(dst, schema.field("dst").type)], ["src", "dst"])

    return links.select("src", "dst").mapInArrow(reduce, links.select("src", "dst").schema)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label) for every node of an undirected edge list (src, dst).

    The label is the smallest node of the node's component.  Rounds go on
    until nothing changes.  Self-links only add their node.
    """
    shared_folder(edges.sparkSession)
    ordered = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct().checkpoint()
    links = ordered.where(F.col("src") != F.col("dst"))
    # No step adds links, so a small graph stays with few tasks.
    tasks = links.count() // LINKS_PER_TASK + 1
    links = _reduced_per_task(links.coalesce(tasks)).checkpoint()
    state = None
    while tasks > 1:
        links = _hang_smaller(_hang_larger(links)).coalesce(tasks).checkpoint()
        forget_finished_plans()
        # Both steps leave a graph of stars as it is.
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    centres = ordered.select(F.col("dst").alias("node")).distinct().join(links, F.col("node") == F.col("src"), "left_anti")
    return links.select(F.col("src").alias("node"), F.col("dst").alias("label")).unionByName(
        centres.select("node", F.col("node").alias("label"))
    )


def duplicate_listing_groups(bronze: DataFrame) -> DataFrame:
    """SKUs in groups of two or more linked by shared exact points.

    group_id is the group's smallest SKU (code-point order) and group_size
    the number of distinct SKUs in it.
    """
    links = point_links(bronze).select(F.col("sku").alias("src"), F.col("rep").alias("dst"))
    comps = connected_components(links)
    sizes = comps.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (
        comps.join(sizes, "label")
        .where(F.col("group_size") >= 2)
        .select(F.col("node").alias("sku"), F.col("label").alias("group_id"), "group_size")
    )
