"""Mix sources to target weights without repeating any source too often.

Every source gets a share of the mix by its weight.  A source that would have
to repeat more than ``most_epochs`` times is held at that, and what it can't
supply is shared out again by weight until no source is above.  A source's
documents are then taken a whole number of times, and some of them, drawn by
a seeded hash, once more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listingkit.llm.common import WORD, read_table
from listingkit.plans.storage import shared_folder

# Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
MOST_EPOCHS = 3
SEED = 20
# Documents of a source that are ranked together, about.
BUCKET_ROWS = 10_000
# How often the limit of length near a source's target is halved, at most.
HALVED = 16
# What a plan has for sources that need no ranking.
LIMITS = {"start": 0.0, "below": 0.0, "most": 0.0, "also": -1.0}
# Sources up to which the plan is sent to every task.
BROADCAST_SOURCES = 20_000


def word_count() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def _draw(seed: int) -> Column:
    """A number from 0 up to 1 that depends on the seed and the document alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / F.lit(float(1 << 53))


def _weighed(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """``sources`` with the weight of each one's place in code-point order, NULL last."""
    ordered = sources.repartitionByRange(F.asc_nulls_last("source")).sortWithinPartitions(F.asc_nulls_last("source"))
    placed = ordered.select("*", F.monotonically_increasing_id().alias("id")).checkpoint()
    placed = placed.withColumns({"part": F.shiftright("id", 33), "place": F.col("id").bitwiseAND((1 << 33) - 1)})
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    turn = ((F.col("before") + F.col("place")) % len(weights)).cast("int")
    return placed.join(parts, "part").withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))


def _level(sources: DataFrame, most_epochs: int) -> tuple[float, int]:
    """Words per unit of weight once the held sources' excess is shared out, and the number of sources."""
    most = F.col("source_size") * most_epochs
    held, level = -1, 0.0
    while True:
        above = most < F.col("weight") * level
        n, total, fixed, free, now = sources.agg(
            F.count(F.lit(1)),
            F.sum("source_size"),
            F.sum(F.when(above, most).otherwise(0)),
            F.sum(F.when(~above, F.col("weight")).otherwise(0)),
            F.count_if(above),
        ).first()
        if not total or not free or now == held:
            return level, n
        held, level = now, (total - fixed) / free


def plan_mix(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most_epochs: int = MOST_EPOCHS, seed: int = SEED
) -> DataFrame:
    """(source, source_size, target, whole, start, below, most, also), one row per source.

    ``sizes`` has doc_id, source and size.  A document is taken ``whole``
    times, and once more if its draw is under ``start``, or under ``below`` and
    the document no longer than ``most``, or equal to ``also``: near the target,
    documents that are too long for what is missing are passed over, the ones
    drawn stop short of it, and one more is added that fills the gap best.  A NULL source is a source like any other.  NULL texts have no
    words, so it makes no difference how often they are taken.  Rows that share
    a doc_id share its draw and are taken or left together.
    """
    spark = sizes.sparkSession
    shared_folder(spark)
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    sources = _weighed(sources, weights).select("source", "source_size", "n", "weight").checkpoint()
    level, n_sources = _level(sources, most_epochs)
    target = F.least(F.col("source_size") * F.lit(float(most_epochs)), F.col("weight") * level)
    sources = sources.select(
        "source", "source_size", target.alias("target"), F.ceil(F.col("n") / BUCKET_ROWS).alias("buckets")
    )
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = sources.withColumn("whole", whole.cast("long"))
    sources = sources.withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    if n_sources <= BROADCAST_SOURCES:
        sources = F.broadcast(sources)

    # The rest falls into one bucket of draws; only that bucket's documents are ranked.
    drawn = sizes.withColumn("draw", _draw(seed)).alias("d").join(sources.alias("s"), F.expr("d.source <=> s.source"))
    drawn = drawn.select("s.source", "size", "draw", "buckets", "rest", F.floor(F.col("draw") * F.col("buckets")).alias("bucket"))
    by_bucket = drawn.groupBy("source", "bucket", "rest").agg(F.sum("size").alias("size"))
    so_far = F.sum("size").over(Window.partitionBy("source").orderBy("bucket"))
    crossed = by_bucket.withColumn("upto", so_far).where("upto > rest and upto - size <= rest and size > 0")
    crossed = crossed.select("source", "bucket", (F.col("rest") - F.col("upto") + F.col("size")).alias("left"))
    if n_sources <= BROADCAST_SOURCES:
        crossed = F.broadcast(crossed)
    ranked = drawn.alias("d").join(crossed.alias("c"), F.expr("d.source <=> c.source and d.bucket = c.bucket"))
    start = (F.col("d.bucket") / F.col("buckets")).alias("start")
    ranked = ranked.select("d.source", "size", "draw", "left", start, ((F.col("d.bucket") + 1) / F.col("buckets")).alias("edge"))
    # The limit of length is halved again and again; the one that leaves the smallest gap is kept.
    ranked = ranked.withColumn("halved", F.explode(F.sequence(F.lit(0), F.lit(HALVED))))
    ranked = ranked.withColumn("most", F.col("left") / F.pow(F.lit(2.0), "halved")).where("size <= most")
    # With each, the longest document under it is tried as taken ahead of the draws, in case the others can't do without it.
    longest = F.max(F.struct("size", "draw")).over(Window.partitionBy("source", "halved"))
    ranked = ranked.withColumn("longest", longest).withColumn("ahead", F.explode(F.array(F.lit(False), F.lit(True))))
    ranked = ranked.where("not ahead or draw != longest.draw")
    ranked = ranked.withColumn("left", F.col("left") - F.when(F.col("ahead"), F.col("longest.size")).otherwise(0))
    tried = ["source", "halved", "ahead"]
    by_draw = Window.partitionBy(*tried).orderBy("draw").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = ranked.withColumn("upto", F.sum("size").over(by_draw)).withColumn("fits", F.col("upto") <= F.col("left"))
    used = F.max(F.when(F.col("fits"), F.col("upto")).otherwise(0)).over(Window.partitionBy(*tried))
    ranked = ranked.withColumn("gap", F.col("left") - used)
    closer = ~F.col("fits") & (F.col("size") < 2 * F.col("gap"))
    cuts = ranked.groupBy(*tried).agg(
        F.first("start").alias("start"),
        F.coalesce(F.min(F.when(~F.col("fits"), F.col("draw"))), F.max("edge")).alias("below"),
        F.first("most").alias("most"),
        F.first("gap").alias("gap"),
        F.min(F.when(closer, F.struct(F.abs(F.col("size") - F.col("gap")).alias("missed"), "draw"))).alias("closest"),
        F.first("longest.draw").alias("longest"),
    )
    missed = F.when(F.col("ahead"), F.col("gap")).otherwise(F.coalesce("closest.missed", "gap"))
    also = F.when(F.col("ahead"), F.col("longest")).otherwise(F.col("closest.draw")).alias("also")
    cut = F.struct(missed, "ahead", "halved", "start", "below", "most", also)
    cuts = cuts.groupBy("source").agg(F.min(cut).alias("cut")).select("source", "cut.start", "cut.below", "cut.most", "cut.also")
    plan = sources.alias("s").join(cuts.alias("c"), F.expr("s.source <=> c.source"), "left")
    # Without a bucket to rank, nothing is taken once more.
    limits = [F.coalesce(name, F.lit(other)).alias(name) for name, other in LIMITS.items()]
    plan = plan.select("s.source", "source_size", "target", "whole", *limits).checkpoint()
    return F.broadcast(plan) if n_sources <= BROADCAST_SOURCES else plan


def with_repeats(rows: DataFrame, plan: DataFrame, size: Column | str = "d.size", seed: int = SEED) -> DataFrame:
    """``rows`` (with doc_id and source) under the alias d, beside the plan (m) and how often each is taken.

    ``size`` is only computed where the plan asks for it.
    """
    size = F.col(size) if isinstance(size, str) else size
    joined = rows.alias("d").join(plan.alias("m"), F.expr("d.source <=> m.source"))
    drawn = (_draw(seed) < F.col("m.below")) & ((_draw(seed) < F.col("m.start")) | (size <= F.col("m.most")))
    once_more = drawn | (_draw(seed) == F.col("m.also"))
    return joined.withColumn("__repeats", F.col("m.whole") + once_more.cast("long"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    documents = read_table(spark, tables_dir, "documents")
    shared_folder(spark)
    sizes = documents.select("doc_id", "source", word_count().alias("size")).checkpoint()
    taken = (F.col("size") * F.col("__repeats")).alias("taken")
    return with_repeats(sizes, plan_mix(sizes)).select("doc_id", "size", "source_size", "target", taken)
