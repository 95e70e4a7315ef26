"""Near-duplicate documents by a chosen-path similarity join.

Documents are sets of 5-word shingles.  Every tree of the join sends a set
down a path of min-wise tokens: sets that agree in a path's tokens meet in its
node.  Sets of similarity s agree in one token with probability s, so similar
ones stay together while other company leaves them.  A node of too many sets
branches into one or two further tokens at a time, chosen by its path.  All
other nodes are compared exhaustively, in blocks if their sets are long.

The trees are independent.  A pair at the threshold with no other links misses
all of them about once in 5 million where its first nodes don't branch, once in
130,000 after one level of branches, in 3,500 after three and in 560 after
five.  At a similarity of 0.8 it is once in 22,000 after five levels.

What counts is which documents hang together, not every pair:

1. Documents with the same set are one node of the graph.
2. A few trees find most links.  Within a node, sketches show which sets may
   be similar, and the full sets decide.  Only links that connect something
   leave the node, at most one less than it has sets.
3. All trees then compare only sets that aren't connected yet, which leaves
   little to do within large groups of copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listingkit.llm.common import add_text_columns, read_table
from listingkit.llm.shingles import SKETCH_SIZE, set_name, shingle_set, sketch
from listingkit.operators.groups import connected_components
from listingkit.plans.storage import forget_finished_plans, shared_folder

# Links have 100 * intersection >= SIMILAR_PERCENT * union.
SIMILAR_PERCENT = 75
TREES = 28
# Tokens that lead from a tree's root, which would hold all sets, to its first nodes.
ROOT_TOKENS = 3
FIRST_TREES = 4
# Sets that one task compares with each other, and the shingles they may have in all (32 MB).
NODE_SETS = 2000
NODE_SHINGLES = 4_000_000
# Levels after which a node that still has too many sets is compared in blocks.
MOST_LEVELS = 20
# Equal sketch values from which a pair is compared on its full sets: five
# standard deviations below what a pair at the threshold has on average.
ALIKE = int(SKETCH_SIZE * 0.75 - 5 * (SKETCH_SIZE * 0.75 * 0.25) ** 0.5)
# Document ids that are sent to every task (8 MB); beyond, texts are joined by shuffle.
BROADCAST_IDS = 1_000_000


def _sketched(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_name, sketch, brief) of every document.

    ``brief`` has one byte of each sketch value, enough to estimate similarity.
    """

    def start():
        def columns(texts):
            sets = [shingle_set(t) for t in texts]
            sketches = [sketch(s) for s in sets]
            brief = [s.astype(np.uint8).tobytes() for s in sketches]
            return [len(s) for s in sets], [set_name(s) for s in sets], [s.tobytes() for s in sketches], brief

        return columns

    fields = [("n_shingles", T.LongType()), ("set_name", T.BinaryType()), ("sketch", T.BinaryType()), ("brief", T.BinaryType())]
    return add_text_columns(documents.select("doc_id", "text"), start, fields).drop("text")


def _token(at: Column | int) -> Column:
    return F.substring("sketch", 4 * at + 1, 4)


def _roots(sets: DataFrame, trees: int) -> DataFrame:
    """(path, set_id, label, n_shingles): every set in one first node of each tree."""
    size = 4 * ROOT_TOKENS
    paths = [F.xxhash64(F.lit(t), F.substring("sketch", size * t + 1, size)) for t in range(trees)]
    return sets.select(F.explode(F.array(*paths)).alias("path"), "set_id", "label", "n_shingles")


def _branches(members: DataFrame) -> DataFrame:
    """The members of large nodes in their children: one token further, and every third node by two ways."""
    ways = [F.lit(0), F.when(F.xxhash64("path") % 3 == 0, F.lit(1))]
    down = members.withColumn("way", F.explode(F.filter(F.array(*ways), lambda w: w.isNotNull())))
    down = down.withColumn("at", F.pmod(F.xxhash64("path", "way"), F.lit(SKETCH_SIZE)).cast("int"))
    return down.select(F.xxhash64("path", "way", _token(F.col("at"))).alias("path"), "set_id", "label", "n_shingles")


def _blocks(members: DataFrame, sizes: DataFrame) -> DataFrame:
    """The members of large nodes in nodes for each pair of blocks, so that all still meet all."""
    cut = members.join(sizes.select("path", F.ceil(2 * F.col("load")).cast("int").alias("blocks")), "path")
    cut = cut.withColumn("own", F.pmod(F.xxhash64("set_id"), "blocks").cast("int"))
    cut = cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    path = F.xxhash64("path", F.least("own", "other"), F.greatest("own", "other"))
    return cut.select(path.alias("path"), "set_id", "label", "n_shingles")


def _small_nodes(sets: DataFrame, trees: int) -> DataFrame:
    """(members), one row per node: its sets with their labels, few enough for one task.

    Nodes whose sets all have the same label have nothing left to connect
    and are left out.
    """
    found, level, paths = None, 0, _roots(sets, trees)
    while True:
        load = F.greatest(F.count(F.lit(1)) / NODE_SETS, F.sum("n_shingles") / NODE_SHINGLES)
        many = (F.count(F.lit(1)) > NODE_SETS).alias("many")
        sizes = paths.groupBy("path").agg(load.alias("load"), many, F.min("label").alias("low"), F.max("label").alias("high"))
        sizes = sizes.where("low < high").select("path", "load", "many")
        nodes = paths.join(sizes, "path").checkpoint()
        forget_finished_plans()
        if level > MOST_LEVELS:
            small = nodes.select(paths.columns)
        else:
            # Branches would only lose pairs of few but long sets.
            long = nodes.where("load > 1 and not many")
            long = _blocks(long.select(paths.columns), long.select("path", "load").distinct())
            small = nodes.where("load <= 1").select(paths.columns).unionByName(long)
        members = F.sort_array(F.collect_list(F.struct("set_id", "label"))).alias("members")
        small = small.groupBy("path").agg(members).where("size(members) > 1").select("members").distinct()
        found = small if found is None else found.unionByName(small)
        large = nodes.where("many").drop("many")
        if level > MOST_LEVELS or large.isEmpty():
            return found
        level += 1
        if level > MOST_LEVELS:
            paths = _blocks(large.drop("load"), large.select("path", "load").distinct())
        else:
            paths = _branches(large.join(sets.select("set_id", "sketch"), "set_id"))


class _Union:
    """Which of a few numbered things hang together."""

    def __init__(self, n: int):
        self.top = list(range(n))

    def find(self, x: int) -> int:
        while self.top[x] != x:
            self.top[x] = self.top[self.top[x]]
            x = self.top[x]
        return x

    def join(self, x: int, y: int) -> bool:
        """True if they were apart."""
        x, y = self.find(x), self.find(y)
        self.top[max(x, y)] = min(x, y)
        return x != y


def _members(batch: pa.RecordBatch, value: str) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]:
    """(set ids, labels, values) of each row's list of members."""
    lists = batch["m"]
    ends, members = lists.offsets.to_numpy(), lists.values
    ids, labels = members.field("set_id").to_numpy(), members.field("label").to_numpy()
    values = members.field(value).to_pylist()
    for a, b in zip(ends[:-1], ends[1:], strict=True):
        yield ids[a:b], labels[a:b], values[a:b]


def _with_values(nodes: DataFrame, values: DataFrame, value: str) -> DataFrame:
    """The nodes' members with what each task needs to compare them."""
    spread = nodes.select(F.xxhash64("members").alias("node"), F.explode("members").alias("m"))
    spread = spread.select("node", "m.set_id", "m.label").join(values.select("set_id", value), "set_id")
    return spread.groupBy("node").agg(F.collect_list(F.struct("set_id", "label", value)).alias("m")).select("m")


def _alike(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """The nodes' parts that hang together by alike sketches, if not all of a part has one label."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for ids, labels, sketches in _members(batch, "brief"):
                values = np.frombuffer(b"".join(sketches), np.uint8).reshape(-1, SKETCH_SIZE)
                union, mixed = _Union(len(ids)), set()
                for i in range(len(ids) - 1):
                    near = np.flatnonzero((values[i + 1 :] == values[i]).sum(1) >= ALIKE) + i + 1
                    other = near[labels[near] != labels[i]]
                    for k in other.tolist():
                        union.join(i, k)
                    mixed.update([i, *other.tolist()] if len(other) else [])
                parts: dict[int, list[int]] = {}
                for i in sorted(mixed, key=lambda i: int(ids[i])):
                    parts.setdefault(union.find(i), []).append(i)
                found += [[{"set_id": int(ids[i]), "label": int(labels[i])} for i in part] for part in parts.values()]
            kind = pa.list_(pa.struct([("set_id", pa.int64()), ("label", pa.int64())]))
            yield pa.RecordBatch.from_arrays([pa.array(found, kind)], ["members"])

    rows = _with_values(nodes, sets, "brief")
    return rows.mapInArrow(compare, "members array<struct<set_id: long, label: long>>").distinct()


def _similar_links(sets: list[np.ndarray], labels: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of similar sets that connect all which any similar pairs connect, given the labels."""
    number = {label: i for i, label in enumerate(dict.fromkeys(labels.tolist()))}
    union = _Union(len(number))
    group = [number[label] for label in labels.tolist()]
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    _, token = np.unique(np.concatenate(sets), return_inverse=True)
    held = np.zeros(int(token.max()) + 1, np.int64)
    for i in range(len(sets) - 1):
        own = token[starts[i] : starts[i] + sizes[i]]
        held[own] = 1
        common = np.add.reduceat(held[token[starts[i + 1] :]], starts[i + 1 :] - starts[i + 1])
        held[own] = 0
        near = 100 * common >= SIMILAR_PERCENT * (sizes[i] + sizes[i + 1 :] - common)
        for k in (np.flatnonzero(near) + i + 1).tolist():
            if union.join(group[i], group[k]):
                yield i, k


def _confirmed_links(parts: DataFrame, documents: DataFrame) -> DataFrame:
    """(a, b): links between sets that are similar in full, enough to connect each part's members."""
    parts = parts.checkpoint()
    needed = parts.select(F.explode("members.set_id").alias("doc_id")).distinct().checkpoint()
    if needed.count() <= BROADCAST_IDS:
        needed = F.broadcast(needed)
    full = add_text_columns(
        documents.select("doc_id", "text").join(needed, "doc_id"),
        lambda: lambda texts: [[shingle_set(t).tobytes() for t in texts]],
        [("shingles", T.BinaryType())],
    )
    full = full.select(F.col("doc_id").alias("set_id"), "shingles").dropDuplicates(["set_id"])

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for ids, labels, values in _members(batch, "shingles"):
                links = _similar_links([np.frombuffer(v, np.uint64) for v in values], labels)
                found += [(min(ids[i], ids[k]), max(ids[i], ids[k])) for i, k in links]
            a, b = np.array(found, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return _with_values(parts, full, "shingles").mapInArrow(check, "a long, b long").distinct().checkpoint()


def _labels(links: DataFrame) -> DataFrame:
    return connected_components(links.toDF("src", "dst")).toDF("set_id", "label")


def _relabelled(sets: DataFrame, labels: DataFrame) -> DataFrame:
    return sets.drop("label").join(labels, "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept), one row per row of ``documents``.

    component_id is the smallest doc_id that links of similar documents lead
    to, and kept marks that document.  NULL, empty and blank texts have no
    shingles and are linked with nothing.
    """
    shared_folder(documents.sparkSession)
    sketched = _sketched(documents).checkpoint()
    # A set's id is the smallest document that has it.
    same = [F.first(name).alias(name) for name in ("n_shingles", "sketch", "brief")]
    sets = sketched.where("n_shingles > 0").groupBy("set_name").agg(F.min("doc_id").alias("set_id"), *same)
    sets = sets.withColumn("label", F.col("set_id")).checkpoint()

    first = _confirmed_links(_alike(_small_nodes(sets, FIRST_TREES), sets), documents)
    joined = _relabelled(sets, _labels(first)).checkpoint()
    forget_finished_plans()
    rest = _confirmed_links(_alike(_small_nodes(joined, TREES), joined), documents)
    final = _relabelled(sets, _labels(first.unionByName(rest))).select("set_name", F.col("label").alias("component_id"))

    named = sketched.select("doc_id", "n_shingles", "set_name").join(final, "set_name", "left")
    component = F.coalesce("component_id", "doc_id")
    return named.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the smallest document of its group of near copies."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
