"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Candidates lie in blocks along a Hilbert curve through the vectors' space, so
that a block holds similar vectors of one label.  Each block has a zone map,
the smallest and largest component of every dimension.  From it, interval
arithmetic gives the lowest and highest score that an anchor can reach with
any row of the block.  Only anchors with a score window between the two read
the block; the rest don't even unpack it.

Anchors are a stated query set.  They go to all tasks in batches of bounded
size, and each task runs through its blocks once per batch: first for the
positives, then for the negatives in the windows that the positives open.
Tasks keep only the best rows so far, and blocks that can't better them are
left out too.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listingkit.llm.common import all_finite, ship_package
from listingkit.plans.storage import new_location

# A component c counts as floor(STEPS * c), and at most this much either way, so that doubles hold all scores exactly.
STEPS = 256
MOST = 1 << 20
POSITIVES = 5
NEGATIVES = 3
# Percent of the positive's score that a negative has at least and at most.
LOWEST, HIGHEST = 50, 95
BLOCK_ROWS = 256
# Anchors that go to every task at a time (16 MB at 64 dimensions), and those compared with a block at a time.
BATCH_ANCHORS = 32_768
ANCHORS_AT_ONCE = 2048


def curve_places(steps: np.ndarray) -> np.ndarray:
    """Places on a Hilbert curve, as bytes that sort like them, of points with coordinates from 0 to 3."""
    x = steps.copy()
    # Undo the turns of the curve's upper level, then the Gray code.
    for i in range(x.shape[1]):
        high = x[:, i] > 1
        swapped = np.where(high, 0, (x[:, 0] ^ x[:, i]) & 1).astype(np.uint8)
        x[:, 0] ^= np.where(high, 1, swapped).astype(np.uint8)
        x[:, i] ^= swapped
    x = np.bitwise_xor.accumulate(x, 1)
    x ^= (x[:, -1:] > 1).astype(np.uint8)
    return np.packbits(np.hstack([x >> 1, x & 1]), 1)


def hilbert_keys(vectors: np.ndarray) -> np.ndarray:
    """Each vector's place on the curve, by each component's sign and whether it is a large one for its vector."""
    typical = 0.67 * np.sqrt((vectors.astype(float) ** 2).mean(1, keepdims=True))
    return curve_places((vectors >= 0).astype(np.uint8) + (vectors > typical) + (vectors > -typical))


def _whole(batch: pa.RecordBatch) -> np.ndarray:
    c = batch["vector"].flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.clip(np.floor(c * STEPS), -MOST, MOST).astype(np.int32).reshape(batch.num_rows, -1)


def _stored_blocks(rows: DataFrame) -> DataFrame:
    """(label, ids, low, high, vectors) of each block; rows repeated in full count once."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _whole(batch)
                columns = [pa.array([row.tobytes() for row in values]) for values in (hilbert_keys(x), x)]
                yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], *columns], ["id", "label", "place", "vector"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            ids, labels = batch["id"].to_numpy(), batch["label"].to_numpy()
            vectors = batch["vector"].to_pylist()
            new = []
            for row in zip(labels.tolist(), ids.tolist(), vectors, strict=True):
                new.append(row != before)
                before = row
            kept = np.flatnonzero(new)
            edges = np.flatnonzero(np.diff(labels[kept])) + 1
            for run in np.split(kept, edges):
                for at in range(0, len(run), BLOCK_ROWS):
                    part = run[at : at + BLOCK_ROWS]
                    x = np.frombuffer(b"".join(vectors[k] for k in part), np.int32).reshape(len(part), -1)
                    values = [ids[part], x.min(0), x.max(0), x]
                    columns = [pa.array([labels[part[0]]]), *(pa.array([v.tobytes()]) for v in values)]
                    yield pa.RecordBatch.from_arrays(columns, ["label", "ids", "low", "high", "vectors"])

    placed = rows.mapInArrow(place, "id long, label long, place binary, vector binary")
    # Copies of one vector may be a large share of all rows, and so may one label; ids tell them apart.
    order = ["label", "place", "id", "vector"]
    sorted_rows = placed.repartitionByRange(*order[:3]).sortWithinPartitions(*order)
    folder = new_location(rows.sparkSession, "candidate-blocks")
    schema = "label long, ids binary, low binary, high binary, vectors binary"
    sorted_rows.mapInArrow(pack, schema).write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


class _Best:
    """The ``most`` best (score, id) of each slot; higher scores come first, then smaller ids."""

    def __init__(self, slots: int, most: int):
        self.scores = np.full((slots, most), -np.inf)
        self.ids = np.zeros((slots, most), np.int64)

    def offer(self, slots: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        if not len(slots):
            return
        most = self.scores.shape[1]
        known = np.unique(slots)
        slots = np.concatenate([slots, np.repeat(known, most)])
        scores = np.concatenate([scores, self.scores[known].ravel()])
        ids = np.concatenate([ids, self.ids[known].ravel()])
        order = np.lexsort([ids, -scores, slots])
        slots, scores, ids = slots[order], scores[order], ids[order]
        rank = np.arange(len(slots)) - np.searchsorted(slots, slots)
        best = rank < most
        self.scores[slots[best], rank[best]] = scores[best]
        self.ids[slots[best], rank[best]] = ids[best]

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(slots, scores, ids) of everything found."""
        slots, at = np.nonzero(np.isfinite(self.scores))
        return slots, self.scores[slots, at].astype(np.int64), self.ids[slots, at]


def _search(
    blocks: DataFrame, anchors: dict[str, np.ndarray], low: np.ndarray, high: np.ndarray, same_label: bool, most: int
) -> DataFrame:
    """(slot, rank, id, score): the ``most`` best rows in each score window.

    ``low`` and ``high`` have a row per anchor and a column per window; a
    slot counts through them.  Rows with an anchor's own id are not for it.
    """
    shared = blocks.sparkSession.sparkContext.broadcast((anchors, low, high))
    windows = low.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, low, high = shared.value
        vectors, labels = anchors["vectors"].astype(float), anchors["labels"]
        upward, downward = np.maximum(vectors, 0), np.minimum(vectors, 0)
        best = _Best(low.size, most)
        for batch in batches:
            for row in batch.to_pylist():
                zone_low, zone_high = (np.frombuffer(row[name], np.int32) for name in ("low", "high"))
                # What doesn't beat the last of the best rows so far is of no use.
                floor = np.maximum(low, best.scores[:, -1].reshape(low.shape))
                reached = upward @ zone_high + downward @ zone_low, upward @ zone_low + downward @ zone_high
                wanted = ((reached[0][:, None] >= floor) & (reached[1][:, None] <= high)).any(1)
                readers = np.flatnonzero(wanted & ((labels == row["label"]) == same_label))
                if not len(readers):
                    continue
                ids = np.frombuffer(row["ids"], np.int64)
                x = np.frombuffer(row["vectors"], np.int32).reshape(len(ids), -1).astype(float)
                for at in range(0, len(readers), ANCHORS_AT_ONCE):
                    some = readers[at : at + ANCHORS_AT_ONCE]
                    scores = vectors[some] @ x.T
                    own = np.isin(anchors["ids"][some], ids)
                    scores[own] = np.where(anchors["ids"][some][own, None] == ids, np.nan, scores[own])
                    for w in range(windows):
                        who, which = np.nonzero((scores >= floor[some, w, None]) & (scores <= high[some, w, None]))
                        best.offer(some[who] * windows + w, scores[who, which], ids[which])
        slots, scores, ids = best.rows()
        yield pa.RecordBatch.from_arrays([pa.array(v) for v in (slots, ids, scores)], ["slot", "id", "score"])

    found = blocks.mapInArrow(run, "slot long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("slot").orderBy(F.desc("score"), "id"))
    return found.select("slot", rank.alias("rank"), "id", "score").where(F.col("rank") <= most)


def _negatives_of_batch(blocks: DataFrame, batch: pa.Table, positives: int, negatives: int) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) of one batch of anchors."""
    vectors = np.concatenate([_whole(part) for part in batch.to_batches() if part.num_rows])
    anchors = {"ids": batch["id"].to_numpy(), "labels": batch["label"].to_numpy(), "vectors": vectors}
    every = np.full((len(batch), 1), np.inf)
    found = _search(blocks, anchors, -every, every, True, positives).toArrow()
    slots = found["slot"].to_numpy() * positives + found["rank"].to_numpy() - 1
    ids, scores = np.zeros(len(batch) * positives, np.int64), np.zeros(len(batch) * positives, np.int64)
    ids[slots], scores[slots] = found["id"].to_numpy(), found["score"].to_numpy()
    # Windows of positives that don't exist stay shut.
    low, high = np.full(len(ids), np.inf), np.full(len(ids), -np.inf)
    low[slots], high[slots] = -(-LOWEST * scores[slots] // 100), HIGHEST * scores[slots] // 100
    mined = _search(blocks, anchors, low.reshape(-1, positives), high.reshape(-1, positives), False, negatives)

    known = blocks.sparkSession.sparkContext.broadcast((anchors["ids"], ids, scores))

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor_ids, positive_ids, positive_scores = known.value
        for part in batches:
            slot = part["slot"].to_numpy()
            own = [pa.array(v) for v in (anchor_ids[slot // positives], positive_ids[slot], positive_scores[slot])]
            yield pa.RecordBatch.from_arrays([*own[:2], part["rank"], part["id"], own[2], part["score"]], RESULT.names)

    return mined.mapInArrow(named, RESULT)


RESULT = T.StructType(
    [
        T.StructField("anchor_id", T.LongType()),
        T.StructField("positive_id", T.LongType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("negative_id", T.LongType()),
        T.StructField("positive_score", T.LongType()),
        T.StructField("negative_score", T.LongType()),
    ]
)


def mine_hard_negatives(
    embeddings: DataFrame,
    anchors: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    vector: str = "embedding",
    label: str = "label",
    row_id: str = "vec_id",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``anchors`` says which rows are anchors.  A score is the inner product of
    whole-number vectors.  An anchor's positives are its best other rows of the
    same label.  Each positive's negatives are the best rows of other labels
    that score 50% to 95% of what it does.  Ties go to the smaller id.

    Rows take no part if the label is NULL, or the vector is NULL or empty,
    has NULL or non-finite entries, or differs in length from most vectors.
    Rows repeated in full count once; rows with the same id are never each
    other's positives or negatives.  An anchor without positives, or a positive
    without negatives, gives no rows.  Other columns are ignored.
    """
    spark = embeddings.sparkSession
    ship_package(spark)
    usable = embeddings.where(all_finite(vector) & F.col(label).isNotNull())
    lengths = usable.groupBy(F.size(vector).alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if lengths is None:
        return spark.createDataFrame([], RESULT)
    rows = usable.where(F.size(vector) == lengths.width).select(
        F.col(row_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"), anchors.alias("anchor")
    )
    blocks = _stored_blocks(rows.drop("anchor"))
    queries = rows.where("anchor").drop("anchor").distinct()
    batches = ceil(queries.count() / BATCH_ANCHORS)
    folder = new_location(spark, "hard-negatives")
    spark.createDataFrame([], RESULT).write.parquet(f"{folder}/batch=-1")
    for k in range(batches):
        batch = queries.where(F.pmod(F.xxhash64("id"), F.lit(batches)) == k).toArrow()
        if len(batch):
            _negatives_of_batch(blocks, batch, positives, negatives).write.parquet(f"{folder}/batch={k}")
    return spark.read.schema(RESULT).parquet(folder).select(RESULT.names)
