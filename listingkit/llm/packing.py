"""Pack documents into training sequences of a fixed number of tokens.

Most sequences follow a *pattern*: a few document lengths that fill them to
the last token.  Non-negative least squares finds how often to repeat each
pattern so that together they use up the histogram of lengths.  The repeat
counts are rounded down, and what remains is packed best fit, longest first.
All of that works on counts per length.  Which document takes which place
follows from its number among the documents of its length.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listingkit.llm.common import read_table, ship_package
from listingkit.llm.tokens import default_tokenizer, document_ids
from listingkit.plans.storage import shared_folder

SEQUENCE_LENGTH = 1024
# Patterns of three lengths that the fit considers, those with most documents first.
TRIPLES = 20_000

Pattern = tuple[int, ...]


def full_patterns(histogram: dict[int, int], room: int, triples: int = TRIPLES) -> list[Pattern]:
    """Two or three lengths of the histogram that fill ``room`` exactly."""
    count = np.zeros(room + 1, np.int64)
    for length, n in histogram.items():
        count[length] = n
    pairs = [(room - a, a) for a in range(1, room // 2 + 1) if count[a] and count[room - a]]
    a, b = np.meshgrid(np.arange(1, room), np.arange(1, room), indexing="ij")
    c = room - a - b
    fits = (a >= b) & (b >= c) & (c > 0)
    a, b, c = a[fits], b[fits], c[fits]
    scarce = np.minimum(np.minimum(count[a], count[b]), count[c])
    best = np.argsort(-scarce, kind="stable")[: min(triples, int((scarce > 0).sum()))]
    return pairs + list(zip(a[best].tolist(), b[best].tolist(), c[best].tolist(), strict=True))


def fit_repeats(patterns: list[Pattern], histogram: dict[int, int], sweeps: int = 40) -> list[float]:
    """Non-negative repeat counts with the least squared difference from the histogram.

    Coordinate descent: each pattern in turn takes its best count given the others'.
    """
    left = {length: float(n) for length, n in histogram.items()}
    parts = [tuple(Counter(p).items()) for p in patterns]
    square = [sum(m * m for _, m in part) for part in parts]
    repeats = [0.0] * len(patterns)
    for _ in range(sweeps):
        moved = 0.0
        for j, part in enumerate(parts):
            step = max(sum(m * left[length] for length, m in part) / square[j], -repeats[j])
            if step:
                repeats[j] += step
                moved = max(moved, abs(step))
                for length, m in part:
                    left[length] -= m * step
        if moved < 0.5:
            break
    return repeats


def best_fit(histogram: dict[int, int], room: int) -> list[tuple[Pattern, int]]:
    """Patterns and repeats that hold all lengths, each put where it leaves least room.

    Equal lengths and equal sequences are handled together, so the work
    follows the number of different lengths and not the number of documents.
    """
    open_by_room: dict[int, list[tuple[Pattern, int]]] = {}
    rooms: list[int] = []
    done: list[tuple[Pattern, int]] = []

    def put(pattern: Pattern, times: int) -> None:
        free = room - sum(pattern)
        if free and times:
            if free not in open_by_room:
                rooms.append(free)
            open_by_room.setdefault(free, []).append((pattern, times))
        elif times:
            done.append((pattern, times))

    for length in sorted(histogram, reverse=True):
        n = histogram[length]
        while n:
            free = min((r for r in rooms if r >= length), default=None)
            if free is None:
                each = room // length
                put((length,) * each, n // each)
                put((length,) * (n % each), int(n % each > 0))
                break
            pattern, times = open_by_room[free].pop()
            if not open_by_room[free]:
                del open_by_room[free]
                rooms.remove(free)
            each = min(free // length, n)
            used = min(times, n // each)
            put(pattern, times - used)
            put(pattern + (length,) * each, used)
            n -= used * each
    return done + [group for groups in open_by_room.values() for group in groups]


def plan_sequences(histogram: dict[int, int], room: int) -> list[tuple[Pattern, int]]:
    """Patterns and how many sequences follow each; together they hold the histogram exactly."""
    left = Counter({length: n for length, n in histogram.items() if n > 0})
    plan = []
    if left.pop(room, 0):
        plan.append(((room,), histogram[room]))
    patterns = full_patterns(left, room)
    repeats = fit_repeats(patterns, left)
    for j in heapq.nlargest(len(patterns), range(len(patterns)), key=repeats.__getitem__):
        part = Counter(patterns[j])
        times = min(int(repeats[j]), *(left[length] // m for length, m in part.items()))
        if times > 0:
            plan.append((patterns[j], times))
            for length, m in part.items():
                left[length] -= times * m
    return plan + best_fit({length: n for length, n in left.items() if n}, room)


def cut_documents(documents: DataFrame, tokenizer_file: str, room: int = SEQUENCE_LENGTH) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, part, nth): documents in pieces of at most ``room`` tokens.

    Of a longer document, all pieces but the first have ``room`` tokens.
    ``nth`` counts the pieces of the same length that task ``part`` made.
    """
    ship_package(documents.sparkSession)
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = document_ids(text.as_py() or b"", tokenizer_file).astype("<u4")
                edges = [0, *range((len(ids) - 1) % room + 1, len(ids) + 1, room)]
                for piece, (start, end) in enumerate(zip(edges, edges[1:], strict=False)):
                    length = end - start
                    rows.append((doc_id, piece, start, length, crc32(ids[start:end]), part, seen[length]))
                    seen[length] += 1
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int32() if n == "piece" else pa.int64()) for n, c in zip(names, zip(*rows, strict=True), strict=True)], names
                )

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return texts.mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, part long, nth long"
    )


def pack_documents(documents: DataFrame, tokenizer_file: str, room: int = SEQUENCE_LENGTH) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset), one row per piece.

    NULL and empty texts are pieces of the end id alone.  Repeated rows are
    packed as often as they occur.
    """
    spark = documents.sparkSession
    shared_folder(spark)
    pieces = cut_documents(documents, tokenizer_file, room).checkpoint()
    counts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = pieces.join(before, ["length", "part"]).withColumn("number", F.col("before") + F.col("nth"))

    # At most ``room`` rows: one count per length.
    histogram = {length: n for length, n in counts.groupBy("length").agg(F.sum("n")).collect()}
    places, used, first = [], Counter(), 0
    for pattern, times in plan_sequences(histogram, room):
        offset = 0
        for length in pattern:
            places.append((length, used[length], used[length] + times, first, offset))
            used[length] += times
            offset += length
        first += times
    places = spark.createDataFrame(places, "length long, from_number long, to_number long, first long, offset long")
    # The number of patterns depends on ``room``, not on the number of documents.
    found = numbered.alias("n").join(
        F.broadcast(places.alias("p")), F.expr("n.length = p.length and number >= from_number and number < to_number")
    )
    sequence = (F.col("first") + F.col("number") - F.col("from_number")).alias("sequence_id")
    return found.select("doc_id", "piece", "start", "n.length", "ids_crc32", sequence, "offset")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in sequences of 1024 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), default_tokenizer())
