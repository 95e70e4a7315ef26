"""Log-likelihood of documents under a hidden Markov language model.

States emit word classes.  Each of the most frequent words is a class of its
own, and the others share classes by their endings, within which their corpus
counts decide.  Training counts every word of the training documents on the
executors, then sums Baum-Welch's expected counts over all partitions, round
by round.  A document's score is the exact probability of its whole text.

Frequent words' counts travel to every task, as their number is fixed.  All
other words meet their counts in a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import filterfalse
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from listingkit.llm import hmm
from listingkit.llm.common import add_text_columns, read_table, remainder, sample_rows, ship_package
from listingkit.plans.storage import shared_folder

STATES = 12
ROUNDS = 3
# Words with a class of their own, classes of endings for all others, and words whose counts every task has.
OWN_CLASSES = 8_000
ENDINGS = 2_000
FREQUENT = 50_000
# Documents that the first guess is made from.
SAMPLE_ROWS = 1_000
REMEMBERED = 300_000
BLOCK_WORDS = 100_000

# Stands for the end of a text; no word is empty.
END = b""


def _key(word: bytes) -> int:
    """The word's 64-bit hash as a signed number."""
    key = xxh3_64_intdigest(word)
    return key - (1 << 64) if key >> 63 else key


def _ending(word: bytes) -> int:
    return crc32(word[-3:]) % ENDINGS


def count_words(texts: DataFrame) -> DataFrame:
    """(key, ending, n): how often each token occurs in all of ``texts``, ends included."""
    ship_package(texts.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            words = list(times)
            columns = [list(map(_key, words)), list(map(_ending, words)), list(times.values())]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["key", "ending", "n"])

        times: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                times.update((text.as_py() or b"").lower().split())
                times[END] += 1
                if len(times) > REMEMBERED:
                    yield rows()
                    times = Counter()
        yield rows()

    counted = texts.select(F.col("text").cast("binary")).mapInArrow(count, "key long, ending long, n long")
    return counted.groupBy("key").agg(F.max("ending").alias("ending"), F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Frequent words' keys and counts, and what the classes of endings hold besides the words with own classes."""

    place: dict[int, int]
    times: np.ndarray
    ending_total: np.ndarray
    tokens: int
    distinct: int

    @property
    def usual(self) -> np.ndarray:
        """Every class's share of all tokens."""
        own = np.zeros(OWN_CLASSES)
        own[: min(len(self.times), OWN_CLASSES)] = self.times[:OWN_CLASSES]
        shares = np.concatenate([own, self.ending_total]) + 1e-3
        return shares / shares.sum()


def learn_vocabulary(counts: DataFrame) -> Vocabulary:
    """The vocabulary of counted words; the end always has a class of its own."""
    top = counts.orderBy((F.col("key") == _key(END)).desc(), F.desc("n"), "key").limit(FREQUENT).toArrow()
    keys, times = top["key"].to_pylist(), top["n"].to_numpy().astype(float)
    if not keys:
        keys, times = [_key(END)], np.zeros(1)
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    total = np.zeros(ENDINGS)
    for ending, n, kinds in counts.groupBy("ending").agg(F.sum("n"), F.count(F.lit(1))).collect():
        total[ending] = n + 0.5 * kinds
    for ending, n in zip(top["ending"].to_pylist()[:OWN_CLASSES], times, strict=False):
        total[ending] -= n + 0.5
    # One more half for all words of the class that training never saw.
    return Vocabulary({k: i for i, k in enumerate(keys)}, times, total + 0.5, tokens, distinct)


def _read_words(vocabulary: Vocabulary):
    """From texts to columns: classes, n_tokens, n_known, and sums of log10(count + 0.5) over frequent words."""
    known: dict[bytes, int] = {}
    size = REMEMBERED + BLOCK_WORDS
    kind, key, logs, within = np.zeros(size, "<u2"), np.zeros(size, np.int64), np.zeros(size), np.zeros(size)
    rare = np.zeros(size, bool)

    def remember(word: bytes) -> None:
        i = known[word] = len(known)
        key[i] = _key(word)
        at = vocabulary.place.get(int(key[i]))
        rare[i] = at is None
        logs[i] = 0.0 if at is None else np.log10(vocabulary.times[at] + 0.5)
        own = at is not None and at < OWN_CLASSES
        kind[i] = at if own else OWN_CLASSES + _ending(word)
        # What the word adds within its class, up to the count that a rare word still lacks.
        within[i] = 0.0 if own else logs[i] - np.log10(vocabulary.ending_total[_ending(word)])

    def read(texts: list[bytes]):
        classes, rares, tokens, found, base, inside = [], [], [], [], [], []
        for text in texts:
            words = text.lower().split() + [END]
            parts = []
            for a in range(0, len(words), BLOCK_WORDS):
                block = words[a : a + BLOCK_WORDS]
                if len(known) > REMEMBERED:
                    known.clear()
                for word in filterfalse(known.__contains__, block):
                    remember(word)
                at = np.fromiter(map(known.__getitem__, block), np.int64, len(block))
                parts.append((kind[at], key[at[rare[at]]], logs[at].sum(), within[at].sum()))
            classes.append(np.concatenate([p[0] for p in parts]).tobytes())
            rares.append(np.concatenate([p[1] for p in parts]))
            tokens.append(len(words))
            found.append(len(words) - len(rares[-1]) if vocabulary.tokens else 0)
            base.append(sum(p[2] for p in parts))
            inside.append(sum(p[3] for p in parts))
        return classes, pa.array(rares, pa.list_(pa.int64())), tokens, found, base, inside

    return read


def _sequences(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(s.as_buffer(), "<u2") for s in column]


def train(classes: DataFrame, vocabulary: Vocabulary, states: int = STATES, rounds: int = ROUNDS) -> hmm.Model:
    """Baum-Welch over all (doc_id, classes): each round sums the partitions' expected counts."""
    sample = sample_rows(classes, "doc_id", SAMPLE_ROWS).toArrow()["classes"]
    usual = vocabulary.usual
    model = hmm.first_guess(_sequences(sample), usual, states)
    context = classes.sparkSession.sparkContext
    for _ in range(rounds):
        held = context.broadcast(model)

        def expect(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            counts = hmm.Counts.zero(held.value)
            for batch in batches:
                hmm.add_expected(held.value, _sequences(batch["classes"]), counts)
            table = np.vstack([counts.start, counts.moves, counts.emits])
            rows = np.flatnonzero(table.any(1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows), *(pa.array(table[rows, k]) for k in range(states))], ["row", *(f"s{k}" for k in range(states))]
            )

        names = [f"s{k}" for k in range(states)]
        parts = classes.select("classes").mapInArrow(expect, ", ".join(["row long", *(f"{n} double" for n in names)]))
        # One row per class and state: as many for any corpus.
        summed = parts.groupBy("row").agg(*[F.sum(n).alias(n) for n in names]).toArrow()
        table = np.zeros((1 + states + len(usual), states))
        table[summed["row"].to_numpy()] = np.column_stack([summed[n].to_numpy() for n in names])
        model = hmm.maximised(hmm.Counts(table[0], table[1 : 1 + states], table[1 + states :]), usual)
    return model


def score_likelihood(documents: DataFrame, learn: Column) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score), one row per document.

    ``learn`` picks the documents that everything is learned from.  base_score
    is the text's log10 probability with independent words, each with its
    count plus a half, and score is the model's.  Tokens are the words, A-Z
    lowered, and the end of the text, so a NULL or empty text has one token.
    """
    spark = documents.sparkSession
    shared_folder(spark)
    counts = count_words(documents.where(learn)).checkpoint()
    vocabulary = learn_vocabulary(counts)
    held = spark.sparkContext.broadcast(vocabulary)
    fields = [("classes", T.BinaryType()), ("rare", T.ArrayType(T.LongType())), ("n_tokens", T.LongType())]
    fields += [("n_frequent", T.LongType()), ("base", T.DoubleType()), ("within", T.DoubleType())]
    read = add_text_columns(documents.select("doc_id", learn.alias("learn"), "text"), lambda: _read_words(held.value), fields)
    read = read.drop("text").withColumn("row", F.monotonically_increasing_id()).checkpoint()

    model = spark.sparkContext.broadcast(train(read.where("learn").select("doc_id", "classes"), vocabulary))

    def forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = hmm.log_likelihoods(model.value, _sequences(batch["classes"])) / np.log(10)
            yield batch.drop_columns(["classes"]).append_column("forward", pa.array(found))

    kept = read.select("row", "doc_id", "n_tokens", "n_frequent", "base", "within", "classes")
    kept = kept.mapInArrow(forward, T.StructType([*kept.drop("classes").schema.fields, T.StructField("forward", T.DoubleType())]))
    rare = read.select("row", F.explode("rare").alias("key")).join(counts.select("key", "n"), "key", "left")
    rare = rare.groupBy("row").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare"), F.count("n").alias("n_rare")
    )
    whole = kept.join(rare, "row", "left").fillna({"rare": 0.0, "n_rare": 0})
    space = float(np.log10(vocabulary.tokens + 0.5 * (vocabulary.distinct + 1)))
    return whole.select(
        "doc_id",
        "n_tokens",
        (F.col("n_frequent") + F.col("n_rare")).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.col("rare") - F.col("n_tokens") * space).alias("base_score"),
        (F.col("forward") + F.col("within") + F.col("rare")).alias("score"),
    )


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log-likelihood, learned from the four fifths that aren't held out."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_likelihood(documents, remainder("doc_id", 5) != 1)
    return scored.withColumn("held_out", remainder("doc_id", 5) == 1).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
