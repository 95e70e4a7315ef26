"""Toxicity scores from Kneser-Ney models of toxic and of ordinary documents.

Two models per class are compared.  The spelling models have the words as
sequences of characters.  Each discounts its own counts and hands the rest to
backoff counts that the classes share, so a spelling that is rare in both
speaks for neither.  The phrase models have each word after the one before it.
They back off to the pairs of both classes together, and from there to how
many different words a word follows.

A document is judged by three measures: the spelling of its most toxic words,
which finds an insult in any surroundings; the phrase models' log-likelihood
difference per word of the whole text, which finds toxic phrases made of
ordinary words; and the text's length.  Labelled documents decide what each of
them weighs.

Word pairs are counted and compared on the executors.  What leaves them is one
difference for each of a fixed number of slots, however long the texts are.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from itertools import filterfalse
from math import log
from zlib import crc32

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listingkit.llm import grams
from listingkit.llm.common import add_text_columns, labelled_sample, read_table, remainder, ship_package

TRAINING_ROWS = 12_000
TOXIC_FROM = 0.5
# Characters in a gram: the predicted one and those before it.
ORDER = 5
DISCOUNT = 0.75
# Words remembered per task, to score a repeated word once.
REMEMBERED = 300_000
# Slots of word pairs, as a power of two (16 MB).
SLOT_BITS = 23


def spelling_grams(word: str) -> list[str]:
    """The word's characters and its end, each with the ORDER-1 characters before it."""
    padded = " " * (ORDER - 1) + word + " "
    return [padded[i : i + ORDER] for i in range(len(word) + 1)]


def _shared_backoff(seen: set[str]) -> Callable[[str], float]:
    """Probability of a gram's last character by how many different contexts it follows."""
    follows, kinds, total = Counter(), Counter(), Counter()
    level = seen
    while level and len(next(iter(level))) > 1:
        shorter = Counter(g[1:] for g in level)
        follows.update(shorter)
        for gram, times in shorter.items():
            total[gram[:-1]] += times
            kinds[gram[:-1]] += 1
        level = set(shorter)

    def probability(gram: str) -> float:
        if not gram:
            return 1 / 1024
        context = gram[:-1]
        if not total[context]:
            return probability(gram[1:])
        own = max(follows[gram] - DISCOUNT, 0) / total[context]
        return own + DISCOUNT * kinds[context] / total[context] * probability(gram[1:])

    return probability


@dataclass
class SpellingModel:
    """Log-likelihood differences by gram and, for unseen grams, by context."""

    by_gram: dict[str, float]
    by_context: dict[str, float]

    def evidence(self, word: str) -> float:
        """Toxic minus ordinary log-likelihood per character."""
        total = 0.0
        for gram in spelling_grams(word):
            value = self.by_gram.get(gram)
            total += self.by_context.get(gram[:-1], 0.0) if value is None else value
        return total / (len(word) + 1)


def fit_spelling(counts: list[tuple[str, int, int]]) -> SpellingModel:
    """The two models from (gram, times in toxic, times in ordinary documents)."""
    backoff = _shared_backoff({gram for gram, _, _ in counts})
    totals, kinds = defaultdict(lambda: [0, 0]), defaultdict(lambda: [0, 0])
    for gram, *times in counts:
        for k in (0, 1):
            totals[gram[:-1]][k] += times[k]
            kinds[gram[:-1]][k] += times[k] > 0
    # What a context leaves to the backoff counts; everything where a class never saw it.
    left = {c: [DISCOUNT * kinds[c][k] / t[k] if t[k] else 1.0 for k in (0, 1)] for c, t in totals.items()}
    by_gram = {}
    for gram, *times in counts:
        context, shared = gram[:-1], backoff(gram[1:])
        p = [max(times[k] - DISCOUNT, 0) / max(totals[context][k], 1) + left[context][k] * shared for k in (0, 1)]
        by_gram[gram] = log(p[0] / p[1])
    return SpellingModel(by_gram, {c: log(a / b) for c, (a, b) in left.items()})


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(crc32, words), np.uint64, len(words))


def pair_slots(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Slots of word pairs, given both words' hashes."""
    pair = before << np.uint64(32) | word
    return (pair * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def phrase_evidence(counts: DataFrame) -> DataFrame:
    """(slot, evidence) from (before, word, slot, toxic, ordinary): how often each class has a pair.

    The evidence is the difference between the pair's log-likelihoods in toxic
    and in ordinary documents.  Pairs of one slot share their average.
    """
    after, ahead = Window.partitionBy("before"), Window.partitionBy("word")
    times = {"toxic": F.col("toxic"), "ordinary": F.col("ordinary"), "both": F.col("toxic") + F.col("ordinary")}

    def share(name: str, backoff: Column) -> Column:
        """Discounted share of the pairs with this first word, and what the discounts leave to the backoff."""
        all_times = F.sum(times[name]).over(after)
        kinds = F.sum((times[name] > 0).cast("int")).over(after)
        own = (F.greatest(times[name] - DISCOUNT, F.lit(0.0)) + DISCOUNT * kinds * backoff) / all_times
        return F.when(all_times > 0, own).otherwise(backoff)

    follows = F.count(F.lit(1)).over(ahead) / counts.agg(F.count(F.lit(1))).scalar()
    shared = counts.withColumn("follows", follows).withColumn("shared", share("both", F.col("follows")))
    difference = F.log(share("toxic", F.col("shared")) / share("ordinary", F.col("shared")))
    compared = shared.select("slot", times["both"].alias("times"), difference.alias("difference"))
    return compared.groupBy("slot").agg((F.sum(F.col("difference") * F.col("times")) / F.sum("times")).alias("evidence"))


@dataclass
class ToxicityModel:
    """The spelling and phrase models, which every task has, and what a document's measures weigh (the last is the offset)."""

    parts: Broadcast[tuple[SpellingModel, np.ndarray]]
    weights: np.ndarray

    def probability(self, measures: np.ndarray) -> np.ndarray:
        return grams.sigmoid(measures @ self.weights[:-1] + self.weights[-1])


def _document_measures(spelling: SpellingModel, phrases: np.ndarray) -> Callable[[list[bytes]], np.ndarray]:
    """From texts to each one's two most toxic spellings (mean), phrases (mean) and log length."""
    known: dict[bytes, int] = {}
    evidence, hashes = np.zeros(REMEMBERED), np.zeros(REMEMBERED, np.uint64)

    def remember(new: list[bytes]) -> None:
        rows = slice(len(known), len(known) + len(new))
        evidence[rows] = [spelling.evidence(word.decode(errors="replace")) for word in new]
        hashes[rows] = word_hashes(new)
        known.update(zip(new, range(rows.start, rows.stop), strict=True))

    def measures(texts):
        out = np.zeros((len(texts), 3))
        for i, text in enumerate(texts):
            words = text.lower().split()
            top, last = [], np.zeros(1, np.uint64)
            for a in range(0, len(words), REMEMBERED // 4):
                part = words[a : a + REMEMBERED // 4]
                distinct = list(set(part))
                new = list(filterfalse(known.__contains__, distinct))
                if len(known) + len(new) > REMEMBERED:
                    known.clear()
                    new = distinct
                remember(new)
                rows = np.fromiter(map(known.__getitem__, distinct), np.int64, len(distinct))
                most = np.argsort(evidence[rows])[-2:]
                top = sorted({*top, *((evidence[rows[k]], distinct[k]) for k in most)})[-2:]
                word = hashes[np.fromiter(map(known.__getitem__, part), np.int64, len(part))]
                out[i, 1] += phrases[pair_slots(np.concatenate([last, word[:-1]]), word)].sum(dtype=float)
                last = word[-1:]
            out[i, 0] = sum(value for value, _ in top) / 2
            out[i, 1] /= max(len(words), 1)
            out[i, 2] = np.log1p(len(words))
        return out

    return measures


def fit_weights(measures: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of the measures and the offset by logistic regression, with Platt's smoothed targets."""
    ones = labels.sum()
    target = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (len(labels) - ones + 2))
    middle, spread = measures.mean(0), measures.std(0) + 1e-9
    x = np.column_stack([(measures - middle) / spread, np.ones(len(labels))])
    ridge = np.array([1e-2] * measures.shape[1] + [1e-9])
    weights = np.zeros(x.shape[1])
    for _ in range(100):
        p = grams.sigmoid(x @ weights)
        step = np.linalg.solve((x.T * (p * (1 - p) + 1e-9)) @ x + np.diag(ridge), x.T @ (target - p) - ridge * weights)
        weights += step * min(1.0, 2 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-7:
            break
    slopes = weights[:-1] / spread
    return np.append(slopes, weights[-1] - slopes @ middle)


def learn_toxicity(sample: DataFrame) -> ToxicityModel:
    """The model from (text, label) rows; four fifths give the counts, the rest the calibration."""
    ship_package(sample.sparkSession)
    sample = sample.withColumn("part", F.xxhash64("text") % 5 == 0).persist()

    def count(batches):
        import pyarrow as pa

        times: dict[str, list[int]] = defaultdict(lambda: [0, 0])
        for batch in batches:
            words = (Counter(), Counter())
            for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist(), strict=True):
                words[0 if label else 1].update(text.encode().lower().split())
            for k in (0, 1):
                for word, n in words[k].items():
                    for gram in spelling_grams(word.decode()):
                        times[gram][k] += n
        yield pa.RecordBatch.from_pydict(
            {"gram": list(times), "toxic": [t[0] for t in times.values()], "ordinary": [t[1] for t in times.values()]},
            pa.schema([("gram", pa.string()), ("toxic", pa.int64()), ("ordinary", pa.int64())]),
        )

    def count_pairs(batches):
        import pyarrow as pa

        for batch in batches:
            for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist(), strict=True):
                word = word_hashes(text.encode().lower().split())
                before = np.concatenate([np.zeros(1, np.uint64), word])[: len(word)]
                one = np.ones(len(word), np.int64)
                columns = [before.view(np.int64), word.view(np.int64), pair_slots(before, word), one * bool(label), one * (not label)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["before", "word", "slot", "toxic", "ordinary"])

    counted = sample.where(~F.col("part")).select("text", "label").mapInArrow(count, "gram string, toxic long, ordinary long")
    rows = counted.groupBy("gram").agg(F.sum("toxic"), F.sum("ordinary")).orderBy("gram").toArrow()
    spelling = fit_spelling(list(zip(*(c.to_pylist() for c in rows.columns), strict=True)))

    columns = "before long, word long, slot long, toxic long, ordinary long"
    counted = sample.where(~F.col("part")).select("text", "label").mapInArrow(count_pairs, columns)
    counted = counted.groupBy("before", "word", "slot").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
    rows = phrase_evidence(counted.persist()).select("slot", F.col("evidence").cast("float")).toArrow()
    counted.unpersist()
    phrases = np.zeros(1 << SLOT_BITS, np.float16)
    phrases[rows["slot"].to_numpy()] = rows["evidence"].to_numpy()

    parts = sample.sparkSession.sparkContext.broadcast((spelling, phrases))
    names = ["spelling", "phrases", "length"]
    rest = add_text_columns(
        sample.where("part").select("text", "label"),
        lambda: lambda t, measures=_document_measures(*parts.value): list(measures(t).T),
        [(name, T.DoubleType()) for name in names],
    ).select(*names, "label").toArrow()
    sample.unpersist()
    labels = rest["label"].to_numpy().astype(int) if len(rest) else np.zeros(0, int)
    if set(labels.tolist()) == {0, 1}:
        weights = fit_weights(np.column_stack([rest[name].to_numpy() for name in names]), labels)
    else:
        share = (labels.sum() + 1) / (len(labels) + 2)
        weights = np.array([0.0, 0.0, 0.0, log(share / (1 - share))])
    return ToxicityModel(parts, weights)


def score_toxicity(documents: DataFrame, model: ToxicityModel, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """``documents`` with score (probability of toxicity) and predicted (1 from ``toxic_from``).

    NULL and empty texts have no expressions, hence no evidence.
    """

    def start():
        measures = _document_measures(*model.parts.value)

        def score(texts):
            p = model.probability(measures(texts))
            return p, (p >= toxic_from).astype(np.int32)

        return score

    return add_text_columns(documents, start, [("score", T.DoubleType()), ("predicted", T.IntegerType())])


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score, learned from labelled documents outside the held-out fifth."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels")
    model = learn_toxicity(labelled_sample(documents, labels, "toxic", remainder("doc_id", 5) != 0, TRAINING_ROWS))
    scored = score_toxicity(documents, model)
    return scored.select("doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "score", "predicted")
