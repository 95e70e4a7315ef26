"""Quality scores from a support-vector model over naive-Bayes-scaled n-grams.

Each n-gram that occurs in a text counts once, scaled by the logarithm of how
much likelier good documents are to hold it than bad ones.  A linear model
with hinge loss is then fitted by dual coordinate descent: one document at a
time moves its own dual weight to the optimum, given all others.  A part of
the sample that the model didn't see turns its margins into probabilities.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listingkit.llm import grams
from listingkit.llm.common import add_text_columns, labelled_sample, read_table, remainder

# Labelled documents that the model is fitted on, at most.
TRAINING_ROWS = 12_000
GOOD_FROM = 0.3


@dataclass
class MarginModel:
    """Weights by n-gram slot, n-gram scales, and the curve from margin to probability."""

    weights: np.ndarray
    scales: np.ndarray
    bias: float
    slope: float
    offset: float

    def margin(self, slots: np.ndarray) -> float:
        norm = np.sqrt((self.scales[slots] ** 2).sum()) or 1.0
        return float(self.weights[slots].sum() / norm + self.bias)

    def probability(self, margins: np.ndarray) -> np.ndarray:
        return grams.sigmoid(self.slope * margins + self.offset)


def _descend(rows: list[np.ndarray], labels: np.ndarray, scales: np.ndarray, cost: float, epochs: int):
    """Weights and bias of the hinge-loss model; rows of both classes weigh the same in all."""
    sign = np.where(labels == 1, 1.0, -1.0)
    share = np.where(labels == 1, labels.mean(), 1 - labels.mean())
    most = cost / (2 * share)
    values = [scales[r] / (np.sqrt((scales[r] ** 2).sum()) or 1.0) for r in rows]
    square = np.array([(v**2).sum() + 1.0 for v in values])
    dual, weights, bias = np.zeros(len(rows)), np.zeros(len(scales)), 0.0
    rng = np.random.default_rng(7)
    for _ in range(epochs):
        moved = 0.0
        for i in rng.permutation(len(rows)):
            slope = sign[i] * (weights[rows[i]] @ values[i] + bias) - 1
            new = min(max(dual[i] - slope / square[i], 0.0), most[i])
            if step := (new - dual[i]) * sign[i]:
                dual[i] = new
                weights[rows[i]] += step * values[i]
                bias += step
                moved = max(moved, abs(step))
        if moved < 1e-3 * cost:
            break
    return weights, bias


def fit(rows: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, epochs: int = 20) -> MarginModel:
    """The model of documents given as distinct n-gram slots, with labels 0 and 1.

    Without rows of both classes every text gets the same probability.
    """
    good, bad = np.ones(grams.SLOTS), np.ones(grams.SLOTS)
    learn = np.arange(len(rows)) % 5 != 0
    kinds = [set(labels[part].tolist()) for part in (learn, ~learn)]
    if not all(k == {0, 1} for k in kinds):
        share = (labels.sum() + 1) / (len(labels) + 2)
        flat = np.zeros(grams.SLOTS)
        return MarginModel(flat, flat, 0.0, 0.0, float(np.log(share / (1 - share))))
    for i in np.flatnonzero(learn):
        (good if labels[i] else bad)[rows[i]] += 1
    scales = np.log(good / good.sum()) - np.log(bad / bad.sum())
    weights, bias = _descend([rows[i] for i in np.flatnonzero(learn)], labels[learn], scales, cost, epochs)
    model = MarginModel((weights * scales).astype(np.float32), scales.astype(np.float32), bias, 1.0, 0.0)
    margins = np.array([model.margin(rows[i]) for i in np.flatnonzero(~learn)])
    model.slope, model.offset = grams.fit_sigmoid(margins, labels[~learn])
    return model


def _packed(slots: np.ndarray) -> bytes:
    """Ascending slots by their distances, compressed."""
    return zlib.compress(np.diff(slots, prepend=0).astype("<i4").tobytes(), 1)


def _unpacked(packed: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zlib.decompress(packed), "<i4"), dtype=np.int32)


def slots_of_sample(sample: DataFrame) -> tuple[list[np.ndarray], np.ndarray]:
    """The n-gram slots and labels of a bounded sample, its texts read on the executors."""

    def start():
        return lambda texts: [[_packed(grams.gram_slots(t)) for t in texts]]

    found = add_text_columns(sample, start, [("slots", T.BinaryType())]).select("slots", "label").toArrow()
    # In an order of their own, as rows arrive in any.
    rows = sorted(zip(found["slots"].to_pylist(), found["label"].to_pylist(), strict=True))
    return [_unpacked(slots) for slots, _ in rows], np.array([label for _, label in rows], int)


def score_quality(documents: DataFrame, model: MarginModel, good_from: float = GOOD_FROM) -> DataFrame:
    """``documents`` with score (probability of good quality) and predicted (1 from ``good_from``).

    NULL and empty texts are scored as a text without n-grams.
    """
    held = documents.sparkSession.sparkContext.broadcast(model)

    def start():
        model = held.value

        def score(texts):
            p = model.probability(np.array([model.margin(grams.gram_slots(t)) for t in texts], float))
            return p, (p >= good_from).astype(np.int32)

        return score

    return add_text_columns(documents, start, [("score", T.DoubleType()), ("predicted", T.IntegerType())])


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, learned from labelled documents outside the held-out fifth."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels")
    model = fit(*slots_of_sample(labelled_sample(documents, labels, "quality", remainder("doc_id", 5) != 0, TRAINING_ROWS)))
    scored = score_quality(documents, model)
    return scored.select("doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "score", "predicted")
