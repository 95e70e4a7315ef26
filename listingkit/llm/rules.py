"""Quality rules: fixed counts that reject a text outright, then a learned verdict.

The counts catch short and repetitive texts.  The others are judged by
logistic regression over hashed word and character n-grams, trained on
labelled rows, calibrated on rows it didn't see and compared with a fixed
threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listingkit.llm import grams
from listingkit.llm.common import add_text_columns, labelled_sample, read_table, remainder
from listingkit.llm.quality import slots_of_sample

TRAINING_ROWS = 12_000
# A text is kept from this probability of good quality.
KEEP_FROM = 0.3
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_NOT_SYMBOLS = bytes(set(range(256)) - set(b"#*$%&|<>"))
_CONTINUATION = bytes(range(0x80, 0xC0))


@dataclass
class LogisticModel:
    """Weights by n-gram slot, and the curve from margin to probability."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def margin(self, slots: np.ndarray) -> float:
        return float(self.weights[slots].sum() / np.sqrt(max(len(slots), 1)) + self.bias)

    def probability(self, margins: np.ndarray) -> np.ndarray:
        return grams.sigmoid(self.slope * margins + self.offset)


def fit(rows: list[np.ndarray], labels: np.ndarray, epochs: int = 8, rate: float = 0.3) -> LogisticModel:
    """Logistic regression by adaptive gradient steps; both classes weigh the same.

    Without rows of both classes every text gets the same probability.
    """
    learn = np.arange(len(rows)) % 5 != 0
    if not all(set(labels[part].tolist()) == {0, 1} for part in (learn, ~learn)):
        share = (labels.sum() + 1) / (len(labels) + 2)
        return LogisticModel(np.zeros(grams.SLOTS, np.float32), 0.0, 0.0, float(np.log(share / (1 - share))))
    model = LogisticModel(np.zeros(grams.SLOTS), 0.0, 1.0, 0.0)
    seen, rng, share = np.full(grams.SLOTS, 1e-4), np.random.default_rng(7), labels[learn].mean()
    for _ in range(epochs):
        for i in rng.permutation(np.flatnonzero(learn)):
            at = rows[i]
            off = (labels[i] - grams.sigmoid(model.margin(at))) / (2 * (share if labels[i] else 1 - share))
            step = off / np.sqrt(max(len(at), 1))
            seen[at] += step * step
            model.weights[at] += rate * step / np.sqrt(seen[at])
            model.bias += 0.01 * off
    model.weights = model.weights.astype(np.float32)
    margins = np.array([model.margin(rows[i]) for i in np.flatnonzero(~learn)])
    model.slope, model.offset = grams.fit_sigmoid(margins, labels[~learn])
    return model


def _repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words which the text holds at least twice."""
    if len(words) < 4:
        return 0
    number: dict[bytes, int] = {}
    at = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    pairs = at[:-1] * len(number) + at[1:]
    if len(number) > 1 << 20:  # keeps the product below 2^63
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, window, times = np.unique(pairs[:-1] * len(number) + at[2:], return_inverse=True, return_counts=True)
    twice = times[window] > 1
    inside = np.zeros(len(words), bool)
    for shift in range(3):
        inside[shift : shift + len(twice)] |= twice
    return int(inside.sum())


def text_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """The counts named in COUNTS of one whole UTF-8 text."""
    words = text.split()
    joined = b"".join(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(joined.translate(None, _CONTINUATION)),
        len(text.translate(None, _NOT_SYMBOLS)),
        len(lines) - len(set(lines)),
        _repeated_words(words),
    )


def judge(documents: DataFrame, model: LogisticModel, keep_from: float = KEEP_FROM) -> DataFrame:
    """``documents`` with the counts, base_failed, score and kept.

    base_failed: fewer than 50 words, or over half of them in repeated
    three-word windows.  kept: not failed, and the model gives ``keep_from``
    or more.  A NULL text has no words and fails.
    """
    held = documents.sparkSession.sparkContext.broadcast(model)

    def start():
        model = held.value

        def columns(texts):
            counts = np.array([text_counts(t) for t in texts], np.int64).reshape(-1, len(COUNTS))
            score = model.probability(np.array([model.margin(grams.gram_slots(t)) for t in texts], float))
            failed = (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEATED_PERCENT * counts[:, 0])
            return *counts.T, failed, score, ~failed & (score >= keep_from)

        return columns

    fields = [(name, T.LongType()) for name in COUNTS]
    fields += [("base_failed", T.BooleanType()), ("score", T.DoubleType()), ("kept", T.BooleanType())]
    return add_text_columns(documents, start, fields)


def learn_rules(documents: DataFrame, labels: DataFrame) -> LogisticModel:
    """The model from labelled quality rows, outside a fifth of the ids that stays for testing."""
    return fit(*slots_of_sample(labelled_sample(documents, labels, "quality", remainder("doc_id", 5) != 0, TRAINING_ROWS)))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = learn_rules(documents, read_table(spark, tables_dir, "labels"))
    return judge(documents, model).select("doc_id", *COUNTS, "base_failed", "kept", "score")
