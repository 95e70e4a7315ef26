"""Language of a text: known words first, shorter and shorter spellings for the rest.

A word that the training texts hold scores by its log frequency in each
language.  Any other word is cut into character n-grams, the longest first,
and scores by the first length of which any gram is known.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import filterfalse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from listingkit.llm.common import add_text_columns, read_table, remainder, sample_rows, ship_package

# Documents that the frequencies are taken from, at most.
TRAINING_ROWS = 20_000
LONGEST_GRAM = 4
REMEMBERED = 300_000
UNDETERMINED = "und"

_WORDS = re.compile(r"[^\W\d_]+")


def _words(text: bytes) -> list[str]:
    return _WORDS.findall(text.decode(errors="replace").lower())


def _word_grams(word: str, n: int) -> list[str]:
    """Character n-grams with the word's ends marked; single letters have no ends."""
    marked = f"<{word}>" if n > 1 else word
    return [marked[i : i + n] for i in range(len(marked) - n + 1)]


def _hashes(terms: Collection[str]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, terms), np.uint64, len(terms)).view(np.int64)


@dataclass
class LanguageModel:
    """Log frequency of each known word ("=word") and gram in each language, by the term's hash in rising order."""

    languages: list[str]
    terms: np.ndarray
    log_frequency: np.ndarray

    def find(self, terms: Collection[str]) -> tuple[np.ndarray, np.ndarray]:
        """The terms' rows, and which of them are known."""
        hashes = _hashes(terms)
        rows = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        return rows, self.terms[rows] == hashes

    def spelled(self, word: str) -> np.ndarray:
        """An unseen word's score: the mean of its known grams of the first length that has any."""
        for n in range(LONGEST_GRAM, 0, -1):
            rows, known = self.find(_word_grams(word, n))
            if known.any():
                return self.log_frequency[rows[known]].mean(0)
        return np.zeros(len(self.languages), np.float32)

    def words(self, words: list[str]) -> np.ndarray:
        """One row of scores for each word."""
        rows, known = self.find([f"={w}" for w in words])
        scores = self.log_frequency[rows]
        for i in np.flatnonzero(~known):
            scores[i] = self.spelled(words[i])
        return scores


def learn_languages(documents: DataFrame, learn: Column, rows: int = TRAINING_ROWS) -> LanguageModel:
    """Frequencies from at most ``rows`` documents that ``learn`` admits and whose lang isn't NULL.

    Every term of these documents counts, however rare.
    """
    ship_package(documents.sparkSession)
    fit = documents.where(learn & F.col("lang").isNotNull() & F.col("text").isNotNull())
    chosen = sample_rows(documents.where(learn & F.col("lang").isNotNull()).select("doc_id"), "doc_id", rows)
    sample = fit.select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id").select("text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist(), strict=True):
                times[lang].update(_words(text.encode()))
        for lang, words in times.items():
            terms = Counter({f"={w}": n for w, n in words.items()})
            for word, n in words.items():
                for size in range(1, LONGEST_GRAM + 1):
                    for gram in _word_grams(word, size):
                        terms[gram] += n
            # Words and grams of each length are distributions of their own.
            kinds = [0 if t[0] == "=" else len(t) for t in terms]
            columns = [pa.array([lang] * len(terms)), pa.array(_hashes(terms)), pa.array(kinds, pa.int32()), pa.array(list(terms.values()), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "term", "kind", "n"])

    counted = sample.mapInArrow(count, "lang string, term long, kind int, n long")
    found = counted.groupBy("lang", "term", "kind").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(found["lang"].unique().to_pylist())
    terms, first, row = np.unique(found["term"].to_numpy(), return_index=True, return_inverse=True)
    table = np.full((len(terms), len(languages)), 0.5, np.float32)
    table[row, pc.index_in(found["lang"], pa.array(languages, pa.string())).to_numpy()] += found["n"].to_numpy()
    kind = found["kind"].to_numpy()[first]
    for k in range(LONGEST_GRAM + 1):
        part = table[kind == k]
        table[kind == k] = np.log(part / part.sum(0, np.float64))
    return LanguageModel(languages, terms, table)


def detect_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` with lang_pred and score, the share of the best language in the likelihood.

    Texts that are NULL or have no letter are ``und`` with score 0, as is
    everything when the model knows no language.  Ties go to the first
    language in code-point order.
    """
    held = documents.sparkSession.sparkContext.broadcast(model)

    def start():
        model = held.value
        known: dict[str, int] = {}
        rows = np.zeros((REMEMBERED, max(len(model.languages), 1)), np.float32)

        def detect(texts):
            best, score = [], np.zeros(len(texts))
            for i, text in enumerate(texts):
                words = _words(text)
                if not model.languages or not any(c.isalpha() for w in words for c in w):
                    best.append(UNDETERMINED)
                    continue
                total = np.zeros(len(model.languages))
                for a in range(0, len(words), REMEMBERED // 4):
                    part = words[a : a + REMEMBERED // 4]
                    new = set(filterfalse(known.__contains__, part))
                    if len(known) + len(new) > REMEMBERED:
                        known.clear()
                        new = set(part)
                    if new:
                        rows[len(known) : len(known) + len(new)] = model.words(list(new))
                        known.update(zip(new, range(len(known), len(known) + len(new)), strict=True))
                    total += rows[np.fromiter(map(known.__getitem__, part), np.int64, len(part))].sum(0, np.float64)
                share = np.exp(total - total.max())
                best.append(model.languages[int(share.argmax())])
                score[i] = 1 / share.sum()
            return best, score

        return detect

    return add_text_columns(documents, start, [("lang_pred", T.StringType()), ("score", T.DoubleType())])


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from the three quarters that aren't held out."""
    documents = read_table(spark, tables_dir, "documents")
    model = learn_languages(documents, remainder("doc_id", 4) != 2)
    found = detect_language(documents.select("doc_id", "text"), model)
    return found.select("doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")
