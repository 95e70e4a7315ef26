"""Features of whole texts, and samples that don't grow with the table they are taken from."""

from __future__ import annotations

import random
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from listingkit.llm import grams
from listingkit.llm.common import sample_rows

MASK = 2**32 - 1


def _slots(text: bytes) -> list[int]:
    """Slots of all grams, one gram at a time."""
    words = [crc32(w) for w in text.split()]
    pairs = list(zip(words, words[1:]))
    found = set(words) | {0x5BD1E995 if a == b else a * 0x9E3779B1 + b for a, b in pairs}
    found |= {0x5BD1E995 + k for k in range(1, 1 + 8 * sum(a == b for a, b in pairs) // max(len(pairs), 1))}
    found |= {int.from_bytes(text[i : i + 3], "little") + 1 for i in range(len(text) - 2)}
    return sorted({(g * 0x9E3779B1 & MASK) >> 14 for g in found})


@pytest.mark.parametrize("block", [1, 50, 1 << 20])
def test_long_texts_keep_every_gram(monkeypatch, block):
    # Made-up texts, read in parts much shorter than they are.
    monkeypatch.setattr(grams, "BLOCK", block)
    rng = random.Random(3)
    texts = [b" ".join(bytes(rng.choices(b"abc", k=rng.randint(1, 4))) for _ in range(300)), b"no no no\nno yes", b"x" * 400]
    for text in [*texts, b"", b" ", b"a", b"ab ", "\u6f22\u5b57".encode()]:
        assert grams.gram_slots(text).tolist() == _slots(text)


def test_samples_are_the_smallest_hashes(spark):
    ids = spark.range(50_000).withColumn("id", F.when(F.col("id") > 0, F.col("id")))
    want = [r.id for r in ids.orderBy(F.xxhash64("id"), "id").limit(300).collect()]
    for parts in (1, 40):
        assert sorted(r.id for r in sample_rows(ids.repartition(parts), "id", 300).collect()) == sorted(want)
    assert sample_rows(ids.where("id < 200"), "id", 300).count() == 199
    assert sample_rows(ids.limit(0), "id", 300).count() == 0
