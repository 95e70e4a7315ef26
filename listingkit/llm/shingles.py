"""Sets of word shingles and their min-wise sketches."""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
from xxhash import xxh3_64_intdigest

SHINGLE_WORDS = 5
# Min-wise values in a sketch.  Two sets agree in each with a probability equal
# to their similarity.
SKETCH_SIZE = 128
_STEP = np.uint64(0x9E3779B97F4A7C15)
# Odd multipliers, one per sketch value: multiplying orders the hashes anew.
_ORDERS = np.random.default_rng(5).integers(0, 1 << 63, SKETCH_SIZE, np.uint64) * np.uint64(2) + np.uint64(1)
_AT_ONCE = 4096


def shingle_set(text: bytes) -> np.ndarray:
    """Ascending distinct 64-bit hashes of a text's 5-word shingles, A-Z lowered.

    A text with fewer words has its whole sequence as the only shingle, one
    without words has none.
    """
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(words))
    run = hashes[: len(words) - size + 1].copy()
    for k in range(1, size):
        run = (run ^ run >> np.uint64(29)) * _STEP + hashes[k : len(words) - size + 1 + k]
    return np.unique((run ^ run >> np.uint64(32)) * _STEP + np.uint64(size))


def set_name(shingles: np.ndarray) -> bytes:
    """128 bits that equal sets share."""
    return blake2b(shingles.tobytes(), digest_size=16).digest()


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The set's smallest hash in each of SKETCH_SIZE orders, 32 bits of each."""
    least = np.full(SKETCH_SIZE, ~np.uint64(0))
    for a in range(0, len(shingles), _AT_ONCE):
        np.minimum(least, (shingles[a : a + _AT_ONCE] * _ORDERS[:, None]).min(1), out=least)
    return (least >> np.uint64(32)).astype("<u4")
