"""Hashed n-grams of a text, and the curve that turns margins into probabilities."""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np

BITS = 18
SLOTS = 1 << BITS
BLOCK = 1 << 20
_SPREAD = np.uint32(0x9E3779B1)
_AGAIN = np.uint32(0x5BD1E995)
_SPACE = re.compile(rb"\s")


def _word_hashes(text: bytes) -> Iterator[np.ndarray]:
    """Hashes of all words in order, about a megabyte of text at a time; no word is cut."""
    start = 0
    while start < len(text):
        space = _SPACE.search(text, start + BLOCK)
        end = space.end() if space else len(text)
        words = text[start:end].split()
        yield np.fromiter(map(crc32, words), np.uint32, len(words))
        start = end


def gram_slots(text: bytes) -> np.ndarray:
    """Ascending distinct slots (0 to 2^18-1) of a text's words, word pairs and 3-byte grams.

    Every gram of the text counts, however long it is.  It is read a megabyte
    at a time to bound memory, and each part starts with the end of the last.
    """
    seen = np.zeros(SLOTS, bool)

    def mark(grams: np.ndarray) -> None:
        seen[grams * _SPREAD >> np.uint32(32 - BITS)] = True

    last, pairs, repeats = np.zeros(0, np.uint32), 0, 0
    for word in _word_hashes(text):
        mark(word)
        run = np.concatenate([last, word])
        pair = run[:-1] * _SPREAD + run[1:]
        again = run[:-1] == run[1:]
        pair[again] = _AGAIN
        mark(pair)
        last, pairs, repeats = run[-1:], pairs + len(again), repeats + int(again.sum())
    # A word right after itself is one kind of pair whatever the word is, and each
    # eighth of all pairs that are of this kind counts as a gram of its own, so that
    # stuttering text looks alike in every vocabulary.
    mark(_AGAIN + np.arange(1, 1 + 8 * repeats // max(pairs, 1), dtype=np.uint32))
    for start in range(0, len(text), BLOCK):
        char = np.frombuffer(text[start : start + BLOCK + 2], np.uint8).astype(np.uint32)
        mark((char[:-2] | char[1:-1] << np.uint32(8) | char[2:] << np.uint32(16)) + np.uint32(1))
    return np.flatnonzero(seen).astype(np.int32)


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """(slope, offset) so that 1 / (1 + exp(-(slope * margin + offset))) is the probability of label 1.

    Platt's smoothed targets keep the curve finite where the classes don't overlap.
    """
    ones = labels.sum()
    zeros = len(labels) - ones
    target = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    a, b = 1.0, float(np.log((ones + 1) / (zeros + 1)))
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(a * margins + b, -30, 30)))
        w = p * (1 - p) + 1e-9
        off = target - p
        ga, gb = (off * margins).sum() - 1e-3 * a, off.sum()
        haa, hab, hbb = (w * margins**2).sum() + 1e-3, (w * margins).sum(), w.sum() + 1e-9
        det = haa * hbb - hab**2
        da, db = (hbb * ga - hab * gb) / det, (haa * gb - hab * ga) / det
        scale = min(1.0, 2 / max(abs(da), abs(db), 1e-12))
        a, b = a + scale * da, b + scale * db
        if abs(da) + abs(db) < 1e-7:
            break
    return float(a), float(b)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))
