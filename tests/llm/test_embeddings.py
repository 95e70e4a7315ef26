"""Embedding operators against brute-force versions, odd rows included."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from listingkit.llm import negatives, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, x string, block string, members string"


def _vectors():
    """Made-up vectors in three clusters, with copies, a repeated row and unusable ones."""
    rng = np.random.default_rng(3)
    middles = rng.normal(0, 0.2, (3, 6))
    rows = [(i, (middles[i % 3] + rng.normal(0, 0.1, 6)).astype("f4").tolist(), i % 3) for i in range(400)]
    rows += [(400 + i, rows[5][1], i % 2) for i in range(150)]
    odd = [None, [None] + [0.1] * 5, [float("nan")] * 6, [float("inf")] + [0.0] * 5, [0.5] * 3, []]
    rows += [(600 + i, vector, 1) for i, vector in enumerate(odd)] + [(700, rows[1][1], None), rows[50]]
    return [(*row, "x", "1", None) for row in rows]


@pytest.fixture(scope="module")
def rows():
    return _vectors()


@pytest.fixture(scope="module")
def embeddings(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.mark.parametrize("block_rows", [1024, 7])
def test_whitening(embeddings, rows, monkeypatch, block_rows):
    monkeypatch.setattr(whitening, "ROWS_PER_BLOCK", block_rows)
    monkeypatch.setattr(whitening, "BLOCKS_PER_TASK", 3)
    used = [(r[0], r[1]) for r in rows if r[1] and len(r[1]) == 6 and np.isfinite(np.array(r[1], float)).all()]
    x = np.array([[int(np.floor(64 * float(np.float32(c)))) + 1_000_000 for c in vector] for _, vector in used])
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, vectors = np.linalg.eigh(np.cov((fit - sums / n).T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    white = (x - sums / n) @ vectors / np.sqrt(values)
    found = whitening.whiten(embeddings, components=4).collect()
    assert len(found) == 4 * len(used)
    at: dict[int, list[int]] = {}
    for k, (i, _) in enumerate(used):
        at.setdefault(i, []).append(k)
    signs: dict[int, float] = {}
    for r in found:
        k, c = at[r.vec_id][0], r.component - 1
        sign = signs.setdefault(c, float(np.sign(r.whitened * white[k, c])))
        assert r.whitened == pytest.approx(sign * white[k, c], abs=1e-7)
        assert (r.n, r.deviation) == (n, int(((n * x[k] - sums) ** 2).sum()))
        assert r.explained == pytest.approx(values[c] / values.sum()) and r.identity_error < 1e-9


def test_whitening_without_variance(spark, embeddings):
    assert whitening.whiten(embeddings.limit(0)).count() == 0
    alike = spark.createDataFrame([(i, [0.5, 0.25]) for i in range(5)], "vec_id long, embedding array<double>")
    assert whitening.whiten(alike).count() == 0
    # Two of three dimensions vary together, so one component is left.
    line = spark.createDataFrame([(i, [i / 2, float(i), 7.0]) for i in range(9)], "vec_id long, embedding array<double>")
    assert {r.component for r in whitening.whiten(line).collect()} == {1}


def _mined(rows):
    """Hard negatives by comparing all with all."""
    used = {(i, tuple(v), label) for i, v, label, *_ in rows if label is not None and v and len(v) == 6 and np.isfinite(np.array(v, float)).all()}
    ids, labels = (np.array([r[k] for r in sorted(used)]) for k in (0, 2))
    x = np.floor(256 * np.array([r[1] for r in sorted(used)], "f4").astype(float)).astype(int)
    out = set()
    for a in np.flatnonzero(ids % 10 == 0):
        scores = x @ x[a]
        order = np.lexsort([ids, -scores])
        for p in [k for k in order if labels[k] == labels[a] and ids[k] != ids[a]][:5]:
            fits = (labels != labels[a]) & (50 * scores[p] <= 100 * scores) & (100 * scores <= 95 * scores[p])
            for rank, k in enumerate([k for k in order if fits[k]][:3], 1):
                out.add((ids[a], ids[p], rank, ids[k], scores[p], scores[k]))
    return out


@pytest.mark.parametrize("few", [False, True])
def test_hard_negatives(embeddings, rows, monkeypatch, few):
    if few:  # many small blocks and batches
        monkeypatch.setattr(negatives, "BLOCK_ROWS", 5)
        monkeypatch.setattr(negatives, "BATCH_ANCHORS", 20)
        monkeypatch.setattr(negatives, "ANCHORS_AT_ONCE", 3)
    found = [tuple(r) for r in negatives.mine_hard_negatives(embeddings, F.col("vec_id") % 10 == 0).collect()]
    want = _mined(rows)
    assert len(found) == len(want) > 100 and set(found) == want
    assert negatives.mine_hard_negatives(embeddings.limit(0), F.lit(True)).count() == 0
    assert negatives.mine_hard_negatives(embeddings, F.lit(False)).count() == 0


def test_neighbours_on_the_curve_differ_in_one_dimension():
    places = np.array(np.meshgrid(*[[-9.0, -1.0, 1.0, 9.0]] * 3)).reshape(3, -1).T
    # The curve itself, with fixed steps: every place once, and one step from each place to the next.
    keys = negatives.curve_places(np.searchsorted([-5, 0, 5], places).astype(np.uint8))
    order = np.lexsort(keys.T[::-1])
    steps = np.abs(np.diff(np.searchsorted([-5, 0, 5], places)[order], axis=0)).sum(1)
    assert len(np.unique(keys, axis=0)) == 64 and (steps == 1).all()
