"""Exact lower quantiles match a brute-force sort, for small and large groups."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import pytest

from listingkit.operators import quantiles
from listingkit.operators.quantiles import exact_quantiles

QS = {"p10": Fraction(1, 10), "q1": Fraction(1, 4), "med": Fraction(1, 2), "q3": Fraction(3, 4), "p99": Fraction(99, 100)}


def _lower_quantile(values, q):
    values = sorted(values)
    return values[math.ceil(q * len(values)) - 1]


def test_exact_quantiles_against_sorting(spark):
    rng = random.Random(7)
    rows = []
    # A large group (the sketch is no longer exact at this size) with many repeats.
    rows += [("big", float(rng.randint(0, 5000))) for _ in range(60_000)]
    rows += [("wide", rng.uniform(-1e9, 1e9)) for _ in range(12_000)]
    rows += [("small", float(v)) for v in (5, 1, 4, 1, 3, 9, 2)]
    rows += [("one", 42.0), (None, 7.0), (None, 8.0), ("nulls", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", QS).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, values in groups.items():
        assert got[g].n == len(values)
        for name, q in QS.items():
            assert got[g][name] == _lower_quantile(values, q), (g, name)


@pytest.mark.parametrize("shift", [0.2, -0.2])
def test_a_bracket_that_misses_fails_the_job(spark, monkeypatch, shift):
    """Brackets that lie wholly above or below the median never give a wrong value."""
    real = quantiles.F.percentile_approx
    moved = lambda col, shares, accuracy: real(col, [q + shift for q in shares], accuracy)
    monkeypatch.setattr(quantiles.F, "percentile_approx", moved)
    df = spark.range(1000).selectExpr("1 AS g", "CAST(id AS double) AS v")
    with pytest.raises(Exception, match="outside its sketch's bracket"):
        exact_quantiles(df, ["g"], "v", {"med": "1/2"}).collect()
