"""Exact lower quantiles per group, without sorting or collecting whole groups.

The exact q-quantile used throughout this library is the smallest value v
of a group with at least ``ceil(q * n)`` of the group's n values at or
below v (for q = 1/2 this is the lower median).

A group may hold a third of all rows, so the value list of a group is never
gathered in one task.  Instead:

1. a mergeable quantile sketch (``percentile_approx``, partial aggregation
   on every executor) gives, per group and quantile, a bracket [lo, hi]
   whose ranks lie safely below and above the target rank;
2. one grouping counts, per group, the values below ``lo`` and each
   distinct value inside the bracket;
3. a window over those few bracketed values finds the exact answer, and the
   counts confirm that it lies inside the bracket; the job fails if it doesn't.

The sketch's rank error is at most ``n / ACCURACY``, and the bracket reaches
``MARGIN`` (three times that error) of n to each side, so the answer always
lies inside it; only about ``2 * MARGIN`` (0.06%) of each group's rows reach
the final window.  Groups of fewer than ``ACCURACY / 2`` values are summarised
exactly by the sketch, so the bracket holds for them too.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10_000
MARGIN = 3.0 / ACCURACY


def _target_rank(n: Column, q: Fraction) -> Column:
    """ceil(q * n) in exact integer arithmetic."""
    return ((n * q.numerator + (q.denominator - 1)) / F.lit(q.denominator)).cast("long")


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    right = right.select(*[F.col(k).alias(f"{k}__r") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(right[f"{k}__r"])
        cond = term if cond is None else cond & term
    return left.join(right, cond, how).drop(*[f"{k}__r" for k in keys])


def exact_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    value: Column | str,
    quantiles: dict[str, Fraction | str],
) -> DataFrame:
    """Exact lower quantiles of ``value`` per group.

    ``value`` NULLs are ignored (callers turn values that must not count, such
    as NaN, into NULL first).  ``quantiles`` maps an output column name to q,
    given as a fraction (``Fraction(1, 2)`` or ``"1/2"``) so that the target
    rank is computed exactly.  Returns one row per group having at least one
    value: the group columns, ``n`` and one column per quantile.
    """
    group_by = list(group_by)
    qs = {name: Fraction(q) for name, q in quantiles.items()}
    vals = df.select(*group_by, (F.col(value) if isinstance(value, str) else value).cast("double").alias("__v")).where(
        F.col("__v").isNotNull()
    )
    lows = [max(0.0, float(q) - MARGIN) for q in qs.values()]
    highs = [min(1.0, float(q) + MARGIN) for q in qs.values()]
    sketch = vals.groupBy(*group_by).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("__v", lows, ACCURACY).alias("__lo"),
        F.percentile_approx("__v", highs, ACCURACY).alias("__hi"),
    )
    # One bracket row per (group, quantile).
    brackets = sketch.select(
        *group_by,
        "n",
        F.explode(
            F.arrays_zip(
                F.array(*[F.lit(k) for k in qs]).alias("q"),
                F.col("__lo").alias("lo"),
                F.col("__hi").alias("hi"),
                F.array(*[_target_rank(F.col("n"), q) for q in qs.values()]).alias("t"),
            )
        ).alias("__b"),
    ).select(*group_by, "n", "__b.q", "__b.lo", "__b.hi", "__b.t")
    # The lower bracket end is only a bound when its quantile is above 0.
    zero_low = F.array(*[F.lit(lo == 0.0) for lo in lows])
    brackets = brackets.withColumn(
        "lo",
        F.when(
            F.element_at(zero_low, F.array_position(F.array(*[F.lit(k) for k in qs]), F.col("q")).cast("int")),
            F.lit(float("-inf")),
        ).otherwise(F.col("lo")),
    )
    joined = _null_safe_join(vals, brackets, group_by)
    # One grouping counts both the values below the bracket (under a NULL
    # value, which sorts first) and each distinct value inside it.
    counted = (
        joined.where(F.col("__v") <= F.col("hi"))
        .select(*group_by, "q", "t", F.when(F.col("__v") >= F.col("lo"), F.col("__v")).alias("__v"))
        .groupBy(*group_by, "q", "t", "__v")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    cum = (
        Window.partitionBy(*group_by, "q")
        .orderBy(F.col("__v").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranked = counted.withColumn("__cum", F.sum("c").over(cum))
    inside = F.col("__v").isNotNull()
    answers = ranked.groupBy(*group_by, "q").agg(
        F.min(F.when(inside & (F.col("__cum") >= F.col("t")), F.col("__v"))).alias("v"),
        F.bool_or(~inside & (F.col("__cum") >= F.col("t"))).alias("below"),
    )
    # Never a wrong answer: the counts tell whether the target rank lies outside the bracket.
    missed = F.col("below") | F.col("v").isNull()
    outside = F.raise_error(F.lit("a quantile lies outside its sketch's bracket; raise ACCURACY or MARGIN")).cast("double")
    answers = answers.withColumn("v", F.when(missed, outside).otherwise(F.col("v")))
    wide = answers.groupBy(*group_by).pivot("q", list(qs)).agg(F.first("v"))
    counts = sketch.select(*group_by, "n")
    out = _null_safe_join(counts, wide, group_by, "left")
    return out.select(*group_by, "n", *[F.col(k).cast("double").alias(k) for k in qs])
