"""Whole-table orderings computed without funnelling every row into one task.

A plain ``row_number().over(Window.orderBy(...))`` or a running average over
an unpartitioned window moves the entire table into a single partition.
Here the table is cut into *order-preserving buckets* derived from column
values (never from physical partition ids, so every branch of a plan sees the
same buckets):

1. a small per-bucket summary (row count, sums, non-NULL counts) is
   aggregated with map-side combine;
2. exclusive prefix totals are taken over that summary, which has one row per
   bucket rather than per listing row;
3. a window *partitioned by bucket* finishes the numbering or running totals,
   and the summary is joined back on the same bucket columns (adaptive
   execution broadcasts it when it is small; otherwise the join reuses the
   window's hash partitioning, so only the small side is shuffled).

Bucket size is bounded by construction (a bucket holds a bounded range of
pages or indexes of one day), so no task sees more than that many rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BUCKET_PREFIX = "__bucket_"


def _placeholder(dtype: T.DataType) -> Column:
    """A constant of ``dtype`` standing in for NULL next to an is-NULL flag."""
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.DateType):
        return F.lit("1970-01-01").cast("date")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.lit("1970-01-01 00:00:00").cast(dtype)
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    return F.lit(0).cast(dtype)


def _keyed(df: DataFrame, exprs: list[Column], prefix: str) -> tuple[DataFrame, list[str], list[Column]]:
    """Add each key as an is-NULL flag and a NULL-free value column.

    Joining and partitioning on these plain columns treats NULL as a value of
    its own, and lets the join reuse the window's hash partitioning instead
    of shuffling the large side again.  Returns the frame, the new column
    names and the ascending (NULLs first) ordering over them.
    """
    names, order = [], []
    for i, expr in enumerate(exprs):
        raw = f"{prefix}{i}_raw"
        df = df.withColumn(raw, expr)
        dtype = df.schema[raw].dataType
        flag, value = f"{prefix}{i}_n", f"{prefix}{i}_v"
        df = df.withColumns({flag: F.col(raw).isNull(), value: F.coalesce(F.col(raw), _placeholder(dtype))}).drop(raw)
        names += [flag, value]
        order += [F.col(flag).desc(), F.col(value).asc()]
    return df, names, order


def global_row_index(
    df: DataFrame,
    order_by: Sequence[str],
    buckets: Sequence[Column],
    name: str = "index",
) -> DataFrame:
    """Number every row 0..n-1 in ``order_by`` order.

    ``buckets`` are expressions whose lexicographic order agrees with the
    order of ``order_by`` (for example ``date_ingested`` and
    ``floor(page_id / 2048)`` for an order by date, page and position).  Rows
    that tie on every ``order_by`` column receive consecutive numbers in an
    unspecified order.
    """
    framed, keys, key_order = _keyed(df, list(buckets), _BUCKET_PREFIX)
    counts = framed.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    prior = Window.orderBy(*key_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, F.coalesce(F.sum("__n").over(prior), F.lit(0)).alias("__start"))
    local = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    numbered = framed.withColumn("__local", F.row_number().over(local))
    out = numbered.join(offsets, keys)
    out = out.withColumn(name, (F.col("__start") + F.col("__local") - 1).cast("long"))
    return out.drop("__start", "__local", *keys)


def running_means(
    df: DataFrame,
    order_by: Sequence[str],
    buckets: Sequence[Column],
    measures: dict[str, Column],
    partition_by: Sequence[str] = (),
    with_counts: dict[str, str] | None = None,
) -> DataFrame:
    """Add cumulative means (row and every earlier row, NULLs skipped).

    ``measures`` maps each output column to the value expression averaged.
    The mean is NULL until the first non-NULL value, and a NaN value makes it
    NaN from then on.  ``partition_by`` restarts the running totals per group
    (the group columns are then also part of the bucket key, so a hot group is
    still spread over many buckets).  ``with_counts`` optionally maps a
    measure to an output column holding its running non-NULL count.
    """
    with_counts = with_counts or {}
    framed, pkeys, _ = _keyed(df, [F.col(c) for c in partition_by], "__part_")
    framed, bkeys, bucket_order = _keyed(framed, list(buckets), _BUCKET_PREFIX)
    keys = pkeys + bkeys
    vals = {f"__v{i}": expr for i, expr in enumerate(measures.values())}
    framed = framed.withColumns(vals)
    aggs = []
    for v in vals:
        aggs += [F.sum(v).alias(f"{v}_s"), F.count(v).alias(f"{v}_c")]
    summary = framed.groupBy(*keys).agg(*aggs)
    prior = Window.partitionBy(*pkeys).orderBy(*bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = summary.select(
        *keys,
        *[
            F.coalesce(F.sum(F.coalesce(f"{v}_s", F.lit(0.0))).over(prior), F.lit(0.0)).alias(f"{v}_ps")
            for v in vals
        ],
        *[F.coalesce(F.sum(f"{v}_c").over(prior), F.lit(0)).alias(f"{v}_pc") for v in vals],
    )
    local = (
        Window.partitionBy(*keys)
        .orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    framed = framed.withColumns(
        {
            **{f"{v}_ls": F.coalesce(F.sum(F.coalesce(v, F.lit(0.0))).over(local), F.lit(0.0)) for v in vals},
            **{f"{v}_lc": F.count(v).over(local) for v in vals},
        }
    )
    out = framed.join(offsets, keys)
    results = {}
    for out_name, v in zip(measures.keys(), vals):
        total_c = F.col(f"{v}_pc") + F.col(f"{v}_lc")
        total_s = F.col(f"{v}_ps") + F.col(f"{v}_ls")
        results[out_name] = F.when(total_c > 0, total_s / total_c)
        if out_name in with_counts:
            results[with_counts[out_name]] = total_c.cast("long")
    out = out.withColumns(results)
    drop = list(vals) + keys
    for v in vals:
        drop += [f"{v}_ps", f"{v}_pc", f"{v}_ls", f"{v}_lc"]
    return out.drop(*drop)
