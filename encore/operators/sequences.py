"""Ordered scans (previous row, run starts, carried values) without a single-partition window.

A window ordered over a whole table with no `PARTITION BY` (or partitioned by a hot key) sends those
rows to one task. Here rows are cut into buckets along the order: the window runs per (key, bucket),
and the only cross-bucket information, each bucket's first and last row, lives in a bucket table with
one row per non-empty (key, bucket), so ordering that table is cheap. Results are exact.

`balanced_bucket` cuts at approximate quantiles of the order's leading instant, so every bucket
holds about the same number of rows however bursty the history is (a single instant is never
split, since rows of one instant must stay in order). `time_bucket` cuts at fixed widths.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _over(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys) if keys else Window


def balanced_bucket(df: DataFrame, ts: str, buckets: int | None = None) -> Column:
    """Bucket number (0, 1, ...) of `ts` so that buckets hold about equally many rows of `df`.

    Runs one pass to find `buckets - 1` approximate quantiles of the instant (a list bounded by the
    bucket count, returned to the driver), then maps each row to its bucket with a binary search
    over those boundaries, written as a fold of halving steps so it stays a built-in expression.
    The bucket is non-decreasing in `ts`.
    """
    n = buckets or 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    x = F.unix_micros(F.col(ts))
    probs = [i / n for i in range(1, n)]
    bounds = sorted(set(df.select(x.alias("_x")).approxQuantile("_x", probs, 1.0 / (4 * n)))) if probs else []
    if not bounds:
        return F.lit(0).cast("long")
    size = len(bounds)
    steps = []
    step = 1
    while step <= size:
        steps.append(step)
        step *= 2
    arr = F.array(*[F.lit(int(b)).cast("long") for b in bounds])
    # Count of boundaries <= x: add each halving step while the boundary it reaches is still <= x.
    return F.aggregate(
        F.array(*[F.lit(v) for v in reversed(steps)]),
        F.lit(0),
        lambda idx, st: F.when(
            (idx + st <= size) & (F.element_at(arr, idx + st) <= x), idx + st
        ).otherwise(idx),
    ).cast("long")


def time_bucket(ts: Column | str, seconds: int) -> Column:
    """Fixed-width bucket number of an instant (epoch-aligned)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(col) / F.lit(seconds * 1_000_000)).cast("long")


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    bucket: Column,
    name: str = "_prev",
) -> DataFrame:
    """Add `name`: `value` of the previous row within `keys` in `order` (a total order), or null.

    `bucket` must be non-decreasing along `order` (e.g. a time bucket of the first order column).
    Adds helper column `_bucket`, which the caller may drop.
    """
    keys = list(keys)
    ordkey = F.struct(*order)
    rows = df.withColumn("_bucket", bucket).withColumn("_val", F.struct(value.alias("v")))
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    rows = rows.withColumn("_lag", F.lag("_val").over(in_bucket))
    # Last value of each (key, bucket), then the last value of the nearest earlier bucket of the key.
    last = rows.groupBy(*keys, "_bucket").agg(F.max_by("_val", ordkey).alias("_last"))
    across = _over(keys).orderBy("_bucket")
    carry = last.select(*keys, "_bucket", F.lag("_last").over(across).alias("_carry"))
    joined = rows.join(carry, [*keys, "_bucket"])
    prev = F.when(F.col("_lag").isNotNull(), F.col("_lag")).otherwise(F.col("_carry"))
    return joined.withColumn(name, prev["v"]).drop("_val", "_lag", "_carry")


def last_marked(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    mark: Column,
    bucket: Column,
    name: str,
) -> DataFrame:
    """Add `name`: `mark` of the latest row at or before each row (within `keys`, in `order`) whose
    `mark` is not null. `mark` must increase along `order` where set (e.g. the row's own order key).
    """
    keys = list(keys)
    rows = df.withColumn("_bucket", bucket).withColumn("_mark", mark)
    upto = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_within", F.max("_mark").over(upto))
    per_bucket = rows.groupBy(*keys, "_bucket").agg(F.max("_mark").alias("_bucket_mark"))
    before = _over(keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*keys, "_bucket", F.max("_bucket_mark").over(before).alias("_carry"))
    joined = rows.join(carry, [*keys, "_bucket"])
    return joined.withColumn(name, F.coalesce("_within", "_carry")).drop("_mark", "_within", "_carry")
