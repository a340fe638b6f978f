"""Distributed global numbering and per-group top-k.

`row_number()` over a window with no `PARTITION BY` moves every row into one task. `global_rank`
numbers rows across many range partitions instead: Spark samples the sort keys to pick partition
bounds, each partition is sorted locally, and every row's number is its position inside its partition
plus the row count of all earlier partitions. The offsets table has one row per partition, so it is
bounded by the partition count, not by the data, and is safe to broadcast.

The numbered partitions are checkpointed before they are counted: range bounds come from a sample,
and two separate evaluations (one for the counts, one for the rows) could sample differently and
disagree. The checkpoint fixes one partitioning that both read, and survives lost executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.session import checkpoint_dir

# monotonically_increasing_id puts the partition index in the bits above this one.
_PARTITION_SHIFT = 33


def global_rank(
    df: DataFrame, order: Sequence[Column], name: str, partitions: int | None = None, groups: Sequence[str] = ()
) -> DataFrame:
    """Add `name` = 1, 2, 3 ... following `order`, which must be a total order (end it with a key).

    Equivalent to `row_number().over(Window.orderBy(*order))`, without the single-partition window. With
    `groups` the numbers start anew in each group, and a large group is spread over many partitions too.
    """
    checkpoint_dir(df.sparkSession)
    keys = [*(F.col(g).asc_nulls_first() for g in groups), *order]
    # Without an explicit count adaptive execution may merge neighbouring ranges of a small input;
    # merged partitions stay contiguous and in order, which is all the numbering needs.
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    ranged = ranged.sortWithinPartitions(*keys)
    ranged = (
        ranged.withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright("_mid", _PARTITION_SHIFT))
        .checkpoint()
    )
    # One row per partition and group in it; each group's rows stand side by side.
    counts = ranged.groupBy("_pid", *groups).agg(F.count("*").alias("_rows"), F.min("_mid").alias("_first"))
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col("_pid").alias("_part"),
        *(F.col(g).alias(f"_group_{g}") for g in groups),
        (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_offset"),
    )
    same = F.col("_pid") == F.col("_part")
    for g in groups:
        same &= F.col(g).eqNullSafe(F.col(f"_group_{g}"))
    # Without groups there is one row per partition.
    numbered = ranged.join(offsets if groups else F.broadcast(offsets), same)
    rank = (F.col("_offset") + F.col("_mid") + 1).cast("bigint")
    return numbered.withColumn(name, rank).drop("_mid", "_pid", "_offset", "_part", *(f"_group_{g}" for g in groups))


def top_per_group(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int, rank_name: str = "rank"
) -> DataFrame:
    """The first `k` rows of each group by `order` (a total order), numbered 1..k.

    Planned as a window group limit: each task keeps only k rows per group before the shuffle.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)
