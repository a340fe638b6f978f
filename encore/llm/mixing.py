"""Mixing sources to target weights by capped water-filling.

Each source should give a share of the mix in proportion to its weight, but no source may be repeated
more than `max_epochs` times. Sources whose share exceeds that are clamped, and what they leave over is
shared among the others by weight, until no share exceeds its limit. A target that is no whole number
of passes over its source is reached by repeating every document the whole number of times and a
seeded selection of documents once more.

The plan has one row per source; all decisions about a document follow from its source's row and a hash
of its key, so applying the plan needs no shuffle of texts while the plan is small.

Cases: a null source is a source of its own. Null and empty texts have size 0 and go the way their hash
says. Rows that share a key are taken equally often. A source without a weight, or whose weight is null
or not positive, gets the target 0. An empty table gives an empty plan and an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.scratch import broadcast_if_small, use_checkpoints

# Documents of a source are ordered by a hash; its leading bits cut them into this many bins.
_BIN_BITS = 12
# Up to this many sources (some MB), the plan is broadcast; beyond it, Spark joins by shuffling.
BROADCAST_SOURCES = 50_000


def word_count(text: Column) -> Column:
    """Number of words, that is runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint"), F.lit(0).cast("bigint"))


def fill(sources: DataFrame, total: int | float, max_epochs: float) -> float:
    """The level L at which the sources' targets, `least(max_epochs * source_size, L * weight)`, sum to `total`.

    Every round clamps the sources that the last level lifted above their limit and spreads the rest of
    the total over the others. The level only rises, so it settles once no further source is clamped.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    level = 0.0
    while True:
        clamped = F.col("weight") * F.lit(level) > limit
        row = sources.agg(
            F.sum(F.when(clamped, limit)).alias("used"), F.sum(F.when(~clamped, F.col("weight"))).alias("open")
        ).first()
        if not row.open:
            return level
        higher = (total - (row.used or 0.0)) / row.open
        if higher <= level:
            return level
        level = higher


def plan_mix(
    docs: DataFrame, weights: DataFrame, *, total: int | None = None, max_epochs: float = 3.0,
    key: str = "doc_id", source: str = "source", column: str = "text", seed: int = 0,
) -> DataFrame:
    """One row per source: `source_size`, `target` (words), `whole` passes, and `cut`.

    `weights` has columns `source` and `weight`. `total` is the size of the mix in words; by default that
    of all documents. Documents whose hash (see `turn`) is at most `cut` are taken once more.
    """
    use_checkpoints(docs.sparkSession)
    sized = docs.select(
        F.col(source).alias("source"), turn(key, seed).alias("turn"), word_count(F.col(column)).alias("size")
    )
    sized = sized.groupBy("source", "turn").agg(F.sum("size").alias("size")).checkpoint()
    known = weights.select(F.col("source").alias("_s"), F.col("weight").cast("double").alias("weight"))
    per_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    per_source = per_source.join(known, F.col("source").eqNullSafe(F.col("_s")), "left").select(
        "source", "source_size", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight")
    ).checkpoint()
    if total is None:
        total = per_source.agg(F.sum("source_size")).first()[0] or 0
    level = fill(per_source, total, max_epochs)
    target = F.least(F.col("source_size") * F.lit(float(max_epochs)), F.col("weight") * F.lit(level))
    passes = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = (
        per_source.withColumn("target", target)
        .withColumn("whole", F.floor(passes).cast("int"))
        .withColumn("part", F.col("target") - F.col("whole") * F.col("source_size"))
        .select("source", "source_size", "target", "whole", "part")
    )
    # First find the bin in which a source's selection ends, then the document: no task orders a source.
    bin_ = F.shiftright("turn", 64 - _BIN_BITS)
    so_far = F.sum("size").over(Window.partitionBy("source").orderBy("bin"))
    bins = sized.groupBy("source", bin_.alias("bin")).agg(F.sum("size").alias("size"))
    bins = bins.withColumn("before", so_far - F.col("size"))
    last = _with_plan(bins, plan, "part").where((F.col("part") > 0) & (F.col("before") < F.col("part")))
    last = last.groupBy("source").agg(F.max_by(F.struct("bin", "before", "part"), "bin").alias("last"))
    last = last.select(F.col("source").alias("_s"), "last.*")
    inside = sized.withColumn("bin", bin_).join(
        last.withColumnRenamed("bin", "_bin"), F.col("source").eqNullSafe(F.col("_s")) & (F.col("bin") == F.col("_bin"))
    )
    reached = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("turn")) - F.col("size") / 2
    # The bin's first hash minus one stands if not even its first document belongs to the selection.
    cuts = inside.withColumn("chosen", reached < F.col("part")).groupBy("source").agg(
        F.coalesce(F.max(F.when(F.col("chosen"), F.col("turn"))), F.min("turn") - 1).alias("cut")
    )
    cuts = cuts.select(F.col("source").alias("_s"), "cut")
    return plan.join(cuts, F.col("source").eqNullSafe(F.col("_s")), "left").drop("_s", "part").checkpoint()


def turn(key: str, seed: int) -> Column:
    """The seeded order in which documents are chosen for one more repetition."""
    return F.xxhash64(F.lit(seed), F.col(key))


def _with_plan(rows: DataFrame, plan: DataFrame, *columns: str, source: str = "source") -> DataFrame:
    """Add a source's plan to its rows; the plan is broadcast while it is small."""
    side = broadcast_if_small(plan.select(F.col("source").alias("_s"), *columns), BROADCAST_SOURCES)
    return rows.join(side, rows[source].eqNullSafe(side["_s"])).drop("_s")


def repetitions(
    docs: DataFrame, plan: DataFrame, key: str = "doc_id", source: str = "source", seed: int = 0, name: str = "repetitions"
) -> DataFrame:
    """All rows of `docs` with their number of repetitions, and `source_size` and `target` of their source."""
    once_more = F.when(turn(key, seed) <= F.col("cut"), 1).otherwise(0)
    return _with_plan(docs, plan, "source_size", "target", "whole", "cut", source=source).withColumn(
        name, F.col("whole") + once_more
    ).drop("whole", "cut")


def mixed(docs: DataFrame, plan: DataFrame, key: str = "doc_id", source: str = "source", seed: int = 0) -> DataFrame:
    """The mix itself: every document as many times as the plan takes it, with the columns of `docs`."""
    packed = docs.select(F.struct(*docs.columns).alias("_doc"), F.col(key).alias("_key"), F.col(source).alias("_source"))
    counted = repetitions(packed, plan, "_key", "_source", seed, "_times").where(F.col("_times") > 0)
    return counted.select("_doc", F.explode(F.sequence(F.lit(1), F.col("_times")))).select("_doc.*")
