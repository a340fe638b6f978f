"""Listening behaviour over the ordered play history: sessions, repeat streaks, gaps between plays.

All three need the fact in global time order. None of them uses a single-partition window over
plays; see `encore.operators.sequences` for the bucketed scans they are built on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.time import seconds_between
from encore.operators.sequences import balanced_bucket, last_marked, with_previous

ORDER = ["played_at", "track_id"]


def plays_in_sessions(fact: DataFrame, gap_minutes: int, buckets: int | None) -> DataFrame:
    """Every play with `_session`, the (played_at, track_id) of the first play of its session.

    Each play is compared with the previous play; a longer pause starts a session, and every play
    carries the start of the latest session at or before it. Both scans run per balanced bucket.
    """
    rows = fact.select(*ORDER)
    bucket = balanced_bucket(rows, "played_at", buckets)
    rows = with_previous(rows, [], ORDER, F.col("played_at"), bucket, "_prev_at").drop("_bucket")
    gap = F.unix_micros("played_at") - F.unix_micros("_prev_at")
    starts = rows.withColumn("_start", F.col("_prev_at").isNull() | (gap > gap_minutes * 60 * 1_000_000))
    return last_marked(starts, [], ORDER, F.when(F.col("_start"), F.struct(*ORDER)), bucket, "_session")


def listening_sessions(fact: DataFrame, gap_minutes: int = 30, buckets: int | None = None) -> DataFrame:
    """Sessions separated by pauses longer than `gap_minutes` (exactly the gap continues one)."""
    return (
        plays_in_sessions(fact, gap_minutes, buckets)
        .groupBy(F.col("_session.played_at").alias("session_start"))
        .agg(
            F.max("played_at").alias("session_end"),
            F.count("*").alias("plays"),
            F.count_distinct("track_id").alias("distinct_tracks"),
        )
    )


def context_sessions(fact: DataFrame, gap_minutes: int = 30, buckets: int | None = None) -> DataFrame:
    """Sessions by the context of their first play: how many, their plays, and how long they last."""
    sessions = plays_in_sessions(fact, gap_minutes, buckets).groupBy("_session").agg(
        F.max("played_at").alias("_end"), F.count("*").alias("_plays")
    )
    sessions = sessions.select("_session.*", "_end", "_plays")
    seconds = seconds_between(F.col("_end"), F.col("played_at"))
    return (
        sessions.join(fact.select(*ORDER, "context_type", "context_uri"), ORDER)
        .groupBy("context_type", "context_uri")
        .agg(
            F.count("*").alias("sessions"),
            F.sum("_plays").alias("plays"),
            F.avg(seconds).alias("avg_session_seconds"),
            F.max(seconds).alias("longest_session_seconds"),
        )
    )


def track_transitions(fact: DataFrame, gap_minutes: int = 30, buckets: int | None = None) -> DataFrame:
    """How often each track follows another without a longer pause, and the share among all that follow it."""
    rows = fact.select(*ORDER)
    bucket = balanced_bucket(rows, "played_at", buckets)
    rows = with_previous(rows, [], ORDER, F.struct(*ORDER), bucket, "_prev")
    gap = F.unix_micros("played_at") - F.unix_micros("_prev.played_at")
    pairs = (
        rows.where(gap <= gap_minutes * 60 * 1_000_000)
        .groupBy(F.col("_prev.track_id").alias("from_id"), F.col("track_id").alias("next_track_id"))
        .agg(F.count("*").alias("transitions"))
    )
    starts = pairs.groupBy(F.col("from_id").alias("track_id")).agg(F.sum("transitions").alias("_all"))
    return pairs.join(starts, F.col("from_id") == F.col("track_id")).select(
        "track_id", "next_track_id", "transitions", (F.col("transitions") / F.col("_all")).alias("share")
    )


def repeat_streaks(fact: DataFrame, min_plays: int = 3, buckets: int | None = None) -> DataFrame:
    """Maximal runs of consecutive plays of one track (however far apart), of at least `min_plays`."""
    rows = fact.select(*ORDER)
    bucket = balanced_bucket(rows, "played_at", buckets)
    rows = with_previous(rows, [], ORDER, F.col("track_id"), bucket, "_prev_track")
    rows = rows.withColumn("_start", F.col("_prev_track").isNull() | (F.col("_prev_track") != F.col("track_id")))
    marked = last_marked(
        rows.drop("_bucket"), [], ORDER, F.when(F.col("_start"), F.struct(*ORDER)), bucket, "_streak"
    )
    return (
        marked.groupBy("_streak")
        .agg(F.count("*").alias("plays"), F.max("played_at").alias("streak_end"))
        .where(F.col("plays") >= min_plays)
        .select(
            F.col("_streak.track_id").alias("track_id"),
            F.col("_streak.played_at").alias("streak_start"),
            "streak_end",
            "plays",
        )
    )


def play_gaps(fact: DataFrame, buckets: int | None = None) -> DataFrame:
    """Seconds between each play and the previous one in (played_at, track_id) order; n - 1 rows."""
    rows = fact.select(*ORDER)
    bucket = balanced_bucket(rows, "played_at", buckets)
    rows = with_previous(rows, [], ORDER, F.col("played_at"), bucket, "_prev_at")
    return rows.where(F.col("_prev_at").isNotNull()).select(
        seconds_between(F.col("played_at"), F.col("_prev_at")).alias("gap_seconds")
    )


def play_gap_quantiles(
    fact: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of the gaps between consecutive plays (rank error about 1/accuracy)."""
    qs = list(quantiles)
    est = play_gaps(fact).agg(F.percentile_approx("gap_seconds", qs, accuracy).alias("_v"))
    return est.select(
        F.posexplode("_v").alias("_i", "gap_seconds")
    ).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).cast("double").alias("quantile"),
        F.col("gap_seconds").cast("double"),
    )
