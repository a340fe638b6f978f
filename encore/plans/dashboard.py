"""Listening totals at every level of detail, so that a dashboard needs no raw plays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore import schemas
from encore.functions.time import utc_month
from encore.plans.warehouse import Warehouse

# Each dimension with the column that tells whether a row keeps it.
DIMENSIONS = {"month": "by_month", "state": "by_state", "context_type": "by_context"}


def totals(w: Warehouse, states: DataFrame) -> DataFrame:
    """Plays, distinct tracks, distinct artists and listening time for each choice of month, state and context type.

    `states` says where the listener was at a play. Plays are counted per track first, so what is expanded into the eight
    choices has one row per track and combination, however often it was played.
    """
    plays = w.fact_play.select("played_at", "track_id", "context_type").join(
        states.select("played_at", "track_id", "state"), ["played_at", "track_id"], "left"
    )
    per_track = (
        plays.groupBy(utc_month("played_at").alias("month"), "state", "context_type", "track_id")
        .agg(F.count("*").alias("plays"))
        .join(w.dim_track.select("track_id", "duration_ms"), "track_id", "left")
    )
    listened = F.sum(F.col("plays") * F.coalesce("duration_ms", F.lit(0)))
    kept = [(F.grouping(c) == 0).alias(flag) for c, flag in DIMENSIONS.items()]
    counted = per_track.cube(*DIMENSIONS).agg(
        *kept, F.sum("plays").alias("total_plays"), F.count_distinct("track_id").alias("tracks"), listened.alias("listened_ms")
    )
    linked = per_track.join(w.bridge_track_artist.select("track_id", "artist_id"), "track_id")
    artists = linked.cube(*DIMENSIONS).agg(*kept, F.count_distinct("artist_id").alias("artists"))
    same = F.lit(True)
    for column in (*DIMENSIONS, *DIMENSIONS.values()):
        same &= F.col(f"c.{column}").eqNullSafe(F.col(f"a.{column}"))
    result = counted.alias("c").join(artists.alias("a"), same, "left").where("c.total_plays > 0")
    names = schemas.DASHBOARD_TOTALS.fieldNames()
    return result.select(*(F.coalesce("a.artists", F.lit(0)).alias(c) if c == "artists" else F.col(f"c.{c}") for c in names))
