"""The daily run over a landed history, computed for all days at once.

Each day stages its play batch (if accepted), appends its top-track run (if accepted) and, only when
both were accepted, loads the warehouse: plays not yet in the fact are inserted with their staged
context at that moment and the load time T (the play batch's fetch time). Existing fact rows never
change.

Replaying that day by day costs one round of jobs per day. The same fact follows from one pass:
a play key first delivered on day d is inserted by the first load day L >= d, with the context of the
last delivery made on a day whose next load is L. The day table has one row per calendar day, so
ordering it is bounded by the length of the history, not the number of plays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.time import utc_date
from encore.plans import ingest
from encore.plans.warehouse import fact_rows, parse_payloads

PLAY_KEY = ["played_at", "track_id"]


def run_days(play_pages: DataFrame, top_pages: DataFrame, rejected_plays: DataFrame) -> DataFrame:
    """One row per UTC fetch day: whether it loads, its load time, and its next load day.

    Columns: day, loads (boolean), load_ts, next_load_day, next_load_ts.
    """
    plays = (
        ingest.batches(play_pages)
        .join(rejected_plays.select("batch_id").withColumn("_rej", F.lit(1)), "batch_id", "left")
        .groupBy(utc_date("fetched_at").alias("day"))
        .agg(
            F.count("*").alias("_play_batches"),
            F.count("_rej").alias("_play_rejected"),
            F.max("fetched_at").alias("load_ts"),
        )
    )
    tops = (
        top_pages.groupBy("batch_id")
        .agg(F.max("fetched_at").alias("fetched_at"), F.count_if(F.col("status_code") != 200).alias("_bad"))
        .groupBy(utc_date("fetched_at").alias("day"))
        .agg(F.count("*").alias("_top_runs"), F.count_if(F.col("_bad") > 0).alias("_top_rejected"))
    )
    days = plays.join(tops, "day", "full_outer").withColumn(
        "loads",
        F.coalesce(
            (F.col("_play_batches") > 0)
            & (F.col("_play_rejected") == 0)
            & (F.col("_top_runs") > 0)
            & (F.col("_top_rejected") == 0),
            F.lit(False),
        ),
    )
    ahead = Window.orderBy("day").rowsBetween(0, Window.unboundedFollowing)
    nxt = F.min(F.when(F.col("loads"), F.struct("day", "load_ts"))).over(ahead)
    return days.select(
        "day", "loads", "load_ts", nxt["day"].alias("next_load_day"), nxt["load_ts"].alias("next_load_ts")
    )


def daily_fact(
    play_pages: DataFrame, top_pages: DataFrame, staged: DataFrame, initial_load_ts: str
) -> DataFrame:
    """The play fact after every landed day has run, starting from a first load of `staged`."""
    # Landed copies of a page cannot change which delivery wins, so they are not removed here.
    checked = ingest.checked_items(ingest.play_items(play_pages, distinct=False))
    rejected = ingest.rejected_batch_ids(play_pages, checked)
    deliveries = ingest.normalize_plays(checked, rejected)
    days = run_days(play_pages, top_pages, rejected).where(F.col("next_load_day").isNotNull())
    first_fact = fact_rows(parse_payloads(staged), initial_load_ts)
    pending = (
        deliveries.join(first_fact.select(*PLAY_KEY), PLAY_KEY, "left_anti")
        .withColumn("day", utc_date("fetched_at"))
        .join(days.select("day", "next_load_day", "next_load_ts"), "day")
    )
    # Earliest covering load first, then the last delivery before it in fetch order.
    rank = F.struct(
        (-F.unix_date("next_load_day")).alias("l"),
        ingest.delivery_order(F.lit(1), F.col("fetched_at"), F.col("batch_id"), F.col("page_no"), F.col("position")),
    )
    won = pending.groupBy(*PLAY_KEY).agg(
        F.max_by(F.struct("context_type", "context_uri", "next_load_ts"), rank).alias("_w")
    )
    inserted = won.select(
        *PLAY_KEY,
        F.col("_w.context_type").alias("context_type"),
        F.col("_w.context_uri").alias("context_uri"),
        F.col("_w.next_load_ts").alias("ingested_at"),
    )
    return first_fact.unionByName(inserted)

