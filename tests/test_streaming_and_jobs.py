"""Streaming and table-writing jobs equal the batch reports, across groupings, restarts and replays."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from encore import jobs, runs
from encore.functions.time import utc_date
from encore.sources import landed
from encore.store import Store, initialise_staging
from encore.streaming import landing
from tests.compare import same_rows, spark_rows


def land_per_batch(spark, pages, folder: str, name: str) -> list[str]:
    """Write each landed batch to its own file, in fetch order (one file per micro-batch)."""
    batches = [r.batch_id for r in pages.groupBy("batch_id").agg(F.max("fetched_at").alias("f")).orderBy("f", "batch_id").collect()]
    paths = []
    for i, b in enumerate(batches):
        out = os.path.join(folder, f"part-{i:04d}")
        pages.where(F.col("batch_id") == b).coalesce(1).write.parquet(out)
        paths.append(out)
    return paths


def move_into(landing_dir: str, part_dirs: list[str]) -> None:
    os.makedirs(landing_dir, exist_ok=True)
    for p in part_dirs:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(landing_dir, f"{os.path.basename(p)}-{f}"))


def seeded_store(spark, folder, root) -> Store:
    store = Store(spark, root)
    initialise_staging(store, landed.staged_plays(spark, folder))
    runs.load_warehouse(spark, store, jobs.INITIAL_LOAD_TS)
    return store


def staging_rows(df):
    return spark_rows(df.select("batch_id", "ingested_at", "played_at", "track_id", "context_type", "context_uri",
                                F.to_json(F.from_json("payload_json", "map<string,string>")).alias("p")))


def test_stream_grouping_restart_and_replay(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    expected = staging_rows(jobs.ingest_recently_played(spark, folder))
    parts = land_per_batch(spark, landed.play_pages(spark, folder), os.path.join(scratch, "parts"), "play")
    landing_dir = os.path.join(scratch, "landing")
    store = seeded_store(spark, folder, os.path.join(scratch, "tables"))
    checkpoint = os.path.join(scratch, "ckpt")

    # First only some batches land; the stream stops, more land, and it resumes from its checkpoint.
    move_into(landing_dir, parts[:1])
    landing.ingest_stream(spark, landing.landed_stream(spark, landing_dir, files_per_trigger=1), store, checkpoint)
    move_into(landing_dir, parts[1:])
    landing.ingest_stream(spark, landing.landed_stream(spark, landing_dir, files_per_trigger=1), store, checkpoint)
    assert same_rows(staging_rows(store.read("staged_plays")), expected)

    # Replaying everything through a fresh checkpoint, all in one micro-batch, changes nothing.
    landing.ingest_stream(spark, landing.landed_stream(spark, landing_dir), store, os.path.join(scratch, "ckpt2"))
    assert same_rows(staging_rows(store.read("staged_plays")), expected)
    # The warehouse was loaded after the micro-batches: every staged play is in the fact.
    assert store.read("fact_play").join(store.read("staged_plays"), ["played_at", "track_id"], "left_anti").count() == 0


def test_streamed_counts_equal_batch_counts(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    parts = land_per_batch(spark, landed.play_pages(spark, folder), os.path.join(scratch, "parts"), "play")
    landing_dir = os.path.join(scratch, "landing")
    move_into(landing_dir, parts)

    store = seeded_store(spark, folder, os.path.join(scratch, "t1"))
    landing.seed_plays_per_day(store)
    stream = landing.landed_stream(spark, landing_dir, files_per_trigger=1)
    landing.plays_per_day_stream(spark, stream, store, os.path.join(scratch, "c1"))
    staged = jobs.ingest_recently_played(spark, folder)
    want = spark_rows(staged.groupBy(utc_date("played_at").alias("d")).agg(F.count("*")))
    assert same_rows(spark_rows(landing.read_plays_per_day(spark, store)), want)

    store2 = Store(spark, os.path.join(scratch, "t2"))
    initialise_staging(store2, landed.staged_plays(spark, folder))
    stream = landing.landed_stream(spark, landing_dir, files_per_trigger=1)
    landing.top_tracks_stream(spark, stream, store2, os.path.join(scratch, "c2"))
    from encore.plans import analytics, warehouse

    w = warehouse.build_warehouse(staged, jobs.INITIAL_LOAD_TS)
    assert spark_rows(landing.read_top_tracks(spark, store2)) == spark_rows(analytics.top_track_names(w))


def test_top_track_stream_appends_each_run_once(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    parts = land_per_batch(spark, landed.top_track_pages(spark, folder), os.path.join(scratch, "parts"), "top")
    landing_dir = os.path.join(scratch, "landing")
    move_into(landing_dir, parts)
    store = Store(spark, os.path.join(scratch, "tables"))
    for ckpt in ("c1", "c2"):  # the second pass replays every run
        stream = landing.landed_stream(spark, landing_dir, files_per_trigger=1)
        landing.ingest_top_tracks_stream(spark, stream, store, os.path.join(scratch, ckpt))
    assert same_rows(spark_rows(store.read("top_track_snapshots")), spark_rows(jobs.ingest_top_tracks(spark, folder)))


def test_day_by_day_job_equals_daily_report(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    plays, tops = landed.play_pages(spark, folder), landed.top_track_pages(spark, folder)
    store = seeded_store(spark, folder, os.path.join(scratch, "tables"))
    days = sorted({r.d.isoformat() for r in plays.select(utc_date("fetched_at").alias("d")).distinct().collect()})
    for day in days:
        runs.run_day(spark, store, plays, tops, day)
    want = spark_rows(jobs.daily_run(spark, folder))
    assert same_rows(spark_rows(store.read("fact_play")), want)
    # Rerunning the last day after a stop leaves the tables as they are.
    runs.run_day(spark, store, plays, tops, days[-1])
    assert same_rows(spark_rows(store.read("fact_play")), want)
