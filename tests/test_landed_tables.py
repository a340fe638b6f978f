"""Jobs over landed tables: single files and folders alike, failed checks, and hand-computed reports."""

from __future__ import annotations

import os
from datetime import date, datetime

import pytest

from encore import jobs
from encore.plans import analytics, listening, quality
from encore.plans.warehouse import Warehouse
from tests.compare import same_rows, spark_rows


def test_streams_read_tables_that_are_folders(spark, data_dir, scratch):
    source = os.path.join(data_dir, "sf0.001")
    spark.read.parquet(f"{source}/top_track_pages.parquet").repartition(3).write.parquet(f"{scratch}/top_track_pages.parquet")
    from_file = spark_rows(jobs.ingest_top_tracks_stream(spark, source))
    assert len(from_file) > 0
    assert same_rows(spark_rows(jobs.ingest_top_tracks_stream(spark, scratch)), from_file)


def test_validation_fails_on_an_empty_warehouse(spark, data_dir, scratch):
    staged = spark.read.parquet(os.path.join(data_dir, "sf0.001", "staged_plays.parquet"))
    staged.limit(0).write.parquet(f"{scratch}/staged_plays.parquet")
    with pytest.raises(quality.ValidationError):
        jobs.validate_warehouse(spark, scratch)


def test_failed_check_saves_every_row(spark):
    with pytest.raises(quality.ValidationError, match="50 violating rows") as failure:
        quality.require_empty(spark.range(50), "made-up check")
    folder = str(failure.value).split("saved in ")[1].split(";")[0]
    assert spark.read.parquet(folder).count() == 50


def test_artist_first_plays_and_context_sessions(spark):
    # Made-up plays: two artists on one track, one of them on another.
    rows = [
        (datetime(2025, 1, 31, 23, 50), "a", "playlist", "p"), (datetime(2025, 2, 1, 0, 10), "b", None, None),
        (datetime(2025, 2, 2, 8, 0), "a", None, None), (datetime(2025, 2, 3, 8, 0), "b", "playlist", "p"),
    ]
    fact = spark.createDataFrame(rows, "played_at timestamp, track_id string, context_type string, context_uri string")
    bridge = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "x")], "track_id string, artist_id string")
    artists = spark.createDataFrame([("x", "X"), ("y", "Y")], "artist_id string, artist_name string")
    tracks = spark.createDataFrame([("a", "A"), ("b", "B")], "track_id string, track_name string")
    made = {"dim_artist": artists, "bridge_track_artist": bridge, "fact_play": fact, "dim_track": tracks, "dim_album": tracks}
    first = rows[0][0]
    assert same_rows([tuple(r) for r in analytics.artist_first_plays(Warehouse(**made)).collect()], [
        ("X", first, date(2025, 1, 1), 1, 1), ("X", first, date(2025, 2, 1), 3, 4),
        ("Y", first, date(2025, 1, 1), 1, 1), ("Y", first, date(2025, 2, 1), 1, 2),
    ])
    got = [tuple(r) for r in listening.context_sessions(fact).collect()]
    assert same_rows(got, [("playlist", "p", 2, 3, 600.0, 1200.0), (None, None, 1, 1, 0.0, 0.0)])
