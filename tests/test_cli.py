"""The command line runs reports and saves them."""

from __future__ import annotations

import os

from encore.__main__ import main, report_names


def test_every_report_is_offered():
    names = report_names()
    assert {"top_tracks", "daily_run", "ingest_stream", "album_completion"} <= set(names)


def test_report_is_saved(spark, data_dir, scratch):
    out = os.path.join(scratch, "top")
    assert main(["report", "top_tracks", os.path.join(data_dir, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["track_name", "total_plays"]
