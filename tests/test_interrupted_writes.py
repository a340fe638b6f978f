"""Writes that were killed halfway: the next run finds the right tables."""

from __future__ import annotations

import os

from encore import runs
from encore.sources import landed
from encore.store import Store


def test_remains_of_a_killed_first_write_are_no_table(spark, scratch):
    os.makedirs(os.path.join(scratch, "dim_track", "_temporary", "0"))
    store = Store(spark, scratch)
    assert not store.exists("dim_track")
    assert store.read("dim_track").count() == 0


def test_a_run_appended_in_part_is_completed(spark, scratch, data_dir):
    pages = landed.top_track_pages(spark, os.path.join(data_dir, "sf0.001"))
    whole, part = (Store(spark, os.path.join(scratch, name)) for name in ("whole", "part"))
    runs.ingest_top_track_pages(spark, whole, pages)
    rows = whole.read("top_track_snapshots")
    part.append("top_track_snapshots", rows.where("rank % 2 = 0"))
    for _ in range(2):
        runs.ingest_top_track_pages(spark, part, pages)
        again = part.read("top_track_snapshots")
        assert again.count() == rows.count() > 0
        assert again.exceptAll(rows).isEmpty()
