"""Plan shape of every report: built-in expressions only, no cartesian products, top-k as designed."""

from __future__ import annotations

import inspect
import os

import pytest

from encore import jobs

# Jobs that return a saved table. `staging_after_ingest` and `fact_after_daily_runs` are the plans behind two of them.
WRITING = {
    "load_warehouse", "ingest_stream", "stream_plays_per_day", "stream_top_tracks", "ingest_top_tracks_stream", "ingest_recently_played",
    "ingest_top_tracks", "top_artist_snapshots", "recover_rejected_plays", "daily_run", "load_changes", "dashboard_totals",
}
REPORTS = sorted(
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in WRITING | {"warehouse_of"}
)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_report_plan_has_no_python_or_cartesian_nodes(spark, data_dir, name):
    if name == "artist_collab_components":
        pytest.skip("iterative: runs jobs while building")
    text = plan_text(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text, f"{name} plans {node}"


def test_top_lists_plan_as_take_ordered(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for fn in (jobs.top_tracks, jobs.top_artists, jobs.top_contexts):
        assert "TakeOrderedAndProject" in plan_text(fn(spark, folder))
