"""Calendar reports give the same days whatever time zone the session is set to."""

from __future__ import annotations

import os

import pytest

from encore import jobs
from tests.compare import spark_rows

CALENDAR_REPORTS = [
    "plays_per_day",
    "plays_per_day_local",
    "plays_per_hour",
    "monthly_top_tracks",
    "explicit_share_per_month",
    "rolling_7day_plays",
    "listening_sessions",
    "daily_run",
]


@pytest.mark.parametrize("name", CALENDAR_REPORTS)
def test_results_do_not_depend_on_session_time_zone(spark, data_dir, name):
    folder = os.path.join(data_dir, "sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        in_utc = sorted(spark_rows(getattr(jobs, name)(spark, folder)), key=repr)
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        elsewhere = sorted(spark_rows(getattr(jobs, name)(spark, folder)), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert in_utc == elsewhere
