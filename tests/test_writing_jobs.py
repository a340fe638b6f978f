"""Jobs that write tables: incremental loads equal full ones, interrupted swaps lose nothing, bad input stops a job."""

from __future__ import annotations

import json
import os
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from encore import jobs, runs, schemas
from encore.plans import quality
from encore.store import Store, initialise_staging, touched_dates
from tests import brute
from tests.compare import same_rows, spark_rows

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def play(minute: int, track: str, name: str, album: str | None = None, artists: tuple[str, ...] = ()) -> dict:
    """A made-up play item."""
    item = {"played_at": f"2025-07-01T10:{minute:02d}:00Z", "track": {"id": track, "name": name, "artists": [{"id": a, "name": a + name} for a in artists]}}
    if album:
        item["track"]["album"] = {"id": album, "name": album + name, "release_date": "1999", "release_date_precision": "year"}
    return item


def landed(spark, day: int, items: list[dict] | str, status: int = 200):
    body = items if isinstance(items, str) else json.dumps({"items": items})
    row = (f"batch-{day}", datetime(2025, 7, day, 12, tzinfo=timezone.utc), 0, None, status, body)
    return spark.createDataFrame([row], schemas.LANDED_PAGE)


def tables(store: Store) -> dict[str, list[tuple]]:
    return {name: sorted(spark_rows(store.read(name)), key=str) for name in schemas.WAREHOUSE_TABLES}


def test_incremental_loads_equal_full_ones(spark, scratch):
    days = [
        [play(0, "t1", "A", "x", ("p", "q")), play(1, "t2", "B", "x", ("p",)), play(2, "t3", "C", "y")],
        [play(1, "t2", "B2", "z", ("r",)), play(3, "t1", "A2", "x", ("q", "p"))],  # the play behind album x and artist p changes
        [play(2, "t3", "C", None)],  # no play gives album y any longer
        [play(3, "t1", "A2", "x", ("q",)), play(0, "t1", "A", "x", ("q",))],  # nor the pair of t1 and p
        [],
        [play(2, "t3", "C3", "y", ("p",))],  # y and p come back
    ]
    stores = {kind: Store(spark, os.path.join(scratch, kind)) for kind in ("incremental", "whole")}
    for store in stores.values():
        initialise_staging(store, schemas.empty_table(spark, "staged_plays"))
    for number, items in enumerate(days, 1):
        for kind, store in stores.items():
            runs.ingest_play_pages(spark, store, landed(spark, number, items))
            if kind == "whole":
                store.append("pending_plays", spark.createDataFrame([(None, None)], schemas.PENDING_PLAYS))
            runs.load_warehouse(spark, store, f"2025-07-{number:02d}T12:00:00Z")
        assert tables(stores["incremental"]) == tables(stores["whole"]), f"day {number}"
    changes = [spark_rows(s.read("load_changes")) for s in stores.values()]
    assert same_rows(*changes) and len(changes[0]) > 0
    before = tables(stores["incremental"])
    runs.load_warehouse(spark, stores["incremental"], "2025-07-06T12:00:00Z")
    assert tables(stores["incremental"]) == before
    assert same_rows(spark_rows(stores["incremental"].read("load_changes")), changes[0])


def test_runs_read_only_the_days_they_need(spark, scratch):
    store = Store(spark, scratch)
    pages = landed(spark, 1, [play(0, "t1", "A")]).unionByName(landed(spark, 2, [play(1, "t2", "B")]))
    pages_of = runs.by_fetch_day(store, "play_pages", pages)
    for number in (1, 2):
        day = pages_of(f"2025-07-{number:02d}")
        assert day.columns == pages.columns and [r.batch_id for r in day.collect()] == [f"batch-{number}"]
        assert all(f"fetch_day=2025-07-{number:02d}" in name for name in day.inputFiles())
    assert pages_of("2025-07-03").isEmpty()
    plays = [(datetime(2025, 7, d, tzinfo=timezone.utc), f"t{d}", None, None, datetime(2025, 7, 9, tzinfo=timezone.utc)) for d in (1, 2, 3)]
    fact = spark.createDataFrame(plays, schemas.FACT_PLAY)
    store.append("fact_play", fact)
    found = store.read_dates("fact_play", touched_dates(fact.where("track_id <> 't2'")))
    assert {r.track_id for r in found.collect()} == {"t1", "t3"}
    assert not any("2025-07-02" in name for name in found.inputFiles())


def test_a_replayed_page_does_not_replace_a_later_delivery_in_a_seeded_table(spark, scratch):
    store = Store(spark, scratch)
    seed = [(f"b{d}", datetime(2025, 6, d), datetime(2025, 6, d), f"t{d}", None, None, json.dumps(play(0, f"t{d}", "A"))) for d in (1, 2)]
    initialise_staging(store, spark.createDataFrame(seed, schemas.STAGED_PLAYS))
    for number, name in ((2, "new"), (1, "old")):
        runs.ingest_play_pages(spark, store, landed(spark, number, [play(0, "t9", name)]))
    staged = store.read("staged_plays").where("track_id = 't9'").collect()
    assert [json.loads(r.payload_json)["track"]["name"] for r in staged] == ["new"]


def test_a_load_of_one_play_starts_few_spark_jobs(spark, scratch):
    """Most of a small load's time is the fixed cost of its jobs, and a history has a load for every day."""
    store = Store(spark, scratch)
    initialise_staging(store, schemas.empty_table(spark, "staged_plays"))
    for number in (1, 2):
        runs.ingest_play_pages(spark, store, landed(spark, number, [play(number, f"t{number}", "A", "x", ("p",))]))
        spark.sparkContext.setJobGroup(f"{scratch}-{number}", "load")
        runs.load_warehouse(spark, store, f"2025-07-{number:02d}T12:00:00Z")
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    jobs_started = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"{scratch}-2"))
    assert 0 < jobs_started <= 75


def test_load_changes_equal_a_day_by_day_simulation(spark, folder):
    got = [(r[0], *r[1:]) for r in spark_rows(jobs.load_changes(spark, folder))]
    want = [(date(1970, 1, 1) + timedelta(days=r[0]), *r[1:]) for r in brute.load_changes(folder)]
    assert same_rows(got, want)


def test_empty_staging_loads_into_empty_tables(spark, scratch):
    schemas.empty_table(spark, "staged_plays").write.parquet(f"{scratch}/staged_plays.parquet")
    assert same_rows(spark_rows(jobs.load_warehouse(spark, scratch)), [(name, 0) for name in schemas.WAREHOUSE_TABLES])


@pytest.mark.parametrize("table", ["dim_artist", "staged_plays"])
@pytest.mark.parametrize("step", ["writing the new version", "before the copy", "during the copy", "before the mark"])
def test_a_swap_killed_at_any_step_loses_no_row(spark, scratch, monkeypatch, table, step):
    store = Store(spark, scratch)
    dated = table == "staged_plays"
    old, new = (spark.createDataFrame([(f"{v}{i}", date(2025, 1, i)) for i in (1, 2)], "v string, play_date_utc date") for v in "ab")

    def write(df):
        store.replace_dates(table, df) if dated else store.publish(table, df)

    write(old)
    copy = os.path.join(scratch, "_next", table)
    with monkeypatch.context() as patch:
        patch.setattr(Store, "_swap", lambda *_: None)  # the job dies when the new version is complete
        write(new)
    if step == "writing the new version":
        os.remove(os.path.join(copy, "_SUCCESS"))
    elif step == "during the copy":
        for root, _, files in os.walk(os.path.join(scratch, table)):
            for name in files:
                os.remove(os.path.join(root, name))
    elif step == "before the mark":
        with monkeypatch.context() as patch:
            patch.setattr(Store, "recover", lambda *_: None)
            Store(spark, scratch)._swap(table)
        os.remove(os.path.join(copy, "_swapped"))
    later = Store(spark, scratch)
    assert later.exists(table)
    found = {r.v for r in spark.read.parquet(later.path(table)).collect()}
    assert found == ({"a1", "a2"} if step == "writing the new version" else {"b1", "b2"})


def test_unreadable_responses(spark, folder):
    assert same_rows(spark_rows(jobs.unreadable_pages(spark, folder)), list(brute.unreadable(folder)))


def test_odd_bodies(spark):
    from encore.sources.landed import unreadable

    bodies = {  # made-up response bodies
        "": True, "{}": True, ' {"a": [1, {"b": null}]}\n': True, '{"a": 1, "a": 2}': True,
        " ": False, "[]": False, "null": False, '"x"': False, "<html></html>": False, '{"a": 1': False, '{"a": 1} {"b": 2}': False,
        '{"a": 1}, {"b": 2}': False, '{"a": 1}] x': False, '{"a": 1}} x': False, "{'a': 1}": False, '{"a": tru}': False,
    }
    rows = [(str(i), datetime(2025, 1, 1), i, None, 200, body) for i, body in enumerate(bodies)]
    found = {r.page_no for r in unreadable(spark.createDataFrame(rows, schemas.LANDED_PAGE)).collect()}
    assert found == {i for i, readable in enumerate(bodies.values()) if not readable}


def test_ingests_stop_before_writing_what_they_cannot_read(spark, scratch):
    store = Store(spark, scratch)
    for ingest in (runs.ingest_play_pages, runs.ingest_top_track_pages):
        with pytest.raises(quality.ValidationError, match="unreadable"):
            ingest(spark, store, landed(spark, 1, "<html>busy</html>"))
    assert not store.exists("staged_plays") and not store.exists("top_track_snapshots")


def test_top_artist_snapshots_equal_a_plain_version(spark, folder):
    got = [(*r[:5], json.dumps(json.loads(r[5]), sort_keys=True)) for r in spark_rows(jobs.top_artist_snapshots(spark, folder))]
    assert same_rows(got, [(*r[:5], json.dumps(r[5], sort_keys=True)) for r in brute.artist_rows(folder)])


def test_recovered_plays_equal_a_plain_version_and_come_once(spark, folder, scratch):
    got = [(*r[:6], json.dumps(json.loads(r[6]), sort_keys=True)) for r in spark_rows(jobs.recover_rejected_plays(spark, folder))]
    want = [(v["batch_id"], v["ingested_at"], *k, v["context_type"], v["context_uri"], json.dumps(v["payload"], sort_keys=True))
            for k, v in brute.recovered(folder).items()]
    assert same_rows(got, want)


def test_recovery_quarantines_failing_items_and_a_rerun_adds_nothing(spark, scratch):
    store = Store(spark, scratch)
    initialise_staging(store, schemas.empty_table(spark, "staged_plays"))
    pages = landed(spark, 1, [play(0, "t1", "A"), None, play(1, "t2", "B")])
    runs.ingest_play_pages(spark, store, pages)
    assert store.read("staged_plays").count() == 0
    assert runs.recover_rejected_plays(spark, store, pages).count() == 2
    before = spark_rows(store.read("staged_plays"))
    assert runs.recover_rejected_plays(spark, store, pages).count() == 0
    assert same_rows(spark_rows(store.read("staged_plays")), before) and len(before) == 2
    assert [tuple(r) for r in store.read("quarantined_items").collect()] == [("batch-1", 0, 1, "null_item", None)]
    runs.load_warehouse(spark, store, "2025-07-02T00:00:00Z")
    assert store.read("fact_play").where(F.col("track_id").isin("t1", "t2")).count() == 2
