"""Golden cases on small hand-built responses: two overlapping batches and every failure rule.

All plays, ids and names below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from encore import runs, schemas
from encore.plans import analytics, ingest, warehouse
from encore.store import Store
from tests.compare import spark_rows

UTC = dt.timezone.utc

B1_ITEMS = [
    '{"played_at":"2026-03-02T01:30:00Z","context":{"type":"playlist","uri":"p:1"},"track":{"id":"t1","name":"Echo","duration_ms":1000,"album":{"id":"al1","name":"First","release_date":"2020-05-17","release_date_precision":"day"},"artists":[{"id":"a1","name":"Ana"},{"id":"a2","name":"Bo"}]}}',
    '{"played_at":"2026-03-01T23:00:00Z","context":null,"track":{"id":"t2","name":"Echo","duration_ms":2000,"album":{"id":"al2","name":"Second","release_date":"1999","release_date_precision":"year"},"artists":[{"id":null,"name":"Ghost"},{"id":"a3","name":"Ana"}]}}',
    '{"played_at":"2026-03-01T12:00:00Z","context":{"type":"album","uri":"x:old"},"track":{"id":"t1","name":"Echo (demo)","artists":[{"id":"a1","name":"Ana"}]}}',
    '{"played_at":"2026-03-01T09:00:00.000-03:00","context":{"type":"album","uri":"x:new"},"track":{"id":"t1","name":"Echo (demo)","artists":[{"id":"a1","name":"Ana"}]}}',
    '{"played_at":"2026-03-01T10:00:00Z","extra":"canção","track":{"id":"t3","name":"Solo","artists":[]}}',
    '{"played_at":"2026-03-01T09:00:00Z","track":{"id":null,"name":"Local file","is_local":true}}',
    '{"played_at":"","track":{"id":"t1","name":"Echo"}}',
]
B2_ITEMS = [
    '{"played_at":"2026-03-03T08:00:00Z","track":{"id":"t2","name":"Echo","album":{"id":"al2","name":"Second","release_date":"1999-07","release_date_precision":"month"},"artists":[{"id":"a2","name":"Bob"}]}}',
    '{"played_at":"2026-03-02T01:30:00Z","context":{"type":"playlist","uri":"p:2"},"track":{"id":"t1","name":"Echo","duration_ms":1000,"album":{"id":"al1","name":"First","release_date":"2020-05-17","release_date_precision":"day"},"artists":[{"id":"a1","name":"Ana"},{"id":"a2","name":"Bo"}]}}',
]
T1 = dt.datetime(2026, 3, 2, 6, 0, tzinfo=UTC)
T2 = dt.datetime(2026, 3, 3, 9, 0, tzinfo=UTC)


def page(batch, fetched, items, page_no=0, status=200, time_range=None, body=None):
    data = body if body is not None else '{"items":[' + ",".join(items) + '],"limit":50}'
    return (batch, fetched, page_no, time_range, status, data)


def pages_df(spark, rows):
    return spark.createDataFrame(rows, schemas.LANDED_PAGE)


def us(ts: dt.datetime) -> int:
    return int(ts.timestamp()) * 1_000_000 + ts.microsecond


def utc(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def by_key(df) -> dict:
    """Rows keyed by (played_at as epoch microseconds, track_id); timestamps as microseconds."""
    cols = df.columns
    return {(r[cols.index("played_at")], r[cols.index("track_id")]): dict(zip(cols, r)) for r in spark_rows(df)}


@pytest.fixture()
def store(spark, scratch):
    return Store(spark, os.path.join(scratch, "tables"))


def test_two_overlapping_batches_through_the_jobs(spark, store):
    b1 = pages_df(spark, [page("b1", T1, B1_ITEMS)])
    b2 = pages_df(spark, [page("b2", T2, B2_ITEMS)])

    first = runs.ingest_play_pages(spark, store, b1)
    assert dict(first.rows_processed.collect()) == {"b1": 5}
    runs.load_warehouse(spark, store, "2026-03-02T06:00:00Z")
    second = runs.ingest_play_pages(spark, store, b2)
    assert dict(second.rows_processed.collect()) == {"b2": 2}
    sizes = dict(runs.load_warehouse(spark, store, "2026-03-03T09:00:00Z").collect())
    assert sizes == {"dim_album": 2, "dim_artist": 3, "dim_track": 3, "bridge_track_artist": 4, "fact_play": 5}

    staged = by_key(store.read("staged_plays"))
    assert len(staged) == 5
    assert staged[(us(utc("2026-03-01T12:00:00")), "t1")]["context_uri"] == "x:new"
    late = staged[(us(utc("2026-03-02T01:30:00")), "t1")]
    assert (late["context_uri"], late["batch_id"]) == ("p:2", "b1")
    assert json.loads(staged[(us(utc("2026-03-01T10:00:00")), "t3")]["payload_json"])["extra"] == "canção"

    fact = by_key(store.read("fact_play"))
    assert fact[(us(utc("2026-03-02T01:30:00")), "t1")]["context_uri"] == "p:1"

    w = runs.warehouse_of_store(store)
    tracks = {r.track_id: (r.track_name, r.album_id, r.duration_ms) for r in w.dim_track.collect()}
    assert tracks == {"t1": ("Echo", "al1", 1000), "t2": ("Echo", "al2", None), "t3": ("Solo", None, None)}
    albums = {r.album_id: (r.release_date, r.release_date_precision) for r in w.dim_album.collect()}
    assert albums == {"al1": (dt.date(2020, 5, 17), "day"), "al2": (None, "month")}
    assert {r.artist_id: r.artist_name for r in w.dim_artist.collect()} == {"a1": "Ana", "a2": "Bob", "a3": "Ana"}
    assert sorted(map(tuple, w.bridge_track_artist.collect())) == [
        ("t1", "a1", 0), ("t1", "a2", 1), ("t2", "a2", 0), ("t2", "a3", 1)
    ]
    assert [tuple(r) for r in analytics.top_track_names(w).collect()] == [("Echo", 4), ("Solo", 1)]
    assert [tuple(r) for r in analytics.artist_ranking(w).orderBy("artist_rank").collect()] == [
        ("Ana", 4, 1), ("Bob", 4, 2)
    ]
    daily = [(r.play_date, r.total_plays) for r in analytics.plays_per_day(w.fact_play).collect()]
    assert daily == [(dt.date(2026, 3, 3), 1), (dt.date(2026, 3, 2), 1), (dt.date(2026, 3, 1), 3)]
    local = [(r.play_date, r.total_plays) for r in analytics.plays_per_day(w.fact_play, "America/Sao_Paulo").collect()]
    assert local == [(dt.date(2026, 3, 3), 1), (dt.date(2026, 3, 1), 4)]
    ranked = analytics.personal_ranking(w).orderBy("personal_rank").collect()
    assert [(r.track_id, r.total_plays, r.personal_rank) for r in ranked] == [("t2", 2, 1), ("t1", 2, 2), ("t3", 1, 3)]

    # Replaying both batches and reloading changes nothing.
    runs.ingest_play_pages(spark, store, b1.unionByName(b2))
    runs.load_warehouse(spark, store, "2026-03-04T00:00:00Z")
    assert by_key(store.read("staged_plays")) == staged
    assert store.read("fact_play").count() == 5


# Each defect sits on an otherwise valid play (made up for the test).
BASE = {"played_at": "2026-03-01T10:00:00Z", "track": {"id": "t9", "name": "Ok", "artists": [{"id": "a9", "name": "X"}]}}


def variant(**track_changes):
    item = json.loads(json.dumps(BASE))
    for k, v in track_changes.items():
        if v is ...:
            item["track"].pop(k, None)
        else:
            item["track"][k] = v
    return json.dumps(item)


FAILURES = [
    ("null", "null_item"),
    ('{"played_at":"2026-03-01T10:00:00Z","track":null}', "null_track"),
    ('{"played_at":"nope","track":{"id":"t9","name":"Ok"}}', "bad_played_at"),
    ('{"played_at":"2026-03-01 10:00:00","track":{"id":"t9","name":"Ok"}}', "bad_played_at"),
    (variant(album=None), "null_album"),
    (variant(artists=None), "null_artists"),
    (variant(artists=[None]), "null_artist_entry"),
    (variant(album={"id": "", "name": "A"}), "empty_album_id"),
    (variant(name=...), "missing_name"),
    (variant(album={"id": "al9", "name": None}), "missing_name"),
    (variant(artists=[{"id": "a9"}]), "missing_name"),
    (variant(album={"id": "al9", "name": "A", "release_date": "2021-02-30", "release_date_precision": "day"}),
     "bad_release_date"),
    (variant(album={"id": "al9", "name": "A", "release_date": "", "release_date_precision": "year"}),
     "bad_release_date"),
]
SOUND = [
    variant(album=...),  # album key absent
    variant(artists=[]),
    variant(artists=[{"id": None, "name": None}]),  # artist without id is skipped
    variant(album={"id": "al9", "name": "A", "release_date": "1999", "release_date_precision": "year"}),
    '{"played_at":null,"track":{"id":"t9"}}',  # no played_at: skipped, not a failure
    '{"played_at":"2026-03-01T10:00:00Z","track":{"id":"","name":null}}',  # no id: skipped
]


def test_every_failure_rule(spark):
    rows = [page("bad", T1, [text], page_no=i) for i, (text, _) in enumerate(FAILURES)]
    rows += [page("good", T2, [text], page_no=i) for i, text in enumerate(SOUND)]
    pages = pages_df(spark, rows)
    checked = ingest.checked_items(ingest.play_items(pages))
    got = {(r.batch_id, r.page_no): r.reason for r in ingest.malformed_items(checked).collect()}
    assert got == {("bad", i): reason for i, (_, reason) in enumerate(FAILURES)}
    rejected = ingest.rejected_batches(pages, checked).collect()
    assert [(r.batch_id, r.failed_pages, r.bad_items) for r in rejected] == [("bad", 0, len(FAILURES))]
    kept = ingest.normalize_plays(checked, ingest.rejected_batches(pages, checked))
    assert sorted(r.page_no for r in kept.collect()) == [0, 1, 2, 3]


def test_failed_response_rejects_its_batch_and_empty_pages_give_no_items(spark):
    rows = [
        page("b", T1, B2_ITEMS, page_no=0),
        page("b", T1, [], page_no=1, status=500, body='{"error":{"status":500,"message":"x"}}'),
        page("c", T2, [], page_no=0),
        page("c", T2, [], page_no=1, body='{"items":[],"cursors":null}'),
        page("c", T2, [], page_no=1, body='{"items":[],"cursors":null}'),  # landed twice
    ]
    pages = pages_df(spark, rows)
    checked = ingest.checked_items(ingest.play_items(pages))
    rejected = ingest.rejected_batches(pages, checked)
    assert [(r.batch_id, r.failed_pages, r.bad_items) for r in rejected.collect()] == [("b", 1, 0)]
    assert ingest.normalize_plays(checked, rejected).count() == 0
    accepted = ingest.accepted_batches(pages, rejected)
    report = ingest.upsert_report(spark.createDataFrame([], schemas.STAGED_PLAYS), ingest.normalize_plays(checked, rejected), accepted)
    assert [tuple(r)[2:] for r in report.collect()] == [(0, 0, 0, 0)]


def test_snapshot_append_is_idempotent(spark, store):
    body = '{"items":[{"id":"t1"},{"id":"t2"}]}'
    pages = pages_df(spark, [page("r1", T1, [], time_range="long_term", body=body)])
    runs.ingest_top_track_pages(spark, store, pages)
    runs.ingest_top_track_pages(spark, store, pages)
    assert store.read("top_track_snapshots").count() == 2


def test_load_refuses_malformed_staging_and_publishes_nothing(spark, store):
    bad = spark.createDataFrame(
        [("b", T1, utc("2026-03-01T10:00:00"), "t9", None, None, variant(album=None))], schemas.STAGED_PLAYS
    )
    from encore.store import initialise_staging

    initialise_staging(store, bad)
    with pytest.raises(Exception, match="malformed"):
        runs.load_warehouse(spark, store, "2026-03-02T00:00:00Z")
    assert not store.exists("dim_track") and not store.exists("fact_play")


def test_warehouse_ids_sharing_names_stay_apart_by_id(spark):
    staged = spark.createDataFrame(
        [
            ("b", T1, utc("2026-03-01T10:00:00"), "x1", None, None,
             '{"played_at":"2026-03-01T10:00:00Z","track":{"id":"x1","name":"Same","artists":[{"id":"a","name":"A"},{"id":"a","name":"A "}]}}'),
            ("b", T1, utc("2026-03-01T11:00:00"), "x2", None, None,
             '{"played_at":"2026-03-01T11:00:00Z","track":{"id":"x2","name":"Same","artists":[]}}'),
        ],
        schemas.STAGED_PLAYS,
    )
    w = warehouse.build_warehouse(staged, "2026-03-02T00:00:00Z")
    assert spark_rows(w.bridge_track_artist) == [("x1", "a", 1)]
    assert spark_rows(w.dim_artist.select("artist_id", "artist_name")) == [("a", "A ")]
    assert spark_rows(analytics.top_track_names(w)) == [("Same", 2)]
    assert sorted(spark_rows(analytics.track_preferences(w).select("track_id", "total_plays"))) == [("x1", 1), ("x2", 1)]


def test_upserts_never_delete_pairs_or_dimension_rows(spark, store):
    # A later delivery replaces the payload of the same play with different credits and album.
    first = '{"played_at":"2026-03-01T10:00:00Z","track":{"id":"t1","name":"Echo","album":{"id":"al1","name":"One"},"artists":[{"id":"a1","name":"Ana"}]}}'
    second = '{"played_at":"2026-03-01T10:00:00Z","track":{"id":"t1","name":"Echo","album":{"id":"al2","name":"Two"},"artists":[{"id":"a2","name":"Bo"}]}}'
    runs.ingest_play_pages(spark, store, pages_df(spark, [page("b1", T1, [first])]))
    runs.load_warehouse(spark, store, "2026-03-02T06:00:00Z")
    runs.ingest_play_pages(spark, store, pages_df(spark, [page("b2", T2, [second])]))
    runs.load_warehouse(spark, store, "2026-03-03T09:00:00Z")
    w = runs.warehouse_of_store(store)
    assert sorted(map(tuple, w.bridge_track_artist.collect())) == [("t1", "a1", 0), ("t1", "a2", 0)]
    assert sorted(r.artist_id for r in w.dim_artist.collect()) == ["a1", "a2"]
    assert sorted(r.album_id for r in w.dim_album.collect()) == ["al1", "al2"]
    assert [r.album_id for r in w.dim_track.collect()] == ["al2"]
    seen = {r.artist_id: r.last_seen_at for r in w.dim_artist.collect()}
    assert seen["a1"] < seen["a2"]
