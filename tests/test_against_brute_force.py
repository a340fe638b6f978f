"""Jobs without SQL of their own, checked against the sequential plain-Python versions (tests/brute.py)."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from encore import jobs
from tests import brute
from tests.compare import same_rows, spark_rows

SCALES = ["sf0.001", "sf0.01", "odd"]


def canon(text) -> str | None:
    return json.dumps(json.loads(text) if isinstance(text, str) else text, sort_keys=True)


@pytest.fixture(scope="module", params=SCALES)
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_play_items(spark, folder):
    got = [(b, p, pos, canon(it)) for b, _, p, pos, it in spark_rows(jobs.play_items(spark, folder))]
    want = [(r["batch_id"], r["page_no"], r["position"], canon(r["item"])) for r in brute.play_items(folder)]
    assert same_rows(got, want)


def test_malformed_items(spark, folder):
    got = spark_rows(jobs.malformed_items(spark, folder))
    want = [
        (r["batch_id"], r["page_no"], r["position"], brute.reason(r["item"]))
        for r in brute.play_items(folder)
        if brute.reason(r["item"]) is not None
    ]
    assert same_rows(got, want)


def test_rejected_batches(spark, folder):
    got = spark_rows(jobs.rejected_batches(spark, folder))
    want = [(b, v["fetched_at"], v["failed_pages"], v["bad_items"]) for b, v in brute.rejected(folder).items()]
    assert same_rows(got, want)


def test_normalize_plays(spark, folder):
    got = [r[:7] + (canon(r[7]),) for r in spark_rows(jobs.normalize_plays(spark, folder))]
    want = [
        (r["batch_id"], r["page_no"], r["position"], r["played_at"], r["track_id"], r["context_type"],
         r["context_uri"], canon(r["payload"]))
        for r in brute.deliveries(folder)
    ]
    assert same_rows(got, want)


def test_ingest_recently_played_equals_sequential_upserts(spark, folder):
    got = [r[:6] + (canon(r[6]),) for r in spark_rows(jobs.ingest_recently_played(spark, folder))]
    want = [
        (v["batch_id"], v["ingested_at"], k[0], k[1], v["context_type"], v["context_uri"], canon(v["payload"]))
        for k, v in brute.staging_after_ingest(folder).items()
    ]
    assert same_rows(got, want)


def test_upsert_report(spark, folder):
    got = spark_rows(jobs.upsert_staged_plays(spark, folder))
    want = [(b, *v) for b, v in brute.upsert_report(folder).items()]
    assert same_rows(got, want)


def test_daily_run_equals_day_by_day_simulation(spark, folder):
    got = spark_rows(jobs.daily_run(spark, folder))
    want = [(k[0], k[1], *v) for k, v in brute.daily_fact(folder).items()]
    assert same_rows(got, want)


def test_staging_fact_context_diffs(spark, folder):
    got = spark_rows(jobs.staging_fact_context_diffs(spark, folder))
    staging, fact = brute.staging_after_ingest(folder), brute.daily_fact(folder)
    want = [
        (k[0], k[1], s["context_uri"], fact[k][1], s["context_type"], fact[k][0])
        for k, s in staging.items()
        if k in fact and (s["context_uri"], s["context_type"]) != (fact[k][1], fact[k][0])
    ]
    assert same_rows(got, want)


def test_duplicate_keys_and_delivery_lag(spark, folder):
    dels = brute.deliveries(folder)
    groups: dict[tuple, list] = {}
    for r in dels:
        groups.setdefault((r["batch_id"], r["played_at"], r["track_id"]), []).append(r["context_uri"])
    want = [(*k, len(v), len(set(v)) > 1) for k, v in groups.items() if len(v) > 1]
    assert same_rows(spark_rows(jobs.duplicate_keys(spark, folder)), want)
    lag: dict[str, list] = {}
    for r in dels:
        lag.setdefault(r["batch_id"], []).append(r)
    want_lag = [
        (b, rs[0]["fetched_at"], len(rs), sum(r["played_at"] < r["fetched_at"] - 86_400_000_000 for r in rs),
         min(r["played_at"] for r in rs))
        for b, rs in lag.items()
    ]
    assert same_rows(spark_rows(jobs.delivery_lag(spark, folder)), want_lag)


def test_ingest_top_tracks(spark, folder):
    got = [r[:5] for r in spark_rows(jobs.ingest_top_tracks(spark, folder))]
    assert same_rows(got, brute.top_rows(folder))


def test_top_track_history_and_churn(spark, folder):
    rows = brute.top_rows(folder)
    pages = brute.load(folder, "top_track_pages")
    bad = {p["batch_id"] for p in pages if p["status_code"] != 200}
    runs = sorted({(p["fetched_at"], p["batch_id"]) for p in pages if p["batch_id"] not in bad})
    prev = {b: (runs[i - 1][1] if i else None) for i, (_, b) in enumerate(runs)}
    best: dict[tuple, int] = {}
    for b, _, tr, rank, tid in rows:
        best[(b, tr, tid)] = min(rank, best.get((b, tr, tid), rank))
    fetched = {b: f for f, b in runs}
    want = [(b, fetched[b], tr, tid, r, best.get((prev[b], tr, tid))) for (b, tr, tid), r in best.items()]
    assert same_rows(spark_rows(jobs.top_track_rank_history(spark, folder)), want)
    lists = {}
    for b, _, tr, _, tid in rows:
        lists.setdefault((b, tr), set()).add(tid)
    want_churn = []
    for f, b in runs[1:]:
        for tr in ("short_term", "medium_term", "long_term"):
            cur, old = lists.get((b, tr), set()), lists.get((prev[b], tr), set())
            want_churn.append((b, f, tr, len(cur - old), len(old - cur), len(cur & old)))
    assert same_rows(spark_rows(jobs.top_track_churn(spark, folder)), want_churn)


def test_sessions_streaks_and_gaps(spark, folder):
    keys = list(brute.payload_fact(folder))
    assert same_rows(spark_rows(jobs.listening_sessions(spark, folder)), brute.sessions(keys))
    assert same_rows(spark_rows(jobs.repeat_streaks(spark, folder)), brute.streaks(keys))
    gaps = brute.gaps(keys)
    for q, value in spark_rows(jobs.approx_play_gap_quantiles(spark, folder)):
        ranks = [i + 1 for i, g in enumerate(gaps) if abs(g - value) < 1e-6]
        assert ranks, f"{value} is not a gap"
        assert any(abs(r / len(gaps) - q) <= 0.01 for r in ranks)


def test_artist_components(spark, folder):
    bridge = jobs.bridge_track_artist(spark, folder).collect()
    artists = [r.artist_id for r in jobs.dim_artist(spark, folder).collect()]
    by_track: dict[str, list] = {}
    for r in bridge:
        by_track.setdefault(r.track_id, []).append(r.artist_id)
    pairs = [(a, ids[0]) for ids in by_track.values() for a in ids[1:]]
    comp = brute.components(artists, pairs)
    sizes: dict[str, int] = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    want = [(a, c, sizes[c]) for a, c in comp.items()]
    assert same_rows(spark_rows(jobs.artist_collab_components(spark, folder)), want)


def test_approximate_reports_are_within_bounds(spark, folder):
    staged = spark.read.parquet(os.path.join(folder, "staged_plays.parquet"))
    exact = {
        r[0]: r[1]
        for r in staged.groupBy(F.to_date(F.col("played_at"))).agg(F.count_distinct("track_id")).collect()
    }
    est = dict(jobs.approx_distinct_tracks_per_day(spark, folder).collect())
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    top = spark_rows(jobs.top_tracks(spark, folder))
    approx = dict(spark_rows(jobs.approx_top_tracks(spark, folder)))
    counts = dict(top)
    assert len(approx) == len(top)
    for name, n in approx.items():
        if name in counts:
            assert abs(n - counts[name]) <= 0.01 * counts[name]


def test_dim_track_history(spark, folder):
    assert same_rows(spark_rows(jobs.dim_track_history(spark, folder)), brute.track_history(folder))


def test_null_violations(spark, folder):
    want = []
    for r in brute.play_items(folder):
        item = r["item"]
        if not isinstance(item, dict) or not isinstance(item.get("track"), dict) or not brute.usable(item):
            continue
        t, key = item["track"], (r["batch_id"], r["page_no"], r["position"])
        if t.get("name") is None:
            want.append((*key, "track", None, t["id"]))
        album = t.get("album") if isinstance(t.get("album"), dict) else {}
        if album.get("id") and album.get("name") is None:
            want.append((*key, "album", None, album["id"]))
        for i, a in enumerate(t.get("artists") or []):
            if isinstance(a, dict) and a.get("id") and a.get("name") is None:
                want.append((*key, "artist", i, a["id"]))
    assert same_rows(spark_rows(jobs.null_violations(spark, folder)), want)


def test_approximate_top_names_with_a_small_sample(spark, folder):
    from encore.plans import analytics, approximate

    w = jobs.warehouse_of(spark, folder)
    exact = dict(spark_rows(analytics.track_name_totals(w).select("track_name", "total_plays")))
    top = spark_rows(analytics.top_track_names(w))
    got = spark_rows(approximate.top_track_names(w, 20))
    assert len(got) == len(top)
    nth = top[-1][1]
    for name, est in got:
        assert abs(est - exact[name]) <= 0.01 * exact[name]
    missing = {name for name, _ in top} - {name for name, _ in got}
    for name in missing:
        assert abs(exact[name] - nth) <= 0.01 * nth
