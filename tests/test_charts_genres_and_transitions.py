"""Reports over charts, states, genres and track order against plain Python over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from encore import jobs
from encore.plans import regional
from tests import brute
from tests.compare import same_rows, spark_rows

EPOCH = date(1970, 1, 1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def warehouse(folder):
    """Rows of the warehouse that staging gives, and every play with its context."""
    rows = brute.warehouse_rows(brute.initial_staging(folder))
    artists = defaultdict(set)
    for table, track, artist, *_ in rows:
        if table == "bridge_track_artist":
            artists[track].add(artist)
    return rows, artists, brute.payload_fact(folder)


def test_plays_by_genre(spark, folder, warehouse):
    _, artists, fact = warehouse
    latest = {}
    for batch, at, time_range, rank, artist, item in brute.artist_rows(folder):
        latest[artist] = max(latest.get(artist, ((),)), ((at, batch, time_range, rank), item), key=lambda x: x[0])
    genres = {a: {g for g in item.get("genres") or [] if g is not None} for a, (_, item) in latest.items()}
    plays, liked = Counter(), defaultdict(set)
    for _, track in fact:
        found = {g for a in artists[track] for g in genres.get(a, ())}
        plays.update(found or [None])
        for a in artists[track]:
            for g in genres.get(a, ()):
                liked[g].add(a)
    assert same_rows(spark_rows(jobs.plays_by_genre(spark, folder)), [(g, n, len(liked[g])) for g, n in plays.items()])


def test_track_transitions(spark, folder, warehouse):
    plays = sorted(warehouse[2])
    pairs = Counter((a[1], b[1]) for a, b in zip(plays, plays[1:], strict=False) if b[0] - a[0] <= 30 * 60 * 1_000_000)
    starts = Counter()
    for (a, _), n in pairs.items():
        starts[a] += n
    assert same_rows(spark_rows(jobs.track_transitions(spark, folder)), [(a, b, n, round(n / starts[a], 9)) for (a, b), n in pairs.items()])


def test_heard_before_charts(spark, folder, warehouse):
    rows, _, fact = warehouse
    first, charted = {}, {}
    for at, track in sorted(fact, reverse=True):
        first[track] = at
    for r in brute.load(folder, "regional_charts"):
        key = (r["track_id"], r["state"])
        charted[key] = min(charted.get(key, r["chart_date"]), r["chart_date"])
    want = [
        (track, state, rows["dim_track", track, None, None, None][0], first[track], day,
         (day - EPOCH - timedelta(days=brute.utc_day(first[track]))).days)
        for (track, state), day in charted.items() if track in first
    ]
    assert same_rows(spark_rows(jobs.heard_before_charts(spark, folder)), want)


def test_dashboard_totals(spark, folder, warehouse):
    rows, artists, fact = warehouse
    states = {(r["played_at"], r["track_id"]): r["state"] for r in brute.load(folder, "play_states")}
    cells = defaultdict(lambda: [0, set(), set(), 0])
    for key, (context, _, _) in fact.items():
        month = (EPOCH + timedelta(days=brute.utc_day(key[0]))).replace(day=1)
        for kept in range(8):
            flags = [bool(kept & bit) for bit in (4, 2, 1)]
            values = [v if flag else None for v, flag in zip((month, states.get(key), context), flags, strict=True)]
            cell = cells[*flags, *values]
            cell[0] += 1
            cell[1].add(key[1])
            cell[2] |= artists[key[1]]
            cell[3] += rows["dim_track", key[1], None, None, None][2] or 0
    want = [(*k, n, len(tracks), len(liked), ms) for k, (n, tracks, liked, ms) in cells.items()]
    assert same_rows(spark_rows(jobs.dashboard_totals(spark, folder)), want)


def test_artist_state_heatmap(spark, folder, warehouse):
    _, artists, fact = warehouse
    states = {(r["played_at"], r["track_id"]): r["state"] for r in brute.load(folder, "play_states")}
    cells = Counter((a, states.get(key)) for key in fact for a in artists[key[1]])
    of_artist, in_state = Counter(), Counter()
    for (a, s), n in cells.items():
        of_artist[a] += n
        in_state[s] += n
    found = {(r.artist_id, r.state): r for r in jobs.artist_state_heatmap(spark, folder).collect()}
    assert {k: r.plays for k, r in found.items()} == dict(cells)
    for (a, s), r in found.items():
        expected = of_artist[a] * in_state[s] / cells.total()
        assert math.isclose(r.expected_plays, expected) and math.isclose(r.heat, math.log2((r.plays + 0.5) / (expected + 0.5)), abs_tol=1e-9)


def test_depth_weights_equal_overlap_counted_depth_by_depth():
    own, other, p = list("abcdefgh"), list("badxyzhq"), 0.9
    overlap = [len(set(own[:d]) & set(other[:d])) / d for d in range(1, 9)]
    want = sum(p ** (d - 1) * x for d, x in enumerate(overlap, 1)) / sum(p ** (d - 1) for d in range(1, 9))
    weights = regional.depth_weights(8, p)
    got = sum(weights[max(own.index(t), other.index(t))] for t in set(own) & set(other))
    assert math.isclose(got, want) and math.isclose(sum(weights), 1)


def test_regional_trends_compare_whole_lists(spark, folder, warehouse):
    own, scores = defaultdict(Counter), defaultdict(Counter)
    for at, track in warehouse[2]:
        own[(EPOCH + timedelta(days=brute.utc_day(at))).replace(day=1)][track] += 1
    for r in brute.load(folder, "regional_charts"):
        scores[r["chart_date"].replace(day=1), r["state"]][r["track_id"]] += max(0, 21 - r["rank"])

    def top(scored):
        return [t for t, _ in sorted(scored.items(), key=lambda x: (-x[1], x[0]))[:20]]

    weights, want = regional.depth_weights(20, 0.9), []
    for (month, state), scored in scores.items():
        if month in own:
            a, b = top(own[month]), top(scored)
            shared = {t: max(a.index(t), b.index(t)) for t in set(a) & set(b)}
            best = min(shared, key=lambda t: (shared[t], t), default=None)
            want.append((month, state, round(sum((weights[r] for r in shared.values()), 0.0), 9), len(shared), best))
    assert same_rows(spark_rows(jobs.regional_trend_comparison(spark, folder)), want)


def test_artist_affinity_is_a_smoothed_share(spark, folder):
    rows = jobs.artist_affinity(spark, folder).collect()
    assert rows and all(0 < r.probability < 1 for r in rows)
    charts, held = defaultdict(set), defaultdict(set)
    for r in brute.load(folder, "regional_charts"):
        charts[r["state"]].add((r["place_id"], r["chart_date"]))
        for a in r["artist_ids"]:
            held[a, r["state"]].add((r["place_id"], r["chart_date"]))
    every = sum(map(len, charts.values()))
    for r in rows:
        overall = (sum(len(held[r.artist_id, s]) for s in charts) + 1) / (every + 2)
        assert (r.charts, r.charts_with_artist) == (len(charts[r.state]), len(held[r.artist_id, r.state]))
        assert math.isclose(r.probability, (r.charts_with_artist + 20 * overall) / (r.charts + 20))
    assert len(rows) == len({r.artist_id for r in rows}) * len(charts)
