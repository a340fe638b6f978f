"""Distributed operators against their single-partition or brute-force definitions, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from encore.operators.components import connected_components, star_edges
from encore.operators.ranking import global_rank, top_per_group
from encore.plans import listening
from tests import brute
from tests.compare import same_rows, spark_rows

UTC = dt.timezone.utc


@settings(max_examples=8, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 5), st.integers(0, 3), st.text("ab", max_size=3)), min_size=0, max_size=60),
    st.integers(1, 9),
)
def test_global_rank_equals_single_partition_row_number(spark, rows, partitions):
    # Ties in the sort keys are broken by a unique id, as the operator requires a total order.
    data = [(i, a, b, c) for i, (a, b, c) in enumerate(rows)]
    df = spark.createDataFrame(data, "id int, a int, b int, c string").repartition(3)
    order = [F.desc("a"), F.asc("c"), F.desc("b"), F.asc("id")]
    got = spark_rows(global_rank(df, order, "rn", partitions).select("id", "rn"))
    want = spark_rows(df.select("id", F.row_number().over(Window.orderBy(*order)).alias("rn")))
    assert same_rows(got, want)


def test_top_per_group_keeps_k_rows_per_group(spark):
    rng = random.Random(3)
    data = [(g, rng.randint(0, 20), f"k{i}") for g in range(4) for i in range(30)]
    df = spark.createDataFrame(data, "g int, v int, k string")
    got = spark_rows(top_per_group(df, ["g"], [F.desc("v"), F.asc("k")], 5).select("g", "k", "rank"))
    want = []
    for g in range(4):
        ranked = sorted((r for r in data if r[0] == g), key=lambda r: (-r[1], r[2]))[:5]
        want += [(g, r[2], i + 1) for i, r in enumerate(ranked)]
    assert same_rows(got, want)


def plays_frame(spark, rows):
    return spark.createDataFrame(
        [(dt.datetime.fromtimestamp(us / 1e6, UTC), t) for us, t in rows], "played_at timestamp, track_id string"
    )


def test_sessions_boundaries_and_equal_instants(spark):
    m = 60 * 1_000_000
    # Made-up plays: exactly 30 minutes continues a session, 30 minutes and a microsecond splits it,
    # equal instants stay together, and sessions cross bucket and day boundaries.
    base = 1_767_225_000_000_000
    rows = [
        (base, "a"), (base, "b"), (base + 30 * m, "a"), (base + 60 * m, "c"), (base + 90 * m + 1, "a"),
        (base + 24 * 60 * m - 1, "x"), (base + 24 * 60 * m + 29 * m, "x"), (base + 24 * 60 * m + 58 * m, "y"),
    ]
    keys = rows
    fact = plays_frame(spark, rows)
    assert same_rows(spark_rows(listening.listening_sessions(fact)), brute.sessions(keys))
    assert same_rows(spark_rows(listening.listening_sessions(fact, buckets=3)), brute.sessions(keys))


def test_balanced_buckets_are_monotone_and_even(spark):
    from encore.operators.sequences import balanced_bucket

    rng = random.Random(5)
    # Made-up bursty history: most plays fall within one hour.
    base = 1_767_225_000_000_000
    times = [base + rng.randint(0, 3_600_000_000) for _ in range(3000)] + [
        base + rng.randint(0, 10**13) for _ in range(300)
    ]
    df = plays_frame(spark, [(t, f"t{i}") for i, t in enumerate(times)])
    rows = df.select("played_at", balanced_bucket(df, "played_at", 10).alias("b")).orderBy("played_at").collect()
    buckets = [r.b for r in rows]
    assert buckets == sorted(buckets)
    sizes = [buckets.count(b) for b in set(buckets)]
    assert len(sizes) >= 8 and max(sizes) < 3300 / 10 * 2


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 400), st.sampled_from("aab")), min_size=1, max_size=80, unique=True))
def test_sessions_streaks_and_gaps_match_brute_force(spark, raw):
    minute = 60 * 1_000_000
    keys = [(1_767_225_000_000_000 + t * 7 * minute, track) for t, track in raw]
    fact = plays_frame(spark, keys)
    assert same_rows(spark_rows(listening.listening_sessions(fact)), brute.sessions(keys))
    assert same_rows(spark_rows(listening.listening_sessions(fact, buckets=5)), brute.sessions(keys))
    assert same_rows(spark_rows(listening.repeat_streaks(fact, buckets=7)), brute.streaks(keys))
    got_gaps = sorted(r[0] for r in spark_rows(listening.play_gaps(fact, buckets=3)))
    assert got_gaps == [round(g, 9) for g in brute.gaps(keys)]


def test_connected_components_on_made_up_graph(spark):
    members = [("t1", "a"), ("t1", "b"), ("t2", "b"), ("t2", "c"), ("t3", "d"), ("t4", "e"), ("t4", "f"),
               ("t5", "f"), ("t5", "g"), ("t6", "c"), ("t6", "h")]
    nodes = sorted({n for _, n in members} | {"z"})
    edges = star_edges(spark.createDataFrame(members, "track string, node string"), "track", "node")
    got = spark_rows(connected_components(spark.createDataFrame([(n,) for n in nodes], "id string"), edges))
    pairs = [(a, b) for t in {t for t, _ in members} for a in [n for tt, n in members if tt == t] for b in
             [n for tt, n in members if tt == t]]
    want = list(brute.components(nodes, pairs).items())
    assert same_rows(got, want)


def test_approximate_top_names(spark):
    from encore.plans import approximate
    from encore.plans.warehouse import Warehouse

    # Made-up history: 40 names with well separated play counts.
    rng = random.Random(11)
    counts = {f"song {i:02d}": 2000 + 400 * i for i in range(40)}
    rows = []
    t = 1_767_225_000_000_000
    for name, c in counts.items():
        for _ in range(c):
            t += rng.randint(1, 10**6)
            rows.append((t, name.replace(" ", "-")))
    fact = plays_frame(spark, rows)
    dim = spark.createDataFrame([(k.replace(" ", "-"), k) for k in counts], "track_id string, track_name string")
    empty = spark.createDataFrame([], "x string")
    w = Warehouse(empty, empty, dim, empty, fact)
    got = spark_rows(approximate.top_track_names(w, 20))
    want = sorted(((k, float(v)) for k, v in counts.items()), key=lambda kv: (-kv[1], kv[0]))[:20]
    assert got == want


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 60), st.integers(0, 60)), max_size=40))
def test_connected_components_on_chains_and_random_edges(spark, extra):
    # Made-up graph: a long chain (the slowest case for plain label propagation) plus random edges.
    chain = [(i, i + 1) for i in range(70, 130)]
    pairs = [(f"n{a:03d}", f"n{b:03d}") for a, b in chain + extra]
    nodes = sorted({n for p in pairs for n in p} | {"n999"})
    edges = spark.createDataFrame(pairs, "src string, dst string")
    got = spark_rows(connected_components(spark.createDataFrame([(n,) for n in nodes], "id string"), edges))
    assert same_rows(got, list(brute.components(nodes, pairs).items()))
