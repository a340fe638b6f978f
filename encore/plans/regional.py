"""The listener's history against the charts of Brazilian towns, and against where the listener was.

A chart is one town's list of one day. Charts are reduced to one row per state and track (or artist) before anything
is joined, so the work after that grows with the catalogue and not with the number of towns and days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.time import utc_date, utc_month
from encore.operators.ranking import top_per_group
from encore.plans.warehouse import Warehouse


def heard_before_charts(w: Warehouse, charts: DataFrame) -> DataFrame:
    """Per played track and state that it charted in: both first dates, and how many days the listener was ahead."""
    first = w.fact_play.groupBy("track_id").agg(F.min("played_at").alias("first_played_at"))
    charted = charts.groupBy("track_id", "state").agg(F.min("chart_date").alias("first_charted_on"))
    return (
        charted.join(first, "track_id")
        .join(w.dim_track.select("track_id", "track_name"), "track_id")
        .select(
            "track_id", "state", "track_name", "first_played_at", "first_charted_on",
            F.date_diff("first_charted_on", utc_date("first_played_at")).alias("lead_days"),
        )
    )


def depth_weights(depth: int, persistence: float) -> list[float]:
    """What two ranked lists gain from a track by the worse of its two ranks; the gains of equal lists add up to 1.

    This is rank-biased overlap: at each depth d the lists are compared by the share of their first d tracks that both
    hold, and depth d counts `persistence` times as much as the depth before it.
    """
    shares = [persistence ** (d - 1) / d for d in range(1, depth + 1)]
    whole = sum(d * s for d, s in enumerate(shares, 1))
    return [sum(shares[rank - 1 :]) / whole for rank in range(1, depth + 1)]


def regional_trends(w: Warehouse, charts: DataFrame, depth: int = 20, persistence: float = 0.9) -> DataFrame:
    """How alike the listener's top tracks and each state's are, month by month.

    The listener's list is by plays. A state's list is by points: a chart gives its first track `depth` points, the next
    one fewer, and so on, as not all towns report plays. `similarity` is 1 for equal lists of full length and 0 for lists without a common track.
    Columns: month, state, similarity, shared_tracks, and the shared track that both rank highest. Months
    without plays give no rows.
    """
    own = w.fact_play.groupBy(utc_month("played_at").alias("month"), "track_id").agg(F.count("*").alias("score"))
    points = F.greatest(F.lit(depth + 1) - F.col("rank"), F.lit(0))
    regional = charts.groupBy(F.trunc("chart_date", "month").alias("month"), "state", "track_id").agg(F.sum(points).alias("score"))
    order = [F.desc("score"), F.asc("track_id")]
    own = top_per_group(own, ["month"], order, depth, "own_rank").drop("score")
    regional = top_per_group(regional, ["month", "state"], order, depth, "state_rank").drop("score")
    shared, worse = F.col("own_rank").isNotNull(), F.greatest("own_rank", "state_rank")
    gain = F.when(shared, F.element_at(F.array(*map(F.lit, depth_weights(depth, persistence))), worse))
    months = own.select("month").distinct()
    return (
        regional.join(months, "month")
        .join(own, ["month", "track_id"], "left")
        .groupBy("month", "state")
        .agg(
            F.coalesce(F.sum(gain), F.lit(0.0)).alias("similarity"),
            F.count("own_rank").alias("shared_tracks"),
            F.min_by("track_id", F.when(shared, F.struct(worse, "track_id"))).alias("highest_shared_track_id"),
        )
    )


def artist_affinity(w: Warehouse, charts: DataFrame, favourites: int = 50, weight: float = 20.0) -> DataFrame:
    """How probable it is that a chart of a state holds each of the listener's favourite artists.

    Few charts say little, so a state's share of charts with the artist is drawn towards the artist's share in all states,
    as if `weight` more charts had been seen; that share itself counts one more chart with and one without the artist. No
    probability is 0 or 1. Every favourite gets a row for every state that has charts.
    """
    plays = w.fact_play.groupBy("track_id").agg(F.count("*").alias("plays"))
    liked = (
        plays.join(w.bridge_track_artist, "track_id")
        .groupBy("artist_id")
        .agg(F.sum("plays").alias("listener_plays"))
        .join(w.dim_artist.select("artist_id", "artist_name"), "artist_id")
        .orderBy(F.desc("listener_plays"), "artist_id")
        .limit(favourites)
    )
    chart = F.struct("place_id", "chart_date")
    states = charts.groupBy("state").agg(F.count_distinct(chart).alias("charts"))
    held = (
        charts.select("state", "place_id", "chart_date", F.explode(F.array_distinct("artist_ids")).alias("artist_id"))
        .join(liked.select("artist_id"), "artist_id", "left_semi")
        .groupBy("artist_id", "state")
        .agg(F.count_distinct(chart).alias("charts_with_artist"))
    )
    # One value that lists the states of the country with their numbers of charts.
    listed = states.agg(F.collect_list(F.struct("state", "charts")).alias("states")).scalar()
    grid = liked.select("*", F.inline(listed)).join(held, ["artist_id", "state"], "left")
    grid = grid.withColumn("charts_with_artist", F.coalesce("charts_with_artist", F.lit(0)).cast("bigint"))
    overall = grid.groupBy("artist_id").agg(
        ((F.sum("charts_with_artist") + 1) / (F.sum("charts") + 2)).alias("_overall")
    )
    probability = (F.col("charts_with_artist") + weight * F.col("_overall")) / (F.col("charts") + weight)
    return grid.join(overall, "artist_id").select(
        "artist_id", "artist_name", "listener_plays", "state", "charts", "charts_with_artist", probability.alias("probability")
    )


def artist_state_heatmap(w: Warehouse, states: DataFrame) -> DataFrame:
    """Credited plays of each artist in each state, against what the artist's and the state's totals would suggest.

    `heat` is the binary logarithm of observed to expected plays, each with half a play added, so 1 means twice as much as expected.
    Plays without a known state count in rows whose state is null; all rows of an artist add up to the credited plays.
    """
    plays = (
        w.fact_play.select("played_at", "track_id")
        .join(states.select("played_at", "track_id", "state"), ["played_at", "track_id"], "left")
        .groupBy("state", "track_id")
        .agg(F.count("*").alias("plays"))
    )
    cells = plays.join(w.bridge_track_artist, "track_id").groupBy("artist_id", "state").agg(F.sum("plays").alias("plays"))
    per_state = cells.groupBy(F.col("state").alias("_state")).agg(F.sum("plays").alias("_in_state"))
    per_artist = cells.groupBy("artist_id").agg(F.sum("plays").alias("_of_artist"))
    everything = cells.agg(F.sum("plays").alias("plays")).scalar()
    expected = F.col("_of_artist") * F.col("_in_state") / everything
    return (
        cells.join(per_artist, "artist_id")
        .join(F.broadcast(per_state), F.col("state").eqNullSafe(F.col("_state")))  # one row per state
        .join(w.dim_artist.select("artist_id", "artist_name"), "artist_id")
        .select(
            "artist_id", "artist_name", "state", "plays", expected.alias("expected_plays"),
            F.log2((F.col("plays") + 0.5) / (expected + 0.5)).alias("heat"),
        )
    )
