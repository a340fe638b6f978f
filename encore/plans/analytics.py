"""Questions answered on the warehouse: rankings, daily and monthly listening, contexts, albums.

Plays are counted per `track_id` before joining dimensions ("aggregate before join"): the fact, the
only table that grows with listening, is reduced by a partial aggregation to one row per track, and
the join then runs on tables that are both hash-partitioned by `track_id`. Names are attached after
that, so tracks or artists sharing a name merge exactly as the questions require.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.time import iso_weekday, utc_date, utc_hour, utc_month, zoned_date
from encore.operators.merge import latest_per_key
from encore.operators.ranking import global_rank, top_per_group
from encore.plans.warehouse import Warehouse


def plays_per_track(fact: DataFrame) -> DataFrame:
    """track_id, total_plays, last_played_at."""
    return fact.groupBy("track_id").agg(
        F.count("*").alias("total_plays"), F.max("played_at").alias("last_played_at")
    )


def credited_plays(w: Warehouse) -> DataFrame:
    """Plays credited to artists: every artist linked to a track gets each of its plays.

    Columns: artist_id, artist_name, track_id, artist_order, total_plays (plays of that track).
    """
    per_track = w.fact_play.groupBy("track_id").agg(F.count("*").alias("total_plays"))
    return per_track.join(w.bridge_track_artist, "track_id").join(w.dim_artist, "artist_id").select(
        "artist_id", "artist_name", "track_id", "artist_order", "total_plays"
    )


def track_name_totals(w: Warehouse) -> DataFrame:
    """Plays and latest play per exact track name (ids sharing a name merge)."""
    return (
        plays_per_track(w.fact_play)
        .join(w.dim_track.select("track_id", "track_name"), "track_id")
        .groupBy("track_name")
        .agg(F.sum("total_plays").cast("bigint").alias("total_plays"), F.max("last_played_at").alias("last_played_at"))
    )


def artist_name_totals(w: Warehouse) -> DataFrame:
    """Credited plays per exact artist name (ids sharing a name merge)."""
    return (
        credited_plays(w).groupBy("artist_name").agg(F.sum("total_plays").cast("bigint").alias("total_plays"))
    )


def top_track_names(w: Warehouse, n: int = 20) -> DataFrame:
    """The n most-played track names; ties by name (code-point order)."""
    per_track = w.fact_play.groupBy("track_id").agg(F.count("*").alias("plays"))
    return top_names_from_counts(per_track, w.dim_track, n)


def top_names_from_counts(per_track: DataFrame, dim_track: DataFrame, n: int = 20) -> DataFrame:
    """Top n track names from play counts per track id (`track_id`, `plays`)."""
    return (
        per_track.join(dim_track.select("track_id", "track_name"), "track_id")
        .groupBy("track_name")
        .agg(F.sum("plays").cast("bigint").alias("total_plays"))
        .orderBy(F.desc("total_plays"), F.asc("track_name"))
        .limit(n)
    )


def top_artist_names(w: Warehouse, n: int = 10) -> DataFrame:
    """The n most-credited artist names; ties by name."""
    return artist_name_totals(w).orderBy(F.desc("total_plays"), F.asc("artist_name")).limit(n)


def plays_per_day(fact: DataFrame, tz: str | None = None) -> DataFrame:
    """Plays per calendar day (UTC, or the named zone), newest first; empty days absent."""
    day = utc_date("played_at") if tz is None else zoned_date("played_at", tz)
    return (
        fact.groupBy(day.alias("play_date"))
        .agg(F.count("*").alias("total_plays"))
        .orderBy(F.desc("play_date"))
    )


def track_preferences(w: Warehouse) -> DataFrame:
    """Per played track id: name, total plays and most recent play, by plays then recency."""
    return (
        plays_per_track(w.fact_play)
        .join(w.dim_track.select("track_id", "track_name"), "track_id")
        .select("track_id", "track_name", "total_plays", "last_played_at")
        .orderBy(F.desc("total_plays"), F.desc("last_played_at"), F.asc("track_id"))
    )


def personal_ranking(w: Warehouse) -> DataFrame:
    """Every played track id ranked 1..n by plays, then recency, then id."""
    prefs = (
        plays_per_track(w.fact_play)
        .join(w.dim_track.select("track_id", "track_name"), "track_id")
        .select("track_id", "track_name", "total_plays", "last_played_at")
    )
    order = [F.desc("total_plays"), F.desc("last_played_at"), F.asc("track_id")]
    return global_rank(prefs, order, "personal_rank")


def artist_ranking(w: Warehouse) -> DataFrame:
    """Every credited artist name ranked 1..n by credited plays, then name."""
    return global_rank(artist_name_totals(w), [F.desc("total_plays"), F.asc("artist_name")], "artist_rank")


def personal_ranking_by_name(w: Warehouse) -> DataFrame:
    """Track names ranked by plays, then latest play, then name; recency orders but is not output."""
    order = [F.desc("total_plays"), F.desc("last_played_at"), F.asc("track_name")]
    return global_rank(track_name_totals(w), order, "personal_rank").select(
        "track_name", "total_plays", "personal_rank"
    )


def album_plays(w: Warehouse) -> DataFrame:
    """Plays and played tracks per album, through each played track's album."""
    per_track = w.fact_play.groupBy("track_id").agg(F.count("*").alias("plays"))
    return (
        per_track.join(w.dim_track.select("track_id", "album_id"), "track_id")
        .where(F.col("album_id").isNotNull())
        .groupBy("album_id")
        .agg(F.sum("plays").cast("bigint").alias("total_plays"), F.count("*").alias("distinct_tracks"))
        .join(w.dim_album.select("album_id", "album_name", "release_date"), "album_id")
        .select("album_id", "album_name", "release_date", "total_plays", "distinct_tracks")
    )


def album_completion(w: Warehouse, totals: DataFrame) -> DataFrame:
    """How much of each album the listener has played.

    Per album of the dimension: its track count from the latest payload (`totals`, see
    `warehouse.album_track_totals`), the number of its tracks (by each track's current album) with
    at least one play, and their ratio (null when the track count is unknown or zero).
    """
    played = (
        w.fact_play.select("track_id")
        .distinct()
        .join(w.dim_track.select("track_id", "album_id"), "track_id")
        .groupBy("album_id")
        .agg(F.count("*").alias("played_tracks"))
    )
    out = (
        w.dim_album.select("album_id", "album_name")
        .join(totals, "album_id", "left")
        .join(played, "album_id", "left")
        .withColumn("played_tracks", F.coalesce("played_tracks", F.lit(0)).cast("bigint"))
    )
    return out.select(
        "album_id",
        "album_name",
        "total_tracks",
        "played_tracks",
        F.when(F.col("total_tracks") > 0, F.col("played_tracks") / F.col("total_tracks")).cast("double")
        .alias("completion"),
    )


def artist_discoveries(w: Warehouse) -> DataFrame:
    """Per UTC month: artists with credited plays, artists heard for the first time, and their plays.

    An artist (by id) is discovered in the month of its first credited play; plays are credited as
    in the artist ranking (every linked artist gets each play of a track).
    """
    per_track = w.fact_play.groupBy(utc_month("played_at").alias("month"), "track_id").agg(
        F.count("*").alias("plays")
    )
    per_artist = (
        per_track.join(w.bridge_track_artist.select("track_id", "artist_id"), "track_id")
        .groupBy("artist_id", "month")
        .agg(F.sum("plays").alias("plays"))
    )
    first = per_artist.groupBy("artist_id").agg(F.min("month").alias("first_month"))
    flagged = per_artist.join(first, "artist_id").withColumn("is_new", F.col("month") == F.col("first_month"))
    return flagged.groupBy("month").agg(
        F.count("*").alias("active_artists"),
        F.count_if("is_new").alias("new_artists"),
        F.sum(F.when(F.col("is_new"), F.col("plays")).otherwise(0)).cast("bigint").alias("plays_of_new"),
    )


def artist_first_plays(w: Warehouse) -> DataFrame:
    """Per artist name and UTC month with credited plays: plays that month and up to its end, and the first play."""
    per_track = w.fact_play.groupBy("track_id", utc_month("played_at").alias("month")).agg(
        F.count("*").alias("plays"), F.min("played_at").alias("first")
    )
    credits = w.bridge_track_artist.select("track_id", "artist_id").join(w.dim_artist.select("artist_id", "artist_name"), "artist_id")
    monthly = (
        per_track.join(credits, "track_id")
        .groupBy("artist_name", "month")
        .agg(F.sum("plays").alias("total_plays"), F.min("first").alias("first"))
    )
    # At most one row per calendar month of the history in each window.
    so_far = Window.partitionBy("artist_name").orderBy("month")
    return monthly.select(
        "artist_name",
        F.first("first").over(so_far).alias("first_played_at"),
        "month",
        "total_plays",
        F.sum("total_plays").over(so_far).alias("plays_to_date"),
    )


def plays_by_context(fact: DataFrame) -> DataFrame:
    """Plays per context type (null is its own group) and distinct non-null context uris."""
    return fact.groupBy("context_type").agg(
        F.count("*").alias("total_plays"), F.count_distinct("context_uri").alias("distinct_contexts")
    )


def top_contexts(fact: DataFrame, n: int = 10) -> DataFrame:
    """The n context uris most played from, with their (least) type."""
    return (
        fact.where(F.col("context_uri").isNotNull())
        .groupBy("context_uri")
        .agg(F.min("context_type").alias("context_type"), F.count("*").alias("total_plays"))
        .orderBy(F.desc("total_plays"), F.asc("context_uri"))
        .limit(n)
    )


def explicit_share_per_month(w: Warehouse) -> DataFrame:
    """Per UTC month: plays, explicit plays, plays of unknown explicitness and the explicit share."""
    per = (
        w.fact_play.groupBy(utc_month("played_at").alias("month"), "track_id")
        .agg(F.count("*").alias("plays"))
        .join(w.dim_track.select("track_id", "explicit"), "track_id", "left")
    )
    out = per.groupBy("month").agg(
        F.sum("plays").cast("bigint").alias("total_plays"),
        F.sum(F.when(F.col("explicit"), F.col("plays")).otherwise(0)).cast("bigint").alias("explicit_plays"),
        F.sum(F.when(F.col("explicit").isNull(), F.col("plays")).otherwise(0)).cast("bigint").alias("unknown_plays"),
    )
    known = F.col("total_plays") - F.col("unknown_plays")
    return out.withColumn(
        "explicit_share", F.when(known > 0, F.col("explicit_plays") / known).cast("double")
    )


def listening_minutes_per_day(w: Warehouse) -> DataFrame:
    """Per UTC day: plays, summed track duration (null counts 0) and plays of unknown duration."""
    per = (
        w.fact_play.groupBy(utc_date("played_at").alias("play_date"), "track_id")
        .agg(F.count("*").alias("plays"))
        .join(w.dim_track.select("track_id", "duration_ms"), "track_id", "left")
    )
    return per.groupBy("play_date").agg(
        F.sum("plays").cast("bigint").alias("total_plays"),
        F.sum(F.coalesce(F.col("duration_ms").cast("bigint"), F.lit(0)) * F.col("plays")).cast("bigint")
        .alias("listened_ms"),
        F.sum(F.when(F.col("duration_ms").isNull(), F.col("plays")).otherwise(0)).cast("bigint")
        .alias("unknown_duration_plays"),
    )


def plays_per_hour(fact: DataFrame) -> DataFrame:
    """Listening clock: plays per UTC ISO weekday (1 = Monday) and hour of day."""
    return fact.groupBy(
        iso_weekday(utc_date("played_at")).alias("weekday"), utc_hour("played_at").alias("hour")
    ).agg(F.count("*").alias("total_plays"))


def monthly_top_tracks(w: Warehouse, k: int = 5) -> DataFrame:
    """The k most-played track ids per UTC month, ties by id."""
    per = w.fact_play.groupBy(utc_month("played_at").alias("month"), "track_id").agg(
        F.count("*").alias("total_plays")
    )
    top = top_per_group(per, ["month"], [F.desc("total_plays"), F.asc("track_id")], k)
    return top.join(w.dim_track.select("track_id", "track_name"), "track_id", "left").select(
        "month", F.col("rank").cast("int"), "track_id", "track_name", "total_plays"
    )


def monthly_artist_totals(w: Warehouse) -> DataFrame:
    """Credited plays per UTC month and exact artist name."""
    per_track = w.fact_play.groupBy(utc_month("played_at").alias("month"), "track_id").agg(
        F.count("*").alias("plays")
    )
    return (
        per_track.join(w.bridge_track_artist, "track_id")
        .join(w.dim_artist, "artist_id")
        .groupBy("month", "artist_name")
        .agg(F.sum("plays").cast("bigint").alias("total_plays"))
    )


def monthly_top_artists(w: Warehouse, k: int = 5) -> DataFrame:
    """The k most-credited artist names per UTC month, ties by name."""
    top = top_per_group(monthly_artist_totals(w), ["month"], [F.desc("total_plays"), F.asc("artist_name")], k)
    return top.select("month", F.col("rank").cast("int"), "artist_name", "total_plays")


def artist_rank_changes(w: Warehouse) -> DataFrame:
    """Every artist name's rank per month and its rank in the calendar month before."""
    order = [F.desc("total_plays"), F.asc("artist_name")]
    ranked = global_rank(monthly_artist_totals(w), order, "artist_rank", groups=["month"])
    prev = ranked.select(
        F.add_months("month", 1).alias("month"), "artist_name", F.col("artist_rank").alias("previous_rank")
    )
    return ranked.join(prev, ["month", "artist_name"], "left").select(
        "month", "artist_name", "total_plays", "artist_rank", "previous_rank"
    )


def plays_by_genre(w: Warehouse, artist_snapshots: DataFrame) -> DataFrame:
    """Plays per genre, and the artists who bring it; plays without a genre count in one row whose genre is null.

    An artist's genres are those of the latest snapshot row. A play counts once for each distinct genre of
    its track's artists.
    """
    latest = latest_per_key(
        artist_snapshots, ["artist_id"], F.struct("ingested_at", "batch_id", "time_range", "rank"), ["payload_json"]
    )
    genres = F.from_json("payload_json", "struct<genres: array<string>>")["genres"]
    genres = latest.select("artist_id", F.explode(F.array_distinct(genres)).alias("genre")).where("genre is not null")
    per_track = w.fact_play.groupBy("track_id").agg(F.count("*").alias("plays"))
    linked = per_track.join(w.bridge_track_artist.select("track_id", "artist_id"), "track_id").join(genres, "artist_id")
    tracks = linked.groupBy("genre", "track_id").agg(F.first("plays").alias("plays"))
    plays = tracks.groupBy("genre").agg(F.sum("plays").alias("total_plays"))
    artists = linked.groupBy("genre").agg(F.count_distinct("artist_id").alias("artists"))
    without = per_track.join(tracks, "track_id", "left_anti").agg(F.sum("plays").alias("total_plays")).where("total_plays > 0")
    return plays.join(artists, "genre").unionByName(
        without.select(F.lit(None).cast("string").alias("genre"), "total_plays", F.lit(0).cast("bigint").alias("artists"))
    )


def track_discoveries(fact: DataFrame) -> DataFrame:
    """Per UTC month: tracks first played in it, all plays, and plays of those new tracks."""
    per = fact.groupBy("track_id", utc_month("played_at").alias("month")).agg(F.count("*").alias("plays"))
    first = per.groupBy("track_id").agg(F.min("month").alias("first_month"))
    flagged = per.join(first, "track_id").withColumn("is_new", F.col("month") == F.col("first_month"))
    return (
        flagged.groupBy("month")
        .agg(
            F.count_if("is_new").alias("new_tracks"),
            F.sum("plays").cast("bigint").alias("plays"),
            F.sum(F.when(F.col("is_new"), F.col("plays")).otherwise(0)).cast("bigint").alias("plays_of_new"),
        )
        .where(F.col("new_tracks") > 0)
    )


def rolling_7day_plays(fact: DataFrame) -> DataFrame:
    """Plays per UTC date from the first to the last play date (empty days 0) and the trailing 7 days.

    The date spine has one row per calendar day of the history, so the ordered window over it is
    bounded by the length of the history, not by the number of plays.
    """
    daily = fact.groupBy(utc_date("played_at").alias("play_date")).agg(F.count("*").alias("total_plays"))
    spine = daily.agg(F.min("play_date").alias("lo"), F.max("play_date").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("play_date")
    )
    filled = spine.join(daily, "play_date", "left").withColumn(
        "total_plays", F.coalesce("total_plays", F.lit(0)).cast("bigint")
    )
    days = F.unix_date("play_date")
    w7 = Window.orderBy(days).rangeBetween(-6, 0)
    return filled.select("play_date", "total_plays", F.sum("total_plays").over(w7).cast("bigint").alias("plays_7d"))


def shared_track_names(w: Warehouse) -> DataFrame:
    """Track names carried by at least two track ids, with their combined plays."""
    per_track = w.fact_play.groupBy("track_id").agg(F.count("*").alias("plays"))
    return (
        w.dim_track.select("track_id", "track_name")
        .join(per_track, "track_id", "left")
        .groupBy("track_name")
        .agg(F.count("*").alias("track_ids"), F.coalesce(F.sum("plays"), F.lit(0)).cast("bigint").alias("total_plays"))
        .where(F.col("track_ids") >= 2)
    )


def artist_track_counts(w: Warehouse) -> DataFrame:
    """Per artist id: played linked tracks, credited plays and plays where the artist leads."""
    return (
        credited_plays(w)
        .groupBy("artist_id", "artist_name")
        .agg(
            F.count("*").alias("played_tracks"),
            F.sum("total_plays").cast("bigint").alias("total_plays"),
            F.sum(F.when(F.col("artist_order") == 0, F.col("total_plays")).otherwise(0)).cast("bigint")
            .alias("lead_plays"),
        )
    )


def hype_scores(w: Warehouse, half_life_days: float = 14.0, recent_days: int = 30) -> DataFrame:
    """Per played track: a hype score that weighs every play by how recent it is.

    Each play counts 0.5 ** (age / half_life_days), where age is measured in days back from the
    latest play of the whole history, so the score is volume and recency in one number. Also
    reports total plays, plays within the last `recent_days` and a rank by score (then track id).
    """
    end = w.fact_play.agg(F.max("played_at")).scalar()
    age_days = (F.unix_micros(end) - F.unix_micros("played_at")) / F.lit(86_400_000_000.0)
    per = w.fact_play.groupBy("track_id").agg(
        F.count("*").alias("total_plays"),
        F.count_if(age_days < recent_days).alias("recent_plays"),
        F.max("played_at").alias("last_played_at"),
        F.sum(F.pow(F.lit(0.5), age_days / half_life_days)).alias("hype_score"),
    )
    scored = per.join(w.dim_track.select("track_id", "track_name"), "track_id")
    return global_rank(scored, [F.desc("hype_score"), F.asc("track_id")], "hype_rank")


# Reference SQL (DuckDB), appended to `encore.plans.warehouse.WAREHOUSE_SQL`; a query that needs
# more common table expressions continues that list with a leading comma.
TOP_TRACK_NAMES_SQL = """
SELECT t.track_name, count(*) AS total_plays
FROM fact_play f JOIN dim_track t ON f.track_id = t.track_id
GROUP BY t.track_name
ORDER BY total_plays DESC, t.track_name
LIMIT 20
"""

TOP_ARTIST_NAMES_SQL = """
SELECT a.artist_name, count(*) AS total_plays
FROM fact_play f
JOIN bridge_track_artist b ON f.track_id = b.track_id
JOIN dim_artist a ON b.artist_id = a.artist_id
GROUP BY a.artist_name
ORDER BY total_plays DESC, a.artist_name
LIMIT 10
"""

PLAYS_PER_DAY_SQL = """
SELECT CAST(played_at AS DATE) AS play_date, count(*) AS total_plays
FROM fact_play GROUP BY 1 ORDER BY play_date DESC
"""

PLAYS_PER_LOCAL_DAY_SQL = """
SELECT CAST(timezone('America/Sao_Paulo', timezone('UTC', played_at)) AS DATE) AS play_date,
       count(*) AS total_plays
FROM fact_play GROUP BY 1 ORDER BY play_date DESC
"""

TRACK_PREFERENCES_SQL = """
SELECT f.track_id, t.track_name, count(*) AS total_plays, max(f.played_at) AS last_played_at
FROM fact_play f JOIN dim_track t ON f.track_id = t.track_id
GROUP BY f.track_id, t.track_name
ORDER BY total_plays DESC, last_played_at DESC, f.track_id
"""

PERSONAL_RANKING_SQL = """
SELECT *, row_number() OVER (ORDER BY total_plays DESC, last_played_at DESC, track_id) AS personal_rank
FROM (
    SELECT f.track_id, t.track_name, count(*) AS total_plays, max(f.played_at) AS last_played_at
    FROM fact_play f JOIN dim_track t ON f.track_id = t.track_id
    GROUP BY f.track_id, t.track_name
)
"""

ARTIST_RANKING_SQL = """
SELECT *, row_number() OVER (ORDER BY total_plays DESC, artist_name) AS artist_rank
FROM (
    SELECT a.artist_name, count(*) AS total_plays
    FROM fact_play f
    JOIN bridge_track_artist b ON f.track_id = b.track_id
    JOIN dim_artist a ON b.artist_id = a.artist_id
    GROUP BY a.artist_name
)
"""

PERSONAL_RANKING_BY_NAME_SQL = """
SELECT track_name, total_plays,
       row_number() OVER (ORDER BY total_plays DESC, last_played_at DESC, track_name) AS personal_rank
FROM (
    SELECT t.track_name, count(*) AS total_plays, max(f.played_at) AS last_played_at
    FROM fact_play f JOIN dim_track t ON f.track_id = t.track_id
    GROUP BY t.track_name
)
"""

ALBUM_PLAYS_SQL = """
SELECT al.album_id, al.album_name, al.release_date, count(*) AS total_plays,
       count(DISTINCT f.track_id) AS distinct_tracks
FROM fact_play f JOIN dim_track t ON f.track_id = t.track_id JOIN dim_album al ON t.album_id = al.album_id
GROUP BY al.album_id, al.album_name, al.release_date
"""

PLAYS_BY_CONTEXT_SQL = """
SELECT context_type, count(*) AS total_plays, count(DISTINCT context_uri) AS distinct_contexts
FROM fact_play GROUP BY context_type
"""

TOP_CONTEXTS_SQL = """
SELECT context_uri, min(context_type) AS context_type, count(*) AS total_plays
FROM fact_play WHERE context_uri IS NOT NULL
GROUP BY context_uri ORDER BY total_plays DESC, context_uri LIMIT 10
"""

PLAYS_PER_HOUR_SQL = """
SELECT CAST(isodow(played_at) AS INTEGER) AS weekday, CAST(hour(played_at) AS INTEGER) AS hour,
       count(*) AS total_plays
FROM fact_play GROUP BY 1, 2
"""

LISTENING_MINUTES_PER_DAY_SQL = """
SELECT CAST(f.played_at AS DATE) AS play_date, count(*) AS total_plays,
       CAST(sum(coalesce(t.duration_ms, 0)) AS BIGINT) AS listened_ms,
       count(*) FILTER (WHERE t.duration_ms IS NULL) AS unknown_duration_plays
FROM fact_play f LEFT JOIN dim_track t ON f.track_id = t.track_id
GROUP BY 1
"""

EXPLICIT_SHARE_PER_MONTH_SQL = """
SELECT CAST(date_trunc('month', f.played_at) AS DATE) AS month, count(*) AS total_plays,
       count(*) FILTER (WHERE t.explicit) AS explicit_plays,
       count(*) FILTER (WHERE t.explicit IS NULL) AS unknown_plays,
       CASE WHEN count(*) FILTER (WHERE t.explicit IS NOT NULL) > 0
            THEN count(*) FILTER (WHERE t.explicit) / count(*) FILTER (WHERE t.explicit IS NOT NULL) END
            AS explicit_share
FROM fact_play f LEFT JOIN dim_track t ON f.track_id = t.track_id
GROUP BY 1
"""

MONTHLY_TOP_TRACKS_SQL = """
SELECT month, CAST(rank AS INTEGER) AS rank, m.track_id, t.track_name, total_plays
FROM (
    SELECT CAST(date_trunc('month', played_at) AS DATE) AS month, track_id, count(*) AS total_plays,
           row_number() OVER (PARTITION BY date_trunc('month', played_at) ORDER BY count(*) DESC, track_id) AS rank
    FROM fact_play GROUP BY 1, 2, date_trunc('month', played_at)
) m LEFT JOIN dim_track t ON m.track_id = t.track_id
WHERE rank <= 5
"""

TRACK_DISCOVERIES_SQL = """
, firsts AS (
    SELECT track_id, CAST(date_trunc('month', min(played_at)) AS DATE) AS first_month FROM fact_play GROUP BY 1
), monthly AS (
    SELECT CAST(date_trunc('month', f.played_at) AS DATE) AS month, f.track_id, fi.first_month
    FROM fact_play f JOIN firsts fi ON f.track_id = fi.track_id
)
SELECT month, count(DISTINCT track_id) FILTER (WHERE month = first_month) AS new_tracks, count(*) AS plays,
       count(*) FILTER (WHERE month = first_month) AS plays_of_new
FROM monthly GROUP BY month HAVING count(DISTINCT track_id) FILTER (WHERE month = first_month) > 0
"""

ROLLING_7DAY_PLAYS_SQL = """
, daily AS (SELECT CAST(played_at AS DATE) AS play_date, count(*) AS n FROM fact_play GROUP BY 1),
spine AS (
    SELECT CAST(unnest(generate_series(min(play_date), max(play_date), INTERVAL 1 DAY)) AS DATE) AS play_date
    FROM daily
), filled AS (
    SELECT s.play_date, coalesce(d.n, 0) AS total_plays FROM spine s LEFT JOIN daily d ON s.play_date = d.play_date
)
SELECT play_date, total_plays,
       CAST(sum(total_plays) OVER (ORDER BY play_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS plays_7d
FROM filled
"""

ARTIST_TRACK_COUNTS_SQL = """
, per_track AS (SELECT track_id, count(*) AS plays FROM fact_play GROUP BY 1)
SELECT a.artist_id, a.artist_name, count(*) AS played_tracks, CAST(sum(p.plays) AS BIGINT) AS total_plays,
       CAST(coalesce(sum(p.plays) FILTER (WHERE b.artist_order = 0), 0) AS BIGINT) AS lead_plays
FROM per_track p JOIN bridge_track_artist b ON p.track_id = b.track_id JOIN dim_artist a ON b.artist_id = a.artist_id
GROUP BY a.artist_id, a.artist_name
"""

SHARED_TRACK_NAMES_SQL = """
, per_track AS (SELECT track_id, count(*) AS plays FROM fact_play GROUP BY 1)
SELECT t.track_name, count(*) AS track_ids, CAST(coalesce(sum(p.plays), 0) AS BIGINT) AS total_plays
FROM dim_track t LEFT JOIN per_track p ON t.track_id = p.track_id
GROUP BY t.track_name HAVING count(*) >= 2
"""

_MONTHLY_ARTISTS_SQL = """
, monthly_artists AS (
    SELECT CAST(date_trunc('month', f.played_at) AS DATE) AS month, a.artist_name, count(*) AS total_plays
    FROM fact_play f
    JOIN bridge_track_artist b ON f.track_id = b.track_id
    JOIN dim_artist a ON b.artist_id = a.artist_id
    GROUP BY 1, 2
), ranked_artists AS (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY total_plays DESC, artist_name) AS artist_rank
    FROM monthly_artists
)
"""

MONTHLY_TOP_ARTISTS_SQL = _MONTHLY_ARTISTS_SQL + """
SELECT month, CAST(artist_rank AS INTEGER) AS rank, artist_name, total_plays
FROM ranked_artists WHERE artist_rank <= 5
"""

ARTIST_RANK_CHANGES_SQL = _MONTHLY_ARTISTS_SQL + """
SELECT r.month, r.artist_name, r.total_plays, r.artist_rank, p.artist_rank AS previous_rank
FROM ranked_artists r
LEFT JOIN ranked_artists p ON p.artist_name = r.artist_name AND p.month = CAST(r.month - INTERVAL 1 MONTH AS DATE)
"""

ALBUM_COMPLETION_SQL = """
, totals AS (
    SELECT album_id, album_total_tracks AS total_tracks FROM plays WHERE coalesce(album_id, '') <> ''
    QUALIFY row_number() OVER (PARTITION BY album_id ORDER BY played_at DESC, track_id DESC) = 1
), played AS (
    SELECT t.album_id, count(*) AS played_tracks
    FROM (SELECT DISTINCT track_id FROM fact_play) f JOIN dim_track t ON f.track_id = t.track_id
    GROUP BY t.album_id
)
SELECT a.album_id, a.album_name, tt.total_tracks, coalesce(p.played_tracks, 0) AS played_tracks,
       CASE WHEN tt.total_tracks > 0 THEN coalesce(p.played_tracks, 0) / tt.total_tracks END AS completion
FROM dim_album a LEFT JOIN totals tt ON a.album_id = tt.album_id LEFT JOIN played p ON a.album_id = p.album_id
"""

ARTIST_DISCOVERIES_SQL = """
, per_artist AS (
    SELECT b.artist_id, CAST(date_trunc('month', f.played_at) AS DATE) AS month, count(*) AS plays
    FROM fact_play f JOIN bridge_track_artist b ON f.track_id = b.track_id
    GROUP BY 1, 2
), firsts AS (SELECT artist_id, min(month) AS first_month FROM per_artist GROUP BY 1)
SELECT p.month, count(*) AS active_artists, count(*) FILTER (WHERE p.month = f.first_month) AS new_artists,
       CAST(coalesce(sum(p.plays) FILTER (WHERE p.month = f.first_month), 0) AS BIGINT) AS plays_of_new
FROM per_artist p JOIN firsts f ON p.artist_id = f.artist_id
GROUP BY p.month
"""
