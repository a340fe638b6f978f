"""Staging to the dimensional model: three dimensions, the track-artist bridge and the play fact.

Every staged payload is parsed once (`parse_payloads`) and every table is one set-based branch off that
parse, each shuffling on its own key. Winners are chosen by aggregation (`max_by`) with a total order,
so the hot track's tenth of all plays is collapsed map-side; results do not depend on scan order.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore import schemas
from encore.functions import items as I
from encore.operators.merge import absent_rows, latest_per_key


@dataclass(frozen=True)
class Warehouse:
    """The five warehouse tables as DataFrames."""

    dim_album: DataFrame
    dim_artist: DataFrame
    dim_track: DataFrame
    bridge_track_artist: DataFrame
    fact_play: DataFrame

    def tables(self) -> Mapping[str, DataFrame]:
        return {name: getattr(self, name) for name in schemas.WAREHOUSE_TABLES}


def parse_payloads(staged: DataFrame) -> DataFrame:
    """Staged rows parsed from `payload_json` (not the staging columns), usable plays only.

    Columns: played_at (instant from the payload), track_id, track (typed struct), context_type,
    context_uri, payload_json.
    """
    return plays_from_parsed(I.with_parsed(staged.select("payload_json"), "payload_json", schemas.PLAY_ITEM))


def plays_from_parsed(parsed: DataFrame) -> DataFrame:
    """`parse_payloads` from rows that already carry the typed parse `p` and `payload_json`."""
    return parsed.where(I.is_usable(F.col("p"))).select(
        I.played_at_instant(F.col("p.played_at")).alias("played_at"),
        F.col("p.track.id").alias("track_id"),
        F.col("p.track").alias("track"),
        F.col("p.context.type").alias("context_type"),
        F.col("p.context.uri").alias("context_uri"),
        "payload_json",
    )


def parse_plays(plays: DataFrame) -> DataFrame:
    """Flat view of parsed payloads: play, track, album, artist ids (credit order) and context."""
    return plays.select(
        "played_at",
        "track_id",
        F.col("track.name").alias("track_name"),
        F.col("track.album.id").alias("album_id"),
        F.col("track.album.name").alias("album_name"),
        F.col("track.album.release_date").alias("release_date"),
        F.col("track.album.release_date_precision").alias("release_date_precision"),
        F.coalesce(F.transform("track.artists", lambda a: a["id"]), F.array().cast("array<string>")).alias(
            "artist_ids"
        ),
        "context_type",
        "context_uri",
    )


def _ts(run_ts: datetime | str | Column) -> Column:
    """Load time as a column: an ISO-8601 instant text, a timestamp column or a datetime."""
    if isinstance(run_ts, Column):
        return run_ts.cast("timestamp")
    return F.lit(run_ts).cast("timestamp") if isinstance(run_ts, str) else F.lit(run_ts)


def dim_album(plays: DataFrame, run_ts: datetime | str, order_name: str | None = None) -> DataFrame:
    """One row per album id; the payload with the greatest (played_at, track_id) wins."""
    albums = plays.where(I.non_empty(F.col("track.album.id"))).select(
        F.col("track.album.id").alias("album_id"),
        F.col("track.album.name").alias("album_name"),
        I.release_date(F.col("track.album")).alias("release_date"),
        F.col("track.album.release_date_precision").alias("release_date_precision"),
        F.struct("played_at", "track_id").alias("_order"),
    )
    won = latest_per_key(
        albums, ["album_id"], F.col("_order"), ["album_name", "release_date", "release_date_precision"], order_name
    )
    return won.withColumn("last_seen_at", _ts(run_ts))


TRACK_ATTRIBUTES = ("track_name", "album_id", "duration_ms", "explicit", "track_number", "disc_number", "is_local")


def dim_track(plays: DataFrame, run_ts: datetime | str, order_name: str | None = None) -> DataFrame:
    """One row per track id with the attributes of its latest play; nulls in the winner stay null."""
    flat = plays.select(
        "track_id",
        "played_at",
        F.col("track.name").alias("track_name"),
        F.col("track.album.id").alias("album_id"),
        F.col("track.duration_ms").alias("duration_ms"),
        F.col("track.explicit").alias("explicit"),
        F.col("track.track_number").alias("track_number"),
        F.col("track.disc_number").alias("disc_number"),
        F.col("track.is_local").alias("is_local"),
    )
    order = F.struct("played_at", "track_id") if order_name else F.col("played_at")
    won = latest_per_key(flat, ["track_id"], order, TRACK_ATTRIBUTES, order_name)
    return won.withColumn("last_seen_at", _ts(run_ts))


def album_track_totals(plays: DataFrame) -> DataFrame:
    """Each album's track count (`total_tracks`) as its latest payload states it."""
    albums = plays.where(I.non_empty(F.col("track.album.id"))).select(
        F.col("track.album.id").alias("album_id"),
        F.col("track.album.total_tracks").alias("total_tracks"),
        F.struct("played_at", "track_id").alias("_order"),
    )
    return latest_per_key(albums, ["album_id"], F.col("_order"), ["total_tracks"])


def artist_credits(plays: DataFrame) -> DataFrame:
    """Every credited artist with an id: track, artist, 0-based position (counted before skipping)."""
    return (
        plays.select("played_at", "track_id", F.posexplode("track.artists").alias("position", "artist"))
        .where(F.col("artist").isNotNull() & I.non_empty(F.col("artist.id")))
        .select(
            "played_at",
            "track_id",
            F.col("position").cast("int").alias("position"),
            F.col("artist.id").alias("artist_id"),
            F.col("artist.name").alias("artist_name"),
        )
    )


def dim_artist(credits: DataFrame, run_ts: datetime | str, order_name: str | None = None) -> DataFrame:
    """One row per artist id; the credit with the greatest (played_at, track_id, position) names it."""
    won = latest_per_key(
        credits, ["artist_id"], F.struct("played_at", "track_id", "position"), ["artist_name"], order_name
    )
    return won.withColumn("last_seen_at", _ts(run_ts))


def bridge_track_artist(credits: DataFrame, order_name: str | None = None) -> DataFrame:
    """Every (track, artist) pair ever credited; the position comes from the latest credit."""
    order = F.struct("played_at", "track_id", "position")
    won = latest_per_key(credits, ["track_id", "artist_id"], order, ["position"], order_name)
    kept = [order_name] if order_name else []
    return won.select("track_id", "artist_id", F.col("position").cast("int").alias("artist_order"), *kept)


def fact_rows(plays: DataFrame, run_ts: datetime | str) -> DataFrame:
    """Fact-shaped rows for every parsed play, context read from the payload.

    Staging holds one row per play key, so this is narrow: no shuffle.
    """
    return plays.select("played_at", "track_id", "context_type", "context_uri", _ts(run_ts).alias("ingested_at"))


def new_fact_plays(existing_fact: DataFrame, plays: DataFrame, run_ts: datetime | str) -> DataFrame:
    """Plays not yet in the fact (insert if absent); existing fact rows never change."""
    return absent_rows(existing_fact, fact_rows(plays, run_ts), ["played_at", "track_id"])


def build_warehouse(staged: DataFrame, run_ts: datetime | str) -> Warehouse:
    """The warehouse a first load of `staged` produces, with `run_ts` as the load time."""
    return build_warehouse_from_plays(parse_payloads(staged), run_ts)


def build_warehouse_from_plays(plays: DataFrame, run_ts: datetime | str, order_name: str | None = None) -> Warehouse:
    """All five tables from parsed payloads (see `parse_payloads`); the fact holds every play.

    `order_name` adds to all but the fact which play (and credit) each row comes from.
    """
    credits = artist_credits(plays)
    return Warehouse(
        dim_album=dim_album(plays, run_ts, order_name),
        dim_artist=dim_artist(credits, run_ts, order_name),
        dim_track=dim_track(plays, run_ts, order_name),
        bridge_track_artist=bridge_track_artist(credits, order_name),
        fact_play=fact_rows(plays, run_ts),
    )


# Reference SQL (DuckDB) for the warehouse a first load of `staged_plays` builds, as common table
# expressions: plays, credits, dim_track, dim_album, dim_artist, bridge_track_artist, fact_play. It
# reads the payload JSON with DuckDB's own functions, so it checks the Spark parsing independently.
# Timestamps are UTC wall-clock TIMESTAMPs. A query appends its final SELECT.
WAREHOUSE_SQL = """
WITH plays AS (
    SELECT
        CAST(CAST(json_extract_string(payload_json, '$.played_at') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)
            AS played_at,
        json_extract_string(payload_json, '$.track.id') AS track_id,
        json_extract_string(payload_json, '$.track.name') AS track_name,
        json_extract_string(payload_json, '$.track.album.id') AS album_id,
        json_extract_string(payload_json, '$.track.album.name') AS album_name,
        json_extract_string(payload_json, '$.track.album.release_date') AS release_date,
        json_extract_string(payload_json, '$.track.album.release_date_precision') AS release_date_precision,
        TRY_CAST(json_extract(payload_json, '$.track.album.total_tracks') AS INTEGER) AS album_total_tracks,
        TRY_CAST(json_extract(payload_json, '$.track.duration_ms') AS INTEGER) AS duration_ms,
        TRY_CAST(json_extract(payload_json, '$.track.explicit') AS BOOLEAN) AS explicit,
        TRY_CAST(json_extract(payload_json, '$.track.track_number') AS INTEGER) AS track_number,
        TRY_CAST(json_extract(payload_json, '$.track.disc_number') AS INTEGER) AS disc_number,
        TRY_CAST(json_extract(payload_json, '$.track.is_local') AS BOOLEAN) AS is_local,
        json_extract(payload_json, '$.track.artists[*]') AS artists,
        json_extract_string(payload_json, '$.context.type') AS context_type,
        json_extract_string(payload_json, '$.context.uri') AS context_uri
    FROM staged_plays
    WHERE coalesce(json_extract_string(payload_json, '$.played_at'), '') <> ''
      AND coalesce(json_extract_string(payload_json, '$.track.id'), '') <> ''
),
credit_rows AS (
    SELECT played_at, track_id, unnest(artists) AS artist, generate_subscripts(artists, 1) - 1 AS position
    FROM plays
),
credits AS (
    SELECT played_at, track_id, CAST(position AS INTEGER) AS position,
           json_extract_string(artist, '$.id') AS artist_id, json_extract_string(artist, '$.name') AS artist_name
    FROM credit_rows
    WHERE coalesce(json_extract_string(artist, '$.id'), '') <> ''
),
dim_track AS (
    SELECT track_id, track_name, album_id, duration_ms, explicit, track_number, disc_number, is_local,
           TIMESTAMP '2025-07-01 00:00:00' AS last_seen_at
    FROM plays
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY played_at DESC) = 1
),
dim_album AS (
    SELECT album_id, album_name,
           CASE WHEN release_date_precision = 'day' THEN TRY_CAST(release_date AS DATE) END AS release_date,
           release_date_precision, TIMESTAMP '2025-07-01 00:00:00' AS last_seen_at
    FROM plays
    WHERE coalesce(album_id, '') <> ''
    QUALIFY row_number() OVER (PARTITION BY album_id ORDER BY played_at DESC, track_id DESC) = 1
),
dim_artist AS (
    SELECT artist_id, artist_name, TIMESTAMP '2025-07-01 00:00:00' AS last_seen_at
    FROM credits
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY played_at DESC, track_id DESC, position DESC) = 1
),
bridge_track_artist AS (
    SELECT track_id, artist_id, position AS artist_order
    FROM credits
    QUALIFY row_number() OVER (PARTITION BY track_id, artist_id ORDER BY played_at DESC, position DESC) = 1
),
fact_play AS (
    SELECT played_at, track_id, context_type, context_uri, TIMESTAMP '2025-07-01 00:00:00' AS ingested_at
    FROM plays
)
"""

DIM_TRACK_SQL = "SELECT * FROM dim_track"
DIM_ALBUM_SQL = "SELECT * FROM dim_album"
DIM_ARTIST_SQL = "SELECT * FROM dim_artist"
BRIDGE_TRACK_ARTIST_SQL = "SELECT * FROM bridge_track_artist"
FACT_PLAY_SQL = "SELECT * FROM fact_play"
PARSE_PLAYS_SQL = """
SELECT played_at, track_id, track_name, album_id, album_name, release_date, release_date_precision,
       list_transform(artists, lambda a: json_extract_string(a, '$.id')) AS artist_ids, context_type, context_uri
FROM plays
"""
