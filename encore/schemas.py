"""Table and payload schemas.

Every read in the library goes through an explicit schema: landed responses, the staging tables and
the warehouse tables never rely on inference. Payload schemas type only the fields the jobs use; the
raw JSON text of each item is kept separately, so unknown fields survive untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# One row per saved API response, play or top-track.
LANDED_PAGE = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("time_range", T.StringType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("data", T.StringType()),
    ]
)

# Response bodies: items are kept as raw JSON text, one string per array element.
PAGE_BODY = "struct<items: array<string>>"

ARTIST = "struct<id: string, name: string>"
ALBUM = (
    "struct<id: string, name: string, release_date: string, release_date_precision: string, total_tracks: int>"
)
TRACK = (
    "struct<id: string, name: string, duration_ms: int, explicit: boolean, track_number: int, "
    f"disc_number: int, is_local: boolean, album: {ALBUM}, artists: array<{ARTIST}>>"
)
PLAY_ITEM = f"struct<played_at: string, track: {TRACK}, context: struct<type: string, uri: string>>"
TOP_ITEM = "struct<id: string>"

STAGED_PLAYS = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("played_at", T.TimestampType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("context_type", T.StringType()),
        T.StructField("context_uri", T.StringType()),
        T.StructField("payload_json", T.StringType()),
    ]
)
PLAY_STATES = "played_at timestamp, track_id string, state string"
REGIONAL_CHARTS = (
    "place_id string, place_name string, state string, chart_date date, rank int, track_id string, track_name string, "
    "artist_ids array<string>, artist_names array<string>, plays bigint"
)

STAGED_PLAYS_KEY = ("played_at", "track_id")

TOP_TRACK_SNAPSHOTS = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("time_range", T.StringType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("payload_json", T.StringType()),
    ]
)

TOP_ARTIST_SNAPSHOTS = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("time_range", T.StringType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("payload_json", T.StringType()),
    ]
)

DIM_ARTIST = T.StructType(
    [
        T.StructField("artist_id", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("last_seen_at", T.TimestampType()),
    ]
)

DIM_ALBUM = T.StructType(
    [
        T.StructField("album_id", T.StringType()),
        T.StructField("album_name", T.StringType()),
        T.StructField("release_date", T.DateType()),
        T.StructField("release_date_precision", T.StringType()),
        T.StructField("last_seen_at", T.TimestampType()),
    ]
)

DIM_TRACK = T.StructType(
    [
        T.StructField("track_id", T.StringType()),
        T.StructField("track_name", T.StringType()),
        T.StructField("album_id", T.StringType()),
        T.StructField("duration_ms", T.IntegerType()),
        T.StructField("explicit", T.BooleanType()),
        T.StructField("track_number", T.IntegerType()),
        T.StructField("disc_number", T.IntegerType()),
        T.StructField("is_local", T.BooleanType()),
        T.StructField("last_seen_at", T.TimestampType()),
    ]
)

BRIDGE_TRACK_ARTIST = T.StructType(
    [
        T.StructField("track_id", T.StringType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("artist_order", T.IntegerType()),
    ]
)

FACT_PLAY = T.StructType(
    [
        T.StructField("played_at", T.TimestampType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("context_type", T.StringType()),
        T.StructField("context_uri", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

# Every table of the model: name -> (schema, primary key, required columns).
TABLES: dict[str, tuple[T.StructType, tuple[str, ...], tuple[str, ...]]] = {
    "staged_plays": (
        STAGED_PLAYS,
        STAGED_PLAYS_KEY,
        ("batch_id", "ingested_at", "played_at", "track_id", "payload_json"),
    ),
    "top_track_snapshots": (
        TOP_TRACK_SNAPSHOTS,
        ("time_range", "rank", "track_id", "ingested_at"),
        ("batch_id", "ingested_at", "time_range", "rank", "track_id", "payload_json"),
    ),
    "top_artist_snapshots": (
        TOP_ARTIST_SNAPSHOTS,
        ("time_range", "rank", "artist_id", "ingested_at"),
        ("batch_id", "ingested_at", "time_range", "rank", "artist_id", "payload_json"),
    ),
    "dim_artist": (DIM_ARTIST, ("artist_id",), ("artist_id", "artist_name", "last_seen_at")),
    "dim_album": (DIM_ALBUM, ("album_id",), ("album_id", "album_name", "last_seen_at")),
    "dim_track": (DIM_TRACK, ("track_id",), ("track_id", "track_name", "last_seen_at")),
    "bridge_track_artist": (BRIDGE_TRACK_ARTIST, ("track_id", "artist_id"), ("track_id", "artist_id")),
    "fact_play": (FACT_PLAY, ("played_at", "track_id"), ("played_at", "track_id", "ingested_at")),
}

# Which rows each load added or changed: the changed row's key, null where its table has no such key column.
LOAD_CHANGES = T.StructType(
    [
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("change", T.StringType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("album_id", T.StringType()),
        T.StructField("played_at", T.TimestampType()),
    ]
)

# Plays staged since the last load. A row of nulls stands for the whole staging table.
PENDING_PLAYS = T.StructType([T.StructField("played_at", T.TimestampType()), T.StructField("track_id", T.StringType())])

# Items of rejected batches that would break staging or a load.
QUARANTINED_ITEMS = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("reason", T.StringType()),
        T.StructField("item", T.StringType()),
    ]
)

# Listening totals at every level of detail; the first three columns tell which dimensions a row keeps.
DASHBOARD_TOTALS = T.StructType(
    [
        *(T.StructField(c, T.BooleanType()) for c in ("by_month", "by_state", "by_context")),
        T.StructField("month", T.DateType()),
        T.StructField("state", T.StringType()),
        T.StructField("context_type", T.StringType()),
        *(T.StructField(c, T.LongType()) for c in ("total_plays", "tracks", "artists", "listened_ms")),
    ]
)

# Tables that jobs keep beside the model.
JOB_TABLES = {
    "load_changes": LOAD_CHANGES,
    "pending_plays": PENDING_PLAYS,
    "quarantined_items": QUARANTINED_ITEMS,
    "dashboard_totals": DASHBOARD_TOTALS,
}

# Foreign keys of the warehouse: (child, column, parent, parent column).
FOREIGN_KEYS = (
    ("fact_play", "track_id", "dim_track", "track_id"),
    ("dim_track", "album_id", "dim_album", "album_id"),
    ("bridge_track_artist", "track_id", "dim_track", "track_id"),
    ("bridge_track_artist", "artist_id", "dim_artist", "artist_id"),
)

WAREHOUSE_TABLES = ("dim_album", "dim_artist", "dim_track", "bridge_track_artist", "fact_play")


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """A table that was never written reads as an empty DataFrame of its schema."""
    return spark.createDataFrame([], table_schema(name))


def table_schema(name: str) -> T.StructType:
    return JOB_TABLES[name] if name in JOB_TABLES else TABLES[name][0]


def table_schemas(spark: SparkSession) -> DataFrame:
    """One row per column of every table: name, position, type, key membership and nullability."""
    rows = []
    for table, (schema, key, required) in TABLES.items():
        for pos, field in enumerate(schema.fields):
            rows.append(
                (table, pos, field.name, field.dataType.simpleString(), field.name in key, field.name in required)
            )
    return spark.createDataFrame(
        rows,
        "table_name string, position int, column_name string, data_type string, in_key boolean, required boolean",
    )
