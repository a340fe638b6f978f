"""Reading landed responses and staged plays.

Landed pages arrive as Parquet (one row per saved response) or JSON lines with the same columns.
Both are read with the explicit `LANDED_PAGE` schema. A response that was saved twice appears as two
identical rows; `distinct_pages` keeps one copy so every job counts it once.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import schemas


def table_path(root: str, name: str) -> str:
    """Location of a named table under a folder of tables (`<root>/<name>.parquet`)."""
    return os.path.join(root, f"{name}.parquet")


def read_pages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed responses at `path` (Parquet or JSON lines), read with the landed-page schema."""
    reader = spark.read.schema(schemas.LANDED_PAGE)
    return reader.json(path) if fmt == "json" else reader.parquet(path)


def read_staged_plays(spark: SparkSession, path: str) -> DataFrame:
    """The staging table of plays, in its seven logical columns."""
    df = spark.read.schema(schemas.STAGED_PLAYS).parquet(path)
    return df.select(*schemas.STAGED_PLAYS.fieldNames())


def play_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_pages(spark, table_path(root, "play_pages"))


def top_track_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_pages(spark, table_path(root, "top_track_pages"))


def top_artist_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_pages(spark, table_path(root, "top_artist_pages"))


def staged_plays(spark: SparkSession, root: str) -> DataFrame:
    return read_staged_plays(spark, table_path(root, "staged_plays"))


def play_states(spark: SparkSession, root: str) -> DataFrame:
    """Where the listener was at each play."""
    return spark.read.schema(schemas.PLAY_STATES).parquet(table_path(root, "play_states"))


def regional_charts(spark: SparkSession, root: str) -> DataFrame:
    """Daily track charts of towns."""
    return spark.read.schema(schemas.REGIONAL_CHARTS).parquet(table_path(root, "regional_charts"))


def distinct_pages(pages: DataFrame) -> DataFrame:
    """Landed responses with exact copies removed.

    Deduplicates on every column, so a re-landed response counts once while two different responses
    that happen to share an id are both kept (and reported by `duplicate_landed_pages`). The
    aggregation is partial on the map side, so copies inside one file never cross the shuffle.
    """
    return pages.dropDuplicates(list(schemas.LANDED_PAGE.fieldNames()))


def ok_pages(pages: DataFrame) -> DataFrame:
    """Distinct responses whose final HTTP status was 200."""
    return distinct_pages(pages.where(F.col("status_code") == 200))


def is_json_object(text: Column) -> Column:
    """Whether a text is one complete JSON object, with nothing but white space around it.

    Spark's JSON functions stop reading where the first value ends. Put into a list and into an object, a text
    with anything after that value makes one of the two invalid or longer.
    """
    strict = {"columnNameOfCorruptRecord": "broken", "allowSingleQuotes": "false"}
    listed = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    nested = F.size(F.json_object_keys(F.concat(F.lit('{"body":'), text, F.lit("}"))))
    broken = F.from_json(text, "struct<broken: string>", strict)["broken"]
    return F.coalesce(text.rlike(r"^[ \t\r\n]*\{") & (listed == 1) & (nested == 1) & broken.isNull(), F.lit(False))


def unreadable(pages: DataFrame) -> DataFrame:
    """Distinct responses with status 200 whose body is neither empty nor a JSON object; without the body."""
    body = F.coalesce("data", F.lit(""))
    bad = pages.where((F.col("status_code") == 200) & (body != "") & ~is_json_object(body))
    return bad.select("batch_id", "page_no", "time_range", "fetched_at").distinct()


def unreadable_pages(play: DataFrame, top: DataFrame, top_artist: DataFrame) -> DataFrame:
    """`unreadable` over all landed responses, with the `source` of each."""
    parts = [unreadable(df).select(F.lit(name).alias("source"), "*") for name, df in (("play", play), ("top", top), ("top_artist", top_artist))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
