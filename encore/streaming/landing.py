"""Structured Streaming over landed responses.

Landed pages are read as a file stream and every micro-batch is handed to the batch jobs through
`foreachBatch`. The tables are the state, so there is no watermark and no streaming aggregation
state: a play delivered months late is simply merged into staging, and any count derived from
staging is recomputed for the dates the micro-batch touched. Progress lives in the query's
checkpoint; a replayed micro-batch is harmless because every write is idempotent (the staging merge
is order-independent, the fact and the snapshots only gain absent keys).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import schemas
from encore.functions.time import utc_date
from encore.operators.merge import replace_by_key
from encore.plans import analytics
from encore.runs import ingest_play_pages, ingest_top_track_pages, load_warehouse, warehouse_of_store
from encore.store import Store


def landed_stream(
    spark: SparkSession, folder: str, pattern: str = "*.parquet", fmt: str = "parquet", files_per_trigger: int | None = None
) -> DataFrame:
    """Landed pages arriving in `folder` (files matching `pattern`), with the landed-page schema.

    A landed file holds whole batches, so a batch always arrives within one micro-batch.
    """
    reader = spark.readStream.schema(schemas.LANDED_PAGE).option("pathGlobFilter", pattern)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.json(folder) if fmt == "json" else reader.parquet(folder)


def _run(stream: DataFrame, checkpoint: str, handle) -> None:
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def stage_and_load(spark: SparkSession, store: Store, pages: DataFrame) -> DataFrame:
    """One micro-batch of play pages: stage accepted batches, then load the warehouse.

    The load time is the latest fetch time in the micro-batch. Returns the UTC play dates the
    micro-batch touched (`play_date_utc`).
    """
    result = ingest_play_pages(spark, store, pages)
    micros = pages.agg(F.unix_micros(F.max("fetched_at"))).first()[0]
    load_warehouse(spark, store, F.timestamp_micros(F.lit(micros)))
    return result.touched_dates


def ingest_stream(spark: SparkSession, stream: DataFrame, store: Store, checkpoint: str) -> None:
    """Stage and load every micro-batch of a stream of landed play pages until it is drained."""
    _run(stream, checkpoint, lambda df, _epoch: None if df.isEmpty() else stage_and_load(spark, store, df))


def plays_per_day_stream(spark: SparkSession, stream: DataFrame, store: Store, checkpoint: str) -> None:
    """Keep `plays_per_day` (one row per UTC date) current while play pages stream in.

    After staging a micro-batch, the dates it touched are recounted from staging (the scan is pruned
    to those date partitions), so re-delivered plays count once and late plays update old days;
    the small per-date table is then upserted whole.
    """

    def handle(df: DataFrame, _epoch: int) -> None:
        if df.isEmpty():
            return
        touched = ingest_play_pages(spark, store, df).touched_dates
        staged = store.read("staged_plays", with_state=True).select("play_date_utc")
        recounted = (
            staged.join(F.broadcast(touched), "play_date_utc", "left_semi")
            .groupBy(F.col("play_date_utc").alias("play_date"))
            .agg(F.count("*").alias("total_plays"))
        )
        store.publish("plays_per_day", replace_by_key(_counts(spark, store), recounted, ["play_date"]))

    _run(stream, checkpoint, handle)


def _counts(spark: SparkSession, store: Store) -> DataFrame:
    if store.exists("plays_per_day"):
        return spark.read.parquet(store.path("plays_per_day"))
    return spark.createDataFrame([], "play_date date, total_plays bigint")


def seed_plays_per_day(store: Store) -> None:
    """Count every day of the current staging table once, before a stream starts updating it."""
    staged = store.read("staged_plays")
    counts = staged.groupBy(utc_date("played_at").alias("play_date")).agg(F.count("*").alias("total_plays"))
    counts.write.mode("overwrite").parquet(store.path("plays_per_day"))


def read_plays_per_day(spark: SparkSession, store: Store) -> DataFrame:
    return spark.read.parquet(store.path("plays_per_day")).select("play_date", "total_plays")


def top_tracks_stream(spark: SparkSession, stream: DataFrame, store: Store, checkpoint: str) -> None:
    """Keep play counts per (UTC month, track) current while play pages stream into the warehouse.

    After each micro-batch is staged and loaded, the fact is recounted only in the months the
    micro-batch touched (all months the first time), reading just those days' fact partitions, and
    those months of `monthly_track_plays` are overwritten. Recounting instead of adding makes a
    replayed micro-batch harmless. The top names are read from that table (see `read_top_tracks`).
    """

    def handle(df: DataFrame, _epoch: int) -> None:
        if df.isEmpty():
            return
        touched = stage_and_load(spark, store, df)
        fact = spark.read.parquet(store.path("fact_play"))
        if store.exists("monthly_track_plays"):
            # Every day of each touched month: at most 31 rows per month, bounded by the calendar.
            months = touched.select(F.trunc("play_date_utc", "month").alias("m")).distinct()
            days = months.select(
                F.explode(F.sequence("m", F.date_sub(F.add_months("m", 1), 1))).alias("play_date_utc")
            )
            fact = fact.join(F.broadcast(days), "play_date_utc", "left_semi")
        counts = (
            fact.groupBy(F.trunc("play_date_utc", "month").alias("play_month"), "track_id")
            .agg(F.count("*").alias("plays"))
        )
        (
            counts.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("play_month")
            .parquet(store.path("monthly_track_plays"))
        )

    _run(stream, checkpoint, handle)


def read_top_tracks(spark: SparkSession, store: Store, n: int = 20) -> DataFrame:
    per_track = (
        spark.read.parquet(store.path("monthly_track_plays")).groupBy("track_id").agg(F.sum("plays").alias("plays"))
    )
    return analytics.top_names_from_counts(per_track, warehouse_of_store(store).dim_track, n)


def ingest_top_tracks_stream(spark: SparkSession, stream: DataFrame, store: Store, checkpoint: str) -> None:
    """Append every accepted top-track run of a stream exactly once."""
    _run(stream, checkpoint, lambda df, _epoch: None if df.isEmpty() else ingest_top_track_pages(spark, store, df))
