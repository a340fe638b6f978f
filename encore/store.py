"""Parquet storage of the staging and warehouse tables under one root folder.

Plain Parquet has no MERGE and no multi-table transaction, so writes follow three rules:

* Dimensions and the bridge are small (one row per track, album, artist or pair). They are published
  whole (`publish`): the new version reads the old one, so it is written beside it first, then copied over it.
* The fact and the snapshot history only gain rows: new rows are found with an anti-join and
  appended. Rerunning finds nothing new.
* Staging is rewritten only in the UTC play dates a run touches: the merged dates are written beside the
  table, then swapped in with dynamic partition overwrite.

New versions lie at a fixed place, `<root>/_next/<name>`. If a job dies while it copies one over its table, the
next job that uses the table copies it again before anything else, so no row is lost. A crash between table
writes is repaired by rerunning: every step is idempotent.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from encore import schemas
from encore.functions.time import utc_date
from encore.plans.ingest import parsed_staging, with_merge_state
from encore.session import checkpoint_dir

# Spark lists the folders of a partitioned table with one task each; a few for every core do the same sooner.
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# Small dates are written by many tasks side by side instead of one after another by few.
_MERGE_SMALL = "spark.sql.adaptive.coalescePartitions.enabled"

PARTITIONED = {"staged_plays": "play_date_utc", "fact_play": "play_date_utc"}


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """A session setting for the length of a `with` block."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def side_by_side(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run small independent jobs at the same time: most of their time goes into planning and committing."""
    with ThreadPoolExecutor(len(steps)) as pool:
        return [job.result() for job in [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]]


def read_folder(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A Parquet table that may have a folder for every date; without its schema a file is opened to find it."""
    reader = spark.read.schema(schema) if schema else spark.read
    with setting(spark, _LISTING_TASKS, 4 * spark.sparkContext.defaultParallelism):
        return reader.parquet(path)


def read_dates(spark: SparkSession, path: str, part: str, schema: StructType, dates: Sequence[date]) -> DataFrame:
    """Some dates of a table with a folder for every date; only their folders are listed."""
    folders = [f"{path}/{part}={day.isoformat()}" for day in dates]
    files = spark.sparkContext._jvm.org.apache.hadoop.fs
    fs = files.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [folder for folder in folders if fs.exists(files.Path(folder))]
    return spark.read.schema(schema).option("basePath", path).parquet(*found) if found else spark.createDataFrame([], schema)


def write_by_date(df: DataFrame, part: str, path: str, mode: str) -> None:
    """Write a table with a folder for every date; `overwrite` replaces only the dates that `df` has.

    Rows are grouped by date first. A rebalance, unlike a plain repartition, splits a date that is too large for one
    task, so each date gets few files and no task is oversized.
    """
    with setting(df.sparkSession, _MERGE_SMALL, "false"):
        writer = df.hint("rebalance", part).write.mode(mode).option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(part).parquet(path)


class Store:
    """Tables under `root`, each in `<root>/<name>`.

    `inputs` maps a table name to an existing location to read it from instead (for example a
    staging table another process maintains); such a table is read-only here.
    """

    def __init__(self, spark: SparkSession, root: str, inputs: dict[str, str] | None = None):
        self.spark = spark
        self.root = root
        self.inputs = dict(inputs or {})
        self._whole: set[str] = set()  # tables known to have no interrupted swap
        self._schemas: dict[str, StructType] = {}  # of the tables read so far, with hidden columns

    def path(self, name: str) -> str:
        return self.inputs.get(name) or os.path.join(self.root, name)

    def _entries(self, folder: str) -> Iterator[str]:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return (f.getPath().getName() for f in (fs.listStatus(path) if fs.exists(path) else []))

    def exists(self, name: str) -> bool:
        """Whether the table was written; what a killed first write leaves (`_temporary`) does not count."""
        self.recover(name)
        return any(entry == "_SUCCESS" or not entry.startswith(("_", ".")) for entry in self._entries(self.path(name)))

    def read(self, name: str, with_state: bool = False) -> DataFrame:
        """A table, or an empty one of its schema if never written; hidden columns only on request."""
        self.recover(name)
        path, schema = self.path(name), self._schemas.get(name)
        # A partitioned table without rows has no file that could tell its columns.
        if not schema and name not in self.inputs and all(entry.startswith(("_", ".")) for entry in self._entries(path)):
            return schemas.empty_table(self.spark, name)
        df = read_folder(self.spark, path, schema)
        self._schemas[name] = df.schema
        return df if with_state else df.select(*schemas.table_schema(name).fieldNames())

    def read_dates(self, name: str, dates: Sequence[date]) -> DataFrame:
        """The rows of some play dates, with hidden columns."""
        self.recover(name)
        if name not in self._schemas:
            whole = self.read(name, with_state=True)
            if name not in self._schemas:
                return whole
        return read_dates(self.spark, self.path(name), PARTITIONED[name], self._schemas[name], dates).drop(PARTITIONED[name])

    def _writable(self, name: str) -> str:
        if name in self.inputs:
            raise ValueError(f"{name} is read from {self.inputs[name]} and cannot be written here")
        return self.path(name)

    def overwrite(self, name: str, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self._writable(name))

    def append(self, name: str, df: DataFrame) -> None:
        part = PARTITIONED.get(name)
        if part:
            write_by_date(df.withColumn(part, utc_date("played_at")), part, self._writable(name), "append")
        else:
            df.write.mode("append").parquet(self._writable(name))

    def publish(self, name: str, df: DataFrame) -> None:
        """Overwrite a table with `df`, which may read that same table. For tables of catalogue size."""
        self.publish_all({name: df})

    def publish_all(self, tables: Mapping[str, DataFrame]) -> None:
        """The same for several tables: all new versions are complete before the first is copied, and copied in order."""
        places = {name: self._next(name) for name in tables}
        writes = (lambda n=name, df=df: df.write.mode("overwrite").parquet(places[n]) for name, df in tables.items())
        side_by_side(self.spark, *writes)
        for name, df in tables.items():
            self._swap(name, df.schema)
            if name not in PARTITIONED:
                self._schemas[name] = df.schema

    def replace_dates(self, name: str, merged: DataFrame) -> None:
        """Replace the play-date partitions present in `merged` (which may read this table)."""
        part = PARTITIONED[name]
        merged.write.mode("overwrite").parquet(self._next(name))
        self._swap(name, merged.schema)

    def _next(self, name: str) -> str:
        self._writable(name)
        self.recover(name)
        return os.path.join(self.root, "_next", name)

    def recover(self, name: str) -> None:
        """Finish a swap that an earlier job began and did not end."""
        if name not in self._whole and name not in self.inputs:
            self._whole.add(name)
            entries = list(self._entries(os.path.join(self.root, "_next", name)))
            if "_SUCCESS" in entries and "_swapped" not in entries:
                self._swap(name)

    def _swap(self, name: str, schema: StructType | None = None) -> None:
        """Copy the complete new version over the table, or over its dates, and mark it as done."""
        copy, part = os.path.join(self.root, "_next", name), PARTITIONED.get(name)
        if any(not entry.startswith(("_", ".")) for entry in self._entries(copy)):
            new = read_folder(self.spark, copy, schema)
            if part:
                write_by_date(new, part, self.path(name), "overwrite")
            else:
                new.write.mode("overwrite").parquet(self.path(name))
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(copy, "_swapped")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).create(path).close()


@contextmanager
def temporary_store(spark: SparkSession, inputs: dict[str, str] | None = None) -> Iterator[Store]:
    """A new store in the cluster's shared folder, removed at the end: save what is to be kept with `checkpoint()`."""
    root = f"{checkpoint_dir(spark)}/encore-{uuid.uuid4().hex}"
    try:
        yield Store(spark, root, inputs)
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def initialise_staging(store: Store, staged: DataFrame) -> None:
    """Seed the staging table from an existing one (e.g. earlier runs' output).

    Each payload is parsed here, once, and the typed parse is stored beside it for later loads. The next load
    reads the whole table. All files of the table have the same columns, so the merge state is written too.
    """
    seeded = with_merge_state(parsed_staging(staged)).withColumn("play_date_utc", utc_date("played_at"))
    store.overwrite("pending_plays", store.spark.createDataFrame([(None, None)], schemas.PENDING_PLAYS))
    write_by_date(seeded, "play_date_utc", store.path("staged_plays"), "overwrite")


def touched_dates(deliveries: DataFrame) -> list[date]:
    """The UTC play dates of some plays: at most one value per calendar day of the history."""
    days = deliveries.where(F.col("played_at").isNotNull()).select(utc_date("played_at").alias("day")).distinct()
    return sorted(row["day"] for row in days.collect())
