"""Intermediate results in the folder that the whole cluster shares.

Long jobs cut their lineage there, so that a lost executor costs the work since the last saved step and
not the whole job.
"""

from __future__ import annotations

import uuid
from types import TracebackType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.session import checkpoint_dir


def use_checkpoints(spark: SparkSession) -> None:
    """Make `DataFrame.checkpoint()` write to the session's shared folder."""
    checkpoint_dir(spark)


def remove(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the calling job made."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


class Scratch:
    """Tables saved as Parquet for the length of a `with` block; their folder is removed at its end.

    What a block returns must not read them any more: save it with `checkpoint()`.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{checkpoint_dir(spark)}/scratch-{uuid.uuid4().hex}"

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write `df` and return it as read back."""
        df.write.parquet(f"{self.root}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{name}")

    def drop(self, name: str) -> None:
        """Remove a saved table that nothing reads any more."""
        remove(self.spark, f"{self.root}/{name}")

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, kind: type[BaseException] | None, error: BaseException | None, trace: TracebackType | None) -> None:
        remove(self.spark, self.root)


def broadcast_if_small(side: DataFrame, rows: int) -> DataFrame:
    """`side` marked for broadcast if it has at most `rows` rows; otherwise Spark picks a join that shuffles."""
    return F.broadcast(side) if side.limit(rows + 1).count() <= rows else side
