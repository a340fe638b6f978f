"""The corpus pipeline: from raw documents to sharded training data.

Each stage takes `(spark, docs, sf_dir)`, works on all that the stage before it kept, and returns documents;
`run` writes every stage's result as Parquet to the cluster's shared folder and hands it on as read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import decontamination, jobs, language, mixing, sharding, shingles
from encore.llm.scratch import remove
from encore.session import checkpoint_dir


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language: those without text or letters, also if no document has a label to learn from."""
    model = language.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.annotate(docs, model)
    return found.where(F.col("lang_pred") != language.UNKNOWN).select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that are near duplicates, keep the one with the least id; of repeated rows, keep one."""
    groups = shingles.near_duplicates(docs)
    dropped = groups.where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns).dropDuplicates(["doc_id", "text"])


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = decontamination.find_leaks(docs, jobs.read(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and select documents so that each source gets its share of the words."""
    return mixing.mixed(docs, mixing.plan_mix(docs, jobs.source_weights(docs)))


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the training shard of each document."""
    return sharding.assign(docs, jobs.SHARDS)


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`; the result stays in the shared folder, from which it is read."""
    docs = jobs.read(spark, sf_dir, "documents")
    root = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
        if number:
            remove(spark, f"{root}/{number - 1}")
    return docs
