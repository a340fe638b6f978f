"""The operators applied to the tables of one folder, each with the parameters it runs with in production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import (
    alignment,
    decontamination,
    embeddings,
    language,
    licences,
    mixing,
    privacy,
    repeats,
    sharding,
    shingles,
    toxicity,
    whitening,
)
from encore.operators.ranking import global_rank

SHARDS = [f"shard-{i:02d}" for i in range(64)]


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the held-out fold, by a checksum of its key as text."""
    return F.crc32(F.col(key).cast("string")) % folds == fold


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the documents outside a held-out quarter."""
    docs = read(spark, folder, "documents")
    model = language.train(docs.where(~in_fold("doc_id", 4, 2)))
    found = language.predict(docs, model)
    return found.select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents outside a held-out fifth."""
    docs = read(spark, folder, "documents")
    model = toxicity.train(docs, read(spark, folder, "labels").where(~in_fold("doc_id", 5, 0)))
    scored = toxicity.score(docs, model)
    return scored.select(
        "doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def source_weights(docs: DataFrame, cycle: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """Weights for the sources in order of their names (null last), repeating `cycle`."""
    ranked = global_rank(docs.select("source").distinct(), [F.col("source").asc_nulls_last()], "_rank")
    weights = F.array(*map(F.lit, cycle))
    return ranked.select("source", F.element_at(weights, ((F.col("_rank") - 1) % len(cycle) + 1).cast("int")).alias("weight"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, at most three passes over a source."""
    docs = read(spark, folder, "documents")
    plan = mixing.plan_mix(docs, source_weights(docs))
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    return mixing.repetitions(sized, plan).select(
        "doc_id", "size", "source_size", "target", (F.col("repetitions") * F.col("size")).alias("taken"), "source", "repetitions"
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the training shard that each belongs to."""
    return sharding.assign(read(spark, folder, "documents"), SHARDS)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles have a Jaccard similarity of 0.8 or more."""
    return shingles.near_duplicates(read(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold items of the benchmark."""
    return decontamination.find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups among all embeddings with a cosine of 0.9 or more."""
    return embeddings.near_duplicates(read(spark, folder, "embeddings"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that also start elsewhere."""
    left = repeats.remove_repeats(read(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the pattern matches, and all spans."""
    found = privacy.find_personal_data(read(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["kind"] != "term")
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}") for kind in privacy.PATTERNS]
    return found.select(
        "doc_id", *counts, F.sha2(privacy.listed(base), 256).alias("base_sha256"), privacy.listed(F.col("spans")).alias("spans")
    )


def aligned_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer lie over each other in every document.

    `tokenizers` is the folder of their files, by default the one that TOKENIZER_DIR names.
    """
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    return alignment.align_tokens(
        read(spark, folder, "documents"), os.path.join(tokenizers, "byte_bpe_50k.json"), os.path.join(tokenizers, "piece_bpe_32k.model")
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings along their 32 main components, each with a deviation of 1."""
    return whitening.whiten(read(spark, folder, "embeddings"))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document names or quotes; the score is the share of a licence text that it holds, 1 if it names one."""
    found = licences.find_licences(read(spark, folder, "documents"))
    labels = {name: F.array_sort(F.array_distinct(x)) for name, x in (
        ("base_labels", F.col("named.label")), ("labels", F.concat("named.label", "spans.label")))}
    return found.select(
        "doc_id",
        "n_words",
        F.size("named").cast("bigint").alias("n_base"),
        F.array_min("named.low").alias("first_word"),
        F.array_max("named.low").alias("last_word"),
        *(F.array_join(x, ",").alias(name) for name, x in labels.items()),
        F.when(F.size("named") > 0, 1.0).otherwise(F.coalesce(F.array_max("spans.covered"), F.lit(0.0))).alias("score"),
        "spans",
    )
