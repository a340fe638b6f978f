"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled text on the executors; only the count matrix (languages
x buckets, a fixed size per language) reaches the driver. Its smoothed logarithms are broadcast, and a
batch of texts is scored by summing the rows of the matrix that its n-grams point to.

Cases: a null text, an empty one and one without any letter get `und` with score 0; so does every text
if nothing was labelled. Rows are independent, so repeated rows get equal results. Ties between
languages go to the first in alphabetical order. Columns other than the id and the text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from encore.llm import text

ORDERS = (1, 2, 3)
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Learned languages, the log-probability of each bucket in each, and their log share of texts."""

    languages: list[str]
    log_probabilities: np.ndarray
    log_priors: np.ndarray
    bits: int


def ngram_buckets(block: text.Block, bits: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Buckets of all character n-grams of a block, for each order, and where each text's characters start.

    Position i of an order's array is the n-gram that starts at character i. The last n - 1 positions of
    a text would reach into the next one, so they get bucket `2**bits`, which counts for nothing.
    """
    points = np.frombuffer(block.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    starts = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])[block.offsets]
    found = []
    for n in ORDERS:
        key = np.full(len(points), n, np.uint32)
        for k in range(n):
            key[: len(points) - k] = (key[: len(points) - k] ^ points[k:]) * np.uint32(0x9E3779B1)
            key ^= key >> np.uint32(15)
        buckets = (key >> np.uint32(32 - bits)).astype(np.int32)
        for k in range(1, n):
            ends = starts[1:] - k
            buckets[ends[ends >= starts[:-1]]] = 1 << bits
        found.append(buckets)
    return found, starts


def train(labelled: DataFrame, label: str = "lang", column: str = "text", bits: int = 15, smoothing: float = 0.5) -> LanguageModel:
    """Learn from every row of `labelled` whose label and text are not null."""
    size = 1 << bits

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for block in text.blocks(batches):
            buckets, starts = ngram_buckets(block, bits)
            names, codes = np.unique(np.asarray(block.rows.column("label").to_pylist(), object), return_inverse=True)
            per_character = np.repeat(codes, np.diff(starts)) * (size + 1)
            counts = sum(np.bincount(per_character + b, minlength=len(names) * (size + 1)) for b in buckets)
            for name, row, rows in zip(names, counts.reshape(len(names), -1), np.bincount(codes), strict=True):
                total = totals.setdefault(name, np.zeros(size + 1, np.int64))
                total[:size] += row[:size]
                total[size] += rows
        for name, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(used), pa.string()), pa.array(used.astype(np.int32)), pa.array(total[used])],
                ["label", "bucket", "n"],
            )

    rows = labelled.select(F.lower(column).alias("text"), F.col(label).cast("string").alias("label")).dropna()
    counted = rows.mapInArrow(count, "label string, bucket int, n bigint")
    matrix = counted.groupBy("label", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(matrix["label"].unique())
    totals = np.zeros((len(languages), size + 1))
    totals[np.searchsorted(languages, matrix["label"]), matrix["bucket"]] = matrix["n"]
    counts = totals[:, :size] + smoothing
    log_probabilities = np.log(counts / counts.sum(axis=1, keepdims=True))
    shares = totals[:, size] + 1
    return LanguageModel(languages, log_probabilities.astype(np.float32), np.log(shares / shares.sum()), bits)


def predict(docs: DataFrame, model: LanguageModel, key: str = "doc_id", column: str = "text", evidence: int = 60) -> DataFrame:
    """One row per row of `docs`: the key, `lang_pred` and `score` (see `annotate`)."""
    found = _score(docs, F.col(key), model, column, evidence)
    return found.select(F.col("row").alias(key), "lang_pred", "score")


def annotate(docs: DataFrame, model: LanguageModel, column: str = "text", evidence: int = 60) -> DataFrame:
    """Each row of `docs` as one column `row`, with `lang_pred` and `score` beside it.

    The score is the posterior probability of the predicted language. Neighbouring n-grams overlap and
    are far from independent, so a text counts as at most `evidence` of them; otherwise every text of
    a few lines would score 1.
    """
    return _score(docs, F.struct(*docs.columns), model, column, evidence)


def _score(docs: DataFrame, carried: Column, model: LanguageModel, column: str, evidence: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        table = np.vstack([known.log_probabilities.T, np.zeros(len(known.languages), np.float32)])
        names = np.asarray([*known.languages, UNKNOWN], object)
        for block in text.blocks(batches):
            n = block.rows.num_rows
            best, certainty = np.full(n, len(known.languages)), np.zeros(n)
            lettered = np.asarray(block.rows.column("lettered"))
            if known.languages and lettered.any():
                buckets, starts = ngram_buckets(block, known.bits)
                filled = np.flatnonzero(np.diff(starts))
                sums, grams = np.zeros((n, len(known.languages))), np.zeros(n)
                for b in buckets:
                    for language in range(len(known.languages)):
                        sums[filled, language] += np.add.reduceat(table[b, language], starts[filled], dtype=np.float64)
                    grams[filled] += np.add.reduceat(b < 1 << known.bits, starts[filled], dtype=np.int64)
                weighed = sums * (np.minimum(grams, evidence) / np.maximum(grams, 1))[:, None] + known.log_priors
                odds = np.exp(weighed - weighed.max(axis=1, keepdims=True))
                best = np.where(lettered, odds.argmax(axis=1), best)
                certainty = np.where(lettered, 1 / odds.sum(axis=1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("row"), pa.array(names[best], pa.string()), pa.array(certainty)],
                ["row", "lang_pred", "score"],
            )

    lettered = F.coalesce(F.col(column).rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    rows = docs.select(carried.alias("row"), F.lower(column).alias("text"), lettered)
    schema = StructType([rows.schema["row"], StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return rows.mapInArrow(score, schema)
