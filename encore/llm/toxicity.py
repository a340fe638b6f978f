"""Toxicity: logistic regression fitted by FTRL-proximal on hashed word n-grams and skip-grams.

FTRL-proximal gives every coordinate its own learning rate and sets weights that carry little to
exactly zero, so the model that is broadcast holds a small share of the feature space. It is fitted on
a bounded sample of labelled texts in one task; scoring reads whole texts on all executors.

Cases: null and empty texts score by the bias alone; without labelled rows nothing is learned and
every score is 0. Repeated rows get equal scores. A document with several different labels
counts once with each. Columns other than the key and the text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from encore.llm import features, text


@dataclass(frozen=True)
class ToxicityModel:
    """Features whose weight is not zero, their weights, and the bias; `bias` is None if nothing was learned."""

    numbers: np.ndarray
    weights: np.ndarray
    bias: float | None
    bits: int


def fit_ftrl(
    examples: list[np.ndarray], labels: np.ndarray, size: int, alpha: float, beta: float, l1: float, l2: float, epochs: int
) -> np.ndarray:
    """Weights after passing over the examples; each example is the features that are 1, `size - 1` the bias."""
    pull, squares = np.zeros(size), np.zeros(size)

    def weight(at) -> np.ndarray:
        z = pull[at]
        free = np.where(at == size - 1, 0.0, l1)  # the bias is not regularised
        shrunk = np.sign(z) * np.maximum(np.abs(z) - free, 0)
        return -shrunk / ((beta + np.sqrt(squares[at])) / alpha + l2)

    for _ in range(epochs):
        for found, label in zip(examples, labels, strict=True):
            at = np.append(found, size - 1)
            w = weight(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            rate = (np.sqrt(squares[at] + slope * slope) - np.sqrt(squares[at])) / alpha
            pull[at] += slope - rate * w
            squares[at] += slope * slope
    return weight(np.arange(size))


def train(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", key: str = "doc_id", column: str = "text", *,
    max_rows: int = 20_000, bits: int = 20, alpha: float = 3.0, beta: float = 1.0, l1: float = 6.0, l2: float = 0.0, epochs: int = 5,
) -> ToxicityModel:
    """Fit on at most `max_rows` labelled documents, chosen by a hash of their key.

    The defaults had the least log loss in cross-validation, on 2,400 as on 12,400 labelled documents. A small
    `alpha` learns too slowly to use words that stand in few documents, such as those of rarer languages.
    """
    size = (1 << bits) + 1

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples, known = features.read_sample(batches, features.word_patterns, bits)
        if examples:
            weights = fit_ftrl(examples, known, size, alpha, beta, l1, l2, epochs)
            yield features.weight_rows(weights[:-1], {size - 1: weights[-1]})

    sample = features.labelled_sample(docs, labels, label, max_rows, key, column)
    rows = sample.repartition(1).mapInArrow(fit, "feature bigint, weight double").toPandas()
    inner = rows[rows.feature < size - 1]
    bias = rows[rows.feature == size - 1].weight
    return ToxicityModel(
        inner.feature.to_numpy(np.int64), inner.weight.to_numpy(np.float32), float(bias.iloc[0]) if len(bias) else None, bits
    )


def score(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", column: str = "text") -> DataFrame:
    """One row per row of `docs`: the key and `score`, the probability that the text is toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        weights = np.zeros(1 << known.bits, np.float32)
        weights[known.numbers] = known.weights
        for block in text.blocks(batches):
            n = block.rows.num_rows
            numbers, rows = features.word_patterns(block, known.bits)
            heavy = weights[numbers] != 0
            hits = np.unique(rows[heavy].astype(np.int64) << 32 | numbers[heavy])
            total = np.bincount(hits >> 32, weights[hits & 0xFFFFFFFF], minlength=n) + (known.bias or 0.0)
            chance = 1 / (1 + np.exp(-np.clip(total, -30, 30))) if known.bias is not None else np.zeros(n)
            yield pa.RecordBatch.from_arrays([block.rows.column(key), pa.array(chance)], [key, "score"])

    rows = docs.select(docs[key], docs[column].alias("text"))
    return rows.mapInArrow(apply, f"{key} {docs.schema[key].dataType.simpleString()}, score double")
