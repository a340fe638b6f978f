"""Quality: ordinal regression (cumulative links) on graded ratings.

All grades share one weight vector over hashed text features; ordered thresholds cut its score into
grades: P(grade <= k) = sigmoid(threshold_k - score). One model so gives the expected grade and the
probability of reaching any grade, by which texts are selected.

Cases: null and empty texts are rated by the thresholds alone. With fewer than two different grades
among the ratings nothing can be learned: every text gets the one known grade (null if none) and
probability 1 or 0 by it. Repeated rows get equal results. Columns other than the key and the text are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from encore.llm import features, text

LEAST_TEXTS = 20


@dataclass(frozen=True)
class QualityModel:
    """The grades in order, the thresholds between them, and the shared weights that are not zero."""

    grades: np.ndarray
    thresholds: np.ndarray
    numbers: np.ndarray
    weights: np.ndarray
    bits: int


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_ordinal(examples: list[np.ndarray], levels: np.ndarray, count: int, size: int, rate: float, l2: float, epochs: int):
    """Weights and thresholds for levels 0 to `count - 1`, by stochastic gradients with per-coordinate rates.

    A text's features weigh one over the root of their number, so long texts do not outweigh short ones.
    """
    weights, squares = np.zeros(size), np.full(size, 1e-3)
    below = np.cumsum(np.bincount(levels, minlength=count))[:-1] / len(levels)
    cuts = np.log(np.clip(below, 1e-3, 1 - 1e-3) / np.clip(1 - below, 1e-3, 1))
    cut_squares = np.ones(count - 1)
    for _ in range(epochs):
        for found, level in zip(examples, levels, strict=True):
            scale = 1 / np.sqrt(max(1, len(found)))
            score = weights[found].sum() * scale
            high = sigmoid(cuts[level] - score) if level < count - 1 else 1.0
            low = sigmoid(cuts[level - 1] - score) if level > 0 else 0.0
            chance = max(high - low, 1e-9)
            slope = (high * (1 - high) - low * (1 - low)) / chance
            step = slope * scale + l2 * weights[found]
            squares[found] += step * step
            weights[found] -= rate * step / np.sqrt(squares[found])
            for at, pull in ((level, -high * (1 - high)), (level - 1, low * (1 - low))):
                if 0 <= at < count - 1:
                    cut_squares[at] += (pull / chance) ** 2
                    cuts[at] -= rate * pull / chance / np.sqrt(cut_squares[at])
            cuts = np.maximum.accumulate(cuts)
    return weights, cuts


def train(
    docs: DataFrame, ratings: DataFrame, rating: str = "rating", key: str = "doc_id", column: str = "text", *,
    max_rows: int = 20_000, bits: int = 18, common: float = 0.005, rate: float = 1.0, l2: float = 1e-4, epochs: int = 5,
) -> QualityModel:
    """Fit on at most `max_rows` rated documents, chosen by a hash of their key; ratings are whole numbers.

    Features that less than the share `common` of these documents have, or less than `LEAST_TEXTS` of them, are left out:
    they would learn single texts by heart.
    The defaults did best in cross-validation.
    """
    size = 1 << bits

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples, known = features.read_sample(batches, features.style_patterns, bits)
        grades, levels = np.unique(known, return_inverse=True)
        weights, cuts = np.zeros(size), np.zeros(0)
        if len(grades) > 1:
            held = np.bincount(np.concatenate(examples), minlength=size) >= max(LEAST_TEXTS, common * len(examples))
            examples = [found[held[found]] for found in examples]
            weights, cuts = fit_ordinal(examples, levels, len(grades), size, rate, l2, epochs)
        # Rows -1, -3, ... carry the grades, rows -2, -4, ... the thresholds above them.
        extra = {-1 - 2 * i: float(g) for i, g in enumerate(grades)} | {-2 - 2 * i: float(c) for i, c in enumerate(cuts)}
        yield features.weight_rows(weights, extra)

    sample = features.labelled_sample(docs, ratings, rating, max_rows, key, column)
    rows = sample.repartition(1).mapInArrow(fit, "feature bigint, weight double").toPandas()
    inner, outer = rows[rows.feature >= 0], rows[rows.feature < 0].sort_values("feature", ascending=False)
    grades, cuts = (outer[outer.feature % 2 == odd].weight.to_numpy() for odd in (1, 0))
    return QualityModel(grades, cuts, inner.feature.to_numpy(np.int64), inner.weight.to_numpy(np.float32), bits)


def rate(docs: DataFrame, model: QualityModel, at_least: int, key: str = "doc_id", column: str = "text") -> DataFrame:
    """One row per row of `docs`: the key, `expected_grade`, and `tail_probability` of a grade >= `at_least`."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        weights = np.zeros(1 << known.bits, np.float32)
        weights[known.numbers] = known.weights
        for block in text.blocks(batches):
            n = block.rows.num_rows
            numbers, rows = features.style_patterns(block, known.bits)
            learned = weights[numbers] != 0
            found = np.unique(rows[learned].astype(np.int64) << 32 | numbers[learned])
            count = np.bincount(found >> 32, minlength=n)
            scores = np.bincount(found >> 32, weights[found & 0xFFFFFFFF], minlength=n) / np.sqrt(np.maximum(count, 1))
            above = np.hstack([np.ones((n, 1)), 1 - sigmoid(known.thresholds[None, :] - scores[:, None])])
            if len(known.grades):
                chances = above - np.hstack([above[:, 1:], np.zeros((n, 1))])
                expected = pa.array(chances @ known.grades)
                reached = int(np.searchsorted(known.grades, at_least))
                tail = above[:, reached] if reached < len(known.grades) else np.zeros(n)
            else:
                expected, tail = pa.nulls(n, pa.float64()), np.zeros(n)
            yield pa.RecordBatch.from_arrays(
                [block.rows.column(key), expected, pa.array(tail)], [key, "expected_grade", "tail_probability"]
            )

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(docs[key], docs[column].alias("text"))
    return rows.mapInArrow(apply, f"{key} {kind}, expected_grade double, tail_probability double")
