"""Hashed text features, and bounded samples to fit models on."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm import text


def word_patterns(block: text.Block, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of word unigrams, bigrams and skip-grams (one word left out), and their texts.

    Words are runs of letters and digits, so punctuation does not hide one.
    """
    found = text.words(block, text.ALPHANUMERIC)
    owner = text.owners(found.bounds)
    h, shift = found.hashes, np.uint64(64 - bits)
    numbers, rows = [h >> shift], [owner]
    for gap, factor in ((1, 0xD6E8FEB86659FD93), (2, 0xA0761D6478BD642F)):
        together = owner[:-gap] == owner[gap:]
        pair = text.mix(h[:-gap] * np.uint64(factor) + h[gap:])
        numbers.append(pair[together] >> shift)
        rows.append(owner[:-gap][together])
    return np.concatenate(numbers).astype(np.int32), np.concatenate(rows)


_UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_LOWER = ((np.arange(256) >= 97) & (np.arange(256) <= 122)) | (np.arange(256) >= 128)


def style_patterns(block: text.Block, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of words, runs of other signs, and runs of capital and small letters, each with how dense it is.

    How dense is the number of the text's words for each time that it occurs, rounded down to a power of two; so a sign after
    every word is one feature in a short text and in a long one. What occurs twice or more also counts without
    its spelling, so that a text of one word over and over is like any other such text.
    """
    words = np.diff(text.words(block).bounds)
    numbers, rows, shift = [], [], np.uint64(64 - bits)
    for kind, signs in enumerate((text.ALPHANUMERIC, ~text.ALPHANUMERIC & ~text.SPACES, _UPPER, _LOWER)):
        if signs is _UPPER or signs is _LOWER:  # these count by their length alone
            starts, ends = text.word_ranges(block.data, block.offsets, signs)
            h, owner = np.minimum(ends - starts, 3).astype(np.uint64), np.searchsorted(block.offsets, starts, "right") - 1
        else:
            found = text.words(block, signs)
            h, owner = found.hashes, text.owners(found.bounds)
        order = np.lexsort((h, owner))
        h, owner = h[order], owner[order]
        first = np.flatnonzero(np.concatenate([[True], (h[1:] != h[:-1]) | (owner[1:] != owner[:-1])])[: len(h)])
        often, owner = np.diff(np.append(first, len(h))), owner[first]
        each = np.log2(np.maximum(1, words[owner] / often)).astype(np.uint64)
        for spelled, kept in ((h[first], slice(None)), (np.zeros(len(first), np.uint64), often > 1)):
            own = text.mix(spelled + np.uint64(kind)) + each
            numbers.append(text.mix(own[kept]) >> shift)
            rows.append(owner[kept])
    return np.concatenate(numbers).astype(np.int32), np.concatenate(rows)


def distinct_by_text(numbers: np.ndarray, rows: np.ndarray, count: int) -> list[np.ndarray]:
    """The distinct feature numbers of each of `count` texts."""
    keys = np.unique(rows.astype(np.int64) << 32 | numbers)
    return np.split((keys & 0xFFFFFFFF).astype(np.int32), np.searchsorted(keys >> 32, np.arange(1, count)))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, key: str, column: str) -> DataFrame:
    """`label` and `text` of at most `rows` labelled documents, chosen by a hash of the key.

    Only keys and labels are sorted; at most `rows` of them are broadcast to pick the texts.
    """
    known = labels.select(F.col(key).alias("_key"), F.col(label).cast("int").alias("label")).dropna().distinct()
    chosen = known.orderBy(F.xxhash64("_key"), "_key", "label").limit(rows)
    texts = docs.select(F.col(key).alias("_key"), F.coalesce(column, F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "_key").select(F.xxhash64("_key").alias("turn"), "label", "text")


def read_sample(batches, patterns, bits: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Features and labels of a sample, in the order of `turn`, so that fitting does not depend on partitions."""
    found, labels, turns = [], [], []
    for block in text.blocks(batches):
        found += distinct_by_text(*patterns(block, bits), block.rows.num_rows)
        labels.append(np.asarray(block.rows.column("label")))
        turns.append(np.asarray(block.rows.column("turn")))
    if not found:
        return [], np.zeros(0, int)
    order = np.argsort(np.concatenate(turns), kind="stable")
    return [found[i] for i in order], np.concatenate(labels)[order]


def weight_rows(weights: np.ndarray, extra: dict[int, float] | None = None) -> pa.RecordBatch:
    """The weights that are not zero as rows of (feature, weight)."""
    used = np.flatnonzero(weights)
    numbers = np.concatenate([used, np.array([*(extra or {})], np.int64)]).astype(np.int64)
    values = np.concatenate([weights[used], np.array([*(extra or {}).values()], float)]).astype(float)
    return pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(values)], ["feature", "weight"])
