"""Benchmark decontamination: find training texts that hold test items, by BM25 retrieval.

The test items are the indexed documents and every passage of every training text is a query. An item's
score for a passage is the BM25 weight of the terms that they share, as a share of the item's whole weight,
so one threshold suits long and short items. Retrieval is a block-max search: items stand in small blocks,
each with the highest weight of every term in it, and a block is opened only if the passage's terms
could lift one of its items over the threshold. No item above the threshold is missed. Passages overlap by
half of their length, and the longest item fits into that half. Retrieved items are then verified word by
word: the passage's stretch must hold enough of the question and, if the benchmark has answers, of the answer.

The index is built for a limited number of items at a time and broadcast; further items are searched
in further rounds, so the size of a broadcast does not depend on the number of items.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from encore.llm import text

# Items in one broadcast index, and in one block of it.
INDEXED_ITEMS = 20_000
BLOCK_ITEMS = 16
# BM25's saturation and length parameters.
K1, B = 1.2, 0.75


@dataclass(frozen=True)
class BenchmarkIndex:
    """Postings of the items' terms (item, weight), the blocks' highest weights, and the items' own words."""

    ids: list
    terms: np.ndarray
    posting_bounds: np.ndarray
    posting_items: np.ndarray
    posting_weights: np.ndarray
    block_bounds: np.ndarray
    block_numbers: np.ndarray
    block_weights: np.ndarray
    highest: np.ndarray
    item_words: list[np.ndarray]
    question_lengths: np.ndarray


def build_index(ids: list, texts: list[str], answers: list[str | None]) -> BenchmarkIndex:
    """Index items by their words. An item without an answer is a question as a whole."""
    split, lengths = [], []
    for question, answer in zip(texts, answers, strict=True):
        batch = pa.RecordBatch.from_arrays([pa.array([question, answer or ""])], ["text"])
        found = text.words(next(text.blocks([batch], size=1 << 40)), text.ALPHANUMERIC)
        lengths.append(int(found.bounds[1]))
        split.append(found.hashes)
    items = np.repeat(np.arange(len(ids)), [len(w) for w in split])
    words = np.concatenate(split) if split else np.zeros(0, np.uint64)
    terms, codes = np.unique(words, return_inverse=True)
    pairs, counts = np.unique(codes.astype(np.int64) * len(ids) + items, return_counts=True)
    term, item = pairs // max(1, len(ids)), (pairs % max(1, len(ids))).astype(np.int32)
    frequency = np.bincount(term, minlength=len(terms))
    rarity = np.log(1 + (len(ids) - frequency + 0.5) / (frequency + 0.5))
    size = np.bincount(items, minlength=len(ids))
    weight = rarity[term] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * size[item] / max(1.0, size.mean())))
    weight = weight / np.bincount(item, weight, minlength=len(ids))[item]
    blocks, first = np.unique(term * len(ids) + item // BLOCK_ITEMS, return_index=True)
    tops = np.maximum.reduceat(weight, first) if len(first) else weight
    block_term, block = blocks // max(1, len(ids)), (blocks % max(1, len(ids))).astype(np.int32)
    highest = np.zeros(len(terms))
    np.maximum.at(highest, term, weight)
    edges = np.arange(len(terms) + 1)
    return BenchmarkIndex(
        ids, terms, np.searchsorted(term, edges), item, weight, np.searchsorted(block_term, edges), block, tops,
        highest, split, np.array(lengths, int),
    )


def gather(bounds: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all postings of `keys`, and for each the number of the key that it came from."""
    counts = bounds[keys + 1] - bounds[keys]
    source = np.repeat(np.arange(len(keys)), counts)
    within = np.arange(len(source)) - np.repeat(np.cumsum(counts) - counts, counts)
    return bounds[keys][source] + within, source


def retrieve(index: BenchmarkIndex, passages: np.ndarray, terms: np.ndarray, threshold: float) -> tuple[np.ndarray, ...]:
    """(passage, item, score) for every item that reaches the threshold; the input is distinct passage-term pairs."""
    # A passage whose terms' highest weights do not add up to the threshold cannot reach it with any item.
    bound = np.bincount(passages, index.highest[terms])
    able = bound[passages] >= threshold
    passages, terms = passages[able], terms[able]
    n = np.int64(len(index.ids))
    at, source = gather(index.block_bounds, terms)
    pairs, codes = np.unique(passages[source] * n + index.block_numbers[at], return_inverse=True)
    opened = pairs[np.bincount(codes, index.block_weights[at], minlength=len(pairs)) >= threshold]
    reached = np.isin(passages, np.unique(opened // n))
    passages, terms = passages[reached], terms[reached]
    at, source = gather(index.posting_bounds, terms)
    inside = np.isin(passages[source] * n + index.posting_items[at] // BLOCK_ITEMS, opened)
    at, source = at[inside], source[inside]
    pairs, codes = np.unique(passages[source] * n + index.posting_items[at], return_inverse=True)
    scores = np.bincount(codes, index.posting_weights[at], minlength=len(pairs))
    good = scores >= threshold
    return pairs[good] // n, (pairs[good] % n).astype(int), scores[good]


def held_share(words: np.ndarray, part: np.ndarray) -> float | None:
    """Share of `part`'s pairs of neighbouring words that stand side by side in `words` too; None if it has no words."""
    if len(part) < 2:
        return float(np.isin(part, words).mean()) if len(part) else None
    factor = np.uint64(0xA0761D6478BD642F)
    return float(np.isin(part[:-1] * factor + part[1:], words[:-1] * factor + words[1:]).mean())


def find_leaks(docs: DataFrame, items: DataFrame, *, threshold: float = 0.6, question: float = 0.6, answer: float = 0.5,
               key: str = "doc_id", column: str = "text", item_key: str = "item_id", item_text: str = "text",
               item_answer: str | None = None) -> DataFrame:
    """One row per document and test item that it holds: the keys, `score`, `question_share` and `answer_share`.

    `threshold` is the share of an item's BM25 weight that a passage must reach; `question` and `answer`
    are the shares of the item's neighbouring words that the passage must hold. Items without an answer are
    judged by all of their words together, and their `answer_share` is null.

    Case, punctuation and white space make no difference. Null and empty texts hold nothing, and null or
    wordless items are held by nothing. Each of several equal items, and each of several equal documents,
    gets its row; rows that repeat a key give one row with the highest shares. Empty tables give an
    empty result. Other columns are ignored.
    """
    spark = docs.sparkSession
    kinds = docs.schema[key].dataType.simpleString(), items.schema[item_key].dataType.simpleString()
    schema = f"{key} {kinds[0]}, {item_key} {kinds[1]}, score double, question_share double, answer_share double"
    answers = F.col(item_answer) if item_answer else F.lit(None).cast("string")
    tests = items.select(F.col(item_key).alias("id"), F.lower(item_text).alias("text"), F.lower(answers).alias("answer")).where("text is not null")
    parts = -(-tests.count() // INDEXED_ITEMS)
    texts = docs.select(F.col(key), F.lower(column).alias("text"))
    item_type = to_arrow_type(items.schema[item_key].dataType)
    found = spark.createDataFrame([], schema)
    for part in range(parts):
        rows = tests.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).collect()
        shared = spark.sparkContext.broadcast(build_index(*map(list, zip(*rows, strict=True)))) if rows else None
        if shared is not None:
            search = _searcher(shared, key, item_key, item_type, threshold, question, answer)
            found = found.unionByName(texts.mapInArrow(search, schema))
    best = [F.max(c).alias(c) for c in ("score", "question_share", "answer_share")]
    return found.groupBy(key, item_key).agg(*best)


def _searcher(shared, key: str, item_key: str, item_type: pa.DataType, threshold: float, question: float, answer: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        step = max(16, max(map(len, index.item_words)))
        for block in text.blocks(batches):
            found = text.words(block, text.ALPHANUMERIC)
            place = np.minimum(np.searchsorted(index.terms, found.hashes), len(index.terms) - 1)
            known = np.flatnonzero(index.terms[place] == found.hashes) if len(index.terms) else np.zeros(0, int)
            if not len(known):
                continue
            # Passage k of a text covers its words from k * step on, twice as many as the longest item has.
            owner = text.owners(found.bounds)[known]
            number = (known - found.bounds[owner]) // step
            first = np.cumsum(np.append(0, np.diff(found.bounds) // step + 2))
            passage = first[owner] + 1 + number
            pairs = np.unique(np.concatenate([passage, passage - 1]) * np.int64(len(index.terms)) + np.tile(place[known], 2))
            hits = retrieve(index, pairs // len(index.terms), pairs % len(index.terms), threshold)
            rows = []
            for p, item, score in zip(*hits, strict=True):
                row = int(np.searchsorted(first, p, "right")) - 1
                begin = found.bounds[row] + max(0, p - first[row] - 1) * step
                stop = min(found.bounds[row + 1], found.bounds[row] + (p - first[row] + 1) * step)
                cut = index.question_lengths[item]
                shares = [held_share(found.hashes[begin:stop], w) for w in np.split(index.item_words[item], [cut])]
                if all(share is None or share >= least for share, least in zip(shares, (question, answer), strict=True)):
                    rows.append((row, item, score, *shares))
            if rows:
                row, item, *values = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [block.rows.column(key).take(pa.array(row)), pa.array([index.ids[i] for i in item], item_type), *(pa.array(v, pa.float64()) for v in values)],
                    [key, item_key, "score", "question_share", "answer_share"],
                )

    return search
