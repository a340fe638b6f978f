"""Repeated passages: remove every byte that lies in a long string which also starts somewhere else.

Texts are UTF-8 bytes, and a string of `length` bytes is a repeat if it starts at two places at least, in one
text or in two. Sorting all suffixes would tell, but a passage that a third of all texts share would put
that many suffixes into one sorted bucket. So the suffixes are put into buckets, and buckets are settled by
counts that Spark can combine before it shuffles them:

1. Each start belongs to the bucket of its string's anchor, the 32 bytes in it that have the least hash. Equal
   strings have equal anchors at equal distances. Neighbouring starts mostly share an anchor, so a run of
   them is one row: the anchor's hash, and a hash of all bytes that the run's strings cover.
2. Where rows of a bucket cover equal bytes, all their starts repeat. A bucket with one row holds no repeat.
3. If a bucket holds different bytes, one row of each kind is cut into shorter runs, whose buckets are the bytes
   that all strings of a run have in common, and in a last round into single starts.

Hashes have 64 bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm import text
from encore.llm.scratch import Scratch, use_checkpoints

ANCHOR_BYTES = 32
# Starts in a run, in the rounds after the first.
RUNS = (32, 1)
_RUN = "bucket bigint, covered bigint, anchor int, low int, high int"


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every `width` neighbouring values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _rows(block: text.Block, owner: np.ndarray, bucket, covered, *places) -> pa.RecordBatch:
    places = [pa.array((p - block.offsets[owner]).astype(np.int32)) for p in places]
    keys = [block.rows.column(c).take(pa.array(owner)) for c in ("key", "version")]
    hashes = [pa.array(x.view(np.int64)) for x in (bucket, covered)]
    return pa.RecordBatch.from_arrays([*keys, *hashes, *places], ["key", "version", "bucket", "covered", "anchor", "low", "high"])


def anchored_runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """All starts of strings of `length` bytes, as runs that share an anchor."""
    for block in text.blocks(batches):
        n = len(block.data)
        if n < length:
            continue
        sums = text.prefix_sums(block.data)
        at = np.arange(n - ANCHOR_BYTES + 1)
        grams = text.range_hashes(sums, at, at + ANCHOR_BYTES)
        # The lowest bits hold the place, so the least value also says where it stands; the first wins a tie.
        bits = np.uint64(n.bit_length())
        least = sliding_minimum(grams >> bits << bits | at.astype(np.uint64), length - ANCHOR_BYTES + 1)
        anchor = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        fits = np.zeros(len(anchor) + 1, np.int8)
        sizes = np.diff(block.offsets)
        long = np.flatnonzero(sizes >= length)
        np.add.at(fits, block.offsets[long], 1)
        np.add.at(fits, block.offsets[long + 1] - length + 1, -1)
        fits = np.cumsum(fits[:-1]) > 0
        new = np.ones(len(anchor) + 1, bool)
        new[1:-1] = (anchor[1:] != anchor[:-1]) | (fits[1:] != fits[:-1])
        new[block.offsets[block.offsets < len(anchor)]] = True
        low = np.flatnonzero(new[:-1])
        high = np.append(low[1:], len(anchor)) - 1
        low, high = low[fits[low]], high[fits[low]]
        anchor = anchor[low]
        covered = text.range_hashes(sums, low, high + length) ^ text.mix((anchor - low).astype(np.uint64))
        yield _rows(block, np.searchsorted(block.offsets, low, "right") - 1, grams[anchor], covered, anchor, low, high)


def shorter_runs(batches: Iterator[pa.RecordBatch], length: int, size: int) -> Iterator[pa.RecordBatch]:
    """Each text's runs cut into runs of `size` starts, counted from their anchor."""
    for block in text.blocks(batches):
        runs = block.rows.column("runs")
        owner = np.repeat(np.arange(len(runs)), np.asarray(pa.compute.list_value_length(runs)))
        anchor, low, high = (np.asarray(runs.flatten().field(c)).astype(np.int64) + block.offsets[owner] for c in ("anchor", "low", "high"))
        first = (low - anchor) // size
        count = (high - anchor) // size - first + 1
        source = np.repeat(np.arange(len(count)), count)
        begin = anchor[source] + (first[source] + np.arange(len(source)) - np.repeat(np.cumsum(count) - count, count)) * size
        low, high = np.maximum(low[source], begin), np.minimum(high[source], begin + size - 1)
        sums = text.prefix_sums(block.data)
        common = text.range_hashes(sums, begin + size - 1, begin + length)
        covered = text.range_hashes(sums, low, high + length) ^ text.mix((low - begin).astype(np.uint64))
        yield _rows(block, owner[source], common, covered, anchor[source], low, high)


def without_repeats(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Each text's size, how much of it repeats in how many stretches, and the bytes that are left."""
    for block in text.blocks(batches):
        runs, out = block.rows.column("runs"), []
        for i, (start, end) in enumerate(zip(block.offsets[:-1], block.offsets[1:], strict=True)):
            data, found = block.data[start:end], runs[i].values
            left = data
            spans = 0
            if found is not None and len(found):
                change = np.zeros(len(data) + 1, np.int64)
                np.add.at(change, np.asarray(found.field("low")), 1)
                np.add.at(change, np.asarray(found.field("high")) + length, -1)
                gone = np.cumsum(change[:-1]) > 0
                spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                left = data[~gone]
            out.append((len(data), len(data) - len(left), spans, left.tobytes()))
        sizes, removed, spans, kept = zip(*out, strict=True)
        yield pa.RecordBatch.from_arrays(
            [block.rows.column("key"), *(pa.array(x, pa.int64()) for x in (sizes, removed, spans)), pa.array(kept, pa.binary())],
            ["key", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def remove_repeats(docs: DataFrame, length: int = 400, key: str = "doc_id", column: str = "text") -> DataFrame:
    """One row per row of `docs`: the key, `n_bytes`, `n_removed`, `n_spans` and `kept` (the bytes left).

    Null and empty texts have no bytes, and texts shorter than `length` lose none. Repeated rows and equal texts of at least `length` bytes lose everything, as each of
    their strings also starts in the other. Cuts may fall inside a character, so `kept` is binary. An empty
    table gives an empty result. Columns other than the key and the text are ignored.
    """
    spark = docs.sparkSession
    use_checkpoints(spark)
    kind = docs.schema[key].dataType.simpleString()
    texts = docs.select(F.col(key).alias("key"), F.xxhash64(column).alias("version"), F.coalesce(column, F.lit("")).alias("text"))
    schema = f"key {kind}, version bigint, {_RUN}"

    def with_runs(texts: DataFrame, runs: DataFrame, how: str) -> DataFrame:
        """Texts with the list of their runs; the list is part of its document and no longer than it."""
        listed = runs.groupBy("key", "version").agg(F.collect_list(F.struct("anchor", "low", "high")).alias("runs"))
        listed = listed.withColumnRenamed("key", "_key").withColumnRenamed("version", "_version").hint("merge")
        same = F.col("key").eqNullSafe(F.col("_key")) & (F.col("version") == F.col("_version"))
        return texts.select("key", "version", "text").join(listed, same, how).drop("_key", "_version")

    place = F.struct("key", "version", "anchor", "low", "high")
    long = texts.where(F.octet_length("text") >= length)
    with Scratch(spark) as scratch:
        repeated, runs = [], scratch.save(long.mapInArrow(partial(anchored_runs, length=length), schema), "runs-0")
        for turn, size in enumerate((*RUNS, None)):
            kinds = runs.groupBy("bucket", "covered").agg(F.count("*").alias("rows"), F.min(place).alias("first"))
            kinds = scratch.save(kinds, f"kinds-{turn}")
            equal = runs.join(kinds.where("rows > 1").select("bucket", "covered"), ["bucket", "covered"])
            repeated.append(scratch.save(equal.select("key", "version", "anchor", "low", "high"), f"repeated-{turn}"))
            scratch.drop(f"runs-{turn}")
            if size is not None:
                several = kinds.groupBy("bucket").count().where("count > 1").select("bucket")
                # The next round needs no other texts than these.
                long = scratch.save(with_runs(long, kinds.join(several, "bucket").select("first.*"), "inner"), f"texts-{turn}")
                runs = scratch.save(long.mapInArrow(partial(shorter_runs, length=length, size=size), schema), f"runs-{turn + 1}")
            scratch.drop(f"kinds-{turn}")
        # Single starts side by side become one run again: their distance to their number among them is the same.
        single = repeated.pop().select("key", "version", "low", F.floor(F.col("low") / 64).alias("part")).distinct()
        number = F.row_number().over(Window.partitionBy("key", "version", "part").orderBy("low"))
        single = single.withColumn("run", F.col("low") - number).groupBy("key", "version", "part", "run").agg(
            F.min("low").alias("low"), F.max("low").alias("high")
        )
        found = single.select("key", "version", F.col("low").alias("anchor"), "low", "high")
        for runs in repeated:
            found = found.unionByName(runs)
        marked = with_runs(texts, found.checkpoint(), "left")
    return marked.mapInArrow(
        partial(without_repeats, length=length), f"key {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    ).withColumnRenamed("key", key)
