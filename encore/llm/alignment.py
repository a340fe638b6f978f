"""Alignment of two tokenizers: which tokens of one cover the same bytes as which tokens of the other.

A byte-level BPE tokenizer (A) reads a space and the text, a sentencepiece model (B) the text, before which it puts
a space itself; so both cut the same bytes. For each token start, an as-of merge finds the token of the other side
that covers it. The union of both directions holds all overlaps, and overlaps whose tokens end together close a
group: the smallest stretch that both sides cut out whole. All tokens of a group are linked with each other.

Both tokenizers cut in front of a single space that a word follows, so texts are taken apart there, and equal
pieces of a block of texts are encoded and aligned once. How often two ids are linked is a count of documents over
the whole table. Blocks send it the pairs that they hold with their counts and get the sums back, so the largest
message is one block's pairs, and a pair that stands in every document is one row per block.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm import text
from encore.llm.scratch import Scratch, use_checkpoints

# Text bytes that are aligned together; larger blocks share more pieces and take more memory.
BLOCK_BYTES = 1 << 23
# Distinct pieces that are aligned in one go, and text bytes whose pairs are counted in one go.
SLICE_PIECES, SLICE_BYTES = 1 << 15, 1 << 20
COUNTS = ("n_a", "n_b", "n_groups", "n_overlaps", "n_links")
_HELD = "array<struct<pair: bigint, docs: int>>"


class Tokenizers(NamedTuple):
    """Both tokenizers, each with the bytes of its ids, and whether texts may be cut in front of words."""

    a: object
    b: object
    a_bytes: pa.Array
    b_bytes: pa.Array
    listed: pa.Array
    by_words: bool


def byte_characters() -> dict[str, int]:
    """The character that byte-level BPE writes for each byte: itself if printable, else one from 256 on, in order."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=2)
def load(byte_bpe: bytes, pieces: bytes) -> Tokenizers:
    """Tokenizers from the contents of their files."""
    import sentencepiece
    from tokenizers import Tokenizer

    a = Tokenizer.from_buffer(byte_bpe)
    a.encode_special_tokens = True  # their strings in a text are plain text
    b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
    as_byte = byte_characters()
    words = [a.id_to_token(i) or "" for i in range(a.get_vocab_size())]
    a_bytes = [bytes(as_byte.get(c, 63) for c in w) for w in words]
    names = [b.id_to_piece(i) for i in range(b.get_piece_size())]
    b_bytes = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
    split = json.loads(byte_bpe).get("pre_tokenizer") or {}
    by_words = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not any("▁" in p.lstrip("▁") for p in names)
    # Ids as they are listed: followed by a comma, or by what closes their side of a group.
    listed = [b"%d%c" % (i, c) for n, last in ((len(words), b"|"), (len(names), b";")) for i in range(n) for c in b"," + last]
    return Tokenizers(a, b, pa.array(a_bytes, pa.large_binary()), pa.array(b_bytes, pa.large_binary()), pa.array(listed, pa.large_binary()), by_words)


def buffer_of(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary array, joined, and where each value starts and ends."""
    _, ends, data = array.buffers()
    offsets = np.frombuffer(ends, np.int64)[array.offset : array.offset + len(array) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def as_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of `buffer_of`."""
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))])


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts may be cut: at their starts, and at single spaces before ASCII characters or Latin letters."""
    after = np.append(data[1:], np.uint8(32))
    before = np.append(np.uint8(32), data[:-1])
    cut = (data == 32) & (before != 32) & (((after > 32) & (after < 127)) | ((after >= 0xC3) & (after <= 0xC9)))
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(cut)


def spread(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ranges of `count` numbers from `first`: the range of each number, and the numbers."""
    owner = np.repeat(np.arange(len(count)), count)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + first[owner]


class Side(NamedTuple):
    """One tokenizer's tokens of many pieces: ids, and the number of each token's piece."""

    ids: np.ndarray
    owner: np.ndarray


def encode(pieces: list[str], with_: Tokenizers) -> tuple[Side, Side]:
    """Tokens of texts that each begin with a space."""
    sides = []
    for found in (
        [x.ids for x in with_.a.encode_batch_fast(pieces, add_special_tokens=False)],
        with_.b.encode([x[1:] for x in pieces], num_threads=1),
    ):
        counts = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter(chain.from_iterable(found), np.int64, int(counts.sum()))
        sides.append(Side(ids, np.repeat(np.arange(len(found)), counts)))
    return sides[0], sides[1]


def keeps_bytes(side: Side, bytes_of: pa.Array, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each piece's tokens, joined, are its bytes."""
    sizes = np.diff(buffer_of(bytes_of)[1])
    right = np.bincount(side.owner, sizes[side.ids], len(offsets) - 1) == np.diff(offsets)
    joined, _ = buffer_of(bytes_of.take(pa.array(side.ids[right[side.owner]])))
    given = data[np.repeat(right, np.diff(offsets))]
    ends = np.cumsum(np.diff(offsets)[right])
    wrong = np.searchsorted(ends, np.flatnonzero(joined != given), "right")
    right[np.flatnonzero(right)[wrong]] = False
    return right


class Links(NamedTuple):
    """Linked ids in order of their pieces: the piece, the pair (A's id in the upper half), and how often it is linked."""

    owner: np.ndarray
    pair: np.ndarray
    times: np.ndarray


class Aligned(NamedTuple):
    """What is known of each piece, by its number, and the links of all pieces."""

    sound: np.ndarray
    counts: dict[str, np.ndarray]
    listed: pa.Array
    links: Links


def align(pieces: pa.Array, with_: Tokenizers) -> Aligned:
    """Groups and links of distinct pieces of text."""
    data, offsets = buffer_of(pieces)
    n = len(pieces)
    a, b = encode([x.decode("utf-8", "replace") for x in pieces.to_pylist()], with_)
    sound = keeps_bytes(a, with_.a_bytes, data, offsets) & keeps_bytes(b, with_.b_bytes, data, offsets)
    frames = []
    for side, bytes_of in ((a, with_.a_bytes), (b, with_.b_bytes)):
        kept = sound[side.owner]
        ids, owner = side.ids[kept], side.owner[kept]
        end = np.cumsum(np.diff(buffer_of(bytes_of)[1])[ids])
        frames.append(pd.DataFrame({"piece": owner, "start": np.append(0, end[:-1])[: len(end)], "end": end, "id": ids}))
    a, b = frames
    ab, ba = (
        pd.merge_asof(x[["piece", "start", "end"]], y[["piece", "start", "end"]].assign(begin=y.start), on="start", by="piece", suffixes=("", "_other"))
        for x, y in ((a, b), (b, a))
    )
    # Tokens that start together are found in both directions.
    overlaps = pd.concat([ab, ba[ba.start != ba.begin]])
    closing = overlaps[overlaps.end == overlaps.end_other]
    order = np.argsort(closing.end.to_numpy())
    ends, group_owner = closing.end.to_numpy()[order], closing.piece.to_numpy()[order]
    for side in (a, b):
        side["group"] = np.searchsorted(ends, side.end.to_numpy())
    a_group, b_group = a.group.to_numpy(), b.group.to_numpy()
    groups = np.arange(len(ends))
    a_first, b_first = np.searchsorted(a_group, groups), np.searchsorted(b_group, groups)
    a_count, b_count = (np.bincount(x, minlength=len(ends)) for x in (a_group, b_group))

    # The list of ids: A's tokens of a group, then B's.
    items = np.empty(len(a) + len(b), np.int64)
    last = np.append(a_group[1:] != a_group[:-1], True)[: len(a)]
    items[np.arange(len(a)) + b_first[a_group]] = 2 * a.id.to_numpy() + last
    last = np.append(b_group[1:] != b_group[:-1], True)[: len(b)]
    items[np.arange(len(b)) + (a_first + a_count)[b_group]] = 2 * (len(with_.a_bytes) + b.id.to_numpy()) + last
    joined, at = buffer_of(with_.listed.take(pa.array(items)))
    tokens = np.bincount(a.piece, minlength=n) + np.bincount(b.piece, minlength=n)
    listed = as_binary(joined, at[np.append(0, np.cumsum(tokens))])

    # Links by distinct ids of a group, so that a long stretch of one repeated token stays small.
    x, y = (np.unique(side.group.to_numpy() << 32 | side.id.to_numpy(), return_counts=True) for side in (a, b))
    (x_group, x_id), (y_group, y_id) = ((keys >> 32, keys & 0xFFFFFFFF) for keys, _ in (x, y))
    partners = np.bincount(y_group, minlength=len(ends))
    left, right = spread((np.cumsum(partners) - partners)[x_group], partners[x_group])
    links = Links(group_owner[x_group[left]], x_id[left] << 32 | y_id[right], x[1][left] * y[1][right])
    counts = {
        "n_a": np.bincount(a.piece, minlength=n),
        "n_b": np.bincount(b.piece, minlength=n),
        "n_groups": np.bincount(group_owner, minlength=n),
        "n_overlaps": np.bincount(overlaps.piece, minlength=n),
        "n_links": np.bincount(group_owner, a_count * b_count, n).astype(np.int64),
    }
    return Aligned(sound, counts, listed, links)


def align_in_slices(pieces: pa.Array, with_: Tokenizers) -> Aligned:
    """`align` for many pieces, with the memory for a few."""
    found = [align(pieces.slice(low, SLICE_PIECES), with_) for low in range(0, max(1, len(pieces)), SLICE_PIECES)]
    owners = [x.links.owner + i * SLICE_PIECES for i, x in enumerate(found)]
    return Aligned(
        np.concatenate([x.sound for x in found]),
        {c: np.concatenate([x.counts[c] for x in found]) for c in COUNTS},
        pa.concat_arrays([x.listed for x in found]),
        Links(np.concatenate(owners), *(np.concatenate([x.links[i] for x in found]) for i in (1, 2))),
    )


def align_blocks(batches: Iterator[pa.RecordBatch], byte_bpe: bytes, pieces: bytes) -> Iterator[pa.RecordBatch]:
    """A row for each text, and one for each block that lists its linked pairs with the number of texts that hold them.

    A text's pairs are numbers in that list.
    """
    with_ = load(byte_bpe, pieces)
    partition = TaskContext.get().partitionId()
    names = ["block", "key", *COUNTS, "groups_sha256", "pairs", "times", "held"]
    held_type = pa.list_(pa.struct([("pair", pa.int64()), ("docs", pa.int32())]))
    for number, block in enumerate(text.blocks(batches, size=BLOCK_BYTES)):
        sizes = np.diff(block.offsets)
        starts = word_starts(block.data, block.offsets) if with_.by_words else block.offsets[:-1][sizes > 0]
        coded = as_binary(block.data, np.append(starts, len(block.data))).dictionary_encode()
        piece_of = np.asarray(coded.indices)
        found = align_in_slices(coded.dictionary, with_)
        pairs, pair_of = np.unique(found.links.pair, return_inverse=True)
        per_piece = np.bincount(found.links.owner, minlength=len(coded.dictionary))
        first_link = np.cumsum(per_piece) - per_piece
        docs = np.zeros(len(pairs), np.int64)
        block_id, keys, low = partition << 32 | number, block.rows.column("key"), 0
        while low < len(sizes):
            high = max(low + 1, int(np.searchsorted(block.offsets, block.offsets[low] + SLICE_BYTES, "right")) - 1)
            here = slice(*np.searchsorted(starts, block.offsets[[low, high]]))
            piece, owner = piece_of[here].astype(np.int64), np.searchsorted(block.offsets, starts[here], "right") - 1 - low
            rows = high - low
            broken = np.zeros(rows, bool)
            broken[owner[~found.sound[piece]]] = True
            piece, owner = piece[~broken[owner]], owner[~broken[owner]]
            counts = [pa.array(np.bincount(owner, found.counts[c][piece], rows).astype(np.int64)) for c in COUNTS]
            listed, at = buffer_of(found.listed.take(pa.array(piece)))
            ends = at[np.cumsum(np.bincount(owner, minlength=rows))].tolist()
            listed = memoryview(np.ascontiguousarray(listed))
            digests = [hashlib.sha256(listed[i : j - 1]).hexdigest() if i < j else "" for i, j in zip([0, *ends[:-1]], ends, strict=True)]

            # Pairs of each text: those of its distinct pieces, added up.
            held, often = np.unique(owner * len(per_piece) + piece, return_counts=True)
            owner, piece = np.divmod(held, max(1, len(per_piece)))
            source, link = spread(first_link[piece], per_piece[piece])
            held, inverse = np.unique(owner[source] * len(pairs) + pair_of[link], return_inverse=True)
            times = np.bincount(inverse, often[source] * found.links.times[link], len(held)).astype(np.int64)
            owner, pair = np.divmod(held, max(1, len(pairs)))
            docs += np.bincount(pair, minlength=len(pairs))
            bounds = pa.array(np.searchsorted(owner, np.arange(rows + 1)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(bounds, pa.array(x)) for x in (pair.astype(np.int32), times)]
            columns = [keys.slice(low, rows), *counts, pa.array(digests), *lists]
            yield pa.RecordBatch.from_arrays([pa.array([block_id] * rows), *columns, pa.nulls(rows, held_type)], names)
            low = high
        values = pa.StructArray.from_arrays([pa.array(pairs), pa.array(docs.astype(np.int32))], ["pair", "docs"])
        listed = pa.ListArray.from_arrays(pa.array([0, len(pairs)], pa.int32()), values)
        yield pa.RecordBatch.from_arrays([pa.array([block_id]), *(pa.nulls(1, x.type) for x in columns), listed], names)


def add_counts(texts: pa.Table, pairs: pa.Table) -> pa.Table:
    """A block's texts with the counts of their links; `pairs` has the counts of the block's pairs, by place."""
    place = np.asarray(pairs.column("place"))
    count, best = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
    count[place], best[place] = np.asarray(pairs.column("count")), np.asarray(pairs.column("best"))
    texts = texts.combine_chunks()
    lists = texts.column("pairs").combine_chunks()
    owner = np.repeat(np.arange(len(texts)), np.asarray(pa.compute.list_value_length(lists)))
    pair, times = np.asarray(lists.flatten()), np.asarray(texts.column("times").combine_chunks().flatten())
    sums = []
    for values in (times * best[pair], times * count[pair]):
        total = np.zeros(len(texts), np.int64)
        np.add.at(total, owner, values)
        sums.append(pa.array(total))
    return pa.table([texts.column(c) for c in ("key", *COUNTS)] + sums + [texts.column("groups_sha256")], ["key", *COUNTS, "n_best", "count_sum", "groups_sha256"])


def align_tokens(docs: DataFrame, byte_bpe: str, pieces: str, *, key: str = "doc_id", column: str = "text") -> DataFrame:
    """One row per row of `docs`: the key, and how the tokens of both tokenizers lie over each other in the text.

    `byte_bpe` and `pieces` are the tokenizers' files, which only the driver reads. `n_a` and `n_b` count tokens,
    `n_groups` groups, `n_overlaps` pairs of tokens that share bytes, `n_links` pairs of tokens in one group. An id
    pair's count is the number of rows that hold it linked: `count_sum` adds it up over links, and `n_best` counts
    the links whose count is the highest that their A id has. `groups_sha256` is the SHA-256 of the groups' ids, such as
    `a1,a2|b1;a3|b2,b3`.

    Texts that are null or empty, or that a tokenizer changes, have no tokens: zeros and an empty digest. Texts are
    encoded whole, however long they are. Repeated rows each count. An empty table gives an empty result. Other columns are ignored.
    """
    spark = docs.sparkSession
    use_checkpoints(spark)
    files = []
    for path in (byte_bpe, pieces):
        with open(path, "rb") as file:
            files.append(file.read())
    shared = spark.sparkContext.broadcast(files)  # two files of fixed size
    kind = docs.schema[key].dataType.simpleString()
    counts = ", ".join(f"{c} bigint" for c in COUNTS)
    texts = docs.select(F.col(key).alias("key"), F.when(F.col(column) != "", F.concat(F.lit(" "), column)).alias("text"))
    with Scratch(spark) as scratch:
        blocks = texts.mapInArrow(
            lambda batches: align_blocks(batches, *shared.value),
            f"block bigint, key {kind}, {counts}, groups_sha256 string, pairs array<int>, times array<bigint>, held {_HELD}",
        )
        blocks = scratch.save(blocks, "blocks")
        held = blocks.where("held is not null").select("block", F.posexplode("held").alias("place", "h")).select("block", "place", "h.*")
        total = held.groupBy("pair").agg(F.sum("docs").alias("count")).withColumn("a", F.shiftright("pair", 32))
        total = scratch.save(total, "pairs")
        highest = total.groupBy("a").agg(F.max("count").alias("highest"))
        # One row for each id of A's vocabulary.
        total = total.join(F.broadcast(highest), "a").select("pair", "count", (F.col("count") == F.col("highest")).cast("bigint").alias("best"))
        counted = held.join(total, "pair").select(F.col("block").alias("of_block"), "place", "count", "best")
        result = (
            blocks.where("held is null")
            .select("block", "key", *COUNTS, "groups_sha256", "pairs", "times")
            .groupBy("block")
            .cogroup(counted.groupBy("of_block"))
            .applyInArrow(add_counts, f"key {kind}, {counts}, n_best bigint, count_sum bigint, groups_sha256 string")
        )
        return result.withColumnRenamed("key", key).checkpoint()
