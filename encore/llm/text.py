"""Words of whole texts as 64-bit hashes, computed on Arrow batches with numpy.

A batch's text column is one long byte array, so cutting it into words and hashing them takes a few
array operations for all documents together instead of a Python loop over words. Word hashes are
polynomial (a prefix sum of byte value times power gives every word's hash by subtraction) and then
mixed; two different words share a hash with a chance near 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in blocks of about this many bytes, which bounds a task's temporary arrays.
BLOCK_BYTES = 1 << 21

# Odd multiplier of the polynomial hash; its inverse modulo 2**64 exists because it is odd.
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

_BYTES = np.arange(256)
SPACES = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LOWERED = np.where(_UPPER, _BYTES + 32, _BYTES)
# Letters, digits and every byte of a non-ASCII character.
ALPHANUMERIC = ((_BYTES >= 48) & (_BYTES <= 57)) | _UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)


class Block(NamedTuple):
    """Some rows of a batch: the rows, their text bytes joined, and where each text starts and ends."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words in order: hash, and for each text the range of its words (`bounds[i]` to `bounds[i + 1]`)."""

    hashes: np.ndarray
    bounds: np.ndarray


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut record batches into blocks of whole texts; a null text counts as empty."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        texts = pc.fill_null(batch.column(batch.schema.get_field_index(column)).cast(pa.large_binary()), b"")
        _, ends, data = texts.buffers()
        offsets = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        low = 0
        while low < len(texts):
            high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, "right")) - 1)
            first = offsets[low]
            yield Block(batch.slice(low, high - low), data[first : offsets[high]], offsets[low : high + 1] - first)
            low = high


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_VALUES = mix(_LOWERED.astype(np.uint64) + np.uint64(1))
_CASED_VALUES = mix(_BYTES.astype(np.uint64) + np.uint64(1))


@lru_cache(maxsize=2)
def _powers(base: int, bits: int) -> np.ndarray:
    steps = np.full(1 << bits, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the hash's base and of its inverse."""
    bits = max(21, int(count).bit_length())
    return _powers(_BASE, bits)[:count], _powers(_BASE_INVERSE, bits)[:count]


def prefix_sums(data: np.ndarray, values: np.ndarray = _CASED_VALUES) -> np.ndarray:
    """Running polynomial sums, from which `range_hashes` gets the hash of any byte range."""
    up, _ = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[:-1], out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte range; equal bytes give equal hashes wherever they stand."""
    _, down = powers(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_ranges(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every maximal run of word bytes; no run crosses from one text to the next."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = is_word[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return starts, ends


def words(block: Block, is_word: np.ndarray = ~SPACES) -> Words:
    """Hashes of a block's words, A-Z lower-cased."""
    starts, ends = word_ranges(block.data, block.offsets, is_word)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), np.zeros(len(block.offsets), np.int64))
    hashes = range_hashes(prefix_sums(block.data, _VALUES), starts, ends)
    return Words(hashes, np.searchsorted(starts, block.offsets))


def owners(bounds: np.ndarray) -> np.ndarray:
    """For each word, the number of the text that it belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
