"""Words of many documents as numpy arrays, straight from Arrow's UTF-8 buffers.

A word is a maximal run of bytes other than space and the control characters
tab to carriage return. Those separators are ASCII, so words can be cut and
hashed on UTF-8 bytes without decoding. All hashes are 64-bit and depend on
nothing but the hashed words, so every task computes the same values.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 18
PIECE_ROWS = 1 << 12
_LETTER = np.random.default_rng(20240401).integers(1, (1 << 64) - 1, 256, dtype=np.uint64)
_LETTER_BASE = 0x9E3779B97F4A7C15 & ~7 | 5
WINDOW_BASES = (0xD1342543DE82EF95 & ~7 | 5, 0xAF251AF3B0F025B5 & ~7 | 5)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i from 0 to at least n - 1."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        size = max(1 << 12, 1 << int(n - 1).bit_length())
        known = np.full(size, base, np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if size <= 2 * PIECE_BYTES:
            _powers[base] = known
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of ``values[start:end]`` for every pair; equal runs get equal hashes wherever they lie."""
    n = len(values)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(values * powers(base, n), out=total[1:])
    inverse = pow(base, -1, 1 << 64)
    return mix((total[ends] - total[starts]) * powers(inverse, n + 1)[starts])


@dataclass
class Words:
    """Words of consecutive documents: document i has words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and each document's offsets in them; null counts as empty."""
    column = pc.fill_null(column, "") if column.null_count else column
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets.astype(np.int64) - int(offsets[0])


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of consecutive documents start and end in their bytes."""
    inside = (data != 32) & ((data < 9) | (data > 13))
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    stops[:-1] &= ~inside[1:] | edge[1:-1]
    return np.flatnonzero(begins), np.flatnonzero(stops) + 1


def words(column: pa.Array, lower: bool = False) -> Words:
    """Cut and hash the words of every document of a string column."""
    data, offsets = text_bytes(column)
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    starts, ends = word_bounds(data, offsets)
    hashes = np.zeros(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + PIECE_BYTES, "right")))
        block = _LETTER[data[low : ends[to - 1]]]
        hashes[at:to] = run_hashes(block, starts[at:to] - low, ends[at:to] - low, _LETTER_BASE)
        at = to
    return Words(data, offsets, starts, ends, hashes, np.searchsorted(starts, offsets))


def joined(found: Words, kept: np.ndarray) -> pa.Array:
    """Text of each document's kept words, one space between them."""
    before = np.concatenate([[0], np.cumsum(kept)])
    docs = np.repeat(np.arange(len(found.counts)), found.counts)
    follows = kept & (before[:-1] > before[found.first[:-1]][docs])
    step = np.zeros(len(found.data) + 1, np.int8)
    # The separator before a word becomes its space; words that touch can't be two words.
    step[found.starts[kept] - follows[kept]] += 1
    step[found.ends[kept]] -= 1
    inside = np.cumsum(step[:-1], dtype=np.int8).view(bool)
    data = found.data.copy()
    data[found.starts[follows] - 1] = 32
    offsets = np.concatenate([[0], np.cumsum(inside)])[found.offsets]
    return pa.LargeStringArray.from_buffers(len(found.counts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[inside]))


def pieces(batches: Iterator[pa.RecordBatch], *columns: str, size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most PIECE_ROWS rows and ``size`` bytes of text, or one longer row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = sum(
            pc.fill_null(pc.binary_length(batch.column(c)), 0).to_numpy(zero_copy_only=False).astype(np.int64) for c in columns
        )
        total = np.concatenate([[0], np.cumsum(sizes)])
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(total, total[at] + size, "right")) - 1)
            to = min(to, at + PIECE_ROWS)
            yield batch.slice(at, to - at)
            at = to


def windows(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and document of every run of ``size`` consecutive words within one document."""
    per_doc = np.maximum(found.counts - size + 1, 0)
    docs = np.repeat(np.arange(len(per_doc)), per_doc)
    begin = np.cumsum(per_doc) - per_doc
    return np.arange(len(docs)) - begin[docs] + found.first[:-1][docs], docs


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[:-step], out[step:]) if len(out) > step else out[:0]
        have += step
    return out
