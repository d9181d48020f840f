"""Words and word n-grams of many texts at once, as numpy arrays of hashes.

A word is a run of ASCII letters and digits and of all non-ASCII characters;
A-Z count as a-z.  A word's hash is a polynomial over its bytes, read off
prefix sums, so a batch needs no loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 19  # bytes hashed at a time: bounds the memory for a text of any length
SLICE = 1 << 21  # bytes of text that a batch is cut into

_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_IS_WORD = (_BYTES >= 128) | ((_LOWER >= 97) & (_LOWER <= 122)) | ((_BYTES >= 48) & (_BYTES <= 57))
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit integers evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LETTER = mix(_LOWER.astype(np.uint64) + np.uint64(1))
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse."""
    size = max(BLOCK, n) + 1
    if size not in _powers:
        _powers.clear()
        table = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            table.append(np.multiply.accumulate(steps))
        _powers[size] = tuple(table)
    return _powers[size]


class Words(NamedTuple):
    """Words in order: hash, text number, and byte positions in ``data``."""

    hashes: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray

    def word(self, i: int) -> bytes:
        return _LOWER[self.data[self.start[i]:self.end[i]]].tobytes()


def text_slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``SLICE`` bytes of text, at least one row each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes)
    at = 0
    while at < len(sizes):
        before = ends[at - 1] if at else 0
        upto = max(at + 1, int(np.searchsorted(ends, before + SLICE, "right")))
        yield batch.slice(at, upto - at)
        at = upto


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end, and where each starts (one more than texts); null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def words_of(texts: pa.Array) -> Words:
    data, offsets = text_bytes(texts)
    inside = _IS_WORD[data]
    joined = np.zeros(len(data) + 1, bool)  # whether a word goes on from the byte before
    joined[1:-1] = inside[1:] & inside[:-1]
    joined[offsets] = False
    start = np.flatnonzero(inside & ~joined[:-1])
    end = np.flatnonzero(inside & ~joined[1:]) + 1
    hashes = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        low = start[at]
        upto = max(at + 1, int(np.searchsorted(end, low + BLOCK, "right")))
        span = data[low:end[upto - 1]]
        power, inverse = _power_tables(len(span))
        sums = np.zeros(len(span) + 1, np.uint64)
        np.cumsum(_LETTER[span] * power[:len(span)], out=sums[1:])
        s, e = start[at:upto] - low, end[at:upto] - low
        hashes[at:upto] = (sums[e] - sums[s]) * inverse[s]
        at = upto
    return Words(mix(hashes), np.searchsorted(offsets, start, "right") - 1, start, end, data)


def ngram_hashes(words: Words, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For n = 1 to ``longest``: n, where the n-grams within one text start, and their hashes."""
    total = np.zeros(len(words.hashes), np.uint64)
    for n in range(1, longest + 1):
        keep = max(0, len(words.hashes) - n + 1)
        factor = np.uint64(pow(_BASE, n, 1 << 64) | 1)
        total = total[:keep] + words.hashes[n - 1:] * factor
        inside = np.flatnonzero(words.text[:keep] == words.text[n - 1:])
        yield n, inside, mix(total[inside] + np.uint64(n))
