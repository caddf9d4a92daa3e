"""Whole Arrow batches of texts as numpy arrays: bytes, words, lines and their hashes.

Every hash is a polynomial over the bytes (or words) modulo 2**64, taken from one
running sum per block, so any span of a block is hashed in constant time and equal
spans have equal hashes wherever they stand. A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SPACES = b" \t\n\x0b\x0c\r"
BLOCK_BYTES = 1 << 20
SHINGLE = 5

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_SPACE = np.isin(np.arange(256), list(SPACES))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CODES = np.random.default_rng(20240304).integers(0, 1 << 64, 256, dtype=np.uint64)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front if the table already has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits, in place."""
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(32)
    return h


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    p = np.full(size, base, np.uint64)
    p[0] = 1
    return np.cumprod(p, dtype=np.uint64)


def _power_table(base: int, n: int) -> np.ndarray:
    return _powers(base, max(2 * BLOCK_BYTES, 1 << (n + 1).bit_length()))


class Block:
    """Texts ``lo`` to ``hi`` of a batch: their bytes end to end, and where each starts."""

    def __init__(self, lo: int, data: np.ndarray, offsets: np.ndarray):
        self.lo, self.data, self.offsets = lo, data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def running(self, lower: bool = False) -> np.ndarray:
        """The running sum that :func:`span_hash` reads."""
        codes = _CODES[_LOWER] if lower else _CODES
        total = np.zeros(len(self.data) + 1, np.uint64)
        terms = codes[self.data]
        terms *= _power_table(_BASE, len(self.data))[:len(self.data)]
        np.cumsum(terms, out=total[1:])
        return total

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First byte and end of each word, and each text's first word (one more at the end)."""
        full = ~_IS_SPACE[self.data]
        first, last = full.copy(), full.copy()
        first[1:] &= ~full[:-1]
        last[:-1] &= ~full[1:]
        own = self.offsets[:-1][np.diff(self.offsets) > 0]
        ends = self.offsets[1:][np.diff(self.offsets) > 0] - 1
        first[own], last[ends] = full[own], full[ends]
        starts = np.flatnonzero(first)
        return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, self.offsets)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of each line (split at line feeds, which belong to no line), and
        each text's first line; an empty text has one empty line."""
        breaks = np.flatnonzero(self.data == 10)
        before = np.searchsorted(breaks, self.offsets)
        first = before + np.arange(len(self.offsets))
        starts, ends = np.empty(first[-1], np.int64), np.empty(first[-1], np.int64)
        starts[first[:-1]], ends[first[1:] - 1] = self.offsets[:-1], self.offsets[1:]
        text = np.searchsorted(self.offsets, breaks, side="right") - 1
        at = np.arange(len(breaks)) + text
        ends[at], starts[at + 1] = breaks, breaks + 1
        return starts, ends, first


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """The column's texts in blocks of at most ``limit`` bytes (or one longer text)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, where, content = column.buffers()
    offsets = np.frombuffer(where, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(content, np.uint8) if content else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + limit, side="right")) - 1)
        yield Block(lo, data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo])
        lo = hi


def span_hash(running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans from ``starts`` to ``ends``."""
    h = running[ends] - running[starts]
    h *= _power_table(_INVERSE, len(running))[starts]
    return mix(h)


def shingles(words: np.ndarray, first: np.ndarray, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and each text's first run.

    ``words`` are word hashes and ``first`` each text's first word. A text with fewer
    words has its whole sequence as its one run, one without words has none.
    """
    count = np.diff(first)
    runs = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    at = np.concatenate([[0], np.cumsum(runs)])
    begin = np.repeat(first[:-1] - at[:-1], runs) + np.arange(at[-1])
    length = np.repeat(np.minimum(count, size), runs)
    h = length.astype(np.uint64)
    for k in range(size):
        inside = length > k
        if inside.all():
            h = (h ^ (h >> np.uint64(31))) * np.uint64(_BASE) + words[begin + k]
        else:
            h[inside] = (h[inside] ^ (h[inside] >> np.uint64(31))) * np.uint64(_BASE) + words[begin[inside] + k]
    return mix(h), at
