"""Vectorised arithmetic on the words and lines of many texts at once.

The texts of an Arrow column lie behind each other in one byte buffer. Finding words,
hashing them and hashing runs of them are then a few NumPy passes over that buffer,
whatever the number of texts. Spark deals the rows out; these helpers only see the
rows of one task, a few megabytes at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are taken together up to this many bytes; a longer text is a block by itself.
BLOCK_BYTES = 1 << 21
_ODD = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class TextBlock:
    """Rows ``first`` to ``last`` of a column: their bytes and where each text lies."""

    first: int
    last: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many of the marked bytes each text has."""
        total = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return total[self.ends] - total[self.starts]


@dataclass
class Spans:
    """Byte spans in a block, each inside one text."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray


def blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a string column into blocks; a null is an empty text."""
    column = column.fill_null("") if column.null_count else column
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset :][: len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + max_bytes, "right")) - 1)
        last = min(last, len(column))
        own = at[first : last + 1] - at[first]
        yield TextBlock(first, last, raw[at[first] : at[last]], own[:-1], own[1:])
        first = last


def byte_table(chars: bytes) -> np.ndarray:
    """A lookup table that is true for the given bytes."""
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


def runs(block: TextBlock, inside: np.ndarray) -> Spans:
    """The maximal runs of marked bytes; a run never crosses texts."""
    n = len(inside)
    full = block.ends > block.starts
    before, after = np.zeros(n, bool), np.zeros(n, bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[block.starts[full]] = False
    after[block.ends[full] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return Spans(starts, ends, np.searchsorted(block.ends, starts, "right"))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that close inputs get unrelated outputs."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n + 1, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


class SpanHasher:
    """64-bit hashes of any spans of a block, from prefix sums over its bytes."""

    BASE = 0x5851F42D4C957F2D

    def __init__(self) -> None:
        self._up = self._down = np.empty(0, np.uint64)

    def __call__(self, block: TextBlock, spans: Spans) -> np.ndarray:
        n = len(block.data)
        if n >= len(self._up):
            self._up = _powers(self.BASE, max(n, BLOCK_BYTES))
            self._down = _powers(pow(self.BASE, -1, 1 << 64), max(n, BLOCK_BYTES))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((block.data.astype(np.uint64) + np.uint64(1)) * self._up[:n], out=sums[1:])
        own = (sums[spans.ends] - sums[spans.starts]) * self._down[spans.starts]
        return mix(own ^ (spans.ends - spans.starts).astype(np.uint64) * _ODD)


def ngrams(hashes: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` consecutive spans of one text, and where each begins."""
    m = len(hashes) - n + 1
    if m <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    total = np.zeros(m, np.uint64)
    for k in range(n):
        total = (total ^ hashes[k : k + m]) * np.uint64(0xD6E8FEB86659FD93)
        total ^= total >> np.uint64(32)
    at = np.flatnonzero(text[:m] == text[n - 1 :])
    return mix(total[at]), at


def by_text(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Make equal hashes of different texts differ."""
    return mix(hashes + text.astype(np.uint64) * _ODD)
