"""Words of whole texts as 64-bit codes, computed with numpy on Arrow columns.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Codes of words and of word sequences are differences of prefix sums, so every
sequence costs the same, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are worked on in slices of about so many bytes, which bounds a task's memory.
SLICE_BYTES = 2_000_000

SPACES = b" \t\n\x0b\x0c\r"
IS_SPACE = np.isin(np.arange(256), list(SPACES))

# Odd multipliers: they have an inverse modulo 2**64.
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD1B54A32D192ED03
SECOND_BASE = 0xA0761D6478BD642F

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for ``i`` below ``n``."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 4096), base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return have[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit codes."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODE = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BYTE_BASE))


def prefix_sums(codes: np.ndarray, base: int) -> np.ndarray:
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers(base, len(codes)), out=sums[1:])
    return sums


def span_codes(sums: np.ndarray, start: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    """One code per span [start, end) of what the prefix sums cover; equal spans have equal
    codes wherever they stand."""
    back = powers(pow(base, -1, 2**64), len(sums))
    return mixed((sums[end] - sums[start]) * back[start] + (end - start).astype(np.uint64))


class Words:
    """The words of several texts, parted by the bytes in ``is_gap``, in order: ``text`` (index of a word's text), ``start`` and
    ``end`` (byte offsets in ``data``), ``first`` (index of each text's first word, and at the
    end the number of words)."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, is_gap: np.ndarray = IS_SPACE):
        self.data = data
        inside = ~is_gap[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        after_gap = np.ones(len(data), bool)
        after_gap[1:] = ~inside[:-1]
        before_gap = np.ones(len(data), bool)
        before_gap[:-1] = ~inside[1:]
        self.start = np.flatnonzero(inside & (after_gap | edge[:-1]))
        self.end = np.flatnonzero(inside & (before_gap | edge[1:])) + 1
        self.first = np.searchsorted(self.start, offsets)
        self.text = np.repeat(np.arange(len(offsets) - 1), np.diff(self.first))

    def codes(self) -> np.ndarray:
        sums = prefix_sums(BYTE_CODE[self.data], BYTE_BASE)
        return span_codes(sums, self.start, self.end, BYTE_BASE)


def raw_texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset of each text (null: empty)."""
    if column.null_count:
        column = column.fill_null("")
    width = np.int32 if pa.types.is_string(column.type) else np.int64
    _, offsets, data = column.buffers()
    if not len(column) or not data or not data.size:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, width)[column.offset:column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES
                ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive rows [lo, hi) of a string column, whole texts each, with their bytes and
    offsets. A slice exceeds ``max_bytes`` only when it is a single text."""
    data, offsets = raw_texts(column)
    lo = 0
    while lo < len(column):
        hi = int(np.searchsorted(offsets, offsets[lo] + max_bytes, "right")) - 1
        hi = min(max(hi, lo + 1), len(column))
        yield lo, hi, data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]
        lo = hi
