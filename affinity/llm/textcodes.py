"""Words and word n-grams of whole text columns as 64-bit codes.

Tasks receive text as Arrow columns.  The functions here find all words of a
block of documents at once and hash them with numpy, straight from the column's
UTF-8 bytes, so no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Documents are handled in blocks of about this many bytes; a longer document is
# a block of its own.
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def series(base):
        out = np.full(n + 1, base, dtype=np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return series(_BASE), series(_INVERSE)


def span_codes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One code for each span ``[start, end)`` of ``codes``: equal spans, equal codes."""
    size = 1 << max(20, (len(codes)).bit_length())
    power, inverse = _powers(size)
    total = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * power[: len(codes)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts])


@dataclass
class Block:
    """Neighbouring rows of a text column: their bytes and where each row begins."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cuts a string column into blocks of whole rows; a null row is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    column = column.cast(pa.large_string()).fill_null("")
    _, at, data = column.buffers()
    offsets = np.frombuffer(at, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield Block(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


@dataclass
class Words:
    """Words of a block: byte spans, codes, and the first word of each row."""

    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    rows: np.ndarray

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))


def words(block: Block, is_word: np.ndarray, lower: bool = True) -> Words:
    """Maximal runs of bytes for which ``is_word`` holds; a run ends with its row."""
    inside = np.zeros(len(block.data) + 1, dtype=bool)
    inside[:-1] = is_word[block.data]
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    cuts = block.offsets[:-1][block.offsets[:-1] < len(block.data)]
    begins[cuts] = inside[cuts]
    stops = inside[:-1] & ~inside[1:]
    cuts = cuts[cuts > 0] - 1
    stops[cuts] = inside[cuts]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    table = BYTE_CODES[LOWER] if lower else BYTE_CODES
    codes = span_codes(table[block.data], starts, ends)
    return Words(starts, ends, codes, np.searchsorted(starts, block.offsets))


def byte_class(pattern: str) -> np.ndarray:
    """Which of the 256 bytes the bytes pattern ``pattern`` (a character class) matches."""
    import re

    match = re.compile(pattern.encode("latin-1"))
    return np.array([bool(match.fullmatch(bytes([b]))) for b in range(256)])


def grams(codes: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of ``n`` successive words within each row, and the first n-gram of each row.

    A row of fewer words, but not none, has one n-gram: all its words.
    """
    counts = np.diff(rows)
    sizes = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    first = np.concatenate(([0], np.cumsum(sizes)))
    begin = np.arange(first[-1]) + np.repeat(rows[:-1] - first[:-1], sizes)
    end = np.minimum(begin + n, np.repeat(rows[1:], sizes))
    return span_codes(codes, begin, end), first
