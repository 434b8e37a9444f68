"""Vectorised word tables over the UTF-8 bytes of Arrow text columns.

An Arrow text column is one byte buffer with offsets, so words, lines and
hashes of a whole batch come from a few numpy passes instead of a Python loop
over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 21

_RANDOM = np.random.default_rng(7)
_BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = int(_RANDOM.integers(1 << 62, 1 << 63, dtype=np.uint64)) | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def byte_class(characters: bytes) -> np.ndarray:
    """A 256-entry truth table that holds for the given bytes."""
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


WHITESPACE = byte_class(b" \t\n\v\f\r")
NOT_ALNUM = byte_class(bytes(b for b in range(128) if not chr(b).isalnum()))
NEWLINE = byte_class(b"\n")
FOLD_CASE = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)])


class Pieces(NamedTuple):
    """Maximal runs of non-separator bytes: byte span, document index and 64-bit hashes of the run and of its stem."""

    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    hash: np.ndarray
    stem: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a text column and its row offsets from 0; null rows are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None:
        return np.empty(0, np.uint8), ends - ends[0]
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def small_batches(batches: Iterator[pa.RecordBatch], column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text, or one longer row."""
    for batch in batches:
        _, offsets = utf8(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
            yield batch.slice(start, end - start)
            start = end


def _powers(n: int, base: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


_POWERS = [np.empty(0, np.uint64), np.empty(0, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_POWERS[0]) < n:
        _POWERS[:] = [_powers(n, _BASE), _powers(n, _BASE_INVERSE)]
    return _POWERS


def pieces(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray, fold_case: bool = False,
           stem_bytes: int = 0) -> Pieces:
    """Split every document at separator bytes; equal pieces have equal hashes.

    With ``stem_bytes``, the first so many bytes of each piece are hashed as well.
    """
    inside = ~separators[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[begins] = inside[begins]
    closes = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    last[closes] = inside[closes]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    doc = np.searchsorted(offsets, start, "right") - 1
    values = _BYTE_VALUES[FOLD_CASE] if fold_case else _BYTE_VALUES
    hashes = np.empty(len(start), np.uint64)
    stems = np.empty(len(start) if stem_bytes else 0, np.uint64)
    stem_end = np.minimum(end, start + stem_bytes)
    i = 0
    while i < len(start):
        # Long inputs are hashed in blocks that end with a piece, so that temporary arrays stay small.
        j = max(i + 1, int(np.searchsorted(end, start[i] + BLOCK_BYTES, "right")))
        a, b = start[i], end[j - 1]
        up, down = _power_tables(int(b - a) + 1)
        total = np.zeros(b - a + 1, np.uint64)
        np.cumsum(values[data[a:b]] * up[:b - a], out=total[1:])
        hashes[i:j] = (total[end[i:j] - a] - total[start[i:j] - a]) * down[start[i:j] - a]
        if stem_bytes:
            stems[i:j] = (total[stem_end[i:j] - a] - total[start[i:j] - a]) * down[start[i:j] - a]
        i = j
    return Pieces(start, end, doc, mix(hashes), mix(stems))


def shingles(hashes: np.ndarray, doc: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of ``width`` consecutive pieces at each position, and whether they lie in one document."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, bool)
    total = hashes[:n].copy()
    for k in range(1, width):
        total = total * _MIX + hashes[k:n + k]
    return mix(total), doc[:n] == doc[width - 1:]


def per_document(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum byte-level truth values over each document."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]
