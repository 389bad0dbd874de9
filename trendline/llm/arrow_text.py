"""Vectorised reading of words from Arrow text columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes handled at once; a longer text is handled alone.
SLICE_BYTES = 1 << 20
#: What separates words: the space and the control characters from tab to carriage return.
_GAP = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.arange(256, dtype=np.uint8) + 32 * ((np.arange(256) >= 65) & (np.arange(256) <= 90)).astype(np.uint8)
_LETTER = np.random.default_rng(1).integers(1, 2**64, 256, dtype=np.uint64, endpoint=False)
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a text column; null reads as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return offsets, np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of rows [i, j) holding about ``size`` bytes each."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, side="right")) - 1)
        yield i, min(j, n)
        i = min(j, n)


def word_spans(offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and each row's first word (one entry more than rows).

    ``inside`` tells which bytes belong to words; no word goes on into the next row.
    """
    at = offsets - offsets[0]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edge = at[:-1][at[:-1] < at[1:]]
    begins[edge] = inside[edge]
    ends[edge[1:] - 1] = inside[edge[1:] - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, at)


def span_hashes(data: np.ndarray, inside: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """64-bit hash of the words of ``data`` that begin at ``starts``; ``inside`` tells which bytes belong to words."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    power = np.cumprod(np.full(len(data), _BASE, np.uint64))
    back = np.cumprod(np.full(len(data), pow(_BASE, -1, 1 << 64), np.uint64))
    values = _LETTER[data] * power
    values[~inside] = 0
    return mix(np.add.reduceat(values, starts) * back[starts])


def word_hashes(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every word, A-Z read as a-z, and each row's first word (one entry more than rows)."""
    at = offsets - offsets[0]
    data = data[offsets[0]:offsets[-1]]
    begins = ~_GAP[data]
    inside = begins.copy()
    begins[1:] &= _GAP[data[:-1]]
    edge = at[:-1][at[:-1] < at[1:]]
    begins[edge] = inside[edge]
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, at)
    if not len(starts):
        return np.zeros(0, np.uint64), first
    return span_hashes(_LOWER[data], inside, starts), first


def runs(words: np.ndarray, k: int) -> np.ndarray:
    """64-bit hash of every k words in a row, across the borders of texts too."""
    joined = words
    for i in range(1, k):
        joined = joined[:-1] * _STEP + words[i:] if len(joined) > 1 else joined[:0]
    return mix(joined)


def shingle_hashes(words: np.ndarray, first: np.ndarray, k: int) -> Iterator[np.ndarray]:
    """For every row its sorted distinct k-word shingles; a shorter text is one shingle, an empty one none."""
    joined = runs(words, k)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= k:
            run = np.sort(joined[a:b - k + 1])
            yield run[np.concatenate(([True], run[1:] != run[:-1]))]
        elif b > a:
            whole = np.uint64(b - a)
            with np.errstate(over="ignore"):
                for w in words[a:b]:
                    whole = whole * _STEP + w
            yield mix(np.array([whole]))
        else:
            yield joined[:0]


def row_shingles(column: pa.Array, k: int) -> Iterator[np.ndarray]:
    """``shingle_hashes`` of a whole Arrow column, in row order."""
    if len(column):
        offsets, data = utf8(column)
        for i, j in slices(offsets):
            yield from shingle_hashes(*word_hashes(offsets[i:j + 1], data), k)


def lists(rows: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """An Arrow list column from one numpy array per row."""
    ends = np.cumsum([0, *map(len, rows)])
    flat = np.concatenate(rows) if rows else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, kind))
