"""Vectorised scans over the UTF-8 bytes of a batch of texts.

Tasks hand over an Arrow string column; its rows are cut into slices of a few
megabytes, so the arrays derived from a slice stay small whatever the batch holds.
A word is a run of bytes other than blank and tab to carriage return.  Words and
shingles are named by 64-bit hashes that are the same in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 3
_INVERSE = pow(_BASE, -1, 1 << 64)

IS_WORD = np.ones(256, dtype=bool)
IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest slice seen."""

    up = down = np.ones(1, dtype=np.uint64)

    @classmethod
    def to(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                powers = np.full(n, base, dtype=np.uint64)
                powers[0] = 1
                setattr(cls, name, np.cumprod(powers))
        return cls.up, cls.down


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of rows of about ``limit`` bytes.

    ``offsets`` has one entry more than the rows of the slice.  NULL is an empty
    text; a longer text makes a slice of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def lower(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[data]


def word_bounds(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray = IS_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and per text the index of its first word (one more at the end).

    ``letters`` tells for each byte whether it belongs to words.
    """
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = letters[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    after = np.empty_like(inside)
    after[0] = False
    after[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (edge | ~after))
    ends = np.flatnonzero(after & (edge | ~inside))
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; equal bytes have equal hashes anywhere."""
    up, down = _Powers.to(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingle_hashes(words: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and per text the index of its first one.

    A text with fewer words has one shingle, its whole sequence; one without words
    has none.
    """
    counts = np.diff(firsts)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.zeros(len(n) + 1, dtype=np.int64)
    np.cumsum(n, out=bounds[1:])
    rows = np.repeat(np.arange(len(n)), n)
    at = firsts[:-1][rows] + np.arange(bounds[-1]) - bounds[:-1][rows]
    padded = np.concatenate([words, np.zeros(size, dtype=np.uint64)])
    out = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        word = np.where(k < counts[rows], padded[at + k], np.uint64(0))
        out = out * np.uint64(_BASE) + word
    return mix(out), bounds


def ngram_slots(data: np.ndarray, size: int, bits: int) -> np.ndarray:
    """Slot of the ``size``-byte run that starts at each byte (``size`` at most 4).

    The last ``size - 1`` runs of a text reach into the next one; ``text_sums`` leaves them out.
    """
    packed = np.zeros(len(data), dtype=np.uint32)
    for k in range(size):
        packed[:len(data) - k] |= data[k:].astype(np.uint32) << np.uint32(8 * k)
    packed = (packed ^ np.uint32(size * 0x3C6EF372 & 0xFFFFFFFF)) * np.uint32(0x9E3779B1)
    packed ^= packed >> np.uint32(15)
    return (packed * np.uint32(0x85EBCA77)) >> np.uint32(32 - bits)


def text_sums(values: np.ndarray, offsets: np.ndarray, size: int = 1) -> np.ndarray:
    """Per text, the sum of the values at the starts of its ``size``-byte runs."""
    total = np.zeros(len(values) + 1, dtype=np.float64)
    np.cumsum(values, out=total[1:])
    ends = np.maximum(offsets[1:] - size + 1, offsets[:-1])
    return total[ends] - total[offsets[:-1]]


def inside_texts(offsets: np.ndarray, size: int) -> np.ndarray:
    """True at each byte where a run of ``size`` bytes ends in the same text."""
    keep = np.ones(int(offsets[-1]), dtype=bool)
    for k in range(1, size):
        last = offsets[1:] - k
        keep[last[last >= offsets[:-1]]] = False
    return keep
