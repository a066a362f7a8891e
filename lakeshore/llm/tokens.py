"""Vectorised word tokens: hashes of the words of whole Arrow text columns.

A word is a run of bytes other than space and the control characters 0x09 to
0x0D, so multi-byte characters are never cut. Words are hashed straight from
the column's UTF-8 bytes with NumPy; no Python object per word is made. A hash
is a polynomial over random byte values modulo 2**64, finished with a mixing
step; two different words share one with a chance of about 2**-55.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Text bytes worked on at once. Temporaries take about 60 bytes for each.
BLOCK_BYTES = 1 << 21

_random = np.random.default_rng(20240229)
_BYTE_VALUES = _random.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 - 2  # 3 modulo 8: its powers repeat late
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (a bijection on 64 bits)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    """The first powers of ``base`` modulo 2**64; those for one block are kept."""
    if count <= 2 * BLOCK_BYTES:
        return _block_powers(base)[:count]
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@lru_cache
def _block_powers(base: int) -> np.ndarray:
    out = np.full(2 * BLOCK_BYTES, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@dataclass
class Words:
    """The words of some consecutive rows.

    ``hashes[bounds[i]:bounds[i + 1]]`` are the words of row ``i``, in order.
    ``starts`` and ``ends`` are byte positions in ``data``.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    def rows(self) -> np.ndarray:
        """Row number of every word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its rows; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each stretch ``data[start:end]``; equal bytes have equal hashes."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_LOWER_VALUES if lower else _BYTE_VALUES)[data] * _powers(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, len(data) + 1)[starts])


def hash_words(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> Words:
    """Find and hash the words of rows that lie back to back in ``data``."""
    size = len(data)
    if not size:
        none = np.empty(0, np.int64)
        return Words(np.empty(0, np.uint64), np.zeros(len(offsets), np.int64), none, none, data)
    inside = ~SPACE[data]
    first = np.zeros(size + 1, dtype=bool)  # rows never run together
    first[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | first[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | first[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(hash_spans(data, starts, ends, lower), np.searchsorted(starts, offsets), starts, ends, data)


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``block_bytes`` (one row at least).

    Yields the first row, the row after the last, their bytes and offsets.
    """
    data, offsets = text_bytes(texts)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1)
        end = min(end, len(texts))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def shingle_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``width`` words of each row, sorted by row, then hash.

    Returns the hashes and the bounds of the rows. A row with fewer words has
    its whole sequence as one shingle; a row without words has none.
    """
    counts = np.diff(words.bounds)
    mixed = np.zeros(max(0, len(words.hashes) - width + 1), dtype=np.uint64)
    for i in range(width):
        mixed = mix(mixed + words.hashes[i : i + len(mixed)] + np.uint64(i + 1))
    rows = words.rows()
    whole = np.zeros(len(words.hashes), dtype=bool)
    whole[: len(mixed)] = rows[: len(mixed)] == rows[width - 1 :] if len(mixed) else False
    hashes, owners = mixed[whole[: len(mixed)]], rows[whole]
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        extra = np.zeros(len(short), dtype=np.uint64)
        for i in range(width - 1):
            has = counts[short] > i
            extra[has] = mix(extra[has] + words.hashes[words.bounds[short[has]] + i] + np.uint64(i + 1))
        hashes = np.concatenate([hashes, mix(extra ^ np.uint64(0x5DEECE66D))])
        owners = np.concatenate([owners, short])
    order = np.argsort(hashes)
    order = order[np.argsort(owners[order].astype(np.min_scalar_type(len(counts))), kind="stable")]
    hashes, owners = hashes[order], owners[order]
    if len(hashes):
        new = np.ones(len(hashes), dtype=bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
        hashes, owners = hashes[new], owners[new]
    return hashes, np.searchsorted(owners, np.arange(len(counts) + 1))
