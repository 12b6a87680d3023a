"""Words and word shingles of whole texts as 64-bit hashes, computed a batch of rows at a time.

A word is a run of bytes other than the space and the control characters
``\\x09`` to ``\\x0D``; the letters A-Z count as lower case. All work is done
on the batch's joined bytes with numpy, so its cost and memory follow the
bytes of the batch, not the number of different words seen so far.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

# Bytes hashed at once; it bounds the scratch arrays, some forty times as large, whatever the length of the texts.
_PIECE = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finalizer)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _stream(start: int, count: int) -> np.ndarray:
    """Entries ``start`` to ``start + count`` of a fixed pseudo-random sequence."""
    steps = np.arange(start + 1, start + count + 1, dtype=np.uint64)
    return mix(steps * np.uint64(0x9E3779B97F4A7C15))


_BYTE_VALUE = np.where(_SPACE, np.uint64(0), _stream(0, 256)[_LOWER])
_POSITION = _stream(1 << 32, 1 << 12) | np.uint64(1)


class Words(NamedTuple):
    """The words of a batch: ``hashes`` in reading order; row ``i`` has ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The row number of every word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined UTF-8 bytes of a string column and each row's bounds in them; null is the empty text."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = column.buffers()[2]
    joined = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return joined[bounds[0] : bounds[-1]], bounds - bounds[0]


def _hash_words(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hashes of the words that begin at ``starts``; each ends where the next white space does."""
    sizes = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, sizes)
    factor = _POSITION[place & 4095]
    far = np.flatnonzero(place >= 4096)
    if len(far):
        factor[far] = mix(factor[far] + (place[far] >> 12).astype(np.uint64)) | np.uint64(1)
    return mix(np.add.reduceat(_BYTE_VALUE[data[starts[0] :]] * factor, starts - starts[0]))


def words(column: pa.Array) -> Words:
    """Hash every word of a string column."""
    data, bounds = text_bytes(column)
    if not len(data):
        return Words(np.empty(0, np.uint64), np.zeros(len(bounds), np.int64))
    gap = _SPACE[data]
    begins = ~gap
    begins[1:] &= gap[:-1]
    edges = bounds[:-1][np.diff(bounds) > 0]
    begins[edges] = ~gap[edges]
    starts = np.flatnonzero(begins)
    hashes = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        stop = max(done + 1, int(np.searchsorted(starts, starts[done] + _PIECE)))
        end = starts[stop] if stop < len(starts) else len(data)
        hashes[done:stop] = _hash_words(data[:end], starts[done:stop])
        done = stop
    return Words(hashes, np.searchsorted(starts, bounds))


def shingle_sets(found: Words, size: int = 5) -> Words:
    """Each row's distinct shingles of ``size`` words, ascending.

    A row with fewer words has its whole sequence as its one shingle; a row
    without words has none.
    """
    hashes, bounds = found
    counts = np.diff(bounds)
    short = np.flatnonzero((counts > 0) & (counts < size))
    places = max(0, len(hashes) - size + 1)
    joined = np.zeros(places, np.uint64)
    factors = _stream(1 << 33, size) | np.uint64(1)
    for k in range(size):
        joined += hashes[k : k + places] * factors[k]
    rows = found.rows[: len(joined)]
    inside = np.arange(len(joined)) + size <= bounds[1:][rows]
    few = np.array(
        [(hashes[bounds[r] : bounds[r + 1]] * factors[: counts[r]]).sum() + np.uint64(counts[r]) for r in short],
        np.uint64,
    )
    values = mix(np.concatenate([joined[inside], few]))
    owner = np.concatenate([rows[inside], short])
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    values, owner = values[new], owner[new]
    return Words(values, np.searchsorted(owner, np.arange(len(bounds))))
