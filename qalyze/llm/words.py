"""Words of Arrow text columns as NumPy arrays: where each word lies and a 64-bit name for it.

A word is a longest stretch without space, tab, line feed, vertical tab, form feed or carriage
return. These are single bytes in UTF-8, so words are found on the bytes of a whole slice of rows
at once. Equal words get equal names in every task; names of different words collide with a
probability of about 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Rows are taken in slices of about this many bytes (a longer text makes a slice of its own).
SLICE_BYTES = 1 << 20

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
_BYTE_NAMES = np.random.Generator(np.random.PCG64(20240607)).integers(1, 2**63, 256, dtype=np.uint64)
_LOWERED = np.arange(256, dtype=np.uint8)
_LOWERED[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """The words of some rows: row r has the words ``bounds[r]`` to ``bounds[r + 1]``."""

    data: np.ndarray  # UTF-8 bytes of all rows
    rows: np.ndarray  # where each row starts in data, and its end
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    names: np.ndarray  # uint64 per word

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    if base not in _powers or len(_powers[base]) < n:
        factors = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        factors[0] = 1
        _powers[base] = np.multiply.accumulate(factors)
    return _powers[base][:n]


def slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``SLICE_BYTES`` of text each."""
    if len(texts) == 0:
        return
    sizes = np.asarray(pc.binary_length(texts).fill_null(0), dtype=np.int64)
    cut = np.cumsum(sizes) // SLICE_BYTES
    edges = [0, *(np.flatnonzero(np.diff(cut)) + 1), len(texts)]
    yield from ((int(a), int(b)) for a, b in zip(edges, edges[1:]) if b > a)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all rows (a null has none), and where each row starts in them."""
    texts = pa.array([], pa.large_string()) if len(texts) == 0 else texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    body = texts.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def find_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of every row; with ``lower``, A-Z count as a-z."""
    data, rows = utf8(texts)
    data = _LOWERED[data] if lower else data
    inside = _IS_WORD[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = rows[:-1][np.diff(rows) > 0]
    first[edges] = inside[edges]
    edges = rows[1:][np.diff(rows) > 0] - 1
    last[edges] = inside[edges]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(data, rows, starts, ends, np.searchsorted(starts, rows), name_stretches(data, starts, ends))


def name_stretches(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Names of stretches of bytes; equal stretches have equal names."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_NAMES[data] * _power(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(data) + 1)[starts])


def sequence_names(names: np.ndarray, length: int) -> np.ndarray:
    """A name for every run of ``length`` neighbouring words, by where it starts."""
    n = max(0, len(names) - length + 1)
    out = np.full(n, length, dtype=np.uint64)
    for k in range(length):
        out = mix(out * np.uint64(_BASE) + names[k:k + n])
    return out


def per_row_sums(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sums of ``flags`` between neighbouring ``edges``."""
    sums = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=sums[1:])
    return np.diff(sums[edges])
