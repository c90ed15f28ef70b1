"""Words of many texts at once, as 64-bit hashes in NumPy arrays.

A word is a run of bytes outside ASCII white space (``\\x20`` and ``\\x09`` to
``\\x0D``) in the UTF-8 text, with A-Z lower-cased unless the case matters.  Texts are read in slices
of about a megabyte, so the memory in use does not depend on a text's length
(a single longer word makes its slice longer).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER_CODES = _BYTE_CODES[_LOWER]


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    if base not in _POWERS or len(_POWERS[base]) < n:
        out = np.full(n, base, dtype=np.uint64)
        out[0] = 1
        _POWERS[base] = np.multiply.accumulate(out)
    return _POWERS[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection), so that any of them can serve as a hash."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def binary_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and the offset of each row's first byte (nulls: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8), bounds


def _slices(data: np.ndarray, first: int, last: int) -> Iterator[tuple[int, int]]:
    """Cut ``data[first:last]`` before white space, into slices of about SLICE_BYTES."""
    while first < last:
        end = min(first + SLICE_BYTES, last)
        while end < last:
            spaces = np.flatnonzero(_SPACE[data[end : end + 4096]])
            if len(spaces):
                end += int(spaces[0])
                break
            end = min(end + 4096, last)
        yield first, end
        first = end


def hash_words(data: np.ndarray, bounds: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every word of every row.

    Returns the words' hashes in text order, the number of the first word of
    each row (with the total as last value), and each word's first byte.
    """
    codes = _LOWER_CODES if lower else _BYTE_CODES
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    edges = np.asarray(bounds)
    for lo, hi in _slices(data, int(edges[0]), int(edges[-1])):
        part = data[lo:hi]
        solid = np.empty(len(part) + 2, dtype=bool)
        solid[0] = solid[-1] = False
        np.logical_not(_SPACE[part], out=solid[1:-1])
        begins = solid[1:-1] & ~solid[:-2]
        ends = solid[1:-1] & ~solid[2:]
        inner = edges[np.searchsorted(edges, lo, "right") : np.searchsorted(edges, hi, "left")] - lo
        inner = inner[solid[inner + 1] & solid[inner]]  # rows that meet without white space between them
        begins[inner] = True
        ends[inner - 1] = True
        begin, end = np.flatnonzero(begins), np.flatnonzero(ends)
        n = max(SLICE_BYTES + 4096, len(part))
        sums = np.empty(len(part) + 1, dtype=np.uint64)
        sums[0] = 0
        np.cumsum(codes[part] * _powers(_BASE, n)[: len(part)], out=sums[1:])
        hashes.append(mix((sums[end + 1] - sums[begin]) * _powers(_INVERSE, n)[begin]))
        starts.append(begin + lo)
    hashes, starts = np.concatenate(hashes), np.concatenate(starts)
    return hashes, np.searchsorted(starts, edges, "left"), starts


def hash_word(word: str, lower: bool = True) -> int:
    """The hash that :func:`hash_words` gives one word."""
    data = np.frombuffer(word.encode(), dtype=np.uint8)
    return int(hash_words(data, np.array([0, len(data)]), lower)[0][0])


def combine(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive words (runs may cross rows; callers mask those)."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, width):
        out *= np.uint64(_BASE)
        out += hashes[k : k + n]
    return mix(out)
