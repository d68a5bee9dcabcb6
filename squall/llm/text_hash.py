"""Words and word shingles of whole texts as 64-bit hashes, in NumPy over the
bytes of an Arrow column.

Words are maximal runs of characters other than ASCII white space, compared
after lower-casing A-Z. The hash of a word is a polynomial in its bytes modulo
2**64, read off prefix sums, so a batch of texts costs a few passes over its
bytes and no Python object per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U = np.uint64
CHUNK_BYTES = 1 << 20

_rng = np.random.default_rng(20240229)
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
BYTE_CODES = _rng.integers(0, 1 << 63, 256, dtype=U) * U(2) + U(1)
_folded = np.arange(256)
_folded[65:91] += 32
FOLDED_CODES = BYTE_CODES[_folded]
ORDER_WEIGHTS = _rng.integers(0, 1 << 63, 64, dtype=U) * U(2) + U(1)
WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True


def scramble(x: np.ndarray) -> np.ndarray:
    """A bijective mix of 64-bit values whose output bits all depend on all input bits."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def powers(base: int, n: int) -> np.ndarray:
    p = np.full(n + 1, base, U)
    p[0] = 1
    return np.multiply.accumulate(p, out=p)


_UP, _DOWN = powers(BASE, 2 * CHUNK_BYTES), powers(BASE_INVERSE, 2 * CHUNK_BYTES)


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i for i up to n; only a text beyond the chunk size
    needs tables of its own."""
    if n < len(_UP):
        return _UP, _DOWN
    return powers(BASE, n), powers(BASE_INVERSE, n)


def text_chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) for runs of rows of about ``size`` bytes;
    a longer text makes a chunk of its own. Null texts are empty."""
    if column.null_count:
        column = column.fill_null("")
    if not pa.types.is_large_string(column.type):
        column = column.cast(pa.large_string())
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray, blank: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word, a run of bytes that ``blank`` does not
    mark; words end where their text ends."""
    ink = ~blank[data]
    start, last = ink.copy(), ink.copy()
    start[1:] &= ~ink[:-1]
    last[:-1] &= ~ink[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    start[edges] = ink[edges]
    last[edges - 1] = ink[edges - 1]
    return np.flatnonzero(start), np.flatnonzero(last) + 1


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word, index of each text's first word and the total)."""
    start, end = word_spans(data, offsets)
    up, down = power_tables(len(data))
    sums = np.zeros(len(data) + 1, U)
    np.add.accumulate(FOLDED_CODES[data] * up[:len(data)], out=sums[1:])
    return scramble((sums[end] - sums[start]) * down[start]), np.searchsorted(start, offsets)


def shingles(column: pa.Array, words: int) -> Iterator[tuple[np.ndarray, int]]:
    """Per text in order: the sorted distinct hashes of its runs of ``words``
    words, and its number of words. A shorter text has one shingle, its whole
    word sequence; a text without words has none."""
    for _, data, offsets in text_chunks(column):
        hashes, first = word_hashes(data, offsets)
        total = np.zeros(max(len(hashes) - words + 1, 0), U)
        for i in range(words if len(total) else 0):
            total += hashes[i:i + len(total)] * ORDER_WEIGHTS[i]
        total = scramble(total)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            n = b - a
            if n >= words:
                yield np.unique(total[a:b - words + 1]), n
            elif n:
                weights = ORDER_WEIGHTS[:n]
                yield scramble((hashes[a:b] * weights).sum(dtype=U, keepdims=True) + U(n)), n
            else:
                yield hashes[:0], 0
