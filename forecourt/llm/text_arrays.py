"""Words and shingles of many texts at once, as 64-bit hashes in numpy arrays.

Words are runs of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return, with A-Z lower-cased.  A text's shingles are its runs of
``size`` words; a text with fewer words has one shingle, the whole sequence; a text
without words has none.  Equal shingles always have equal hashes; different ones
share a hash with a probability of about 5e-20 a pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MODULUS = 1 << 64


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values one to one, so that every bit depends on all bits."""
    x = np.asarray(x, dtype=np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def random_values(n: int, stream: int) -> np.ndarray:
    """``n`` fixed random-looking 64-bit values, the same on every machine."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(_BASE) + np.uint64(stream << 40))


BLANK = np.zeros(256, dtype=bool)
BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
BYTE_CODES = random_values(256, 1)
LOWER_CODES = BYTE_CODES.copy()
LOWER_CODES[65:91] = BYTE_CODES[97:123]
WEIGHTS = random_values(64, 2) | np.uint64(1)

_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers, modulo 2**64, of the rolling hash's base and of its inverse."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        both = []
        for factor in (_BASE, pow(_BASE, -1, _MODULUS)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            both.append(np.cumprod(steps, dtype=np.uint64))
        _powers = (both[0], both[1])
    return _powers


def prefix_hashes(codes: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_hashes`` gives the hash of any stretch."""
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers(len(codes))[0][: len(codes)], out=total[1:])
    return total


def span_hashes(total: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    inverse = powers(len(total))[1]
    return mix((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cuts a text column into runs of whole rows of about ``size`` bytes.

    Yields the first row's number, the rows' byte offsets and their UTF-8 bytes.
    Null is the empty text.  A longer text makes a run of its own.
    """
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    if len(column) == 0:
        return
    _, ends, data = column.buffers()
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    ends = np.frombuffer(ends, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + size, "right")) - 1)
        yield row, ends[row : stop + 1] - ends[row], data[ends[row] : ends[stop]]
        row = stop


def small_batches(batches: Iterable[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``SLICE_BYTES`` of text in ``column`` each, so that
    what is made from a batch stays small as well."""
    for batch in batches:
        for row, offsets, _ in slices(batch.column(column)):
            yield batch.slice(row, len(offsets) - 1)


def words(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's hash and the number of its text, in reading order."""
    if len(data) == 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    solid = ~BLANK[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    opens, closes = edge[:-1].copy(), edge[1:].copy()
    opens[1:] |= ~solid[:-1]
    closes[:-1] |= ~solid[1:]
    start = np.flatnonzero(solid & opens)
    end = np.flatnonzero(solid & closes) + 1
    hashes = span_hashes(prefix_hashes(LOWER_CODES[data]), start, end)
    return hashes, np.searchsorted(offsets, start, "right") - 1


def shingles(hashes: np.ndarray, text: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Each shingle's hash and the number of its text, in reading order."""
    n = len(hashes)
    if n == 0:
        return hashes, text
    padded = np.concatenate([hashes, np.zeros(size - 1, np.uint64)])
    owner = np.concatenate([text, np.full(size - 1, -1)])
    total, whole = np.zeros(n, np.uint64), np.ones(n, bool)
    for k in range(size):
        whole = owner[k : k + n] == text
        total += np.where(whole, padded[k : k + n], np.uint64(0)) * WEIGHTS[k]
    first = np.ones(n, bool)
    first[1:] = text[1:] != text[:-1]
    kept = whole | first
    return mix(total)[kept], text[kept]


def shingles_by_row(column: pa.Array, size: int = 5) -> Iterator[tuple[int, np.ndarray]]:
    """Each row's number and its shingle hashes, in reading order, repeats included."""
    for row, offsets, data in slices(column):
        hashes, text = shingles(*words(offsets, data), size)
        bounds = np.searchsorted(text, np.arange(len(offsets)))
        for k in range(len(offsets) - 1):
            yield row + k, hashes[bounds[k] : bounds[k + 1]]
