"""Words of whole Arrow text columns, hashed with numpy instead of one by one.

A word is a run of word bytes.  Both alphabets used here keep every byte from
0x80 up inside words, so runs of UTF-8 bytes are runs of characters.
Upper-case A-Z counts as lower case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 18
GROUP_BYTES = 1 << 20

_rng = np.random.default_rng(20240607)
_FACTOR = np.uint64(0x9E3779B97F4A7C1B)
_SHINGLE_FACTORS = _rng.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def alphabet(separators: bytes) -> np.ndarray:
    """Which bytes belong to words, given those that do not."""
    table = np.ones(256, bool)
    table[np.frombuffer(separators, np.uint8)] = False
    return table


#: Anything but the space and the control characters 0x09 to 0x0D.
SPACED = alphabet(b" \t\n\x0b\x0c\r")
#: Letters, digits and everything beyond ASCII.
ALPHANUMERIC = alphabet(bytes(b for b in range(128) if not chr(b).isalnum()))

_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: The same numbers with upper-case letters told apart.
AS_WRITTEN = _VALUES.copy()
_VALUES[ord("A") : ord("Z") + 1] = _VALUES[ord("a") : ord("z") + 1]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_cache: dict[str, np.ndarray] = {}


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the factor and of its inverse modulo 2**64, at least ``n`` of each."""
    if "up" not in _cache or len(_cache["up"]) < n:
        _cache["up"] = _powers(int(_FACTOR), n)
        _cache["down"] = _powers(pow(int(_FACTOR), -1, 2**64), n)
    return _cache["up"], _cache["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers whose output bits all depend on all input bits."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), bounds


def row_groups(bounds: np.ndarray, limit: int = GROUP_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of rows of about ``limit`` bytes each; a longer row stands alone."""
    first, n = 0, len(bounds) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        yield first, min(last, n)
        first = min(last, n)


def small_batches(batches: Iterator[pa.RecordBatch], text_column: int, limit: int = 8 * GROUP_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text, with unused memory given back in between."""
    for batch in batches:
        for first, last in row_groups(flat(batch.column(text_column))[1], limit):
            yield batch.slice(first, last - first)
        pa.default_memory_pool().release_unused()


def _pieces(data: np.ndarray, start: int, end: int, word: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cuts ``start:end`` at separators, so that temporary arrays stay small."""
    while end - start > PIECE_BYTES:
        cut = start + PIECE_BYTES
        while cut < end and word[data[cut]]:
            cut += 1
        yield start, cut
        start = cut
    yield start, end


def found_words(data: np.ndarray, bounds: np.ndarray, word: np.ndarray = SPACED, values: np.ndarray = _VALUES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hashes of the words of consecutive rows, where they begin and how many bytes they have."""
    hashes, starts, lengths = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for a, b in _pieces(data, int(bounds[0]), int(bounds[-1]), word):
        part = data[a:b]
        if not len(part):
            continue
        inside = word[part]
        inner = bounds[(bounds > a) & (bounds < b)] - a
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        begins[inner] = inside[inner]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:]
        ends[inner - 1] = inside[inner - 1]
        first, last = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        hashes.append(run_hashes(part, first, last, values))
        starts.append(first + a)
        lengths.append(last - first)
    return np.concatenate(hashes), np.concatenate(starts), np.concatenate(lengths)


def run_hashes(data: np.ndarray, first: np.ndarray, last: np.ndarray, values: np.ndarray = _VALUES) -> np.ndarray:
    """64-bit hashes of the runs of bytes from ``first`` up to ``last``."""
    up, down = _tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[: len(data)], out=sums[1:])
    return mix((sums[last] - sums[first]) * down[first] + (last - first).astype(np.uint64))


def word_hashes(data: np.ndarray, bounds: np.ndarray, word: np.ndarray = SPACED, values: np.ndarray = _VALUES) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of consecutive rows, and where each row's words begin.

    ``bounds`` has one entry more than there are rows, and so has the second result.
    """
    hashes, starts, _ = found_words(data, bounds, word, values)
    return hashes, np.searchsorted(starts, bounds)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within rows, and where each row's begin.

    A row with fewer words has its whole sequence as its only shingle; a row
    without words has none.
    """
    counts = np.diff(bounds)
    out_counts = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(out_counts)])
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    total = np.zeros(len(words), np.uint64)
    for k in range(width):
        total += padded[k : k + len(words)] * _SHINGLE_FACTORS[k]
    keep = np.repeat(bounds[:-1] - out_bounds[:-1], out_counts) + np.arange(out_bounds[-1])
    shingles = total[keep]
    for row in np.flatnonzero((counts > 0) & (counts < width)):
        own = words[bounds[row] : bounds[row + 1]]
        shingles[out_bounds[row]] = np.append(own * _SHINGLE_FACTORS[: len(own)], _SHINGLE_FACTORS[63 - len(own)]).sum(dtype=np.uint64)
    return mix(shingles), out_bounds
