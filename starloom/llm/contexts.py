"""Byte contexts of varying length as an automaton, for models with frozen statistics.

The automaton's states are the contexts that a model tells apart, each a run
of the latest bytes.  Reading a byte leads to the longest known context that
ends there, so finding a context costs one table lookup for each byte, however
long contexts are.  As a state depends on the latest few bytes only, a buffer
is cut into many strips that numpy reads side by side.

Byte 0xFF never occurs in UTF-8.  It marks where texts begin and end: no
context reaches across it, and a text's probability includes its end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

EDGE = 0xFF
STRIPS = 4096


@dataclass
class Contexts:
    """States sorted by length; state 0 is the empty context.

    ``symbols`` numbers the known bytes from 0 and gives all others the last
    number, which stands for ``others`` bytes.  ``shorter`` is each state's
    longest proper suffix.  ``step[state * width + symbol]`` is the next state
    times ``width``.
    """

    longest: int
    symbols: np.ndarray
    width: int
    others: int
    lengths: np.ndarray
    shorter: np.ndarray
    step: np.ndarray


def _edged(data: np.ndarray, bounds: np.ndarray, edges: int) -> np.ndarray:
    """The rows' bytes with ``edges`` edge bytes before each."""
    rows = len(bounds) - 1
    part = data[bounds[0] : bounds[-1]]
    out = np.full(len(part) + rows * edges, EDGE, np.uint8)
    out[np.arange(len(part)) + np.repeat(np.arange(1, rows + 1) * edges, np.diff(bounds))] = part
    return out


def count_contexts(data: np.ndarray, bounds: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Contexts of ``longest`` bytes before every byte and every end of text, as numbers, with their counts."""
    text = np.concatenate([_edged(data, bounds, longest), np.full(1, EDGE, np.uint8)]).astype(np.uint64)
    keys = np.zeros(len(text) - longest, np.uint64)
    for k in range(longest):
        keys = (keys << np.uint64(8)) | text[k : k + len(keys)]
    inside = np.ones(len(keys), bool)  # a row's own edge bytes are not predicted, except the one after its last byte
    starts = bounds[:-1] - bounds[0] + np.arange(len(bounds) - 1) * longest
    for k in range(1, longest):
        at = starts + k
        inside[(at - longest)[at >= longest]] = False
    return np.unique(keys[inside], return_counts=True)


def by_length(keys: np.ndarray, counts: np.ndarray, longest: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """The contexts of 1, 2 ... ``longest`` bytes, in ascending order, with their counts."""
    # With the latest byte in front, contexts that end alike stand together.
    turned = keys.byteswap()
    order = np.argsort(turned)
    turned, keys, counts = turned[order], keys[order], counts[order]
    out = []
    for n in range(1, longest + 1):
        ends = turned >> np.uint64(64 - 8 * n)
        first = np.flatnonzero(np.append(True, ends[1:] != ends[:-1]))
        own, total = keys[first] & np.uint64(2 ** (8 * n) - 1), np.add.reduceat(counts, first)
        ascending = np.argsort(own)
        out.append((own[ascending], total[ascending]))
    return out


def build_contexts(keys: np.ndarray, counts: np.ndarray, longest: int, most: int) -> Contexts:
    """States for every context that makes up at least one part in ``most`` of all counted places.

    At most ``most`` contexts of each length qualify, which bounds the automaton.
    """
    return link_contexts(by_length(keys, counts, longest), most)


def link_contexts(found: list[tuple[np.ndarray, np.ndarray]], most: int) -> Contexts:
    """``build_contexts`` from the contexts of each length; those of one byte must be complete."""
    longest, least = len(found), max(2.0, found[0][1].sum() / most)
    known, numbers = [np.zeros(1, np.uint64)], [0]
    lengths, shorter, before, last = [0], [0], [0], [0]
    links = []
    for n, (own, total) in enumerate(found, 1):
        edge = (own >> np.uint64(8 * (n - 1))) == EDGE
        padded = edge & (((own >> np.uint64(8 * max(0, n - 2))) & np.uint64(255)) == EDGE) if n > 1 else np.zeros(len(own), bool)
        own = own[((total >= least) | (edge & (n == 1))) & ~padded]
        if n > 1:  # both shorter forms must be known
            own = own[np.isin(own >> np.uint64(8), known[-1]) & np.isin(own & np.uint64(2 ** (8 * (n - 1)) - 1), known[-1])]
        first = numbers[-1] + len(known[-1])
        parent = lambda x: (numbers[-1] + np.searchsorted(known[-1], x)) if n > 1 else np.zeros(len(x), np.int64)
        links.append((first, parent(own >> np.uint64(8)), parent(own & np.uint64(2 ** (8 * (n - 1)) - 1)), (own & np.uint64(255)).astype(np.int64)))
        known.append(own)
        numbers.append(first)
    seen = np.union1d(found[0][0].astype(np.uint8), np.array([EDGE], np.uint8))
    symbols = np.full(256, len(seen), np.uint8)
    symbols[seen] = np.arange(len(seen))
    width = min(256, len(seen) + 1)
    size = numbers[-1] + len(known[-1])
    lengths, shorter = np.zeros(size, np.int8), np.zeros(size, np.int64)
    step = np.zeros((size, width), np.int32)
    roots = known[1]
    step[0, symbols[roots.astype(np.int64)]] = numbers[1] + np.arange(len(roots))
    for n, (first, before, suffix, byte) in enumerate(links, 1):
        own = np.arange(first, first + len(before))
        lengths[own], shorter[own] = n, suffix
        if n > 1:
            step[before, symbols[byte]] = own
        if len(own):
            step[own] = step[suffix]
    edge = numbers[1] + int(np.searchsorted(roots, EDGE))
    step[:, symbols[EDGE]] = edge
    return Contexts(longest, symbols, width, max(1, 256 - len(seen)), lengths, shorter, step.reshape(-1) * width)


def read(contexts: Contexts, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``state * width + symbol`` for every byte and end of text of the rows, and where each row's begin."""
    edge = contexts.symbols[EDGE]
    text = contexts.symbols[_edged(data, bounds, 1)]
    places = len(text)
    strips = max(1, min(STRIPS, places // (4 * contexts.longest)))
    length = -(-places // strips)
    buffer = np.full(contexts.longest + 1 + strips * length, edge, np.uint8)
    buffer[contexts.longest : contexts.longest + places] = text
    rows = np.lib.stride_tricks.as_strided(buffer[1:], (contexts.longest + length, strips), (1, length))
    codes = np.empty((length, strips), np.int32)
    state = np.full(strips, contexts.step[edge], np.int32)
    for k, row in enumerate(rows):
        code = state + row
        if k >= contexts.longest:
            codes[k - contexts.longest] = code
        state = contexts.step[code]
    return codes.T.reshape(-1)[:places], bounds[:-1] - bounds[0] + np.arange(len(bounds) - 1)


def longest_first(contexts: Contexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """States and their longest proper suffixes, by length from the longest to 1."""
    for n in range(contexts.longest, 0, -1):
        states = np.flatnonzero(contexts.lengths == n)
        yield states, contexts.shorter[states]
