"""A hierarchical navigable small-world graph in flat numpy arrays.

A layer is an array with a row of neighbour numbers for each of its nodes, -1
where there is none.  Its nodes are the first rows of the vectors, a sixteenth
as many as on the layer below, so a node has the same number on every layer.
A search walks down from the top layer and keeps the best nodes found on each.
Many searches run side by side, and nodes are inserted in growing batches the
same way.
"""

from __future__ import annotations

import numpy as np

NEIGHBOURS = 24
BUILD_BREADTH = 64
LAYER_FACTOR = 16
FIRST = 64
BATCH = 512


def _beam(links: np.ndarray, vectors: np.ndarray, queries: np.ndarray, starts: np.ndarray, breadth: int) -> tuple[np.ndarray, np.ndarray]:
    """The best ``breadth`` nodes of a layer for each query, and their cosines; -1 and -2 where fewer are found."""
    n = len(queries)
    ids = np.full((n, breadth), -1)
    near = np.full((n, breadth), -2.0, np.float32)
    done = np.ones((n, breadth), bool)
    ids[:, 0], done[:, 0] = starts, False
    near[:, 0] = np.einsum("qd,qd->q", queries, vectors[starts])
    active = np.arange(n)
    while len(active):
        best = np.where(done[active], -3.0, near[active]).argmax(1)
        go = ~done[active, best]
        active, best = active[go], best[go]
        if not len(active):
            break
        done[active, best] = True
        new = links[ids[active, best]]
        known = (new < 0) | (new[:, :, None] == ids[active][:, None, :]).any(2)
        score = np.einsum("qd,qkd->qk", queries[active], vectors[new])
        score[known] = -2.0
        every = np.concatenate([near[active], score], 1)
        top = np.argpartition(-every, breadth - 1, axis=1)[:, :breadth]
        near[active] = np.take_along_axis(every, top, 1)
        ids[active] = np.take_along_axis(np.concatenate([ids[active], np.where(known, -1, new)], 1), top, 1)
        done[active] = np.take_along_axis(np.concatenate([done[active], known], 1), top, 1)
    order = np.argsort(-near, axis=1, kind="stable")
    return np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)


def _spread(own: np.ndarray, candidates: np.ndarray, near: np.ndarray, vectors: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` neighbours for each node, near ones first, skipping those closer to a chosen one than to the node.

    Places left over go to the nearest skipped ones.
    """
    order = np.argsort(-near, axis=1, kind="stable")
    candidates, near = np.take_along_axis(candidates, order, 1), np.take_along_axis(near, order, 1)
    usable = (candidates >= 0) & (candidates != own[:, None])
    usable[:, 1:] &= candidates[:, 1:] != candidates[:, :-1]
    x = vectors[candidates]
    between = np.matmul(x, x.transpose(0, 2, 1))
    chosen = np.zeros(candidates.shape, bool)
    for k in range(candidates.shape[1]):
        crowded = (chosen & (between[:, k] > near[:, k, None])).any(1)
        chosen[:, k] = usable[:, k] & ~crowded & (chosen.sum(1) < most)
    rank = np.where(chosen, 0, np.where(usable, 1, 2))
    first = np.argsort(rank, axis=1, kind="stable")[:, :most]
    out = np.where(np.take_along_axis(rank, first, 1) < 2, np.take_along_axis(candidates, first, 1), -1)
    return np.pad(out, ((0, 0), (0, max(0, most - out.shape[1]))), constant_values=-1)


def _insert(links: np.ndarray, vectors: np.ndarray, first: int, last: int, starts: np.ndarray) -> None:
    """Links the layer's nodes ``first:last`` with those before them and with one another."""
    own = np.arange(first, last)
    mates = vectors[own] @ vectors[own].T
    np.fill_diagonal(mates, -2.0)
    few = min(NEIGHBOURS, len(own))
    top = np.argpartition(-mates, few - 1, axis=1)[:, :few]
    ids, near = own[top], np.take_along_axis(mates, top, 1)
    if first:
        found, score = _beam(links, vectors, vectors[own], starts, BUILD_BREADTH)
        ids, near = np.concatenate([found, ids], 1), np.concatenate([score, near], 1)
    links[own] = _spread(own, ids, near, vectors, NEIGHBOURS)

    back, source = links[own].reshape(-1), np.repeat(own, NEIGHBOURS)
    back, source = back[back >= 0], source[back >= 0]
    score = np.einsum("kd,kd->k", vectors[back], vectors[source])
    order = np.lexsort((-score, back))
    back, source = back[order], source[order]
    target, begin = np.unique(back, return_index=True)
    place = np.arange(len(back)) - np.repeat(begin, np.diff(np.append(begin, len(back))))
    fits = place < NEIGHBOURS
    incoming = np.full((len(target), NEIGHBOURS), -1)
    incoming[np.searchsorted(target, back[fits]), place[fits]] = source[fits]
    for k in range(0, len(target), BATCH):
        some = target[k : k + BATCH]
        ids = np.concatenate([links[some], incoming[k : k + BATCH]], 1)
        near = np.where(ids >= 0, np.einsum("qd,qkd->qk", vectors[some], vectors[ids]), -2.0)
        links[some] = _spread(some, ids, near, vectors, NEIGHBOURS)


def _descend(layers: list[np.ndarray], vectors: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """The nearest node found for each query on ``layers``, which come from the top."""
    at = np.zeros(len(queries), np.int64)
    for links in layers:
        at = _beam(links, vectors, queries, at, 4)[0][:, 0]
    return at


def build(vectors: np.ndarray) -> list[np.ndarray]:
    """Layers from the top down over unit vectors, whose rows should be in random order."""
    sizes = [len(vectors)]
    while sizes[-1] > FIRST * LAYER_FACTOR:
        sizes.append(sizes[-1] // LAYER_FACTOR)
    layers: list[np.ndarray] = []
    for size in reversed(sizes):
        links = np.full((size, NEIGHBOURS), -1, np.int32)
        first = 0
        while first < size:
            last = min(size, first + min(BATCH, max(FIRST, first)))
            starts = _descend(layers, vectors, vectors[first:last])
            _insert(links, vectors, first, last, np.where(starts < first, starts, 0))
            first = last
        layers.append(links)
    return layers


def search(layers: list[np.ndarray], vectors: np.ndarray, queries: np.ndarray, breadth: int) -> np.ndarray:
    """Rows of the best ``breadth`` vectors found for each unit query, nearest first; -1 where fewer are found."""
    out = []
    for k in range(0, len(queries), BATCH):
        some = queries[k : k + BATCH]
        out.append(_beam(layers[-1], vectors, some, _descend(layers[:-1], vectors, some), breadth)[0])
    return np.concatenate(out)
