"""A hierarchical navigable small-world graph over a few thousand vectors, in numpy arrays.

Each vector is a node with links to near and varied neighbours. A search walks
from node to node towards the query, first on sparse upper levels, then among
all nodes. Many queries walk at once, so each step is a few array operations.

Nearness is the inner product. To make links meaningful for vectors of unequal
length, each gets one more coordinate that brings all to the same length;
queries have 0 there, so their products stay as they are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Links of a node on the ground level; upper levels have half of them.
LINKS = 32
#: Candidates kept while a node is linked, and while a query is answered.
WIDTH_BUILD, WIDTH_SEARCH = 64, 128
#: Queries walking at once, and nodes that each of them opens in a step.
TOGETHER, OPENED = 256, 8


@dataclass
class Graph:
    """``links[level]`` has one row per node of the level (-1: none); the first nodes are on the upper levels."""

    vectors: np.ndarray
    links: list[np.ndarray]

    @staticmethod
    def over(vectors: np.ndarray, links: list[np.ndarray]) -> "Graph":
        lengths = np.einsum("ij,ij->i", vectors, vectors)
        return Graph(np.column_stack([vectors, np.sqrt(lengths.max() - lengths)]).astype(np.float32), links)


def _walk(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest nodes found from the start nodes (a row of them per query): ids and products, best first."""
    n, rows = len(links), np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), n), bool)
    seen[rows, start] = True
    ids = np.full((len(queries), width), -1, np.int32)
    near = np.full((len(queries), width), -np.inf, np.float32)
    first = start[:, :width]
    ids[:, : first.shape[1]] = first
    near[:, : first.shape[1]] = np.einsum("qsd,qd->qs", vectors[first], queries)
    fresh = ids >= 0
    while fresh.any():
        pick = fresh & (np.cumsum(fresh, axis=1) <= OPENED)
        fresh &= ~pick
        query, at = np.nonzero(pick)
        node = links[ids[query, at]]
        query = np.repeat(query, node.shape[1])[node.ravel() >= 0]
        key = query * n + node.ravel()[node.ravel() >= 0]
        key = np.unique(key[~seen.ravel()[key]])
        seen.ravel()[key] = True
        query, node = np.divmod(key, n)
        product = np.einsum("ij,ij->i", vectors[node], queries[query])
        better = product > near[query, -1]
        query, node, product = query[better], node[better], product[better]
        count = np.bincount(query, minlength=len(queries))
        if not count.any():
            continue
        place = np.arange(len(query)) - np.repeat(np.cumsum(count) - count, count)
        more = np.full((len(queries), count.max()), -np.inf, np.float32)
        more_ids = np.full(more.shape, -1, np.int32)
        more[query, place], more_ids[query, place] = product, node
        near = np.concatenate([near, more], axis=1)
        order = np.argsort(-near, axis=1, kind="stable")[:, :width]
        near = near[rows, order]
        ids = np.concatenate([ids, more_ids], axis=1)[rows, order]
        fresh = np.concatenate([fresh, more_ids >= 0], axis=1)[rows, order]
    return ids, near


def _varied(vectors: np.ndarray, ids: np.ndarray, near: np.ndarray, size: int) -> np.ndarray:
    """Up to ``size`` links from candidates sorted by nearness: first those that no chosen link is nearer to.

    Room that is left goes to the nearest of the others.
    """
    chosen = np.zeros(ids.shape, bool)
    if ids.shape[1] <= size:
        chosen[:] = True
    else:
        points = vectors[ids]
        between = points @ points.transpose(0, 2, 1)
        hidden = ids < 0
        for j in range(ids.shape[1]):
            take = ~hidden[:, j] & (chosen.sum(1) < size)
            chosen[:, j] = take
            hidden |= take[:, None] & (between[:, j] > near)
    # Chosen ones first, then the others, each by nearness.
    order = np.argsort(~chosen, axis=1, kind="stable")[:, :size]
    out = np.full((len(ids), size), -1, np.int32)
    out[:, : order.shape[1]] = np.take_along_axis(np.where(np.isfinite(near), ids, -1), order, axis=1)
    return out


def _sorted_candidates(ids: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(-near, axis=1, kind="stable")
    return np.take_along_axis(ids, order, axis=1), np.take_along_axis(near, order, axis=1)


def _link_back(vectors: np.ndarray, links: np.ndarray, sources: np.ndarray, targets: np.ndarray) -> None:
    """Add the links from each target to its sources; a full list keeps its most useful ones."""
    size = links.shape[1]
    product = np.einsum("ij,ij->i", vectors[sources], vectors[targets])
    order = np.lexsort((-product, targets))
    sources, targets = sources[order], targets[order]
    node, first, count = np.unique(targets, return_index=True, return_counts=True)
    place = np.arange(len(targets)) - np.repeat(first, count)
    # Of many new links of one node the nearest are enough to fill its list.
    near_enough = place < size
    added = np.full((len(node), min(size, count.max())), -1, np.int32)
    added[np.repeat(np.arange(len(node)), count)[near_enough], place[near_enough]] = sources[near_enough]
    ids = np.concatenate([links[node], added], axis=1)
    near = np.where(ids >= 0, np.einsum("nkd,nd->nk", vectors[ids], vectors[node]), -np.inf)
    ids, near = _sorted_candidates(ids, near)
    full = (ids >= 0).sum(1) > size
    links[node[~full]] = ids[~full, :size]
    if full.any():
        most = int((ids[full] >= 0).sum(1).max())
        links[node[full]] = _varied(vectors, ids[full, :most], near[full, :most], size)


def _descend(graph: Graph, queries: np.ndarray, level: int) -> np.ndarray:
    """The node nearest to each query that the levels above ``level`` lead to."""
    start = np.zeros((len(queries), 1), np.int64)
    for links in graph.links[:level:-1]:
        start = _walk(graph.vectors, links, queries, start, 4)[0][:, :1].astype(np.int64)
    return start


def build_graph(vectors: np.ndarray) -> Graph:
    """A graph over distinct vectors; node i is row i. Rows need to be in random order."""
    # As rows come in random order, the first ones can form the upper levels.
    sizes = [len(vectors)]
    while sizes[-1] > LINKS:
        sizes.append(sizes[-1] // (LINKS // 2))
    graph = Graph.over(vectors, [np.full((n, LINKS if not level else LINKS // 2), -1, np.int32) for level, n in enumerate(sizes)])
    vectors = graph.vectors
    for level in range(len(sizes) - 1, -1, -1):
        links, done = graph.links[level], 0
        while done < sizes[level]:
            # As many as are linked already, so that most of a node's neighbours can be found.
            new = np.arange(done, min(sizes[level], done + min(max(done, LINKS), TOGETHER)))
            among = vectors[new] @ vectors[new].T
            among[np.arange(len(new)), np.arange(len(new))] = -np.inf
            ids, near = np.broadcast_to(new.astype(np.int32), among.shape), among
            if done:
                start = _descend(graph, vectors[new], level)
                start[start >= done] = 0
                found = _walk(vectors, links[:done], vectors[new], start, WIDTH_BUILD)
                ids, near = np.concatenate([found[0], ids], axis=1), np.concatenate([found[1], near], axis=1)
            ids, near = (x[:, :WIDTH_BUILD] for x in _sorted_candidates(ids, near))
            own = links.shape[1] // 2
            links[new, :own] = _varied(vectors, ids, near, own)
            source, at = np.nonzero(links[new] >= 0)
            if len(source):
                _link_back(vectors, links, new[source].astype(np.int32), links[new][source, at])
            done += len(new)
    return graph


def search_graph(graph: Graph, queries: np.ndarray, k: int) -> np.ndarray:
    """About the k nodes with the largest inner product for each query; -1 where there are fewer."""
    queries = np.column_stack([queries, np.zeros(len(queries))]).astype(np.float32)
    out = [np.zeros((0, k), np.int32)]
    for i in range(0, len(queries), TOGETHER):
        part = queries[i : i + TOGETHER]
        found = _walk(graph.vectors, graph.links[0], part, _descend(graph, part, 0), max(WIDTH_SEARCH, 2 * k))
        out.append(found[0][:, :k])
    return np.concatenate(out)
