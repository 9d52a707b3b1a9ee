"""Hierarchical navigable small-world graphs in flat neighbour arrays, built and searched many vectors at a time."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

NONE = -1


def _best(scores: np.ndarray, count: int, *others: np.ndarray) -> tuple[np.ndarray, ...]:
    """The ``count`` largest scores of each row, unordered, with what the other arrays hold in their places."""
    if scores.shape[1] <= count:
        return scores, *others
    at = np.argpartition(scores, -count, axis=1)[:, -count:]
    return tuple(np.take_along_axis(array, at, axis=1) for array in (scores, *others))


def diverse(vectors: np.ndarray, candidates: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Choose up to ``count`` neighbours from each row of ``candidates``.

    A candidate is taken if it is closer to the row's own vector than to every
    neighbour taken before it, so links lead in all directions and out of dense
    groups.  Places that are left go to the closest of the others.  ``scores``
    are the candidates' inner products with the row's vector, ``-inf`` for none.
    """
    order = np.argsort(-scores, axis=1)
    candidates, scores = (np.take_along_axis(array, order, axis=1) for array in (candidates, scores))
    at = vectors[candidates]
    between = at @ at.transpose(0, 2, 1)
    free = np.isfinite(scores)
    taken = np.zeros_like(free)
    room = np.full(len(scores), count)
    for place in range(scores.shape[1]):
        take = free[:, place] & (room > 0)
        taken[take, place] = True
        room -= take
        free &= ~(take[:, None] & (between[:, place] >= scores))
    rank = np.where(taken, 0, np.where(np.isfinite(scores), 1, 2))
    first = np.argsort(rank, axis=1, kind="stable")[:, :count]
    return np.where(np.take_along_axis(rank, first, axis=1) < 2, np.take_along_axis(candidates, first, axis=1), NONE)


@dataclass
class SmallWorld:
    """A graph over unit vectors whose node numbers fall with the node's top layer.

    Layer ``i`` holds the first ``len(layers[i])`` nodes; row ``j`` of its array
    lists the neighbours of node ``j`` there, filled up with -1.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, links: int = 16, beam: int = 96, batch: int = 512) -> SmallWorld:
        """Insert all vectors, layer by layer from the top, in batches that see the earlier ones and each other.

        Each layer keeps one of ``links`` nodes of the layer below, which here
        are simply the first ones, so the vectors should come in random order.
        The lowest layer has twice as many links.
        """
        sizes = [len(vectors)]
        while sizes[-1] > 2 * links:
            sizes.append(sizes[-1] // links)
        graph = cls(vectors, [])
        for depth, size in reversed(list(enumerate(sizes))):
            width = links if depth else 2 * links
            graph.layers.insert(0, np.full((size, width), NONE, np.int32))
            start = 0
            while start < size:
                end = min(size, start + min(batch, max(2 * links, start)))
                graph._insert(start, end, links, beam)
                start = end
        return graph

    def _insert(self, start: int, end: int, links: int, beam: int) -> None:
        """Link nodes ``start`` to ``end`` of the lowest layer so far with the nodes before them and each other."""
        new = self.vectors[start:end]
        among = new @ new.T
        np.fill_diagonal(among, -np.inf)
        others = np.broadcast_to(np.arange(start, end, dtype=np.int32), among.shape)
        scores, candidates = _best(among, beam, others)
        if start:
            far_scores, far = self._nearest(new, beam, start)
            scores, candidates = np.hstack([scores, far_scores]), np.hstack([candidates, far])
            scores, candidates = _best(scores, beam, candidates)
        chosen = diverse(self.vectors, candidates, scores, links)
        base = self.layers[0]
        base[start:end, : chosen.shape[1]] = chosen
        back, column = np.nonzero(chosen != NONE)
        self._link_back(chosen[back, column], (back + start).astype(np.int32))

    def _link_back(self, nodes: np.ndarray, added: np.ndarray) -> None:
        """Add the link from ``nodes[i]`` to ``added[i]``; full lists keep a diverse choice."""
        base = self.layers[0]
        width = base.shape[1]
        order = np.argsort(nodes, kind="stable")
        nodes, added = nodes[order], added[order]
        own, first, counts = np.unique(nodes, return_index=True, return_counts=True)
        for low in range(0, len(own), 1024):
            part = slice(low, low + 1024)
            wide = int(counts[part].max())
            at = first[part, None] + np.arange(wide)
            more = np.where(np.arange(wide) < counts[part, None], added[np.minimum(at, len(added) - 1)], NONE)
            more[(more[:, :, None] == base[own[part]][:, None, :]).any(axis=2)] = NONE
            lists = np.hstack([base[own[part]], more])
            lists = np.take_along_axis(lists, np.argsort(lists == NONE, axis=1, kind="stable"), axis=1)
            full = lists[:, width] != NONE if lists.shape[1] > width else np.zeros(len(lists), bool)
            base[own[part][~full]] = lists[~full, :width]
            if full.any():
                candidates, mine = lists[full], self.vectors[own[part][full]]
                scores = np.einsum("nd,ncd->nc", mine, self.vectors[candidates])
                scores[candidates == NONE] = -np.inf
                scores, candidates = _best(scores, 2 * width, candidates)
                base[own[part][full]] = diverse(self.vectors, candidates, scores, width)

    def _nearest(self, queries: np.ndarray, beam: int, size: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Scores and nodes of a beam search in the lowest layer, entered through the layers above it."""
        entry = np.zeros((len(queries), 1), np.int32)
        for layer in reversed(self.layers[1:]):
            if size is None or len(layer) <= size:
                scores, found = self._walk(layer, queries, entry, 1)
                entry = found
        return self._walk(self.layers[0], queries, entry, beam)

    def _walk(self, layer: np.ndarray, queries: np.ndarray, entry: np.ndarray, beam: int, step: int = 4) -> tuple[np.ndarray, np.ndarray]:
        """From ``entry``, follow the links of the best nodes seen until none of the ``beam`` best is left to follow."""
        count = len(queries)
        seen = np.zeros((count, len(self.vectors) + 1), bool)
        seen[:, NONE] = True
        nodes = np.full((count, beam), NONE, np.int32)
        scores = np.full((count, beam), -np.inf, np.float32)
        todo = np.full((count, beam), -np.inf, np.float32)  # scores of the nodes still to follow
        nodes[:, : entry.shape[1]] = entry
        scores[:, : entry.shape[1]] = np.einsum("qd,qed->qe", queries, self.vectors[entry])
        todo[:] = scores
        np.put_along_axis(seen, entry, True, axis=1)
        active = np.arange(count)
        step = min(step, beam)
        while len(active):
            own_todo = todo[active]
            at = np.argpartition(own_todo, -step, axis=1)[:, -step:]
            open_ = np.isfinite(np.take_along_axis(own_todo, at, axis=1))
            going = open_.any(axis=1)
            active, at, open_, own_todo = active[going], at[going], open_[going], own_todo[going]
            if not len(active):
                break
            np.put_along_axis(own_todo, at, -np.inf, axis=1)
            follow = np.where(open_, np.take_along_axis(nodes[active], at, axis=1), NONE)
            reached = np.where(follow[:, :, None] != NONE, layer[follow], NONE).reshape(len(active), -1)
            reached.sort(axis=1)
            fresh = ~seen[active[:, None], reached]
            fresh[:, 1:] &= reached[:, 1:] != reached[:, :-1]
            seen[active[:, None], reached] = True
            row, column = np.nonzero(fresh)
            found = np.full(reached.shape, -np.inf, np.float32)
            found[row, column] = np.einsum("nd,nd->n", queries[active[row]], self.vectors[reached[row, column]])
            both = np.hstack([scores[active], found])
            scores[active], nodes[active], todo[active] = _best(
                both, beam, np.hstack([nodes[active], reached]), np.hstack([own_todo, found])
            )
        return scores, np.where(np.isfinite(scores), nodes, NONE)

    def search(self, queries: np.ndarray, beam: int, seen_bytes: int = 1 << 26) -> Iterator[tuple[int, np.ndarray]]:
        """Nodes near each query, unordered and filled up with -1, in blocks that begin at the yielded row."""
        block = max(16, seen_bytes // max(1, len(self.vectors)))
        for start in range(0, len(queries), block):
            yield start, self._nearest(queries[start : start + block], beam)[1]
