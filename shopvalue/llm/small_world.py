"""A hierarchical navigable small-world graph over the vectors of one shard.

Every node is linked to near nodes that lie in different directions.  Few nodes
also belong to higher layers, each about ``1 / FEW`` of the one below, on which
a search crosses the shard in long steps before it looks closely on the lowest.
All links are one flat array: a node has ``2 * FEW`` places for the lowest layer
and ``FEW`` for each higher one; free places hold -1.

Nodes are added, and queries answered, many at a time.
"""

from __future__ import annotations

import numpy as np

FEW = 16  # links that a new node makes per layer
_TOGETHER = 512  # nodes added or queries answered at a time


def levels(count: int, seed: int) -> np.ndarray:
    """The highest layer of each node, highest nodes first."""
    chance = np.random.default_rng(seed).random(count)
    return np.sort(np.floor(-np.log(1 - chance) / np.log(FEW)).astype(np.int8))[::-1]


class SmallWorld:
    """The graph; ``level`` must fall, so that each layer is a prefix of the nodes."""

    def __init__(self, vectors: np.ndarray, level: np.ndarray, links: np.ndarray | None = None):
        self.vectors = vectors.astype(np.float32)
        self.squares = (self.vectors**2).sum(1)
        self.level = level
        self.starts = np.concatenate([[0], np.cumsum(FEW * (2 + level.astype(np.int64)))])
        self.flat = np.full(self.starts[-1], -1, np.int32) if links is None else links

    def _places(self, nodes: np.ndarray, layer: int) -> np.ndarray:
        width = FEW if layer else 2 * FEW
        return self.starts[nodes][:, None] + (FEW * (layer + 1) if layer else 0) + np.arange(width)

    def _beam(self, queries: np.ndarray, entry: np.ndarray, layer: int, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest nodes found on a layer, nearest first, and their
        squared distances less the query's square (infinite where there are fewer)."""
        count = len(queries)
        rows = np.arange(count)
        nodes, near = np.zeros((count, width), np.int32), np.full((count, width), np.inf, np.float32)
        open_ = np.zeros((count, width), bool)
        nodes[:, 0], open_[:, 0] = entry, True
        near[:, 0] = self.squares[entry] - 2 * (self.vectors[entry] * queries).sum(1)
        seen = np.zeros((count, len(self.vectors)), bool)
        seen[rows, entry] = True
        while len(rows):
            first = open_[rows].argmax(1)
            more = open_[rows, first]
            rows, first = rows[more], first[more]
            open_[rows, first] = False
            beside = self.flat[self._places(nodes[rows, first], layer)]
            at, place = np.nonzero((beside >= 0) & ~seen[rows[:, None], beside])
            found, who = beside[at, place], rows[at]
            seen[who, found] = True
            distance = self.squares[found] - 2 * np.einsum("ij,ij->i", self.vectors[found], queries[who])
            better = distance < near[who, -1]
            at, found, distance = at[better], found[better], distance[better]
            if not len(at):
                continue
            changed, begin, counts = np.unique(at, return_index=True, return_counts=True)
            row, column = np.repeat(np.arange(len(changed)), counts), np.arange(len(at)) - np.repeat(begin, counts)
            new = np.zeros((len(changed), counts.max()), np.int32), np.full((len(changed), counts.max()), np.inf, np.float32)
            new[0][row, column], new[1][row, column] = found, distance
            into = rows[changed]
            merged = np.concatenate([near[into], new[1]], 1)
            order = np.argsort(merged, 1)[:, :width]
            near[into] = np.take_along_axis(merged, order, 1)
            nodes[into] = np.take_along_axis(np.concatenate([nodes[into], new[0]], 1), order, 1)
            open_[into] = np.take_along_axis(np.concatenate([open_[into], new[1] < np.inf], 1), order, 1)
        return nodes, near

    def _spread_out(self, nodes: np.ndarray, far: np.ndarray, most: int) -> np.ndarray:
        """Choose up to ``most`` of each row's candidates, given nearest first with
        their squared distances: those nearer to it than to one already chosen,
        then the nearest others.  Free places are -1."""
        points = self.vectors[nodes]
        squares = self.squares[nodes]
        apart = squares[:, :, None] + squares[:, None, :] - 2 * points @ points.transpose(0, 2, 1)
        apart = apart < far[:, None, :]
        hidden = np.isinf(far)
        rank = np.where(hidden, 2, 1)
        taken = np.zeros(len(nodes), int)
        for i in range(nodes.shape[1]):
            take = ~hidden[:, i] & (taken < most)
            rank[take, i] = 0
            taken += take
            hidden |= take[:, None] & apart[:, i]
        order = np.argsort(rank, 1, kind="stable")[:, :most]
        return np.where(np.take_along_axis(far, order, 1) < np.inf, np.take_along_axis(nodes, order, 1), -1)

    def _link_back(self, new: np.ndarray, chosen: np.ndarray, layer: int) -> None:
        """Link the chosen nodes to the new ones; where places run out, choose anew."""
        row, column = np.nonzero(chosen >= 0)
        target, source = chosen[row, column], new[row]
        linked = (self.flat[self._places(target, layer)] == source[:, None]).any(1)
        target, source = target[~linked], source[~linked]
        difference = self.vectors[target] - self.vectors[source]
        far = np.einsum("ij,ij->i", difference, difference)
        order = np.lexsort((far, target))
        target, source, far = target[order], source[order], far[order]
        nodes, begin, counts = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(begin, counts)
        old = self.flat[self._places(nodes, layer)]
        width = old.shape[1]
        fits = place < width
        coming = np.full_like(old, -1)
        coming[np.repeat(np.arange(len(nodes)), counts)[fits], place[fits]] = source[fits]
        both = np.concatenate([old, coming], 1)
        both = np.take_along_axis(both, np.argsort(both < 0, 1, kind="stable"), 1)
        full = both[:, width] >= 0 if both.shape[1] > width else np.zeros(len(nodes), bool)
        result = both[:, :width]
        for part in np.array_split(np.flatnonzero(full), -(-int(full.sum()) // _TOGETHER) or 1):
            if not len(part):
                continue
            candidates = both[part, : int((both[part] >= 0).sum(1).max())]
            points = self.vectors[candidates] - self.vectors[nodes[part]][:, None, :]
            far = np.where(candidates >= 0, np.einsum("ijk,ijk->ij", points, points), np.inf)
            order = np.argsort(far, 1)
            result[part] = self._spread_out(np.take_along_axis(candidates, order, 1), np.take_along_axis(far, order, 1), width)
        self.flat[self._places(nodes, layer)] = result

    def build(self, width: int) -> None:
        """Add all nodes, the first few alone and later ones in growing groups."""
        start = 0
        while start < len(self.vectors):
            stop = min(len(self.vectors), start + min(_TOGETHER, max(32, start)))
            self._add(np.arange(start, stop, dtype=np.int32), width)
            start = stop

    def _add(self, new: np.ndarray, width: int) -> None:
        queries, entry = self.vectors[new], np.zeros(len(new), np.int32)
        own = self.squares[new]
        between = own[:, None] + own[None, :] - 2 * queries @ queries.T
        np.fill_diagonal(between, np.inf)
        for layer in range(int(self.level[0]), -1, -1):
            joins = int((self.level[new] >= layer).sum())
            earlier = new[0] > 0
            if earlier and joins < len(new):
                entry[joins:] = self._beam(queries[joins:], entry[joins:], layer, 1)[0][:, 0]
            if not joins:
                continue
            mates = between[:joins, :joins]
            nodes, far = np.broadcast_to(new[:joins], mates.shape), mates
            if earlier:
                found, near = self._beam(queries[:joins], entry[:joins], layer, width)
                entry[:joins] = found[:, 0]
                nodes, far = np.concatenate([found, nodes], 1), np.concatenate([near + own[:joins, None], far], 1)
            if far.shape[1] > width:
                best = np.argpartition(far, width - 1, 1)[:, :width]
                nodes, far = np.take_along_axis(nodes, best, 1), np.take_along_axis(far, best, 1)
            order = np.argsort(far, 1)
            chosen = self._spread_out(np.take_along_axis(nodes, order, 1), np.take_along_axis(far, order, 1), FEW)
            self.flat[self._places(new[:joins], layer)[:, : chosen.shape[1]]] = chosen
            self._link_back(new[:joins], chosen, layer)

    def search(self, queries: np.ndarray, width: int) -> np.ndarray:
        """The ``width`` nearest nodes found for each query, nearest first; -1 where there are fewer."""
        out = np.full((len(queries), width), -1, np.int32)
        for start in range(0, len(queries), _TOGETHER):
            part = queries[start : start + _TOGETHER].astype(np.float32)
            entry = np.zeros(len(part), np.int32)
            for layer in range(int(self.level[0]), 0, -1):
                entry = self._beam(part, entry, layer, 1)[0][:, 0]
            nodes, near = self._beam(part, entry, 0, width)
            out[start : start + _TOGETHER] = np.where(near < np.inf, nodes, -1)
        return out
