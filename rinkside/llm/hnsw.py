"""Hierarchical navigable small-world (HNSW) graph for one shard (Malkov and Yashunin, 2018).

Nodes arrive in random order, and each layer contains the first sixteenth of the layer below, so
node 0 is the entry point and layers need no membership lists. Searches and inserts are batched so
that they run as vectorized array operations.
"""

from dataclasses import dataclass

import numpy as np

from rinkside.llm.arrays import concat_ranges, run_offsets

# A new node links to LINKS others, and a node keeps at most DEGREE neighbours in a layer.
LINKS = 16
DEGREE = 2 * LINKS
EF_CONSTRUCTION = 80
EXPANDED_PER_STEP = 4
SEARCH_BATCH_SIZE = 256
NO_NODE = -1


@dataclass(frozen=True)
class Graph:
    """HNSW index of unit vectors, with `DEGREE` neighbours per node and layer, top layer first."""

    points: np.ndarray
    neighbours: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> "Graph":
        graph = cls(
            points, np.full(DEGREE * sum(layer_sizes(len(points))), NO_NODE, np.int32)
        )
        n_inserted = 1
        while n_inserted < len(points):
            batch_size = min(
                (n_inserted + 1) // 2, SEARCH_BATCH_SIZE, len(points) - n_inserted
            )
            graph._insert(np.arange(n_inserted, n_inserted + batch_size))
            n_inserted += batch_size
        return graph

    @property
    def layers(self) -> list[np.ndarray]:
        """Per-layer views of `neighbours`, with one row per node."""
        sizes = layer_sizes(len(self.points))
        return np.split(self.neighbours.reshape(-1, DEGREE), np.cumsum(sizes)[:-1])

    def search(self, queries: np.ndarray, ef: int) -> np.ndarray:
        """Return the `ef` approximate nearest neighbours of each query, padded with `NO_NODE`."""
        *upper_layers, base_layer = self.layers
        entry_points = np.zeros((len(queries), 1), np.int32)
        for layer in upper_layers:
            entry_points = self._search_layer(
                layer, queries, entry_points, EXPANDED_PER_STEP
            )
        return self._search_layer(base_layer, queries, entry_points, ef)

    def _search_layer(
        self, layer: np.ndarray, queries: np.ndarray, entry_points: np.ndarray, ef: int
    ) -> np.ndarray:
        """Run a beam search on one layer until each query's top `ef` nodes are all expanded."""
        nearest = np.full((len(queries), ef), NO_NODE, np.int32)
        scores = np.full(nearest.shape, -np.inf, np.float32)
        in_frontier = np.zeros(nearest.shape, bool)
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, NO_NODE] = True

        active = np.arange(len(queries))
        candidates = entry_points
        while len(active):
            candidates = np.sort(candidates, axis=1)
            is_new = ~visited[active[:, None], candidates]
            is_new[:, 1:] &= candidates[:, 1:] != candidates[:, :-1]
            query_ids = np.repeat(active, is_new.sum(axis=1))
            nodes = candidates[is_new]
            visited[query_ids, nodes] = True
            new_scores = np.full(candidates.shape, -np.inf, np.float32)
            new_scores[is_new] = np.vecdot(
                self.points.take(nodes, 0), queries.take(query_ids, 0)
            )

            best = np.argsort(-np.hstack([scores[active], new_scores]), axis=1)[:, :ef]
            new_nodes = np.where(is_new, candidates, NO_NODE)
            for state, new in (
                (nearest, new_nodes),
                (scores, new_scores),
                (in_frontier, is_new),
            ):
                state[active] = np.take_along_axis(
                    np.hstack([state[active], new]), best, axis=1
                )

            active = active[in_frontier[active].any(axis=1)]
            cols = np.argsort(~in_frontier[active], axis=1, kind="stable")[
                :, :EXPANDED_PER_STEP
            ]
            in_frontier[active[:, None], cols] = False
            expanded = np.maximum(nearest[active[:, None], cols], 0)
            candidates = layer[expanded].reshape(len(active), cols.shape[1] * DEGREE)
        return nearest

    def _insert(self, batch: np.ndarray) -> None:
        nearest = np.zeros((len(batch), 1), np.int32)
        for layer in self.layers:
            new_nodes = batch[batch < len(layer)]
            ef = EF_CONSTRUCTION if len(new_nodes) else EXPANDED_PER_STEP
            nearest = self._search_layer(layer, self.points[batch], nearest, ef)
            if len(new_nodes):
                layer[new_nodes, :LINKS] = self._select(
                    new_nodes, nearest[: len(new_nodes)], LINKS
                )
                self._link_back(layer, new_nodes)

    def _link_back(self, layer: np.ndarray, new_nodes: np.ndarray) -> None:
        """Add reverse edges to the new nodes, pruning neighbour lists that exceed `DEGREE`."""
        rows, cols = np.nonzero(layer[new_nodes] != NO_NODE)
        order = np.argsort(layer[new_nodes[rows], cols], kind="stable")
        sources = new_nodes[rows[order]]
        targets = layer[new_nodes[rows], cols][order]
        offsets = run_offsets(targets)
        targets = targets[offsets[:-1]]
        counts = np.diff(offsets)
        degrees = (layer[targets] != NO_NODE).sum(axis=1)
        merged = np.pad(
            layer[targets], ((0, 0), (0, counts.max())), constant_values=NO_NODE
        )
        merged[
            np.repeat(np.arange(len(targets)), counts), concat_ranges(degrees, counts)
        ] = sources
        layer[targets] = merged[:, :DEGREE]
        overflow_rows = np.flatnonzero(degrees + counts > DEGREE)
        for start in range(0, len(overflow_rows), SEARCH_BATCH_SIZE):
            batch = overflow_rows[start : start + SEARCH_BATCH_SIZE]
            layer[targets[batch]] = self._select(targets[batch], merged[batch], DEGREE)

    def _select(
        self, nodes: np.ndarray, candidates: np.ndarray, max_links: int
    ) -> np.ndarray:
        """Select each node's nearest candidates using the HNSW diversity heuristic.

        A candidate that is closer to an already selected neighbour than to the node is used only
        to fill remaining capacity.
        """
        scores = np.vecdot(self.points[candidates], self.points[nodes, None])
        order = np.argsort(np.where(candidates == NO_NODE, np.inf, -scores), axis=1)
        candidates, scores = (
            np.take_along_axis(x, order, axis=1) for x in (candidates, scores)
        )
        points = self.points[candidates]
        dominates = points @ points.swapaxes(1, 2) > scores[:, None, :]
        is_pruned = candidates == NO_NODE
        for rank in range(1, candidates.shape[1]):
            is_pruned[:, rank:] |= (
                dominates[:, rank - 1, rank:] & ~is_pruned[:, [rank - 1]]
            )
        selected = np.argsort(is_pruned, axis=1, kind="stable")[:, :max_links]
        return np.take_along_axis(candidates, selected, axis=1)


def layer_sizes(n_nodes: int) -> list[int]:
    """Return the number of nodes in each layer, top layer first."""
    sizes = [n_nodes]
    while sizes[0] > DEGREE:
        sizes.insert(0, sizes[0] // LINKS)
    return sizes
