"""Hierarchical navigable small-world (HNSW) index for one shard of unit vectors.

Based on Malkov and Yashunin (2018). Searches and insertions are vectorized over batches of
vectors, so each step takes only a few array operations.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from starmill.llm.texts import expand_ranges, sorted_unique, split_by_size

BLOCK_SIZE = 256
NO_NODE = -1
FLOOD_FILL_BATCH_EDGES = 1 << 20


@dataclass
class Graph:
    """An HNSW graph: points in random order and one adjacency table per layer, bottom layer first.

    Each layer holds a prefix of the layer below, so a point's index determines its random level.
    """

    points: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, points: np.ndarray, degree: int, beam_width: int) -> "Graph":
        """Build a graph by inserting points in batches. Bottom-layer nodes have up to ``2 * degree`` edges."""
        layers = [np.full((len(points), 2 * degree), NO_NODE, np.int32)]
        while len(layers[-1]) > degree:
            layers.append(
                np.full((-(-len(layers[-1]) // degree), degree), NO_NODE, np.int32)
            )
        graph, num_inserted = cls(points, layers), 1
        while num_inserted < len(points):
            new_nodes = np.arange(
                num_inserted,
                min(2 * num_inserted, num_inserted + BLOCK_SIZE, len(points)),
            )
            nearest = np.zeros((len(new_nodes), 1), np.int32)
            for layer in reversed(layers):
                in_layer = new_nodes < len(layer)
                nearest = graph._search(
                    layer,
                    points[new_nodes],
                    nearest,
                    beam_width if in_layer.any() else 1,
                )
                if in_layer.any():
                    graph._connect(
                        layer, new_nodes[in_layer], nearest[in_layer], degree
                    )
            num_inserted += len(new_nodes)
        return graph

    def nearby(
        self,
        queries: np.ndarray,
        min_similarity: float,
        beam_width: int,
        entry_points: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the query-by-point similarity matrix for a batch, with -inf for points not reached.

        A beam search finds the nearest points. A flood fill then expands from every point that meets
        ``min_similarity``, so the beam width does not limit the number of results. Queries that are
        already in this graph can pass their own node ids as ``entry_points``.
        """
        if entry_points is None:
            entry_points = np.zeros(len(queries), np.int32)
            for layer in reversed(self.layers[1:]):
                entry_points = self._search(layer, queries, entry_points[:, None], 1)[
                    :, 0
                ]
        nearest = self._search(
            self.layers[0], queries, entry_points[:, None], beam_width
        )
        similarities = np.full((len(queries), len(self.points)), -np.inf, np.float32)
        rows = np.nonzero(nearest != NO_NODE)[0]
        nodes = nearest[nearest != NO_NODE]
        offsets, degrees, neighbors = self._undirected
        while len(rows):
            similarities[rows, nodes] = scores = paired_dot_products(
                queries, rows, self.points, nodes
            )
            rows = rows[scores >= min_similarity]
            nodes = nodes[scores >= min_similarity]
            reached = np.zeros(similarities.shape, bool)
            for batch in split_by_size(degrees[nodes], FLOOD_FILL_BATCH_EDGES):
                counts = degrees[nodes[batch]]
                edges = expand_ranges(offsets[nodes[batch]], counts)
                reached[np.repeat(rows[batch], counts), neighbors[edges]] = True
            rows, nodes = np.nonzero(reached & (similarities == -np.inf))
        return similarities

    @cached_property
    def _undirected(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bottom-layer adjacency, symmetrized because pruning can remove all edges into a node."""
        base_layer = self.layers[0]
        num_nodes = len(self.points)
        sources = np.nonzero(base_layer != NO_NODE)[0]
        targets = base_layer[base_layer != NO_NODE].astype(int)
        edges = sorted_unique(
            np.append(sources * num_nodes + targets, targets * num_nodes + sources)
        )
        degrees = np.bincount(edges // num_nodes, minlength=num_nodes)
        return np.cumsum(degrees) - degrees, degrees, edges % num_nodes

    def _search(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> np.ndarray:
        """Search one layer best-first until each query's top ``beam_width`` nodes are all expanded."""
        nodes = np.full((len(queries), beam_width), NO_NODE, np.int32)
        scores = np.full(nodes.shape, -np.inf, np.float32)
        is_open = np.zeros(nodes.shape, bool)
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, NO_NODE] = True
        active = np.arange(len(queries))
        candidates = entry_points
        while len(active):
            is_new = ~visited[active[:, None], candidates]
            rows = active[np.nonzero(is_new)[0]]
            new_nodes = candidates[is_new]
            visited[rows, new_nodes] = True
            candidate_scores = np.full(candidates.shape, -np.inf, np.float32)
            candidate_scores[is_new] = paired_dot_products(
                queries, rows, self.points, new_nodes
            )
            merged_scores = np.hstack([scores[active], candidate_scores])
            top_k = np.argpartition(-merged_scores, beam_width - 1, axis=1)[
                :, :beam_width
            ]
            top_k += np.arange(0, merged_scores.size, merged_scores.shape[1])[:, None]
            scores[active] = merged_scores.take(top_k)
            nodes[active] = np.hstack(
                [nodes[active], np.where(is_new, candidates, NO_NODE)]
            ).take(top_k)
            is_open[active] = np.hstack([is_open[active], is_new]).take(top_k)
            active = np.flatnonzero(is_open.any(axis=1))
            best_open = np.where(is_open[active], scores[active], -np.inf).argmax(
                axis=1
            )
            is_open[active, best_open] = False
            candidates = layer[nodes[active, best_open]]
        return nodes

    def _connect(
        self, layer: np.ndarray, new_nodes: np.ndarray, nearest: np.ndarray, degree: int
    ) -> None:
        """Connect new nodes to their best search results and batch peers, then add reverse edges."""
        peers = np.argsort(-self.points[new_nodes] @ self.points[new_nodes].T, axis=1)[
            :, : degree + 1
        ]
        peers = np.where(
            new_nodes[peers] == new_nodes[:, None], NO_NODE, new_nodes[peers]
        )
        neighbors = self._diverse(new_nodes, np.hstack([nearest, peers]), degree)
        layer[new_nodes, : neighbors.shape[1]] = neighbors

        sources = new_nodes[np.nonzero(neighbors != NO_NODE)[0]]
        targets = neighbors[neighbors != NO_NODE]
        one_way_edges = np.flatnonzero((layer[targets] != sources[:, None]).all(axis=1))
        one_way_edges = one_way_edges[np.argsort(targets[one_way_edges], kind="stable")]
        unique_targets, counts = np.unique(targets[one_way_edges], return_counts=True)
        max_degree = layer.shape[1]
        degrees = np.count_nonzero(layer[unique_targets] != NO_NODE, axis=1)
        adjacency = np.pad(
            layer[unique_targets],
            [(0, 0), (0, counts.max(initial=0))],
            constant_values=NO_NODE,
        )
        free_slots = np.repeat(np.arange(len(unique_targets)), counts), expand_ranges(
            degrees, counts
        )
        adjacency[free_slots] = sources[one_way_edges]
        layer[unique_targets] = adjacency[:, :max_degree]
        new_degrees = degrees + counts
        overflow_rows = np.argsort(new_degrees, kind="stable")[
            np.count_nonzero(new_degrees <= max_degree) :
        ]
        for batch in split_by_size(new_degrees[overflow_rows], BLOCK_SIZE * max_degree):
            rows = overflow_rows[batch]
            candidates = adjacency[rows, : new_degrees[rows[-1]]]
            layer[unique_targets[rows]] = self._diverse(
                unique_targets[rows], candidates, max_degree
            )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, max_degree: int
    ) -> np.ndarray:
        """Select each node's nearest candidates, ranking last any closer to a selected neighbor than to the node."""
        scores = np.einsum("nd,ncd->nc", self.points[nodes], self.points[candidates])
        scores[candidates == NO_NODE] = -np.inf
        order = np.argsort(-scores, axis=1)
        candidates, scores = (
            np.take_along_axis(array, order, 1) for array in (candidates, scores)
        )
        vectors = self.points[candidates]
        occludes = vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :]
        is_occluded = candidates == NO_NODE
        for rank in range(candidates.shape[1] - 1):
            is_occluded[:, rank + 1 :] |= (
                ~is_occluded[:, rank, None] & occludes[:, rank, rank + 1 :]
            )
        return np.take_along_axis(
            candidates, np.argsort(is_occluded, 1, kind="stable")[:, :max_degree], 1
        )


def paired_dot_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the dot product of each given pair of rows, gathering the rows in small batches."""
    dots = np.empty(len(left_rows), left.dtype)
    batch_size = max((1 << 16) // left.shape[1], 1)
    for start in range(0, len(dots), batch_size):
        batch = slice(start, start + batch_size)
        pairs = left.take(left_rows[batch], axis=0), right.take(
            right_rows[batch], axis=0
        )
        dots[batch] = np.einsum("pd,pd->p", *pairs)
    return dots
