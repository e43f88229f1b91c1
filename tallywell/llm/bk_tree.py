"""BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973), built and searched in NumPy.

A node has at most one child per Hamming distance. By the triangle inequality, a query at distance d
from a node can only have matches within radius r in the subtrees under edges d - r to d + r.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tallywell.llm.workers import positions_in_runs

_NUM_DISTANCES = 65
_NO_EDGE = -1

# Maximum number of (query, node) pairs compared per batch.
_MAX_FRONTIER_SIZE = 1 << 16


def _hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int64)


@dataclass(frozen=True)
class BKForest:
    """A forest with one BK-tree per distinct value of ``fingerprints & mask``.

    ``edges`` encodes each node's incoming edge as ``65 * parent_index + distance``.
    """

    mask: int
    fingerprints: np.ndarray
    edges: np.ndarray

    @classmethod
    def grow(cls, mask: int, fingerprints: np.ndarray) -> "BKForest":
        """Bulk-load the trees level by level. The first node to reach a free edge occupies it."""
        _, roots, tree_idx = np.unique(
            fingerprints & mask, return_index=True, return_inverse=True
        )
        edges = np.full(len(fingerprints), _NO_EDGE, np.int64)
        nodes = np.arange(len(fingerprints))
        parents = roots[tree_idx]
        while (is_pending := nodes != parents).any():
            nodes = nodes[is_pending]
            parents = parents[is_pending]
            edge_ids = parents * _NUM_DISTANCES + _hamming_distance(
                fingerprints[nodes], fingerprints[parents]
            )
            new_edges, first_idx, edge_idx = np.unique(
                edge_ids, return_index=True, return_inverse=True
            )
            edges[nodes[first_idx]] = new_edges
            parents = nodes[first_idx][edge_idx]
        return cls(mask, fingerprints, edges)

    def _entries(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of queries whose masked value has a tree, and each tree's root."""
        roots = np.flatnonzero(self.edges == _NO_EDGE)
        keys = self.fingerprints[roots] & self.mask
        order = np.argsort(keys)
        matched = np.flatnonzero(np.isin(queries & self.mask, keys))
        return (
            matched,
            roots[order[np.searchsorted(keys[order], queries[matched] & self.mask)]],
        )

    def within(
        self, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (query, node) index pairs at most ``radius`` apart."""
        children = np.argsort(self.edges)
        num_slots = len(children) * _NUM_DISTANCES + 1
        edge_offsets = np.cumsum(
            np.bincount(self.edges - _NO_EDGE, minlength=num_slots), dtype=np.int32
        )
        frontiers = [self._entries(queries)]
        while frontiers:
            query_idx, node_idx = frontiers.pop()
            if len(query_idx) > _MAX_FRONTIER_SIZE:
                frontiers.append(
                    (query_idx[_MAX_FRONTIER_SIZE:], node_idx[_MAX_FRONTIER_SIZE:])
                )
                query_idx = query_idx[:_MAX_FRONTIER_SIZE]
                node_idx = node_idx[:_MAX_FRONTIER_SIZE]
            distance = _hamming_distance(
                queries[query_idx], self.fingerprints[node_idx]
            )
            yield query_idx[distance <= radius], node_idx[distance <= radius]
            min_edge = node_idx * _NUM_DISTANCES + np.maximum(distance - radius, 0)
            max_edge = node_idx * _NUM_DISTANCES + np.minimum(
                distance + radius, _NUM_DISTANCES - 1
            )
            starts = edge_offsets[min_edge]
            num_children = edge_offsets[max_edge + 1] - starts
            if num_children.any():
                child_idx = children[
                    np.repeat(starts, num_children) + positions_in_runs(num_children)
                ]
                frontiers.append((np.repeat(query_idx, num_children), child_idx))
