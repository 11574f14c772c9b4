"""A forest of BK-trees over 64-bit fingerprints, stored in flat arrays that fit in one Spark row.

See Burkhard and Keller, "Some Approaches to Best-Match File Searching", 1973. A node has at most one child for each
Hamming distance, and that child's whole subtree is at this distance from the node. By the triangle inequality, a probe
at distance d from a node can only find matches in the subtrees at distances d - radius to d + radius.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from marketlens.llm.arrays import concat_ranges

_NUM_DISTANCES = 65
_VISITS_PER_BATCH = 1 << 16


def hamming(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


class Forest(NamedTuple):
    """One tree per bucket, rooted at the bucket's first node. Nodes are sorted by bucket.

    ``edges`` holds ``parent * 65 + distance`` in ascending order, and ``children`` holds each edge's target node.
    """

    buckets: np.ndarray
    fingerprints: np.ndarray
    edges: np.ndarray
    children: np.ndarray

    @classmethod
    def grow(cls, buckets: np.ndarray, fingerprints: np.ndarray) -> "Forest":
        """Build the trees level by level. The first node for each edge becomes the child; the rest form its subtree."""
        order = np.lexsort((fingerprints, buckets))
        buckets = buckets[order]
        fingerprints = fingerprints[order]
        pending = np.arange(len(buckets))
        parents = np.searchsorted(buckets, buckets)
        edges, children = [pending[:0]], [pending[:0]]
        while (needs_insert := pending != parents).any():
            pending = pending[needs_insert]
            parents = parents[needs_insert]
            edge_keys = parents * _NUM_DISTANCES + hamming(
                fingerprints[pending], fingerprints[parents]
            )
            unique_edges, first_idx, inverse_idx = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            edges.append(unique_edges)
            children.append(pending[first_idx])
            parents = pending[first_idx][inverse_idx]
        edges = np.concatenate(edges)
        children = np.concatenate(children)
        order = np.argsort(edges)
        return cls(buckets, fingerprints, edges[order], children[order])

    def search(
        self, buckets: np.ndarray, fingerprints: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the (probe, node) indices of all same-bucket pairs within ``radius``, in batches of bounded size."""
        probes = np.flatnonzero(np.isin(buckets, self.buckets))
        stack = [(probes, np.searchsorted(self.buckets, buckets[probes]))]
        while stack:
            probes, nodes = stack.pop()
            distance = hamming(fingerprints[probes], self.fingerprints[nodes])
            yield probes[distance <= radius], nodes[distance <= radius]
            starts = np.searchsorted(
                self.edges, nodes * _NUM_DISTANCES + np.maximum(distance - radius, 0)
            )
            ends = np.searchsorted(
                self.edges,
                nodes * _NUM_DISTANCES
                + np.minimum(distance + radius + 1, _NUM_DISTANCES),
            )
            probes, nodes = (
                np.repeat(probes, ends - starts),
                self.children[concat_ranges(starts, ends - starts)],
            )
            batch_starts = range(0, len(probes), _VISITS_PER_BATCH)
            stack += [
                (probes[i : i + _VISITS_PER_BATCH], nodes[i : i + _VISITS_PER_BATCH])
                for i in batch_starts
            ]
