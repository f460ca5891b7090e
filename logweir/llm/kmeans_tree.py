"""A hierarchical k-means tree with best-bin-first traversal for maximum inner product search."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np

_ITERATIONS = 12
# A cluster's score is its members' mean inner product with the query, plus this many standard deviations.
_OPTIMISM = 2.0


@dataclass(frozen=True)
class Node:
    """An internal node. Each cluster has a centroid, a standard deviation and a child (a node or a leaf id)."""

    centres: np.ndarray
    spreads: np.ndarray
    children: list["Node | int"]


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree whose `leaves` are numbered depth first, so leaves with nearby ids are close in space."""

    root: Node
    leaves: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, branching: int, leaf_size: int, seed: int
    ) -> "KMeansTree":
        """Split `sample` with k-means until each leaf has at most `leaf_size` vectors or only identical ones."""
        rng = np.random.default_rng(seed)
        leaf_ids = count()

        def build_node(vectors: np.ndarray) -> Node:
            centres = _fit_k_means(
                vectors, min(branching, -(-len(vectors) // leaf_size)), rng
            )
            non_empty, labels = np.unique(
                _assign_nearest_centres(vectors, centres), return_inverse=True
            )
            clusters = [vectors[labels == i] for i in range(len(non_empty))]
            children = [
                build_node(c) if leaf_size < len(c) < len(vectors) else next(leaf_ids)
                for c in clusters
            ]
            return Node(
                centres[non_empty],
                np.sqrt([c.var(axis=0).mean() for c in clusters]),
                children,
            )

        return cls(build_node(np.unique(sample, axis=0)), next(leaf_ids))

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id, found by following the nearest centre at every node."""
        leaf_ids = np.empty(len(vectors), np.int64)
        stack = [(self.root, np.arange(len(vectors)))]
        while stack:
            node, indices = stack.pop()
            if isinstance(node, int):
                leaf_ids[indices] = node
            elif len(indices):
                labels = _assign_nearest_centres(vectors[indices], node.centres)
                stack += [
                    (child, indices[labels == i])
                    for i, child in enumerate(node.children)
                ]
        return leaf_ids

    def best_bins_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids, using a priority queue to expand the highest-scoring unvisited cluster first."""
        margin = _OPTIMISM * np.linalg.norm(query)
        tiebreaker = count()
        queue = [(0.0, next(tiebreaker), self.root)]
        while queue:
            _, _, node = heapq.heappop(queue)
            if isinstance(node, int):
                yield node
            else:
                for score, child in zip(
                    (node.centres @ query + margin * node.spreads).tolist(),
                    node.children,
                ):
                    heapq.heappush(queue, (-score, next(tiebreaker), child))


def _assign_nearest_centres(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmax(vectors @ centres.T - (centres**2).sum(axis=1) / 2, axis=1)


def _fit_k_means(vectors: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    centres = vectors[rng.choice(len(vectors), k, replace=False)]
    for _ in range(_ITERATIONS):
        membership = np.eye(len(centres))[_assign_nearest_centres(vectors, centres)].T
        membership = membership[membership.any(axis=1)]
        centres = membership @ vectors / membership.sum(axis=1, keepdims=True)
    return centres
