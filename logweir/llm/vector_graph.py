"""Per-task clustering, graph construction and search over a bounded shard of unit vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Robust pruning drops an edge if a retained neighbour is closer to its target by this factor.
ALPHA = 1.2

# Number of nearest neighbours used as edge candidates, plus one more at each doubling of the rank.
NEAREST_CANDIDATES = 10

_KMEANS_STEPS = 8
_PAIR_BATCH_SIZE = 8192


def to_unit_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize finite, non-zero vectors of equal dimension into rows of a float64 matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    vectors = column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_centroids(vectors: np.ndarray, num_centroids: int) -> np.ndarray:
    """Fit centroids with spherical k-means, initialized from the first vectors."""
    centroids = vectors[np.arange(num_centroids) % len(vectors)]
    for _ in range(_KMEANS_STEPS):
        sums = 1e-3 * centroids
        np.add.at(sums, (vectors @ centroids.T).argmax(axis=1), vectors)
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centroids


def assign_two_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return the nearest and second-nearest centroid of each vector.

    If a centroid gets over three quarters of the vectors, the farthest are reassigned. Ties are
    broken randomly, so even a cluster of identical vectors shrinks with every split.
    """
    scores = vectors @ centroids.T
    scores += 1e-12 * np.random.default_rng(0).random(scores.shape)
    for _ in centroids:
        labels = np.argpartition(-scores, (0, 1), axis=1)[:, :2]
        oversized = np.flatnonzero(
            np.bincount(labels.ravel()) > len(vectors) - len(vectors) // 4
        )
        if not len(oversized):
            break
        for centroid in oversized:
            scores[np.argsort(scores[:, centroid])[: len(vectors) // 4], centroid] -= 4
    return labels


def build_pruned_edges(
    vectors: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return edge sources, targets and cosines after robust pruning (Subramanya et al., 2019).

    Long-range candidates keep the graph navigable and let a search leave a dense cluster.
    """
    cosines = vectors @ vectors.T
    np.fill_diagonal(cosines, -np.inf)
    ranks = np.r_[:NEAREST_CANDIDATES, 16 << np.arange(16)]
    ranks = ranks[ranks < len(vectors) - 1]
    candidates = np.array([np.argsort(-row)[ranks] for row in cosines])
    edge_cosines = np.take_along_axis(cosines, candidates, axis=1)
    keep_mask = np.ones(candidates.shape, bool)
    for rank in range(len(ranks) - 1):
        farther = slice(rank + 1, None)
        pair_cosines = cosines[candidates[:, rank, None], candidates[:, farther]]
        # The squared distance between unit vectors is proportional to one minus their cosine.
        dominated = ALPHA**2 * (1 - pair_cosines) + 1e-12 < 1 - edge_cosines[:, farther]
        keep_mask[:, farther] &= ~(dominated & keep_mask[:, rank, None])
    return np.nonzero(keep_mask)[0], candidates[keep_mask], edge_cosines[keep_mask]


@dataclass
class VectorGraph:
    """A shard's vectors and their symmetric adjacency matrix."""

    vectors: np.ndarray
    adjacent: np.ndarray

    def search(
        self, queries: np.ndarray, entry_nodes: np.ndarray, beam: int, reach: float
    ) -> np.ndarray:
        """Return each query's exact cosine similarity to visited nodes, and -inf for the rest.

        A greedy beam search starts at the medoid and the query's entry node, and runs until the top
        ``beam`` nodes are expanded. A range search then expands every visited node with a
        similarity of at least ``reach``, with no limit on the number of nodes.
        """
        cosines = np.full((len(queries), len(self.vectors)), -np.inf)
        unexpanded = cosines.copy()

        def visit_nodes(rows: np.ndarray, node_mask: np.ndarray) -> None:
            row_idx, nodes = np.nonzero(node_mask & (cosines[rows] == -np.inf))
            for start in range(0, len(row_idx), _PAIR_BATCH_SIZE):
                batch = slice(start, start + _PAIR_BATCH_SIZE)
                pairs = rows[row_idx[batch]], nodes[batch]
                scores = np.einsum(
                    "ij,ij->i", queries[pairs[0]], self.vectors[pairs[1]]
                )
                cosines[pairs] = unexpanded[pairs] = scores

        rows, seeds = np.arange(len(queries)), np.zeros(cosines.shape, bool)
        seeds[:, (self.vectors @ self.vectors.sum(axis=0)).argmax()] = seeds[
            rows, entry_nodes
        ] = True
        visit_nodes(rows, seeds)

        beam_scores = np.full((len(queries), beam), -np.inf)
        while len(rows):
            nodes, worst_idx = unexpanded[rows].argmax(axis=1), beam_scores[
                rows
            ].argmin(axis=1)
            improves = unexpanded[rows, nodes] > beam_scores[rows, worst_idx]
            rows, nodes = rows[improves], nodes[improves]
            beam_scores[rows, worst_idx[improves]] = unexpanded[rows, nodes]
            unexpanded[rows, nodes] = -np.inf
            visit_nodes(rows, self.adjacent[nodes])

        while (frontier := unexpanded >= reach).any():
            unexpanded[frontier] = -np.inf
            rows, nodes = np.flatnonzero(frontier.any(axis=1)), np.flatnonzero(
                frontier.any(axis=0)
            )
            active_frontier = frontier[np.ix_(rows, nodes)].astype(np.float32)
            visit_nodes(
                rows, active_frontier @ self.adjacent[nodes].astype(np.float32) > 0
            )
        return cosines
