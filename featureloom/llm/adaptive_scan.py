"""Scan vectors one block of dimensions at a time, based on ADSampling (Gao and Long, 2023).

After a random rotation, the first d of D dimensions account for about d / D of any squared
distance. A candidate is pruned once its partial distance far exceeds that fraction of the
distance threshold.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Tolerance for rounding error in single-precision distances between unit vectors.
_TOLERANCE = 1e-4
# Above this fraction of active pairs, one matrix product is faster than gathering each pair.
_DENSITY_THRESHOLD = 0.03
_PAIR_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class SearchSpace:
    """Maps vectors onto a rotated unit sphere, where smaller distance means larger inner product.

    Rows are divided by the largest norm, `scale`, and padded to unit length with one extra
    dimension. Queries are normalised and are zero in that dimension. `centroids` holds the
    centroid of each inverted list.
    """

    scale: float
    rotation: np.ndarray
    centroids: np.ndarray

    @property
    def width(self) -> int:
        """The dimensionality of the original vectors."""
        return len(self.rotation) - 1

    def rows(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.scale
        extra_dim = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
        return (np.column_stack([scaled, extra_dim]) @ self.rotation).astype(np.float32)

    def queries(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors / norms(vectors)[:, None] @ self.rotation[:-1]).astype(
            np.float32
        )

    def list_distances(self, points: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to each centroid, minus one."""
        return (self.centroids**2).sum(axis=1) - 2 * points @ self.centroids.T


def norms(vectors: np.ndarray) -> np.ndarray:
    """Compute the L2 norms of non-zero rows, avoiding overflow and underflow when squaring."""
    max_abs = abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


def prune_pairs(
    queries: np.ndarray,
    blocks: Sequence[np.ndarray],
    radii: np.ndarray,
    confidence: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the (query, row) pairs that survive pruning, and their squared distances.

    `blocks` are consecutive column slices of the rows, and `radii` holds each query's squared
    distance threshold. The probability of wrongly pruning a closer row decays exponentially in
    `confidence` squared.
    """
    distances = np.zeros((len(queries), len(blocks[0])), np.float32)
    active = np.ones(distances.shape, bool)
    dims_seen = 0
    for block in blocks:
        query_block = queries[:, dims_seen : dims_seen + block.shape[1]]
        dims_seen += block.shape[1]
        if (n_active := np.count_nonzero(active)) == 0:
            break
        if n_active > _DENSITY_THRESHOLD * active.size:
            distances += (-2 * query_block) @ block.T
            distances += (query_block**2).sum(axis=1)[:, None]
            distances += (block**2).sum(axis=1)
        else:
            pairs = np.nonzero(active)
            distances[pairs] += ((query_block[pairs[0]] - block[pairs[1]]) ** 2).sum(
                axis=1
            )
        fraction = min(
            dims_seen / queries.shape[1] * (1 + confidence / dims_seen**0.5) ** 2, 1
        )
        active &= (
            distances <= (fraction * radii + _TOLERANCE).astype(np.float32)[:, None]
        )
    return active, distances


class TopKScan:
    """Tracks the running top k rows per query, ignoring rows below the query's minimum score."""

    def __init__(
        self,
        space: SearchSpace,
        ids: np.ndarray,
        vectors: np.ndarray,
        min_scores: np.ndarray,
        k: int,
    ):
        self._ids = ids
        self._vectors = vectors
        self._floors = min_scores.copy()
        self._k = k
        self._points = space.queries(vectors)
        self._units = norms(vectors) * space.scale
        self.scores = np.full((len(ids), k), -np.inf)
        self.rows = np.zeros((len(ids), k), np.int64)

    def visit(
        self,
        query_indices: np.ndarray,
        ids: np.ndarray,
        blocks: Sequence[np.ndarray],
        vectors: np.ndarray,
        confidence: float,
    ) -> None:
        """Scan candidate rows for the queries at `query_indices`, excluding self-matches."""
        radii = 2 - 2 * self._floors[query_indices] / self._units[query_indices]
        active, distances = prune_pairs(
            self._points[query_indices], blocks, radii, confidence
        )
        active &= self._ids[query_indices, None] != ids
        if len(over_k := np.flatnonzero(np.count_nonzero(active, axis=1) > self._k)):
            masked_distances = np.where(active[over_k], distances[over_k], np.inf)
            active[over_k] = (
                masked_distances
                <= np.partition(masked_distances, self._k - 1)[:, [self._k - 1]]
                + _TOLERANCE
            )
        queries, rows = np.nonzero(active)
        for start in range(0, len(rows), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            self._offer(
                query_indices[queries[batch]], ids[rows[batch]], vectors[rows[batch]]
            )

    def _offer(
        self, query_indices: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        """Merge candidates into the top k by exact score, breaking ties by smaller id."""
        scores = (self._vectors[query_indices] * vectors).sum(axis=1)
        affected = np.unique(query_indices)
        query_indices = np.concatenate([query_indices, np.repeat(affected, self._k)])
        scores = np.concatenate([scores, self.scores[affected].ravel()])
        ids = np.concatenate([ids, self.rows[affected].ravel()])
        order = np.lexsort([ids, -scores, query_indices])
        top_k = order[
            np.searchsorted(query_indices[order], affected)[:, None]
            + np.arange(self._k)
        ]
        self.scores[affected], self.rows[affected] = scores[top_k], ids[top_k]
        self._floors[affected] = np.maximum(
            self._floors[affected], self.scores[affected, -1]
        )
