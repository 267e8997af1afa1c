"""The in-memory part of the index used by every task: centroids and their proximity graph."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_NEIGHBOURS_PER_CENTROID = 22
_BISECTION_STEPS = 5
_CELLS_PER_BATCH = 1 << 22


def unit(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def fit_balanced_centroids(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit unit centroids of equal-sized clusters using bisecting k-means with fixed split sizes."""
    if num_clusters == 1:
        return unit(points.sum(axis=0, keepdims=True))
    split_index = len(points) * (num_clusters // 2) // num_clusters
    direction = np.subtract(*points[rng.choice(len(points), 2, replace=False)])
    for _ in range(_BISECTION_STEPS):
        order = np.argpartition(points @ direction, split_index)
        left = points[order[:split_index]]
        right = points[order[split_index:]]
        direction = right.mean(axis=0) - left.mean(axis=0)
    halves = ((left, num_clusters // 2), (right, num_clusters - num_clusters // 2))
    return np.concatenate([fit_balanced_centroids(*half, rng) for half in halves])


@dataclass(frozen=True)
class CentroidGraph:
    """A nearest-neighbour graph over unit centroids. Distances are squared Euclidean."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def of(cls, centroids: np.ndarray) -> CentroidGraph:
        """Build the graph, adding edges to the previous and next centroid to keep it connected."""
        num_centroids, links = len(centroids), []
        for rows in _split_row_indices(num_centroids, num_centroids):
            cosines = centroids[rows] @ centroids.T
            local_rows = np.arange(len(rows))
            cosines[local_rows, (rows - 1) % num_centroids] = cosines[
                local_rows, (rows + 1) % num_centroids
            ] = np.inf
            cosines[local_rows, rows] = -np.inf
            links.append(
                np.argsort(-cosines, axis=1)[:, : _NEIGHBOURS_PER_CENTROID + 2].astype(
                    np.int32
                )
            )
        return cls(centroids, np.concatenate(links))

    def nearest(self, points: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and distances of each point's ``width`` approximate nearest centroids."""
        width, (num_centroids, dimensions) = (
            min(width, len(self.centroids)),
            self.centroids.shape,
        )
        batches = _split_row_indices(
            len(points), num_centroids + self.links.shape[1] * dimensions
        )
        centroid_ids, distances = zip(
            *(self._walk(points[rows], width) for rows in batches)
        )
        return np.concatenate(centroid_ids), np.concatenate(distances)

    def assign(
        self, points: np.ndarray, replicas: int, ratio: float
    ) -> list[np.ndarray]:
        """Assign each point to its nearest list, then those within ``ratio`` times that distance.

        A point goes to at most ``replicas`` lists. A list is skipped if its centroid is closer to
        an already selected centroid than to the point: a search would probe both lists together,
        so the replica is more useful in another direction.
        """
        centroid_ids, distances = self.nearest(points, 2 * replicas)
        selected = distances <= ratio * distances[:, :1]
        for rank in range(1, centroid_ids.shape[1]):
            previous = self.centroids[centroid_ids[:, :rank]]
            current = self.centroids[centroid_ids[:, rank]]
            redundant = selected[:, :rank] & (
                _compute_distances(current, previous) < distances[:, [rank]]
            )
            selected[:, rank] &= ~redundant.any(axis=1) & (
                selected[:, :rank].sum(axis=1) < replicas
            )
        return [list_ids[mask] for list_ids, mask in zip(centroid_ids, selected)]

    def _walk(self, points: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Run a batched best-first search, expanding each point's nearest unexpanded centroid."""
        num_centroids = len(self.centroids)
        num_entries = max(width, int(num_centroids**0.5))
        entry_ids = (np.arange(num_entries) * num_centroids // num_entries).astype(
            np.int32
        )
        entry_distances = _cosine_to_distance(points @ self.centroids[entry_ids].T)
        order = np.argsort(entry_distances, axis=1, kind="stable")[:, :width]
        beam = entry_ids[order]
        distances = np.take_along_axis(entry_distances, order, axis=1)
        unexpanded = np.ones(beam.shape, bool)
        visited = np.zeros((len(points), num_centroids), bool)
        visited[:, entry_ids] = True
        while len(active := np.flatnonzero(unexpanded.any(axis=1))):
            next_slot = unexpanded[active].argmax(axis=1)
            unexpanded[active, next_slot] = False
            neighbours = self.links[beam[active, next_slot]]
            is_new = ~visited[active[:, None], neighbours]
            visited[active[:, None], neighbours] = True
            neighbour_distances = np.where(
                is_new,
                _compute_distances(points[active], self.centroids[neighbours]),
                np.inf,
            )
            order = np.argsort(
                np.hstack([distances[active], neighbour_distances]), kind="stable"
            )[:, :width]
            for state, additions in (
                (beam, neighbours),
                (distances, neighbour_distances),
                (unexpanded, is_new),
            ):
                state[active] = np.take_along_axis(
                    np.hstack([state[active], additions]), order, axis=1
                )
        return beam, distances


def _compute_distances(points: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return the distances from each ``points[i]`` to the vectors in ``candidates[i]``."""
    return _cosine_to_distance((candidates @ points[:, :, None])[:, :, 0])


def _cosine_to_distance(cosines: np.ndarray) -> np.ndarray:
    """Convert cosines to squared Euclidean distances, clamped above zero so ratios are defined."""
    return np.maximum(2 - 2 * cosines, 1e-6)


def _split_row_indices(num_rows: int, cells_per_row: int) -> list[np.ndarray]:
    return np.array_split(
        np.arange(num_rows),
        min(num_rows * cells_per_row // _CELLS_PER_BATCH + 1, num_rows),
    )
