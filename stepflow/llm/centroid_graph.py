"""In-memory part of the vector index: balanced centroids and their nearest-neighbour graph.

All points are unit vectors, and distances are Euclidean.
"""

from dataclasses import dataclass

import numpy as np

_SPLIT_ROUNDS = 6
_DEGREE = 32
_N_ENTRIES = 16
_BEAM = 8
_CELLS_PER_PRODUCT = 2_000_000


@dataclass(frozen=True)
class CentroidGraph:
    """Nearest-neighbour graph with one centroid per posting list."""

    centroids: np.ndarray
    neighbours: np.ndarray
    least_distance: float
    """Lower bound applied to a query's nearest-centroid distance to keep ratios meaningful."""

    @classmethod
    def fit(cls, sample: np.ndarray, n_lists: int, seed: int) -> "CentroidGraph":
        """Build the graph by recursively bisecting the sample into equal-sized clusters."""
        candidates = np.stack(
            _fit_balanced_centroids(sample, n_lists, np.random.default_rng(seed))
        )
        centroids = candidates[
            np.sort(np.unique(candidates.round(9), axis=0, return_index=True)[1])
        ]
        nearest_ids, _ = _find_nearest_centroids(centroids, centroids, _DEGREE + 1)
        # A ring through all centroids keeps the graph connected.
        ring_successors = np.roll(np.arange(len(centroids)), -1)
        median_distance = np.median(_find_nearest_centroids(sample, centroids, 1)[1])
        return cls(
            centroids,
            np.column_stack([nearest_ids, ring_successors]),
            max(float(median_distance), 1e-6),
        )

    def lists_of(
        self, points: np.ndarray, max_replicas: int, closure: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Assign points to posting lists, returning ``(point_indices, list_ids)``.

        Each point's nearest list comes first. Boundary points are replicated to lists within
        ``closure`` times their nearest-centroid distance, skipping any list whose centroid is
        closer to an already selected centroid than to the point.
        """
        list_ids, distances = _find_nearest_centroids(
            points, self.centroids, max_replicas
        )
        is_assigned = distances <= closure * distances[:, :1]
        for rank in range(1, list_ids.shape[1]):
            centroid = self.centroids[list_ids[:, rank]]
            for prev_rank in range(rank):
                centroid_distances = np.linalg.norm(
                    centroid - self.centroids[list_ids[:, prev_rank]], axis=1
                )
                is_assigned[:, rank] &= ~is_assigned[:, prev_rank] | (
                    centroid_distances >= distances[:, rank]
                )
        point_indices, ranks = np.nonzero(is_assigned)
        return point_indices, list_ids[point_indices, ranks]

    def search(
        self, query: np.ndarray, ratio: float, list_sizes: np.ndarray, min_rows: int
    ) -> np.ndarray:
        """Search the graph for posting lists within ``ratio`` times the nearest-centroid distance.

        The search always retains the ``_BEAM`` nearest lists, and enough to cover ``min_rows``.
        """
        is_visited, is_expanded = np.zeros((2, len(self.centroids)), bool)
        visited_ids = np.empty(0, np.int64)
        distances = np.empty(0)
        new_ids = np.arange(
            0, len(self.centroids), len(self.centroids) // _N_ENTRIES + 1
        )
        while True:
            is_visited[new_ids] = True
            visited_ids = np.concatenate([visited_ids, new_ids])
            distances = np.concatenate(
                [distances, _distance(self.centroids[new_ids] @ query)]
            )
            order = np.argsort(distances, kind="stable")
            visited_ids = visited_ids[order]
            distances = distances[order]
            n_in_radius = np.searchsorted(
                distances, self.reach(distances[0], ratio), "right"
            )
            n_required = (
                np.searchsorted(np.cumsum(list_sizes[visited_ids]), min_rows) + 1
            )
            selected_ids = visited_ids[: max(n_in_radius, n_required, _BEAM)]
            frontier = selected_ids[~is_expanded[selected_ids]]
            if not len(frontier):
                return selected_ids
            is_expanded[frontier] = True
            neighbour_ids = self.neighbours[frontier].ravel()
            new_ids = np.unique(neighbour_ids[~is_visited[neighbour_ids]])

    def reach(self, nearest_distance: float, ratio: float) -> float:
        return ratio * max(nearest_distance, self.least_distance)

    def ratio_needed(self, query: np.ndarray, list_ids: list[int]) -> float:
        """Return the smallest ratio that puts any of ``list_ids`` within the search radius."""
        distances = _distance(self.centroids @ query)
        return distances[list_ids].min() / self.reach(distances.min(), 1.0)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    tiny = np.finfo(float).tiny
    matrix = matrix / np.maximum(np.abs(matrix).max(axis=-1, keepdims=True), tiny)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=-1, keepdims=True), tiny)


def _distance(inner_products: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * inner_products, 0))


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each point's ``k`` nearest centroids, nearest first."""
    k = min(k, len(centroids))
    batch_size = max(1, _CELLS_PER_PRODUCT // len(centroids))
    list_ids, distances = [], []
    for start in range(0, len(points), batch_size):
        inner_products = points[start : start + batch_size] @ centroids.T
        top_ids = np.sort(np.argpartition(inner_products, -k, axis=1)[:, -k:], axis=1)
        top_distances = _distance(np.take_along_axis(inner_products, top_ids, axis=1))
        order = np.argsort(top_distances, axis=1, kind="stable")
        list_ids.append(np.take_along_axis(top_ids, order, axis=1))
        distances.append(np.take_along_axis(top_distances, order, axis=1))
    return np.concatenate(list_ids), np.concatenate(distances)


def _fit_balanced_centroids(
    points: np.ndarray, n_lists: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Run balanced bisecting k-means, sizing each side in proportion to its number of lists."""
    n_lists = min(n_lists, len(points))
    if n_lists == 1:
        return [normalize_rows(points.mean(axis=0))]
    n_left = n_lists // 2
    split_index = len(points) * n_left // n_lists
    direction = rng.normal(size=points.shape[1])
    for _ in range(_SPLIT_ROUNDS):
        order = np.argsort(points @ direction, kind="stable")
        left = points[order[:split_index]]
        right = points[order[split_index:]]
        direction = right.mean(axis=0) - left.mean(axis=0)
    splits = ((left, n_left), (right, n_lists - n_left))
    return [
        centroid
        for split in splits
        for centroid in _fit_balanced_centroids(*split, rng)
    ]
