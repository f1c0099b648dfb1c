"""Executor-side nearest-center search over a batch of points.

Results match summing squared differences one dimension at a time, with ties broken by the lowest
center index, so they are independent of batching.
"""

from collections.abc import Iterator

import numpy as np

# Number of entries per centers-by-points tile, sized to fit in the CPU cache.
TILE_ENTRIES = 1 << 18
# Minimum number of centers at which neighborhood search outperforms brute force.
NEIGHBORHOOD_SEARCH_THRESHOLD = 512


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute squared Euclidean distances along the last axis, broadcasting the other axes."""
    total = np.square(points[..., 0] - others[..., 0])
    for dim in range(1, points.shape[-1]):
        total += np.square(points[..., dim] - others[..., dim])
    return total


def _tile_slices(n_points: int, n_centers: int) -> Iterator[slice]:
    step = max(256, TILE_ENTRIES // n_centers)
    return (slice(start, start + step) for start in range(0, n_points, step))


class BruteForceSearch:
    """Exact search that compares each point with every center.

    A float32 matrix product ranks the centers and resolves nearly every point. Points with several
    candidates within rounding error are ranked again in float64. Any that remain ambiguous are
    resolved by computing distances directly.
    """

    def __init__(self, centers: np.ndarray):
        self.centers = centers
        self._origin = np.median(centers, axis=0)
        self._unit = np.abs(centers - self._origin).max() or 1.0
        scaled = (centers - self._origin) / self._unit
        self._ranking = np.column_stack([-2 * scaled, np.square(scaled).sum(axis=1)])
        order = np.lexsort(centers.T)
        self._repeats = order[1:][
            (centers[order[1:]] == centers[order[:-1]]).all(axis=1)
        ]

    def nearest(self, points: np.ndarray, skip: np.ndarray | None = None) -> np.ndarray:
        """Return each point's nearest center index, excluding center `skip[i]` for point i."""

        def get_skipped(rows: np.ndarray) -> np.ndarray | None:
            return None if skip is None else skip[rows]

        with np.errstate(over="ignore", invalid="ignore"):
            nearest_idx, rows = self._rank(points, skip, np.float32)
        if len(rows):
            nearest_idx[rows], ambiguous = self._rank(
                points[rows], get_skipped(rows), np.float64
            )
            rows = rows[ambiguous]
        for tile in _tile_slices(len(rows), len(self.centers)):
            costs = squared_distances(self.centers[:, None], points[rows[tile]])
            nearest_idx[rows[tile]] = self._rule_out(
                costs, get_skipped(rows[tile])
            ).argmin(axis=0)
        return nearest_idx

    def _rule_out(self, scores: np.ndarray, skip: np.ndarray | None) -> np.ndarray:
        """Mask skipped centers in `scores` in place, or duplicate centers if `skip` is None."""
        if skip is None:
            scores[self._repeats] = np.inf
        else:
            scores[skip, np.arange(len(skip))] = np.inf
        return scores

    def _rank(
        self, points: np.ndarray, skip: np.ndarray | None, dtype: type
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return nearest center indices and the rows left ambiguous by rounding or overflow."""
        (n, dims), k = points.shape, len(self.centers)
        augmented = np.ones((dims + 1, n), dtype)
        np.divide(points.T - self._origin[:, None], self._unit, out=augmented[:dims])
        ranking = self._ranking.astype(dtype)
        finfo = np.finfo(dtype)
        # A score is the squared distance minus the point's squared norm. Its error is bounded by
        # a multiple of the sum of the two.
        rtol = 8 * (dims + 4) * finfo.eps
        atol = (
            2 * rtol * np.einsum("ij,ij->j", augmented[:dims], augmented[:dims])
            + finfo.tiny
        )

        index_dtype = np.min_scalar_type(k)
        center_idx = np.arange(k, dtype=index_dtype)[:, None]
        nearest_idx = np.empty(n, index_dtype)
        n_candidates = np.empty(n, index_dtype)
        for tile in _tile_slices(n, k):
            scores = self._rule_out(
                ranking @ augmented[:, tile], None if skip is None else skip[tile]
            )
            is_candidate = (
                scores <= scores.min(axis=0) * (1 + rtol) + atol[tile]
            ).view(np.uint8)
            n_candidates[tile] = is_candidate.sum(axis=0, dtype=index_dtype)
            nearest_idx[tile] = (is_candidate * center_idx).max(axis=0)
        return nearest_idx.astype(np.intp), np.flatnonzero(n_candidates != 1)


class NeighborhoodSearch:
    """Exact search that scales to thousands of centers by pruning most comparisons.

    Each of about sqrt(K) pivots stores its 4 sqrt(K) nearest centers as candidates. A point is
    compared with the candidates of its nearest pivot. If the triangle inequality cannot rule out
    all other centers, the point falls back to brute-force search.
    """

    def __init__(self, centers: np.ndarray):
        self.centers = centers
        self._full = BruteForceSearch(centers)
        n_pivots = int(np.sqrt(len(centers)))
        self._pivots = BruteForceSearch(self._place_pivots(centers, n_pivots))
        n_neighbors = min(4 * n_pivots, len(centers) - 1)
        self._members, self._reach = [], np.empty(len(self._pivots.centers))
        for pivot_idx, pivot in enumerate(self._pivots.centers):
            sq_distances = squared_distances(centers, pivot)
            order = np.argpartition(sq_distances, n_neighbors)
            self._members.append(np.sort(order[:n_neighbors]))
            self._reach[pivot_idx] = np.sqrt(sq_distances[order[n_neighbors]]) * (
                1 - 1e-9
            )
        self._searches = [
            BruteForceSearch(centers[members]) for members in self._members
        ]

    def __reduce__(self):
        """Pickle only the centers; the candidate lists are much larger and cheap to rebuild."""
        return NeighborhoodSearch, (self.centers,)

    @staticmethod
    def _place_pivots(centers: np.ndarray, n_pivots: int) -> np.ndarray:
        pivots = centers[np.linspace(0, len(centers) - 1, n_pivots).astype(int)]
        for _ in range(4):
            labels = BruteForceSearch(pivots).nearest(centers)
            pivots = np.array(
                [centers[labels == idx].mean(axis=0) for idx in np.unique(labels)]
            )
        return pivots

    def nearest(self, points: np.ndarray) -> np.ndarray:
        """Return each point's nearest center index."""
        nearest_pivot = self._pivots.nearest(points)
        nearest_idx = np.empty(len(points), np.intp)
        for idx in np.unique(nearest_pivot):
            rows = np.flatnonzero(nearest_pivot == idx)
            nearest_idx[rows] = self._members[idx][
                self._searches[idx].nearest(points[rows])
            ]
        pivot_distances = np.sqrt(
            squared_distances(points, self._pivots.centers[nearest_pivot])
        )
        center_distances = np.sqrt(squared_distances(points, self.centers[nearest_idx]))
        needs_fallback = ~(
            pivot_distances + center_distances < self._reach[nearest_pivot]
        )
        nearest_idx[needs_fallback] = self._full.nearest(points[needs_fallback])
        return nearest_idx


def create_search(centers: np.ndarray) -> BruteForceSearch | NeighborhoodSearch:
    """Create the faster search for this number of centers. Both return identical results."""
    return (
        NeighborhoodSearch(centers)
        if len(centers) >= NEIGHBORHOOD_SEARCH_THRESHOLD
        else BruteForceSearch(centers)
    )


def find_nearest_centers(
    search: BruteForceSearch | NeighborhoodSearch, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest center index and its squared distance to that center."""
    nearest_idx = search.nearest(points)
    return nearest_idx, squared_distances(points, search.centers[nearest_idx])
