"""Sufficient statistics for center updates: the weight, mean and scatter of sets of points."""

from dataclasses import dataclass

import numpy as np


def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide element-wise, returning zero where the denominator is zero."""
    return numerator / np.where(denominator == 0, np.inf, denominator)


@dataclass(frozen=True)
class Moments:
    """Summary statistics for sets of points ("cells"), usually one per cluster and group.

    `scatter` is the weighted sum of squared distances to the cell mean. `mean` has an extra
    trailing axis for the feature dimensions. Empty cells contain zeros.
    """

    weight: np.ndarray
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def empty(cls, n_cells: int, dims: int) -> "Moments":
        return cls(np.zeros(n_cells), np.zeros((n_cells, dims)), np.zeros(n_cells))

    @classmethod
    def of(
        cls,
        points: np.ndarray,
        cell_ids: np.ndarray,
        n_cells: int,
        weights: np.ndarray | None = None,
        scatters: np.ndarray | None = None,
    ) -> "Moments":
        """Compute per-cell moments of `points`, where point i belongs to cell `cell_ids[i]`.

        Pass `weights` and `scatters` to merge partial aggregates, with `points` as their means.
        Sums are computed relative to one point in each cell. This preserves precision far from the
        origin and gives a cell of identical points an exact mean and zero scatter.
        """
        if len(points) == 0:
            return cls.empty(n_cells, points.shape[1])

        def sum_by_cell(values: np.ndarray) -> np.ndarray:
            return np.bincount(
                cell_ids, values if weights is None else values * weights, n_cells
            )

        weight = np.bincount(cell_ids, weights, n_cells).astype(np.float64)
        reference_idx = np.zeros(n_cells, np.intp)
        reference_idx[cell_ids] = np.arange(len(points))
        mean = np.where(weight[:, None] > 0, points[reference_idx], 0.0)
        sq_offsets = np.zeros(len(points))
        sq_shifts = np.zeros(n_cells)
        for dim, column in enumerate(points.T):
            offsets = column - mean[:, dim].take(cell_ids)
            shift = safe_divide(sum_by_cell(offsets), weight)
            mean[:, dim] += shift
            sq_offsets += np.square(offsets)
            sq_shifts += np.square(shift)
        scatter = np.maximum(sum_by_cell(sq_offsets) - weight * sq_shifts, 0)
        if scatters is not None:
            scatter += np.bincount(cell_ids, scatters, n_cells)
        return cls(weight, mean, scatter)

    def __add__(self, other: "Moments") -> "Moments":
        """Merge two sets of moments (Chan, Golub and LeVeque, 1979)."""
        weight = self.weight + other.weight
        other_share = safe_divide(other.weight, weight)
        delta = other.mean - self.mean
        between_scatter = self.weight * other_share * np.square(delta).sum(axis=-1)
        mean = self.mean + other_share[..., None] * delta
        return Moments(weight, mean, self.scatter + other.scatter + between_scatter)

    def __getitem__(self, index: slice | tuple[np.ndarray, ...]) -> "Moments":
        return Moments(self.weight[index], self.mean[index], self.scatter[index])

    def reshape(self, *shape: int) -> "Moments":
        """Reshape the cell axes, for example to (cluster, group)."""
        mean = self.mean.reshape(*shape, self.mean.shape[-1])
        return Moments(self.weight.reshape(shape), mean, self.scatter.reshape(shape))

    def faded(self, decay: float) -> "Moments":
        """Return the moments with all point weights multiplied by `decay`."""
        return Moments(self.weight * decay, self.mean, self.scatter * decay)
