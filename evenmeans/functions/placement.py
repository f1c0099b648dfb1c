"""Center update rules for a fixed assignment of points to clusters.

Every rule sets each center to a weighted mean of its points; rules differ only in their group
weights. Input moments have axes (..., cluster, group). The groups being balanced come first, and
the last index holds all other labels. Leading axes index independent models.

The fair rules follow Ghadiri, Samadi and Vempala, "Socially Fair k-Means Clustering", 2021.
"""

import warnings
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from evenmeans.functions.moments import Moments, safe_divide

# Number of bisection steps in the search for gamma, which starts at 1/2.
BISECTION_STEPS = 9
# Relative tolerance for treating group costs as equal, so summation order cannot break a tie.
TIE_TOLERANCE = 1e-12
# Relative duality gap at which the multi-group solver stops.
MINIMAX_GAP = 1e-5
MINIMAX_STEPS = 5000


class Placement(NamedTuple):
    """Updated centers and, for two-group rules, the first group's weight."""

    centers: np.ndarray
    gamma: np.ndarray | float | None = None


class ConvergenceWarning(RuntimeWarning):
    """A solver reached its iteration limit before converging to the required tolerance."""


PlacementRule = Callable[[Moments, np.ndarray], Placement]


class FixedClusters:
    """Centers and group costs for a fixed assignment, as functions of the group weights.

    Positions are stored relative to the mean of each cluster's largest group, to avoid precision
    loss when coordinates are large compared with the distances.
    """

    def __init__(self, moments: Moments):
        self.group_sizes = moments.weight.sum(axis=-2)
        self._shares = safe_divide(moments.weight, self.group_sizes[..., None, :])
        self._fixed_costs = safe_divide(moments.scatter.sum(axis=-2), self.group_sizes)
        largest_group = moments.weight.argmax(axis=-1)[..., None, None]
        self._base = np.take_along_axis(moments.mean, largest_group, axis=-2)
        self._offsets = np.where(
            moments.weight[..., None] > 0, moments.mean - self._base, 0.0
        )

    def _shifts(self, group_weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cell_weights = self._shares * group_weights[..., None, :]
        total = cell_weights.sum(axis=-1, keepdims=True)
        return (
            np.einsum(
                "...g,...gd->...d", safe_divide(cell_weights, total), self._offsets
            ),
            total,
        )

    def centers(
        self, group_weights: np.ndarray, prev_centers: np.ndarray
    ) -> np.ndarray:
        """Return group-weighted cluster means. Zero-weight clusters keep their previous center."""
        shifts, total = self._shifts(group_weights)
        return np.where(total > 0, self._base[..., 0, :] + shifts, prev_centers)

    def costs(self, group_weights: np.ndarray) -> np.ndarray:
        """Return each group's mean squared distance to the new centers, or 0 if it is empty."""
        residuals = self._offsets - self._shifts(group_weights)[0][..., None, :]
        sq_distances = np.einsum("...d,...d->...", residuals, residuals)
        return self._fixed_costs + (self._shares * sq_distances).sum(axis=-2)


def two_group_weights(gamma: np.ndarray | float) -> np.ndarray:
    """Return weights `gamma` and `1 - gamma` for the two groups, and 0 for other labels."""
    return np.stack([gamma, 1 - gamma, np.zeros_like(gamma)], axis=-1)


def standard(moments: Moments, prev_centers: np.ndarray) -> Placement:
    """Apply the standard k-means update, weighting all points equally."""
    clusters = FixedClusters(moments)
    return Placement(clusters.centers(clusters.group_sizes, prev_centers))


def fair(moments: Moments, prev_centers: np.ndarray) -> Placement:
    """Balance two groups by bisecting for the gamma that equalizes their costs."""
    if moments.weight.shape[-1] != 3:
        raise ValueError("this rule balances exactly two groups; use minimax for more")
    clusters = FixedClusters(moments)
    gamma = np.full(prev_centers.shape[:-2], 0.5)
    for step in range(1, BISECTION_STEPS + 1):
        costs = clusters.costs(two_group_weights(gamma))[..., :2]
        cost_diff = costs[..., 0] - costs[..., 1]
        is_unbalanced = np.abs(cost_diff) > TIE_TOLERANCE * costs.max(axis=-1)
        gamma = gamma + is_unbalanced * np.sign(cost_diff) / 2 ** (step + 1)
    return Placement(clusters.centers(two_group_weights(gamma), prev_centers), gamma)


def fixed_gamma_rule(gamma: float) -> PlacementRule:
    """Create a two-group rule with fixed gamma: 1 fits only the first group, 0 only the second."""

    def update_centers(moments: Moments, prev_centers: np.ndarray) -> Placement:
        return Placement(
            FixedClusters(moments).centers(two_group_weights(gamma), prev_centers),
            gamma,
        )

    return update_centers


def minimax(moments: Moments, prev_centers: np.ndarray) -> Placement:
    """Minimize the maximum cost over any number of groups, for a single model."""
    nonempty_cells = np.nonzero(moments.weight[:, :-1])
    return Placement(
        minimax_centers(*nonempty_cells, moments[nonempty_cells], prev_centers)
    )


def minimax_centers(
    clusters: np.ndarray, groups: np.ndarray, moments: Moments, prev_centers: np.ndarray
) -> np.ndarray:
    """Compute `minimax` centers from non-empty cells and their cluster and group indices.

    The weighted mean of the group costs is a lower bound on the optimal maximum cost.
    Multiplicative updates shift weight to higher-cost groups until the duality gap closes.
    If it has not closed after `MINIMAX_STEPS`, a `ConvergenceWarning` reports the remaining gap.
    """
    if not len(clusters):
        return prev_centers
    active_clusters, clusters = np.unique(clusters, return_inverse=True)
    groups = np.unique(groups, return_inverse=True)[1]
    sizes = np.bincount(groups, moments.weight)
    shares = moments.weight / sizes[groups]
    fixed_costs = np.bincount(groups, moments.scatter) / sizes
    centroids = Moments.of(
        moments.mean, clusters, len(active_clusters), moments.weight
    ).mean
    offsets = moments.mean - centroids[clusters]

    def compute_shifts(group_weights: np.ndarray) -> np.ndarray:
        cell_weights = shares * group_weights[groups]
        weighted_sums = [
            np.bincount(clusters, cell_weights * column) for column in offsets.T
        ]
        return (weighted_sums / np.bincount(clusters, cell_weights)).T

    def compute_costs(group_weights: np.ndarray) -> np.ndarray:
        sq_distances = np.square(offsets - compute_shifts(group_weights)[clusters]).sum(
            axis=1
        )
        return fixed_costs + np.bincount(groups, shares * sq_distances)

    group_weights = np.full(len(sizes), 1 / len(sizes))
    costs = compute_costs(group_weights)
    best_weights = group_weights
    upper_bound = costs.max()
    step_size = 1.0
    steps = 0
    while (gap := upper_bound - group_weights @ costs) > MINIMAX_GAP * upper_bound:
        if (steps := steps + 1) > MINIMAX_STEPS:
            message = f"the largest cost may be {gap / upper_bound:.3%} above the lowest possible"
            warnings.warn(message, ConvergenceWarning, stacklevel=2)
            break
        trial_weights = group_weights * np.exp(step_size * (costs / costs.max() - 1))
        trial_weights = np.maximum(trial_weights / trial_weights.sum(), 1e-15)
        trial_costs = compute_costs(trial_weights)
        if trial_costs.max() < upper_bound:
            best_weights = trial_weights
            upper_bound = trial_costs.max()
        # The costs are the lower bound's gradient, so a non-negative slope means no overshoot.
        if (trial_weights - group_weights) @ trial_costs >= 0:
            group_weights, costs, step_size = (
                trial_weights,
                trial_costs,
                step_size * 1.5,
            )
        else:
            step_size /= 2
    centers = prev_centers.copy()
    centers[active_clusters] = centroids + compute_shifts(best_weights)
    return centers
