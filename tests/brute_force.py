"""Brute-force reference implementations that do not use any of the library's code."""

import numpy as np


def pairwise_squared_distances(points, centers):
    """Return the squared distance from each point to each center, summed in dimension order."""
    points, centers = np.asarray(points, float), np.asarray(centers, float)
    diffs = points[:, None, :] - centers[None, :, :]
    return sum(diffs[:, :, dim] ** 2 for dim in range(points.shape[1]))


def nearest(points, centers):
    return pairwise_squared_distances(points, centers).argmin(axis=1)


def costs(points, centers):
    return pairwise_squared_distances(points, centers).min(axis=1)


def label_costs(points, labels, centers):
    point_costs = costs(points, centers)
    return {label: point_costs[labels == label].mean() for label in set(labels)}


def weighted_means(points, assignments, weights, previous_centers):
    centers = np.array(previous_centers, float)
    for cluster_no in range(len(centers)):
        mask = assignments == cluster_no
        if weights[mask].sum() > 0:
            centers[cluster_no] = np.average(
                points[mask], axis=0, weights=weights[mask]
            )
    return centers


def standard_step(points, centers):
    return weighted_means(
        points, nearest(points, centers), np.ones(len(points)), centers
    )


def fair_placement(points, labels, assignments, previous_centers, weights=None):
    """Return the updated centers and gamma for fixed cluster assignments."""
    weights = np.ones(len(points)) if weights is None else weights
    weights_a, weights_b = (weights * (labels == label) for label in "AB")
    weights_a, weights_b = (
        w / w.sum() if w.any() else w for w in (weights_a, weights_b)
    )

    def compute_centers(gamma):
        return weighted_means(
            points,
            assignments,
            gamma * weights_a + (1 - gamma) * weights_b,
            previous_centers,
        )

    gamma = 0.5
    for step in range(1, 10):
        point_costs = ((points - compute_centers(gamma)[assignments]) ** 2).sum(axis=1)
        if not np.isclose(
            point_costs @ weights_a, point_costs @ weights_b, rtol=1e-12, atol=1e-25
        ):
            gamma += np.sign(point_costs @ weights_a - point_costs @ weights_b) / 2 ** (
                step + 1
            )
    return compute_centers(gamma), gamma


def fair_fit(points, labels, centers, iterations):
    for _ in range(iterations):
        centers, _ = fair_placement(points, labels, nearest(points, centers), centers)
    return np.array(centers, float)


def standard_fit(points, centers, iterations):
    for _ in range(iterations):
        centers = standard_step(points, centers)
    return np.array(centers, float)


def first_distinct(points, k):
    return np.array(list(dict.fromkeys(map(tuple, points)))[:k])


def expected_seeding_cost(points, k, trials=10):
    """Return the mean cost of standard k-means++ seeding, averaged over `trials` runs."""
    rng, trial_costs = np.random.default_rng(0), []
    for _ in range(trials):
        point_costs = costs(points, [points[rng.integers(len(points))]])
        for _ in range(k - 1):
            if point_costs.any():
                sampled_index = rng.choice(
                    len(points), p=point_costs / point_costs.sum()
                )
                point_costs = np.minimum(
                    point_costs, costs(points, [points[sampled_index]])
                )
        trial_costs.append(point_costs.mean())
    return np.mean(trial_costs)


def minimax_cost_lower_bound(points, labels, assignments, previous_centers, steps=300):
    """Return a lower bound on the maximum label cost for any centers, given fixed assignments."""
    point_weights = np.array(
        [(labels == label) / (labels == label).sum() for label in set(labels)]
    )
    label_weights = np.full(len(point_weights), 1 / len(point_weights))
    bound = 0.0
    for _ in range(steps):
        centers = weighted_means(
            points, assignments, label_weights @ point_weights, previous_centers
        )
        cost_per_label = point_weights @ ((points - centers[assignments]) ** 2).sum(
            axis=1
        )
        bound = max(bound, label_weights @ cost_per_label)
        label_weights = label_weights * np.exp(cost_per_label / cost_per_label.max())
        label_weights /= label_weights.sum()
    return bound
