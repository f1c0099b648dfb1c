import numpy as np
import pytest

from evenmeans.functions import placement
from evenmeans.functions.moments import Moments
from tests import brute_force
from tests.helpers import make_blobs


def compute_moments(points, labels, cluster_ids, k, groups="AB", weights=None):
    group_ids = np.array(
        [groups.index(label) if label in groups else len(groups) for label in labels]
    )
    cells_per_cluster = len(groups) + 1
    return Moments.of(
        points,
        cluster_ids * cells_per_cluster + group_ids,
        k * cells_per_cluster,
        weights,
    ).reshape(k, cells_per_cluster)


def test_moments_are_accurate_far_from_the_origin():
    moments = Moments.of(1e9 + np.array([[0.0], [1.0], [2.0]]), np.zeros(3, int), 2)
    assert moments.weight.tolist() == [3, 0]
    assert moments.mean.tolist() == [[1e9 + 1], [0]]
    assert moments.scatter.tolist() == [2, 0]


def test_identical_points_have_exact_mean_and_zero_scatter():
    points = np.tile([0.1, -41.7], (1000, 1))
    cell_ids = np.zeros(1000, int)
    moments = Moments.of(points, cell_ids, 1) + Moments.of(points[:7], cell_ids[:7], 1)
    assert moments.mean.tolist() == [[0.1, -41.7]]
    assert moments.scatter.tolist() == [0]


def test_adding_and_pooling_partial_moments_match_full_aggregate():
    points, _ = make_blobs(3)
    cell_ids = np.arange(len(points)) % 4
    expected = Moments.of(points, cell_ids, 5)
    partials = [
        Moments.of(points[rows], cell_ids[rows], 5)
        for rows in np.split(np.arange(600), [4, 90])
    ]
    stacked = {
        name: np.concatenate([getattr(partial, name)[:4] for partial in partials])
        for name in ("weight", "mean", "scatter")
    }
    pooled = Moments.of(
        stacked["mean"], cell_ids[:12], 5, stacked["weight"], stacked["scatter"]
    )
    for combined in (sum(partials, Moments.empty(5, 3)), pooled):
        for name in stacked:
            np.testing.assert_allclose(
                getattr(combined, name), getattr(expected, name), rtol=1e-12
            )


@pytest.mark.parametrize("seed", range(20))
def test_placement_rules_match_brute_force(seed):
    points, labels = make_blobs(seed, n=60)
    centers = np.vstack([points[:6], np.full(3, 1e3)])
    cluster_ids = brute_force.nearest(points, centers)
    weights = np.random.default_rng(seed).integers(1, 5, len(points)).astype(float)

    actual = placement.fair(
        compute_moments(points, labels, cluster_ids, 7, weights=weights), centers
    )
    expected, gamma = brute_force.fair_placement(
        points, labels, cluster_ids, centers, weights
    )
    assert actual.gamma == gamma
    np.testing.assert_allclose(actual.centers, expected, atol=1e-11)

    moments = compute_moments(points, labels, cluster_ids, 7)
    standard_centers = brute_force.standard_step(points, centers)
    np.testing.assert_allclose(
        placement.standard(moments, centers).centers, standard_centers, atol=1e-11
    )
    means_b = brute_force.weighted_means(
        points, cluster_ids, 1.0 * (labels == "B"), centers
    )
    np.testing.assert_allclose(
        placement.fixed_gamma_rule(0.0)(moments, centers).centers, means_b, atol=1e-11
    )


def test_symmetric_pair_ties_with_large_coordinates_and_small_gap():
    points = np.array([[70.001, -33.3], [70.002, -33.3]])
    labels = np.array(["A", "B"])
    assert (
        placement.fair(
            compute_moments(points, labels, np.zeros(2, int), 1), points[:1]
        ).gamma
        == 0.5
    )


@pytest.mark.parametrize("seed", range(12))
def test_minimax_reaches_the_lower_bound(seed):
    groups = "ABCDE"
    points, labels = make_blobs(
        seed, 200, labels=tuple(groups), shares=(0.6, 0.2, 0.1, 0.08, 0.02)
    )
    centers = points[:4]
    cluster_ids = brute_force.nearest(points, centers)
    updated_centers = placement.minimax(
        compute_moments(points, labels, cluster_ids, 4, groups), centers
    ).centers
    point_costs = ((points - updated_centers[cluster_ids]) ** 2).sum(axis=1)
    max_group_cost = max(point_costs[labels == label].mean() for label in set(labels))
    assert max_group_cost <= 1.001 * brute_force.minimax_cost_lower_bound(
        points, labels, cluster_ids, centers
    )


def test_minimax_warns_when_iteration_limit_is_reached(monkeypatch):
    points = np.array([[0.0], [1.0], [10.0]])
    labels = np.array(["A", "B", "C"])
    monkeypatch.setattr(placement, "MINIMAX_STEPS", 1)
    with pytest.warns(placement.ConvergenceWarning, match="% above the lowest"):
        placement.minimax(
            compute_moments(points, labels, np.zeros(3, int), 1, "ABC"), points[:1]
        )


@pytest.mark.parametrize(
    "rule", [placement.standard, placement.fair, placement.minimax]
)
def test_centers_are_unchanged_for_empty_clusters(rule):
    centers = np.array([[1.0, 2.0], [3.0, 4.0]])
    assert (rule(Moments.empty(6, 2).reshape(2, 3), centers).centers == centers).all()
