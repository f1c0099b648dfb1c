"""Test proportional assignment against its constraint and the exact fractional optimum."""

import numpy as np
import pytest

from evenmeans.functions.quotas import plan_quotas
from evenmeans.operators import proportional
from evenmeans.operators.proportional import proportional_assignment
from evenmeans.queries import auditing, inputs
from tests import brute_force
from tests.helpers import make_blobs, make_points_frame, physical_plan


def min_fractional_cost(costs, group_ids, ratio):
    """Return the LP optimum using the simplex method, starting with all points at center 0."""
    n, k = costs.shape
    ratio_coeffs = np.eye(2) - ratio * np.bincount(group_ids, minlength=2)[:, None] / n
    move_deltas = np.vstack([-np.ones(k - 1), np.eye(k - 1)])
    constraints = np.vstack(
        [
            np.kron(np.eye(n), np.ones(k - 1)),
            -np.kron(ratio_coeffs[:, group_ids], move_deltas),
        ]
    )
    rhs = np.append(
        np.ones(n), np.kron(ratio_coeffs[:, group_ids].sum(axis=1), np.eye(k)[0])
    )
    tableau = np.column_stack([constraints, np.eye(len(rhs)), rhs])
    objective = np.append(costs[:, 1:] - costs[:, :1], np.zeros(len(rhs) + 1))
    while objective[column := objective[:-1].argmin()] < -1e-9:
        candidate_rows = np.flatnonzero(tableau[:, column] > 1e-9)
        row = candidate_rows[
            (tableau[candidate_rows, -1] / tableau[candidate_rows, column]).argmin()
        ]
        pivot = tableau[row] / tableau[row, column]
        tableau = tableau - np.outer(tableau[:, column], pivot)
        objective = objective - objective[column] * pivot
        tableau[row] = pivot
    return costs[:, 0].sum() - objective[-1]


def max_shortfall(counts, ratio):
    return (
        ratio * np.outer(counts.sum(axis=1) / counts.sum(), counts.sum(axis=0)) - counts
    ).max()


def validate_and_compute_cost(rows, points, group_ids, centers, ratio=0.8):
    """Sort rows by ID, validate labels, distances and proportionality, and return the total cost."""
    _, labels, cluster_ids, distances = map(np.array, zip(*sorted(rows)))
    costs = brute_force.pairwise_squared_distances(points, centers)[
        np.arange(len(group_ids)), cluster_ids
    ]
    counts = np.array(
        [
            np.bincount(cluster_ids[group_ids == g], minlength=len(centers))
            for g in (0, 1)
        ]
    )
    assert ((labels == "B") == group_ids).all() and distances == pytest.approx(
        np.sqrt(costs)
    )
    assert max_shortfall(counts, ratio) <= 1 + 1e-6
    return costs.sum()


@pytest.mark.parametrize("seed", range(60))
def test_quotas_match_the_simplex_method(seed):
    rng = np.random.default_rng(seed)
    n = rng.integers(2, 25)
    k = rng.integers(2, 7)
    ratio = rng.choice([0.3, 0.8, 0.99])
    # Use few distinct coordinates so that ties and duplicate centers are common.
    points, centers = (
        rng.normal(0, 2, (size, 2)).round(seed % 2 * 3) for size in (n, k)
    )
    costs = brute_force.pairwise_squared_distances(points, centers)
    group_ids = 1 * (points[:, 0] > 1)
    quotas, dual_prices = plan_quotas(costs, np.ones(n, np.int64), group_ids, ratio)
    optimal_cost = min_fractional_cost(costs, group_ids, ratio)
    assert (quotas >= 0).all() and (quotas.sum(axis=1) == 1).all()
    assert (
        max_shortfall(np.array([group_ids == 0, group_ids == 1]) @ quotas, ratio)
        <= 1 + 1e-6
    )
    assert np.vdot(quotas, costs) <= optimal_cost * (1 + 1e-6) + 1e-9
    assert (costs + dual_prices[group_ids]).min(axis=1).sum() == pytest.approx(
        optimal_cost, rel=1e-6, abs=1e-9
    )


@pytest.mark.parametrize("seed", range(12))
def test_quotas_handle_highly_skewed_cell_sizes(seed):
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(300, 2))
    centers = rng.normal(size=(20, 2))
    points[0], centers[0] = 1e6, 1e3
    cell_sizes = (10 ** rng.uniform(0, 11, 300)).astype(np.int64)
    costs = brute_force.pairwise_squared_distances(points, centers)
    group_ids = 1 * (points[:, 0] > 0.5)
    quotas, dual_prices = plan_quotas(costs, cell_sizes, group_ids, 0.8)
    assert (quotas >= 0).all() and (quotas.sum(axis=1) == cell_sizes).all()
    assert (
        max_shortfall(np.array([group_ids == 0, group_ids == 1]) @ quotas, 0.8) <= 1.01
    )
    assert np.vdot(quotas, costs) <= (1 + 1e-5) * cell_sizes @ (
        costs + dual_prices[group_ids]
    ).min(axis=1)


@pytest.mark.parametrize("seed", range(2))
def test_assignment_cost_is_within_tolerance_of_optimum(spark, seed):
    points, labels = make_blobs(
        seed, n=150, dims=2, labels=("A", "B"), shares=(0.7, 0.3)
    )
    points[labels == "B"] += 15
    centers = np.vstack([points[:5], points[0]])
    group_ids = 1 * (labels == "B")
    result_df = proportional_assignment(
        make_points_frame(spark, points, labels, 3), centers
    )
    optimal_cost = min_fractional_cost(
        brute_force.pairwise_squared_distances(points, centers), group_ids, 0.8
    )
    assert optimal_cost > 1.1 * brute_force.costs(points, centers).sum()
    assert (
        validate_and_compute_cost(result_df.collect(), points, group_ids, centers)
        <= 1.01 * optimal_cost
    )
    assert not any(
        join in physical_plan(result_df) for join in ("Cartesian", "NestedLoop")
    )


def test_identical_points_are_split_across_clusters_in_batches(spark, monkeypatch):
    monkeypatch.setattr(proportional, "LOT_POINTS", 50)
    group_ids = np.arange(1000) % 2
    centers = [[0.0], [1.0]]
    points_df = make_points_frame(
        spark, 1.0 * group_ids[:, None], np.array(["A", "B"])[group_ids]
    )
    other_groups_df = make_points_frame(spark, [[5.0]] * 2, ["C", None])
    rows = proportional_assignment(
        points_df.union(points_df).union(other_groups_df), centers
    ).collect()
    # 40% of each cluster must come from the group located at the other center.
    assert validate_and_compute_cost(
        rows, group_ids[:, None], group_ids, centers
    ) == pytest.approx(400, abs=2)


@pytest.mark.parametrize("labels", ["", "AAA", "BBB"])
def test_assigns_nearest_center_when_either_group_is_missing(spark, labels):
    points_df = make_points_frame(spark, [[0.0], [2.0], [3.0]][: len(labels)], labels)
    rows = proportional_assignment(points_df, [[0.0], [4.0]]).collect()
    assert [row.cluster_no for row in sorted(rows)] == [0, 0, 1][: len(labels)]


def test_query_satisfies_constraint_with_cost_near_lower_bound(spark, data_dir):
    pickups_df, depots = inputs.read_pickups_and_centers(spark, data_dir, "depots")
    eligible_pickups = {
        row.pickup_id: row for row in pickups_df.collect() if row.grp in ("A", "B")
    }
    points = np.array(
        [eligible_pickups[pickup_id].features for pickup_id in sorted(eligible_pickups)]
    )
    group_ids = np.array(
        [
            int(eligible_pickups[pickup_id].grp == "B")
            for pickup_id in sorted(eligible_pickups)
        ]
    )
    costs = brute_force.pairwise_squared_distances(points, depots)
    _, dual_prices = plan_quotas(
        costs, np.ones(len(group_ids), np.int64), group_ids, 0.8
    )
    rows = auditing.proportional_assignment(spark, data_dir).collect()
    assert sorted(row.pickup_id for row in rows) == sorted(eligible_pickups)
    lower_bound = (costs + dual_prices[group_ids]).min(axis=1).sum()
    assert (
        validate_and_compute_cost(rows, points, group_ids, depots) <= 1.01 * lower_bound
    )
