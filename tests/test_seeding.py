import numpy as np
import pytest

from evenmeans.operators import seeding
from tests import brute_force
from tests.helpers import make_blobs, make_points_frame


@pytest.mark.parametrize("dropped", [(), ("point_id",)])
def test_centers_depend_on_seed_but_not_on_partitions_or_labels(spark, dropped):
    points, labels = make_blobs(0, n=25_000)

    def compute_centers(labels, partitions, seed):
        df = make_points_frame(spark, points, labels, partitions).drop(*dropped)
        return seeding.init_centers(df, 12, seed)

    baseline = compute_centers(labels, 1, seed=1)
    assert len(np.unique(baseline, axis=0)) == 12
    assert (compute_centers(["B"] * len(points), 5, seed=1) == baseline).all()
    assert (compute_centers(labels, 1, seed=2) != baseline).any()
    assert brute_force.costs(
        points, baseline
    ).mean() < brute_force.expected_seeding_cost(points, 12)


def test_small_distant_clusters_get_a_center(spark):
    rng = np.random.default_rng(0)
    means = np.repeat([[0, 0], [1e3, 0], [0, 1e3], [-1e3, 0]], [5000, 3, 2, 1], axis=0)
    points = means + rng.normal(size=means.shape)
    centers = seeding.init_centers(
        make_points_frame(spark, points, "A" * len(points)), 4
    )
    assert brute_force.costs(points, centers).max() < 100


@pytest.mark.parametrize("dropped", [(), ("point_id",)])
def test_returns_all_distinct_positions_when_fewer_than_k(spark, dropped):
    points = np.repeat(
        [[0.0], [-0.0], [1.0], [2.0], [2.001]], [3000, 3000, 900, 300, 1], axis=0
    )
    centers = seeding.init_centers(
        make_points_frame(spark, points, "A" * len(points)).drop(*dropped), 9
    )
    assert sorted(centers[:, 0]) == [0, 1, 2, 2.001]


def test_each_group_is_seeded_from_its_own_points(spark):
    points = np.arange(103.0)[:, None]
    centers_by_group = seeding.group_balanced_init(
        make_points_frame(spark, points, "A" * 100 + "BBC"), 5
    )
    assert len(centers_by_group["A"]) == 5 and centers_by_group["A"].max() < 100
    assert sorted(centers_by_group["B"][:, 0]) == [100, 101]
    assert (
        len(
            seeding.group_balanced_init(make_points_frame(spark, points, "A" * 103), 5)[
                "B"
            ]
        )
        == 0
    )


@pytest.mark.parametrize("repeats", [1, 50])
def test_first_distinct_positions(spark, repeats):
    points = np.array([[5.0]] * repeats + [[0.0], [-0.0], [5.0], [3.0], [9.0]])
    df = make_points_frame(spark, points, "A" * len(points), partitions=3)
    assert seeding.first_distinct_positions(df, "point_id", 3).tolist() == [
        [5],
        [0],
        [3],
    ]
    assert seeding.first_distinct_positions(df, "point_id", 7).tolist() == [
        [5],
        [0],
        [3],
        [9],
    ]


@pytest.mark.parametrize("dropped", [(), ("point_id",)])
def test_duplicate_points_are_weighted_by_frequency(spark, dropped):
    rng = np.random.default_rng(1)
    duplicates = rng.uniform(-1, 1, (10, 7)).repeat(9000, axis=0)
    points = np.vstack([duplicates, rng.uniform(-1, 1, (3000, 7))])
    centers = seeding.init_centers(
        make_points_frame(spark, points, "A" * len(points)).drop(*dropped), 20
    )
    cost = brute_force.costs(points, centers).mean()
    assert cost < 1.5 * brute_force.expected_seeding_cost(points, 20)
