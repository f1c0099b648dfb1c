import numpy as np
import pytest
from pyspark.errors import PySparkException

from evenmeans import assign_nearest, fair_objective, group_costs
from evenmeans.operators import stats
from evenmeans.operators.costs import fair_objective_by_set
from evenmeans.queries import clusters
from evenmeans.sources import centers as center_source
from evenmeans.sources.centers import as_centers, centers_frame
from tests import brute_force
from tests.helpers import assert_same_rows, make_blobs, make_points_frame, physical_plan

KERNELS = ["native", "arrow"]


@pytest.mark.parametrize("kernel", KERNELS)
def test_kernels_match_brute_force_exactly(spark, kernel):
    points, labels = make_blobs(0)
    centers = np.vstack([points[:8], points[2], [1e-7, -2.5e11, 0]])
    rows = sorted(
        assign_nearest(
            make_points_frame(spark, points, labels), centers, kernel
        ).collect()
    )
    assert [row.cluster_no for row in rows] == brute_force.nearest(
        points, centers
    ).tolist()
    assert [row.cost for row in rows] == brute_force.costs(points, centers).tolist()
    assert rows[0].__fields__ == [
        "point_id",
        "features",
        "grp",
        "cluster_no",
        "cost",
        "dist",
    ]


@pytest.mark.parametrize("kernel", KERNELS)
def test_ties_resolve_to_lowest_cluster_number(spark, kernel):
    midpoint_df = make_points_frame(spark, [[1.0, 0.0]], "A")
    row = assign_nearest(midpoint_df, [[9, 9], [2, 0], [0, 0]], kernel).first()
    assert (row.cluster_no, row.dist) == (1, 1.0)


@pytest.mark.parametrize("kernel", KERNELS)
@pytest.mark.parametrize(
    "vector", [None, [1.0], [1.0] * 3, [1.0, None], [1.0, float("nan")]]
)
def test_invalid_points_raise_error(spark, kernel, vector):
    with pytest.raises(PySparkException, match="keep_valid"):
        assign_nearest(
            make_points_frame(spark, [vector], "A"), [[0, 0]], kernel
        ).collect()


@pytest.mark.parametrize(
    "centers", [[], [[]], [[1.0, float("nan")]], [[1.0], [1.0, 2.0]], [1.0]]
)
def test_rejects_malformed_centers(centers):
    with pytest.raises(ValueError):
        as_centers(centers)


def test_centers_table_enforces_contiguous_numbering_and_size_limit(spark, monkeypatch):
    centers_df = centers_frame(spark, np.eye(3))
    assert (
        as_centers(centers_df.sort("cluster_no", ascending=False)) == np.eye(3)
    ).all()
    with pytest.raises(ValueError, match="numbered"):
        as_centers(centers_df.where("cluster_no <> 1"))
    monkeypatch.setattr(center_source, "MAX_CENTER_VALUES", 8)
    with pytest.raises(ValueError, match="at most 8"):
        as_centers(centers_df)


def test_assignment_never_drops_rows_from_centers_table(spark, monkeypatch):
    points, labels = make_blobs(0)
    points_df = make_points_frame(spark, points, labels)
    centers = np.vstack([points[:9], points[1]])
    centers_df = centers_frame(spark, centers)
    expected = assign_nearest(points_df, centers).collect()
    assert_same_rows(
        assign_nearest(points_df, centers_df).collect(), expected, rel=0, absolute=0
    )
    with pytest.raises(ValueError, match="numbered"):
        assign_nearest(points_df, centers_df.replace(9, 50, "cluster_no"))
    monkeypatch.setattr(center_source, "MAX_CENTER_VALUES", 12)
    with pytest.raises(ValueError, match="at most 12 numbers"):
        assign_nearest(points_df, centers_df)


def test_worst_group_ties_only_within_rounding_error(spark):
    points_df = make_points_frame(
        spark, [[1.0], [1.00000000001 + 1e-14], [-1.00000000001]], "ACB"
    )
    assert fair_objective_by_set(points_df, {"origin": [[0]]}).first().worst_grp == "B"


def test_fair_update_scans_repartitioned_input_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    points, labels = make_blobs(0)
    points_df = make_points_frame(spark, points, labels)
    stats.fair_centers(
        points_df.mapInArrow(count_rows, points_df.schema).repartition(3), points[:4]
    )
    assert rows_read.value == len(points)


def test_assignment_avoids_shuffle_and_residuals_search_once_per_scan(spark, data_dir):
    assert "Exchange" not in physical_plan(clusters.assign_nearest(spark, data_dir))
    assert (
        physical_plan(clusters.point_residuals(spark, data_dir)).count(
            "ArrowEvalPython"
        )
        == 2
    )


def test_objective_includes_all_groups(spark):
    points_df = make_points_frame(
        spark, [[0.0, 0.0]] * 3 + [[4.0, 0.0], [2.0, 10.0]], "AAABC"
    )
    expected = [("A", 3, 4.0), ("B", 1, 4.0), ("C", 1, 100.0)]
    assert_same_rows(group_costs(points_df, [[2, 0]]).collect(), expected)
    assert fair_objective(points_df, [[2, 0]]).first().phi == 100
    assert fair_objective(points_df.limit(0), [[2, 0]]).first().phi is None


def test_equal_cost_groups_tie_despite_rounding_error(spark):
    labels = [
        label for size, label in enumerate("fedcba", start=1) for _ in range(7 * size)
    ]
    points_df = make_points_frame(
        spark, [[0.1]] * len(labels) + [[5.0]], [*labels, "A"]
    )
    center_sets = {"near": [[0.0], [5.0]], "on": [[0.1], [5.0]], "far": [[0.7], [5.0]]}
    actual = {
        row.center_set: row.worst_grp
        for row in fair_objective_by_set(points_df, center_sets).collect()
    }
    assert actual == {"near": "a", "on": "A", "far": "a"}


def test_weighted_costs(spark):
    points_df = make_points_frame(spark, [[1.0], [2.0], [3.0]], "AAB").selectExpr(
        "*", "point_id + 1 AS people"
    )
    actual_df = group_costs(points_df, [[0]], weight="people")
    assert_same_rows(actual_df.collect(), [("A", 2, 3.0), ("B", 1, 9.0)])


def test_cluster_statistics_match_worked_example(spark):
    points = [[0, 0], [0, 2], [10, 0], [12, 0], [4, 1], [99, 99]]
    points_df = make_points_frame(spark, np.array(points, float), "AAAABC")
    centers = [[0, 0], [10, 0], [100, 100]]
    assert_same_rows(
        stats.cluster_group_sums(points_df, centers).collect(),
        [(0, 2, [0, 2], 1, [4, 1]), (1, 2, [22, 0], 0, [0, 0])],
    )
    assert_same_rows(
        stats.cluster_group_means(points_df, centers).collect(),
        [(0, 2, [0, 1], 1, [4, 1], 4.0), (1, 2, [11, 0], 0, [11, 0], 0.0)],
    )
    assert_same_rows(
        stats.cluster_group_scatter(points_df, centers).collect(),
        [(0, 2, 2.0, 1, 0.0), (1, 2, 2.0, 0, 0.0)],
    )
    assert_same_rows(
        stats.cluster_weights(points_df, centers).collect(),
        [(0, 0.5, 1.0, 1.0, 0.0), (1, 0.5, 0.0, 1.0, 0.0)],
    )
    residuals_df = stats.point_residuals(points_df, centers).sort("point_id")
    assert [row.residual for row in residuals_df.collect()] == [1, 1, 1, 1, 0]


def test_missing_group_has_zero_weight_and_zero_fixed_cost(spark):
    weights_df = stats.cluster_weights(
        make_points_frame(spark, [[0.0], [2.0]], "BB"), [[5]]
    )
    assert_same_rows(weights_df.collect(), [(0, 0.0, 1.0, 0.0, 1.0)])


def test_scatter_is_accurate_far_from_the_origin(spark):
    points_df = make_points_frame(spark, [[1e9], [1e9 + 1], [1e9 + 2]], "AAA")
    assert stats.cluster_group_scatter(points_df, [[0]]).first().delta_a == 2
