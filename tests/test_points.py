from collections import Counter
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from evenmeans.operators import points
from evenmeans.plans.ingest import validate_points
from evenmeans.queries import loading
from evenmeans.sources.small import small_frame
from tests.helpers import assert_same_rows, make_points_frame, physical_plan

NAN, INF = float("nan"), float("inf")


def test_projection_casts_mixed_types_and_drops_invalid_rows(spark):
    rows = [
        (1, 0, Decimal("-0.29"), 0.5, "f "),
        (2, None, Decimal(1), 0.5, "F"),
        (3, 1, Decimal(1), NAN, "F"),
        (4, 1, Decimal(1), -INF, "F"),
        (5, 1, Decimal(1), 0.5, None),
    ]
    source_df = small_frame(
        spark, rows, "id int, a int, b decimal(6,2), c float, sex string"
    )
    actual_df = points.project_features(source_df, ["a", "b", "c"], "sex", keep=["id"])
    assert_same_rows(actual_df.collect(), [(1, [0.0, -0.29, 0.5], "f ")])
    assert [
        row.grp for row in points.project_features(source_df, ["a", "c"]).collect()
    ] == ["", ""]


def test_rows_are_valid_or_quarantined_with_first_failure_reason(spark, tmp_path):
    cases = [
        (None, None, "no_features"),
        ([], "A", "width"),
        ([None, NAN, 1.0], "A", "width"),
        ([NAN, None], None, "null_value"),
        ([1.0, NAN], None, "not_finite"),
        ([-INF, 1.0], "A", "not_finite"),
        ([1.0, 1.0], None, "no_label"),
        ([1.0, 1.0], "", None),
    ]
    vectors, labels, reasons = zip(*cases)
    result = validate_points(
        make_points_frame(spark, vectors, labels), 2, str(tmp_path)
    )
    assert [row.point_id for row in result.points.collect()] == [7]
    assert (
        tuple(row.reason for row in result.quarantine.sort("point_id").collect())
        == reasons[:7]
    )


def test_labels_require_exact_match(spark):
    labels = ["A", "A", "B", "b", "B ", " A", "Α", ""]
    points_df = make_points_frame(spark, [[0.0]] * len(labels), labels)
    assert tuple(points.group_counts(points_df).first()) == (8, 2, 1)
    assert tuple(points.group_counts(points_df, groups=("b", "")).first()) == (8, 1, 1)
    assert [row.point_id for row in points.filter_group(points_df, "B").collect()] == [
        2
    ]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir):
    assert "EqualTo(grp,B)" in physical_plan(loading.filter_group(spark, data_dir))
    counts_plan = physical_plan(loading.group_counts(spark, data_dir))
    assert "ReadSchema: struct<features:array<double>,grp:string>" in counts_plan


def test_repartition_distributes_identical_rows_evenly(spark):
    duplicates_df = spark.range(10_000, numPartitions=3).select(
        F.array(F.lit(1.0)).alias("features")
    )
    partition_sizes = Counter(
        row.split_no for row in points.repartition_points(duplicates_df, 16).collect()
    )
    assert sorted(partition_sizes) == list(range(16))
    assert sum(partition_sizes.values()) == 10_000
    assert all(abs(size - 625) <= 3 for size in partition_sizes.values())


def test_shuffle_is_a_permutation_that_depends_only_on_seed_and_ids(spark):
    def collect_permutation(df, seed):
        return [
            row.place
            for row in points.shuffle_points(df, "id", seed).sort("id").collect()
        ]

    n = 5000
    baseline = collect_permutation(spark.range(n, numPartitions=1), seed=42)
    assert sorted(baseline) == list(range(n))
    assert abs(np.corrcoef(baseline, np.arange(n))[0, 1]) < 5 / np.sqrt(n)
    assert (
        collect_permutation(spark.range(n - 1, -1, -1).repartition(7), seed=42)
        == baseline
    )
    assert collect_permutation(spark.range(n), seed=43) != baseline
    assert collect_permutation(spark.range(0), seed=42) == []
    assert "SinglePartition" not in physical_plan(
        points.shuffle_points(spark.range(n), "id")
    )
