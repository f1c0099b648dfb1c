"""Test code paths for skewed or high-cardinality keys, forced on small inputs by low thresholds."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from evenmeans.operators import audit, joins, keyed, quantiles, sampling, siting
from evenmeans.sources.small import small_frame
from tests import brute_force
from tests.helpers import assert_same_rows, make_blobs, make_points_frame, physical_plan


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, spark, monkeypatch):
    if request.param == "salted":
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
        monkeypatch.setattr(joins, "PIECES", 16)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield request.param
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_hot_key_join_preserves_rows_and_spans_multiple_tasks(spark, either_join):
    key = F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id")).alias("key")
    df = spark.range(4000, numPartitions=16).select(key)
    counts_df = df.groupBy("key").agg(F.count("*").alias("n"))
    summary_join = joins.SummaryJoin(counts_df, "key")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined = (
            summary_join.join(df, counts_df)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(row.n for row in joined) == [1] * 2000 + [2000] * 2000
    assert len({row.task for row in joined if row.key == -1}) >= 3


def test_models_for_small_and_large_keys_match_independent_fits(spark, either_join):
    points, labels = make_blobs(7, n=500)
    key_counts = {
        "hot": 200,
        "only A": 60,
        "flat": 50,
        "neither": 45,
        "mid": 40,
        "pair": 2,
        None: 5,
    }
    keys = np.append(
        np.repeat(list(key_counts), list(key_counts.values())), list("xyz" * 32 + "uv")
    )
    for key, key_labels in {"only A": "A", "neither": "C", "pair": ["A", "B"]}.items():
        labels[keys == key] = key_labels
    points[keys == "flat"] = points[keys == "flat"][:2].repeat(25, axis=0)
    rows = zip(range(500), keys, points.tolist(), labels.tolist())
    schema = "point_id int, town string, features array<double>, grp string"
    df = small_frame(spark, rows, schema).repartition(5)

    models = keyed.fair_kmeans_per_key(df, "town", 3, 4, 3, max_task_points=40)

    models_by_key = {row.town: row for row in models.collect()}
    assert models_by_key.keys() == set(keys) - {None}
    for key, row in models_by_key.items():
        key_points = points[keys == key]
        key_labels = labels[keys == key]
        centers = brute_force.fair_fit(
            key_points, key_labels, brute_force.first_distinct(key_points, 4), 3
        )
        costs = brute_force.label_costs(key_points, key_labels, centers)
        np.testing.assert_allclose(row.centers, centers, atol=1e-9)
        assert row.n == len(key_points)
        assert_same_rows([(row.cost_a, row.cost_b)], [(costs.get("A"), costs.get("B"))])


@pytest.mark.parametrize("max_task_points", [keyed.MAX_TASK_POINTS, 300_000])
def test_single_task_and_distributed_fits_are_accurate_far_from_origin(
    spark, max_task_points
):
    is_b = F.col("id") % 8 >= 4
    position = 2_500_000 + F.col("id") % 4 * 17.0 + F.when(is_b, 0.602).otherwise(0.0)
    points = spark.range(200_004, numPartitions=5).select(
        F.col("id").alias("point_id"),
        F.lit(1).alias("town"),
        F.array(position).alias("features"),
        F.when(is_b, "B").otherwise("A").alias("grp"),
    )
    models = keyed.fair_kmeans_per_key(
        points, "town", 1, 4, 2, max_task_points=max_task_points
    )
    (model,) = models.collect()
    assert (model.cost_a, model.cost_b) == pytest.approx((0.301**2, 0.301**2), abs=1e-9)


def test_coreset_places_initial_center_on_isolated_outlier(spark, monkeypatch):
    points, labels = make_blobs(2, n=30_000)
    points[7], captured_centers, original_assign = 1e4, [], sampling.assign_nearest
    monkeypatch.setattr(
        sampling,
        "assign_nearest",
        lambda p, c: captured_centers.append(c) or original_assign(p, c),
    )
    sampling.fair_coreset(make_points_frame(spark, points, labels))
    assert brute_force.costs(points[7:8], captured_centers[0]) == 0


@pytest.mark.parametrize("top", [3, 1001])
def test_worst_served_points_uses_single_scan_for_any_top_n(spark, top):
    points, labels = make_blobs(3, n=25_000)
    actual_df = audit.worst_served_points(
        make_points_frame(spark, points, labels), points[:9], top
    )
    costs = brute_force.costs(points, points[:9])
    expected = [
        (
            label,
            rank,
            int(point_id),
            float(costs[point_id] / costs[labels == label].sum()),
        )
        for label in "ABC"
        for point_ids in [np.flatnonzero(labels == label)]
        for rank, point_id in enumerate(
            point_ids[np.argsort(-costs[point_ids], kind="stable")][:top], start=1
        )
    ]
    assert physical_plan(actual_df).count("Scan") == 1
    assert_same_rows(
        actual_df.select("grp", "place", "point_id", "cost_share").collect(), expected
    )


def test_cluster_representatives_does_not_sort_points(spark):
    points, labels = make_blobs(3)
    plan = physical_plan(
        audit.cluster_representatives(
            make_points_frame(spark, points, labels), points[:9]
        )
    )
    assert "Sort" not in plan[plan.index("MapInArrow") :]


def test_relocates_many_idle_centers_in_bounded_passes(spark, monkeypatch):
    points, labels = make_blobs(4, n=3000, k=40)
    centers = np.vstack([points[:2], 1e6 + np.arange(180.0).reshape(60, 3)])
    passes = []
    original_score = siting._score_openings
    monkeypatch.setattr(
        siting,
        "_score_openings",
        lambda *args: passes.append(1) or original_score(*args),
    )
    new_centers = siting.relocate_idle_centers(
        make_points_frame(spark, points, labels).drop("point_id"), centers
    )
    assert len(passes) == siting.RELOCATION_PASSES
    assert (
        len(np.unique(new_centers, axis=0)) == 62
        and brute_force.costs(new_centers, points).max() == 0
    )
    assert brute_force.costs(
        points, new_centers
    ).mean() < brute_force.expected_seeding_cost(points, 62)


@pytest.mark.parametrize("size", [1, 2, 3, 5, 20])
def test_rebatching_never_splits_a_key(size):
    keys = [1, 1, 1, 1, 1, 1, 2, 3, 3, 4, 4, 4]
    batches = [
        pa.record_batch({"key": keys[i : i + size]}) for i in range(0, len(keys), size)
    ]
    rebatched = [batch["key"].to_pylist() for batch in keyed._rebatch_by_key(batches)]
    assert sum(rebatched, []) == keys
    assert sum(len(set(batch)) for batch in rebatched) == 4


def test_exact_percentiles_with_heavy_ties_and_outliers(
    spark, either_join, monkeypatch
):
    monkeypatch.setattr(quantiles, "BINS", 16)
    rng = np.random.default_rng(0)
    values_by_key = {
        "ties": [2.5] * 700 + rng.exponential(3, 1300).tolist(),
        "outliers": rng.random(97).tolist() + [1e12, 1e300, float("inf")],
        "neighbors": [1.0, np.nextafter(1.0, 2)] * 20,
        "single": [7.0],
    }
    rows = [
        (key, float(value)) for key, values in values_by_key.items() for value in values
    ]
    df = small_frame(spark, rows, "grp string, dist double").repartition(4)
    percentiles = (1, 50, 99, 100)
    expected = [
        (key, pct, len(values), float(sorted(values)[-(-pct * len(values) // 100) - 1]))
        for key, values in values_by_key.items()
        for pct in percentiles
    ]
    actual_df = quantiles.exact_percentiles(df, "grp", "dist", percentiles)
    assert_same_rows(actual_df.collect(), expected, rel=0, absolute=0)


def test_samples_have_exact_sizes_and_are_independent_of_partitioning(
    spark, either_join
):
    points, labels = make_blobs(0, n=6000, shares=(0.9, 0.095, 0.005))

    def collect_sample(partitions):
        sample = sampling.sample_per_group(
            make_points_frame(spark, points, labels, partitions), 100
        )
        return sorted(sample.select("grp", "n", "place", "point_id").collect())

    rows = collect_sample(1)
    assert rows == collect_sample(6)
    for label in "ABC":
        count = (labels == label).sum()
        group_rows = [row for row in rows if row.grp == label]
        assert [(row.n, row.place) for row in group_rows] == [
            (count, i) for i in range(min(count, 100))
        ]
        assert (labels[[row.point_id for row in group_rows]] == label).all()
    assert abs(np.mean([row.point_id for row in rows]) - 3000) < 500


def test_coreset_preserves_outlier_dominated_costs(spark, either_join):
    points, labels = make_blobs(1, n=20_000, shares=(0.9, 0.09, 0.01))
    points[1:6] *= 300
    points[10_000:17_000] = points[9]
    rows = sampling.fair_coreset(
        make_points_frame(spark, points, labels), size=500
    ).collect()
    for label in "ABC":
        ids, weights = np.array(
            [(row.point_id, row.weight) for row in rows if row.grp == label]
        ).T
        coreset_points = points[ids.astype(int)]
        group_points = points[labels == label]
        assert len(set(ids)) == len(ids) == min(500, len(group_points))
        assert weights.min() > 0 and weights.sum() == pytest.approx(len(group_points))
        for centers in (points[20:21], points[30:34], points[100:140]):
            estimate = np.average(
                brute_force.costs(coreset_points, centers), weights=weights
            )
            assert estimate == pytest.approx(
                brute_force.costs(group_points, centers).mean(), rel=0.15
            )
