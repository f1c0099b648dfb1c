from collections import Counter

import numpy as np
import pytest

from evenmeans import (
    generate_centers,
    generate_dataset,
    generate_points,
    mixture_request,
)
from evenmeans.operators import mixtures
from evenmeans.plans.generate import generate_datasets
from evenmeans.sources.text import read_points
from tests.helpers import assert_same_rows


def read_part_files(directory):
    return [path.read_text().splitlines() for path in sorted(directory.glob("part-*"))]


def assert_interleaved(lines, a_group_ratio):
    for chunk in np.array_split([line.endswith(",A") for line in lines], 4):
        assert abs(chunk.mean() - a_group_ratio) < 2.5 / np.sqrt(len(chunk))


def test_quotas_are_exact_and_points_are_assigned_round_robin(spark):
    rows = generate_points(mixture_request(spark, 25, 5)).sort("point_no").collect()
    assert [row.point_no for row in rows] == list(range(25))
    assert [row.grp for row in rows] == ["A"] * 22 + ["B"] * 3
    assert [row.cluster_no for row in rows] == [0, 1] * 11 + [2, 3, 4]


def test_quotas_use_double_precision(spark):
    centers_df = generate_centers(mixture_request(spark, 0, 100, a_center_ratio=0.29))
    assert Counter(row.grp for row in centers_df.collect()) == {"A": 28, "B": 72}


def test_centers_are_uniform_and_noise_is_independent_and_normal(spark):
    request_df = mixture_request(
        spark, 20_000, 1000, dims=4, val_min=10, val_max=30, std_dev=2
    )
    centers = np.array(
        [row.center for row in sorted(generate_centers(request_df).collect())]
    )
    rows = generate_points(request_df).collect()
    assert all(row.center == centers[row.cluster_no].tolist() for row in rows)
    np.testing.assert_allclose(
        np.quantile(centers, [0, 0.25, 0.5, 1]), [10, 15, 20, 30], atol=0.6
    )
    noise = np.array([np.subtract(row.features, row.center) for row in rows]) / 2
    np.testing.assert_allclose(noise.T @ noise / len(noise), np.eye(4), atol=0.04)
    np.testing.assert_allclose(
        np.quantile(noise, [0.0228, 0.5, 0.8413]), [-2, 0, 1], atol=0.04
    )


def test_rows_depend_on_seed_but_not_on_partitioning_or_shuffling(spark, monkeypatch):
    request_df = mixture_request(spark, 1001, 6)
    expected = generate_points(request_df).collect()
    assert generate_points(request_df, seed=7).first().features != expected[0].features
    monkeypatch.setattr(mixtures, "MAX_VALUES_PER_TASK", 150)
    monkeypatch.setattr(mixtures, "NUMBERS_PER_RUN", 10)
    assert_same_rows(generate_points(request_df).collect(), expected)
    assert_same_rows(generate_points(request_df, shuffled=True).collect(), expected)


def test_zero_noise_and_zero_range_generate_identical_points(spark):
    request_df = mixture_request(spark, 40, 2, val_min=0.1, val_max=0.1, std_dev=0)
    assert {tuple(row.features) for row in generate_points(request_df).collect()} == {
        (0.1, 0.1)
    }


def test_dataset_is_shuffled_and_overwrites_previous_output(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(mixtures, "MAX_VALUES_PER_TASK", 8000)
    output_dir = tmp_path / "missing" / "points"
    generate_dataset(spark, 10, 2, str(output_dir), dims=5)
    generate_dataset(spark, 12_000, 4, str(output_dir), a_group_ratio=0.5)
    assert len(read_part_files(output_dir)) == 4
    for lines in read_part_files(output_dir):
        assert_interleaved(lines, 0.5)
    expected_df = generate_points(mixture_request(spark, 12_000, 4, a_group_ratio=0.5))
    actual_df = read_points(spark, str(output_dir))
    assert_same_rows(
        actual_df.collect(), expected_df.select("features", "grp").collect()
    )


@pytest.mark.parametrize(
    ("k", "settings"),
    [
        (1, {}),
        (4, {"a_center_ratio": 1}),
        (0, {}),
        (4, {"a_group_ratio": 1.5}),
        (4, {"val_min": 2}),
        (4, {"std_dev": float("nan")}),
    ],
)
def test_rejects_invalid_request_before_writing(spark, tmp_path, k, settings):
    (tmp_path / "earlier.txt").write_text("1,A\n")
    with pytest.raises(ValueError):
        generate_dataset(spark, 10, k, str(tmp_path), **settings)
    assert [path.name for path in tmp_path.iterdir()] == ["earlier.txt"]


def test_writes_one_shuffled_dataset_per_valid_request(spark, tmp_path):
    sizes_expr = (
        "stack(4, 'big', 4000L, 4, 'small', 900L, 2, 'none', 0L, 2, 'bad', 9L, 1)"
    )
    defaults_df = mixture_request(spark, 0, 1).drop("spec_name", "n", "n_centers")
    requests_df = defaults_df.selectExpr(
        "*", f"{sizes_expr} AS (spec_name, n, n_centers)"
    )
    assert_same_rows(
        generate_datasets(requests_df, str(tmp_path)).collect(),
        [
            ("big", "written", 4000, 3600, 400),
            ("small", "written", 900, 810, 90),
            ("none", "written", 0, 0, 0),
            ("bad", "refused", 0, 0, 0),
        ],
    )
    partition_dirs = {
        path.name.removeprefix("dataset="): path for path in tmp_path.glob("dataset=*")
    }
    assert partition_dirs.keys() == {"big", "small", "none"}
    for lines in read_part_files(partition_dirs["big"]) + read_part_files(
        partition_dirs["small"]
    ):
        assert_interleaved(lines, 0.9)
