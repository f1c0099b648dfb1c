import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from evenmeans import Model, cli, compare_clusterings, compare_files
from evenmeans.plans import compare, experiments
from evenmeans.sources import text
from evenmeans.sources.small import small_frame
from tests import brute_force
from tests.helpers import make_blobs, make_points_frame

POINTS, LABELS = make_blobs(11, labels=("A", "B"), shares=(0.9, 0.1))


def max_group_cost(centers):
    return max(brute_force.label_costs(POINTS, LABELS, centers).values())


@pytest.fixture
def point_file(tmp_path):
    lines = [
        ",".join([*map(repr, point), label])
        for point, label in zip(POINTS.tolist(), LABELS)
    ]
    # Prepend a dummy header, a blank line and a line with too few fields.
    (tmp_path / "points.csv").write_text(
        "\n".join(["x,y,z,group", "", "1,2,A", *lines])
    )
    return str(tmp_path / "points.csv")


@pytest.mark.parametrize("partitions", [1, 5])
def test_compare_files_writes_report_model_and_quarantine(
    spark, point_file, tmp_path, partitions
):
    initial_centers = POINTS[:5]
    output_dir = tmp_path / "out"
    comparison, report = compare_files(
        spark, point_file, partitions, initial_centers, 4, output=str(output_dir)
    )

    fair_centers = brute_force.fair_fit(POINTS, LABELS, initial_centers, 4)
    objectives = max_group_cost(
        brute_force.standard_fit(POINTS, initial_centers, 4)
    ), max_group_cost(fair_centers)
    n_a = (LABELS == "A").sum()
    assert comparison.summary() == pytest.approx(
        (600, n_a, 600 - n_a, *objectives), rel=1e-10
    )
    for expected in (
        f"L={partitions} K=5 M=4",
        f"N=600 NA={n_a} NB={600 - n_a}",
        f"standard centers: {objectives[0]:.4f}\n",
        f"fair centers: {objectives[1]:.4f}\n",
        f"share of standard: {objectives[1] / objectives[0]:.1%}\n",
        "malformed lines: 2",
    ):
        assert expected in report
    assert (output_dir / "report.txt").read_text() == report
    np.testing.assert_allclose(
        Model.load(spark, f"{output_dir}/fair.json").centers, fair_centers, atol=1e-10
    )
    quarantined_rows = spark.read.parquet(f"{output_dir}/quarantine").collect()
    assert {row.line_text: row.reason for row in quarantined_rows} == {
        "x,y,z,group": "number",
        "1,2,A": "width",
    }


def test_random_initialization_accounts_for_duplicate_rows(spark, tmp_path):
    rng = np.random.default_rng(0)
    repeated_points = rng.uniform(-40, 40, (80, 7))
    unique_points = rng.uniform(-40, 40, (2000, 7))
    shuffled = rng.permutation(
        np.vstack([repeated_points.repeat(499, axis=0), unique_points])
    )
    points = np.vstack([repeated_points, shuffled]).round(3)
    labels = rng.choice(["A", "B"], len(points), p=[0.9, 0.1])
    lines = (
        ",".join([*map(repr, point), label])
        for point, label in zip(points.tolist(), labels)
    )
    (tmp_path / "points.csv").write_text("\n".join(lines))

    actual, baseline = (
        compare_files(
            spark, str(tmp_path / "points.csv"), 4, init, 10
        ).comparison.scores
        for init in (100, brute_force.first_distinct(points, 100))
    )

    assert actual["standard"].cost_all <= 1.25 * baseline["standard"].cost_all
    assert actual["fair"].worse_cost <= 1.25 * baseline["fair"].worse_cost


def test_files_are_cached_once_with_requested_partition_count(spark, tmp_path):
    # The first line is intentionally malformed.
    rows = [("007", "x,A"), *(("12", f"{i},A") for i in range(200))]
    lines_df = small_frame(spark, rows, "file_name string, line_text string").coalesce(
        1
    )
    text.write_partitioned_lines(lines_df, f"{tmp_path}/in")
    with compare.loaded_files(spark, f"{tmp_path}/in", 1, 16, 3, str(tmp_path)) as (
        blocks,
        malformed_count,
    ):
        assert len(spark.sparkContext._jsc.getPersistentRDDs()) == malformed_count == 1
        partition_ids_df = blocks.summarize(
            lambda _: [pa.record_batch({"task": [TaskContext.get().partitionId()]})],
            "task bigint",
        )
        assert sorted(row.task for row in partition_ids_df.collect()) == list(range(16))
    assert spark.read.parquet(f"{tmp_path}/quarantine").collect() == [
        ("007", "x,A", "number")
    ]


def test_both_methods_use_same_random_initialization(spark):
    comparison = compare_clusterings(
        make_points_frame(spark, POINTS, LABELS), 5, iterations=0
    )
    assert comparison.scores["standard"] == comparison.scores["fair"]


def test_fair_centers_reduce_minority_group_cost(spark):
    comparison = compare_clusterings(
        make_points_frame(spark, POINTS, LABELS), 5, 10, time_apart=True
    )
    standard = comparison.scores["standard"]
    fair = comparison.scores["fair"]
    assert standard.worst_grp == "B"
    assert fair.phi < 0.8 * standard.phi
    assert fair.cost_a == pytest.approx(fair.cost_b, rel=0.01)
    assert standard.cost_all < fair.cost_all
    assert tuple(comparison.millis) == compare.TIMED_PHASES


def test_fit_time_includes_seeding(spark):
    timings_ms = compare_clusterings(
        make_points_frame(spark, POINTS, LABELS), 5, 0, time_apart=True
    ).millis
    assert (
        min(timings_ms["standard_fit"], timings_ms["fair_fit"])
        >= timings_ms["seeding"]
        > 0
    )


def test_empty_file_returns_zero_counts(spark, tmp_path):
    (tmp_path / "empty.txt").write_text("\n")
    comparison, report = compare_files(spark, str(tmp_path / "empty.txt"), 2, 3, 5)
    assert comparison.summary() == (0, 0, 0, None, None)
    assert "undefined" in report


def test_best_of_starts_saves_best_model_and_breaks_ties_by_name(spark, tmp_path):
    center_sets = {"b": POINTS[:6], "poor": POINTS[:1], "a": POINTS[:6]}
    path = str(tmp_path / "best.json")
    rows = experiments.best_of_starts(
        make_points_frame(spark, POINTS, LABELS), center_sets, 3, path
    ).collect()
    assert [row.center_set for row in rows if row.is_best] == ["a"]
    expected = brute_force.fair_fit(POINTS, LABELS, POINTS[:6], 3)
    np.testing.assert_allclose(Model.load(spark, path).centers, expected, atol=1e-10)


def test_cli_end_to_end(spark, tmp_path, data_dir, capsys):
    def run_cli(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    points_path, model_path, output_path = (
        tmp_path / name for name in ("points", "model.json", "table")
    )
    run_cli(
        "generate",
        500,
        4,
        points_path,
        "--dims",
        3,
        "--a-group-ratio",
        0.8,
        "--val-min",
        -5,
    )
    report = run_cli("compare", points_path, 2, 4, 3)
    assert "N=500 NA=400 NB=100" in report
    assert len(re.findall(r"(standard|fair) (fit|scoring): \d+ ms", report)) == 4

    assert "Saved 4 centers" in run_cli("train", points_path, 4, 3, model_path)
    objective = float(re.search(r"fair centers: (.*)", report)[1])
    assert float(
        re.search(r"\|\s*(\d+\.\d+)\|", run_cli("score", points_path, model_path))[1]
    ) == pytest.approx(objective, abs=1e-4)
    assert f"standard centers: {objective:.4f}" in run_cli(
        "compare", points_path, 1, 4, 0, "--start", model_path
    )
    run_cli("score", points_path, model_path, "--output", output_path)
    assert spark.read.parquet(str(output_path)).count() == 500
    assert (
        run_cli("scaling", points_path, 2, 4, 1, "--workers", 1, 2).count("true") == 2
    )
    assert "n_a" in run_cli("query", "group_counts", data_dir)


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("generate 10 1 {folder}/new", "no center"),
        ("generate 10 2 {folder}", "not output of an earlier run"),
        ("compare {folder}/missing 1 2 3", "does not exist"),
        ("compare {folder}/bad.txt 1 1 1 --strict", "bad number in bad.txt: x,A"),
        ("score {folder}/good.txt {folder}/missing.json", "there is no file"),
        ("train {folder}/good.txt 1 1 {folder}", "is a folder"),
        (
            "train {folder}/bad.txt 1 1 {folder}/model.json",
            "bad number in bad.txt: x,A",
        ),
    ],
)
def test_cli_exits_with_descriptive_error(spark, tmp_path, capsys, command, complaint):
    (tmp_path / "good.txt").write_text("1,A\n")
    (tmp_path / "bad.txt").write_text("1,A\nx,A\n")
    with pytest.raises(SystemExit):
        cli.main([arg.format(folder=tmp_path) for arg in command.split()])
    assert complaint in capsys.readouterr().err
