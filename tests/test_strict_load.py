"""Strict loads stop at the first malformed line. All faulty lines are made up for the tests."""

import logging
import random

import numpy as np
import pytest

from evenmeans.plans import compare
from evenmeans.queries.comparing import strict_comparison
from evenmeans.sources.small import small_frame
from evenmeans.sources.tables import SCHEMAS
from evenmeans.sources.text import MalformedLine
from tests import brute_force
from tests.helpers import make_blobs


@pytest.fixture
def small_splits(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    return session


def test_reports_first_malformed_line_number_across_splits(
    small_splits, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        compare, "compare_blocks", lambda *_, **__: pytest.fail("a fit began")
    )
    (tmp_path / "a.txt").write_text("1,A\n" * 50)
    (tmp_path / "b-long.txt").write_text("1.25,A\n\n" * 300 + "x,A\n" + "1,2,B\n" * 200)
    (tmp_path / "c.txt").write_text("oops\n")
    with pytest.raises(
        MalformedLine, match=r"bad number in b-long.txt: x,A \(line 601\)"
    ):
        compare.compare_files(
            small_splits, str(tmp_path), 2, 1, 1, dims=1, on_malformed="fail"
        )


def test_failed_and_empty_datasets_do_not_block_valid_datasets(spark, tmp_path, caplog):
    points, labels = make_blobs(3, n=120, dims=2)
    valid_lines = [
        f"{x!r},{y!r},{label}" for (x, y), label in zip(points.tolist(), labels)
    ]
    lines_by_file = {
        ("a/b=c", "007"): ["1,A", " \t"] * 200 + ["1e999,A", "1,A", "nan,A"],
        ("a/b=c", "1"): ["header"],
        ("blank", "f"): ["", "\t"],
        ("nameless", ""): ["1,A", "1"],
        ("sound", "_f"): ["", *valid_lines],
        ("unlisted", "f"): ["oops"],
    }
    records = [
        (*file_key, line)
        for file_key in lines_by_file
        for line in lines_by_file[file_key]
    ]
    lines = random.Random(0).sample(
        [(7 * i - 90, *row) for i, row in enumerate(records)], len(records)
    )
    datasets = [(name, 1, 2, 2, 1) for name in ("a/b=c", "absent", "blank", "nameless")]
    for name, rows in {
        "point_lines": lines,
        "datasets": [*datasets, ("sound", 2, 3, 4, 2)],
    }.items():
        small_frame(spark, rows, SCHEMAS[name]).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )

    with caplog.at_level(logging.INFO, compare.log.name):
        *failed_or_empty, completed = strict_comparison(spark, str(tmp_path)).collect()
    assert [row[:4] for row in failed_or_empty] == [
        ("a/b=c", "failed", "007", 401),
        ("absent", "empty", None, None),
        ("blank", "empty", None, None),
        ("nameless", "failed", "", 2),
    ]
    assert {row[4:] for row in failed_or_empty} == {(None,) * 6}
    assert completed[:7] == (
        "sound",
        "done",
        None,
        None,
        120,
        sum(labels == "A"),
        sum(labels == "B"),
    )
    seeds = np.reshape(completed.seeds, (4, 2))
    expected_cost = brute_force.expected_seeding_cost(points, 4)
    assert brute_force.costs(points, seeds).mean() <= 2 * expected_cost
    standard = brute_force.standard_fit(points, seeds, 2)
    fair = brute_force.fair_fit(points, labels, seeds, 2)
    for phi, centers in (
        (completed.phi_standard, standard),
        (completed.phi_fair, fair),
    ):
        costs = brute_force.label_costs(points, labels, centers)
        assert phi == pytest.approx(max(costs.values()), abs=1e-9)
        assert f"{phi:.4f}" in caplog.text
    assert "L=3 K=4 M=2" in caplog.text and "fair scoring: " in caplog.text
