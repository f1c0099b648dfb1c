"""Tests for missing-label cost bounds, checked against every subset of the unlabelled points."""

from itertools import product

import numpy as np
import pytest

from evenmeans.operators.unlabelled import missing_label_bounds
from tests.helpers import assert_same_rows, make_points_frame

VALUES_BY_LABEL = {
    "A": [1, 2, 3, 3],
    "": [0],
    "far": [1e6],
    "tied": [2, 2],
    "wide": [0, 9],
}


@pytest.mark.parametrize(
    ("unlabelled", "task_rows"),
    [([], 100), ([2], 100), ([0, 1, 1, 2, 2, 2, 4, 5, 8, 1e3], 100), (range(11), 2)],
)
def test_bounds_match_brute_force_over_all_subsets(spark, unlabelled, task_rows):
    rows = [
        ([1.0 * x], grp)
        for grp, xs in (VALUES_BY_LABEL | {None: unlabelled}).items()
        for x in xs
    ]
    subsets = np.array(list(product((0, 1), repeat=len(unlabelled))))
    expected = []
    for grp, xs in VALUES_BY_LABEL.items():
        total_cost, n = np.square(xs).sum(), len(xs)
        means = (total_cost + subsets @ np.square(unlabelled)) / (
            n + subsets.sum(axis=1)
        )
        expected.append(
            (grp, n, len(unlabelled), total_cost / n, means.min(), means.max())
        )
    bounds_df = missing_label_bounds(
        make_points_frame(spark, *zip(*rows)), [[0.0]], task_rows
    )
    assert_same_rows(bounds_df.collect(), expected)


def test_returns_no_rows_when_all_points_are_unlabelled(spark):
    assert missing_label_bounds(
        make_points_frame(spark, [[1.0]], [None]), [[0.0]]
    ).isEmpty()
