"""Tests for grouping hotspot grid cells into underserved areas, using hand-computed examples."""

import pytest

from evenmeans.operators.areas import underserved_areas
from tests.helpers import assert_same_rows, make_points_frame


def test_connects_diagonal_cells_but_not_below_threshold_or_across_groups(spark):
    points_by_group = {
        "A": [(-3, 0), (-2, -1), (-2, -1), (-1, 0), (0, 0), (1, 0), (2, 0)],
        "B": [(-1, -1)],
        "served": [(0, 0)],
    }
    labeled_points = [
        ([1.0 * x, 1.0 * y], group)
        for group in points_by_group
        for x, y in points_by_group[group]
    ]
    result = underserved_areas(
        make_points_frame(spark, *zip(*labeled_points)), [[0, 0]], 1, 4 / 24
    )
    expected = [
        ("A", -3, 0, 2, 3, -7 / 3, -2 / 3, 19 / 25),
        ("B", -1, -1, 1, 1, -1.0, -1.0, 1.0),
    ]
    assert_same_rows(result.collect(), expected)
    at_threshold = underserved_areas(
        make_points_frame(spark, *zip(*labeled_points)), [[0, 0]], 1, 4 / 25
    )
    assert_same_rows(
        at_threshold.collect(), [*expected, ("A", 2, 0, 1, 1, 2.0, 0.0, 4 / 25)]
    )


def test_long_cell_chain_forms_single_area(spark):
    chain = [[step + 0.5, -step - 0.5] for step in range(1500)]
    result = underserved_areas(
        make_points_frame(spark, chain, "A" * 1500, 5), [[1e6, 1e6]], 1, 1 / 2000
    )
    assert_same_rows(result.collect(), [("A", 0, -1, 1500, 1500, 750.0, -750.0, 1.0)])


def test_requires_two_dimensional_points(spark):
    with pytest.raises(ValueError, match="two coordinates"):
        underserved_areas(make_points_frame(spark, [[1.0]], "A"), [[0.0]], 1, 0.1)
