"""Tests for assignment history and restated as-of costs, using hand-computed corrections."""

from datetime import datetime, timedelta

import numpy as np

from evenmeans.operators.history import assignment_history, costs_as_of
from evenmeans.sources.small import small_frame
from evenmeans.sources.tables import SCHEMAS
from tests.helpers import assert_same_rows, make_points_frame


def timestamp_at_day(day_offset):
    return (
        None
        if day_offset is None
        else datetime(2024, 2, 27) + timedelta(days=day_offset)
    )


def collect_costs_as_of(spark, intervals, days):
    rows = [
        (grp, cost, timestamp_at_day(start), timestamp_at_day(end))
        for grp, cost, start, end in intervals
    ]
    schema = "grp string, cost double, valid_from timestamp_ntz, valid_to timestamp_ntz"
    dates_df = small_frame(
        spark, [(timestamp_at_day(day).date(),) for day in days], "as_of_date date"
    )
    return costs_as_of(small_frame(spark, rows, schema), dates_df).collect()


def test_history_handles_timestamp_ties_deletes_and_invalid_values(spark):
    changes = [
        (9, 0, timestamp_at_day(0.25), False, None, [2.0], "B"),
        (3, 0, timestamp_at_day(0.25), False, None, [7.0], "A"),
        (2, 0, timestamp_at_day(0.5), True, None, None, None),
        (1, 0, timestamp_at_day(2), False, None, [9.0], "A"),
        (4, 0, timestamp_at_day(5), False, None, [9.0], None),
        (5, 7, timestamp_at_day(1), True, None, None, None),
        (6, 8, timestamp_at_day(1), False, None, [3.0], ""),
    ]
    changes_df = small_frame(spark, changes[::-1] + changes, SCHEMAS["point_changes"])
    history_df = assignment_history(
        make_points_frame(spark, [[1.0], [8.0]], "AB"), changes_df, [[0], [10]]
    )
    assert sorted(history_df.collect(), key=lambda row: row[:4]) == [
        (0, "A", 0, 1.0, None, timestamp_at_day(0.25)),
        (0, "A", 1, 1.0, timestamp_at_day(2), timestamp_at_day(5)),
        (0, "B", 0, 4.0, timestamp_at_day(0.25), timestamp_at_day(0.5)),
        (1, "B", 1, 4.0, None, None),
        (8, "", 0, 9.0, timestamp_at_day(1), None),
    ]


def test_corrected_outlier_does_not_affect_later_costs(spark):
    rows = collect_costs_as_of(
        spark, [("A", 0.1, None, None), ("A", 1e30, 1, 2)], range(3)
    )
    assert [row.cost for row in sorted(rows)] == [0.1, 5e29, 0.1]


def test_costs_as_of_respects_validity_intervals(spark):
    rng = np.random.default_rng(0)
    bounds = np.sort(rng.integers(-20, 160, (400, 2)) / 2).tolist()
    intervals = [("AB"[i % 2], rng.random(), *pair) for i, pair in enumerate(bounds)]
    days = [day for day in range(64) if day % 5 != 1]
    expected = []
    for day in days:
        active_costs = {
            label: [
                cost
                for grp, cost, start, end in intervals
                if grp == label and start < day + 1 <= end
            ]
            for label in "AB"
        }
        phi = max(map(np.mean, active_costs.values()))
        expected += [
            (timestamp_at_day(day).date(), grp, len(c), np.mean(c), phi)
            for grp, c in active_costs.items()
        ]
    assert_same_rows(collect_costs_as_of(spark, intervals, days + days), expected)
