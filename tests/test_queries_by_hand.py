"""Test queries against hand-computed results on small tables.

All points lie on the first axis. The tables cover distance ties, missing groups, a third label,
empty clusters, and invalid rows that must be filtered out.
"""

from datetime import datetime
from decimal import Decimal
from math import nan, sqrt

import pyarrow.parquet as pq
import pytest

from evenmeans.sources.small import small_frame
from evenmeans.sources.tables import SCHEMAS
from tests.helpers import assert_same_rows, run_queries_concurrently


def on_axis(x, dims):
    return [float(x)] + [0.0] * (dims - 1)


POINTS = [
    (1, -1, "A"),
    (1, 1, "A"),
    (1, 3, "A"),
    (1, 5, "B"),
    (1, 11, "B"),
    (None, 10, "C"),
]
POINTS += [(2, 9, "A"), (1, 70, None), (1, nan, "B")]
PICKUPS = [(0, "A"), (0, "A"), (0, "A"), (4, "B"), (20, "C"), (7, None), (nan, "B")]
RESIDENTS = [
    (20, "F", "north"),
    (20, "F", "north"),
    (20, "F", "south"),
    (60, "M", "south"),
]
RESIDENTS += [(None, "M", "north"), (90, None, "north")]
EMBEDDINGS = [(0, 1), (100, 2), (200, 3), (300, 7), (4, 8), (50, None)]
LINES = {
    "line": ["0,A", "0,A", "", "0,A", "x,A", "4,B"],
    "solo": ["1,A", "3,A"],
    "stray": ["1,A"],
}
CENTER_SETS = [
    ("k100", "main", 7, [0, 10, 100]),
    ("sweep32", "sweep", 7, [0]),
    ("city4", "city", 2, [0, 8]),
    ("depots", "city", 2, [0, 8]),
    ("candidates", "city", 2, [18, 22, 4, 20, 50, 60]),
    ("stops", "city", 2, [0.002, 4.015]),
    ("scaled6", "scaled", 5, [0]),
]
NOON = datetime(2024, 1, 1, 12)

TABLES = {
    "points": [
        (i, district, on_axis(x, 7), grp) for i, (district, x, grp) in enumerate(POINTS)
    ],
    "pickups": [(i, NOON, NOON, x, 0.0, 1, grp) for i, (x, grp) in enumerate(PICKUPS)],
    "residents": [
        (i, age, 12, 40.0, Decimal(900), 5.0, *labels)
        for i, (age, *labels) in enumerate(RESIDENTS)
    ],
    "embeddings": [
        (i, on_axis(x, 64), label) for i, (x, label) in enumerate(EMBEDDINGS)
    ],
    "point_lines": [
        (10 * dataset_idx + line_idx, name, "a.txt", line)
        for dataset_idx, (name, lines) in enumerate(LINES.items())
        for line_idx, line in enumerate(lines)
    ],
    "datasets": [("line", 1, 2, 1, 1), ("solo", 1, 1, 1, 0), ("vacant", 1, 1, 1, 1)],
    "start_centers": [
        (name, i, kind, on_axis(x, dims))
        for name, kind, dims, centers in CENTER_SETS
        for i, x in enumerate(centers)
    ],
}


def single_center_costs(center):
    """Return the A, B, overall and maximum group costs for a single center.

    A has mean 3 and variance 14, B has mean 8 and variance 9, and C lies at 10.
    """
    a = 14 + (center - 3) ** 2
    b = 9 + (center - 8) ** 2
    c = (center - 10) ** 2
    return a, b, (4 * a + 2 * b + c) / 7, max(a, b, c)


def tradeoff(step):
    """Return the expected tradeoff curve row for the given step.

    The first cluster has 3/4 of A and half of B, with group means 4 apart. The second has the
    rest, with group means 2 apart.
    """
    gamma = step / 64
    offset_0 = 4 * (1 - gamma) / (1 + gamma / 2)
    offset_1 = 2 * (1 - gamma) / (1 - gamma / 2)
    cost_b = ((4 - offset_0) ** 2 + (2 - offset_1) ** 2) / 2
    return step, gamma, 2 + (3 * offset_0**2 + offset_1**2) / 4, cost_b


def held_out(fold, method, center):
    def mean_cost(label):
        group_costs = [
            (x - center) ** 2 for _, x, grp in POINTS[fold:7:5] if grp == label
        ]
        return sum(group_costs) / len(group_costs) if group_costs else None

    return fold, method, len(POINTS[fold:7:5]), mean_cost("A"), mean_cost("B")


# Bisection either finds the gamma that equalizes the costs or stops at the nearest odd multiple of
# 1/1024. Training-set values per held-out fold: (mean of A, mean of B, 1024 * gamma).
FAIR_FOLDS = [(13 / 3, 8, 609), (1, 8, 459), (3, 8, 709), (3, 11, 624), (3, 5, 1023)]
EMBEDDING_CENTER = 4 * 341 / (683 / 4 + 341)

EXPECTED = {
    "compare_all_datasets": [
        ("line", 4, 3, 1, 9.0, 4.0),
        ("solo", 2, 2, 0, 2.0, 2.0),
        ("vacant", 0, 0, 0, None, None),
    ],
    "compare_on_embeddings": [
        ("standard", "A", 4, 1.0),
        ("standard", "B", 1, 4.0),
        ("fair", "A", 4, EMBEDDING_CENTER**2 / 4),
        ("fair", "B", 1, (4 - EMBEDDING_CENTER) ** 2),
    ],
    "cluster_migration": [
        ("A", 0, 0, 3, 1.0, 4.0),
        ("B", 0, 0, 1, 9.0, 4.0),
        ("C", 1, 1, 1, 0.0, 144.0),
    ],
    "feature_profile": [
        ("A", 0, 4, 3.0, sqrt(14), -1.0, 9.0),
        ("B", 0, 2, 8.0, 3.0, 5.0, 11.0),
        ("C", 0, 1, 10.0, 0.0, 10.0, 10.0),
        *(
            (grp, dim, n, *[0.0] * 4)
            for grp, n in zip("ABC", (4, 2, 1))
            for dim in range(1, 7)
        ),
    ],
    "standardized_fair_kmeans": [
        (0, 0, 1 / sqrt(3), 40.0),
        *(
            (0, dim, 0.0, value)
            for dim, value in enumerate([12.0, 40.0, 900.0, 5.0], start=1)
        ),
    ],
    "k_sweep": [
        ("sweep32", "standard", 1, *single_center_costs(38 / 7)),
        ("sweep32", "fair", 1, *single_center_costs(8 - 5 * 615 / 1024)),
    ],
    "price_of_fairness": [
        ("standard", 1.0, 9.0, 2.4, 1.0),
        ("fair", 4.0, 4.0, 32.0, 32 / 2.4),
        ("a_only", 0.0, 16.0, 32.0, 32 / 2.4),
        ("b_only", 16.0, 0.0, 38.4, 16.0),
    ],
    "cross_validated_costs": [
        *(
            held_out(i, "standard", x)
            for i, x in enumerate([5.8, 5.6, 35 / 6, 5.5, 4.5])
        ),
        *(
            held_out(i, "fair", b + (a - b) * g / 1024)
            for i, (a, b, g) in enumerate(FAIR_FOLDS)
        ),
    ],
    "fair_kmeans_convergence": [(1, 0.5, 2.0, 4.0, 4.0), (2, 0.5, 0.0, 4.0, 4.0)],
    "fairness_tradeoff_curve": [tradeoff(step) for step in range(1, 64)],
    "district_fairness_audit": [
        (1, 3, 2, 11 / 3, 13.0, 28 / 3, sqrt(64 / 9 + 144)),
        (2, 1, 0, 1.0, None, None, None),
    ],
    "subgroup_costs": [
        ("both", "F", "north", 2, 1 / 3, 3.0),
        ("both", "F", "south", 1, 1 / 3, 3.0),
        ("both", "M", "south", 1, 3.0, 3.0),
        ("sex", "F", "*", 3, 1 / 3, 3.0),
        ("sex", "M", "*", 1, 3.0, 3.0),
        ("community", "*", "north", 2, 1 / 3, 5 / 3),
        ("community", "*", "south", 2, 5 / 3, 5 / 3),
        ("all", "*", "*", 4, 1.0, 1.0),
    ],
    "worst_served_points": [
        ("A", 1, 2, 0, 3.0, 9 / 12),
        ("A", 2, 0, 0, 1.0, 1 / 12),
        ("A", 3, 1, 0, 1.0, 1 / 12),
        ("A", 4, 6, 1, 1.0, 1 / 12),
        ("B", 1, 3, 0, 5.0, 25 / 26),
        ("B", 2, 4, 1, 1.0, 1 / 26),
        ("C", 1, 5, 1, 0.0, None),
    ],
    "coverage_by_radius": [
        (
            grp,
            radius_milli,
            n,
            n * (radius_milli >= dist_milli),
            float(radius_milli >= dist_milli),
        )
        for grp, n, dist_milli in [("A", 3, 2), ("B", 1, 15), ("C", 1, 15_985)]
        for radius_milli in (1, 2, 5, 10, 20)
    ],
    "cluster_representatives": [
        (0, "A", 3, 3 / 4, 0, 1.0),
        (0, "B", 1, 1 / 4, 3, 5.0),
        (1, "A", 1, 1 / 3, 6, 1.0),
        (1, "B", 1, 1 / 3, 4, 1.0),
        (1, "C", 1, 1 / 3, 5, 0.0),
    ],
    "center_removal_impact": [
        *[(0, "A", 3, 63.0, 63.0), (0, "B", 1, 13.0, 63.0), (0, "C", 0, 0.0, 63.0)],
        *[
            (1, "A", 1, 23.0, 100.0),
            (1, "B", 1, 73.0, 100.0),
            (1, "C", 1, 100.0, 100.0),
        ],
        *[(2, "A", 0, 3.0, 13.0), (2, "B", 0, 13.0, 13.0), (2, "C", 0, 0.0, 13.0)],
    ],
    "greedy_added_centers": [
        (1, 0, 16.0, 0.0, 16.0),
        (2, 2, 4.0, 0.0, 0.0),
        (3, 3, 0.0, 0.0, 0.0),
        (4, 1, 0.0, 0.0, 0.0),
        (5, 4, 0.0, 0.0, 0.0),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("by-hand")
    for name, rows in TABLES.items():
        table = small_frame(spark, rows, SCHEMAS[name]).toArrow()
        pq.write_table(table, tables_dir / f"{name}.parquet")
    return run_queries_concurrently(spark, str(tables_dir), EXPECTED)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_result(results, name):
    _, rows = results[name].result()
    assert_same_rows(rows, EXPECTED[name])
