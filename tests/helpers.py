"""Helpers for building small test inputs and comparing results."""

import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np

from evenmeans.queries.catalog import QUERIES
from evenmeans.sources.small import small_frame

POINT_SCHEMA = "point_id bigint, features array<double>, grp string"


def make_points_frame(spark, positions, labels, partitions=None):
    """Build a points DataFrame with IDs starting at 0. Positions may be malformed."""
    vectors = positions.tolist() if isinstance(positions, np.ndarray) else positions
    labels = [None if label is None else str(label) for label in labels]
    df = small_frame(
        spark, zip(range(len(labels)), vectors, labels, strict=True), POINT_SCHEMA
    )
    return df.repartition(partitions) if partitions else df.coalesce(2)


def make_blobs(
    seed, n=600, dims=3, k=5, labels=("A", "B", "C"), shares=(0.8, 0.15, 0.05)
):
    """Generate positions and labels in `k` clusters, with per-group offsets and some duplicates."""
    rng = np.random.default_rng(seed)
    centers = rng.uniform(-20, 20, (k, dims))
    offsets = rng.normal(0, 2, (len(labels), dims))
    group_ids = rng.choice(len(labels), n, p=shares)
    positions = (
        centers[rng.integers(k, size=n)]
        + offsets[group_ids]
        + rng.normal(size=(n, dims))
    )
    positions[-n // 20 :] = positions[0]
    return positions, np.array(labels)[group_ids]


def collect_arrays(points):
    """Collect the positions and labels of a points DataFrame as NumPy arrays."""
    rows = points.select("features", "grp").collect()
    return np.array([row.features for row in rows]), np.array(
        [row.grp for row in rows], object
    )


def rows_to_matrix(rows, value_column="coord"):
    """Pivot rows into a `cluster_no` by `dim` matrix. Each cell must occur exactly once."""
    cells = {(row.cluster_no, row.dim): row[value_column] for row in rows}
    k, dims = (max(key[axis] for key in cells) + 1 for axis in (0, 1))
    assert len(rows) == len(cells) == k * dims
    return np.array(
        [[cells[cluster_no, dim] for dim in range(dims)] for cluster_no in range(k)]
    )


def _sort_key(row):
    non_floats = [
        (value is None, value) for value in row if not isinstance(value, float | None)
    ]
    return non_floats, [
        -math.inf if v is None else v for v in row if isinstance(v, float | None)
    ]


def assert_same_rows(actual, expected, rel=1e-9, absolute=1e-11):
    """Assert that rows are equal as multisets. Tolerances apply only to scalar floats."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, expected):
        for value, expected_value in zip(row, expected_row, strict=True):
            if isinstance(value, float) and expected_value is not None:
                assert math.isclose(
                    value, expected_value, rel_tol=rel, abs_tol=absolute
                ), (row, expected_row)
            else:
                assert value == expected_value, (row, expected_row)


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def run_queries_concurrently(spark, data_dir, query_names):
    """Return a completed future of (DataFrame, rows) for each query.

    Small queries finish sooner when run concurrently.
    """

    def run_query(name):
        df = QUERIES[name](spark, data_dir)
        return df, df.collect()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}
