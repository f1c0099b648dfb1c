"""Conversions between cluster center matrices and DataFrames.

In memory, a set of centers is a K x D matrix indexed by cluster number. It is stored as a table
with columns `cluster_no` and `center`.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from evenmeans.sources.small import collect_small, small_frame

# Centers are sent to every executor, so each set is limited to this many values (64 MB).
MAX_CENTER_VALUES = 8_000_000

CentersLike = np.ndarray | Sequence[Sequence[float]] | DataFrame


def as_centers(centers: CentersLike) -> np.ndarray:
    """Convert an array, nested lists or a `cluster_no`/`center` DataFrame to a validated matrix."""
    if isinstance(centers, DataFrame):
        return _centers_from_rows(
            collect_small(centers.select("cluster_no", "center"), "centers")
        )
    matrix = np.array(centers, dtype=np.float64)
    if matrix.ndim != 2 or matrix.size == 0 or not np.isfinite(matrix).all():
        raise ValueError("centers must be one or more finite vectors of the same width")
    if matrix.size > MAX_CENTER_VALUES:
        raise ValueError(
            f"a set of centers may hold at most {MAX_CENTER_VALUES} numbers"
        )
    return matrix


def as_center_sets(df: DataFrame, name: str = "center_set") -> dict[str, np.ndarray]:
    """Collect one center matrix per value of the `name` column, sorted by that value."""
    rows_by_set: dict[str, list[Row]] = {}
    for row in collect_small(df.select(name, "cluster_no", "center"), "centers"):
        rows_by_set.setdefault(row[name], []).append(row)
    return {key: _centers_from_rows(rows_by_set[key]) for key in sorted(rows_by_set)}


def _centers_from_rows(rows: list[Row]) -> np.ndarray:
    rows = sorted(rows, key=lambda row: row.cluster_no)
    if [row.cluster_no for row in rows] != list(range(len(rows))):
        raise ValueError("centers must be numbered 0, 1, 2, ... once each")
    return as_centers([row.center for row in rows])


def centers_frame(spark: SparkSession, centers: np.ndarray) -> DataFrame:
    """Return one row per center: `cluster_no`, `center`."""
    return small_frame(
        spark, enumerate(centers.tolist()), "cluster_no int, center array<double>"
    )


def coordinates_frame(spark: SparkSession, centers: np.ndarray) -> DataFrame:
    """Return one row per center and dimension: `cluster_no`, `dim`, `coord`."""
    coordinates = F.posexplode("center").alias("dim", "coord")
    return centers_frame(spark, centers).select("cluster_no", coordinates)
