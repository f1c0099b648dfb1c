"""Incrementally maintain stored results as points are inserted, updated and deleted.

A change record has `change_id`, `point_id`, `changed_at`, `is_removal` and the point's new values.
Only the latest change per point takes effect. Each table tracks the changes it has applied, so
merges are idempotent: duplicate and stale out-of-order changes are ignored. The amount of data a
merge writes is proportional to its number of changes, for any batch size. Only `compact` rewrites
stored data.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evenmeans.functions.vectors import sql_array
from evenmeans.operators.assign import assign_nearest
from evenmeans.operators.points import keep_valid
from evenmeans.sources.centers import CentersLike, as_centers
from evenmeans.sources.folders import checkpoint
from evenmeans.sources.snapshots import SnapshotStore
from evenmeans.sources.tables import SCHEMAS

log = logging.getLogger(__name__)

_CHANGES_SCHEMA = SCHEMAS["point_changes"]
_VERSION = ("changed_at", "change_id")
_CELL = ("cluster_no", "grp", "dim")

# Absolute and relative error tolerances for a sum of squares after subtracting removed points.
ALLOWED_ABSOLUTE_ERROR = 1e-7
ALLOWED_RELATIVE_ERROR = 1e-10
# Assumed relative rounding error of a sum of squares.
ROUNDING_ERROR = 1e-14


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each point, by `changed_at` and then `change_id`."""
    latest = F.max_by(F.struct(*changes.columns), F.struct(*_VERSION))
    return changes.groupBy("point_id").agg(latest.alias("last")).select("last.*")


@contextmanager
def _pending_changes(changes: DataFrame, applied: DataFrame) -> Iterator[DataFrame]:
    """Cache and yield each point's latest change, if it is newer than those already applied."""
    version = F.struct(*_VERSION)
    latest = get_latest_changes(changes)
    applied_versions = applied.select(
        F.col("point_id").alias("known_id"), version.alias("known")
    )
    is_superseded = (F.col("point_id") == F.col("known_id")) & (
        version <= F.col("known")
    )
    pending = latest.join(applied_versions, is_superseded, "left_anti").persist()
    try:
        yield pending
    finally:
        pending.unpersist()


def _replace(rows: DataFrame, changes: DataFrame, replacements: DataFrame) -> DataFrame:
    """Drop the rows whose `point_id` appears in `changes`, then append `replacements`."""
    unchanged = rows.join(changes.select("point_id"), "point_id", "left_anti")
    return unchanged.unionByName(replacements.select(*rows.columns))


def _filter_upserts(changes: DataFrame) -> DataFrame:
    return changes.where(~F.col("is_removal"))


def _assign_valid(points: DataFrame, centers: np.ndarray) -> DataFrame:
    return assign_nearest(keep_valid(points, centers.shape[1]), centers)


class AssignmentTable:
    """Merge-on-read table of each valid point's nearest center, stored under `root`.

    Each merge appends one row per changed point to `updates`: either its new assignment or a
    tombstone (null `cluster_no`). A point's latest update overrides its entry in `rows`.
    """

    SCHEMA = (
        "point_id bigint, district_id bigint, grp string, cluster_no int, dist double"
    )
    _COLUMNS = ("point_id", "district_id", "grp", "cluster_no", "dist")

    def __init__(self, spark: SparkSession, root: str):
        version_schema = "changed_at timestamp_ntz, change_id bigint"
        schemas = {
            "rows": self.SCHEMA,
            "updates": f"{self.SCHEMA}, {version_schema}",
            "compacted": f"point_id bigint, {version_schema}",
        }
        self._store = SnapshotStore(spark, root, schemas)

    def build(self, points: DataFrame, centers: CentersLike) -> None:
        """Rebuild the table from scratch by assigning all valid points."""
        centers = as_centers(centers)
        self._store.rewrite(
            centers, rows=_assign_valid(points, centers).select(*self._COLUMNS)
        )

    def apply(self, changes: DataFrame) -> int:
        """Merge inserts, updates and deletes, and return the number of points with a new change."""
        centers, tables = self._store.read()
        with _pending_changes(changes, self._versions(tables)) as pending:
            if num_changes := pending.count():
                assigned = _assign_valid(_filter_upserts(pending), centers).select(
                    *self._COLUMNS
                )
                updates = pending.select("point_id", *_VERSION).join(
                    assigned, "point_id", "left"
                )
                self._store.append(centers, updates=updates)
        return num_changes

    def read(self) -> DataFrame:
        """Return the current assignments (see `SCHEMA`) without running a nearest-center search."""
        return self._current(self._store.read()[1])

    def compact(self) -> None:
        """Merge all updates into `rows`, so any Parquet reader can read it as the full table."""
        centers, tables = self._store.read()
        versions = get_latest_changes(self._versions(tables))
        self._store.rewrite(centers, rows=self._current(tables), compacted=versions)

    @staticmethod
    def _current(tables: dict[str, DataFrame]) -> DataFrame:
        upserts = get_latest_changes(tables["updates"]).where(
            F.col("cluster_no").isNotNull()
        )
        return _replace(tables["rows"], tables["updates"], upserts)

    @staticmethod
    def _versions(tables: dict[str, DataFrame]) -> DataFrame:
        return tables["compacted"].unionByName(
            tables["updates"].select("point_id", *_VERSION)
        )


class StatisticsTable:
    """Count `n`, mean `mu` and sum of squared deviations `delta` per cluster, label and `dim`."""

    SCHEMA = "cluster_no int, grp string, dim int, n bigint, mu double, delta double"

    def __init__(self, spark: SparkSession, root: str):
        self._store = SnapshotStore(
            spark, root, {"rows": self.SCHEMA, "applied": _CHANGES_SCHEMA}
        )

    def build(self, points: DataFrame, centers: CentersLike) -> None:
        """Rebuild the table from scratch by aggregating all valid points."""
        centers = as_centers(centers)
        assigned = _assign_valid(_with_sign(points, 1), centers)
        self._store.rewrite(
            centers, rows=_compute_signed_statistics(assigned, centers.shape[1])
        )

    def apply(self, points: DataFrame, changes: DataFrame) -> int:
        """Update the statistics by retracting changed points' old values and adding the new ones.

        `points` must be the table passed to `build`. It is scanned for old values, but only changed
        points are assigned. The exception is when retraction would cause catastrophic cancellation:
        the affected cluster and label alone is then recomputed from its points. Returns the number
        of points with a new change.
        """
        centers, tables = self._store.read()
        applied = tables["applied"]
        with _pending_changes(changes.select(*applied.columns), applied) as pending:
            if not (num_changes := pending.count()):
                return 0
            base_points = points.select("point_id", "features", "grp")
            previous = _replace(
                base_points, applied, _filter_upserts(get_latest_changes(applied))
            )
            retracted = previous.join(
                pending.select("point_id"), "point_id", "left_semi"
            )
            signed = _with_sign(retracted, -1).unionByName(
                _with_sign(_filter_upserts(pending), 1)
            )
            diff = _compute_signed_statistics(
                _assign_valid(signed, centers), centers.shape[1]
            )
            rows = checkpoint(_merge_statistics(tables["rows"].unionByName(diff)))
            rows = _recompute_imprecise_rows(
                rows, _replace(previous, pending, _filter_upserts(pending)), centers
            )
            self._store.append(centers, replace=["rows"], rows=rows, applied=pending)
        return num_changes

    def read(self) -> DataFrame:
        """Return the current statistics (see `SCHEMA`)."""
        return self._store.read()[1]["rows"]

    def compact(self) -> None:
        """Deduplicate the applied changes, keeping only the latest for each point."""
        centers, tables = self._store.read()
        self._store.rewrite(
            centers, rows=tables["rows"], applied=get_latest_changes(tables["applied"])
        )


def _recompute_imprecise_rows(
    rows: DataFrame, points: DataFrame, centers: np.ndarray
) -> DataFrame:
    """Recompute the `imprecise` rows from the points with their label. Other rows are unchanged."""
    imprecise_keys = rows.where("imprecise").select(*_CELL)
    precise_rows = rows.where("NOT imprecise").drop("imprecise")
    if not (count := imprecise_keys.count()):
        return precise_rows
    log.warning(
        "Removed points dwarf the rest in %d statistics, which are summed anew", count
    )
    affected = points.join(imprecise_keys.select("grp").distinct(), "grp", "left_semi")
    recomputed = _compute_signed_statistics(
        _assign_valid(_with_sign(affected, 1), centers), centers.shape[1]
    )
    return precise_rows.unionByName(
        recomputed.join(imprecise_keys, list(_CELL), "left_semi")
    )


def _with_sign(points: DataFrame, sign: int) -> DataFrame:
    return points.select("features", "grp", F.lit(sign).alias("sign"))


def _compute_signed_statistics(assigned: DataFrame, dims: int) -> DataFrame:
    """Aggregate points into `StatisticsTable.SCHEMA` rows, separately for each sign.

    Retracted points produce negative counts and sums of squares.
    """
    per_dim = sql_array(
        f"struct({dim} AS dim, avg(features[{dim}]) AS mu, var_pop(features[{dim}]) AS variance)"
        for dim in range(dims)
    )
    return (
        assigned.groupBy("cluster_no", "grp", "sign")
        .agg((F.count("*") * F.col("sign")).alias("n"), per_dim.alias("per_dim"))
        .select("*", F.inline("per_dim"))
        .select(*_CELL, "n", "mu", (F.col("n") * F.col("variance")).alias("delta"))
    )


def _merge_statistics(parts: DataFrame) -> DataFrame:
    """Merge the stored, retracted and added aggregates for each cluster, label and dimension.

    Rows that lose too much precision to floating-point cancellation are flagged as `imprecise`.
    """
    window = Window.partitionBy(*_CELL)
    n = F.col("n")
    mu = F.col("mu")
    pooled = parts.withColumn(
        "pooled", F.try_divide(F.sum(n * mu).over(window), F.sum(n).over(window))
    )
    sum_squares = F.col("delta") + n * F.pow(mu - F.col("pooled"), 2)
    delta = F.when(F.sum(n) > 1, F.greatest(F.sum(sum_squares), F.lit(0.0))).otherwise(
        0.0
    )
    error = ROUNDING_ERROR * F.sum(F.abs(sum_squares))
    merged = pooled.groupBy(*_CELL).agg(
        F.sum(n).alias("n"),
        F.first("pooled").alias("mu"),
        delta.alias("delta"),
        (error > ALLOWED_ABSOLUTE_ERROR + ALLOWED_RELATIVE_ERROR * delta).alias(
            "imprecise"
        ),
    )
    return merged.where(n > 0)
