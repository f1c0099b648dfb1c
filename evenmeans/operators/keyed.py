"""Fit a small fair k-means model for each value of a high-cardinality key, such as district.

Small keys are shuffled once, and each task fits many of them together. Keys too large for a single
task stay distributed: their centers are joined to their points, and per-task moments are merged in
every iteration. Both paths use the same arithmetic and neither collects results to the driver.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evenmeans.functions import placement
from evenmeans.functions.arrow import (
    factorize_keys,
    reduce_batches,
    to_matrix,
    to_vectors,
)
from evenmeans.functions.moments import Moments, safe_divide
from evenmeans.functions.nearest import squared_distances
from evenmeans.functions.vectors import squared_distance
from evenmeans.operators.cells import cell_moments
from evenmeans.operators.joins import SummaryJoin
from evenmeans.operators.lloyd import pool_rows
from evenmeans.operators.points import GROUPS
from evenmeans.operators.stats import group_slot
from evenmeans.sources.folders import checkpoint

# Maximum number of points a key can have and still be fitted within a single task.
MAX_TASK_POINTS = 200_000
# One slot for each of the two balanced groups, plus one for all other labels.
_NUM_GROUP_SLOTS = 3


def fair_kmeans_per_key(
    points: DataFrame,
    key: str,
    dims: int,
    k: int,
    iterations: int,
    *,
    order: str = "point_id",
    groups: Sequence[str] = GROUPS,
    max_task_points: int = MAX_TASK_POINTS,
) -> DataFrame:
    """Fit one model per non-null key, initialized from its first `k` distinct positions by `order`.

    Returns one row per key: `n`, `centers` (fewer than `k` if there are too few distinct positions)
    and the mean group costs `cost_a` and `cost_b`, which are null for a missing group.
    """
    rows = points.where(F.col(key).isNotNull()).select(
        F.col(key).alias("key"),
        F.col(order).alias("order"),
        "features",
        group_slot(groups).alias("slot"),
    )
    key_counts = rows.groupBy("key").agg(F.count("*").alias("n"))
    large_keys = checkpoint(key_counts.where(F.col("n") > max_task_points))
    if large_keys.isEmpty():
        return _fit_within_tasks(rows, dims, k, iterations).withColumnRenamed(
            "key", key
        )

    summary_join = SummaryJoin(
        large_keys, "key", summary_bytes=64 + k * (8 * dims + 24)
    )
    small_key_rows = summary_join.join(rows, large_keys, "left_anti")
    large_key_rows = summary_join.join(rows, large_keys, "left_semi")
    small_key_models = _fit_within_tasks(small_key_rows, dims, k, iterations)
    large_key_models = _fit_across_tasks(
        large_key_rows, summary_join, dims, k, iterations
    )
    return small_key_models.unionByName(large_key_models).withColumnRenamed("key", key)


def _centers_to_lists(centers: np.ndarray) -> pa.ListArray:
    """Convert a (key, cluster, dim) array of centers to Arrow lists, dropping infinite padding."""
    valid_mask = np.isfinite(centers[..., 0])
    offsets = np.concatenate([[0], valid_mask.sum(axis=1).cumsum()]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, to_vectors(centers[valid_mask]))


def _fit_within_tasks(rows: DataFrame, dims: int, k: int, iterations: int) -> DataFrame:
    def fit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_key(batches):
            yield _fit_keys(batch, dims, k, iterations)

    schema = (
        f"key {rows.schema['key'].dataType.simpleString()}, n bigint, "
        "centers array<array<double>>, cost_a double, cost_b double"
    )
    sorted_rows = rows.repartition("key").sortWithinPartitions("key", "order")
    return sorted_rows.drop("order").mapInArrow(fit_partition, schema)


def _rebatch_by_key(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch key-sorted input so that no key spans multiple batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        last_key_start = pc.index(batch["key"], batch["key"][-1]).as_py()
        if last_key_start > 0 or (
            buffered and buffered[-1]["key"][-1] != batch["key"][0]
        ):
            yield pa.concat_batches([*buffered, batch[:last_key_start]])
            buffered = []
        buffered.append(batch[last_key_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def _iter_distinct_position_rows(
    points: np.ndarray, key_ids: np.ndarray, k: int
) -> Iterator[np.ndarray]:
    """Yield the row indices of each key's first distinct position, then its second, up to `k`."""
    remaining = np.arange(len(points))
    last_selected = np.zeros(key_ids.max() + 1, np.intp)
    for _ in range(k):
        unique_keys, first_indices = np.unique(key_ids[remaining], return_index=True)
        last_selected[unique_keys] = remaining[first_indices]
        yield remaining[first_indices]
        remaining = remaining[
            (points[remaining] != points[last_selected[key_ids[remaining]]]).any(axis=1)
        ]


def _fit_keys(
    batch: pa.RecordBatch, dims: int, k: int, iterations: int
) -> pa.RecordBatch:
    keys = batch["key"].dictionary_encode()
    key_ids = keys.indices.to_numpy().astype(np.intp)
    n_keys = len(keys.dictionary)
    points = np.asfortranarray(to_matrix(batch["features"], dims))
    slots = batch["slot"].to_numpy()

    centers = np.full((n_keys, k, dims), np.inf)
    for cluster_no, row_indices in enumerate(
        _iter_distinct_position_rows(points, key_ids, k)
    ):
        centers[key_ids[row_indices], cluster_no] = points[row_indices]

    def compute_costs(key_centers: np.ndarray) -> np.ndarray:
        costs = [squared_distances(points, key_centers[key_ids, i]) for i in range(k)]
        return np.stack(costs, axis=1)

    for _ in range(iterations):
        cell_ids = (
            key_ids * k + compute_costs(centers).argmin(axis=1)
        ) * _NUM_GROUP_SLOTS + slots
        moments = Moments.of(points, cell_ids, n_keys * k * _NUM_GROUP_SLOTS).reshape(
            n_keys, k, _NUM_GROUP_SLOTS
        )
        centers = placement.fair(moments, centers).centers

    group_cell_ids = key_ids * _NUM_GROUP_SLOTS + slots
    costs = compute_costs(centers).min(axis=1)
    counts = np.bincount(group_cell_ids, None, n_keys * _NUM_GROUP_SLOTS).reshape(
        n_keys, _NUM_GROUP_SLOTS
    )
    mean_costs = safe_divide(
        np.bincount(group_cell_ids, costs, counts.size).reshape(counts.shape), counts
    )
    return pa.record_batch(
        {
            "key": keys.dictionary,
            "n": counts.sum(axis=1),
            "centers": _centers_to_lists(centers),
            "cost_a": pa.array(mean_costs[:, 0], mask=counts[:, 0] == 0),
            "cost_b": pa.array(mean_costs[:, 1], mask=counts[:, 1] == 0),
        }
    )


def _fit_across_tasks(
    rows: DataFrame, summary_join: SummaryJoin, dims: int, k: int, iterations: int
) -> DataFrame:
    # Only data changes between iterations, not the expressions, so Spark compiles them once.
    costs = F.array(
        *(squared_distance("features", f"get(centers, {i})", dims) for i in range(k))
    )
    cluster_no = F.array_position("costs", F.array_min("costs")) - 1
    mean_costs = [
        F.avg(F.when(F.col("slot") == slot, F.array_min("costs"))).alias(name)
        for slot, name in enumerate(("cost_a", "cost_b"))
    ]

    rows = summary_join.arrange(rows).persist()
    try:
        models = checkpoint(_first_positions_per_key(rows, dims, k))
        for _ in range(iterations):
            assigned = summary_join.join(rows, models).withColumn("costs", costs)
            assigned = assigned.withColumn(
                "cell", cluster_no * _NUM_GROUP_SLOTS + F.col("slot")
            )
            moments = cell_moments(assigned, dims, "key", "cell")
            models = checkpoint(_update_centers(models, moments, dims, k))
        scores = (
            summary_join.join(rows, models)
            .withColumn("costs", costs)
            .groupBy("key")
            .agg(F.count("*").alias("n"), *mean_costs)
        )
        return checkpoint(scores.join(models, "key"))
    finally:
        rows.unpersist()


def _first_positions_per_key(rows: DataFrame, dims: int, k: int) -> DataFrame:
    """Return each key's first `k` distinct positions by merging the first `k` from each task."""

    def select_first_k(batch: pa.RecordBatch) -> pa.RecordBatch:
        batch = batch.sort_by("order")
        points, (_, key_ids) = to_matrix(batch["features"], dims), factorize_keys(
            batch, ["key"]
        )
        return batch.take(
            np.concatenate(list(_iter_distinct_position_rows(points, key_ids, k)))
        )

    rows = rows.select("key", "order", "features")
    candidates = rows.mapInArrow(
        lambda batches: reduce_batches(batches, select_first_k), rows.schema
    )
    deduplicated = candidates.groupBy("key", "features").agg(
        F.min("order").alias("order")
    )
    rank = F.row_number().over(Window.partitionBy("key").orderBy("order"))
    first_k = deduplicated.withColumn("place", rank).where(F.col("place") <= k)
    sorted_positions = F.sort_array(F.collect_list(F.struct("place", "features")))
    return first_k.groupBy("key").agg(sorted_positions["features"].alias("centers"))


def _update_centers(
    models: DataFrame, moments: DataFrame, dims: int, k: int
) -> DataFrame:
    """Apply the fair update to each key's `centers` using its moments (at most 3 * `k` rows)."""

    def update_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_keys = batch.num_rows
            centers = np.full((n_keys, k, dims), np.inf)
            valid_mask = (
                np.arange(k) < batch["centers"].value_lengths().to_numpy()[:, None]
            )
            centers[valid_mask] = to_matrix(batch["centers"].flatten(), dims)
            cells = pa.RecordBatch.from_struct_array(batch["cells"].flatten())
            cell_offsets = pc.multiply(
                batch["cells"].value_parent_indices(), k * _NUM_GROUP_SLOTS
            )
            cells = cells.set_column(0, "cell", pc.add(cell_offsets, cells["cell"]))
            merged = pool_rows(cells, n_keys * k * _NUM_GROUP_SLOTS, dims).reshape(
                n_keys, k, _NUM_GROUP_SLOTS
            )
            new_centers = _centers_to_lists(placement.fair(merged, centers).centers)
            yield pa.record_batch({"key": batch["key"], "centers": new_centers})

    cells_expr = F.collect_list(F.struct("cell", "weight", "mean", "scatter")).alias(
        "cells"
    )
    schema = f"key {models.schema['key'].dataType.simpleString()}, centers array<array<double>>"
    return models.join(moments.groupBy("key").agg(cells_expr), "key").mapInArrow(
        update_partition, schema
    )
