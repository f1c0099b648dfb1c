"""Aggregate point moments by arbitrary keys, with one row per non-empty cell (key combination).

Each task pre-aggregates its points, so even a skewed cell shuffles one row per task. Aggregation
uses `Moments.of`, which, unlike `avg` and `var_pop`, retains precision far from the origin.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from evenmeans.functions.arrow import (
    factorize_keys,
    reduce_batches,
    to_matrix,
    to_vectors,
)
from evenmeans.functions.moments import Moments
from evenmeans.functions.nearest import create_search
from evenmeans.operators.blocks import Block, PointBlocks

_MOMENTS_SCHEMA = "weight double, mean array<double>, scatter double"


def _summarize_by_key(
    keys: pa.RecordBatch,
    points: np.ndarray,
    weights: np.ndarray | None = None,
    scatters: np.ndarray | None = None,
) -> pa.RecordBatch:
    first_indices, cell_ids = factorize_keys(keys, keys.column_names)
    moments = Moments.of(points, cell_ids, len(first_indices), weights, scatters)
    columns = [
        *keys.take(first_indices).columns,
        moments.weight,
        to_vectors(moments.mean),
        moments.scatter,
    ]
    return pa.record_batch(columns, [*keys.column_names, "weight", "mean", "scatter"])


def _moments_from_rows(rows: pa.RecordBatch | pa.Table, dims: int) -> Moments:
    means = to_matrix(rows["mean"], dims)
    return Moments(rows["weight"].to_numpy(), means, rows["scatter"].to_numpy())


def _pool_summaries(
    dims: int, summaries: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def merge_moments(batch: pa.RecordBatch) -> pa.RecordBatch:
        partials = _moments_from_rows(batch, dims)
        keys = batch.drop_columns(["weight", "mean", "scatter"])
        return _summarize_by_key(keys, partials.mean, partials.weight, partials.scatter)

    return reduce_batches(summaries, merge_moments)


def cell_moments(points: DataFrame, dims: int, *keys: str) -> DataFrame:
    """Compute the `weight`, `mean` and `scatter` of the features for each key combination."""

    def summarize(batch: pa.RecordBatch) -> pa.RecordBatch:
        return _summarize_by_key(batch.select(keys), to_matrix(batch["features"], dims))

    schema = ", ".join([*map(" ".join, points.select(*keys).dtypes), _MOMENTS_SCHEMA])
    return (
        points.select(*keys, "features")
        .mapInArrow(
            lambda batches: _pool_summaries(dims, map(summarize, batches)), schema
        )
        .repartition(*keys)
        .mapInArrow(partial(_pool_summaries, dims), schema)
    )


def collect_occupied_cells(
    blocks: PointBlocks, centers: np.ndarray, max_values: int
) -> tuple[np.ndarray, np.ndarray, Moments]:
    """Collect the cluster index, label index and moments of each non-empty cell in one pass.

    Labels are indexed in sorted order. Raises ValueError if the mean vectors contain more than
    `max_values` values in total.
    """
    search = create_search(centers)
    dims = centers.shape[1]

    def summarize(block: Block) -> pa.RecordBatch:
        clusters = pa.array(search.nearest(block.points), pa.int64())
        labels = pa.array(block.labels, pa.string()).take(block.label_codes)
        keys = pa.record_batch({"cluster_no": clusters, "grp": labels})
        return _summarize_by_key(keys, block.points, block.weights)

    schema = f"cluster_no bigint, grp string, {_MOMENTS_SCHEMA}"
    max_cells = max_values // dims
    partials = blocks.summarize(
        lambda partition: _pool_summaries(dims, map(summarize, partition)), schema
    )
    merged = partials.repartition("cluster_no", "grp").mapInArrow(
        partial(_pool_summaries, dims), schema
    )
    cells = merged.limit(max_cells + 1).toArrow()
    if cells.num_rows > max_cells:
        raise ValueError(
            f"more than {max_cells} pairs of cluster and label hold points"
        )
    group_ids = pc.rank(cells["grp"], tiebreaker="dense").to_numpy().astype(np.intp) - 1
    return cells["cluster_no"].to_numpy(), group_ids, _moments_from_rows(cells, dims)
