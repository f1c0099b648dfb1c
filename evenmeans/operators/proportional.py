"""Assign points to fixed centers so that every cluster reflects the overall group proportions.

Points are aggregated into cells, and the minimum-cost plan for the cells yields a dual price for
each group and center. A pass then splits each cell by its points' cheapest center at those prices.
The same pass gives a lower bound on the assignment cost, which is used to test for convergence.
"""

import logging
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenmeans.functions.arrow import to_matrix
from evenmeans.functions.nearest import TILE_ENTRIES, squared_distances
from evenmeans.functions.quotas import plan_quotas
from evenmeans.functions.vectors import (
    aggregate_per_dimension,
    scatter,
    squared_distance,
)
from evenmeans.operators.points import GROUPS, filter_group
from evenmeans.sources.centers import (
    MAX_CENTER_VALUES,
    CentersLike,
    as_centers,
    centers_frame,
)
from evenmeans.sources.folders import checkpoint
from evenmeans.sources.small import collect_small, small_frame

log = logging.getLogger(__name__)

# Cells shared by several centers are salted into buckets of about this size for row numbering.
LOT_POINTS = 1_000_000


class _Cells(NamedTuple):
    """The cells after a split. Each key is K * parent cell index + cheapest center index."""

    prices: np.ndarray
    keys: np.ndarray


def proportional_assignment(
    points: DataFrame,
    centers: CentersLike,
    id_column: str = "point_id",
    *,
    ratio: float = 0.8,
    tolerance: float = 0.01,
    groups: Sequence[str] = GROUPS,
) -> DataFrame:
    """Assign the two groups' points to centers, returning the id, `grp`, `cluster_no` and `dist`.

    In every cluster, each group has at least `ratio` times its overall share, minus at most one
    point. The total squared distance is guaranteed to be within `tolerance` of the optimal
    fractional assignment under this constraint. Clusters may be empty, and points with identical
    coordinates may be assigned to different clusters.

    Rows with the same id must be exact duplicates, and are deduplicated. Refinement passes do not
    shuffle points, and collect only cell aggregates. Exceeding 8 million / max(K, D) cells raises
    an error; a larger tolerance needs fewer cells.
    """
    if not 0 <= ratio < 1 or tolerance < 1e-5:
        raise ValueError(
            "ratio must lie in [0, 1), and tolerance must be at least 1e-5"
        )
    spark = points.sparkSession
    centers = as_centers(centers)
    # Merging two clusters preserves the constraint, so it is safe to deduplicate the centers.
    center_ids = np.sort(np.unique(centers, axis=0, return_index=True)[1])
    slot = (F.col("grp") == groups[1]).cast("int").alias("slot")
    df = filter_group(points, *groups).select(
        F.col(id_column).alias("id"), "grp", "features"
    )
    df = checkpoint(df.distinct().select("*", slot))

    splits, quotas = _refine_cells(df, centers[center_ids], ratio, tolerance)
    if splits:
        cell_key = _cell_key(centers[center_ids], splits[:-1], splits[-1].prices)
        assigned = _assign_by_quota(
            checkpoint(df.withColumn("key", cell_key)),
            splits[-1].keys,
            quotas,
            center_ids,
        )
    else:
        assigned = df.withColumn("cluster_no", F.lit(0))
    dist = F.sqrt(squared_distance("features", "center", centers.shape[1]))
    joined = assigned.join(F.broadcast(centers_frame(spark, centers)), "cluster_no")
    return joined.select(
        F.col("id").alias(id_column), "grp", "cluster_no", dist.alias("dist")
    )


def _cell_key(
    centers: np.ndarray, splits: Sequence[_Cells], prices: np.ndarray
) -> Column:
    """Return each point's cell key after applying `splits` and one more split at `prices`."""
    splits, tile_size = tuple(splits), max(1, TILE_ENTRIES // len(centers))

    def compute_keys(vectors: np.ndarray, slots: np.ndarray) -> np.ndarray:
        costs, cells = squared_distances(vectors[:, None], centers), slots.astype(
            np.int64
        )

        def split_cells(cells: np.ndarray, split_prices: np.ndarray) -> np.ndarray:
            return cells * len(centers) + (costs + split_prices[slots]).argmin(axis=1)

        for split in splits:
            cells = np.searchsorted(split.keys, split_cells(cells, split.prices))
        return split_cells(cells, prices)

    @F.arrow_udf("bigint")
    def cell_key(features: pa.Array, slot: pa.Array) -> pa.Array:
        matrix = to_matrix(features, centers.shape[1])
        slots = slot.to_numpy()
        tiles = (
            slice(start, start + tile_size) for start in range(0, len(slots), tile_size)
        )
        return pa.array(
            np.concatenate([compute_keys(matrix[tile], slots[tile]) for tile in tiles])
        )

    return cell_key("features", "slot")


def _refine_cells(
    points: DataFrame, centers: np.ndarray, ratio: float, tolerance: float
) -> tuple[list[_Cells], np.ndarray | None]:
    """Split cells until the plan is within `tolerance`. Return the splits and the final quotas."""
    k, dims = centers.shape
    moments = (
        F.count("*"),
        aggregate_per_dimension("avg", "features", dims),
        scatter("features", dims),
    )
    splits = []
    quotas = None
    prices = np.zeros((2, k))
    slots = np.arange(2)
    while True:
        cells = points.groupBy(_cell_key(centers, splits, prices).alias("key")).agg(
            *moments
        )
        rows = sorted(
            collect_small(cells.coalesce(1), "cells", MAX_CENTER_VALUES // max(k, dims))
        )
        # If no cell was split, every point has the same cheapest center as its cell.
        if len(rows) == (len(quotas) if splits else 0):
            return splits, quotas
        keys, sizes, means, scatters = map(np.array, zip(*rows))
        parents = keys // k
        costs = squared_distances(means[:, None], centers) + (scatters / sizes)[:, None]
        if splits:
            adjusted = sizes[:, None] * (costs + prices[slots[parents]])
            min_costs = adjusted.min(axis=1, keepdims=True)
            # Bound the optimality gap: at worst, each center of a shared cell gets all the points
            # for which it is not the cheapest.
            gap = (adjusted - min_costs)[quotas[parents] > 0].sum() - np.vdot(
                quotas, prices[slots]
            )
            log.info(
                "%d cells: at most %g above the bound %g",
                len(quotas),
                gap,
                min_costs.sum(),
            )
            if gap <= tolerance * min_costs.sum():
                return splits, quotas
        splits.append(_Cells(prices, keys))
        slots = slots[parents]
        quotas, prices = plan_quotas(costs, sizes, slots, ratio)


def _assign_by_quota(
    points: DataFrame, keys: np.ndarray, quotas: np.ndarray, center_ids: np.ndarray
) -> DataFrame:
    """Assign `cluster_no` according to the quotas. Only points in shared cells are shuffled."""
    spark = points.sparkSession
    cum_quotas = quotas.cumsum(axis=1)
    is_shared = np.count_nonzero(quotas, axis=1) > 1
    buckets = zip(
        keys[is_shared].tolist(), (1 + cum_quotas[is_shared, -1] // LOT_POINTS).tolist()
    )
    buckets = F.broadcast(small_frame(spark, buckets, "key bigint, lots int"))
    salted = points.join(buckets, "key").withColumn(
        "lot", F.pmod(F.xxhash64("id"), "lots")
    )
    offset = F.sum("count").over(Window.partitionBy("key").orderBy("lot")) - F.col(
        "count"
    )
    offsets = salted.groupBy("key", "lot").count().withColumn("before", offset)
    rank = F.col("before") + F.row_number().over(
        Window.partitionBy("key", "lot").orderBy("id")
    )
    ranked = salted.join(offsets, ["key", "lot"]).select(
        *points.columns, rank.alias("place")
    )
    unshared = points.join(buckets, "key", "left_anti").withColumn("place", F.lit(1))

    cells, targets = np.nonzero(quotas)
    hi = cum_quotas[cells, targets]
    ranges = np.column_stack(
        [keys[cells], center_ids[targets], hi - quotas[cells, targets] + 1, hi]
    )
    ranges = small_frame(
        spark, ranges.tolist(), "key bigint, cluster_no int, lo bigint, hi bigint"
    )
    joined = unshared.unionByName(ranked).join(F.broadcast(ranges), "key")
    return joined.where("place BETWEEN lo AND hi")
