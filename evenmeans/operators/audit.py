"""Fairness and clustering quality audits for a given set of centers."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenmeans.functions.arrow import factorize_keys, reduce_batches, to_matrix
from evenmeans.functions.moments import safe_divide
from evenmeans.functions.nearest import (
    BruteForceSearch,
    find_nearest_centers,
    create_search,
    squared_distances,
)
from evenmeans.operators.assign import assign_nearest, with_vector_columns
from evenmeans.operators.blocks import PointBlocks
from evenmeans.operators.lloyd import ScopedCenters, compute_moments
from evenmeans.operators.points import GROUPS, filter_group
from evenmeans.sources.centers import CentersLike, as_centers
from evenmeans.sources.folders import checkpoint

# Placeholder in `subgroup_costs` output for an attribute that a breakdown does not group by.
ANY_VALUE = "*"


def cost_gaps(
    points: DataFrame, centers: CentersLike, key: str, groups: Sequence[str] = GROUPS
) -> DataFrame:
    """Compare the two groups' mean costs for each non-null key, such as a district.

    Returns `n_a`, `n_b`, `cost_a`, `cost_b`, `gap` (`cost_b` minus `cost_a`) and its standard
    error `gap_error`, which is null unless each group has at least two points.
    """
    group_points = filter_group(points.where(F.col(key).isNotNull()), *groups)
    cost_a, cost_b = (F.when(F.col("grp") == label, F.col("cost")) for label in groups)

    def variance_of_mean(cost: Column) -> Column:
        return F.when(F.count(cost) >= 2, F.var_samp(cost) / F.count(cost))

    return (
        assign_nearest(group_points, centers)
        .groupBy(key)
        .agg(
            F.count(cost_a).alias("n_a"),
            F.count(cost_b).alias("n_b"),
            F.avg(cost_a).alias("cost_a"),
            F.avg(cost_b).alias("cost_b"),
            (F.avg(cost_b) - F.avg(cost_a)).alias("gap"),
            F.sqrt(variance_of_mean(cost_a) + variance_of_mean(cost_b)).alias(
                "gap_error"
            ),
        )
    )


def subgroup_costs(
    points: DataFrame, centers: CentersLike, attr_a: str, attr_b: str
) -> DataFrame:
    """Compute mean costs by both attributes, by each and overall, to expose intersectional bias.

    `breakdown` is 'both', an attribute name or 'all', and `phi` is that breakdown's maximum `cost`.
    """
    pair_totals = (
        assign_nearest(points, centers)
        .groupBy(*(F.col(name).cast("string").alias(name) for name in (attr_a, attr_b)))
        .agg(F.count("*").alias("n"), F.sum("cost").alias("total"))
    )
    breakdown = F.get(
        F.lit(["both", attr_a, attr_b, "all"]), F.grouping_id().cast("int")
    )
    subgroups = pair_totals.cube(attr_a, attr_b).agg(
        breakdown.alias("breakdown"),
        F.sum("n").alias("n"),
        (F.sum("total") / F.sum("n")).alias("cost"),
    )
    attr_columns = [
        F.when(F.col("breakdown").isin("both", name), F.col(name))
        .otherwise(ANY_VALUE)
        .alias(name)
        for name in (attr_a, attr_b)
    ]
    subgroups = checkpoint(subgroups.select("breakdown", *attr_columns, "n", "cost"))
    # Safe to broadcast: there are only four breakdowns.
    max_costs = F.broadcast(
        subgroups.groupBy("breakdown").agg(F.max("cost").alias("phi"))
    )
    return subgroups.join(max_costs, "breakdown")


def _top_points_per_key(
    points: DataFrame,
    centers: CentersLike,
    keys: Sequence[str],
    top_n: int,
    direction: str,
    id_column: str,
) -> DataFrame:
    """Return the `top_n` points per key by distance and then ID, using one nearest-center search.

    Each key's top-ranked row holds the count `n` and `total` cost of all its points; the other rows
    hold zeros. Tasks retain and shuffle only their local top rows, so no single task has to collect
    all of a key's points.
    """
    centers = as_centers(centers)
    search = create_search(centers)
    dims = centers.shape[1]

    def assign_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        clusters, costs = find_nearest_centers(
            search, to_matrix(batch["features"], dims)
        )
        assignments = {"cluster_no": clusters.astype(np.int32), "dist": np.sqrt(costs)}
        totals = {"n": np.ones(len(costs), np.int64), "total": costs}
        return pa.record_batch(
            {"id": batch["id"], "grp": batch["grp"], **assignments, **totals}
        )

    def select_top_n(batch: pa.RecordBatch) -> pa.RecordBatch:
        _, key_ids = factorize_keys(batch, keys)
        sort_keys = [("owner", "ascending"), ("dist", direction), ("id", "ascending")]
        order = pc.sort_indices(
            batch.append_column("owner", pa.array(key_ids)), sort_keys
        ).to_numpy()
        ranks = np.arange(len(order)) - np.searchsorted(key_ids[order], key_ids[order])
        top_idx = order[ranks < top_n]
        is_first = ranks[ranks < top_n] == 0
        top_rows = batch.drop_columns(["n", "total"]).take(top_idx)
        for name in ("n", "total"):
            sums = np.where(
                is_first,
                np.bincount(key_ids, batch[name].to_numpy())[key_ids[top_idx]],
                0,
            )
            top_rows = top_rows.append_column(
                name, pa.array(sums).cast(batch[name].type)
            )
        return top_rows

    rows = points.select(F.col(id_column).alias("id"), "grp", "features")
    id_type = rows.schema["id"].dataType.simpleString()
    schema = (
        f"id {id_type}, grp string, cluster_no int, dist double, n bigint, total double"
    )
    return (
        rows.mapInArrow(
            lambda batches: reduce_batches(map(assign_batch, batches), select_top_n),
            schema,
        )
        .repartition(*keys)
        .mapInArrow(lambda batches: reduce_batches(batches, select_top_n), schema)
        .withColumnRenamed("id", id_column)
    )


def worst_served_points(
    points: DataFrame,
    centers: CentersLike,
    top_n: int = 20,
    id_column: str = "point_id",
) -> DataFrame:
    """Return each group's `top_n` highest-cost points, with their rank `place` and `cost_share`."""
    farthest = _top_points_per_key(
        points, centers, ["grp"], top_n, "descending", id_column
    )
    group_window = Window.partitionBy("grp")
    rank = (
        F.row_number()
        .over(group_window.orderBy(F.desc("dist"), id_column))
        .alias("place")
    )
    share = F.try_divide(F.pow("dist", 2), F.sum("total").over(group_window)).alias(
        "cost_share"
    )
    return farthest.select("grp", rank, id_column, "cluster_no", "dist", share)


def cluster_representatives(
    points: DataFrame, centers: CentersLike, id_column: str = "point_id"
) -> DataFrame:
    """Return the point nearest the center per cluster and group, with `n` and cluster `share`."""
    nearest = _top_points_per_key(
        points, centers, ["cluster_no", "grp"], 1, "ascending", id_column
    )
    share = F.col("n") / F.sum("n").over(Window.partitionBy("cluster_no"))
    return nearest.select(
        "cluster_no", "grp", "n", share.alias("share"), id_column, "dist"
    )


def coverage_by_radius(
    points: DataFrame, centers: CentersLike, radii: Sequence[float]
) -> DataFrame:
    """Count the points within each radius of their nearest center.

    Returns `n`, `n_covered` and the covered `share` per `grp` and `radius`.
    """
    coverage_aggs = [
        F.struct(
            F.lit(float(radius)).alias("radius"),
            F.count_if(F.col("dist") <= radius).alias("n_covered"),
        )
        for radius in radii
    ]
    group_coverage = (
        assign_nearest(points, centers)
        .groupBy("grp")
        .agg(F.count("*").alias("n"), F.array(*coverage_aggs).alias("reaches"))
    )
    return group_coverage.select("grp", "n", F.inline("reaches")).select(
        "grp",
        "radius",
        "n",
        "n_covered",
        (F.col("n_covered") / F.col("n")).alias("share"),
    )


def cluster_migration(
    points: DataFrame, before: CentersLike, after: CentersLike
) -> DataFrame:
    """Compare cluster assignments and mean costs between two sets of centers.

    Returns `n`, `cost_before` and `cost_after` per `grp`, `cluster_before` and `cluster_after`.
    """
    renames = {"cluster_no": "cluster_before", "cost": "cost_before"}
    assigned = assign_nearest(
        assign_nearest(points, before).withColumnsRenamed(renames), after
    )
    return assigned.groupBy(
        "grp", "cluster_before", F.col("cluster_no").alias("cluster_after")
    ).agg(
        F.count("*").alias("n"),
        F.avg("cost_before").alias("cost_before"),
        F.avg("cost").alias("cost_after"),
    )


def silhouette_by_group(points: DataFrame, centers: CentersLike) -> DataFrame:
    """Compute each group's exact mean squared-distance `silhouette` without pairwise comparisons.

    A point's mean squared distance to a cluster is its squared distance to the cluster's mean plus
    the cluster's variance. Appending the standard deviation to each mean as an extra coordinate
    therefore reduces finding the nearest other cluster to an ordinary nearest-center search.
    """
    centers = as_centers(centers)
    (moments,) = compute_moments(
        PointBlocks.of(points), [ScopedCenters(centers)], groups=()
    )
    nonempty = moments.weight[:, 0] > 0
    if nonempty.sum() < 2:
        scored = points.withColumn("score", F.lit(0.0))
    else:
        sizes = moments.weight[nonempty, 0]
        std_devs = np.sqrt(moments.scatter[nonempty, 0] / sizes)
        clusters = BruteForceSearch(
            np.column_stack([moments.mean[nonempty, 0], std_devs])
        )
        search = create_search(centers)
        nonempty_idx = nonempty.cumsum() - 1

        def score_batch(batch: np.ndarray) -> list[np.ndarray]:
            cluster_idx = nonempty_idx[search.nearest(batch)]
            padded = np.column_stack([batch, np.zeros(len(batch))])
            leave_one_out_factor = safe_divide(sizes, sizes - 1)[cluster_idx]
            within = (
                squared_distances(padded, clusters.centers[cluster_idx])
                * leave_one_out_factor
            )
            between = squared_distances(
                padded, clusters.centers[clusters.nearest(padded, cluster_idx)]
            )
            return [
                safe_divide(between - within, np.maximum(within, between))
                * (sizes[cluster_idx] > 1)
            ]

        scored = with_vector_columns(
            points, centers.shape[1], score_batch, "score double"
        )
    return scored.groupBy("grp").agg(
        F.count("*").alias("n"), F.avg("score").alias("silhouette")
    )
