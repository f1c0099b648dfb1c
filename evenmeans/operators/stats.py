"""Per-cluster and per-group statistics for given centers, and the fair update derived from them.

Each statistic uses one scan with partial aggregation, so even a skewed cluster or label shuffles
one row per task. The column suffixes `_a` and `_b` refer to the first and second balanced group.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenmeans.functions import placement
from evenmeans.functions.moments import Moments
from evenmeans.functions.nearest import squared_distances
from evenmeans.functions.vectors import (
    aggregate_per_dimension,
    scatter,
    sql_array,
    squared_distance,
)
from evenmeans.operators.assign import assign_nearest
from evenmeans.operators.blocks import PointBlocks
from evenmeans.operators.lloyd import ScopedCenters, compute_moments
from evenmeans.operators.points import GROUPS, filter_group
from evenmeans.sources.centers import CentersLike, as_centers
from evenmeans.sources.small import small_frame


def group_slot(groups: Sequence[str] = GROUPS) -> Column:
    """Return the index of a point's label in `groups`, or `len(groups)` for any other label."""
    cases = (F.when(F.col("grp") == label, index) for index, label in enumerate(groups))
    return F.coalesce(*cases, F.lit(len(groups)))


def _pivot_by_group(
    points: DataFrame, centers: np.ndarray, groups: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Pivot per-group counts and aggregates into one row per cluster containing either group.

    A group that is absent from a cluster has a count of 0 and null aggregates.
    """
    assigned = assign_nearest(filter_group(points, *groups), centers)
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    per_group = assigned.groupBy("cluster_no", "grp").agg(
        F.count("*").alias("n"), *agg_exprs
    )
    columns = [
        F.first(F.when(F.col("grp") == label, F.col(name)), ignorenulls=True).alias(
            name + suffix
        )
        for label, suffix in zip(groups, ("_a", "_b"), strict=True)
        for name in ("n", *aggregates)
    ]
    return per_group.groupBy("cluster_no").agg(*columns).fillna(0, ["n_a", "n_b"])


def cluster_group_sums(
    points: DataFrame, centers: CentersLike, groups: Sequence[str] = GROUPS
) -> DataFrame:
    """Sum the feature vectors per cluster and group.

    Returns `cluster_no`, `n_a`, `sum_a`, `n_b` and `sum_b`. An absent group gets a zero vector.
    """
    centers = as_centers(centers)
    dims = centers.shape[1]
    sums = _pivot_by_group(
        points, centers, groups, sum=aggregate_per_dimension("sum", "features", dims)
    )
    zeros = F.array_repeat(F.lit(0.0), dims)
    return sums.withColumns(
        {name: F.coalesce(name, zeros) for name in ("sum_a", "sum_b")}
    )


def cluster_group_means(
    points: DataFrame, centers: CentersLike, groups: Sequence[str] = GROUPS
) -> DataFrame:
    """Compute the mean feature vector per cluster and group.

    Returns `cluster_no`, `n_a`, `mu_a`, `n_b`, `mu_b` and `ell`, the distance between the two
    means. An absent group's mean defaults to that of the other group.
    """
    centers = as_centers(centers)
    dims = centers.shape[1]
    means = _pivot_by_group(
        points, centers, groups, mu=aggregate_per_dimension("avg", "features", dims)
    )
    filled_means = {
        "mu_a": F.coalesce("mu_a", "mu_b"),
        "mu_b": F.coalesce("mu_b", "mu_a"),
    }
    distance = F.sqrt(squared_distance("mu_a", "mu_b", dims))
    return means.withColumns(filled_means).withColumn("ell", distance)


def cluster_group_scatter(
    points: DataFrame, centers: CentersLike, groups: Sequence[str] = GROUPS
) -> DataFrame:
    """Sum the squared distances to each group's mean within each cluster.

    Returns `cluster_no`, `n_a`, `delta_a`, `n_b` and `delta_b`.
    """
    centers = as_centers(centers)
    deltas = _pivot_by_group(
        points, centers, groups, delta=scatter("features", centers.shape[1])
    )
    return deltas.fillna(0.0, ["delta_a", "delta_b"])


def cluster_weights(
    points: DataFrame, centers: CentersLike, groups: Sequence[str] = GROUPS
) -> DataFrame:
    """Compute the fraction of each group in each cluster (`alpha`, `beta`) and the fixed costs.

    A group's fixed cost (`fixed_a`, `fixed_b`) is the cost that would remain if every center were
    placed at that group's mean within the cluster.
    """

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))

    # The list has at most one entry per center.
    totals = cluster_group_scatter(points, centers, groups).agg(
        F.collect_list(F.struct("cluster_no", "n_a", "n_b")).alias("clusters"),
        F.sum("n_a").alias("all_a"),
        F.sum("n_b").alias("all_b"),
        safe_divide(F.sum("delta_a"), F.sum("n_a")).alias("fixed_a"),
        safe_divide(F.sum("delta_b"), F.sum("n_b")).alias("fixed_b"),
    )
    return totals.select("*", F.inline("clusters")).select(
        "cluster_no",
        safe_divide(F.col("n_a"), F.col("all_a")).alias("alpha"),
        safe_divide(F.col("n_b"), F.col("all_b")).alias("beta"),
        "fixed_a",
        "fixed_b",
    )


def point_residuals(
    points: DataFrame, centers: CentersLike, groups: Sequence[str] = GROUPS
) -> DataFrame:
    """Assign the balanced groups' points to clusters and add a `residual` column.

    The residual is a point's squared distance to the mean of its own group within its cluster.
    """
    centers = as_centers(centers)
    dims = centers.shape[1]
    assigned = assign_nearest(filter_group(points, *groups), centers)
    join_keys = ["cluster_no", "grp"]
    means = assigned.groupBy(*join_keys).agg(
        aggregate_per_dimension("avg", "features", dims).alias("mu")
    )
    # Safe to broadcast: at most two means per center, and the centers' size is already validated.
    joined = assigned.join(F.broadcast(means), join_keys)
    return joined.withColumn("residual", squared_distance("features", "mu", dims)).drop(
        "mu"
    )


def feature_profile(points: DataFrame, dims: int) -> DataFrame:
    """Compute summary statistics per `grp` and `dim`.

    Returns the count `n`, mean `mu`, population standard deviation `sd`, min `lo` and max `hi`.
    """
    summaries = sql_array(
        f"struct({dim} AS dim, avg(features[{dim}]) AS mu, stddev_pop(features[{dim}]) AS sd, "
        f"min(features[{dim}]) AS lo, max(features[{dim}]) AS hi)"
        for dim in range(dims)
    )
    per_label = points.groupBy("grp").agg(
        F.count("*").alias("n"), summaries.alias("summaries")
    )
    profile = per_label.select("grp", "n", F.inline("summaries"))
    return profile.select("grp", "dim", "n", "mu", "sd", "lo", "hi")


def fair_centers(
    points: DataFrame, centers: CentersLike, groups: Sequence[str] = GROUPS
) -> DataFrame:
    """Run one fair update and return `cluster_no`, the new `center`, `gamma` and `x`.

    `x` is the distance from the center to the first group's mean, or 0 if either group is absent.
    """
    previous_centers = as_centers(centers)
    moments = _balanced_moments(points, previous_centers, groups)
    new_centers, gamma = placement.fair(moments, previous_centers)
    has_both_groups = moments.weight[:, :2].all(axis=1)
    offsets = np.where(
        has_both_groups,
        np.sqrt(squared_distances(new_centers, moments.mean[:, 0])),
        0.0,
    )
    rows = [
        (cluster_no, center, float(gamma), offset)
        for cluster_no, (center, offset) in enumerate(
            zip(new_centers.tolist(), offsets.tolist())
        )
    ]
    schema = "cluster_no int, center array<double>, gamma double, x double"
    return small_frame(points.sparkSession, rows, schema)


def fairness_tradeoff_curve(
    points: DataFrame,
    centers: CentersLike,
    steps: int = 64,
    groups: Sequence[str] = GROUPS,
) -> DataFrame:
    """Compute both groups' costs as gamma shifts weight from the second group to the first.

    The assignment to `centers` stays fixed. Returns `step_no`, `gamma`, `cost_a` and `cost_b` for
    each gamma = step_no / steps strictly between 0 and 1, using a single pass.
    """
    clusters = placement.FixedClusters(
        _balanced_moments(points, as_centers(centers), groups)
    )
    rows = []
    for step in range(1, steps):
        costs = clusters.costs(placement.two_group_weights(step / steps)).tolist()
        group_costs = [
            cost if size else None
            for cost, size in zip(costs, clusters.group_sizes[:2])
        ]
        rows.append((step, step / steps, *group_costs))
    schema = "step_no int, gamma double, cost_a double, cost_b double"
    return small_frame(points.sparkSession, rows, schema)


def _balanced_moments(
    points: DataFrame, centers: np.ndarray, groups: Sequence[str]
) -> Moments:
    return compute_moments(
        PointBlocks.of(filter_group(points, *groups)), [ScopedCenters(centers)], groups
    )[0]
