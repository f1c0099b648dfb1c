"""Queries that compute cluster assignments, statistics and costs for fixed centers."""

from pyspark.sql import DataFrame, SparkSession

from evenmeans.operators import assign, costs, stats
from evenmeans.queries import inputs, sql

_BALANCED_POINTS = f"(SELECT * FROM {sql.ASSIGNED_POINTS} WHERE grp IN ('A', 'B'))"
_BALANCED_PICKUPS = f"(SELECT * FROM {sql.ASSIGNED_PICKUPS} WHERE grp IN ('A', 'B'))"
_BALANCED_COORDINATES = (
    f"(SELECT *, {sql.coordinates('features')} FROM {_BALANCED_POINTS})"
)


def assign_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid point to the nearest of the 100 main centers and report the distance."""
    assigned = assign.assign_nearest(
        *inputs.read_points_and_centers(spark, data_dir, "k100")
    )
    return assigned.select("point_id", "grp", "cluster_no", "dist")


ASSIGN_NEAREST_SQL = (
    f"SELECT point_id, grp, cluster_no, dist FROM {sql.ASSIGNED_POINTS}"
)


def approx_assign_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign valid points to 4,096 centers, pruning most searches to a few hundred candidates.

    A point falls back to an exhaustive search unless its candidates provably include the nearest
    center, so no group loses accuracy.
    """
    assigned = assign.assign_nearest(
        *inputs.read_points_and_centers(spark, data_dir, "k4096")
    )
    return assigned.select("point_id", "grp", "cluster_no", "dist")


APPROX_ASSIGN_NEAREST_SQL = f"""
    SELECT point_id, grp, cluster_no, dist FROM {sql.assigned(sql.POINTS, "k4096")}
"""


def point_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each A or B point's squared distance to its group's mean within its cluster."""
    residuals = stats.point_residuals(
        *inputs.read_points_and_centers(spark, data_dir, "k100")
    )
    return residuals.select("point_id", "grp", "cluster_no", "residual")


POINT_RESIDUALS_SQL = f"""
    SELECT point_id, grp, cluster_no, sum((coord - mu) ^ 2) AS residual
    FROM (
        SELECT *, avg(coord) OVER (PARTITION BY cluster_no, grp, dim) AS mu
        FROM {_BALANCED_COORDINATES}
    ) GROUP BY ALL
"""


def cluster_group_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the point counts and coordinate sums of groups A and B per cluster."""
    sums = stats.cluster_group_sums(
        *inputs.read_points_and_centers(spark, data_dir, "k100")
    )
    return inputs.explode_by_dimension(
        sums, ["cluster_no"], sum_a="sum_a", sum_b="sum_b"
    )


CLUSTER_GROUP_SUMS_SQL = f"""
    SELECT cluster_no, dim,
           count(*) FILTER (grp = 'A') AS n_a, coalesce(sum(coord) FILTER (grp = 'A'), 0) AS sum_a,
           count(*) FILTER (grp = 'B') AS n_b, coalesce(sum(coord) FILTER (grp = 'B'), 0) AS sum_b
    FROM {_BALANCED_COORDINATES} GROUP BY ALL
"""


def cluster_group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the means of groups A and B per cluster, and the distance between them."""
    means = stats.cluster_group_means(
        *inputs.read_points_and_centers(spark, data_dir, "k100")
    )
    return inputs.explode_by_dimension(means, ["cluster_no"], mu_a="mu_a", mu_b="mu_b")


CLUSTER_GROUP_MEANS_SQL = f"""
    SELECT *, sqrt(sum((mu_a - mu_b) ^ 2) OVER (PARTITION BY cluster_no)) AS ell
    FROM (
        SELECT cluster_no, dim, n_a, if(n_a > 0, sum_a / n_a, sum_b / n_b) AS mu_a,
               n_b, if(n_b > 0, sum_b / n_b, sum_a / n_a) AS mu_b
        FROM ({CLUSTER_GROUP_SUMS_SQL})
    )
"""


def cluster_group_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the within-group sum of squares of the pickups for each depot and group."""
    scatter = stats.cluster_group_scatter(
        *inputs.read_pickups_and_centers(spark, data_dir, "depots")
    )
    return scatter.select("cluster_no", "delta_a", "delta_b")


CLUSTER_GROUP_SCATTER_SQL = f"""
    SELECT cluster_no, sum(if(grp = 'A', residual, 0)) AS delta_a,
           sum(if(grp = 'B', residual, 0)) AS delta_b
    FROM (
        SELECT *, (lat - avg(lat) OVER cell) ^ 2 + (lon - avg(lon) OVER cell) ^ 2 AS residual
        FROM {_BALANCED_PICKUPS} WINDOW cell AS (PARTITION BY cluster_no, grp)
    ) GROUP BY cluster_no
"""


def cluster_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's share of groups A and B, and each group's fixed cost.

    The fixed cost is the part that no placement of the centers can remove.
    """
    return stats.cluster_weights(
        *inputs.read_points_and_centers(spark, data_dir, "k100")
    )


CLUSTER_WEIGHTS_SQL = f"""
    SELECT cluster_no,
           sum(if(grp = 'A', share, 0)) AS alpha, sum(if(grp = 'B', share, 0)) AS beta,
           sum(sum(if(grp = 'A', share * residual, 0))) OVER () AS fixed_a,
           sum(sum(if(grp = 'B', share * residual, 0))) OVER () AS fixed_b
    FROM (SELECT *, 1 / count(*) OVER (PARTITION BY grp) AS share FROM ({POINT_RESIDUALS_SQL}))
    GROUP BY cluster_no
"""


def group_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each label's mean squared distance to the nearest of the 100 main centers."""
    return costs.group_costs(*inputs.read_points_and_centers(spark, data_dir, "k100"))


GROUP_COSTS_SQL = f"""
    SELECT grp, count(*) AS n, avg(cost) AS cost FROM {sql.ASSIGNED_POINTS} GROUP BY grp
"""


def fair_objective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the main, sweep and trial center sets by their maximum label cost."""
    center_sets = inputs.read_center_sets(spark, data_dir, "main", "sweep", "trial")
    return costs.fair_objective_by_set(
        inputs.read_valid_points(spark, data_dir), center_sets
    )


FAIR_OBJECTIVE_SQL = f"""
    WITH per_point AS (
        SELECT center_set, point_id, grp, count(*)::INT AS k,
               min({sql.squared_distance("features", "center")}) AS cost
        FROM {sql.POINTS}, start_centers WHERE set_kind IN ('main', 'sweep', 'trial') GROUP BY ALL
    )
    SELECT center_set, k, phi, min(grp) FILTER (label_cost >= phi * (1 - 1e-12)) AS worst_grp
    FROM (
        SELECT center_set, k, grp, avg(cost) AS label_cost,
               max(avg(cost)) OVER (PARTITION BY center_set) AS phi
        FROM per_point GROUP BY center_set, k, grp
    ) GROUP BY center_set, k, phi
"""
