"""Queries that audit deployed centers and measure the impact of adding or removing a center."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenmeans.functions.vectors import is_vector
from evenmeans.operators import (
    areas,
    audit,
    proportional,
    quantiles,
    sampling,
    siting,
    unlabelled,
)
from evenmeans.operators.transforms import Standardizer
from evenmeans.queries import inputs, sql
from evenmeans.sources.tables import read_table


def district_fairness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost gap between the groups and its standard error for each district."""
    return audit.cost_gaps(
        *inputs.read_points_and_centers(spark, data_dir, "k100"), key="district_id"
    )


DISTRICT_FAIRNESS_AUDIT_SQL = f"""
    SELECT district_id, count(*) FILTER (grp = 'A') AS n_a, count(*) FILTER (grp = 'B') AS n_b,
           avg(cost) FILTER (grp = 'A') AS cost_a, avg(cost) FILTER (grp = 'B') AS cost_b,
           cost_b - cost_a AS gap,
           sqrt(var_samp(cost) FILTER (grp = 'A') / n_a + var_samp(cost) FILTER (grp = 'B') / n_b)
               AS gap_error
    FROM {sql.ASSIGNED_POINTS}
    WHERE district_id IS NOT NULL AND grp IN ('A', 'B') GROUP BY district_id
"""


def subgroup_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate residents' costs by sex, by community, by both and overall."""
    residents = inputs.read_resident_points(
        spark, data_dir, "sex", keep=["sex", "community"]
    )
    residents = residents.where(F.col("community").isNotNull())
    scaled = Standardizer.fit(residents, len(inputs.MEASURES)).apply(residents)
    centers = inputs.center_set(spark, data_dir, "scaled6")
    return audit.subgroup_costs(scaled, centers, "sex", "community")


_SCALED_RESIDENTS = sql.standardized(
    f"(FROM {sql.residents('sex')} WHERE community IS NOT NULL)"
)
SUBGROUP_COSTS_SQL = f"""
    SELECT *, max(cost) OVER (PARTITION BY breakdown) AS phi
    FROM (
        SELECT breakdown, if(breakdown IN ('both', 'sex'), sex, '*') AS sex,
               if(breakdown IN ('both', 'community'), community, '*') AS community,
               count(*) AS n, avg(cost) AS cost
        FROM {sql.assigned(_SCALED_RESIDENTS, "scaled6")},
             (VALUES ('both'), ('sex'), ('community'), ('all')) breakdowns(breakdown)
        GROUP BY 1, 2, 3
    )
"""


def worst_served_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label's 20 points farthest from any main center, with their share of its cost."""
    return audit.worst_served_points(
        *inputs.read_points_and_centers(spark, data_dir, "k100")
    )


WORST_SERVED_POINTS_SQL = f"""
    SELECT grp, (row_number() OVER (PARTITION BY grp ORDER BY dist DESC, point_id))::INT AS place,
           point_id, cluster_no, dist,
           cost / nullif(sum(cost) OVER (PARTITION BY grp), 0) AS cost_share
    FROM {sql.ASSIGNED_POINTS} QUALIFY place <= 20
"""


def distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact p50, p90, p99 and maximum distance to the nearest main center per label."""
    return quantiles.distance_quantiles(
        *inputs.read_points_and_centers(spark, data_dir, "k100")
    )


DISTANCE_QUANTILES_SQL = f"""
    SELECT grp, pct, len(dists) AS n, dists[(pct * len(dists) + 99) // 100] AS dist
    FROM (SELECT grp, list(dist ORDER BY dist) AS dists FROM {sql.ASSIGNED_POINTS} GROUP BY grp),
         (VALUES (50), (90), (99), (100)) percents(pct)
"""


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail distances per main cluster and label in a single pass."""
    return quantiles.approx_distance_quantiles(
        *inputs.read_points_and_centers(spark, data_dir, "k100")
    )


def sampled_group_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each label's cost for 4,096 centers from a sample of up to 2,000 of its points."""
    return sampling.sampled_group_costs(
        *inputs.read_points_and_centers(spark, data_dir, "k4096")
    )


def coverage_by_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each label's pickups near a stop, at radii of 0.001-0.02 degrees."""
    radii = [radius_milli / 1000 for radius_milli in (1, 2, 5, 10, 20)]
    coverage = audit.coverage_by_radius(
        *inputs.read_pickups_and_centers(spark, data_dir, "stops"), radii
    )
    radius_milli = F.round(F.col("radius") * 1000).cast("int")
    return coverage.select(
        "grp", radius_milli.alias("radius_milli"), "n", "n_covered", "share"
    )


COVERAGE_BY_RADIUS_SQL = f"""
    SELECT grp, radius_milli, count(*) AS n,
           count(*) FILTER (dist <= radius_milli / 1000) AS n_covered, n_covered / n AS share
    FROM {sql.assigned(sql.PICKUPS, "stops")},
         (VALUES (1), (2), (5), (10), (20)) radii(radius_milli)
    GROUP BY grp, radius_milli
"""


def cluster_representatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each main cluster's label distribution and the point nearest its center per label."""
    return audit.cluster_representatives(
        *inputs.read_points_and_centers(spark, data_dir, "k100")
    )


CLUSTER_REPRESENTATIVES_SQL = f"""
    SELECT cluster_no, grp, count(*) AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY cluster_no) AS share,
           first(point_id ORDER BY dist, point_id) AS point_id, min(dist) AS dist
    FROM {sql.ASSIGNED_POINTS} GROUP BY cluster_no, grp
"""


def silhouette_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean silhouette score per label for the main clusters."""
    return audit.silhouette_by_group(
        *inputs.read_points_and_centers(spark, data_dir, "k100")
    )


SILHOUETTE_BY_GROUP_SQL = f"""
    WITH members AS MATERIALIZED (FROM {sql.ASSIGNED_POINTS}),
    clusters AS (
        SELECT cluster_no AS other, max(n) AS size, list(mu ORDER BY dim) AS mu,
               sum(variance) AS variance
        FROM (
            SELECT cluster_no, dim, count(*) AS n, avg(coord) AS mu, var_pop(coord) AS variance
            FROM (SELECT cluster_no, {sql.coordinates("features")} FROM members) GROUP BY ALL
        ) GROUP BY cluster_no
    ), spans AS (
        SELECT point_id, grp,
               min(span * size / (size - 1)) FILTER (other = cluster_no AND size > 1) AS a,
               min(span) FILTER (other <> cluster_no) AS b
        FROM (
            SELECT *, {sql.squared_distance("features", "mu")} + variance AS span
            FROM members, clusters
        ) GROUP BY point_id, grp
    )
    SELECT grp, count(*) AS n, avg(coalesce((b - a) / nullif(greatest(a, b), 0), 0)) AS silhouette
    FROM spans GROUP BY grp
"""


def center_removal_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each label's cost with each of the 100 main centers removed in turn."""
    return siting.center_removal_impact(
        *inputs.read_points_and_centers(spark, data_dir, "k100")
    )


CENTER_REMOVAL_IMPACT_SQL = f"""
    WITH ranked AS MATERIALIZED (
        SELECT point_id, grp,
               min(({sql.squared_distance("features", "center")}, cluster_no), 2) AS best
        FROM {sql.POINTS}, {sql.center_set("k100")} GROUP BY point_id, grp
    )
    SELECT *, max(cost) OVER (PARTITION BY cluster_no) AS phi
    FROM (
        SELECT cluster_no, grp, count(*) FILTER (best[1][2] = cluster_no) AS n_moved,
               avg(if(best[1][2] = cluster_no, best[2][1], best[1][1])) AS cost
        FROM ranked, {sql.center_set("k100")} GROUP BY cluster_no, grp
    )
"""


def greedy_added_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select five candidate sites, minimizing the maximum label cost at each step."""
    pickups, depots = inputs.read_pickups_and_centers(spark, data_dir, "depots")
    candidates = inputs.center_set(spark, data_dir, "candidates")
    return siting.greedy_added_centers(pickups, depots, candidates, steps=5)


GREEDY_ADDED_CENTERS_SQL = f"""
    WITH RECURSIVE options AS MATERIALIZED (
        SELECT point_no, grp, site.cluster_no,
               least(cost, {sql.squared_distance("features", "center")}) AS cost
        FROM (SELECT *, row_number() OVER () AS point_no FROM {sql.ASSIGNED_PICKUPS}),
             {sql.center_set("candidates")} site
    ), steps(opened, phi, cost_a, cost_b) AS (
        SELECT []::INT[], NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE
        UNION ALL (
            WITH so_far AS (
                SELECT point_no, min(cost) AS reached FROM options, steps
                WHERE list_contains(opened, cluster_no) GROUP BY point_no
            ), label_costs AS (
                SELECT opened, cluster_no, grp, avg(least(cost, reached)) AS cost
                FROM options LEFT JOIN so_far USING (point_no), steps
                WHERE len(opened) < 5 AND NOT list_contains(opened, cluster_no) GROUP BY ALL
            ), outcomes AS (
                SELECT opened || [cluster_no] AS opened, max(cost) AS phi,
                       max(cost) FILTER (grp = 'A'), max(cost) FILTER (grp = 'B')
                FROM label_costs GROUP BY 1
            )
            SELECT * FROM outcomes WHERE phi <= (SELECT min(phi) FROM outcomes) * (1 + 1e-9)
            QUALIFY row_number() OVER (ORDER BY opened) = 1
        )
    )
    SELECT len(opened)::INT AS step_no, opened[-1] AS cluster_no, phi, cost_a, cost_b
    FROM steps WHERE len(opened) > 0
"""


def proportional_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign pickups to depots subject to a proportionality constraint.

    Each group's share of a depot's pickups must be at least 80% of its overall share.
    """
    pickups, depots = inputs.read_pickups_and_centers(spark, data_dir, "depots")
    return proportional.proportional_assignment(pickups, depots, "pickup_id", ratio=0.8)


def underserved_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of high-cost grid cells for each label.

    Cells are 1/256 degree wide and qualify if they account for at least 1/2000 of the label's cost.
    """
    pickups = read_table(spark, data_dir, "pickups").where(
        "abs(lat) <= 90 AND abs(lon) <= 180"
    )
    depots = inputs.center_set(spark, data_dir, "depots")
    areas_df = areas.underserved_areas(
        inputs.as_pickup_points(pickups), depots, 256, 1 / 2000
    )
    cell_cols = "int(cell_x) AS cell_lat", "int(cell_y) AS cell_lon"
    return areas_df.selectExpr(
        "grp", *cell_cols, "n_cells", "n", "x AS lat", "y AS lon", "cost_share"
    )


UNDERSERVED_AREAS_SQL = f"""
    WITH RECURSIVE hot AS MATERIALIZED (
        SELECT *, total / sum(total) OVER (PARTITION BY grp) AS share
        FROM (
            SELECT grp, [floor(256 * lat)::INT, floor(256 * lon)::INT] AS cell, count(*) AS size,
                   sum(lat) AS lats, sum(lon) AS lons, sum(cost) AS total
            FROM {sql.ASSIGNED_PICKUPS} WHERE abs(lat) <= 90 AND abs(lon) <= 180 GROUP BY ALL
        ) QUALIFY total > 0 AND share >= 1 / 2000
    ), reach(grp, cell, other) AS (
        SELECT grp, cell, cell FROM hot
        UNION
        SELECT r.grp, r.cell, h.cell FROM reach r JOIN hot h ON r.grp = h.grp
            AND abs(r.other[1] - h.cell[1]) <= 1 AND abs(r.other[2] - h.cell[2]) <= 1
    )
    SELECT grp, area[1] AS cell_lat, area[2] AS cell_lon, count(*) AS n_cells,
           sum(size)::BIGINT AS n, sum(lats) / n AS lat, sum(lons) / n AS lon,
           sum(share) AS cost_share
    FROM hot JOIN (SELECT grp, cell, min(other) AS area FROM reach GROUP BY ALL) USING (grp, cell)
    GROUP BY grp, area
"""


def missing_label_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lower and upper bounds on each label's cost if unlabelled points may belong to it."""
    points = read_table(spark, data_dir, "points").where(
        is_vector("features", inputs.POINT_DIMS)
    )
    return unlabelled.missing_label_bounds(
        points, inputs.center_set(spark, data_dir, "k100")
    )


_LABELLED_OR_NOT = f"(FROM points WHERE {sql.is_vector(7)})"
MISSING_LABEL_BOUNDS_SQL = f"""
    WITH costs AS MATERIALIZED (SELECT grp, cost FROM {sql.assigned(_LABELLED_OR_NOT, "k100")}),
    runs AS (
        SELECT 0 AS taken, 0::DOUBLE AS added
        UNION ALL
        SELECT count(*) OVER run, sum(cost) OVER run FROM costs, (VALUES (1), (-1)) signs(sign)
        WHERE grp IS NULL WINDOW run AS (PARTITION BY sign ORDER BY sign * cost)
    )
    SELECT grp, n, max(taken) AS n_unlabelled, total / n AS cost,
           min((total + added) / (n + taken)) AS cost_lo,
           max((total + added) / (n + taken)) AS cost_hi
    FROM (SELECT grp, count(*) AS n, sum(cost) AS total FROM costs GROUP BY grp), runs
    WHERE grp IS NOT NULL GROUP BY grp, n, total
"""
