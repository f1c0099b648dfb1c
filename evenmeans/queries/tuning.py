"""Tuning experiments for the number of centers, the initialization and the fairness trade-off."""

from pyspark.sql import DataFrame, SparkSession

from evenmeans.operators import stats
from evenmeans.plans import experiments
from evenmeans.queries import inputs, sql
from evenmeans.sources.folders import make_unique_folder


def _build_fits_sql(kind: str, methods: str, iterations: int) -> str:
    center_sets = (
        f"(SELECT DISTINCT center_set FROM start_centers WHERE set_kind = '{kind}')"
    )
    return sql.fits(
        runs=f"SELECT center_set, method, {iterations}, -1 FROM {center_sets}, {methods}",
        starts="SELECT center_set, cluster_no, center FROM start_centers",
        points=f"SELECT center_set, features, grp, 1 FROM {center_sets}, {sql.POINTS}",
    )


def k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fair and standard k-means costs after five iterations, for 1 to 64 centers."""
    center_sets = inputs.read_center_sets(spark, data_dir, "sweep")
    return experiments.k_sweep(
        inputs.read_valid_points(spark, data_dir), center_sets, iterations=5
    )


K_SWEEP_SQL = f"""
    {_build_fits_sql("sweep", sql.BOTH_METHODS, 5)}, {sql.scores()}
    SELECT run AS center_set, method, k, cost_a, cost_b, cost_all, phi
    FROM runs
    JOIN (SELECT run, count(*)::INT AS k FROM starts GROUP BY run) USING (run)
    LEFT JOIN scores USING (run, method)
"""


def best_of_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fair k-means costs per trial initialization, then flag and save the best model."""
    points = inputs.read_valid_points(spark, data_dir)
    center_sets = inputs.read_center_sets(spark, data_dir, "trial")
    model_path = f"{make_unique_folder(spark, 'best-of-starts')}/model.json"
    return experiments.best_of_starts(points, center_sets, 10, model_path)


BEST_OF_STARTS_SQL = f"""
    {_build_fits_sql("trial", "(VALUES ('fair')) methods(method)", 10)}, {sql.scores()}
    SELECT run AS center_set, cost_a, cost_b, phi,
           row_number() OVER (ORDER BY phi, run) = 1 AS is_best
    FROM scores
"""


def seed_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gain and price of fairness with 32 centers across five random seeds."""
    return experiments.seed_stability(
        inputs.read_valid_points(spark, data_dir), 32, 10, range(1, 6)
    )


def price_of_fairness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the overall rider cost of fair, standard and single-group depot placements."""
    return experiments.price_of_fairness(
        *inputs.read_pickups_and_centers(spark, data_dir, "depots"), 10
    )


_FOUR_METHODS = (
    "(VALUES ('fair'), ('standard'), ('a_only'), ('b_only')) methods(method)"
)
PRICE_OF_FAIRNESS_SQL = f"""
    {sql.single_fit(sql.PICKUPS, "depots", 10, _FOUR_METHODS)}, {sql.scores()}
    SELECT method, cost_a, cost_b, cost_all,
           cost_all / (SELECT nullif(cost_all, 0) FROM scores WHERE method = 'standard') AS price
    FROM runs LEFT JOIN scores USING (run, method)
"""


def cross_validated_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both methods' group costs on each held-out fold of a 5-fold cross-validation."""
    return experiments.cross_validated_costs(
        *inputs.read_points_and_centers(spark, data_dir, "sweep32"), 5
    )


_FOLDED_POINTS = (
    f"(SELECT ((point_id % 5 + 5) % 5)::INT AS run, features, grp FROM {sql.POINTS})"
)
_FOLD_FITS = sql.fits(
    runs=f"SELECT fold::INT, method, 5, -1 FROM range(5) folds(fold), {sql.BOTH_METHODS}",
    starts=f"SELECT * FROM range(5), {sql.center_set('sweep32')}",
    points=f"""
        SELECT fold, features, grp, 1 FROM range(5) folds(fold), {_FOLDED_POINTS} WHERE run <> fold
    """,
)
CROSS_VALIDATED_COSTS_SQL = f"""
    {_FOLD_FITS}, {sql.scores(_FOLDED_POINTS)}
    SELECT run::INT AS fold, method, n, cost_a, cost_b FROM scores
"""


def fair_kmeans_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-iteration convergence trace of fair k-means on the pickups, with k = 4."""
    return experiments.convergence_trace(
        *inputs.read_pickups_and_centers(spark, data_dir, "city4"), 20
    )


FAIR_KMEANS_CONVERGENCE_SQL = f"""
    {sql.single_fit(sql.PICKUPS, "city4", 20, tolerance=0.0001)}, {sql.scores(centers="history")}
    SELECT round_no, gamma, max_move, cost_a, cost_b
    FROM history LEFT JOIN scores USING (round_no) WHERE round_no > 0 AND cluster_no = 0
"""


def fairness_tradeoff_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute group costs as the main clustering's centers shift from B to A in 63 steps."""
    return stats.fairness_tradeoff_curve(
        *inputs.read_points_and_centers(spark, data_dir, "k100")
    )


FAIRNESS_TRADEOFF_CURVE_SQL = f"""
    WITH steps AS (SELECT step::INT AS step_no, step / 64 AS gamma FROM range(1, 64) steps(step)),
    members AS (
        SELECT cluster_no, grp, share, {sql.coordinates("features")}
        FROM (
            SELECT *, 1 / count(*) OVER (PARTITION BY grp) AS share
            FROM {sql.ASSIGNED_POINTS} WHERE grp IN ('A', 'B')
        )
    ), placed AS (
        SELECT step_no, cluster_no, dim,
               weighted_avg(coord, share * if(grp = 'A', gamma, 1 - gamma)) AS target
        FROM members, steps GROUP BY step_no, cluster_no, dim
    ), costs AS (
        SELECT step_no, sum(share * (coord - target) ^ 2) FILTER (grp = 'A') AS cost_a,
               sum(share * (coord - target) ^ 2) FILTER (grp = 'B') AS cost_b
        FROM members JOIN placed USING (cluster_no, dim) GROUP BY step_no
    )
    SELECT * FROM steps LEFT JOIN costs USING (step_no)
"""
