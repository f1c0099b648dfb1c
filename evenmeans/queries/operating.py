"""Jobs that persist state to files: saved models and incrementally updated tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenmeans.operators.history import assignment_history, costs_as_of
from evenmeans.plans import deploy, resumable
from evenmeans.plans.maintenance import AssignmentTable, StatisticsTable
from evenmeans.queries import inputs, sql
from evenmeans.sources.folders import make_unique_folder
from evenmeans.sources.models import ModelHistory
from evenmeans.sources.tables import read_table, write_table

_CORRECTED_POINTS = f"""(
    SELECT * FROM (
        SELECT * FROM points WHERE point_id NOT IN (SELECT point_id FROM point_changes)
        UNION ALL
        SELECT point_id, district_id, features, grp FROM point_changes
        QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY changed_at DESC, change_id DESC)
                = 1 AND NOT is_removal
    ) WHERE {sql.is_valid(7)}
)"""


def fair_kmeans_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a 20-iteration fair fit after four iterations, resume it, and return its saved history."""
    pickups, initial_centers = inputs.read_pickups_and_centers(spark, data_dir, "city4")
    history = ModelHistory(spark, make_unique_folder(spark, "resumable-fit"))
    resumable.initialize_fit(history, initial_centers, iterations=20)
    resumable.resume_fit(history, pickups, stop_after=4)
    resumable.resume_fit(history, pickups)
    saved_centers = history.table().selectExpr(
        "int(version) AS round_no", "cluster_no", "center"
    )
    return inputs.explode_by_dimension(
        saved_centers, ["round_no", "cluster_no"], coord="center"
    )


FAIR_KMEANS_RESUME_SQL = f"""
    {sql.single_fit(sql.PICKUPS, "city4", 20)}
    SELECT round_no, cluster_no, {sql.coordinates("center")} FROM history
"""


def daily_warm_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one warm-start fair update on each date's pickups and return the depots by date."""
    pickups, depots = inputs.read_pickups_and_centers(spark, data_dir, "depots")
    history = ModelHistory(spark, make_unique_folder(spark, "daily-refit"))
    resumable.refit_daily(
        history, pickups, "picked_at", depots, arrival_column="received_at"
    )
    daily_centers = resumable.read_daily_centers(history).withColumnRenamed(
        "date", "pickup_date"
    )
    return inputs.explode_by_dimension(
        daily_centers, ["pickup_date", "cluster_no"], coord="center"
    )


def fit_save_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload a fair depot model, score the pickups, and aggregate by cluster and group."""
    pickups, depots = inputs.read_pickups_and_centers(spark, data_dir, "depots")
    output_dir = make_unique_folder(spark, "deployment")
    deploy.train_model(pickups, depots, 10, f"{output_dir}/model.json")
    scores = deploy.score_points(
        pickups, f"{output_dir}/model.json", f"{output_dir}/scores", ["pickup_id"]
    )
    cost = F.avg(F.col("dist") * F.col("dist"))
    return scores.groupBy("cluster_no", "grp").agg(
        F.count("*").alias("n"), cost.alias("cost")
    )


FIT_SAVE_AND_SCORE_SQL = f"""
    {sql.single_fit(sql.PICKUPS, "depots", 10)}, {sql.scores()}
    SELECT cluster_no, grp, count(*) AS n, avg(cost) AS cost FROM scored GROUP BY cluster_no, grp
"""


def upsert_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the assignment table for the `k100` centers and merge `point_changes` into it."""
    table = AssignmentTable(spark, make_unique_folder(spark, "assignments"))
    table.build(
        read_table(spark, data_dir, "points"),
        inputs.center_set(spark, data_dir, "k100"),
    )
    table.apply(read_table(spark, data_dir, "point_changes"))
    return table.read()


UPSERT_ASSIGNMENTS_SQL = f"""
    SELECT point_id, district_id, grp, cluster_no, dist
    FROM {sql.assigned(_CORRECTED_POINTS, "k100")}
"""


def refresh_cluster_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the `k100` cluster statistics table and update it incrementally from `point_changes`."""
    points = read_table(spark, data_dir, "points")
    table = StatisticsTable(spark, make_unique_folder(spark, "cluster-statistics"))
    table.build(points, inputs.center_set(spark, data_dir, "k100"))
    table.apply(points, read_table(spark, data_dir, "point_changes"))
    return table.read()


REFRESH_CLUSTER_STATS_SQL = f"""
    SELECT cluster_no, grp, dim, count(*) AS n, avg(coord) AS mu, n * var_pop(coord) AS delta
    FROM (SELECT *, {sql.coordinates("features")} FROM {sql.assigned(_CORRECTED_POINTS, "k100")})
    GROUP BY cluster_no, grp, dim
"""


def group_cost_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each point's assignment history and compute group costs as of each change date."""
    points, changes = (
        read_table(spark, data_dir, name) for name in ("points", "point_changes")
    )
    history = assignment_history(
        points, changes, inputs.center_set(spark, data_dir, "k100")
    )
    saved_history = write_table(
        history, make_unique_folder(spark, "assignment-history")
    )
    return costs_as_of(
        saved_history, changes.select(F.to_date("changed_at").alias("as_of_date"))
    )


_POINTS_BY_DATE = f"""(
    SELECT * FROM (
        SELECT as_of_date, features, grp
        FROM (SELECT DISTINCT changed_at::DATE AS as_of_date FROM point_changes)
        JOIN (FROM points UNION ALL BY NAME FROM point_changes)
            ON changed_at IS NULL OR changed_at::DATE <= as_of_date
        QUALIFY row_number() OVER (
            PARTITION BY as_of_date, point_id ORDER BY changed_at DESC NULLS LAST, change_id DESC
        ) = 1 AND is_removal IS NOT TRUE
    ) WHERE {sql.is_valid(7)}
)"""
GROUP_COST_HISTORY_SQL = f"""
    SELECT *, max(cost) OVER (PARTITION BY as_of_date) AS phi
    FROM (
        SELECT as_of_date, grp, count(*) AS n, avg(cost) AS cost
        FROM {sql.assigned(_POINTS_BY_DATE, "k100")} GROUP BY as_of_date, grp
    )
"""
