"""Queries that backfill the streaming jobs from the source tables.

Each table is replayed as several batches of files (deliveries). The job resumes from its checkpoint
for each batch and stops after processing it. The query returns the job's final persisted output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from evenmeans.operators.points import keep_valid
from evenmeans.queries import inputs, sql
from evenmeans.sources import text
from evenmeans.sources.centers import coordinates_frame
from evenmeans.sources.folders import make_unique_folder, scratch_folder
from evenmeans.sources.models import Model
from evenmeans.sources.tables import read_table
from evenmeans.streaming import runner
from evenmeans.streaming.assign import AssignmentJob
from evenmeans.streaming.ingest import LineIngestionJob
from evenmeans.streaming.learning import FairUpdateJob, OnlineFairKMeans
from evenmeans.streaming.monitors import DailyCostMonitor, DriftMonitor

# Monitor state has one row per date and group or cluster, regardless of the number of points.
STATE_PARTITIONS = 4


def _replay_pickups(
    spark: SparkSession,
    data_dir: str,
    start_job: Callable[[DataFrame], StreamingQuery],
    deliveries: int = runner.DEFAULT_DELIVERIES,
    state_partitions: int | None = None,
) -> None:
    """Replay the pickups as points through a streaming job, in arrival order."""
    pickups = read_table(spark, data_dir, "pickups")
    delivery_no = runner.delivery_by_time(pickups, "received_at", deliveries)
    with scratch_folder(spark, "inbox") as input_dir:
        runner.replay_table(
            pickups,
            delivery_no,
            input_dir,
            lambda stream: start_job(inputs.as_pickup_points(stream)),
            deliveries,
            state_partitions,
        )


def _coordinates_with_gamma(spark: SparkSession, model: Model) -> DataFrame:
    gamma = F.lit(model.details["gamma"])
    return coordinates_frame(spark, model.centers).withColumn("gamma", gamma)


def stream_ingest_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of text files and return counts of points and rejected lines per dataset."""
    job = LineIngestionJob(
        make_unique_folder(spark, "stream-ingest"),
        inputs.read_dataset_dims(spark, data_dir),
    )
    with scratch_folder(spark, "inbox") as input_dir:
        runner.replay(
            read_table(spark, data_dir, "point_lines"),
            runner.delivery_by_hash("line_id"),
            lambda lines: text.write_dataset_partitions(lines, input_dir, append=True),
            lambda: job.start(
                text.read_dataset_partitions(spark, input_dir, stream=True)
            ),
        )
    return job.counts(spark)


STREAM_INGEST_POINTS_SQL = f"""
    SELECT dataset, count(*) FILTER (status = 'good') AS n,
           count(*) FILTER (status = 'good' AND grp = 'A') AS n_a,
           count(*) FILTER (status = 'good' AND grp = 'B') AS n_b,
           count(*) FILTER (status <> 'good') AS n_rejected
    FROM {sql.CHECKED_LINES} WHERE NOT regexp_full_match(line_text, '[ \\t]*') GROUP BY dataset
"""


def stream_assign_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming pickups and assign each to its nearest depot."""
    depots = inputs.center_set(spark, data_dir, "depots")
    job = AssignmentJob(
        make_unique_folder(spark, "stream-assign"), depots, "pickup_id", "received_at"
    )
    _replay_pickups(spark, data_dir, job.start)
    return job.read(spark)


STREAM_ASSIGN_NEAREST_SQL = f"""
    SELECT DISTINCT pickup_id, grp, cluster_no, dist FROM {sql.ASSIGNED_PICKUPS}
"""


def stream_daily_group_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each group's daily cost for the depots, including late-arriving pickups."""
    depots = inputs.center_set(spark, data_dir, "depots")
    job = DailyCostMonitor(
        make_unique_folder(spark, "stream-costs"), depots, "picked_at"
    )
    _replay_pickups(spark, data_dir, job.start, state_partitions=STATE_PARTITIONS)
    return job.read(spark).withColumnRenamed("date", "pickup_date")


STREAM_DAILY_GROUP_COSTS_SQL = f"""
    SELECT *, max(cost) OVER (PARTITION BY pickup_date) AS phi
    FROM (
        SELECT picked_at::DATE AS pickup_date, grp, count(*) AS n, avg(cost) AS cost
        FROM {sql.ASSIGNED_PICKUPS} WHERE picked_at IS NOT NULL GROUP BY ALL
    )
"""


def stream_center_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each depot's distance from the centroid of its pickups over three-day sliding windows."""
    depots = inputs.center_set(spark, data_dir, "depots")
    job = DriftMonitor(make_unique_folder(spark, "stream-drift"), depots, "picked_at")
    _replay_pickups(spark, data_dir, job.start, state_partitions=STATE_PARTITIONS)
    return job.read(spark)


STREAM_CENTER_DRIFT_SQL = f"""
    SELECT picked_at::DATE - age AS window_start, cluster_no, {sql.COUNTS},
           sqrt(avg(lat - center[1]) ^ 2 + avg(lon - center[2]) ^ 2) AS drift
    FROM {sql.ASSIGNED_PICKUPS} JOIN {sql.center_set("depots")} USING (cluster_no),
         (VALUES (0), (1), (2)) ages(age)
    WHERE picked_at IS NOT NULL GROUP BY window_start, cluster_no
"""


def stream_fair_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all points and return the resulting fair update of the `k100` centers."""
    centers = inputs.center_set(spark, data_dir, "k100")
    job = FairUpdateJob(make_unique_folder(spark, "stream-update"), centers)
    with scratch_folder(spark, "inbox") as input_dir:
        runner.replay_table(
            read_table(spark, data_dir, "points"),
            runner.delivery_by_hash("point_id"),
            input_dir,
            lambda stream: job.start(keep_valid(stream, inputs.POINT_DIMS)),
        )
    return _coordinates_with_gamma(spark, job.model(spark))


STREAM_FAIR_CENTERS_SQL = f"""
    {sql.single_fit(sql.POINTS, "k100", 1)}
    SELECT cluster_no, {sql.coordinates("center")}, gamma FROM fitted
"""


def stream_online_fair_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run online fair k-means on seven batches of pickups, with a decay factor of 0.5 per batch.

    Returns the depot coordinates and the final group weight `gamma`.
    """
    depots = inputs.center_set(spark, data_dir, "depots")
    job = OnlineFairKMeans(
        make_unique_folder(spark, "stream-online"), depots, decay=0.5
    )
    _replay_pickups(spark, data_dir, job.start, deliveries=7)
    return _coordinates_with_gamma(spark, job.model(spark))
