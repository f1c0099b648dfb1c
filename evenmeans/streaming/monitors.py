"""Streaming cost and drift monitors for deployed cluster centers.

Rows are aggregated by event date no matter how late they arrive, so there is no watermark. The
state holds one row per date and label or cluster, and does not grow with the number of points. Each
micro-batch reads and rewrites only the affected date partitions. Use
`runner.clone_session_with_state_partitions` to set the number of state partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from evenmeans.functions.vectors import aggregate_per_dimension, squared_distance
from evenmeans.operators.assign import assign_nearest
from evenmeans.operators.points import GROUPS, count_columns
from evenmeans.sources.centers import CentersLike, as_centers, centers_frame
from evenmeans.streaming.runner import Trigger, start_query
from evenmeans.streaming.sinks import OutputTable


class DailyCostMonitor:
    """Maintains a table of the mean clustering cost per date and label."""

    def __init__(self, folder: str, centers: CentersLike, time_column: str):
        self._folder = folder
        self._centers = as_centers(centers)
        self._time = time_column
        self._table = OutputTable(
            f"{folder}/costs",
            "date date, grp string, n bigint, cost double, phi double",
        )

    def start(self, points: DataFrame, trigger: Trigger = None) -> StreamingQuery:
        daily_costs = (
            assign_nearest(points.where(F.col(self._time).isNotNull()), self._centers)
            .groupBy(F.col(self._time).cast("date").alias("date"), "grp")
            .agg(F.count("*").alias("n"), F.avg("cost").alias("cost"))
        )
        return start_query(
            daily_costs, self._publish, self._folder, trigger, mode="update"
        )

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        phi = F.max("cost").over(Window.partitionBy("date"))
        keys = ["date", "grp"]
        self._table.revise(
            batch_df, batch_id, keys, lambda df: df.withColumn("phi", phi)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return `n`, mean `cost` and `phi` (the date's maximum cost) per `date` and `grp`."""
        return self._table.read(spark)


class DriftMonitor:
    """Maintains a table of each center's distance from its cluster's sliding-window mean."""

    def __init__(
        self,
        folder: str,
        centers: CentersLike,
        time_column: str,
        window_days: int = 3,
        groups: Sequence[str] = GROUPS,
    ):
        self._folder = folder
        self._centers = as_centers(centers)
        self._time = time_column
        self._window_days = window_days
        self._groups = groups
        self._table = OutputTable(
            f"{folder}/drift",
            "window_start date, cluster_no int, n bigint, n_a bigint, n_b bigint, drift double",
        )

    def start(self, points: DataFrame, trigger: Trigger = None) -> StreamingQuery:
        # Drop the time zone so that windows start at local midnight.
        local_time = F.col(self._time).cast("timestamp_ntz")
        mean = aggregate_per_dimension("avg", "features", self._centers.shape[1])
        window_stats = (
            assign_nearest(points, self._centers)
            .groupBy(
                F.window(local_time, f"{self._window_days} days", "1 day"), "cluster_no"
            )
            .agg(*count_columns(self._groups), mean.alias("mean"))
        )
        return start_query(
            window_stats, self._publish, self._folder, trigger, mode="update"
        )

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        centers_df = centers_frame(batch_df.sparkSession, self._centers)
        drift = F.sqrt(squared_distance("mean", "center", self._centers.shape[1]))
        drift_df = batch_df.join(F.broadcast(centers_df), "cluster_no").select(
            F.col("window.start").cast("date").alias("window_start"),
            "cluster_no",
            "n",
            "n_a",
            "n_b",
            drift.alias("drift"),
        )
        self._table.revise(drift_df, batch_id, ["window_start", "cluster_no"])

    def read(self, spark: SparkSession) -> DataFrame:
        """Return `n`, `n_a`, `n_b` and `drift` per `window_start` and `cluster_no`."""
        return self._table.read(spark)
