"""Streaming assignment of points to the deployed centers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from evenmeans.operators.assign import assign_nearest
from evenmeans.sources.centers import CentersLike, as_centers
from evenmeans.sources.small import collect_small
from evenmeans.streaming.runner import Trigger, start_query
from evenmeans.streaming.sinks import OutputTable

# Broadcast a batch's IDs only if it has at most this many rows.
MAX_BROADCAST_IDS = 1_000_000


class AssignmentJob:
    """Appends each point's nearest center to a table exactly once, despite duplicate deliveries.

    Duplicates can arrive arbitrarily late, so a watermark cannot safely evict IDs from a state
    store. Instead, batches are deduplicated against the output table, which is partitioned by the
    date of `time_column`. Duplicates must have the same value in that column. Each batch reads only
    its own date partitions, skips files outside its time and ID ranges, and filters the stored IDs
    to its duplicates before any shuffle.
    """

    def __init__(
        self, folder: str, centers: CentersLike, id_column: str, time_column: str
    ):
        self._folder = folder
        self._centers = as_centers(centers)
        self._id, self._time = id_column, time_column
        self._table = OutputTable(
            f"{folder}/assignments",
            f"{id_column} bigint, grp string, cluster_no int, dist double, "
            "time timestamp_ntz, day string, batch_id bigint",
        )

    def start(self, points: DataFrame, trigger: Trigger = None) -> StreamingQuery:
        time_col = F.col(self._time).cast("timestamp_ntz")
        day = F.coalesce(time_col.cast("date").cast("string"), F.lit("undated"))
        columns = F.col(self._id).cast("bigint"), "grp", "cluster_no", "dist"
        assigned_df = assign_nearest(points, self._centers)
        output_df = assigned_df.select(
            *columns, time_col.alias("time"), day.alias("day")
        )
        return start_query(output_df, self._append_new, self._folder, trigger)

    def _append_new(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            deduped_df = batch_df.dropDuplicates([self._id])
            new_df = deduped_df.join(
                self._repeated_ids(batch_df, batch_id), self._id, "left_anti"
            )
            output_df = new_df.withColumn("batch_id", F.lit(batch_id))
            self._table.replace_partitions(output_df, "day", "batch_id")
        finally:
            batch_df.unpersist()

    def _repeated_ids(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the IDs in this batch that were already written by earlier batches."""
        day_counts = collect_small(
            batch_df.groupBy("day").count(), "dates in one batch"
        )
        id_col, time_col = F.col(self._id), F.col("time")
        bounds = (
            F.min(id_col),
            F.max(id_col),
            F.min(time_col).cast("string"),
            F.max(time_col).cast("string"),
        )
        min_id, max_id, *time_bounds = batch_df.agg(*bounds).first()
        in_time_range = (
            time_col.between(*(F.lit(ts).cast("timestamp_ntz") for ts in time_bounds))
            | time_col.isNull()
        )
        existing_df = self._table.read(
            batch_df.sparkSession, [f"day={day}" for day, _ in day_counts]
        )
        # Ignore output from a previous attempt at this batch, since it is about to be overwritten.
        prior_batches_df = existing_df.where(F.col("batch_id") < batch_id)
        candidate_ids = prior_batches_df.where(
            in_time_range & id_col.between(min_id, max_id)
        ).select(id_col)
        incoming_ids = batch_df.select(id_col)
        if sum(count for _, count in day_counts) <= MAX_BROADCAST_IDS:
            incoming_ids = F.broadcast(incoming_ids)
        return candidate_ids.join(incoming_ids, self._id, "left_semi")

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the ID, `grp`, `cluster_no` and `dist` of every point assigned so far."""
        return self._table.read(spark).drop("time", "day", "batch_id")
