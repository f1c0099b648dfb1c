"""Idempotent Parquet sinks for streaming micro-batches."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from evenmeans.sources import folders
from evenmeans.sources.small import collect_small, small_frame


@dataclass(frozen=True)
class OutputTable:
    """A job's output table. It reads as empty until a batch has written to it."""

    path: str
    schema: str

    def read(
        self, spark: SparkSession, partitions: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the whole table, or only the given partition directories without listing others."""
        requested = (
            [self.path]
            if partitions is None
            else [f"{self.path}/{p}" for p in partitions]
        )
        existing_paths = [path for path in requested if folders.exists(spark, path)]
        if not existing_paths:
            return small_frame(spark, [], self.schema)
        schema = StructType.fromDDL(self.schema)
        reader = spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*existing_paths).select(*schema.names)

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch to its own partition, which is overwritten if the batch is retried."""
        rows.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def replace_partitions(self, rows: DataFrame, *partition_by: str) -> None:
        """Overwrite only the partitions present in `rows` (dynamic partition overwrite)."""
        writer = rows.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(*partition_by).parquet(self.path)

    def revise(
        self,
        updates: DataFrame,
        batch_id: int,
        keys: Sequence[str],
        enrich: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        """Upsert rows by `keys`, reading and rewriting only the affected partitions.

        The first key, a date, is the partition column. `enrich` adds columns that depend on all
        rows of a partition. New partitions are staged before any existing one is overwritten, so
        a batch that fails midway can be retried without losing the rows it did not update.
        """
        spark = updates.sparkSession
        partition_key = keys[0]
        marker_path = f"{self.path}-staged.json"

        def commit(staging_dir: str) -> None:
            folders.write_small_file(
                spark, marker_path, json.dumps({batch_id: staging_dir})
            )
            self.replace_partitions(
                spark.read.schema(self.schema).parquet(staging_dir), partition_key
            )
            folders.write_small_file(spark, marker_path, "{}")

        pending_commits = {}
        if folders.exists(spark, marker_path):
            pending_commits = json.loads(folders.read_small_file(spark, marker_path))
        updates.persist()
        try:
            dates = updates.select(F.col(partition_key).cast("string")).distinct()
            affected_partitions = [
                f"{partition_key}={row[0]}"
                for row in collect_small(dates, "dates in a batch")
            ]
            if str(batch_id) in pending_commits:
                commit(pending_commits[str(batch_id)])
            elif affected_partitions:
                existing = self.read(spark, affected_partitions).select(
                    *updates.columns
                )
                merged = existing.join(updates, list(keys), "left_anti").unionByName(
                    updates
                )
                with folders.scratch_folder(
                    spark, "revision", keep_on_error=True
                ) as staging_dir:
                    enrich(merged.repartition(partition_key)).write.mode(
                        "append"
                    ).parquet(staging_dir)
                    commit(staging_dir)
        finally:
            updates.unpersist()
