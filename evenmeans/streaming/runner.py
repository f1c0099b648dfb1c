"""Helpers for starting streaming queries and replaying stored tables as streams."""

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

# Keyword arguments for `DataStreamWriter.trigger`, such as {"processingTime": "1 minute"}.
Trigger = Mapping[str, Any] | None
# A `foreachBatch` callback that receives the micro-batch DataFrame and its batch ID.
BatchHandler = Callable[[DataFrame, int], None]

DEFAULT_DELIVERIES = 3


def start_query(
    stream_df: DataFrame,
    handler: BatchHandler,
    folder: str,
    trigger: Trigger,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to `handler` and checkpoints under `folder`."""
    return (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(handler)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def clone_session_with_state_partitions(
    spark: SparkSession, state_partitions: int
) -> SparkSession:
    """Clone a session and set the number of state partitions for its streaming queries.

    Each state partition writes one file per batch, so aggregations with few keys should use few
    partitions. A query takes the count from the session that reads the stream when it first
    starts, and the count cannot change afterwards.
    """
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", state_partitions)
    return session


def delivery_by_hash(*key_columns: str) -> Column:
    """Return a replay batch index derived from a hash of the key columns."""
    return F.pmod(F.xxhash64(*key_columns), F.lit(DEFAULT_DELIVERIES))


def delivery_by_time(
    df: DataFrame, time_column: str, num_batches: int = DEFAULT_DELIVERIES
) -> Column:
    """Return a replay batch index that buckets a non-null time column into equal intervals."""
    epoch_seconds = F.unix_seconds(F.col(time_column).cast("timestamp"))
    min_seconds, max_seconds = df.agg(
        F.min(epoch_seconds), F.max(epoch_seconds)
    ).first()
    if min_seconds is None:
        return F.lit(0)
    return F.floor(
        (epoch_seconds - min_seconds) * num_batches / (max_seconds - min_seconds + 1)
    )


def replay(
    df: DataFrame,
    batch_index: Column,
    write_batch: Callable[[DataFrame], None],
    start_job: Callable[[], StreamingQuery],
    num_batches: int = DEFAULT_DELIVERIES,
) -> None:
    """Backfill a job by simulating scheduled runs: write each batch, then run to termination."""
    for index in range(num_batches):
        write_batch(df.where(batch_index == index))
        start_job().awaitTermination()


def replay_table(
    df: DataFrame,
    batch_index: Column,
    input_dir: str,
    start_job: Callable[[DataFrame], StreamingQuery],
    num_batches: int = DEFAULT_DELIVERIES,
    state_partitions: int | None = None,
) -> None:
    """Run `replay` through a Parquet directory, which `start_job` receives as a stream."""
    spark = df.sparkSession
    if state_partitions is not None:
        spark = clone_session_with_state_partitions(spark, state_partitions)
    reader = spark.readStream.schema(df.schema)
    replay(
        df,
        batch_index,
        lambda batch_df: batch_df.write.mode("append").parquet(input_dir),
        lambda: start_job(reader.parquet(input_dir)),
        num_batches,
    )
