"""Join rows to per-key summaries when the join key may be both high-cardinality and skewed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 32 << 20
# In a shuffle join, keys are salted so that no bucket holds much more than 1 / PIECES of the rows.
PIECES = 16_384


class SummaryJoin:
    """Broadcasts summaries that fit within the size limit, and otherwise salts hot keys.

    `key_counts` has one row per key with its row count `n`. It is read several times, so it should
    be checkpointed. `summary_bytes` bounds the size of one key's summary, excluding the key.
    """

    def __init__(self, key_counts: DataFrame, key: str, summary_bytes: int = 64):
        row_bytes = (
            F.coalesce(F.octet_length(F.col(key).cast("string")), F.lit(0))
            + summary_bytes
        )
        total_bytes, total_rows = key_counts.agg(F.sum(row_bytes), F.sum("n")).first()
        self._key = key
        self._broadcast = (total_bytes or 0) <= MAX_BROADCAST_BYTES
        n_salts = (
            F.ceil(F.col("n") / (total_rows or 1) * PIECES).cast("int").alias("_pieces")
        )
        # Safe to broadcast: fewer than PIECES keys can each hold more than 1 / PIECES of the rows.
        self._hot_keys = F.broadcast(
            key_counts.select(key, n_salts).where(F.col("_pieces") > 1)
        )

    def _with_pieces(self, frame: DataFrame) -> DataFrame:
        return frame.join(self._hot_keys, self._key, "left").fillna(1, ["_pieces"])

    def _salted(self, rows: DataFrame) -> DataFrame:
        if "_salt" in rows.columns:
            return rows
        # Salting by source partition also distributes exact duplicate rows.
        salt = F.pmod(F.spark_partition_id(), "_pieces")
        return self._with_pieces(rows).withColumn("_salt", salt).drop("_pieces")

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Partition and sort rows before caching so repeated joins do not shuffle them."""
        if self._broadcast:
            return rows
        join_keys = (self._key, "_salt")
        return (
            self._salted(rows).repartition(*join_keys).sortWithinPartitions(*join_keys)
        )

    def join(
        self, rows: DataFrame, summary: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join `rows` to a summary whose keys are a subset of those in `key_counts`."""
        if self._broadcast:
            return rows.join(F.broadcast(summary), self._key, how)
        salts = F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1))
        salted_summary = (
            self._with_pieces(summary).withColumn("_salt", salts).drop("_pieces")
        )
        return (
            self._salted(rows)
            .join(salted_summary, [self._key, "_salt"], how)
            .drop("_salt")
        )
