"""Lookup joins that handle skewed join keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from evenmeans.sources.folders import checkpoint

MAX_BROADCAST_BYTES = 16 << 20
# In a shuffle join, a key with more rows than this is salted into buckets of about this size.
ROWS_PER_PIECE = 200_000
_ROW_OVERHEAD_BYTES = 32


def _field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, NumericType):
        return F.lit(8)
    return F.coalesce(F.octet_length(F.col(field.name).cast("string")), F.lit(0)) + 8


def _is_broadcastable(df: DataFrame) -> bool:
    row_bytes = sum(map(_field_bytes, df.schema), F.lit(_ROW_OVERHEAD_BYTES))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def lookup_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join `rows` to `lookup`, which should have few rows per key and be cheap to read twice.

    The lookup table is broadcast if its measured size allows it. Otherwise both sides are shuffled,
    with each hot key salted across several buckets and its lookup rows replicated to all of them.
    To match null keys, wrap them in a struct.
    """
    if _is_broadcastable(lookup):
        return rows.join(F.broadcast(lookup), key, how)

    buckets = F.ceil(F.count("*") / ROWS_PER_PIECE).cast("int").alias("_pieces")
    hot_keys = checkpoint(
        rows.groupBy(F.col(key).alias("_key")).agg(buckets).where("_pieces > 1")
    )
    # If there are too many hot keys to broadcast, the smaller ones each hold a tiny fraction of
    # the rows and can stay unsalted.
    min_buckets = 2
    while not _is_broadcastable(hot_keys.where(F.col("_pieces") >= min_buckets)):
        min_buckets *= 4
    hot_keys = F.broadcast(hot_keys.where(F.col("_pieces") >= min_buckets))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(hot_keys, F.col(key).eqNullSafe(F.col("_key")), "left")
        return joined.withColumn("_salt", salt).drop("_key", "_pieces")

    num_salts = F.coalesce("_pieces", F.lit(1))
    # Salting by source partition also distributes exact duplicate rows.
    rows = add_salt(rows, F.spark_partition_id() % num_salts)
    lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return rows.join(lookup, [key, "_salt"], how).drop("_salt")
