"""Point preprocessing: projection, validation, counting and repartitioning."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenmeans.functions.draws import DEFAULT_SEED, random_key
from evenmeans.functions.vectors import all_finite, is_vector
from evenmeans.sources.small import small_frame

# Default labels of the two groups that a fair fit balances.
GROUPS = ("A", "B")

# `shuffle_points` numbers the rows within at most 2 ** MAX_RANGE_BITS ranges of the random key.
MAX_RANGE_BITS = 17


def project_features(
    df: DataFrame,
    features: str | Sequence[str],
    group: Column | str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Convert a DataFrame to points, using one array column or several numeric columns.

    Rows with a null label, or with a null, NaN or infinite feature, are dropped. Without `group`,
    all points get an empty label, which is sufficient for standard k-means.
    """
    if isinstance(features, str):
        vector = F.col(features).cast("array<double>")
        checks = [all_finite(features)]
    else:
        columns = [F.col(name).cast("double") for name in features]
        vector = F.array(*columns)
        checks = [F.abs(column) < float("inf") for column in columns]
    label = (
        F.col(group)
        if isinstance(group, str)
        else F.lit("" if group is None else group)
    )
    valid_df = df.where(reduce(and_, checks, label.isNotNull()))
    return valid_df.select(
        *keep, vector.alias("features"), label.cast("string").alias("grp")
    )


def is_valid(dims: int) -> Column:
    """Check that a point has a label and exactly `dims` finite coordinates. Never returns null."""
    return F.col("grp").isNotNull() & is_vector("features", dims)


def keep_valid(points: DataFrame, dims: int) -> DataFrame:
    """Filter to the points that are valid for distance computations."""
    return points.where(is_valid(dims))


def invalid_points(points: DataFrame, dims: int) -> DataFrame:
    """Return the rows that `keep_valid` drops, with the first failed check as `reason`."""
    n_values = F.array_size("features")
    reason = (
        F.when(F.col("features").isNull(), "no_features")
        .when(n_values != dims, "width")
        .when(F.exists("features", F.isnull), "null_value")
        .when(~all_finite("features"), "not_finite")
        .otherwise("no_label")
    )
    return points.where(~is_valid(dims)).withColumns(
        {"reason": reason, "n_values": n_values}
    )


def filter_group(points: DataFrame, *labels: str) -> DataFrame:
    """Filter to the points whose label exactly matches one of `labels`."""
    return points.where(F.col("grp").isin(*labels))


def count_columns(groups: Sequence[str] = GROUPS) -> list[Column]:
    """Return count expressions for all points (`n`) and the two balanced groups (`n_a`, `n_b`)."""
    label_a, label_b = groups
    return [
        F.count("*").alias("n"),
        F.count_if(F.col("grp") == label_a).alias("n_a"),
        F.count_if(F.col("grp") == label_b).alias("n_b"),
    ]


def group_counts(points: DataFrame, groups: Sequence[str] = GROUPS) -> DataFrame:
    """Return one row with `n`, `n_a` and `n_b`, computed in a single pass."""
    return points.agg(*count_columns(groups))


def aggregate_by_position(
    points: DataFrame, dims: int, groups: Sequence[str] = GROUPS
) -> DataFrame:
    """Compute `n`, `n_a` and `n_b` per distinct `features` vector, for use in a weighted fit."""
    coordinates = [F.col("features")[dim].alias(f"x{dim}") for dim in range(dims)]
    counts = points.groupBy(*coordinates).agg(*count_columns(groups))
    features = F.array(*(f"x{dim}" for dim in range(dims)))
    return counts.select(features.alias("features"), "n", "n_a", "n_b")


def repartition_points(points: DataFrame, n_partitions: int) -> DataFrame:
    """Repartition round-robin into `n_partitions`, and add each row's partition id as `split_no`.

    Round-robin ignores column values, so frequent labels, districts or positions cannot cause skew.
    """
    return points.repartition(n_partitions).withColumn(
        "split_no", F.spark_partition_id()
    )


def shuffle_points(
    points: DataFrame, id_column: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add `place`, each row's zero-based index in a random order set by the seed and unique ids.

    A global row number would run in a single task. Instead, rows are bucketed by random key range,
    numbered within each bucket, and offset by the total size of the preceding buckets.
    """
    spark = points.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    range_bits = min((8 * n_partitions).bit_length(), MAX_RANGE_BITS)
    sort_key = random_key(seed, id_column)
    bucketed = points.withColumn("key_range", F.shiftright(sort_key, 64 - range_bits))

    offsets, total = [], 0
    for key_range, size in sorted(bucketed.groupBy("key_range").count().collect()):
        offsets.append((key_range, total))
        total += size
    offsets_df = small_frame(spark, offsets, "key_range bigint, range_start bigint")

    local_rank = F.row_number().over(
        Window.partitionBy("key_range").orderBy(sort_key, id_column)
    )
    joined = bucketed.join(F.broadcast(offsets_df), "key_range")
    return joined.select(
        *points.columns, (F.col("range_start") + local_rank - 1).alias("place")
    )
