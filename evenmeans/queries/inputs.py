"""Helpers for reading tables as points and centers, and flattening vectors in query results."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenmeans.operators.points import keep_valid, project_features
from evenmeans.plans.compare import DatasetSettings
from evenmeans.sources.centers import as_center_sets, as_centers
from evenmeans.sources.small import collect_small
from evenmeans.sources.tables import read_table

POINT_DIMS = 7
EMBEDDING_DIMS = 64
MEASURES = ("age_years", "schooling_years", "weekly_hours", "income", "commute_km")


def read_valid_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows of `points` that have a group label and seven finite coordinates."""
    return keep_valid(read_table(spark, data_dir, "points"), POINT_DIMS)


def as_pickup_points(pickups: DataFrame) -> DataFrame:
    """Convert pickups with a group label and finite coordinates to (latitude, longitude) points."""
    passthrough_columns = ("pickup_id", "picked_at", "received_at", "riders")
    return project_features(pickups, ("lat", "lon"), "grp", passthrough_columns)


def read_pickup_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return as_pickup_points(read_table(spark, data_dir, "pickups"))


def read_resident_points(
    spark: SparkSession, data_dir: str, group_column: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Read residents with five finite features and a non-null label in `group_column` as points."""
    return project_features(
        read_table(spark, data_dir, "residents"), MEASURES, group_column, keep
    )


def read_embedding_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read complete embeddings as points, mapping classes below 8 to group A and the rest to B."""
    group_label = F.when(F.col("label") < 8, "A").when(F.col("label") >= 8, "B")
    embeddings = read_table(spark, data_dir, "embeddings")
    complete_embeddings = embeddings.where(F.array_size("embedding") == EMBEDDING_DIMS)
    return project_features(complete_embeddings, "embedding", group_label, ["vec_id"])


def center_set(spark: SparkSession, data_dir: str, name: str) -> np.ndarray:
    centers = read_table(spark, data_dir, "start_centers")
    return as_centers(centers.where(F.col("center_set") == name))


def read_center_sets(
    spark: SparkSession, data_dir: str, *kinds: str
) -> dict[str, np.ndarray]:
    centers = read_table(spark, data_dir, "start_centers")
    return as_center_sets(centers.where(F.col("set_kind").isin(*kinds)))


def read_points_and_centers(
    spark: SparkSession, data_dir: str, center_set_name: str
) -> tuple[DataFrame, np.ndarray]:
    """Read the valid points and the named center set."""
    return read_valid_points(spark, data_dir), center_set(
        spark, data_dir, center_set_name
    )


def read_pickups_and_centers(
    spark: SparkSession, data_dir: str, center_set_name: str
) -> tuple[DataFrame, np.ndarray]:
    """Read the pickup points and the named center set."""
    return read_pickup_points(spark, data_dir), center_set(
        spark, data_dir, center_set_name
    )


def read_dataset_settings(spark: SparkSession, data_dir: str) -> list[DatasetSettings]:
    rows = collect_small(read_table(spark, data_dir, "datasets"), "datasets")
    return sorted(DatasetSettings(*row) for row in rows)


def read_dataset_dims(spark: SparkSession, data_dir: str) -> dict[str, int]:
    return {
        settings.dataset: settings.dims
        for settings in read_dataset_settings(spark, data_dir)
    }


def explode_by_dimension(
    df: DataFrame, keys: Sequence[str], **vector_columns: str
) -> DataFrame:
    """Explode vector columns into one row per dimension, with a `dim` column after `keys`.

    Each `name=column` argument replaces that vector with its element at `dim`, aliased as `name`.
    """
    aliases = {column: name for name, column in vector_columns.items()}
    exploded = df.select(
        "*", F.posexplode(next(iter(aliases))).alias("dim", "_element")
    )
    value_columns = [
        (
            F.col(column)[F.col("dim")].alias(aliases[column])
            if column in aliases
            else column
        )
        for column in df.columns
        if column not in keys
    ]
    return exploded.select(*keys, "dim", *value_columns)
