"""Queries for ingesting, exporting, validating and profiling points."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenmeans.operators import points, stats
from evenmeans.plans import ingest
from evenmeans.queries import inputs, sql
from evenmeans.sources import text
from evenmeans.sources.folders import make_unique_folder
from evenmeans.sources.tables import read_table

log = logging.getLogger(__name__)


def read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the points of every listed dataset from text files partitioned by dataset."""
    output_dir = make_unique_folder(spark, "read-points")
    dataset_dims = inputs.read_dataset_dims(spark, data_dir)
    lines = read_table(spark, data_dir, "point_lines").where(
        F.col("dataset").isin(list(dataset_dims))
    )
    text.write_dataset_partitions(lines, f"{output_dir}/files")
    parsed_lines = text.parse_dataset_lines(
        text.read_dataset_partitions(spark, f"{output_dir}/files"), dataset_dims
    )
    return ingest.write_lines_by_status(parsed_lines, f"{output_dir}/lines", "dataset")


READ_POINTS_SQL = (
    f"SELECT dataset, features, grp FROM {sql.CHECKED_LINES} WHERE status = 'good'"
)


def write_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the valid points as text and read them back."""
    path = f"{make_unique_folder(spark, 'write-points')}/points"
    counts = text.write_points(inputs.read_valid_points(spark, data_dir), path)
    level = logging.WARNING if counts.skipped else logging.INFO
    log.log(level, "%d points written, %d could not be written: %s", *counts, path)
    return text.read_points(spark, path, inputs.POINT_DIMS)


WRITE_POINTS_SQL = rf"""
    SELECT features, grp FROM {sql.POINTS} WHERE NOT regexp_matches(grp, '[,\r\n]')
"""


def ingest_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw lines, quarantine invalid ones, and return line counts by file and status."""
    lines = read_table(spark, data_dir, "point_lines")
    dataset_dims = inputs.read_dataset_dims(spark, data_dir)
    return ingest.ingest_lines(
        lines, dataset_dims, make_unique_folder(spark, "ingest-points")
    ).files


INGEST_POINTS_SQL = f"""
    SELECT dataset, file_name, status, count(*) AS n,
           bool_and(status IN ('good', 'blank')) OVER (PARTITION BY dataset, file_name) AS file_ok
    FROM {sql.CHECKED_LINES} GROUP BY dataset, file_name, status
"""


def validate_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split `points` into valid and quarantined rows, and return each rejected row's reason."""
    raw_points = read_table(spark, data_dir, "points")
    output_dir = make_unique_folder(spark, "validate-points")
    quarantine = ingest.validate_points(
        raw_points, inputs.POINT_DIMS, output_dir
    ).quarantine
    return quarantine.select("point_id", "reason", "n_values")


VALIDATE_POINTS_SQL = """
    SELECT point_id,
           CASE WHEN features IS NULL THEN 'no_features'
                WHEN len(features) <> 7 THEN 'width'
                WHEN list_count(features) < 7 THEN 'null_value'
                WHEN len(list_filter(features, lambda v: isfinite(v))) < 7 THEN 'not_finite'
                WHEN grp IS NULL THEN 'no_label' END AS reason,
           len(features)::INT AS n_values
    FROM points WHERE reason IS NOT NULL
"""


def project_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble five resident columns of mixed types into feature vectors, labeled by sex."""
    return inputs.read_resident_points(spark, data_dir, "sex", keep=["resident_id"])


PROJECT_FEATURES_SQL = f"SELECT resident_id, features, grp FROM {sql.residents('sex')}"


def filter_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid points in group B."""
    return points.filter_group(inputs.read_valid_points(spark, data_dir), "B").drop(
        "grp"
    )


FILTER_GROUP_SQL = (
    f"SELECT point_id, district_id, features FROM {sql.POINTS} WHERE grp = 'B'"
)


def group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid points overall and in groups A and B."""
    return points.group_counts(inputs.read_valid_points(spark, data_dir))


GROUP_COUNTS_SQL = f"SELECT {sql.COUNTS} FROM {sql.POINTS}"


def repartition_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition the valid points evenly into 16 partitions and add each row's partition ID."""
    valid_points = inputs.read_valid_points(spark, data_dir).select(
        "point_id", "grp", "features"
    )
    return points.repartition_points(valid_points, 16)


def shuffle_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index of every row of `points`, valid or not, in a reproducible random order."""
    raw_points = read_table(spark, data_dir, "points").select("point_id", "grp")
    return points.shuffle_points(raw_points, "point_id")


def collapse_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pickups by position, with total and per-group counts."""
    positions = points.aggregate_by_position(
        inputs.read_pickup_points(spark, data_dir), dims=2
    )
    return positions.selectExpr(
        "features[0] AS lat", "features[1] AS lon", "n", "n_a", "n_b"
    )


COLLAPSE_POSITIONS_SQL = (
    f"SELECT lat, lon, {sql.COUNTS} FROM {sql.PICKUPS} GROUP BY lat, lon"
)


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's mean, standard deviation and range by group, for comparing groups."""
    return stats.feature_profile(
        inputs.read_valid_points(spark, data_dir), inputs.POINT_DIMS
    )


FEATURE_PROFILE_SQL = f"""
    SELECT grp, dim, count(*) AS n, avg(coord) AS mu, stddev_pop(coord) AS sd,
           min(coord) AS lo, max(coord) AS hi
    FROM (SELECT grp, {sql.coordinates("features")} FROM {sql.POINTS}) GROUP BY grp, dim
"""
