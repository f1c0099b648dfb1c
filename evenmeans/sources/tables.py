"""Parquet input tables for the built-in queries, and helpers for writing job output tables."""

from pyspark.sql import DataFrame, SparkSession

from evenmeans.sources.folders import safe_overwrite_writer

_POINT_VALUE_SCHEMA = "district_id bigint, features array<double>, grp string"

SCHEMAS = {
    "points": f"point_id bigint, {_POINT_VALUE_SCHEMA}",
    "point_changes": (
        "change_id bigint, point_id bigint, changed_at timestamp_ntz, is_removal boolean, "
        + _POINT_VALUE_SCHEMA
    ),
    "point_lines": "line_id bigint, dataset string, file_name string, line_text string",
    "pickups": (
        "pickup_id bigint, picked_at timestamp_ntz, received_at timestamp_ntz, "
        "lat double, lon double, riders int, grp string"
    ),
    "residents": (
        "resident_id bigint, age_years int, schooling_years int, weekly_hours double, "
        "income decimal(12,2), commute_km double, sex string, community string"
    ),
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "start_centers": "center_set string, cluster_no int, set_kind string, center array<double>",
    "datasets": "dataset string, dims int, n_splits int, n_centers int, n_rounds int",
    "mixture_specs": (
        "spec_name string, size_pct int, n_centers int, dims int, a_group_ratio double, "
        "a_center_ratio double, val_min double, val_max double, std_dev double"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def write_table(df: DataFrame, path: str, *partition_cols: str) -> DataFrame:
    """Overwrite the Parquet table at `path` and return a DataFrame that reads it back."""
    safe_overwrite_writer(df, path).partitionBy(*partition_cols).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
