"""Conversions between small DataFrames, such as settings and models, and driver-side values."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_SMALL_ROWS = 200_000
# Maximum number of candidate rows across all tasks in `take_ordered`.
MAX_CANDIDATE_ROWS = 4_000_000


def collect_small(
    df: DataFrame, description: str, limit: int = MAX_SMALL_ROWS
) -> list[Row]:
    """Collect all rows to the driver. Raise rather than truncate if there are more than `limit`."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return rows


def take_ordered(df: DataFrame, num_rows: int, *sort_cols: Column | str) -> list[Row]:
    """Return the first `num_rows` rows ordered by `sort_cols`.

    Each task returns its own top rows, so very large inputs are coalesced to fewer partitions.
    """
    return (
        df.coalesce(max(1, MAX_CANDIDATE_ROWS // num_rows))
        .orderBy(*sort_cols)
        .take(num_rows)
    )


def small_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows. Arrow avoids a Python worker round trip on each use."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
