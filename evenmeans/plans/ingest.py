"""Validate input before clustering. Invalid rows are quarantined rather than silently dropped."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evenmeans.operators.points import invalid_points, keep_valid
from evenmeans.sources import text
from evenmeans.sources.tables import write_table


class IngestResult(NamedTuple):
    """Output tables of `ingest_lines`."""

    points: DataFrame
    quarantine: DataFrame
    files: DataFrame


class ValidationResult(NamedTuple):
    """Output tables of `validate_points`."""

    points: DataFrame
    quarantine: DataFrame


def ingest_lines(
    lines: DataFrame,
    dims_by_dataset: Mapping[str, int],
    output_dir: str,
    carry: Sequence[str] = (),
) -> IngestResult:
    """Parse and validate text lines against the number of dimensions of their dataset.

    `lines` has the columns `dataset`, `file_name` and `line_text`. Overwrites three tables under
    `output_dir`: `points` (partitioned by dataset, with the `carry` columns passed through),
    `quarantine`, and `files` (line counts per file and status, with `file_ok` set if the file has
    no invalid lines).
    """
    parsed = text.drop_parsed_text(
        text.parse_dataset_lines(lines, dims_by_dataset)
    ).persist()
    try:
        valid = text.select_valid_points(parsed, "dataset", *carry)
        points = write_table(valid, f"{output_dir}/points", "dataset").fillna(
            "", ["dataset"]
        )
        quarantine = write_table(
            text.select_rejected_lines(parsed), f"{output_dir}/quarantine"
        )
        file_report = write_table(_build_file_report(parsed), f"{output_dir}/files")
    finally:
        parsed.unpersist()
    return IngestResult(points, quarantine, file_report)


def write_lines_by_status(
    parsed: DataFrame, output_dir: str, *passthrough_cols: str
) -> DataFrame:
    """Write the non-blank parsed lines in a single pass and return the valid points.

    The table at `output_dir` is partitioned by `status`. All partitions except `good` hold
    quarantined rows.
    """
    non_blank = text.drop_parsed_text(parsed).where(F.col("status") != text.BLANK)
    return text.select_valid_points(
        write_table(non_blank, output_dir, "status"), *passthrough_cols
    )


def _build_file_report(parsed: DataFrame) -> DataFrame:
    counts = parsed.groupBy("dataset", "file_name", "status").agg(
        F.count("*").alias("n")
    )
    all_valid = F.bool_and(F.col("status").isin(text.GOOD, text.BLANK))
    return counts.withColumn(
        "file_ok", all_valid.over(Window.partitionBy("dataset", "file_name"))
    )


def validate_points(points: DataFrame, dims: int, output_dir: str) -> ValidationResult:
    """Split parsed points into the `points` and `quarantine` tables under `output_dir`."""
    return ValidationResult(
        write_table(keep_valid(points, dims), f"{output_dir}/points"),
        write_table(invalid_points(points, dims), f"{output_dir}/quarantine"),
    )
