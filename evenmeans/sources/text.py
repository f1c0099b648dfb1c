"""Text format for points: one `x1,...,xD,label` line per point, with no header or quoting."""

from collections.abc import Mapping
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from evenmeans.functions.vectors import all_finite
from evenmeans.sources import folders
from evenmeans.sources.small import small_frame

GOOD, BLANK = "good", "blank"
# Rejection reasons: the dataset is unknown, the line has the wrong number of fields, or a
# coordinate is not a finite decimal number.
UNLISTED = "unlisted"
WIDTH = "width"
NUMBER = "number"

# Spark's cast validates numeric syntax, but also accepts "1.5f", "0x1p3" and "nan". Allowing
# only these characters before the label restricts coordinates to decimal numbers.
_POINT_LINE_PATTERN = r"\A[-+.0-9eE \t,]*,[^,]*+\z"


class WriteCounts(NamedTuple):
    written: int
    skipped: int


class MalformedLine(ValueError):
    """A parse error in a strict load. `line_no` is 1-based and counts blank lines."""

    def __init__(self, file_name: str, line_no: int, reason: str, line_text: str):
        super().__init__(f"bad {reason} in {file_name}: {line_text} (line {line_no})")
        self.file_name, self.line_no = file_name, line_no


def read_lines(spark: SparkSession, path: str, *metadata_cols: str) -> DataFrame:
    """Read a file, directory or glob into `file_name`, `line_text` and any `metadata_cols`.

    In a `source_file=<name>` partition, `file_name` is the partition value, not the part file name.
    """
    raw_df = spark.read.text(path)
    if "source_file" not in raw_df.columns:
        return raw_df.select(
            "_metadata.file_name", F.col("value").alias("line_text"), *metadata_cols
        )
    if dict(raw_df.dtypes)["source_file"] != "string":
        raw_df = spark.read.schema("value string, source_file string").text(path)
    # Spark reads an empty partition value back as null.
    file_name = F.coalesce("source_file", F.lit("")).alias("file_name")
    return raw_df.select(file_name, F.col("value").alias("line_text"), *metadata_cols)


def _file_name() -> Column:
    return F.coalesce("source_file", "_metadata.file_name").alias("file_name")


def with_line_ids(lines: DataFrame) -> DataFrame:
    """Add a `point_id` right after reading, to distinguish duplicate lines in random sampling.

    IDs are deterministic as long as Spark reads the same files with the same input splits.
    """
    return lines.withColumn("point_id", F.monotonically_increasing_id())


def _count_commas(line: Column) -> Column:
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(",")))


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces and tabs."""
    return line.rlike(r"\A[ \t]*+\z")


def infer_dims(lines: DataFrame) -> int:
    """Return the most common dimension count among lines in the point format, defaulting to 1."""
    line = F.col("line_text")
    by_dims = lines.where(line.rlike(_POINT_LINE_PATTERN)).groupBy(
        _count_commas(line).alias("dims")
    )
    most_common = by_dims.count().orderBy(F.desc("count"), "dims").first()
    return most_common.dims if most_common else 1


def parse_lines(lines: DataFrame, dims: int | Column) -> DataFrame:
    """Parse `line_text`, adding `status`, plus `features` and `grp` (valid only for `good` rows).

    A null `dims` marks the line as unlisted. The label is kept verbatim, even if empty.
    """
    line, dims = F.col("line_text"), F.lit(dims)
    dims_match = _count_commas(line) == dims
    coordinates = F.slice(F.split(line, ","), 1, dims).try_cast("array<double>")
    features = F.when(dims_match & line.rlike(_POINT_LINE_PATTERN), coordinates)
    status = (
        F.when(all_finite("features"), GOOD)
        .when(dims.isNull(), UNLISTED)
        .when(is_blank(line), BLANK)
        .when(~dims_match, WIDTH)
        .otherwise(NUMBER)
    )
    # Explode a one-element array so Catalyst does not inline the parsing into downstream filters.
    parsed_df = lines.withColumn("features", F.explode(F.array(features)))
    return parsed_df.withColumns(
        {"grp": F.substring_index(line, ",", -1), "status": status}
    )


def parse_dataset_lines(
    lines: DataFrame, dims_by_dataset: Mapping[str, int]
) -> DataFrame:
    """Apply `parse_lines` to multiple datasets, using each dataset's expected dimension count."""
    dims_df = small_frame(
        lines.sparkSession, dims_by_dataset.items(), "dataset string, dims int"
    )
    with_dims = lines.join(F.broadcast(dims_df), "dataset", "left")
    return parse_lines(with_dims, F.col("dims")).drop("dims")


def select_valid_points(parsed_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the successfully parsed points, along with any `passthrough_cols`."""
    return parsed_df.where(F.col("status") == GOOD).select(
        *passthrough_cols, "features", "grp"
    )


def select_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return malformed lines with their rejection `reason`. Blank lines are not rejected."""
    rejected_df = parsed_df.where(~F.col("status").isin(GOOD, BLANK))
    return rejected_df.drop("features", "grp").withColumnRenamed("status", "reason")


def drop_parsed_text(parsed_df: DataFrame) -> DataFrame:
    """Set `line_text` to null for successfully parsed lines, halving the data to cache."""
    return parsed_df.withColumn(
        "line_text", F.when(F.col("status") != GOOD, F.col("line_text"))
    )


def fail_on_malformed(parsed_df: DataFrame) -> DataFrame:
    """Add a check that fails the job on a malformed line, reporting its text and file name."""
    message = F.format_string("bad %s in %s: %s", "status", "file_name", "line_text")
    status = F.col("status")
    validated_status = F.when(status.isin(GOOD, BLANK), status).otherwise(
        F.raise_error(message)
    )
    return parsed_df.withColumn("status", validated_status)


def find_first_malformed(
    spark: SparkSession, path: str, dims: int
) -> MalformedLine | None:
    """Return the first malformed line by file name and line number, or None.

    Each input split is aggregated to its line count and first error, so no file has to be sorted or
    read by a single task. The ordered part files of a `source_file` partition count as one file.
    """
    lines = read_lines(spark, path, "_metadata.file_path", "_metadata.file_block_start")
    parsed_df = parse_lines(with_line_ids(lines), dims)
    point_id = F.col("point_id")
    split_cols = ("file_name", "file_path", "file_block_start")
    error = F.when(
        ~F.col("status").isin(GOOD, BLANK), F.struct(point_id, "status", "line_text")
    )
    split_stats = parsed_df.groupBy(*split_cols).agg(
        F.count("*").alias("n"),
        F.min(point_id).alias("start"),
        F.min(error).alias("fault"),
    )
    source_path = F.regexp_replace("file_path", r"(/source_file=[^/]*)/[^/]*$", "$1")
    split_stats = folders.checkpoint(split_stats.withColumn("file", source_path))
    # Sort by path length first, because part file numbers can exceed their zero-padded width.
    sort_cols = F.length("file_path"), "file_path", "file_block_start"
    line_offset = F.sum("n").over(
        Window.partitionBy("file").orderBy(*sort_cols)
    ) - F.col("n")
    numbered_df = split_stats.withColumn(
        "line_no", line_offset + F.col("fault.point_id") - F.col("start") + 1
    )
    row = (
        numbered_df.dropna(subset="line_no")
        .orderBy("file_name", "file", "line_no")
        .first()
    )
    if row is None:
        return None
    return MalformedLine(
        row.file_name, row.line_no, row.fault.status, row.fault.line_text
    )


def read_points(
    spark: SparkSession,
    path: str,
    dims: int | None = None,
    on_malformed: Literal["fail", "skip"] = "fail",
    with_ids: bool = False,
) -> DataFrame:
    """Read point files of any dimension into `features` and `grp`. Blank lines are always skipped.

    If `dims` is omitted, it is inferred in an extra pass. `with_ids` adds a `point_id`, which lets
    random initialization skip the shuffle that counts duplicate points.
    """
    if on_malformed not in ("fail", "skip"):
        raise ValueError("on_malformed must be 'fail' or 'skip'")
    lines = read_lines(spark, path)
    parsed_df = parse_lines(
        with_line_ids(lines) if with_ids else lines, dims or infer_dims(lines)
    )
    if on_malformed == "fail":
        parsed_df = fail_on_malformed(parsed_df)
    return (
        select_valid_points(parsed_df, "point_id")
        if with_ids
        else select_valid_points(parsed_df)
    )


def format_line() -> Column:
    """Format a point as a line. Spark prints doubles with enough digits to round-trip exactly."""
    return F.concat_ws(",", F.col("features").cast("array<string>"), "grp").alias(
        "line_text"
    )


def write_points(points: DataFrame, path: str) -> WriteCounts:
    """Write points to a directory of text files, overwriting previous output.

    Rows the format cannot represent are skipped and counted: those whose label is null or contains
    a comma or line break, and those with non-finite coordinates.
    """
    is_valid_label = F.coalesce(~F.col("grp").rlike(r"[,\r\n]"), F.lit(False))
    flagged_df = points.select(
        "features", "grp", (is_valid_label & all_finite("features")).alias("ok")
    )
    counts = Observation()
    observed_df = flagged_df.observe(
        counts,
        F.count_if("ok").alias("written"),
        F.count_if(~F.col("ok")).alias("skipped"),
    )
    folders.safe_overwrite_writer(
        observed_df.where("ok").select(format_line()), path
    ).text(path)
    return WriteCounts(**counts.get)


def write_partitioned_lines(
    lines: DataFrame, root: str, *partition_cols: str, append: bool = False
) -> None:
    """Write lines as text files partitioned by `partition_cols`.

    If present, `file_name` adds a partition level so quarantined lines can be traced to their file.
    """
    if "file_name" in lines.columns:
        lines = lines.withColumnRenamed("file_name", "source_file")
        partition_cols = (*partition_cols, "source_file")
    lines = lines.select(*partition_cols, "line_text")
    writer = (
        lines.write.mode("append")
        if append
        else folders.safe_overwrite_writer(lines, root)
    )
    writer.partitionBy(*partition_cols).text(root)


def write_sorted_partitions(lines: DataFrame, root: str, *partition_cols: str) -> None:
    """Like `write_partitioned_lines`, but sort each source file by `line_id` across its parts."""
    sort_cols = (*partition_cols, "file_name", "line_id")
    write_partitioned_lines(
        lines.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols),
        root,
        *partition_cols,
    )


def write_dataset_partitions(lines: DataFrame, root: str, append: bool = False) -> None:
    """Write lines as text files partitioned by dataset, under `<root>/dataset=<name>`."""
    write_partitioned_lines(lines, root, "dataset", append=append)


def read_dataset_partitions(
    spark: SparkSession, root: str, stream: bool = False
) -> DataFrame:
    """Read the `<root>/dataset=<name>` partitions into `dataset`, `file_name` and `line_text`.

    File names follow `read_lines`. The partition layout is inferred from files present at startup.
    """
    sample_file = folders.find_data_file(spark, root)
    if sample_file is None and not stream:
        return small_frame(
            spark, [], "dataset string, file_name string, line_text string"
        )
    schema = "line_text string, dataset string"
    file_name = F.col("_metadata.file_name")
    if sample_file is not None and sample_file.split("/")[-2].startswith(
        "source_file="
    ):
        schema = f"{schema}, source_file string"
        file_name = _file_name()
    raw_df = (spark.readStream if stream else spark.read).schema(schema).text(root)
    # Spark reads an empty partition value back as null.
    dataset = F.coalesce("dataset", F.lit("")).alias("dataset")
    return raw_df.select(dataset, file_name, "line_text")
