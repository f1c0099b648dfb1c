"""Streaming ingestion of point files."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from evenmeans.operators.points import GROUPS
from evenmeans.sources import text
from evenmeans.streaming.runner import Trigger, start_query
from evenmeans.streaming.sinks import OutputTable

_COUNT_COLUMNS = ("n", "n_a", "n_b", "n_rejected")


class LineIngestionJob:
    """Appends valid lines to a points table, quarantines rejected lines, and counts both."""

    def __init__(
        self,
        folder: str,
        dims_by_dataset: Mapping[str, int],
        groups: Sequence[str] = GROUPS,
    ):
        self._folder = folder
        self._widths = dims_by_dataset
        self._groups = groups
        self.points = OutputTable(
            f"{folder}/points", "dataset string, features array<double>, grp string"
        )
        self.quarantine = OutputTable(
            f"{folder}/quarantine",
            "dataset string, file_name string, line_text string, reason string",
        )
        self._batch_counts = OutputTable(
            f"{folder}/counts",
            "dataset string, " + ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS),
        )

    def start(self, lines: DataFrame, trigger: Trigger = None) -> StreamingQuery:
        """Start ingesting a stream of `dataset`, `file_name` and `line_text`, skipping blank lines."""
        non_blank_lines = lines.where(~text.is_blank(F.col("line_text")))
        return start_query(non_blank_lines, self._load_batch, self._folder, trigger)

    def _load_batch(self, lines: DataFrame, batch_id: int) -> None:
        parsed_df = text.drop_parsed_text(
            text.parse_dataset_lines(lines, self._widths)
        ).persist()
        try:
            self.points.append(text.select_valid_points(parsed_df, "dataset"), batch_id)
            self.quarantine.append(text.select_rejected_lines(parsed_df), batch_id)
            self._batch_counts.append(self._count(parsed_df), batch_id)
        finally:
            parsed_df.unpersist()

    def _count(self, parsed_df: DataFrame) -> DataFrame:
        is_valid = F.col("status") == text.GOOD
        conditions = (
            is_valid,
            *(is_valid & (F.col("grp") == label) for label in self._groups),
            ~is_valid,
        )
        counts = [
            F.count_if(condition).alias(name)
            for name, condition in zip(_COUNT_COLUMNS, conditions)
        ]
        return parsed_df.groupBy("dataset").agg(*counts)

    def counts(self, spark: SparkSession) -> DataFrame:
        """Return totals per `dataset`: `n` valid points, `n_a` and `n_b` by group, and `n_rejected`."""
        totals = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
        return self._batch_counts.read(spark).groupBy("dataset").agg(*totals)
