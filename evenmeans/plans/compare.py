"""Main job: fit standard and fair k-means from the same initial centers and compare their fairness."""

import logging
import time
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from numbers import Integral
from typing import Literal, NamedTuple

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from evenmeans.functions import placement
from evenmeans.functions.draws import DEFAULT_SEED
from evenmeans.operators.blocks import PointBlocks
from evenmeans.operators.costs import Score, score_models
from evenmeans.operators.kmeans import (
    STANDARD_TOLERANCE,
    CentersOrK,
    build_blocks,
    resolve_initial_centers,
)
from evenmeans.operators.lloyd import FitSpec, ScopedCenters, fit_models
from evenmeans.operators.points import GROUPS
from evenmeans.operators.seeding import first_distinct_positions
from evenmeans.plans.ingest import ingest_lines
from evenmeans.sources import folders, text
from evenmeans.sources.models import Model
from evenmeans.sources.small import small_frame
from evenmeans.sources.tables import write_table

log = logging.getLogger(__name__)

METHODS = ("standard", "fair")
SUMMARY_SCHEMA = (
    "n bigint, n_a bigint, n_b bigint, phi_standard double, phi_fair double"
)
STRICT_SCHEMA = (
    "dataset string, status string, bad_file string, bad_line bigint, n bigint, n_a bigint, "
    "n_b bigint, seeds array<double>, phi_standard double, phi_fair double"
)
TIMED_PHASES = (
    "seeding",
    "standard_fit",
    "fair_fit",
    "standard_scoring",
    "fair_scoring",
)
WORKER_COUNTS = (2, 4, 8, 16)

# Maximum number of dataset comparisons submitted to Spark concurrently.
CONCURRENT_DATASETS = 8

OnMalformed = Literal["quarantine", "fail"]


@dataclass(frozen=True)
class Comparison:
    """Centers and scores by method, phase durations in milliseconds, and the shared initial centers.

    Each fit duration includes seeding.
    """

    centers: dict[str, np.ndarray]
    scores: dict[str, Score]
    millis: dict[str, int]
    start: np.ndarray

    def summary(self) -> tuple[int, int, int, float | None, float | None]:
        """Return a row matching `SUMMARY_SCHEMA`."""
        standard, fair = (self.scores[method] for method in METHODS)
        return fair.n, fair.n_a, fair.n_b, standard.phi, fair.phi

    def describe(self) -> str:
        """Format the counts, both objectives (to four decimals) and timings as a readable report."""
        n, n_a, n_b, *objectives = self.summary()
        lines = [f"points: N={n} NA={n_a} NB={n_b}"]
        for method, phi in zip(METHODS, objectives):
            formatted_phi = "undefined" if phi is None else f"{phi:.4f}"
            lines.append(f"worst group's cost, {method} centers: {formatted_phi}")
        if objectives[0]:
            lines.append(
                f"fair as a share of standard: {objectives[1] / objectives[0]:.1%}"
            )
        for phase, ms in self.millis.items():
            suffix = ", included in each fit" if phase == "seeding" else ""
            lines.append(f"{phase.replace('_', ' ')}: {ms} ms{suffix}")
        return "\n".join(lines)


class FileComparison(NamedTuple):
    """The comparison and text report returned by `compare_files`."""

    comparison: Comparison
    report: str


class DatasetSettings(NamedTuple):
    """A dataset's name, dimensionality, and number of partitions (L), clusters (K) and iterations (M)."""

    dataset: str
    dims: int
    partitions: int
    k: int
    iterations: int


def compare_blocks(
    blocks: PointBlocks,
    start: CentersOrK,
    iterations: int,
    *,
    groups: Sequence[str] = GROUPS,
    seed: int = DEFAULT_SEED,
    standard_tolerance: float = STANDARD_TOLERANCE,
    time_apart: bool = False,
) -> Comparison:
    """Compare standard and fair k-means on cached blocks.

    The two fits share each pass over the data, unless `time_apart` is set to time them separately.
    """
    millis: dict[str, int] = {}

    @contextmanager
    def timed(phase: str) -> Iterator[None]:
        start_time = time.perf_counter()
        yield
        millis[phase] = round(1000 * (time.perf_counter() - start_time))

    with timed("seeding"):
        initial_centers = resolve_initial_centers(blocks, start, seed)
    if len(initial_centers) == 0:
        empty_scores = dict.fromkeys(METHODS, Score())
        return Comparison(
            dict.fromkeys(METHODS, initial_centers),
            empty_scores,
            millis,
            initial_centers,
        )

    specs = {
        "standard": FitSpec(
            initial_centers, placement.standard, iterations, standard_tolerance
        ),
        "fair": FitSpec(initial_centers, placement.fair, iterations),
    }
    batches = (
        {method: [method] for method in METHODS} if time_apart else {"joint": METHODS}
    )
    centers, scores = {}, {}
    for batch_name, methods in batches.items():
        with timed(f"{batch_name}_fit"):
            fits = fit_models(
                blocks, {method: specs[method] for method in methods}, groups
            )
        millis[f"{batch_name}_fit"] += millis["seeding"]
        centers |= {method: fits[method].centers for method in methods}
    for batch_name, methods in batches.items():
        with timed(f"{batch_name}_scoring"):
            models = {method: ScopedCenters(centers[method]) for method in methods}
            scores |= score_models(blocks, models, groups)
    return Comparison(centers, scores, millis, initial_centers)


def compare_clusterings(
    points: DataFrame, start: CentersOrK, iterations: int, **options
) -> Comparison:
    """Compare both methods on a DataFrame of points. `options` are passed to `compare_blocks`.

    `start` is either the initial centers or the number of centers to initialize randomly.
    """
    with build_blocks(points, start).cached() as blocks:
        return compare_blocks(blocks, start, iterations, **options)


@contextmanager
def loaded_files(
    spark: SparkSession,
    path: str,
    dims: int | None,
    partitions: int,
    start: CentersOrK,
    output: str,
    on_malformed: OnMalformed = "quarantine",
) -> Iterator[tuple[PointBlocks, int]]:
    """Load and repartition point files, yielding the cached blocks and the malformed line count.

    Each line is parsed and cached once, with malformed lines cached alongside the blocks. The files
    are reread only when a strict load fails, to find the line number of the first malformed line.
    """
    if on_malformed not in ("quarantine", "fail"):
        raise ValueError("on_malformed must be 'quarantine' or 'fail'")
    lines = text.read_lines(spark, path)
    dims = dims or text.infer_dims(lines)
    parsed = text.parse_lines(text.with_line_ids(lines), dims)
    status = F.col("status")
    error_json = F.when(
        status != text.GOOD, F.to_json(F.array("file_name", "line_text", status))
    )
    rows = (
        parsed.where(status != text.BLANK)
        .withColumn("fault", error_json)
        .repartition(partitions)
    )
    with build_blocks(rows, start, aside="fault").cached() as blocks:
        if on_malformed == "fail" and not blocks.set_aside.isEmpty():
            raise text.find_first_malformed(spark, path, dims)
        fields = F.from_json("note", "array<string>")
        observation = Observation()
        malformed = blocks.set_aside.select(fields[0], fields[1], fields[2])
        malformed = malformed.toDF("file_name", "line_text", "reason")
        write_table(
            malformed.observe(observation, F.count("*").alias("n")),
            f"{output}/quarantine",
        )
        yield blocks, observation.get.get("n", 0)


def _describe_input(path: str, partitions: int, k: int, iterations: int) -> str:
    return f"input: {path} L={partitions} K={k} M={iterations}"


def compare_files(
    spark: SparkSession,
    path: str,
    partitions: int,
    start: CentersOrK,
    iterations: int,
    *,
    dims: int | None = None,
    output: str | None = None,
    on_malformed: OnMalformed = "quarantine",
    **options,
) -> FileComparison:
    """Compare both methods on text files, given L partitions, K or initial centers, and M iterations.

    Writes the malformed lines, both models and the report under `output`, which defaults to a new
    shared directory. With `on_malformed="fail"`, raises `MalformedLine` for the first malformed line
    before fitting. Every pass runs L tasks, and the reported timings exclude loading. Other options
    are passed to `compare_blocks`.
    """
    output = output or folders.make_unique_folder(spark, "comparison")
    load_context = loaded_files(
        spark, path, dims, partitions, start, output, on_malformed
    )
    with load_context as (blocks, n_malformed):
        comparison = compare_blocks(blocks, start, iterations, **options)
    k = start if isinstance(start, Integral) else len(comparison.centers["fair"])
    report = (
        f"{_describe_input(path, partitions, k, iterations)}\n"
        f"malformed lines: {n_malformed}, kept in {output}/quarantine\n"
        f"{comparison.describe()}\n"
    )
    for method, centers in comparison.centers.items():
        if len(centers):
            Model(centers).save(spark, f"{output}/{method}.json")
    folders.write_small_file(spark, f"{output}/report.txt", report)
    return FileComparison(comparison, report)


def compare_datasets(
    lines: DataFrame, datasets: Sequence[DatasetSettings], output: str
) -> DataFrame:
    """Run the comparison on several datasets, each with its own settings.

    `lines` are first ingested under `output`. Each dataset is initialized from its first K distinct
    positions by `line_id` and runs exactly M iterations. Returns `dataset` and the `SUMMARY_SCHEMA`
    columns.
    """
    spark = lines.sparkSession
    dims_by_dataset = {settings.dataset: settings.dims for settings in datasets}
    all_points = ingest_lines(lines, dims_by_dataset, output, carry=["line_id"]).points

    def compare_dataset(settings: DatasetSettings) -> tuple:
        points = all_points.where(F.col("dataset") == settings.dataset)
        start = first_distinct_positions(points, "line_id", settings.k)
        if len(start) == 0:
            return settings.dataset, 0, 0, 0, None, None
        repartitioned = points.repartition(settings.partitions)
        comparison = compare_clusterings(
            repartitioned, start, settings.iterations, standard_tolerance=0.0
        )
        return settings.dataset, *comparison.summary()

    with ThreadPoolExecutor(CONCURRENT_DATASETS) as pool:
        with_session = inheritable_thread_target(spark)
        futures = [
            pool.submit(with_session(compare_dataset), settings)
            for settings in datasets
        ]
        rows = [future.result() for future in futures]
    return small_frame(spark, rows, f"dataset string, {SUMMARY_SCHEMA}")


def compare_strictly(
    spark: SparkSession, datasets: Mapping[str, DatasetSettings], output: str
) -> DataFrame:
    """Run the comparison with fail-fast parsing on each input directory in `datasets`.

    A dataset's `status` is `failed`, with the offending `bad_file` and `bad_line`; `empty`; or
    `done`, with its counts, flattened `seeds` and both objectives. Failed or empty datasets do not
    stop the others. Datasets run sequentially so they do not affect each other's timings. Each
    report is logged and written under `output` in a subdirectory named after the run index.
    """

    def compare_dataset(
        path: str, settings: DatasetSettings, run_dir: str
    ) -> tuple[dict, str]:
        args = settings.partitions, settings.k, settings.iterations
        options = {"dims": settings.dims, "on_malformed": "fail", "time_apart": True}
        try:
            comparison, report = compare_files(
                spark, path, *args, output=run_dir, **options
            )
        except text.MalformedLine as exc:
            report = f"{_describe_input(path, *args)}\nstopped: {exc}\n"
            folders.write_small_file(spark, f"{run_dir}/report.txt", report)
            return {
                "status": "failed",
                "bad_file": exc.file_name,
                "bad_line": exc.line_no,
            }, report
        if len(comparison.start) == 0:
            return {"status": "empty"}, report
        summary = dict(
            zip(StructType.fromDDL(SUMMARY_SCHEMA).names, comparison.summary())
        )
        return {
            "status": "done",
            "seeds": comparison.start.ravel().tolist(),
            **summary,
        }, report

    rows = []
    columns = StructType.fromDDL(STRICT_SCHEMA).names[1:]
    for run_index, (path, settings) in enumerate(datasets.items()):
        result, report = compare_dataset(path, settings, f"{output}/{run_index}")
        log.info("dataset %s\n%s", settings.dataset, report)
        rows.append((settings.dataset, *map(result.get, columns)))
    return small_frame(spark, rows, STRICT_SCHEMA)


def scaling_report(
    spark: SparkSession,
    path: str,
    partitions: int,
    k: int,
    iterations: int,
    *,
    workers: Sequence[int] = WORKER_COUNTS,
    dims: int | None = None,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
) -> DataFrame:
    """Benchmark the comparison at several worker counts and check that the results are consistent.

    A worker here is one concurrent task over the same L cached partitions, so a single application
    can measure every worker count. `usable_workers` is that count capped at the cluster's cores.
    `speedup` is the fair fit's speedup relative to the first row, and `objectives_agree` indicates
    whether both objectives match the first row's within a relative tolerance of 1e-9.
    """
    output = output or folders.make_unique_folder(spark, "scaling")
    with loaded_files(spark, path, dims, partitions, k, output) as (blocks, _):
        # Run a short warm-up so the first measurement excludes compilation overhead.
        compare_blocks(blocks.in_tasks(max(workers)), k, min(iterations, 1), seed=seed)
        results = [
            compare_blocks(
                blocks.in_tasks(n_workers), k, iterations, seed=seed, time_apart=True
            )
            for n_workers in workers
        ]

    def get_objectives(result: Comparison) -> np.ndarray:
        return np.array(
            [result.scores[method].phi for method in METHODS], dtype=np.float64
        )

    rows = []
    n_cores = spark.sparkContext.defaultParallelism
    for n_workers, result in zip(workers, results):
        timings = [result.millis.get(phase) for phase in TIMED_PHASES]
        fair_ms = result.millis.get("fair_fit")
        speedup = results[0].millis["fair_fit"] / fair_ms if fair_ms else None
        is_consistent = np.allclose(
            get_objectives(result), get_objectives(results[0]), 1e-9, 0, equal_nan=True
        )
        rows.append(
            (
                n_workers,
                min(n_workers, n_cores),
                *result.summary(),
                *timings,
                speedup,
                is_consistent,
            )
        )
    schema = (
        f"workers int, usable_workers int, {SUMMARY_SCHEMA}, "
        + "".join(f"{phase}_ms bigint, " for phase in TIMED_PHASES)
        + "speedup double, objectives_agree boolean"
    )
    return small_frame(spark, rows, schema)
