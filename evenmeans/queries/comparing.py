"""Queries that compare standard and fair k-means on text files and tables."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenmeans.operators import audit
from evenmeans.operators.costs import group_costs_by_set
from evenmeans.plans import compare
from evenmeans.plans.experiments import fit_fair_and_standard
from evenmeans.queries import inputs, sql
from evenmeans.sources import text
from evenmeans.sources.folders import make_folder, make_unique_folder, scratch_folder
from evenmeans.sources.small import take_ordered, small_frame
from evenmeans.sources.tables import read_table

log = logging.getLogger(__name__)

# The main dataset in `point_lines` and its job parameters (D, L, K and M).
DATASET = "bench7"
DIMS = 7
PARTITIONS = 16
K = 100
ITERATIONS = 10

_SUMMARY = """
    coalesce(max(n), 0) AS n, coalesce(max(n_a), 0) AS n_a, coalesce(max(n_b), 0) AS n_b,
    max(phi) FILTER (method = 'standard') AS phi_standard,
    max(phi) FILTER (method = 'fair') AS phi_fair
"""
_GOOD_LINES = f"(SELECT * FROM {sql.CHECKED_LINES} WHERE status = 'good')"


@contextmanager
def _main_dataset_files(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Stage the main dataset as text files in a temporary directory and yield its path."""
    lines = read_table(spark, data_dir, "point_lines").where(
        F.col("dataset") == DATASET
    )
    with scratch_folder(spark, "input-files") as staging_dir:
        text.write_partitioned_lines(lines, f"{staging_dir}/{DATASET}")
        yield f"{staging_dir}/{DATASET}"


def compare_clusterings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job from random centers and return each method's centers, counts and `phi`."""
    with _main_dataset_files(spark, data_dir) as path:
        comparison, report = compare.compare_files(
            spark, path, PARTITIONS, K, ITERATIONS, dims=DIMS, time_apart=True
        )
    log.info("%s", report)
    rows = [
        (method, cluster_no, center, score.n, score.n_a, score.n_b, score.phi)
        for method, score in comparison.scores.items()
        for cluster_no, center in enumerate(comparison.centers[method].tolist())
    ]
    schema = (
        "method string, cluster_no int, center array<double>, "
        "n bigint, n_a bigint, n_b bigint, phi double"
    )
    centers = small_frame(spark, rows, schema)
    return inputs.explode_by_dimension(
        centers, ["method", "cluster_no"], coord="center"
    )


def compare_from_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job from the 100 main centers; return one row of counts and both objectives."""
    init_centers = inputs.center_set(spark, data_dir, "k100")
    with _main_dataset_files(spark, data_dir) as path:
        result = compare.compare_files(
            spark, path, PARTITIONS, init_centers, ITERATIONS, dims=DIMS
        )
    log.info("%s", result.report)
    return small_frame(spark, [result.comparison.summary()], compare.SUMMARY_SCHEMA)


_MAIN_FITS = sql.fits(
    runs="VALUES (0, 'fair', 10, -1), (0, 'standard', 10, 0.0001)",
    starts=f"SELECT 0, cluster_no, center FROM {sql.center_set('k100')}",
    points=f"SELECT 0, features, grp, 1 FROM {_GOOD_LINES} WHERE dataset = 'bench7'",
)
COMPARE_FROM_START_SQL = f"{_MAIN_FITS}, {sql.scores()} SELECT {_SUMMARY} FROM scores"


def compare_all_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and both objectives for each configured dataset, using its own settings."""
    lines = read_table(spark, data_dir, "point_lines")
    datasets = inputs.read_dataset_settings(spark, data_dir)
    return compare.compare_datasets(
        lines, datasets, make_unique_folder(spark, "compare-datasets")
    )


_DATASET_FITS = sql.fits(
    runs=f"SELECT dataset, method, n_rounds, -1 FROM datasets, {sql.BOTH_METHODS}",
    starts=f"""
        SELECT dataset, row_number() OVER (PARTITION BY dataset ORDER BY min(line_id)) AS place,
               features
        FROM {_GOOD_LINES} GROUP BY dataset, n_centers, features QUALIFY place <= n_centers
    """,
    points=f"SELECT dataset, features, grp, 1 FROM {_GOOD_LINES}",
)
COMPARE_ALL_DATASETS_SQL = f"""
    {_DATASET_FITS}, {sql.scores()}
    SELECT dataset, {_SUMMARY} FROM datasets LEFT JOIN scores ON run = dataset GROUP BY dataset
"""


def strict_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job on each configured dataset with strict input validation.

    If a dataset fails to load, report the file and line that caused the failure instead.
    """
    datasets = dict(enumerate(inputs.read_dataset_settings(spark, data_dir)))
    lookup_rows = [(index, settings.dataset) for index, settings in datasets.items()]
    dataset_lookup = F.broadcast(
        small_frame(spark, lookup_rows, "dataset_no int, dataset string")
    )
    lines = read_table(spark, data_dir, "point_lines").join(dataset_lookup, "dataset")
    with scratch_folder(spark, "input-files") as staging_dir:
        text.write_sorted_partitions(lines, staging_dir, "dataset_no")
        settings_by_path = {
            f"{staging_dir}/dataset_no={index}": datasets[index] for index in datasets
        }
        for path in settings_by_path:
            make_folder(spark, path)
        return compare.compare_strictly(
            spark, settings_by_path, make_unique_folder(spark, "strict-comparison")
        )


def executor_scaling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time the main job's phases with 2, 4, 8 and 16 workers and report whether results match."""
    with _main_dataset_files(spark, data_dir) as path:
        return compare.scaling_report(spark, path, PARTITIONS, K, ITERATIONS, dims=DIMS)


def compare_on_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute group costs after three iterations of each method on 64-dimensional embeddings."""
    embeddings = inputs.read_embedding_points(spark, data_dir)
    init_centers = [row.features for row in take_ordered(embeddings, 4, "vec_id")]
    fitted = (
        fit_fair_and_standard(embeddings, init_centers, iterations=3)
        if init_centers
        else {}
    )
    return group_costs_by_set(embeddings, fitted).withColumnRenamed(
        "center_set", "method"
    )


_EMBEDDING_FITS = sql.fits(
    runs=f"SELECT 0, method, 3, -1 FROM {sql.BOTH_METHODS}",
    starts=f"SELECT 0, vec_id, features FROM {sql.EMBEDDINGS} ORDER BY vec_id LIMIT 4",
    points=f"SELECT 0, features, grp, 1 FROM {sql.EMBEDDINGS}",
)
COMPARE_ON_EMBEDDINGS_SQL = f"""
    {_EMBEDDING_FITS}, {sql.scores()} SELECT method, grp, n, cost FROM label_costs
"""


def cluster_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how pickup assignments and costs change from standard to fair centers."""
    pickups, init_centers = inputs.read_pickups_and_centers(spark, data_dir, "city4")
    fitted = fit_fair_and_standard(pickups, init_centers, iterations=20)
    transitions = audit.cluster_migration(
        pickups, before=fitted["standard"], after=fitted["fair"]
    )
    return transitions.toDF(
        "grp", "standard_cluster", "fair_cluster", "n", "cost_standard", "cost_fair"
    )


CLUSTER_MIGRATION_SQL = f"""
    {sql.single_fit(sql.PICKUPS, "city4", 20, sql.BOTH_METHODS)}, {sql.scores()}
    SELECT s.grp, s.cluster_no AS standard_cluster, f.cluster_no AS fair_cluster, count(*) AS n,
           avg(s.cost) AS cost_standard, avg(f.cost) AS cost_fair
    FROM scored s JOIN scored f USING (point_no)
    WHERE s.method = 'standard' AND f.method = 'fair' GROUP BY ALL
"""
