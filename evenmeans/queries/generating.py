"""Queries that generate synthetic data from `mixture_specs`, sized relative to `points`."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenmeans.operators import mixtures
from evenmeans.plans import compare, generate
from evenmeans.queries import inputs
from evenmeans.sources.folders import make_unique_folder, scratch_folder
from evenmeans.sources.small import small_frame
from evenmeans.sources.tables import read_table

log = logging.getLogger(__name__)


def _read_mixture_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    n_points = read_table(spark, data_dir, "points").count()
    specs = read_table(spark, data_dir, "mixture_specs")
    return specs.withColumn("n", F.expr(f"{n_points}L * size_pct div 100"))


def generate_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate random centers with group labels for each mixture spec."""
    centers = mixtures.generate_centers(read_table(spark, data_dir, "mixture_specs"))
    return inputs.explode_by_dimension(
        centers, ["spec_name", "cluster_no"], coord="center"
    )


def generate_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample points from each feasible mixture, tagged with their source cluster."""
    return mixtures.generate_points(_read_mixture_specs(spark, data_dir))


def generate_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each feasible mixture as text in random order, then read it back and count the rows."""
    output_dir = f"{make_unique_folder(spark, 'generate-dataset')}/datasets"
    return generate.generate_datasets(_read_mixture_specs(spark, data_dir), output_dir)


GENERATE_DATASET_SQL = """
    WITH quotas AS (
        SELECT spec_name, n_centers,
               (SELECT count(*) FROM points) * size_pct // 100 AS wanted,
               coalesce(a_group_ratio, 0.9) AS a_ratio,
               floor(n_centers * coalesce(a_center_ratio, 0.5)) AS centers_a
        FROM mixture_specs
    ), checked AS (
        SELECT *, floor(wanted * a_ratio)::BIGINT AS wanted_a,
               (wanted_a = 0 OR centers_a > 0)
                   AND (wanted_a = wanted OR centers_a < n_centers) AS ok
        FROM quotas
    )
    SELECT spec_name, if(ok, 'written', 'refused') AS status, if(ok, wanted, 0) AS n,
           if(ok, wanted_a, 0) AS n_a, if(ok, wanted - wanted_a, 0) AS n_b
    FROM checked
"""


def generate_and_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a 90/10 mixture the size of `points` as text, and compare fair and standard k-means on it.

    Half of the 20 clusters belong to the minority group, which standard k-means tends to
    underserve. Returns counts and costs for each method.
    """
    n = read_table(spark, data_dir, "points").count()
    k = 20
    dims = mixtures.DEFAULTS["dims"]
    parallelism = spark.sparkContext.defaultParallelism
    n_partitions = max(parallelism, n * dims // mixtures.MAX_VALUES_PER_TASK)
    with scratch_folder(spark, "mixture") as temp_dir:
        path = f"{temp_dir}/points"
        generate.generate_dataset(spark, n, k, path)
        comparison, report = compare.compare_files(
            spark, path, n_partitions, k, 10, dims=dims
        )
    log.info("%s", report)
    rows = [(method, *score) for method, score in comparison.scores.items()]
    schema = (
        "method string, n bigint, n_a bigint, n_b bigint, "
        "cost_a double, cost_b double, cost_all double, phi double, worst_grp string"
    )
    return small_frame(spark, rows, schema)
