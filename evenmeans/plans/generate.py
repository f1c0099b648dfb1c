"""Generate synthetic mixture datasets as shuffled text files for the comparison job."""

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenmeans.functions.draws import DEFAULT_SEED
from evenmeans.operators.mixtures import generate_points, mixture_request, with_quotas
from evenmeans.operators.points import count_columns
from evenmeans.sources import folders, text
from evenmeans.sources.small import collect_small, small_frame


def generate_dataset(
    spark: SparkSession,
    n: int,
    k: int,
    path: str,
    *,
    seed: int = DEFAULT_SEED,
    **settings: float | None,
) -> None:
    """Generate `n` points around `k` centers and write them to `path` as shuffled text files.

    See `mixtures.DEFAULTS` for the available settings. Raises `ValueError` without modifying
    `path` if a group would have points but no center.
    """
    request = mixture_request(spark, n, k, **settings)
    if not with_quotas(request).first().feasible:
        raise ValueError(
            "a group would have points but no center; change k or a_center_ratio"
        )
    points = generate_points(request, seed, shuffled=True)
    folders.safe_overwrite_writer(points.select(text.format_line()), path).text(path)


def generate_datasets(
    requests: DataFrame, root: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Write all feasible requests to `<root>/dataset=<spec_name>` in one job and verify the output.

    Returns one row per `spec_name` with its `status` ('written' or 'refused') and the counts `n`,
    `n_a` and `n_b`, computed by reading the files back.
    """
    spark = requests.sparkSession
    specs = collect_small(with_quotas(requests), "requests for datasets")
    points = generate_points(requests, seed, shuffled=True)
    lines = points.select(F.col("spec_name").alias("dataset"), text.format_line())
    text.write_dataset_partitions(lines, root)
    for spec in specs:
        if spec.feasible and spec.n == 0 and spec.spec_name:
            folders.make_folder(
                spark, f"{root}/dataset={quote(spec.spec_name, safe='')}"
            )

    dims_by_dataset = {spec.spec_name: spec.dims for spec in specs}
    parsed = text.parse_dataset_lines(
        text.read_dataset_partitions(spark, root), dims_by_dataset
    )
    valid = text.select_valid_points(parsed, "dataset").withColumnRenamed(
        "dataset", "spec_name"
    )
    statuses = [
        (spec.spec_name, "written" if spec.feasible else "refused") for spec in specs
    ]
    return (
        small_frame(spark, statuses, "spec_name string, status string")
        .join(valid.groupBy("spec_name").agg(*count_columns()), "spec_name", "left")
        .fillna(0, ["n", "n_a", "n_b"])
    )
