"""Generate synthetic points from two-group Gaussian mixtures with random centers.

A *request* is a row with `spec_name`, point count `n`, `n_centers` and the settings in `DEFAULTS`.
The first group gets the lowest-numbered centers, and each group's points are assigned round-robin
to its centers. Every value is a function of the seed, the spec name and an index, so no data is
joined or collected.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenmeans.functions.draws import (
    DEFAULT_SEED,
    draw_normal,
    random_key,
    draw_uniform,
)
from evenmeans.operators.points import GROUPS
from evenmeans.sources.small import small_frame

# Defaults for null settings: the number of dimensions, the first group's fraction of the points
# and of the centers, the range of the center coordinates, and the standard deviation of the noise.
DEFAULTS = {
    "dims": 2,
    "a_group_ratio": 0.9,
    "a_center_ratio": 0.5,
    "val_min": -1.0,
    "val_max": 1.0,
    "std_dev": 0.1,
}

_REQUEST_SCHEMA = (
    "spec_name string, n bigint, n_centers int, dims int, a_group_ratio double, "
    "a_center_ratio double, val_min double, val_max double, std_dev double"
)

# Bounds on the coordinates generated per task, and the number of point indices exploded per batch.
MIN_VALUES_PER_TASK = 100_000
MAX_VALUES_PER_TASK = 8_000_000
NUMBERS_PER_RUN = 10_000
# Enough Feistel rounds for the permutation to look random.
FEISTEL_STAGES = 4


def mixture_request(
    spark: SparkSession, n: int, k: int, **settings: float | None
) -> DataFrame:
    """Build a single validated request for `n` points around `k` centers."""
    if unknown := settings.keys() - DEFAULTS.keys():
        raise TypeError(f"unknown settings: {', '.join(sorted(unknown))}")
    config = DEFAULTS | {
        name: value for name, value in settings.items() if value is not None
    }
    if not all(map(math.isfinite, config.values())):
        raise ValueError("settings must be finite")
    if n < 0 or k < 1 or config["dims"] < 1 or config["std_dev"] < 0:
        raise ValueError("n and std_dev must be at least 0, and k and dims at least 1")
    if not (0 <= config["a_group_ratio"] <= 1 and 0 <= config["a_center_ratio"] <= 1):
        raise ValueError("ratios must lie between 0 and 1")
    if config["val_min"] > config["val_max"]:
        raise ValueError("val_min must not exceed val_max")
    return small_frame(spark, [("mixture", n, k, *config.values())], _REQUEST_SCHEMA)


def _first_group_center_count() -> Column:
    return F.floor(F.col("n_centers") * F.col("a_center_ratio")).cast("int")


def with_quotas(requests: DataFrame) -> DataFrame:
    """Fill in defaults, and add the first group's counts (`n_a`, `centers_a`) and `feasible`.

    A request is infeasible if a group has points but no center.
    """
    n_a = F.least(F.floor(F.col("n") * F.col("a_group_ratio")), F.col("n"))
    centers_a = _first_group_center_count()
    a_feasible = (n_a == 0) | (centers_a > 0)
    b_feasible = (n_a == F.col("n")) | (centers_a < F.col("n_centers"))
    return requests.fillna(DEFAULTS).withColumns(
        {"n_a": n_a, "centers_a": centers_a, "feasible": a_feasible & b_feasible}
    )


def _index_sequence(count_column: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_column) - 1)


def _draw_vectors(rows: pa.Array) -> pa.Array:
    center_key, noise_key, dims, low, high, std_dev = (
        field.to_numpy() for field in rows.flatten()
    )
    offsets = np.concatenate([[0], dims.cumsum()]).astype(np.int32)
    row_idx = np.repeat(np.arange(len(dims)), dims)
    dim_idx = np.arange(len(row_idx)) - offsets[row_idx]
    low = low[row_idx]
    high = high[row_idx]
    fraction = draw_uniform(center_key[row_idx], dim_idx)
    center = np.clip(low * (1 - fraction) + high * fraction, low, high)
    features = center + std_dev[row_idx] * draw_normal(noise_key[row_idx], dim_idx)
    vectors = [
        pa.ListArray.from_arrays(offsets, values) for values in (center, features)
    ]
    return pa.StructArray.from_arrays(vectors, ["center", "features"])


def _generate_vectors(seed: int, point_no: Column) -> Column:
    """Return a struct of the row's `center` and the `features` sampled around it for `point_no`.

    Requests differ in dimensionality, and Spark evaluates functions over variable-length arrays in
    interpreted mode, which is many times slower than sampling a batch in a vectorized UDF.
    """
    vectors_udf = F.arrow_udf(
        _draw_vectors, "center array<double>, features array<double>"
    )
    center_key = random_key(seed, F.lit("center"), "spec_name", "cluster_no")
    noise_key = random_key(seed, F.lit("noise"), "spec_name", point_no)
    return vectors_udf(
        F.struct(center_key, noise_key, "dims", "val_min", "val_max", "std_dev")
    )


def generate_centers(requests: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generate each request's centers as `spec_name`, `cluster_no`, `grp` and `center`."""
    centers = requests.fillna(DEFAULTS).withColumn(
        "cluster_no", F.explode(_index_sequence("n_centers"))
    )
    grp = F.when(
        F.col("cluster_no") < _first_group_center_count(), GROUPS[0]
    ).otherwise(GROUPS[1])
    center = _generate_vectors(seed, F.lit(0))["center"]
    return centers.select(
        "spec_name", "cluster_no", grp.alias("grp"), center.alias("center")
    )


def generate_points(
    requests: DataFrame, seed: int = DEFAULT_SEED, shuffled: bool = False
) -> DataFrame:
    """Generate the points for all feasible requests.

    Returns `spec_name`, `point_no`, `grp`, `cluster_no`, `center` and `features`. With `shuffled`,
    each request's points are generated in random order, without a Spark shuffle or sort of them.
    """
    valid_requests = with_quotas(requests).where(F.col("feasible") & (F.col("n") > 0))
    if not shuffled:
        return _generate_points(_explode_requests(valid_requests, F.col("n")), seed)

    # A Feistel network (Luby and Rackoff, 1988) permutes the cells of the smallest square grid that
    # holds n points; the few out-of-range indices are filtered out.
    side = F.col("side")
    grid = _explode_requests(
        valid_requests.withColumn("side", F.ceil(F.sqrt("n"))), side * side
    )
    grid = grid.withColumns(
        {"row": F.expr("point_no div side"), "col": F.col("point_no") % side}
    )
    for round_no in range(FEISTEL_STAGES):
        shift = F.pmod(random_key(seed, F.lit(round_no), "col"), side)
        grid = grid.withColumns(
            {"row": F.col("col"), "col": (F.col("row") + shift) % side}
        )
    permuted = grid.withColumn("point_no", F.col("row") * side + F.col("col"))
    return _generate_points(permuted.where(F.col("point_no") < F.col("n")), seed)


def _explode_requests(requests: DataFrame, count: Column) -> DataFrame:
    """Explode each request into one row per `point_no` below `count`, balanced across tasks."""
    n_values = count * F.col("dims")
    total_values = requests.agg(F.sum(n_values)).first()[0] or 1
    parallelism = requests.sparkSession.sparkContext.defaultParallelism
    min_tasks = min(parallelism, total_values // MIN_VALUES_PER_TASK)
    n_tasks = max(math.ceil(total_values / MAX_VALUES_PER_TASK), min_tasks)

    # Split each request into slices for consecutive tasks. Each task explodes its slice in batches.
    slice_size = F.ceil(count / F.ceil(n_values / total_values * n_tasks))
    starts = F.posexplode(F.sequence(F.lit(0), count - 1, slice_size)).alias(
        "slice_no", "first"
    )
    task = F.pmod(
        F.pmod(F.hash("spec_name"), F.lit(n_tasks)) + F.col("slice_no"), F.lit(n_tasks)
    )
    slices = requests.select("*", starts).repartitionById(n_tasks, task)
    last = F.least(F.col("first") + slice_size, count) - 1
    batches = slices.withColumn(
        "run", F.explode(F.sequence("first", last, F.lit(NUMBERS_PER_RUN)))
    )
    batch_end = F.least(F.col("run") + NUMBERS_PER_RUN - 1, last)
    return batches.withColumn("point_no", F.explode(F.sequence("run", batch_end)))


def _generate_points(exploded_requests: DataFrame, seed: int) -> DataFrame:
    index = F.col("point_no")
    n_a = F.col("n_a")
    centers_a = F.col("centers_a")
    cluster_b = centers_a + (index - n_a) % (F.col("n_centers") - centers_a)
    assigned = exploded_requests.withColumns(
        {
            "grp": F.when(index < n_a, GROUPS[0]).otherwise(GROUPS[1]),
            "cluster_no": F.when(index < n_a, index % centers_a)
            .otherwise(cluster_b)
            .cast("int"),
        }
    )
    with_vectors = assigned.withColumn("drawn", _generate_vectors(seed, index))
    return with_vectors.select("spec_name", "point_no", "grp", "cluster_no", "drawn.*")
