"""Exact and approximate percentiles of the distances from points to their centers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evenmeans.operators.assign import assign_nearest
from evenmeans.operators.joins import SummaryJoin
from evenmeans.sources.centers import CentersLike
from evenmeans.sources.folders import checkpoint

# Number of histogram bins in each pass of the exact percentile search.
BINS = 16_384


def exact_percentiles(
    rows: DataFrame, key: str, value: str, percents: Sequence[int]
) -> DataFrame:
    """Return `n` and the value at ascending rank ceil(pct * n / 100) for each key and `pct`.

    A key's values are never sorted or collected. Each pass builds a histogram of the range known to
    contain the percentile and keeps the bin with the target rank, until that bin has one distinct
    value. A trillion values take about four passes. Rows with a null or NaN are dropped.
    """
    if not all(1 <= percent <= 100 for percent in percents):
        raise ValueError("percents must lie between 1 and 100")
    values = rows.select(key, F.col(value).alias("value")).dropna().persist()
    try:
        bounds = [F.min("value").alias("lo"), F.max("value").alias("hi")]
        key_stats = checkpoint(
            values.groupBy(key).agg(F.count("*").alias("n"), *bounds)
        )
        summary_join = SummaryJoin(key_stats, key, summary_bytes=64 * len(percents))
        ranges = key_stats.withColumn(
            "pct", F.explode(F.lit(sorted(set(percents))))
        ).withColumns(
            {"position": F.expr("(pct * n + 99) div 100"), "size": F.col("n")}
        )
        is_unresolved = F.col("lo") < F.col("hi")
        while not ranges.where(is_unresolved).isEmpty():
            narrowed = _narrow_ranges(
                summary_join.join(values, ranges.where(is_unresolved)), key
            )
            ranges = checkpoint(ranges.where(~is_unresolved).unionByName(narrowed))
        return ranges.select(key, "pct", "n", F.col("lo").alias(value))
    finally:
        values.unpersist()


def _narrow_ranges(values_with_ranges: DataFrame, key: str) -> DataFrame:
    """Narrow each range to the histogram bin that contains its value at rank `position`."""
    value, lo, hi, size, position = map(
        F.col, ("value", "lo", "hi", "size", "position")
    )
    bin_no = (
        F.when(size <= BINS, value)
        .when(value == hi, BINS)
        .otherwise(F.least(F.floor((value - lo) / (hi - lo) * BINS), F.lit(BINS - 1)))
    )
    histogram = (
        values_with_ranges.where(value.between(lo, hi))
        .groupBy(key, "pct", "n", "position", bin_no.alias("bin_no"))
        .agg(
            F.count("*").alias("size"),
            F.min(value).alias("lo"),
            F.max(value).alias("hi"),
        )
    )
    bin_offset = (
        F.sum(size).over(Window.partitionBy(key, "pct").orderBy("bin_no")) - size
    )
    with_local_rank = histogram.withColumn("position", position - bin_offset)
    return with_local_rank.where(position.between(1, size)).drop("bin_no")


def distance_quantiles(
    points: DataFrame, centers: CentersLike, percents: Sequence[int] = (50, 90, 99, 100)
) -> DataFrame:
    """Compute exact distance percentiles per label, as `grp`, `pct`, `n` and `dist`."""
    return exact_percentiles(assign_nearest(points, centers), "grp", "dist", percents)


def approx_distance_quantiles(
    points: DataFrame,
    centers: CentersLike,
    percents: Sequence[int] = (50, 90, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Compute approximate distance percentiles per cluster and label in a single pass.

    Returns `cluster_no`, `grp`, `pct`, `n` and `dist`. The rank error is at most n / `accuracy`.
    """
    fractions = [percent / 100 for percent in percents]
    sketches = (
        assign_nearest(points, centers)
        .groupBy("cluster_no", "grp")
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx("dist", fractions, accuracy).alias("at"),
        )
    )
    estimates = F.explode(F.map_from_arrays(F.lit(list(percents)), "at")).alias(
        "pct", "dist"
    )
    return sketches.select("*", estimates).select(
        "cluster_no", "grp", "pct", "n", "dist"
    )
