"""Stratified sampling by label, which always covers small groups, and sample-based estimates.

The first pass counts the rows per label. The second prefilters points by a threshold on their
random value, so at most a small multiple of the sample size is shuffled and ranked per label.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evenmeans.functions.draws import DEFAULT_SEED, uniform
from evenmeans.operators.assign import assign_nearest
from evenmeans.operators.blocks import PointBlocks
from evenmeans.operators.joins import SummaryJoin
from evenmeans.operators.seeding import seed_centers
from evenmeans.sources.centers import CentersLike
from evenmeans.sources.folders import checkpoint

# Number of approximate centers, seeded from all points, used to score importance for a coreset.
ROUGH_CENTERS = 64


def _oversample_size(size: int) -> float:
    """Return an expected count large enough that P(count < `size`) < 1e-21 (Chernoff bound)."""
    return size + 50 + math.sqrt(100 * size + 2500)


def sample_per_group(
    points: DataFrame, size: int, seed: int = DEFAULT_SEED, id_column: str = "point_id"
) -> DataFrame:
    """Sample up to `size` points per label, uniformly and without replacement.

    Adds `n`, the label's total row count, and `place`, the point's zero-based rank in the sample.
    """
    counts = checkpoint(points.groupBy("grp").agg(F.count("*").alias("n")))
    random_value = uniform(seed, id_column)
    with_counts = SummaryJoin(counts, "grp").join(points, counts)
    candidates = with_counts.where(random_value * F.col("n") <= _oversample_size(size))
    rank = (
        F.row_number().over(Window.partitionBy("grp").orderBy(random_value, id_column))
        - 1
    )
    return candidates.withColumn("place", rank).where(F.col("place") < size)


def sampled_group_costs(
    points: DataFrame,
    centers: CentersLike,
    size: int = 2000,
    seed: int = DEFAULT_SEED,
    id_column: str = "point_id",
) -> DataFrame:
    """Estimate each label's mean cost from a sample, as `grp`, `n`, `n_sampled` and `cost`."""
    sample = assign_nearest(sample_per_group(points, size, seed, id_column), centers)
    return sample.groupBy("grp", "n").agg(
        F.count("*").alias("n_sampled"), F.avg("cost").alias("cost")
    )


def fair_coreset(
    points: DataFrame,
    size: int = 2000,
    seed: int = DEFAULT_SEED,
    id_column: str = "point_id",
) -> DataFrame:
    """Sample up to `size` weighted points per label that approximate its cost for any centers.

    A uniform sample would miss the outliers and small clusters that can dominate the cost, so a
    point's importance averages three terms: a uniform term, its share of the label's cost under
    approximate centers, and its share of its approximate cluster (Bachem, Lucic and Krause,
    "Practical Coreset Constructions for Machine Learning", 2017). Priority sampling (Duffield, Lund
    and Thorup, 2007) then selects points without replacement, and the `weight` column is scaled to
    sum to the label's row count.
    """
    with PointBlocks.of(points, key=F.xxhash64(id_column)).cached() as blocks:
        approx_centers = seed_centers(blocks, ROUGH_CENTERS, seed)
    if len(approx_centers) == 0:
        return points.withColumn("weight", F.lit(1.0))

    # Importance is at least 1 / (3 n), so this prefilter keeps more than `size` candidates.
    importance = F.col("importance")
    priority = F.col("priority")
    candidates = (
        _with_importance(assign_nearest(points, approx_centers))
        .withColumn("priority", importance / uniform(seed, id_column))
        .where(priority >= 1 / (3 * _oversample_size(size + 1)))
    )
    label_window = Window.partitionBy("grp")
    rank = F.row_number().over(label_window.orderBy(priority.desc(), id_column))
    priority_threshold = F.max(F.when(F.col("place") > size, priority)).over(
        label_window
    )
    sample = (
        candidates.withColumn("place", rank)
        .withColumn("weight", F.greatest(F.lit(1.0), priority_threshold / importance))
        .where(F.col("place") <= size)
    )
    scaled_weight = F.col("weight") * F.col("n") / F.sum("weight").over(label_window)
    return sample.select(*points.columns, scaled_weight.alias("weight"))


def _with_importance(assigned: DataFrame) -> DataFrame:
    """Add the label's row count `n` and an `importance` that sums to 1 within each label."""
    cluster_stats = assigned.groupBy("grp", "cluster_no").agg(
        F.count("*").alias("members"), F.sum("cost").alias("cost")
    )
    label_stats = checkpoint(
        cluster_stats.groupBy("grp").agg(
            F.sum("members").alias("n"),
            F.sum("cost").alias("label_cost"),
            F.map_from_entries(F.collect_list(F.struct("cluster_no", "members"))).alias(
                "members"
            ),
        )
    )
    uniform_term = 1 / F.col("n")
    cost_term = F.coalesce(F.try_divide("cost", "label_cost"), uniform_term)
    cluster_term = 1 / (
        F.size("members") * F.element_at("members", F.col("cluster_no"))
    )
    joined = SummaryJoin(label_stats, "grp", 64 + 16 * ROUGH_CENTERS).join(
        assigned, label_stats
    )
    return joined.withColumn(
        "importance", (uniform_term + cost_term + cluster_term) / 3
    )
