"""Standard k-means and its socially fair variants for a DataFrame of points.

Fair k-means minimizes the maximum per-group mean cost instead of the mean cost of all points, so
a large group cannot dominate every center. In all variants, a center with no assigned weight is
left unchanged.
"""

from collections.abc import Sequence
from numbers import Integral

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenmeans.functions import placement
from evenmeans.functions.draws import DEFAULT_SEED
from evenmeans.functions.nearest import squared_distances
from evenmeans.operators.assign import assign_nearest
from evenmeans.operators.blocks import PointBlocks
from evenmeans.operators.cells import collect_occupied_cells
from evenmeans.operators.lloyd import (
    Fit,
    IterationResult,
    FitSpec,
    ScopedCenters,
    fit,
    compute_moments,
)
from evenmeans.operators.points import GROUPS, filter_group
from evenmeans.operators.quantiles import exact_percentiles
from evenmeans.operators.sampling import sample_per_group
from evenmeans.operators.seeding import identity_key, seed_centers
from evenmeans.sources.centers import CentersLike, as_centers
from evenmeans.sources.folders import checkpoint

# Standard k-means has converged once no center moves farther than this.
STANDARD_TOLERANCE = 1e-4
# A multi-group fit collects a mean vector for each non-empty (cluster, label) pair, and fails if
# the total number of values exceeds this limit.
MAX_MOMENT_VALUES = 20_000_000

# Initial centers, or the number of centers to initialize randomly.
CentersOrK = CentersLike | int


def build_blocks(
    points: DataFrame,
    start: CentersOrK,
    weight: str | None = None,
    aside: str | None = None,
) -> PointBlocks:
    """Build point blocks, adding sampling keys only if `start` requires random initialization."""
    key = identity_key(points) if isinstance(start, Integral) else None
    return PointBlocks.of(points, weight, key=key, aside=aside)


def resolve_initial_centers(
    blocks: PointBlocks, start: CentersOrK, seed: int
) -> np.ndarray:
    """Return the given centers, or sample `start` centers at random (none for empty input)."""
    if isinstance(start, Integral):
        return seed_centers(blocks, int(start), seed)
    return as_centers(start)


def _require_initial_centers(
    blocks: PointBlocks, start: CentersOrK, seed: int
) -> np.ndarray:
    centers = resolve_initial_centers(blocks, start, seed)
    if len(centers) == 0:
        raise ValueError("there are no points to choose starting centers from")
    return centers


def standard_kmeans(
    points: DataFrame,
    start: CentersOrK,
    iterations: int,
    *,
    seed: int = DEFAULT_SEED,
    tolerance: float = STANDARD_TOLERANCE,
    weight: str | None = None,
) -> Fit:
    """Run Lloyd's algorithm, ignoring labels. `start` is the initial centers or a cluster count."""
    with build_blocks(points, start, weight).cached() as blocks:
        centers = _require_initial_centers(blocks, start, seed)
        return fit(
            blocks,
            FitSpec(centers, placement.standard, iterations, tolerance),
            groups=(),
        )


def fair_kmeans(
    points: DataFrame,
    start: CentersOrK,
    iterations: int,
    *,
    groups: Sequence[str] = GROUPS,
    seed: int = DEFAULT_SEED,
    tolerance: float = 0.0,
    weight: str | None = None,
) -> Fit:
    """Fit centers that balance two groups. Points with other labels do not affect center updates.

    `start` is the initial centers or a cluster count. `weight` names a column with the number of
    identical points each row represents.
    """
    with build_blocks(points, start, weight).cached() as blocks:
        centers = _require_initial_centers(blocks, start, seed)
        return fit(
            blocks, FitSpec(centers, placement.fair, iterations, tolerance), groups
        )


def multi_group_fair_kmeans(
    points: DataFrame,
    start: CentersOrK,
    iterations: int,
    *,
    warmup: int = 10,
    seed: int = DEFAULT_SEED,
    tolerance: float = STANDARD_TOLERANCE,
    weight: str | None = None,
) -> Fit:
    """Minimize the maximum cost across all labels in the input.

    Starts with `warmup` iterations of standard k-means. Each fair iteration then computes the
    optimal centers for the current assignment, so the maximum cost never increases after warmup.
    Each iteration's `costs_before` lists the costs in sorted label order.
    """
    with build_blocks(points, start, weight).cached() as blocks:
        centers = _require_initial_centers(blocks, start, seed)
        result = Fit(
            fit(blocks, FitSpec(centers, placement.standard, warmup), groups=()).centers
        )
        for _ in range(iterations):
            prev_centers = result.centers
            cluster_ids, group_ids, moments = collect_occupied_cells(
                blocks, prev_centers, MAX_MOMENT_VALUES
            )
            result.centers = placement.minimax_centers(
                cluster_ids, group_ids, moments, prev_centers
            )
            offset_costs = moments.weight * squared_distances(
                moments.mean, prev_centers[cluster_ids]
            )
            group_weights = np.bincount(group_ids, moments.weight)
            costs = (
                np.bincount(group_ids, moments.scatter + offset_costs) / group_weights
            )
            max_move = float(
                np.sqrt(squared_distances(result.centers, prev_centers).max())
            )
            result.iterations.append(
                IterationResult(tuple(costs.tolist()), None, max_move)
            )
            if max_move <= tolerance:
                break
    return result


def trimmed_fair_kmeans(
    points: DataFrame,
    start: CentersOrK,
    iterations: int,
    *,
    keep_pct: int = 99,
    groups: Sequence[str] = GROUPS,
    seed: int = DEFAULT_SEED,
) -> tuple[Fit, DataFrame]:
    """Run fair k-means with outlier trimming, and return the fit and the outliers.

    Outliers can inflate their group's cost wherever the centers are, biasing every center towards
    that group. After an initial fit, points beyond their own group's `keep_pct`-th distance
    percentile are therefore excluded, and fitting resumes on the remaining points.
    """
    group_points = filter_group(points, *groups)
    initial_fit = fair_kmeans(group_points, start, iterations, groups=groups, seed=seed)
    assigned = checkpoint(assign_nearest(group_points, initial_fit.centers))
    is_outlier = F.lit(False)
    for cutoff in exact_percentiles(assigned, "grp", "dist", [keep_pct]).take(
        len(groups)
    ):
        is_outlier |= (F.col("grp") == cutoff.grp) & (F.col("dist") > cutoff.dist)
    trimmed_fit = fair_kmeans(
        assigned.where(~is_outlier), initial_fit.centers, iterations, groups=groups
    )
    return trimmed_fit, assigned.where(is_outlier)


def minibatch_fair_kmeans(
    points: DataFrame,
    start: CentersLike,
    iterations: int,
    *,
    batch_size: int = 5000,
    groups: Sequence[str] = GROUPS,
    seed: int = DEFAULT_SEED,
    id_column: str = "point_id",
) -> np.ndarray:
    """Fit fair centers on a random mini-batch of up to `batch_size` points per group and iteration.

    All batches are sampled up front, so the full input is scanned twice regardless of the number
    of iterations. If a group is too small for disjoint batches, its sample wraps around.
    """
    centers = as_centers(start)
    if iterations < 1:
        return centers
    sample_size = batch_size * iterations
    sample = sample_per_group(
        filter_group(points, *groups), sample_size, seed, id_column
    )
    exploded = sample.withColumn(
        "batch", F.explode(F.sequence(F.lit(0), F.lit(iterations - 1)))
    )
    offset = F.pmod(
        F.col("place") - F.col("batch") * batch_size, F.least("n", F.lit(sample_size))
    )
    with PointBlocks.of(
        exploded.where(offset < batch_size), part=F.col("batch")
    ).cached() as blocks:
        for batch_id in range(iterations):
            (moments,) = compute_moments(
                blocks, [ScopedCenters(centers, frozenset({batch_id}))], groups
            )
            centers = placement.fair(moments, centers).centers
    return centers
