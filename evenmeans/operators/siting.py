"""Center removal, greedy addition and relocation, with all other centers held fixed."""

import math
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evenmeans.functions.draws import DEFAULT_SEED
from evenmeans.functions.nearest import (
    BruteForceSearch,
    find_nearest_centers,
    create_search,
    squared_distances,
)
from evenmeans.operators.assign import with_vector_columns
from evenmeans.operators.blocks import Block, PointBlocks
from evenmeans.operators.costs import Score, collect_scores, mean_cost_by_label
from evenmeans.operators.lloyd import ScopedCenters, compute_moments
from evenmeans.operators.points import GROUPS, filter_group
from evenmeans.operators.seeding import sample_positions, drawable, identity_key
from evenmeans.sources.centers import CentersLike, as_centers
from evenmeans.sources.small import small_frame

# Relative tolerance for ties between candidate objectives. Ties go to the lowest index.
CANDIDATE_TIE = 1e-9
# Candidate sites sampled per group, in addition to one per idle center.
SITES_PER_GROUP = 32
# Maximum number of scoring passes during relocation, regardless of the number of idle centers.
RELOCATION_PASSES = 6


def center_removal_impact(points: DataFrame, centers: CentersLike) -> DataFrame:
    """Compute the cost per label of removing each center individually.

    Returns one row per removed `cluster_no` and `grp`, with the number of reassigned points
    (`n_moved`), the label's new mean `cost`, and the maximum cost across labels (`phi`). Points are
    reassigned to their second-nearest center, so a single pass covers all centers.
    """
    centers = as_centers(centers)
    if len(centers) < 2:
        raise ValueError("closing a center needs at least two of them")
    search = BruteForceSearch(centers)

    def compute_reassignment_costs(batch: np.ndarray) -> list[np.ndarray]:
        nearest, cost = find_nearest_centers(search, batch)
        second_cost = squared_distances(
            batch, centers[search.nearest(batch, skip=nearest)]
        )
        return [nearest, cost, second_cost - cost]

    schema = "cluster_no int, cost double, extra double"
    cluster_totals = (
        with_vector_columns(
            points, centers.shape[1], compute_reassignment_costs, schema
        )
        .groupBy("grp", "cluster_no")
        .agg(
            F.count("*").alias("n"),
            F.sum("cost").alias("cost"),
            F.sum("extra").alias("extra"),
        )
    )
    # The map has at most one entry per center.
    losses = F.map_from_entries(
        F.collect_list(F.struct("cluster_no", F.struct("n", "extra")))
    )
    label_totals = cluster_totals.groupBy("grp").agg(
        F.sum("n").alias("n"), F.sum("cost").alias("total"), losses.alias("losses")
    )
    cluster_ids = F.explode(F.sequence(F.lit(0), F.lit(len(centers) - 1)))
    loss = F.try_element_at("losses", F.col("cluster_no"))
    impacts = label_totals.withColumn("cluster_no", cluster_ids).select(
        "cluster_no",
        "grp",
        F.coalesce(loss["n"], F.lit(0)).alias("n_moved"),
        ((F.col("total") + F.coalesce(loss["extra"], F.lit(0.0))) / F.col("n")).alias(
            "cost"
        ),
    )
    return impacts.withColumn(
        "phi", F.max("cost").over(Window.partitionBy("cluster_no"))
    )


def greedy_added_centers(
    points: DataFrame,
    centers: CentersLike,
    candidates: CentersLike,
    steps: int,
    groups: Sequence[str] = GROUPS,
) -> DataFrame:
    """At each step, add the candidate that minimizes the maximum mean cost across labels.

    Returns one row per `step_no`, with the selected candidate's `cluster_no` and the resulting
    `phi`, `cost_a` and `cost_b`.
    """
    with PointBlocks.of(points).cached() as blocks:
        additions = _open_greedily(
            blocks, as_centers(centers), as_centers(candidates), groups
        )
        rows = [
            (step, candidate_id, score.phi, score.cost_a, score.cost_b)
            for step, (candidate_id, score) in enumerate(
                islice(additions, steps), start=1
            )
        ]
    schema = "step_no int, cluster_no int, phi double, cost_a double, cost_b double"
    return small_frame(points.sparkSession, rows, schema)


def relocate_idle_centers(
    points: DataFrame,
    centers: CentersLike,
    seed: int = DEFAULT_SEED,
    groups: Sequence[str] = GROUPS,
) -> np.ndarray:
    """Move the centers that serve neither group to where they help the worse-served one most.

    A fair fit leaves such centers where they are for good. The new sites are chosen greedily among
    points of either group that were drawn in proportion to their cost. No group's cost rises, and
    idle centers are left over only once every position has a center on it.
    """
    centers = as_centers(centers)
    group_points = filter_group(points, *groups)
    with PointBlocks.of(group_points).cached() as blocks:
        (moments,) = compute_moments(blocks, [ScopedCenters(centers)], groups)
        idle_ids = np.flatnonzero(~moments.weight.any(axis=1))
        if len(idle_ids) == 0:
            return centers
        sites, rng, n_samples = (
            [],
            np.random.default_rng(seed),
            len(idle_ids) + SITES_PER_GROUP,
        )
        for label in groups:
            group_blocks = PointBlocks.of(
                filter_group(points, label), key=identity_key(points)
            )
            with drawable(group_blocks) as keyed:
                sites += sample_positions(
                    keyed, centers.tolist() + sites, [n_samples], len(idle_ids), rng
                )

        candidates, batch_size = np.array(sites), math.ceil(
            len(idle_ids) / RELOCATION_PASSES
        )
        while len(idle_ids) and len(candidates):
            scores = _score_openings(blocks, centers, candidates, groups)
            ranked = candidates[
                np.argsort([score.phi for score in scores], kind="stable")
            ]
            selected = _select_non_overlapping_sites(
                ranked, centers, min(batch_size, len(idle_ids))
            )
            centers[idle_ids[: len(selected)]] = ranked[selected]
            idle_ids, candidates = idle_ids[len(selected) :], np.delete(
                ranked, selected, axis=0
            )
    return centers


def _select_non_overlapping_sites(
    ranked_sites: np.ndarray, centers: np.ndarray, count: int
) -> list[int]:
    """Return the indices of up to `count` top-ranked sites, preferring non-overlapping gains.

    A site overlaps with an already selected site if it is closer to it than to any existing center.
    """
    nearest_costs = find_nearest_centers(create_search(centers), ranked_sites)[1]
    overlap_counts = np.zeros(len(ranked_sites))
    selected = []
    for _ in range(min(count, len(ranked_sites))):
        selected.append(int(overlap_counts.argmin()))
        overlap_counts += (
            squared_distances(ranked_sites, ranked_sites[selected[-1]]) < nearest_costs
        )
        overlap_counts[selected[-1]] = np.inf
    return selected


def _open_greedily(
    blocks: PointBlocks,
    centers: np.ndarray,
    candidates: np.ndarray,
    groups: Sequence[str],
) -> Iterator[tuple[int, Score]]:
    """Add candidates greedily, yielding each index and resulting score. Each step takes one pass."""
    remaining_ids = list(range(len(candidates)))
    phi = np.inf
    while remaining_ids:
        scores = _score_openings(blocks, centers, candidates[remaining_ids], groups)
        if scores[0].n == 0:
            return
        tie_threshold = min(score.phi for score in scores) * (1 + CANDIDATE_TIE)
        best_index = next(
            i for i, score in enumerate(scores) if score.phi <= tie_threshold
        )
        candidate_id = remaining_ids.pop(best_index)
        centers = np.vstack([centers, candidates[candidate_id]])
        # Prevent floating-point summation order from increasing phi when a candidate has no gain.
        phi = min(phi, scores[best_index].phi)
        yield candidate_id, scores[best_index]._replace(phi=phi)


def _score_openings(
    blocks: PointBlocks,
    centers: np.ndarray,
    candidates: np.ndarray,
    groups: Sequence[str],
) -> list[Score]:
    """Score `centers` with each candidate added individually, in a single pass."""
    search = create_search(centers)

    def compute_point_costs(block: Block) -> Iterator[tuple[int, np.ndarray]]:
        current_costs = find_nearest_centers(search, block.points)[1]
        for index, candidate in enumerate(candidates):
            yield index, np.minimum(
                current_costs, squared_distances(block.points, candidate)
            )

    return collect_scores(
        mean_cost_by_label(blocks, compute_point_costs), len(candidates), groups
    )
