"""Center initialization.

Random initialization follows k-means|| (Bahmani et al., "Scalable K-Means++", 2012): a few passes
each sample candidates in proportion to their squared distance from earlier candidates, one more
pass computes the candidate weights, and k-means++ reduces the weighted candidates to K centers.
Sampling hashes each point's key, so a seed gives the same centers regardless of partitioning.
Duplicate positions are weighted by their frequency.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenmeans.functions.arrow import to_vectors
from evenmeans.functions.draws import DEFAULT_SEED, draw_uniform
from evenmeans.functions.moments import Moments
from evenmeans.functions.nearest import (
    BruteForceSearch,
    find_nearest_centers,
    create_search,
    squared_distances,
)
from evenmeans.operators.blocks import Block, PointBlocks
from evenmeans.operators.lloyd import ScopedCenters, compute_moments
from evenmeans.operators.points import GROUPS, filter_group
from evenmeans.sources.small import take_ordered

# Candidates sampled per requested center in each pass. The first pass samples uniformly.
DRAWS_PER_CENTER = (1, 2, 2)
# Minimum candidates per pass, so that a small k still gets a representative sample.
MIN_DRAWS = 64
# Lloyd iterations over the weighted candidates to refine the k-means++ centers.
REFINEMENT_ITERATIONS = 10


def identity_key(points: DataFrame) -> Column | None:
    """Return a hash of `point_id` as the sampling key, or None if the column is missing."""
    return F.xxhash64("point_id") if "point_id" in points.columns else None


@contextmanager
def drawable(blocks: PointBlocks) -> Iterator[PointBlocks]:
    """Yield blocks in which every row has a unique sampling key.

    Without ids, duplicates are indistinguishable, so a shuffle merges them into one weighted row.
    """
    if blocks.has_keys:
        yield blocks
        return

    def to_batches(partition: Iterator[Block]) -> Iterator[pa.RecordBatch]:
        for block in partition:
            weights = (
                np.ones(len(block.points)) if block.weights is None else block.weights
            )
            yield pa.record_batch(
                {"features": to_vectors(block.points), "weight": weights}
            )

    rows = blocks.summarize(to_batches, "features array<double>, weight double")
    deduplicated = rows.groupBy("features").agg(
        F.sum("weight").alias("n"), F.lit("").alias("grp")
    )
    with PointBlocks.of(
        deduplicated, "n", key=F.xxhash64("features")
    ).cached() as keyed_blocks:
        yield keyed_blocks


def init_centers(points: DataFrame, k: int, seed: int = DEFAULT_SEED) -> np.ndarray:
    """Select up to `k` distinct, well-separated initial centers, ignoring labels.

    Returns fewer than `k` only if the points have fewer distinct positions.
    """
    with PointBlocks.of(points, key=identity_key(points)).cached() as blocks:
        return seed_centers(blocks, k, seed)


def group_balanced_init(
    points: DataFrame,
    k_per_group: int,
    seed: int = DEFAULT_SEED,
    groups: Sequence[str] = GROUPS,
) -> dict[str, np.ndarray]:
    """Seed each group from its own points, so a small group gets as many centers as a large one."""
    return {
        label: init_centers(filter_group(points, label), k_per_group, seed)
        for label in groups
    }


def first_distinct_positions(
    points: DataFrame, order_column: str, k: int
) -> np.ndarray:
    """Return the first `k` distinct positions by a unique column, as deterministic seed centers."""
    lookahead = 4 * k
    head = take_ordered(
        points.select(order_column, "features"), lookahead, order_column
    )
    positions = list(dict.fromkeys(tuple(row.features) for row in head))
    if len(positions) < k and len(head) == lookahead:
        # The first rows contain too many duplicates, so deduplicate the full dataset.
        deduplicated = points.groupBy("features").agg(
            F.min(order_column).alias(order_column)
        )
        positions = [
            row.features for row in take_ordered(deduplicated, k, order_column)
        ]
    return _as_matrix(positions[:k])


def seed_centers(blocks: PointBlocks, k: int, seed: int = DEFAULT_SEED) -> np.ndarray:
    """Select initial centers from cached blocks. See `init_centers`."""
    if k < 1:
        raise ValueError("k must be at least 1")
    rng = np.random.default_rng(seed)
    sample_sizes = [max(k * factor, MIN_DRAWS) for factor in DRAWS_PER_CENTER]
    with drawable(blocks) as keyed_blocks:
        candidates = _as_matrix(
            sample_positions(keyed_blocks, [], sample_sizes, k, rng)
        )
        if len(candidates) <= k:
            return candidates
        (moments,) = compute_moments(
            keyed_blocks, [ScopedCenters(candidates)], groups=()
        )
    return reduce_candidates(candidates, moments.weight[:, 0], k, rng)


def _as_matrix(positions: Sequence[Sequence[float]]) -> np.ndarray:
    return np.array(positions, dtype=np.float64) if positions else np.empty((0, 0))


def sample_positions(
    blocks: PointBlocks,
    centers: list[list[float]],
    sample_sizes: Sequence[int],
    min_count: int,
    rng: np.random.Generator,
) -> list[list[float]]:
    """Sample new distinct positions, weighted by squared distance to the nearest earlier one.

    The blocks must have unique keys (see `drawable`). One pass runs per entry in `sample_sizes`.
    Duplicates can fill a sample, so extra passes run until there are `min_count` positions or no
    new ones remain.
    """
    positions: list[list[float]] = []
    remaining_sizes = list(sample_sizes)
    while remaining_sizes or len(positions) < min_count:
        size = remaining_sizes.pop(0) if remaining_sizes else sample_sizes[-1]
        sampled = _sample_round(
            blocks, _as_matrix(centers + positions), size, int(rng.integers(2**62))
        )
        if not sampled:
            break
        positions += sampled
    return positions


def _sample_round(
    blocks: PointBlocks, centers: np.ndarray, size: int, draw_no: int
) -> list[list[float]]:
    """Run one pass of `sample_positions` using weighted reservoir sampling.

    Each point gets an exponentially distributed score whose rate is its cost, and the lowest scores
    are selected. This needs no extra pass to sum the costs, and a task never retains or returns
    more than `size` points.
    """
    search = create_search(centers) if len(centers) else None

    def score_and_filter(
        threshold: float, block: Block
    ) -> tuple[np.ndarray, np.ndarray]:
        points = block.points
        scores = -np.log(draw_uniform(block.keys, draw_no))
        if block.weights is not None:
            scores /= block.weights
        if search is not None:
            # The distance to any one center bounds the rate, which prunes most points without a
            # nearest-center search. A point that coincides with a center gets an infinite score.
            with np.errstate(divide="ignore"):
                is_candidate = (
                    scores / squared_distances(points, centers[0]) < threshold
                )
                points = points[is_candidate]
                scores = scores[is_candidate] / find_nearest_centers(search, points)[1]
        return scores[scores < threshold], points[scores < threshold]

    def sample_partition(partition: Iterator[Block]) -> Iterator[pa.RecordBatch]:
        scores, points = np.empty(0), None
        for block in partition:
            new_scores, new_points = score_and_filter(
                scores[-1] if len(scores) == size else np.inf, block
            )
            points = new_points if points is None else np.vstack([points, new_points])
            scores, order = np.unique(
                np.concatenate([scores, new_scores]), return_index=True
            )
            scores = scores[:size]
            points = points[order[:size]]
        if len(scores):
            yield pa.record_batch({"time": scores, "features": to_vectors(points)})

    candidates = blocks.summarize(
        sample_partition, "time double, features array<double>"
    )
    sampled = take_ordered(candidates.distinct(), size, "time", "features")
    return [
        list(position)
        for position in dict.fromkeys(tuple(row.features) for row in sampled)
    ]


def reduce_candidates(
    candidates: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Reduce a small set of weighted points to at most `k` distinct centers by greedy k-means++."""
    points = np.asfortranarray(candidates)
    n_trials = 2 + int(np.log(k))
    center_indices = []
    costs = np.full(len(points), np.inf)
    sample_weights = weights
    while len(center_indices) < k and sample_weights.sum() > 0:
        trial_indices = rng.choice(
            len(points), n_trials, p=sample_weights / sample_weights.sum()
        )
        trial_costs = np.minimum(
            costs, squared_distances(points, points[trial_indices, None])
        )
        best_trial = (trial_costs @ weights).argmin()
        center_indices.append(trial_indices[best_trial])
        costs = trial_costs[best_trial]
        sample_weights = costs * weights

    centers = points[center_indices]
    for _ in range(REFINEMENT_ITERATIONS):
        moments = Moments.of(
            points, BruteForceSearch(centers).nearest(points), len(centers), weights
        )
        if not moments.weight.all():
            break
        centers = moments.mean
    return np.clip(centers, points.min(axis=0), points.max(axis=0))
