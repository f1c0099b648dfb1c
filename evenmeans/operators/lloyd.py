"""Lloyd's algorithm with a pluggable center placement rule, for one or many models at a time.

Each iteration is one Spark job. Each task assigns its points and aggregates them into moments per
cluster and group, so its output size depends on K and D but not on the row count or data skew.
The centers are then updated from the merged moments. Every iteration starts from the same blocks,
so lineage does not grow.
"""

import logging
from collections.abc import Hashable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa

from evenmeans.functions import placement
from evenmeans.functions.arrow import to_matrix, to_vectors
from evenmeans.functions.moments import Moments
from evenmeans.functions.nearest import create_search, squared_distances
from evenmeans.operators.blocks import Block, PointBlocks
from evenmeans.operators.points import GROUPS

log = logging.getLogger(__name__)

Name = TypeVar("Name", bound=Hashable)

# Partial moments are collected directly only if the task count and the total number of values are
# known to be within these limits. Otherwise they are merged in a shuffle first.
MAX_UNPOOLED_TASKS = 1000
MAX_UNPOOLED_VALUES = 4_000_000

_MOMENTS_SCHEMA = "cell bigint, weight double, mean array<double>, scatter double"


class ScopedCenters(NamedTuple):
    """Centers and the dataset parts they apply to (None for all parts)."""

    centers: np.ndarray
    parts: frozenset[int] | None = None

    def covers(self, block: Block) -> bool:
        if self.parts is not None and block.part not in self.parts:
            return False
        if block.points.shape[1] != self.centers.shape[1]:
            raise ValueError("points and centers differ in their number of coordinates")
        return True


@dataclass(frozen=True)
class FitSpec:
    """Configuration for fitting one model.

    Fitting stops after `iterations`, or earlier once no center moves farther than `tolerance`. The
    default of 0 skips only iterations that would repeat the previous one exactly.
    """

    start: np.ndarray
    rule: placement.PlacementRule
    iterations: int
    tolerance: float = 0.0
    parts: frozenset[int] | None = None


@dataclass(frozen=True)
class IterationResult:
    """Metrics for one iteration. `costs_before` contains None for an empty group."""

    costs_before: tuple[float | None, ...]
    gamma: float | None
    max_move: float


@dataclass
class Fit:
    """Fitted centers and their iteration history."""

    centers: np.ndarray
    iterations: list[IterationResult] = field(default_factory=list)


def _moments_to_rows(moments: Moments, cell_offset: int = 0) -> pa.RecordBatch:
    cells = np.flatnonzero(moments.weight)
    return pa.record_batch(
        {
            "cell": cells + cell_offset,
            "weight": moments.weight[cells],
            "mean": to_vectors(moments.mean[cells]),
            "scatter": moments.scatter[cells],
        }
    )


def pool_rows(rows: pa.RecordBatch | pa.Table, n_cells: int, dims: int) -> Moments:
    """Merge rows of partial moments (`weight`, `mean` and `scatter`) by `cell`."""
    cells, weights, scatters = (
        rows[name].to_numpy() for name in ("cell", "weight", "scatter")
    )
    return Moments.of(to_matrix(rows["mean"], dims), cells, n_cells, weights, scatters)


def compute_moments(
    blocks: PointBlocks, models: Sequence[ScopedCenters], groups: Sequence[str] = GROUPS
) -> list[Moments]:
    """Compute each model's moments, indexed by (cluster, group), in a single pass."""
    n_slots = len(groups) + 1
    dims = models[0].centers.shape[1]
    offsets = list(
        accumulate((len(model.centers) * n_slots for model in models), initial=0)
    )
    n_cells = offsets[-1]

    def aggregate_partition(partition: Iterator[Block]) -> Iterator[pa.RecordBatch]:
        searches = [create_search(model.centers) for model in models]
        totals = [Moments.empty(len(model.centers) * n_slots, dims) for model in models]
        for block in partition:
            group_slots = block.group_slots(groups)
            for i, model in enumerate(models):
                if model.covers(block):
                    cells = searches[i].nearest(block.points) * n_slots + group_slots
                    n_model_cells = len(model.centers) * n_slots
                    totals[i] += Moments.of(
                        block.points, cells, n_model_cells, block.weights
                    )
        yield from map(_moments_to_rows, totals, offsets)

    def merge_partials(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partials = (pool_rows(batch, n_cells, dims) for batch in batches)
        yield _moments_to_rows(sum(partials, Moments.empty(n_cells, dims)))

    moments_df = blocks.summarize(aggregate_partition, _MOMENTS_SCHEMA)
    max_tasks = min(MAX_UNPOOLED_TASKS, MAX_UNPOOLED_VALUES // (n_cells * (dims + 3)))
    if blocks.tasks is None or blocks.tasks > max_tasks:
        moments_df = moments_df.repartition("cell").mapInArrow(
            merge_partials, _MOMENTS_SCHEMA
        )
    moments = pool_rows(moments_df.toArrow(), n_cells, dims)
    return [
        moments[start:end].reshape(-1, n_slots)
        for start, end in zip(offsets, offsets[1:])
    ]


def mean_costs(moments: Moments, centers: np.ndarray) -> tuple[float | None, ...]:
    """Return each balanced group's mean cost, given the centers used to compute `moments`."""
    costs = moments.scatter + moments.weight * squared_distances(
        moments.mean, centers[:, None]
    )
    group_totals = zip(costs.sum(axis=0)[:-1], moments.weight.sum(axis=0)[:-1])
    return tuple(
        float(cost / weight) if weight else None for cost, weight in group_totals
    )


def fit_models(
    blocks: PointBlocks, specs: Mapping[Name, FitSpec], groups: Sequence[str] = GROUPS
) -> dict[Name, Fit]:
    """Fit several models in shared passes, so the longest fit determines the number of jobs."""
    fits = {name: Fit(spec.start) for name, spec in specs.items()}

    def is_active(name: Name) -> bool:
        steps, spec = fits[name].iterations, specs[name]
        return len(steps) < spec.iterations and not (
            steps and steps[-1].max_move <= spec.tolerance
        )

    while active := list(filter(is_active, specs)):
        models = [
            ScopedCenters(fits[name].centers, specs[name].parts) for name in active
        ]
        for name, moments in zip(active, compute_moments(blocks, models, groups)):
            prev_centers = fits[name].centers
            centers, gamma = specs[name].rule(moments, prev_centers)
            iteration = IterationResult(
                costs_before=mean_costs(moments, prev_centers),
                gamma=None if gamma is None else float(gamma),
                max_move=float(np.sqrt(squared_distances(centers, prev_centers).max())),
            )
            fits[name].centers = centers
            fits[name].iterations.append(iteration)
            log.debug(
                "Fit %s, iteration %d: %s", name, len(fits[name].iterations), iteration
            )
    return fits


def fit(blocks: PointBlocks, spec: FitSpec, groups: Sequence[str] = GROUPS) -> Fit:
    """Fit a single model."""
    return fit_models(blocks, {"single": spec}, groups)["single"]
