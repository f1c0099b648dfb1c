"""Per-group clustering costs and the fair objective phi, the maximum group cost.

Every label is treated as its own group, however rare. Label cardinality is unbounded, so per-label
rows stay in Spark and only one row per model is collected to the driver.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenmeans.functions.nearest import find_nearest_centers, create_search
from evenmeans.functions.placement import TIE_TOLERANCE
from evenmeans.operators.assign import assign_nearest
from evenmeans.operators.blocks import Block, PointBlocks
from evenmeans.operators.lloyd import Name, ScopedCenters
from evenmeans.operators.points import GROUPS
from evenmeans.sources.centers import CentersLike, as_centers


class Score(NamedTuple):
    """Counts and mean costs for one set of centers. A cost is None if it covers no points."""

    n: int = 0
    n_a: int = 0
    n_b: int = 0
    cost_a: float | None = None
    cost_b: float | None = None
    cost_all: float | None = None
    phi: float | None = None
    worst_grp: str | None = None

    @property
    def worse_cost(self) -> float | None:
        """The larger cost of the two balanced groups, which is what a fair fit minimizes."""
        return max(
            (cost for cost in (self.cost_a, self.cost_b) if cost is not None),
            default=None,
        )


def mean_cost_by_label(
    blocks: PointBlocks, cost_fn: Callable[[Block], Iterable[tuple[int, np.ndarray]]]
) -> DataFrame:
    """Compute row count `n`, total `weight` and mean `cost` per `model` and `grp` in one pass.

    `cost_fn` takes a block and yields a (model index, per-point costs) pair for each model.
    """

    def aggregate_block(block: Block) -> pa.RecordBatch:
        weights = np.ones(len(block.points)) if block.weights is None else block.weights
        totals = {
            model_idx: block.label_sums(costs * weights)
            for model_idx, costs in cost_fn(block)
        }
        return pa.record_batch(
            {
                "model": np.fromiter(totals, np.int32).repeat(len(block.labels)),
                "grp": pa.array(block.labels * len(totals), pa.string()),
                "n": np.tile(block.label_sums(), len(totals)),
                "weight": np.tile(block.label_sums(weights), len(totals)),
                "total": np.ravel(list(totals.values())),
            }
        )

    schema = "model int, grp string, n bigint, weight double, total double"
    partial_sums = blocks.summarize(
        lambda partition: map(aggregate_block, partition), schema
    )
    return partial_sums.groupBy("model", "grp").agg(
        F.sum("n").alias("n"),
        F.sum("weight").alias("weight"),
        (F.sum("total") / F.sum("weight")).alias("cost"),
    )


def label_costs(blocks: PointBlocks, models: Sequence[ScopedCenters]) -> DataFrame:
    """Apply `mean_cost_by_label` to the squared distance to each model's nearest center."""
    searches = [create_search(model.centers) for model in models]

    def compute_point_costs(block: Block) -> Iterator[tuple[int, np.ndarray]]:
        for model_idx, model in enumerate(models):
            if model.covers(block):
                yield model_idx, find_nearest_centers(
                    searches[model_idx], block.points
                )[1]

    return mean_cost_by_label(blocks, compute_point_costs)


def model_scores(costs: DataFrame, groups: Sequence[str] = GROUPS) -> DataFrame:
    """Aggregate per-label costs into one row per `model` with the fields of `Score`."""

    def get_group_value(slot: int, column: str) -> Column:
        return F.max(F.when(F.col("grp") == groups[slot], F.col(column)))

    # Bucket log costs so rounding error cannot decide the worst label. A cost within half the
    # tolerance of the maximum shares its bucket on one of two offset grids; a cost beyond the
    # tolerance never does.
    log_cost = F.coalesce(F.log("cost") / TIE_TOLERANCE, F.lit(float("-inf")))
    candidates = (
        F.min_by("grp", F.struct(-F.rint(log_cost + offset), "grp"))
        for offset in (0, 0.5)
    )
    return costs.groupBy("model").agg(
        F.sum("n").alias("n"),
        F.coalesce(get_group_value(0, "n"), F.lit(0)).alias("n_a"),
        F.coalesce(get_group_value(1, "n"), F.lit(0)).alias("n_b"),
        get_group_value(0, "cost").alias("cost_a"),
        get_group_value(1, "cost").alias("cost_b"),
        (F.sum(F.col("cost") * F.col("weight")) / F.sum("weight")).alias("cost_all"),
        F.max("cost").alias("phi"),
        F.least(*candidates).alias("worst_grp"),
    )


def collect_scores(
    costs: DataFrame, n_models: int, groups: Sequence[str] = GROUPS
) -> list[Score]:
    """Collect the scores of models 0 to `n_models` - 1 from their per-label costs."""
    scores_by_model = {
        row.model: Score(*row[1:]) for row in model_scores(costs, groups).collect()
    }
    return [scores_by_model.get(model_idx, Score()) for model_idx in range(n_models)]


def score_models(
    blocks: PointBlocks,
    models: Mapping[Name, ScopedCenters],
    groups: Sequence[str] = GROUPS,
) -> dict[Name, Score]:
    """Score several models in one pass."""
    costs = label_costs(blocks, list(models.values()))
    return dict(zip(models, collect_scores(costs, len(models), groups)))


def group_costs(
    points: DataFrame, centers: CentersLike, weight: str | None = None
) -> DataFrame:
    """Return the row count `n` and mean squared distance to the nearest center per `grp`."""
    mean_cost = (
        F.avg("cost")
        if weight is None
        else F.sum(F.col("cost") * F.col(weight)) / F.sum(weight)
    )
    by_label = assign_nearest(points, centers).groupBy("grp")
    return by_label.agg(F.count("*").alias("n"), mean_cost.alias("cost"))


def fair_objective(
    points: DataFrame, centers: CentersLike, weight: str | None = None
) -> DataFrame:
    """Return one row with `phi`, the maximum cost across labels (null for empty input)."""
    return group_costs(points, centers, weight).agg(F.max("cost").alias("phi"))


def group_costs_by_set(
    points: DataFrame, center_sets: Mapping[str, CentersLike]
) -> DataFrame:
    """Compute `group_costs` for named center sets in one pass, adding a `center_set` column."""
    models = [ScopedCenters(as_centers(centers)) for centers in center_sets.values()]
    costs = label_costs(PointBlocks.of(points), models)
    return costs.select(
        _lookup_by_model(list(center_sets), "string", "center_set"), "grp", "n", "cost"
    )


def fair_objective_by_set(
    points: DataFrame, center_sets: Mapping[str, CentersLike]
) -> DataFrame:
    """Score named center sets in one pass, returning `center_set`, `k`, `phi` and `worst_grp`."""
    models = [ScopedCenters(as_centers(centers)) for centers in center_sets.values()]
    return model_scores(label_costs(PointBlocks.of(points), models)).select(
        _lookup_by_model(list(center_sets), "string", "center_set"),
        _lookup_by_model([len(model.centers) for model in models], "int", "k"),
        "phi",
        "worst_grp",
    )


def _lookup_by_model(values: list, sql_type: str, name: str) -> Column:
    return F.get(F.lit(values).cast(f"array<{sql_type}>"), "model").alias(name)
