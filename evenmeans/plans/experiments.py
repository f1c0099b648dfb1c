"""Experiments that fit multiple models, sharing each pass over the data between the fits."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenmeans.functions import placement
from evenmeans.operators.blocks import PointBlocks
from evenmeans.operators.costs import Score, score_models
from evenmeans.operators.kmeans import STANDARD_TOLERANCE
from evenmeans.operators.lloyd import (
    Name,
    FitSpec,
    ScopedCenters,
    fit,
    fit_models,
    mean_costs,
    compute_moments,
)
from evenmeans.operators.points import GROUPS
from evenmeans.operators.seeding import identity_key, seed_centers
from evenmeans.sources.centers import CentersLike, as_centers
from evenmeans.sources.models import Model
from evenmeans.sources.small import small_frame

RULES = {"fair": placement.fair, "standard": placement.standard}


class FitResult(NamedTuple):
    centers: np.ndarray
    score: Score


def _fit_and_score(
    blocks: PointBlocks, specs: Mapping[Name, FitSpec], groups: Sequence[str]
) -> dict[Name, FitResult]:
    fits = fit_models(blocks, specs, groups)
    scores = score_models(
        blocks, {name: ScopedCenters(fits[name].centers) for name in specs}, groups
    )
    return {name: FitResult(fits[name].centers, scores[name]) for name in specs}


def _relative_cost(cost: float | None, baseline: float | None) -> float | None:
    return cost / baseline if baseline else None


def fit_fair_and_standard(
    points: DataFrame,
    start: CentersLike,
    iterations: int,
    groups: Sequence[str] = GROUPS,
) -> dict[str, np.ndarray]:
    """Return the 'fair' and 'standard' centers after exactly `iterations` updates from `start`."""
    centers = as_centers(start)
    specs = {
        method: FitSpec(centers, rule, iterations) for method, rule in RULES.items()
    }
    with PointBlocks.of(points).cached() as blocks:
        fits = fit_models(blocks, specs, groups)
    return {method: fitted.centers for method, fitted in fits.items()}


def k_sweep(
    points: DataFrame,
    starts: Mapping[str, CentersLike],
    iterations: int,
    groups: Sequence[str] = GROUPS,
) -> DataFrame:
    """Fit both methods from initial center sets of different sizes to show how cost varies with k."""
    specs = {
        (name, method): FitSpec(as_centers(start), rule, iterations)
        for name, start in starts.items()
        for method, rule in RULES.items()
    }
    with PointBlocks.of(points).cached() as blocks:
        results = _fit_and_score(blocks, specs, groups)
    rows = [
        (
            name,
            method,
            len(centers),
            score.cost_a,
            score.cost_b,
            score.cost_all,
            score.phi,
        )
        for (name, method), (centers, score) in results.items()
    ]
    schema = (
        "center_set string, method string, k int, "
        "cost_a double, cost_b double, cost_all double, phi double"
    )
    return small_frame(points.sparkSession, rows, schema)


def best_of_starts(
    points: DataFrame,
    starts: Mapping[str, CentersLike],
    iterations: int,
    model_path: str,
    groups: Sequence[str] = GROUPS,
) -> DataFrame:
    """Fit a fair model per initialization and save the one with the lowest `phi` to `model_path`."""
    specs = {
        name: FitSpec(as_centers(start), placement.fair, iterations)
        for name, start in starts.items()
    }
    with PointBlocks.of(points).cached() as blocks:
        results = _fit_and_score(blocks, specs, groups)
    scores = {name: result.score for name, result in results.items() if result.score.n}
    best_name = min(scores, key=lambda name: (scores[name].phi, name), default=None)
    if best_name is not None:
        model = Model(
            results[best_name].centers,
            details={"start": best_name, "phi": scores[best_name].phi},
        )
        model.save(points.sparkSession, model_path)
    rows = [
        (name, score.cost_a, score.cost_b, score.phi, name == best_name)
        for name, score in scores.items()
    ]
    schema = (
        "center_set string, cost_a double, cost_b double, phi double, is_best boolean"
    )
    return small_frame(points.sparkSession, rows, schema)


def seed_stability(
    points: DataFrame,
    k: int,
    iterations: int,
    seeds: Sequence[int],
    groups: Sequence[str] = GROUPS,
) -> DataFrame:
    """Repeat the comparison with several random seeds to measure sensitivity to initialization.

    Returns one row per `seed`, with the higher of the two groups' costs under each method, its
    relative reduction under the fair fit (`gain`), and the ratio of the fair fit's overall cost to
    the standard fit's (`price`).
    """
    with PointBlocks.of(points, key=identity_key(points)).cached() as blocks:
        starts = {seed: seed_centers(blocks, k, seed) for seed in seeds}
        specs = {
            (seed, method): FitSpec(start, rule, iterations)
            for seed, start in starts.items()
            for method, rule in RULES.items()
            if len(start)
        }
        results = _fit_and_score(blocks, specs, groups)
    rows = []
    for seed in dict.fromkeys(seed for seed, _ in specs):
        standard, fair = (
            results[seed, method].score for method in ("standard", "fair")
        )
        worst_cost_ratio = _relative_cost(fair.worse_cost, standard.worse_cost)
        gain = None if worst_cost_ratio is None else 1 - worst_cost_ratio
        price = _relative_cost(fair.cost_all, standard.cost_all)
        rows.append((seed, standard.worse_cost, fair.worse_cost, gain, price))
    schema = "seed bigint, worse_standard double, worse_fair double, gain double, price double"
    return small_frame(points.sparkSession, rows, schema)


def price_of_fairness(
    points: DataFrame,
    start: CentersLike,
    iterations: int,
    groups: Sequence[str] = GROUPS,
) -> DataFrame:
    """Compare the costs of the standard fit, the fair fit and a fit to each group alone.

    `price` is the ratio of a method's cost over all points to that of the standard fit.
    """
    centers = as_centers(start)
    rules = RULES | {
        "a_only": placement.fixed_gamma_rule(1.0),
        "b_only": placement.fixed_gamma_rule(0.0),
    }
    specs = {
        method: FitSpec(centers, rule, iterations) for method, rule in rules.items()
    }
    with PointBlocks.of(points).cached() as blocks:
        results = _fit_and_score(blocks, specs, groups)
    baseline = results["standard"].score.cost_all
    rows = [
        (
            name,
            score.cost_a,
            score.cost_b,
            score.cost_all,
            _relative_cost(score.cost_all, baseline),
        )
        for name, (_, score) in results.items()
    ]
    schema = (
        "method string, cost_a double, cost_b double, cost_all double, price double"
    )
    return small_frame(points.sparkSession, rows, schema)


def cross_validated_costs(
    points: DataFrame,
    start: CentersLike,
    iterations: int,
    folds: int = 5,
    id_column: str = "point_id",
    groups: Sequence[str] = GROUPS,
) -> DataFrame:
    """Run k-fold cross-validation for both methods, assigning folds by `id_column` modulo `folds`."""
    centers = as_centers(start)
    all_folds = frozenset(range(folds))
    specs = {
        (fold, method): FitSpec(centers, rule, iterations, parts=all_folds - {fold})
        for fold in range(folds)
        for method, rule in RULES.items()
    }
    with PointBlocks.of(
        points, part=F.pmod(id_column, F.lit(folds))
    ).cached() as blocks:
        holdout_models = {
            (fold, method): ScopedCenters(fitted.centers, frozenset({fold}))
            for (fold, method), fitted in fit_models(blocks, specs, groups).items()
        }
        scores = score_models(blocks, holdout_models, groups)
    rows = [
        (fold, method, score.n, score.cost_a, score.cost_b)
        for (fold, method), score in scores.items()
        if score.n
    ]
    schema = "fold int, method string, n bigint, cost_a double, cost_b double"
    return small_frame(points.sparkSession, rows, schema)


def convergence_trace(
    points: DataFrame,
    start: CentersLike,
    iterations: int,
    tolerance: float = STANDARD_TOLERANCE,
    groups: Sequence[str] = GROUPS,
) -> DataFrame:
    """Fit fair k-means and return each iteration's gamma, maximum center shift and updated costs.

    Stops early on convergence. Each iteration's resulting costs are computed by the next one, so
    only the last iteration needs an extra pass.
    """
    with PointBlocks.of(points).cached() as blocks:
        fitted = fit(
            blocks,
            FitSpec(as_centers(start), placement.fair, iterations, tolerance),
            groups,
        )
        (final_moments,) = compute_moments(
            blocks, [ScopedCenters(fitted.centers)], groups
        )
    costs_after = [
        next_iteration.costs_before for next_iteration in fitted.iterations[1:]
    ]
    costs_after.append(mean_costs(final_moments, fitted.centers))
    rows = [
        (round_no, iteration.gamma, iteration.max_move, *costs)
        for round_no, (iteration, costs) in enumerate(
            zip(fitted.iterations, costs_after), start=1
        )
    ]
    schema = "round_no int, gamma double, max_move double, cost_a double, cost_b double"
    return small_frame(points.sparkSession, rows, schema)
