"""Fair k-means fits that checkpoint their centers and can resume after an interruption."""

import json
from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenmeans.functions import placement
from evenmeans.operators.blocks import PointBlocks
from evenmeans.operators.lloyd import FitSpec, ScopedCenters, fit, compute_moments
from evenmeans.operators.points import GROUPS
from evenmeans.sources import folders
from evenmeans.sources.centers import CentersLike, as_centers
from evenmeans.sources.models import Model, ModelHistory
from evenmeans.sources.small import collect_small


def initialize_fit(
    history: ModelHistory,
    start: CentersLike,
    iterations: int,
    groups: Sequence[str] = GROUPS,
) -> None:
    """Save the initial centers and settings as version 0, unless the fit is already initialized."""
    if history.latest() is None:
        settings = {"iterations": iterations, "groups": list(groups)}
        history.save(Model(as_centers(start), 0, settings))


def resume_fit(
    history: ModelHistory, points: DataFrame, stop_after: int | None = None
) -> Model:
    """Run the remaining iterations, stopping after iteration `stop_after` if given.

    Centers and settings are restored from `history`. Version i holds the centers after iteration i.
    """
    model = history.latest()
    if model is None:
        raise FileNotFoundError(f"no fit has been begun in {history.folder}")
    settings = model.details
    max_iter = (
        settings["iterations"]
        if stop_after is None
        else min(stop_after, settings["iterations"])
    )
    centers, converged = model.centers, False
    with PointBlocks.of(points).cached() as blocks:
        for iteration in range(model.version + 1, max_iter + 1):
            if not converged:
                result = fit(
                    blocks, FitSpec(centers, placement.fair, 1), settings["groups"]
                )
                centers, converged = result.centers, result.iterations[0].max_move == 0
            model = Model(centers, iteration, settings)
            history.save(model)
    return model


def refit_daily(
    history: ModelHistory,
    points: DataFrame,
    time_column: str,
    start: CentersLike,
    *,
    arrival_column: str | None = None,
    through: date | None = None,
    groups: Sequence[str] = GROUPS,
) -> None:
    """Track data drift with one fair update per date, warm-started from the previous date.

    `points` may grow between runs, including late-arriving rows for dates already processed. Each
    model records its date's row count, and a run refits from the first date whose count has
    changed, up to and including `through`. Any sequence of incremental runs therefore gives the
    same result as a single run over all rows.

    `arrival_column` holds each row's ingestion time. If it is set, a run reads only the rows added
    since the last run and the dates from their earliest date onward; otherwise all dates are
    recounted. A model's version is its date as a yyyymmdd integer.
    """
    spark = points.sparkSession
    progress_file = f"{history.folder}/_progress"
    day = F.year(time_column) * 10_000 + F.month(time_column) * 100 + F.day(time_column)

    # Cast the constant bound to the column's type so the predicate is pushed down to the scan.
    def at_or_after(column: str, bound: Column) -> Column:
        return F.col(column) >= bound.cast(points.schema[column].dataType)

    first_day, watermark = None, None
    if arrival_column is not None:
        new_rows = points
        if folders.exists(spark, progress_file):
            first_day, watermark = json.loads(
                folders.read_small_file(spark, progress_file)
            )
            new_rows = points.where(at_or_after(arrival_column, F.lit(watermark)))
        min_day, max_arrival = new_rows.agg(
            F.min(day), F.max(arrival_column).cast("string")
        ).first()
        first_day = first_day and min(first_day, min_day or first_day)
        watermark = max_arrival or watermark

    pending = points.where(F.col(time_column).isNotNull())
    if first_day is not None:
        pending = pending.where(at_or_after(time_column, _as_date(F.lit(first_day))))
    if through is not None:
        pending = pending.where(
            ~at_or_after(time_column, F.date_add(F.lit(through), 1))
        )
    pending = pending.select("features", "grp", day.alias("day"))
    daily_counts = dict(collect_small(pending.groupBy("day").count(), "dates"))
    if not daily_counts:
        return
    first_stale_day, centers = _find_first_stale_day(
        history, daily_counts, as_centers(start)
    )
    if first_stale_day is not None:
        _refit_days(
            history, pending.where(F.col("day") >= first_stale_day), centers, groups
        )
    if watermark is not None:
        folders.write_small_file(
            spark, progress_file, json.dumps([max(daily_counts), watermark])
        )


def _find_first_stale_day(
    history: ModelHistory, daily_counts: dict[int, int], start: np.ndarray
) -> tuple[int | None, np.ndarray]:
    """Return the first day in `daily_counts` with a missing or stale model and its initial centers.

    A model is stale if its row count has changed, or if an interrupted run changed the centers it
    was initialized from. The day is None if all models are up to date.
    """
    saved_days = history.numbers()
    if earlier_days := [day for day in saved_days if day < min(daily_counts)]:
        start = history.load(earlier_days[-1]).centers
    elif saved_days and (first_model := history.read(saved_days[0])):
        start = as_centers(first_model.details["start"])
    for day in sorted(daily_counts):
        model = history.read(day) if day in saved_days else None
        if model is None or model.details != {
            "rows": daily_counts[day],
            "start": start.tolist(),
        }:
            return day, start
        start = model.centers
    return None, start


def _refit_days(
    history: ModelHistory, points: DataFrame, centers: np.ndarray, groups: Sequence[str]
) -> None:
    """Refit and save one model per day, in date order.

    Points are scanned once and staged in partitions by `day`, so each update reads one partition.
    """
    spark = points.sparkSession
    with folders.scratch_folder(spark, "points-by-day") as staging_dir:
        points.write.mode("append").partitionBy("day").parquet(staging_dir)
        partition_names = folders.list_names(spark, staging_dir)
        reader = spark.read.schema(points.drop("day").schema)
        for day in sorted(int(name.removeprefix("day=")) for name in partition_names):
            blocks = PointBlocks.of(reader.parquet(f"{staging_dir}/day={day}"))
            (moments,) = compute_moments(blocks, [ScopedCenters(centers)], groups)
            details = {"rows": int(moments.weight.sum()), "start": centers.tolist()}
            centers = placement.fair(moments, centers).centers
            history.save(Model(centers, day, details))


def _as_date(day: Column) -> Column:
    return F.make_date(F.floor(day / 10_000), F.floor(day / 100) % 100, day % 100)


def read_daily_centers(history: ModelHistory) -> DataFrame:
    """Return the centers saved by `refit_daily`, with columns `date`, `cluster_no` and `center`."""
    return history.table().select(
        _as_date(F.col("version")).alias("date"), "cluster_no", "center"
    )
