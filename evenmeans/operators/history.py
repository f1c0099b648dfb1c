"""Cluster assignment history (SCD Type 2) from point corrections, and point-in-time group costs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evenmeans.operators.assign import assign_nearest
from evenmeans.operators.points import keep_valid
from evenmeans.sources.centers import CentersLike, as_centers
from evenmeans.sources.folders import checkpoint

_VALUE_COLUMNS = ("point_id", "features", "grp")
_VALIDITY_COLUMNS = ("valid_from", "valid_to")


def assignment_history(
    points: DataFrame, changes: DataFrame, centers: CentersLike
) -> DataFrame:
    """Return `point_id`, `grp`, `cluster_no`, `cost` and the validity period of each point version.

    An assignment is valid over [`valid_from`, `valid_to`), where a null bound is open-ended.
    Periods when a point was removed or invalid have no row. Changes with the same timestamp are
    deduplicated by keeping the highest `change_id`, so repeated changes apply only once.
    """
    centers = as_centers(centers)
    dated_changes = changes.withColumn("date", F.to_date("changed_at"))
    # Partition the change window by date too, to avoid skew from frequently updated points.
    change_dates = dated_changes.groupBy("point_id", "date").agg(
        F.min("changed_at").alias("first_at")
    )
    date_window = Window.partitionBy("point_id").orderBy("date")
    intraday_window = Window.partitionBy("point_id", "date").orderBy(
        "changed_at", "change_id"
    )
    next_changes = change_dates.withColumn(
        "next_at", F.lead("first_at").over(date_window)
    )
    updated_versions = (
        dated_changes.join(next_changes, ["point_id", "date"])
        .withColumn(
            "valid_to",
            F.coalesce(F.lead("changed_at").over(intraday_window), "next_at"),
        )
        .where("NOT is_removal AND changed_at IS DISTINCT FROM valid_to")
        .select(*_VALUE_COLUMNS, F.col("changed_at").alias("valid_from"), "valid_to")
    )
    first_changes = change_dates.groupBy("point_id").agg(
        F.min("first_at").alias("valid_to")
    )
    initial_versions = points.select(*_VALUE_COLUMNS).join(
        first_changes, "point_id", "left"
    )
    versions = updated_versions.unionByName(initial_versions, allowMissingColumns=True)
    assigned = assign_nearest(keep_valid(versions, centers.shape[1]), centers)
    return assigned.select("point_id", "grp", "cluster_no", "cost", *_VALIDITY_COLUMNS)


def costs_as_of(history: DataFrame, dates: DataFrame) -> DataFrame:
    """Return per-label `n` and mean `cost`, plus `phi`, at the end of each `as_of_date` in `dates`.

    Costs are only added, never subtracted from a running sum, so a corrected outlier leaves no
    rounding error on later dates. The history is scanned once for all dates.
    """
    dates = checkpoint(dates.select("as_of_date").dropna().distinct())
    min_date, max_date = dates.agg(F.min("as_of_date"), F.max("as_of_date")).first()
    n_days = (max_date - min_date).days + 1 if min_date else 0
    base_date = F.lit(min_date).cast("date")
    begin, end = (F.datediff(F.to_date(name), base_date) for name in _VALIDITY_COLUMNS)
    sum_exprs = F.sum("n").alias("n"), F.sum("total").alias("total")
    periods = history.groupBy(
        "grp",
        F.greatest(begin, F.lit(0)).alias("begin"),
        F.least(end, F.lit(n_days)).alias("end"),
    ).agg(F.count("*").alias("n"), F.sum("cost").alias("total"))
    spans = (
        _split_into_aligned_spans(periods, n_days)
        .groupBy("grp", "begin", "width")
        .agg(*sum_exprs)
    )
    span_days = spans.withColumn(
        "day", F.expr("explode(sequence(begin, begin + width - 1))")
    )
    daily_costs = checkpoint(
        span_days.groupBy(F.date_add(base_date, "day").alias("as_of_date"), "grp")
        .agg(*sum_exprs)
        .join(dates, "as_of_date", "left_semi")
        .selectExpr("as_of_date", "grp", "n", "total / n AS cost")
    )
    return daily_costs.join(
        daily_costs.groupBy("as_of_date").agg(F.max("cost").alias("phi")), "as_of_date"
    )


def _split_into_aligned_spans(periods: DataFrame, n_days: int) -> DataFrame:
    """Split each day range [`begin`, `end`) into aligned spans whose `width` is a power of two.

    A period needs at most two spans of each width, and there are fewer than 2 * `n_days` distinct
    spans across all periods.
    """
    widths = [1 << level for level in range(n_days.bit_length() + 1)]
    boundary_spans_sql = "array_compact(array(if(low % 2 = 1, low, NULL), if(high % 2 = 1, high - 1, NULL)))"
    return (
        periods.withColumn("width", F.explode(F.lit(widths)))
        .selectExpr(
            "*", "(begin + width - 1) div width AS low", "end div width AS high"
        )
        .where("low < high")
        .withColumn("span_no", F.explode(F.expr(boundary_spans_sql)))
        .withColumn("begin", F.expr("int(span_no * width)"))
    )
