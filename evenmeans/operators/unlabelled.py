"""Lower and upper bounds on each group's mean cost when some labels are missing."""

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenmeans.operators.assign import assign_nearest
from evenmeans.sources.centers import CentersLike
from evenmeans.sources.folders import checkpoint
from evenmeans.sources.small import collect_small

# Maximizing the mean is equivalent to minimizing it over negated costs, so a sign selects the bound.
LOW, HIGH = 1, -1


class _Ladder(NamedTuple):
    """Cost buckets in ascending order: their minimum costs, and exclusive prefix counts and sums."""

    least: np.ndarray
    counts: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(
        cls, min_costs: np.ndarray, counts: np.ndarray, sums: np.ndarray
    ) -> "_Ladder":
        order = np.argsort(min_costs)
        return cls(
            min_costs[order],
            *(np.append(0, values[order].cumsum()) for values in (counts, sums)),
        )

    def climb(self, n: np.ndarray, total: np.ndarray) -> np.ndarray:
        """Count the leading buckets whose minimum cost is below each group's running mean.

        The running mean includes all preceding buckets. Uses a vectorized binary search.
        """
        prefix_len = np.zeros(len(n), np.int64)
        last_index = len(self.least) - 1
        for bit in reversed(range(len(self.least).bit_length())):
            bucket = np.minimum(prefix_len + (1 << bit) - 1, last_index)
            below_mean = self.least[bucket] < (total + self.sums[bucket]) / (
                n + self.counts[bucket]
            )
            prefix_len = np.where(below_mean, bucket + 1, prefix_len)
        return prefix_len


def missing_label_bounds(
    points: DataFrame, centers: CentersLike, task_rows: int = 1_000_000
) -> DataFrame:
    """Return `grp`, `n`, `n_unlabelled`, `cost` and exact bounds `cost_lo` and `cost_hi` per label.

    The bounds are the minimum and maximum mean cost of the label's points combined with any subset
    of the points whose `grp` is null. The optimal subset is a prefix of those points sorted by
    ascending or descending cost. Their distinct costs are range-partitioned, the partition totals
    identify the range containing the cutoff, and only that range is searched. Each task holds about
    `task_rows` costs and as many labels.
    """
    is_unlabelled = F.col("grp").isNull()
    totals = checkpoint(
        assign_nearest(points, centers)
        .groupBy("grp", F.when(is_unlabelled, F.col("cost")).alias("value"))
        .agg(F.count("*").alias("n"), F.sum("cost").alias("total"))
    )
    count_exprs = (
        F.count("grp"),
        F.count("value"),
        F.sum(F.when(is_unlabelled, F.col("n"))),
    )
    n_labels, n_values, n_unlabelled = totals.agg(*count_exprs).first()
    label_totals = totals.where(~is_unlabelled).select("grp", "n", "total")
    means = label_totals.withColumn("mean", F.col("total") / F.col("n"))
    if n_labels and n_values:
        partitioned = totals.where(is_unlabelled).repartitionByRange(
            1 + n_values // task_rows, "value"
        )
        costs = checkpoint(
            partitioned.drop("grp").withColumn("range_no", F.spark_partition_id())
        )
        hash_bucket = F.pmod(F.hash("grp"), F.lit(1 + n_labels // task_rows))
        means = means.unionByName(
            _mean_bounds(label_totals.withColumn("lot", hash_bucket), costs)
        )
    bounds = means.groupBy("grp", "n", "total").agg(
        F.min("mean").alias("cost_lo"), F.max("mean").alias("cost_hi")
    )
    unlabelled_count = F.lit(n_unlabelled or 0).cast("bigint").alias("n_unlabelled")
    return bounds.select(
        "grp", "n", unlabelled_count, F.expr("total / n AS cost"), "cost_lo", "cost_hi"
    )


def _mean_bounds(label_totals: DataFrame, costs: DataFrame) -> DataFrame:
    """Return two rows per label, holding its minimum and maximum possible `mean`."""
    min_max_exprs = F.min("value"), F.max("value")
    summary = costs.groupBy("range_no").agg(F.sum("n"), F.sum("total"), *min_max_exprs)
    range_ids, counts, totals, mins, maxes = map(
        np.array, zip(*collect_small(summary, "ranges"))
    )
    range_starts = {LOW: mins, HIGH: -maxes}
    prefix_sums = {
        sign: _Ladder.of(range_starts[sign], counts, sign * totals)
        for sign in range_starts
    }
    sorted_range_ids = {
        sign: range_ids[np.argsort(range_starts[sign])] for sign in range_starts
    }

    def assign_cutoff_ranges(sign: int) -> DataFrame:
        @F.pandas_udf("int")
        def find_cutoff_range(n: pd.Series, total: pd.Series) -> pd.Series:
            prefix_len = prefix_sums[sign].climb(n.to_numpy(), sign * total.to_numpy())
            return pd.Series(sorted_range_ids[sign][np.maximum(prefix_len - 1, 0)])

        return label_totals.withColumns(
            {"sign": F.lit(sign), "range_no": find_cutoff_range("n", "total")}
        )

    def search_range(
        key: tuple, labels_pdf: pd.DataFrame, costs_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        range_no, sign, _ = key
        range_index = np.flatnonzero(sorted_range_ids[sign] == range_no)[0]
        n = labels_pdf["n"].to_numpy() + prefix_sums[sign].counts[range_index]
        total = (
            sign * labels_pdf["total"].to_numpy() + prefix_sums[sign].sums[range_index]
        )
        values, value_counts, sums = (
            costs_pdf[name].to_numpy() for name in ("value", "n", "total")
        )
        local_prefix = _Ladder.of(sign * values, value_counts, sign * sums)
        cutoff = local_prefix.climb(n, total)
        mean = (
            sign
            * (total + local_prefix.sums[cutoff])
            / (n + local_prefix.counts[cutoff])
        )
        return labels_pdf[["grp", "n", "total"]].assign(mean=mean)

    keys = ("range_no", "sign", "lot")
    label_ranges = checkpoint(
        assign_cutoff_ranges(LOW).unionByName(assign_cutoff_ranges(HIGH))
    )
    range_costs = costs.join(label_ranges.select(*keys).distinct(), "range_no")
    # Both sides share lineage, so re-alias one side's columns to avoid ambiguous references.
    cogrouped = label_ranges.groupBy(*keys).cogroup(
        range_costs.toDF(*range_costs.columns).groupBy(*keys)
    )
    return cogrouped.applyInPandas(
        search_range, "grp string, n bigint, total double, mean double"
    )
