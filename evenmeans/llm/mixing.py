"""Mix sources to target weights by hash-based sampling, using only DataFrame functions.

Every document is hashed. A source sampled at 1.4 times its size contributes all its documents
once, and those whose hash is below a threshold a second time. The threshold comes from a histogram
of sizes by source and hash bucket: whole buckets are included while they fit, and only the boundary
bucket is split further. Documents are never sorted. A source's thresholds increase with the budget,
so a smaller mix is always a subset of a larger one.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenmeans.functions.draws import DEFAULT_SEED, random_key
from evenmeans.llm.columns import unwrap_rows, split_words, wrap_rows
from evenmeans.llm.joins import lookup_join
from evenmeans.sources.folders import checkpoint
from evenmeans.sources.small import small_frame

# The sampling hash has 56 bits, and each histogram resolves the next 8. With so few buckets,
# map-side aggregation greatly reduces the row count before the shuffle.
DRAW_BITS, BUCKET_BITS = 56, 8

# Adds a `weight` column to a DataFrame of `source` and `source_size`, with one row per source.
SourceWeights = Callable[[DataFrame], DataFrame]


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> SourceWeights:
    """Assign weights by source name. Use the key None for the null source."""

    def add_weights(sources: DataFrame) -> DataFrame:
        rows = ((name, float(weight)) for name, weight in weights.items())
        lookup = small_frame(sources.sparkSession, rows, "name string, weight double")
        joined = sources.join(lookup, F.col("source").eqNullSafe(F.col("name")), "left")
        return joined.drop("name").fillna(float(default), ["weight"])

    return add_weights


def cyclic_weights(*pattern: float) -> SourceWeights:
    """Assign weights by cycling `pattern` over the sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        # Number the sources per range partition, as there may be too many for one task.
        order = F.asc_nulls_last("source")
        ordered = checkpoint(
            sources.orderBy(order).withColumn("range", F.spark_partition_id())
        )
        counts = dict(ordered.groupBy("range").count().collect())
        sizes = (
            counts.get(partition_id, 0)
            for partition_id in range(max(counts, default=0))
        )
        offset = F.lit(list(accumulate(sizes, initial=0)))[F.col("range")]
        row_number = F.row_number().over(Window.partitionBy("range").orderBy(order))
        weight = F.lit(list(map(float, pattern)))[
            (offset + row_number - 1) % len(pattern)
        ]
        return ordered.withColumn("weight", weight).drop("range")

    return add_weights


class SourceMix:
    """A sampling plan that sets the number of copies of each document for one or more budgets.

    A budget is a multiple of the corpus size. It is allocated to sources by weight, but each source
    is capped at `max_repeats` times its size, and the excess is redistributed among the others.
    Documents are never split, so a source misses its target by at most half its largest document.

    `size` measures a document and defaults to its word count. A null text, or a null or negative
    size, counts as 0. Null is treated as a regular source. Sources with zero size or without a
    positive weight contribute nothing. Rows with the same id and text have the same hash, so they
    are sampled together and count as one large document. Empty input produces an empty mix. The
    result depends on `seed`, but not on partitioning.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: SourceWeights,
        budgets: Sequence[float] = (1.0,),
        max_repeats: int = 1,
        *,
        size: Column | None = None,
        seed: int = DEFAULT_SEED,
        doc_id: str = "doc_id",
        text: str = "text",
        source: str = "source",
    ):
        if not budgets or not all(0 <= budget < math.inf for budget in budgets):
            raise ValueError(
                "there must be at least one budget, and none may be negative"
            )
        if max_repeats < 1 or max_repeats % 1:
            raise ValueError("max_repeats must be a whole number from 1 on")
        self._budgets = list(dict.fromkeys(map(float, budgets)))
        size = F.size(split_words(text)) if size is None else size
        # Wrap the source in a struct to get a null-safe join key.
        source_key = F.struct(F.col(source).alias("source"))
        sample_hash = F.shiftrightunsigned(
            random_key(seed, doc_id, text), 64 - DRAW_BITS
        )
        self._rows = wrap_rows(docs, origin=source_key, draw=sample_hash)
        self._sizes = checkpoint(
            docs.select(
                F.col(doc_id).alias("doc_id"),
                source_key.alias("origin"),
                sample_hash.alias("draw"),
                F.greatest(size.cast("bigint"), F.lit(0)).alias("size"),
            )
        )
        targets = _compute_targets(self._sizes, weights, self._budgets, max_repeats)
        self._thresholds = _thresholds(self._sizes, checkpoint(targets))

    def _with_copies(self, rows: DataFrame, budget: float | None) -> DataFrame:
        budget = self._budgets[0] if budget is None else budget
        if budget not in self._budgets:
            raise ValueError(f"the mix was planned for the budgets {self._budgets}")
        plan = self._thresholds.where(F.col("budget") == budget)
        plan = plan.select("origin", "source_size", "target", "passes", "threshold")
        copies = F.col("passes") + (F.col("draw") < F.col("threshold")).cast("int")
        return lookup_join(rows, plan, "origin").withColumn(
            "copies", copies.cast("int")
        )

    def report(self, budget: float | None = None) -> DataFrame:
        """Report `doc_id`, `size`, `source_size`, `target`, `taken`, `copies`, `source` per row."""
        sampled_size = (F.col("size") * F.col("copies")).alias("taken")
        return self._with_copies(self._sizes, budget).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_size,
            "copies",
            "origin.source",
        )

    def documents(self, budget: float | None = None) -> DataFrame:
        """Return the mixed dataset: each input row, unchanged, once per sampled copy."""
        rows = self._with_copies(self._rows, budget)
        return unwrap_rows(
            rows.select("row", F.explode(F.array_repeat(F.lit(0), "copies")))
        )


def _compute_targets(
    sizes: DataFrame, weights: SourceWeights, budgets: list[float], max_repeats: int
) -> DataFrame:
    """Compute the target per source and budget, as full `passes` plus a remainder (`lacking`)."""
    sources = checkpoint(
        sizes.groupBy("origin.source").agg(F.sum("size").alias("source_size"))
    )
    weight = F.greatest(F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    cap = (F.col("source_size") * max_repeats).alias("cap")
    columns = (
        F.struct("source").alias("origin"),
        "source_size",
        cap,
        weight.alias("weight"),
    )
    sources = checkpoint(weights(sources).select(*columns))

    total_size = sources.agg(F.sum("source_size")).first()[0] or 0
    levels = [
        [budget, _water_fill_level(sources, budget * total_size)] for budget in budgets
    ]
    budget = F.col("level")[0].alias("budget")
    level = F.col("level")[1]
    passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    return (
        sources.withColumn("level", F.explode(F.lit(levels)))
        .withColumn(
            "target", F.least(F.col("cap").cast("double"), level * F.col("weight"))
        )
        .select("origin", budget, "source_size", "target", passes.alias("passes"))
        .withColumn("lacking", F.col("target") - F.col("passes") * F.col("source_size"))
        .withColumn("threshold", F.lit(0).cast("bigint"))
    )


def _water_fill_level(sources: DataFrame, target_size: float) -> float:
    """Return the allocation per unit weight that distributes `target_size` within the source caps.

    Excess from capped sources raises the level for the others, until no more sources hit their cap.
    """
    level = 0.0
    while True:
        is_capped = F.col("cap") < level * F.col("weight")
        remaining = target_size - F.coalesce(
            F.sum(F.when(is_capped, F.col("cap"))), F.lit(0)
        )
        size_per_weight = F.try_divide(
            remaining, F.sum(F.when(~is_capped, F.col("weight")))
        )
        next_level = sources.agg(size_per_weight).first()[0]
        if next_level is None or next_level <= level:
            return level
        level = next_level


def _thresholds(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Refine each `threshold` with successively finer histograms until no remainder is left.

    While the remainder (`lacking`) is positive, the threshold is the boundary bucket's lower edge.
    """
    for shift in range(DRAW_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        pending = plan.where("lacking > 0").select(
            "origin", "budget", "threshold", "lacking"
        )
        if pending.isEmpty():
            break
        bucket = F.shiftright(F.col("draw") - F.col("threshold"), shift)
        in_range = bucket.between(0, (1 << BUCKET_BITS) - 1)
        histogram = (
            lookup_join(sizes.where("size > 0"), pending, "origin", "inner")
            .where(in_range)
            .groupBy(*pending.columns, bucket.alias("bucket"))
            .agg(
                F.sum("size").alias("size"),
                (F.min("draw") == F.max("draw")).alias("is_single"),
            )
        )
        cumulative = F.sum("size").over(
            Window.partitionBy("origin", "budget").orderBy("bucket")
        )
        boundary = histogram.withColumn(
            "lacking", F.col("lacking") - (cumulative - F.col("size"))
        )
        boundary = boundary.where("lacking > 0 AND lacking <= size")

        # Include a bucket that cannot be split if doing so brings the total closer to the target.
        is_included = F.col("is_single") & (2 * F.col("lacking") >= F.col("size"))
        step = F.shiftleft(F.col("bucket") + is_included.cast("int"), shift)
        updates = boundary.select(
            "origin",
            "budget",
            step.alias("step"),
            F.when(~F.col("is_single"), F.col("lacking")).alias("lacking"),
        )
        joined = plan.drop("lacking").join(updates, ["origin", "budget"], "left")
        threshold = F.col("threshold") + F.coalesce("step", F.lit(0))
        plan = checkpoint(joined.withColumn("threshold", threshold).drop("step"))
    return plan
