import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from evenmeans.functions.draws import DEFAULT_SEED, random_key
from evenmeans.llm import queries
from evenmeans.llm.mixing import SourceMix, weights_by_name
from tests.llm.corpus import (
    sorted_rows,
    documents,
    edge_case_rows,
    uses_python_workers,
    with_clashing_columns,
    words,
)


def expected_targets(sizes, weights, total, max_repeats):
    """Allocate `total` by weight, redistributing the excess until no source exceeds its cap."""
    capped = {}
    while uncapped := [source for source in sizes if source not in capped]:
        scale = (total - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        over_cap = [
            source
            for source in uncapped
            if scale * weights[source] > max_repeats * sizes[source]
        ]
        if not over_cap:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= {source: max_repeats * sizes[source] for source in over_cap}
    return capped


def check_training_mix(report, rows):
    assert sorted_rows((r.doc_id, r.size, r.source) for r in report) == sorted_rows(
        (row[0], len(words(row[1])), row[3]) for row in rows
    )
    sizes = Counter()
    sampled_sizes = Counter()
    max_sizes = defaultdict(int)
    for row, count in Counter(report).items():
        sizes[row.source] += row.size * count
        sampled_sizes[row.source] += row.taken * count
        max_sizes[row.source] = max(max_sizes[row.source], row.size * count)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = expected_targets(sizes, weights, 1.5 * sizes.total(), 2)
    for row in report:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source], rel=1e-12)
        assert row.taken == row.copies * row.size and 0 <= row.copies <= 2
        assert (
            abs(sampled_sizes[row.source] - row.target)
            <= max_sizes[row.source] / 2 + 1e-6
        )


@pytest.mark.parametrize(
    "rows", [edge_case_rows(), [(1, None, "", "a")], []], ids=["odd", "0", "empty"]
)
def test_handles_edge_case_rows(spark, rows):
    docs = with_clashing_columns(documents(spark, rows))
    mix = queries.training_mix(docs)
    report = mix.report().collect()
    mixed_docs = mix.documents()
    check_training_mix(report, rows)
    assert mixed_docs.dtypes == docs.dtypes and not uses_python_workers(mixed_docs)
    expected = [(row.doc_id, row.source) for row in report for _ in range(row.copies)]
    assert sorted_rows(mixed_docs.select("doc_id", "source").collect()) == sorted_rows(
        expected
    )


def test_mixed_sources_meets_targets_on_sample_data(spark, larger_data_dir):
    rows = spark.read.parquet(f"{larger_data_dir}/documents.parquet").collect()
    check_training_mix(queries.mixed_sources(spark, larger_data_dir).collect(), rows)


def test_refined_thresholds_match_hash_order_and_yield_nested_samples(spark):
    rng, budgets = random.Random(3), [0.1, 0.55, 5.0]
    rows = [
        (doc_id, "x" * rng.randint(1, 99), "en", rng.choice("aaaabc"))
        for doc_id in range(30_000)
    ]
    docs = documents(spark, rows)
    sort_key = F.shiftrightunsigned(random_key(DEFAULT_SEED, "doc_id", "text"), 1)
    ordered_rows = docs.orderBy(sort_key).collect()
    sizes = {
        source: sum(len(row[1]) for row in rows if row[3] == source) for source in "abc"
    }
    mix = SourceMix(
        docs, weights_by_name({"a": 1, "b": 3}), budgets, size=F.length("text")
    )

    previous_ids = set()
    for budget in budgets:
        total = budget * sum(sizes.values())
        expected_ids = set()
        remaining = expected_targets(
            {s: sizes[s] for s in "ab"}, {"a": 1, "b": 3}, total, 1
        )
        for row in ordered_rows:
            if 2 * remaining.setdefault(row.source, 0) >= len(row.text):
                expected_ids.add(row.doc_id)
            remaining[row.source] -= len(row.text)
        sampled_ids = [
            row.doc_id for row in mix.documents(budget).select("doc_id").collect()
        ]
        assert (
            sorted(sampled_ids) == sorted(expected_ids) and previous_ids < expected_ids
        )
        previous_ids = expected_ids


def test_mix_does_not_depend_on_partitioning(spark):
    reports = (
        queries.training_mix(documents(spark, edge_case_rows(), n)).report()
        for n in (1, 6)
    )
    assert sorted_rows(next(reports).collect()) == sorted_rows(next(reports).collect())
