import random
from itertools import groupby, islice

import pytest
import regex
from pyspark.sql import functions as F

from evenmeans.llm import queries
from evenmeans.llm.spotsigs import (
    SpotSignatureExtractor,
    jaccard_similarity,
    find_similarity_classes,
)
from evenmeans.sources.small import small_frame
from tests.llm.corpus import (
    sorted_rows,
    documents,
    edge_case_rows,
    random_text,
    uses_python_workers,
    connected_component_ids,
    with_clashing_columns,
    words,
)


def signatures(text, spots):
    tokens = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())

    def build_chain(start):
        content_words = (
            tokens[i]
            for i in range(start + 1, len(tokens))
            if tokens[i] not in spots.anchors
        )
        lookahead = spots.distance * spots.chain_length
        return (
            tokens[start],
            *islice(content_words, spots.distance - 1, lookahead, spots.distance),
        )

    chains = (build_chain(i) for i, word in enumerate(tokens) if word in spots.anchors)
    signature_set = {signature for signature in chains if len(signature) > 1}
    needs_fallback = len(signature_set) < spots.min_signatures
    for is_anchor, run in groupby(
        range(len(tokens)), lambda i: tokens[i] in spots.anchors
    ):
        run = list(run)
        if not is_anchor and (needs_fallback or len(run) > spots.max_gap):
            signature_set.update(map(build_chain, run))
    return signature_set or {tuple(tokens) or text or ""}


def jaccard(left, right):
    return len(left & right) / len(left | right)


def expected_classes(rows, threshold):
    ids = [row[0] for row in rows]
    signature_sets = [signatures(row[1], SpotSignatureExtractor()) for row in rows]
    return zip(
        ids,
        connected_component_ids(
            ids, lambda a, b: jaccard(signature_sets[a], signature_sets[b]) >= threshold
        ),
    )


def test_signatures_match_hand_computed_example(spark):
    spots = SpotSignatureExtractor(
        frozenset({"a", "the", "is"}), distance=1, chain_length=2
    )
    text = F.lit("Menu | The cat is a quiet animal, the end")
    chains = ["the cat quiet", "is quiet animal", "a quiet animal", "the end"]
    # Four signatures is below min_signatures, so content words also start chains.
    chains += [
        "menu cat quiet",
        "cat quiet animal",
        "quiet animal end",
        "animal end",
        "end",
    ]
    hashes = F.array(*(F.xxhash64(*map(F.lit, chain.split())) for chain in chains))
    actual, expected = spark.range(1).select(spots.signatures(text), hashes).first()
    assert actual == sorted(expected)


@pytest.mark.parametrize(
    "spots",
    [SpotSignatureExtractor(), SpotSignatureExtractor(distance=1, chain_length=2)],
)
def test_signature_jaccard_similarity_matches_reference(spark, spots):
    texts = [row[1] for row in edge_case_rows() if len(row[1] or "") < 10_000]
    texts += [f"{texts[0]} {texts[2]}", "no anchors here at-all", "?!"]
    pairs = [(left, right) for left in texts for right in texts]
    signature_cols = spots.signatures("left"), spots.signatures("right")
    pairs_df = small_frame(spark, pairs, "left string, right string")
    result = pairs_df.select(
        "*",
        jaccard_similarity(*signature_cols),
        jaccard_similarity(*signature_cols, at_least=0.7),
    )
    assert not uses_python_workers(result)
    for left, right, similarity, pruned_similarity in result.collect():
        left, right = signatures(left, spots), signatures(right, spots)
        assert similarity == jaccard(left, right)
        passes_size_filter = min(len(left), len(right)) >= 0.7 * max(
            len(left), len(right)
        )
        assert pruned_similarity == (similarity if passes_size_filter else None)


def test_sparse_anchors_do_not_cause_false_matches(spark):
    # These word lists and fragments are synthetic test data.
    body_a, body_b = (
        " ".join(f"{stem}{i}" for i in range(90)) for stem in ("ka", "lu")
    )
    footer = "the page is part of a site with news for people in town and around it every day"
    texts = [f"{body} {suffix}" for body in (body_a, body_b) for suffix in (footer, "")]
    texts += [f"{stem}1 {stem}2 {stem}3 of old times" for stem in ("mo", "ni")]
    texts += ["The harbour.", "The meadow.", "the of", "of the", "the"]
    rows = [
        *enumerate(texts),
        (100, f"{body_a} the"),
        (101, f"{body_b} the"),
        (102, "THE HARBOUR"),
    ]

    actual = dict(find_similarity_classes(documents(spark, rows), 0.95).collect())

    assert actual == {i: i for i in range(len(texts))} | {100: 1, 101: 3, 102: 6}


def test_only_anchorless_runs_over_max_gap_add_signatures(spark):
    prose = "the cat is a quiet animal and sleeps in the warm sun all day"
    texts = [
        " ".join([*(f"item{i}" for i in range(count)), prose]) for count in (0, 12, 13)
    ]
    signature_cols = (
        SpotSignatureExtractor().signatures(F.lit(text)) for text in texts
    )
    baseline, with_short_run, with_long_run = map(
        set, spark.range(1).select(*signature_cols).first()
    )
    assert len(baseline) == 6 and with_short_run == baseline
    assert with_long_run > baseline and len(with_long_run) == 6 + 13


@pytest.mark.parametrize("threshold", [0.4, 0.8])
def test_pruning_preserves_similarity_classes(spark, threshold):
    rng, rows = random.Random(7), edge_case_rows()
    boilerplate = random_text(rng, 30)
    for group in range(12):
        base_words = words(random_text(rng, 400))
        for variant in range(10):
            start = rng.randrange(120)
            text = " ".join(base_words[start : start + rng.randint(60, 200)])
            rows.append((100 + 12 * variant + group, f"{text} {boilerplate}"))

    actual = find_similarity_classes(
        with_clashing_columns(documents(spark, rows)), threshold
    ).collect()

    assert sorted_rows(actual) == sorted_rows(expected_classes(rows, threshold))
    assert 20 < len({row.class_id for row in actual}) < len(rows) - 12


def test_empty_input_returns_no_classes(spark):
    assert find_similarity_classes(documents(spark, [])).collect() == []


def test_spot_signature_classes_query_on_sample_table(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/documents.parquet").collect()
    actual = queries.spot_signature_classes(spark, data_dir).collect()
    assert sorted_rows(actual) == sorted_rows(expected_classes(rows, 0.8))
