import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from evenmeans.llm import queries, repeats
from evenmeans.llm.recompression import anchor_length, recompress, hash_words
from evenmeans.llm.texts import Words
from tests.llm.corpus import (
    sorted_rows,
    documents,
    edge_case_rows,
    physical_plan,
    random_text,
    with_clashing_columns,
    words,
)


def expected_retained_words(rows, window):
    """Yield (doc_id, word count, retained words) for each row by checking every word window."""
    tokenized_docs = [
        (2**63 - 1 if row[0] is None else row[0], words(row[1])) for row in rows
    ]
    min_rank = {}
    for rank, tokens in sorted(tokenized_docs):
        for start in range(len(tokens) - window + 1):
            min_rank.setdefault(tuple(tokens[start : start + window]), rank)
    for row, (rank, tokens) in zip(rows, tokenized_docs, strict=True):
        removal_mask = np.zeros(len(tokens), bool)
        for start in range(len(tokens) - window + 1):
            removal_mask[start : start + window] |= (
                min_rank[tuple(tokens[start : start + window])] < rank
            )
        yield row[0], len(tokens), [
            word
            for word, is_removed in zip(tokens, removal_mask, strict=True)
            if not is_removed
        ]


def check_repeat_removal(spark, rows, window):
    actual = repeats.remove_repeats(
        with_clashing_columns(documents(spark, rows)), window
    ).collect()
    assert sorted_rows(
        (r.doc_id, r.n_words, words(r.text)) for r in actual
    ) == sorted_rows(expected_retained_words(rows, window))
    for row in actual:
        assert row.n_removed == row.n_words - len(words(row.text))
        assert row.n_removed == sum(passage.length for passage in row.removed)
    return actual


def split_and_recompress(texts, window):
    tokenized = Words.of(pa.array(texts))
    return tokenized, *recompress(hash_words(tokenized), tokenized.offsets, window)


letters_strategy = st.lists(st.sampled_from("aabcd"), max_size=30)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.sampled_from("aabcd"), min_size=1, max_size=60),
    letters_strategy,
    letters_strategy,
    letters_strategy,
)
def test_window_anchor_is_independent_of_context(window, prefix, suffix, neighbor):
    texts = [
        " ".join(tokens) for tokens in (window, neighbor, prefix + window + suffix)
    ]
    tokenized, _, anchors = split_and_recompress(texts, len(window))
    window_start = tokenized.offsets[2] + len(prefix)
    assert (
        anchors[0]
        == anchors[window_start] - window_start
        <= len(window) - anchor_length(len(window))
    )


def test_long_repeat_is_mostly_covered_by_shared_high_level_symbols():
    rng = random.Random(1)
    passage = random_text(rng, 3_000)
    first, second = (
        split_and_recompress(
            [f"{random_text(rng, n)} {passage} {random_text(rng, n)}"], 13
        )
        for n in (37, 90)
    )
    shared = np.isin(second[1].names[:, 0], first[1].names[:, 0])
    assert (
        2_400 < np.diff(second[1].bounds)[shared].sum() <= 3_000 and shared.sum() < 80
    )
    assert len(set(first[2])) < len(first[0]) / 3


@pytest.mark.parametrize("window", [1, 2, 5, 13, 50])
def test_removes_injected_repeats_runs_and_periodic_patterns(
    spark, monkeypatch, window
):
    monkeypatch.setattr(repeats, "BYTES_PER_BUCKET", 20_000)
    monkeypatch.setattr(repeats, "ENTRIES_PER_LOT", 1_000)
    rng = random.Random(window)
    pool = (
        words(random_text(rng, 2_000))
        + ["x"] * 90
        + ["p", "q", "r"] * 40
        + rng.choices("ab", k=300)
    )

    def generate_text():
        tokens = []
        for _ in range(rng.randint(0, 5)):
            start = rng.randrange(len(pool))
            length = rng.choice([window - 1, window, window + 1, 4 * window, 700])
            tokens += pool[start : start + length] + words(
                random_text(rng, rng.randint(0, 3))
            )
        return rng.choice([" ", "\n", " \t "]).join(tokens)

    actual = check_repeat_removal(
        spark, [(rng.randint(-20, 60), generate_text()) for _ in range(90)], window
    )
    assert 0 < sum(row.n_removed for row in actual) < sum(row.n_words for row in actual)


@pytest.mark.parametrize(
    "rows", [edge_case_rows(), [(1, None), (2, " ")], []], ids=["odd", "0", "empty"]
)
def test_handles_edge_case_rows(spark, rows):
    unchanged_texts = {
        row.text for row in check_repeat_removal(spark, rows, 13) if not row.n_removed
    }
    assert unchanged_texts <= {row[1] for row in rows} and (
        None in unchanged_texts
    ) == bool(rows)


def test_duplicate_documents_add_no_unmatched_shuffle_entries():
    def count_unmatched_entries(num_copies):
        rows = [{"doc": -i, "text_hash": 7} for i in range(num_copies)]
        batch = pa.record_batch(
            {"row": rows, "text": [random_text(random.Random(2), 400)] * num_copies}
        )
        blocks = pa.concat_batches(
            repeats._build_shuffle_blocks(repeats._hash_symbols(13, [batch]), buckets=9)
        )
        return sum(
            len(block["doc"]) // 8
            for block in blocks.to_pylist()
            if not block["matched"]
        )

    assert 0 < count_unmatched_entries(1) == count_unmatched_entries(2_000)


def test_preserves_whitespace_between_retained_words(spark):
    rows = [(1, "a b c"), (2, " x\ta b\nc  y\n\nz a b c"), (3, "a b c a b c")]
    _, second, third = sorted(check_repeat_removal(spark, rows, 3))
    assert (second.text, second.removed) == (" x\ty\n\nz ", [(1, 3), (6, 3)])
    assert (third.text, third.removed) == ("", [(0, 6)])


def test_query_on_sample_table_shuffles_texts_once(spark, larger_data_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    rows = session.read.parquet(f"{larger_data_dir}/documents.parquet").collect()
    expected = [
        (
            doc_id,
            count,
            count - len(retained),
            hashlib.sha256(" ".join(retained).encode()).hexdigest(),
        )
        for doc_id, count, retained in expected_retained_words(rows, 13)
    ]
    result = queries.repeat_removal_stats(session, larger_data_dir)
    assert sorted_rows(result.collect()) == sorted_rows(expected)
    assert "ReusedExchange [row" in physical_plan(result)
