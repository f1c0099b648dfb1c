import os
import re
import string

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from evenmeans.llm.texts import Words
from evenmeans.llm.wordpiece import Automaton, Trie, Vocabulary, count_tokens
from tests.llm.corpus import (
    sorted_rows,
    documents,
    edge_case_rows,
    physical_plan,
    with_clashing_columns,
)

ESCAPED_PUNCTUATION = re.escape(string.punctuation)


def count_greedy_pieces(word, vocabulary):
    """Return the number of longest-match pieces in a word, or None if it cannot be tokenized."""
    count, pieces = 0, vocabulary.initial
    while word:
        length = next(
            (n for n in range(min(len(word), 80), 0, -1) if word[:n] in pieces), 0
        )
        if not length:
            return None
        word, count, pieces = word[length:], count + 1, vocabulary.continuing
    return count


def expected_counts(text, vocabulary):
    words = re.findall(
        rf"[{ESCAPED_PUNCTUATION}]|[^\x20\x09-\x0D{ESCAPED_PUNCTUATION}]+", text or ""
    )
    counts = [count_greedy_pieces(word.encode(), vocabulary) for word in words]
    return len(words), sum(count or 1 for count in counts), counts.count(None)


vocabulary_strategy = st.frozensets(st.text("abc", min_size=1, max_size=5), max_size=14)


@settings(max_examples=300, deadline=None)
@given(
    vocabulary_strategy,
    vocabulary_strategy,
    st.lists(st.text("abc", min_size=1, max_size=12), min_size=1),
    st.booleans(),
)
def test_automaton_matches_wordpiece_tokenizer(
    initial_pieces, continuation_pieces, words, use_large_batch
):
    entries = [*initial_pieces, *(f"##{piece}" for piece in continuation_pieces)]
    model = WordPiece(
        {entry: i for i, entry in enumerate(["?", *entries])}, unk_token="?"
    )
    words = words * (40 if use_large_batch else 1)

    automaton = Automaton(Trie.of(Vocabulary.from_pieces(entries)))
    token_counts, is_unknown = automaton.count(Words.of(pa.array(words)))

    assert token_counts.tolist() == [len(model.tokenize(word)) for word in words]
    assert is_unknown.tolist() == [
        model.tokenize(word)[0].value == "?" for word in words
    ]


def test_token_counts_match_hand_computed_example(spark):
    vocabulary = Vocabulary.from_pieces(
        ["a", "abcdx", "##b", "##c", "##cdy", "##dz", "."]
    )
    (row,) = count_tokens(
        documents(spark, [(1, "abcdz. abcd abcdx")]), vocabulary
    ).collect()
    assert (row.n_words, row.n_tokens, row.n_unknown) == (4, 4 + 1 + 1 + 1, 1)


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_handles_edge_case_rows_with_byte_level_vocabulary(spark, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    vocabulary = Vocabulary.from_rank_file(path)
    docs = with_clashing_columns(documents(spark, rows))

    counts_df = count_tokens(docs, vocabulary)

    assert counts_df.columns == [*docs.columns, "n_unknown"]
    actual = counts_df.select(
        "doc_id", "record", "n_words", "n_tokens", "n_unknown"
    ).collect()
    assert sorted_rows(actual) == sorted_rows(
        (r[0], "extra", *expected_counts(r[1], vocabulary)) for r in rows
    )


def test_counts_tokens_in_single_pass_without_shuffle(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    plan = physical_plan(count_tokens(docs, Vocabulary.from_pieces(["a"])))
    assert plan.count("ArrowEvalPython") == plan.count("token_counts(") == 1
    assert "Exchange" not in plan
