import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    sorted_rows,
    documents,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)


def collect_stage_outputs(spark, rows, output_dir):
    """Run the pipeline stages in order and return their output rows, keyed by stage name."""
    docs = with_clashing_columns(
        documents(spark, rows).withColumn("n_chars", F.length("text"))
    )
    input_dtypes, results = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, "").write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
        results[name] = docs.collect()
    return results


def test_each_stage_transforms_edge_case_rows(spark, tmp_path):
    rng = random.Random(8)
    long_text = random_text(rng, 4_000)
    # The email address and date are synthetic test data.
    pii_text = f"{random_text(rng, 50)} jo.doe@mail.example.com May 5, 2020"
    rows = [
        *edge_case_rows(),
        (20, long_text, "en", "web"),
        (21, f"{long_text} again", "en", "web"),
        (22, pii_text, "en", ""),
        (23, "Привет, это совсем другой алфавит", None, "web"),
    ]

    filtered, deduplicated, pseudonymized, mixed, pieces = collect_stage_outputs(
        spark, rows, tmp_path
    ).values()

    no_letter_ids = {3, 4, 5, 7}
    unknown_language_ids = {10, 11, 23}
    assert {row[0] for row in rows} - {
        row.doc_id for row in filtered
    } == no_letter_ids | unknown_language_ids
    assert {row.doc_id for row in filtered} - {row.doc_id for row in deduplicated} == {
        2,
        21,
        2**63 - 1,
    }
    (changed,) = set(pseudonymized) - set(deduplicated)
    assert len(pseudonymized) == len(deduplicated) and changed.n_chars == len(
        changed.text
    )
    assert "jo.doe" not in changed.text and "May 5, 2020" not in changed.text
    assert set(mixed) <= set(pseudonymized) and mixed.count(changed) == 2
    packed_doc_keys = [
        (piece.doc_id, piece.source) for piece in pieces if piece.start == 0
    ]
    assert sorted_rows(packed_doc_keys) == sorted_rows(
        (row.doc_id, row.source) for row in mixed
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "42")]], ids=["empty", "no letters"]
)
def test_all_stages_handle_empty_or_fully_filtered_input(spark, tmp_path, rows):
    assert not any(collect_stage_outputs(spark, rows, tmp_path).values())


def test_language_filter_keeps_unlabelled_texts_with_letters(spark):
    filtered_df = corpus_pipeline.filter_languages(
        spark, documents(spark, [(1, "é"), (2, "7")]), ""
    )
    assert [row.doc_id for row in filtered_df.collect()] == [1]


def test_pipeline_fills_all_but_last_sequence_on_sample_table(spark, data_dir):
    pieces = corpus_pipeline.run(spark, data_dir)
    *full_sequences, last_sequence = sorted(
        pieces.groupBy("sequence_id").agg(F.sum(F.size("ids"))).collect()
    )
    assert [tuple(row) for row in full_sequences] == [
        (i, 4096) for i in range(last_sequence.sequence_id)
    ]
    assert len(full_sequences) > 20
