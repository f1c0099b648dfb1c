import random
import zlib

import numpy as np
import pytest

from evenmeans.llm import queries
from evenmeans.llm.language import (
    ProfileConfig,
    TextProfiler,
    fit_languages,
    identify_languages,
    keep_known_languages,
)
from tests.llm.corpus import (
    sorted_rows,
    documents,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "tu", "ne"),
    "bb": ("sch", "ung", "ei", "ber", "ach"),
    "cc": ("да", "ни", "ко", "ст", "ра"),
}


def make_labelled_documents(count=30):
    rng = random.Random(2)
    langs = list(SYLLABLES) * (count // 3)
    return [
        (doc_id, random_text(rng, 80, SYLLABLES[lang]), lang)
        for doc_id, lang in enumerate(langs)
    ]


@pytest.mark.parametrize("ngram", [1, 2, 3, 4])
def test_profile_is_sum_of_products_of_rotated_letter_vectors(ngram):
    config = ProfileConfig(dims=256, ngram=ngram, seed=9)
    bits = np.random.PCG64(9).random_raw((1 << 16, 4)).view(np.uint8)
    normalized_text = " " * (ngram - 1) + "été the the x "

    def rotate_letter_vector(letter, shift):
        return np.roll(1 - 2 * np.unpackbits(bits[ord(letter)]).astype(int), 64 * shift)

    expected = sum(
        np.prod(
            [
                rotate_letter_vector(normalized_text[start + k], ngram - 1 - k)
                for k in range(ngram)
            ],
            axis=0,
        )
        for start in range(len(normalized_text) - ngram + 1)
    )
    profiler = TextProfiler(config)
    assert (
        profiler.profile(profiler.symbols("  ÉTÉ, the\n42 The-x")) == expected
    ).all()


def test_prototypes_sum_all_text_profiles_regardless_of_partitioning(spark):
    rows = make_labelled_documents()
    profiler = TextProfiler(ProfileConfig())
    for partitions in (1, 5):
        model = fit_languages(documents(spark, rows, partitions))
        assert model.languages == ("aa", "bb", "cc")
        for lang, prototype in zip(model.languages, model.prototypes, strict=True):
            texts = [text for _, text, label in rows if label == lang]
            assert (
                prototype == sum(profiler.profile(profiler.symbols(t)) for t in texts)
            ).all()


def test_prediction_uses_full_text_and_breaks_ties_by_language_order(spark):
    rng = random.Random(3)
    rows = make_labelled_documents()
    relabelled_rows = [
        (doc_id, text, "a0") for doc_id, text, lang in rows if lang == "aa"
    ]
    model = fit_languages(documents(spark, rows + relabelled_rows))
    mixed_text = (
        random_text(rng, 3_000, SYLLABLES["cc"])
        + " "
        + random_text(rng, 9_000, SYLLABLES["bb"])
    )
    docs = documents(
        spark, [(1, mixed_text), (2, random_text(rng, 50, SYLLABLES["aa"]))]
    )
    predictions = identify_languages(docs, model).select("doc_id", "lang_pred")
    assert sorted_rows(predictions.collect()) == [(1, "bb"), (2, "a0")]


def test_handles_edge_case_rows(spark):
    docs = with_clashing_columns(documents(spark, edge_case_rows()))
    predictions = identify_languages(docs, fit_languages(docs)).collect()
    assert len(predictions) == len(edge_case_rows())
    for row in predictions:
        has_letter = any(character.isalpha() for character in row.text or "")
        assert row.lang_pred in (("en", "fr") if has_letter else ("und",))
        assert 0 <= row.score <= has_letter


def test_predicts_undetermined_without_training_labels(spark):
    model = fit_languages(documents(spark, []))
    assert identify_languages(documents(spark, []), model).count() == 0
    (row,) = identify_languages(documents(spark, [(1, "words")]), model).collect()
    assert (row.lang_pred, row.score) == ("und", 0)


def test_filter_rejects_unknown_languages_and_texts_without_letters(spark):
    rows = [*make_labelled_documents(), (80, "Kalo mitu.", None)]
    unknown_language_text = "zywpl krzyd kalo wypszy grzyb " * 40
    rejected_rows = [
        (90, "これは 日本語 の 文章 です"),
        (91, "12 + 34"),
        (92, None),
        (93, unknown_language_text),
    ]
    docs = documents(spark, rows + rejected_rows)
    filtered_docs = keep_known_languages(docs, fit_languages(docs))
    assert sorted_rows(filtered_docs.collect()) == sorted_rows(
        (*row, None) for row in rows
    )


def test_held_out_accuracy_on_sample_data(spark, larger_data_dir):
    docs = spark.read.parquet(f"{larger_data_dir}/documents.parquet")
    true_labels = dict(docs.select("doc_id", "lang").collect())
    predictions = queries.predicted_languages(spark, larger_data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in predictions
    )
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert len(predictions) == len(true_labels) and np.mean(is_correct) >= 0.98


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (doc_id, text, "leak" if zlib.crc32(str(doc_id).encode()) % 5 == 0 else lang)
        for doc_id, text, lang in make_labelled_documents()
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    predictions = queries.predicted_languages(spark, str(tmp_path)).collect()
    assert any(row.held_out for row in predictions)
    assert {row.lang_pred for row in predictions} == set(SYLLABLES)
