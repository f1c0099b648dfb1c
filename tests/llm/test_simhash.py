import random
import string
from itertools import combinations_with_replacement

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from evenmeans.llm import golay, queries, simhash
from evenmeans.llm.components import with_components
from evenmeans.sources.small import small_frame
from tests.llm.corpus import (
    sorted_rows,
    documents,
    edge_case_rows,
    random_text,
    connected_component_ids,
    with_clashing_columns,
    words,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def fingerprint(text, shingle_size=4):
    tokens = words((text or "").translate(ASCII_LOWERCASE_TABLE))
    starts = range(max(len(tokens) - shingle_size + 1, 1 if tokens else 0))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(tokens[i : i + shingle_size]).encode(), 42)
        for i in starts
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def expected_groups(ids, fingerprints, max_distance=4):
    return connected_component_ids(
        ids,
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance,
    )


def test_golay_keys_match_all_codewords_within_four_bits():
    codewords = np.arange(4096) << 11 | golay._CHECK_TABLE
    assert np.bitwise_count(codewords[1:]).min() == 7
    sample = np.random.default_rng(0).integers(1 << 23, size=500)
    word_indices, keys = golay.fuzzy_keys(sample)
    for i, word in enumerate(sample):
        expected_keys = np.flatnonzero(np.bitwise_count(codewords ^ word) <= 4)
        assert sorted(keys[word_indices == i]) == expected_keys.tolist()


def test_words_within_two_bits_share_a_golay_key():
    flip_masks = np.array(
        [1 << a | 1 << b for a, b in combinations_with_replacement(range(23), 2)]
    )
    for word in np.random.default_rng(1).integers(1 << 23, size=200):
        word_indices, keys = golay.fuzzy_keys(word ^ flip_masks)
        is_shared = np.isin(keys, golay.fuzzy_keys(np.array([word]))[1])
        assert len(set(word_indices[is_shared])) == len(flip_masks)


@pytest.mark.parametrize(("distance", "shard"), [(4, 50_000), (4, 150), (2, 50_000)])
def test_components_match_brute_force_for_any_differing_bit_positions(
    spark, monkeypatch, distance, shard
):
    monkeypatch.setattr(simhash, "ENTRIES_PER_SHARD", shard)
    rng, fingerprints = random.Random(4), set()
    for count in range(1, 6):
        for segments in [*combinations_with_replacement(range(3), count)] * 3:
            base = rng.getrandbits(64)
            fingerprints |= {
                base,
                base ^ sum({1 << rng.randint(21 * s, 21 * s + 21) for s in segments}),
            }
    cluster_center = rng.getrandbits(64)
    fingerprints |= {
        cluster_center ^ sum(1 << bit for bit in rng.sample(range(20), 6))
        for _ in range(400)
    }
    fingerprints = sorted(fingerprints)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    nodes = small_frame(
        spark, zip(signed, range(len(fingerprints))), "node bigint, least_id bigint"
    )

    result = with_components(nodes, simhash.build_fingerprint_edges(nodes, distance))

    expected = expected_groups(range(len(fingerprints)), fingerprints, distance)
    assert sorted_rows(
        result.select("least_id", "component_id").collect()
    ) == sorted_rows(enumerate(expected))


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_groups_edge_case_rows(spark, rows):
    docs = with_clashing_columns(documents(spark, rows))
    ids = [row[0] for row in rows]
    fingerprints = [fingerprint(row[1]) for row in rows]
    actual = simhash.find_near_duplicate_groups(docs).collect()
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual]
    assert sorted_rows(actual) == sorted_rows(
        zip(ids, fingerprints, expected_groups(ids, fingerprints))
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    long_text = random_text(random.Random(6), 4_000)
    rows = [
        *edge_case_rows(),
        (21, long_text, "en", "web"),
        (20, f"{long_text} more", "en", "web"),
    ]
    docs = with_clashing_columns(documents(spark, rows))

    deduplicated_df = simhash.drop_near_duplicates(docs)

    assert (
        deduplicated_df.dtypes == docs.dtypes
        and deduplicated_df.exceptAll(docs).isEmpty()
    )
    expected_ids = [(doc_id,) for doc_id in (1, 1, None, 3, 6, 7, -8, 9, 10, 11, 20)]
    assert sorted_rows(deduplicated_df.select("doc_id").collect()) == sorted_rows(
        expected_ids
    )
    assert simhash.drop_near_duplicates(docs.where(F.lit(False))).isEmpty()


def test_simhash_groups_query_on_sample_table(spark, data_dir):
    ids, texts, *_ = zip(*spark.read.parquet(f"{data_dir}/documents.parquet").collect())
    fingerprints = [fingerprint(text) for text in texts]
    expected = zip(
        ids,
        (f"{bits:016x}" for bits in fingerprints),
        expected_groups(ids, fingerprints),
    )
    assert sorted_rows(
        queries.simhash_groups(spark, data_dir).collect()
    ) == sorted_rows(expected)


def test_rejects_max_distance_beyond_key_coverage(spark):
    with pytest.raises(ValueError, match="max_distance"):
        simhash.build_fingerprint_edges(spark.range(1).toDF("node"), 5)
