import math

import numpy as np
import pyarrow as pa
import pytest

from evenmeans.llm import embeddings, queries
from evenmeans.llm.embeddings import find_near_duplicate_vectors
from evenmeans.llm.quantization import ProductIndex
from evenmeans.sources.small import small_frame
from tests.llm.corpus import sorted_rows, connected_component_ids, with_clashing_columns


def frame(spark, rows):
    schema = "vec_id bigint, embedding array<double>, label int"
    return with_clashing_columns(small_frame(spark, rows, schema).repartition(3))


def normalize(points):
    return points / np.linalg.norm(points, axis=-1, keepdims=True)


def rotate_to_cosine(rng, points, cosine):
    """Return unit vectors with exactly the given cosine similarity to `points`."""
    orthogonal = rng.normal(size=points.shape)
    orthogonal = normalize(
        orthogonal - points * (orthogonal * points).sum(axis=1, keepdims=True)
    )
    return cosine * points + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_duplicate_groups(rows, min_cosine):
    ids, vectors, labels = zip(*rows)
    points = normalize(np.array(vectors, np.float64))
    labels = np.array(labels)
    adjacency = (points @ points.T >= min_cosine) & (labels[:, None] == labels)
    groups = connected_component_ids(ids, lambda a, b: adjacency[a, b])
    degrees = (adjacency.sum(axis=1) - 1).tolist()
    return [
        (vec_id, degree, group, vec_id == group)
        for vec_id, degree, group in zip(ids, degrees, groups)
    ]


def test_lookup_table_distances_match_decoded_vector_distances():
    points = normalize(np.random.default_rng(0).normal(size=(900, 16)))
    index = ProductIndex.fit(pa.array(points.tolist()), 5, 0.9, 0.99, seed=1)
    members = points[index.probe(points)[:, 0] == 2]
    codes, errors = index.encode(members, np.full(len(members), 2))
    decoded = index.centroids[2] + np.hstack(
        [b[c] for b, c in zip(index.codebooks, codes.T)]
    )
    assert (
        errors == pytest.approx(np.linalg.norm(members - decoded, axis=1))
        and errors.max() < 0.5
    )
    expected = ((decoded[:, None] - points[:50]) ** 2).sum(axis=2)
    assert (
        np.abs(index.squared_distances(2, codes, points[:50]) - expected).max() < 1e-5
    )


def test_high_recall_just_above_threshold_and_no_matches_below(spark):
    rng = np.random.default_rng(1)
    points = normalize(rng.normal(size=(2_000, 64)))
    neighbors = np.vstack(
        [
            rotate_to_cosine(rng, points[:1000], 0.9301),
            rotate_to_cosine(rng, points[1000:], 0.9299),
        ]
    )
    rows = [
        (vec_id, (3 * v).tolist(), 0)
        for vec_id, v in enumerate(np.vstack([points, neighbors]))
    ]

    actual = find_near_duplicate_vectors(
        frame(spark, rows), 0.93, sample_rows=1_500
    ).collect()

    edges = {(row.component_id, row.vec_id) for row in actual if not row.kept}
    assert (
        edges <= {(vec_id, vec_id + 2_000) for vec_id in range(1000)}
        and len(edges) >= 970
    )
    assert sum(row.n_links for row in actual) == 2 * len(edges)


def test_out_of_sample_recall_with_eight_sample_rows_per_list():
    rng = np.random.default_rng(3)
    sample, points = normalize(rng.normal(size=(2, 8_192, 64)))
    index = ProductIndex.fit(pa.array(sample.tolist()), 1_024, 0.93, 0.99, seed=1)
    point_lists = index.probe(points)
    neighbor_lists = index.probe(rotate_to_cosine(rng, points, 0.93))
    is_candidate = (point_lists == neighbor_lists[:, :1]).any(axis=1) | (
        neighbor_lists == point_lists[:, :1]
    ).any(axis=1)
    assert is_candidate.mean() >= 0.985 and index.probes < 32


def test_recall_on_table_much_larger_than_sample(spark):
    rng = np.random.default_rng(4)
    points = normalize(rng.normal(size=(8_192, 64)))
    neighbors = rotate_to_cosine(rng, points, 0.9301)
    rows = [
        (vec_id, v.tolist(), 0)
        for vec_id, v in enumerate(np.vstack([points, neighbors]))
    ]
    actual = find_near_duplicate_vectors(frame(spark, rows), 0.93, sample_rows=1_024)
    assert actual.where("vec_id = component_id + 8192").count() >= 0.985 * 8_192


def test_dense_cluster_split_into_tiles_counts_each_edge_once(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "TILE_MEMBERS", 25)
    monkeypatch.setattr(embeddings, "MAX_TILE_VALUES", 90 * 18)
    rng = np.random.default_rng(2)
    cluster = rotate_to_cosine(
        rng, np.tile(normalize(rng.normal(size=18)), (300, 1)), 0.96
    )
    points = np.vstack(
        [cluster, cluster[:40], cluster[:10], rng.normal(size=(300, 18))]
    )
    rows = [
        (int(vec_id), v.tolist(), int(vec_id % 5 == 0))
        for vec_id, v in zip(rng.permutation(650), points)
    ]
    actual = find_near_duplicate_vectors(
        frame(spark, rows), 0.93, "label", recall=1, sample_rows=24
    )
    assert sorted_rows(actual.collect()) == sorted_rows(
        brute_force_duplicate_groups(rows, 0.93)
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [(20 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    expected = [(row[0], 0, row[0], True) for row in rows]
    for row, expected_row in [
        ((2, [1.0, 0.0], 1), (2, 4, 2, True)),
        ((2, [1.0, 0.0], 1), (2, 4, 2, True)),
        ((3, [1e300, -1e298], 1), (3, 4, 2, False)),
        ((4, [1e-300, -0.0], 1), (4, 4, 2, False)),
        ((None, [1.0, 0.1], 1), (None, 4, 2, False)),
        ((2, [0.0, 1.0], 1), (2, 0, 2, True)),
        ((5, [1.0, 0.0], 2), (5, 0, 5, True)),
        ((6, [1.0, 0.0], None), (6, 0, 6, True)),
        ((7, [1.0, 0.0], None), (7, 0, 7, True)),
        ((8, [1.0, 0.0, 0.0], 1), (8, 0, 8, True)),
        ((9, [0.0] * 8 + [1.0], 1), (9, 1, 9, True)),
        ((10, [0.0] * 8 + [2.0], 1), (10, 1, 9, False)),
        ((11, [0.0] * 7 + [2.0, 0.0], 1), (11, 0, 11, True)),
    ]:
        rows.append(row)
        expected.append(expected_row)
    assert sorted_rows(
        find_near_duplicate_vectors(frame(spark, rows), 0.93, "label").collect()
    ) == sorted_rows(expected)


@pytest.mark.parametrize(
    "rows", [[], [(1, None, 1)], [(1, [2.0], 1)]], ids=["0", "null", "1"]
)
def test_handles_empty_and_single_row_tables(spark, rows):
    actual = find_near_duplicate_vectors(frame(spark, rows), 0.93, "label").collect()
    assert sorted_rows(actual) == [(1, 0, 1, True)] * len(rows)


def test_embedding_groups_matches_brute_force_on_sample_data(spark, larger_data_dir):
    rows = spark.read.parquet(f"{larger_data_dir}/embeddings.parquet").collect()
    actual = queries.embedding_groups(spark, larger_data_dir).collect()
    assert sorted_rows(actual) == sorted_rows(brute_force_duplicate_groups(rows, 0.93))
