"""Tests for queries with no reference SQL: randomized, approximate or highly iterative ones."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from evenmeans import (
    generate_dataset,
    generate_points,
    init_centers,
    mixture_request,
    read_points,
)
from evenmeans.operators.audit import silhouette_by_group
from evenmeans.queries import inputs
from evenmeans.queries.catalog import QUERIES, get_reference_sql
from evenmeans.sources.tables import read_table
from evenmeans.sources.text import parse_lines, select_valid_points
from evenmeans.streaming.runner import delivery_by_time
from tests import brute_force
from tests.awkward_tables import write_tables
from tests.helpers import (
    collect_arrays,
    assert_same_rows,
    make_blobs,
    make_points_frame,
    rows_to_matrix,
    run_queries_concurrently,
)


@pytest.fixture(scope="module")
def awkward(spark, larger_data_dir, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("awkward"), larger_data_dir)


@pytest.fixture(scope="module", params=["sample", "awkward"])
def tables(request, larger_data_dir, awkward):
    return larger_data_dir if request.param == "sample" else awkward


@pytest.fixture(scope="module")
def valid(spark, tables):
    return collect_arrays(inputs.read_valid_points(spark, tables))


@pytest.fixture
def run(spark, tables):
    return lambda name: QUERIES[name](spark, tables).collect()


def max_group_cost(points, labels, centers):
    costs = brute_force.label_costs(points, labels, centers)
    return max(costs["A"], costs["B"])


def test_compare_clusterings(spark, tables, run):
    lines = read_table(spark, tables, "point_lines").where("dataset = 'bench7'")
    points, labels = collect_arrays(
        select_valid_points(parse_lines(lines, 7), "line_id").sort("line_id")
    )
    rows, centers = run("compare_clusterings"), {}
    assert {row[4:7] for row in rows} == {
        (len(labels), sum(labels == "A"), sum(labels == "B"))
    }
    for method in ("standard", "fair"):
        method_rows = [row for row in rows if row.method == method]
        centers[method] = rows_to_matrix(method_rows)
        assert centers[method].shape == (100, 7)
        phi = max(brute_force.label_costs(points, labels, centers[method]).values())
        assert [row.phi for row in method_rows] == pytest.approx([phi] * 700)

    initial_centers = brute_force.first_distinct(points, 100)
    reference_costs = brute_force.costs(
        points, brute_force.standard_fit(points, initial_centers, 10)
    )
    assert (
        brute_force.costs(points, centers["standard"]).mean()
        <= 1.25 * reference_costs.mean()
    )
    reference_fair_cost = max_group_cost(
        points, labels, brute_force.fair_fit(points, labels, initial_centers, 10)
    )
    assert max_group_cost(points, labels, centers["fair"]) <= 1.25 * reference_fair_cost


def test_executor_scaling_report(spark, awkward):
    rows = QUERIES["executor_scaling_report"](spark, awkward).collect()
    assert [row.workers for row in rows] == [2, 4, 8, 16]
    assert all(row.objectives_agree and row.fair_fit_ms > 0 for row in rows)
    baseline = (
        QUERIES["compare_clusterings"](spark, awkward).where("method = 'fair'").first()
    )
    assert [row.phi_fair for row in rows] == pytest.approx([baseline.phi] * 4)


def test_generate_and_compare(spark, tables, run, tmp_path):
    rows = {row.method: row for row in run("generate_and_compare")}
    n = read_table(spark, tables, "points").count()
    assert {row[1:4] for row in rows.values()} == {(n, int(0.9 * n), n - int(0.9 * n))}
    assert rows["fair"].phi < rows["standard"].phi

    points, labels = collect_arrays(generate_points(mixture_request(spark, n, 20)))
    generate_dataset(spark, n, 20, str(tmp_path))
    initial_centers = init_centers(read_points(spark, str(tmp_path), with_ids=True), 20)
    costs = brute_force.label_costs(
        points, labels, brute_force.fair_fit(points, labels, initial_centers, 10)
    )
    assert (rows["fair"].cost_a, rows["fair"].cost_b) == pytest.approx(
        (costs["A"], costs["B"])
    )


def test_generated_points_and_centers(spark, tables, run):
    specs = {
        row.spec_name: row
        for row in read_table(spark, tables, "mixture_specs").collect()
    }
    centers = defaultdict(list)
    points = defaultdict(list)
    for rows_by_spec, name in (
        (centers, "generate_centers"),
        (points, "generate_points"),
    ):
        for row in run(name):
            rows_by_spec[row.spec_name].append(row)

    base_count = read_table(spark, tables, "points").count()
    for name, spec in specs.items():
        matrix = rows_to_matrix(centers[name])
        assert matrix.shape == (spec.n_centers, spec.dims or 2)
        group_by_cluster = {row.cluster_no: row.grp for row in centers[name]}
        n = base_count * spec.size_pct // 100
        n_a = int(n * (0.9 if spec.a_group_ratio is None else spec.a_group_ratio))
        quotas = +Counter(A=n_a, B=n - n_a)
        feasible = quotas.keys() <= set(group_by_cluster.values())
        assert Counter(row.grp for row in points[name]) == (quotas if feasible else {})
        for row in points[name]:
            assert (row.grp, row.center) == (
                group_by_cluster[row.cluster_no],
                list(matrix[row.cluster_no]),
            )


def test_repartition_and_shuffle_preserve_all_rows(spark, tables, run):
    repartitioned = run("repartition_points")
    valid_df = inputs.read_valid_points(spark, tables)
    assert_same_rows(
        [row[:3] for row in repartitioned],
        valid_df["point_id", "grp", "features"].collect(),
    )
    partition_sizes = np.bincount([row.split_no for row in repartitioned])
    assert len(partition_sizes) == 16 and np.ptp(partition_sizes) <= 1

    shuffled = run("shuffle_points")
    source_df = read_table(spark, tables, "points")
    assert_same_rows(
        [row[:2] for row in shuffled], source_df["point_id", "grp"].collect()
    )
    assert sorted(row.place for row in shuffled) == list(range(len(shuffled)))


def test_init_centers(valid, run):
    points = valid[0]
    centers = rows_to_matrix(run("init_centers"))
    assert len(np.unique(centers, axis=0)) == 100
    assert (points.min(axis=0) <= centers).all() and (
        centers <= points.max(axis=0)
    ).all()
    mean_cost = brute_force.costs(points, centers).mean()
    assert mean_cost <= brute_force.expected_seeding_cost(points, 100)


def test_group_balanced_init(valid, run):
    rows = run("group_balanced_init")
    centers = rows_to_matrix(rows)
    center_labels = np.array([row.grp for row in sorted(rows) if row.dim == 0])
    assert center_labels.tolist() == sorted(center_labels)
    for label in "AB":
        group_points = valid[0][valid[1] == label]
        group_centers = centers[center_labels == label]
        assert len(np.unique(group_centers, axis=0)) == min(
            50, len(np.unique(group_points, axis=0))
        )
        mean_cost = brute_force.costs(group_points, group_centers).mean()
        assert mean_cost <= brute_force.expected_seeding_cost(group_points, 50)


def test_minibatch_fair_kmeans(spark, tables, valid, run):
    reference_centers = brute_force.fair_fit(
        *valid, inputs.center_set(spark, tables, "k100"), 10
    )
    minibatch_centers = rows_to_matrix(run("minibatch_fair_kmeans"))
    assert max_group_cost(*valid, minibatch_centers) <= 1.1 * max_group_cost(
        *valid, reference_centers
    )


def test_fair_coreset(spark, tables, valid, run):
    (points, labels), rows = valid, run("fair_coreset")
    source_rows = inputs.read_valid_points(spark, tables).collect()
    source_by_id = {row.point_id: (row.grp, row.features) for row in source_rows}
    assert all(source_by_id[row.point_id] == (row.grp, row.features) for row in rows)
    center_sets = inputs.read_center_sets(
        spark, tables, "main", "sweep", "trial"
    ).values()
    for label in set(labels):
        group_points = points[labels == label]
        coreset_points, weights = zip(
            *((row.features, row.weight) for row in rows if row.grp == label)
        )
        assert len(coreset_points) <= 2000 and sum(weights) == pytest.approx(
            len(group_points)
        )
        for centers in center_sets:
            estimate = np.average(
                brute_force.costs(coreset_points, centers), weights=weights
            )
            assert estimate == pytest.approx(
                brute_force.costs(group_points, centers).mean(), rel=0.15
            )


def test_coreset_fair_kmeans(spark, tables, valid, run):
    reference_centers = brute_force.fair_fit(
        *valid, inputs.center_set(spark, tables, "sweep32"), 10
    )
    rows = {row.grp: row for row in run("coreset_fair_kmeans")}
    assert {label: row.n for label, row in rows.items()} == Counter(valid[1])
    assert max(rows["A"].cost, rows["B"].cost) <= 1.1 * max_group_cost(
        *valid, reference_centers
    )
    assert all(
        row.coreset_cost == pytest.approx(row.cost, rel=0.15) for row in rows.values()
    )


def test_trimmed_fair_kmeans(spark, tables, valid, run):
    points, labels = valid
    untrimmed_centers = brute_force.fair_fit(
        points, labels, inputs.center_set(spark, tables, "k100"), 5
    )
    costs = brute_force.costs(points, untrimmed_centers)
    inlier_mask = np.zeros(len(points), bool)
    for group_mask in (labels == "A", labels == "B"):
        inlier_mask |= group_mask & (
            costs <= np.quantile(costs[group_mask], 0.99, method="inverted_cdf")
        )
    expected = brute_force.fair_fit(
        points[inlier_mask], labels[inlier_mask], untrimmed_centers, 5
    )
    np.testing.assert_allclose(
        rows_to_matrix(run("trimmed_fair_kmeans")), expected, atol=1e-9
    )


def test_relocate_idle_centers(spark, tables, valid, run):
    rows = run("relocate_idle_centers")
    before = inputs.center_set(spark, tables, "k100")
    after = rows_to_matrix(rows)
    ab_points = valid[0][np.isin(valid[1], ["A", "B"])]
    active_ids = np.unique(brute_force.nearest(ab_points, before))
    idle_ids = np.setdiff1d(range(100), active_ids)
    distinct_points = np.unique(ab_points, axis=0)
    moved_ids = sorted({row.cluster_no for row in rows if row.moved})
    assert moved_ids == idle_ids[: len(distinct_points)].tolist()
    assert len(np.unique(after[moved_ids], axis=0)) == len(moved_ids)
    assert not brute_force.costs(after[moved_ids], distinct_points).any()
    assert (after[active_ids] == before[active_ids]).all()
    assert max_group_cost(*valid, after) < max_group_cost(*valid, before)


def test_seed_stability(spark, awkward):
    rows = QUERIES["seed_stability"](spark, awkward).collect()
    assert [row.seed for row in rows] == [1, 2, 3, 4, 5]
    df = inputs.read_valid_points(spark, awkward)
    (points, labels), initial_centers = collect_arrays(df), init_centers(df, 32, seed=3)
    fits = (
        brute_force.standard_fit(points, initial_centers, 10),
        brute_force.fair_fit(points, labels, initial_centers, 10),
    )
    standard_cost, fair_cost = (
        max_group_cost(points, labels, centers) for centers in fits
    )
    price_of_fairness = (
        brute_force.costs(points, fits[1]).mean()
        / brute_force.costs(points, fits[0]).mean()
    )
    assert_same_rows(
        rows[2:3],
        [
            (
                3,
                standard_cost,
                fair_cost,
                1 - fair_cost / standard_cost,
                price_of_fairness,
            )
        ],
    )


def test_sampled_group_costs(spark, tables, valid, run):
    (points, labels), rows = valid, run("sampled_group_costs")
    centers = inputs.center_set(spark, tables, "k4096")
    costs = np.hstack(
        [brute_force.costs(chunk, centers) for chunk in np.array_split(points, 200)]
    )
    assert {row.grp for row in rows} == set(labels)
    for row in rows:
        group_costs = costs[labels == row.grp]
        assert (row.n, row.n_sampled) == (len(group_costs), min(len(group_costs), 2000))
        tolerance = (
            4 * group_costs.std() / np.sqrt(2000) if len(group_costs) > 2000 else 1e-9
        )
        assert row.cost == pytest.approx(group_costs.mean(), abs=tolerance)


def test_approx_distance_quantiles(spark, tables, valid, run):
    (points, labels), rows = valid, run("approx_distance_quantiles")
    centers = inputs.center_set(spark, tables, "k100")
    clusters = brute_force.nearest(points, centers)
    dists = np.sqrt(brute_force.costs(points, centers))
    assert len(rows) == 3 * len(set(zip(clusters, labels)))
    for row in rows:
        sorted_dists = np.sort(
            dists[(clusters == row.cluster_no) & (labels == row.grp)]
        )
        ranks = (
            np.floor((row.pct - 0.5) * row.n / 100),
            np.ceil((row.pct + 0.5) * row.n / 100) + 1,
        )
        lower_bound, upper_bound = sorted_dists[
            np.clip(ranks, 1, len(sorted_dists)).astype(int) - 1
        ]
        assert row.n == len(sorted_dists) and lower_bound <= row.dist <= upper_bound


def test_multi_group_fair_kmeans(spark, tables, run):
    features, labels = collect_arrays(
        inputs.read_resident_points(spark, tables, "community")
    )
    stddevs = features.std(axis=0)
    points = (features - features.mean(axis=0)) / np.where(stddevs > 0, stddevs, np.inf)
    rows = run("multi_group_fair_kmeans")
    phi = max(
        brute_force.label_costs(points, labels, rows_to_matrix(rows, "z")).values()
    )
    assert [row.phi for row in rows] == pytest.approx([phi] * 30)

    standard_centers = brute_force.standard_fit(
        points, inputs.center_set(spark, tables, "scaled6"), 10
    )
    clusters = brute_force.nearest(points, standard_centers)
    assert phi <= 1.001 * brute_force.minimax_cost_lower_bound(
        points, labels, clusters, standard_centers
    )


def test_reduced_fair_kmeans(spark, tables, run):
    vectors, labels = collect_arrays(
        inputs.read_embedding_points(spark, tables).sort("vec_id")
    )
    centered = vectors - vectors.mean(axis=0)
    reduced = centered @ np.linalg.svd(centered, full_matrices=False).Vh[:8].T
    reconstruction_errors = (centered**2).sum(axis=1) - (reduced**2).sum(axis=1)
    centers = brute_force.fair_fit(reduced, labels, reduced[:4], 3)
    expected = [
        (
            label,
            sum(labels == label),
            cost,
            reconstruction_errors[labels == label].mean(),
        )
        for label, cost in brute_force.label_costs(reduced, labels, centers).items()
    ]
    assert_same_rows(run("reduced_fair_kmeans"), expected)


def test_daily_warm_refit(spark, tables, run):
    pickups, centers = inputs.read_pickups_and_centers(spark, tables, "depots")
    by_date = defaultdict(list)
    rows = run("daily_warm_refit")
    for pickup in pickups.where("picked_at IS NOT NULL").collect():
        by_date[pickup.picked_at.date()].append((pickup.features, pickup.grp))
    assert {row.pickup_date for row in rows} == by_date.keys()
    for day in sorted(by_date):
        centers = brute_force.fair_fit(*map(np.array, zip(*by_date[day])), centers, 1)
        actual = rows_to_matrix([row for row in rows if row.pickup_date == day])
        np.testing.assert_allclose(actual, centers, atol=1e-9, rtol=0)


def test_stream_online_fair_kmeans(spark, awkward):
    pickups, centers = inputs.read_pickups_and_centers(spark, awkward, "depots")
    batch_id_col = delivery_by_time(
        read_table(spark, awkward, "pickups"), "received_at", 7
    )
    rows = (
        pickups.select(batch_id_col, "features", "grp")
        .where("grp IN ('A', 'B')")
        .collect()
    )
    batch_ids, points, labels = map(np.array, zip(*rows))
    assert set(batch_ids) == set(range(7))
    clusters = np.zeros(len(points), int)
    weights = np.zeros(len(points))
    for batch_mask in (batch_ids == batch_id for batch_id in range(7)):
        clusters[batch_mask] = brute_force.nearest(points[batch_mask], centers)
        weights = weights / 2 + batch_mask
        centers, _ = brute_force.fair_placement(
            points, labels, clusters, centers, weights
        )
    actual = rows_to_matrix(
        QUERIES["stream_online_fair_kmeans"](spark, awkward).collect()
    )
    np.testing.assert_allclose(actual, centers, atol=1e-9, rtol=0)


def test_online_cost_is_close_to_refit_cost_on_recent_points(spark, larger_data_dir):
    pickups, depots = inputs.read_pickups_and_centers(spark, larger_data_dir, "depots")
    recent = collect_arrays(pickups.sort("picked_at", ascending=False).limit(2000))
    online_centers = rows_to_matrix(
        QUERIES["stream_online_fair_kmeans"](spark, larger_data_dir).collect()
    )
    refit_centers = brute_force.fair_fit(*recent, depots, 7)
    assert max_group_cost(*recent, online_centers) < max_group_cost(*recent, depots)
    assert max_group_cost(*recent, online_centers) < 1.25 * max_group_cost(
        *recent, refit_centers
    )


def test_empty_input_returns_only_centers_and_zero_count_reports(
    spark, data_dir, tmp_path
):
    names = [name for name in QUERIES if not get_reference_sql(name)]
    results = run_queries_concurrently(
        spark, write_tables(spark, tmp_path, data_dir, empty=True), names
    )
    assert {name for name in names if results[name].result()[1]} == {
        "executor_scaling_report",
        "generate_and_compare",
        "generate_centers",
        "minibatch_fair_kmeans",
        "multi_group_fair_kmeans",
        "relocate_idle_centers",
        "stream_online_fair_kmeans",
        "strict_comparison",
        "trimmed_fair_kmeans",
    }


@pytest.mark.parametrize("k", [1, 6])
def test_silhouette_matches_pairwise_reference(spark, k):
    points, labels = make_blobs(41, n=150)
    points[7] = 500
    centers = np.vstack([points[8 - k : 8], np.full(3, -1e4)])
    clusters = brute_force.nearest(points, centers)
    sq_dists = brute_force.pairwise_squared_distances(points, points)
    scores = np.zeros(len(points))
    for i, cluster in enumerate(clusters):
        inter_dists = [
            sq_dists[i, clusters == other].mean() for other in set(clusters) - {cluster}
        ]
        if inter_dists and (clusters == cluster).sum() > 1:
            intra_dist = sq_dists[i, clusters == cluster].sum() / (
                (clusters == cluster).sum() - 1
            )
            scores[i] = (min(inter_dists) - intra_dist) / max(
                min(inter_dists), intra_dist
            )
    expected = [
        (label, sum(labels == label), scores[labels == label].mean()) for label in "ABC"
    ]
    actual_df = silhouette_by_group(make_points_frame(spark, points, labels), centers)
    assert_same_rows(actual_df.collect(), expected)
