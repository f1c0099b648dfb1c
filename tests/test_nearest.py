import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from evenmeans.functions.nearest import (
    BruteForceSearch,
    NeighborhoodSearch,
    create_search,
)
from tests import brute_force


@st.composite
def points_and_centers(draw):
    """Draw points and centers at varied scales and offsets, favoring ties and duplicate centers."""
    dims = draw(st.integers(1, 9))
    values = st.integers(-3, 3) | st.floats(-3, 3) | st.sampled_from([1e9, -1e40])
    scale = draw(st.sampled_from([1.0, 0.1, 1e-12, 1e-100, 1e30]))
    offset = draw(st.sampled_from([0.0, 41.7, 2.5e6, 1e12])) * scale
    shapes = [(draw(st.integers(2, 25)), dims) for _ in range(2)]
    return [
        draw(arrays(float, shape, elements=values)) * scale + offset for shape in shapes
    ]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(points_and_centers())
def test_searches_match_reference(case):
    points, centers = case
    expected = brute_force.nearest(points, centers)
    assert (BruteForceSearch(centers).nearest(points) == expected).all()
    assert (NeighborhoodSearch(centers).nearest(points) == expected).all()


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(points_and_centers())
def test_skipping_nearest_center_returns_second_nearest(case):
    points, centers = case
    order = brute_force.pairwise_squared_distances(points, centers).argsort(
        axis=1, kind="stable"
    )
    assert (
        BruteForceSearch(centers).nearest(points, skip=order[:, 0]) == order[:, 1]
    ).all()


@pytest.mark.parametrize("k", [1, 255, 256, 257, 511, 1500])
@pytest.mark.parametrize("dims", [2, 20])
def test_search_matches_reference_across_center_counts_and_tiles(k, dims):
    rng = np.random.default_rng(k)
    points, centers = (rng.integers(0, 12, (n, dims)).astype(float) for n in (1300, k))
    assert (
        create_search(centers).nearest(points) == brute_force.nearest(points, centers)
    ).all()


def test_search_resolves_tight_distant_clusters_beyond_single_precision():
    rng = np.random.default_rng(1)
    points, centers = (
        rng.choice([0, 1e7], (n, 1)) + rng.normal(0, 1e-3, (n, 3)) for n in (500, 40)
    )
    assert (
        BruteForceSearch(centers).nearest(points)
        == brute_force.nearest(points, centers)
    ).all()


def test_neighborhood_search_rarely_falls_back_to_full_search(monkeypatch):
    rng = np.random.default_rng(2)
    search = NeighborhoodSearch(rng.random((3000, 2)))
    fallback_counts = []
    full_search = search._full.nearest
    monkeypatch.setattr(
        search._full,
        "nearest",
        lambda p: fallback_counts.append(len(p)) or full_search(p),
    )
    search.nearest(rng.random((5000, 2)))
    assert sum(fallback_counts) < 250


def test_empty_input_returns_empty_result():
    assert len(NeighborhoodSearch(np.eye(5)).nearest(np.empty((0, 5)))) == 0
