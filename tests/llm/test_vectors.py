"""Test embedding deduplication and nearest-neighbour search against brute-force pairwise comparison."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from clickloom.llm import pivot_dedup, posting_lists
from clickloom.llm.batches import map_groups
from clickloom.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    find_nearest_centroids,
)
from clickloom.llm.pivot_dedup import group_similar_embeddings
from clickloom.llm.posting_lists import build_index, find_nearest_neighbours
from tests.llm.samples import make_embeddings_df, min_reachable_ids
from tests.support import row_multiset, collect_rows


def invalid_vector_rows(dimensions):
    padding = [1.0] * (dimensions - 1)
    vectors = [
        None,
        [],
        [0.0] * dimensions,
        [None, *padding],
        [math.nan, *padding],
        [-math.inf, *padding],
        padding,
        padding,
    ]
    return [(100_000 + 100 * i, vector) for i, vector in enumerate(vectors)]


def normalize_rows(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.fixture
def compared_rows(monkeypatch):
    """Record the number of rows each search passes to `map_groups` for comparison."""
    row_counts = []

    def spy_map_groups(df, *args):
        row_counts.append(df.count())
        return map_groups(df, *args)

    for module in (pivot_dedup, posting_lists):
        monkeypatch.setattr(module, "map_groups", spy_map_groups)
    return row_counts


@pytest.mark.parametrize("block_rows", [40, 1024])
def test_similarity_groups_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(200, 32))
    vectors = (
        centres[[*range(200), *[0] * 120, *range(1, 30)]]
        + rng.normal(size=(349, 32)) * 0.05
    )
    vectors = np.vstack([vectors, vectors[[5] * 20], vectors[[6, 40, 41]]])
    ids = [*range(369, 0, -1), None, 329, 500]
    cosines = normalize_rows(vectors) @ normalize_rows(vectors).T
    groups = min_reachable_ids(ids, lambda a, b: cosines[a, b] >= 0.9)
    link_counts = sum(cosines >= 0.9) - 1
    expected = [
        (vec_id, count, group, vec_id == group)
        for vec_id, count, group in zip(ids, link_counts, groups)
    ]
    expected += [(vec_id, 0, vec_id, True) for vec_id, _ in invalid_vector_rows(32)]

    vectors[-1] *= 1e300
    df = make_embeddings_df(
        spark, [*zip(ids, vectors.tolist()), *invalid_vector_rows(32)]
    )
    assert row_multiset(group_similar_embeddings(df, block_rows=block_rows)) == Counter(
        expected
    )


def test_large_dense_clusters_are_linked_exactly_at_linear_cost(spark, compared_rows):
    rng = np.random.default_rng(4)
    centre = rng.normal(size=32)
    core_points = centre + rng.normal(size=(3000, 32)) * 0.04
    border_points = (
        centre + rng.normal(size=(40, 32)) * np.linspace(0.15, 0.3, 40)[:, None]
    )
    vectors = np.vstack(
        [
            core_points,
            core_points[:50],
            -core_points[:500],
            border_points,
            rng.normal(size=(20, 32)),
        ]
    )
    adjacency = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.9
    min_ids = np.arange(len(vectors))
    while not np.array_equal(
        propagated_ids := np.where(adjacency, min_ids, len(vectors)).min(axis=1),
        min_ids,
    ):
        min_ids = propagated_ids

    df = make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    groups_df = group_similar_embeddings(df, shared_pivots=1, recall=1, block_rows=64)
    expected = zip(range(len(vectors)), adjacency.sum(axis=1) - 1, min_ids)
    assert sorted(collect_rows(groups_df, "vec_id", "n_links", "component_id")) == list(
        expected
    )
    assert compared_rows[0] < 4 * 10 * len(vectors)


@pytest.mark.parametrize(
    ("cosine", "least", "most"), [(0.9001, 0.95, 1), (0.8999, 0, 0)]
)
def test_high_recall_just_above_threshold_and_no_matches_below(
    spark, cosine, least, most
):
    rng = np.random.default_rng(1)
    base = normalize_rows(rng.normal(size=(800, 64)))
    noise = rng.normal(size=(800, 64))
    rotated = cosine * base + math.sqrt(1 - cosine**2) * normalize_rows(
        noise - base * np.sum(base * noise, 1, keepdims=True)
    )
    groups_df = group_similar_embeddings(
        make_embeddings_df(
            spark, list(enumerate(np.vstack([base, rotated]).tolist())), "float"
        )
    )
    assert (
        least
        <= groups_df.filter("n_links = 1 AND component_id = vec_id % 800").count()
        / 1600
        <= most
    )


def test_grouping_handles_one_dimensional_vectors_and_empty_input(spark):
    groups_df = group_similar_embeddings(
        make_embeddings_df(spark, [(1, [2.0]), (2, [-1.0]), (3, [0.5])])
    )
    assert sorted(collect_rows(groups_df)) == [
        (1, 1, 1, True),
        (2, 0, 2, True),
        (3, 1, 1, False),
    ]
    assert group_similar_embeddings(make_embeddings_df(spark, [])).isEmpty()


@pytest.mark.parametrize(("spread", "block_rows"), [(0, 2048), (3, 150)])
def test_search_reaches_90_percent_recall_with_exact_distances(
    spark, spread, block_rows
):
    rng = np.random.default_rng(2)
    vectors = (
        rng.normal(size=(4000, 48))
        + spread * rng.normal(size=(25, 48))[rng.integers(25, size=4000)]
    )
    vectors[1::10] = vectors[0]
    df = make_embeddings_df(
        spark,
        [
            *enumerate(vectors.tolist()),
            *invalid_vector_rows(48),
            (None, vectors[0].tolist()),
        ],
    )
    result_df = find_nearest_neighbours(
        build_index(df), df.filter("vec_id % 100 = 0"), block_rows=block_rows
    )
    actual, hits = defaultdict(list), 0
    for query_id, rank, vec_id, score in sorted(collect_rows(result_df)):
        actual[query_id].append((score, vec_id))
        assert rank == len(actual[query_id]) and score == pytest.approx(
            math.dist(vectors[query_id], vectors[vec_id])
        )
    assert list(actual) == list(range(0, 4000, 100))
    for query_id, neighbours in actual.items():
        ranked_ids = np.argsort(
            np.linalg.norm(vectors - vectors[query_id], axis=1), kind="stable"
        )
        hits += len(
            {vec_id for _, vec_id in neighbours}
            & set(ranked_ids[ranked_ids != query_id][:10])
        )
        assert neighbours == sorted(set(neighbours)) and len(neighbours) == 10
    assert hits >= 0.9 * 400
    assert actual[0] == [(0, vec_id) for vec_id in range(1, 100, 10)]


def test_search_cost_is_bounded_for_many_duplicate_vectors(spark, compared_rows):
    df = make_embeddings_df(
        spark, [*((vec_id, [1.0, 1.0]) for vec_id in range(3000)), (3000, [1.0, 2.0])]
    )
    result_df = find_nearest_neighbours(
        build_index(df), df.filter("vec_id IN (1, 2000, 3000)"), k=2
    )
    expected = [
        (1, 1, 0, 0),
        (1, 2, 2, 0),
        (2000, 1, 0, 0),
        (2000, 2, 1, 0),
        (3000, 1, 0, 1),
        (3000, 2, 1, 1),
    ]
    assert sorted(collect_rows(result_df)) == expected
    assert compared_rows[0] < 50


def test_search_deduplicates_neighbours_and_handles_small_or_empty_index(spark):
    df = make_embeddings_df(
        spark,
        [
            (0, [1.0, 0.0]),
            (2, [1.0, 3.0]),
            (1, [1.0, -3.0]),
            (1, [1.0, -3.0]),
            (0, [1.0, 0.0]),
        ],
    )
    queries_df = df.filter("vec_id = 0")
    assert sorted(
        collect_rows(find_nearest_neighbours(build_index(df), queries_df))
    ) == [(0, 1, 1, 3.0), (0, 2, 2, 3.0)]
    assert find_nearest_neighbours(build_index(queries_df), queries_df).isEmpty()
    assert find_nearest_neighbours(
        build_index(make_embeddings_df(spark, [])), queries_df
    ).isEmpty()


def test_posting_lists_are_balanced_and_graph_search_finds_nearest_centroids():
    rng = np.random.default_rng(3)
    cluster_ids = rng.choice(12, 6000, p=[0.45, *[0.05] * 11])
    sample = rng.normal(size=(6000, 8)) + 30 * rng.normal(size=(12, 8))[cluster_ids]
    centroids = fit_balanced_centroids(sample, 200, rng)
    assert (
        np.bincount(find_nearest_centroids(sample, centroids, 1).ravel()).max() < 3 * 30
    )
    graph = CentroidGraph(centroids)
    for query, expected in zip(
        sample[:100], find_nearest_centroids(sample[:100], centroids, 3)
    ):
        assert graph.search(query, 12)[0][:3].tolist() == expected.tolist()
