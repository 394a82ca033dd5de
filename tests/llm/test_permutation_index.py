"""Tests for the permutation index against brute-force nearest neighbour search."""

import math

import numpy as np
import pytest

from tests.comparing import assert_rows_equal
from tests.llm.building import make_embeddings_df
from yieldloom.llm.permutation_index import (
    PermutationIndex,
    _InvertedIndex,
    exact_neighbours,
    recall,
)
from yieldloom.llm.queries import nearest_neighbours
from yieldloom.llm.vectors import TileSize


def brute_force_knn(rows, is_query, k=10):
    valid_vectors = {
        vec_id: vector
        for vec_id, vector in rows
        if vec_id is not None
        and any(vector or ())
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    for query_id in filter(is_query, valid_vectors):
        query = valid_vectors[query_id]
        candidate_ids = [
            n
            for n, vector in valid_vectors.items()
            if n != query_id and len(vector) == len(query)
        ]
        nearest = sorted(
            (math.dist(query, valid_vectors[n]), n) for n in candidate_ids
        )[:k]
        for rank, (distance, vec_id) in enumerate(nearest, 1):
            yield query_id, rank, vec_id, distance


def compute_recall(actual, expected):
    pairs = {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    return np.mean([(query_id, vec_id) in pairs for query_id, _, vec_id, _ in expected])


def test_inverted_index_computes_footrule_distance_for_every_row():
    rng = np.random.default_rng(1)
    rankings = np.array([rng.permutation(12)[:5] for _ in range(40)], np.uint16)

    def get_pivot_ranks(ranking):
        return np.array(
            [list(ranking).index(p) if p in ranking else 5 for p in range(12)]
        )

    expected = [
        abs(get_pivot_ranks(rankings[0]) - get_pivot_ranks(other)).sum()
        for other in rankings
    ]
    assert _InvertedIndex(rankings, 12).footrules(rankings[0]).tolist() == expected


def test_recall_on_skewed_clusters(spark):
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(40, 24)) + 1000
    cluster_ids = np.where(np.arange(6000) % 3, rng.integers(40, size=6000), 0)
    rows = list(
        enumerate((centroids[cluster_ids] + 0.3 * rng.normal(size=(6000, 24))).tolist())
    )
    embeddings_df = make_embeddings_df(spark, rows)
    tile_size = TileSize(queries=25, rows=2000)
    queries_df = embeddings_df.filter("vec_id % 100 = 0")

    exact_df = exact_neighbours(queries_df, embeddings_df, size=tile_size)
    expected = list(brute_force_knn(rows, lambda n: n % 100 == 0))
    assert_rows_equal(exact_df, expected)
    approx_df = PermutationIndex.build(embeddings_df).search(queries_df, size=tile_size)
    assert recall(approx_df, exact_df) == pytest.approx(
        compute_recall(approx_df.collect(), expected)
    )
    assert recall(approx_df, exact_df) >= 0.9


def test_footrule_distance_selects_candidates_for_reranking(spark):
    rows = list(enumerate(np.random.default_rng(3).normal(size=(1500, 32)).tolist()))
    embeddings_df = make_embeddings_df(spark, rows)
    queries_df = embeddings_df.filter("vec_id < 20")
    expected = list(brute_force_knn(rows, lambda n: n < 20))
    coarse_index = PermutationIndex.build(embeddings_df, pivots=4, posted=2)
    assert compute_recall(coarse_index.search(queries_df).collect(), expected) < 0.6
    assert_rows_equal(coarse_index.search(queries_df, reranked=1.0), expected)


def test_widened_search_improves_recall_in_dense_cluster(spark):
    rng = np.random.default_rng(5)
    noise_scale = np.where(np.arange(1500) % 2, 1, 0.01)[:, None]
    rows = list(enumerate((1 + noise_scale * rng.normal(size=(1500, 32))).tolist()))
    embeddings_df = make_embeddings_df(spark, rows)
    queries_df = embeddings_df.filter("vec_id < 20")
    expected = list(brute_force_knn(rows, lambda n: n < 20))
    coarse_index = PermutationIndex.build(embeddings_df, pivots=8, posted=4)
    assert compute_recall(coarse_index.search(queries_df).collect(), expected) < 0.8
    assert (
        compute_recall(coarse_index.search(queries_df, widen=True).collect(), expected)
        >= 0.95
    )


def test_breaks_ties_between_duplicate_vectors_by_id_across_shards(spark):
    rng = np.random.default_rng(4)
    rows = [
        (n, rng.normal(size=8).tolist() if n % 3 else [1.0] * 8) for n in range(1800)
    ]
    embeddings_df = make_embeddings_df(spark, rows)
    result_df = PermutationIndex.build(embeddings_df).search(
        embeddings_df.filter("vec_id = 9"), size=TileSize(1, 600)
    )
    expected_ids = [n for n in range(0, 33, 3) if n != 9]
    assert_rows_equal(
        result_df, [(9, rank, n, 0.0) for rank, n in enumerate(expected_ids, 1)]
    )


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(
    spark, tmp_path
):
    rows = [
        *[
            (1, [3.0, 0.0]),
            (2, [0.0, 4.0]),
            (2, [0.0, 4.0]),
            (-3, [0.0, -4.0]),
            (4, [1e30, 1.0]),
        ],
        *[(5, None), (6, [0.0, -0.0]), (7, []), (8, [1.0, None]), (9, [math.nan, 1.0])],
        *[(10, [-math.inf, 1.0]), (None, [3.0, 0.0])],
        *[(11, [1.0]), (12, [1.0] * 3), (13, [2.0] * 3)],
    ]
    embeddings_df = make_embeddings_df(spark, rows)
    PermutationIndex.build(embeddings_df).save(str(tmp_path / "index"))
    index = PermutationIndex.load(spark, str(tmp_path / "index"))
    assert_rows_equal(
        index.search(embeddings_df), brute_force_knn(rows, lambda _: True)
    )


def test_empty_index_returns_no_rows(spark):
    index = PermutationIndex.build(make_embeddings_df(spark, []))
    assert index.search(make_embeddings_df(spark, [(1, [1.0])])).collect() == []


def test_sample_neighbours_have_exact_distances_and_high_recall(
    spark, data_dir, corpus
):
    vectors = dict(corpus.sql("SELECT vec_id, embedding FROM embeddings").fetchall())
    result_df = nearest_neighbours(spark, data_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    actual = result_df.collect()
    expected = list(brute_force_knn(vectors.items(), lambda n: n % 100 == 0))
    assert len(actual) == len(expected) and compute_recall(actual, expected) >= 0.9
    for query_id, _, vec_id, distance in actual:
        assert distance == pytest.approx(
            math.dist(vectors[query_id], vectors[vec_id]), rel=1e-14
        )
