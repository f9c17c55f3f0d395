"""Test exact and approximate vector search against a brute-force reference."""

import numpy as np
import pytest

from quayside.llm.permutation_index import PermutationIndex, footrule_distances
from quayside.llm.threshold_search import exact_top_k, sorted_lists, threshold_search
from tests.llm import brute_force
from tests.llm.made_up import with_clashing_columns

INVALID_EMBEDDINGS = [
    (-1, None),
    (-2, [1.0, None]),
    (-3, [float("nan"), 1.0]),
    (-4, [float("-inf"), 1.0]),
    (None, [9.0, 9.0]),
]


def make_embeddings_df(spark, rows):
    df = spark.createDataFrame(list(rows), "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    return with_clashing_columns(df.coalesce(2))


def test_permutation_index_reaches_90_percent_recall_with_exact_scores(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6000, 48)) * rng.lognormal(0, 0.3, (6000, 1))
    df = make_embeddings_df(
        spark, [*enumerate(vectors.tolist()), *INVALID_EMBEDDINGS]
    ).cache()
    index = PermutationIndex.build(df, shard_vectors=2500)
    actual = index.search(
        df.filter("vec_id % 50 = 0"), k=10, block_queries=70
    ).collect()
    df.unpersist()
    exact_hits = brute_force.top_inner_products(
        range(6000), vectors, range(0, 6000, 50), 10
    )
    expected = {(query_id, vec_id) for query_id, _, vec_id, _ in exact_hits}
    assert len(actual) == len(expected)
    assert len(expected & {(row.query_id, row.vec_id) for row in actual}) >= 0.9 * len(
        expected
    )
    assert all(
        row.score == (vectors[row.query_id] * vectors[row.vec_id]).sum()
        for row in actual
    )
    assert sorted(actual) == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )


def test_returns_all_neighbours_when_fewer_than_k_and_breaks_ties_by_lowest_id(spark):
    rows = [
        (0, [1.0, 1.0]),
        (0, [1.0, 1.0]),
        (3, [2.0, 0.0]),
        (2, [0.0, 2.0]),
        (4, [-1.0]),
        (5, [0.0, 0.0]),
        (6, []),
    ]
    df = make_embeddings_df(spark, rows + INVALID_EMBEDDINGS)
    actual_df = PermutationIndex.build(df).search(
        df.filter("vec_id <= 0 OR vec_id = 5"), k=20
    )
    assert sorted(map(tuple, actual_df.collect())) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 4, -1.0),
    ]


def test_computes_footrule_distances_from_inverted_index():
    # The nearest pivots are 2 and 0 for vector 0, and 0 and 3 for vector 1.
    shard = {
        "ids": [0, 1],
        "files": [0, 2, 2, 3, 4],
        "rows": [0, 1, 0, 1],
        "ranks": [1, 0, 0, 1],
    }
    shard = {name: np.array(values) for name, values in shard.items()}
    assert footrule_distances(
        shard, np.array([[2, 0, 1], [3, 1, 0]]), posted=2
    ).tolist() == [[0, 3], [4, 3]]


@pytest.mark.parametrize("dimensions", [2, 24])
def test_threshold_algorithm_matches_brute_force_with_ties(spark, dimensions):
    vectors = np.random.default_rng(2).integers(-3, 4, (700, dimensions)) / 100
    vectors[::3], vectors[70] = vectors[0], 0
    df = make_embeddings_df(spark, [*enumerate(vectors.tolist()), *INVALID_EMBEDDINGS])
    actual = exact_top_k(
        df, df.filter("vec_id % 10 = 0"), k=5, shard_vectors=200, block_queries=40
    ).collect()
    expected = brute_force.top_inner_products(
        range(700), np.floor(256 * vectors).astype(int), range(0, 700, 10), 5
    )
    assert sorted(map(tuple, actual)) == list(expected)


def test_threshold_search_terminates_early():
    vectors = np.random.default_rng(3).normal(0, 10**8, (5000, 3)).astype(np.int64)
    ids = np.arange(5000)
    top_hits, scored_counts = threshold_search(
        {"ids": ids, "vectors": vectors} | sorted_lists(vectors),
        ids[:40],
        vectors[:40],
        5,
    )
    expected = brute_force.top_inner_products(ids, vectors, range(40), 5)
    assert list(zip(*top_hits)) == [
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    ]
    assert scored_counts.max() < 2500


def test_threshold_search_raises_on_int64_score_overflow():
    vectors = np.full((2, 2), 2**40)
    ids = np.arange(2)
    with pytest.raises(OverflowError):
        threshold_search(
            {"ids": ids, "vectors": vectors} | sorted_lists(vectors), ids, vectors, 1
        )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_hits_without_candidates(spark, rows):
    df = make_embeddings_df(spark, rows)
    assert (
        PermutationIndex.build(df).search(df, k=3).collect()
        == exact_top_k(df, df, k=3).collect()
        == []
    )
