"""Exact top-k integer inner product search using the threshold algorithm (Fagin, Lotem and Naor, 2001).

Each shard stores one list per dimension, with its vectors sorted by that component. A query scans each list in the
direction given by the sign of its own component and computes the full score of every vector it visits. The weighted
sum of the components at the current depth is an upper bound on the score of any unseen vector, so the search stops
once that bound falls below the k-th best score.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.vectors import (
    BLOCK_QUERIES,
    SHARD_VECTORS,
    Arrays,
    Hits,
    build_shards,
    finite_vectors,
    search_shards,
)
from quayside.workspace import materialize

_NO_SCORE = np.iinfo(np.int64).min


def exact_top_k(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int,
    scale: float = 256.0,
    shard_vectors: int = SHARD_VECTORS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return each query's top k matches as (``query_id``, ``rank``, ``vec_id``, ``score``), excluding its own id.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Each component x is quantized to
    ``floor(scale * x)``, the score is the inner product of those integers, and ties go to the smaller id. Rows with a
    null id or a null or non-finite vector are skipped. Short vectors are zero-padded, and duplicate rows are treated
    as separate candidates. The job fails if a score could overflow 64 bits.
    """

    def quantize(df: DataFrame) -> DataFrame:
        return finite_vectors(df).withColumn(
            "vector", F.transform("vector", lambda value: F.floor(value * scale))
        )

    def search_shard(shard: Arrays, query_ids: np.ndarray, vectors: np.ndarray) -> Hits:
        return threshold_search(shard, query_ids, vectors, k)[0]

    shards = materialize(
        build_shards(quantize(embeddings), sorted_lists, shard_vectors), "sorted-lists"
    )
    return search_shards(shards, quantize(queries), search_shard, k, block_queries)


def sorted_lists(vectors: np.ndarray) -> Arrays:
    """Build an index where ``lists[depth, dimension]`` is the row with the depth-th highest value in that dimension."""
    return {
        "lists": np.argsort(vectors, axis=0)[::-1].astype(
            np.min_scalar_type(len(vectors))
        )
    }


def threshold_search(
    shard: Arrays, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> tuple[Hits, np.ndarray]:
    """Return each query's top k hits in a shard and the number of vectors it scored.

    All queries scan the lists together, doubling the depth at each step, and each query stops as early as it can.
    """
    vectors, lists = shard["vectors"], shard["lists"]
    dimensions = np.arange(vectors.shape[1])
    dtype = _select_exact_dtype(queries, vectors)
    positive_weights = np.maximum(queries, 0)
    negative_weights = np.minimum(queries, 0)
    top_k = Hits(*(np.empty(0, np.int64) for _ in Hits._fields))
    kth_scores = np.full(len(queries), _NO_SCORE)
    n_scored = np.zeros(len(queries), np.int64)
    active = np.arange(len(queries))
    seen = np.zeros(len(vectors), bool)
    depth = 0

    while len(active) and not seen.all():
        depth_range = slice(depth, depth := min(max(2 * depth, 1), len(vectors)))
        in_range = np.zeros(len(vectors), bool)
        in_range[lists[depth_range, (queries[active] >= 0).any(axis=0)]] = True
        in_range[lists[::-1][depth_range, (queries[active] < 0).any(axis=0)]] = True
        candidates = np.flatnonzero(in_range & ~seen)
        seen[candidates] = True
        n_scored[active] += len(candidates)

        scores = (
            queries[active].astype(dtype) @ vectors[candidates].astype(dtype).T
        ).astype(np.int64)
        scores[query_ids[active, None] == shard["ids"][candidates]] = _NO_SCORE
        min_scores = np.maximum(kth_scores[active], _NO_SCORE + 1)
        if len(candidates) > k:
            min_scores = np.maximum(min_scores, np.partition(scores, -k, axis=1)[:, -k])
        rows, columns = np.nonzero(scores >= min_scores[:, None])
        top_k = Hits.joined(
            [
                top_k,
                Hits(
                    active[rows],
                    shard["ids"][candidates[columns]],
                    scores[rows, columns],
                ),
            ]
        ).best(k)
        hit_counts = np.bincount(top_k.query, minlength=len(queries))
        kth_scores[hit_counts == k] = top_k.score[
            np.cumsum(hit_counts)[hit_counts == k] - 1
        ]

        # Keep searching when the bound equals the k-th score: an unseen vector could tie and have a smaller id.
        highest = vectors[lists[depth - 1], dimensions]
        lowest = vectors[lists[-depth], dimensions]
        active = active[
            positive_weights[active] @ highest + negative_weights[active] @ lowest
            >= kth_scores[active]
        ]
    return top_k, n_scored


def _select_exact_dtype(queries: np.ndarray, vectors: np.ndarray) -> type:
    """Return the fastest dtype that represents every partial sum exactly."""
    score_bound = (
        np.abs(queries.astype(float)) @ np.abs(vectors.astype(float)).max(axis=0)
    ).max()
    if score_bound >= 2.0**62:
        raise OverflowError(
            "the inner products may not fit 64 bits; use a smaller scale"
        )
    return np.float64 if score_bound < 2.0**53 else np.int64
