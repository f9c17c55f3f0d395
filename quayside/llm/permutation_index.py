"""Approximate maximum inner product search (MIPS) using a permutation index.

Vectors with similar directions rank a set of pivots in a similar order. Each vector is added to the posting lists of
its nearest pivots, along with each pivot's rank. A query probes the lists of its own nearest pivots, accumulates the
Spearman footrule distance between the two rankings, and reranks the closest candidates by exact score. See Amato and
Savino (2008).
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import sizes_to_bounds
from quayside.llm.vectors import (
    BLOCK_QUERIES,
    SHARD_VECTORS,
    Arrays,
    Hits,
    as_matrix,
    build_shards,
    finite_vectors,
    search_shards,
)
from quayside.workspace import materialize


@dataclass(frozen=True)
class PermutationIndex:
    """Index state: unit-norm ``pivots``, the number of postings per vector (``posted``) and materialized ``shards``."""

    pivots: np.ndarray
    posted: int
    shards: DataFrame

    @staticmethod
    def build(
        embeddings: DataFrame,
        max_pivots: int = 1024,
        posting_fraction: float = 0.125,
        shard_vectors: int = SHARD_VECTORS,
    ) -> "PermutationIndex":
        """Index each row (``vec_id``, ``embedding``) under the nearest ``posting_fraction`` of the pivots.

        Up to ``max_pivots`` distinct vectors are selected as pivots from a hash-based sample of twice as many rows.
        Rows with a null id or a null, zero or non-finite vector are skipped. Short vectors are zero-padded, duplicate
        rows are indexed as separate candidates, and other columns are ignored.
        """
        vectors = _nonzero_vectors(embeddings)
        sample = as_matrix(
            vectors.orderBy(F.xxhash64("vec_id", "vector"))
            .limit(2 * max_pivots)
            .toArrow()["vector"]
        )
        unique_indices = np.sort(np.unique(sample, axis=0, return_index=True)[1])
        pivot_vectors = _normalize_rows(sample[unique_indices[:max_pivots]])[0]
        posted = math.ceil(posting_fraction * len(pivot_vectors))

        def build_posting_lists(matrix: np.ndarray) -> Arrays:
            pivot_indices = _nearest_pivots(matrix, pivot_vectors, posted).ravel()
            rows, ranks = np.divmod(np.argsort(pivot_indices, kind="stable"), posted)
            return {
                "files": sizes_to_bounds(
                    np.bincount(pivot_indices, minlength=len(pivot_vectors))
                ),
                "rows": rows.astype(np.min_scalar_type(len(matrix))),
                "ranks": ranks.astype(np.min_scalar_type(posted)),
                "norms": _normalize_rows(matrix)[1],
            }

        return PermutationIndex(
            pivot_vectors,
            posted,
            materialize(
                build_shards(vectors, build_posting_lists, shard_vectors), "pivot-files"
            ),
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        probe_fraction: float = 0.5,
        rerank_fraction: float = 0.04,
        block_queries: int = BLOCK_QUERIES,
    ) -> DataFrame:
        """Return each query's approximate top k (``query_id``, ``rank``, ``vec_id``, ``score``), excluding its own id.

        Each query probes the posting lists of ``probe_fraction`` of the pivots and reranks ``rerank_fraction`` of each
        shard's vectors (at least ``8 * k``). Scores are exact inner products, with ties broken by the smaller id.
        Queries use the same schema and filtering rules as the indexed rows.
        """
        pivots, posted = self.pivots, self.posted
        num_probes = max(math.ceil(probe_fraction * len(pivots)), posted)

        def search_shard(
            shard: Arrays, query_ids: np.ndarray, query_vectors: np.ndarray
        ) -> Hits:
            distances = footrule_distances(
                shard, _nearest_pivots(query_vectors, pivots, num_probes), posted
            )
            # Footrule distance ignores magnitude, so scale the margin over a random vector's distance by the norm.
            baseline_distance = (
                np.abs(
                    np.minimum(np.arange(len(pivots)), num_probes)
                    - np.arange(posted)[:, None]
                )
                .mean(1)
                .sum()
            )
            approx_scores = np.where(
                query_ids[:, None] == shard["ids"],
                -np.inf,
                (baseline_distance - distances) * shard["norms"],
            )
            num_candidates = min(
                max(8 * k, math.ceil(rerank_fraction * len(shard["ids"]))),
                len(shard["ids"]),
            )
            cutoffs = np.partition(approx_scores, -num_candidates, axis=1)[
                :, -num_candidates
            ]
            hits = []
            for query_index, query_vector in enumerate(query_vectors):
                candidates = np.flatnonzero(
                    (approx_scores[query_index] >= cutoffs[query_index])
                    & (shard["ids"] != query_ids[query_index])
                )
                scores = (shard["vectors"][candidates] * query_vector).sum(axis=1)
                top_k = np.argsort(-scores, kind="stable")[:k]
                hits.append(
                    Hits(
                        np.full(len(top_k), query_index),
                        shard["ids"][candidates[top_k]],
                        scores[top_k],
                    )
                )
            return Hits.joined(hits)

        return search_shards(
            self.shards, _nonzero_vectors(queries), search_shard, k, block_queries
        )


def footrule_distances(
    shard: Arrays, query_pivots: np.ndarray, posted: int
) -> np.ndarray:
    """Return the sum of absolute rank differences over the vector's pivots for each (query, vector) pair.

    Pivots missing from a query's ``query_pivots`` rank immediately after the last one. Every vector is therefore
    initialized to the maximum distance, which only the probed posting lists can reduce.
    """
    (num_queries, num_probes), posting_bounds = query_pivots.shape, shard["files"]
    # Use the smallest unsigned dtype that fits the maximum distance. Overflow wraps around, so the sums stay exact.
    distance_dtype = np.min_scalar_type(
        max(max_distance := int(np.sum(num_probes - np.arange(posted))), 2 * num_probes)
    )
    query_ranks = np.full(
        (len(posting_bounds) - 1, num_queries),
        num_probes,
        f"i{distance_dtype.itemsize}",
    )
    query_ranks[query_pivots, np.arange(num_queries)[:, None]] = np.arange(num_probes)
    distances = np.full((len(shard["ids"]), num_queries), max_distance, distance_dtype)
    for pivot in np.flatnonzero((query_ranks < num_probes).any(axis=1)):
        postings = slice(posting_bounds[pivot], posting_bounds[pivot + 1])
        ranks = shard["ranks"][postings, None].astype(query_ranks.dtype)
        distances[shard["rows"][postings]] += (
            np.abs(query_ranks[pivot] - ranks) - (num_probes - ranks)
        ).view(distance_dtype)
    return np.ascontiguousarray(distances.T)


def _nonzero_vectors(embeddings: DataFrame) -> DataFrame:
    return finite_vectors(embeddings).filter(
        F.exists("vector", lambda value: value != 0)
    )


def _normalize_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized rows as float32, along with their original norms."""
    norms = np.hypot.reduce(matrix, axis=1, initial=0.0)
    return (matrix / np.where(norms > 0, norms, 1)[:, None]).astype(np.float32), norms


def _nearest_pivots(
    matrix: np.ndarray, pivots: np.ndarray, num_nearest: int
) -> np.ndarray:
    num_dims = min(matrix.shape[1], pivots.shape[1])
    normalized_chunks = np.array_split(
        _normalize_rows(matrix)[0][:, :num_dims], -(-len(matrix) // 512)
    )
    rankings = [
        np.argsort(-chunk @ pivots[:, :num_dims].T, axis=1)[:, :num_nearest]
        for chunk in normalized_chunks
    ]
    return np.concatenate(rankings).astype(np.min_scalar_type(len(pivots)))
