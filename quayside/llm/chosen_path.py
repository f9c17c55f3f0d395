"""Chosen Path set similarity search. See Christiani, Pagh and Sivertsen (2018).

All sets start at the root of a tree. Each tree node randomly samples a few sketch entries and assigns its sets to one
child per sampled token they contain. Nodes sample ``1 / threshold`` entries on average, so two sets at the similarity
threshold share one node per level in expectation, while dissimilar sets quickly diverge. A bucket is split until it is
small or too dense to benefit from splitting. Independent runs are repeated until the target recall is reached.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import (
    slice_batches,
    lowest_connected,
    mix64,
    expand_groups,
    slice_batches_by_key,
)
from quayside.llm.scratch import Scratch
from quayside.llm.shingles import SKETCH_SIZE, from_binary
from quayside.operators.frames import union_all
from quayside.operators.joins import skew_aware_join

LEVELS_PER_SHUFFLE = 3

_PLANNED_DEPTH = 3 * LEVELS_PER_SHUFFLE
_DENSITY_BITS = 32
_DENSE_SHARE = 0.8
_SKETCH_MISS_RATE = 1e-6


@dataclass(frozen=True)
class ChosenPathConfig:
    """Configuration for a Chosen Path search.

    Attributes:
        threshold: Minimum Jaccard similarity of the pairs to find.
        recall: Target probability of finding a pair at the threshold, even in the deepest bucket.
        bucket_size: Maximum number of sets in a bucket for brute-force comparison.
    """

    threshold: float = 0.8
    recall: float = 0.999
    bucket_size: int = 2048

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 - 2 * _SKETCH_MISS_RATE
        ):
            raise ValueError(
                "the threshold must lie in (0, 1] and the recall in (0, 0.999998)"
            )

    def runs_needed(self, depth: int) -> int:
        """Return the run count for the target recall at ``depth``, using branching-process survival probability."""
        match_rate, (extra_prob, num_samples) = np.arange(
            SKETCH_SIZE + 1
        ) / SKETCH_SIZE, math.modf(1 / self.threshold)
        survival_prob = np.ones(SKETCH_SIZE + 1)
        for _ in range(depth):
            miss_prob = 1 - match_rate * survival_prob
            survival_prob = 1 - miss_prob**num_samples * (
                1 - extra_prob + extra_prob * miss_prob
            )
        min_matches = _min_match_count(self.threshold)
        num_runs = 1
        match_pmf = np.array(_match_count_distribution(self.threshold)[min_matches:])
        while (
            match_pmf @ (1 - (1 - survival_prob[min_matches:]) ** num_runs)
            - _SKETCH_MISS_RATE
            < self.recall
        ):
            num_runs += 1
        return num_runs


def find_candidate_edges(
    sketches_df: DataFrame, config: ChosenPathConfig, scratch: Scratch
) -> DataFrame:
    """Return edges (``a``, ``b``) connecting the candidate pairs in ``sketches_df`` (``node``, ``sketch``).

    Each bucket emits a spanning forest of its candidates, with at most one edge per member, instead of all pairs.
    """
    edge_dfs = []
    completed_runs = 0
    max_depth = _PLANNED_DEPTH
    while completed_runs < (required_runs := config.runs_needed(max_depth)):
        new_edge_dfs, depth = _grow_trees(
            sketches_df, range(completed_runs, required_runs), config, scratch
        )
        edge_dfs = edge_dfs + new_edge_dfs
        completed_runs = required_runs
        max_depth = max(max_depth, depth)
    return union_all(edge_dfs)


def _match_count_distribution(p: float) -> list[float]:
    """Return the binomial PMF of the number of matching entries in two sketches, given match probability ``p``."""
    return [
        math.comb(SKETCH_SIZE, n) * p**n * (1 - p) ** (SKETCH_SIZE - n)
        for n in range(SKETCH_SIZE + 1)
    ]


def _min_match_count(p: float) -> int:
    """Return the match count cutoff with a false negative rate below ``_SKETCH_MISS_RATE`` at match probability ``p``."""
    return sum(
        cdf < _SKETCH_MISS_RATE for cdf in accumulate(_match_count_distribution(p))
    )


def _grow_trees(
    df: DataFrame, runs: range, config: ChosenPathConfig, scratch: Scratch
) -> tuple[list[DataFrame], int]:
    """Build the trees for the given runs together, and return their edge DataFrames and the depth reached."""
    df = df.select("node", "sketch")
    active_df = df.withColumn("path", F.lit(0).cast("long"))
    small_dfs = []
    edge_dfs = []
    depth = 0
    while not active_df.isEmpty():
        paths_df = (
            _split_buckets(active_df.join(df, "node"), range(1), config)
            if depth
            else _split_buckets(active_df, runs, config)
        )
        sizes_df = paths_df.groupBy("path").count().filter("count > 1")
        members_df = scratch.step(
            skew_aware_join(paths_df, sizes_df, ["path"], "inner")
        )
        is_small = F.col("count") <= config.bucket_size
        small_dfs.append(members_df.filter(is_small))
        depth += LEVELS_PER_SHUFFLE
        large_df = members_df.filter(~is_small)
        if large_df.isEmpty():
            break
        large_df = scratch.step(
            skew_aware_join(
                large_df, _estimate_bucket_densities(large_df), ["path"], "inner"
            )
        )
        is_dense = F.col("similarity") >= _DENSE_SHARE * config.threshold
        edge_dfs.append(
            large_df.filter(is_dense).selectExpr("node AS a", "leader AS b")
        )
        active_df = large_df.filter(~is_dense).select("node", "path")
    if small_dfs:
        edge_dfs.append(_compare_sketches(union_all(small_dfs), df, config))
    return edge_dfs or [df.selectExpr("node AS a", "node AS b")], depth


def _split_buckets(
    members_df: DataFrame, runs: range, config: ChosenPathConfig
) -> DataFrame:
    """Return the members' bucket assignments (``path``, ``node``) after descending ``LEVELS_PER_SHUFFLE`` levels.

    Paths are stored as hashes. Each row also carries the low bits of the first ``_DENSITY_BITS`` sketch entries, so
    that bucket density can be estimated without joining back to the sketches.
    """

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "sketch"):
            sketches = from_binary(batch["sketch"])
            rows, run_idx = expand_groups(np.full(len(batch), len(runs)))
            paths = mix64(
                (batch["path"].to_numpy()[rows] + runs.start + run_idx).view(np.uint64)
            )
            for _ in range(LEVELS_PER_SHUFFLE):
                parents, sample_idx = expand_groups(
                    (1 / config.threshold + (paths >> 11) / 2.0**53).astype(np.int64)
                )
                rows = rows[parents]
                sample_hashes = mix64(paths[parents] + sample_idx.view(np.uint64))
                paths = mix64(
                    mix64(sample_hashes)
                    + sketches[rows, (sample_hashes % SKETCH_SIZE).view(np.int64)]
                )
            bits = ((sketches[:, :_DENSITY_BITS] & 1) << np.arange(_DENSITY_BITS)).sum(
                axis=1
            )
            yield pa.record_batch(
                {
                    "path": paths.view(np.int64),
                    "node": batch["node"].take(rows),
                    "bits": bits[rows],
                }
            )

    return members_df.mapInArrow(
        assign_buckets, "path BIGINT, node BIGINT, bits BIGINT"
    )


def _estimate_bucket_densities(members_df: DataFrame) -> DataFrame:
    """Return each bucket's ``leader`` (smallest node ID) and mean ``similarity``, estimated from bit frequencies."""
    bit_freqs = (
        F.avg(F.getbit("bits", F.lit(position))) for position in range(_DENSITY_BITS)
    )
    buckets_df = members_df.groupBy("path").agg(
        F.min("node").alias("leader"), F.array(*bit_freqs).alias("shares")
    )
    similarity_sum = F.aggregate(
        "shares", F.lit(0.0), lambda acc, freq: acc + F.pow(2 * freq - 1, 2)
    )
    return buckets_df.select(
        "path", "leader", (similarity_sum / _DENSITY_BITS).alias("similarity")
    )


def _compare_sketches(
    members_df: DataFrame, sketches_df: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Compare all pairs within each small bucket, after deduplicating buckets produced by multiple runs.

    Pairs are prefiltered on one bit per sketch entry. Bits of unequal entries match with probability 0.5.
    """
    min_matches = _min_match_count(config.threshold)
    min_bit_matches = _min_match_count((1 + config.threshold) / 2)

    def compare_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_key(batches, ["path"], "sketch"):
            sketches = from_binary(batch["sketch"])
            paths = batch["path"].to_numpy()
            nodes = batch["node"].to_numpy()
            packed_bits = np.packbits(sketches & 1, axis=1).view(np.uint64).T
            pairs, rows, lag = [np.empty((2, 0), np.int64)], np.arange(len(batch)), 1
            while len(rows := rows[(rows >= lag) & (paths[rows] == paths[rows - lag])]):
                hamming_distances = sum(
                    np.bitwise_count(words[rows] ^ words[rows - lag])
                    for words in packed_bits
                )
                matched = rows[hamming_distances <= SKETCH_SIZE - min_bit_matches]
                matched = matched[
                    np.count_nonzero(
                        sketches[matched] == sketches[matched - lag], axis=1
                    )
                    >= min_matches
                ]
                pairs.append(np.stack([matched, matched - lag]))
                lag += 1
            yield pa.record_batch(
                {
                    "a": nodes,
                    "b": nodes[lowest_connected(len(nodes), *np.hstack(pairs))],
                }
            )

    buckets_df = members_df.groupBy("path").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    deduplicated_df = buckets_df.groupBy("nodes").agg(F.min("path").alias("path"))
    joined_df = deduplicated_df.select("path", F.explode("nodes").alias("node")).join(
        sketches_df, "node"
    )
    return (
        joined_df.repartition("path")
        .sortWithinPartitions("path")
        .mapInArrow(compare_pairs, "a BIGINT, b BIGINT")
    )
