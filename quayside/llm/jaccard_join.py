"""Jaccard similarity self-join on word shingles, used to group documents into near-duplicate classes.

Identical texts are aggregated into one shingle set with a count. Chosen Path search clusters the candidate sets, and
exact similarity is then computed from the texts within each cluster. Large clusters are split into tiles for this
step. Each tile emits link counts and a spanning forest, so every stage has at most one row per set per tile,
regardless of how many pairs match.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import (
    changes,
    lowest_connected,
    run_bounds,
    expand_groups,
    slice_batches_by_key,
)
from quayside.llm.chosen_path import ChosenPathConfig, find_candidate_edges
from quayside.llm.frames import (
    MAX_ID,
    doc_id,
    unique_column_name,
    repartition_if_small,
    text,
    with_lookup_columns,
)
from quayside.llm.scratch import SMALL_BATCH_BYTES, Scratch
from quayside.llm.shingles import shingle_hashes, iter_sketches, to_binary
from quayside.operators.components import connected_components
from quayside.operators.joins import skew_aware_join, prefilter_by_keys

BLOCK_TEXTS = 512
BLOCK_BYTES = 2 << 20

_MATRIX_CELLS = 4 << 20
_TILE_KEYS = ["cluster", "low", "high"]


def link_near_duplicates(
    documents: DataFrame,
    shingle_size: int = 5,
    config: ChosenPathConfig = ChosenPathConfig(),
    texts_per_block: int = BLOCK_TEXTS,
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``n_links`` for each input row (``doc_id``, ``text``).

    Two rows are linked if the Jaccard similarity of their shingle sets is at least ``config.threshold``. A class is a
    connected component of the link graph, identified by its minimum ``doc_id``. Words are split on whitespace and
    are not normalized. A text shorter than ``shingle_size`` words forms a single shingle. Texts without words have no
    links, and duplicate rows are linked to each other. There are no false positives. Other columns are ignored.
    """
    with Scratch(
        documents.sparkSession, "near-duplicates", SMALL_BATCH_BYTES
    ) as scratch:
        linked_texts = _find_linked_texts(
            documents, shingle_size, config, texts_per_block, scratch
        )

    def build_link_columns(match: Column) -> dict[str, Column]:
        class_id = F.coalesce(match["class_id"], doc_id())
        return {
            "class_id": F.nullif(class_id, F.lit(MAX_ID)),
            "n_links": F.coalesce(match["n_links"], F.lit(0)),
        }

    doc_digests = documents.select("doc_id", _text_digest().alias("digest"))
    return with_lookup_columns(
        doc_digests, linked_texts, {"digest": F.col("digest")}, build_link_columns
    ).drop("digest")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_size: int = 5,
    config: ChosenPathConfig = ChosenPathConfig(),
    texts_per_block: int = BLOCK_TEXTS,
) -> DataFrame:
    """Keep one row with the minimum ``doc_id`` per ``link_near_duplicates`` class, preserving all columns.

    Rows to drop are identified from ids and digests only. The full rows then go through a single anti join on that
    composite key, which avoids skew from large groups of identical texts. If the retained row is itself duplicated,
    all of its copies are dropped and one is added back.
    """
    key_col = unique_column_name(documents, "key")
    keyed_docs = documents.withColumn(
        key_col, F.struct(doc_id().alias("id"), _text_digest().alias("digest"))
    )
    with Scratch(
        documents.sparkSession, "near-duplicates", SMALL_BATCH_BYTES
    ) as scratch:
        linked_texts = _find_linked_texts(
            documents, shingle_size, config, texts_per_block, scratch
        )
        members = skew_aware_join(
            keyed_docs.select(f"{key_col}.*"), linked_texts, ["digest"], "inner"
        )
        is_retained = F.expr("leads AND id = class_id AS stays")
        members = scratch.step(
            members.groupBy(
                F.struct("id", "digest").alias(key_col), is_retained
            ).count()
        )
        keys_to_drop = scratch.result(
            members.filter("NOT stays OR count > 1").select(key_col)
        )
        keys_to_restore = scratch.result(
            members.filter("stays AND count > 1").select(key_col)
        )

    deduplicated = keyed_docs.join(keys_to_drop, key_col, "left_anti")
    if not keys_to_restore.isEmpty():
        deduplicated = deduplicated.unionByName(
            keyed_docs.join(keys_to_restore, key_col, "left_semi").dropDuplicates(
                [key_col]
            )
        )
    return deduplicated.drop(key_col)


def _text_digest() -> Column:
    return F.unhex(F.md5(text()))


def _find_linked_texts(
    documents: DataFrame,
    shingle_size: int,
    config: ChosenPathConfig,
    texts_per_block: int,
    scratch: Scratch,
) -> DataFrame:
    """Return ``digest``, ``class_id``, ``n_links`` and ``leads`` (class representative flag) for each linked text."""
    hashed_docs = documents.select(
        doc_id().alias("first_id"), _text_digest().alias("digest"), text().alias("text")
    )
    sketches = scratch.step(
        _sketch_distinct_texts(repartition_if_small(hashed_docs), shingle_size)
    )
    clusters = scratch.step(
        connected_components(find_candidate_edges(sketches, config, scratch)).toDF(
            "node", "cluster"
        )
    )
    members = scratch.step(
        _assign_blocks(sketches.drop("sketch").join(clusters, "node"), texts_per_block)
    )

    join_keys = ["first_id", "digest"]
    candidates = (
        prefilter_by_keys(hashed_docs, members, ["first_id"])
        .join(members, join_keys)
        .dropDuplicates(join_keys)
    )
    verified = scratch.step(
        _verify_candidates(candidates, shingle_size, config.threshold)
    )
    components = connected_components(verified.selectExpr("node AS a", "root AS b"))
    link_counts = verified.groupBy("node").agg(F.sum("links").alias("links"))

    linked_texts = scratch.step(
        sketches.join(components, "node", "left")
        .join(link_counts, "node", "left")
        .withColumn("n_links", F.expr("ifnull(links, 0) + copies - 1"))
        .selectExpr(
            "digest", "first_id", "ifnull(component, node) AS component", "n_links"
        )
        .filter("n_links > 0")
    )
    representatives = linked_texts.groupBy("component").agg(
        F.min(F.struct("first_id", "digest")).alias("leader")
    )
    output_exprs = (
        "digest",
        "leader.first_id AS class_id",
        "n_links",
        "digest = leader.digest AS leads",
    )
    return scratch.result(
        skew_aware_join(linked_texts, representatives, ["component"]).selectExpr(
            *output_exprs
        )
    )


def _sketch_distinct_texts(hashed_docs: DataFrame, shingle_size: int) -> DataFrame:
    """Return ``node``, ``digest``, ``sketch``, ``size``, ``first_id`` and ``copies`` per distinct non-blank text."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_indices, sketches in iter_sketches(batch["text"], shingle_size):
                yield batch.drop_columns("text").take(row_indices).append_column(
                    "sketch", to_binary(sketches)
                )

    return (
        hashed_docs.withColumn("size", F.octet_length("text"))
        .mapInArrow(
            sketch_batches, "first_id BIGINT, digest BINARY, size INT, sketch BINARY"
        )
        .groupBy("digest", "sketch", "size")
        .agg(F.min("first_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )


def _assign_blocks(members: DataFrame, texts_per_block: int) -> DataFrame:
    """Add ``blocks`` (the cluster's block count) and ``block`` (the member's hash-assigned block)."""
    required_blocks = F.ceil(
        F.greatest(F.count("*") / texts_per_block, F.sum("size") / BLOCK_BYTES)
    )
    block_counts = members.groupBy("cluster").agg(
        F.least(required_blocks, F.count("*")).alias("blocks")
    )
    return skew_aware_join(members, block_counts, ["cluster"]).withColumn(
        "block", F.pmod(F.xxhash64("digest"), F.col("blocks"))
    )


def _verify_candidates(
    candidates: DataFrame, shingle_size: int, threshold: float
) -> DataFrame:
    """Return the ``links`` count (including duplicates) and component ``root`` of each linked ``node``, per tile."""

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_key(batches, _TILE_KEYS, "text"):
            nodes, copies, blocks = (
                batch[name].to_numpy() for name in ("node", "copies", "block")
            )
            is_diagonal = batch["low"].to_numpy() == batch["high"].to_numpy()
            shingles, bounds = shingle_hashes(batch["text"], shingle_size)
            tile_bounds = run_bounds(*(batch[key].to_numpy() for key in _TILE_KEYS))
            pairs = []
            for start, end in zip(tile_bounds[:-1], tile_bounds[1:]):
                is_similar = _find_similar_pairs(
                    shingles[bounds[start] : bounds[end]],
                    np.diff(bounds[start : end + 1]),
                    threshold,
                )
                pairs.append(start + np.array(np.nonzero(np.triu(is_similar, 1))))
            src, dst = np.hstack(pairs)
            belongs_to_tile = is_diagonal[src] | (blocks[src] != blocks[dst])
            src = src[belongs_to_tile]
            dst = dst[belongs_to_tile]
            link_counts = np.bincount(
                np.append(src, dst), copies[np.append(dst, src)], len(nodes)
            ).astype(np.int64)
            columns = {
                "node": nodes,
                "root": nodes[lowest_connected(len(nodes), src, dst)],
                "links": link_counts,
            }
            yield pa.record_batch(columns).filter(link_counts > 0)

    tiles = candidates.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    ).selectExpr(
        "cluster",
        "least(block, other) AS low",
        "greatest(block, other) AS high",
        "block",
        "node",
        "copies",
        "text",
    )
    sorted_tiles = tiles.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS)
    return sorted_tiles.mapInArrow(
        verify_tiles, "node BIGINT, root BIGINT, links BIGINT"
    )


def _find_similar_pairs(
    shingles: np.ndarray, shingle_counts: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a boolean matrix marking the text pairs whose Jaccard similarity is at least ``threshold``.

    Intersection sizes are computed as ``M @ M.T``, where ``M`` is the incidence matrix of texts by shared shingles.
    """
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    rows = expand_groups(shingle_counts)[0][order]
    is_distinct = changes(shingles, rows)
    shingles = shingles[is_distinct]
    rows = rows[is_distinct]
    set_sizes = np.bincount(rows, minlength=len(shingle_counts))
    is_run_start = changes(shingles)
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    rows = rows[is_shared]
    columns = np.cumsum(is_run_start[is_shared]) - 1

    intersections = np.zeros((len(shingle_counts), len(shingle_counts)))
    chunk_width = max(_MATRIX_CELLS // len(shingle_counts), 1)
    chunk_bounds = run_bounds(columns // chunk_width)
    for chunk in map(slice, chunk_bounds[:-1], chunk_bounds[1:]):
        chunk_columns = columns[chunk] % chunk_width
        incidence = np.zeros((len(shingle_counts), chunk_columns[-1] + 1), np.float32)
        incidence[rows[chunk], chunk_columns] = 1
        intersections += incidence @ incidence.T
    return intersections / (set_sizes[:, None] + set_sizes - intersections) >= threshold
