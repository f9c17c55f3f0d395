"""Co-locate the identical windows of a corpus in small blocks without shuffling the windows themselves.

Identical windows have the same winnowed anchor, so the texts are joined on their anchors. The *piece* of text covered
by an anchor's run of windows is extracted only if that anchor is shared. Pieces are then deduplicated and counted,
and a matcher compares the distinct pieces of each anchor.

An anchor in boilerplate is a hot key, with too many distinct pieces for one block. Those pieces become the input texts
of another round with longer anchors. The recursion ends at the latest when an anchor spans a whole window, because
all its windows are then identical. No window is dropped, and an anchor hash collision only costs an extra comparison.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.arrays import (
    changes,
    slice_batches,
    iter_row_ranges,
    run_bounds,
    slice_batches_by_key,
)
from quayside.llm.frames import doc_id, repartition_if_small, text, with_lookup_columns
from quayside.llm.scratch import Scratch
from quayside.llm.units import Bytes, Words
from quayside.llm.winnowing import winnow
from quayside.operators.joins import skew_aware_join

MAX_WINDOW = 1 << 14

# An anchor with more runs than this in one text is treated as shared, which only costs extra comparisons.
_MAX_UNSALTED_RUNS = 128

# A text is keyed by its hash and its scope: the id for a document, or the anchor for a piece.
_KEY_COLUMNS = ["scope", "digest"]

Matcher = Callable[[Bytes | Words, np.ndarray, int, int], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Configuration for the repeated-window search.

    Attributes:
        units: ``Bytes`` or ``Words``.
        window: Minimum repeat length, in units.
        gram: Anchor length for the first round.
        match: Takes a block of pieces, their anchor offsets, ``window`` and ``gram``. Returns the start position of
            each window in the block and a class id that two windows share if and only if they are identical.
        within_documents: Whether a window that repeats only within its own document counts as repeated. If so, a
            periodic region is a single piece with many anchors, and all offsets are 0.
        max_pieces: Maximum number of distinct pieces per anchor before a longer anchor is used.
    """

    units: type[Bytes] | type[Words]
    window: int
    gram: int
    match: Matcher
    within_documents: bool
    max_pieces: int

    def __post_init__(self):
        if not 1 <= self.gram <= self.window <= MAX_WINDOW:
            raise ValueError(
                f"need 1 <= anchor length <= repeat length <= {MAX_WINDOW}"
            )


def find_repeated_ranges(
    documents: DataFrame, config: RepeatSearchConfig, scratch: Scratch
) -> DataFrame:
    """Find the document ranges that are covered by repeated windows.

    Returns ``scope`` (the document id), ``digest`` (the text hash), ``start``, ``end`` and ``source`` (the lowest id
    of any document containing those windows). Ranges may overlap.
    """
    texts = repartition_if_small(
        documents.select(doc_id().alias("scope"), text().cast("binary").alias("text"))
    )
    texts = texts.withColumns(
        {
            "digest": F.xxhash64("text"),
            "source": F.col("scope"),
            "copies": F.lit(1).cast("long"),
        }
    )
    return _run_search_round(texts, config, scratch)


def with_spans(documents: DataFrame, ranges: DataFrame, scratch: Scratch) -> DataFrame:
    """Add ``spans``, a sorted array of (start, end, source) per document, merging overlapping or adjacent ranges."""
    window_spec = Window.partitionBy(*_KEY_COLUMNS).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = (
        ranges.withColumn(
            "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True)).cast("int")
        )
        .withColumn("span", F.sum("opens").over(window_spec))
        .groupBy(*_KEY_COLUMNS, "span")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.min("source").alias("source"),
        )
        .groupBy(*_KEY_COLUMNS)
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end", "source"))).alias(
                "spans"
            )
        )
    )
    join_keys = {"scope": doc_id(), "digest": F.xxhash64(text())}
    spans = scratch.result(spans)
    return with_lookup_columns(
        documents,
        spans,
        join_keys,
        lambda row: {"spans": F.ifnull(row["spans"], F.array())},
    )


def removed_length(spans: Column) -> Column:
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def _run_search_round(
    texts: DataFrame, config: RepeatSearchConfig, scratch: Scratch
) -> DataFrame:
    """Run one search round. Each row represents ``copies`` identical texts, first seen in document ``source``."""
    pieces = scratch.step(
        _extract_pieces(texts, scratch.step(_find_shared_runs(texts, config)), config)
    )
    distinct = pieces.groupBy("anchor", "offset", "text").agg(
        F.min("source").alias("source"), F.sum("copies").alias("copies")
    )
    distinct = scratch.step(
        distinct.withColumnRenamed("anchor", "scope").withColumn(
            "digest", F.xxhash64("text")
        )
    )
    hot_keys = scratch.step(
        distinct.groupBy("scope")
        .count()
        .filter(F.col("count") > config.max_pieces)
        .drop("count")
    )

    if config.gram == config.window or hot_keys.isEmpty():
        ranges = _match_pieces(distinct, config)
    else:
        next_config = replace(
            config, gram=config.window - (config.window - config.gram) // 8
        )
        ranges = _run_search_round(
            scratch.step(skew_aware_join(distinct, hot_keys, ["scope"], "left_semi")),
            next_config,
            scratch,
        )
        ranges = ranges.unionByName(
            _match_pieces(
                skew_aware_join(distinct, hot_keys, ["scope"], "left_anti"), config
            )
        )

    ranges = ranges.withColumnsRenamed({"scope": "anchor", "digest": "piece"})
    return (
        pieces.select(*_KEY_COLUMNS, "first", "anchor", "piece")
        .join(ranges, ["anchor", "piece"])
        .selectExpr(
            *_KEY_COLUMNS, "first + start AS start", "first + `end` AS `end`", "source"
        )
    )


def _find_shared_runs(texts: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    """Return, for each text, the ``runs`` of windows that share their anchor with other windows.

    Anchor counts are pre-aggregated per batch, and a single run carries the count to the anchor's partition. If the
    batch alone shows that the anchor is shared, its other runs get a ``salt`` that spreads them across partitions,
    so a hot anchor does not cause skew.
    """

    def count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", 16 << 20):
            run_chunks = (
                _pack_runs(batch, rows, config)
                for rows in iter_row_ranges(batch["text"])
            )
            rows, anchor, run, weight = map(np.concatenate, zip(*run_chunks))
            order = np.argsort(anchor, kind="stable")
            rows, anchor, run, weight = (
                rows[order],
                anchor[order],
                run[order],
                weight[order],
            )
            is_first = changes(anchor)
            is_counted = config.within_documents | changes(anchor, rows)
            group_ids = np.cumsum(is_first) - 1
            totals = np.add.reduceat(weight * is_counted, np.flatnonzero(is_first))[
                group_ids
            ]
            is_shared = (totals > 1) | (
                np.bincount(group_ids)[group_ids] > _MAX_UNSALTED_RUNS
            )
            counts = pa.array(totals * is_first, mask=is_shared & ~is_first)
            keys = {name: batch[name].take(rows) for name in _KEY_COLUMNS}
            # Restore text order so that the keys compress well in the shuffle.
            yield pa.record_batch(
                keys | {"anchor": anchor, "run": run, "count": counts}
            ).take(np.argsort(order))

    schema = "scope BIGINT, digest BIGINT, anchor BIGINT, run BIGINT, count BIGINT"
    return (
        texts.select(*_KEY_COLUMNS, "text", "copies")
        .mapInArrow(count_anchors, schema)
        .withColumn(
            "salt",
            F.when(F.isnull("count"), F.xxhash64(*_KEY_COLUMNS, "run")).otherwise(0),
        )
        .withColumn("total", F.sum("count").over(Window.partitionBy("anchor", "salt")))
        .filter("count IS NULL OR total > 1")
        .groupBy(*_KEY_COLUMNS)
        .agg(F.sort_array(F.collect_set(F.struct("run", "anchor"))).alias("runs"))
    )


def _pack_runs(
    batch: pa.RecordBatch, rows: slice, config: RepeatSearchConfig
) -> tuple[np.ndarray, ...]:
    """Return each run's row index, anchor, bit-packed (first window, window count, offset) and weight."""
    units = config.units(batch["text"][rows])
    runs = winnow(
        units.symbols(),
        units.bounds,
        config.window,
        config.gram,
        merge=config.within_documents,
    )
    packed = (
        runs.first << 32
        | runs.windows << 16
        | (0 if config.within_documents else runs.offset)
    )
    row_indices = rows.start + runs.text
    return (
        row_indices,
        runs.anchor,
        packed,
        batch["copies"].to_numpy()[row_indices] + runs.merged,
    )


def _extract_pieces(
    texts: DataFrame, shared_runs: DataFrame, config: RepeatSearchConfig
) -> DataFrame:
    """Return one row per shared run, with the ``text`` its windows cover and the hash of that text as ``piece``."""

    def slice_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        overlap_factor = -(-2 * config.window // (config.window - config.gram + 2))
        for batch in slice_batches(batches, "text", (4 << 20) // overlap_factor):
            units = config.units(batch["text"])
            runs = batch["runs"].flatten()
            rows = np.repeat(
                np.arange(len(batch)), pc.list_value_length(batch["runs"]).to_numpy()
            )
            packed = runs.field("run").to_numpy()
            first_window = packed >> 32
            n_windows = packed >> 16 & 0xFFFF
            offset = packed & 0xFFFF
            starts = units.bounds[rows] + first_window
            pieces = units.slices(starts, starts + n_windows + config.window - 1)
            parent_columns = {
                name: batch[name].take(rows)
                for name in (*_KEY_COLUMNS, "source", "copies")
            }
            piece_columns = {
                "first": first_window,
                "anchor": runs.field("anchor"),
                "offset": offset,
                "text": pieces,
            }
            yield pa.record_batch(parent_columns | piece_columns)

    bigint_fields = ", ".join(
        f"{name} BIGINT"
        for name in (*_KEY_COLUMNS, "source", "copies", "first", "anchor", "offset")
    )
    return (
        texts.join(shared_runs, _KEY_COLUMNS)
        .mapInArrow(slice_texts, f"{bigint_fields}, text BINARY")
        .withColumn("piece", F.xxhash64("text"))
    )


def _match_pieces(distinct_pieces: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    """Find the repeated ranges in the distinct pieces. The matcher receives all pieces of an anchor in one block."""

    def match_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in slice_batches_by_key(batches, ["scope"], "text"):
            units = config.units(block["text"])
            starts, classes = config.match(
                units, block["offset"].to_numpy(), config.window, config.gram
            )
            class_by_position = np.full(units.bounds[-1], -1)
            class_by_position[starts] = classes
            starts = np.flatnonzero(class_by_position >= 0)
            rows, classes = (
                np.searchsorted(units.bounds, starts, "right") - 1,
                class_by_position[starts],
            )

            sources = np.full(classes.max() + 1, np.iinfo(np.int64).max)
            np.minimum.at(sources, classes, block["source"].to_numpy()[rows])
            is_repeated = (
                np.bincount(classes, block["copies"].to_numpy()[rows])[classes] > 1
            )
            starts, rows, sources = (
                starts[is_repeated],
                rows[is_repeated],
                sources[classes[is_repeated]],
            )

            bounds = run_bounds(rows, sources, starts - np.arange(len(starts)))
            first, last = bounds[:-1], bounds[1:] - 1
            starts -= units.bounds[rows]
            keys = {name: block[name].take(rows[first]) for name in _KEY_COLUMNS}
            ranges = {
                "start": starts[first],
                "end": starts[last] + config.window,
                "source": sources[first],
            }
            yield pa.record_batch(keys | ranges)

    schema = "scope BIGINT, digest BIGINT, start BIGINT, end BIGINT, source BIGINT"
    return (
        distinct_pieces.repartition("scope")
        .sortWithinPartitions("scope")
        .mapInArrow(match_blocks, schema)
    )
