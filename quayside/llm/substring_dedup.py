"""Deduplicate passages across documents with seed-and-extend matching, keeping the first occurrence.

Documents are joined on winnowed anchors, which serve as the seeds (see ``repeats``). Each occurrence of a seed is
extended left and right one word at a time, and the matches of neighbouring seeds are merged into maximal repeats.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import iter_row_ranges, expand_groups
from quayside.llm.frames import text, with_derived_columns
from quayside.llm.repeats import (
    RepeatSearchConfig,
    removed_length,
    find_repeated_ranges,
    with_spans,
)
from quayside.llm.scratch import Scratch
from quayside.llm.units import Words


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = 13,
    seed_words: int = 6,
    max_pieces: int = 2000,
    keep_layout: bool = True,
) -> DataFrame:
    """Remove every sequence of ``min_words`` words in ``text`` that also occurs in a document with a lower ``doc_id``.

    Words are whitespace-delimited and compared by 64-bit hash, without normalization. Matching uses the original input.
    The first occurrence is kept, as are repeats within one document or between rows with the same id.
    ``seed_words`` and ``max_pieces`` affect performance only, not the result.

    Adds ``n_words`` (the input word count), ``n_removed`` and ``spans`` (the maximal repeats, as ``start`` and ``end``
    word offsets and the lowest ``source`` document id). Matched words are removed from ``text`` along with their
    trailing whitespace. If ``keep_layout`` is false, the remaining words are joined with single spaces. A null text
    becomes an empty string.
    """
    config = RepeatSearchConfig(
        Words, min_words, min(seed_words, min_words), _extend_seeds, False, max_pieces
    )
    with Scratch(documents.sparkSession, "repeated-passages") as scratch:
        annotated = with_spans(
            documents,
            find_repeated_ranges(documents, config, scratch).filter("source < scope"),
            scratch,
        )

    @F.arrow_udf("n_words BIGINT, text BINARY")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        cleaned_rows = (
            row
            for rows in iter_row_ranges(texts)
            for row in _remove_spans(texts[rows], spans[rows])
        )
        results = [
            (n_words, cleaned if keep_layout else b" ".join(cleaned.split()))
            for n_words, cleaned in cleaned_rows
        ]
        return pa.array(
            results, pa.struct({"n_words": pa.int64(), "text": pa.binary()})
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        n_removed = removed_length(F.col("spans"))
        return {
            "n_words": result["n_words"],
            "n_removed": n_removed,
            "text": result["text"].cast("string"),
        }

    return with_derived_columns(
        annotated, remove_spans_udf(text(), "spans"), build_output_columns
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> Iterator[tuple[int, bytes]]:
    """Return each text's original word count and the bytes that remain after removing its word spans."""
    words, flat_spans = Words(texts), spans.flatten()
    rows, _ = expand_groups(pc.list_value_length(spans).to_numpy())
    word_starts = np.append(words.starts, len(words.bytes.data))
    text_ends = words.bytes.bounds[1:]
    starts = word_starts[words.bounds[rows] + flat_spans.field("start").to_numpy()]
    lengths = (
        np.minimum(
            word_starts[words.bounds[rows] + flat_spans.field("end").to_numpy()],
            text_ends[rows],
        )
        - starts
    )
    span_indices, offsets = expand_groups(lengths)
    remaining_bytes = np.delete(words.bytes.data, starts[span_indices] + offsets)
    split_points = text_ends - np.cumsum(np.bincount(rows, lengths, len(texts))).astype(
        np.int64
    )
    return zip(
        np.diff(words.bounds).tolist(),
        map(np.ndarray.tobytes, np.split(remaining_bytes, split_points[:-1])),
    )


def _extend_seeds(
    pieces: Words, offsets: np.ndarray, window: int, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Extend all seed occurrences in a block at once, avoiding pairwise comparisons.

    Occurrences stay in the same equivalence class as long as their next words match. Those that share a class after
    both a left extension and a right extension covering the rest of the window match over the whole window.
    """
    words = pieces.symbols()
    seeds = pieces.bounds[:-1] + offsets
    max_extension = window - gram

    def refine_classes(classes: np.ndarray, distance: int) -> np.ndarray:
        next_words = np.unique(
            words.take(seeds + distance, mode="clip"), return_inverse=True
        )[1]
        return _intersect_classes(classes, next_words)

    seed_classes = np.zeros(len(seeds), np.int64)
    for distance in range(gram):
        seed_classes = refine_classes(seed_classes, distance)
    left, right = [seed_classes], [seed_classes]
    for step in range(max_extension):
        left.append(refine_classes(left[-1], -step - 1))
        right.append(refine_classes(right[-1], gram + step))

    starts, classes = [], []
    for n_left in range(max_extension + 1):
        in_bounds = (n_left <= offsets) & (seeds - n_left + window <= pieces.bounds[1:])
        starts.append(seeds[in_bounds] - n_left)
        classes.append(
            n_left * len(seeds)
            + _intersect_classes(
                left[n_left][in_bounds], right[max_extension - n_left][in_bounds]
            )
        )
    return np.concatenate(starts), np.concatenate(classes)


def _intersect_classes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Assign class ids so that two rows share an id if and only if they share a class in both inputs."""
    return np.unique(first << 32 | second, return_inverse=True)[1]
