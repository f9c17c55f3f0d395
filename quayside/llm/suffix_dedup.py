"""Remove every long byte string that occurs more than once in a corpus, using suffix arrays.

A suffix array of the whole corpus would not fit on one machine. However, only suffixes that share their first
``min_bytes`` bytes need comparing, and ``repeats`` co-locates those in one block. Each block gets its own suffix array.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.frames import text, with_derived_columns
from quayside.llm.repeats import (
    RepeatSearchConfig,
    removed_length,
    find_repeated_ranges,
    with_spans,
)
from quayside.llm.scratch import SMALL_BATCH_BYTES, Scratch
from quayside.llm.suffix_arrays import build_lcp_array, build_suffix_array
from quayside.llm.units import Bytes


def remove_repeated_bytes(
    documents: DataFrame,
    min_bytes: int = 400,
    max_pieces: int = 2000,
    only: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes in ``text`` that also occurs elsewhere in the corpus.

    All occurrences are removed, including overlapping ones, those in the same document and those in duplicate rows.
    Matching uses the original input and never crosses document boundaries. ``max_pieces`` limits the block size and
    does not affect the result. ``only`` is an optional predicate on the text of a maximal repeated range; ranges that
    fail it are kept.

    Adds ``n_bytes`` (the input size), ``n_removed``, ``spans`` (the maximal removed ranges, as ``start`` and ``end``
    byte offsets and the lowest ``source`` document id of their substrings) and ``kept`` (the exact remaining bytes).
    ``text`` is replaced by those bytes with partial UTF-8 characters dropped. A null text becomes an empty string.
    """
    config = RepeatSearchConfig(
        Bytes, min_bytes, max(min_bytes // 4, 1), _group_by_prefix, True, max_pieces
    )
    with Scratch(
        documents.sparkSession, "repeated-bytes", SMALL_BATCH_BYTES
    ) as scratch:
        annotated = with_spans(
            documents, find_repeated_ranges(documents, config, scratch), scratch
        )

    def filter_spans(text_bytes: Column) -> dict[str, Column]:
        def should_remove(span: Column) -> Column:
            return only(
                F.substring(
                    text_bytes, span["start"] + 1, span["end"] - span["start"]
                ).cast("string")
            )

        return {"spans": F.filter("spans", should_remove)}

    def remove_spans(text_bytes: Column) -> dict[str, Column]:
        spans = F.col("spans")
        n_bytes = F.length(text_bytes).cast("long")
        starts = F.array_prepend(spans["end"], F.lit(0).cast("long"))
        ends = F.array_append(spans["start"], n_bytes)
        parts = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(text_bytes, start + 1, end - start).cast(
                "string"
            ),
        )
        return {
            "n_bytes": n_bytes,
            "n_removed": removed_length(spans),
            "kept": F.array_join(parts, "").cast("binary"),
            "text": F.array_join(F.transform(parts, _trim_partial_utf8), ""),
        }

    if only is not None:
        annotated = with_derived_columns(annotated, text().cast("binary"), filter_spans)
    return with_derived_columns(annotated, text().cast("binary"), remove_spans)


def _group_by_prefix(
    pieces: Bytes, _offsets: np.ndarray, window: int, _gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes that contain a full window, starting a new class wherever the LCP is less than ``window``."""
    ends = np.repeat(pieces.bounds[1:], np.diff(pieces.bounds))
    suffix_array = build_suffix_array(
        pieces.data, window, wanted=ends - np.arange(len(ends)) >= window
    )
    return suffix_array, np.cumsum(
        build_lcp_array(pieces.data, suffix_array, window) < window
    )


def _trim_partial_utf8(part: Column) -> Column:
    return F.coalesce(
        F.try_validate_utf8(part),
        F.btrim(F.make_valid_utf8(part), F.lit("\N{REPLACEMENT CHARACTER}")),
    )
