"""Pack tokenized documents into fixed-length sequences using patterns fitted to their length histogram."""

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import sizes_to_bounds, slice_batches, expand_groups
from quayside.llm.frames import repartition_if_small, text
from quayside.llm.patterns import Pattern, plan_patterns
from quayside.llm.prefix_sums import with_prefix_sum
from quayside.llm.scratch import Scratch
from quayside.llm.tokenizing import Encoder
from quayside.operators.frames import create_small_dataframe

_BATCH_BYTES = 32 << 20
_PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]
_SLOT_SCHEMA = "length BIGINT, first_item BIGINT, items BIGINT, per_sequence BIGINT, first_sequence BIGINT, offset BIGINT"


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    sequence_length: int = 2048,
    eos_token_id: int = 0,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize documents (``doc_id``, ``text``) and assign their pieces to sequences of ``sequence_length`` tokens.

    Each document is encoded with ``tokenizer`` (see ``read_tokenizer``) and terminated with ``eos_token_id``. Only
    documents longer than a sequence are split: the first piece holds the remainder and the rest are full length. An
    empty text produces one token, and duplicate rows are packed separately. Other columns are ignored.

    Returns one row per piece with ``doc_id``, ``piece`` (zero-based), ``start`` (offset in the document), ``length``,
    ``ids_crc32`` (checksum of the token ids as little-endian uint32), ``sequence_id``, ``offset`` (contiguous from 0)
    and, if ``with_ids`` is set, ``ids``. Only the length histogram is collected to the driver. The n-th piece of each
    length is then assigned to the n-th slot of that length.
    """
    spark = documents.sparkSession
    with Scratch(spark, "packed") as scratch:
        pieces = _tokenize_into_pieces(
            documents, tokenizer, sequence_length, eos_token_id, with_ids
        )
        pieces = scratch.step(pieces.withColumn("row", F.monotonically_increasing_id()))
        histogram = np.zeros(sequence_length + 1, np.int64)
        for length, count in pieces.groupBy("length").count().collect():
            histogram[length] = count
        # Safe to broadcast: with only a few patterns per length, the sequence length bounds the table size.
        slots = F.broadcast(
            create_small_dataframe(
                spark, _iter_slots(plan_patterns(histogram)), _SLOT_SCHEMA
            )
        )

        order_cols = ["ids_crc32", "doc_id", "piece", "row"]
        indexed_pieces = with_prefix_sum(
            pieces.drop("ids"), ["length"], order_cols, F.lit(1), "item", scratch
        )
        assignments = (
            indexed_pieces.join(slots, "length")
            .withColumn("slot", F.col("item") - F.col("first_item"))
            .filter("slot >= 0 AND slot < items")
            .selectExpr(
                "row",
                *_PIECE_COLUMNS,
                "first_sequence + slot div per_sequence AS sequence_id",
                "offset + slot % per_sequence * length AS offset",
            )
        )
        return scratch.result(
            (
                assignments.join(pieces.select("row", "ids"), "row")
                if with_ids
                else assignments
            ).drop("row")
        )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, plus piece ``doc_ids`` and ``lengths`` for attention masks."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "flatten(pieces.ids) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )


def _tokenize_into_pieces(
    documents: DataFrame,
    tokenizer: str,
    sequence_length: int,
    eos_token_id: int,
    with_ids: bool,
) -> DataFrame:
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_batches(batches, "text", _BATCH_BYTES):
            encoder = encoder or Encoder(tokenizer)
            for rows, token_ids, bounds in encoder.encode(batch["text"]):
                yield split_into_pieces(
                    batch["doc_id"][rows],
                    np.insert(token_ids, bounds[1:], eos_token_id).astype("<u4"),
                    np.diff(bounds) + 1,
                )

    def split_into_pieces(
        doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray
    ) -> pa.RecordBatch:
        doc_indices, piece_indices = expand_groups(-(-doc_lengths // sequence_length))
        remainder = (doc_lengths[doc_indices] - 1) % sequence_length + 1
        piece_lengths = np.where(piece_indices == 0, remainder, sequence_length)
        piece_bounds = sizes_to_bounds(piece_lengths)
        columns = {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": remainder + piece_indices * sequence_length - piece_lengths,
            "length": piece_lengths,
            "ids_crc32": pa.array(
                [
                    zlib.crc32(piece)
                    for piece in np.split(token_ids, piece_bounds[1:-1])
                ],
                pa.int64(),
            ),
        }
        if with_ids:
            columns["ids"] = pa.ListArray.from_arrays(
                piece_bounds.astype(np.int32), token_ids.astype(np.int32)
            )
        return pa.record_batch(columns)

    schema = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT"
    input_docs = documents.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text()).alias("text")
    )
    return repartition_if_small(input_docs).mapInArrow(
        tokenize, f"{schema}, ids ARRAY<INT>" if with_ids else schema
    )


def _iter_slots(plan: list[tuple[Pattern, int]]) -> Iterator[dict[str, int]]:
    """Yield the item range, target sequences and token offset for each distinct length in each pattern."""
    assigned_counts, next_sequence_id = Counter(), 0
    for pattern, repeats in plan:
        offset = 0
        for length, count in Counter(pattern).items():
            yield {
                "length": length,
                "first_item": assigned_counts[length],
                "items": count * repeats,
                "per_sequence": count,
                "first_sequence": next_sequence_id,
                "offset": offset,
            }
            assigned_counts[length] += count * repeats
            offset += count * length
        next_sequence_id += repeats
