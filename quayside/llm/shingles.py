"""Word shingling and MinHash sketches of texts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from quayside.llm.arrays import sizes_to_bounds, mix64, iter_row_ranges, expand_groups
from quayside.llm.units import Words, ngram_hashes

SKETCH_SIZE = 128


def shingle_hashes(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all shingle hashes, including duplicates, and each text's bounds in that array.

    A text with fewer than ``shingle_size`` words produces one shingle, and a text with no words produces none.
    """
    words = Words(texts)
    word_counts = np.diff(words.bounds)
    padded = np.insert(
        words.symbols(), np.repeat(words.bounds[1:], shingle_size - 1), 0
    )
    shingle_counts = np.minimum(
        word_counts, np.maximum(word_counts - shingle_size + 1, 1)
    )
    rows, offsets = expand_groups(shingle_counts)
    return ngram_hashes(padded, shingle_size)[
        words.bounds[rows] + rows * (shingle_size - 1) + offsets
    ], sizes_to_bounds(shingle_counts)


def iter_sketches(
    texts: pa.Array, shingle_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row indices and MinHash sketches, skipping texts with no words.

    Entry ``i`` of a sketch is a 16-bit hash of the minimum shingle under the i-th random permutation. The probability
    that two sketches match in an entry is the Jaccard similarity of their shingle sets.
    """
    multipliers = mix64(np.arange(SKETCH_SIZE, dtype=np.uint64)).astype(
        np.uint32
    ) | np.uint32(1)
    for rows in iter_row_ranges(texts, 1 << 18):
        hashes, bounds = shingle_hashes(texts[rows], shingle_size)
        non_empty = np.flatnonzero(np.diff(bounds))
        if len(non_empty):
            hashes = (hashes >> 32).astype(np.uint32) | np.uint32(1)
            min_hashes = [
                np.minimum.reduceat(hashes * multiplier, bounds[non_empty])
                for multiplier in multipliers
            ]
            yield rows.start + non_empty, (
                mix64(np.column_stack(min_hashes).astype(np.uint64)) >> 48
            ).astype("<u2")


def to_binary(sketches: np.ndarray) -> pa.Array:
    return pa.array([sketch.tobytes() for sketch in sketches], pa.binary())


def from_binary(column: pa.Array) -> np.ndarray:
    return np.frombuffer(
        b"".join(column.to_numpy(zero_copy_only=False)), "<u2"
    ).reshape(-1, SKETCH_SIZE)
