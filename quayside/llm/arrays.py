"""NumPy and Arrow helpers for the work inside a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scrambles unsigned 64-bit values one to one."""
    values = values + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def changes(*columns: np.ndarray) -> np.ndarray:
    """Marks the first row, and every row that differs from the one before it."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows starts, followed by the number of rows."""
    return np.append(np.flatnonzero(changes(*columns)), len(columns[0]))


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Where each of the consecutive groups of these sizes starts, followed by their total."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_groups(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of these sizes, each element's group and its place in the group."""
    groups = np.repeat(np.arange(len(sizes)), sizes)
    return groups, np.arange(len(groups)) - sizes_to_bounds(sizes)[groups]


def lowest_connected(nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each node, the lowest node that the edges (``a``, ``b``) connect it to."""
    lowest = np.arange(nodes)
    while len(a):
        np.minimum.at(lowest, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(above := lowest[lowest], lowest):
            lowest = above
        apart = lowest[a] != lowest[b]
        a, b = lowest[a[apart]], lowest[b[apart]]
    return lowest


def iter_row_ranges(
    values: pa.Array, max_bytes: int = SLICE_BYTES, bounds: np.ndarray | None = None
) -> Iterator[slice]:
    """Cuts a text or binary column into ranges of about ``max_bytes``, at ``bounds`` only if they are given."""
    bounds = np.arange(len(values) + 1) if bounds is None else bounds
    before = sizes_to_bounds(pc.binary_length(values).fill_null(0).to_numpy())[
        bounds[:-1]
    ]
    cuts = bounds[run_bounds(before // max_bytes)].tolist()
    return map(slice, cuts, cuts[1:])


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows in slices that hold about ``max_bytes`` of a column, so that working memory stays small."""
    for batch in batches:
        for rows in iter_row_ranges(batch[column], max_bytes):
            yield batch[rows]


def slice_batches_by_key(
    batches: Iterable[pa.RecordBatch], keys: list[str], column: str
) -> Iterator[pa.RecordBatch]:
    """Like ``in_slices`` for rows sorted by numeric keys, but never separates the rows of one key."""
    pending = None
    for batch in batches:
        if batch.num_rows:
            batch = batch if pending is None else pa.concat_batches([pending, batch])
            bounds = run_bounds(*(batch[key].to_numpy() for key in keys))[:-1]
            pending = batch[bounds[-1] :]
            for rows in iter_row_ranges(batch[column], bounds=bounds):
                yield batch[rows]
    if pending is not None:
        yield pending
