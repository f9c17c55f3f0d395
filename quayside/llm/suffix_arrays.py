"""Build suffix arrays by two-stage sorting, along with their longest common prefix (LCP) arrays.

Only *S-type* suffixes, which are smaller than their successor, are sorted by comparison. The remaining *L-type*
suffixes are larger than their successor, so a single scan over the first-byte buckets visits the successor first and
can induce their position from it. See Itoh and Tanaka (1999), and Ko and Aluru (2003).
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from quayside.llm.arrays import sizes_to_bounds, changes, expand_groups

_MAX_KEY_BYTES = 128


def build_suffix_array(
    data: np.ndarray, depth: int, wanted: np.ndarray | None = None
) -> np.ndarray:
    """Return the start positions of the suffixes, sorted by their first ``depth`` bytes.

    ``wanted`` is an optional mask of the suffixes to include. The data is treated as if padded with infinitely many
    zero bytes. The order of suffixes that are equal up to ``depth`` is unspecified.
    """
    wanted = np.append(np.ones(len(data), bool) if wanted is None else wanted, False)
    data = np.append(data, np.uint8(0))
    is_s_type = _s_type_mask(data)

    # An L-type suffix is induced from its successor, so all successors up to the next S-type suffix are also needed.
    positions = np.arange(len(data), dtype=np.int32)
    last_wanted = np.maximum.accumulate(np.where(wanted, positions, -1))
    last_s_type = np.maximum.accumulate(np.where(is_s_type, positions, -1))
    induced_mask = last_wanted > last_s_type
    direct_mask = is_s_type & (wanted | np.roll(induced_mask, 1))

    suffix_array = _induced_sort(
        data, _sort_directly(data, np.flatnonzero(direct_mask), depth), induced_mask
    )
    return suffix_array[wanted[suffix_array]]


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the common prefix length of each suffix and its predecessor in ``suffix_array``, capped at ``depth``."""
    lcp = np.zeros(len(suffix_array), np.int64)
    tied = np.arange(1, len(suffix_array))
    for offset, keys in _key_stages(data, depth):
        mismatches = (
            keys[suffix_array[tied] + offset] != keys[suffix_array[tied - 1] + offset]
        )
        first_mismatch = mismatches.argmax(axis=1)
        has_mismatch = mismatches[np.arange(len(tied)), first_mismatch]
        lcp[tied] += np.where(has_mismatch, first_mismatch, keys.shape[1])
        tied = tied[~has_mismatch]
    return lcp


def _s_type_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes, determined by the next differing byte. The last suffix is always S-type."""
    starts = np.flatnonzero(changes(data))
    return np.repeat(
        np.append(data[starts[:-1]] < data[starts[1:]], True),
        np.diff(starts, append=len(data)),
    )


def _key_stages(data: np.ndarray, depth: int):
    """Yield (key offset, sliding window view) pairs of increasing width until they cover ``depth`` bytes."""
    padded = np.concatenate([data, np.zeros(depth, np.uint8)])
    offset = 0
    width = 8
    while offset < depth:
        yield offset, sliding_window_view(padded, min(width, depth - offset))
        offset = offset + width
        width = min(4 * width, _MAX_KEY_BYTES)


def _sort_directly(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Stage one: sort suffixes by their leading bytes, then repeatedly break ties using the following bytes."""
    order = starts.copy()
    tied = np.arange(len(starts))
    group_ids = np.empty((len(starts), 0), np.uint8)
    for offset, keys in _key_stages(data, depth):
        keys = np.hstack([group_ids, keys[order[tied] + offset]])
        if keys.shape[1] == 8:
            keys = keys.view(">u8").ravel().astype(np.uint64)
            key_order = np.argsort(keys)
        else:
            keys = keys.view(f"S{keys.shape[1]}").ravel()
            key_order = np.argsort(keys, kind="stable")
        order[tied] = order[tied][key_order]
        is_group_start = changes(keys[key_order])
        is_tied = ~(is_group_start & np.roll(is_group_start, -1))
        tied = tied[is_tied]
        group_ids = (
            np.cumsum(is_group_start)[is_tied]
            .astype(">u4")
            .view(np.uint8)
            .reshape(-1, 4)
        )
    return order


def _induced_sort(
    data: np.ndarray, sorted_s_suffixes: np.ndarray, induced_mask: np.ndarray
) -> np.ndarray:
    """Stage two: induce the order of the L-type suffixes, which precede the presorted S-type ones in each bucket."""
    l_counts = np.bincount(data[induced_mask], minlength=256)
    s_counts = np.bincount(data[sorted_s_suffixes], minlength=256)
    bounds = sizes_to_bounds(l_counts + s_counts)
    suffix_array = np.empty(bounds[-1], np.int64)
    heads = bounds[:-1].copy()

    def write_to_buckets(
        suffixes: np.ndarray, counts: np.ndarray, write_positions: np.ndarray
    ) -> None:
        buckets, offsets = expand_groups(counts)
        suffix_array[write_positions[buckets] + offsets] = suffixes

    def induce_from(start: int, end: int) -> None:
        predecessors = suffix_array[start:end] - 1
        predecessors = predecessors[induced_mask[predecessors]]
        counts = np.bincount(data[predecessors], minlength=256)
        write_to_buckets(
            predecessors[np.argsort(data[predecessors], kind="stable")], counts, heads
        )
        heads[:] += counts

    write_to_buckets(sorted_s_suffixes, s_counts, bounds[:-1] + l_counts)
    for bucket in np.flatnonzero(l_counts + s_counts):
        scan_start = bounds[bucket]
        while scan_start < (scan_end := heads[bucket]):
            induce_from(scan_start, scan_end)
            scan_start = scan_end
        induce_from(scan_start, bounds[bucket + 1])
    return suffix_array
