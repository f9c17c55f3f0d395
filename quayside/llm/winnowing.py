"""Winnowing: select the n-gram with the minimum hash in each sliding window as its anchor (fingerprint).

The anchor depends only on the window's contents, so identical windows have the same anchor regardless of position,
and adjacent windows usually share one. See Schleimer, Wilkerson and Aiken (2003).
"""

from typing import NamedTuple

import numpy as np

from quayside.llm.arrays import changes
from quayside.llm.units import ngram_hashes

_BLOCK_SIZE = 1 << 15
_MAX_MERGED_WINDOWS = 1024
_POSITION_MASK = np.uint64((1 << 24) - 1)


class Runs(NamedTuple):
    """Runs of consecutive windows that share an anchor.

    Attributes:
        text: Index of the text in the batch.
        first: Start position of the run's first window within the text.
        windows: Number of windows in the run.
        anchor: Hash of the anchor.
        offset: Start position of the anchor within the first window.
        merged: Whether the run was merged from several runs and so may contain duplicate windows.
    """

    text: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    offset: np.ndarray
    merged: np.ndarray


def winnow(
    symbols: np.ndarray,
    bounds: np.ndarray,
    window_size: int,
    ngram_size: int,
    merge: bool = False,
) -> Runs:
    """Group all windows of the texts delimited by ``bounds`` into runs.

    In periodic text, consecutive runs have the same n-gram as their anchor. Set ``merge`` to combine them.
    """
    num_windows = len(symbols) - window_size + 1
    if num_windows <= 0:
        return Runs(*(np.empty(0, np.int64) for _ in Runs._fields))
    blocks = (
        _block_runs(symbols, start, window_size, ngram_size, merge)
        for start in range(0, num_windows, _BLOCK_SIZE)
    )
    run_starts, anchor_pos, anchors, is_merged = map(np.concatenate, zip(*blocks))
    unique_idx = np.flatnonzero(changes(anchor_pos))
    run_starts = run_starts[unique_idx]
    anchor_pos = anchor_pos[unique_idx]
    anchors = anchors[unique_idx]
    is_merged = np.logical_or.reduceat(is_merged, unique_idx)

    # The texts were winnowed as one concatenated sequence, so drop the windows that cross a text boundary.
    limits = np.maximum(bounds[1:] - window_size + 1, bounds[:-1])
    splits = np.sort(np.concatenate([run_starts, bounds, limits]))
    splits = splits[changes(splits)]
    text_idx = np.searchsorted(bounds, splits[:-1], "right") - 1
    valid_idx = np.flatnonzero(splits[:-1] < limits[text_idx])
    text_idx = text_idx[valid_idx]
    start = splits[valid_idx]
    end = splits[valid_idx + 1]
    run_idx = np.searchsorted(run_starts, start, "right") - 1
    return Runs(
        text_idx,
        start - bounds[text_idx],
        end - start,
        anchors[run_idx].view(np.int64),
        anchor_pos[run_idx] - start,
        is_merged[run_idx],
    )


def _block_runs(
    symbols: np.ndarray, start: int, window_size: int, ngram_size: int, merge: bool
) -> tuple[np.ndarray, ...]:
    """Return run starts, anchor positions, anchor hashes and merged flags for a block that fits in the CPU cache."""
    hashes = ngram_hashes(
        symbols[start : start + _BLOCK_SIZE + window_size - 1], ngram_size
    )
    window_min = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width <= window_size - ngram_size:
        step = min(width, window_size - ngram_size + 1 - width)
        window_min = np.minimum(window_min[:-step], window_min[step:])
        width = width + step
    run_starts = np.flatnonzero(changes(window_min))
    anchor_pos = (window_min[run_starts] & _POSITION_MASK).view(np.int64)
    keep_mask = (
        changes(hashes[anchor_pos], run_starts // _MAX_MERGED_WINDOWS)
        if merge
        else np.ones(len(run_starts), bool)
    )
    return (
        start + run_starts[keep_mask],
        start + anchor_pos[keep_mask],
        hashes[anchor_pos[keep_mask]],
        np.append(~keep_mask[1:], False)[keep_mask],
    )
