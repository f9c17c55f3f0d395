"""Select packing patterns for a length histogram using non-negative least squares (NNLS).

A pattern is a tuple of item lengths packed into one sequence. The cost depends only on the sequence length, not on the
number of documents. See Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021).
"""

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import product

import numpy as np

MAX_PATTERN_LENGTHS = 2048

_PRICING_ROUNDS = 30
_DESCENT_STEPS = 100

Pattern = tuple[int, ...]


def plan_patterns(histogram: np.ndarray) -> list[tuple[Pattern, int]]:
    """Return (pattern, repeat count) pairs that pack every item exactly once.

    ``histogram[n]`` is the number of items of length n, and the last index is the sequence length. Candidate plans
    round the fitted repeat counts down, optionally subtract one more to give residual packing more flexibility, and
    pack the residual items with one of two heuristics. The plan with the fewest sequences is returned.
    """
    patterns = enumerate_full_patterns(histogram)
    repeats = np.floor(fit_repeats(patterns, histogram)).astype(np.int64)
    plans = []
    for decrement, fill_strategy in product(
        (0, 1), (_fill_best_fit, _fill_longest_first)
    ):
        remaining = histogram.copy()
        plans.append(
            [
                *_pack_repeats(remaining, patterns, repeats - decrement),
                *_pack_residuals(remaining, fill_strategy),
            ]
        )
    return min(plans, key=lambda plan: sum(count for _, count in plan))


def enumerate_full_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all exact-fit patterns of up to three items, using the most frequent lengths, as zero-padded rows."""
    capacity = len(histogram) - 1
    is_eligible = np.zeros(capacity + 1, bool)
    is_eligible[np.argsort(-histogram, kind="stable")[:MAX_PATTERN_LENGTHS]] = True
    is_eligible &= histogram > 0
    is_eligible[0] = True
    lengths = np.flatnonzero(is_eligible)
    patterns = [np.empty((0, 3), np.int64)]
    for first in lengths[3 * lengths >= capacity]:
        second = lengths[
            (lengths <= min(first, capacity - first))
            & (2 * lengths >= capacity - first)
        ]
        second = second[is_eligible[capacity - first - second]]
        patterns.append(
            np.column_stack(
                [np.full(len(second), first), second, capacity - first - second]
            )
        )
    return np.concatenate(patterns)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit non-negative repeat counts that minimize the length-weighted squared error against the histogram.

    The solution is sparse, so the problem is solved on a working set. Each round adds the patterns that would reduce
    the error fastest.
    """
    weights = np.linspace(0.0, 1.0, len(histogram)) ** 2
    repeats = np.zeros(len(patterns))
    for _ in range(_PRICING_ROUNDS):
        support = np.flatnonzero(repeats)
        gains = _pattern_gains(
            patterns,
            weights
            * (
                histogram
                - _count_items_by_length(
                    patterns[support], repeats[support], len(histogram)
                )
            ),
        )
        max_gains = np.zeros(len(histogram))
        for lengths in patterns.T:
            np.maximum.at(max_gains, lengths, gains)
        max_gains[0] = np.inf
        has_max_gain = np.logical_or.reduce(
            [gains >= max_gains[lengths] for lengths in patterns.T]
        )
        working_set = np.flatnonzero((repeats > 0) | (has_max_gain & (gains > 1e-6)))
        repeats[working_set] = _projected_gradient_descent(
            patterns[working_set], repeats[working_set], histogram, weights
        )
    return repeats.round(3)


def _projected_gradient_descent(
    patterns: np.ndarray,
    repeats: np.ndarray,
    histogram: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Run projected gradient descent with momentum. Each pattern's step size is the inverse of its Hessian row sum."""
    step_sizes = 1 / _pattern_gains(
        patterns,
        weights
        * _count_items_by_length(patterns, np.ones(len(patterns)), len(histogram)),
    )
    lookahead = repeats
    for iteration in range(_DESCENT_STEPS):
        gains = _pattern_gains(
            patterns,
            weights
            * (histogram - _count_items_by_length(patterns, lookahead, len(histogram))),
        )
        previous_repeats = repeats
        repeats = np.maximum(lookahead + step_sizes * gains, 0.0)
        lookahead = repeats + iteration / (iteration + 3) * (repeats - previous_repeats)
    return repeats


def _count_items_by_length(
    patterns: np.ndarray, repeats: np.ndarray, num_bins: int
) -> np.ndarray:
    return np.bincount(patterns.ravel(), np.repeat(repeats, 3), num_bins)


def _pattern_gains(patterns: np.ndarray, gain_by_length: np.ndarray) -> np.ndarray:
    return (
        gain_by_length[patterns[:, 0]]
        + gain_by_length[patterns[:, 1]]
        + gain_by_length[patterns[:, 2]]
    )


def _consume_pattern(remaining: np.ndarray, pattern: Pattern, max_repeats: int) -> int:
    """Subtract the pattern from ``remaining`` in place, up to ``max_repeats`` times, and return the repeat count."""
    required_counts = Counter(pattern)
    repeats = min(
        max_repeats,
        *(int(remaining[length]) // count for length, count in required_counts.items()),
    )
    for length, count in required_counts.items():
        remaining[length] -= repeats * count
    return repeats


def _pack_repeats(
    remaining: np.ndarray, patterns: np.ndarray, repeats: np.ndarray
) -> Iterator[tuple[Pattern, int]]:
    """Apply each pattern up to its repeat count, most frequent first, while enough items remain."""
    for index in sorted(np.flatnonzero(repeats > 0), key=lambda index: -repeats[index]):
        pattern = tuple(int(length) for length in patterns[index] if length)
        if applied_repeats := _consume_pattern(remaining, pattern, int(repeats[index])):
            yield pattern, applied_repeats


def _pack_residuals(
    remaining: np.ndarray, fill_strategy: Callable[[np.ndarray, int], list[int]]
) -> Iterator[tuple[Pattern, int]]:
    """Pack the items left after rounding. Each pattern starts with the longest, and ``fill_strategy`` adds the rest."""
    while remaining.any():
        longest = int(np.flatnonzero(remaining)[-1])
        available = remaining.copy()
        available[longest] -= 1
        pattern = (longest, *fill_strategy(available, len(remaining) - 1 - longest))
        yield pattern, _consume_pattern(remaining, pattern, int(remaining[longest]))


def _fill_longest_first(histogram: np.ndarray, room: int) -> list[int]:
    """Greedily fill up to ``room`` tokens by repeatedly selecting the longest item that fits."""
    selected, length = [], room + 1
    while len(candidate_lengths := np.flatnonzero(histogram[: min(length, room + 1)])):
        length = int(candidate_lengths[-1])
        count = min(int(histogram[length]), room // length)
        selected = selected + [length] * count
        room = room - length * count
    return selected


def _fill_best_fit(histogram: np.ndarray, room: int) -> list[int]:
    """Solve subset sum for the item lengths that best fill ``room`` tokens, and return them longest first.

    Shorter items are used only when longer ones cannot achieve the same fit.
    """
    reachable_sums = 1
    capacity_mask = (2 << room) - 1
    history = []
    for length in np.flatnonzero(histogram[: room + 1])[::-1].tolist():
        for _ in range(min(int(histogram[length]), room // length)):
            history.append((length, reachable_sums))
            reachable_sums |= (reachable_sums << length) & capacity_mask
        if reachable_sums >> room:
            break
    target_sum = reachable_sums.bit_length() - 1
    selected = []
    for length, previous_sums in reversed(history):
        if not previous_sums >> target_sum & 1:
            selected.append(length)
            target_sum -= length
    return selected[::-1]
