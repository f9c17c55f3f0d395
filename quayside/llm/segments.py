"""Find all maximal scoring segments in a text's token scores."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from quayside.llm.arrays import iter_row_ranges
from quayside.llm.lexicon import Lexicon, Tokens


class Segment(NamedTuple):
    start: int
    end: int
    score: float


class _Candidate(NamedTuple):
    """A candidate segment with the cumulative scores ``before`` and ``after`` it.

    ``lower`` is the index of the nearest earlier candidate with a smaller ``before``, or -1 if there is none.
    """

    start: int
    end: int
    before: float
    after: float
    lower: int


def find_maximal_segments(
    positions: Sequence[int], scores: Sequence[float], default_score: float
) -> list[Segment]:
    """Run Ruzzo-Tompa on a sequence with positive ``scores`` at ``positions`` and ``default_score`` elsewhere.

    Returns the highest-scoring segment and, recursively, the highest-scoring segments to its left and right. The
    ``lower`` back pointers keep the running time linear in the number of positive scores.
    """
    candidates: list[_Candidate] = []
    positive_sum = 0.0
    for i, (position, score) in enumerate(zip(positions, scores)):
        start = position
        sum_before = positive_sum + (position - i) * default_score
        sum_after = sum_before + score
        positive_sum = positive_sum + score
        lower_index = len(candidates) - 1
        while True:
            while lower_index >= 0 and candidates[lower_index].before >= sum_before:
                lower_index = candidates[lower_index].lower
            if lower_index < 0 or candidates[lower_index].after >= sum_after:
                break
            merged = candidates[lower_index]
            del candidates[lower_index:]
            start = merged.start
            sum_before = merged.before
            lower_index = merged.lower
        candidates.append(
            _Candidate(start, position + 1, sum_before, sum_after, lower_index)
        )
    return [
        Segment(candidate.start, candidate.end, candidate.after - candidate.before)
        for candidate in candidates
    ]


def scan_texts(
    texts: pa.Array, lexicon: Lexicon
) -> Iterator[tuple[int, list[Segment]]]:
    """Yield each text's token count and maximal segments, with offsets in code points."""
    for rows in iter_row_ranges(texts):
        tokens = Tokens(texts[rows])
        scores = lexicon.token_scores(tokens)
        positive_indices = np.flatnonzero(scores > 0)
        for row, hits in enumerate(
            np.split(
                positive_indices, np.searchsorted(positive_indices, tokens.bounds[1:-1])
            )
        ):
            start, end = tokens.bounds[row : row + 2].tolist()
            segments = find_maximal_segments(
                (hits - start).tolist(), scores[hits].tolist(), lexicon.other
            )
            yield end - start, (
                _to_code_point_offsets(tokens, row, segments) if segments else []
            )


def _to_code_point_offsets(
    tokens: Tokens, row: int, segments: list[Segment]
) -> list[Segment]:
    first_token, (byte_start, byte_end) = (
        tokens.bounds[row],
        tokens.bytes.bounds[row : row + 2],
    )
    char_starts = byte_start + np.flatnonzero(
        tokens.bytes.data[byte_start:byte_end] & 0xC0 != 0x80
    )
    starts = np.searchsorted(
        char_starts,
        [tokens.starts[first_token + segment.start] for segment in segments],
    )
    ends = np.searchsorted(
        char_starts,
        [tokens.ends[first_token + segment.end - 1] for segment in segments],
    )
    return [
        Segment(int(start), int(end), segment.score)
        for start, end, segment in zip(starts, ends, segments)
    ]
