"""Toxicity lexicon that scores words and stems by their log-odds in toxic versus clean documents."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import changes, slice_batches, mix64, run_bounds, expand_groups
from quayside.llm.units import Words, span_hashes
from quayside.workspace import cached

NUM_FOLDS = 4
STEM_BYTES = (4, 5, 6)
MAX_TERMS = 50_000
MAX_TERM_COUNT_PER_DOCUMENT = 3

# A toxic term must reach the minimum log-odds and pass a significance test allowing this many expected false positives.
MIN_LOG_ODDS = 1.5
EXPECTED_FALSE_POSITIVE_TERMS = 100

_CELLS = 2 * NUM_FOLDS
_CONTEXT_BITS = 64


class Tokens(Words):
    """Lowercased alphanumeric tokens for a batch of texts."""

    def __init__(self, texts: pa.Array):
        super().__init__(pc.utf8_lower(texts))

    @staticmethod
    def word_bytes(data: np.ndarray) -> np.ndarray:
        is_word_byte = (
            (data >= 0x80)
            | ((data >= ord("a")) & (data <= ord("z")))
            | ((data >= ord("0")) & (data <= ord("9")))
        )
        # UTF-8 lead bytes: C2 for Latin-1 symbols, E2 for general punctuation, arrows and other symbols.
        for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
            is_word_byte[
                np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)
            ] = False
        return is_word_byte

    def terms(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (token indices, term hashes) for whole words, then for their stems to cover unseen inflections."""
        yield np.arange(len(self.starts)), self.symbols()
        for length in STEM_BYTES:
            token_indices = np.flatnonzero(self.ends - self.starts >= length)
            yield token_indices, ~span_hashes(
                self.bytes.data,
                self.starts[token_indices],
                np.full(len(token_indices), length),
            )


class Lexicon(NamedTuple):
    """Sorted hashes of toxic terms, their log-odds, and the default log-odds for out-of-vocabulary tokens."""

    terms: np.ndarray
    log_odds: np.ndarray
    other: float

    def token_scores(self, tokens: Tokens) -> np.ndarray:
        """Return the maximum log-odds across each token's terms."""
        scores = np.full(len(tokens.starts), self.other)
        prefix_filter = np.zeros(1 << 18, bool)
        prefix_filter[self.terms >> 46] = True
        for token_indices, terms in tokens.terms():
            candidates = np.flatnonzero(prefix_filter[(terms >> 46).view(np.int64)])
            positions = np.minimum(
                np.searchsorted(self.terms, terms[candidates]), len(self.terms) - 1
            )
            is_match = self.terms[positions] == terms[candidates]
            np.maximum.at(
                scores,
                token_indices[candidates[is_match]],
                self.log_odds[positions[is_match]],
            )
        return scores


def fit_lexicons(
    examples: DataFrame, max_terms: int = MAX_TERMS
) -> tuple[Lexicon, list[Lexicon]]:
    """Fit a lexicon on all examples (``text``, ``toxic``, ``fold``), plus an out-of-fold lexicon for each fold.

    Terms are counted by fold and label in Spark. Only the ``max_terms`` terms most associated with the toxic label
    are collected to the driver.
    """
    partial_counts = examples.mapInArrow(
        _count_terms, "term BIGINT, cell BIGINT, uses BIGINT, contexts BIGINT"
    )

    def aggregate_by_cell(agg_func, column: str):
        cell_values = (
            F.when(F.col("cell") == cell, F.col(column)).otherwise(0)
            for cell in range(_CELLS)
        )
        return F.array(*map(agg_func, cell_values)).alias(column)

    with cached(
        partial_counts.groupBy("term").agg(
            aggregate_by_cell(F.sum, "uses"), aggregate_by_cell(F.bit_or, "contexts")
        )
    ) as term_stats:
        vocab_size, *totals = term_stats.agg(
            F.count("*"), *(F.sum(F.col("uses")[cell]) for cell in range(_CELLS))
        ).first()
        totals = np.array([total or 0 for total in totals], float).reshape(NUM_FOLDS, 2)
        clean_count, toxic_count = (
            sum(F.col("uses")[cell] for cell in range(label, _CELLS, 2))
            for label in (0, 1)
        )
        association = (
            toxic_count - (clean_count + toxic_count) * _toxic_prior(totals.sum(0))
        ) / F.sqrt(clean_count + toxic_count)
        top_terms = (
            term_stats.filter((toxic_count > 2) & (association > 0))
            .orderBy(association.desc(), "term")
            .limit(max_terms)
            .toArrow()
        )

    hashes = top_terms["term"].to_numpy().view(np.uint64)
    term_counts, context_bitmaps = (
        pc.list_flatten(top_terms[name]).to_numpy().reshape(-1, NUM_FOLDS, 2)
        for name in ("uses", "contexts")
    )

    def fit_on_folds(folds: np.ndarray) -> Lexicon:
        merged_bitmaps = np.bitwise_or.reduce(
            context_bitmaps[:, folds].view(np.uint64), axis=1
        )
        capped_counts = np.minimum(
            term_counts[:, folds].sum(1), _estimate_max_contexts(merged_bitmaps)
        )
        return _build_lexicon(hashes, capped_counts, totals[folds].sum(0), vocab_size)

    return fit_on_folds(np.arange(NUM_FOLDS)), [
        fit_on_folds(np.arange(NUM_FOLDS) != fold) for fold in range(NUM_FOLDS)
    ]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a count (capped per document) and a bitmap of preceding words for each term and (fold, label) cell."""
    for batch in slice_batches(batches, "text"):
        tokens = Tokens(batch["text"])
        cells = 2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy(
            zero_copy_only=False
        )
        doc_indices, positions = expand_groups(np.diff(tokens.bounds))
        token_indices, terms = map(np.concatenate, zip(*tokens.terms()))
        previous_words = np.where(
            positions > 0, np.roll(terms[: len(positions)], 1), np.uint64(0)
        )
        doc_indices = doc_indices[token_indices]
        context_bits = (
            np.uint64(1) << (mix64(previous_words) % _CONTEXT_BITS)[token_indices]
        )

        order = np.argsort(terms + cells[doc_indices].astype(np.uint64), kind="stable")
        terms = terms[order]
        doc_indices = doc_indices[order]
        context_bits = context_bits[order]
        _, occurrence_indices = expand_groups(np.diff(run_bounds(terms, doc_indices)))
        group_starts = np.flatnonzero(changes(terms, cells[doc_indices]))
        yield pa.record_batch(
            {
                "term": terms[group_starts].view(np.int64),
                "cell": cells[doc_indices[group_starts]],
                "uses": np.add.reduceat(
                    occurrence_indices < MAX_TERM_COUNT_PER_DOCUMENT,
                    group_starts,
                    dtype=np.int64,
                ),
                "contexts": np.bitwise_or.reduceat(context_bits, group_starts).view(
                    np.int64
                ),
            }
        )


def _estimate_max_contexts(bitmaps: np.ndarray) -> np.ndarray:
    """Estimate an upper bound on distinct contexts by linear counting, or infinity for a nearly saturated bitmap.

    Term counts are capped at this bound, so words in a heavily duplicated passage are counted roughly once.
    """
    fill_ratio = np.bitwise_count(bitmaps) / _CONTEXT_BITS
    return np.where(
        fill_ratio < 0.75,
        -1.25 * _CONTEXT_BITS * np.log1p(-np.minimum(fill_ratio, 0.75)),
        np.inf,
    )


def _toxic_prior(class_totals: np.ndarray) -> float:
    return float((class_totals[1] + 1) / (class_totals.sum() + 2))


def _build_lexicon(
    hashes: np.ndarray, counts: np.ndarray, class_totals: np.ndarray, vocab_size: int
) -> Lexicon:
    """Build a lexicon from the terms whose (clean, toxic) counts are significantly associated with the toxic label.

    The Dirichlet prior adds one pseudocount per term, split between the classes in proportion to their sizes, so
    an unseen term has even odds. Unselected terms are pooled, which gives them slightly negative log-odds.
    """
    priors = np.array([1 - _toxic_prior(class_totals), _toxic_prior(class_totals)])
    smoothed_rates = (counts + priors) / priors
    log_odds = np.log(smoothed_rates[:, 1] / smoothed_rates[:, 0])
    expected_counts = np.maximum(counts.sum(1, keepdims=True), 1) * priors
    log_likelihood_ratio = (
        counts * np.log(np.maximum(counts, 1e-9) / expected_counts)
    ).sum(1)
    selected = np.flatnonzero(
        (log_odds >= MIN_LOG_ODDS)
        & (log_likelihood_ratio > np.log1p(vocab_size / EXPECTED_FALSE_POSITIVE_TERMS))
    )
    selected = selected[np.argsort(hashes[selected])]
    oov_rates = (class_totals + 1 - counts[selected].sum(0)) / (class_totals + 1)
    return Lexicon(
        hashes[selected],
        log_odds[selected],
        min(float(np.log(oov_rates[1] / oov_rates[0])), -1e-6),
    )
