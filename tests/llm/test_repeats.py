"""Test byte- and word-level deduplication and their underlying data structures against brute-force references."""

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm.substring_dedup import remove_repeated_passages
from quayside.llm.suffix_arrays import build_lcp_array, build_suffix_array
from quayside.llm.suffix_dedup import remove_repeated_bytes
from quayside.llm.units import Bytes, Words
from quayside.llm.winnowing import winnow
from tests.llm import brute_force
from tests.llm.made_up import (
    assert_clashing_columns_kept,
    make_documents_df,
    make_repetitive_corpus,
)

SMALL_ALPHABET_BYTES = st.lists(st.sampled_from([0, 1, 2, 255]), max_size=120).map(
    bytes
)


@settings(deadline=None, database=None, max_examples=300)
@given(SMALL_ALPHABET_BYTES, st.integers(1, 130), st.randoms())
def test_two_stage_sort_orders_selected_suffixes(data, depth, rng):
    mask = np.array([rng.random() < 0.6 for _ in data], bool)
    array = np.frombuffer(data, np.uint8)
    suffix_array = build_suffix_array(array, depth, mask)
    keys = [data[start : start + depth].ljust(depth, b"\0") for start in suffix_array]
    assert sorted(suffix_array) == np.flatnonzero(mask).tolist()
    assert keys == sorted(keys)
    expected_lcp = [len(os.path.commonprefix(pair)) for pair in zip([b"", *keys], keys)]
    assert build_lcp_array(array, suffix_array, depth).tolist() == expected_lcp


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(SMALL_ALPHABET_BYTES, max_size=5),
    st.integers(1, 4),
    st.integers(0, 6),
    st.booleans(),
)
def test_winnow_covers_each_window_once_and_equal_windows_share_anchor(
    texts, gram_size, extra_length, merge
):
    units = Bytes(pa.array(texts, pa.binary()))
    window_size = gram_size + extra_length
    anchors, covered = {}, []
    for text_index, run_start, n_windows, anchor, _, merged in zip(
        *winnow(units.symbols(), units.bounds, window_size, gram_size, merge)
    ):
        run_windows = [
            texts[text_index][start : start + window_size]
            for start in range(run_start, run_start + n_windows)
        ]
        covered += [
            (text_index, start) for start in range(run_start, run_start + n_windows)
        ]
        assert all(
            anchors.setdefault(window, anchor) == anchor for window in run_windows
        )
        assert merged or len(set(run_windows)) == len(run_windows)
    assert covered == [
        (text_index, start)
        for text_index, text in enumerate(texts)
        for start in range(len(text) - window_size + 1)
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("aaaab\0é\xa0 \t\r", max_size=60), max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    tokenized = Words(pa.array(texts, pa.string()))
    expected = [brute_force.split_words(text) for text in texts]
    assert np.diff(tokenized.bounds).tolist() == list(map(len, expected))
    pairs = set(zip(sum(expected, []), tokenized.symbols().tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def get_spans(row):
    return tuple((span.start, span.end) for span in row.spans)


@pytest.mark.parametrize(
    ("min_bytes", "max_pieces"), [(400, 2000), (400, 3), (9, 2000)]
)
def test_remove_repeated_bytes_matches_brute_force(spark, min_bytes, max_pieces):
    rows = make_repetitive_corpus()
    actual = remove_repeated_bytes(
        make_documents_df(spark, rows), min_bytes, max_pieces
    ).collect()
    expected = brute_force.remove_repeated_bytes_naive(
        [text for _, text in rows], min_bytes
    )
    assert Counter(
        (row.doc_id, get_spans(row), bytes(row.kept)) for row in actual
    ) == Counter(
        (doc_id, tuple(spans), kept_bytes)
        for (doc_id, _), (spans, kept_bytes) in zip(rows, expected)
    )
    assert all(row.n_bytes - row.n_removed == len(row.kept) for row in actual)
    assert_clashing_columns_kept(actual)


def test_splitting_multibyte_character_leaves_valid_text(spark):
    actual = remove_repeated_bytes(
        make_documents_df(spark, [(1, "1é-----é1"), (2, "2©-----è2")]), min_bytes=6
    ).collect()
    assert sorted((row.text, bytes(row.kept)) for row in actual) == [
        ("11", b"1\xc3\xa91"),
        ("22", b"2\xc2\xa82"),
    ]


@pytest.mark.parametrize(("min_words", "max_pieces"), [(13, 2000), (13, 2), (50, 5)])
def test_remove_repeated_passages_matches_brute_force(spark, min_words, max_pieces):
    rows = make_repetitive_corpus()
    actual = remove_repeated_passages(
        make_documents_df(spark, rows), min_words, max_pieces=max_pieces
    ).collect()
    expected = brute_force.remove_repeated_passages_naive(rows, min_words)
    assert Counter(
        (row.doc_id, get_spans(row), *brute_force.split_words(row.text))
        for row in actual
    ) == Counter(
        (doc_id, tuple(spans), *kept_words)
        for (doc_id, _), (spans, kept_words) in zip(rows, expected)
    )
    assert all(
        row.n_words - row.n_removed == len(brute_force.split_words(row.text))
        for row in actual
    )
    assert_clashing_columns_kept(actual)


def test_passage_removal_references_first_occurrence_and_preserves_whitespace(spark):
    rows = [(1, "x a b y"), (2, "z a b c"), (3, "one\n\ntwo a b c\tthree")]
    actual_df = remove_repeated_passages(
        make_documents_df(spark, rows), min_words=3, seed_words=2
    ).filter("n_removed > 0")
    assert [(row.text, list(map(tuple, row.spans))) for row in actual_df.collect()] == [
        ("one\n\ntwo three", [(2, 5, 2)])
    ]


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(make_documents_df(spark, [])).collect() == []
