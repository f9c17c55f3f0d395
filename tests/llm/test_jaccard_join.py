"""Tests for the Jaccard similarity join against a brute-force reference."""

from collections import Counter

import pytest

from quayside.llm.chosen_path import ChosenPathConfig
from quayside.llm.jaccard_join import drop_near_duplicates, link_near_duplicates
from tests.llm import brute_force
from tests.llm.made_up import (
    assert_clashing_columns_kept,
    make_documents_df,
    replace_random_words,
    generate_text,
    make_repetitive_corpus,
)


@pytest.fixture(scope="module")
def rows():
    """Extend the corpus with a dense cluster, a chain with dissimilar ends, and pairs at and just below the threshold."""
    base = generate_text("dense", 200)
    chain = generate_text("chain", 400).split(" ")
    texts = [replace_random_words(base, seed, 1 + seed % 4) for seed in range(60)]
    texts += [" ".join(chain[start : start + 150]) for start in range(0, 200, 10)]
    for seed in range(40):
        words = generate_text(f"pair{seed}", 104).split(" ")
        texts += [" ".join(words), " ".join(words[: 84 - seed % 2])]
    return make_repetitive_corpus() + list(
        enumerate([*texts, "two words", "two\nwords", "two", ""], 1000)
    )


@pytest.mark.parametrize(("bucket_size", "block_texts"), [(2048, 512), (4, 7)])
def test_clusters_and_link_counts_match_brute_force(
    spark, rows, bucket_size, block_texts
):
    actual = link_near_duplicates(
        make_documents_df(spark, rows),
        5,
        ChosenPathConfig(bucket_size=bucket_size),
        block_texts,
    )
    assert Counter(map(tuple, actual.collect())) == Counter(
        brute_force.near_duplicate_classes(rows)
    )


def test_keeps_one_document_per_cluster(spark):
    text_a = generate_text(1, 200)
    text_b = generate_text(2, 200)
    rows = [
        (4, text_a),
        (3, replace_random_words(text_a, 1, 1)),
        (3, replace_random_words(text_a, 2, 1)),
        *[(5, text_b)] * 2,
        (6, ""),
        (7, ""),
        (8, "x"),
    ]
    df = make_documents_df(spark, rows)
    deduplicated = drop_near_duplicates(df)
    assert deduplicated.columns == df.columns
    deduplicated = deduplicated.collect()
    assert sorted(row.doc_id for row in deduplicated) == [3, 5, 6, 7, 8]
    assert_clashing_columns_kept(deduplicated)


def test_deduplication_joins_full_rows_only_once(spark):
    rows = [(doc_id, generate_text(doc_id % 3, 50)) for doc_id in range(60)]
    deduplicated = drop_near_duplicates(make_documents_df(spark, rows))
    assert (
        deduplicated._jdf.queryExecution().optimizedPlan().toString().count("Join ")
        == 1
    )
    assert sorted(row.doc_id for row in deduplicated.collect()) == [0, 1, 2]


def test_empty_input_returns_no_clusters(spark):
    assert link_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_runs_needed_increases_with_tree_depth_and_recall():
    assert (
        ChosenPathConfig(recall=0.9).runs_needed(3)
        < ChosenPathConfig().runs_needed(3)
        < ChosenPathConfig().runs_needed(12)
    )
    assert ChosenPathConfig(threshold=1.0).runs_needed(9) == 1
