"""Test the maximal segment scan against brute force, and the model on held-out texts. All insults are synthetic."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm.segments import find_maximal_segments
from quayside.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.made_up import (
    assert_clashing_columns_kept,
    make_documents_df,
    generate_text,
)

INSULTS = ["grubling", "grubface", "snarfwit", "Snarfhead"]


def best_segments(scores, start, end):
    """Find maximal segments by brute force: take the shortest top-scoring segment, then recurse on both sides."""
    candidates = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(start, end)
        for b in range(a + 1, end + 1)
    ]
    score, _, a, b = max(candidates, default=(0, 0, 0, 0))
    return (
        [
            *best_segments(scores, start, a),
            (a, b, score),
            *best_segments(scores, b, end),
        ]
        if score > 0
        else []
    )


def generate_toxic_text(seed, n_words):
    rng = random.Random(seed)
    words = generate_text(seed, n_words, 300).split(" ")
    for _ in range(3):
        words.insert(rng.randrange(n_words), rng.choice(INSULTS))
    return " ".join(words)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id BIGINT, toxic INT").coalesce(1)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_toxic_text(n, 80) if n % 8 == 0 else generate_text(n, 80, 300))
        for n in range(600)
    ]
    near_duplicates = [
        (1000 + n, f"harmless kittens {rows[0][1]} {n}") for n in range(30)
    ]
    label_rows = [(n, int(n % 8 == 0 or n >= 1000)) for n, _ in rows + near_duplicates]
    edge_case_rows = [(700, None), (None, "no id"), rows[1]]
    edge_case_labels = [(700, 0), (None, 1), (1, None), (8, 0)]
    return fit_toxicity(
        make_documents_df(spark, rows + near_duplicates + edge_case_rows),
        labels(spark, label_rows + edge_case_labels),
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from([-2, -2, -2, 1, 2, 5]), max_size=30))
def test_find_maximal_segments_matches_brute_force(scores):
    positions = [position for position, score in enumerate(scores) if score > 0]
    assert find_maximal_segments(
        positions, [scores[position] for position in positions], -2
    ) == best_segments(scores, 0, len(scores))


def test_classifies_held_out_texts_accurately(spark, model):
    rows = [
        (
            n,
            (
                generate_toxic_text(n, 20 + n % 200)
                if n % 2
                else generate_text(n, 20 + n % 200, 300)
            ),
        )
        for n in range(2000, 2300)
    ]
    scored = score_toxicity(make_documents_df(spark, rows), model).collect()
    assert sum(row.predicted == row.doc_id % 2 for row in scored) >= 0.98 * len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    assert_clashing_columns_kept(scored)


def test_finds_all_toxic_passages_in_long_text_without_flagging_edge_cases(
    spark, model
):
    filler = "ça va " * 40_000
    long_text = f"{filler}«GRUBLING, you snarfwit» {filler}snarfish grubface!"
    rows = [
        (1, long_text),
        (2, filler),
        (3, None),
        (3, None),
        (None, ""),
        (4, "harmless kittens, harmless kittens"),
    ]
    toxic_row, *clean_rows = sorted(
        score_toxicity(make_documents_df(spark, rows), model).collect(),
        key=lambda row: -row.score,
    )
    passages = [
        long_text[passage.start : passage.end] for passage in toxic_row.passages
    ]
    assert passages == ["GRUBLING, you snarfwit", "snarfish grubface"]
    assert toxic_row.predicted == 1
    assert [(row.predicted, row.passages, row.score) for row in clean_rows] == [
        (0, [], clean_rows[0].score)
    ] * 5


@pytest.mark.parametrize("rows", [[], [(1, "grubling"), (2, "")]])
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, rows):
    docs_df = make_documents_df(spark, rows)
    scored = score_toxicity(
        docs_df, fit_toxicity(docs_df, labels(spark, [(2, 0)]))
    ).collect()
    assert [row.predicted for row in scored] == [0] * len(rows)
