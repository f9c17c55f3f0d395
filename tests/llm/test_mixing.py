"""Test mix plans against a reference water-filling allocation, and mixed documents against the plan."""

from collections import Counter
from itertools import cycle

import pytest

from quayside.llm.mixing import mix_documents, plan_mix, assign_cyclic_weights
from tests.llm.brute_force import mix_targets, split_words
from tests.llm.made_up import (
    assert_clashing_columns_kept,
    make_documents_df,
    generate_text,
)
from tests.support.compare import settings

SOURCES = ["", "B", "a", "hot", "é", "\uffff", "\U0001f600", None]
ROWS = [
    (n, generate_text(n, 1 + n * 7 % 50), "hot" if n % 3 == 0 else SOURCES[n % 8])
    for n in range(300)
]
ROWS += [
    (900, None, "a"),
    (901, " \n", "a"),
    (None, "no id", "B"),
    (902, f"\t{generate_text(0, 20_000)}", "é"),
    *ROWS[:9],
]


@pytest.fixture(scope="module")
def weights(spark):
    return assign_cyclic_weights(make_documents_df(spark, ROWS), [3, 1, 2])


def expected_targets(volume):
    word_counts = {
        source: sum(len(split_words(row[1])) for row in ROWS if row[2] == source)
        for source in SOURCES
    }
    return mix_targets(word_counts, zip(SOURCES, cycle([3, 1, 2])), volume, 2)


@pytest.mark.parametrize("volume", [0.2, 1.5, 3.0])
def test_plan_meets_source_targets_across_range_partitions(spark, weights, volume):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        plan = plan_mix(
            make_documents_df(spark, ROWS), weights, volume, max_epochs=2
        ).collect()
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (row[0], len(split_words(row[1]))) for row in ROWS
    )
    for source, target in expected_targets(volume).items():
        source_rows = [row for row in plan if row.source == source]
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5 + 1e-6
        assert all(row.taken <= 2 * row.size for row in source_rows)
        assert sum(row.taken % row.size > 0 for row in source_rows if row.size) <= 1


def test_mix_matches_planned_word_counts_regardless_of_partitioning(spark, weights):
    docs_df = make_documents_df(spark, ROWS)
    mixed, mixed_repartitioned = (
        mix_documents(df, weights, 0.4, 2).collect()
        for df in (docs_df, docs_df.repartition(5))
    )
    assert Counter(mixed) == Counter(mixed_repartitioned)
    assert_clashing_columns_kept(mixed)
    original_texts = {doc_id: text for doc_id, text, _ in ROWS}
    assert all(original_texts[row.doc_id].startswith(row.text) for row in mixed)
    for source, target in expected_targets(0.4).items():
        assert (
            abs(
                sum(len(split_words(row.text)) for row in mixed if row.source == source)
                - target
            )
            <= 0.5 + 1e-6
        )


def test_empty_input_returns_empty_mix(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        mix_documents(empty_df, assign_cyclic_weights(empty_df, [1]), 1.5, 2).collect()
        == []
    )
