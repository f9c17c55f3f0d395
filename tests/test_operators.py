"""Tests that force small inputs through the code paths for large or skewed data."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from quayside.endpoints import PAYMENTS
from quayside.jobs import JOBS
from quayside.operators import pairs, windows
from quayside.operators.components import connected_components
from quayside.operators.windows import SlicedWindow, lead, lag, running_min, running_sum
from quayside.plain_sql import get_job_sql
from quayside.plans.payment_replay import load_sequentially
from quayside.sources.dataset import Dataset
from tests.support import expected
from tests.support.compare import assert_matches_sql, assert_same_rows, rows_of
from tests.support.made_up import make_response, write_dataset


@pytest.fixture
def tiny_slices(monkeypatch):
    monkeypatch.setattr(windows, "MIN_SLICE_ROWS", 2)
    monkeypatch.setattr(windows, "SAMPLES_PER_SLICE", 2)
    monkeypatch.setattr(windows, "SLICES_PER_PARTITION", 100)


def test_sliced_window_matches_native_window(spark, monkeypatch):
    monkeypatch.setattr(windows, "MIN_SLICE_ROWS", 100)
    df = spark.range(6000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 700) END AS key",
        "if(id < 3, NULL, id * 7919 % 6007) AS place",
        "nullif(id % 5, 0) AS value",
    )
    window = SlicedWindow(df, ["key"], ["place"])
    actual_df = window.add(
        df, a=lag("value"), b=lead("value"), c=running_sum("1"), d=running_min("-place")
    )
    over_clause = "OVER (PARTITION BY key ORDER BY place)"
    window_exprs = ["lag(value)", "lead(value)", "count(1)", "min(-place)"]
    expected_df = df.selectExpr(
        "*", *(f"{expr} {over_clause}" for expr in window_exprs)
    )
    assert_same_rows(rows_of(actual_df), rows_of(expected_df))
    assert (
        window.with_slices(df)
        .groupBy("key", "_slice")
        .count()
        .selectExpr("max(count)")
        .first()[0]
        < 800
    )


@pytest.mark.parametrize(
    "name",
    [
        "product_history",
        "order_item_change_feed",
        "load_orders_changed_only",
        "endpoint_outages",
        "repeated_payloads",
    ],
)
def test_ordered_jobs_match_reference_with_sliced_windows(
    spark, hostile, tiny_slices, name
):
    assert_same_rows(
        rows_of(JOBS[name](spark, hostile)),
        getattr(expected, name)(expected.InMemoryDataset(hostile)),
    )


@pytest.mark.parametrize("name", ["staging_load_lag", "seller_scorecard"])
def test_ranking_jobs_match_sql_with_sliced_windows(spark, hostile, tiny_slices, name):
    assert_matches_sql(JOBS[name](spark, hostile), get_job_sql(JOBS[name]), hostile)


def make_memberships_df(spark, baskets):
    rows = [
        {"basket": basket, "item": item}
        for basket, items in baskets.items()
        for item in items
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def test_pair_counts_are_exact_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(pairs, "BLOCK_ITEMS", 4)
    rng = random.Random(5)
    baskets = {
        basket_id: rng.sample(range(40), rng.choice([1, 2, 3, 3, 8, 30]))
        for basket_id in range(60)
    }
    counts = Counter(
        pair for items in baskets.values() for pair in combinations(sorted(items), 2)
    )
    pairs_df = pairs.find_cooccurring_pairs(make_memberships_df(spark, baskets)).select(
        "item_a", "item_b", "shared"
    )
    assert_same_rows(
        rows_of(pairs_df),
        [(*pair, count) for pair, count in counts.items() if count >= 2],
    )


def test_oversized_basket_avoids_pair_explosion(spark):
    baskets = {0: range(300_000), 1: [5, 6], 2: [6, 7, -1]}
    pairs_df = pairs.find_cooccurring_pairs(make_memberships_df(spark, baskets)).select(
        "item_a", "item_b", "shared"
    )
    assert sorted(rows_of(pairs_df)) == [(5, 6, 2), (6, 7, 2)]


def test_graph_contraction_finds_chain_and_star_components(spark):
    chain_df = spark.range(300).selectExpr(
        "concat('chain', 1000 + id) AS a", "concat('chain', 1001 + id) AS b"
    )
    star_df = spark.range(200).selectExpr(
        "concat('stars', id) AS a", "'stars_centre' AS b"
    )
    other_edges_df = spark.sql(
        "VALUES ('pairs1', 'pairs2'), ('pairs2', 'pairs1'), ('alone', 'alone')"
    )
    components_df = connected_components(
        chain_df.union(star_df).union(other_edges_df), edges_per_task=10
    )
    sizes_df = (
        components_df.selectExpr("left(node, 5) AS family", "component")
        .groupBy("family", "component")
        .count()
    )
    assert sorted(
        rows_of(sizes_df.selectExpr("family", "left(component, 5)", "count"))
    ) == [
        ("chain", "chain", 301),
        ("pairs", "pairs", 2),
        ("stars", "stars", 201),
    ]


def assert_replay_is_sequential(spark, data_dir, stint_records):
    dataset = Dataset(spark, data_dir)
    table = dataset.table(PAYMENTS)
    expected_rows = list(
        expected.replay_payment_runs(expected.InMemoryDataset(data_dir))
    )
    assert_same_rows(
        rows_of(load_sequentially(table, dataset.responses(), stint_records)),
        expected_rows,
    )
    assert table.read().count() == expected_rows[-1][-1]
    return table, [outcome for _, outcome, _, _ in expected_rows]


def test_batched_replay_matches_sequential_replay(spark, hostile):
    assert_replay_is_sequential(spark, hostile, stint_records=15)


def test_replay_handles_dependencies_across_keys_and_batches(spark, tmp_path):
    def make_payment(order_id, sequence_no, value):
        return {
            "order_id": order_id,
            "payment_sequential": sequence_no,
            "payment_value": value,
        }

    original = make_payment("o1", 1, 1)
    updated = make_payment("o1", 1, 2)
    hash_collision = make_payment("o", 11, 1)
    both_versions = [original, updated]
    duplicates = [make_payment("o1", 1, 3)] * 2
    runs = [
        [original],
        [hash_collision],
        both_versions,
        both_versions,
        both_versions,
        [hash_collision],
        both_versions,
        duplicates,
    ]
    data_dir = write_dataset(
        tmp_path,
        api_responses=[make_response(n, "payments", run) for n, run in enumerate(runs)],
    )
    table, outcomes = assert_replay_is_sequential(spark, data_dir, stint_records=1)
    assert outcomes == [
        "loaded",
        "nothing_new",
        "loaded",
        "loaded",
        "loaded",
        "loaded",
        "nothing_new",
        "duplicate_key",
    ]
    assert sorted(rows_of(table.read().select("order_id", "payment_value"))) == [
        ("o", 1),
        ("o1", 2),
    ]


def test_only_records_with_coupled_keys_are_replayed_iteratively(
    spark, tmp_path, caplog
):
    conflicting_records = [
        {"order_id": "flips", "payment_value": value} for value in (1, 2)
    ]
    runs = [
        (
            conflicting_records
            if n % 10 == 0
            else [{"order_id": f"o{n % 3}", "payment_value": n % 2}]
        )
        for n in range(30)
    ]
    responses = [
        make_response(n, "payments", run)
        for n, run in enumerate([conflicting_records[:1], *runs])
    ]
    data_dir = write_dataset(tmp_path, api_responses=responses)
    with caplog.at_level("INFO", "quayside"):
        assert_replay_is_sequential(spark, data_dir, stint_records=2)
    assert "payments: 7 coupled records to replay" in caplog.text
