"""Tests for incremental loads into tables that are too large to shuffle, with too many changes to broadcast."""

import pytest

from quayside.endpoints import ORDERS, PAYMENTS
from quayside.operators import joins
from quayside.operators.joins import bloom_semi_join, split_by_bloom_filter
from quayside.plans import several_runs
from quayside.plans.load import validate_pending_responses
from quayside.plans.several_runs import (
    load_in_several_runs,
    load_up_to,
    with_changed_runs,
)
from quayside.sinks import staging
from quayside.sinks.staging import StagingTable
from tests.support import expected
from tests.support.compare import (
    assert_same_rows,
    rows_of,
    capture_scanned_rows,
    settings,
    capture_shuffled_rows,
)
from tests.support.made_up import make_df, make_response, write_dataset


@pytest.fixture
def many_changes(spark, all_tables_large, monkeypatch):
    monkeypatch.setattr(staging, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def make_payments_table(spark, table_dir, orders):
    existing_rows = [
        {"order_id": f"o{n}", "payment_sequential": 1, "md5_hash": str(n)}
        for n in range(orders)
    ]
    return StagingTable(
        spark, PAYMENTS, str(table_dir), make_df(spark, "stg_payments", existing_rows)
    )


def make_payment_response(response_id, minute=None, **amounts):
    records = [
        {"order_id": order_id, "payment_sequential": 1, "payment_value": amount}
        for order_id, amount in amounts.items()
    ]
    return make_response(response_id, "payments", records, minute)


def changed_runs(table):
    return dict(rows_of(with_changed_runs(table).select("key_id", "changed_runs")))


def test_untouched_rows_are_not_shuffled(spark, tmp_path, many_changes):
    table = make_payments_table(spark, tmp_path, orders=5000)
    table.create()
    responses_df = make_df(
        spark,
        "api_responses",
        [make_payment_response(1, o1=1, new=1), make_payment_response(2, o1=2, o2=2)],
    )
    with capture_shuffled_rows(spark) as shuffled_counts:
        for last_id in (1, 2):
            load_up_to(table, responses_df, last_id)
        run_counts = changed_runs(table)
    assert run_counts == {f"o{n}": 0 for n in range(5000)} | {
        "o1": 2,
        "o2": 1,
        "new": 1,
    }
    assert 0 < sum(shuffled_counts) < 500


@pytest.mark.parametrize(("broadcast_rows", "scans"), [(1000, 1), (0, 2)])
def test_counting_changed_runs_adds_no_base_scan(
    spark, tmp_path, all_tables_large, monkeypatch, broadcast_rows, scans
):
    monkeypatch.setattr(staging, "BROADCAST_ROWS", broadcast_rows)
    table = make_payments_table(spark, tmp_path, orders=5000)
    load_up_to(
        table,
        make_df(spark, "api_responses", [make_payment_response(1, o1=1, new=1)]),
        1,
    )
    with capture_scanned_rows(spark) as scanned_counts:
        run_counts = changed_runs(table)
    assert run_counts == {f"o{n}": 0 for n in range(5000)} | {"o1": 1, "new": 1}
    assert sum(scanned_counts) // 5000 == scans


def test_stored_hash_lookup_scans_base_once(spark, tmp_path):
    table = make_payments_table(spark, tmp_path, orders=5000)
    responses_df = make_df(
        spark,
        "api_responses",
        [make_payment_response(1, o1=1), make_payment_response(2, o1=1, o2=2)],
    )
    load_up_to(table, responses_df, 1)
    with capture_scanned_rows(spark) as scanned_counts:
        validated_rows = rows_of(
            validate_pending_responses(
                table, responses_df, table.folder.current()
            ).select("response_id", "fresh_records")
        )
    assert validated_rows == [(2, 1)]
    assert sum(scanned_counts) // 5000 == 1


def test_run_does_not_read_responses_from_earlier_runs(spark, tmp_path, monkeypatch):
    original_load_in = several_runs.load_in
    response_ids_per_run = []

    def spy_load_in(transaction, table, responses, **options):
        response_ids_per_run.append(
            sorted(row.response_id for row in responses.collect())
        )
        return original_load_in(transaction, table, responses, **options)

    monkeypatch.setattr(several_runs, "ENDPOINTS", [PAYMENTS])
    monkeypatch.setattr(several_runs, "load_in", spy_load_in)
    data_dir = write_dataset(
        tmp_path,
        api_responses=[make_payment_response(n, o=n) for n in (1, 2, 2, 3, 4, 5)],
    )
    assert rows_of(
        load_in_several_runs(spark, data_dir).select("key_id", "changed_runs")
    ) == [("o", 3)]
    assert response_ids_per_run == [[1, 2, 2], [3], [4, 5]]


def test_nulls_overwrite_and_insert_only_values_persist_across_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(staging, "REWRITE_AT_SHARE", 100)
    existing_rows = [
        {"order_id": "a", "product_id": "p", "quantity": 1},
        {"order_id": "b"},
        {"order_id": "", "quantity": 3},
    ]
    table = StagingTable(
        spark, ORDERS, str(tmp_path), make_df(spark, "stg_orders", existing_rows)
    )
    new_records = [{"order_id": key, "product_id": "new"} for key in "abcc"]
    late_records = [
        {"order_id": key, "product_id": "late", "quantity": 9} for key in "ac"
    ]
    responses = [
        make_response(1, "orders", new_records),
        make_response(2, "orders", [{"order_id": None}]),
        make_response(3, "orders", late_records, 0),
    ]
    for last_id, expected_product_id in ((2, "new"), (3, "late")):
        load_up_to(table, make_df(spark, "api_responses", responses), last_id)
        actual_rows = sorted(
            rows_of(table.read(columns=["order_id", "product_id", "quantity"]))
        )
        assert actual_rows == [
            ("", None, 3),
            ("a", "p", None),
            ("b", None, None),
            ("c", expected_product_id, None),
        ]
        assert_same_rows(
            rows_of(table.read(columns=["quantity"])), [row[2:] for row in actual_rows]
        )
        assert changed_runs(table) == {"": 0, "a": 1, "b": 1, "c": 1}
        table.compact()


def test_restart_counts_each_run_once_across_base_rewrites(
    spark, tmp_path, stop_at_commit
):
    table = make_payments_table(spark, tmp_path, orders=2)
    responses_df = make_df(
        spark,
        "api_responses",
        [
            make_payment_response(1, o1=1, new=1),
            make_payment_response(2, o1=2),
            make_payment_response(3, minute=0, o1=3),
        ],
    )
    load_up_to(table, responses_df, 1)
    assert not table.folder.current().parts(staging.CHANGES)
    stop_at_commit("_versions")
    with pytest.raises(OSError):
        load_up_to(table, responses_df, 2)
    for last_id in (1, 2, 3):
        load_up_to(table, responses_df, last_id)
    assert table.folder.current().number == 2
    assert changed_runs(table) == {"o0": 0, "o1": 2, "new": 1}


def test_incremental_loads_match_reference_with_bloom_filtering(
    spark, hostile, many_changes, monkeypatch
):
    monkeypatch.setattr(staging, "REWRITE_AT_SHARE", 100)
    expected_rows = expected.load_in_several_runs(expected.InMemoryDataset(hostile))
    assert_same_rows(rows_of(load_in_several_runs(spark, hostile)), expected_rows)


@pytest.mark.parametrize("words", [4, 1000])
def test_bloom_filter_loses_no_rows_regardless_of_saturation(
    spark, all_tables_large, monkeypatch, words
):
    monkeypatch.setattr(joins, "MAX_SIEVE_WORDS", words)
    table_df = spark.range(1000).selectExpr("nullif(id, 0) AS key")
    keys_df = spark.range(200).selectExpr("int(nullif(id % 100, 0)) AS key")
    candidate_rows, unmatched_rows = map(
        rows_of, split_by_bloom_filter(table_df, keys_df, ["key"])
    )
    expected_rows = [(key,) for key in range(1, 100)]
    assert unmatched_rows and set(expected_rows) <= set(candidate_rows)
    assert_same_rows(candidate_rows + unmatched_rows, rows_of(table_df))
    assert_same_rows(
        rows_of(bloom_semi_join(table_df, keys_df, ["key"])), expected_rows
    )
