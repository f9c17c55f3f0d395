"""Tests for load behavior across runs, failures and retries. All records, valid or invalid, are synthetic."""

import json
import logging
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from zoneinfo import ZoneInfo

import pytest

from quayside.endpoints import ORDER_ITEMS, ORDERS, PAYMENTS, SELLERS
from quayside.plans.load import RUN_LOG, RefusedResponsesError, load
from quayside.plans.load_variants import (
    QUARANTINE,
    load_changed_only,
    load_with_quarantine,
)
from quayside.plans.repairs import fill_missing_hashes, add_audit_columns_and_load
from quayside.plans.seller_totals import refresh_totals
from quayside.plans.store import LoadsFailedError, load_tables
from quayside.sinks.outputs import replace_table
from quayside.sinks.staging import CHANGES, StagingTable, UpsertMetrics
from quayside.sinks.versions import ROWS, VersionedFolder
from tests.support.compare import rows_of
from tests.support.made_up import START, make_df, make_response


def make_order(order_id, product_id, quantity):
    return {"order_id": order_id, "product_id": product_id, "quantity": quantity}


def item(order_id, seller_id, price):
    return {
        "order_id": order_id,
        "order_item_id": 1,
        "seller_id": seller_id,
        "price": price,
    }


@pytest.fixture
def landed(spark):
    return lambda *rows: make_df(spark, "api_responses", rows)


@pytest.fixture
def table_of(spark, tmp_path):
    def make_table(endpoint, rows=()):
        return StagingTable.in_store(
            spark, endpoint, str(tmp_path), make_df(spark, f"stg_{endpoint.name}", rows)
        )

    return make_table


@pytest.fixture
def orders(table_of):
    """Return an orders table large enough that small upserts write change files instead of rewriting the base."""
    return table_of(
        ORDERS,
        [make_order("a", None, 1)] + [make_order(f"z{n}", "p", 1) for n in range(20)],
    )


def content(orders_table):
    return sorted(
        rows_of(
            orders_table.read()
            .filter("order_id < 'z'")
            .select("order_id", "product_id", "quantity")
        )
    )


def data_parts(table):
    version = table.folder.current()
    return version.parts(ROWS), version.parts(CHANGES)


def test_partial_upsert_preserves_insert_only_columns_and_overwrites_with_null(
    orders, landed
):
    records = [
        make_order("a", "p1", None),
        make_order("b", "p1", 1),
        make_order("b", "p2", 9),
    ]
    result = load(orders, landed(make_response(1, "orders", records)))
    assert content(orders) == [("a", None, None), ("b", "p1", 9)]
    assert result.effect == UpsertMetrics(
        rows_inserted=1, rows_updated=1, rows_changed=1
    )


def test_reloading_same_responses_creates_no_commit(orders, landed):
    responses_df = landed(make_response(1, "orders", [make_order("b", "p1", 1)]))
    load(orders, responses_df)
    assert load(orders, responses_df).totals.responses == 0
    assert len(orders.folder.history()) == 1


def test_late_arriving_response_is_ordered_by_request_time(orders, landed):
    first_response = make_response(
        5, "orders", [make_order("b", "newer", 2)], minute=60
    )
    late_response = make_response(
        3, "orders", [make_order("b", "older", 1), make_order("c", "p", 1)], minute=10
    )
    load(orders, landed(first_response))
    base_parts = orders.folder.current().parts(ROWS)
    result = load(orders, landed(first_response, late_response))
    assert content(orders) == [("a", None, 1), ("b", "older", 2), ("c", "p", 1)]
    assert (result.totals.responses, result.effect) == (
        1,
        UpsertMetrics(rows_inserted=1),
    )
    assert orders.folder.current().parts(ROWS) == base_parts


def test_loads_only_new_responses_from_large_landing_table(
    orders, landed, all_tables_large
):
    def load_and_count_responses(*ids):
        return load(
            orders,
            landed(*(make_response(response_id, "orders", []) for response_id in ids)),
        ).totals.responses

    assert [
        load_and_count_responses(*ids)
        for ids in ([2, 4], [2, 4], [2, 4, 5], [2, 3, 4, 5])
    ] == [2, 0, 1, 1]


def test_failed_commit_leaves_table_unchanged_and_retry_succeeds(
    orders, landed, stop_at_commit
):
    orders.create()
    responses_df = landed(make_response(1, "orders", [make_order("a", "p", 7)]))
    stop_at_commit("orders")
    with pytest.raises(OSError):
        load(orders, responses_df)
    assert content(orders) == [("a", None, 1)]
    load(orders, responses_df)
    assert content(orders) == [("a", None, 7)]
    assert orders.folder.read(RUN_LOG).count() == 1


def test_run_log_reports_every_response(table_of, landed):
    sellers = table_of(SELLERS)
    seller = {"seller_id": "s"}
    bodies = [[seller], [seller, seller], [seller, {}], [], "x" * 300]
    responses = [
        make_response(response_id, "sellers", body)
        for response_id, body in enumerate(bodies)
    ]
    load(sellers, landed(*responses, make_response(9, "sellers", [], status=503)))
    log_df = sellers.folder.read(RUN_LOG).selectExpr(
        "response_id", "outcome", "records_read", "length(preview)"
    )
    assert sorted(rows_of(log_df)) == [
        (0, "loaded", 1, 20),
        (1, "duplicate_key", 2, 40),
        (2, "invalid_record", 2, 24),
        (3, "nothing_new", 0, 2),
        (4, "bad_body", 0, 200),
        (9, "bad_status", 0, 2),
    ]


def test_strict_load_fails_on_rejected_response(orders, landed):
    responses_df = landed(
        make_response(1, "orders", [make_order("b", "p", 1)]),
        make_response(2, "orders", [], status=204),
    )
    with pytest.raises(RefusedResponsesError, match="status_code=204"):
        load(orders, responses_df, strict=True)
    assert orders.folder.current() is None


@pytest.mark.parametrize(
    ("clock", "zone"), [("utc", timezone.utc), ("local", ZoneInfo("America/New_York"))]
)
def test_load_timestamp_uses_configured_clock(table_of, landed, clock, zone):
    table = table_of(ORDERS)
    load(
        table,
        landed(make_response(1, "orders", [make_order("b", "p", 1)])),
        clock=clock,
    )
    [(load_timestamp,)] = rows_of(table.read().select("dv_load_timestamp"))
    assert abs(datetime.now(zone).replace(tzinfo=None) - load_timestamp) < timedelta(
        minutes=10
    )


def test_payments_with_known_hash_write_no_rows(table_of, landed, caplog):
    existing_row = {
        "order_id": "o",
        "payment_sequential": 0,
        "payment_installments": 0,
        "payment_value": Decimal(7),
    }
    payments = table_of(PAYMENTS, [existing_row])
    assert fill_missing_hashes(payments).count() == 1
    assert fill_missing_hashes(payments).count() == 0
    assert len(payments.folder.history()) == 1
    parts_before = data_parts(payments)
    with caplog.at_level(logging.INFO, "quayside"):
        load(
            payments,
            landed(
                make_response(1, "payments", [{"order_id": "o", "payment_value": "7"}])
            ),
        )
    assert data_parts(payments) == parts_before
    assert "no rows are written" in caplog.text
    assert rows_of(
        payments.folder.read(RUN_LOG).select("records_read", "fresh_records")
    ) == [(1, 0)]


def test_invalid_records_are_quarantined_once(table_of, landed):
    items = table_of(ORDER_ITEMS)
    invalid_record = item("a", None, "12,50") | {"extra": [1]}
    responses_df = landed(
        make_response(1, "order_items", [item("a", "s", 5), invalid_record])
    )
    for _ in range(2):
        load_with_quarantine(items, responses_df)
    [(record_no, record_json, reason)] = rows_of(
        items.folder.read(QUARANTINE).select("record_no", "record_json", "reason")
    )
    assert (record_no, json.loads(record_json), reason) == (
        1,
        invalid_record,
        "price: bad_value",
    )
    assert rows_of(items.read().select("order_id", "price")) == [("a", 5)]


def test_unchanged_records_keep_load_timestamp(table_of, landed):
    table = table_of(ORDERS)
    responses = [
        make_response(n, "orders", [make_order("b", "p", q)])
        for n, q in enumerate([1, 2, 2, 2])
    ]
    load_changed_only(table, landed(*responses[:3]))
    parts_before = data_parts(table)
    assert load_changed_only(table, landed(*responses)).count() == 0
    assert data_parts(table) == parts_before
    assert table.folder.current().notes["records_skipped"] == 1
    assert rows_of(table.read().select("dv_load_timestamp")) == [
        (START + timedelta(minutes=1),)
    ]


def test_adding_audit_columns_is_idempotent_and_does_not_rewrite_base(
    spark, tmp_path, landed
):
    legacy_df = make_df(
        spark, "stg_orders", [make_order(order_id, "p", 1) for order_id in "abc"]
    ).select(*ORDERS.data_columns)
    replace_table(legacy_df, str(tmp_path))
    table = StagingTable(spark, ORDERS, str(tmp_path))
    loaded_df = add_audit_columns_and_load(
        table, landed(make_response(1, "orders", [make_order("a", "q", 2)]))
    )
    assert sorted(rows_of(loaded_df.filter("md5_hash IS NULL").select("order_id"))) == [
        ("b",),
        ("c",),
    ]
    assert loaded_df.count() == 3
    assert dict(table.folder.read().dtypes) == ORDERS.column_types
    assert table.add_audit_columns() == []
    assert [version.parts(ROWS) for version in table.folder.history()] == [
        table.folder.version(0).parts(ROWS)
    ] * 3


def test_failed_load_is_retried_and_restart_skips_completed_loads(
    table_of, orders, landed, tmp_path, stop_at_commit
):
    tables = [orders, table_of(SELLERS)]
    summary_path = str(tmp_path / "summary")
    responses = [
        make_response(1, "orders", [make_order("a", "p", 2), make_order("b", "p", 1)]),
        make_response(2, "sellers", [{"seller_id": "s"}]),
    ]
    stop_at_commit("/orders/", times=2)
    with pytest.raises(LoadsFailedError, match="orders"):
        load_tables(tables, landed(*responses), summary_path)
    assert [len(table.folder.history()) for table in tables] == [0, 1]

    stop_at_commit("/orders/", times=1)
    summary_df = load_tables(tables, landed(*responses), summary_path)
    assert sorted(rows_of(summary_df)) == [
        ("orders", 1, 1, 2, 21, 1, 1, 22),
        ("sellers", 1, 1, 1, 0, 1, 0, 1),
    ]
    assert [len(table.folder.history()) for table in tables] == [1, 1]

    summary_df = load_tables(
        tables,
        landed(*responses, make_response(3, "orders", [make_order("c", "p", 1)])),
        summary_path,
    )
    assert sorted(rows_of(summary_df)) == [
        ("orders", 1, 1, 1, 22, 1, 0, 23),
        ("sellers", 0, 0, 0, 1, 0, 0, 1),
    ]


def test_seller_totals_reflect_seller_changes_restores_and_compaction(
    spark, table_of, landed, tmp_path
):
    items = table_of(
        ORDER_ITEMS,
        [item("a", "old", Decimal(5))]
        + [item(f"z{n}", "big", Decimal(1)) for n in range(9)],
    )
    totals = VersionedFolder(spark, str(tmp_path / "totals"))

    def refresh_and_read():
        refresh_totals(totals, items)
        return sorted(rows_of(totals.read().select("seller_id", "items", "revenue")))

    items.create()
    initial_totals = refresh_and_read()
    load(items, landed(make_response(1, "order_items", [item("a", "new", 6)])))
    assert (
        refresh_and_read() == refresh_and_read() == [("big", 9, 9.0), ("new", 1, 6.0)]
    )
    items.folder.restore(items.folder.version(0))
    assert refresh_and_read() == initial_totals == [("big", 9, 9.0), ("old", 1, 5.0)]
    load(items, landed(make_response(2, "order_items", [item("a", "big", None)])))
    items.compact()
    assert refresh_and_read() == [("big", 10, 9.0)]


def test_late_arriving_payment_does_not_overwrite_newer_resend(table_of, landed):
    payments = table_of(PAYMENTS)
    events = [(1, 10), (1, 30), (2, 20), (3, 40)]
    responses = [
        make_response(
            n, "payments", [{"order_id": "o", "payment_value": value}], minute
        )
        for n, (value, minute) in enumerate(events)
    ]
    for count, expected_value in enumerate([1, 1, 1, 3], start=1):
        load(payments, landed(*responses[:count]))
        assert rows_of(payments.read().select("payment_value")) == [(expected_value,)]


@pytest.mark.parametrize(
    ("sent", "changed_at"),
    [([(1, 10), (1, 30), (2, 20)], 30), ([(1, 30), (1, 10)], 10)],
)
def test_change_detection_orders_late_arriving_records_by_request_time(
    orders, landed, sent, changed_at
):
    orders.create()
    responses = [
        make_response(n, "orders", [make_order("b", "p", quantity)], minute)
        for n, (quantity, minute) in enumerate(sent)
    ]
    load_changed_only(orders, landed(*responses[:-1]))
    load_changed_only(orders, landed(*responses))
    actual_df = (
        orders.read().filter("order_id = 'b'").select("quantity", "dv_load_timestamp")
    )
    assert rows_of(actual_df) == [(1, START + timedelta(minutes=changed_at))]
