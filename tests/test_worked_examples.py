"""Tests for jobs with a SQL equivalent, using a small synthetic shop dataset and hand-calculated expected rows."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from quayside.jobs import JOBS
from tests.support.compare import assert_same_rows, rows_of
from tests.support.made_up import SCHEMAS, START, make_message, write_dataset
from tests.support.rules import md5

JAN = datetime(2025, 1, 31)
FEB = datetime(2025, 2, 1, 12)
LOADED = datetime(2025, 2, 2)


def table(name, *rows):
    """Map a table name to row dicts built from tuples in schema order. Omitted trailing columns are written as null."""
    return {name: [dict(zip(SCHEMAS[name].names, row)) for row in rows]}


def at_minute(minute):
    return START + timedelta(minutes=minute)


SHOP_TABLES = {
    **table(
        "stg_sellers",
        ("s1", "01", "Rio", "RJ", md5("s101RioRJ")),
        ("s2", None, None, "RJ", "stale"),
        ("s3",),
    ),
    **table("stg_products", ("p1", "toys"), ("p2", None)),
    **table(
        "stg_orders",
        ("o1", "p1", "c1", 1, JAN, None, LOADED),
        ("o2", "p1", "c1", 1, FEB, None, LOADED),
        ("o3", "gone", None, 1, None),
    ),
    **table(
        "stg_order_items",
        ("o1", 1, "p1", "s1", None, Decimal(10), Decimal(1)),
        ("o1", 2, "p2", "s1", None, Decimal(5), None),
        ("o2", 1, "p1", "s2", None, Decimal(20), Decimal(2)),
        ("o2", 2, "p2", "s2", None, Decimal(-5), Decimal(0)),
        ("o9", 1, "p1", "", None, None, None),
    ),
    **table(
        "stg_payments",
        ("o1", 1, " Card ", 2, Decimal(10), "kept"),
        ("o1", 2, "card", 0, Decimal(6), md5("o12card06.0")),
        ("o2", 1, None, None, Decimal("16.99")),
        ("o3", 1, "", 1, Decimal(1), md5("o3111.0")),
    ),
    **table(
        "stg_feedback",
        ("f1", "o1", "c2", 5, None, JAN, md5("f1o1c252025-01-31 00:00:00")),
        ("f2", "o1", None, 10, None, None, md5("f2o110")),
    ),
    **table(
        "consumer_offsets",
        ("staging_loader", "heartbeat", 0, 5),
        ("staging_loader", "heartbeat", 1, 3),
    ),
    "topic_messages": [
        make_message("heartbeat", 4, b"up", 61),
        *[make_message("heartbeat", 7, b"\xff", 59)] * 2,
    ],
}

# Maps each job name to a filter condition on its output, followed by the expected rows.
EXAMPLES = {
    "archive_topic_messages": (
        "true",
        ("heartbeat", 0, 4, at_minute(61), at_minute(61).date(), None, "up", 2, 1),
        ("heartbeat", 0, 7, at_minute(59), at_minute(59).date(), None, None, 1, 2),
    ),
    "backfill_payment_hashes": (
        "payment_sequential = 1 AND order_id < 'o3'",
        ("o1", 1, " Card ", 2, 10.0, "kept", False),
        ("o2", 1, None, None, 16.99, md5("o2116.99"), True),
    ),
    "build_key_hubs": (
        "hub = 'customer' OR business_key = ''",
        ("customer", "c1", md5("c1"), 2, LOADED),
        ("customer", "c2", md5("c2"), 1, None),
        ("seller", "", md5(""), 1, None),
    ),
    "build_key_links": (
        f"order_key IN ('{md5('o1')}', '{md5('o3')}') AND product_key != '{md5('p2')}'",
        ("order_customer", md5("o1"), md5("c1"), "", "", 1, LOADED),
        ("order_customer", md5("o1"), md5("c2"), "", "", 1, None),
        ("order_product", md5("o1"), "", md5("p1"), "", 2, LOADED),
        ("order_product", md5("o3"), "", md5("gone"), "", 1, None),
        ("sale", md5("o1"), "", md5("p1"), md5("s1"), 1, None),
    ),
    "category_revenue": (
        "order_month != '2025-02'",
        ("category", "2025-01", "toys", 1, 1, 10.0, 1.0),
        ("category", "2025-01", "unknown", 1, 1, 5.0, 0.0),
        ("category", "unknown", "toys", 1, 1, 0.0, 0.0),
        ("month", "2025-01", "all", 2, 1, 15.0, 1.0),
        ("month", "unknown", "all", 1, 1, 0.0, 0.0),
        ("total", "all", "all", 5, 3, 30.0, 3.0),
    ),
    "consumer_lag": (
        "true",
        ("staging_loader", "heartbeat", 0, 5, 7, 1, at_minute(59)),
        ("staging_loader", "heartbeat", 1, 3, None, 0, None),
    ),
    "customer_cohorts": (
        "true",
        (date(2025, 1, 1), 0, 1, 1, 1, 1.0),
        (date(2025, 1, 1), 1, 1, 1, 1, 1.0),
    ),
    "order_facts": (
        "true",
        ("o1", "c1", JAN, 2, 1, 15.0, 1.0, 2, 16.0, 5),
        ("o2", "c1", FEB, 2, 1, 15.0, 2.0, 1, 16.99, None),
        ("o3", None, None, 0, 0, 0.0, 0.0, 1, 1.0, None),
    ),
    "orphan_references": (
        "true",
        ("order_items", "order_id", "o9", 1),
        ("order_items", "seller_id", "", 1),
        ("orders", "product_id", "gone", 1),
    ),
    "payment_mix": (
        "true",
        ("2025-01", "card", 2, 16.0, 1.0, 2.0),
        ("2025-02", "unknown", 1, 16.99, 1.0, None),
        ("unknown", "unknown", 1, 1.0, 1.0, 1.0),
    ),
    "payment_reconciliation": (
        "true",
        ("o2", "underpaid", 17.0, 16.99, -0.01),
        ("o3", "no_items", 0.0, 1.0, 1.0),
        ("o9", "no_payment", 0.0, 0.0, 0.0),
    ),
    "products_bought_together": ("true", ("p1", "p2", 2, 3, 2, 1.0)),
    "seller_scorecard": (
        "true",
        ("s1", "RJ", 2, 1, 15.0, 1, 5.0, 1),
        ("s2", "RJ", 2, 1, 15.0, 0, None, 1),
        ("s3", None, 0, 0, 0.0, 0, None, 1),
    ),
    "staging_checksums": (
        "table_name = 'sellers'",
        ("sellers", md5("s1")[:2], 1, 0, int(md5(f"s1|0|{md5('s101RioRJ')}")[:8], 16)),
        ("sellers", md5("s2")[:2], 1, 0, int(md5("s2|0|stale")[:8], 16)),
        ("sellers", md5("s3")[:2], 1, 1, int(md5("s3|0|")[:8], 16)),
    ),
    "staging_column_profile": (
        "column_name IN ('payment_type', 'price', 'email')",
        ("payments", "payment_type", 4, 1, 1, 3, 1),
        ("order_items", "price", 5, 1, 0, 4, 1),
        ("users", "email", 0, 0, 0, 0, 0),
    ),
    "staging_load_lag": ("true", ("orders", LOADED.date(), 2, 1, 30.0, 48.0)),
    "stored_hash_audit": (
        "true",
        ("sellers", "s2", 0, "differs", "stale", md5("s2RJ")),
        ("sellers", "s3", 0, "missing", None, md5("s3")),
        ("payments", "o1", 1, "differs", "kept", md5("o11 Card 210.0")),
        ("payments", "o2", 1, "missing", None, md5("o2116.99")),
    ),
    "stream_resume_consumer_group": ("true", ("heartbeat", 0, 7, at_minute(59), None)),
    "stream_topic_throughput": (
        "true",
        ("heartbeat", at_minute(0), 2, 1, 1, 1),
        ("heartbeat", at_minute(60), 1, 1, 2, 1),
    ),
    "top_products_by_category": (
        "true",
        ("toys", 1, "p1", 3, 3, 30.0),
        ("unknown", 1, "p2", 2, 2, 0.0),
    ),
    "topic_partition_health": ("true", ("heartbeat", 0, 2, 1, 1, 2, 2, 1, 1.0)),
    "topic_round_trip": (
        "true",
        ("new_group", 4, "up", False, 5),
        ("staging_loader", 7, None, False, 8),
    ),
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("shop"), **SHOP_TABLES)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_output_matches_hand_calculated_rows(spark, shop, name):
    condition, *expected_rows = EXAMPLES[name]
    assert_same_rows(
        rows_of(JOBS[name](spark, shop).filter(condition)), expected_rows, digits=None
    )


def test_large_amounts_are_summed_and_compared_at_full_precision(spark, tmp_path):
    billion = "1000000000"
    max_amount = "99999999999999999999"
    min_fraction = ".000000000000000001"
    prices = {
        "a": [billion + min_fraction],
        "b": [billion],
        "c": [max_amount + min_fraction, max_amount],
        "d": [max_amount, max_amount],
    }
    items = [
        (key, n, None, key, None, Decimal(price))
        for key in prices
        for n, price in enumerate(prices[key])
    ]
    payments = [
        (key, n, None, 1, Decimal(price.split(".")[0]))
        for key in prices
        for n, price in enumerate(prices[key])
    ]
    tables = (
        table("stg_order_items", *items)
        | table("stg_payments", *payments)
        | table("stg_sellers", *zip(prices))
    )
    data_dir = write_dataset(tmp_path, **tables)
    discrepancies = rows_of(JOBS["payment_reconciliation"](spark, data_dir))
    assert sorted(discrepancies) == [
        ("a", "underpaid", 1e9, 1e9, -1e-18),
        ("c", "underpaid", 2e20, 2e20, -1e-18),
    ]
    ranks = rows_of(
        JOBS["seller_scorecard"](spark, data_dir).select(
            "state_rank", "seller_id", "revenue"
        )
    )
    assert sorted(ranks) == [
        (1, "c", 2e20),
        (2, "d", 2e20),
        (3, "a", 1e9),
        (4, "b", 1e9),
    ]
