"""Tests that compare scalar parsing and conversion rules against pure Python reference implementations."""

import json
import random
import struct
from datetime import datetime

import pyarrow as pa
import pytest

from quayside.endpoints import ENDPOINTS_BY_NAME, ENDPOINTS
from quayside.functions.dates import (
    DATE_FORMATS,
    parse_timestamp,
    seconds_between,
    to_utc_ntz,
)
from quayside.functions.numbers import format_double
from quayside.functions.records import fingerprint_only, whole_row
from quayside.functions.totals import exact_sum
from quayside.operators.responses import check_readable, extract_readable_records
from tests.support.compare import assert_same_rows, rows_of, settings
from tests.support.made_up import (
    MALFORMED_BODIES,
    EDGE_CASE_VALUES,
    make_df,
    make_response,
)
from tests.support.rules import (
    FIELDS,
    KEYS,
    Response,
    detect_date_format,
    md5,
    sent_name,
)


def evaluate(spark, values, expression):
    return rows_of(
        spark.createDataFrame(pa.table({"given": values})).selectExpr(
            "given", expression
        )
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("endpoint", ENDPOINTS, ids=lambda endpoint: endpoint.name)
def test_edge_case_values_match_reference_in_every_field(spark, endpoint, ansi):
    key_json = "".join(f'"{column}": 1, ' for column in KEYS[endpoint.name])
    bodies = [
        f'[{{{key_json}"{sent_name(column)}": {value}}}]'
        for column in FIELDS[endpoint.name]
        for value in EDGE_CASE_VALUES
    ]
    rows = [
        make_response(response_id, endpoint.name, body)
        for response_id, body in enumerate(bodies)
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        records = extract_readable_records(
            make_df(spark, "api_responses", rows), [endpoint], whole_row
        )
        actual_rows = rows_of(
            records.selectExpr(
                "response_id", *endpoint.data_columns, "if(is_valid, md5_hash, NULL)"
            )
        )
    records = [Response(**row).records[0] for row in rows]
    expected_rows = [
        (response_id, *record.values.values(), record.hash)
        for response_id, record in enumerate(records)
    ]
    assert [
        (bodies[actual[0]], actual, expected)
        for actual, expected in zip(sorted(actual_rows), expected_rows, strict=True)
        if actual != expected
    ] == []


def test_record_hashes_match_known_values(spark):
    item = {"order_id": "o1", "order_item_id": 1, "product_id": "p1", "seller_id": "s1"}
    item |= {"price": 10.5, "freight_value": 0.0}
    payment = {
        "order_id": "o1",
        "payment_sequential": 1,
        "payment_type": "card",
        "payment_value": 99.9,
    }
    feedback = {
        "feedback_id": "f1",
        "order_id": "o1",
        "customer_id": "c1",
        "feedback_score": 5,
    }
    order = {
        "order_id": "o1",
        "product_id": "p1",
        "quantity": 2,
        "order_date": "1/2/2018 3:04",
    }
    cases = [
        (
            "sellers",
            {"seller_id": "ab", "seller_city": "c"},
            "900150983cd24fb0d6963f7d28e17f72",
        ),
        (
            "sellers",
            {"seller_id": "a", "seller_city": "bc"},
            "900150983cd24fb0d6963f7d28e17f72",
        ),
        ("order_items", item, "1768acb2d72c206033f11bb90020a04e"),
        (
            "order_items",
            item | {"shipping_limit_date": None},
            "e7a23eb585c5daa5a49f2eb634d102e9",
        ),
        ("payments", payment, "bd556e8deeb12ee68b38ca512a91ed25"),
        (
            "feedback",
            feedback | {"feedback_date": "01/10/2018 03:04"},
            "4118ce863239a5a9566aa1920b301470",
        ),
        ("orders", order, "89d9fc82a0bbb9ebfa9ac7c2cb4c87fd"),
    ]
    rows = [
        make_response(response_id, endpoint, [record])
        for response_id, (endpoint, record, _) in enumerate(cases)
    ]
    records_df = extract_readable_records(
        make_df(spark, "api_responses", rows), ENDPOINTS, fingerprint_only
    )
    assert sorted(rows_of(records_df.select("response_id", "md5_hash"))) == list(
        enumerate(case[2] for case in cases)
    )


def test_accepts_only_strict_json(spark):
    # Fuzz the parser with synthetic, deliberately corrupted JSON.
    rng = random.Random(3)
    valid_json = (
        r'[{"a": -1.5e3, "|b": [true, null, {"c": "x\"\\"}]}, {"d": "[", "": false}]'
    )
    bodies = list(MALFORMED_BODIES)
    for _ in range(4000):
        chars = list(valid_json)
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(chars))
            chars[index : index + rng.randint(0, 2)] = rng.choice(
                [*"[]{}\",:\\ \n01.e-|'", "", "null", '"doc"']
            )
        bodies.append("".join(chars))
    rows = [
        make_response(response_id, "orders", body)
        for response_id, body in enumerate(bodies)
    ]
    expected_rows = [
        (r.body, r.failure, len(r.records)) for r in (Response(**row) for row in rows)
    ]
    checked_df = check_readable(make_df(spark, "api_responses", rows))
    assert_same_rows(
        rows_of(checked_df.select("body", "failure", "record_count")), expected_rows
    )
    assert all(failure for _, failure, _ in expected_rows[: len(MALFORMED_BODIES)])
    assert sum(failure is None for _, failure, _ in expected_rows) > 200


def test_long_strings_and_large_bodies_are_not_truncated(spark):
    comment = 'a "quoted" \\ line\n\U0001f600' * 50_000 + "x" * 21_000_000
    records = [{"feedback_id": str(n)} for n in range(20_000)] + [
        {"feedback_id": "x", "comments": comment}
    ]
    responses_df = make_df(
        spark, "api_responses", [make_response(1, "feedback", json.dumps(records))]
    )
    records_df = extract_readable_records(
        responses_df, [ENDPOINTS_BY_NAME["feedback"]], whole_row
    )
    assert rows_of(
        records_df.selectExpr("count_if(is_valid)", "max(md5(comments))")
    ) == [(20_001, md5(comment))]


def test_format_double_matches_python_repr(spark):
    rng = random.Random(1)
    values = [
        0.0,
        -0.0,
        1e-4,
        1e-3,
        1e7,
        1e16,
        2.0**62,
        2.0**63,
        -(2.0**63),
        1e23,
        2e23,
        1.5e300,
        float("-inf"),
    ]
    values += [
        rng.uniform(-10, 10) * 10.0**exponent
        for exponent in range(-20, 24)
        for _ in range(300)
    ]
    values += [
        float(f"{rng.randint(1, 999)}e{exponent}")
        for exponent in range(-40, 40)
        for _ in range(50)
    ]
    assert [
        (value, text)
        for value, text in evaluate(spark, values, format_double("given"))
        if text != repr(value)
    ] == []


def test_format_double_round_trips_at_all_magnitudes(spark):
    rng = random.Random(2)
    values = [
        struct.unpack("d", struct.pack("Q", rng.randrange(0x7FF << 52)))[0]
        for _ in range(3000)
    ]
    assert all(
        float(text) == value
        for value, text in evaluate(spark, values, format_double("given"))
    )


def test_timestamp_parsing_matches_python(spark):
    rng = random.Random(1)
    date_parts = "1 2 02 9 12".split() * 6 + [
        "0",
        "00",
        " 3",
        "13",
        "23",
        "24",
        "29",
        "30",
        "31",
        "59",
        "60",
        "001",
        "",
    ]
    token_values = {
        "y": "2024 2025 0001 1582 9999 0000 25".split(),
        "p": date_parts,
        "_": [" ", " ", "  ", "\t", "T", ""],
    }
    templates = ["y-p-p_p:p:p", "p/p/y_p:p", "p/p/y", "y-p-p", "y-p-p_p:p", "p/p/y_"]
    date_strings = [
        "".join(
            rng.choice(token_values.get(token, [token]))
            for token in rng.choice(templates)
        )
        for _ in range(20_000)
    ]
    parsed = evaluate(spark, date_strings, parse_timestamp("given", DATE_FORMATS))
    assert [
        (text, timestamp)
        for text, timestamp in parsed
        if timestamp != detect_date_format(text)[1]
    ] == []
    assert sum(timestamp is not None for _, timestamp in parsed) > 3000


def test_time_arithmetic_ignores_daylight_saving(spark):
    duration_expr = seconds_between(
        "TIMESTAMP_NTZ'2025-03-09 02:30:00'", "TIMESTAMP_NTZ'2025-03-09 04:00:00.25'"
    )
    utc_expr = to_utc_ntz("TIMESTAMP'2025-11-02 01:30:00-05:00'")
    assert rows_of(spark.sql(f"SELECT {duration_expr}, {utc_expr}")) == [
        (5400.25, datetime(2025, 11, 2, 6, 30))
    ]


@pytest.mark.parametrize(
    ("amounts", "total"),
    [
        ("0.1, 0.2, NULL", 0.3),
        ("NULL", 0.0),
        ("9e19, 9e19, 1", 1.8e20),
        ("9e19, 9e19, -9e19, -9e19, 1e-18", 1e-18),
    ],
)
def test_sums_are_exact_and_do_not_overflow(spark, amounts, total):
    amounts_df = spark.sql(
        f"SELECT explode(CAST(array({amounts}) AS ARRAY<DECIMAL(38, 18)>)) AS amount"
    )
    assert amounts_df.selectExpr(exact_sum("amount")).first()[0] == total
