"""Tests for publishing and consuming topic messages, and for conversion to and from Kafka records."""

import json
from datetime import datetime
from unittest.mock import Mock, call

import pytest

from quayside.endpoints import ORDERS, TOPIC_ENDPOINTS
from quayside.plans.topics import (
    archive_topic_messages,
    publish_orders_to_topic,
    parse_topic_as_table,
    topic_round_trip,
)
from quayside.sinks.topics import to_kafka_records, send_to_kafka
from quayside.sources.dataset import Dataset
from quayside.sources.topics import from_kafka_records, stream_kafka
from tests.support import expected
from tests.support.compare import assert_same_rows, rows_of
from tests.support.made_up import make_message, write_dataset


def test_round_trip_resumes_from_committed_offset(spark, tmp_path, caplog):
    # The invalid UTF-8 message is synthetic.
    heartbeats = [
        make_message("heartbeat", 4, b"\xff"),
        make_message("heartbeat", 7, b"up"),
    ]
    data_dir = write_dataset(tmp_path / "data", topic_messages=heartbeats)
    results = [
        rows_of(topic_round_trip(spark, data_dir, str(tmp_path / "check")))
        for _ in range(3)
    ]
    assert results == [
        [("new_group", 4, None, False, 5)],
        [("new_group", 7, "up", False, 8)],
        [("new_group", 8, "Hello!", False, 9)],
    ]
    assert caplog.text.count("no UTF-8 text") == 1


def test_published_orders_round_trip_unchanged(spark, dataset):
    published_df = publish_orders_to_topic(spark, dataset)
    stored_orders = expected.InMemoryDataset(dataset).stored["orders"]
    expected_rows = [
        [row[column] for column in ORDERS.data_columns]
        for row in stored_orders.values()
    ]
    assert_same_rows(rows_of(published_df.select(*ORDERS.data_columns)), expected_rows)
    for order_id, topic, has_key, text in rows_of(
        published_df.select("order_id", "topic", "has_key", "value_text")
    ):
        row = {
            column: stored_orders[order_id, 0][column] for column in ORDERS.data_columns
        }
        row["order_date"] = row["order_date"] and row["order_date"].isoformat(
            " ", "seconds"
        )
        assert (topic, has_key, json.loads(text)) == ("orders", False, row)


@pytest.mark.parametrize(
    "endpoint", TOPIC_ENDPOINTS, ids=lambda endpoint: endpoint.name
)
def test_kafka_serialization_round_trips(spark, hostile, endpoint):
    staged_df = Dataset(spark, hostile).staged(endpoint)
    kafka_df = to_kafka_records(staged_df, endpoint).selectExpr(
        "*",
        "0 AS partition",
        "xxhash64(value) AS offset",
        "TIMESTAMP'2025-07-01 12:00:00Z' AS timestamp",
    )
    parsed_df = parse_topic_as_table(from_kafka_records(kafka_df), endpoint)
    assert rows_of(parsed_df.select("is_valid", "msg_time").distinct()) == [
        (True, datetime(2025, 7, 1, 12))
    ]
    assert_same_rows(
        rows_of(parsed_df.select(*endpoint.data_columns)),
        rows_of(staged_df.select(*endpoint.data_columns)),
    )


def test_round_trip_stays_within_spark_job_limit(spark, hostile):
    spark.sparkContext.setJobGroup("round-trip", "")
    try:
        topic_round_trip(spark, hostile).collect()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("round-trip")) <= 11


def test_archive_counts_redeliveries_across_runs(spark, tmp_path):
    delivered_once = make_message("orders", 1, b"a")
    redelivered = make_message("orders", 2, b"b")
    for deliveries in (1, 2, 4):
        data_dir = write_dataset(
            tmp_path / f"data{deliveries}",
            topic_messages=[delivered_once, *[redelivered] * deliveries],
        )
        archive_df = archive_topic_messages(spark, data_dir, str(tmp_path / "archive"))
        assert sorted(rows_of(archive_df.select("msg_offset", "deliveries"))) == [
            (1, 1),
            (2, deliveries),
        ]


def test_kafka_reads_from_earliest_offset_and_writes_with_acks_all():
    # The broker address is a placeholder.
    mock_spark = Mock()
    mock_df = Mock()
    broker_options = {"kafka.bootstrap.servers": "broker.invalid:9092"}
    stream_kafka(
        mock_spark, *broker_options.values(), ["orders", "payments"], batch_size=5
    )
    read_options = {
        "subscribe": "orders,payments",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": 5,
    }
    mock_spark.readStream.assert_has_calls(
        call.format("kafka")
        .options(**broker_options, **read_options)
        .load()
        .call_list()
    )
    send_to_kafka(mock_df, *broker_options.values())
    mock_df.write.assert_has_calls(
        call.format("kafka")
        .options(**broker_options, **{"kafka.acks": "all"})
        .save()
        .call_list()
    )
