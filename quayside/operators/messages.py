"""Parsing of topic messages into typed records, and consumer group offset lookups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.endpoints import Endpoint
from quayside.functions.json_values import parse_object_tokens
from quayside.functions.records import (
    MemberBuilder,
    RecordExpressions,
    parse_record,
    decode_tokens,
)
from quayside.functions.sql import derive_columns, let, literal, switch
from quayside.functions.text import decode_utf8

PARTITION = ("topic", "partition_no")
MESSAGE_ID = (*PARTITION, "msg_offset")
MESSAGE_ORDER = ("msg_time", "partition_no", "msg_offset")


def filter_by_topics(messages: DataFrame, endpoints: Sequence[Endpoint]) -> DataFrame:
    """Filter messages to the endpoints' topics. The predicate is pushed down to the scan."""
    return messages.filter(
        f"topic IN ({', '.join(literal(endpoint.name) for endpoint in endpoints)})"
    )


def count_deliveries(messages: DataFrame) -> DataFrame:
    """Deduplicate messages and add a ``deliveries`` count. Redelivered rows are exact duplicates."""
    return messages.groupBy(*messages.columns).agg(F.expr("count(1) AS deliveries"))


def parse_messages(
    messages: DataFrame, endpoints: Sequence[Endpoint], build_members: MemberBuilder
) -> DataFrame:
    """Parse batch or streaming messages from the endpoints' topics, adding ``failure``, ``bad_field`` and ``record``.

    ``failure`` is no_value, bad_utf8, bad_json or invalid_record. For invalid_record, ``bad_field`` names the
    first invalid field. ``record`` is non-null if and only if ``failure`` is null.
    """

    def with_bad_field(record: RecordExpressions) -> dict[str, str]:
        return {"bad_field": record.first_bad_field} | build_members(record)

    text = decode_utf8("msg_value")
    tokens = switch(
        "topic",
        {
            e.name: parse_object_tokens(text, [f.sent_name for f in e.fields])
            for e in endpoints
        },
    )
    record_expr = switch(
        "topic", {e.name: parse_record(e, with_bad_field) for e in endpoints}
    )
    failure_expr = f"""CASE
        WHEN found.is_valid THEN NULL
        WHEN found IS NOT NULL THEN 'invalid_record'
        WHEN coalesce(length(msg_value), 0) = 0 THEN 'no_value'
        WHEN {text} IS NULL THEN 'bad_utf8'
        ELSE 'bad_json'
    END"""
    columns = {
        "failure": failure_expr,
        "bad_field": "found.bad_field",
        "record": "if(found.is_valid, found, NULL)",
    }
    return (
        filter_by_topics(messages, endpoints)
        .selectExpr("*", f"{tokens} AS _tokens")
        .selectExpr("*", f"{decode_tokens('_tokens')} AS _sent")
        .selectExpr(
            "*",
            f"{let('sent', '_sent', f'if(sent IS NULL, NULL, {record_expr})')} AS _record",
        )
        .selectExpr(
            "* EXCEPT (_tokens, _sent, _record)",
            derive_columns("found", "_record", columns),
        )
    )


def extract_valid_records(parsed_messages: DataFrame) -> DataFrame:
    """Return the valid records with their message's topic, partition, offset and timestamp."""
    return parsed_messages.filter("failure IS NULL").selectExpr(
        *MESSAGE_ID, "msg_time", "record.*"
    )


def dead_letters(parsed_messages: DataFrame) -> DataFrame:
    """Return the messages that failed parsing or validation, with the failure reason and raw bytes."""
    return parsed_messages.filter("failure IS NOT NULL").selectExpr(
        *MESSAGE_ID,
        "msg_time",
        "failure AS reason",
        "bad_field",
        "msg_key",
        "msg_value",
    )


def with_offset_segment(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Add ``stretch``: the highest offset committed by any group at or below the message's offset, or null if none.

    Committed offsets split a partition into segments that each group has consumed either fully or not at all,
    so the log can be aggregated once per segment instead of once per group. There is at most one commit per
    group and partition, regardless of log size.
    """
    boundaries = commits.groupBy(*PARTITION).agg(
        F.expr("collect_set(next_offset) AS borders")
    )
    return messages.join(boundaries, list(PARTITION), "left").selectExpr(
        "* EXCEPT (borders)",
        "array_max(filter(borders, border -> border <= msg_offset)) AS stretch",
    )


def get_next_messages(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the next message for each consumer position (group, topic, partition, ``next_offset``).

    Picks the first message at or after ``next_offset``, or the earliest if there is no such message or no commit.
    """
    segment_heads = (
        with_offset_segment(messages, positions)
        .groupBy(*PARTITION, "stretch")
        .agg(F.expr("min(struct(msg_offset, msg_value)) AS head"))
    )
    return (
        positions.join(segment_heads, list(PARTITION))
        .groupBy("group_id", *PARTITION)
        .agg(
            F.expr(
                "coalesce(min(head) FILTER (WHERE stretch >= next_offset), min(head)) AS message"
            )
        )
        .selectExpr("group_id", *PARTITION, "message.*")
    )
