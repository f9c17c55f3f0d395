"""Batch jobs on topics: publish, archive, read as a table, and an end-to-end check."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.endpoints import ORDER_ITEMS, ORDERS, Endpoint
from quayside.functions.dates import in_date_range
from quayside.functions.records import whole_row
from quayside.functions.sql import literal
from quayside.functions.text import decode_utf8
from quayside.operators.frames import cast_decimals_to_double, create_small_dataframe
from quayside.operators.messages import (
    MESSAGE_ID,
    PARTITION,
    count_deliveries,
    get_next_messages,
    parse_messages,
)
from quayside.sinks.outputs import append_missing, replace_table
from quayside.sinks.topics import to_kafka_records, build_next_message
from quayside.sinks.versions import VersionedFolder
from quayside.sources.dataset import Dataset
from quayside.workspace import new_scratch_path

logger = logging.getLogger(__name__)

MESSAGES = "messages"
COMMITS = "commits"
RECEIVED = "received"
CHECK_TOPIC = "heartbeat"
CHECK_PARTITION = 0
CHECK_TEXT = "Hello!"
CHECK_GROUP = "new_group"

# The leading underscore makes Spark ignore this directory when reading the message archive.
REDELIVERIES = "_redeliveries/counts"


def publish_text(
    topic_log: VersionedFolder,
    topic: str,
    partition_no: int,
    text: str,
    initial: DataFrame,
) -> int:
    """Append one message to a persisted topic and return its offset. A new topic is seeded with ``initial``."""
    with topic_log.transaction(operation="publish") as transaction:
        if MESSAGES in transaction.draft.sections:
            new_messages_df = build_next_message(
                topic_log.read(MESSAGES), topic, partition_no, text
            )
        else:
            new_messages_df = initial.union(
                build_next_message(initial, topic, partition_no, text)
            )
        offset_expr = f"max(if(partition_no = {partition_no}, msg_offset, NULL))"
        return transaction.append(
            MESSAGES, new_messages_df, {"offset": offset_expr}
        ).metrics["offset"]


def consume_one(
    topic_log: VersionedFolder,
    topic: str,
    partition_no: int,
    groups_df: DataFrame,
    commits_df: DataFrame,
) -> DataFrame:
    """Consume one persisted message per consumer group, starting at its committed offset, and commit the new offsets.

    A message that cannot be decoded is reported as a failure and has a null ``message_text``. The offset still
    advances, so a poison message cannot block the group indefinitely.
    """
    offset_keys = ["group_id", *PARTITION]
    partition_commits_df = commits_df.filter(
        f"topic = {literal(topic)} AND partition_no = {partition_no}"
    ).selectExpr("*", "false AS reads")
    # There is only one commit per group regardless of log size, so coalesce to a single task to avoid a shuffle.
    offsets_df = (
        groups_df.selectExpr(
            "group_id",
            f"{literal(topic)} AS topic",
            f"{partition_no} AS partition_no",
            "true AS reads",
        )
        .unionByName(partition_commits_df, allowMissingColumns=True)
        .coalesce(1)
        .groupBy(*offset_keys)
        .agg(
            F.expr("max(next_offset) AS next_offset"), F.expr("bool_or(reads) AS reads")
        )
        .filter("reads")
    )
    messages_df = topic_log.read(MESSAGES).filter(
        f"topic = {literal(topic)} AND partition_no = {partition_no}"
    )
    received_df = get_next_messages(messages_df, offsets_df).selectExpr(
        *offset_keys,
        "msg_offset",
        f"{decode_utf8('msg_value')} AS message_text",
        "msg_offset + 1 AS next_offset",
    )
    with topic_log.transaction(operation="consume") as transaction:
        write_result = transaction.replace(
            RECEIVED,
            received_df,
            metrics={"failures": "count_if(message_text IS NULL)"},
        )
        new_commits_df = topic_log.read(RECEIVED, transaction.draft).select(
            *commits_df.columns
        )
        transaction.replace(
            COMMITS,
            commits_df.join(new_commits_df, offset_keys, "left_anti").unionByName(
                new_commits_df
            ),
        )
        transaction.draft.notes.update(write_result.metrics)
    if write_result.metrics["failures"]:
        logger.error(
            "%s: %d groups got a message that is no UTF-8 text",
            topic,
            write_result.metrics["failures"],
        )
    return topic_log.read(RECEIVED)


def topic_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check the heartbeat topic end to end: publish one message, then consume one per consumer group.

    Uses a persisted copy of the topic and its committed offsets, so a later run with the same ``output``
    resumes from there. A lagging group receives an older message than the one just published.
    """
    dataset = Dataset(spark, data_dir)
    topic_log = VersionedFolder(spark, output or new_scratch_path(spark, "topic-check"))
    heartbeats_df = dataset.messages().filter(f"topic = {literal(CHECK_TOPIC)}")
    published_offset = publish_text(
        topic_log, CHECK_TOPIC, CHECK_PARTITION, CHECK_TEXT, initial=heartbeats_df
    )
    commits_df = (
        topic_log.read(COMMITS)
        if COMMITS in topic_log.current().sections
        else dataset.commits()
    )
    groups_df = commits_df.select("group_id").union(
        create_small_dataframe(spark, [{"group_id": CHECK_GROUP}], "group_id STRING")
    )
    return consume_one(
        topic_log, CHECK_TOPIC, CHECK_PARTITION, groups_df, commits_df
    ).selectExpr(
        "group_id",
        "msg_offset",
        "message_text",
        f"msg_offset = {published_offset} AS is_sent_message",
        "next_offset",
    )


def publish_orders_to_topic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish every staged order as a JSON message, and return the messages as a consumer would deserialise them."""
    records_df = to_kafka_records(Dataset(spark, data_dir).staged(ORDERS), ORDERS)
    published_df = replace_table(
        records_df, output or new_scratch_path(spark, "orders-topic")
    )
    logger.info("orders: all messages are published")
    schema = ", ".join(
        f"{field.sent_name} {field.type.sql_type}" for field in ORDERS.fields
    )
    return (
        published_df.selectExpr(
            "topic",
            "key IS NOT NULL AS has_key",
            f"{decode_utf8('value')} AS value_text",
        )
        .selectExpr("*", f"from_json(value_text, {literal(schema)}) AS sent")
        .selectExpr(
            "sent.order_id",
            "topic",
            "has_key",
            "value_text",
            "sent.* EXCEPT (order_id)",
        )
    )


def archive_topic_messages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_day: date | None = None,
) -> DataFrame:
    """Archive deduplicated messages, raw and decoded, partitioned by topic and date, and return the archive.

    Invalid UTF-8 decodes to null, never to replacement characters. Archived messages are immutable but can be
    redelivered at any time, so delivery counts above one are appended to a separate table and the maximum
    is returned as ``deliveries``. Messages before ``first_day`` are skipped.
    """
    deliveries_df = (
        Dataset(spark, data_dir).messages().filter(in_date_range("msg_time", first_day))
    )
    messages_df = deliveries_df.distinct().selectExpr(
        *MESSAGE_ID,
        "msg_time",
        "date(msg_time) AS msg_date",
        f"{decode_utf8('msg_key')} AS key_text",
        f"{decode_utf8('msg_value')} AS value_text",
        "length(msg_value) AS value_bytes",
        "msg_key",
        "msg_value",
    )
    # The rebalance hint avoids small files while still splitting partitions that are too large for one task.
    partition_columns = ["topic", "msg_date"]
    output_path = output or new_scratch_path(spark, "topic-archive")
    counts_df = count_deliveries(
        deliveries_df.selectExpr(*MESSAGE_ID, "date(msg_time) AS msg_date")
    ).filter("deliveries > 1")
    date_filter = in_date_range("msg_date", first_day)
    archive_df = append_missing(
        messages_df.hint("rebalance", *partition_columns),
        output_path,
        MESSAGE_ID,
        partition_columns,
        date_filter,
    )
    counts_df = append_missing(
        counts_df,
        f"{output_path}/{REDELIVERIES}",
        [*MESSAGE_ID, "deliveries"],
        within=date_filter,
    )
    # An empty-string partition value is read back as null.
    return (
        archive_df.selectExpr(
            "coalesce(topic, '') AS topic", "* EXCEPT (topic, msg_key, msg_value)"
        )
        .join(
            counts_df.groupBy(*MESSAGE_ID).agg(F.expr("max(deliveries) AS deliveries")),
            list(MESSAGE_ID),
            "left",
        )
        .fillna({"deliveries": 1})
    )


def parse_topic_as_table(messages: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Parse the endpoint's topic into one typed row per distinct message.

    A corrupt message has null data columns, and keeps its ``failure`` and its raw bytes as ``corrupt_value``.
    """
    return parse_messages(
        messages.drop("msg_key").distinct(), [endpoint], whole_row
    ).selectExpr(
        "partition_no",
        "msg_offset",
        "msg_time",
        "failure IS NULL AS is_valid",
        *(f"record.{column}" for column in endpoint.data_columns),
        "failure",
        "if(failure IS NULL, NULL, msg_value) AS corrupt_value",
    )


def read_order_item_topic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the order item topic as a typed table. The persisted copy also keeps the raw bytes of corrupt messages."""
    parsed_df = parse_topic_as_table(Dataset(spark, data_dir).messages(), ORDER_ITEMS)
    written_df = replace_table(
        parsed_df, output or new_scratch_path(spark, "order-item-topic")
    )
    return cast_decimals_to_double(written_df.drop("failure", "corrupt_value"))
