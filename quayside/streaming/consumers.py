"""Streams that pass messages on or count them.

A row may be redelivered any time later, so no watermark limits how long a message's id is remembered.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.endpoints import TOPIC_ENDPOINTS
from quayside.functions.records import nothing_more
from quayside.functions.sql import literal
from quayside.functions.text import decode_utf8
from quayside.operators.messages import (
    MESSAGE_ID,
    PARTITION,
    dead_letters,
    parse_messages,
)
from quayside.sinks.outputs import replace_table
from quayside.sinks.versions import ROWS, Transaction, VersionedFolder
from quayside.sources.dataset import Dataset
from quayside.streaming.runtime import (
    Batch,
    start_append_stream,
    start_foreach_batch,
    read_message_stream,
)
from quayside.workspace import new_scratch_path

DEFAULT_GROUP = "staging_loader"

_MESSAGE = "topic STRING, partition_no INT, msg_offset BIGINT, msg_time TIMESTAMP_NTZ"


def start_dead_letters(
    messages: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Appends each record topic message that cannot be loaded, once, to ``<output>/dead_letters``."""
    unusable = dead_letters(
        parse_messages(messages, TOPIC_ENDPOINTS, nothing_more)
    ).dropDuplicates(list(MESSAGE_ID))
    return start_append_stream(
        unusable, f"{output}/dead_letters", f"{output}/checkpoints/dead_letters", every
    )


def stream_dead_letters(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Diverts the messages that hold no valid record, with their raw bytes, and lists them with their reasons."""
    output = output or new_scratch_path(spark, "dead-letters")
    start_dead_letters(
        read_message_stream(Dataset(spark, data_dir), source), output
    ).awaitTermination()
    return spark.read.schema(f"{_MESSAGE}, reason STRING, bad_field STRING").parquet(
        f"{output}/dead_letters"
    )


def catch_up_group(
    messages: DataFrame, commits: DataFrame, group: str, output: str
) -> DataFrame:
    """Reads what a consumer group has not read yet, commits its new position, and returns all it has received.

    The decoded messages go to ``<output>/<group>/messages`` and the commits to ``<output>/<group>/commits``.
    Across restarts the checkpoint tells what was read, not the new commits, which a late row may lie below.
    """
    home = f"{output}/{group}"
    positions = commits.filter(f"group_id = {literal(group)}").select(
        *PARTITION, "next_offset"
    )
    unread = (
        messages.join(positions, list(PARTITION), "left")
        .filter("next_offset IS NULL OR msg_offset >= next_offset")
        .selectExpr(
            *MESSAGE_ID, "msg_time", f"{decode_utf8('msg_value')} AS value_text"
        )
        .dropDuplicates(list(MESSAGE_ID))
    )
    start_append_stream(
        unread, f"{home}/messages", f"{home}/checkpoint", every=None
    ).awaitTermination()

    received = messages.sparkSession.read.schema(unread.schema).parquet(
        f"{home}/messages"
    )
    reached = (
        positions.union(received.selectExpr(*PARTITION, "msg_offset + 1"))
        .groupBy(F.lit(group).alias("group_id"), *PARTITION)
        .agg(F.expr("max(next_offset) AS next_offset"))
    )
    replace_table(reached, f"{home}/commits")
    return received


def stream_resume_consumer_group(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    source: DataFrame | None = None,
    group: str = DEFAULT_GROUP,
) -> DataFrame:
    """Resumes a consumer group in all topics, from the earliest offset where it has no commit."""
    data = Dataset(spark, data_dir)
    output = output or new_scratch_path(spark, "consumers")
    return catch_up_group(
        read_message_stream(data, source), data.commits(), group, output
    )


def start_throughput(
    messages: DataFrame,
    windows: VersionedFolder,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Keeps a table of deliveries, messages and bytes per topic and hour up to date."""
    sizes = messages.selectExpr(
        *MESSAGE_ID,
        "msg_time",
        "coalesce(length(msg_value), 0) AS bytes",
        "msg_key IS NULL AS is_unkeyed",
    )
    first_deliveries = sizes.dropDuplicates(list(MESSAGE_ID)).selectExpr(
        "*", "true AS is_message"
    )
    hours = (
        first_deliveries.union(sizes.selectExpr("*", "false"))
        .groupBy("topic", F.window("msg_time", "1 hour"))
        .agg(
            F.expr("count_if(NOT is_message) AS deliveries"),
            F.expr("count_if(is_message) AS messages"),
            F.expr("sum(if(is_message, bytes, 0)) AS value_bytes"),
            F.expr("count_if(is_message AND is_unkeyed) AS unkeyed_messages"),
        )
        .selectExpr("topic", "window.start AS window_start", "* EXCEPT (topic, window)")
    )

    def handle(batch: Batch) -> None:
        def publish(transaction: Transaction) -> None:
            transaction.replace(ROWS, batch.rows)

        batch.commit(windows, publish)

    # There is one row per topic and hour, so each batch can afford to publish them all.
    return start_foreach_batch(hours, handle, checkpoint, every, mode="complete")


def stream_topic_throughput(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Counts deliveries, distinct messages, bytes and unkeyed messages per topic and hour, late rows included."""
    output = output or new_scratch_path(spark, "throughput")
    messages = read_message_stream(Dataset(spark, data_dir), source)
    windows = VersionedFolder(spark, f"{output}/throughput")
    start_throughput(
        messages, windows, f"{output}/checkpoints/throughput"
    ).awaitTermination()
    return windows.read()
