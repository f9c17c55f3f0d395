"""Readers for topic messages and committed consumer offsets, from files or Kafka."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.dates import to_utc_ntz

MESSAGE_SCHEMA = "topic STRING, partition_no INT, msg_offset BIGINT, msg_time TIMESTAMP_NTZ, msg_key BINARY, msg_value BINARY"
COMMIT_SCHEMA = "group_id STRING, topic STRING, partition_no INT, next_offset BIGINT"


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read messages from a Parquet file or directory, including redeliveries."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def read_commits(spark: SparkSession, path: str) -> DataFrame:
    """Read each consumer group's committed offsets: the next offset to consume per topic and partition."""
    return spark.read.schema(COMMIT_SCHEMA).parquet(path)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert batch or streaming Kafka source rows to the message schema, with timestamps in UTC."""
    return records.selectExpr(
        "topic",
        "partition AS partition_no",
        "offset AS msg_offset",
        f"{to_utc_ntz('timestamp')} AS msg_time",
        "key AS msg_key",
        "value AS msg_value",
    )


def stream_kafka(
    spark: SparkSession,
    servers: str,
    topics: Sequence[str],
    batch_size: int = 10_000_000,
) -> DataFrame:
    """Stream the topics from their earliest offsets. Requires Spark's Kafka connector on the classpath."""
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": batch_size,
    }
    return from_kafka_records(
        spark.readStream.format("kafka").options(**options).load()
    )
