"""Publish messages to Kafka or to a file-backed topic."""

from pyspark.sql import DataFrame

from quayside.endpoints import Endpoint
from quayside.functions.dates import to_utc_ntz
from quayside.functions.sql import literal, struct


def to_kafka_records(df: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Serialize staging rows as unkeyed JSON records for the endpoint's topic, in Spark's Kafka sink schema.

    Fields use their API names, nulls are written explicitly, and audit columns are excluded.
    """
    fields = {
        field.sent_name: field.type.to_send(field.column) for field in endpoint.fields
    }
    return df.selectExpr(
        f"{literal(endpoint.name)} AS topic",
        "binary(NULL) AS key",
        f"binary(to_json({struct(fields)}, map('ignoreNullFields', 'false'))) AS value",
    )


def send_to_kafka(records: DataFrame, bootstrap_servers: str) -> None:
    """Send the records and block until all are acknowledged. Requires Spark's Kafka connector."""
    records.write.format("kafka").options(
        **{"kafka.bootstrap.servers": bootstrap_servers, "kafka.acks": "all"}
    ).save()


def build_next_message(
    messages: DataFrame, topic: str, partition_no: int, payload: str
) -> DataFrame:
    """Build one unkeyed message row at the partition's next offset, or at offset 0 if the partition is empty."""
    return messages.filter(
        f"topic = {literal(topic)} AND partition_no = {partition_no}"
    ).selectExpr(
        f"{literal(topic)} AS topic",
        f"{partition_no} AS partition_no",
        "coalesce(max(msg_offset) + 1, 0) AS msg_offset",
        f"{to_utc_ntz('current_timestamp()')} AS msg_time",
        "binary(NULL) AS msg_key",
        f"binary({literal(payload)}) AS msg_value",
    )
