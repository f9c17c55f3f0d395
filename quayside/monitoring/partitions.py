"""Health metrics for topic partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.messages import MESSAGE_ID, PARTITION, count_deliveries
from quayside.operators.windows import SlicedWindow, lag
from quayside.sources.dataset import Dataset


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each partition's offset gaps, redeliveries, out-of-order timestamps and share of the topic's messages.

    A large gap may indicate message loss. Out-of-order timestamps matter because upserts are ordered by
    producer time, so a message can be superseded by one with a lower offset.
    """
    deliveries = Dataset(spark, data_dir).messages().select(*MESSAGE_ID, "msg_time")
    return (
        SlicedWindow(deliveries, PARTITION, ["msg_offset"])
        .add(count_deliveries(deliveries), before=lag("struct(msg_offset, msg_time)"))
        .selectExpr("*", "coalesce(msg_offset - before.msg_offset - 1, 0) AS skipped")
        .groupBy(*PARTITION)
        .agg(
            F.expr("count(1) AS messages"),
            F.expr("sum(deliveries - 1) AS redeliveries"),
            F.expr("count_if(skipped > 0) AS gaps"),
            F.expr("sum(skipped) AS missing_offsets"),
            F.expr("max(skipped) AS largest_gap"),
            F.expr("count_if(msg_time < before.msg_time) AS time_reversals"),
        )
        .selectExpr(
            "*", "messages / sum(messages) OVER (PARTITION BY topic) AS topic_share"
        )
    )
