"""Lag metrics for staging loads and consumer groups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.endpoints import FEEDBACK, LOAD_TIME_COLUMN, ORDERS, Endpoint
from quayside.functions.dates import seconds_between
from quayside.operators.joins import skew_aware_join
from quayside.operators.messages import MESSAGE_ID, PARTITION, with_offset_segment
from quayside.operators.windows import SlicedWindow, running_sum
from quayside.sources.dataset import Dataset

BUSINESS_DATE_COLUMNS = {ORDERS: "order_date", FEEDBACK: "feedback_date"}
LATE_AFTER_HOURS = 24


def staging_load_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag from business date to latest load time for orders and feedback, per load date.

    The median is exact. It is derived from a cumulative count over the distinct lag values, because Spark's
    ``median`` would hold all of a day's values in a single task's memory.
    """

    def lag_exprs(endpoint: Endpoint) -> list[str]:
        seconds = seconds_between(BUSINESS_DATE_COLUMNS[endpoint], LOAD_TIME_COLUMN)
        return [
            f"date({LOAD_TIME_COLUMN}) AS load_date",
            f"double({seconds}) / 3600 AS hours",
        ]

    group_keys = ["table_name", "load_date"]
    lags = (
        Dataset(spark, data_dir)
        .all_staged(lag_exprs, list(BUSINESS_DATE_COLUMNS))
        .filter("hours IS NOT NULL")
    )
    daily_stats = lags.groupBy(*group_keys).agg(
        F.expr("count(1) AS row_count"),
        F.expr(f"count_if(hours > {LATE_AFTER_HOURS}) AS late_rows"),
        F.expr("max(hours) AS max_lag_hours"),
    )
    lag_counts = lags.groupBy(*group_keys, "hours").agg(F.expr("count(1) AS ties"))
    ranked = SlicedWindow(lags, group_keys, ["hours"]).add(
        lag_counts, last_rank=running_sum("ties")
    )
    return (
        skew_aware_join(ranked, daily_stats, group_keys, "inner")
        .filter("2 * last_rank >= row_count AND 2 * (last_rank - ties) <= row_count")
        .groupBy(*group_keys, "row_count", "late_rows")
        .agg(
            F.expr("avg(hours) AS median_lag_hours"),
            F.expr("max(max_lag_hours) AS max_lag_hours"),
        )
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer group's unread message count and oldest unread time for every partition of its topics.

    Offsets have gaps, so messages are counted instead of subtracting offsets.
    """
    dataset = Dataset(spark, data_dir)
    commits = dataset.commits()
    commit_keys = ["group_id", *PARTITION]
    segment_stats = (
        with_offset_segment(
            dataset.messages().select(*MESSAGE_ID, "msg_time").distinct(), commits
        )
        .groupBy(*PARTITION, "stretch")
        .agg(
            F.expr("count(1) AS messages"),
            F.expr("max(msg_offset) AS top"),
            F.expr("min(msg_time) AS oldest"),
        )
    )
    is_unread = "next_offset IS NULL OR stretch >= next_offset"
    return (
        segment_stats.join(commits.select("group_id", "topic").distinct(), "topic")
        .join(commits, commit_keys, "full")
        .groupBy(*commit_keys, "next_offset")
        .agg(
            F.expr("max(top) AS last_offset"),
            F.expr(
                f"coalesce(sum(messages) FILTER (WHERE {is_unread}), 0) AS unread_messages"
            ),
            F.expr(f"min(oldest) FILTER (WHERE {is_unread}) AS oldest_unread_time"),
        )
    )
