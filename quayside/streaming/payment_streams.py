"""Streaming jobs for the payments topic."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.endpoints import HASH_COLUMN, ORDERS, PAYMENTS
from quayside.functions.records import nothing_more, whole_row
from quayside.operators.frames import cast_decimals_to_double
from quayside.operators.joins import prefilter_by_keys
from quayside.operators.messages import (
    MESSAGE_ID,
    parse_messages,
    extract_valid_records,
)
from quayside.sinks.versions import ROWS, Transaction, VersionedFolder
from quayside.sources.dataset import Dataset
from quayside.streaming.runtime import (
    Batch,
    get_batch_dates,
    start_foreach_batch,
    read_message_stream,
)
from quayside.workspace import cached, new_scratch_path

MAX_PAYMENT_LEAD = timedelta(minutes=10)
MAX_PAYMENT_LAG = timedelta(hours=24)

SEEN = "seen"


def start_new_payments(
    messages: DataFrame,
    staged: DataFrame,
    sink: VersionedFolder,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append each payment version to the sink once per row hash, skipping hashes already in ``staged``.

    A version usually has one hash, but values that compare equal, such as 0.0 and -0.0, can hash differently.
    """
    records = extract_valid_records(parse_messages(messages, [PAYMENTS], whole_row))

    def process_batch(batch: Batch) -> None:
        def append_new_payments(transaction: Transaction) -> None:
            with cached(batch.rows) as batch_df:
                staged_hashes = prefilter_by_keys(
                    staged.select(HASH_COLUMN), batch_df, [HASH_COLUMN]
                ).distinct()
                transaction.append(
                    ROWS,
                    batch_df.join(staged_hashes, HASH_COLUMN, "left_anti").select(
                        *PAYMENTS.columns
                    ),
                )

        batch.commit(sink, append_new_payments)

    return start_foreach_batch(
        records.select(*PAYMENTS.columns).dropDuplicates(),
        process_batch,
        checkpoint,
        every,
    )


def stream_new_payments(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Write and return the payment versions from the topic that are not in staging.

    A version with multiple new row hashes is returned with the smallest one.
    """
    dataset = Dataset(spark, data_dir)
    output = output or new_scratch_path(spark, "new-payments")
    messages = read_message_stream(dataset, source)
    sink = VersionedFolder(spark, f"{output}/new_payments")
    start_new_payments(
        messages, dataset.staged(PAYMENTS), sink, f"{output}/checkpoints/new_payments"
    ).awaitTermination()
    return cast_decimals_to_double(
        sink.read()
        .groupBy(*PAYMENTS.data_columns)
        .agg(F.min(HASH_COLUMN).alias(HASH_COLUMN))
    )


def start_payment_match(
    messages: DataFrame,
    sink: VersionedFolder,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Join order messages to payment messages within the time bounds and append the matches to the sink.

    Late data must not be dropped, so stream-stream join state could never be evicted. Processed messages are instead
    stored in a table alongside the matches, clustered by date, and each batch reads only the dates near its own.
    """

    def process_batch(batch: Batch) -> None:
        batch.commit(sink, partial(_match_batch, messages=batch.rows))

    return start_foreach_batch(messages, process_batch, checkpoint, every)


def _match_batch(transaction: Transaction, messages: DataFrame) -> None:
    """Record the batch's new messages as seen and append the matches that involve at least one of them."""
    folder = transaction.folder
    common_columns = [
        *MESSAGE_ID,
        "msg_time",
        "date(msg_time) AS msg_date",
        "key_id AS order_id",
    ]
    orders = extract_valid_records(
        parse_messages(messages, [ORDERS], nothing_more)
    ).selectExpr(*common_columns)
    payments = extract_valid_records(parse_messages(messages, [PAYMENTS], whole_row))
    payments = payments.selectExpr(
        *common_columns, "payment_sequential", "double(payment_value) AS payment_value"
    )

    with cached(
        payments.unionByName(orders, allowMissingColumns=True).distinct()
    ) as incoming:
        existing = incoming.limit(0)
        if transaction.draft.rows(SEEN):
            in_date_range = F.col("msg_date").isin(
                _get_adjacent_days(get_batch_dates(incoming, "msg_time"))
            )
            existing = folder.read(SEEN, transaction.draft).filter(in_date_range)
        unseen = incoming.join(existing, list(MESSAGE_ID), "left_anti").hint(
            "rebalance", "msg_date"
        )
        new = folder.read_written(
            transaction.append(SEEN, unseen.sortWithinPartitions("msg_date"))
        )
    transaction.append(
        ROWS,
        _join_within_time_bounds(new, new.union(existing)).union(
            _join_within_time_bounds(existing, new)
        ),
    )


def _get_adjacent_days(days: set[date]) -> set[date]:
    margin_days = max(MAX_PAYMENT_LEAD, MAX_PAYMENT_LAG).days + 1
    ordinals = {
        day.toordinal() + offset
        for day in days
        for offset in range(-margin_days, margin_days + 1)
    }
    return {
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    }


def _join_within_time_bounds(
    order_side: DataFrame, payment_side: DataFrame
) -> DataFrame:
    """Join orders to payments within the allowed lead and lag.

    Including the day in the join key limits fan-out for hot order IDs. Spark splits any remaining skewed partitions.
    """
    lower_bound = F.col("order_time") - F.lit(MAX_PAYMENT_LEAD)
    upper_bound = F.col("order_time") + F.lit(MAX_PAYMENT_LAG)
    orders = order_side.filter(F.col("topic") == ORDERS.name).selectExpr(
        "partition_no AS order_partition",
        "msg_offset AS order_offset",
        "order_id",
        "msg_time AS order_time",
    )
    payments = payment_side.filter(F.col("topic") == PAYMENTS.name).withColumn(
        "day", F.unix_date("msg_date")
    )
    days = F.sequence(
        F.unix_date(lower_bound.cast("date")), F.unix_date(upper_bound.cast("date"))
    )
    return (
        orders.withColumn("day", F.explode(days))
        .join(payments, ["order_id", "day"])
        .filter(F.col("msg_time").between(lower_bound, upper_bound))
        .selectExpr(
            "order_partition",
            "order_offset",
            "partition_no AS payment_partition",
            "msg_offset AS payment_offset",
            "order_id",
            "order_time",
            "msg_time AS payment_time",
            "payment_sequential",
            "payment_value",
        )
    )


def stream_order_payment_match(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Match each order message to its payment messages from 10 minutes before to 24 hours after it."""
    output = output or new_scratch_path(spark, "payment-matches")
    messages = read_message_stream(Dataset(spark, data_dir), source)
    sink = VersionedFolder(spark, f"{output}/matches")
    start_payment_match(
        messages, sink, f"{output}/checkpoints/matches"
    ).awaitTermination()
    return sink.read()
