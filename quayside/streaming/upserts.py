"""Streaming upserts into staging tables.

Each batch only deduplicates its records and appends them to the table's change log. Conflicts with earlier
and later batches are resolved by record position, so these streams need no state or watermark.
"""

from collections.abc import Sequence
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quayside.concurrency import run_concurrently
from quayside.endpoints import FEEDBACK, HASH_COLUMN, ORDERS, TOPIC_ENDPOINTS
from quayside.functions.records import whole_row
from quayside.functions.sql import literal
from quayside.operators.frames import union_all
from quayside.operators.messages import (
    MESSAGE_ID,
    MESSAGE_ORDER,
    dead_letters,
    parse_messages,
    extract_valid_records,
)
from quayside.operators.upsert import (
    LAST_POSITION,
    records_to_changes,
    deduplicate_changes,
)
from quayside.plans.load import (
    RUN_LOG,
    RUN_LOG_COLUMNS,
    RUN_TOTALS,
    build_accepted_changes,
    validate_pending_responses,
    report_totals,
)
from quayside.sinks.staging import StagingTable
from quayside.sinks.versions import Transaction
from quayside.sources.dataset import Dataset
from quayside.sources.landing import RESPONSE_SCHEMA
from quayside.streaming.runtime import (
    Batch,
    get_batch_dates,
    start_foreach_batch,
    read_folder_stream,
    read_message_stream,
)
from quayside.workspace import cached, new_scratch_path

DEAD_LETTERS = "dead_letters"


def upsert_messages(
    transaction: Transaction, table: StagingTable, messages: DataFrame
) -> DataFrame:
    """Upsert valid records from the table's topic, dead-letter the invalid messages, and return the changes."""
    endpoint = table.endpoint
    with cached(parse_messages(messages, [endpoint], whole_row)) as parsed:
        raw_changes = records_to_changes(
            extract_valid_records(parsed), endpoint, MESSAGE_ORDER
        )
        write_result, changes = table.write_changes(
            deduplicate_changes(raw_changes, endpoint)
        )
        # Run after the write has populated the cache. A concurrent job would reparse the messages on other executors.
        _append_dead_letters(transaction, dead_letters(parsed))
    table.add_changes(transaction, write_result)
    return changes


def _append_dead_letters(transaction: Transaction, invalid_messages: DataFrame) -> None:
    """Append new dead letters. Redeliveries keep their original timestamp, so only the batch's dates are scanned."""
    dead_letters = invalid_messages.selectExpr(
        "*", "date(msg_time) AS msg_date"
    ).distinct()
    if transaction.draft.rows(DEAD_LETTERS):
        batch_dates = get_batch_dates(invalid_messages, "msg_time")
        if not batch_dates:
            return
        existing = transaction.folder.read(DEAD_LETTERS, transaction.draft)
        dead_letters = dead_letters.join(
            existing.filter(existing.msg_date.isin(batch_dates)),
            list(MESSAGE_ID),
            "left_anti",
        )
    transaction.append(DEAD_LETTERS, dead_letters.sortWithinPartitions("msg_date"))


def start_topic_upserts(
    messages: DataFrame,
    tables: Sequence[StagingTable],
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each topic in the stream into the staging table of the same name.

    Each table commits independently. If the query stops between two commits, the batch is replayed and applied
    only to the tables that have not committed it.
    """

    def process_batch(batch: Batch) -> None:
        def upsert(table: StagingTable) -> None:
            batch.commit(
                table.folder, partial(upsert_messages, table=table, messages=batch.rows)
            )

        if len(tables) == 1:
            upsert(tables[0])
        else:
            with cached(batch.rows):
                # Populate the cache first, otherwise each table's job may reread the batch from the source.
                batch.rows.count()
                run_concurrently(messages.sparkSession, upsert, tables)

    run_concurrently(messages.sparkSession, StagingTable.create, tables)
    return start_foreach_batch(messages, process_batch, checkpoint, every)


def start_response_load(
    responses: DataFrame, table: StagingTable, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Load responses as they arrive, using the same rules and run log as the batch load."""

    def load_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        # Streams run indefinitely, so reused DataFrames are cached per batch rather than written to scratch files.
        with ExitStack() as cache_stack:

            def cache_for_batch(df: DataFrame) -> DataFrame:
                return cache_stack.enter_context(cached(df))

            validated = cache_for_batch(
                validate_pending_responses(
                    table, batch_df, transaction.draft, cache_for_batch
                )
            )
            log_result = transaction.append(
                RUN_LOG, validated.selectExpr(*RUN_LOG_COLUMNS), RUN_TOTALS
            )
            changes = build_accepted_changes(
                transaction, table, validated, report_totals(table, log_result.metrics)
            )
            if changes is not None:
                table.add_changes(transaction, table.write_changes(changes)[0])

    def process_batch(batch: Batch) -> None:
        batch.commit(table.folder, partial(load_batch, batch_df=batch.rows))

    table.create()
    return start_foreach_batch(responses, process_batch, checkpoint, every)


def stream_upsert_orders(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Upsert the orders topic into the orders table, resolving conflicts by message order, and return the table."""
    dataset = Dataset(spark, data_dir)
    store_dir = output or new_scratch_path(spark, "store")
    table = dataset.table(ORDERS, store_dir)
    start_topic_upserts(
        read_message_stream(dataset, source),
        [table],
        f"{store_dir}/checkpoints/orders_topic",
    ).awaitTermination()
    return table.read()


def stream_topics_to_staging(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Upsert all record topics into their staging tables and return every row with its last message timestamp."""
    dataset = Dataset(spark, data_dir)
    store_dir = output or new_scratch_path(spark, "store")
    tables = [dataset.table(endpoint, store_dir) for endpoint in TOPIC_ENDPOINTS]
    start_topic_upserts(
        read_message_stream(dataset, source),
        tables,
        f"{store_dir}/checkpoints/all_topics",
    ).awaitTermination()
    output_columns = ["order_id", HASH_COLUMN]
    return union_all(
        table.read_with_positions(columns=output_columns).selectExpr(
            f"{literal(table.endpoint.name)} AS table_name",
            *table.endpoint.common_key,
            *output_columns,
            f"{LAST_POSITION}.time AS last_msg_time",
        )
        for table in tables
    )


def stream_load_feedback(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Load feedback responses as a stream and return the table. The result matches the batch load."""
    dataset = Dataset(spark, data_dir)
    store_dir = output or new_scratch_path(spark, "store")
    table = dataset.table(FEEDBACK, store_dir)
    responses = (
        read_folder_stream(spark, dataset.path("api_responses"), RESPONSE_SCHEMA)
        if source is None
        else source
    )
    start_response_load(
        responses, table, f"{store_dir}/checkpoints/feedback_responses"
    ).awaitTermination()
    return table.read()
