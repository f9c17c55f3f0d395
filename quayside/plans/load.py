"""Load an endpoint's landed responses into its staging table.

A load reads the responses not yet in the table's run log and commits their changes and log entries
atomically as one version. Loads are therefore idempotent and safe to rerun after a success or a crash.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.endpoints import (
    FEEDBACK,
    HASH_COLUMN,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SELLERS,
    USERS,
    Endpoint,
)
from quayside.functions.dates import to_utc_ntz
from quayside.functions.records import whole_row
from quayside.functions.text import preview
from quayside.operators.frames import (
    cast_decimals_to_double,
    get_latest_per_key,
    observe_metrics,
)
from quayside.operators.joins import prefilter_by_keys
from quayside.operators.responses import (
    ARRIVAL_ORDER,
    IS_ACCEPTED,
    Materializer,
    explode_records,
    filter_by_endpoints,
    validate_responses,
    filter_unprocessed_responses,
    materialize_responses,
)
from quayside.operators.upsert import (
    LAST_POSITION,
    records_to_changes,
    deduplicate_changes,
)
from quayside.sinks.staging import StagingTable, UpsertMetrics
from quayside.sinks.versions import ROWS, Transaction, Version
from quayside.sources.dataset import Dataset
from quayside.sources.landing import read_responses
from quayside.workspace import materialize, new_scratch_path

logger = logging.getLogger(__name__)

RUN_LOG = "run_log"
SKIPPED = "skipped"
LOG_ENTRIES_PER_FILE = 500_000
RUN_LOG_SCHEMA = """response_id BIGINT, endpoint STRING, fetched_at TIMESTAMP_NTZ, status_code INT, preview STRING,
    outcome STRING, records_read BIGINT, invalid_records BIGINT, fresh_records BIGINT, rows_to_write BIGINT"""
RUN_LOG_COLUMNS = tuple(column.split()[0] for column in RUN_LOG_SCHEMA.split(","))
RUN_TOTALS = {
    "responses": "count(1)",
    "accepted_responses": f"count_if({IS_ACCEPTED})",
    "records_read": "coalesce(sum(records_read), 0)",
    "rows_to_write": "coalesce(sum(rows_to_write), 0)",
}

# Sources for a row's load timestamp. Only the fetch time is deterministic across replays.
LOAD_CLOCKS = {
    "fetched": "fetched_at",
    "utc": to_utc_ntz("current_timestamp()"),
    "local": "localtimestamp()",
}


class RefusedResponsesError(RuntimeError):
    """Raised when a strict load encounters rejected responses. Nothing is committed."""


@dataclass(frozen=True)
class RunTotals:
    """Aggregate counts over a load's run log entries."""

    responses: int
    accepted_responses: int
    records_read: int
    rows_to_write: int

    @property
    def refused_responses(self) -> int:
        return self.responses - self.accepted_responses


@dataclass(frozen=True)
class LoadResult:
    """Input totals and upsert metrics for a load."""

    totals: RunTotals
    effect: UpsertMetrics


def load_endpoint(
    spark: SparkSession,
    endpoint: Endpoint,
    responses_location: str,
    table_location: str,
    initial: DataFrame | None = None,
) -> StagingTable:
    """Load an endpoint's responses into the table at ``table_location`` and return the table.

    If the table does not exist, it is created and seeded with the ``initial`` rows, if any.
    """
    table = StagingTable(spark, endpoint, table_location, initial)
    load(table, read_responses(spark, responses_location))
    return table


def load(
    table: StagingTable,
    responses: DataFrame,
    clock: str = "fetched",
    strict: bool = False,
) -> LoadResult:
    """Atomically apply the pending responses for the table's endpoint.

    A rejected response changes no rows and is recorded in the run log. With ``strict``, it fails the
    entire load instead. ``clock`` is a key of ``LOAD_CLOCKS``.
    """
    with table.folder.transaction(operation="load") as transaction:
        return load_in(transaction, table, responses, clock, strict)


def load_in(
    transaction: Transaction,
    table: StagingTable,
    responses: DataFrame,
    clock: str = "fetched",
    strict: bool = False,
    note_revisions: bool = False,
) -> LoadResult:
    """Like ``load``, but within an existing transaction. ``note_revisions`` is passed to ``StagingTable.upsert``."""
    validated, totals = log_responses(
        transaction,
        table,
        validate_pending_responses(table, responses, transaction.draft),
    )
    if strict and totals.refused_responses:
        example = (
            validated.filter(f"NOT {IS_ACCEPTED}")
            .select("response_id", "status_code", "outcome")
            .first()
        )
        raise RefusedResponsesError(
            f"{table.endpoint.name}: {totals.refused_responses} refused, such as {example}"
        )
    changes = build_accepted_changes(
        transaction, table, validated, totals, LOAD_CLOCKS[clock]
    )
    if changes is None:
        return LoadResult(totals, skip_upsert(transaction, table))
    metrics = table.upsert(transaction, changes, note_revisions)
    logger.info("%s: %s", table.endpoint.name, metrics)
    return LoadResult(totals, metrics)


def skip_upsert(transaction: Transaction, table: StagingTable) -> UpsertMetrics:
    """Log that there is nothing to write and return empty metrics. The table is still created if it does not exist."""
    logger.info(
        "%s: no new or changed records, so no rows are written", table.endpoint.name
    )
    table.create_in(transaction)
    return UpsertMetrics()


def get_pending_responses(
    table: StagingTable, responses: DataFrame, version: Version
) -> DataFrame:
    """Return the responses for the table's endpoint that are not yet in its run log."""
    responses = filter_by_endpoints(responses, [table.endpoint])
    return (
        filter_unprocessed_responses(responses, table.folder.read(RUN_LOG, version))
        if version.rows(RUN_LOG)
        else responses
    )


def with_preview(responses: DataFrame) -> DataFrame:
    """Add a ``preview`` column with the truncated response body for the run log."""
    return responses.selectExpr("*", f"{preview('body')} AS preview")


def validate_pending_responses(
    table: StagingTable,
    responses: DataFrame,
    version: Version,
    materializer: Materializer = materialize_responses,
) -> DataFrame:
    """Return the pending responses with their validation outcomes and typed records."""
    endpoint = table.endpoint
    pending = with_preview(get_pending_responses(table, responses, version))
    stored_hashes = (
        table.read(version, [HASH_COLUMN]) if endpoint.skips_known_hashes else None
    )
    return validate_responses(
        pending, [endpoint], whole_row, stored_hashes, materializer
    )


def log_responses(
    transaction: Transaction, table: StagingTable, validated: DataFrame
) -> tuple[DataFrame, RunTotals]:
    """Append each validated response's outcome and counts to the run log, and report the totals.

    Returns a materialized copy of the responses for downstream steps, so each body is parsed only once.
    """
    validated, observation = observe_metrics(validated, RUN_TOTALS)
    validated = materialize(validated, f"judged-{table.endpoint.name}")
    totals = report_totals(table, observation.get)
    log_entries = validated.selectExpr(*RUN_LOG_COLUMNS).coalesce(
        totals.responses // LOG_ENTRIES_PER_FILE + 1
    )
    transaction.meanwhile(transaction.append, RUN_LOG, log_entries)
    return validated, totals


def report_totals(table: StagingTable, metrics: Mapping[str, int]) -> RunTotals:
    """Log a load's ``RUN_TOTALS`` and warn if any responses were rejected."""
    name = table.endpoint.name
    totals = RunTotals(**metrics)
    logger.info("%s: %s", name, totals)
    if totals.refused_responses:
        logger.warning(
            "%s: %d responses refused; the table's run log lists them",
            name,
            totals.refused_responses,
        )
    return totals


def build_accepted_changes(
    transaction: Transaction,
    table: StagingTable,
    validated: DataFrame,
    totals: RunTotals,
    load_time: str | None = None,
) -> DataFrame | None:
    """Return the deduplicated changes from the accepted responses, or None if there are no rows to write.

    For endpoints that skip known hashes, the latest response for each key takes precedence. If it has no fresh
    record for the key, the source has reverted to the stored value and earlier changes are discarded. The same
    applies to earlier changes that arrive in a later run, so the positions of skipped records are committed too.
    """
    endpoint = table.endpoint
    records = explode_records(validated, IS_ACCEPTED)
    if not endpoint.skips_known_hashes:
        changes = records_to_changes(
            records.filter("is_valid"), endpoint, ARRIVAL_ORDER, load_time
        )
        return deduplicate_changes(changes, endpoint) if totals.rows_to_write else None

    latest_records = get_latest_per_key(
        records, endpoint.keys, ["fetched_at", "response_id", "is_fresh", "record_no"]
    )
    changes = records_to_changes(
        latest_records.filter("is_fresh"), endpoint, ARRIVAL_ORDER, load_time
    )
    skipped = _get_last_skipped_positions(
        records_to_changes(records.filter("NOT is_fresh"), endpoint, ARRIVAL_ORDER),
        endpoint,
        LAST_POSITION,
    )
    write_skipped = partial(transaction.append, SKIPPED, skipped)
    if transaction.draft.rows(SKIPPED):
        previously_skipped = table.folder.read(SKIPPED, transaction.draft)
        last_skipped = _get_last_skipped_positions(
            prefilter_by_keys(previously_skipped, records, endpoint.keys), endpoint
        )
        changes = changes.join(last_skipped, list(endpoint.keys), "left")
        changes = changes.filter(
            f"skipped_at IS NULL OR skipped_at < {LAST_POSITION}"
        ).drop("skipped_at")
        if transaction.draft.rows(SKIPPED) > 2 * transaction.draft.rows(ROWS):
            write_skipped = partial(
                transaction.replace,
                SKIPPED,
                _get_last_skipped_positions(
                    previously_skipped.union(skipped), endpoint
                ),
            )
    if totals.accepted_responses:
        transaction.meanwhile(write_skipped)
    return changes if totals.rows_to_write else None


def _get_last_skipped_positions(
    df: DataFrame, endpoint: Endpoint, position_column: str = "skipped_at"
) -> DataFrame:
    return df.groupBy(*endpoint.keys).agg(F.max(position_column).alias("skipped_at"))


def _load_dataset(
    spark: SparkSession, data_dir: str, output: str | None, endpoint: Endpoint
) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    output_dir = output or new_scratch_path(spark, "store")
    location = f"{output_dir}/{endpoint.name}"
    table = load_endpoint(
        spark,
        endpoint,
        dataset.path("api_responses"),
        location,
        initial=dataset.staged(endpoint),
    )
    return cast_decimals_to_double(table.read())


def load_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load users and return the table. Upserts overwrite the entire row, and an invalid date rejects the response."""
    return _load_dataset(spark, data_dir, output, USERS)


def load_sellers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load sellers and return the table. All fields are strings, so zip prefixes keep their leading zeros."""
    return _load_dataset(spark, data_dir, output, SELLERS)


def load_products(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load products and return the table. Measurements are cast to their declared types but hashed as raw values."""
    return _load_dataset(spark, data_dir, output, PRODUCTS)


def load_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load orders and return the table. Unparseable dates become null; product and customer are immutable."""
    return _load_dataset(spark, data_dir, output, ORDERS)


def load_order_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load order items and return the table. The latest record for an order line overwrites the entire row."""
    return _load_dataset(spark, data_dir, output, ORDER_ITEMS)


def load_payments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load payments and return the table. Only records whose hash is not already stored are written."""
    return _load_dataset(spark, data_dir, output, PAYMENTS)


def load_feedback(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load feedback and return the table. The score is mapped to the rating; order and customer are immutable."""
    return _load_dataset(spark, data_dir, output, FEEDBACK)
