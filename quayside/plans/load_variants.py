"""Load variants that quarantine invalid records or skip unchanged ones."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.endpoints import HASH_COLUMN, ORDER_ITEMS, ORDERS, Endpoint
from quayside.functions.records import RecordExpressions, problems, whole_row
from quayside.operators.frames import cast_decimals_to_double
from quayside.operators.history import with_predecessor
from quayside.operators.joins import skew_aware_join
from quayside.operators.responses import (
    ARRIVAL_ORDER,
    IS_ACCEPTED,
    explode_records,
    extract_invalid_records,
    parse_responses,
    with_invalid_json,
    with_outcome,
)
from quayside.operators.upsert import (
    LAST_POSITION,
    records_to_changes,
    deduplicate_changes,
)
from quayside.plans.load import (
    LoadResult,
    build_accepted_changes,
    validate_pending_responses,
    log_responses,
    get_pending_responses,
    skip_upsert,
    with_preview,
)
from quayside.sinks.staging import StagingTable
from quayside.sources.dataset import Dataset
from quayside.workspace import materialize

logger = logging.getLogger(__name__)

QUARANTINE = "quarantine"
RECORDS = "records"


def load_with_quarantine(table: StagingTable, responses: DataFrame) -> LoadResult:
    """Load the valid records from pending responses and quarantine the invalid ones.

    The quarantine is committed atomically with the table, so each record is applied or quarantined exactly once.
    """
    endpoint = table.endpoint
    if endpoint.page_size:
        raise ValueError(
            f"{endpoint.name} is written in pages, which stand or fall as a whole"
        )

    def build_record_fields(record: RecordExpressions) -> dict[str, str]:
        return whole_row(record) | problems(record) | {"is_fresh": record.is_valid}

    with table.folder.transaction(operation="load_with_quarantine") as transaction:
        pending = with_preview(
            get_pending_responses(table, responses, transaction.draft)
        )
        parsed = with_invalid_json(
            parse_responses(pending, [endpoint], build_record_fields)
        )
        validated, totals = log_responses(
            transaction, table, with_outcome(parsed, refuse_invalid=False)
        )
        quarantined = extract_invalid_records(validated).selectExpr(
            "* EXCEPT (problems)",
            "array_join(transform(problems, p -> concat(p.field_name, ': ', p.reason)), ', ') AS reason",
        )
        transaction.meanwhile(transaction.append, QUARANTINE, quarantined)
        logger.info(
            "%s: %d records quarantined",
            endpoint.name,
            totals.records_read - totals.rows_to_write,
        )
        changes = build_accepted_changes(transaction, table, validated, totals)
        if changes is None:
            return LoadResult(totals, skip_upsert(transaction, table))
        return LoadResult(totals, table.upsert(transaction, changes))


def load_changed_only(table: StagingTable, responses: DataFrame) -> DataFrame:
    """Load only the records whose hash differs from the previous hash for the same key.

    Returns the records applied in this run. After any record, applied or skipped, the key has that record's hash,
    so comparing each record with its predecessor is equivalent to sequential processing. A late-arriving record
    can turn a skipped one into a change, so all records are retained and affected keys are rebuilt from full history.
    """
    endpoint = table.endpoint
    keys = list(table.endpoint.keys)
    with table.folder.transaction(operation="load_changed_only") as transaction:
        validated, totals = log_responses(
            transaction,
            table,
            validate_pending_responses(table, responses, transaction.draft),
        )
        records = explode_records(validated, IS_ACCEPTED).selectExpr(
            *ARRIVAL_ORDER, *endpoint.data_columns, HASH_COLUMN
        )
        affected_keys, prior_records = records.select(*keys).distinct(), records.limit(
            0
        )
        if transaction.draft.rows(RECORDS):
            prior_records = skew_aware_join(
                table.folder.read(RECORDS, transaction.draft),
                affected_keys,
                keys,
                "left_semi",
            )
        keys_without_history = affected_keys.join(
            prior_records.select(*keys).distinct(), keys, "left_anti"
        )
        baseline_rows = table.rows_for(keys_without_history, transaction.draft).select(
            *keys, HASH_COLUMN
        )
        appended_part = transaction.append(
            RECORDS, records.unionByName(baseline_rows, allowMissingColumns=True)
        )

        history = table.folder.read_written(appended_part).selectExpr(
            "*", "true AS is_new"
        )
        history = history.unionByName(prior_records.selectExpr("*", "false AS is_new"))
        flagged_records = materialize(
            _mark_applied(history, endpoint), "compared-records"
        )
        applied = flagged_records.filter("is_new AND is_applied").drop(
            "is_new", "is_applied"
        )
        applied_count = applied.count()
        if applied_count:
            metrics = table.upsert(
                transaction, _build_final_changes(flagged_records, endpoint)
            )
        else:
            metrics = skip_upsert(transaction, table)
        counts = {
            "rows_inserted": metrics.rows_inserted,
            "rows_updated": metrics.rows_updated,
            "records_skipped": totals.rows_to_write - applied_count,
        }
        transaction.draft.notes.update(counts)
    logger.info("%s: %s", endpoint.name, counts)
    return applied


def _mark_applied(history: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Flag hash changes with ``is_applied``. Rows without a ``response_id`` are the baseline before any record."""
    records = history.filter("response_id IS NOT NULL")
    baseline_rows = history.filter("response_id IS NULL")
    records_with_predecessor = with_predecessor(
        records, baseline_rows, endpoint.keys, [HASH_COLUMN]
    )
    is_applied = f"NOT predecessor.{HASH_COLUMN} <=> {HASH_COLUMN} AS is_applied"
    return records_with_predecessor.selectExpr("* EXCEPT (predecessor)", is_applied)


def _build_final_changes(flagged_records: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Deduplicate the applied records into one change per key, for keys with a new applied record.

    The change must supersede the result of an earlier run even if its own latest record is older. It therefore
    takes the position of the key's latest response, with the key's total record count as its sequence number.
    """
    changes = records_to_changes(
        flagged_records, endpoint, ARRIVAL_ORDER, keep=["is_new", "is_applied"]
    )
    position = (
        F.max(LAST_POSITION).withField("number", F.count("*")).alias(LAST_POSITION)
    )
    last_positions = changes.groupBy(*endpoint.keys).agg(
        position, F.expr("bool_or(is_new AND is_applied) AS is_changed")
    )
    deduplicated = deduplicate_changes(changes.filter("is_applied"), endpoint)
    return (
        deduplicated.drop(LAST_POSITION)
        .join(last_positions.filter("is_changed"), list(endpoint.keys))
        .select(*deduplicated.columns)
    )


def load_order_items_with_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load order items and return the table. Invalid records are quarantined without rejecting their response."""
    dataset = Dataset(spark, data_dir)
    table = dataset.table(ORDER_ITEMS, output)
    load_with_quarantine(table, dataset.responses())
    return cast_decimals_to_double(table.read())


def load_orders_changed_only(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load only changed orders, so the load timestamp reflects each row's last actual change.

    Returns the table with the number of records applied to each row across all runs.
    """
    dataset = Dataset(spark, data_dir)
    table = dataset.table(ORDERS, output)
    load_changed_only(table, dataset.responses())
    records = _mark_applied(table.folder.read(RECORDS), ORDERS)
    applied_counts = records.groupBy("order_id").agg(
        F.expr("count_if(is_applied) AS applied")
    )
    return (
        table.read()
        .join(applied_counts, "order_id", "left")
        .selectExpr(*ORDERS.columns, "coalesce(applied, 0) AS applied_records")
    )
