"""Replay payment responses, treating each one as a separate run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.endpoints import PAYMENTS
from quayside.functions.records import whole_row
from quayside.operators.replay import RECORDS_PER_CHUNK, replay_runs
from quayside.operators.responses import (
    ARRIVAL_ORDER,
    parse_responses,
    with_record_counts,
)
from quayside.operators.upsert import records_to_changes, deduplicate_changes
from quayside.operators.windows import SlicedWindow, running_sum
from quayside.plans.load import (
    log_responses,
    get_pending_responses,
    skip_upsert,
    with_preview,
)
from quayside.sinks.staging import StagingTable
from quayside.sources.dataset import Dataset
from quayside.workspace import materialize

_IS_REFUSED = "(failure IS NOT NULL OR invalid_records > 0)"


def load_sequentially(
    table: StagingTable,
    responses: DataFrame,
    records_per_chunk: int = RECORDS_PER_CHUNK,
) -> DataFrame:
    """Load pending responses, computing each delta against the table state after the previous response.

    A regular load reads the stored hashes once. Here, an overwritten hash immediately counts as new again.
    Returns each response's ``outcome``, ``rows_written`` and the resulting table row count, ``rows_after``.
    """
    endpoint = table.endpoint
    with table.folder.transaction(operation="load_run_by_run") as transaction:
        stored = table.read(transaction.draft)
        pending = with_preview(
            get_pending_responses(table, responses, transaction.draft)
        )
        parsed = materialize(
            with_record_counts(parse_responses(pending, [endpoint], whole_row)).drop(
                "body"
            ),
            "runs",
        )
        records = replay_runs(
            parsed.filter(f"NOT {_IS_REFUSED}"), stored, endpoint, records_per_chunk
        )
        runs, totals = log_responses(
            transaction, table, _build_run_log_entries(parsed, records)
        )
        if totals.rows_to_write:
            records_to_write = records.filter("in_delta AND NOT repeats_key")
            table.upsert(
                transaction,
                deduplicate_changes(
                    records_to_changes(records_to_write, endpoint, ARRIVAL_ORDER),
                    endpoint,
                ),
            )
        else:
            skip_upsert(transaction, table)
    window = SlicedWindow(runs, ["endpoint"], ["fetched_at", "response_id"])
    return window.add(runs, inserted_so_far=running_sum("rows_inserted")).selectExpr(
        "response_id",
        f"if({_IS_REFUSED}, 'refused', outcome) AS outcome",
        "rows_to_write AS rows_written",
        f"{stored.count()} + inserted_so_far AS rows_after",
    )


def _build_run_log_entries(parsed: DataFrame, records: DataFrame) -> DataFrame:
    """Build a run log entry for each replayed response, including the number of keys it inserted."""
    response_metrics = records.groupBy("response_id").agg(
        F.expr(
            "if(bool_or(repeats_key), 'duplicate_key', if(bool_or(in_delta), 'loaded', NULL)) AS outcome"
        ),
        F.expr("count_if(in_delta) AS delta"),
        F.expr("count_if(inserts_key) AS inserted"),
    )
    return parsed.join(response_metrics, "response_id", "left").selectExpr(
        "* EXCEPT (records, outcome, delta, inserted)",
        "coalesce(failure, outcome, if(invalid_records > 0, 'invalid_record', 'nothing_new')) AS outcome",
        "coalesce(delta, 0) AS fresh_records",
        "if(outcome = 'loaded', delta, 0) AS rows_to_write",
        "coalesce(inserted, 0) AS rows_inserted",
    )


def replay_payment_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the payment responses as separate runs, write the final table, and return a report row per run."""
    dataset = Dataset(spark, data_dir)
    return load_sequentially(dataset.table(PAYMENTS, output), dataset.responses())
