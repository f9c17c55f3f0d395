"""Store-level jobs. A store is a directory with one staging table per endpoint."""

import logging
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quayside.concurrency import run_concurrently
from quayside.endpoints import ENDPOINTS, Endpoint
from quayside.functions.sql import array, literal, struct
from quayside.operators.frames import create_small_dataframe, union_all
from quayside.plans.load import load_in
from quayside.sinks.outputs import replace_table
from quayside.sinks.staging import StagingTable
from quayside.sources.dataset import Dataset
from quayside.workspace import new_scratch_path

logger = logging.getLogger(__name__)

SUMMARY_SCHEMA = """endpoint STRING, responses BIGINT, accepted_responses BIGINT, records_read BIGINT,
    rows_before BIGINT, rows_inserted BIGINT, rows_changed BIGINT, rows_after BIGINT"""


class LoadsFailedError(RuntimeError):
    """Raised when some loads fail after all retries. Successful loads are still committed and summarised."""


def describe_columns(table: StagingTable) -> DataFrame:
    """Return one row per column of the stored table, with its data type, key membership and non-null count."""
    df = table.read()
    key_columns = table.folder.current().marks["key"]
    columns_expr = array(
        struct(
            {
                "column_name": literal(name),
                "column_no": str(position),
                "data_type": literal(data_type),
                "is_key": str(name in key_columns),
                "filled_rows": f"count({name})",
            }
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    )
    return df.selectExpr(f"{columns_expr} AS columns").selectExpr(
        f"{literal(table.endpoint.name)} AS table_name", "inline(columns)"
    )


def create_staging_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Create and populate any missing staging tables, and describe the columns of every table.

    Keys are validated during population. Existing tables are left untouched, so this is safe to run before every load.
    """
    dataset = Dataset(spark, data_dir)
    store_path = output or new_scratch_path(spark, "store")

    def create_and_describe(endpoint: Endpoint) -> DataFrame:
        dataset.table(endpoint, store_path).create()
        reopened_table = StagingTable.in_store(spark, endpoint, store_path)
        reopened_table.create()
        return describe_columns(reopened_table)

    return union_all(run_concurrently(spark, create_and_describe, ENDPOINTS))


def load_tables(
    tables: Sequence[StagingTable],
    responses: DataFrame,
    summary_path: str,
    *,
    retries: int = 1,
    retry_delay: float = 0.0,
    clock: str = "fetched",
    strict: bool = False,
) -> DataFrame:
    """Load the tables concurrently, then write and return one summary row per table.

    Each table commits independently. A failed load is retried after ``retry_delay`` seconds and never aborts
    the others. The run ID is derived from the landed responses, so a rerun on the same input skips loads
    that are already committed and reports their original summaries.
    """
    spark = responses.sparkSession
    run_id = responses.selectExpr(
        "concat_ws(':', count(1), hex(bit_xor(xxhash64(response_id))))"
    ).first()[0]

    def load_with_retries(table: StagingTable) -> dict | None:
        for attempts_left in range(retries, -1, -1):
            try:
                return _load_once(table, responses, run_id, clock, strict)
            except Exception:
                logger.exception(
                    "%s: the load failed, attempts left: %d",
                    table.endpoint.name,
                    attempts_left,
                )
                time.sleep(retry_delay if attempts_left else 0)
        return None

    summaries = run_concurrently(spark, load_with_retries, tables)
    summary_df = replace_table(
        create_small_dataframe(spark, filter(None, summaries), SUMMARY_SCHEMA),
        summary_path,
    )
    failed_endpoints = [
        table.endpoint.name
        for table, summary in zip(tables, summaries)
        if summary is None
    ]
    if failed_endpoints:
        raise LoadsFailedError(f"could not load {', '.join(failed_endpoints)}")
    return summary_df


def _load_once(
    table: StagingTable, responses: DataFrame, run_id: str, clock: str, strict: bool
) -> dict:
    """Run a load and commit its summary in the same transaction, unless ``run_id`` is already committed."""
    with table.folder.transaction(operation="load", run_id=run_id) as transaction:
        metadata = transaction.draft.marks
        if metadata.get("run_id") == run_id:
            logger.info(
                "%s: committed by an earlier start of this run", table.endpoint.name
            )
            return metadata["run_summary"]
        result = load_in(transaction, table, responses, clock, strict)
        rows_after = table.row_count(transaction.draft)
        metadata["run_id"] = run_id
        metadata["run_summary"] = {
            "endpoint": table.endpoint.name,
            "responses": result.totals.responses,
            "accepted_responses": result.totals.accepted_responses,
            "records_read": result.totals.records_read,
            "rows_before": rows_after - result.effect.rows_inserted,
            "rows_inserted": result.effect.rows_inserted,
            "rows_changed": result.effect.rows_changed,
            "rows_after": rows_after,
        }
        return metadata["run_summary"]


def load_all_endpoints(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    endpoints: Sequence[Endpoint] = ENDPOINTS,
) -> DataFrame:
    """Run the staging loads for ``endpoints`` (all by default) and return read and write counts for each."""
    dataset = Dataset(spark, data_dir)
    store_path = output or new_scratch_path(spark, "store")
    tables = [dataset.table(endpoint, store_path) for endpoint in endpoints]
    return load_tables(tables, dataset.responses(), f"{store_path}/run_summary")
