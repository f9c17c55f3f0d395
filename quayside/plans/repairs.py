"""One-off repairs of staging tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.endpoints import HASH_COLUMN, PAYMENTS
from quayside.functions.records import stored_fingerprint
from quayside.operators.frames import cast_decimals_to_double
from quayside.plans.load import load
from quayside.sinks.staging import StagingTable
from quayside.sources.dataset import Dataset

logger = logging.getLogger(__name__)


def add_audit_columns_and_load(table: StagingTable, responses: DataFrame) -> DataFrame:
    """Add audit columns to a table created without them, load the responses, and return the table.

    The schema change and the load are separate commits. The new columns stay null in rows the load does not touch.
    """
    logger.info(
        "%s: added the columns %s", table.endpoint.name, table.add_audit_columns()
    )
    load(table, responses)
    return table.read()


def fill_missing_hashes(table: StagingTable) -> DataFrame:
    """Backfill null hashes from the stored column values and return the keys of the affected rows.

    Existing hashes are preserved even if they do not match the row. The table is not rewritten if none are missing.
    """
    with table.folder.transaction(operation="fill_missing_hashes") as transaction:
        rows = table.read_with_positions(transaction.draft)
        keys_without_hash = rows.filter(f"{HASH_COLUMN} IS NULL").select(
            *table.endpoint.keys
        )
        missing_count = keys_without_hash.count()
        logger.info(
            "%s: %d rows lack a fingerprint", table.endpoint.name, missing_count
        )
        if missing_count:
            hash_expr = F.expr(
                f"coalesce({HASH_COLUMN}, {stored_fingerprint(table.endpoint)})"
            )
            table.rewrite(transaction, rows.withColumn(HASH_COLUMN, hash_expr))
        table.create_in(transaction)
    return keys_without_hash


def backfill_payment_hashes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill hashes for legacy payment rows so loads stop treating their records as new, and return the table."""
    table = Dataset(spark, data_dir).table(PAYMENTS, output)
    backfilled_keys = fill_missing_hashes(table).selectExpr("*", "true AS was_filled")
    rows = table.read().join(backfilled_keys, list(PAYMENTS.keys), "left")
    return cast_decimals_to_double(
        rows.selectExpr(*PAYMENTS.columns, "was_filled IS NOT NULL AS was_filled")
    )
