"""Key constraint checks and upsert impact analysis for incoming records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.endpoints import ENDPOINTS, HASH_COLUMN, PAYMENTS, Endpoint
from quayside.functions.records import RecordExpressions, fingerprint_only, nothing_more
from quayside.functions.sql import array, literal, switch
from quayside.operators.joins import skew_aware_join, prefilter_by_keys
from quayside.operators.responses import (
    ARRIVAL_ORDER,
    IS_ACCEPTED,
    PAGE_SIZE,
    extract_accepted_records,
    validate_responses,
    extract_readable_records,
)
from quayside.sources.dataset import Dataset
from quayside.workspace import materialize

_KEY = ["endpoint", "key_id", "key_no"]
_ARRIVAL = f"struct({', '.join(ARRIVAL_ORDER)})"


def _get_stored_hashes(dataset: Dataset) -> DataFrame:
    stored_df = dataset.all_staged(
        lambda e: [*e.common_key, f"{HASH_COLUMN} AS stored_hash", "true AS is_stored"]
    )
    return stored_df.withColumnRenamed("table_name", "endpoint")


def page_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys within a page of records to be written, which cause their response to be rejected."""
    dataset = Dataset(spark, data_dir)
    paged_endpoints = [endpoint for endpoint in ENDPOINTS if endpoint.page_size]
    return (
        validate_responses(
            dataset.responses(), paged_endpoints, nothing_more, dataset.staged(PAYMENTS)
        )
        .filter("outcome = 'duplicate_key'")
        .selectExpr(
            "response_id",
            "endpoint",
            "posexplode(filter(records, r -> r.is_fresh)) AS (place, record)",
        )
        .selectExpr(
            "response_id",
            f"int(place DIV {PAGE_SIZE}) AS page_no",
            "endpoint",
            "record.*",
        )
        .groupBy("response_id", "page_no", "key_id", "key_no", "endpoint")
        .agg(
            F.expr("count(1) AS records"),
            F.expr("min(record_no) AS first_record_no"),
            F.expr("max(record_no) AS last_record_no"),
        )
        .filter("records > 1")
    )


def incoming_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count key violations in incoming records per endpoint: null, duplicate and conflicting keys."""
    records_df = extract_readable_records(
        Dataset(spark, data_dir).responses(), ENDPOINTS, fingerprint_only
    )
    valid_hash_expr = f"if(is_valid, {HASH_COLUMN}, NULL)"
    key_stats_df = records_df.groupBy(*_KEY).agg(
        F.expr("key_id IS NOT NULL AND key_no IS NOT NULL AS is_key"),
        F.expr("count(1) AS size"),
        F.expr(f"min({valid_hash_expr}) != max({valid_hash_expr}) AS conflicts"),
    )
    return key_stats_df.groupBy("endpoint").agg(
        F.expr("sum(size) AS records"),
        F.expr("sum(if(is_key, 0, size)) AS keyless_records"),
        F.expr("count_if(is_key) AS distinct_keys"),
        F.expr("count_if(is_key AND size > 1) AS repeated_keys"),
        F.expr("count_if(is_key AND conflicts) AS conflicting_keys"),
        F.expr("max(if(is_key, size, 0)) AS max_records_per_key"),
    )


def upsert_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run all loads and report whether each key would be inserted, updated, resent unchanged or left untouched."""
    dataset = Dataset(spark, data_dir)
    incoming_df = (
        extract_accepted_records(
            dataset.responses(), ENDPOINTS, fingerprint_only, dataset.staged(PAYMENTS)
        )
        .groupBy(*_KEY)
        .agg(
            F.expr("count(1) AS sent"),
            F.expr(f"max_by({HASH_COLUMN}, {_ARRIVAL}) AS new_hash"),
        )
    )
    action_expr = """CASE
        WHEN is_stored IS NULL THEN 'insert'
        WHEN sent IS NULL THEN 'keep'
        WHEN stored_hash = new_hash THEN 'same'
        ELSE 'update'
    END"""
    return incoming_df.join(_get_stored_hashes(dataset), _KEY, "full").selectExpr(
        *_KEY,
        f"{action_expr} AS verdict",
        "coalesce(sent, 0) AS records",
        "stored_hash",
        "new_hash",
    )


def unrecovered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List valid records that were dropped with a rejected response and never resent.

    These keys need to be refetched. ``loss`` indicates whether the loaded table lacks the row (missing_row)
    or holds a different version of it (stale_row).
    """
    dataset = Dataset(spark, data_dir)
    validated_df = validate_responses(
        dataset.responses(), ENDPOINTS, fingerprint_only, dataset.staged(PAYMENTS)
    )
    latest_rejected_df = (
        validated_df.selectExpr(
            "* EXCEPT (records)", "inline(filter(records, r -> r.is_valid))"
        )
        .groupBy(*_KEY)
        .agg(
            F.expr(
                f"max(struct({', '.join(ARRIVAL_ORDER)}, outcome, {HASH_COLUMN})) AS last"
            ),
            F.expr(
                f"max_by({HASH_COLUMN}, {_ARRIVAL}) FILTER (WHERE {IS_ACCEPTED}) AS accepted_hash"
            ),
        )
        .selectExpr(*_KEY, "last.*", "accepted_hash")
        .filter(f"NOT {IS_ACCEPTED}")
    )
    return (
        latest_rejected_df.join(_get_stored_hashes(dataset), _KEY, "left")
        .filter(f"NOT {HASH_COLUMN} <=> coalesce(accepted_hash, stored_hash)")
        .selectExpr(
            *_KEY,
            *ARRIVAL_ORDER,
            "outcome AS refused_as",
            "if(accepted_hash IS NULL AND is_stored IS NULL, 'missing_row', 'stale_row') AS loss",
        )
    )


def ignored_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List incoming values for insert-only columns that differ from the value staging retains, and so are discarded."""
    dataset = Dataset(spark, data_dir)
    partial_update_endpoints = [
        endpoint for endpoint in ENDPOINTS if endpoint.insert_only
    ]

    def build_incoming_exprs(record: RecordExpressions) -> dict[str, str]:
        return {
            "sent": array(
                record.value(column) for column in record.endpoint.insert_only
            )
        }

    def build_stored_exprs(endpoint: Endpoint) -> list[str]:
        return [*endpoint.common_key, f"{array(endpoint.insert_only)} AS stored"]

    incoming_df = extract_accepted_records(
        dataset.responses(), partial_update_endpoints, build_incoming_exprs
    )
    incoming_df = materialize(
        incoming_df.selectExpr(*_KEY, *ARRIVAL_ORDER, "sent"), "insert-only-values"
    )
    stored_df = dataset.all_staged(
        build_stored_exprs, partial_update_endpoints
    ).withColumnRenamed("table_name", "endpoint")
    retained_df = (
        incoming_df.groupBy(*_KEY)
        .agg(F.expr(f"min_by(sent, {_ARRIVAL}) AS first_sent"))
        .join(prefilter_by_keys(stored_df, incoming_df, _KEY), _KEY, "left")
        .selectExpr(*_KEY, "coalesce(stored, first_sent) AS kept")
    )
    column_names_expr = switch(
        "endpoint",
        {e.name: array(map(literal, e.insert_only)) for e in partial_update_endpoints},
    )
    return (
        skew_aware_join(incoming_df, retained_df, _KEY)
        .selectExpr(
            "*",
            f"inline(arrays_zip({column_names_expr}, kept, sent)) AS (column_name, kept_value, sent_value)",
        )
        .filter("NOT kept_value <=> sent_value")
        .select(
            "response_id",
            "record_no",
            "column_name",
            "endpoint",
            "key_id",
            "kept_value",
            "sent_value",
        )
    )
