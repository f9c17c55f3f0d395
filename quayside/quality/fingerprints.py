"""Checks that row fingerprints are reliable for change detection and reconciliation."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.endpoints import (
    ENDPOINTS,
    FEEDBACK,
    HASH_COLUMN,
    PAYMENTS,
    SELLERS,
    TOPIC_ENDPOINTS,
    Endpoint,
)
from quayside.functions.records import (
    RecordExpressions,
    fingerprint_only,
    stored_fingerprint,
)
from quayside.functions.sql import array
from quayside.operators.frames import repartition_small_input
from quayside.operators.messages import (
    MESSAGE_ID,
    MESSAGE_ORDER,
    parse_messages,
    extract_valid_records,
)
from quayside.operators.responses import ARRIVAL_ORDER, extract_readable_records
from quayside.sources.dataset import Dataset

# Tables whose hash input can be reconstructed from the stored values. The others hash dates and
# decimals in their original source format.
AUDITABLE_ENDPOINTS = (SELLERS, PAYMENTS, FEEDBACK)


def _canonical_content_expr(value_exprs: Iterable[str]) -> str:
    """Cast typed values to a string array, so all tables share one schema. Equal column values give equal strings."""
    return array(f"string({expr})" for expr in value_exprs)


def fingerprint_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fingerprints shared by rows with different content, across valid records and stored rows.

    For these, hash-based change detection would miss a change or drop a row. Collisions occur when strings
    are concatenated without a separator, or when a stored hash is stale.
    """
    dataset = Dataset(spark, data_dir)
    group_columns = ["key_id", "key_no", HASH_COLUMN, "content"]

    def build_incoming_exprs(record: RecordExpressions) -> dict[str, str]:
        return fingerprint_only(record) | {
            "content": _canonical_content_expr(
                map(record.value, record.endpoint.data_columns)
            )
        }

    def build_stored_exprs(endpoint: Endpoint) -> list[str]:
        return [
            *endpoint.common_key,
            HASH_COLUMN,
            f"{_canonical_content_expr(endpoint.data_columns)} AS content",
        ]

    incoming_df = extract_readable_records(
        dataset.responses(), ENDPOINTS, build_incoming_exprs
    ).filter("is_valid")
    stored_df = dataset.all_staged(build_stored_exprs).filter(
        f"{HASH_COLUMN} IS NOT NULL"
    )
    return (
        incoming_df.selectExpr("endpoint", *group_columns, "true AS is_sent")
        .union(stored_df.selectExpr("table_name", *group_columns, "false"))
        .groupBy("endpoint", *group_columns)
        .agg(
            F.expr("count_if(is_sent) AS sent"),
            F.expr("count_if(NOT is_sent) AS stored"),
        )
        .groupBy("endpoint", HASH_COLUMN)
        .agg(
            F.expr("count(1) AS contents"),
            F.expr("count(DISTINCT key_id, key_no) AS distinct_keys"),
            F.expr("sum(sent) AS records"),
            F.expr("sum(stored) AS stored_rows"),
        )
        .filter("contents > 1")
    )


def stored_hash_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute seller, payment and feedback fingerprints, and return rows whose stored hash is missing or differs."""

    def build_audit_exprs(endpoint: Endpoint) -> list[str]:
        return [
            *endpoint.common_key,
            f"if({HASH_COLUMN} IS NULL, 'missing', 'differs') AS finding",
            f"{HASH_COLUMN} AS stored_hash",
            f"{stored_fingerprint(endpoint)} AS expected_hash",
        ]

    return (
        Dataset(spark, data_dir)
        .all_staged(build_audit_exprs, AUDITABLE_ENDPOINTS)
        .filter("NOT stored_hash <=> expected_hash")
    )


def staging_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksum each table's keys and fingerprints in 256 hash buckets, to verify a copy without transferring rows.

    Checksums are independent of row order and file layout. A mismatched bucket narrows down which rows differ.
    """
    row_hash_expr = f"md5(concat_ws('|', key_id, key_no, coalesce({HASH_COLUMN}, '')))"
    return (
        Dataset(spark, data_dir)
        .all_staged(lambda endpoint: [*endpoint.common_key, HASH_COLUMN])
        .groupBy("table_name", F.expr("left(md5(key_id), 2) AS key_bucket"))
        .agg(
            F.expr("count(1) AS row_count"),
            F.expr(f"count_if({HASH_COLUMN} IS NULL) AS unhashed_rows"),
            F.expr(f"sum(bigint(conv(left({row_hash_expr}, 8), 16, 10))) AS checksum"),
        )
    )


def api_topic_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each key's latest valid API record with its latest valid topic record.

    Run this before migrating a load to streaming to check that the two sources are consistent.
    """
    dataset = Dataset(spark, data_dir)
    key_columns = ["endpoint", "key_id", "key_no"]

    def get_latest_hashes(
        df: DataFrame, order_by: Iterable[str], alias: str
    ) -> DataFrame:
        return df.groupBy(*key_columns).agg(
            F.expr(f"max_by({HASH_COLUMN}, struct({', '.join(order_by)})) AS {alias}")
        )

    api_df = extract_readable_records(
        dataset.responses(), TOPIC_ENDPOINTS, fingerprint_only
    ).filter("is_valid")
    topic_df = extract_valid_records(
        parse_messages(
            repartition_small_input(dataset.messages(), MESSAGE_ID),
            TOPIC_ENDPOINTS,
            fingerprint_only,
        )
    )
    finding_expr = """CASE
        WHEN topic_hash IS NULL THEN 'api_only'
        WHEN api_hash IS NULL THEN 'topic_only'
        WHEN api_hash = topic_hash THEN 'same'
        ELSE 'differs'
    END"""
    return (
        get_latest_hashes(api_df, ARRIVAL_ORDER, "api_hash")
        .join(
            get_latest_hashes(
                topic_df.withColumnRenamed("topic", "endpoint"),
                MESSAGE_ORDER,
                "topic_hash",
            ),
            key_columns,
            "full",
        )
        .selectExpr("*", f"{finding_expr} AS finding")
    )
