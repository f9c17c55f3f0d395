"""Sketch-based approximations of metrics that are too expensive to compute exactly on every load."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.endpoints import ENDPOINTS, HASH_COLUMN, ORDER_ITEMS, ORDERS, PAYMENTS
from quayside.functions.records import fingerprint_only, nothing_more
from quayside.functions.sql import literal
from quayside.functions.text import normalize_text
from quayside.operators.bloom import build_filter, probe_filter, num_filter_words
from quayside.operators.frames import union_all
from quayside.operators.responses import extract_readable_records
from quayside.sinks.outputs import replace_table
from quayside.sinks.versions import ROWS, VersionedFolder
from quayside.sources.dataset import Dataset
from quayside.workspace import new_scratch_path

logger = logging.getLogger(__name__)

# A HyperLogLog sketch with 2^14 registers estimates distinct counts with a standard error of 0.8%.
SKETCH_BITS = 14

# A top-k sketch with 5,000 counters has an error below 0.1% of the row count. A 0.75% threshold therefore
# reports every value with a frequency of at least 1%, and none with a frequency below 0.5%.
HOT_KEY_COLUMNS = {
    "seller_id": ORDER_ITEMS,
    "product_id": ORDER_ITEMS,
    "customer_id": ORDERS,
}
HOT_KEY_SHARE = 0.0075
HOT_KEY_COUNTERS = 5_000


def approx_distinct_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate each endpoint's distinct key count per day and overall (``load_day`` = 'all').

    The daily sketches are saved so that ``distinct_keys_between`` can merge them for any date range.
    """
    daily_sketches = (
        extract_readable_records(
            Dataset(spark, data_dir).responses(), ENDPOINTS, nothing_more
        )
        .filter("is_valid")
        .groupBy("endpoint", F.expr("date(fetched_at) AS day"))
        .agg(
            F.expr("count(1) AS records"),
            F.expr(
                f"hll_sketch_agg(xxhash64(key_id, key_no), {SKETCH_BITS}) AS sketch"
            ),
        )
    )
    saved = replace_table(
        daily_sketches, output or new_scratch_path(spark, "key-sketches")
    )
    return _merged(
        saved.selectExpr("*", "explode(array(string(day), 'all')) AS load_day"),
        ["endpoint", "load_day"],
    )


def distinct_keys_between(
    spark: SparkSession, sketches_path: str, start_date: date, end_date: date
) -> DataFrame:
    """Return record and approximate distinct key counts per endpoint for a date range, using only saved sketches."""
    saved = VersionedFolder(spark, sketches_path).read()
    return _merged(saved.filter(saved.day.between(start_date, end_date)), ["endpoint"])


def _merged(sketches: DataFrame, group_keys: list[str]) -> DataFrame:
    return sketches.groupBy(*group_keys).agg(
        F.expr("sum(records) AS records"),
        F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS approx_keys"),
    )


def approx_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 payment values per payment type, for use as load thresholds."""
    return (
        Dataset(spark, data_dir)
        .staged(PAYMENTS)
        .filter("payment_value IS NOT NULL")
        .groupBy(
            F.expr(
                f"coalesce({normalize_text('payment_type')}, 'unknown') AS payment_type"
            )
        )
        .agg(
            F.expr("count(1) AS payments"),
            F.expr(
                "percentile_approx(double(payment_value), array(0.5, 0.9, 0.99), 10000) AS found"
            ),
        )
        .selectExpr(
            "payment_type",
            "payments",
            "found[0] AS p50",
            "found[1] AS p90",
            "found[2] AS p99",
        )
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sellers, products and customers that account for about 1% or more of a table, without shuffling it."""
    dataset = Dataset(spark, data_dir)
    top_keys = union_all(
        dataset.staged(endpoint)
        .filter(f"{column} IS NOT NULL")
        .selectExpr(
            f"{literal(column)} AS column_name",
            "count(1) AS total_rows",
            f"approx_top_k({column}, {int(2 / HOT_KEY_SHARE)}, {HOT_KEY_COUNTERS}) AS top",
        )
        for column, endpoint in HOT_KEY_COLUMNS.items()
    )
    return (
        top_keys.selectExpr(
            "column_name", "total_rows", "inline(top) AS (key_value, approx_rows)"
        )
        .filter(f"approx_rows >= {HOT_KEY_SHARE} * total_rows")
        .select("column_name", "key_value", "total_rows", "approx_rows")
    )


def save_bloom_filter(stored: DataFrame, filter_folder: VersionedFolder) -> int:
    """Save a Bloom filter of the stored fingerprints and return its size on disk in bytes."""
    row_count = stored.count()
    with filter_folder.transaction(operation="build") as transaction:
        transaction.draft.marks["words"] = num_filter_words(row_count)
        bloom_filter = build_filter(
            stored, HASH_COLUMN, num_filter_words(row_count)
        ).sortWithinPartitions("word_no")
        size_bytes = filter_folder.size([transaction.replace(ROWS, bloom_filter).part])
        transaction.draft.notes.update(stored_rows=row_count, bytes=size_bytes)
    logger.info("the summary of %d stored rows takes %d bytes", row_count, size_bytes)
    return size_bytes


def probe_bloom_filter(records: DataFrame, filter_folder: VersionedFolder) -> DataFrame:
    """Add ``maybe_known`` using a saved Bloom filter. False guarantees that the fingerprint was not stored."""
    version = filter_folder.current()
    return probe_filter(
        records,
        HASH_COLUMN,
        filter_folder.read(version=version),
        version.marks["words"],
    )


def approx_known_hash_filter(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check valid incoming payments against a saved Bloom filter one tenth the size of the stored hashes."""
    dataset = Dataset(spark, data_dir)
    folder = VersionedFolder(spark, output or new_scratch_path(spark, "hash-filter"))
    save_bloom_filter(dataset.staged(PAYMENTS), folder)
    records = extract_readable_records(
        dataset.responses(), [PAYMENTS], fingerprint_only
    ).filter("is_valid")
    return probe_bloom_filter(
        records.select("response_id", "record_no", HASH_COLUMN), folder
    )
