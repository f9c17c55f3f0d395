"""API ingestion monitoring: outages, duplicate payloads and late-arriving records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.endpoints import FEEDBACK, ORDER_ITEMS, ORDERS, PAYMENTS
from quayside.functions.dates import seconds_between
from quayside.functions.records import RecordExpressions
from quayside.operators.joins import skew_aware_join
from quayside.operators.responses import extract_accepted_records, check_readable
from quayside.operators.windows import SlicedWindow, running_min, running_sum
from quayside.sources.dataset import Dataset
from quayside.workspace import materialize

_REQUEST_ORDER = ["fetched_at", "response_id"]
_REQUEST_SORT_KEY = "struct(fetched_at, response_id)"


def _whole_seconds(start: str, end: str) -> str:
    return f"bigint(floor({seconds_between(start, end)}))"


def endpoint_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive unreadable responses per endpoint, with the time to recovery if a retry succeeded.

    Uses gaps-and-islands grouping: an outage's failures and the success that ends it share a prior success count.
    """
    responses = check_readable(Dataset(spark, data_dir).responses())
    requests = materialize(
        responses.selectExpr("endpoint", *_REQUEST_ORDER, "int(failure IS NULL) AS ok"),
        "requests",
    )
    return (
        SlicedWindow(requests, ["endpoint"], _REQUEST_ORDER)
        .add(requests, successes=running_sum("ok"))
        .groupBy("endpoint", F.expr("successes - ok"))
        .agg(
            F.expr(f"min({_REQUEST_SORT_KEY}) AS first"),
            F.expr("count_if(ok = 0) AS failures"),
            F.expr("max(if(ok = 1, fetched_at, NULL)) AS recovered_at"),
        )
        .filter("failures > 0")
        .selectExpr(
            "first.response_id AS first_response_id",
            "endpoint",
            "first.fetched_at AS started_at",
            "failures",
            "recovered_at",
            f"{_whole_seconds('first.fetched_at', 'recovered_at')} AS seconds_down",
            "failures = 1 AND recovered_at IS NOT NULL AS fixed_by_one_retry",
        )
    )


def repeated_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find responses whose body exactly duplicates an earlier one, to measure redundant work.

    Bodies are compared by SHA-256 digest to avoid shuffling them.
    """
    non_empty = check_readable(Dataset(spark, data_dir).responses()).filter(
        "record_count > 0"
    )
    digests = non_empty.selectExpr(
        "endpoint", *_REQUEST_ORDER, "unhex(sha2(body, 256)) AS digest", "record_count"
    )
    digests = materialize(digests, "body-digests")
    return (
        SlicedWindow(digests, ["endpoint", "digest"], _REQUEST_ORDER)
        .add(digests, place=running_sum("1"), original=running_min(_REQUEST_SORT_KEY))
        .filter("place > 1")
        .selectExpr(
            "response_id",
            "endpoint",
            "original.response_id AS original_response_id",
            "int(place - 1) AS copy_no",
            f"{_whole_seconds('original.fetched_at', 'fetched_at')} AS seconds_later",
            "record_count AS records",
        )
    )


def late_arriving_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new orders that arrived after their items, payments or feedback, or are referenced but never arrived."""
    dataset = Dataset(spark, data_dir)

    def select_order_id(record: RecordExpressions) -> dict[str, str]:
        return {"order_id": record.value("order_id")}

    order_endpoints = [ORDERS, ORDER_ITEMS, PAYMENTS, FEEDBACK]
    record_counts = (
        extract_accepted_records(
            dataset.responses(),
            order_endpoints,
            select_order_id,
            dataset.staged(PAYMENTS),
        )
        .filter("order_id IS NOT NULL")
        .groupBy(
            "order_id", "fetched_at", F.expr(f"endpoint = '{ORDERS.name}' AS is_order")
        )
        .agg(F.expr("count(1) AS records"))
        .join(dataset.staged(ORDERS), "order_id", "left_anti")
    )
    record_counts = materialize(record_counts, "order-sightings")
    arrivals = (
        record_counts.filter("is_order")
        .groupBy("order_id")
        .agg(F.expr("min(fetched_at) AS order_arrived_at"))
    )
    return (
        skew_aware_join(record_counts.filter("NOT is_order"), arrivals, ["order_id"])
        .filter("order_arrived_at IS NULL OR fetched_at < order_arrived_at")
        .groupBy("order_id", "order_arrived_at")
        .agg(
            F.expr("min(fetched_at) AS first_child_at"),
            F.expr("sum(records) AS early_children"),
        )
        .selectExpr(
            "order_id",
            "first_child_at",
            "order_arrived_at",
            "early_children",
            f"{_whole_seconds('first_child_at', 'order_arrived_at')} AS wait_seconds",
        )
    )
