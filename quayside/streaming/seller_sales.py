"""Incremental aggregation of sales per seller from the order item topic."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.endpoints import LOAD_TIME_COLUMN, ORDER_ITEMS, SELLERS
from quayside.functions.totals import (
    to_total,
    negate_total,
    sum_totals,
    total_to_double,
)
from quayside.operators.frames import union_all
from quayside.operators.joins import prefilter_by_keys
from quayside.operators.upsert import merge_changes
from quayside.sinks.patches import PatchedTable
from quayside.sinks.staging import StagingTable
from quayside.sinks.versions import ROWS, Transaction
from quayside.sources.dataset import Dataset
from quayside.streaming.runtime import Batch, start_foreach_batch, read_message_stream
from quayside.streaming.upserts import upsert_messages
from quayside.workspace import cached, new_scratch_path

SELLER_SALES = "seller_sales"


def seller_sales(items: StagingTable) -> PatchedTable:
    """Return the table of seller totals that ``start_seller_sales`` maintains alongside the items."""
    return PatchedTable(items.folder, SELLER_SALES, ["seller_id"])


def _to_positive_deltas(items: DataFrame) -> DataFrame:
    return items.selectExpr(
        "seller_id",
        "1L AS items",
        f"{to_total('price')} AS total",
        f"{LOAD_TIME_COLUMN} AS last_msg_time",
    )


def _to_negative_deltas(items: DataFrame) -> DataFrame:
    return _to_positive_deltas(items).selectExpr(
        "seller_id",
        "-1L AS items",
        f"{negate_total('total')} AS total",
        "last_msg_time AS lost_time",
    )


def _aggregate_totals(deltas: DataFrame, *extra_aggs: str) -> DataFrame:
    base_aggs = (
        "sum(items) AS items",
        f"{sum_totals('total')} AS total",
        "max(last_msg_time) AS last_msg_time",
    )
    totals = (
        deltas.filter("seller_id IS NOT NULL")
        .groupBy("seller_id")
        .agg(*map(F.expr, base_aggs + extra_aggs))
    )
    return totals.selectExpr("*", f"{total_to_double('total')} AS revenue")


def _apply_batch(
    transaction: Transaction, items: StagingTable, messages: DataFrame
) -> None:
    """Upsert the items and update seller totals by retracting the old item versions and adding the new ones.

    If the upsert rewrote the whole items table, the totals are instead recomputed in a single scan.
    """
    previous_version = items.folder.current()
    sales = seller_sales(items)
    changes = upsert_messages(transaction, items, messages)
    latest_items = items.read(transaction.draft)
    if (
        previous_version is None
        or SELLER_SALES not in previous_version.sections
        or previous_version.parts(ROWS) != transaction.draft.parts(ROWS)
    ):
        sales.replace(transaction, _aggregate_totals(_to_positive_deltas(latest_items)))
        return
    with cached(items.rows_for(changes, previous_version)) as old_items:
        item_deltas = _to_positive_deltas(
            merge_changes(old_items, changes, ORDER_ITEMS)
        ).unionByName(_to_negative_deltas(old_items), allowMissingColumns=True)
        with (
            cached(
                _aggregate_totals(item_deltas, "max(lost_time) AS lost_time")
            ) as deltas,
            cached(
                _get_previous_totals(sales.read(previous_version), deltas)
            ) as previous_totals,
        ):
            sales.patch(
                transaction,
                deltas.select("seller_id"),
                _apply_deltas(previous_totals, deltas, latest_items),
            )


def _get_previous_totals(totals: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return the stored totals for sellers in ``deltas``, with their latest retracted and added timestamps."""
    return totals.join(
        deltas.selectExpr("seller_id", "lost_time", "last_msg_time AS gained_time"),
        "seller_id",
    )


def _apply_deltas(
    previous_totals: DataFrame, deltas: DataFrame, items: DataFrame
) -> DataFrame:
    """Return the updated totals for sellers in ``deltas``.

    A max timestamp cannot be updated by subtraction. It is recomputed from the items, but only for sellers whose
    latest item was retracted without an equally recent or newer one being added.
    """
    is_stale = F.expr(
        "(lost_time >= last_msg_time AND (gained_time >= lost_time) IS NOT TRUE) IS TRUE"
    )
    partial_totals = [
        deltas,
        previous_totals.withColumn(
            "last_msg_time", F.when(~is_stale, F.col("last_msg_time"))
        ),
    ]
    stale_sellers = previous_totals.filter(is_stale).select("seller_id")
    if not stale_sellers.isEmpty():
        seller_items = prefilter_by_keys(items, stale_sellers, ["seller_id"]).join(
            stale_sellers, "seller_id", "left_semi"
        )
        partial_totals.append(
            _to_positive_deltas(seller_items).select("seller_id", "last_msg_time")
        )
    return _aggregate_totals(union_all(partial_totals, fill_missing=True)).filter(
        "items > 0"
    )


def start_seller_sales(
    messages: DataFrame, items: StagingTable, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each item's latest version into ``items`` and update seller totals in the same transaction."""

    def process_batch(batch: Batch) -> None:
        batch.commit(
            items.folder, partial(_apply_batch, items=items, messages=batch.rows)
        )

    return start_foreach_batch(messages, process_batch, checkpoint, every)


def stream_seller_sales(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Aggregate the order item topic by seller. An update replaces the item and may change its seller."""
    dataset = Dataset(spark, data_dir)
    output = output or new_scratch_path(spark, "seller-sales")
    items = StagingTable(spark, ORDER_ITEMS, f"{output}/live_items")
    start_seller_sales(
        read_message_stream(dataset, source),
        items,
        f"{output}/checkpoints/seller_sales",
    ).awaitTermination()
    return (
        seller_sales(items)
        .read()
        .join(dataset.staged(SELLERS), "seller_id", "left")
        .select("seller_id", "seller_state", "items", "revenue", "last_msg_time")
    )
