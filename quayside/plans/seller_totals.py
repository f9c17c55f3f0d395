"""Incrementally maintained per-seller aggregates of the order items table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.endpoints import ORDER_ITEMS
from quayside.functions.totals import (
    to_total,
    negate_total,
    sum_totals,
    total_to_double,
)
from quayside.operators.frames import union_all
from quayside.plans.load import load
from quayside.sinks.staging import StagingTable
from quayside.sinks.versions import ROWS, VersionedFolder
from quayside.sources.dataset import Dataset
from quayside.workspace import new_scratch_path


def _get_seller_deltas(items: DataFrame, sign: str) -> DataFrame:
    revenue_expr = negate_total(to_total("price")) if sign == "-" else to_total("price")
    return items.filter("seller_id IS NOT NULL").selectExpr(
        "seller_id", f"{sign}1L AS items", f"{revenue_expr} AS total"
    )


def refresh_totals(totals: VersionedFolder, items: StagingTable) -> None:
    """Refresh each seller's item count and revenue to match the current version of the items table.

    For changed keys, the old rows are subtracted and the new rows added. The processed version is
    committed together with the totals, so the refresh is idempotent.
    """
    current_version = items.folder.current()
    with totals.transaction(operation="refresh") as transaction:
        last_processed = transaction.draft.marks.get("items_version")
        if last_processed == current_version.number:
            return
        previous_version = (
            None if last_processed is None else items.folder.version(last_processed)
        )
        changed_keys = (
            None
            if previous_version is None
            else items.keys_changed(previous_version, current_version)
        )
        if changed_keys is None:
            input_dfs = [_get_seller_deltas(items.read(current_version), "+")]
        else:
            old_df, new_df = (
                items.rows_for(changed_keys, version)
                for version in (previous_version, current_version)
            )
            input_dfs = [
                totals.read().drop("revenue"),
                _get_seller_deltas(old_df, "-"),
                _get_seller_deltas(new_df, "+"),
            ]
        by_seller = union_all(input_dfs).groupBy("seller_id")
        by_seller = by_seller.agg(
            F.expr("sum(items) AS items"), F.expr(f"{sum_totals('total')} AS total")
        )
        revenue_expr = f"{total_to_double('total')} AS revenue"
        transaction.replace(
            ROWS, by_seller.filter("items > 0").selectExpr("*", revenue_expr)
        )
        transaction.draft.marks["items_version"] = current_version.number


def refresh_seller_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load order items, merge the changes into the seller totals, and return the initial and updated totals."""
    dataset = Dataset(spark, data_dir)
    store_path = output or new_scratch_path(spark, "store")
    items = dataset.table(ORDER_ITEMS, store_path)
    totals = VersionedFolder(spark, f"{store_path}/seller_totals")
    items.create()
    refresh_totals(totals, items)
    load(items, dataset.responses())
    refresh_totals(totals, items)
    before_df = totals.read(version=totals.version(0)).alias("before")
    after_df = totals.read().alias("after")
    return before_df.join(after_df, "seller_id", "full").selectExpr(
        "seller_id",
        "coalesce(before.items, 0) AS items_before",
        "coalesce(before.revenue, 0) AS revenue_before",
        "coalesce(after.items, 0) AS items_after",
        "coalesce(after.revenue, 0) AS revenue_after",
    )
