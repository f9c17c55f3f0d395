"""Warehouse tables built on top of staging: Data Vault hubs and links, and the order fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.concurrency import run_concurrently
from quayside.endpoints import (
    FEEDBACK,
    LOAD_TIME_COLUMN,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SELLERS,
    Endpoint,
)
from quayside.functions.dates import format_month
from quayside.functions.sql import literal
from quayside.functions.totals import exact_sum
from quayside.operators.frames import union_all
from quayside.sinks.outputs import append_missing, replace_table
from quayside.sources.dataset import Dataset
from quayside.workspace import new_scratch_path

# The source tables of each hub. Each holds the business key in a column named <hub>_id.
HUB_SOURCES = {
    "order": (ORDERS, ORDER_ITEMS, PAYMENTS, FEEDBACK),
    "product": (PRODUCTS, ORDERS, ORDER_ITEMS),
    "seller": (SELLERS, ORDER_ITEMS),
    "customer": (ORDERS, FEEDBACK),
}

# The hubs that each link connects, and the source tables that contain the relationship.
LINKS = {
    "order_customer": (("order", "customer"), (ORDERS, FEEDBACK)),
    "order_product": (("order", "product"), (ORDERS, ORDER_ITEMS)),
    "sale": (("order", "product", "seller"), (ORDER_ITEMS,)),
}
_LINKED_HUBS = ("order", "customer", "product", "seller")


def _build_hub_rows(dataset: Dataset, hub: str) -> DataFrame:
    def build_hub_exprs(endpoint: Endpoint) -> list[str]:
        loaded_at_expr = (
            LOAD_TIME_COLUMN
            if endpoint.stamps_load_time
            else "CAST(NULL AS TIMESTAMP_NTZ)"
        )
        return [f"{hub}_id AS business_key", f"{loaded_at_expr} AS loaded_at"]

    return (
        dataset.all_staged(build_hub_exprs, HUB_SOURCES[hub])
        .filter("business_key IS NOT NULL")
        .groupBy("business_key")
        .agg(
            F.expr("count(1) AS mentions"), F.expr("min(loaded_at) AS first_loaded_at")
        )
        .selectExpr(
            f"{literal(hub)} AS hub",
            "business_key",
            "md5(business_key) AS hash_key",
            "mentions",
            "first_loaded_at",
        )
    )


def build_key_hubs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the order, product, seller and customer hubs with one row per business key, and return their union.

    Hubs are insert-only: later runs append new keys and leave existing rows unchanged.
    """
    dataset = Dataset(spark, data_dir)
    output_path = output or new_scratch_path(spark, "hubs")

    def load_hub(hub: str) -> DataFrame:
        return append_missing(
            _build_hub_rows(dataset, hub), f"{output_path}/hub_{hub}", ["business_key"]
        )

    return union_all(run_concurrently(spark, load_hub, list(HUB_SOURCES)))


def _build_link_rows(dataset: Dataset, link: str) -> DataFrame:
    hubs, endpoints = LINKS[link]
    id_columns = [f"{hub}_id" for hub in hubs]
    hash_key_exprs = (
        f"md5({hub}_id) AS {hub}_key" if hub in hubs else f"'' AS {hub}_key"
        for hub in _LINKED_HUBS
    )
    return (
        dataset.all_staged(lambda _: [*id_columns, LOAD_TIME_COLUMN], endpoints)
        .dropna(subset=id_columns)
        .groupBy(*id_columns)
        .agg(
            F.expr("count(1) AS mentions"),
            F.expr(f"min({LOAD_TIME_COLUMN}) AS first_loaded_at"),
        )
        .selectExpr(
            f"{literal(link)} AS link", *hash_key_exprs, "mentions", "first_loaded_at"
        )
    )


def build_key_links(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the three link tables with one row per distinct key combination in staging, and return their union.

    Links use the hubs' hash keys, with an empty string for any hub outside the link. Like hubs, they are insert-only.
    """
    dataset = Dataset(spark, data_dir)
    output_path = output or new_scratch_path(spark, "links")

    def load_link(link: str) -> DataFrame:
        key_columns = [f"{hub}_key" for hub in _LINKED_HUBS]
        return append_missing(
            _build_link_rows(dataset, link), f"{output_path}/link_{link}", key_columns
        )

    return union_all(run_concurrently(spark, load_link, list(LINKS)))


def order_facts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one row per order with its item and payment totals and latest rating, partitioned by order month.

    Each child table is aggregated to one row per order before joining, which avoids join fan-out and
    skew from very large orders.
    """
    dataset = Dataset(spark, data_dir)
    item_totals_df = (
        dataset.staged(ORDER_ITEMS)
        .groupBy("order_id")
        .agg(
            F.expr("count(1) AS items"),
            F.expr("count(DISTINCT seller_id) AS sellers"),
            F.expr(f"{exact_sum('price')} AS goods_value"),
            F.expr(f"{exact_sum('freight_value')} AS freight_value"),
        )
    )
    payment_totals_df = (
        dataset.staged(PAYMENTS)
        .groupBy("order_id")
        .agg(
            F.expr("count(1) AS payments"),
            F.expr(f"{exact_sum('payment_value')} AS paid_value"),
        )
    )
    latest_rating = F.expr(
        "max(struct(feedback_date, feedback_id, rating)).rating AS rating"
    )
    ratings_df = dataset.staged(FEEDBACK).groupBy("order_id").agg(latest_rating)
    measure_columns = [
        "items",
        "sellers",
        "goods_value",
        "freight_value",
        "payments",
        "paid_value",
    ]
    facts_df = (
        dataset.staged(ORDERS)
        .join(item_totals_df, "order_id", "left")
        .join(payment_totals_df, "order_id", "left")
        .join(ratings_df, "order_id", "left")
        .selectExpr(
            "order_id",
            "customer_id",
            "order_date",
            *(f"coalesce({column}, 0) AS {column}" for column in measure_columns),
            "rating",
            f"coalesce({format_month('order_date')}, 'unknown') AS order_month",
        )
    )
    written_df = replace_table(
        facts_df,
        output or new_scratch_path(spark, "order-facts"),
        partition_by=["order_month"],
    )
    return written_df.drop("order_month")
