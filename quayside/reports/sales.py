"""Sales reports by category, seller and product."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.endpoints import FEEDBACK, ORDER_ITEMS, ORDERS, PRODUCTS, SELLERS
from quayside.functions.dates import format_month
from quayside.functions.totals import (
    to_total,
    normalize_total,
    exact_sum,
    negate_total,
    sum_totals,
    total_to_double,
)
from quayside.operators.joins import skew_aware_join
from quayside.operators.pairs import find_cooccurring_pairs
from quayside.operators.windows import SlicedWindow, running_sum
from quayside.sources.dataset import Dataset
from quayside.workspace import materialize

TOP_PRODUCTS = 10

_CATEGORY = "coalesce(product_category_name, 'unknown') AS category"


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report units, orders, revenue and freight by month and category, with monthly subtotals and a grand total.

    Items with no order date or product category are grouped under 'unknown'. Items are pre-aggregated by
    order and category. Each order belongs to one month, so counting it only in its first category turns
    distinct counts into plain sums and lets the rollup run on the small aggregated result.
    """
    dataset = Dataset(spark, data_dir)

    def build_aggregates(*extra_exprs: str) -> list[Column]:
        totals = [
            F.expr(f"{sum_totals(name)} AS {name}") for name in ("revenue", "freight")
        ]
        return [
            F.expr("coalesce(sum(units), 0) AS units"),
            *map(F.expr, extra_exprs),
            *totals,
        ]

    category_totals = (
        dataset.staged(ORDER_ITEMS)
        .join(dataset.staged(PRODUCTS), "product_id", "left")
        .groupBy("order_id", F.expr(_CATEGORY))
        .agg(
            F.expr("count(1) AS units"),
            F.expr(f"{sum_totals(to_total('price'))} AS revenue"),
            F.expr(f"{sum_totals(to_total('freight_value'))} AS freight"),
        )
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY order_id ORDER BY category) = 1 AS is_first",
        )
        .join(dataset.staged(ORDERS), "order_id", "left")
        .groupBy(
            F.expr(f"coalesce({format_month('order_date')}, 'unknown') AS month"),
            "category",
        )
        .agg(
            *build_aggregates(
                "count(1) AS orders", "count_if(is_first) AS first_orders"
            )
        )
    )
    # A rollup of empty input has no grand total row. A dummy row guarantees one without affecting the sums.
    padded = category_totals.unionByName(
        spark.sql("SELECT 0L AS first_orders"), allowMissingColumns=True
    )
    grain_expr = "CASE grouping_id() WHEN 0 THEN 'category' WHEN 1 THEN 'month' ELSE 'total' END AS grain"
    return (
        padded.rollup("month", "category")
        .agg(
            *build_aggregates(
                grain_expr,
                "if(grouping_id() = 0, sum(orders), sum(first_orders)) AS order_count",
            )
        )
        .filter("units > 0 OR grain = 'total'")
        .selectExpr(
            "grain",
            "coalesce(month, 'all') AS order_month",
            "coalesce(category, 'all') AS category",
            "units",
            "order_count",
            f"{total_to_double('revenue')} AS revenue",
            f"{total_to_double('freight')} AS freight",
        )
    )


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales and review metrics for every seller, and rank sellers by revenue within their state.

    A review counts once for each seller in its order. Sellers with equal revenue share a rank.
    """
    dataset = Dataset(spark, data_dir)
    reviews = (
        dataset.staged(FEEDBACK)
        .filter("rating BETWEEN 1 AND 5")
        .groupBy("order_id")
        .agg(F.expr("count(1) AS reviews"), F.expr("sum(rating) AS stars"))
    )
    sales = (
        dataset.staged(ORDER_ITEMS)
        .groupBy("seller_id", "order_id")
        .agg(
            F.expr("count(1) AS items"),
            F.expr(f"{sum_totals(to_total('price'))} AS sold"),
        )
    )
    seller_totals = (
        skew_aware_join(sales, reviews, ["order_id"])
        .groupBy("seller_id")
        .agg(
            F.expr("sum(items) AS items"),
            F.expr("count(1) AS order_count"),
            F.expr(f"{sum_totals('sold')} AS sold"),
            F.expr("sum(reviews) AS reviews"),
            F.expr("sum(stars) / sum(reviews) AS avg_rating"),
        )
    )
    sellers = dataset.staged(SELLERS).join(seller_totals, "seller_id", "left")
    sellers = sellers.selectExpr(
        "seller_id",
        "seller_state",
        "coalesce(items, 0) AS items",
        "coalesce(order_count, 0) AS order_count",
        f"{total_to_double('sold')} AS revenue",
        "coalesce(reviews, 0) AS reviews",
        "avg_rating",
        f"{normalize_total('sold')} AS exact_revenue",
    )
    return _rank_within_state(materialize(sellers, "seller-totals")).drop(
        "exact_revenue"
    )


def _rank_within_state(sellers: DataFrame) -> DataFrame:
    """Rank distinct revenues per state and join back to sellers, avoiding skew from large states or many ties."""
    with_sort_key = sellers.selectExpr(
        "*", f"{negate_total('exact_revenue')} AS descending"
    )
    tie_counts = with_sort_key.groupBy("seller_state", "descending").agg(
        F.expr("count(1) AS ties")
    )
    window = SlicedWindow(with_sort_key, ["seller_state"], ["descending"])
    # Wrap the join key in a struct so that null states match.
    join_key = "struct(seller_state, descending) AS level"
    ranks = window.add(tie_counts, reached=running_sum("ties")).selectExpr(
        join_key, "int(reached - ties + 1) AS state_rank"
    )
    return (
        with_sort_key.selectExpr("*", join_key)
        .join(ranks, "level")
        .select(*sellers.columns, "state_rank")
    )


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products per category by units sold, breaking ties by lowest product ID.

    Spark also applies the rank limit before the shuffle, so large categories do not cause skew.
    """
    dataset = Dataset(spark, data_dir)
    return (
        dataset.staged(ORDER_ITEMS)
        .groupBy("product_id")
        .agg(
            F.expr("count(1) AS units"),
            F.expr("count(DISTINCT order_id) AS order_count"),
            F.expr(f"{exact_sum('price')} AS revenue"),
        )
        .join(
            dataset.staged(PRODUCTS).selectExpr("product_id", _CATEGORY), "product_id"
        )
        .selectExpr(
            "category",
            "row_number() OVER (PARTITION BY category ORDER BY units DESC, product_id) AS sales_rank",
            "* EXCEPT (category)",
        )
        .filter(f"sales_rank <= {TOP_PRODUCTS}")
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least two orders and compute their lift."""
    items = (
        Dataset(spark, data_dir).staged(ORDER_ITEMS).filter("product_id IS NOT NULL")
    )
    return find_cooccurring_pairs(
        items.selectExpr("order_id AS basket", "product_id AS item")
    ).selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "shared AS shared_orders",
        "baskets_a AS orders_a",
        "baskets_b AS orders_b",
        "lift",
    )
