"""Payment reports: reconciliation against billed amounts and breakdown by payment type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.endpoints import ORDER_ITEMS, ORDERS, PAYMENTS
from quayside.functions.dates import format_month
from quayside.functions.text import normalize_text
from quayside.functions.totals import (
    to_total,
    exact_sum,
    negate_total,
    sum_totals,
    total_to_double,
)
from quayside.sources.dataset import Dataset


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose payments do not exactly match the total price and freight of their items.

    Charges and payments are unioned into one ledger, which needs a single aggregation and no join. Summing
    signed amounts also preserves all 18 decimal places, whereas subtracting two sums would lose precision.
    """
    dataset = Dataset(spark, data_dir)
    charges = dataset.staged(ORDER_ITEMS).selectExpr(
        "order_id",
        "false AS is_payment",
        "explode(array(price, freight_value)) AS amount",
    )
    ledger = charges.union(
        dataset.staged(PAYMENTS).selectExpr("order_id", "true", "payment_value")
    )

    def sum_ledger(payment_expr: str, charge_expr: str) -> str:
        return total_to_double(
            sum_totals(f"if(is_payment, {payment_expr}, {charge_expr})")
        )

    difference_expr = sum_ledger("total", negate_total("total"))
    finding_expr = f"""CASE
        WHEN NOT bool_or(is_payment) THEN 'no_payment'
        WHEN bool_and(is_payment) THEN 'no_items'
        WHEN {difference_expr} < 0 THEN 'underpaid'
        WHEN {difference_expr} > 0 THEN 'overpaid'
    END"""
    return (
        ledger.selectExpr("*", f"{to_total('amount')} AS total")
        .groupBy("order_id")
        .agg(
            F.expr(f"{finding_expr} AS finding"),
            F.expr(f"{sum_ledger('NULL', 'total')} AS billed"),
            F.expr(f"{sum_ledger('total', 'NULL')} AS paid"),
            F.expr(f"{difference_expr} AS difference"),
        )
        .filter("finding IS NOT NULL")
    )


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payment count, value, share and average installments by order month and payment type.

    Payment types are normalized before grouping. Zero installments indicate a missing value and are excluded
    from the average.
    """
    dataset = Dataset(spark, data_dir)
    return (
        dataset.staged(PAYMENTS)
        .join(dataset.staged(ORDERS), "order_id", "left")
        .groupBy(
            F.expr(f"coalesce({format_month('order_date')}, 'unknown') AS order_month"),
            F.expr(
                f"coalesce({normalize_text('payment_type')}, 'unknown') AS payment_type"
            ),
        )
        .agg(
            F.expr("count(1) AS payments"),
            F.expr(f"{exact_sum('payment_value')} AS total_value"),
            F.expr(
                "avg(payment_installments) FILTER (WHERE payment_installments >= 1) AS avg_installments"
            ),
        )
        .selectExpr(
            "* EXCEPT (avg_installments)",
            "payments / sum(payments) OVER (PARTITION BY order_month) AS payment_share",
            "avg_installments",
        )
    )
