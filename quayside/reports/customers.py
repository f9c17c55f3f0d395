"""Customer reports: cohort retention and account identity resolution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.endpoints import ORDERS, USERS
from quayside.functions.text import normalize_text
from quayside.operators.components import connected_components
from quayside.operators.joins import skew_aware_join
from quayside.sources.dataset import Dataset
from quayside.workspace import materialize

PLACEHOLDER_EMAIL = "none@example.com"


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by the calendar month of the first order.

    Orders are pre-aggregated by customer and month, so each window partition has at most one row per month.
    """
    return (
        Dataset(spark, data_dir)
        .staged(ORDERS)
        .filter("customer_id IS NOT NULL AND order_date IS NOT NULL")
        .groupBy("customer_id", F.expr("trunc(date(order_date), 'month') AS month"))
        .agg(F.expr("count(1) AS orders"))
        .selectExpr(
            "month",
            "orders",
            "min(month) OVER (PARTITION BY customer_id) AS cohort_month",
        )
        .groupBy(
            "cohort_month",
            F.expr(
                "12 * (year(month) - year(cohort_month)) + month(month) - month(cohort_month) AS months_later"
            ),
        )
        .agg(F.expr("count(1) AS customers"), F.expr("sum(orders) AS order_count"))
        .selectExpr(
            "*",
            "max(if(months_later = 0, customers, NULL)) OVER (PARTITION BY cohort_month) AS cohort_size",
        )
        .selectExpr("*", "customers / cohort_size AS retention")
    )


def linked_user_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that are transitively linked by a shared email address or normalized user name.

    Matching ignores case and surrounding spaces. Blank values and the placeholder email never link accounts.
    Each group is named after its minimum user name.
    """
    # Accounts with the same normalized name share a node. Each blank name gets its own node.
    accounts = (
        Dataset(spark, data_dir)
        .staged(USERS)
        .selectExpr(
            "user_name",
            f"coalesce({normalize_text('user_name')}, user_name) AS node",
            f"nullif({normalize_text('email')}, '{PLACEHOLDER_EMAIL}') AS address",
        )
    )
    # Link each account to the minimum node for its email, producing one edge per account instead of one per pair.
    email_accounts = accounts.filter("address IS NOT NULL")
    min_nodes = (
        email_accounts.groupBy("address")
        .agg(F.expr("min(node) AS b"), F.expr("count(1) AS held"))
        .filter("held > 1")
    )
    edges = skew_aware_join(email_accounts, min_nodes, ["address"], "inner").selectExpr(
        "node AS a", "b"
    )

    components = materialize(connected_components(edges), "account-groups")
    members = accounts.join(components, "node", "left").selectExpr(
        "user_name", "coalesce(component, node) AS person"
    )
    groups = members.groupBy("person").agg(
        F.expr("min(user_name) AS group_name"), F.expr("count(1) AS group_size")
    )
    return skew_aware_join(members, groups, ["person"]).drop("person")
