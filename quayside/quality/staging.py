"""Column profiling and referential integrity checks for the staging tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.endpoints import (
    ENDPOINTS,
    FEEDBACK,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SELLERS,
    Endpoint,
)
from quayside.functions.sql import literal
from quayside.operators.frames import create_small_dataframe, union_all
from quayside.sources.dataset import Dataset

# Maps each parent table to its child tables. The foreign key column has the same name as the parent's key.
CHILD_TABLES = {
    ORDERS: (ORDER_ITEMS, PAYMENTS, FEEDBACK),
    PRODUCTS: (ORDERS, ORDER_ITEMS),
    SELLERS: (ORDER_ITEMS,),
}


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys with no parent row. Tables load independently, so referential integrity is not enforced."""
    dataset = Dataset(spark, data_dir)

    def find_orphans(child: Endpoint, parent: Endpoint) -> DataFrame:
        (join_key,) = parent.keys
        return (
            dataset.staged(child)
            .filter(f"{join_key} IS NOT NULL")
            .groupBy(join_key)
            .count()
            .join(dataset.staged(parent), join_key, "left_anti")
            .selectExpr(
                f"{literal(child.name)} AS table_name",
                f"{literal(join_key)} AS column_name",
                f"{join_key} AS missing_id",
                "count AS referring_rows",
            )
        )

    return union_all(
        find_orphans(child, parent)
        for parent, children in CHILD_TABLES.items()
        for child in children
    )


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every data column: null count, empty string count, exact distinct count and top value frequency.

    Each table is scanned once. Pre-aggregating by value prevents skew from a dominant value.
    """

    def build_unpivot_exprs(endpoint: Endpoint) -> list[str]:
        stack_args = ", ".join(
            f"{literal(column)}, string({column})" for column in endpoint.data_columns
        )
        return [f"stack({len(endpoint.fields)}, {stack_args}) AS (column_name, value)"]

    profile_keys = ["table_name", "column_name"]
    profiles_df = (
        Dataset(spark, data_dir)
        .all_staged(build_unpivot_exprs)
        .groupBy(*profile_keys, "value")
        .agg(F.expr("count(1) AS held_by"))
        .groupBy(*profile_keys)
        .agg(
            F.expr("sum(held_by) AS row_count"),
            F.expr("sum(held_by) FILTER (WHERE value IS NULL) AS null_rows"),
            F.expr("sum(held_by) FILTER (WHERE value = '') AS empty_rows"),
            F.expr("count(value) AS distinct_values"),
            F.expr("max(held_by) FILTER (WHERE value IS NOT NULL) AS top_value_rows"),
        )
    )
    declared_columns = [
        {"table_name": e.name, "column_name": name}
        for e in ENDPOINTS
        for name in e.data_columns
    ]
    all_columns_df = create_small_dataframe(
        spark, declared_columns, "table_name STRING, column_name STRING"
    )
    return all_columns_df.join(profiles_df, profile_keys, "left").fillna(0)
