"""Distributed prefix sums over arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.scratch import Scratch


def with_prefix_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    amount: Column,
    output_col: str,
    scratch: Scratch,
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of ``amount`` within each group.

    Range partitioning spreads a large group across as many partitions as needed. Each partition computes a local
    prefix sum, offset by the total of the preceding partitions, so a window only processes one partition or one row
    per partition. ``df`` is scanned twice and should be cheap to read.
    """
    partitioned = scratch.step(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    partitioned = partitioned.withColumn("_part", F.struct("_range", *group_cols))

    def sum_preceding(value: Column, window: Window) -> Column:
        return (
            F.sum(value).over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
            - value
        )

    group_window = Window.partitionBy(
        *(f"_part.{group_col}" for group_col in group_cols)
    ).orderBy("_part._range")
    partition_totals = partitioned.groupBy("_part").agg(F.sum(amount).alias("total"))
    partition_offsets = partition_totals.select(
        "_part", sum_preceding(F.col("total"), group_window).alias("_start")
    )
    local_prefix_sum = sum_preceding(
        amount, Window.partitionBy("_part").orderBy(*order_cols)
    )
    return partitioned.join(partition_offsets, "_part").select(
        *df.columns, (F.col("_start") + local_prefix_sum).alias(output_col)
    )
