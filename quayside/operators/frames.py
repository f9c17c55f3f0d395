"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

MIN_TASK_BYTES = 128 * 1024
ROW_GROUP_BYTES = 128 * 1024**2

_UNKNOWN_SIZE = 2**63 - 1


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``fill_missing``, missing columns are filled with nulls."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=fill_missing), dfs
    )


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of a DataFrame's inputs from plan statistics, without triggering a Spark job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).computeStats().sizeInBytes()))
        for i in range(leaves.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)


def repartition_small_input(
    df: DataFrame, columns: Sequence[str], in_ranges: bool = False
) -> DataFrame:
    """Repartition a small input across the available cores before expensive work such as parsing.

    Parquet reads cannot be split below the row group level. Tiny inputs, and those large enough for one row
    group per core, are returned unchanged. ``in_ranges`` uses range partitioning to keep adjacent values together.
    """
    input_bytes = estimate_input_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(input_bytes // MIN_TASK_BYTES, num_cores)
    if num_partitions < 2 or input_bytes >= num_cores * ROW_GROUP_BYTES:
        return df
    return (
        df.repartitionByRange(num_partitions, *columns)
        if in_ranges
        else df.repartition(num_partitions, *columns)
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``. Hot keys are reduced to one row per task before the shuffle."""
    value_columns = ", ".join(column for column in df.columns if column not in keys)
    latest_row = F.expr(
        f"max_by(struct({value_columns}), struct({', '.join(order_by)})) AS last"
    )
    return df.groupBy(*keys).agg(latest_row).select(*keys, "last.*")


def observe_metrics(
    df: DataFrame, aggregates: Mapping[str, str]
) -> tuple[DataFrame, Observation]:
    """Return the DataFrame and an ``Observation`` that collects the named SQL aggregates during the write.

    Do not shuffle after this call: retried tasks are counted exactly once only in a job's final stage.
    """
    observation = Observation()
    return (
        df.observe(
            observation,
            *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items()),
        ),
        observation,
    )


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double, for display and for clients without a decimal type."""
    return df.selectExpr(
        *(
            (
                f"double({field.name}) AS {field.name}"
                if isinstance(field.dataType, DecimalType)
                else field.name
            )
            for field in df.schema
        )
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few metadata rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
