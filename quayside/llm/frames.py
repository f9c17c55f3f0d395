"""Helpers for adding operator results to DataFrames with arbitrary pass-through columns."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.frames import estimate_input_bytes

MIN_TASK_BYTES = 512 * 1024
SMALL_INPUT_BYTES = 24 * 1024**2
MAX_ID = 2**63 - 1


def doc_id() -> Column:
    """Return the document ID as a sort and join key. Nulls map to ``MAX_ID`` so that they sort last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_ID))


def text() -> Column:
    """Return the document text, replacing null with an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input that would otherwise run as a single task. Larger inputs are not shuffled."""
    input_bytes = estimate_input_bytes(df)
    num_partitions = min(
        input_bytes // MIN_TASK_BYTES, df.sparkSession.sparkContext.defaultParallelism
    )
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and input_bytes < SMALL_INPUT_BYTES
        else df
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with one or more underscores to avoid colliding with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while (name := f"_{name}") in existing_names:
        pass
    return name


def with_derived_columns(
    df: DataFrame, expr: Column, columns_fn: Callable[[Column], dict[str, Column]]
) -> DataFrame:
    """Add columns derived from an expensive expression, evaluating it only once per row."""
    temp_name = unique_column_name(df, "value")
    return (
        df.withColumn(temp_name, expr)
        .withColumns(columns_fn(F.col(temp_name)))
        .drop(temp_name)
    )


def with_lookup_columns(
    df: DataFrame,
    table: DataFrame,
    join_keys: Mapping[str, Column],
    columns_fn: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join a lookup table and add columns derived from the matched row, a struct that is null if unmatched.

    ``join_keys`` maps the table's key columns to expressions over ``df``. Each side gets its own shuffle, so
    adaptive query execution can split skewed keys, or broadcast the table instead if it is small.
    """
    temp_name = unique_column_name(df, "match")
    match = F.col(temp_name)
    joined_df = df.join(
        table.select(F.struct("*").alias(temp_name)),
        [expr == match[key] for key, expr in join_keys.items()],
        "left",
    )
    return joined_df.withColumns(columns_fn(match)).drop(temp_name)
