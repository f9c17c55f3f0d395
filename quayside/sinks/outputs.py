"""Idempotent writers for job output: atomic overwrite and append of missing keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside.files import Location
from quayside.sinks.versions import ROWS, VersionedFolder


def replace_table(
    df: DataFrame, location: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Atomically overwrite the table with ``df`` and read back the committed rows."""
    folder = VersionedFolder(df.sparkSession, location)
    with folder.transaction(operation="replace") as transaction:
        transaction.replace(ROWS, df, partition_by=partition_by)
    return folder.read()


def read_folder(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a plain Parquet folder with all columns, including partition columns, in schema order."""
    return spark.read.schema(schema).parquet(location).selectExpr(*schema.names)


def append_missing(
    df: DataFrame,
    location: str,
    keys: Sequence[str],
    partition_by: Sequence[str] = (),
    within: str = "true",
) -> DataFrame:
    """Append rows whose keys are not yet in a plain Parquet folder and read back the result.

    Reruns add nothing, and retrying an interrupted run completes it. ``within`` is a SQL predicate that all
    input rows must satisfy, such as a date range; only matching rows are read from the folder.
    """
    spark = df.sparkSession

    def read_target() -> DataFrame:
        return read_folder(spark, location, df.schema).filter(within)

    new_rows = (
        df.join(read_target(), list(keys), "left_anti")
        if Location(spark, location).exists()
        else df
    )
    new_rows.write.mode("append").partitionBy(*partition_by).parquet(location)
    return read_target()
