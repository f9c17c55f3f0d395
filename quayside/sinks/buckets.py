"""Parquet folders bucketed by key, so that joins on the key shuffle only the other side.

Spark stores bucketing metadata only in its catalog, so the writer registers the folder as an external table. Readers
never modify the catalog. If the entry is not visible to them, they read the same rows as plain Parquet.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quayside.files import Location


def catalog_name(path: str) -> str:
    """Return the catalog table name for a bucketed folder, derived from its unique basename."""
    return f"quayside_{path.rpartition('/')[2]}"


def unregister(spark: SparkSession, path: str) -> None:
    """Drop a folder's catalog entry without deleting its files."""
    spark.sql(f"DROP TABLE IF EXISTS {catalog_name(path)}")


@dataclass(frozen=True)
class Buckets:
    """Hash bucketing spec: the number of buckets and the key columns."""

    count: int
    keys: list[str]

    def align(self, df: DataFrame) -> DataFrame:
        """Repartition by key into one partition per bucket."""
        return df.repartition(self.count, *self.keys)

    def write(self, repartitioned: DataFrame, path: str) -> None:
        """Write the output of ``align`` to a new folder, one sorted file per bucket, and register the table."""
        writer = (
            repartitioned.write.format("parquet")
            .bucketBy(self.count, *self.keys)
            .sortBy(*self.keys)
        )
        writer.option(
            "path", Location(repartitioned.sparkSession, path).uri()
        ).saveAsTable(catalog_name(path))
