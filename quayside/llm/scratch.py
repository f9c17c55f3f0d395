"""Intermediate tables for an operator's steps, stored in the cluster's shared scratch directory."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession

from quayside.workspace import new_scratch_path

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

# A task holds several off-heap copies of an Arrow batch, plus another in Python. Spark's default size is 64 MB.
SMALL_BATCH_BYTES = 4 << 20

# Small row groups limit writer memory and increase the next step's read parallelism.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 1024**2),
}


class Scratch:
    """Context manager that checkpoints intermediate DataFrames to Parquet so each step is computed once.

    Checkpointing truncates the lineage, so losing an executor recomputes only part of one step, and a step's shuffle
    files can be deleted as soon as it finishes. The tables are written to a new directory that is deleted on exit.

    ``batch_bytes`` limits the size of the Arrow batches sent to Python. Session settings are restored after each step.
    """

    def __init__(
        self, spark: SparkSession, purpose: str, batch_bytes: int | None = None
    ):
        self._spark, self._purpose = spark, purpose
        self._folder = new_scratch_path(spark, f"{purpose}-steps")
        self._numbers = count()
        self._settings = {_SHUFFLE_CLEANUP: "true"} | (
            {_ARROW_BATCH_BYTES: str(batch_bytes)} if batch_bytes else {}
        )

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)

    def step(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` to a temporary table that is readable until the context exits."""
        return self._written(df, f"{self._folder}/{next(self._numbers)}")

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` to a table that remains readable after the context exits."""
        return self._written(df, new_scratch_path(self._spark, self._purpose))

    def _written(self, df: DataFrame, path: str) -> DataFrame:
        original_settings = {
            name: self._spark.conf.get(name) for name in self._settings
        }
        self._configure(self._settings)
        try:
            df.write.options(**_PARQUET_OPTIONS).parquet(path)
        finally:
            self._configure(original_settings)
        return self._spark.read.schema(df.schema).parquet(path)

    def _configure(self, settings: dict[str, str]) -> None:
        for name, value in settings.items():
            self._spark.conf.set(name, value)
