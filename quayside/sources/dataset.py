"""Input folder layout for the built-in jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quayside.endpoints import ENDPOINTS, Endpoint
from quayside.functions.sql import literal
from quayside.operators.frames import union_all
from quayside.sinks.staging import StagingTable
from quayside.sources.landing import read_responses
from quayside.sources.topics import read_commits, read_messages
from quayside.workspace import new_scratch_path

STORE_SETTING = "spark.quayside.store"


@dataclass(frozen=True)
class Dataset:
    """A folder containing ``api_responses``, ``topic_messages``, ``consumer_offsets`` and ``stg_<endpoint>``.

    Each table is a Parquet file or folder named ``<table>.parquet``. If ``spark.quayside.store`` is set,
    staged rows are read from the live tables in that store instead, so that reports reflect the latest loads.
    """

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder.rstrip('/')}/{table}.parquet"

    def responses(self, in_time_order: bool = False) -> DataFrame:
        return read_responses(self.spark, self.path("api_responses"), in_time_order)

    def messages(self) -> DataFrame:
        return read_messages(self.spark, self.path("topic_messages"))

    def commits(self) -> DataFrame:
        return read_commits(self.spark, self.path("consumer_offsets"))

    def staged(self, endpoint: Endpoint) -> DataFrame:
        """Read an endpoint's staging table."""
        store = self.spark.conf.get(STORE_SETTING, None)
        if store:
            return StagingTable.in_store(self.spark, endpoint, store).read()
        return self.spark.read.schema(endpoint.schema).parquet(
            self.path(f"stg_{endpoint.name}")
        )

    def all_staged(
        self,
        get_select_exprs: Callable[[Endpoint], list[str]],
        endpoints: Sequence[Endpoint] = ENDPOINTS,
    ) -> DataFrame:
        """Union the staging tables, selecting ``table_name`` and ``get_select_exprs(endpoint)`` for each."""
        return union_all(
            self.staged(endpoint).selectExpr(
                f"{literal(endpoint.name)} AS table_name", *get_select_exprs(endpoint)
            )
            for endpoint in endpoints
        )

    def table(self, endpoint: Endpoint, store: str | None = None) -> StagingTable:
        """Return the endpoint's table in ``store`` (default: a new scratch store), seeded with the staged rows."""
        store = store or new_scratch_path(self.spark, "store")
        return StagingTable.in_store(self.spark, endpoint, store, self.staged(endpoint))
