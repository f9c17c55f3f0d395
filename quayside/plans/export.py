"""Export staging tables to an external database for downstream reporting."""

import logging
from collections.abc import Mapping
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from quayside.concurrency import run_concurrently
from quayside.endpoints import ENDPOINTS, Endpoint
from quayside.operators.frames import create_small_dataframe
from quayside.sinks.database import Database, upsert_into_database
from quayside.sources.dataset import Dataset
from quayside.workspace import is_local, new_scratch_path

logger = logging.getLogger(__name__)

EXPORT_SETTINGS = "spark.quayside.export"


def export_tables(
    spark: SparkSession, tables: Mapping[Endpoint, DataFrame], database: Database
) -> DataFrame:
    """Upsert the tables concurrently, each in a single transaction, and return one row of counts per table."""

    def export_table(endpoint: Endpoint) -> dict:
        counts = upsert_into_database(tables[endpoint], endpoint, database)
        logger.info("%s: exported, %s", endpoint.name, counts)
        return {"table_name": endpoint.name, **counts}

    schema = (
        "table_name STRING, rows_sent BIGINT, rows_inserted BIGINT, rows_after BIGINT"
    )
    return create_small_dataframe(
        spark, run_concurrently(spark, export_table, list(tables)), schema
    )


def get_configured_database(spark: SparkSession) -> Database | None:
    """The database named by ``spark.quayside.export.url``, with ``.user`` and ``.password`` if they are set."""
    settings = {
        name: spark.conf.get(f"{EXPORT_SETTINGS}.{name}", None)
        for name in ("url", "user", "password")
    }
    url = settings.pop("url")
    return (
        Database(url, {name: value for name, value in settings.items() if value})
        if url
        else None
    )


def create_embedded_database(spark: SparkSession, directory: str) -> Database:
    """Create an embedded Derby database for trying an export without a server. Other processes cannot access it."""
    if not is_local(spark):
        raise RuntimeError(
            f"set {EXPORT_SETTINGS}.url to a database that all executors can reach"
        )
    path = urlparse(directory).path
    # Derby would otherwise write its log to the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    database = Database(f"jdbc:derby:{path}/database;create=true")
    with database.connect(spark):
        return database


def export_staging_to_database(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert all staging tables into the configured database and return the row counts it reports.

    If no database is configured, a local session falls back to an embedded database in ``output``.
    """
    dataset = Dataset(spark, data_dir)
    database = get_configured_database(spark) or create_embedded_database(
        spark, output or new_scratch_path(spark, "export")
    )
    return export_tables(
        spark, {endpoint: dataset.staged(endpoint) for endpoint in ENDPOINTS}, database
    )
