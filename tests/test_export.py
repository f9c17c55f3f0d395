"""Tests for the JDBC export, using an embedded in-process database."""

import pytest

from quayside.endpoints import ENDPOINTS, SELLERS
from quayside.plans.export import (
    get_configured_database,
    create_embedded_database,
    export_staging_to_database,
)
from tests.support.compare import assert_same_rows, rows_of, settings
from tests.support.expected import InMemoryDataset, table_rows
from tests.support.made_up import make_df


def read_exported_table(spark, database, endpoint):
    cast_exprs = (
        f"CAST({column} AS {data_type})"
        for column, data_type in endpoint.column_types.items()
    )
    return database.read(spark, f'SELECT * FROM "{endpoint.name}"').selectExpr(
        *cast_exprs
    )


def make_sellers_df(spark, *pairs):
    return make_df(
        spark,
        "stg_sellers",
        [{"seller_id": seller_id, "seller_city": city} for seller_id, city in pairs],
    )


def test_export_round_trips_all_tables(spark, dataset, tmp_path):
    stored = InMemoryDataset(dataset).stored
    counts_df = export_staging_to_database(spark, dataset, str(tmp_path))
    assert_same_rows(
        rows_of(counts_df),
        [(name, len(rows), len(rows), len(rows)) for name, rows in stored.items()],
    )
    counts_df = export_staging_to_database(spark, dataset, str(tmp_path))
    assert_same_rows(
        rows_of(counts_df),
        [(name, len(rows), 0, len(rows)) for name, rows in stored.items()],
    )
    database = create_embedded_database(spark, str(tmp_path))
    for endpoint in ENDPOINTS:
        assert_same_rows(
            rows_of(read_exported_table(spark, database, endpoint)),
            table_rows(stored[endpoint.name]),
            digits=None,
        )


def test_reads_target_database_from_session_config(spark):
    assert get_configured_database(spark) is None
    # The URL and credentials are dummy test values.
    jdbc_options = {
        "url": "jdbc:postgresql://db.invalid/shop",
        "user": "loader",
        "password": "not-a-secret",
    }
    with settings(
        spark,
        {
            f"spark.quayside.export.{name}": value
            for name, value in jdbc_options.items()
        },
    ):
        database = get_configured_database(spark)
    assert {"url": database.url, **database.properties} == jdbc_options
    assert database.dialect.key(SELLERS) == ["seller_id"]
    assert "not-a-secret" not in repr(database)
