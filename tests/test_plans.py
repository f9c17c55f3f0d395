"""Tests for the physical plan properties that determine whether the jobs scale."""

from types import SimpleNamespace

import pytest

from quayside.endpoints import ENDPOINTS, ORDER_ITEMS, ORDERS, PAYMENTS
from quayside.functions.records import fingerprint_only, whole_row
from quayside.jobs import JOBS
from quayside.operators import joins
from quayside.operators.joins import skew_aware_join
from quayside.operators.responses import extract_accepted_records
from quayside.plans.load import load
from quayside.sinks import staging
from quayside.sinks.staging import StagingTable
from quayside.sources.dataset import Dataset
from quayside.workspace import shared_folder
from tests.support import expected
from tests.support.compare import assert_same_rows, get_final_plan, rows_of, settings

PREFILTERING_JOBS = [
    "load_payments",
    "order_item_change_feed",
    "ignored_updates",
    "stream_new_payments",
]
EAGER_SKEW_HANDLING = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def responses(spark, sample):
    return spark.read.parquet(Dataset(spark, sample).path("api_responses"))


def test_responses_are_validated_in_one_scan_without_shuffle(responses):
    endpoints = [endpoint for endpoint in ENDPOINTS if endpoint is not PAYMENTS]
    plan = get_final_plan(
        extract_accepted_records(responses, endpoints, fingerprint_only)
    )
    assert plan.count("FileScan") == 1
    assert "Exchange" not in plan


def test_record_filter_does_not_reparse_response_bodies(responses):
    plan = get_final_plan(
        extract_accepted_records(responses, [ORDERS], whole_row).filter(
            "is_valid AND quantity > 1"
        )
    )
    assert plan.count("from_json") == 1
    assert "EqualTo(endpoint,orders)" in plan


def test_delta_detection_reads_only_hash_column(spark, sample, responses):
    existing_df = Dataset(spark, sample).staged(PAYMENTS)
    plan = get_final_plan(
        extract_accepted_records(responses, [PAYMENTS], whole_row, existing_df)
    )
    assert "ReadSchema: struct<md5_hash:string>" in plan


def test_reading_table_with_few_changes_does_not_shuffle_base(spark, sample, responses):
    table = Dataset(spark, sample).table(ORDER_ITEMS)
    table.create()
    load(table, responses)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_final_plan(table.read())
    join_lines = [
        line for line in plan.splitlines() if "LeftAnti" in line or "LeftSemi" in line
    ]
    assert len(join_lines) == 2 and all("Broadcast" in line for line in join_lines)


def test_bucketed_base_is_read_without_shuffle_or_ddl(
    spark, sample, responses, monkeypatch
):
    monkeypatch.setattr(staging, "BROADCAST_ROWS", 0)
    table = Dataset(spark, sample).table(ORDER_ITEMS)
    table.compact(buckets=4)
    assert load(table, responses.filter("response_id % 2 = 0")).effect.rows_inserted > 0
    load(table, responses)
    reopened = StagingTable(spark, ORDER_ITEMS, table.folder.location)
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), monkeypatch.context() as patch:
        patch.setattr(spark, "sql", None)
        plan = get_final_plan(reopened.read())
    assert "Bucketed: true" in plan and plan.count("Exchange") == 1
    assert_same_rows(
        rows_of(reopened.read()),
        expected.load_order_items(expected.InMemoryDataset(sample)),
    )
    reopened.compact()
    assert_same_rows(
        rows_of(reopened.read()),
        expected.load_order_items(expected.InMemoryDataset(sample)),
    )
    assert reopened.folder.current().rows("rows") == reopened.read().count()
    [catalog_table] = spark.catalog.listTables(pattern="quayside*")
    spark.sql(f"DROP TABLE {catalog_table.name}")
    assert_same_rows(
        rows_of(reopened.read()),
        expected.load_order_items(expected.InMemoryDataset(sample)),
    )


@pytest.mark.parametrize("limit", [0, 10**6])
@pytest.mark.parametrize("name", PREFILTERING_JOBS)
def test_prefiltering_large_table_preserves_results(
    spark, hostile, all_tables_large, monkeypatch, name, limit
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    assert_same_rows(
        rows_of(JOBS[name](spark, hostile)),
        getattr(expected, name)(expected.InMemoryDataset(hostile)),
    )


def test_skew_aware_join_splits_skewed_partition(spark):
    df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    with settings(spark, EAGER_SKEW_HANDLING):
        assert "skew=true" in get_final_plan(
            skew_aware_join(df, df.groupBy("key").count(), ["key"])
        )


def test_top_products_are_limited_before_shuffle(spark, sample):
    plan = get_final_plan(JOBS["top_products_by_category"](spark, sample))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert (
        shared_folder(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///scratch/"})
        )
        == "hdfs:///scratch"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_cluster_session({}))
