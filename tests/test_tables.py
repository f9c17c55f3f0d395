"""Tests for versioned folders, staging tables and idempotent writes."""

import json
import shutil
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quayside.endpoints import ORDER_ITEMS, ORDERS, SELLERS
from quayside.jobs import JOBS
from quayside.operators.constraints import ConstraintError
from quayside.plans.daily import (
    RestoreError,
    get_daily_reports,
    list_versions,
    load_by_day,
    restore_as_of,
)
from quayside.plans.load import load
from quayside.sinks import staging, versions
from quayside.sinks.staging import CHANGES, StagingTable
from quayside.sinks.versions import ROWS, ConcurrentCommitError, VersionedFolder
from quayside.sources.dataset import STORE_SETTING, Dataset
from tests.support import expected
from tests.support.compare import assert_same_rows, rows_of, settings
from tests.support.made_up import START, make_df, make_response, write_dataset
from tests.support.rules import md5


def test_second_concurrent_commit_fails(spark, tmp_path):
    slow_writer, fast_writer = (VersionedFolder(spark, str(tmp_path)) for _ in range(2))
    with pytest.raises(ConcurrentCommitError), slow_writer.transaction() as outer:
        outer.replace(ROWS, spark.range(5))
        with fast_writer.transaction() as inner:
            inner.replace(ROWS, spark.range(2))
    assert slow_writer.read().count() == 2


def test_repeated_appends_trigger_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "MAX_PARTS", 4)
    folder = VersionedFolder(spark, str(tmp_path))
    for n in range(7):
        with folder.transaction() as transaction:
            transaction.append(ROWS, spark.range(n, n + 1, numPartitions=1))
    assert len(folder.current().parts(ROWS)) <= 4
    assert sorted(rows_of(folder.read())) == [(n,) for n in range(7)]
    assert folder.read(version=folder.version(2)).count() == 3
    active_paths = {folder.path(part) for part in folder.current().parts(ROWS)}
    assert (
        set(folder.unused_folders(keep_versions=1))
        == set(map(str, tmp_path.glob("rows/*"))) - active_paths
    )


@pytest.mark.parametrize("ids", [["a", "b", "a"], ["a", None]])
@pytest.mark.parametrize("by_load", [False, True])
def test_rejects_initial_rows_with_null_or_duplicate_keys(
    spark, tmp_path, hostile, ids, by_load
):
    table = StagingTable(
        spark,
        SELLERS,
        str(tmp_path),
        make_df(spark, "stg_sellers", [{"seller_id": i} for i in ids]),
    )
    with pytest.raises(ConstraintError, match="null or repeated"):
        if by_load:
            load(table, Dataset(spark, hostile).responses())
        else:
            table.create()
    assert table.folder.current() is None


def test_rejects_initial_rows_with_mismatched_types(spark, tmp_path):
    initial_df = (
        make_df(spark, "stg_sellers", [])
        .drop("seller_zip_code_prefix")
        .selectExpr("*", "1 AS seller_zip_code_prefix")
    )
    with pytest.raises(ConstraintError, match="must be string, but is int"):
        StagingTable(spark, SELLERS, str(tmp_path), initial_df).create()


def test_create_does_not_reinitialize_existing_table(spark, tmp_path):
    for seller_id in "ab":
        table = StagingTable(
            spark,
            SELLERS,
            str(tmp_path),
            make_df(spark, "stg_sellers", [{"seller_id": seller_id}]),
        )
        table.create()
    assert rows_of(table.read().select("seller_id")) == [("a",)]


def test_all_merge_strategies_produce_same_table(spark, hostile, tmp_path, monkeypatch):
    monkeypatch.setattr(staging, "REWRITE_AT_SHARE", 100)
    data = Dataset(spark, hostile)
    expected_rows = expected.load_orders(expected.InMemoryDataset(hostile))
    table = data.table(ORDERS, str(tmp_path))
    for cutoff_id in (100, 250, 1000):
        load(table, data.responses().filter(f"response_id < {cutoff_id}"))
    assert len(table.folder.current().parts(CHANGES)) == 2
    assert_same_rows(rows_of(table.read()), expected_rows)
    monkeypatch.setattr(staging, "BROADCAST_ROWS", 0)
    assert_same_rows(rows_of(table.read()), expected_rows)
    table.compact()
    assert table.folder.current().parts(CHANGES) == []
    with settings(spark, {STORE_SETTING: str(tmp_path)}):
        assert_same_rows(rows_of(data.staged(ORDERS)), expected_rows)


def test_backfill_resumes_after_last_committed_day(
    spark, hostile, tmp_path, stop_at_commit
):
    data = Dataset(spark, hostile)
    reference_data = expected.InMemoryDataset(hostile)
    table = data.table(ORDER_ITEMS, str(tmp_path))
    load_by_day(table, data.responses(), last_day=date(2025, 7, 5))
    stop_at_commit("0000000003.json")
    with pytest.raises(OSError):
        load_by_day(table, data.responses())
    assert table.folder.current().marks["loaded_through"] == "2025-07-06"
    load_by_day(table, data.responses())
    assert_same_rows(
        rows_of(get_daily_reports(table)),
        expected.backfill_order_items_by_day(reference_data),
    )
    assert_same_rows(rows_of(table.read()), expected.load_order_items(reference_data))


def test_restore_retains_later_versions_and_allows_reloading_their_responses(
    spark, hostile, tmp_path
):
    data = Dataset(spark, hostile)
    reference_data = expected.InMemoryDataset(hostile)
    table = data.table(ORDERS, str(tmp_path))
    load_by_day(table, data.responses())
    latest_version = table.folder.current()
    row_counts = [entry["row_count"] for entry in list_versions(table)]
    assert row_counts == [
        table.read(version).count() for version in table.folder.history()
    ]

    assert (
        restore_as_of(table, datetime(2025, 7, 7, 12)).marks["loaded_through"]
        == "2025-07-06"
    )
    assert get_daily_reports(table).count() == 2
    assert restore_as_of(table, datetime(2025, 1, 1)).number == 0
    assert_same_rows(
        rows_of(table.read()), expected.table_rows(reference_data.stored["orders"])
    )
    assert_same_rows(
        rows_of(table.read(latest_version)), expected.load_orders(reference_data)
    )
    load(table, data.responses())
    assert_same_rows(rows_of(table.read()), expected.load_orders(reference_data))


@pytest.mark.parametrize(
    "name",
    [
        "land_records",
        "load_run_log",
        "payments_delta",
        "failed_responses",
        "invalid_values",
        "archive_topic_messages",
        "build_key_hubs",
        "order_facts",
        "product_history",
        "refresh_seller_totals",
    ],
)
def test_rerun_to_same_output_is_idempotent(spark, hostile, tmp_path, name):
    first_run_rows = rows_of(JOBS[name](spark, hostile, str(tmp_path / "out")))
    assert first_run_rows
    assert_same_rows(
        rows_of(JOBS[name](spark, hostile, str(tmp_path / "out"))), first_run_rows
    )


@pytest.mark.parametrize(
    "name",
    ["product_history", "order_item_change_feed", "land_records", "load_run_log"],
)
def test_incremental_run_adds_new_responses_to_output(spark, hostile, tmp_path, name):
    partial_dir = shutil.copytree(hostile, tmp_path / "earlier")
    responses = pq.read_table(f"{hostile}/api_responses.parquet")
    pq.write_table(responses.slice(0, 300), partial_dir / "api_responses.parquet")
    JOBS[name](spark, str(partial_dir), str(tmp_path / "out"))
    result_df = JOBS[name](spark, hostile, str(tmp_path / "out"))
    assert_same_rows(
        rows_of(result_df), getattr(expected, name)(expected.InMemoryDataset(hostile))
    )


@pytest.mark.parametrize(
    ("name", "day"),
    [
        ("land_records", "fetched_date"),
        ("load_run_log", "date(fetched_at)"),
        ("archive_topic_messages", "msg_date"),
    ],
)
def test_first_day_skips_earlier_dates(spark, hostile, tmp_path, name, day):
    recent_rows = rows_of(
        JOBS[name](spark, hostile, str(tmp_path / "out"), first_day=date(2025, 7, 7))
    )
    full_df = JOBS[name](spark, hostile, str(tmp_path / "out"))
    assert 0 < len(recent_rows) < full_df.count()
    assert_same_rows(recent_rows, rows_of(full_df.filter(f"{day} >= DATE'2025-07-07'")))


def test_raw_layer_preserves_source_records(spark, sample, tmp_path):
    JOBS["land_records"](spark, sample, str(tmp_path))
    assert Path(tmp_path, "endpoint=orders", "fetched_date=2025-07-02").is_dir()
    stored_rows = rows_of(
        spark.read.parquet(str(tmp_path)).select(
            "response_id", "record_no", "record_json"
        )
    )
    records = [
        record
        for response in expected.InMemoryDataset(sample).responses
        for record in response.records
    ]
    source_json = {record.position[1:]: json.dumps(record.raw) for record in records}
    assert {
        (response_id, record_no): json.dumps(json.loads(text))
        for response_id, record_no, text in stored_rows
    } == source_json


def test_empty_delta_writes_nothing(spark, empty, tmp_path):
    assert JOBS["payments_delta"](spark, empty, str(tmp_path / "delta")).isEmpty()
    assert not (tmp_path / "delta").exists()


def make_order_response(response_id, day, order_id):
    return make_response(
        response_id,
        "orders",
        [{"order_id": order_id, "quantity": response_id}],
        day * 24 * 60 + response_id,
    )


def test_late_response_is_attributed_to_fetch_date_and_retained_on_restore(
    spark, tmp_path
):
    table = StagingTable(spark, ORDERS, str(tmp_path))
    rows = [
        make_order_response(1, 0, "a"),
        make_order_response(2, 9, "b"),
        make_order_response(3, 0, "b"),
        make_order_response(4, 1, "late"),
    ]
    load_by_day(table, make_df(spark, "api_responses", rows[:2]))
    load_by_day(table, make_df(spark, "api_responses", rows))
    days = [(START + timedelta(days=day)).date() for day in (0, 1, 9)]
    reports = [
        (days[0], 2, 2, 2, 2, 0, 0, 2),
        (days[1], 1, 1, 1, 1, 0, 0, 3),
        (days[2], 1, 1, 1, 0, 1, 0, 3),
    ]
    assert rows_of(get_daily_reports(table)) == reports

    restore_as_of(table, START + timedelta(days=3))
    assert sorted(rows_of(table.read().select("order_id", "quantity"))) == [
        ("a", 1),
        ("b", 3),
        ("late", 4),
    ]
    assert rows_of(get_daily_reports(table)) == reports[:2]

    load_by_day(
        table, make_df(spark, "api_responses", [*rows, make_order_response(5, 1, "a")])
    )
    assert rows_of(get_daily_reports(table)) == [
        reports[0],
        (days[1], 2, 2, 2, 1, 1, 0, 3),
        reports[2],
    ]
    restore_as_of(table, START + timedelta(days=1))
    assert sorted(rows_of(table.read().select("order_id", "quantity"))) == [
        ("a", 1),
        ("b", 3),
    ]


def test_point_in_time_restore_fails_without_matching_version(spark, tmp_path):
    table = StagingTable(spark, ORDERS, str(tmp_path))
    load(table, make_df(spark, "api_responses", [make_order_response(1, 5, "a")]))
    with pytest.raises(RestoreError, match="not loaded by day"):
        restore_as_of(table, START)
    load_by_day(
        table, make_df(spark, "api_responses", [make_order_response(2, 6, "b")])
    )
    with pytest.raises(RestoreError, match="no state with just the days before"):
        restore_as_of(table, START)
    assert table.read().count() == 2


def test_oversized_records_are_landed_and_quarantined_verbatim(spark, tmp_path):
    # These records are synthetic.
    values = [
        '"' + "x" * 21_000_000 + '"',
        "7" * 1100,
        "1e999",
        '{"a": ' * 40 + '"}\\""' + "}" * 40,
    ]
    record_pairs = [
        [
            f'{{"order_id": {key}, "order_item_id" : 1, "extra": {value}}}'
            for key in ('"o{"', "null")
        ]
        for value in values
    ]
    rows = [
        make_response(response_id, "order_items", f" [{' , '.join(records)}]")
        for response_id, records in enumerate(record_pairs)
    ]
    data_dir = write_dataset(tmp_path / "data", api_responses=rows)
    for name, expected_records in (
        ("land_records", sum(record_pairs, [])),
        ("invalid_values", [invalid for _, invalid in record_pairs]),
    ):
        assert JOBS[name](spark, data_dir, str(tmp_path / name)).count() == len(
            expected_records
        )
        hashes_df = spark.read.parquet(str(tmp_path / name)).selectExpr(
            "md5(record_json)"
        )
        assert sorted(rows_of(hashes_df)) == sorted(
            (md5(text),) for text in expected_records
        )


def test_landing_skips_processed_responses_and_resumes_interrupted_run(
    spark, tmp_path, stop_at_commit
):
    def run_land_records(dataset_name, *rows):
        data_dir = write_dataset(tmp_path / dataset_name, api_responses=rows)
        return sorted(
            rows_of(
                JOBS["land_records"](spark, data_dir, str(tmp_path / "raw")).select(
                    "response_id", "key_id"
                )
            )
        )

    run_land_records("first", make_order_response(1, 0, "a"))
    modified_response = make_response(
        1, "orders", [{"order_id": "a"}, {"order_id": "would land if parsed again"}]
    )
    stop_at_commit("_landed_responses")
    with pytest.raises(OSError):
        run_land_records("stopped", modified_response, make_order_response(2, 0, "b"))
    landed_rows = run_land_records(
        "last",
        modified_response,
        make_order_response(2, 0, "b"),
        make_order_response(3, 1, "c"),
    )
    assert landed_rows == [(1, "a"), (2, "b"), (3, "c")]


def test_single_new_response_patches_history_without_full_rewrite(spark, tmp_path):
    existing_rows = [{"product_id": f"p{n}"} for n in range(20)]
    rows = [
        make_response(n, "products", [{"product_id": "p1", "product_weight_g": n}])
        for n in range(3)
    ]
    for count in (1, 2, 3):
        data_dir = write_dataset(
            tmp_path / f"data{count}",
            stg_products=existing_rows,
            api_responses=rows[-count:],
        )
        history_df = JOBS["product_history"](spark, data_dir, str(tmp_path / "history"))
    assert_same_rows(
        rows_of(history_df),
        expected.product_history(expected.InMemoryDataset(data_dir)),
    )
    assert len(list(tmp_path.glob("history/rows/*"))) == 1
