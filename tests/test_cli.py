"""Tests for the CLI commands, invoked as a scheduler would call them."""

import json

import pytest

from quayside.cli import main
from quayside.endpoints import ORDERS, SELLERS
from quayside.sinks.staging import StagingTable
from tests.support import expected
from tests.support.compare import assert_same_rows, rows_of
from tests.support.made_up import write_landing_file, make_message, make_response


def run_cli(command):
    main(command.split())


def test_run_saves_result_and_rejects_unsupported_options(spark, hostile, tmp_path):
    run_cli(f"run incoming_key_check --data {hostile} --save {tmp_path}/result")
    saved_df = spark.read.parquet(f"{tmp_path}/result")
    assert_same_rows(
        rows_of(saved_df),
        expected.incoming_key_check(expected.InMemoryDataset(hostile)),
    )
    with pytest.raises(SystemExit, match="takes no group"):
        run_cli(f"run incoming_key_check --data {hostile} --group g")


def test_backfill_restore_and_list_versions(spark, hostile, tmp_path, capsys):
    table_args = f"--store {tmp_path} --endpoint orders"
    run_cli(
        f"backfill {table_args} --initial {hostile} --responses {hostile}/api_responses.parquet"
    )
    run_cli(f"restore {table_args} --as-of 2025-07-08")
    run_cli(f"compact --store {tmp_path} --endpoints orders")
    run_cli(f"versions {table_args}")
    assert "restore" in capsys.readouterr().out
    restored_df = StagingTable.in_store(spark, ORDERS, str(tmp_path)).read()
    assert_same_rows(
        rows_of(restored_df),
        expected.rollback_orders(expected.InMemoryDataset(hostile)),
    )


def test_loads_payload_files_incrementally(spark, tmp_path):
    (tmp_path / "bodies" / "sellers").mkdir(parents=True)
    run_cli(f"create-tables --store {tmp_path} --endpoints sellers")
    for name in "ab":
        (tmp_path / "bodies" / "sellers" / f"{name}.json").write_text(
            json.dumps([{"seller_id": name}], indent=2)
        )
        run_cli(
            f"load --store {tmp_path} --endpoints sellers --payloads {tmp_path}/bodies --retries 0"
        )
    table = StagingTable.in_store(spark, SELLERS, str(tmp_path))
    assert sorted(rows_of(table.read().select("seller_id"))) == [("a",), ("b",)]
    assert table.folder.current().rows("run_log") == 2


def test_response_and_topic_streams_upsert_into_same_table(spark, tmp_path):
    write_landing_file(
        tmp_path / "api",
        "api_responses",
        [make_response(5, "orders", [{"order_id": "a", "quantity": 5}])],
    )
    earlier_message = make_message(
        "orders", 1, {"order_id": "a", "product_id": "p", "quantity": 1}
    )
    write_landing_file(tmp_path / "log", "topic_messages", [earlier_message])
    run_cli(
        f"stream-responses --store {tmp_path} --endpoint orders --responses {tmp_path}/api --checkpoint {tmp_path}/1"
    )
    run_cli(
        f"stream-topics --store {tmp_path} --endpoints orders --messages {tmp_path}/log --checkpoint {tmp_path}/2"
    )
    orders_df = StagingTable.in_store(spark, ORDERS, str(tmp_path)).read()
    assert rows_of(orders_df.select("order_id", "product_id", "quantity")) == [
        ("a", "p", 5)
    ]
