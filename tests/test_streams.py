"""Tests for streaming jobs across failures, restarts and new input files. The corrupted messages are synthetic."""

import os
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quayside import workspace
from quayside.endpoints import ORDER_ITEMS, ORDERS, PAYMENTS
from quayside.jobs import JOBS
from quayside.plain_sql import get_job_sql
from quayside.sinks.staging import StagingTable
from quayside.sinks.versions import VersionedFolder
from quayside.sources.landing import RESPONSE_SCHEMA
from quayside.sources.topics import MESSAGE_SCHEMA
from quayside.streaming import upserts
from quayside.streaming.consumers import catch_up_group, start_dead_letters
from quayside.streaming.payment_streams import start_payment_match
from quayside.streaming.runtime import read_folder_stream
from quayside.streaming.seller_sales import (
    SELLER_SALES,
    _apply_batch,
    seller_sales,
    start_seller_sales,
)
from quayside.streaming.upserts import (
    DEAD_LETTERS,
    start_response_load,
    start_topic_upserts,
)
from tests.support import expected
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    rows_of,
    capture_scanned_rows,
)
from tests.support.made_up import (
    START,
    make_df,
    write_landing_file,
    make_message,
    make_response,
    write_dataset,
)
from tests.support.rules import md5


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that writes messages to a new landing file and returns a stream over all landed files."""

    def append_messages(*rows):
        write_landing_file(tmp_path / "landing", "topic_messages", rows)
        return read_folder_stream(spark, str(tmp_path / "landing"), MESSAGE_SCHEMA)

    return append_messages


def assert_matches_expected(job_name, result_df, data_dir):
    if hasattr(expected, job_name):
        assert_same_rows(
            rows_of(result_df),
            getattr(expected, job_name)(expected.InMemoryDataset(data_dir)),
        )
    else:
        assert_matches_sql(result_df, get_job_sql(JOBS[job_name]), data_dir)


def run_in_three_batches(spark, job_name, data_dir, output_dir):
    """Run a streaming job on a copy of its source table split into three files, one per micro-batch."""
    table, schema = (
        ("api_responses", RESPONSE_SCHEMA)
        if "feedback" in job_name
        else ("topic_messages", MESSAGE_SCHEMA)
    )
    if not (output_dir / "landing").exists():
        rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
        for start in range(3):
            write_landing_file(output_dir / "landing", table, rows[start::3])
    return JOBS[job_name](
        spark,
        data_dir,
        str(output_dir),
        read_folder_stream(spark, str(output_dir / "landing"), schema, 1),
    )


@pytest.mark.parametrize(
    ("name", "commit"),
    [
        ("stream_topics_to_staging", "/payments/_versions/0000000002"),
        ("stream_load_feedback", "/feedback/_versions/0000000002"),
        ("stream_new_payments", "/new_payments/_versions/0000000001"),
        ("stream_order_payment_match", "/matches/_versions/0000000001"),
        ("stream_seller_sales", "/live_items/_versions/0000000001"),
    ],
)
@pytest.mark.usefixtures("all_tables_large")
def test_restart_after_failure_processes_rows_exactly_once(
    spark, hostile, tmp_path, stop_at_commit, name, commit
):
    stop_at_commit(commit)
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        run_in_three_batches(spark, name, hostile, tmp_path)
    result_df = run_in_three_batches(spark, name, hostile, tmp_path)
    assert_same_rows(
        rows_of(result_df), getattr(expected, name)(expected.InMemoryDataset(hostile))
    )
    assert len(list(tmp_path.glob("checkpoints/*/commits/[0-9]*"))) >= 3


@pytest.mark.parametrize("name", ["stream_new_payments", "stream_topic_throughput"])
def test_replaying_committed_batch_is_idempotent(
    spark, hostile, tmp_path, stop_at_commit, name
):
    stop_at_commit("_versions/0000000001", after=True)
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        run_in_three_batches(spark, name, hostile, tmp_path)
    result_df = run_in_three_batches(spark, name, hostile, tmp_path)
    assert_matches_expected(name, result_df, hostile)


def test_continuous_upsert_handles_late_and_duplicate_messages(
    spark, tmp_path, deliver
):
    table = StagingTable(spark, ORDERS, str(tmp_path / "orders"))
    newer = make_message(
        "orders", 9, {"order_id": "a", "product_id": "p9", "quantity": 9}
    )
    malformed = make_message("orders", 7, b"{")
    query = start_topic_upserts(
        deliver(newer, malformed),
        [table],
        str(tmp_path / "progress"),
        every="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        deliver(
            make_message(
                "orders", 1, {"order_id": "a", "product_id": "p1", "quantity": 1}
            ),
            malformed,
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows_of(table.read().select("product_id", "quantity")) == [("p1", 9)]
    assert rows_of(table.folder.read(DEAD_LETTERS).select("reason", "msg_value")) == [
        ("bad_json", b"{")
    ]


def test_topic_routing_result_scans_each_table_once_with_edge_case_messages(
    spark, tmp_path
):
    existing_rows = [
        {"order_id": f"o{n}", "order_item_id": 1, "payment_sequential": 1}
        for n in range(1000)
    ]
    payloads = [
        existing_rows[1],
        existing_rows[1] | {"order_id": "new"},
        {"order_id": None},
        {},
        b"",
        None,
    ]
    topics = ("orders", "order_items", "payments")
    messages = [
        make_message(topic, offset, payload)
        for topic in topics
        for offset, payload in enumerate(payloads)
    ]
    messages += [
        make_message("feedback", n, {"feedback_id": key, "order_id": "sent"})
        for n, key in enumerate("abc")
    ]
    feedback = [{"feedback_id": "a", "order_id": "kept"}, {"feedback_id": "b"}]
    tables = {f"stg_{topic}": existing_rows for topic in topics}
    data_dir = write_dataset(
        tmp_path / "data", topic_messages=messages * 2, stg_feedback=feedback, **tables
    )
    result_df = JOBS["stream_topics_to_staging"](
        spark, data_dir, str(tmp_path / "store")
    )
    with capture_scanned_rows(spark) as scanned:
        assert_matches_expected("stream_topics_to_staging", result_df, data_dir)
    assert sum(scanned) // len(existing_rows) == len(tables)


def test_batch_cache_is_materialized_before_reuse(
    spark, tmp_path, deliver, monkeypatch
):
    cache_states = []

    def spy_on_cache(func):
        def wrapper(df, *args):
            cache_states.append(
                df._jdf.queryExecution()
                .withCachedData()
                .cacheBuilder()
                .isCachedColumnBuffersLoaded()
            )
            return func(df, *args)

        return wrapper

    # Patched by name, so these must match the names under which upserts imports parse_messages and dead_letters.
    for name in ("parse_messages", "dead_letters"):
        monkeypatch.setattr(upserts, name, spy_on_cache(getattr(upserts, name)))
    tables = [
        StagingTable.in_store(spark, endpoint, str(tmp_path))
        for endpoint in (ORDERS, PAYMENTS)
    ]
    stream_df = deliver(
        make_message("orders", 1, {"order_id": "a"}), make_message("payments", 1, b"{")
    )
    start_topic_upserts(
        stream_df, tables, str(tmp_path / "progress")
    ).awaitTermination()
    assert cache_states == [True] * 4
    assert [
        (table.read().count(), table.folder.read(DEAD_LETTERS).count())
        for table in tables
    ] == [(1, 0), (0, 1)]


def test_restart_deduplicates_dead_letters_and_reads_backdated_files(
    spark, tmp_path, deliver
):
    first = make_message("orders", 1, b"\xff")
    second = make_message("payments", 2, {"order_id": "a", "payment_value": None})
    start_dead_letters(deliver(first), str(tmp_path)).awaitTermination()
    stream_df = deliver(first, second)
    os.utime(tmp_path / "landing" / "0001.parquet", (0, 0))
    start_dead_letters(stream_df, str(tmp_path)).awaitTermination()
    dead_letters_df = spark.read.parquet(str(tmp_path / "dead_letters")).select(
        "reason", "bad_field", "msg_value"
    )
    expected_rows = [
        ("bad_utf8", None, b"\xff"),
        ("invalid_record", "payment_value", second["msg_value"]),
    ]
    assert sorted(rows_of(dead_letters_df)) == expected_rows


def test_consumer_group_commits_offsets_and_receives_late_messages(
    spark, tmp_path, deliver
):
    offsets = [
        {"group_id": "g", "topic": topic, "partition_no": 0, "next_offset": 5}
        for topic in ("t", "quiet")
    ]
    offsets_df = make_df(spark, "consumer_offsets", offsets)
    catch_up_group(
        deliver(make_message("t", 4, b"old"), make_message("t", 9, b"new")),
        offsets_df,
        "g",
        str(tmp_path),
    )
    received_df = catch_up_group(
        deliver(make_message("t", 6, b"late"), make_message("t", 9, b"new")),
        offsets_df,
        "g",
        str(tmp_path),
    )
    assert sorted(rows_of(received_df.select("msg_offset", "value_text"))) == [
        (6, "late"),
        (9, "new"),
    ]
    committed_df = VersionedFolder(spark, str(tmp_path / "g" / "commits")).read()
    assert sorted(rows_of(committed_df)) == [("g", "quiet", 0, 5), ("g", "t", 0, 10)]


def test_order_arriving_days_late_joins_to_its_payments(spark, tmp_path, deliver):
    minutes = [-11, -10, 0, 24 * 60, 24 * 60 + 1, 9 * 24 * 60]
    payments = [
        make_message("payments", offset, {"order_id": "a"}, minute)
        for offset, minute in enumerate(minutes)
    ]
    matches = VersionedFolder(spark, str(tmp_path / "matches"))
    for batch in (payments, [make_message("orders", 0, {"order_id": "a"}), *payments]):
        start_payment_match(
            deliver(*batch), matches, str(tmp_path / "progress")
        ).awaitTermination()
    assert sorted(rows_of(matches.read().select("payment_offset"))) == [
        (1,),
        (2,),
        (3,),
    ]


@pytest.mark.parametrize(
    ("number", "name"),
    list(enumerate(name for name in JOBS if name.startswith("stream_"))),
)
def test_restart_processes_files_added_between_runs(spark, tmp_path, number, name):
    def make_batch(n):
        record = {
            "order_id": f"o{n}",
            "order_item_id": 1,
            "feedback_id": f"f{n}",
            "seller_id": "s",
            "price": n,
        }
        messages = [
            make_message(topic, n, record)
            for topic in ("orders", "order_items", "payments")
        ]
        malformed = make_message("orders", 99 + n, b"{")
        return {
            "topic_messages": [*messages, malformed],
            "api_responses": [make_response(n, "feedback", [record])],
        }

    source_dir = tmp_path / "growing"
    initial_batches = 1 + number % 3
    for n in range(initial_batches + 1):
        if n == initial_batches:
            JOBS[name](spark, write_dataset(source_dir), str(tmp_path / "out"))
        for table, rows in make_batch(n).items():
            write_landing_file(source_dir / f"{table}.parquet", table, rows)
    for latest_file in source_dir.glob(f"*/{initial_batches:04d}.parquet"):
        os.utime(latest_file, (0, 0))

    result_df = JOBS[name](spark, str(source_dir), str(tmp_path / "out"))
    tables = {
        table: [row for n in range(initial_batches + 1) for row in make_batch(n)[table]]
        for table in make_batch(0)
    }
    assert_matches_expected(
        name, result_df, write_dataset(tmp_path / "whole", **tables)
    )


@pytest.mark.parametrize("values", [(0.0, -0.0), (-0.0, 0.0)])
def test_existing_hash_does_not_suppress_new_hash_of_same_version(
    spark, tmp_path, deliver, values
):
    existing_row = {"order_id": "o", "payment_sequential": 0, "md5_hash": md5("o000.0")}
    data_dir = write_dataset(tmp_path / "data", stg_payments=[existing_row])
    for offset, value in enumerate(values):
        stream_df = deliver(
            make_message("payments", offset, {"order_id": "o", "payment_value": value})
        )
        new_payments_df = JOBS["stream_new_payments"](
            spark, data_dir, str(tmp_path), stream_df
        )
    assert rows_of(new_payments_df.select("md5_hash")) == [(md5("o00-0.0"),)]


def test_reassigned_item_patches_only_old_and_new_seller(spark, tmp_path, deliver):
    def make_item(offset, order_id, seller_id):
        return make_message(
            "order_items",
            offset,
            {
                "order_id": order_id,
                "order_item_id": 1,
                "seller_id": seller_id,
                "price": offset,
            },
        )

    items = StagingTable(spark, ORDER_ITEMS, str(tmp_path / "items"))
    initial_batch = [
        make_item(1, "a", "left"),
        make_item(2, "b", "left"),
        *(make_item(n, f"o{n}", f"s{n}") for n in range(3, 20)),
    ]
    for batch in (initial_batch, [make_item(30, "b", "joined")]):
        start_seller_sales(
            deliver(*batch), items, str(tmp_path / "progress")
        ).awaitTermination()
    before, after = items.folder.history()
    assert (after.parts(SELLER_SALES), after.parts("rows")) == (
        before.parts(SELLER_SALES),
        before.parts("rows"),
    )
    affected_df = (
        seller_sales(items)
        .read()
        .filter("seller_id < 's'")
        .select("seller_id", "items", "revenue", "last_msg_time")
    )
    assert sorted(rows_of(affected_df)) == [
        ("joined", 1, 30.0, START + timedelta(minutes=30)),
        ("left", 1, 1.0, START + timedelta(minutes=1)),
    ]


def make_order_item_message(offset, order_id, seller_id, price=1):
    record = {
        "order_id": order_id,
        "order_item_id": 1,
        "seller_id": seller_id,
        "price": price,
    }
    return make_message("order_items", offset, record)


def apply_batch_and_count_reads(items, messages):
    """Apply one batch to the order items and seller totals, and return the number of stored rows scanned."""
    with capture_scanned_rows(
        items.spark
    ) as scanned, items.folder.transaction() as transaction:
        _apply_batch(
            transaction, items, make_df(items.spark, "topic_messages", messages)
        )
    return sum(scanned)


def test_small_batch_scans_items_and_totals_once(spark, tmp_path):
    items = StagingTable(spark, ORDER_ITEMS, str(tmp_path))
    apply_batch_and_count_reads(
        items, [make_order_item_message(n, f"o{n}", f"s{n}") for n in range(1000)]
    )
    assert (
        apply_batch_and_count_reads(
            items, [make_order_item_message(1000, "o1", "s1", price=5)]
        )
        // 1000
        == 2
    )
    assert rows_of(
        seller_sales(items).read().filter("revenue != 1").select("seller_id", "revenue")
    ) == [("s1", 5.0)]


def test_full_rewrite_aggregates_items_in_one_extra_scan(spark, tmp_path):
    items = StagingTable(spark, ORDER_ITEMS, str(tmp_path))
    apply_batch_and_count_reads(
        items, [make_order_item_message(n, f"o{n}", f"s{n % 7}") for n in range(600)]
    )
    scan_count = (
        apply_batch_and_count_reads(
            items,
            [
                make_order_item_message(1000 + n, f"o{n}", f"s{n % 5}")
                for n in range(500, 1000)
            ],
        )
        // 1000
    )
    assert scan_count == 3, "two for the rewrite and one for the totals"
    assert rows_of(seller_sales(items).read().selectExpr("count(1)", "sum(items)")) == [
        (7, 1000)
    ]


def test_incremental_and_recomputed_totals_match_for_null_duplicate_late_and_empty_messages(
    spark, tmp_path
):
    initial_batch = [
        make_order_item_message(10, "a", "gone"),
        make_order_item_message(11, "b", None),
        *(make_order_item_message(n, f"o{n}", f"s{n}") for n in range(12, 30)),
    ]
    patch_batch = [
        make_order_item_message(30, "a", "passing"),
        make_order_item_message(31, "b", "unpriced", None),
        make_order_item_message(1, "o12", "late"),
        make_order_item_message(32, None, "s"),
    ]
    rewrite_batch = [
        make_order_item_message(40, "a", None),
        *patch_batch,
        *(make_order_item_message(n, f"o{n}", "s12") for n in range(41, 55)),
    ]
    items = StagingTable(spark, ORDER_ITEMS, str(tmp_path / "items"))
    messages = []
    has_patches = []
    for batch in (
        initial_batch,
        patch_batch * 2,
        rewrite_batch,
        [make_message("order_items", 60, b"")],
    ):
        apply_batch_and_count_reads(items, batch)
        messages += batch
        data_dir = write_dataset(
            tmp_path / f"data{len(messages)}", topic_messages=messages
        )
        expected_rows = [
            (seller_id, *totals)
            for seller_id, _, *totals in expected.stream_seller_sales(
                expected.InMemoryDataset(data_dir)
            )
        ]
        actual_df = (
            seller_sales(items)
            .read()
            .select("seller_id", "items", "revenue", "last_msg_time")
        )
        assert_same_rows(rows_of(actual_df), expected_rows)
        has_patches.append(bool(items.folder.current().rows(f"{SELLER_SALES}_patches")))
    assert has_patches == [False, True, False, False]


def test_response_stream_leaves_no_scratch_tables(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path / "scratch"))
    write_landing_file(
        tmp_path / "landing",
        "api_responses",
        [make_response(1, "payments", [{"order_id": "o"}])],
    )
    table = StagingTable(spark, PAYMENTS, str(tmp_path / "payments"))
    landing_dir = str(tmp_path / "landing")
    stream_df = read_folder_stream(spark, landing_dir, RESPONSE_SCHEMA)
    start_response_load(stream_df, table, str(tmp_path / "progress")).awaitTermination()
    assert table.read().count() == 1
    assert not (tmp_path / "scratch").exists()
