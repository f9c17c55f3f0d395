"""Tests that compare sketch estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date

from quayside.monitoring.sketches import (
    approx_distinct_keys,
    approx_hot_keys,
    approx_known_hash_filter,
    approx_payment_quantiles,
    distinct_keys_between,
    save_bloom_filter,
    probe_bloom_filter,
)
from quayside.sinks.versions import VersionedFolder
from tests.support.compare import rows_of
from tests.support.expected import InMemoryDataset, group_by
from tests.support.made_up import write_dataset
from tests.support.rules import FIELDS


def is_within_tolerance(estimate, records):
    exact_count = len({record.key for record in records})
    return abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def test_distinct_key_estimates_are_within_tolerance_across_date_ranges(
    spark, dataset, tmp_path
):
    records = [
        record
        for endpoint in FIELDS
        for record in InMemoryDataset(dataset).valid(endpoint)
    ]
    groups = group_by(records, lambda r: (r.endpoint, str(r.time.date())))
    groups |= group_by(records, lambda r: (r.endpoint, "all"))
    actual_rows = rows_of(approx_distinct_keys(spark, dataset, str(tmp_path)))
    assert sorted(row[:3] for row in actual_rows) == sorted(
        (*key, len(group)) for key, group in groups.items()
    )
    assert all(
        is_within_tolerance(estimate, groups[endpoint, day])
        for endpoint, day, _, estimate in actual_rows
    )

    start_date = date(2025, 7, 6)
    end_date = date(2025, 7, 8)
    in_range = group_by(
        [r for r in records if start_date <= r.time.date() <= end_date],
        lambda r: r.endpoint,
    )
    merged_rows = rows_of(
        distinct_keys_between(spark, str(tmp_path), start_date, end_date)
    )
    assert {
        endpoint
        for endpoint, _, estimate in merged_rows
        if is_within_tolerance(estimate, in_range[endpoint])
    } == set(in_range)


def test_quantiles_are_observed_values_within_rank_tolerance(spark, dataset):
    payments = [
        row
        for row in InMemoryDataset(dataset).stored["payments"].values()
        if row["payment_value"] is not None
    ]
    groups = group_by(
        payments,
        lambda row: (row["payment_type"] or "").strip(" ").lower() or "unknown",
    )
    actual_rows = rows_of(approx_payment_quantiles(spark, dataset))
    assert sorted(row[:2] for row in actual_rows) == sorted(
        (payment_type, len(rows)) for payment_type, rows in groups.items()
    )
    for payment_type, count, *estimates in actual_rows:
        values = sorted(float(row["payment_value"]) for row in groups[payment_type])
        tolerance = 0.005 * count + 1
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in values
            assert (
                bisect_left(values, estimate) + 1 - tolerance
                <= quantile * count
                <= bisect_right(values, estimate) + tolerance
            )


def assert_hot_keys_are_found(spark, data_dir):
    actual_rows = rows_of(approx_hot_keys(spark, data_dir))
    for column, table in {
        "seller_id": "order_items",
        "product_id": "order_items",
        "customer_id": "orders",
    }.items():
        counts = Counter(
            row[column]
            for row in InMemoryDataset(data_dir).stored[table].values()
            if row[column] is not None
        )
        total, reported = counts.total(), {
            row[1]: row[2:] for row in actual_rows if row[0] == column
        }
        assert {
            value for value, count in counts.items() if count >= 0.01 * total
        } <= reported.keys()
        for value, (total_rows, estimate) in reported.items():
            assert total_rows == total and counts[value] >= 0.005 * total
            assert abs(estimate - counts[value]) <= 0.002 * total + 1


def test_hot_keys_are_found(spark, dataset):
    assert_hot_keys_are_found(spark, dataset)


def test_hot_keys_are_found_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    customer_ids = (
        ["warm"] * 1000
        + ["cool"] * 490
        + [str(n) for n in range(65_510)]
        + ["hot"] * 33_000
    )
    orders = [
        {"order_id": str(n), "customer_id": customer_id}
        for n, customer_id in enumerate(customer_ids)
    ]
    assert_hot_keys_are_found(spark, write_dataset(tmp_path, stg_orders=orders))


def test_bloom_filter_has_no_false_negatives(spark, dataset):
    reference = InMemoryDataset(dataset)
    actual_rows = rows_of(approx_known_hash_filter(spark, dataset))
    assert sorted(row[:3] for row in actual_rows) == sorted(
        (*r.position[1:], r.hash) for r in reference.valid("payments")
    )
    assert all(
        maybe_known
        for _, _, row_hash, maybe_known in actual_rows
        if row_hash in reference.known_hashes
    )
    new_hash_results = {
        row_hash: maybe_known
        for _, _, row_hash, maybe_known in actual_rows
        if row_hash not in reference.known_hashes
    }
    assert sum(new_hash_results.values()) <= 0.02 * len(new_hash_results) + 3


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    def make_hashes_df(start, end):
        return spark.range(start, end).selectExpr("md5(string(id)) AS md5_hash")

    filter_folder = VersionedFolder(spark, str(tmp_path))
    assert save_bloom_filter(make_hashes_df(0, 100_000), filter_folder) <= 4 * 100_000
    assert (
        probe_bloom_filter(make_hashes_df(100_000, 200_000), filter_folder)
        .filter("maybe_known")
        .count()
        < 1000
    )
