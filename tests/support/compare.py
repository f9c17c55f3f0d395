"""Helpers for comparing results regardless of row order."""

from collections import Counter
from contextlib import contextmanager
from decimal import Decimal
from uuid import uuid4

import duckdb

from tests.support.made_up import SCHEMAS


def rows_of(frame):
    """Collect a DataFrame's rows as tuples. Arrow avoids applying the local time zone to naive timestamps."""
    return [tuple(row.values()) for row in frame.toArrow().to_pylist()]


def assert_same_rows(actual, expected, digits=17):
    """Assert that both inputs contain the same rows, including duplicates, in any order.

    Floats and decimals are compared to ``digits`` significant digits, or exactly if ``digits`` is 0 or None.
    """

    def count_normalized_rows(rows):
        return Counter(
            tuple(
                (
                    float(f"{float(v):.{digits}g}")
                    if digits and isinstance(v, (float, Decimal))
                    else v
                )
                for v in row
            )
            for row in rows
        )

    actual = count_normalized_rows(actual)
    expected = count_normalized_rows(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected rows, such as {sorted(unexpected, key=str)[:3]}; "
        f"{len(missing)} missing rows, such as {sorted(missing, key=str)[:3]}"
    )


def assert_matches_sql(frame, query, data_dir):
    """Assert that the DataFrame's columns and rows match DuckDB's result for ``query`` on the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.sql(query)
        assert frame.columns == list(result.columns)
        assert_same_rows(rows_of(frame), result.fetchall(), digits=12)


def get_final_plan(frame):
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    frame.collect()
    return (
        frame._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def capture_shuffled_rows(spark):
    """Yield a list that is populated with each stage's shuffle write row count when the ``with`` block exits."""
    return _capture_stage_metric(spark, lambda stage: stage.shuffleWriteRecords())


def capture_scanned_rows(spark):
    """Like ``capture_shuffled_rows``, but for the rows each stage read from files. A cached block counts as one row."""
    return _capture_stage_metric(spark, lambda stage: stage.inputRecords())


@contextmanager
def _capture_stage_metric(spark, measure):
    sc = spark.sparkContext
    job_group_id = uuid4().hex
    counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Long-running sessions evict skipped stages from the status store first.
    # They read and shuffled no rows, so they are safe to ignore.
    for stage_id in filter(tracker.getStageInfo, stage_ids):
        counts.append(measure(jvm_sc.statusStore().lastStageAttempt(stage_id)))


@contextmanager
def settings(spark, values):
    """Override Spark session config within a ``with`` block and restore it on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
