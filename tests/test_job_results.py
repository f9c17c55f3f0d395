"""Compare every job that has an exact result with its brute-force or SQL reference on all three datasets."""

from pathlib import Path

import pytest

import quayside
from quayside.concurrency import run_concurrently
from quayside.jobs import JOBS
from quayside.plain_sql import get_job_sql
from tests.support import expected
from tests.support.compare import assert_matches_sql, assert_same_rows, rows_of

JOBS_WITH_BRUTE_FORCE = [name for name in JOBS if hasattr(expected, name)]
JOBS_WITH_SQL = sorted(
    path.stem for path in Path(quayside.__file__).parent.rglob("*.sql")
)


@pytest.mark.parametrize("name", JOBS_WITH_BRUTE_FORCE)
def test_job_matches_brute_force_reference(spark, sample, hostile, empty, name):
    def check_result(folder):
        assert_same_rows(
            rows_of(JOBS[name](spark, folder)),
            getattr(expected, name)(expected.InMemoryDataset(folder)),
        )

    run_concurrently(spark, check_result, [sample, hostile, empty])


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_reference(spark, sample, hostile, empty, name):
    def check_result(folder):
        assert_matches_sql(JOBS[name](spark, folder), get_job_sql(JOBS[name]), folder)

    run_concurrently(spark, check_result, [sample, hostile, empty])
