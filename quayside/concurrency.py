"""Submit independent Spark jobs concurrently, so that small jobs do not leave the cluster idle."""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


@contextmanager
def background_jobs(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield ``submit(job, *args)``. On exit, wait for all jobs to finish and raise if any failed."""
    futures = []
    with ThreadPoolExecutor(MAX_JOBS) as pool:

        def submit(job: Callable, *args: Any) -> Future:
            # Each thread gets its own copy of the caller's job group and other local properties.
            futures.append(pool.submit(inheritable_thread_target(spark)(job), *args))
            return futures[-1]

        yield submit
    for future in futures:
        future.result()


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run ``job`` on every item concurrently. All jobs finish before the first failure is raised."""
    with background_jobs(spark) as submit:
        futures = [submit(job, item) for item in items]
    return [future.result() for future in futures]
