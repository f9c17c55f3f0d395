"""Readers for API responses in the landing zone, with one row per request."""

from pyspark.sql import DataFrame, SparkSession

from quayside.endpoints import Endpoint
from quayside.functions.dates import to_utc_ntz
from quayside.functions.sql import literal
from quayside.functions.text import decode_utf8
from quayside.operators.frames import repartition_small_input

RESPONSE_SCHEMA = "response_id BIGINT, endpoint STRING, fetched_at TIMESTAMP_NTZ, status_code INT, body STRING"


def read_responses(
    spark: SparkSession, path: str, partition_by_time: bool = False
) -> DataFrame:
    """Read responses from a Parquet file or directory, which may be partitioned by endpoint.

    Small inputs are repartitioned across all cores. With ``partition_by_time``, they are range partitioned
    so that each task covers only a few endpoints and days.
    """
    responses = spark.read.schema(RESPONSE_SCHEMA).parquet(path)
    if partition_by_time:
        return repartition_small_input(
            responses, ["endpoint", "fetched_at", "response_id"], in_ranges=True
        )
    return repartition_small_input(responses, ["response_id"])


def read_payload_files(spark: SparkSession, path: str, endpoint: Endpoint) -> DataFrame:
    """Read a directory of saved response bodies, one per file, as responses with status 200.

    The file's modification time in UTC is used as the request time. The response ID is a hash of the path and
    modification time, so it is stable across runs and a rewritten file counts as a new response.
    """
    return (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr(
            "xxhash64(path, modificationTime) AS response_id",
            f"{literal(endpoint.name)} AS endpoint",
            f"{to_utc_ntz('modificationTime')} AS fetched_at",
            "200 AS status_code",
            f"{decode_utf8('content')} AS body",
        )
    )
