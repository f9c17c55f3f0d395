"""Raw-layer tables derived from landed responses before they are applied to staging."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quayside.endpoints import ENDPOINTS, HASH_COLUMN, PAYMENTS
from quayside.files import Location
from quayside.functions.dates import in_date_range
from quayside.functions.json_values import split_array_elements
from quayside.functions.records import fingerprint_only, nothing_more, whole_row
from quayside.functions.sql import let
from quayside.operators.frames import cast_decimals_to_double
from quayside.operators.responses import (
    extract_accepted_records,
    validate_responses,
    parse_responses,
    filter_unprocessed_responses,
)
from quayside.sinks.outputs import append_missing, read_folder
from quayside.sinks.versions import ROWS, VersionedFolder
from quayside.sources.dataset import Dataset
from quayside.workspace import materialize, new_scratch_path

logger = logging.getLogger(__name__)

# The leading underscore makes Spark skip this directory when reading the records.
LANDED = "_landed_responses"


def land_records(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_day: date | None = None,
) -> DataFrame:
    """Explode all parseable responses into records and write them partitioned by endpoint and day.

    Each record retains its raw JSON verbatim, so a load can be replayed from this table. Invalid records have
    a null key and hash. Responses land roughly in time order, so each task writes to few partitions and
    no shuffle is needed. Responses fetched before ``first_day`` are skipped.

    A response is checkpointed only after its records are written. Later runs parse only the responses missing
    from the checkpoint, and complete any that an interrupted run left partially written.
    """
    dataset = Dataset(spark, data_dir)
    location = output or new_scratch_path(spark, "raw-records")
    checkpoint = VersionedFolder(spark, f"{location}/{LANDED}")
    date_filter = in_date_range("fetched_at", first_day)
    responses = dataset.responses(in_time_order=True).filter(date_filter)
    partition_filter = "true"
    if Location(spark, location).exists():
        responses = (
            filter_unprocessed_responses(responses, checkpoint.read())
            if checkpoint.current()
            else responses
        )
        min_date, max_date = responses.selectExpr(
            "min(date(fetched_at))", "max(date(fetched_at))"
        ).first()
        partition_filter = (
            in_date_range("fetched_date", min_date, max_date) if min_date else "false"
        )

    parsed = parse_responses(responses, ENDPOINTS, fingerprint_only)
    record_json_pairs = "transform(records, r -> named_struct('r', r, 'record_json', get(sent, r.record_no)))"
    record_json_pairs = let("sent", split_array_elements("body"), record_json_pairs)
    records = parsed.selectExpr(
        "response_id",
        "endpoint",
        "fetched_at",
        f"inline(if(size(records) > 0, {record_json_pairs}, NULL))",
    ).selectExpr(
        "response_id",
        "r.record_no",
        "endpoint",
        "date(fetched_at) AS fetched_date",
        "r.is_valid",
        *(
            f"if(r.is_valid, r.{column}, NULL) AS {column}"
            for column in ("key_id", "key_no", HASH_COLUMN)
        ),
        "fetched_at",
        "record_json",
    )
    with checkpoint.transaction(operation="land") as transaction:
        transaction.meanwhile(transaction.append, ROWS, responses.select("response_id"))
        append_missing(
            records,
            location,
            ["response_id", "record_no"],
            ["endpoint", "fetched_date"],
            partition_filter,
        )
    landed = read_folder(spark, location, records.schema).filter(
        in_date_range("fetched_date", first_day)
    )
    return landed.drop("fetched_at", "record_json")


def load_run_log(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_day: date | None = None,
) -> DataFrame:
    """Log each response's validation outcome and the number of rows a load would write for it.

    Responses from unknown endpoints get the ``bad_status`` outcome. Existing entries are preserved, and
    responses fetched before ``first_day`` are skipped.
    """
    dataset = Dataset(spark, data_dir)
    date_filter = in_date_range("fetched_at", first_day)
    responses = dataset.responses().filter(date_filter)
    count_columns = ["records_read", "invalid_records", "rows_to_write"]
    id_columns = ["response_id", "endpoint", "fetched_at"]
    validated = validate_responses(
        responses, ENDPOINTS, nothing_more, dataset.staged(PAYMENTS)
    )
    unknown_responses = responses.filter(
        ~responses.endpoint.isin([endpoint.name for endpoint in ENDPOINTS])
    )
    log_entries = validated.selectExpr(*id_columns, "outcome", *count_columns).union(
        unknown_responses.selectExpr(
            *id_columns, "'bad_status'", *("0L" for _ in count_columns)
        )
    )
    return append_missing(
        log_entries,
        output or new_scratch_path(spark, "run-log"),
        ["response_id"],
        within=date_filter,
    )


def payments_delta(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish accepted payment records whose hash is not in staging, for downstream systems to consume.

    Only the hash is compared, not the key. An empty delta leaves the output directory untouched.
    """
    dataset = Dataset(spark, data_dir)
    stored = dataset.staged(PAYMENTS)
    fresh_records = extract_accepted_records(
        dataset.responses(), [PAYMENTS], whole_row, stored
    ).filter("is_fresh")
    delta = fresh_records.join(
        stored.selectExpr(*PAYMENTS.keys, "true AS is_stored"),
        list(PAYMENTS.keys),
        "left",
    ).selectExpr(
        "response_id", "record_no", *PAYMENTS.columns, "is_stored IS NULL AS is_new_key"
    )
    delta = materialize(cast_decimals_to_double(delta), "fresh-payments")
    delta_count = delta.count()
    logger.info("payments: %d fresh records", delta_count)
    if delta_count:
        append_missing(
            delta,
            output or new_scratch_path(spark, "payments-delta"),
            ["response_id", "record_no"],
        )
    return delta
