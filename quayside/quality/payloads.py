"""Validation and schema drift checks for response payloads and their field values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.endpoints import ENDPOINTS
from quayside.functions.dates import DATE_FORMATS, matches_date_format, parse_timestamp
from quayside.functions.field_types import Timestamp
from quayside.functions.json_values import (
    parse_array_entries,
    parse_array_tokens,
    token_kind,
    decode_token,
)
from quayside.functions.records import RecordExpressions, problems
from quayside.functions.sql import array, derive_columns, case_when, literal, switch
from quayside.functions.text import preview
from quayside.operators.responses import (
    BODY_IF_STATUS_OK,
    check_readable,
    filter_by_endpoints,
    extract_invalid_records,
    parse_responses,
    extract_readable_records,
    with_invalid_json,
)
from quayside.sinks.outputs import append_missing
from quayside.sources.dataset import Dataset
from quayside.workspace import new_scratch_path


def failed_responses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List responses that fail the status code check or whose body is not a JSON array of objects.

    They are quarantined with their full bodies; the result includes only a preview of each.
    """
    failed_df = check_readable(Dataset(spark, data_dir).responses()).filter(
        "failure IS NOT NULL"
    )
    failed_df = failed_df.selectExpr(
        "response_id",
        "endpoint",
        "fetched_at",
        "status_code",
        "failure AS reason",
        "body",
    )
    quarantine_df = append_missing(
        failed_df,
        output or new_scratch_path(spark, "failed-responses"),
        ["response_id"],
    )
    return quarantine_df.selectExpr(
        "* EXCEPT (body)",
        f"{preview('body')} AS preview",
        "length(body) AS body_length",
    )


def invalid_values(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List every value that causes its response to be rejected, so they can all be fixed upstream at once.

    The invalid records are quarantined with their full JSON.
    """
    parsed_df = parse_responses(
        Dataset(spark, data_dir).responses(), ENDPOINTS, problems
    )
    output_path = output or new_scratch_path(spark, "invalid-records")
    quarantine_df = append_missing(
        extract_invalid_records(with_invalid_json(parsed_df)),
        output_path,
        ["response_id", "record_no"],
    )
    return quarantine_df.selectExpr(
        "response_id", "record_no", "endpoint", "inline(problems)"
    ).select(
        "response_id", "record_no", "field_name", "endpoint", "reason", "sent_text"
    )


def silent_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List values that a load accepts but silently coerces: defaulted, fraction_lost, date_dropped or made_text."""

    def build_conversion_exprs(record: RecordExpressions) -> dict[str, str]:
        return {"conversions": record.findings(record.conversion, "conversion")}

    return (
        extract_readable_records(
            Dataset(spark, data_dir).responses(), ENDPOINTS, build_conversion_exprs
        )
        .filter("is_valid")
        .selectExpr("response_id", "record_no", "endpoint", "inline(conversions)")
        .select(
            "response_id",
            "record_no",
            "field_name",
            "endpoint",
            "conversion",
            "sent_text",
        )
    )


def date_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the date formats that each endpoint sends, with a count and date range per format.

    All known formats are detected, whether or not the endpoint's load accepts them.
    """
    date_fields = {
        e: [f.sent_name for f in e.fields if isinstance(f.type, Timestamp)]
        for e in ENDPOINTS
    }
    endpoints_with_dates = {
        endpoint: names for endpoint, names in date_fields.items() if names
    }
    tokens_expr = switch(
        "endpoint",
        {
            endpoint.name: parse_array_tokens(BODY_IF_STATUS_OK, names)
            for endpoint, names in endpoints_with_dates.items()
        },
    )
    date_format_expr = case_when(
        ("kind IN ('absent', 'null') OR text = ''", "'missing'"),
        ("kind != 'string'", "'not_text'"),
        ("parsed IS NULL", "'unreadable'"),
        *((matches_date_format("text", [fmt]), literal(fmt)) for fmt in DATE_FORMATS),
    )
    column_exprs = {
        "kind": "sent.kind",
        "text": "sent.text",
        "parsed": parse_timestamp("sent.text", DATE_FORMATS),
    }
    return (
        filter_by_endpoints(
            Dataset(spark, data_dir).responses(), list(endpoints_with_dates)
        )
        .selectExpr("endpoint", f"explode(flatten({tokens_expr})) AS token")
        .selectExpr(
            "endpoint", derive_columns("sent", decode_token("token"), column_exprs)
        )
        .groupBy("endpoint", F.expr(f"{date_format_expr} AS date_form"))
        .agg(
            F.expr("count(1) AS records"),
            F.expr("min(parsed) AS earliest"),
            F.expr("max(parsed) AS latest"),
        )
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types that each endpoint sends, and when each was first and last seen.

    An added or renamed field appears as unexpected, a dropped field as absent, and a type change as a new JSON type.
    """
    expected_fields_expr = switch(
        "endpoint",
        {e.name: array(literal(f.sent_name) for f in e.fields) for e in ENDPOINTS},
    )
    missing_entries_expr = f"transform(array_except({expected_fields_expr}, entries.key), key -> named_struct('key', key, 'value', string(NULL)))"
    return (
        Dataset(spark, data_dir)
        .responses()
        .selectExpr(
            "endpoint",
            "fetched_at",
            f"explode({parse_array_entries(BODY_IF_STATUS_OK)}) AS entries",
        )
        .selectExpr(
            "endpoint",
            "fetched_at",
            f"inline(concat(entries, {missing_entries_expr})) AS (field_name, token)",
        )
        .groupBy(
            "endpoint", "field_name", F.expr(f"{token_kind('token')} AS json_kind")
        )
        .agg(
            F.expr(
                f"array_contains({expected_fields_expr}, field_name) AS is_expected"
            ),
            F.expr("count(1) AS records"),
            F.expr("min(fetched_at) AS first_seen"),
            F.expr("max(fetched_at) AS last_seen"),
        )
    )
