"""Convert raw responses to typed records: check the status, parse strictly, validate and assign an outcome.

Each response is one input row, so all per-response logic is evaluated within that row, without a
shuffle. Any number of endpoints can be read in a single scan.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.endpoints import ENDPOINTS, HASH_COLUMN, Endpoint
from quayside.functions.json_values import (
    split_array_elements,
    array_length,
    parse_array_tokens,
)
from quayside.functions.records import (
    MemberBuilder,
    RecordExpressions,
    fingerprint_only,
    parse_record,
    decode_tokens,
)
from quayside.functions.sql import derive_columns, let, literal, switch
from quayside.operators.frames import union_all
from quayside.operators.joins import is_large, skew_aware_join, split_by_bloom_filter
from quayside.workspace import materialize

ARRIVAL_ORDER = ("fetched_at", "response_id", "record_no")
IS_ACCEPTED = "outcome IN ('loaded', 'nothing_new')"

PASSES_STATUS_CHECK = "coalesce({}, false)".format(
    switch(
        "endpoint",
        {
            endpoint.name: (
                "status_code NOT BETWEEN 400 AND 599"
                if endpoint.lenient_status
                else "status_code = 200"
            )
            for endpoint in ENDPOINTS
        },
    )
)
BODY_IF_STATUS_OK = f"if({PASSES_STATUS_CHECK}, body, NULL)"
PAGE_SIZE = switch(
    "endpoint", {e.name: str(e.page_size) for e in ENDPOINTS if e.page_size}
)

Materializer = Callable[[DataFrame], DataFrame]
"""A function that materializes a DataFrame so it can be reused without recomputation."""

materialize_responses: Materializer = partial(materialize, purpose="parsed-responses")


def filter_by_endpoints(
    responses: DataFrame, endpoints: Sequence[Endpoint]
) -> DataFrame:
    """Return the responses for the given endpoints. The filter is pushed down to the scan."""
    return responses.filter(
        f"endpoint IN ({', '.join(literal(endpoint.name) for endpoint in endpoints)})"
    )


def filter_unprocessed_responses(
    responses: DataFrame, processed: DataFrame
) -> DataFrame:
    """Return the responses whose ``response_id`` has not been processed yet.

    For a large landing table, only the IDs are compared first. IDs normally increase as responses arrive, so
    pushing the minimum pending ID down to the scan avoids reading or shuffling old response bodies.
    """
    processed = processed.select("response_id")
    pending = responses.join(processed, "response_id", "left_anti")
    if not is_large(responses):
        return pending
    min_pending_id = pending.selectExpr("min(response_id)").first()[0]
    is_recent = (
        "false" if min_pending_id is None else f"response_id >= {min_pending_id}"
    )
    responses = responses.filter(is_recent)
    processed = processed.filter(is_recent)
    return (
        responses
        if processed.isEmpty()
        else responses.join(processed, "response_id", "left_anti")
    )


def _failure_expr(content_expr: str) -> str:
    return f"CASE WHEN NOT {PASSES_STATUS_CHECK} THEN 'bad_status' WHEN {content_expr} IS NULL THEN 'bad_body' END"


def check_readable(responses: DataFrame) -> DataFrame:
    """Add ``failure`` (bad_status, bad_body or null) and ``record_count``, without casting any fields."""
    columns = {
        "failure": _failure_expr("found"),
        "record_count": "bigint(coalesce(found, 0))",
    }
    return responses.selectExpr(
        "*", derive_columns("found", array_length(BODY_IF_STATUS_OK), columns)
    )


def parse_responses(
    responses: DataFrame, endpoints: Sequence[Endpoint], member_builder: MemberBuilder
) -> DataFrame:
    """Parse the responses for the given endpoints, adding ``failure`` and ``records``.

    Each record is a struct of ``record_no``, ``is_valid``, ``key_id``, ``key_no`` and the fields from
    ``member_builder``. An unreadable response has no records.
    """
    tokens = switch(
        "endpoint",
        {
            e.name: parse_array_tokens("body", [f.sent_name for f in e.fields])
            for e in endpoints
        },
    )
    record = switch(
        "endpoint",
        {e.name: parse_record(e, member_builder, record_no="place") for e in endpoints},
    )
    columns = {"failure": _failure_expr("found"), "records": "coalesce(found, array())"}
    # Catalyst collapses these projections, but analyses them much faster separately than as one expression.
    return (
        filter_by_endpoints(responses, endpoints)
        .selectExpr("*", f"if({PASSES_STATUS_CHECK}, {tokens}, NULL) AS _tokens")
        .selectExpr(
            "*", f"transform(_tokens, tokens -> {decode_tokens('tokens')}) AS _sent"
        )
        .selectExpr("*", f"transform(_sent, (sent, place) -> {record}) AS _records")
        .selectExpr(
            "* EXCEPT (_tokens, _sent, _records)",
            derive_columns("found", "_records", columns),
        )
    )


def explode_records(parsed: DataFrame, condition: str = "true") -> DataFrame:
    """Return one row per record from the parsed responses that match ``condition``."""
    return parsed.selectExpr(
        "response_id",
        "endpoint",
        "fetched_at",
        f"inline(if({condition}, records, NULL))",
    )


def extract_readable_records(
    responses: DataFrame, endpoints: Sequence[Endpoint], member_builder: MemberBuilder
) -> DataFrame:
    """Return one row per record, valid or not, from the endpoints' readable responses."""
    return explode_records(parse_responses(responses, endpoints, member_builder))


def with_invalid_json(parsed: DataFrame) -> DataFrame:
    """Replace ``body`` with ``sent_json``: the records as JSON strings if any is invalid, otherwise null."""
    raw_json = f"if(array_contains(records.is_valid, false), {split_array_elements('body')}, NULL)"
    return parsed.selectExpr("* EXCEPT (body)", f"{raw_json} AS sent_json")


def extract_invalid_records(parsed: DataFrame) -> DataFrame:
    """Return one row per invalid record, with ``record_json`` and ``problems``. Apply ``with_invalid_json`` first."""
    invalid_records_expr = """transform(
        filter(records, r -> NOT r.is_valid),
        r -> struct(r.record_no AS record_no, get(sent_json, r.record_no) AS record_json, r.problems AS problems))"""
    return parsed.selectExpr(
        "response_id", "endpoint", "fetched_at", f"inline({invalid_records_expr})"
    )


def parse_and_flag_new_records(
    responses: DataFrame,
    endpoints: Sequence[Endpoint],
    member_builder: MemberBuilder,
    stored: DataFrame | None = None,
    materializer: Materializer = materialize_responses,
) -> DataFrame:
    """Parse responses like ``parse_responses``, drop ``body`` and flag new records with ``is_fresh``.

    ``stored`` is the table of the endpoint that skips known hashes. A valid record from that endpoint is
    new unless a stored row has the same hash, regardless of key. Valid records from other endpoints are always new.
    """
    dedup_endpoints = [
        endpoint for endpoint in endpoints if endpoint.skips_known_hashes
    ]
    other_endpoints = [
        endpoint for endpoint in endpoints if not endpoint.skips_known_hashes
    ]
    if dedup_endpoints and stored is None:
        raise ValueError(
            f"the stored {dedup_endpoints[0].name} are needed to tell which records are fresh"
        )

    def build_members(record: RecordExpressions) -> dict[str, str]:
        hash_field = (
            fingerprint_only(record)
            if record.endpoint in dedup_endpoints
            else {HASH_COLUMN: "string(NULL)"}
        )
        return hash_field | member_builder(record) | {"is_fresh": record.is_valid}

    dfs = []
    if other_endpoints:
        dfs.append(
            parse_responses(responses, other_endpoints, build_members).drop("body")
        )
    if dedup_endpoints:
        dfs.append(
            _flag_known_hashes(
                materializer(
                    parse_responses(responses, dedup_endpoints, build_members).drop(
                        "body"
                    )
                ),
                stored,
            )
        )
    return union_all(dfs)


def _flag_known_hashes(parsed: DataFrame, stored: DataFrame) -> DataFrame:
    """Set ``is_fresh`` to false for records whose hash is already stored.

    Only hashes and record numbers are joined against the stored hashes. The result is aggregated to one flag
    per record of each response, so no group is larger than its input row.
    """
    incoming = parsed.selectExpr(
        "response_id",
        f"posexplode(records.{HASH_COLUMN}) AS (record_no, {HASH_COLUMN})",
    )
    candidates, _ = split_by_bloom_filter(
        stored.select(HASH_COLUMN), incoming, [HASH_COLUMN]
    )
    hashes = candidates.distinct()
    flags = skew_aware_join(
        incoming, hashes.selectExpr("*", "true AS is_known"), [HASH_COLUMN]
    ).groupBy("response_id")
    flags = flags.agg(
        F.expr(
            "sort_array(collect_list(struct(record_no, is_known))).is_known AS known"
        )
    )
    flagged = F.zip_with(
        "records",
        "known",
        lambda r, is_known: r.withField("is_fresh", r.is_fresh & is_known.isNull()),
    )
    return (
        parsed.join(flags, "response_id", "left")
        .withColumn("records", F.coalesce(flagged, "records"))
        .drop("known")
    )


def with_record_counts(parsed: DataFrame) -> DataFrame:
    """Add the ``records_read`` and ``invalid_records`` counts."""
    return parsed.selectExpr(
        "*",
        "bigint(size(records)) AS records_read",
        "bigint(size(array_remove(records.is_valid, true))) AS invalid_records",
    )


def with_outcome(flagged: DataFrame, refuse_invalid: bool = True) -> DataFrame:
    """Add ``outcome``, ``records_read``, ``invalid_records``, ``fresh_records`` and ``rows_to_write``.

    Each response is atomic: an invalid record, or a duplicate key within a page of records to write, rejects
    the whole response. If ``refuse_invalid`` is false, invalid records are skipped instead.
    """
    page_keys = f"""transform(
        filter(records, r -> r.is_fresh), (r, i) -> concat_ws(' ', i DIV {PAGE_SIZE}, r.key_no, r.key_id))"""
    has_duplicate_keys = let(
        "page_keys", page_keys, "size(array_distinct(page_keys)) < size(page_keys)"
    )
    outcome = f"""CASE
        WHEN failure IS NOT NULL THEN failure
        WHEN {refuse_invalid} AND invalid_records > 0 THEN 'invalid_record'
        WHEN {PAGE_SIZE} IS NOT NULL AND {has_duplicate_keys} THEN 'duplicate_key'
        WHEN fresh_records = 0 THEN 'nothing_new'
        ELSE 'loaded'
    END"""
    with_counts = with_record_counts(flagged).selectExpr(
        "*", "bigint(size(array_remove(records.is_fresh, false))) AS fresh_records"
    )
    columns = {
        "outcome": "verdict",
        "rows_to_write": "if(verdict = 'loaded', fresh_records, 0)",
    }
    return with_counts.selectExpr("*", derive_columns("verdict", outcome, columns))


def validate_responses(
    responses: DataFrame,
    endpoints: Sequence[Endpoint],
    member_builder: MemberBuilder,
    stored: DataFrame | None = None,
    materializer: Materializer = materialize_responses,
) -> DataFrame:
    """Return one row per response for the given endpoints, with its records, counts and outcome."""
    return with_outcome(
        parse_and_flag_new_records(
            responses, endpoints, member_builder, stored, materializer
        )
    )


def extract_accepted_records(
    responses: DataFrame,
    endpoints: Sequence[Endpoint],
    member_builder: MemberBuilder,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Return one row per record, new or not, from the responses accepted for loading."""
    return explode_records(
        validate_responses(responses, endpoints, member_builder, stored), IS_ACCEPTED
    )
