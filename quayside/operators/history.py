"""Row version history and change data capture from stored rows and incoming records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quayside.endpoints import HASH_COLUMN, Endpoint
from quayside.functions.sql import literal
from quayside.operators.joins import prefilter_by_keys
from quayside.operators.responses import ARRIVAL_ORDER
from quayside.operators.windows import SlicedWindow, lead, lag, running_sum


def _build_timeline(
    records: DataFrame, stored: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Union incoming records with stored rows. Stored rows have null arrival columns, so they sort first per key."""
    return records.unionByName(
        stored.selectExpr(*dict.fromkeys(columns)), allowMissingColumns=True
    )


def with_predecessor(
    records: DataFrame, stored: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``predecessor``: ``columns`` from the key's previous record, falling back to its stored row, then null."""
    window = SlicedWindow(records, keys, ARRIVAL_ORDER)
    timeline = _build_timeline(
        records, prefilter_by_keys(stored, records, keys), [*keys, *columns]
    )
    return window.add(
        timeline, predecessor=lag(f"struct({', '.join(columns)})")
    ).filter("response_id IS NOT NULL")


def row_versions(
    records: DataFrame, stored: DataFrame, endpoint: Endpoint
) -> DataFrame:
    """Build SCD Type 2 history with ``version_no``, ``valid_from``, ``valid_to`` and ``is_current``.

    A new version starts whenever the fingerprint differs from the previous one; a null hash never matches.
    The stored row's version has a null ``valid_from``.
    """
    columns = [*endpoint.data_columns, HASH_COLUMN]
    window = SlicedWindow(records, endpoint.keys, ARRIVAL_ORDER)
    timeline = window.add(
        _build_timeline(records, stored, columns), previous_hash=lag(HASH_COLUMN)
    )
    version_starts = timeline.filter(f"({HASH_COLUMN} = previous_hash) IS NOT TRUE")
    return window.add(
        version_starts, number=running_sum("1"), valid_to=lead("fetched_at")
    ).selectExpr(
        *endpoint.keys,
        "int(number) AS version_no",
        *(column for column in columns if column not in endpoint.keys),
        "fetched_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def change_feed(records: DataFrame, stored: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return one row per record that inserts a key or changes a value, with full ``before`` and ``after`` images.

    Compares typed values rather than hashes, so formatting differences do not count as changes.
    """
    value_columns = [
        column for column in endpoint.data_columns if column not in endpoint.keys
    ]
    diff_sql = ", ".join(
        f"if(predecessor.{column} <=> {column}, NULL, {literal(column)})"
        for column in value_columns
    )
    changes = with_predecessor(
        records, stored, endpoint.keys, endpoint.data_columns
    ).selectExpr(
        "response_id",
        "record_no",
        *endpoint.keys,
        "if(predecessor IS NULL, 'insert', 'update') AS change_type",
        f"if(predecessor IS NULL, '', concat_ws(',', {diff_sql})) AS changed_columns",
        "fetched_at AS changed_at",
        "predecessor AS before",
        f"struct({', '.join(endpoint.data_columns)}) AS after",
    )
    return changes.filter("change_type = 'insert' OR changed_columns != ''")
