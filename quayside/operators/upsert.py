"""Upsert by key, implemented as an aggregation and a join.

A *change* is a staging row plus the positions of its last and first source records. A position is
(time, source, number): ``fetched_at``, ``response_id`` and ``record_no`` for the API, and ``msg_time``,
``partition_no`` and ``msg_offset`` for a topic. Conflicts are resolved by position rather than processing
order, so changes can be batched arbitrarily, arrive late or be applied twice and still produce the same table
as applying the records sequentially. Rows that predate the first load have no position and are treated as oldest.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.endpoints import HASH_COLUMN, LOAD_TIME_COLUMN, Endpoint
from quayside.functions.sql import struct

LAST_POSITION = "_last_position"
FIRST_POSITION = "_first_position"
POSITION_TYPE = "struct<time: timestamp_ntz, source: bigint, number: bigint>"

MERGE_METADATA_COLUMNS = ("action", "previous_hash")


def position_columns(endpoint: Endpoint) -> list[str]:
    """Return the position column names. The first position is needed only for insert-only columns."""
    return [LAST_POSITION, FIRST_POSITION] if endpoint.insert_only else [LAST_POSITION]


def change_schema(endpoint: Endpoint) -> str:
    return ", ".join(
        [
            endpoint.schema,
            *(f"{name} {POSITION_TYPE}" for name in position_columns(endpoint)),
        ]
    )


def records_to_changes(
    records: DataFrame,
    endpoint: Endpoint,
    order_by: Sequence[str],
    load_time: str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Convert each typed record to a change.

    ``order_by`` names the three columns that form the position. The load time defaults to the position's
    time and can be overridden with the ``load_time`` expression.
    """
    time, source, number = order_by
    position = struct(
        {"time": time, "source": f"bigint({source})", "number": f"bigint({number})"}
    )
    load_time_exprs = (
        [f"{load_time or time} AS {LOAD_TIME_COLUMN}"]
        if endpoint.stamps_load_time
        else []
    )
    position_exprs = [f"{position} AS {name}" for name in position_columns(endpoint)]
    return records.selectExpr(
        *keep, *endpoint.data_columns, HASH_COLUMN, *load_time_exprs, *position_exprs
    )


def deduplicate_changes(
    changes: DataFrame, endpoint: Endpoint, per: Sequence[str] = ()
) -> DataFrame:
    """Return one change per key, taking insert-only columns from its first record and the rest from its last.

    Partial aggregation runs before the shuffle, so each task emits a single row even for a hot key.
    """
    insert_columns, update_columns = _column_groups(endpoint)
    aggregates = [F.expr(f"max(struct({', '.join(update_columns)})) AS updated")]
    if insert_columns:
        aggregates.append(
            F.expr(f"min(struct({', '.join(insert_columns)})) AS inserted")
        )
    field_paths = {column: f"updated.{column}" for column in update_columns} | {
        c: f"inserted.{c}" for c in insert_columns
    }
    columns = [
        field_paths.get(column, column)
        for column in endpoint.columns + position_columns(endpoint)
    ]
    return (
        changes.groupBy(*per, *endpoint.keys)
        .agg(*aggregates)
        .selectExpr(*per, *columns)
    )


def merge_changes(
    stored: DataFrame, changes: DataFrame, endpoint: Endpoint
) -> DataFrame:
    """Upsert deduplicated changes into the stored rows. Nulls overwrite stored values, and no rows are deleted.

    Each row also includes its ``action`` (insert, update or keep) and ``previous_hash``. Keys are unique on
    both sides, so the join cannot be skewed.
    """
    insert_columns, update_columns = _column_groups(endpoint)
    is_later = f"coalesce(new.{LAST_POSITION} >= old.{LAST_POSITION}, new.{LAST_POSITION} IS NOT NULL)"
    is_earlier = f"is_stored IS NULL OR new.{FIRST_POSITION} < old.{FIRST_POSITION}"
    overwrite_conditions = dict.fromkeys(update_columns, is_later) | dict.fromkeys(
        insert_columns, is_earlier
    )
    columns = [
        (
            f"if({overwrite_conditions[column]}, new.{column}, old.{column}) AS {column}"
            if column in overwrite_conditions
            else column
        )
        for column in endpoint.columns + position_columns(endpoint)
    ]
    target = stored.selectExpr("*", "true AS is_stored").alias("old")
    return target.join(changes.alias("new"), list(endpoint.keys), "full").selectExpr(
        *columns,
        f"CASE WHEN is_stored IS NULL THEN 'insert' WHEN {is_later} THEN 'update' ELSE 'keep' END AS action",
        f"old.{HASH_COLUMN} AS previous_hash",
    )


def select_insert_only_values(
    matched_rows: DataFrame, endpoint: Endpoint, columns: Sequence[str]
) -> DataFrame:
    """Keep the keys and insert-only values needed to merge ``columns``, setting all other columns to null.

    ``matched_rows`` are stored rows that have no position and each match a change, so only their insert-only
    values are preserved by the merge. If none of ``columns`` is insert-only, the rows are not read at all.
    """
    preserved_columns = tuple(
        column for column in endpoint.insert_only if column in columns
    )
    if not preserved_columns:
        return matched_rows.limit(0)
    return matched_rows.withColumns(
        {
            name: F.lit(None).cast(dtype)
            for name, dtype in matched_rows.dtypes
            if name not in endpoint.keys + preserved_columns
        }
    )


def _column_groups(endpoint: Endpoint) -> tuple[list[str], list[str]]:
    """Return the columns taken from the first and last record, each list starting with its position column."""
    insert_columns = (
        [FIRST_POSITION, *endpoint.insert_only] if endpoint.insert_only else []
    )
    immutable_columns = endpoint.keys + endpoint.insert_only
    return insert_columns, [
        LAST_POSITION,
        *(column for column in endpoint.columns if column not in immutable_columns),
    ]
