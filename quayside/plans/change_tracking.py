"""Track changes across loads as row histories and change feeds."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quayside.endpoints import HASH_COLUMN, ORDER_ITEMS, PRODUCTS, Endpoint
from quayside.functions.records import whole_row
from quayside.operators.frames import cast_decimals_to_double
from quayside.operators.history import change_feed, row_versions
from quayside.operators.responses import (
    ARRIVAL_ORDER,
    IS_ACCEPTED,
    explode_records,
    filter_by_endpoints,
    validate_responses,
    filter_unprocessed_responses,
)
from quayside.sinks.patches import PatchedTable
from quayside.sinks.versions import ROWS, VersionedFolder
from quayside.sources.dataset import Dataset
from quayside.workspace import materialize, new_scratch_path

RESPONSES = "responses"

Derivation = Callable[[DataFrame, DataFrame, Endpoint], DataFrame]
"""A function that derives a table from accepted records and previously stored rows, independently for each key."""


def track_changes(
    folder: VersionedFolder,
    endpoint: Endpoint,
    responses: DataFrame,
    stored: DataFrame,
    derive: Derivation,
) -> DataFrame:
    """Incrementally update a derived table from the responses and return it.

    Typed records are persisted alongside the table, so each run parses only new responses. A late-arriving
    response can fall between processed ones, so the affected keys are recomputed from all of their records.
    Only rows for those keys are written. ``stored`` must be the same in every run.
    """

    def get_accepted_records(validated: DataFrame) -> DataFrame:
        return explode_records(validated, IS_ACCEPTED).selectExpr(
            *ARRIVAL_ORDER, *endpoint.data_columns, HASH_COLUMN
        )

    keys = list(endpoint.keys)
    table = PatchedTable(folder, ROWS, keys)
    with folder.transaction(operation="track_changes") as transaction:
        is_first_run = ROWS not in transaction.draft.sections
        if not is_first_run:
            responses = filter_unprocessed_responses(
                filter_by_endpoints(responses, [endpoint]), folder.read(RESPONSES)
            )
        appended = transaction.append(
            RESPONSES, validate_responses(responses, [endpoint], whole_row, stored)
        )
        records = get_accepted_records(folder.read(RESPONSES, transaction.draft))
        if is_first_run:
            transaction.replace(ROWS, derive(records, stored, endpoint))
        elif appended.part.rows:
            affected_keys = materialize(
                get_accepted_records(folder.read_written(appended))
                .select(*keys)
                .distinct(),
                "touched-keys",
            )
            recomputed = derive(
                records.join(affected_keys, keys, "left_semi"),
                stored.join(affected_keys, keys, "left_semi"),
                endpoint,
            )
            table.patch(transaction, affected_keys, recomputed)
    return table.read()


def product_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update and return the product history: every version of each product with its validity period."""
    dataset = Dataset(spark, data_dir)
    folder = VersionedFolder(
        spark, output or new_scratch_path(spark, "product-history")
    )
    return cast_decimals_to_double(
        track_changes(
            folder,
            PRODUCTS,
            dataset.responses(),
            dataset.staged(PRODUCTS),
            row_versions,
        )
    )


def order_item_change_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update and return the feed of order item inserts and updates (excluding no-ops), with old and new prices."""
    dataset = Dataset(spark, data_dir)
    folder = VersionedFolder(
        spark, output or new_scratch_path(spark, "order-item-changes")
    )
    return track_changes(
        folder,
        ORDER_ITEMS,
        dataset.responses(),
        dataset.staged(ORDER_ITEMS),
        change_feed,
    ).selectExpr(
        "* EXCEPT (before, after)",
        "double(before.price) AS old_price",
        "double(after.price) AS new_price",
    )
