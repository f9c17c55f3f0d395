"""Incremental loading of landed responses into the same tables over several runs, as under a scheduler."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.concurrency import run_concurrently
from quayside.endpoints import ENDPOINTS, HASH_COLUMN, LOAD_TIME_COLUMN, Endpoint
from quayside.functions.sql import literal
from quayside.operators.frames import union_all
from quayside.operators.joins import split_by_bloom_filter
from quayside.operators.windows import SlicedWindow, running_sum
from quayside.plans.load import load_in
from quayside.sinks.staging import StagingTable
from quayside.sources.dataset import Dataset
from quayside.workspace import new_scratch_path

RUNS = 3

_OUTPUT_COLUMNS = {
    "order_id": "string",
    "product_id": "string",
    "customer_id": "string",
    HASH_COLUMN: "string",
    LOAD_TIME_COLUMN: "timestamp_ntz",
}


def compute_run_boundaries(responses: DataFrame, runs: int) -> list[int]:
    """Return the last ``response_id`` of each run, splitting the responses evenly in landing order."""
    ids_df = responses.selectExpr("response_id", "0 AS landing")
    numbered_df = SlicedWindow(ids_df, ["landing"], ["response_id"]).add(
        ids_df, number=running_sum("1")
    )
    boundaries_df = numbered_df.groupBy(
        F.expr(f"{runs} * (number - 1) DIV {max(ids_df.count(), 1)}")
    ).agg(F.max("response_id"))
    return sorted(boundary for _, boundary in boundaries_df.collect())


def load_up_to(table: StagingTable, responses: DataFrame, max_response_id: int) -> None:
    """Load unprocessed responses up to and including ``max_response_id``, and record the changed keys."""
    with table.folder.transaction(
        operation="load", last_response=max_response_id
    ) as transaction:
        load_in(
            transaction,
            table,
            responses.filter(f"response_id <= {max_response_id}"),
            note_revisions=True,
        )


def with_changed_runs(table: StagingTable) -> DataFrame:
    """Return each row's key, foreign keys, audit columns and the number of runs that inserted it or changed its hash.

    Each run records its changed keys, so no earlier version is read and very few unchanged rows are shuffled.
    The base is searched for changed keys only after a rewrite has merged loaded rows into it.
    """
    endpoint = table.endpoint
    current_version = table.folder.current()
    keys = list(table.endpoint.keys)
    output_exprs = [
        name if name in endpoint.columns else f"CAST(NULL AS {dtype}) AS {name}"
        for name, dtype in _OUTPUT_COLUMNS.items()
    ]
    revisions_df = table.revisions(current_version)
    candidates_df, unchanged_df = table.read_apart(
        current_version, [name for name in _OUTPUT_COLUMNS if name in endpoint.columns]
    )
    if not table.has_initial_base(current_version):
        base_candidates_df, unchanged_df = split_by_bloom_filter(
            unchanged_df, revisions_df, keys
        )
        candidates_df = candidates_df.unionByName(base_candidates_df)
    run_counts_df = candidates_df.join(
        revisions_df.groupBy(*keys).agg(F.expr("count(1) AS runs")), keys, "left"
    )
    return run_counts_df.unionByName(unchanged_df, allowMissingColumns=True).selectExpr(
        f"{literal(endpoint.name)} AS endpoint",
        *endpoint.common_key,
        *output_exprs,
        "int(coalesce(runs, 0)) AS changed_runs",
    )


def load_in_several_runs(
    spark: SparkSession, data_dir: str, output: str | None = None, runs: int = RUNS
) -> DataFrame:
    """Load all responses in ``runs`` batches by landing order, and return how many runs changed each key.

    Each run starts from the tables committed by the previous run. Late-arriving responses never overwrite newer data.
    """
    dataset = Dataset(spark, data_dir)
    store_path = output or new_scratch_path(spark, "store")
    responses = dataset.responses()
    run_boundaries = compute_run_boundaries(responses, runs)

    def load_endpoint(endpoint: Endpoint) -> DataFrame:
        table = dataset.table(endpoint, store_path)
        pending_df = responses
        for max_response_id in run_boundaries:
            load_up_to(table, pending_df, max_response_id)
            # The run log now covers all responses up to this ID, so later scans can skip their bodies.
            pending_df = responses.filter(f"response_id > {max_response_id}")
        table.create()
        return with_changed_runs(table)

    return union_all(run_concurrently(spark, load_endpoint, ENDPOINTS))
