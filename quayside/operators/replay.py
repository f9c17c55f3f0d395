"""Exact replay of sequential runs, where each run skips records whose hash is already stored when it starts.

Most keys are independent: a record is written if and only if its hash differs from the previous one for its key,
which a window function can determine. A key is *dependent* (coupled) only if it shares a hash with another key, or
appears in a run that contains a duplicate key and may therefore be rejected.

Records with dependent keys are split chronologically into *chunks* of bounded size, identified by the ``stint``
column. All chunks are replayed in parallel, each from an estimated initial state. The results refine the estimates,
and chunks whose initial state changed are replayed until none changes. This fixed point equals the sequential
result: the first chunk's initial state is always correct, and each correct chunk yields the correct initial state
for the next. It normally converges in a few passes.
"""

import logging
from collections import Counter
from collections.abc import Callable
from itertools import count, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.endpoints import HASH_COLUMN, Endpoint
from quayside.operators.frames import union_all
from quayside.operators.history import with_predecessor
from quayside.operators.joins import skew_aware_join
from quayside.operators.responses import ARRIVAL_ORDER
from quayside.operators.windows import SlicedWindow, running_sum
from quayside.workspace import materialize, new_scratch_path

logger = logging.getLogger(__name__)

RECORDS_PER_CHUNK = 50_000

_KEY = ["key_id", "key_no"]
_PRECEDING_CHUNKS_WINDOW = (
    "ORDER BY stint RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)


def replay_runs(
    runs: DataFrame,
    stored: DataFrame,
    endpoint: Endpoint,
    chunk_size: int = RECORDS_PER_CHUNK,
) -> DataFrame:
    """Return the runs' records with ``in_delta``, ``inserts_key`` and ``repeats_key`` flags.

    ``repeats_key`` marks the records of a run that has a duplicate key within a page.
    ``runs`` must be parsed responses containing only valid records, and should be cheap to read.
    """
    has_duplicate_keys = "size(array_distinct(transform(records, r -> concat_ws(' ', r.key_no, r.key_id)))) < size(records)"
    records = runs.selectExpr("*", f"{has_duplicate_keys} AS may_repeat")
    records = records.selectExpr(
        "fetched_at", "response_id", "may_repeat", "inline(records)"
    )
    stored = stored.selectExpr(*endpoint.common_key, HASH_COLUMN)
    stored = materialize(_filter_relevant_rows(stored, records), "replay-stored")
    dependent_keys = materialize(
        _find_dependent_keys(stored, records), "replay-coupled"
    )
    records = records.drop("may_repeat")

    independent = with_predecessor(
        records.join(dependent_keys, _KEY, "left_anti"), stored, _KEY, [HASH_COLUMN]
    ).selectExpr(
        *records.columns,
        "false AS repeats_key",
        f"NOT predecessor.{HASH_COLUMN} <=> {HASH_COLUMN} AS in_delta",
        "predecessor IS NULL AS inserts_key",
    )
    dependent = _replay_in_chunks(
        records.join(dependent_keys, _KEY, "left_semi"), stored, endpoint, chunk_size
    )
    return materialize(
        independent.unionByName(dependent.drop("stint")), "replay-results"
    )


def _filter_relevant_rows(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Return the stored rows that share a key or a hash with any record."""
    matches = (
        stored.join(records.select(*keys).distinct(), keys, "left_semi")
        for keys in (_KEY, [HASH_COLUMN])
    )
    return union_all(matches).distinct()


def _find_dependent_keys(stored: DataFrame, records: DataFrame) -> DataFrame:
    key_hashes = stored.unionByName(records.select(*stored.columns))
    key = f"struct({', '.join(_KEY)})"
    shared_hashes = (
        key_hashes.groupBy(HASH_COLUMN)
        .agg(F.expr(f"min({key}) != max({key}) AS is_shared"))
        .filter("is_shared")
    )
    shared_hash_rows = skew_aware_join(
        key_hashes, shared_hashes, [HASH_COLUMN], "left_semi"
    )
    return (
        shared_hash_rows.select(*_KEY)
        .union(records.filter("may_repeat").select(*_KEY))
        .distinct()
    )


def _replay_in_chunks(
    records: DataFrame, stored: DataFrame, endpoint: Endpoint, chunk_size: int
) -> DataFrame:
    """Replay records with dependent keys. Each pass writes results only for the chunks it replays."""
    run_sizes = (
        records.groupBy("fetched_at", "response_id").count().selectExpr("*", "0 AS log")
    )
    chunks = SlicedWindow(run_sizes, ["log"], ["fetched_at", "response_id"]).add(
        run_sizes, so_far=running_sum("count")
    )
    chunks = chunks.selectExpr(
        "response_id", f"(so_far - count) DIV {chunk_size} AS stint"
    )
    records = materialize(records.join(chunks, "response_id"), "replay-records")
    stored = stored.selectExpr("-1L AS stint", "*")
    last_chunk, record_count = records.selectExpr("max(stint)", "count(1)").first()
    logger.info("%s: %d coupled records to replay", endpoint.name, record_count)
    schema = f"{records.schema.toDDL()}, repeats_key BOOLEAN, in_delta BOOLEAN, inserts_key BOOLEAN"

    def replay(chunk_records: DataFrame, chunk_state: DataFrame) -> DataFrame:
        cogrouped = chunk_records.groupBy("stint").cogroup(chunk_state.groupBy("stint"))
        return cogrouped.applyInArrow(_make_chunk_replayer(endpoint.page_size), schema)

    if not last_chunk:
        return replay(
            records, _get_initial_chunk_state(records, stored, records.limit(0))
        )

    stored = materialize(_filter_relevant_rows(stored, records), "replay-stored")
    state = materialize(
        _get_initial_chunk_state(records, stored, written=records), "replay-starts"
    )
    stale = records.select("stint").distinct()
    latest_pass = stale.selectExpr("stint", "0 AS pass_no")
    passes_path = new_scratch_path(records.sparkSession, "replay-passes")
    for pass_no in count():
        replayed = replay(
            records.join(stale, "stint", "left_semi"),
            state.join(stale, "stint", "left_semi"),
        )
        replayed.write.parquet(f"{passes_path}/pass_no={pass_no}")
        latest_pass = latest_pass.join(stale, "stint", "left_anti").union(
            stale.selectExpr("stint", str(pass_no))
        )
        latest_pass = materialize(latest_pass, "replay-latest")
        results = (
            records.sparkSession.read.parquet(passes_path)
            .join(latest_pass, ["stint", "pass_no"])
            .drop("pass_no")
        )

        written = results.filter("in_delta AND NOT repeats_key")
        previous_state = state
        state = materialize(
            _get_initial_chunk_state(records, stored, written), "replay-starts"
        )
        stale = materialize(_find_changed_chunks(previous_state, state), "replay-stale")
        stale_count = stale.count()
        logger.info("%s: %d stints to replay again", endpoint.name, stale_count)
        if not stale_count:
            return results


def _get_initial_chunk_state(
    records: DataFrame, stored: DataFrame, written: DataFrame
) -> DataFrame:
    """Return the initial table state each chunk needs, assuming the records in ``written`` were written.

    Rows with a key hold the stored hash for one of the chunk's keys. Rows without a key hold ``holders``, the
    number of stored rows with one of the chunk's hashes. Each window partition has at most a few rows per chunk,
    even for hot keys.
    """
    last_hash = F.expr(
        f"max_by({HASH_COLUMN}, struct({', '.join(ARRIVAL_ORDER)})) AS {HASH_COLUMN}"
    )
    final_hashes = stored.unionByName(written.groupBy("stint", *_KEY).agg(last_hash))
    timeline = (
        final_hashes.selectExpr("stint", *_KEY, f"struct({HASH_COLUMN}) AS after")
        .unionByName(
            records.select("stint", *_KEY).distinct(), allowMissingColumns=True
        )
        .selectExpr(
            "*",
            f"last(after, true) OVER (PARTITION BY {', '.join(_KEY)} {_PRECEDING_CHUNKS_WINDOW}) AS before",
        )
    )
    key_hashes = timeline.filter("after IS NULL AND before IS NOT NULL").selectExpr(
        "stint", *_KEY, "before.*"
    )

    count_deltas = timeline.filter("after IS NOT NULL").selectExpr(
        "stint",
        f"stack(2, after.{HASH_COLUMN}, 1, before.{HASH_COLUMN}, -1) AS ({HASH_COLUMN}, change)",
        "false AS is_sent",
    )
    hash_counts = (
        union_all(
            [
                count_deltas,
                records.selectExpr(
                    "stint", HASH_COLUMN, "0 AS change", "true AS is_sent"
                ),
            ]
        )
        .filter(f"{HASH_COLUMN} IS NOT NULL")
        .groupBy("stint", HASH_COLUMN)
        .agg(F.expr("sum(change) AS change"), F.expr("bool_or(is_sent) AS is_sent"))
        .selectExpr(
            "*",
            f"sum(change) OVER (PARTITION BY {HASH_COLUMN} {_PRECEDING_CHUNKS_WINDOW}) AS holders",
        )
        .filter("is_sent AND holders > 0")
        .select("stint", HASH_COLUMN, "holders")
    )
    return key_hashes.unionByName(hash_counts, allowMissingColumns=True)


def _find_changed_chunks(old_state: DataFrame, new_state: DataFrame) -> DataFrame:
    """Return the chunks with an initial state row that appears in only one of the two inputs."""
    return (
        old_state.union(new_state)
        .groupBy(*old_state.columns)
        .count()
        .filter("count = 1")
        .select("stint")
        .distinct()
    )


def _make_chunk_replayer(page_size: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build a function that replays one chunk's runs in order. As a closure, it is sent to executors by value."""

    def replay_chunk(records: pa.Table, initial_state: pa.Table) -> pa.Table:
        def iter_keyed_rows(table: pa.Table, *columns: str) -> zip:
            return zip(
                zip(*(table[name].to_pylist() for name in _KEY)),
                *(table[name].to_pylist() for name in columns),
            )

        hash_by_key, hash_counts = {}, Counter()
        for key, row_hash, hash_count in iter_keyed_rows(
            initial_state, HASH_COLUMN, "holders"
        ):
            if hash_count is None:
                hash_by_key[key] = row_hash
            else:
                hash_counts[row_hash] = hash_count

        records = records.sort_by([(column, "ascending") for column in ARRIVAL_ORDER])
        rejected, in_delta, inserts_key = [], [], []
        for _, run in groupby(
            iter_keyed_rows(records, HASH_COLUMN, "response_id"),
            key=lambda record: record[2],
        ):
            run = [
                (key, row_hash, hash_counts[row_hash] <= 0) for key, row_hash, _ in run
            ]
            delta_keys = [key for key, _, is_new in run if is_new]
            has_duplicate_keys = len(
                {(i // page_size, key) for i, key in enumerate(delta_keys)}
            ) < len(delta_keys)
            for key, row_hash, is_new in run:
                is_written = is_new and not has_duplicate_keys
                rejected.append(has_duplicate_keys)
                in_delta.append(is_new)
                inserts_key.append(is_written and key not in hash_by_key)
                if is_written:
                    hash_counts[hash_by_key.get(key)] -= 1
                    hash_counts[row_hash] += 1
                    hash_by_key[key] = row_hash
        return (
            records.append_column("repeats_key", pa.array(rejected, pa.bool_()))
            .append_column("in_delta", pa.array(in_delta, pa.bool_()))
            .append_column("inserts_key", pa.array(inserts_key, pa.bool_()))
        )

    return replay_chunk
