"""Backfill a table with one version per day, and restore it to an earlier day."""

import logging
from copy import deepcopy
from dataclasses import astuple, dataclass, replace
from datetime import date, datetime
from posixpath import dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.concurrency import background_jobs
from quayside.endpoints import HASH_COLUMN, ORDER_ITEMS, ORDERS
from quayside.functions.dates import in_date_range
from quayside.operators.frames import create_small_dataframe
from quayside.operators.responses import ARRIVAL_ORDER, IS_ACCEPTED, explode_records
from quayside.operators.upsert import (
    LAST_POSITION,
    records_to_changes,
    change_schema,
    deduplicate_changes,
)
from quayside.plans.load import (
    RUN_LOG,
    RUN_LOG_COLUMNS,
    RUN_LOG_SCHEMA,
    validate_pending_responses,
)
from quayside.sinks.staging import CHANGES, StagingTable
from quayside.sinks.versions import (
    HISTORY_LENGTH,
    RETAINED,
    Part,
    Transaction,
    Version,
    UncommittedPart,
)
from quayside.sources.dataset import Dataset
from quayside.workspace import materialize

logger = logging.getLogger(__name__)

DAY_REPORT_SCHEMA = """load_date DATE, responses BIGINT, accepted_responses BIGINT, records BIGINT,
    keys_inserted BIGINT, keys_changed BIGINT, keys_same BIGINT, rows_after BIGINT"""
VERSION_SCHEMA = "version INT, operation STRING, committed_at STRING, loaded_through STRING, row_count BIGINT"
DEFAULT_RESTORE_TIME = datetime(2025, 7, 8)

_LOAD_DATE = "date(fetched_at) AS load_date"


class RestoreError(ValueError):
    """Raised when the table cannot be restored to the requested state. The table is left unchanged."""


@dataclass(frozen=True)
class _DayCommit:
    """Run log entries and changes for one batch of a day's responses, and the version that added only them, if any."""

    load_date: str
    version: int | None
    log: Part
    changes: Part


def load_by_day(
    table: StagingTable,
    responses: DataFrame,
    first_day: date | None = None,
    last_day: date | None = None,
) -> None:
    """Commit the pending responses in a date range (all dates by default) as one version per day.

    The backlog is parsed, deduplicated and written in a single pass, partitioned by day. Only the commits run
    sequentially, each with its daily report. After a restart, uncommitted days are still pending.
    A response that arrives after its day was committed gets a separate commit and is attributed to its fetch date.
    """
    endpoint = table.endpoint
    if endpoint.skips_known_hashes:
        raise ValueError(
            f"each day of {endpoint.name} depends on the day before, so it cannot be loaded in one pass"
        )
    responses = responses.filter(in_date_range("fetched_at", first_day, last_day))
    with background_jobs(table.spark) as submit_job:
        pending = validate_pending_responses(
            table, responses, table.folder.current() or Version(-1)
        )
        submit_job(table.create)
        validated = materialize(pending, f"judged-{endpoint.name}")
        log_future = submit_job(
            table.folder.write,
            RUN_LOG,
            validated.selectExpr(_LOAD_DATE, *RUN_LOG_COLUMNS),
            ["load_date"],
        )
        changes = records_to_changes(
            explode_records(validated, IS_ACCEPTED),
            endpoint,
            ARRIVAL_ORDER,
            keep=[_LOAD_DATE],
        )
        all_changes = table.folder.write(
            CHANGES,
            deduplicate_changes(changes, endpoint, per=["load_date"]),
            ["load_date"],
        )

    def get_day_partition(
        written: UncommittedPart, load_date: str, row_count: int
    ) -> Part:
        return Part(f"{written.part.folder}/load_date={load_date}", row_count)

    for report in _compute_daily_reports(
        table, table.folder.current(), validated, table.folder.read_written(all_changes)
    ):
        load_date, keys_inserted = report["load_date"], report["keys_inserted"]
        log_part = get_day_partition(
            log_future.result(), load_date, report["responses"]
        )
        changes_part = get_day_partition(
            all_changes,
            load_date,
            keys_inserted + report["keys_changed"] + report["keys_same"],
        )
        with table.folder.transaction(operation="load_day", **report) as transaction:
            marks = transaction.draft.marks
            if load_date > marks.get("loaded_through", ""):
                marks.setdefault("reports", []).append(report)
            else:
                marks["reports"] = _get_reports_before(transaction.draft, load_date)
            _apply_day_commit(
                transaction,
                table,
                _DayCommit(load_date, transaction.draft.number, log_part, changes_part),
                keys_inserted,
            )
        logger.info(
            "%s: committed %s with %d rows",
            endpoint.name,
            load_date,
            report["rows_after"],
        )
    with table.folder.transaction(operation="report_days") as transaction:
        if reports := _get_all_reports(table, transaction.draft):
            transaction.draft.marks["reports"] = reports


def get_daily_reports(table: StagingTable) -> DataFrame:
    """Return one report per day in the current table version, computed as if no response had arrived late."""
    reports = _get_all_reports(table, table.folder.current())
    rows = (
        report | {"load_date": date.fromisoformat(report["load_date"])}
        for report in reports
    )
    return create_small_dataframe(table.spark, rows, DAY_REPORT_SCHEMA)


def list_versions(table: StagingTable, limit: int = HISTORY_LENGTH) -> list[dict]:
    """Return the most recent versions as dicts matching ``VERSION_SCHEMA``, reading only metadata."""
    return [
        {
            "version": version.number,
            "operation": version.notes["operation"],
            "committed_at": version.committed_at,
            "loaded_through": version.marks.get("loaded_through"),
            "row_count": table.known_row_count(version),
        }
        for version in table.folder.history(limit)
    ]


def restore_as_of(table: StagingTable, as_of: datetime) -> Version:
    """Restore the table to exactly the responses of the days completed by ``as_of``, including late arrivals.

    A single commit rolls back to the version preceding the first excluded day and reapplies any earlier days
    committed after it. That base version is returned. Later versions stay readable, and their responses become
    pending again. Raises ``RestoreError`` if responses that were not loaded by day make the state unreachable.
    """
    folder = table.folder
    cutoff_date = as_of.date().isoformat()
    latest_version = folder.current()
    while latest_version and latest_version.notes["operation"] == "restore":
        latest_version = folder.version(latest_version.number - 1)
    if latest_version and latest_version.notes["operation"] == "create":
        return latest_version
    commits = _get_day_commits(latest_version) if latest_version else []
    if not commits:
        raise RestoreError(
            f"{folder.location} was not loaded by day; restore it by version instead"
        )

    cutoff_index = next(
        (
            index
            for index, commit in enumerate(commits)
            if commit.load_date >= cutoff_date
        ),
        len(commits),
    )
    base = _find_base_version(table, commits, cutoff_index)
    late_commits = [
        commit for commit in commits[cutoff_index:] if commit.load_date < cutoff_date
    ]
    with folder.transaction(operation="restore", restored=base.number) as transaction:
        draft = transaction.draft
        draft.sections, draft.marks = dict(base.sections), deepcopy(base.marks)
        for commit in (
            commits[len(_get_day_commits(base)) : cutoff_index] + late_commits
        ):
            _apply_day_commit(transaction, table, replace(commit, version=None))
        if "days" in draft.marks:
            draft.marks["reports"] = _get_reports_before(latest_version, cutoff_date)
        expected_count, actual_count = (
            _count_responses_before(table, version, cutoff_date)
            for version in (latest_version, draft)
        )
        if not expected_count == actual_count == draft.rows(RUN_LOG):
            raise RestoreError(
                f"{folder.location} has no state with just the days before {cutoff_date}"
            )
    logger.info(
        "%s: version %d is in force again, with %d late commits",
        table.endpoint.name,
        base.number,
        len(late_commits),
    )
    return base


def _get_day_commits(version: Version) -> list[_DayCommit]:
    """Return a version's daily commits in the order they were applied."""
    stored = version.marks.get("days", ())
    return [
        _DayCommit(load_date, version_number, Part(*log), Part(*changes))
        for load_date, version_number, log, changes in stored
    ]


def _find_base_version(
    table: StagingTable, commits: list[_DayCommit], count: int
) -> Version:
    """Return the latest version known to contain at most the first ``count`` daily commits."""
    if count < len(commits) and commits[count].version is not None:
        return table.folder.version(commits[count].version - 1)
    version_numbers = [
        commit.version for commit in commits[:count] if commit.version is not None
    ]
    return table.folder.version(
        version_numbers[-1]
        if version_numbers
        else table.folder.current().marks["before_days"]
    )


def _apply_day_commit(
    transaction: Transaction,
    table: StagingTable,
    commit: _DayCommit,
    keys_inserted: int | None = None,
) -> None:
    transaction.add(
        RUN_LOG, UncommittedPart(commit.log, StructType.fromDDL(RUN_LOG_SCHEMA))
    )
    table.add_changes(
        transaction,
        UncommittedPart(
            commit.changes, StructType.fromDDL(change_schema(table.endpoint))
        ),
        keys_inserted,
    )
    marks = transaction.draft.marks
    marks.setdefault(
        "before_days",
        transaction.draft.notes.get("restored", transaction.draft.number - 1),
    )
    marks.setdefault("days", []).append(
        [
            commit.load_date,
            commit.version,
            [*astuple(commit.log)],
            [*astuple(commit.changes)],
        ]
    )
    marks[RETAINED] = sorted(
        {
            *marks.get(RETAINED, ()),
            *(dirname(part.folder) for part in (commit.log, commit.changes)),
        }
    )
    marks["loaded_through"] = max(commit.load_date, marks.get("loaded_through", ""))


def _count_responses_before(
    table: StagingTable, version: Version, cutoff_date: str
) -> int:
    if not version.rows(RUN_LOG):
        return 0
    return (
        table.folder.read(RUN_LOG, version)
        .filter(f"fetched_at < DATE'{cutoff_date}'")
        .count()
    )


def _get_reports_before(version: Version, cutoff_date: str) -> list[dict]:
    return [
        report
        for report in version.marks["reports"]
        if report["load_date"] < cutoff_date
    ]


def _get_all_reports(table: StagingTable, version: Version) -> list[dict]:
    """Return all daily reports, recomputing those invalidated by a late commit (from its date onward)."""
    commits = _get_day_commits(version)
    stored_reports = version.marks.get("reports", [])
    missing_dates = {commit.load_date for commit in commits} - {
        report["load_date"] for report in stored_reports
    }
    if not missing_dates:
        return stored_reports
    # Commits after the base version may belong to even earlier days, which must then be recomputed in full.
    start_date, earliest_date = None, min(missing_dates)
    while start_date != earliest_date:
        start_date = earliest_date
        base = _find_base_version(
            table,
            commits,
            next(
                index
                for index, commit in enumerate(commits)
                if commit.load_date >= start_date
            ),
        )
        commits_after_base = commits[len(_get_day_commits(base)) :]
        earliest_date = min(commit.load_date for commit in commits_after_base)

    run_log = table.folder.read_parts(
        [commit.log for commit in commits_after_base], RUN_LOG_SCHEMA
    )
    parts = [commit.changes for commit in commits_after_base if commit.changes.rows]
    changes = table.folder.read_parts(parts, change_schema(table.endpoint))
    changes = deduplicate_changes(
        changes.selectExpr("*", f"date({LAST_POSITION}.time) AS load_date"),
        table.endpoint,
        ["load_date"],
    )
    return _get_reports_before(version, start_date) + _compute_daily_reports(
        table, base, run_log, changes
    )


def _compute_daily_reports(
    table: StagingTable, base: Version, run_log: DataFrame, changes: DataFrame
) -> list[dict]:
    """Compute daily load metrics on top of ``base``. One deduplicated change per key and day bounds the window size."""
    keys = ", ".join(table.endpoint.keys)
    state = f"struct({LAST_POSITION}, {HASH_COLUMN})"
    prior_days_window = f"PARTITION BY {keys} ORDER BY load_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    is_unchanged = f"before.{HASH_COLUMN} <=> greatest(before, sent).{HASH_COLUMN}"
    change_counts = (
        changes.unionByName(table.rows_for(changes, base), allowMissingColumns=True)
        .selectExpr(
            "load_date",
            f"{state} AS sent",
            f"max({state}) OVER ({prior_days_window}) AS before",
        )
        .groupBy("load_date")
        .agg(
            F.expr("count_if(before IS NULL) AS keys_inserted"),
            F.expr(
                f"count_if(before IS NOT NULL AND NOT {is_unchanged}) AS keys_changed"
            ),
            F.expr(f"count_if(before IS NOT NULL AND {is_unchanged}) AS keys_same"),
        )
    )
    response_counts = run_log.groupBy(F.expr(_LOAD_DATE)).agg(
        F.expr("count(1) AS responses"),
        F.expr(f"count_if({IS_ACCEPTED}) AS accepted_responses"),
        F.expr("sum(rows_to_write) AS records"),
    )
    row_count, reports = table.row_count(base), []
    for day in sorted(
        response_counts.join(change_counts, "load_date", "left").fillna(0).collect()
    ):
        row_count += day.keys_inserted
        reports.append(
            day.asDict()
            | {"load_date": day.load_date.isoformat(), "rows_after": row_count}
        )
    return reports


def backfill_order_items_by_day(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Backfill order items day by day and return the daily load reports."""
    dataset = Dataset(spark, data_dir)
    table = dataset.table(ORDER_ITEMS, output)
    load_by_day(table, dataset.responses(), first_day, last_day)
    return get_daily_reports(table)


def rollback_orders(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_RESTORE_TIME,
) -> DataFrame:
    """Load orders with one version per day, roll back to ``as_of``, and return the restored table."""
    dataset = Dataset(spark, data_dir)
    table = dataset.table(ORDERS, output)
    load_by_day(table, dataset.responses())
    for version in list_versions(table):
        logger.info("orders: %s", version)
    restore_as_of(table, as_of)
    return table.read()
