"""The command line: ``python -m quayside <command>``. Each command is one task for a scheduler to call."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from quayside.endpoints import ENDPOINTS_BY_NAME, ENDPOINTS, TOPIC_ENDPOINTS, Endpoint
from quayside.jobs import JOB_GROUPS, JOBS
from quayside.operators.frames import create_small_dataframe, union_all
from quayside.plans.daily import (
    VERSION_SCHEMA,
    get_daily_reports,
    list_versions,
    load_by_day,
    restore_as_of,
)
from quayside.plans.export import (
    EXPORT_SETTINGS,
    get_configured_database,
    export_tables,
)
from quayside.plans.load import LOAD_CLOCKS
from quayside.plans.store import describe_columns, load_tables
from quayside.sinks.staging import StagingTable
from quayside.sinks.topics import to_kafka_records, send_to_kafka
from quayside.sinks.versions import HISTORY_LENGTH
from quayside.sources.dataset import Dataset
from quayside.sources.landing import RESPONSE_SCHEMA, read_payload_files, read_responses
from quayside.sources.topics import MESSAGE_SCHEMA, stream_kafka
from quayside.streaming.runtime import read_folder_stream
from quayside.streaming.upserts import start_response_load, start_topic_upserts

# The options that some ready-made jobs take, each with the function that reads it.
JOB_OPTIONS = {
    "output": str,
    "group": str,
    "as_of": datetime.fromisoformat,
    "first_day": date.fromisoformat,
    "last_day": date.fromisoformat,
    "train_before": date.fromisoformat,
}

Arguments = argparse.Namespace


def _get_staging_table(
    spark: SparkSession, arguments: Arguments, name: str
) -> StagingTable:
    initial = getattr(arguments, "initial", None)
    rows = Dataset(spark, initial).staged(ENDPOINTS_BY_NAME[name]) if initial else None
    return StagingTable.in_store(spark, ENDPOINTS_BY_NAME[name], arguments.store, rows)


def _get_staging_tables(
    spark: SparkSession, arguments: Arguments
) -> list[StagingTable]:
    return [_get_staging_table(spark, arguments, name) for name in arguments.endpoints]


def run(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Run a ready-made job on a dataset folder."""
    job = JOBS[arguments.job]
    options = {
        name: getattr(arguments, name)
        for name in JOB_OPTIONS
        if getattr(arguments, name) is not None
    }
    unknown = options.keys() - inspect.signature(job).parameters.keys()
    if unknown:
        raise SystemExit(f"{arguments.job} takes no {', '.join(sorted(unknown))}")
    result = job(spark, arguments.data, **options)
    if arguments.save:
        result.write.parquet(arguments.save)
        return spark.read.schema(result.schema).parquet(arguments.save)
    return result


def create_tables(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Create the staging tables that a store lacks, and add missing audit columns to the others."""
    tables = _get_staging_tables(spark, arguments)
    for table in tables:
        table.create()
        table.add_audit_columns()
    return union_all(map(describe_columns, tables))


def load(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Load the responses that have landed since the last run."""
    tables = _get_staging_tables(spark, arguments)
    if arguments.responses:
        responses = read_responses(spark, arguments.responses)
    else:
        folders = (
            (f"{arguments.payloads}/{table.endpoint.name}", table.endpoint)
            for table in tables
        )
        responses = union_all(read_payload_files(spark, *folder) for folder in folders)
    policy = {
        name: getattr(arguments, name)
        for name in ("retries", "retry_delay", "clock", "strict")
    }
    return load_tables(tables, responses, f"{arguments.store}/run_summary", **policy)


def backfill(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Load a backlog of responses as one restorable version per day."""
    table = _get_staging_table(spark, arguments, arguments.endpoint)
    load_by_day(
        table,
        read_responses(spark, arguments.responses),
        arguments.first_day,
        arguments.last_day,
    )
    return get_daily_reports(table)


def versions(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """List a table's latest versions with their row counts."""
    table = _get_staging_table(spark, arguments, arguments.endpoint)
    return create_small_dataframe(
        spark, list_versions(table, arguments.latest), VERSION_SCHEMA
    )


def restore(spark: SparkSession, arguments: Arguments) -> None:
    """Put an earlier version of a table in force again."""
    table = _get_staging_table(spark, arguments, arguments.endpoint)
    if arguments.as_of:
        restore_as_of(table, arguments.as_of)
    else:
        table.folder.restore(table.folder.version(arguments.version))


def compact(spark: SparkSession, arguments: Arguments) -> None:
    """Merge pending changes into the tables' base files, which speeds up readers."""
    for table in _get_staging_tables(spark, arguments):
        table.compact(arguments.buckets)


def unused_folders(spark: SparkSession, arguments: Arguments) -> None:
    """Print the data folders that the latest versions do not need. Ask only while no job is writing."""
    for table in _get_staging_tables(spark, arguments):
        for folder in table.folder.unused_folders(arguments.keep_versions):
            print(folder)


def stream_responses(spark: SparkSession, arguments: Arguments) -> None:
    """Load one endpoint's responses as they land."""
    table = _get_staging_table(spark, arguments, arguments.endpoint)
    responses = read_folder_stream(spark, arguments.responses, RESPONSE_SCHEMA)
    start_response_load(
        responses, table, arguments.checkpoint, arguments.every
    ).awaitTermination()


def stream_topics(spark: SparkSession, arguments: Arguments) -> None:
    """Keep staging tables current from their topics."""
    if arguments.kafka:
        messages = stream_kafka(spark, arguments.kafka, arguments.endpoints)
    else:
        messages = read_folder_stream(spark, arguments.messages, MESSAGE_SCHEMA)
    start_topic_upserts(
        messages,
        _get_staging_tables(spark, arguments),
        arguments.checkpoint,
        arguments.every,
    ).awaitTermination()


def publish(spark: SparkSession, arguments: Arguments) -> None:
    """Send all rows of staging tables to their Kafka topics as JSON."""
    for table in _get_staging_tables(spark, arguments):
        send_to_kafka(to_kafka_records(table.read(), table.endpoint), arguments.kafka)


def export(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Upsert staging tables into the database named by spark.quayside.export.url."""
    database = get_configured_database(spark)
    if database is None:
        raise SystemExit(f"{EXPORT_SETTINGS}.url is not set")
    return export_tables(
        spark,
        {
            table.endpoint: table.read()
            for table in _get_staging_tables(spark, arguments)
        },
        database,
    )


def _format_job_list() -> str:
    lines = []
    for title, jobs in JOB_GROUPS.items():
        lines += [
            "",
            f"{title}:",
            *(
                f"  {job.__name__}\n      {inspect.getdoc(job).splitlines()[0]}"
                for job in jobs
            ),
        ]
    return "\n".join(lines)


def build_parser() -> argparse.ArgumentParser:
    """The parser for all commands. The chosen one ends up in ``action``."""
    parser = argparse.ArgumentParser(
        prog="quayside", description="Staging loads for landed responses and topics."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action: Callable, **options: object) -> argparse.ArgumentParser:
        name = action.__name__.replace("_", "-")
        added = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__, **options
        )
        added.set_defaults(action=action)
        return added

    def store_command(
        action: Callable, among: Sequence[Endpoint] | None, creates: bool
    ) -> argparse.ArgumentParser:
        """A command on several of the endpoints ``among``, or without these on exactly one endpoint."""
        added = command(action)
        added.add_argument(
            "--store", required=True, help="folder with one staging table per endpoint"
        )
        if among:
            names = [endpoint.name for endpoint in among]
            added.add_argument(
                "--endpoints",
                nargs="+",
                choices=names,
                default=names,
                help="default: all",
            )
        else:
            added.add_argument("--endpoint", required=True, choices=ENDPOINTS_BY_NAME)
        if creates:
            added.add_argument(
                "--initial",
                help="dataset folder whose stg_ tables fill the tables that are absent",
            )
        return added

    added = command(
        run,
        epilog=_format_job_list(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    added.add_argument("job", choices=JOBS, metavar="job")
    added.add_argument("--data", required=True, help="dataset folder")
    added.add_argument("--save", help="new folder for the returned rows")
    for name, read in JOB_OPTIONS.items():
        added.add_argument(f"--{name.replace('_', '-')}", type=read)

    store_command(create_tables, ENDPOINTS, creates=True)

    added = store_command(load, ENDPOINTS, creates=True)
    source = added.add_mutually_exclusive_group(required=True)
    source.add_argument("--responses", help="Parquet table of landed responses")
    source.add_argument(
        "--payloads", help="folder with one subfolder of JSON bodies per endpoint"
    )
    added.add_argument("--retries", type=int, default=1)
    added.add_argument(
        "--retry-delay", type=float, default=300, help="seconds; default: 300"
    )
    added.add_argument(
        "--clock",
        choices=LOAD_CLOCKS,
        default="fetched",
        help="source of the load time",
    )
    added.add_argument(
        "--strict",
        action="store_true",
        help="fail a load if any of its responses is refused",
    )

    added = store_command(backfill, None, creates=True)
    added.add_argument(
        "--responses", required=True, help="Parquet table of landed responses"
    )
    added.add_argument("--first-day", type=date.fromisoformat)
    added.add_argument("--last-day", type=date.fromisoformat)

    store_command(versions, None, creates=False).add_argument(
        "--latest", type=int, default=HISTORY_LENGTH
    )
    target = store_command(restore, None, creates=False).add_mutually_exclusive_group(
        required=True
    )
    target.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="keep the load days that were over by then",
    )
    target.add_argument("--version", type=int)
    added = store_command(compact, ENDPOINTS, creates=False)
    added.add_argument(
        "--buckets", type=int, help="bucket the tables by key from now on; 0 to stop"
    )
    store_command(unused_folders, ENDPOINTS, creates=False).add_argument(
        "--keep-versions", type=int, default=30
    )

    on_responses = store_command(stream_responses, None, creates=True)
    on_responses.add_argument(
        "--responses",
        required=True,
        help="folder in which Parquet files of responses land",
    )
    on_topics = store_command(stream_topics, TOPIC_ENDPOINTS, creates=True)
    source = on_topics.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--messages", help="folder in which Parquet files of messages land"
    )
    source.add_argument("--kafka", help="bootstrap servers")
    for added in (on_responses, on_topics):
        added.add_argument(
            "--checkpoint", required=True, help="folder for the stream's progress"
        )
        added.add_argument(
            "--every", help="keep running at this interval, such as '1 minute'"
        )

    store_command(publish, TOPIC_ENDPOINTS, creates=False).add_argument(
        "--kafka", required=True, help="servers"
    )
    store_command(export, ENDPOINTS, creates=False)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Runs one command and shows the start of its result, if it has one."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quayside").setLevel(logging.INFO)
    result = arguments.action(
        SparkSession.builder.appName("quayside").getOrCreate(), arguments
    )
    if result is not None:
        result.show(100, truncate=80)
