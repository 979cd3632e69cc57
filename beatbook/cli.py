"""Command-line interface. Exits with a non-zero status on any failure."""

import inspect
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from beatbook.functions.times import MONTH_FIRST, TIME_FORMATS
from beatbook.jobs import cleaning, rep_reports, sync
from beatbook.jobs.ingest import (
    INPUT_FORMATS,
    ingest_sources,
    load_entries,
    read_quarantine,
)
from beatbook.jobs.report_pack import export_report_pack
from beatbook.jobs.run_all import list_files, run_all_reports
from beatbook.plans.catalog import QUERIES
from beatbook.schema import RAW_ENTRY_SCHEMA, UPDATE_SCHEMA
from beatbook.session import build_session
from beatbook.sources.csv_exports import stream_export_lines
from beatbook.sources.report_files import FORMAT_OPTIONS
from beatbook.sources.storage import publish_table
from beatbook.sources.tables import read_parquet, stream_parquet
from beatbook.streaming.daily_summary import DailySummaryJob
from beatbook.streaming.entries import ExportLoader, UpdateApplier
from beatbook.streaming.leaderboards import LeaderboardJob
from beatbook.streaming.upload_lag import UploadLagJob
from beatbook.streaming.work_sessions import WorkSessionJob

_stream_entries = partial(stream_parquet, columns=RAW_ENTRY_SCHEMA)
_stream_updates = partial(stream_parquet, columns=UPDATE_SCHEMA)

STREAMS = {
    "load-entries": (ExportLoader, stream_export_lines),
    "daily-summary": (DailySummaryJob, _stream_entries),
    "work-sessions": (WorkSessionJob, _stream_entries),
    "apply-updates": (UpdateApplier, _stream_updates),
    "leaderboards": (LeaderboardJob, _stream_updates),
    "upload-lag": (UploadLagJob, _stream_updates),
}

ARGUMENTS = {
    "exports": {"help": "a headed CSV file, or a folder of them"},
    "source": {
        "help": "the entries: a path, or a table name with --input-format table"
    },
    "updates": {"help": "Parquet files of entry updates"},
    "watch": {"help": "the folder in which input files appear"},
    "out": {"help": "the folder to publish to"},
    "folder": {"help": "the folder that holds the stored tables"},
    "data_dir": {"help": "the folder of input tables"},
    "job": {"choices": STREAMS},
    "name": {"choices": QUERIES, "metavar": "name", "help": "see the queries command"},
    "--top": {"type": int, "default": 10, "help": "places in each list (default 10)"},
    "--top-reps": {
        "type": int,
        "default": 3,
        "help": "reps who get their own report (default 3)",
    },
    "--requests": {
        "help": "Parquet files whose sales_rep_id column names the reps, instead of the top ones"
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on any fault instead of quarantining it",
    },
    "--input-format": {"choices": INPUT_FORMATS, "default": "parquet"},
    "--time-format": {
        "choices": TIME_FORMATS,
        "default": MONTH_FIRST,
        "help": "how the input writes its times",
    },
    "--also": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("EXPORTS", "TIME_FORMAT"),
        "help": "further exports for the same table, with a time format of their own",
    },
    "--format": {
        "choices": FORMAT_OPTIONS,
        "default": "csv",
        "help": "format of the rep reports (default csv)",
    },
    "--batch": {
        "required": True,
        "help": "a name for these updates; a name is applied only once",
    },
    "--every": {
        "help": "keep watching, at an interval such as '5 minutes'; by default stop when caught up"
    },
    "--as-of": {
        "type": date.fromisoformat,
        "help": "the date to score or predict from, where that applies",
    },
    "--out": {
        "help": "publish the result as Parquet in this folder instead of showing its first rows"
    },
}


def _read_entries(spark: SparkSession, args: Namespace) -> DataFrame:
    return load_entries(spark, args.source, args.input_format, args.time_format)


def _run(spark: SparkSession, args: Namespace) -> None:
    """Ingest CSV exports into a typed table, then write the report pack and the top reps' reports."""
    run_all_reports(
        spark,
        args.exports,
        args.out,
        args.top,
        args.top_reps,
        args.strict,
        args.format,
        args.time_format,
    )
    _print_file_sizes(spark, args.out)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Load CSV exports into a typed table and quarantine invalid records."""
    entries = ingest_sources(
        spark, {args.exports: args.time_format} | dict(args.also), args.out, args.strict
    )
    print(
        f"{entries.count()} entries loaded, {read_quarantine(spark, args.out).count()} records quarantined"
    )


def _report_pack(spark: SparkSession, args: Namespace) -> None:
    """Write the nine top-N reports as CSV files."""
    export_report_pack(_read_entries(spark, args), args.out, args.top)
    _print_file_sizes(spark, args.out)


def _rep_reports(spark: SparkSession, args: Namespace) -> None:
    """Write a ledger and a daily summary for each of the top or the requested reps."""
    entries = _read_entries(spark, args)
    if args.requests:
        requests = read_parquet(spark, args.requests, {"sales_rep_id": "bigint"})
        rep_reports.export_requested_rep_reports(
            entries, requests, args.out, args.format
        )
    else:
        entry_count, rep_count, customer_count = rep_reports.export_rep_reports(
            entries, args.out, args.top_reps, args.format
        )
        print(
            f"{entry_count} valued entries, {rep_count} reps, {customer_count} customers"
        )
    _print_file_sizes(spark, args.out)


def _ledger(spark: SparkSession, args: Namespace) -> None:
    """Write every rep's ledger as sorted CSV files."""
    rep_reports.export_full_ledger(_read_entries(spark, args), args.out)
    _print_file_sizes(spark, args.out)


def _clean(spark: SparkSession, args: Namespace) -> None:
    """Apply updates, exclude duplicates and price outliers, and standardize names and customer ids."""
    cleaning.build_clean_entries(
        _read_entries(spark, args),
        read_parquet(spark, args.updates, UPDATE_SCHEMA),
        args.out,
    )
    cleaning.read_entries_with_status(spark, args.out).groupBy(
        "status"
    ).count().orderBy("status").show()


def _init_store(spark: SparkSession, args: Namespace) -> None:
    """Initialize the entry and daily summary tables for incremental updates."""
    sync.initialize(_read_entries(spark, args), args.folder)


def _sync(spark: SparkSession, args: Namespace) -> None:
    """Apply a batch of updates to the stored entries and their daily summary."""
    sync.sync(read_parquet(spark, args.updates, UPDATE_SCHEMA), args.folder, args.batch)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a streaming job."""
    job_class, read_stream = STREAMS[args.job]
    if job_class is ExportLoader:
        read_stream = partial(read_stream, time_format=args.time_format)
    elif args.time_format != MONTH_FIRST:
        raise ValueError(
            f"{args.job} reads the devices' own times and takes no --time-format"
        )
    job = job_class(spark, args.folder)
    job.start(read_stream(spark, args.watch), args.every).awaitTermination()
    job.read().show()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run one of the predefined queries."""
    query = QUERIES[args.name]
    if args.as_of:
        if "as_of" not in inspect.signature(query).parameters:
            raise ValueError(f"{args.name} takes no --as-of")
        query = partial(query, as_of=args.as_of)
    result = query(spark, args.data_dir)
    if args.out:
        publish_table(result, args.out, args.name)
    else:
        result.show()


def _print_file_sizes(spark: SparkSession, out: str) -> None:
    for path, size in list_files(spark, out).orderBy("path").toLocalIterator():
        print(f"{size:>14,}  {path}")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="beatbook", description="Field-sales reports and analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("queries", help="List the ready-made queries.")

    def add_command(
        name: str, action: Callable[[SparkSession, Namespace], None], *arguments: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])

    input_options = ("--input-format", "--time-format")
    add_command("query", _query, "name", "data_dir", "--as-of", "--out")
    add_command(
        "run",
        _run,
        "exports",
        "out",
        "--top",
        "--top-reps",
        "--strict",
        "--format",
        "--time-format",
    )
    add_command(
        "ingest", _ingest, "exports", "out", "--strict", "--time-format", "--also"
    )
    add_command("report-pack", _report_pack, "source", "out", *input_options, "--top")
    add_command(
        "rep-reports",
        _rep_reports,
        "source",
        "out",
        *input_options,
        "--top-reps",
        "--requests",
        "--format",
    )
    add_command("ledger", _ledger, "source", "out", *input_options)
    add_command("clean", _clean, "source", "updates", "out", *input_options)
    add_command("init-store", _init_store, "source", "folder", *input_options)
    add_command("sync", _sync, "updates", "folder", "--batch")
    add_command("stream", _stream, "job", "watch", "folder", "--every", "--time-format")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in QUERIES.items():
            print(f"{name:<34}{query.__doc__}")
        return 0
    try:
        args.action(SparkSession.getActiveSession() or build_session(), args)
    except (AnalysisException, ValueError) as error:
        print(f"beatbook: {error}", file=sys.stderr)
        return 1
    return 0
