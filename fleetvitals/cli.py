"""Command-line interface. See ``python -m fleetvitals --help``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from fleetvitals.check import REPORT_VIEW, VIEWS, health_check
from fleetvitals.functions.time import as_utc
from fleetvitals.operators.feeds import HEALTH_SESSION
from fleetvitals.operators.ingestion import event_log_table, merge_exports
from fleetvitals.operators.screening import InputPolicy
from fleetvitals.plans import all_jobs
from fleetvitals.session import build_session
from fleetvitals.sources.catalogue import Catalogue
from fleetvitals.sources.exports import scan_server_exports
from fleetvitals.sources.tables import read_events, table_path
from fleetvitals.storage.history import DEFAULT_RETENTION_DAYS, HistoryTable
from fleetvitals.streaming.alerts import CpuAlertStream
from fleetvitals.streaming.errors import ErrorRateStream, WaitsBeforeErrorsStream
from fleetvitals.streaming.history import HistoryStream
from fleetvitals.streaming.routing import FeedStream
from fleetvitals.streaming.snapshots import SnapshotStream, WaitDeltaStream
from fleetvitals.streaming.source import DEFAULT_LATENESS

STREAMS = {
    "history": HistoryStream,
    "snapshots": SnapshotStream,
    "wait_deltas": WaitDeltaStream,
    "event_feeds": FeedStream,
    "error_rates": ErrorRateStream,
    "cpu_alerts": CpuAlertStream,
    "waits_before_errors": WaitsBeforeErrorsStream,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. If it fails on invalid input, print the error and exit with status 1."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("fleetvitals").setLevel(logging.INFO)
    try:
        args.command(args)
    except (AnalysisException, FileExistsError, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _list_jobs(args: argparse.Namespace) -> None:
    for name, job in sorted(all_jobs().items()):
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
        if options := _get_option_names(job):
            print(f"{'':30}options: {', '.join(options)}")


def _load_exports(args: argparse.Namespace) -> None:
    spark = _build_session_from_args(args)
    records = scan_server_exports(
        spark, args.paths, args.format, args.server, args.session
    )
    event_log = event_log_table(spark, table_path(args.data, "raw_events"))
    new_events = merge_exports(
        records, event_log, quarantine=table_path(args.data, "rejected_records")
    )
    print(f"added {new_events.count()} events to {event_log.path}")


def _run_job(args: argparse.Namespace) -> None:
    job = all_jobs().get(args.job)
    if job is None:
        raise ValueError(f"there is no job called {args.job}; 'list' shows them all")
    options = _validate_options(args.job, _get_option_names(job), args)
    _save_or_show(job(_build_session_from_args(args), args.data, **options), args)


def _run_check(args: argparse.Namespace) -> None:
    spark = _build_session_from_args(args)
    result = health_check(
        read_events(spark, args.data),
        Catalogue.find(spark, args.data),
        health_files=args.files,
        availability_files=args.availability_files,
        date_from=args.date_from,
        date_to=args.date_to,
        include_xml=not args.no_xml,
        history=(
            HistoryTable(spark, args.history) if args.history else args.history_table
        ),
        retention_days=args.retention_days,
        now=args.now,
        policy=InputPolicy(args.quarantine, "fail" if args.strict else "skip"),
    )
    _save_or_show(result.table(args.table), args)


def _run_stream(args: argparse.Namespace) -> None:
    stream_cls = STREAMS[args.stream]
    allowed_options = [
        name for name in _get_option_names(stream_cls) if name != "lateness"
    ]
    options = _validate_options(args.stream, allowed_options, args)
    job = stream_cls(
        _build_session_from_args(args), args.folder, args.lateness, **options
    )
    if args.every:
        job.follow(args.inbox, args.every)
    else:
        job.catch_up(args.inbox)


def _build_session_from_args(args: argparse.Namespace) -> SparkSession:
    spark_conf = (
        {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    )
    return build_session(args.master, spark_conf)


def _save_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(args.show)


def _get_option_names(job: Callable) -> list[str]:
    """Return a job's parameter names, excluding the leading session and directory parameters."""
    return list(inspect.signature(job).parameters)[2:]


def _validate_options(
    job_name: str, allowed_options: Sequence[str], args: argparse.Namespace
) -> dict[str, object]:
    options = dict(args.set)
    if unknown := options.keys() - allowed_options:
        raise ValueError(f"{job_name} has no option {', '.join(sorted(unknown))}")
    return options


def _parse_minutes(text: str) -> timedelta:
    if not text.isdecimal():
        raise argparse.ArgumentTypeError(
            f"expected a whole number of minutes, not {text!r}"
        )
    return timedelta(minutes=int(text))


def _parse_option(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    cluster = argparse.ArgumentParser(add_help=False)
    cluster.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    cluster.add_argument("--checkpoint-dir", help="shared folder for working data")
    batch = argparse.ArgumentParser(add_help=False, parents=[cluster])
    batch.add_argument("--data", required=True, help="folder with the input tables")
    batch.add_argument("--save", help="write the result as Parquet to this new folder")
    batch.add_argument(
        "--show", type=int, default=20, help="rows to print without --save"
    )
    options = argparse.ArgumentParser(add_help=False)
    options.add_argument(
        "--set", type=_parse_option, action="append", default=[], metavar="NAME=VALUE"
    )

    parser = argparse.ArgumentParser(prog="fleetvitals")
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="list the ready-made jobs").set_defaults(
        command=_list_jobs
    )

    load = commands.add_parser(
        "load", parents=[cluster], help="add export files to the event log"
    )
    load.set_defaults(command=_load_exports)
    load.add_argument("paths", nargs="+", help="export files, folders or globs")
    load.add_argument("--format", required=True, help="jsonl, csv, xml or parquet")
    load.add_argument(
        "--server", required=True, help="the server that the files come from"
    )
    load.add_argument("--session", default=HEALTH_SESSION, help="their trace session")
    load.add_argument("--data", required=True, help="folder with the input tables")

    run = commands.add_parser(
        "run", parents=[batch, options], help="run a ready-made job"
    )
    run.set_defaults(command=_run_job)
    run.add_argument("job")

    check = commands.add_parser(
        "check", parents=[batch], help="report on chosen log files"
    )
    check.set_defaults(command=_run_check)
    check.add_argument("--files", help="Current (the default), *, a number or a path")
    check.add_argument(
        "--availability-files", help="the same, for the availability session"
    )
    check.add_argument(
        "--table",
        choices=VIEWS,
        default=REPORT_VIEW,
        metavar="NAME",
        help="what to show or save: %(choices)s",
    )
    check.add_argument(
        "--from", dest="date_from", type=as_utc, help="start of the window, in UTC"
    )
    check.add_argument(
        "--to", dest="date_to", type=as_utc, help="end of the window, in UTC"
    )
    check.add_argument(
        "--no-xml", action="store_true", help="leave out the six XML columns"
    )
    history_group = check.add_mutually_exclusive_group()
    history_group.add_argument(
        "--history", help="store the report in the history table at this path"
    )
    history_group.add_argument(
        "--history-table", help="or in the one with this name in Spark's catalog"
    )
    check.add_argument("--retention-days", type=int, default=DEFAULT_RETENTION_DAYS)
    check.add_argument(
        "--now", type=as_utc, help="the time that retention counts back from"
    )
    check.add_argument(
        "--quarantine", help="keep malformed events in the table at this path"
    )
    check.add_argument(
        "--strict", action="store_true", help="fail on a malformed event"
    )

    stream = commands.add_parser(
        "stream", parents=[cluster, options], help="follow the live feed"
    )
    stream.set_defaults(command=_run_stream)
    stream.add_argument("stream", choices=STREAMS)
    stream.add_argument("--inbox", required=True, help="folder where log files land")
    stream.add_argument(
        "--folder", required=True, help="folder for results and checkpoints"
    )
    stream.add_argument(
        "--every", help="keep running, with a batch this often, such as '1 minute'"
    )
    stream.add_argument(
        "--lateness",
        type=_parse_minutes,
        default=DEFAULT_LATENESS,
        help="minutes after which a row is late and results are final (default: 60)",
    )
    return parser
