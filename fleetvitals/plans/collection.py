"""Jobs that maintain the history table in ``output_dir/history``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetvitals.analytics.summaries import audit_retention
from fleetvitals.functions.time import TimestampLike, timestamp_literal
from fleetvitals.operators import collection
from fleetvitals.operators.log_index import Increment
from fleetvitals.operators.screening import InputPolicy, OnMalformed
from fleetvitals.plans.defaults import COLLECTION_TIMES, NOW, WINDOW_END, WINDOW_START
from fleetvitals.sources.tables import read_events, read_history
from fleetvitals.storage.history import (
    DEFAULT_RETENTION_DAYS,
    HistoryTable,
    retention_cutoff,
)
from fleetvitals.storage.versioned import VersionedTable
from fleetvitals.storage.workspace import output_folder


def ensure_history_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the history table, creating it from the stored snapshots if it does not exist."""
    folder = output_folder(spark, output_dir, "ensure_history_table")
    return _get_or_create_history(spark, data_dir, folder).read()


def collect_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: TimestampLike = NOW,
    retention_days: int | None = DEFAULT_RETENTION_DAYS,
    on_malformed: OnMalformed = "skip",
) -> DataFrame:
    """Load snapshots past each server's high-water mark, purge expired rows and return history."""
    folder = output_folder(spark, output_dir, "collect_incremental")
    history = _get_or_create_history(spark, data_dir, folder)
    collection.collect_incremental(
        read_events(spark, data_dir),
        history,
        retention_days=retention_days,
        now=now,
        policy=InputPolicy.quarantining_in(folder, on_malformed),
    )
    return history.read()


def collect_with_restarts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    times: Sequence[TimestampLike] = COLLECTION_TIMES,
) -> DataFrame:
    """Rebuild the history, without XML, by simulating incremental collection runs at ``times``.

    Each run reads the rows exported up to its run time, and runs share only persisted state.
    To exercise failure recovery, the first run is interrupted after staging and then restarted.
    """
    folder = output_folder(spark, output_dir, "collect_with_restarts")
    path = f"{folder}/history"
    policy = InputPolicy.quarantining_in(folder)
    events = read_events(spark, data_dir)
    run_inputs = [
        events.filter(events.exported_at <= timestamp_literal(time)) for time in times
    ]

    history = HistoryTable(spark, path)
    history.stage(
        Increment.read(run_inputs[0], history.read(), include_xml=False).new_snapshots()
    )
    for run_input in run_inputs:
        collection.collect_incremental(
            run_input,
            HistoryTable(spark, path),
            include_xml=False,
            retention_days=None,
            policy=policy,
        )
    return HistoryTable(spark, path).read()


def backfill_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date_from: TimestampLike | None = WINDOW_START,
    date_to: TimestampLike | None = WINDOW_END,
    on_malformed: OnMalformed = "skip",
) -> DataFrame:
    """Backfill missing snapshots within a time window and return the inserted rows."""
    folder = output_folder(spark, output_dir, "backfill_history")
    return collection.backfill_history(
        read_events(spark, data_dir),
        _get_or_create_history(spark, data_dir, folder),
        date_from,
        date_to,
        policy=InputPolicy.quarantining_in(folder, on_malformed),
    )


def append_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append all missing snapshots from the event log and return the full history."""
    folder = output_folder(spark, output_dir, "append_history")
    backfill_history(spark, data_dir, folder, date_from=None, date_to=None)
    return HistoryTable(spark, f"{folder}/history").read()


def apply_retention(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: TimestampLike = NOW,
    retention_days: int | None = DEFAULT_RETENTION_DAYS,
) -> DataFrame:
    """Purge expired snapshots and return before and after row counts per server and day."""
    folder = output_folder(spark, output_dir, "apply_retention")
    history = _get_or_create_history(spark, data_dir, folder)
    history.purge(retention_cutoff(retention_days, now))
    return audit_retention(read_history(spark, data_dir), history.read())


def resume_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each server's collection resume point and its pending and missed snapshot counts."""
    events = read_events(spark, data_dir)
    history = read_history(spark, data_dir)
    return collection.collection_backlog(events, history)


def upsert_latest_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert into ``output_dir/status`` (one row per server) and return the updated table."""
    folder = output_folder(spark, output_dir, "upsert_latest_status")
    status = VersionedTable(spark, f"{folder}/status", collection.STATUS_SCHEMA)
    collection.initialize_status(status, read_history(spark, data_dir))
    collection.upsert_latest_status(read_events(spark, data_dir), status)
    return status.read()


def _get_or_create_history(
    spark: SparkSession, data_dir: str, folder: str
) -> HistoryTable:
    """Return the job's history table, seeding it from the input ``snapshot_history`` if new."""
    return HistoryTable(spark, f"{folder}/history").initialize(
        read_history(spark, data_dir)
    )
