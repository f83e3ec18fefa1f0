"""Streaming jobs, run by replaying the stored log with a mid-stream restart."""

from pyspark.sql import DataFrame, SparkSession

from fleetvitals.functions.time import TimestampLike
from fleetvitals.plans.defaults import NOW
from fleetvitals.sources.tables import read_table
from fleetvitals.storage.workspace import output_folder
from fleetvitals.streaming.alerts import CpuAlertStream
from fleetvitals.streaming.errors import ErrorRateStream, WaitsBeforeErrorsStream
from fleetvitals.streaming.history import HistoryStream
from fleetvitals.streaming.job import StreamJob
from fleetvitals.streaming.replay import replay_events
from fleetvitals.streaming.routing import FeedStream, describe_feeds
from fleetvitals.streaming.snapshots import SnapshotStream, WaitDeltaStream


def stream_to_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: TimestampLike = NOW,
) -> DataFrame:
    """Build the history table by streaming ingestion, excluding late-arriving rows."""
    job = HistoryStream(
        spark, output_folder(spark, output_dir, "stream_to_history"), now=now
    )
    return _replay(data_dir, job)


def stream_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit the counters of each complete snapshot exactly once."""
    job = SnapshotStream(spark, output_folder(spark, output_dir, "stream_snapshots"))
    return _replay(data_dir, job)


def stream_wait_deltas(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute wait time deltas, carrying state across micro-batches."""
    job = WaitDeltaStream(spark, output_folder(spark, output_dir, "stream_wait_deltas"))
    return _replay(data_dir, job)


def stream_event_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route each event to its feed exactly once and return event counts per feed."""
    job = FeedStream(spark, output_folder(spark, output_dir, "stream_event_feeds"))
    return describe_feeds(_replay(data_dir, job))


def stream_error_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate each server's errors over ten-minute sliding windows."""
    job = ErrorRateStream(spark, output_folder(spark, output_dir, "stream_error_rates"))
    return _replay(data_dir, job)


def stream_cpu_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return both open and closed high-CPU alerts."""
    job = CpuAlertStream(spark, output_folder(spark, output_dir, "stream_cpu_alerts"))
    return _replay(data_dir, job)


def stream_waits_before_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each error to the long waits that occurred shortly before it in the same session."""
    folder = output_folder(spark, output_dir, "stream_waits_before_errors")
    return _replay(data_dir, WaitsBeforeErrorsStream(spark, folder))


def _replay(data_dir: str, job: StreamJob) -> DataFrame:
    return replay_events(read_table(job.spark, data_dir, "raw_events"), job)
