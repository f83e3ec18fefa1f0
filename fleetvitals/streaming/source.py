"""Streaming source for the live event feed: Parquet log files that arrive in export order.

A row is *late* if its export time exceeds its event time by more than the allowed lateness.
Watermarks are based on ``exported_at``: with the default lateness, once rows exported at 12:00 have
arrived, no row from before 11:00 can still be on time. A watermark on event time would be unsafe,
because one server with a fast clock would advance it and drop the events of every other server.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from fleetvitals import schemas
from fleetvitals.functions.time import MINUTE, TimestampLike, timestamp_literal
from fleetvitals.operators.feeds import Feed, feed_predicate, select_feeds
from fleetvitals.operators.parsing import stop_pushdown

DEFAULT_LATENESS = timedelta(minutes=60)

# In Parquet bytes. The uncompressed XML is tens of times larger, and each batch is held in state.
BATCH_BYTES_PER_CORE = 16 * 1024 * 1024

_HEARTBEAT_NAME = "fleetvitals_heartbeat"


def read_event_stream(spark: SparkSession, inbox: str) -> DataFrame:
    """Read log rows from ``inbox`` and its subdirectories as a stream.

    A backlog is processed oldest file first, in micro-batches sized by ``BATCH_BYTES_PER_CORE``.
    Files are never skipped because of their age.
    """
    reader = spark.readStream.schema(schemas.to_ddl(schemas.RAW_EVENTS_SCHEMA))
    max_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = reader.options(
        recursiveFileLookup=True, maxBytesPerTrigger=max_bytes, maxFileAge="36500d"
    )
    return reader.parquet(inbox)


def send_heartbeat(
    spark: SparkSession, folder: str, exported_at: TimestampLike
) -> None:
    """Write a heartbeat row signaling that all rows exported before ``exported_at`` have arrived.

    Results are emitted only after later rows advance the watermark. When the feed is idle or has
    ended, a heartbeat written under the inbox flushes them. Heartbeats never appear in the output.
    """
    heartbeat = spark.range(1, numPartitions=1).select(
        lit(_HEARTBEAT_NAME).alias("object_name"),
        timestamp_literal(exported_at).alias("exported_at"),
    )
    heartbeat.write.mode("append").parquet(folder)


def is_late(lateness: timedelta) -> Column:
    """Return a predicate for rows exported more than ``lateness`` after their event time."""
    return expr(f"exported_at > event_ts + INTERVAL {lateness.total_seconds()} SECONDS")


def with_export_watermark(
    stream: DataFrame, feeds: Sequence[Feed], lateness: timedelta
) -> DataFrame:
    """Filter the stream to ``feeds`` and heartbeats, and set a watermark on ``exported_at``.

    The watermark delay is ``lateness`` plus one minute for rounding. Predicate pushdown is blocked
    so downstream filters cannot remove heartbeats before they advance the watermark.
    """
    delay = f"{int(lateness.total_seconds()) + MINUTE} seconds"
    events = stream.filter(
        f"{feed_predicate(feeds)} OR object_name = '{_HEARTBEAT_NAME}'"
    )
    other_cols = [name for name in events.columns if name != "exported_at"]
    return stop_pushdown(events.withWatermark("exported_at", delay), *other_cols)


def filter_on_time_events(
    stream: DataFrame, feeds: Sequence[Feed], lateness: timedelta
) -> DataFrame:
    """Return the timestamped, on-time rows of ``feeds``, watermarked on export time."""
    return select_feeds(with_export_watermark(stream, feeds, lateness), feeds).filter(
        ~is_late(lateness)
    )


def with_event_time_column(events: DataFrame, time: str) -> DataFrame:
    """Make ``time`` the event-time column that stateful operators compare with the export watermark.

    Spark identifies the event-time column by its metadata, so that is copied from ``exported_at``.
    """
    return events.withMetadata(time, events.schema["exported_at"].metadata).drop(
        "exported_at"
    )
