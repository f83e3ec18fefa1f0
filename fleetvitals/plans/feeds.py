"""Jobs that extract event feeds and event timestamps from the log.

Each feed covers the full log unless filtered by ``date_from``, ``date_to`` or a ``files``
selector.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetvitals.functions import time
from fleetvitals.operators import feeds
from fleetvitals.operators.excerpt import Excerpt, excerpt_job
from fleetvitals.sources.tables import read_table

RING_BUFFER_EVENTS = (feeds.CONNECTIVITY.object_name, feeds.SECURITY_ERRORS.object_name)

_ROW_COLUMNS = ("sql_instance", "session_name", "object_name", "event_ts")


def extract_event_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's timestamp as exported and as parsed from its XML."""
    raw_events = read_table(spark, data_dir, "raw_events")
    return raw_events.select(
        *_ROW_COLUMNS, time.extract_event_timestamp().alias("xml_ts")
    )


def round_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's timestamp, both exact and rounded to the minute."""
    events = feeds.with_event_ts(read_table(spark, data_dir, "raw_events"))
    return events.select(*_ROW_COLUMNS, time.round_event_time().alias("event_time"))


def filter_events(
    spark: SparkSession,
    data_dir: str,
    session_name: str = feeds.HEALTH_SESSION,
    object_names: Sequence[str] = RING_BUFFER_EVENTS,
    date_from: time.TimestampLike | None = None,
    date_to: time.TimestampLike | None = None,
) -> DataFrame:
    """Filter events by session, name and time; defaults to connectivity and security records."""
    raw_events = read_table(spark, data_dir, "raw_events")
    return feeds.filter_events(
        raw_events, session_name, object_names, date_from, date_to
    )


@excerpt_job(feeds.HEALTH_SESSION)
def feed_component_results(log: Excerpt) -> DataFrame:
    """Return diagnostic component events."""
    return log.of_feeds(feeds.COMPONENT_RESULTS)


@excerpt_job(feeds.HEALTH_SESSION)
def feed_scheduler_monitor(log: Excerpt) -> DataFrame:
    """Return scheduler CPU samples, including a six-minute lookback before the window."""
    return log.of_feeds(feeds.SCHEDULER_MONITOR)


@excerpt_job(feeds.HEALTH_SESSION)
def feed_wait_info(log: Excerpt) -> DataFrame:
    """Return long waits inside the database engine."""
    return log.of_feeds(feeds.WAIT_INFO)


@excerpt_job(feeds.HEALTH_SESSION)
def feed_wait_info_external(log: Excerpt) -> DataFrame:
    """Return long waits on calls outside the database engine."""
    return log.of_feeds(feeds.WAIT_INFO_EXTERNAL)


@excerpt_job(feeds.HEALTH_SESSION)
def feed_memory_broker(log: Excerpt) -> DataFrame:
    """Return memory broker notifications."""
    return log.of_feeds(feeds.MEMORY_BROKER)


@excerpt_job(feeds.HEALTH_SESSION)
def feed_errors(log: Excerpt) -> DataFrame:
    """Return errors reported in the health session."""
    return log.of_feeds(feeds.ERRORS)


@excerpt_job(feeds.AVAILABILITY_SESSION)
def feed_replica_sync_state(log: Excerpt) -> DataFrame:
    """Return replica synchronization state changes."""
    return log.of_feeds(feeds.REPLICA_SYNC_STATE)


@excerpt_job(feeds.AVAILABILITY_SESSION)
def feed_availability_ddl(log: Excerpt) -> DataFrame:
    """Return availability group DDL events."""
    return log.of_feeds(feeds.AVAILABILITY_DDL)


@excerpt_job(feeds.AVAILABILITY_SESSION)
def feed_availability_errors(log: Excerpt) -> DataFrame:
    """Return errors reported in the availability session."""
    return log.of_feeds(feeds.AVAILABILITY_ERRORS)
