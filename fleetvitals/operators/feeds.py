"""The nine event feeds: log rows filtered by session and event name, with their XML unchanged."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from fleetvitals.functions.text import quote
from fleetvitals.functions.time import (
    MIN_TIMESTAMP,
    MAX_TIMESTAMP,
    TimestampLike,
    as_utc,
    timestamp_literal,
    resolve_event_ts,
)

HEALTH_SESSION = "system_health"
AVAILABILITY_SESSION = "AlwaysOn_health"


@dataclass(frozen=True)
class Feed:
    """A named event type. ``lead`` is a lookback applied to the start of the requested window."""

    name: str
    session_name: str
    object_name: str
    lead: timedelta = timedelta(0)

    @property
    def condition(self) -> str:
        """SQL predicate matching this feed's events."""
        return f"session_name = {quote(self.session_name)} AND object_name = {quote(self.object_name)}"


# Event names emitted by the servers' two trace sessions.
COMPONENT_RESULTS = Feed(
    "component_results", HEALTH_SESSION, "sp_server_diagnostics_component_result"
)
SCHEDULER_MONITOR = Feed(
    "scheduler_monitor",
    HEALTH_SESSION,
    "scheduler_monitor_system_health_ring_buffer_recorded",
    lead=timedelta(minutes=6),
)
WAIT_INFO = Feed("wait_info", HEALTH_SESSION, "wait_info")
WAIT_INFO_EXTERNAL = Feed("wait_info_external", HEALTH_SESSION, "wait_info_external")
MEMORY_BROKER = Feed(
    "memory_broker", HEALTH_SESSION, "memory_broker_ring_buffer_recorded"
)
ERRORS = Feed("errors", HEALTH_SESSION, "error_reported")
REPLICA_SYNC_STATE = Feed(
    "replica_sync_state", AVAILABILITY_SESSION, "hadr_db_partner_set_sync_state"
)
AVAILABILITY_DDL = Feed(
    "availability_ddl", AVAILABILITY_SESSION, "alwayson_ddl_executed"
)
AVAILABILITY_ERRORS = Feed(
    "availability_errors", AVAILABILITY_SESSION, "error_reported"
)

# Additional health session feeds, read only when explicitly requested.
CONNECTIVITY = Feed("connectivity", HEALTH_SESSION, "connectivity_ring_buffer_recorded")
SECURITY_ERRORS = Feed(
    "security_errors", HEALTH_SESSION, "security_error_ring_buffer_recorded"
)

WAIT_FEEDS = (WAIT_INFO, WAIT_INFO_EXTERNAL)
ERROR_FEEDS = (ERRORS, AVAILABILITY_ERRORS)
REPORT_FEEDS = (COMPONENT_RESULTS, SCHEDULER_MONITOR)
AVAILABILITY_FEEDS = (REPLICA_SYNC_STATE, AVAILABILITY_DDL, AVAILABILITY_ERRORS)
ALL_FEEDS = (*REPORT_FEEDS, *WAIT_FEEDS, MEMORY_BROKER, ERRORS, *AVAILABILITY_FEEDS)


def with_event_ts(raw_events: DataFrame, *, keep_given: bool = False) -> DataFrame:
    """Fill missing ``event_ts`` values from the XML, leaving null if it has no timestamp either.

    ``keep_given`` preserves the exported value as ``given_ts`` for use in quarantined rows.
    """
    if keep_given:
        raw_events = raw_events.withColumn("given_ts", col("event_ts"))
    return raw_events.withColumn("event_ts", resolve_event_ts())


def feed_predicate(feeds: Sequence[Feed]) -> str:
    """Return a SQL predicate matching events from any of ``feeds``."""
    return "(" + " OR ".join(feed.condition for feed in feeds) + ")"


def with_feed(raw_events: DataFrame, feeds: Sequence[Feed] = ALL_FEEDS) -> DataFrame:
    """Add a ``feed`` column with the matching feed's name, or null if none of ``feeds`` match."""
    when_clauses = " ".join(
        f"WHEN {feed.condition} THEN {quote(feed.name)}" for feed in feeds
    )
    return raw_events.selectExpr("*", f"CASE {when_clauses} END AS feed")


def select_feeds(
    raw_events: DataFrame,
    feeds: Sequence[Feed] = ALL_FEEDS,
    date_from: TimestampLike | None = None,
    date_to: TimestampLike | None = None,
    *,
    keep_untimed: bool = False,
) -> DataFrame:
    """Filter events by ``feeds`` and time window, adding ``feed`` and filling ``event_ts``.

    Both bounds are inclusive and apply to the unrounded timestamp. Rows without a timestamp are
    dropped unless ``keep_untimed`` is set, which also adds ``given_ts`` for quarantining them.
    """
    start = as_utc(date_from or MIN_TIMESTAMP)
    end = as_utc(date_to or MAX_TIMESTAMP)
    events = raw_events.filter(feed_predicate(feeds))
    if date_from or date_to:
        # The exact filter below cannot be pushed down to the scan, so prefilter on stored columns.
        scan_start = start - max(feed.lead for feed in feeds)
        stored_ts = col("event_ts")
        events = events.filter(
            stored_ts.isNull()
            | stored_ts.between(timestamp_literal(scan_start), timestamp_literal(end))
        )
        if "event_date" in events.columns:
            event_date = col("event_date")
            events = events.filter(
                event_date.isNull() | event_date.between(scan_start.date(), end.date())
            )
    events = with_feed(with_event_ts(events, keep_given=keep_untimed), feeds)

    event_ts = col("event_ts")
    if date_from or date_to:
        window_start = timestamp_literal(start)
        for feed in (feed for feed in feeds if feed.lead):
            window_start = when(
                col("feed") == feed.name, timestamp_literal(start - feed.lead)
            ).otherwise(window_start)
        return events.filter(
            coalesce(
                event_ts.between(window_start, timestamp_literal(end)),
                lit(keep_untimed),
            )
        )
    return events if keep_untimed else events.filter(event_ts.isNotNull())


def filter_events(
    raw_events: DataFrame,
    session_name: str,
    object_names: Sequence[str],
    date_from: TimestampLike | None = None,
    date_to: TimestampLike | None = None,
) -> DataFrame:
    """Filter events by session, event name and time window. No predefined feed is required."""
    feeds = [Feed(name, session_name, name) for name in object_names]
    return select_feeds(raw_events, feeds, date_from, date_to).drop("feed")
