"""Assign scheduler events to snapshot intervals.

A snapshot's interval runs from the server's previous ``queryProcessing`` minute (inclusive) to its
own minute (exclusive). An event in a snapshot's own minute therefore belongs to the next snapshot.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    octet_length,
    struct,
)

from fleetvitals.functions.time import (
    MIN_TIMESTAMP,
    TimestampLike,
    timestamp_literal,
    round_event_time,
)
from fleetvitals.operators.components import QUERY_PROCESSING
from fleetvitals.operators.feeds import SCHEDULER_MONITOR
from fleetvitals.operators.fields import select_valid_events
from fleetvitals.operators.joins import join_skewed
from fleetvitals.operators.series import Series
from fleetvitals.schemas import INSTANCE_KEY, SNAPSHOT_KEY

# An interval's events are collected into a single string in one task, so they must fit in memory.
MAX_INTERVAL_BYTES = 256 * 1024 * 1024

# A deduplicated scheduler event with its own minute and the number of times it was exported.
COUNTED_EVENT_SCHEMA = {
    "sql_instance": "string",
    "event_time": "timestamp",
    "event_ts": "timestamp",
    "event_data": "string",
    "copies": "bigint",
}


def scheduler_events(raw_events: DataFrame) -> DataFrame:
    """Return valid scheduler events with their full XML and their minute as ``event_time``.

    Duplicates are preserved.
    """
    return select_valid_events(raw_events, [SCHEDULER_MONITOR]).select(
        *INSTANCE_KEY, round_event_time().alias("event_time"), "event_ts", "event_data"
    )


def interval_ends(snapshots: DataFrame, by: Sequence[str] = INSTANCE_KEY) -> DataFrame:
    """Return the end minute of each interval. Incomplete snapshots can also end an interval."""
    return snapshots.filter(QUERY_PROCESSING.is_present).select(*by, "event_time")


def snapshot_intervals(
    snapshots: DataFrame, date_from: TimestampLike | None = None
) -> DataFrame:
    """Return each server's numbered intervals and start times; the first starts at ``date_from``.

    ``snapshots`` is read twice.
    """
    start = coalesce("previous.event_time", round_event_time("date_from"))
    return (
        Series(INSTANCE_KEY, "event_time")
        .with_totals(interval_ends(snapshots), {"rn": "1"}, previous=["event_time"])
        .withColumn("date_from", timestamp_literal(date_from or MIN_TIMESTAMP))
        .select(*SNAPSHOT_KEY, col("rn").cast("int"), start.alias("prev_event_time"))
    )


def assign_scheduler_events(
    events: DataFrame, end_times: DataFrame, by: Sequence[str] = INSTANCE_KEY
) -> DataFrame:
    """Set each event's ``event_time`` to the end of its interval; drop events in open intervals.

    The event's own minute becomes ``scheduler_time``. A range join would compare every event with
    every snapshot of its server. Instead, a window maps each distinct minute to its interval, and
    the wide rows are equi-joined to that mapping on the minute. ``events`` is read twice.
    """
    events = events.withColumnRenamed("event_time", "scheduler_time")
    join_keys = [*by, "scheduler_time"]
    # Interval ends are exclusive, so key each one by the last minute inside its interval.
    end_times = end_times.withColumn(
        "scheduler_time", expr("event_time - INTERVAL 1 MINUTE")
    )
    timeline = (
        end_times.unionByName(events.select(*join_keys), allowMissingColumns=True)
        .groupBy(*join_keys)
        .agg(F.min("event_time").alias("interval_end"))
    )
    interval_lookup = Series(by, "scheduler_time").with_upcoming(
        timeline, "event_time", "interval_end"
    )
    interval_lookup = interval_lookup.filter("event_time IS NOT NULL").select(
        *join_keys, "event_time"
    )
    return events.join(interval_lookup.hint("merge"), join_keys)


def unassigned_events(events: DataFrame, end_times: DataFrame) -> DataFrame:
    """Return the events whose interval has not ended yet."""
    latest_ends = end_times.groupBy(*INSTANCE_KEY).agg(
        F.max("event_time").alias("latest_end")
    )
    joined = join_skewed(events, latest_ends, INSTANCE_KEY, "left")
    return joined.filter("(event_time < latest_end) IS NOT TRUE").drop("latest_end")


def scheduler_events_xml(
    assigned_events: DataFrame, by: Sequence[str] = INSTANCE_KEY
) -> DataFrame:
    """Aggregate each interval's events into one XML document, ordered by timestamp and payload.

    ``assigned_events`` is deduplicated; each event is repeated ``copies`` times in the output.
    Interval size is checked before collecting, using a window that can spill to disk. Output is
    never truncated: exceeding ``MAX_INTERVAL_BYTES`` fails the job, naming the server and minute.
    """
    tag_bytes = len("<event_data></event_data>")
    total_bytes = F.sum((octet_length("event_data") + tag_bytes) * col("copies"))
    error_msg = f"""concat('the scheduler events of ', sql_instance, ' up to ', event_time,
                           ' take ', size, ' bytes, over the {MAX_INTERVAL_BYTES} that fit;',
                           ' report without XML, or on a window that starts later')"""
    sized_events = assigned_events.withColumn(
        "size", total_bytes.over(Window.partitionBy(*by, "event_time"))
    )
    validated_events = sized_events.filter(
        f"IF(size > {MAX_INTERVAL_BYTES}, raise_error({error_msg}), true)"
    )
    event_xml = (
        "repeat('<event_data>' || e.event_data || '</event_data>', int(e.copies))"
    )
    content = f"array_join(transform(sort_array(events), e -> {event_xml}), '')"
    document = (
        f"'<scheduler_monitor_events>' || {content} || '</scheduler_monitor_events>'"
    )
    return (
        validated_events.groupBy(*by, "event_time")
        .agg(collect_list(struct("event_ts", "event_data", "copies")).alias("events"))
        .selectExpr(*by, "event_time", f"{document} AS scheduler_monitor_events")
    )
