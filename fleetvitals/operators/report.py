"""Build the health report, with one row per server and complete snapshot.

XML parsing dominates the cost, so it happens once, when the log is read, and the result is
condensed and materialized. Three branches then read the columns they need from it: snapshots, wait
series and scheduler intervals. All three end up partitioned by server and minute, which is also
their join key.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fleetvitals import schemas
from fleetvitals.functions.time import (
    TimestampLike,
    timestamp_literal,
    round_event_time,
    utc_hour,
)
from fleetvitals.operators import scheduler, waits
from fleetvitals.operators.components import COMPONENTS, IS_COMPLETE, parse_events
from fleetvitals.operators.condensed import CondensedLog
from fleetvitals.operators.feeds import COMPONENT_RESULTS, REPORT_FEEDS, select_feeds
from fleetvitals.operators.figures import summarize_components
from fleetvitals.operators.fragments import attach_xml_details
from fleetvitals.operators.screening import LENIENT_POLICY, InputPolicy


def health_report(
    raw_events: DataFrame,
    date_from: TimestampLike | None = None,
    date_to: TimestampLike | None = None,
    *,
    include_xml: bool = True,
    policy: InputPolicy = LENIENT_POLICY,
    ordered: bool = True,
) -> DataFrame:
    """Report CPU, workers, memory, I/O, waits and blocking for each server and snapshot.

    Only events from ``date_from`` through ``date_to`` are used, so wait series restart in the
    window. The result has 58 columns, or 52 without the XML drill-downs. The log is parsed and
    ``policy`` is applied eagerly; the rest of the plan is lazy.
    """
    events = parse_for_report(
        select_report_events(raw_events, date_from, date_to, include_xml)
    )
    if date_from:
        events = clip_first_interval(
            events.withColumn("date_from", timestamp_literal(date_from))
        )
    log = CondensedLog.store(events, policy, include_xml=include_xml)
    return assemble_report(log, ordered=ordered)


def select_report_events(
    raw_events: DataFrame,
    date_from: TimestampLike | None = None,
    date_to: TimestampLike | None = None,
    include_xml: bool = True,
) -> DataFrame:
    """Select the log rows needed to report on the window, plus rows without a timestamp."""
    feeds = REPORT_FEEDS if include_xml else [COMPONENT_RESULTS]
    return select_feeds(raw_events, feeds, date_from, date_to, keep_untimed=True)


def parse_for_report(events: DataFrame) -> DataFrame:
    """Parse ``events`` and reduce each component to the fields the report uses."""
    return summarize_components(parse_events(events))


def clip_first_interval(parsed: DataFrame) -> DataFrame:
    """Drop valid events before the first interval, which starts at ``date_from``'s minute."""
    in_interval = col("event_time") >= round_event_time("date_from")
    return parsed.filter(col("reason").isNotNull() | in_interval)


def assemble_report(
    log: CondensedLog,
    *,
    ordered: bool = False,
    earlier_waits: DataFrame | None = None,
    earlier_readings: DataFrame | None = None,
    earlier_ends: DataFrame | None = None,
) -> DataFrame:
    """Build the report from a condensed log, with the log's ``by`` columns first.

    To resume from earlier data, pass its :func:`waits.get_latest_samples` as ``earlier_waits`` and
    its :func:`scheduler.unassigned_events` as ``earlier_readings``. If its intervals may end within
    the log's time range, pass its :func:`scheduler.interval_ends` as ``earlier_ends``.
    """
    rows = enrich_snapshots(log, earlier_waits)
    if log.include_xml:
        rows = _with_scheduler_events(rows, log, earlier_readings, earlier_ends)
    if ordered:
        rows = order_report(rows)
    if log.include_xml:
        # Extract fragments after the sort, which runs its input stage twice (once for sampling).
        rows = attach_xml_details(rows)
    rows = rows.select(
        "*",
        *(f"{component.column}.*" for component in COMPONENTS),
        utc_hour("event_time").alias("event_hour"),
    )
    columns = (
        schemas.REPORT_SCHEMA if log.include_xml else schemas.COMPACT_REPORT_SCHEMA
    )
    return rows.selectExpr(*log.by, *(name for name in columns if name not in log.by))


def enrich_snapshots(
    log: CondensedLog, earlier_waits: DataFrame | None = None
) -> DataFrame:
    """Return the complete snapshots with their four wait metrics.

    Incomplete snapshots still contribute to the metrics.
    """
    samples = waits.wait_details(log.snapshots(), log.by)
    deltas = waits.wait_deltas(samples, earlier_waits, by=log.by, numbered=False)
    return (
        log.snapshots()
        .filter(IS_COMPLETE)
        .join(
            waits.wait_summary(deltas, log.by).hint("merge"),
            [*log.by, "event_time"],
            "left",
        )
        .fillna(0, list(waits.WAIT_SUMMARY))
    )


def order_report(report: DataFrame) -> DataFrame:
    """Sort report rows by server and time."""
    return report.orderBy(*schemas.SNAPSHOT_KEY)


def _with_scheduler_events(
    rows: DataFrame,
    log: CondensedLog,
    earlier_readings: DataFrame | None,
    earlier_ends: DataFrame | None,
) -> DataFrame:
    events = log.scheduler_events()
    if earlier_readings is not None:
        events = events.unionByName(earlier_readings)
    end_times = scheduler.interval_ends(log.snapshots(), log.by)
    if earlier_ends is not None:
        end_times = end_times.unionByName(earlier_ends)
    assigned_events = scheduler.assign_scheduler_events(events, end_times, log.by)
    documents = scheduler.scheduler_events_xml(assigned_events, log.by)
    return rows.join(documents.hint("merge"), [*log.by, "event_time"], "left")
