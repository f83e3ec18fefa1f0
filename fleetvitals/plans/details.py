"""Standalone jobs for the report's underlying tables, which include incomplete snapshots.

Each job covers the full log unless filtered by ``date_from``, ``date_to`` or a ``files`` selector.
When filtered, wait series and intervals restart within the selection, as they do in the report.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from fleetvitals.functions.time import timestamp_literal, round_event_time
from fleetvitals.operators import (
    components,
    details,
    figures,
    fragments,
    memory,
    scheduler,
    waits,
)
from fleetvitals.operators.components import (
    BLOCKED_REPORTS,
    COUNTERS,
    CPU_REQUESTS,
    IO_SUBSYSTEM,
    QUERY_PROCESSING,
    RESOURCE,
    SYSTEM,
    WAITS,
)
from fleetvitals.operators.excerpt import Excerpt, excerpt_job
from fleetvitals.operators.feeds import HEALTH_SESSION
from fleetvitals.schemas import SNAPSHOT_KEY
from fleetvitals.storage.workspace import materialize


@excerpt_job(HEALTH_SESSION)
def parse_components(log: Excerpt) -> DataFrame:
    """Return component events, deduplicated by server, minute and component."""
    return components.parse_components(log.report_feeds())


@excerpt_job(HEALTH_SESSION)
def component_metrics(log: Excerpt) -> DataFrame:
    """Return worker, CPU, resource and I/O counters for every logged minute."""
    return figures.component_metrics(_snapshots(log, *COUNTERS))


@excerpt_job(HEALTH_SESSION)
def align_components(log: Excerpt) -> DataFrame:
    """Return the counters of all four components in one row per complete snapshot."""
    return figures.select_complete_metrics(_snapshots(log, *COUNTERS), *figures.METRICS)


@excerpt_job(HEALTH_SESSION)
def query_processing_metrics(log: Excerpt) -> DataFrame:
    """Return worker thread and queued task metrics."""
    return figures.query_processing_metrics(_snapshots(log, QUERY_PROCESSING.reading()))


@excerpt_job(HEALTH_SESSION)
def system_metrics(log: Excerpt) -> DataFrame:
    """Return CPU utilization, page fault and bad page metrics."""
    return figures.system_metrics(_snapshots(log, SYSTEM))


@excerpt_job(HEALTH_SESSION)
def resource_metrics(log: Excerpt) -> DataFrame:
    """Return out-of-memory counters."""
    return figures.resource_metrics(_snapshots(log, RESOURCE.reading()))


@excerpt_job(HEALTH_SESSION)
def io_subsystem_metrics(log: Excerpt) -> DataFrame:
    """Return latch timeout and long I/O counters."""
    return figures.io_subsystem_metrics(_snapshots(log, IO_SUBSYSTEM.reading()))


@excerpt_job(HEALTH_SESSION)
def memory_entries(log: Excerpt) -> DataFrame:
    """Return every counter from both memory reports as a row."""
    return memory.memory_entries(_snapshots(log, RESOURCE))


@excerpt_job(HEALTH_SESSION)
def process_memory_entries(log: Excerpt) -> DataFrame:
    """Return the operating system and server process memory counters."""
    return memory.process_memory_entries(_snapshots(log, RESOURCE))


@excerpt_job(HEALTH_SESSION)
def memory_manager_entries(log: Excerpt) -> DataFrame:
    """The counters of the server's memory manager."""
    return memory.memory_manager_entries(_snapshots(log, RESOURCE))


@excerpt_job(HEALTH_SESSION)
def memory_pivot(log: Excerpt) -> DataFrame:
    """Pivot the 26 predefined memory counters into columns."""
    return memory.memory_pivot(_snapshots(log, RESOURCE))


@excerpt_job(HEALTH_SESSION)
def pending_io_details(log: Excerpt) -> DataFrame:
    """Return one row per long-pending I/O request."""
    return details.pending_io_details(_snapshots(log, IO_SUBSYSTEM))


@excerpt_job(HEALTH_SESSION)
def pending_io_summary(log: Excerpt) -> DataFrame:
    """Return the count and total duration of long-pending I/O requests per snapshot."""
    return figures.pending_io_summary(_snapshots(log, IO_SUBSYSTEM))


@excerpt_job(HEALTH_SESSION)
def cpu_request_details(log: Excerpt) -> DataFrame:
    """Return one row per CPU-intensive request."""
    return details.cpu_request_details(_snapshots(log, CPU_REQUESTS))


@excerpt_job(HEALTH_SESSION)
def cpu_request_summary(log: Excerpt) -> DataFrame:
    """Return the count and totals of CPU-intensive requests per snapshot."""
    return figures.cpu_request_summary(_snapshots(log, CPU_REQUESTS))


@excerpt_job(HEALTH_SESSION)
def blocking_pairs(log: Excerpt) -> DataFrame:
    """Return each blocked session with its blocking session."""
    return details.blocking_pairs(_snapshots(log, BLOCKED_REPORTS))


@excerpt_job(HEALTH_SESSION)
def blocking_summary(log: Excerpt) -> DataFrame:
    """Each snapshot's number of blocked-process reports."""
    return figures.blocking_summary(_snapshots(log, BLOCKED_REPORTS))


@excerpt_job(HEALTH_SESSION)
def wait_details(log: Excerpt) -> DataFrame:
    """Return each wait type's counts and wait times, with a sequence number per sample."""
    return waits.with_wait_sequence(materialize(_waits(log)))


@excerpt_job(HEALTH_SESSION)
def wait_sequence(log: Excerpt) -> DataFrame:
    """Return the sequence number and timestamp of each sample, by server and wait type."""
    numbered = waits.with_wait_sequence(materialize(_waits(log)))
    return numbered.select("sql_instance", "wait_type", "rn", "event_time")


@excerpt_job(HEALTH_SESSION)
def wait_deltas(log: Excerpt) -> DataFrame:
    """Return the increase in each wait type's wait times since its previous sample."""
    return waits.wait_deltas(materialize(_waits(log)))


@excerpt_job(HEALTH_SESSION)
def wait_summary(log: Excerpt) -> DataFrame:
    """Return the mean and maximum wait times and their deltas per snapshot."""
    return waits.wait_summary(waits.wait_deltas(_waits(log), numbered=False))


@excerpt_job(HEALTH_SESSION)
def snapshot_intervals(log: Excerpt) -> DataFrame:
    """Return each server's snapshots with their sequence numbers and time intervals."""
    snapshots = _snapshots(log, QUERY_PROCESSING.reading()).select(
        *SNAPSHOT_KEY, "present"
    )
    return scheduler.snapshot_intervals(materialize(snapshots), log.date_from)


@excerpt_job(HEALTH_SESSION)
def scheduler_events(log: Excerpt) -> DataFrame:
    """Return valid scheduler events, keyed by their own timestamps rounded to the minute."""
    return scheduler.scheduler_events(log.report_feeds())


@excerpt_job(HEALTH_SESSION)
def assign_scheduler_events(log: Excerpt) -> DataFrame:
    """Assign each scheduler event to the snapshot whose interval contains it."""
    assigned = _assign_to_intervals(log, scheduler.scheduler_events(log.report_feeds()))
    return assigned.select(*SNAPSHOT_KEY, "scheduler_time", "event_ts", "event_data")


@excerpt_job(HEALTH_SESSION)
def scheduler_events_xml(log: Excerpt) -> DataFrame:
    """Aggregate scheduler events into one XML document per snapshot interval."""
    events = scheduler.scheduler_events(log.report_feeds())
    event_counts = events.groupBy(*events.columns).agg(count("*").alias("copies"))
    return scheduler.scheduler_events_xml(_assign_to_intervals(log, event_counts))


@excerpt_job(HEALTH_SESSION)
def drilldown_fragments(log: Excerpt) -> DataFrame:
    """Return the five XML drill-downs of every snapshot as rows."""
    snapshots = _snapshots(log, IO_SUBSYSTEM.reading(), QUERY_PROCESSING.reading())
    return fragments.drilldown_fragments(snapshots)


@excerpt_job(HEALTH_SESSION)
def attach_xml_details(log: Excerpt) -> DataFrame:
    """Return the five XML drill-downs of each complete snapshot as columns."""
    complete_snapshots = _snapshots(log, *COUNTERS).filter(components.IS_COMPLETE)
    columns = (fragment.column for fragment in fragments.FRAGMENTS)
    return fragments.attach_xml_details(complete_snapshots).select(
        *SNAPSHOT_KEY, *columns
    )


@excerpt_job(HEALTH_SESSION)
def pending_io_xml(log: Excerpt) -> DataFrame:
    """Return the long-pending I/O requests as XML."""
    return _fragment(log, fragments.PENDING_IO)


@excerpt_job(HEALTH_SESSION)
def top_waits_xml(log: Excerpt) -> DataFrame:
    """Return all four wait lists as XML."""
    return _fragment(log, fragments.TOP_WAITS)


@excerpt_job(HEALTH_SESSION)
def cpu_requests_xml(log: Excerpt) -> DataFrame:
    """Return the CPU-intensive requests as XML."""
    return _fragment(log, fragments.CPU_REQUESTS)


@excerpt_job(HEALTH_SESSION)
def pending_tasks_xml(log: Excerpt) -> DataFrame:
    """Return the tasks queued for a worker thread as XML."""
    return _fragment(log, fragments.PENDING_TASKS)


@excerpt_job(HEALTH_SESSION)
def blocking_tasks_xml(log: Excerpt) -> DataFrame:
    """The blocked-process reports as XML."""
    return _fragment(log, fragments.BLOCKING_TASKS)


def _snapshots(log: Excerpt, *selected_components: components.Component) -> DataFrame:
    return components.snapshots(log.report_feeds(), *selected_components)


def _waits(log: Excerpt) -> DataFrame:
    return waits.wait_details(_snapshots(log, WAITS))


def _assign_to_intervals(log: Excerpt, events: DataFrame) -> DataFrame:
    interval_ends = scheduler.interval_ends(_snapshots(log, QUERY_PROCESSING.reading()))
    if log.date_from:
        events = events.withColumn("date_from", timestamp_literal(log.date_from))
        events = events.filter(col("event_time") >= round_event_time("date_from"))
    return scheduler.assign_scheduler_events(materialize(events), interval_ends)


def _fragment(log: Excerpt, fragment: fragments.Fragment) -> DataFrame:
    return fragments.fragment_table(
        _snapshots(log, fragment.component.reading()), fragment
    )
