"""Jobs that analyze the event log for waits, blocking, errors, replicas and incidents."""

from pyspark.sql import DataFrame, SparkSession

from fleetvitals.analytics import (
    blocking,
    brokers,
    connections,
    errors,
    incidents,
    load,
    quality,
    replicas,
    waits,
)
from fleetvitals.operators.components import (
    BLOCKED_REPORTS,
    BLOCKED_STATEMENTS,
    COUNTERS,
    CPU_REQUESTS,
    ENTRY_POINTS,
    IO_SUBSYSTEM,
    WAITS,
    snapshots,
)
from fleetvitals.operators.report import health_report
from fleetvitals.sources.tables import read_events, read_history


def incomplete_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshots excluded from the report because a component is missing."""
    return quality.incomplete_snapshots(
        snapshots(read_events(spark, data_dir), *COUNTERS)
    )


def history_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The figures in which each server's stored history disagrees with its log."""
    report = health_report(
        read_events(spark, data_dir), include_xml=False, ordered=False
    )
    return quality.reconcile_history(report, read_history(spark, data_dir))


def top_wait_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each server's top five wait types by accrued wait time."""
    return waits.top_wait_types(snapshots(read_events(spark, data_dir), WAITS))


def wait_category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each server's daily wait time by category (locks, I/O, CPU, memory, etc.)."""
    return waits.summarize_wait_categories(
        snapshots(read_events(spark, data_dir), WAITS)
    )


def slow_io_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the database files with long-pending I/O on each server."""
    return waits.find_slow_io_files(
        snapshots(read_events(spark, data_dir), IO_SUBSYSTEM)
    )


def long_running_cpu_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CPU-intensive requests that span consecutive snapshots."""
    return load.long_running_cpu_requests(
        snapshots(read_events(spark, data_dir), CPU_REQUESTS)
    )


def queued_task_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize tasks queued for a worker thread by server and task type."""
    return load.summarize_queued_tasks(
        snapshots(read_events(spark, data_dir), ENTRY_POINTS)
    )


def scheduler_cpu_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CPU spikes between snapshots that the snapshot metrics do not capture."""
    return load.compare_scheduler_cpu_peaks(read_events(spark, data_dir))


def blocking_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each blocked session's head blocker and flag lock cycles."""
    return blocking.find_head_blockers(
        snapshots(read_events(spark, data_dir), BLOCKED_REPORTS)
    )


def blocked_statement_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fleet's most frequently blocked statements, normalized to remove literals."""
    blocking_snapshots = snapshots(read_events(spark, data_dir), BLOCKED_STATEMENTS)
    return blocking.summarize_blocked_statements(blocking_snapshots)


def long_wait_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals of long waits by server and wait type."""
    return waits.summarize_long_waits(read_events(spark, data_dir))


def waiting_statement_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fleet's top waiting statements, normalized to remove literals."""
    return waits.summarize_waiting_statements(read_events(spark, data_dir))


def wait_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median and tail percentiles of long wait durations by wait type."""
    return waits.wait_duration_percentiles(read_events(spark, data_dir))


def distinct_waiting_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of waiting statements by day and trailing week."""
    return waits.distinct_waiting_statements(read_events(spark, data_dir))


def contended_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find resources that account for at least 10% of a server's long waits."""
    return waits.contended_resources(read_events(spark, data_dir))


def error_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find error bursts and the dominant error in each."""
    return errors.find_error_bursts(read_events(spark, data_dir))


def error_outbreaks(
    spark: SparkSession, data_dir: str, min_servers: int = 2
) -> DataFrame:
    """Find hours in which at least ``min_servers`` servers reported the same error."""
    return errors.find_fleet_wide_errors(read_events(spark, data_dir), min_servers)


def connection_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize connection failures by client host and day, with affected server counts."""
    return connections.summarize_connection_failures(read_events(spark, data_dir))


def errors_with_server_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each error with its server's last reported state."""
    return errors.enrich_errors_with_server_state(read_events(spark, data_dir))


def errors_after_ddl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare errors before and after each committed availability group DDL statement."""
    return errors.errors_after_ddl(read_events(spark, data_dir))


def memory_broker_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how often each memory broker shrinks and switches between growing and shrinking."""
    return brokers.memory_broker_summary(read_events(spark, data_dir))


def replica_state_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long each replicated database stayed in each state."""
    return replicas.replica_state_periods(read_events(spark, data_dir))


def replica_sync_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each day that each replicated database was synchronized."""
    return replicas.compute_replica_sync_ratios(replica_state_periods(spark, data_dir))


def replica_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of servers connected by shared replica groups."""
    return replicas.find_replica_clusters(read_events(spark, data_dir))


def incident_root_causes(
    spark: SparkSession, data_dir: str, min_snapshots: int = 1
) -> DataFrame:
    """Identify the most likely root causes of each period of degraded health."""
    events = read_events(spark, data_dir)
    history = read_history(spark, data_dir)
    return incidents.incident_root_causes(events, history, min_snapshots=min_snapshots)
