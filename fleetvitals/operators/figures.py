"""Metrics derived from a single component event: counters and array aggregates.

Each metric is defined once as a SQL expression over the component's struct. The report computes
them all before its first shuffle. The functions below expose each group as a separate table.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions.text import alias_expressions, clamp_to_bigint, struct
from fleetvitals.operators.components import (
    IO_SUBSYSTEM,
    IS_COMPLETE,
    QUERY_PROCESSING,
    RESOURCE,
    SYSTEM,
    Component,
)
from fleetvitals.operators.memory import MEMORY_METRICS, bind_counters_sql
from fleetvitals.schemas import SNAPSHOT_KEY


def _attribute_exprs(component: Component, *names: str) -> dict[str, str]:
    return {name: f"{component.column}.{name}" for name in names}


def _count(array_expr: str) -> str:
    return f"coalesce(array_size({array_expr}), 0)"


def _total(array_expr: str) -> str:
    merge_expr = "(total, n) -> total + coalesce(n, 0)"
    return f"coalesce(aggregate({array_expr}, 0::decimal(38), {merge_expr}, total -> {clamp_to_bigint('total')}), 0)"


WORKER_METRICS = _attribute_exprs(
    QUERY_PROCESSING, "max_workers", "workers_created", "workers_idle", "pending_tasks"
)
SYSTEM_METRICS = {
    "sql_cpu_utilization": "system.sql_cpu_utilization",
    # System and SQL CPU are sampled at slightly different times, so the difference can be negative.
    "os_cpu_utilization": "try_subtract(system.system_cpu_utilization, system.sql_cpu_utilization)",
    **_attribute_exprs(SYSTEM, "page_faults", "bad_pages_detected", "bad_pages_fixed"),
}
RESOURCE_METRICS = _attribute_exprs(
    RESOURCE, "out_of_memory_exceptions", "process_out_of_memory_period"
)
IO_METRICS = _attribute_exprs(
    IO_SUBSYSTEM, "io_latch_timeouts", "interval_long_ios", "total_long_ios"
)
METRICS = {**WORKER_METRICS, **SYSTEM_METRICS, **RESOURCE_METRICS, **IO_METRICS}

BLOCKING_SUMMARY = {"blocking_tasks_list": _count("query_processing.blocked_reports")}
CPU_REQUEST_SUMMARY = {
    "intensive_queries_count": _count("query_processing.cpu_requests"),
    "intensive_queries_total_cpu_utilisation": _total(
        "query_processing.cpu_requests.cpu_utilization"
    ),
    "intensive_queries_total_cpu_ms": _total(
        "query_processing.cpu_requests.cpu_time_ms"
    ),
}
PENDING_IO_SUMMARY = {
    "long_pending_requests_count": _count("io_subsystem.pending_requests"),
    "long_pending_requests_total_duration": _total(
        "io_subsystem.pending_requests.duration"
    ),
}
ALL_METRICS = {
    **METRICS,
    **BLOCKING_SUMMARY,
    **CPU_REQUEST_SUMMARY,
    **PENDING_IO_SUMMARY,
}

# In the report, page_faults is the memory counter and not the system attribute of that name.
SNAPSHOT_METRICS = tuple(name for name in METRICS if name != "page_faults")

# Report metrics for each component.
_REPORT_METRICS = {
    SYSTEM.column: struct(
        {
            name: expr
            for name, expr in SYSTEM_METRICS.items()
            if name in SNAPSHOT_METRICS
        }
    ),
    RESOURCE.column: bind_counters_sql(struct(RESOURCE_METRICS | MEMORY_METRICS)),
    IO_SUBSYSTEM.column: struct(IO_METRICS | PENDING_IO_SUMMARY),
    QUERY_PROCESSING.column: struct(
        WORKER_METRICS
        | CPU_REQUEST_SUMMARY
        | BLOCKING_SUMMARY
        | _attribute_exprs(QUERY_PROCESSING, "waits")
    ),
}


def summarize_components(events: DataFrame) -> DataFrame:
    """Reduce component structs to their report metrics, keeping the waits array for deltas."""
    summaries = {
        column: F.expr(f"IF({column} IS NULL, NULL, {metrics_struct})")
        for column, metrics_struct in _REPORT_METRICS.items()
    }
    return events.withColumns(summaries)


def select_complete_metrics(snapshots: DataFrame, *metric_names: str) -> DataFrame:
    """Return the named metrics for snapshots that have all four components."""
    metrics = {name: ALL_METRICS[name] for name in metric_names}
    return snapshots.filter(IS_COMPLETE).selectExpr(
        *SNAPSHOT_KEY, *alias_expressions(metrics)
    )


def component_metrics(snapshots: DataFrame) -> DataFrame:
    """Return each snapshot's counters and the number of components present."""
    return snapshots.selectExpr(
        *SNAPSHOT_KEY, "bit_count(present) AS components", *alias_expressions(METRICS)
    )


def query_processing_metrics(snapshots: DataFrame) -> DataFrame:
    """Return worker thread and pending task counts."""
    return _select_metrics(snapshots, QUERY_PROCESSING, WORKER_METRICS)


def system_metrics(snapshots: DataFrame) -> DataFrame:
    """Return SQL and non-SQL CPU utilization, plus page fault and bad page counts."""
    return _select_metrics(snapshots, SYSTEM, SYSTEM_METRICS)


def resource_metrics(snapshots: DataFrame) -> DataFrame:
    """Return out-of-memory counters."""
    return _select_metrics(snapshots, RESOURCE, RESOURCE_METRICS)


def io_subsystem_metrics(snapshots: DataFrame) -> DataFrame:
    """Return latch timeout and long I/O counts."""
    return _select_metrics(snapshots, IO_SUBSYSTEM, IO_METRICS)


def blocking_summary(snapshots: DataFrame) -> DataFrame:
    """The number of blocked-process reports, empty ones included."""
    return _select_metrics(snapshots, QUERY_PROCESSING, BLOCKING_SUMMARY)


def cpu_request_summary(snapshots: DataFrame) -> DataFrame:
    """Return the number of CPU-intensive requests and their total CPU utilization and time."""
    return _select_metrics(snapshots, QUERY_PROCESSING, CPU_REQUEST_SUMMARY)


def pending_io_summary(snapshots: DataFrame) -> DataFrame:
    """Return the number of long-pending I/O requests and their total duration."""
    return _select_metrics(snapshots, IO_SUBSYSTEM, PENDING_IO_SUMMARY)


def _select_metrics(
    snapshots: DataFrame, component: Component, metrics: Mapping[str, str]
) -> DataFrame:
    return snapshots.filter(component.is_present).selectExpr(
        *SNAPSHOT_KEY, *alias_expressions(metrics)
    )
