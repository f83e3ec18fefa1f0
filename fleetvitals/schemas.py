"""Schemas for the input tables and the health report."""

from collections.abc import Mapping

INSTANCE_KEY = ("sql_instance",)
SNAPSHOT_KEY = ("sql_instance", "event_time")

# Deduplication key: identifies an event across repeated exports.
EVENT_KEY = ("event_ts", "sql_instance", "session_name", "object_name", "event_data")

# Memory counters exposed as report columns. The source labels use spaces instead of underscores.
MEMORY_COUNTERS = (
    "available_physical_memory",
    "available_virtual_memory",
    "available_paging_file",
    "working_set",
    "percent_of_committed_memory_in_ws",
    "page_faults",
    "system_physical_memory_high",
    "system_physical_memory_low",
    "process_physical_memory_low",
    "process_virtual_memory_low",
    "vm_reserved",
    "vm_committed",
    "locked_pages_allocated",
    "large_pages_allocated",
    "emergency_memory",
    "emergency_memory_in_use",
    "target_committed",
    "current_committed",
    "pages_allocated",
    "pages_reserved",
    "pages_free",
    "pages_in_use",
    "page_alloc_potential",
    "numa_growth_phase",
    "last_oom_factor",
    "last_os_error",
)

# The 58 columns shared by the report and the history table, in output order.
REPORT_SCHEMA = {
    "sql_instance": "string",
    "event_time": "timestamp",
    "max_workers": "bigint",
    "pending_tasks": "bigint",
    "workers_created": "bigint",
    "workers_idle": "bigint",
    "sql_cpu_utilization": "bigint",
    "os_cpu_utilization": "bigint",
    "scheduler_monitor_events": "string",
    "bad_pages_detected": "int",
    "bad_pages_fixed": "int",
    "out_of_memory_exceptions": "bigint",
    "process_out_of_memory_period": "bigint",
    "io_latch_timeouts": "bigint",
    "interval_long_ios": "bigint",
    "total_long_ios": "bigint",
    **dict.fromkeys(MEMORY_COUNTERS, "bigint"),
    "long_pending_requests_count": "int",
    "long_pending_requests_total_duration": "bigint",
    "long_pending_requests": "string",
    "average_wait_time": "bigint",
    "average_wait_time_delta": "bigint",
    "max_wait_time": "bigint",
    "max_wait_time_delta": "bigint",
    "top_waits_list": "string",
    "intensive_queries_count": "int",
    "intensive_queries_total_cpu_utilisation": "bigint",
    "intensive_queries_total_cpu_ms": "bigint",
    "cpu_intensive_requests_list": "string",
    "pending_tasks_list": "string",
    "blocking_tasks_list": "int",
    "blocked_process_report": "string",
    "event_hour": "tinyint",
}

XML_COLUMNS = (
    "scheduler_monitor_events",
    "long_pending_requests",
    "top_waits_list",
    "cpu_intensive_requests_list",
    "pending_tasks_list",
    "blocked_process_report",
)

# Non-nullable history columns: the snapshot key and the ten summary metrics.
REQUIRED_COLUMNS = (
    *SNAPSHOT_KEY,
    "long_pending_requests_count",
    "long_pending_requests_total_duration",
    "average_wait_time",
    "average_wait_time_delta",
    "max_wait_time",
    "max_wait_time_delta",
    "intensive_queries_count",
    "intensive_queries_total_cpu_utilisation",
    "intensive_queries_total_cpu_ms",
    "blocking_tasks_list",
)

COMPACT_REPORT_SCHEMA = {
    name: dtype for name, dtype in REPORT_SCHEMA.items() if name not in XML_COLUMNS
}

RAW_EVENTS_SCHEMA = {
    "sql_instance": "string",
    "session_name": "string",
    "file_name": "string",
    "object_name": "string",
    "event_ts": "timestamp",
    "event_data": "string",
    "exported_at": "timestamp",
}

TABLE_SCHEMAS = {
    "raw_events": RAW_EVENTS_SCHEMA,
    "snapshot_history": REPORT_SCHEMA,
    "export_files": {
        "export_id": "bigint",
        "sql_instance": "string",
        "session_name": "string",
        "file_name": "string",
        "file_format": "string",
        "exported_at": "timestamp",
        "content": "string",
    },
    "trace_sessions": {"sql_instance": "string", "name": "string", "address": "binary"},
    "session_targets": {
        "sql_instance": "string",
        "event_session_address": "binary",
        "target_name": "string",
        "target_data": "string",
    },
    "log_files": {
        "sql_instance": "string",
        "session_name": "string",
        "path": "string",
        "file_name": "string",
        "depth": "int",
        "is_file": "boolean",
    },
    "report_requests": {
        "request_id": "bigint",
        "sql_instance": "string",
        "health_selector": "string",
        "availability_selector": "string",
        "date_from": "timestamp",
        "date_to": "timestamp",
        "include_xml": "boolean",
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert column names and types to a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
