"""Reference implementations of the report's intermediate and detail tables."""

from tests.brute_force import snapshots
from tests.brute_force.log import (
    BLOCKED_PROCESSES_PATH,
    PENDING_REQUESTS_PATH,
    CPU_REQUESTS_PATH,
    candidates,
    group_by,
    kept,
    select_columns,
    filter_valid_events,
    drop_columns,
)
from tests.brute_force.snapshots import FRAGMENTS, key_of, key_to_row


def _extract_component_metrics(fleet, tag, extract_metrics):
    return [
        event.key | extract_metrics(event.component)
        for event in kept(fleet.events, tag)
    ]


def _extract_fragments(fleet, column):
    tag, child_tag = FRAGMENTS[column]
    events = kept(fleet.events, tag)
    return [
        e.key | {column: node.source}
        for e in events
        for node in e.component.all(child_tag)
    ]


def _get_memory_report_entries(fleet, name):
    return drop_columns(
        [row for row in memory_entries(fleet) if row["report_name"] == name],
        "report_name",
    )


def parse_components(fleet):
    candidates_by_key = candidates(fleet.events)
    return [
        e.key
        | {
            "component": e.component.tag,
            "event_ts": e.time,
            "event_data": e.data,
            "candidates": len(candidates_by_key[e.instance, e.minute, e.component.tag]),
        }
        for e in kept(fleet.events)
    ]


def component_metrics(fleet):
    return [
        key_to_row(key)
        | {"components": len(components)}
        | snapshots.metrics(components)
        for key, components in snapshots.minutes(fleet.events).items()
    ]


def align_components(fleet):
    return drop_columns(
        [row for row in component_metrics(fleet) if row["components"] == 4],
        "components",
    )


def query_processing_metrics(fleet):
    return _extract_component_metrics(
        fleet, "queryProcessing", snapshots.worker_metrics
    )


def system_metrics(fleet):
    return _extract_component_metrics(fleet, "system", snapshots.system_metrics)


def resource_metrics(fleet):
    return _extract_component_metrics(fleet, "resource", snapshots.resource_metrics)


def io_subsystem_metrics(fleet):
    return _extract_component_metrics(fleet, "ioSubsystem", snapshots.io_metrics)


def blocking_summary(fleet):
    return _extract_component_metrics(
        fleet, "queryProcessing", snapshots.blocking_count
    )


def cpu_request_summary(fleet):
    return _extract_component_metrics(fleet, "queryProcessing", snapshots.cpu_totals)


def pending_io_summary(fleet):
    return _extract_component_metrics(fleet, "ioSubsystem", snapshots.io_totals)


def memory_entries(fleet):
    events = kept(fleet.events, "resource")
    return [
        e.key | entry
        for e in events
        for entry in snapshots.extract_memory_entries(e.component)
    ]


def process_memory_entries(fleet):
    return _get_memory_report_entries(fleet, "Process/System Counts")


def memory_manager_entries(fleet):
    return _get_memory_report_entries(fleet, "Memory Manager")


def memory_pivot(fleet):
    events = (
        e
        for e in kept(fleet.events, "resource")
        if snapshots.extract_memory_entries(e.component)
    )
    return [e.key | snapshots.extract_memory_counters(e.component) for e in events]


def pending_io_details(fleet):
    return [
        event.key
        | {
            "duration": request.number("duration"),
            "file_path": request.attributes.get(
                "filePath", request.get("system_health_session_filePath")
            ),
            "offset": request.number("offset"),
            "handle": request.get("handle"),
        }
        for event in kept(fleet.events, "ioSubsystem")
        for request in event.component.all(PENDING_REQUESTS_PATH)
    ]


def cpu_request_details(fleet):
    return [
        event.key
        | {
            "session_id": request.number("sessionId"),
            "request_id": request.number("requestId"),
            "command": request.get("command"),
            "task_address": request.get("taskAddress"),
            "cpu_utilization": request.number("cpuUtilization"),
            "cpu_time_ms": request.number("cpuTimeMs"),
        }
        for event in kept(fleet.events, "queryProcessing")
        for request in event.component.all(CPU_REQUESTS_PATH)
    ]


def blocking_pairs(fleet):
    return [
        event.key
        | {
            "list_position": position,
            "blocked_spid": (blocked := report.first("blocked-process/process")).number(
                "spid"
            ),
            "blocking_spid": report.first("blocking-process/process").number("spid"),
            "wait_time": blocked.number("waittime"),
            "wait_resource": blocked.get("waitresource"),
            "lock_mode": blocked.get("lockMode"),
        }
        for event in kept(fleet.events, "queryProcessing")
        for position, report in enumerate(
            event.component.all(BLOCKED_PROCESSES_PATH), 1
        )
    ]


def wait_details(fleet):
    return [
        row
        for rows in snapshots.build_wait_series(fleet.events).values()
        for row in rows
    ]


def wait_sequence(fleet):
    return select_columns(
        wait_details(fleet), "sql_instance", "wait_type", "rn", "event_time"
    )


def wait_deltas(fleet):
    return snapshots.compute_wait_deltas(fleet.events)


def wait_summary(fleet):
    groups = group_by(wait_deltas(fleet), key_of)
    return [
        key_to_row(key) | snapshots.aggregate_wait_metrics(rows)
        for key, rows in groups.items()
    ]


def snapshot_intervals(fleet):
    return [
        key_to_row(key) | {"rn": row_number, "prev_event_time": start}
        for key, (row_number, start, _) in snapshots.build_snapshot_intervals(
            fleet.events
        ).items()
    ]


def scheduler_events(fleet):
    events = filter_valid_events(fleet.events, "scheduler_monitor")
    return [e.key | {"event_ts": e.time, "event_data": e.data} for e in events]


def assign_scheduler_events(fleet):
    return [
        key_to_row(key)
        | {"scheduler_time": e.minute, "event_ts": e.time, "event_data": e.data}
        for key, (_, _, events) in snapshots.build_snapshot_intervals(
            fleet.events
        ).items()
        for e in events
    ]


def scheduler_events_xml(fleet):
    return [
        key_to_row(key)
        | {"scheduler_monitor_events": snapshots.build_scheduler_xml(events)}
        for key, (_, _, events) in snapshots.build_snapshot_intervals(
            fleet.events
        ).items()
        if events
    ]


def drilldown_fragments(fleet):
    return [
        e.key
        | {
            "element": child_tag,
            "fragment": node.source,
            "children": len(node.children),
        }
        for tag, child_tag in FRAGMENTS.values()
        for e in kept(fleet.events, tag)
        for node in e.component.all(child_tag)
    ]


def attach_xml_details(fleet):
    return select_columns(
        snapshots.report(fleet.events), "sql_instance", "event_time", *FRAGMENTS
    )


def pending_io_xml(fleet):
    return _extract_fragments(fleet, "long_pending_requests")


def top_waits_xml(fleet):
    return _extract_fragments(fleet, "top_waits_list")


def cpu_requests_xml(fleet):
    return _extract_fragments(fleet, "cpu_intensive_requests_list")


def pending_tasks_xml(fleet):
    return _extract_fragments(fleet, "pending_tasks_list")


def blocking_tasks_xml(fleet):
    return _extract_fragments(fleet, "blocked_process_report")
