"""Build detail rows and the health report from a list of events."""

from itertools import pairwise

from tests.brute_force.log import (
    BLOCKED_PROCESSES_PATH,
    EARLIEST,
    LATEST,
    MINUTE,
    PENDING_REQUESTS_PATH,
    CPU_REQUESTS_PATH,
    WAITS_PATH,
    Element,
    greatest,
    group_by,
    kept,
    drop_nulls,
    subtract_nullable,
    round_to_minute,
    filter_valid_events,
    total,
)

MEMORY_COUNTERS = (
    """available_physical_memory available_virtual_memory available_paging_file
    working_set percent_of_committed_memory_in_ws page_faults system_physical_memory_high
    system_physical_memory_low process_physical_memory_low process_virtual_memory_low vm_reserved
    vm_committed locked_pages_allocated large_pages_allocated emergency_memory
    emergency_memory_in_use target_committed current_committed pages_allocated pages_reserved
    pages_free pages_in_use page_alloc_potential numa_growth_phase last_oom_factor
    last_os_error""".split()
)
FRAGMENTS = {
    "long_pending_requests": ("ioSubsystem", "longestPendingRequests"),
    "top_waits_list": ("queryProcessing", "topWaits"),
    "cpu_intensive_requests_list": ("queryProcessing", "cpuIntensiveRequests"),
    "pending_tasks_list": ("queryProcessing", "pendingTasks"),
    "blocked_process_report": ("queryProcessing", "blockingTasks"),
}
XML_COLUMNS = (*FRAGMENTS, "scheduler_monitor_events")


def key_of(row):
    return row["sql_instance"], row["event_time"]


def key_to_row(key):
    return {"sql_instance": key[0], "event_time": key[1]}


def minutes(events):
    """Map each (server, minute) to its components, keyed by XML tag."""
    groups = group_by(kept(events), lambda e: (e.instance, e.minute))
    return {
        key: {e.component.tag: e.component for e in group}
        for key, group in groups.items()
    }


def worker_metrics(element):
    return {
        "max_workers": element.number("maxWorkers"),
        "workers_created": element.number("workersCreated"),
        "workers_idle": element.number("workersIdle"),
        "pending_tasks": element.number("pendingTasks"),
    }


def system_metrics(element):
    sql_cpu = element.number("sqlCpuUtilization")
    return {
        "sql_cpu_utilization": sql_cpu,
        "os_cpu_utilization": subtract_nullable(
            element.number("systemCpuUtilization"), sql_cpu
        ),
        "page_faults": element.number("pageFaults"),
        "bad_pages_detected": element.number("BadPagesDetected"),
        "bad_pages_fixed": element.number("BadPagesFixed"),
    }


def resource_metrics(element):
    return {
        "out_of_memory_exceptions": element.number("outOfMemoryExceptions"),
        "process_out_of_memory_period": element.number("processOutOfMemoryPeriod"),
    }


def io_metrics(element):
    return {
        "io_latch_timeouts": element.number("ioLatchTimeouts"),
        "interval_long_ios": element.number("intervalLongIos"),
        "total_long_ios": element.number("totalLongIos"),
    }


def metrics(components):
    return (
        worker_metrics(components.get("queryProcessing", Element()))
        | system_metrics(components.get("system", Element()))
        | resource_metrics(components.get("resource", Element()))
        | io_metrics(components.get("ioSubsystem", Element()))
    )


def blocking_count(element):
    return {"blocking_tasks_list": len(element.all(BLOCKED_PROCESSES_PATH))}


def cpu_totals(element):
    requests = element.all(CPU_REQUESTS_PATH)
    cpu_utilization, cpu_time_ms = (
        total(r.number(n) for r in requests) or 0
        for n in ("cpuUtilization", "cpuTimeMs")
    )
    return {
        "intensive_queries_count": len(requests),
        "intensive_queries_total_cpu_utilisation": cpu_utilization,
        "intensive_queries_total_cpu_ms": cpu_time_ms,
    }


def io_totals(element):
    requests = element.all(PENDING_REQUESTS_PATH)
    return {
        "long_pending_requests_count": len(requests),
        "long_pending_requests_total_duration": total(
            r.number("duration") for r in requests
        )
        or 0,
    }


def extract_memory_entries(resource):
    return [
        {
            "report_name": r.get("name"),
            "description": e.get("description"),
            "value": e.number("value"),
        }
        for r in resource.all("memoryReport*")
        if r.get("name") in ("Process/System Counts", "Memory Manager")
        for e in r.all("entry*")
    ]


def extract_memory_counters(resource):
    entries_by_label = group_by(
        extract_memory_entries(resource),
        lambda entry: (entry["description"] or "").lower(),
    )
    return {
        name: greatest(
            entry["value"] for entry in entries_by_label.get(name.replace("_", " "), [])
        )
        for name in MEMORY_COUNTERS
    }


def build_wait_series(events):
    """Return a time series of wait rows per (server, wait type), with row numbers in ``rn``."""
    series = {}
    for event in kept(events, "queryProcessing"):
        for position, wait in enumerate(event.component.all(WAITS_PATH), 1):
            rows = series.setdefault((event.instance, wait.get("waitType")), [])
            rows.append(
                event.key
                | {
                    "list_position": position,
                    "wait_type": wait.get("waitType"),
                    "waits": wait.number("waits"),
                    "average_wait_time": wait.number("averageWaitTime"),
                    "max_wait_time": wait.number("maxWaitTime"),
                    "top_waits_group": "nonPreemptive byDuration",
                    "rn": len(rows) + 1,
                }
            )
    return series


def compute_nonnegative_delta(previous, current, column):
    return max(subtract_nullable(current[column], previous[column]) or 0, 0)


def compute_wait_deltas(events):
    return [
        {
            name: current[name]
            for name in ("sql_instance", "event_time", "wait_type", "rn")
        }
        | {
            "average_wait_time_delta": compute_nonnegative_delta(
                previous, current, "average_wait_time"
            ),
            "average_wait_time": previous["average_wait_time"],
            "max_wait_time_delta": compute_nonnegative_delta(
                previous, current, "max_wait_time"
            ),
            "max_wait_time": previous["max_wait_time"],
        }
        for (_, wait_type), rows in build_wait_series(events).items()
        if wait_type is not None
        for previous, current in pairwise(rows)
    ]


def aggregate_wait_metrics(rows):
    def compute_integer_mean(column):
        values = drop_nulls(row[column] for row in rows)
        return int(sum(values) / len(values)) if values else None

    return {
        **{
            name: compute_integer_mean(name)
            for name in ("average_wait_time", "average_wait_time_delta")
        },
        **{
            n: greatest(row[n] for row in rows)
            for n in ("max_wait_time", "max_wait_time_delta")
        },
    }


def build_snapshot_intervals(events, start=EARLIEST):
    """Map each (server, queryProcessing minute) to its interval number, start and scheduler events."""
    readings = group_by(
        filter_valid_events(events, "scheduler_monitor"), lambda e: e.instance
    )
    intervals = {}
    for instance, query_events in group_by(
        kept(events, "queryProcessing"), lambda e: e.instance
    ).items():
        bounds = pairwise(
            [round_to_minute(start), *(event.minute for event in query_events)]
        )
        for number, (begin, end) in enumerate(bounds, 1):
            interval_events = [
                e for e in readings.get(instance, []) if begin <= e.minute < end
            ]
            intervals[instance, end] = (
                number,
                begin,
                sorted(interval_events, key=lambda e: (e.time, e.data)),
            )
    return intervals


def build_scheduler_xml(events):
    inner_xml = "".join(f"<event_data>{event.data}</event_data>" for event in events)
    return (
        f"<scheduler_monitor_events>{inner_xml}</scheduler_monitor_events>"
        if events
        else None
    )


def report(events, start=EARLIEST, end=LATEST, include_xml=True):
    """Build the 58-column health report. XML columns are None unless ``include_xml`` is true."""
    lookback = {"scheduler_monitor": 6 * MINUTE}
    events = [
        e
        for e in events
        if e.time and start - lookback.get(e.feed, 0 * MINUTE) <= e.time <= end
    ]
    wait_deltas = group_by(compute_wait_deltas(events), key_of)
    intervals = build_snapshot_intervals(events, start)
    return [
        key_to_row(key)
        | metrics(components)
        | extract_memory_counters(components["resource"])
        | io_totals(components["ioSubsystem"])
        | cpu_totals(components["queryProcessing"])
        | blocking_count(components["queryProcessing"])
        | {
            name: value or 0
            for name, value in aggregate_wait_metrics(wait_deltas.get(key, [])).items()
        }
        | {
            name: components[tag].first(child).source
            for name, (tag, child) in FRAGMENTS.items()
        }
        | {"scheduler_monitor_events": build_scheduler_xml(intervals[key][2])}
        | {"event_hour": key[1].hour}
        | ({} if include_xml else dict.fromkeys(XML_COLUMNS))
        for key, components in minutes(events).items()
        if len(components) == 4
    ]
