"""Expected output of each streaming job after all input has been processed."""

from datetime import timedelta

from tests.brute_force import snapshots
from tests.brute_force.analyses import ERROR_FEEDS, WAIT_FEEDS
from tests.brute_force.log import (
    MINUTE,
    greatest,
    group_by,
    drop_nulls,
    deduplicate_events,
    filter_valid_events,
    drop_columns,
)
from tests.brute_force.reports import CUTOFF


def stream_to_history(fleet):
    return [
        row for row in snapshots.report(fleet.on_time) if row["event_time"] >= CUTOFF
    ]


def stream_snapshots(fleet):
    rows = [
        snapshots.key_to_row(key) | snapshots.metrics(components)
        for key, components in snapshots.minutes(fleet.on_time).items()
        if len(components) == 4
    ]
    return drop_columns(rows, "page_faults")


def stream_wait_deltas(fleet):
    return snapshots.compute_wait_deltas(fleet.on_time)


def stream_error_rates(fleet):
    windows = {}
    for e in deduplicate_events(fleet.on_time, *ERROR_FEEDS):
        latest_start = e.time.replace(
            minute=e.time.minute // 5 * 5, second=0, microsecond=0
        )
        for start in (latest_start - 5 * MINUTE, latest_start):
            windows.setdefault((e.instance, start), []).append(e.number("severity"))
    return [
        {
            "sql_instance": server,
            "window_start": start,
            "errors": len(severities),
            "severe_errors": sum(severity >= 20 for severity in drop_nulls(severities)),
            "max_severity": greatest(severities),
        }
        for (server, start), severities in windows.items()
    ]


def stream_cpu_alerts(fleet):
    readings = group_by(
        filter_valid_events(fleet.on_time, "scheduler_monitor"),
        lambda e: (e.instance, e.time),
    )
    alerts, open_alerts = [], {}
    for (server, time), events in sorted(readings.items()):
        if (cpu := greatest(e.number("process_utilization") for e in events)) is None:
            continue
        if server not in open_alerts and cpu >= 80:
            alert = {
                "opened_at": time,
                "closed_at": None,
                "readings": 0,
                "peak_cpu": cpu,
            }
            alerts.append({"sql_instance": server} | alert)
            open_alerts[server] = alerts[-1]
        if server in open_alerts and cpu < 60:
            open_alerts.pop(server)["closed_at"] = time
        if alert := open_alerts.get(server):
            alert.update(
                readings=alert["readings"] + 1, peak_cpu=max(alert["peak_cpu"], cpu)
            )
    return alerts


def stream_waits_before_errors(fleet):
    waits_by_session = group_by(
        deduplicate_events(fleet.on_time, *WAIT_FEEDS),
        lambda e: (e.instance, e.number("session_id")),
    )
    return [
        {
            "sql_instance": error.instance,
            "session_id": session_id,
            "error_ts": error.time,
            "error_number": error.number("error_number"),
            "wait_ts": wait.time,
            "wait_type": wait.text("wait_type"),
            "duration": wait.number("duration"),
        }
        for error in deduplicate_events(fleet.on_time, "errors")
        if (session_id := error.number("session_id")) is not None
        for wait in waits_by_session.get((error.instance, session_id), [])
        if timedelta(0) <= error.time - wait.time <= MINUTE
    ]
