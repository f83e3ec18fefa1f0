"""Reading exports, validating the log and staging detail tables."""

import csv
import io
import json
import re
from types import SimpleNamespace

from tests.brute_force import details
from tests.brute_force.log import (
    FEEDS,
    MINUTE,
    Event,
    group_by,
    deduplicate_events,
    parse_timestamp,
    drop_columns,
)
from tests.brute_force.reports import SELECTORS, iter_requested_events
from tests.brute_force.snapshots import report

csv.field_size_limit(2**30)

DETAIL_TABLES = {
    "query_processing": details.query_processing_metrics,
    "system": details.system_metrics,
    "resource": details.resource_metrics,
    "io_subsystem": details.io_subsystem_metrics,
    "process_memory": details.process_memory_entries,
    "memory_manager": details.memory_manager_entries,
    "pending_io": details.pending_io_details,
    "waits": details.wait_details,
    "cpu_requests": details.cpu_request_details,
    "wait_deltas": details.wait_deltas,
    "pending_io_xml": details.pending_io_xml,
    "top_waits_xml": details.top_waits_xml,
    "cpu_requests_xml": details.cpu_requests_xml,
    "pending_tasks_xml": details.pending_tasks_xml,
    "blocking_tasks_xml": details.blocking_tasks_xml,
    "scheduler_events": details.scheduler_events,
}

# Field names for each flat feed. A trailing # marks an integer field.
_WAIT_FIELDS = "wait_type duration# signal_duration# wait_resource session_id# sql_text"
_ERROR_FIELDS = "error_number# severity# session_id# message"
FIELDS_BY_FEED = {
    "scheduler_monitor": "process_utilization# system_idle#",
    "wait_info": _WAIT_FIELDS,
    "wait_info_external": _WAIT_FIELDS,
    "memory_broker": "broker currently_allocated# new_target# notification",
    "errors": _ERROR_FIELDS,
    "replica_sync_state": "group_id database_id# sync_state",
    "availability_ddl": "group_id ddl_action ddl_phase statement",
    "availability_errors": _ERROR_FIELDS,
}


def _parse_records(file_format, content):
    if file_format == "csv":
        yield from csv.DictReader(io.StringIO(content, newline=""))
    elif file_format == "xml":
        for event_xml in re.findall(r"(?s)<event .*?</event>", content):
            name_match = re.search(
                r"""\sname\s*=\s*(["'])(.*?)\1""", event_xml.partition(">")[0]
            )
            yield {"object_name": name_match and name_match[2], "event_data": event_xml}
    elif file_format == "jsonl":
        for line in content.split("\n"):
            try:
                record = json.loads(line)
            except ValueError:
                continue
            if isinstance(record, dict):
                yield record


def _read_exported_events(fleet):
    for export in sorted(
        fleet.table("export_files"), key=lambda f: (f["exported_at"], f["export_id"])
    ):
        for record in _parse_records(
            export.pop("file_format"), export.pop("content") or ""
        ):
            name = record.get("object_name")
            data = record.get("event_data") or ""
            if name and data.startswith("<event ") and data.endswith("</event>"):
                time = parse_timestamp(record.get("event_ts"))
                yield Event(
                    export | {"object_name": name, "event_ts": time, "event_data": data}
                )


def scan_event_log(fleet):
    return drop_columns(
        [e.row | {"event_ts": e.time} for e in _read_exported_events(fleet)],
        "exported_at",
    )


def merge_exports_into_log(fleet):
    seen_keys = {event.identity for event in fleet.events}
    new_rows = []
    for event in _read_exported_events(fleet):
        if event.time and event.identity not in seen_keys:
            seen_keys.add(event.identity)
            new_rows.append(event.row | {"event_ts": event.time})
    return drop_columns(new_rows, "export_id")


def quarantine_malformed_events(fleet):
    return drop_columns(
        [e.row | {"reason": e.reason} for e in fleet.events if e.reason], "exported_at"
    )


def stage_detail_tables(fleet):
    return [
        {
            "detail_table": name,
            "sql_instance": server,
            "row_count": len(rows),
            "first_time": min(row["event_time"] for row in rows),
            "last_time": max(row["event_time"] for row in rows),
        }
        for name, build_table in DETAIL_TABLES.items()
        for server, rows in group_by(
            build_table(fleet), lambda row: row["sql_instance"]
        ).items()
    ]


def health_check_drilldown(fleet):
    session_logs = zip(
        *(iter_requested_events(fleet, session) for session in SELECTORS)
    )
    rows = []
    for (request, health_events, (start, end)), (
        _,
        availability_events,
        _,
    ) in session_logs:
        events = [
            e
            for e in health_events + availability_events
            if e.time
            and start - 6 * MINUTE * (e.feed == "scheduler_monitor") <= e.time <= end
        ]
        times_by_table = {
            feed: [e.time for e in events if e.feed == feed] for feed in FEEDS.values()
        }
        tables = {
            name: build_table(SimpleNamespace(events=events))
            for name, build_table in DETAIL_TABLES.items()
        }
        for name, table in (
            tables | {"report": report(health_events, start, end)}
        ).items():
            times_by_table[name] = [row["event_time"] for row in table]
        rows += [
            {
                "request_id": request["request_id"],
                "table_name": name,
                "row_count": len(event_times),
                "first_time": min(event_times, default=None),
                "last_time": max(event_times, default=None),
            }
            for name, event_times in times_by_table.items()
        ]
    return rows


def shred_event_fields(fleet):
    null_fields = {
        name.rstrip("#"): None
        for names in FIELDS_BY_FEED.values()
        for name in names.split()
    }
    return [
        {"feed": e.feed, "sql_instance": e.instance, "event_ts": e.time}
        | null_fields
        | {
            name.rstrip("#"): (
                e.number(name[:-1]) if name.endswith("#") else e.text(name)
            )
            for name in FIELDS_BY_FEED[e.feed].split()
        }
        for e in deduplicate_events(fleet.events, *FIELDS_BY_FEED)
    ]


def _iter_xml_paths(element, path):
    yield path
    yield from (
        f"{path}/@{name}"
        for name in element.attributes
        if not re.match(r"xmlns\b", name)
    )
    for child in element.children:
        label = "" if child.get("name") is None else f"[{child.get('name')}]"
        yield from _iter_xml_paths(child, f"{path}/{child.tag}{label}")


def event_schema_inventory(fleet):
    distinct_events = {e.identity: e for e in fleet.events if not e.reason}.values()
    rows = []
    for (session, name), events in group_by(
        distinct_events, lambda e: e.identity[1:3]
    ).items():
        path_events = (
            (path, event)
            for event in events
            for path in _iter_xml_paths(event.root, "event")
        )
        for path, occurrences in group_by(path_events, lambda pair: pair[0]).items():
            events_with_path = {event for _, event in occurrences}
            rows.append(
                {
                    "session_name": session,
                    "object_name": name,
                    "path": path,
                    "occurrences": len(occurrences),
                    "events": len(events_with_path),
                    "instances": len({event.instance for event in events_with_path}),
                    "first_ts": min(event.time for event in events_with_path),
                    "last_ts": max(event.time for event in events_with_path),
                    "event_share": len(events_with_path) / len(events),
                }
            )
    return rows


def extract_event_timestamp(fleet):
    rows = [event.row | {"xml_ts": event.xml_time} for event in fleet.events]
    return drop_columns(rows, "file_name", "event_data", "exported_at")


def filter_events(fleet):
    names = ("connectivity_ring_buffer_recorded", "security_error_ring_buffer_recorded")
    rows = (
        event.row | {"event_ts": event.time} for event in fleet.events if event.time
    )
    return [
        r
        for r in rows
        if r["session_name"] == "system_health" and r["object_name"] in names
    ]


def feed_rows(fleet, feed):
    return [
        e.row | {"event_ts": e.time} for e in fleet.events if e.time and e.feed == feed
    ]
