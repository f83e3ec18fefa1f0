"""Reference implementations of file selection, reports and the jobs that persist them."""

import re
from datetime import UTC, datetime, timedelta

from tests.brute_force.log import (
    EARLIEST,
    LATEST,
    group_by,
    drop_nulls,
    parse_xml,
    select_columns,
    drop_columns,
)
from tests.brute_force.snapshots import XML_COLUMNS, key_of, report

NOW = datetime(2024, 2, 10, 12, tzinfo=UTC)
CUTOFF = NOW - timedelta(days=30)
WINDOW = (datetime(2024, 1, 15, tzinfo=UTC), datetime(2024, 2, 1, tzinfo=UTC))
SELECTORS = {
    "system_health": "health_selector",
    "AlwaysOn_health": "availability_selector",
}


def _get_file_name(path):
    return re.split(r"[/\\]", path)[-1]


def _get_session_key(row):
    return row["sql_instance"], row["session_name"]


def resolve_current_file(fleet):
    targets = {
        (t["sql_instance"], t["event_session_address"]): t["target_data"]
        for t in fleet.table("session_targets")
        if t["target_name"] == "event_file"
    }
    rows = []
    for session in fleet.table("trace_sessions"):
        name = session["name"]
        join_key = (session["sql_instance"], session["address"])
        if name not in SELECTORS or join_key not in targets:
            continue
        root = parse_xml(targets[join_key], "EventFileTarget")
        paths = (
            drop_nulls(file.get("name") for file in root.all("File*")) if root else []
        )
        path = base_path = None
        if paths and (path := paths[0] or None):
            name_offset = path.lower().find(
                name.lower(), len(path) - len(_get_file_name(path))
            )
            base_path = path[:name_offset] if name_offset >= 0 else None
        rows.append(
            {
                "sql_instance": session["sql_instance"],
                "session_name": name,
                "path": path,
                "base_path": base_path,
                "glob": None if base_path is None else f"{base_path}{name}*.xel",
            }
        )
    return rows


def resolve_all_files(fleet):
    return drop_columns(
        [row for row in resolve_current_file(fleet) if row["glob"]], "path"
    )


def _resolve_selectors(fleet, session):
    """Yield each request with its selector kind and the matching (path, file name) pairs."""
    current_paths = {
        _get_session_key(row): row["path"] for row in resolve_current_file(fleet)
    }
    files_by_session = group_by(fleet.table("log_files"), _get_session_key)
    for request in fleet.table("report_requests"):
        selector, session_key = request[SELECTORS[session]], (
            request["sql_instance"],
            session,
        )
        listing = files_by_session.get(session_key, [])
        entries = sorted(
            (
                f
                for f in listing
                if f["depth"] <= 2
                and f["file_name"].lower().startswith(session.lower())
            ),
            key=lambda f: (f["file_name"].lower(), f["path"]),
            reverse=True,
        )
        if selector is None or selector.lower() == "current":
            yield request, "current", [
                (p, _get_file_name(p))
                for p in drop_nulls([current_paths.get(session_key)])
            ]
            continue
        if selector == "*":
            top_level_files = (f for f in entries if f["depth"] == 1 and f["is_file"])
            kind, matches = "all", [
                f for f in top_level_files if f["file_name"].lower().endswith(".xel")
            ]
        elif re.fullmatch("[0-9]+", selector):
            kind, matches = "nth", [
                f for rank, f in enumerate(entries, 1) if rank == int(selector)
            ]
        else:
            kind, matches = "path", [
                f for f in listing if f["is_file"] and f["path"] == selector
            ]
        yield request, kind, [(f["path"], f["file_name"]) for f in matches]


def resolve_request_files(fleet):
    return [
        {
            "request_id": request["request_id"],
            "session_name": session,
            "selector_kind": kind,
            "path": path,
            "status": "ok" if matches else "missing" if kind == "path" else "none",
        }
        for session in SELECTORS
        for request, kind, matches in _resolve_selectors(fleet, session)
        for path, _ in matches or [(None, None)]
    ]


def select_explicit_file(fleet):
    return [
        row for row in resolve_request_files(fleet) if row["selector_kind"] == "path"
    ]


def iter_requested_events(fleet, session):
    events_by_session = group_by(
        fleet.events, lambda event: _get_session_key(event.row)
    )
    for request, _, matches in _resolve_selectors(fleet, session):
        file_names = {name for _, name in matches}
        events = events_by_session.get((request["sql_instance"], session), [])
        window = request["date_from"] or EARLIEST, request["date_to"] or LATEST
        yield request, [
            event for event in events if event.row["file_name"] in file_names
        ], window


def health_report(fleet):
    return report(fleet.events)


def health_report_compact(fleet):
    return drop_columns(health_report(fleet), *XML_COLUMNS)


def enrich_snapshots(fleet):
    return health_report_compact(fleet)


def order_report(fleet):
    return fleet.history


def current_file_report(fleet):
    file_keys = {
        (*_get_session_key(r), _get_file_name(r["path"]))
        for r in resolve_current_file(fleet)
        if r["path"]
    }
    return report(
        [
            e
            for e in fleet.events
            if (*_get_session_key(e.row), e.row["file_name"]) in file_keys
        ]
    )


def retrospective_report(fleet):
    return [
        {"request_id": request["request_id"]} | row
        for request, events, window in iter_requested_events(fleet, "system_health")
        for row in report(
            events, *window, include_xml=request["include_xml"] is not False
        )
    ]


def availability_feeds(fleet):
    return [
        {
            "request_id": request["request_id"],
            "sql_instance": e.instance,
            "feed": e.feed,
            "event_ts": e.time,
            "event_data": e.data,
        }
        for request, events, (start, end) in iter_requested_events(
            fleet, "AlwaysOn_health"
        )
        for e in events
        if e.feed and e.time and start <= e.time <= end
    ]


def _build_resume_lookup(history):
    """Return a function that maps a server to the start time of its next incremental load."""
    watermarks = {
        row["sql_instance"]: row["event_time"] for row in sorted(history, key=key_of)
    }
    default_start = datetime(2000, 1, 1, tzinfo=UTC)
    return lambda server: (
        watermarks[server] + timedelta(seconds=1)
        if server in watermarks
        else default_start
    )


def collect(history, rows):
    get_resume_time = _build_resume_lookup(history)
    return history + [
        row for row in rows if row["event_time"] >= get_resume_time(row["sql_instance"])
    ]


def _filter_new_rows(fleet, rows):
    existing_keys = set(map(key_of, fleet.history))
    return [row for row in rows if key_of(row) not in existing_keys]


def collect_incremental(fleet):
    return [
        r
        for r in collect(fleet.history, health_report(fleet))
        if r["event_time"] >= CUTOFF
    ]


def collect_with_restarts(fleet):
    history = []
    for run_time in (*WINDOW, NOW):
        exported_events = [
            event for event in fleet.events if event.row["exported_at"] <= run_time
        ]
        history = collect(history, report(exported_events, include_xml=False))
    return history


def backfill_history(fleet):
    return _filter_new_rows(fleet, report(fleet.events, *WINDOW))


def ensure_history_table(fleet):
    return fleet.history


def append_history(fleet):
    return fleet.history + _filter_new_rows(fleet, health_report(fleet))


def resume_point(fleet):
    get_resume_time, report_rows = _build_resume_lookup(fleet.history), health_report(
        fleet
    )
    stored_rows, new_rows, report_rows = (
        group_by(rows, lambda row: row["sql_instance"])
        for rows in (fleet.history, _filter_new_rows(fleet, report_rows), report_rows)
    )
    return [
        {
            "sql_instance": server,
            "date_from": get_resume_time(server),
            "stored_rows": len(stored_rows.get(server, [])),
            "already_stored": len(report_rows.get(server, []))
            - len(new_rows.get(server, [])),
            "waiting": sum(
                r["event_time"] >= get_resume_time(server)
                for r in new_rows.get(server, [])
            ),
            "missed": sum(
                r["event_time"] < get_resume_time(server)
                for r in new_rows.get(server, [])
            ),
        }
        for server in {*stored_rows, *(event.instance for event in fleet.events)}
    ]


def upsert_latest_status(fleet):
    status = {
        row["sql_instance"]: row | {"change": "unchanged"} for row in fleet.history
    }
    for server, row in {
        row["sql_instance"]: row for row in health_report(fleet)
    }.items():
        if server not in status:
            status[server] = row | {"change": "inserted"}
        elif row["event_time"] > status[server]["event_time"]:
            status[server] = row | {"change": "updated"}
    columns = """sql_instance event_time sql_cpu_utilization os_cpu_utilization pending_tasks
                 out_of_memory_exceptions interval_long_ios blocking_tasks_list change"""
    return select_columns(status.values(), *columns.split())
