"""Reference implementations of the XML-based analyses and the models with exact results."""

import re
from collections import Counter
from datetime import timedelta
from fractions import Fraction
from itertools import accumulate, groupby, pairwise

import numpy as np

from fleetvitals.analytics.waits import WAIT_CATEGORIES
from tests.brute_force import details, snapshots
from tests.brute_force.log import (
    BLOCKED_PROCESSES_PATH,
    INTEGER_ATTRIBUTES,
    MINUTE,
    Element,
    greatest,
    group_by,
    kept,
    drop_nulls,
    mean,
    subtract_nullable,
    deduplicate_events,
    parse_xml,
    total,
)
from tests.brute_force.snapshots import key_of, key_to_row

WAIT_FEEDS = ("wait_info", "wait_info_external")
ERROR_FEEDS = ("errors", "availability_errors")
FEATURES = """sql_cpu_utilization pending_tasks interval_long_ios blocking_tasks_list
              average_wait_time""".split()


def _split_into_runs(items, continues):
    runs = []
    for item in items:
        if runs and continues(runs[-1][-1], item):
            runs[-1].append(item)
        else:
            runs.append([item])
    return runs


def incomplete_snapshots(fleet):
    components_by_key = snapshots.minutes(fleet.events)
    return [
        key_to_row((server, minute))
        | {
            "missing": ",".join(sorted(missing)),
            "split_by_rounding": any(
                set(components_by_key.get((server, minute + offset), ())) == missing
                for offset in (MINUTE, -MINUTE)
            ),
        }
        for (server, minute), components in components_by_key.items()
        if (missing := set(INTEGER_ATTRIBUTES) - set(components))
    ]


def history_reconciliation(fleet):
    history_by_key = {key_of(row): row for row in fleet.history}
    mismatches = [
        (row["sql_instance"], column, row["event_time"])
        for row in snapshots.report(fleet.events)
        if key_of(row) in history_by_key
        for column, value in row.items()
        if column not in snapshots.XML_COLUMNS
        and value != history_by_key[key_of(row)][column]
    ]
    return [
        {
            "sql_instance": server,
            "figure": column,
            "differing_snapshots": len(rows),
            "first_time": min(rows)[2],
            "last_time": max(rows)[2],
        }
        for (server, column), rows in group_by(mismatches, lambda row: row[:2]).items()
    ]


def top_wait_types(fleet):
    totals = []
    for (server, wait_type), rows in snapshots.build_wait_series(fleet.events).items():
        deltas = [
            (snapshots.compute_nonnegative_delta(a, b, "waits"), b["average_wait_time"])
            for a, b in pairwise(rows)
        ]
        totals.append(
            {
                "sql_instance": server,
                "wait_type": wait_type,
                "appearances": len(rows),
                "added_waits": sum(added_waits for added_waits, _ in deltas),
                "added_wait_time": sum(
                    added_waits * (avg_wait or 0) for added_waits, avg_wait in deltas
                ),
                "max_wait_time": greatest(row["max_wait_time"] for row in rows),
            }
        )
    valid_totals = [row for row in totals if row["wait_type"] is not None]
    valid_totals.sort(key=lambda row: (-row["added_wait_time"], row["wait_type"]))
    return [
        row | {"wait_rank": rank}
        for rows in group_by(valid_totals, lambda row: row["sql_instance"]).values()
        for rank, row in enumerate(rows[:5], 1)
    ]


def wait_category_profile(fleet):
    deltas = []
    for (server, wait_type), rows in snapshots.build_wait_series(fleet.events).items():
        matches = (
            c
            for c, prefixes in WAIT_CATEGORIES.items()
            if (wait_type or "").startswith(prefixes)
        )
        category = next(matches, "other")
        for prev_row, row in pairwise(rows if wait_type is not None else []):
            added_waits = snapshots.compute_nonnegative_delta(prev_row, row, "waits")
            if (wait_time := added_waits * (row["average_wait_time"] or 0)) > 0:
                deltas.append(
                    (server, row["event_time"].date(), category, added_waits, wait_time)
                )
    return [
        dict(zip(("sql_instance", "event_date", "category"), key))
        | {
            "added_waits": sum(delta[3] for delta in category_deltas),
            "added_wait_time": sum(delta[4] for delta in category_deltas),
            "time_share": sum(delta[4] for delta in category_deltas)
            / sum(delta[4] for delta in daily_deltas),
        }
        for daily_deltas in group_by(deltas, lambda delta: delta[:2]).values()
        for key, category_deltas in group_by(
            daily_deltas, lambda delta: delta[:3]
        ).items()
    ]


def slow_io_files(fleet):
    requests = [
        row for row in details.pending_io_details(fleet) if row["file_path"] is not None
    ]
    results = []
    for server, server_rows in group_by(
        requests, lambda row: row["sql_instance"]
    ).items():
        server_duration = total(row["duration"] for row in server_rows)
        for path, rows in group_by(server_rows, lambda row: row["file_path"]).items():
            durations = drop_nulls(row["duration"] for row in rows)
            peak_times = [
                r["event_time"]
                for r in rows
                if durations and r["duration"] == max(durations)
            ]
            results.append(
                {
                    "sql_instance": server,
                    "file_path": path,
                    "requests": len(rows),
                    "snapshots": len({row["event_time"] for row in rows}),
                    "total_duration": sum(durations),
                    "max_duration": greatest(durations),
                    "worst_time": min(peak_times, default=None),
                    "duration_share": (
                        sum(durations) / server_duration if server_duration else None
                    ),
                }
            )
    return results


def long_running_cpu_requests(fleet):
    key_columns = ("sql_instance", "session_id", "request_id", "task_address")
    snapshot_index = {
        (e.instance, e.minute): i
        for i, e in enumerate(kept(fleet.events, "queryProcessing"))
    }

    def is_same_run(a, b):
        is_adjacent = snapshot_index[key_of(b)] - snapshot_index[key_of(a)] <= 1
        return is_adjacent and b["event_time"] - a["event_time"] <= 10 * MINUTE

    requests = group_by(
        details.cpu_request_details(fleet), lambda row: tuple(map(row.get, key_columns))
    )
    return [
        dict(zip(key_columns, request_key))
        | {
            "first_time": run[0]["event_time"],
            "last_time": run[-1]["event_time"],
            "snapshots": len({row["event_time"] for row in run}),
            "peak_cpu_utilization": greatest(row["cpu_utilization"] for row in run),
            "peak_cpu_time_ms": greatest(row["cpu_time_ms"] for row in run),
        }
        for request_key, rows in requests.items()
        if None not in request_key
        for run in _split_into_runs(rows, is_same_run)
        if run[0]["event_time"] < run[-1]["event_time"]
    ]


def queued_task_kinds(fleet):
    task_counts = Counter()
    for event in kept(fleet.events, "queryProcessing"):
        for entry in event.component.all("pendingTasks/entryPoint*"):
            if entry.get("name") is not None and (entry.number("count") or 0) > 0:
                task_counts[
                    event.instance, entry.get("name"), event.minute
                ] += entry.number("count")
    return [
        {
            "sql_instance": server,
            "entry_point": entry_point,
            "snapshots": len(keys),
            "mean_tasks": mean(map(task_counts.get, keys)),
            "peak_tasks": max(map(task_counts.get, keys)),
            "last_seen": max(keys)[2],
        }
        for (server, entry_point), keys in group_by(
            task_counts, lambda key: key[:2]
        ).items()
    ]


def scheduler_cpu_peaks(fleet):
    components_by_key = snapshots.minutes(fleet.events)
    results = []
    for key, (_, _, events) in snapshots.build_snapshot_intervals(fleet.events).items():
        readings = drop_nulls(
            e.number("process_utilization")
            for e in deduplicate_events(events, "scheduler_monitor")
        )
        snapshot_cpu = (
            components_by_key[key].get("system", Element()).number("sqlCpuUtilization")
        )
        results.append(
            key_to_row(key)
            | {
                "readings": len(readings),
                "mean_cpu": mean(readings),
                "peak_cpu": greatest(readings),
                "sql_cpu_utilization": snapshot_cpu,
                "hidden_peak": subtract_nullable(greatest(readings), snapshot_cpu),
            }
        )
    return results


def resolve_blocking_chains(edges):
    """Yield (session, head blocker, depth, in_cycle) via a BFS from each blocked session."""
    blockers = {
        s: {b for _, b in group}
        for s, group in group_by(edges, lambda edge: edge[0]).items()
    }
    for session in sorted(blockers):
        heads, visited, frontier, depth = [], set(), blockers[session], 1
        while frontier:
            visited |= frontier
            heads += [
                (depth, blocker) for blocker in frontier if blocker not in blockers
            ]
            frontier, depth = {
                b for s in frontier for b in blockers.get(s, ())
            } - visited, depth + 1
        depth, head = min(heads, default=(None, None))
        yield session, head, depth, session in visited


def blocking_chain_roots(fleet):
    results = []
    for key, rows in group_by(details.blocking_pairs(fleet), key_of).items():
        edges = [(row["blocked_spid"], row["blocking_spid"]) for row in rows]
        for chain in resolve_blocking_chains(
            [edge for edge in edges if None not in edge]
        ):
            columns = ("blocked_spid", "head_spid", "depth", "in_cycle")
            results.append(key_to_row(key) | dict(zip(columns, chain)))
    return results


def stored_wait_groups(fleet):
    waits = [
        (f"{wait_mode} {ranking}", wait.get("waitType"), row["sql_instance"], wait)
        for row in fleet.history
        if (root := parse_xml(row["top_waits_list"], "topWaits"))
        for wait_mode in ("nonPreemptive", "preemptive")
        for ranking in ("byCount", "byDuration")
        for wait in root.all(f"{wait_mode}*/{ranking}*/wait*")
    ]
    return [
        {
            "top_waits_group": group,
            "wait_type": wait_type,
            "appearances": len(rows),
            "instances": len({row[2] for row in rows}),
            "mean_wait_time": mean(row[3].number("averageWaitTime") for row in rows),
            "max_wait_time": greatest(row[3].number("maxWaitTime") for row in rows),
        }
        for (group, wait_type), rows in group_by(waits, lambda row: row[:2]).items()
        if wait_type is not None
    ]


def long_wait_summary(fleet):
    groups = group_by(
        deduplicate_events(fleet.events, *WAIT_FEEDS),
        lambda e: (e.instance, e.time.date(), e.feed, e.text("wait_type") or "UNKNOWN"),
    )
    return [
        dict(zip(("sql_instance", "event_date", "feed", "wait_type"), key))
        | {
            "waits": len(events),
            "total_duration": total(e.number("duration") for e in events),
            "max_duration": greatest(e.number("duration") for e in events),
            "total_signal_duration": total(e.number("signal_duration") for e in events),
            "sessions": len(set(drop_nulls(e.number("session_id") for e in events))),
        }
        for key, events in groups.items()
    ]


def _normalize_statement(statement):
    normalized = re.sub(r"'(''|[^'])*('|$)", "?", statement)
    normalized = re.sub(r"[ \t\r\n]+", " ", re.sub("[0-9]+", "?", normalized))
    return re.sub(
        "[A-Z]",
        lambda match: match[0].lower(),
        re.sub(r"\?( *, *\?)+", "?", normalized),
    )


def waiting_statement_shapes(fleet):
    waits = [
        event
        for event in deduplicate_events(fleet.events, *WAIT_FEEDS)
        if event.text("sql_text")
    ]
    return [
        {
            "shape": normalized_sql,
            "waits": len(events),
            "instances": len({e.instance for e in events}),
            "variants": len({e.text("sql_text") for e in events}),
            "total_duration": total(e.number("duration") for e in events),
            "max_duration": greatest(e.number("duration") for e in events),
        }
        for normalized_sql, events in group_by(
            waits, lambda e: _normalize_statement(e.text("sql_text"))
        ).items()
    ]


def blocked_statement_shapes(fleet):
    blocked_statements = [
        (_normalize_statement(statement), event, process.number("waittime"))
        for event in kept(fleet.events, "queryProcessing")
        for process in event.component.all(
            f"{BLOCKED_PROCESSES_PATH}/blocked-process/process"
        )
        if (statement := process.first("inputbuf").text.strip(" \t\r\n"))
    ]
    return [
        {
            "shape": normalized_sql,
            "times_blocked": len(rows),
            "instances": len({event.instance for _, event, _ in rows}),
            "max_wait_time": greatest(wait_time for _, _, wait_time in rows),
            "last_seen": max(event.minute for _, event, _ in rows),
        }
        for normalized_sql, rows in group_by(
            blocked_statements, lambda row: row[0]
        ).items()
    ]


def contended_resources(fleet):
    waits = [
        event
        for event in deduplicate_events(fleet.events, "wait_info")
        if event.text("wait_resource")
    ]
    return [
        {
            "sql_instance": server,
            "wait_resource": resource,
            "instance_waits": len(events),
            "estimated_waits": count,
        }
        for server, events in group_by(waits, lambda e: e.instance).items()
        for resource, count in Counter(e.text("wait_resource") for e in events).items()
        if 10 * count >= len(events)
    ]


def error_bursts(fleet):
    errors = sorted(
        deduplicate_events(fleet.events, *ERROR_FEEDS), key=lambda e: e.time
    )
    results = []
    for (server, feed), events in group_by(
        errors, lambda e: (e.instance, e.feed)
    ).items():
        for burst in _split_into_runs(
            events, lambda a, b: b.time - a.time <= 5 * MINUTE
        ):
            error_counts = Counter(
                sorted(drop_nulls(e.number("error_number") for e in burst))
            )
            results.append(
                {
                    "sql_instance": server,
                    "feed": feed,
                    "started_at": burst[0].time,
                    "ended_at": burst[-1].time,
                    "errors": len(burst),
                    "distinct_errors": len(error_counts),
                    "max_severity": greatest(e.number("severity") for e in burst),
                    "top_error_number": max(
                        error_counts, key=error_counts.get, default=None
                    ),
                }
            )
    return results


def error_outbreaks(fleet):
    errors = sorted(
        deduplicate_events(fleet.events, *ERROR_FEEDS), key=lambda e: e.time
    )
    results = []
    for error_number, events in group_by(
        errors, lambda e: e.number("error_number")
    ).items():
        events_by_hour = group_by(
            events, lambda e: e.time.replace(minute=0, second=0, microsecond=0)
        )
        server_counts = {
            hour: len({e.instance for e in group})
            for hour, group in events_by_hour.items()
        }
        multi_server_hours = [
            hour
            for hour in events_by_hour
            if server_counts[hour] >= 2 and error_number is not None
        ]
        results += [
            {
                "error_number": error_number,
                "started_at": run[0],
                "ended_at": run[-1] + 60 * MINUTE,
                "errors": sum(len(events_by_hour[hour]) for hour in run),
                "peak_instances": max(map(server_counts.get, run)),
            }
            for run in _split_into_runs(
                multi_server_hours, lambda a, b: b - a == 60 * MINUTE
            )
        ]
    return results


def connection_failures(fleet):
    source = ("system_health", "connectivity_ring_buffer_recorded")
    valid_events = {
        e.identity: e
        for e in fleet.events
        if e.identity[1:3] == source and not e.reason
    }
    groups = group_by(
        valid_events.values(), lambda e: (e.time.date(), e.text("remote_host"))
    )
    return [
        {
            "event_date": day,
            "remote_host": host,
            "connections": len(events),
            "failures": len(failures),
            "failing_instances": len({e.instance for e in failures}),
            "max_login_time_ms": greatest(e.number("login_time_ms") for e in events),
        }
        for (day, host), events in groups.items()
        if host and (failures := [e for e in events if e.number("os_error")])
    ]


def errors_with_server_state(fleet):
    states_by_server = group_by(
        snapshots.report(fleet.events), lambda row: row["sql_instance"]
    )
    results = []
    for e in deduplicate_events(fleet.events, *ERROR_FEEDS):
        rows = states_by_server.get(e.instance, [])
        latest_state = [
            {},
            *(r for r in rows if e.time - 15 * MINUTE <= r["event_time"] <= e.time),
        ][-1]
        results.append(
            {"sql_instance": e.instance, "feed": e.feed, "event_ts": e.time}
            | {name: e.number(name) for name in ("error_number", "severity")}
            | {"snapshot_time": latest_state.get("event_time")}
            | {name: latest_state.get(name) for name in FEATURES[:4]}
        )
    return results


def errors_after_ddl(fleet):
    errors_by_server = group_by(
        deduplicate_events(fleet.events, *ERROR_FEEDS), lambda e: e.instance
    )
    results = []
    for ddl_event in deduplicate_events(fleet.events, "availability_ddl"):
        if ddl_event.text("ddl_phase") != "commit":
            continue
        server_errors, ddl_time = (
            errors_by_server.get(ddl_event.instance, []),
            ddl_event.time,
        )
        errors_after = [
            e for e in server_errors if ddl_time <= e.time <= ddl_time + 10 * MINUTE
        ]
        results.append(
            {
                "sql_instance": ddl_event.instance,
                "event_ts": ddl_time,
                "group_id": ddl_event.text("group_id"),
                "ddl_action": ddl_event.text("ddl_action"),
                "errors_before": sum(
                    ddl_time - 10 * MINUTE <= e.time < ddl_time for e in server_errors
                ),
                "errors_after": len(errors_after),
                "first_error_ts": min((e.time for e in errors_after), default=None),
                "max_severity": greatest(e.number("severity") for e in errors_after),
            }
        )
    return results


def _get_sorted_events(fleet, feed):
    return sorted(
        deduplicate_events(fleet.events, feed), key=lambda e: (e.time, e.data)
    )


def memory_broker_summary(fleet):
    results = []
    groups = group_by(
        _get_sorted_events(fleet, "memory_broker"),
        lambda e: (e.instance, e.text("broker")),
    )
    for (server, broker), events in groups.items():
        notifications = [
            n for e in events if (n := e.text("notification")) in ("GROW", "SHRINK")
        ]
        results.append(
            {
                "sql_instance": server,
                "broker": broker,
                "events": len(events),
                "shrinks": notifications.count("SHRINK"),
                "reversals": sum(a != b for a, b in pairwise(notifications)),
                "peak_allocated": greatest(
                    e.number("currently_allocated") for e in events
                ),
                "last_target": [
                    None,
                    *drop_nulls(e.number("new_target") for e in events),
                ][-1],
            }
        )
    return [row for row in results if row["broker"]]


def replica_state_periods(fleet):
    events = [
        e
        for e in _get_sorted_events(fleet, "replica_sync_state")
        if e.text("sync_state")
    ]
    results = []
    groups = group_by(
        events, lambda e: (e.instance, e.text("group_id"), e.number("database_id"))
    )
    for key, group in groups.items():
        state_by_time = {e.time: e.text("sync_state") for e in group}
        periods = [
            (state, list(times))
            for state, times in groupby(state_by_time, state_by_time.get)
        ]
        for (state, times), (_, next_times) in pairwise([*periods, (None, [None])]):
            results.append(
                dict(zip(("sql_instance", "group_id", "database_id"), key))
                | {
                    "valid_from": times[0],
                    "valid_to": next_times[0],
                    "sync_state": state,
                    "seconds": next_times[0]
                    and (next_times[0] - times[0]).total_seconds(),
                    "events": len(times),
                }
            )
    return [
        row for row in results if row["group_id"] and row["database_id"] is not None
    ]


def replica_sync_shares(fleet):
    key_columns = ("sql_instance", "group_id", "database_id")
    known_seconds = Counter()
    synchronized_seconds = Counter()
    for period in replica_state_periods(fleet):
        start = period["valid_from"]
        while period["valid_to"] and start < period["valid_to"]:
            midnight = start.replace(
                hour=0, minute=0, second=0, microsecond=0
            ) + timedelta(days=1)
            end, key = min(midnight, period["valid_to"]), (
                *map(period.get, key_columns),
                start.date(),
            )
            known_seconds[key] += (end - start).total_seconds()
            if period["sync_state"] == "SYNCHRONIZED":
                synchronized_seconds[key] += (end - start).total_seconds()
            start = end
    return [
        dict(zip((*key_columns, "event_date"), key))
        | {
            "known_seconds": seconds,
            "synchronized_share": synchronized_seconds[key] / seconds,
        }
        for key, seconds in known_seconds.items()
    ]


def replica_clusters(fleet):
    events = deduplicate_events(fleet.events, "replica_sync_state", "availability_ddl")
    clusters = []
    for server, server_events in group_by(events, lambda e: e.instance).items():
        servers, groups = {server}, set(
            drop_nulls(e.text("group_id") for e in server_events)
        )
        for overlapping_cluster in [
            cluster for cluster in clusters if cluster[1] & groups
        ]:
            clusters.remove(overlapping_cluster)
            servers, groups = (
                servers | overlapping_cluster[0],
                groups | overlapping_cluster[1],
            )
        clusters.append((servers, groups))
    error_counts = Counter(
        e.instance for e in deduplicate_events(fleet.events, "availability_errors")
    )
    return [
        {
            "sql_instance": server,
            "cluster_id": min(servers),
            "cluster_instances": len(servers),
            "cluster_groups": len(groups),
            "cluster_errors": sum(error_counts[member] for member in servers),
        }
        for servers, groups in clusters
        if groups
        for server in servers
    ]


def compute_segment_lengths(values, penalty=2500, min_size=6):
    """Return the segment lengths produced by binary segmentation of ``values``."""
    n = len(values)
    prefix_sums = [0, *accumulate(values)]
    split_scores = {
        k: Fraction(prefix_sums[k] ** 2, k)
        + Fraction((prefix_sums[n] - prefix_sums[k]) ** 2, n - k)
        for k in range(min_size, n - min_size + 1)
    }
    best_split = max(split_scores, key=split_scores.get, default=None)
    if (
        best_split is None
        or split_scores[best_split] - Fraction(prefix_sums[n] ** 2, n) <= penalty
    ):
        return [n]
    return compute_segment_lengths(
        values[:best_split], penalty, min_size
    ) + compute_segment_lengths(values[best_split:], penalty, min_size)


def load_change_points(fleet):
    cpu_rows = [row for row in fleet.history if row["sql_cpu_utilization"] is not None]
    results = []
    for server, rows in group_by(cpu_rows, lambda row: row["sql_instance"]).items():
        values = [row["sql_cpu_utilization"] for row in rows]
        for start, stop in pairwise([0, *accumulate(compute_segment_lengths(values))]):
            results.append(
                {
                    "sql_instance": server,
                    "started_at": rows[start]["event_time"],
                    "ended_at": rows[stop - 1]["event_time"],
                    "snapshots": stop - start,
                    "mean_sql_cpu": mean(values[start:stop]),
                }
            )
    return results


def build_feature_matrix(fleet):
    """Return the keys and log-transformed features of history rows with no null features."""
    rows = [row for row in fleet.history if None not in map(row.get, FEATURES)]
    values = np.array([[row[name] for name in FEATURES] for row in rows], dtype=float)
    return [key_of(row) for row in rows], np.log1p(np.maximum(values, 0))


def snapshot_anomaly_scores(fleet):
    keys, features = build_feature_matrix(fleet)
    if len(keys) < 2:
        return [key_to_row(key) | {"score": 0.0} for key in keys]
    inverse_cov = np.linalg.pinv(np.cov(features.T), rcond=1e-12, hermitian=True)
    centered = features - features.mean(axis=0)
    return [
        key_to_row(key) | {"score": float(x @ inverse_cov @ x)}
        for key, x in zip(keys, centered)
    ]
