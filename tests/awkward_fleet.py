"""Generate a small fleet dataset with many edge cases.

All data is synthetic, and much of it is deliberately malformed. Values are sampled from small
sets so that ties, exact threshold values and sequences spanning midnight occur frequently.
"""

import csv
import io
import json
import random
from datetime import timedelta

from fleetvitals import schemas
from fleetvitals.operators import feeds
from tests.builders import (
    parse_utc,
    component,
    element,
    make_fields_xml,
    make_history_row,
    make_log_row,
    stamp,
    write_tables,
)

SERVERS = ("alpha", "Alpha", "büro\\RPT", "o'hare", "zeta 🙂", "ｚeta")
SESSIONS = (feeds.HEALTH_SESSION, feeds.AVAILABILITY_SESSION)

# Each activity period spans one of the jobs' default dates, and most span midnight.
PERIOD_STARTS = (
    "2024-01-11 11:30",
    "2024-01-14 23:30",
    "2024-01-19 23:30",
    "2024-01-31 23:30",
)

STATEMENTS = (
    "SELECT * FROM t1 WHERE id IN (1, 2 ,3,'x')",
    "select * from t22\r\n\twhere id in (7)",
    "  UPDATE Ä SET note = N'it''s <late> & ''open'''  ",
    "EXEC p 'never closed, 12",
    'SELECT ?, ? -- </value> timestamp="',
    "x" * 150_000 + " 1",
    "",
    None,
)


def write_edge_case_fleet(output_dir, seed=0):
    """Write all input tables to ``output_dir``."""
    return _FleetGenerator(seed).write(output_dir)


class _FleetGenerator(random.Random):
    def any(self, *options):
        return self.choice(options)

    def some(self, factory, max_count):
        return [factory() for _ in range(self.randint(0, max_count))]

    def number(self):
        if self.random() < 0.004:
            return self.any("x", "", " 5", "1.0", "--1", "٣", 2**31, 2**63)
        return self.any(0, 1, 2, 3, 5, 8, 13, -4, "+7", "007", None)

    def attributes(self, names):
        return {name: self.number() for name in names.split()}

    def write(self, output_dir):
        raw_events = [
            self.damaged(row)
            for server in SERVERS
            for period_start in PERIOD_STARTS
            for row in self.stretch(server, parse_utc(period_start))
        ]
        raw_events += [
            self.resent(row) for row in self.sample(raw_events, len(raw_events) // 12)
        ]
        self.shuffle(raw_events)
        log_files = list(self.listing())
        return write_tables(
            output_dir,
            raw_events=raw_events,
            snapshot_history=self.history(),
            export_files=[
                self.export(export_id, raw_events) for export_id in range(-1, 18)
            ],
            trace_sessions=self.sessions(),
            session_targets=self.targets(),
            log_files=log_files,
            report_requests=[
                self.request(request_id, log_files) for request_id in range(70)
            ],
        )

    def stretch(self, server, start):
        file_number = self.any(1, 9, 10)
        for step in range(12):
            time = start + timedelta(minutes=5 * step)
            for row in [*self.snapshot(time), *self.flat_events(server, time)]:
                file_number = (
                    file_number if self.random() < 0.99 else self.any(1, 9, 10)
                )
                file_name = f"{row['session_name']}_0_{file_number}.xel"
                yield row | {"sql_instance": server, "file_name": file_name}

    def snapshot(self, time):
        time += timedelta(
            seconds=self.any(0, 0, 0, 10, -10, 29.998, 29.999, -30.001, 60)
        )
        skipped = self.random() < 0.15
        for factory in (
            () if skipped else (self.system, self.resource, self.io, self.processing)
        ):
            for _ in range(self.choices((0, 1, 2), (1, 20, 4))[0]):
                yield component(
                    time + timedelta(milliseconds=self.random() < 0.1), factory()
                )

    def system(self):
        names = "systemCpuUtilization pageFaults BadPagesDetected BadPagesFixed"
        cpu = self.any(10, 79, 80, 95, None)
        return element("system", sqlCpuUtilization=cpu, **self.attributes(names))

    def resource(self):
        def make_entry():
            label = self.choice(
                schemas.MEMORY_COUNTERS[4:8] * 5 + schemas.MEMORY_COUNTERS
            )
            label = label.replace("_", " ")
            label = self.any(
                label, label.upper(), label.title(), f" {label}", "A & B", None
            )
            return element("entry", description=label, value=self.number())

        def make_memory_report():
            name = self.any(
                "Process/System Counts", "Memory Manager", "memory manager", None
            )
            return element("memoryReport", *self.some(make_entry, 6), name=name)

        names = "outOfMemoryExceptions processOutOfMemoryPeriod"
        return element(
            "resource", *self.some(make_memory_report, 4), **self.attributes(names)
        )

    def io(self):
        def make_pending_request():
            return element(
                "pendingRequest",
                filePath=self.any("F:\\a & b.mdf", "/data/é.ldf", "", None, None),
                system_health_session_filePath=self.any("/data/other.ndf", None),
                handle=self.any("0x1", " padded ", None),
                **self.attributes("duration offset"),
            )

        request_lists = self.some(
            lambda: element(
                "longestPendingRequests", *self.some(make_pending_request, 3)
            ),
            2,
        )
        names = "ioLatchTimeouts intervalLongIos totalLongIos"
        return element("ioSubsystem", *request_lists, **self.attributes(names))

    def top_waits(self):
        def make_wait():
            metrics = self.attributes("waits averageWaitTime maxWaitTime")
            wait_type = self.any(
                *"AaB", "LCK_M_X", "LCK_M_S", "X_LCK_", "WRITELOG", "X&Y", "", None
            )
            return element("wait", waitType=wait_type, **metrics)

        def make_wait_group():
            wait_lists = (
                element(tag, *self.some(make_wait, 4))
                for tag in ("byCount", "byDuration") * 2
            )
            return element(
                self.any("nonPreemptive", "nonPreemptive", "preemptive"), *wait_lists
            )

        return element("topWaits", make_wait_group(), *self.some(make_wait_group, 1))

    def processing(self):
        def make_cpu_request():
            return element(
                "request",
                sessionId=self.any(51, 51, 52, None),
                requestId=0,
                command=self.any("SELECT", "a\tb", None),
                taskAddress=self.any("0xA", "0xA", "0xa", None),
                **self.attributes("cpuUtilization cpuTimeMs"),
            )

        def make_process(tag):
            spid = self.any(1, 2, 3, 4, 5, 6, 7, "n/a", None)
            statement = element("inputbuf", "a &lt; b\n<![CDATA[</blockingTasks>]]>")
            wait_attrs = {
                "waittime": self.any(5, "soon"),
                "waitresource": "KEY: <1>",
                "lockMode": "X",
            }
            return element(tag, element("process", statement, spid=spid, **wait_attrs))

        def make_blocked_process_report():
            processes = (
                make_process(tag) for tag in ("blocked-process", "blocking-process")
            )
            return element(
                "blocked-process-report", *(p for p in processes if self.random() < 0.9)
            )

        def make_entry_point():
            return element(
                "entryPoint", name=self.any("Run", "Login", None), count=self.number()
            )

        pending_task_variants = (
            "<pendingTasks />",
            '<pendingTasks n="a/>b"><pendingTasks/><b/></pendingTasks\n>',
            element("pendingTasks", *self.some(make_entry_point, 3)),
        )
        children = [
            self.top_waits(),
            element("cpuIntensiveRequests", *self.some(make_cpu_request, 5)),
            self.choice(pending_task_variants),
            element("blockingTasks", *self.some(make_blocked_process_report, 7)),
            "<!-- <topWaits/> --><topWaitsOld/><other><blockingTasks><x/></blockingTasks></other>",
        ]
        names = "maxWorkers workersCreated workersIdle pendingTasks"
        sampled_children = self.sample(children, self.any(0, 4, 5, 5, 5))
        return element("queryProcessing", *sampled_children, **self.attributes(names))

    def flat_events(self, server, time):
        server_index = SERVERS.index(server)
        group_id = self.any(
            f"g{server_index}",
            f"g{server_index + 1}" if server_index != 3 else "G3",
            None,
        )
        wait_options = {
            "wait_type": ("LCK", "lck", " IO\n", None),
            "duration": (10, 20, 3000, "n/a", None),
            "signal_duration": (1, None),
            "wait_resource": (*["KEY"] * 6, *"abcdefg", "", None),
            "session_id": (51, 51, 52, None),
            "sql_text": STATEMENTS[:5] * 30 + STATEMENTS,
        }
        error_options = {
            "error_number": (1, 2, 3, None),
            "severity": (16, 19, 20, 2**63, None),
            "session_id": (51, 51, 52, None),
            "message": ("Login for 'ann' failed", "Disk 7 is full", "A < B", None),
        }
        options_by_feed = {
            feeds.SCHEDULER_MONITOR: {
                "process_utilization": (0, 59, 60, 79, 80, 99, "?", None)
            },
            feeds.WAIT_INFO: wait_options,
            feeds.WAIT_INFO_EXTERNAL: wait_options,
            feeds.MEMORY_BROKER: {
                "broker": ("CACHE", "CACHE", "cache", None),
                "notification": ("GROW", "SHRINK", "STABLE", "shrink", None),
                "currently_allocated": (5, 900, None),
                "new_target": (1, 2, 3, None),
            },
            feeds.ERRORS: error_options,
            feeds.AVAILABILITY_ERRORS: error_options,
            feeds.REPLICA_SYNC_STATE: {
                "group_id": (group_id,),
                "database_id": (5, 5, 0, None),
                "sync_state": ("SYNCHRONIZED", "SYNCHRONIZED", "SYNCHRONIZING", None),
            },
            feeds.AVAILABILITY_DDL: {
                "group_id": (group_id,),
                "ddl_action": ("alter", None),
                "ddl_phase": ("begin", "commit", "commit", "Commit"),
                "statement": ("one", "two"),
            },
            feeds.CONNECTIVITY: {
                "remote_host": ("app.example", "App.example", None),
                "os_error": (0, 0, 7054, -1, "?", None),
                "login_time_ms": (3, 900, None),
            },
        }
        for feed, options in options_by_feed.items():
            for _ in range(self.any(0, 1, 1, 3)):
                offset = timedelta(
                    seconds=self.any(0, 0, 0.001, -0.001, -30.001, -30.002, 60, 135)
                )
                fields = {name: self.choice(values) for name, values in options.items()}
                yield make_log_row(feed, time + offset, make_fields_xml(**fields))

    def damaged(self, row):
        xml, time = row["event_data"], row["event_ts"]
        second_component = '<system pageFaults="x"/>' if "state" in xml else ""
        valid_payloads = (
            xml.replace("><", ">\r\n  <").replace("<value>\r\n  <!", "<value><!"),
            xml.replace('name="data"', "type='x'\nname = 'data'"),
            xml.replace("<value>", '<type name="t"/><value unit="1">'),
            xml.replace("</value>", "</value><value>2</value>"),
            xml.replace("<data ", '<data name="data"/><data ', 1),
            xml.replace("<value><", "<value><unknown/><", 1),
            xml.replace("></value>", f">{second_component}</value>"),
            f'<?xml version="1.0"?>\n<!-- note -->{xml}\n<!-- end -->',
        )
        malformed_payloads = (
            None,
            "",
            " ",
            xml[: self.randrange(len(xml))],
            xml + "junk",
            xml + xml,
            xml.replace("event", "Event"),
            xml.replace("</data>", "&nbsp;</data>"),
            xml.replace(" name=", ' name="" name=', 1),
        )
        invalid_timestamp = self.any(
            "2024-02-30T00:00:00.000Z", "1899-12-31T23:59:59.999Z", "2024-01-15"
        )
        extreme_timestamps = (
            "2099-12-31 00:00",
            "2099-12-31 00:01",
            "1969-12-31 23:59:29",
        )
        export_lags = (3600, 3600.001, -90_000, 900_000)
        weighted_overrides = (
            ({}, 70),
            ({"event_ts": None}, 8),
            ({"event_data": self.choice(valid_payloads)}, 8),
            ({"event_data": self.choice(malformed_payloads)}, 2),
            (
                {
                    "event_ts": None,
                    "event_data": xml.replace(stamp(time), invalid_timestamp),
                },
                1,
            ),
            ({"event_ts": parse_utc(self.choice(extreme_timestamps))}, 1),
            ({"session_name": self.any("System_Health", *SESSIONS)}, 1),
            ({"exported_at": time + timedelta(seconds=self.choice(export_lags))}, 6),
        )
        return row | self.choices(*zip(*weighted_overrides))[0]

    def resent(self, row):
        delay = timedelta(minutes=self.any(0, 30, 30_000))
        file_name = self.any(row["file_name"], "resent.xel")
        return row | {"exported_at": row["exported_at"] + delay, "file_name": file_name}

    def history(self):
        for server in (*SERVERS[1:], "retired"):
            for period_start in (
                *PERIOD_STARTS[: self.randint(1, 4)],
                "2024-01-12 11:30",
            ):
                time = parse_utc(period_start) - timedelta(minutes=90)
                base_cpu = self.any(10, 85)
                for _ in range(self.any(1, 18, 18, 24)):
                    time += timedelta(minutes=self.any(5, 5, 5, 5, 5, 10, 11, 4))
                    base_cpu = base_cpu if self.random() < 0.9 else self.any(10, 50, 85)
                    yield make_history_row(
                        time, server, **self.stored_figures(server, base_cpu)
                    )

    def stored_figures(self, server, base_cpu):
        integer_columns = (
            name
            for name, dtype in schemas.REPORT_SCHEMA.items()
            if dtype.endswith("int")
        )
        metrics = {
            name: self.any(0, 0, 0, 0, 1, 2, 7, -1, None) for name in integer_columns
        }
        metrics["sql_cpu_utilization"] = self.any(
            base_cpu, base_cpu, base_cpu - 5, base_cpu + 9, base_cpu + 2, None
        )
        metrics["available_physical_memory"] = self.any(
            2**40, 2**40 + 4096, 2**39, None
        )
        if server == "retired":
            metrics |= {
                "sql_cpu_utilization": 80,
                "available_physical_memory": 2**40 + 1,
            }
        metrics["top_waits_list"] = self.any(
            self.top_waits(), self.top_waits()[:-1], "<other/>", None
        )
        return {name: value for name, value in metrics.items() if value is not None}

    def export(self, export_id, raw_events):
        source_row = self.choice(raw_events)
        source_key = {
            name: source_row[name] for name in ("sql_instance", "session_name")
        }
        rows = [row for row in raw_events if source_key.items() <= row.items()][:8]
        rows += map(
            self.damaged,
            self.flat_events(source_row["sql_instance"], parse_utc(PERIOD_STARTS[0])),
        )
        rows += [
            make_log_row(
                feeds.ERRORS,
                "10:00",
                make_fields_xml(message='say "hi",\r\nthen \\" go'),
            )
        ] * 2
        records = [
            {
                "object_name": self.any(*[row["object_name"]] * 9, ""),
                "event_ts": self.any(
                    row["event_ts"] and stamp(row["event_ts"]), None, "yesterday"
                ),
                "event_data": row["event_data"],
            }
            for row in rows
        ]
        file_format = (
            ("jsonl", "csv", "xml")[export_id % 3] if export_id < 17 else "yaml"
        )
        content = self.render(records, file_format)
        return source_key | {
            "export_id": export_id,
            "file_name": f"export_{export_id}.xel",
            "file_format": file_format,
            "exported_at": parse_utc(self.any("10:00", "11:00")),
            "content": {0: None, 1: ""}.get(
                export_id, self.any(content, content[:-20])
            ),
        }

    def render(self, records, file_format):
        newline = self.any("\n", "\r\n")
        if file_format == "xml":
            events = (record["event_data"] or "" for record in records)
            return newline.join(("<events>", *events, "restarted", "</events>"))
        if file_format == "csv":
            buffer = io.StringIO()
            writer = csv.DictWriter(
                buffer, self.sample(list(records[0]), 3), lineterminator=newline
            )
            writer.writeheader()
            buffer.write(f"{newline}restarted{newline}")
            writer.writerows(records)
            return buffer.getvalue()
        lines = [
            json.dumps(record, ensure_ascii=self.any(True, False)) for record in records
        ]
        return newline.join(
            ("", "restarted", "7", f"[{lines[-1]}]", f"{lines[-1]} junk", *lines)
        )

    def sessions(self):
        for server_index, server in enumerate(SERVERS):
            for session_index, name in enumerate((*SESSIONS, "other")):
                if (server_index, session_index) not in ((4, 0), (5, 1)):
                    yield {
                        "sql_instance": server,
                        "name": name,
                        "address": bytes([(session_index + server_index) % 3]),
                    }

    def targets(self):
        for server_index, server in enumerate((*SERVERS, "gone")):
            for session_index, name in enumerate((*SESSIONS, "other")):
                paths = (
                    f"L:\\{name} & co\\{name}_0_9.xel",
                    f"/{name}/{name}_0_10.xel",
                    f"{name}_0_1.xel",
                    f"/{name}/log/old_{name.upper()}_{name}.xel",
                    f"/{name}/unrelated.xel",
                )
                files = (
                    "<File/>",
                    element("File", name=paths[server_index % 5]),
                    '<File name="second"/>',
                )
                xml = element("EventFileTarget", *files)
                target_data = (
                    xml
                    if server_index < 5
                    else self.any(None, xml[:-3], "<EventFileTarget/>")
                )
                address = bytes([(session_index + server_index) % 3])
                row = {"sql_instance": server, "event_session_address": address}
                yield row | {"target_name": "event_file", "target_data": target_data}
                yield row | {"target_name": "ring_buffer", "target_data": xml}

    def listing(self):
        for server in SERVERS:
            for session in SESSIONS:
                names = [f"{session}_0_{n}.xel" for n in (1, 9, 10)]
                names += [f"{session}_0_9.xel".upper(), f"{session}_old", "agent.out"]
                for depth, name in ((d, n) for d in (1, 2, 3) for n in names):
                    if self.random() < 0.9 / depth:
                        yield {
                            "sql_instance": server,
                            "session_name": session,
                            "path": "/log/" + "old/" * (depth - 1) + name,
                            "file_name": name,
                            "depth": depth,
                            "is_file": "." in name,
                        }

    def request(self, request_id, log_files):
        def make_selector():
            edge_case = self.any(
                "0", "002", "9" * 30, " 1", "-1", "", "current ", "/nowhere"
            )
            path = self.choice(log_files)["path"]
            return self.any(
                None, "CURRENT", "*", "*", "*", "1", "2", "3", path, path, edge_case
            )

        def make_date_bound(period_starts):
            offset = timedelta(
                minutes=self.any(10, 30), seconds=self.any(0, -30.001, 10, 29.999, 50)
            )
            return self.any(None, parse_utc(self.choice(period_starts)) + offset)

        return {
            "request_id": request_id,
            "sql_instance": self.any(*SERVERS, SERVERS[0], "unknown"),
            "health_selector": make_selector(),
            "availability_selector": make_selector(),
            "date_from": make_date_bound(PERIOD_STARTS[:3]),
            "date_to": make_date_bound(PERIOD_STARTS[1:]),
            "include_xml": self.any(True, False, None),
        }
