"""In-memory input tables, with each event's XML parsed by expat."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from functools import cached_property
from xml.parsers import expat

import pyarrow.parquet as pq

MINUTE = timedelta(minutes=1)
EARLIEST = datetime(1900, 1, 1, tzinfo=UTC)
LATEST = datetime(2099, 12, 31, tzinfo=UTC)

FEEDS = {
    ("system_health", "sp_server_diagnostics_component_result"): "component_results",
    (
        "system_health",
        "scheduler_monitor_system_health_ring_buffer_recorded",
    ): "scheduler_monitor",
    ("system_health", "wait_info"): "wait_info",
    ("system_health", "wait_info_external"): "wait_info_external",
    ("system_health", "memory_broker_ring_buffer_recorded"): "memory_broker",
    ("system_health", "error_reported"): "errors",
    ("AlwaysOn_health", "hadr_db_partner_set_sync_state"): "replica_sync_state",
    ("AlwaysOn_health", "alwayson_ddl_executed"): "availability_ddl",
    ("AlwaysOn_health", "error_reported"): "availability_errors",
}

WAITS_PATH = "topWaits/nonPreemptive/byDuration/wait*"
CPU_REQUESTS_PATH = "cpuIntensiveRequests/request*"
PENDING_REQUESTS_PATH = "longestPendingRequests/pendingRequest*"
BLOCKED_PROCESSES_PATH = "blockingTasks/blocked-process-report*"

# Integer attributes by component and path. An asterisk marks a repeated element.
INTEGER_ATTRIBUTES = {
    "ioSubsystem": {
        "": "ioLatchTimeouts intervalLongIos totalLongIos",
        PENDING_REQUESTS_PATH: "duration offset",
    },
    "queryProcessing": {
        "": "maxWorkers workersCreated workersIdle pendingTasks",
        WAITS_PATH: "waits averageWaitTime maxWaitTime",
        CPU_REQUESTS_PATH: "sessionId requestId cpuUtilization cpuTimeMs",
    },
    "resource": {
        "": "outOfMemoryExceptions processOutOfMemoryPeriod",
        "memoryReport*/entry*": "value",
    },
    "system": {
        "": "systemCpuUtilization sqlCpuUtilization pageFaults BadPagesDetected BadPagesFixed"
    },
}
INT32_ATTRIBUTES = {
    "pageFaults",
    "BadPagesDetected",
    "BadPagesFixed",
    "sessionId",
    "requestId",
}


def parse_integer(text, bits=64):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    return int(text) if -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1) else None


def parse_timestamp(text):
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z", text or "", re.ASCII
    ):
        return None
    try:
        return datetime.fromisoformat(text)
    except ValueError:
        return None


def round_to_minute(timestamp):
    return (timestamp + timedelta(milliseconds=30001)).replace(second=0, microsecond=0)


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)


def drop_nulls(values):
    return [value for value in values if value is not None]


def greatest(values):
    return max(drop_nulls(values), default=None)


def total(values):
    values = drop_nulls(values)
    return sum(values) if values else None


def mean(values):
    values = drop_nulls(values)
    return sum(values) / len(values) if values else None


def subtract_nullable(a, b):
    return None if a is None or b is None else a - b


def select_columns(rows, *columns):
    return [{name: row[name] for name in columns} for row in rows]


def drop_columns(rows, *columns):
    return [
        {name: value for name, value in row.items() if name not in columns}
        for row in rows
    ]


@dataclass
class Element:
    tag: str = ""
    attributes: dict = field(default_factory=dict)
    children: list = field(default_factory=list)
    text: str = ""
    source: str | None = None

    def all(self, path):
        matches = [self]
        for step in filter(None, path.split("/")):
            limit = None if step.endswith("*") else 1
            matches = [
                child
                for parent in matches
                for child in [c for c in parent.children if c.tag == step.rstrip("*")][
                    :limit
                ]
            ]
        return matches

    def first(self, path):
        return next(iter(self.all(path)), Element())

    def get(self, name):
        return self.attributes.get(name)

    def number(self, name):
        return parse_integer(self.get(name), 32 if name in INT32_ATTRIBUTES else 64)


def parse_xml(text, root_tag):
    """Return the root element, or None if the XML is malformed or the root is not ``root_tag``."""
    xml_bytes = (text or "").encode()
    parser = expat.ParserCreate("utf-8")
    stack = [(Element(), 0)]
    tag_pattern = re.compile(rb"""(?:[^>"']+|"[^"]*"|'[^']*')*+>""")

    def handle_start(name, attributes):
        stack.append((Element(name, attributes), parser.CurrentByteIndex))

    def handle_end(name):
        element, start_offset = stack.pop()
        start_tag = tag_pattern.match(xml_bytes, start_offset)
        is_self_closing = start_tag[0].endswith(b"/>")
        end_tag = (
            start_tag
            if is_self_closing
            else tag_pattern.match(xml_bytes, parser.CurrentByteIndex)
        )
        element.source = xml_bytes[start_offset : end_tag.end()].decode()
        stack[-1][0].children.append(element)

    def handle_text(chunk):
        stack[-1][0].text += chunk

    parser.StartElementHandler, parser.EndElementHandler = handle_start, handle_end
    parser.CharacterDataHandler = handle_text
    try:
        parser.Parse(xml_bytes, True)
    except expat.ExpatError:
        return None
    return next(iter(stack[0][0].all(root_tag)), None)


class Event:
    def __init__(self, row):
        self.row = row
        self.instance = row["sql_instance"]
        self.data = row["event_data"]
        feed_key = (row["session_name"], row["object_name"])
        self.feed = FEEDS.get(feed_key)
        self.xml_time = parse_timestamp(
            (self.data or "").partition('timestamp="')[2][:24]
        )
        timestamp = row["event_ts"] or self.xml_time
        self.time = timestamp if timestamp and EARLIEST <= timestamp <= LATEST else None
        self.minute = self.time and round_to_minute(self.time)
        self.key = {"sql_instance": self.instance, "event_time": self.minute}
        self.identity = (self.instance, *feed_key, self.time, self.data)

    @cached_property
    def root(self):
        return parse_xml(self.data, "event")

    def value(self, name):
        matches = (data for data in self.root.all("data*") if data.get("name") == name)
        return next(
            (value for data in matches for value in data.all("value")), Element()
        )

    def text(self, name):
        return self.value(name).text.strip(" \t\r\n") or None

    def number(self, name):
        return parse_integer(self.text(name))

    @cached_property
    def component(self):
        children = (
            self.value("data").children if self.feed == "component_results" else []
        )
        return (
            children[0] if children and children[0].tag in INTEGER_ATTRIBUTES else None
        )

    @cached_property
    def reason(self):
        if not self.data:
            return "no_data"
        if not self.root:
            return "bad_xml"
        if not self.time:
            return "no_time"
        for path, names in (
            INTEGER_ATTRIBUTES[self.component.tag].items() if self.component else ()
        ):
            for element in self.component.all(path):
                if any(
                    n in element.attributes and element.number(n) is None
                    for n in names.split()
                ):
                    return "bad_number"
        return None


def filter_valid_events(events, *feeds):
    return [event for event in events if event.feed in feeds and not event.reason]


def deduplicate_events(events, *feeds):
    return list(
        {
            event.identity: event for event in filter_valid_events(events, *feeds)
        }.values()
    )


def candidates(events):
    components = (
        event
        for event in filter_valid_events(events, "component_results")
        if event.component
    )
    return group_by(components, lambda e: (e.instance, e.minute, e.component.tag))


def kept(events, tag=None):
    """Return the latest valid event per (server, minute, component), sorted by that key."""
    return [
        max(group, key=lambda e: (e.time, e.data))
        for key, group in sorted(candidates(events).items())
        if tag in (None, key[2])
    ]


class Fleet:
    def __init__(self, folder):
        self.folder = str(folder)

    def table(self, name):
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    @cached_property
    def events(self):
        return [Event(row) for row in self.table("raw_events")]

    @cached_property
    def on_time(self):
        return [
            e
            for e in self.events
            if e.time and e.row["exported_at"] <= e.time + 60 * MINUTE
        ]

    @cached_property
    def history(self):
        rows = self.table("snapshot_history")
        return sorted(rows, key=lambda row: (row["sql_instance"], row["event_time"]))
