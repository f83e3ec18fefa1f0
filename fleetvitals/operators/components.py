"""Parsing of diagnostic component events and their aggregation into snapshots.

About every five minutes a server logs four events, one per component. Events that round to the
same minute form one snapshot. A *snapshots* DataFrame has one row per server and minute, with a
struct column for each component, which is null where that component was not logged.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from fleetvitals.functions import markup, xml
from fleetvitals.functions.text import let, quote, struct
from fleetvitals.functions.time import round_event_time
from fleetvitals.functions.xml import Repeated, Value
from fleetvitals.operators.feeds import COMPONENT_RESULTS, select_feeds
from fleetvitals.operators.fields import ENVELOPE, data_value_sql
from fleetvitals.operators.parsing import with_struct_fields
from fleetvitals.schemas import INSTANCE_KEY, SNAPSHOT_KEY


@dataclass(frozen=True)
class Component:
    """A diagnostic event type, with its XML element, column and bit in the ``present`` bitmask.

    ``layout`` maps field names to XML paths. Repeated fields named in ``skipped`` are not parsed.
    """

    element: str
    column: str
    bit: int
    layout: xml.Layout
    skipped: Collection[str] = ()

    @property
    def source_column(self) -> str:
        """The snapshot column that holds this component's raw event XML."""
        return f"{self.column}_source"

    @property
    def is_present(self) -> str:
        """SQL predicate matching snapshots that contain this component."""
        return f"present & {self.bit} > 0"

    @property
    def may_be_in_event(self) -> str:
        """SQL prefilter that excludes most events of other components without parsing them."""
        return f"contains(event_data, '<{self.element}')"

    @property
    def wanted(self) -> xml.Layout:
        """The layout without the skipped fields."""
        return {
            name: field
            for name, field in self.layout.items()
            if name not in self.skipped
        }

    def reading(self, *field_names: str) -> "Component":
        """Return a copy that parses all scalar fields but only the named repeated fields.

        The parser skips an element several times faster than it converts one. Numbers in skipped
        fields are still validated.
        """
        repeated = {
            name for name, field in self.layout.items() if isinstance(field, Repeated)
        }
        return replace(self, skipped=repeated - set(field_names))


# The element and attribute names below match the XML that the servers emit.
IO_SUBSYSTEM = Component(
    "ioSubsystem",
    "io_subsystem",
    bit=1,
    layout={
        "io_latch_timeouts": Value("@ioLatchTimeouts"),
        "interval_long_ios": Value("@intervalLongIos"),
        "total_long_ios": Value("@totalLongIos"),
        "pending_requests": Repeated(
            "longestPendingRequests/pendingRequest",
            {
                "duration": Value("@duration"),
                "file_path": Value("@filePath", "string"),
                "session_file_path": Value("@system_health_session_filePath", "string"),
                "offset": Value("@offset"),
                "handle": Value("@handle", "string"),
            },
        ),
    },
)
QUERY_PROCESSING = Component(
    "queryProcessing",
    "query_processing",
    bit=2,
    layout={
        "max_workers": Value("@maxWorkers"),
        "workers_created": Value("@workersCreated"),
        "workers_idle": Value("@workersIdle"),
        "pending_tasks": Value("@pendingTasks"),
        "waits": Repeated(
            "topWaits/nonPreemptive/byDuration/wait",
            {
                "wait_type": Value("@waitType", "string"),
                "waits": Value("@waits"),
                "average_wait_time": Value("@averageWaitTime"),
                "max_wait_time": Value("@maxWaitTime"),
            },
        ),
        "cpu_requests": Repeated(
            "cpuIntensiveRequests/request",
            {
                "session_id": Value("@sessionId", "int"),
                "request_id": Value("@requestId", "int"),
                "command": Value("@command", "string"),
                "task_address": Value("@taskAddress", "string"),
                "cpu_utilization": Value("@cpuUtilization"),
                "cpu_time_ms": Value("@cpuTimeMs"),
            },
        ),
        "blocked_reports": Repeated(
            "blockingTasks/blocked-process-report",
            {
                "blocked_spid": Value("blocked-process/process/@spid", strict=False),
                "blocking_spid": Value("blocking-process/process/@spid", strict=False),
                "wait_time": Value("blocked-process/process/@waittime", strict=False),
                "wait_resource": Value(
                    "blocked-process/process/@waitresource", "string"
                ),
                "lock_mode": Value("blocked-process/process/@lockMode", "string"),
            },
        ),
        "blocked_statements": Repeated(
            "blockingTasks/blocked-process-report",
            {
                "statement": Value("blocked-process/process/inputbuf/text()", "string"),
                "wait_time": Value("blocked-process/process/@waittime", strict=False),
            },
        ),
        "entry_points": Repeated(
            "pendingTasks/entryPoint",
            {
                "entry_point": Value("@name", "string"),
                "tasks": Value("@count", strict=False),
            },
        ),
    },
    skipped={"blocked_statements", "entry_points"},
)
RESOURCE = Component(
    "resource",
    "resource",
    bit=4,
    layout={
        "out_of_memory_exceptions": Value("@outOfMemoryExceptions"),
        "process_out_of_memory_period": Value("@processOutOfMemoryPeriod"),
        "memory_reports": Repeated(
            "memoryReport",
            {
                "report_name": Value("@name", "string"),
                "entries": Repeated(
                    "entry",
                    {
                        "description": Value("@description", "string"),
                        "value": Value("@value"),
                    },
                ),
            },
        ),
    },
)
SYSTEM = Component(
    "system",
    "system",
    bit=8,
    layout={
        "system_cpu_utilization": Value("@systemCpuUtilization"),
        "sql_cpu_utilization": Value("@sqlCpuUtilization"),
        "page_faults": Value("@pageFaults", "int"),
        "bad_pages_detected": Value("@BadPagesDetected", "int"),
        "bad_pages_fixed": Value("@BadPagesFixed", "int"),
    },
)
COMPONENTS = (IO_SUBSYSTEM, QUERY_PROCESSING, RESOURCE, SYSTEM)

# Projections for jobs that need few or none of the repeated fields.
COUNTERS = tuple(component.reading() for component in COMPONENTS)
COUNTERS_AND_BLOCKING = tuple(
    component.reading("blocked_reports") for component in COMPONENTS
)
WAITS = QUERY_PROCESSING.reading("waits")
CPU_REQUESTS = QUERY_PROCESSING.reading("cpu_requests")
BLOCKED_REPORTS = QUERY_PROCESSING.reading("blocked_reports")
BLOCKED_STATEMENTS = QUERY_PROCESSING.reading("blocked_statements")
ENTRY_POINTS = QUERY_PROCESSING.reading("entry_points")

ALL_PRESENT_MASK = sum(component.bit for component in COMPONENTS)
IS_COMPLETE = f"present = {ALL_PRESENT_MASK}"


def parse_events(
    events: DataFrame, components: Sequence[Component] = COMPONENTS
) -> DataFrame:
    """Validate and parse log rows whose ``event_ts`` has been populated. No rows are dropped.

    Adds ``event_time``; ``reason``, the validation error, or null for a valid event;
    ``component``, the element name if the event is one of ``components``; and one struct column
    per component, populated only for that component's events.
    """
    # In the SQL below, "name" is the event's component and "root" is the parsed event. "root" is
    # null if the event is malformed, or was not requested and so only needs to be validated.
    name_sql = f"IF({COMPONENT_RESULTS.condition}, {markup.extract_component_name('event_data')}, '')"
    elements_sql = ", ".join(quote(component.element) for component in components)
    root_sql = f"IF(name IN ({elements_sql}), {_parse_event_sql(components)}, NULL)"
    reason = f"""CASE WHEN event_data IS NULL OR event_data = '' THEN 'no_data'
                      WHEN root IS NULL AND {xml.parse("event_data", "event", ENVELOPE)} IS NULL
                          THEN 'bad_xml'
                      WHEN event_ts IS NULL THEN 'no_time'
                      WHEN root IS NOT NULL AND {_has_invalid_number(components)} THEN 'bad_number'
                 END"""
    payloads = {
        c.column: f"IF(name = '{c.element}', {_payload_sql(c)}, NULL)"
        for c in components
    }
    struct_sql = struct(
        {"reason": reason, "component": "nvl2(root, name, NULL)", **payloads}
    )
    parsed_df = with_struct_fields(
        events, let("name", name_sql, let("root", root_sql, struct_sql))
    )
    return parsed_df.withColumn("event_time", round_event_time())


def parse_valid_components(
    events: DataFrame, components: Sequence[Component] = COMPONENTS
) -> DataFrame:
    """Return the valid, parsed events of ``components``. Other components are not parsed."""
    if len(components) < len(COMPONENTS):
        events = events.filter(" OR ".join(c.may_be_in_event for c in components))
    parsed_df = parse_events(events, components)
    return parsed_df.filter("reason IS NULL AND component IS NOT NULL")


def parse_components(raw_events: DataFrame) -> DataFrame:
    """Return the latest valid event per server, minute and component, with the candidate count."""
    return (
        parse_valid_components(select_feeds(raw_events, [COMPONENT_RESULTS]), COUNTERS)
        .groupBy("event_time", "sql_instance", "component")
        .agg(
            F.max(F.struct("event_ts", "event_data")).alias("kept"),
            count("*").alias("candidates"),
        )
        .select(*SNAPSHOT_KEY, "component", "kept.*", "candidates")
    )


def align_components(
    events: DataFrame,
    group_keys: Sequence[str] = INSTANCE_KEY,
    extra_aggs: Sequence[str] = (),
) -> DataFrame:
    """Aggregate valid, parsed events into snapshots, including incomplete ones. Supports streaming.

    If a component was logged twice in a minute, the later event is kept, with ties broken by the
    greater ``event_data``. Deduplication and pivoting share one aggregation, so duplicates are
    reduced before the shuffle. ``extra_aggs`` lists additional aggregates for each minute.
    """
    components = [c for c in COMPONENTS if c.column in events.columns]
    latest_aggs = [
        f"max(IF(component = '{c.element}', struct(event_ts, event_data, {c.column}), NULL))"
        f" AS {c.column}"
        for c in components
    ]
    bit_cases = " ".join(f"WHEN '{c.element}' THEN {c.bit}" for c in components)
    present_agg = f"bit_or(CASE component {bit_cases} ELSE 0 END) AS present"
    # This is a sort-based aggregation; leading with time resolves comparisons sooner than leading
    # with the server name.
    return (
        events.groupBy("event_time", *group_keys)
        .agg(*map(expr, (present_agg, *latest_aggs, *extra_aggs)))
        .selectExpr(
            f"* EXCEPT ({', '.join(c.column for c in components)})",
            *(f"{c.column}.{c.column}" for c in components),
            *(f"{c.column}.event_data AS {c.source_column}" for c in components),
        )
    )


def snapshots(raw_events: DataFrame, *components: Component) -> DataFrame:
    """Build snapshots of the given components (all four by default), skipping malformed events."""
    events = select_feeds(raw_events, [COMPONENT_RESULTS])
    return align_components(parse_valid_components(events, components or COMPONENTS))


def _event_layout(components: Sequence[Component]) -> xml.Layout:
    value_layout = {c.column: Repeated(c.element, c.wanted) for c in components}
    return {
        "data": Repeated(
            "data", {**ENVELOPE, "values": Repeated("value", value_layout)}
        )
    }


def _parse_event_sql(components: Sequence[Component]) -> str:
    return xml.parse("event_data", "event", _event_layout(components))


def _payload_sql(component: Component) -> str:
    element = xml.first(data_value_sql("root", "data"), component.element)
    return let("element", element, xml.cast_to_layout("element", component.wanted))


def _has_invalid_number(components: Sequence[Component]) -> str:
    """Build a SQL predicate matching events that contain an invalid integer.

    Few events match the prefilter, so only those are parsed again for exact validation.
    """
    strict_components = [
        replace(c, layout=xml.select_strict_integers(c.layout), skipped=())
        for c in components
    ]
    any_invalid = " OR ".join(
        f"name = '{c.element}' AND "
        + let(
            "element",
            xml.first("content", c.element),
            xml.has_invalid_integer("element", c.layout),
        )
        for c in strict_components
    )
    exact_check = let(
        "content",
        data_value_sql(_parse_event_sql(strict_components), "data"),
        any_invalid,
    )
    return f"{xml.may_have_invalid_integer('event_data', _event_layout(strict_components))} AND {exact_check}"
