"""Builders for small input tables. All servers, statements and messages in tests are synthetic."""

from datetime import UTC, datetime, timedelta
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq

from fleetvitals import schemas
from fleetvitals.operators import feeds

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "tinyint": pa.int8(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}
SUMMARY_COLUMNS = """long_pending_requests_count long_pending_requests_total_duration average_wait_time
    average_wait_time_delta max_wait_time max_wait_time_delta intensive_queries_count
    intensive_queries_total_cpu_utilisation intensive_queries_total_cpu_ms
    blocking_tasks_list""".split()


def parse_utc(time):
    """A UTC time from ``10:05:29.997`` (on 20 January 2024) or ``2024-01-21 10:05``."""
    if isinstance(time, datetime):
        return time
    return datetime.fromisoformat(
        time if "-" in time else f"2024-01-20 {time}"
    ).replace(tzinfo=UTC)


def stamp(time):
    """Format a time as a SQL Server event timestamp (ISO 8601 with milliseconds)."""
    return parse_utc(time).isoformat(timespec="milliseconds").replace("+00:00", "Z")


def element(tag, /, *children, **attributes):
    """Build an XML element string, omitting attributes that are None."""
    attrs_xml = "".join(
        f" {k}={quoteattr(str(v))}" for k, v in attributes.items() if v is not None
    )
    return (
        f"<{tag}{attrs_xml}>{''.join(children)}</{tag}>"
        if children
        else f"<{tag}{attrs_xml}/>"
    )


def make_log_row(feed, time, body, server="alpha", **columns):
    """Build an event log row with ``body`` as its payload, exported one minute after ``time``."""
    return {
        "sql_instance": server,
        "session_name": feed.session_name,
        "file_name": f"{feed.session_name}_0_1.xel",
        "object_name": feed.object_name,
        "event_ts": parse_utc(time),
        "event_data": element(
            "event", body, name=feed.object_name, timestamp=stamp(time)
        ),
        "exported_at": parse_utc(time) + timedelta(minutes=1),
    } | columns


def make_fields_xml(**values):
    """Build the XML body of a flat event, omitting values that are None."""
    return "".join(
        element("data", element("value", escape(str(value))), name=name)
        for name, value in values.items()
        if value is not None
    )


def component(time, xml, **columns):
    """Build a log row with one diagnostic component."""
    body = make_fields_xml(state=1) + element(
        "data", element("value", xml), name="data"
    )
    return make_log_row(feeds.COMPONENT_RESULTS, time, body, **columns)


def make_top_waits_xml(**waits):
    """Build a ``topWaits`` element from wait types and their (average, max) wait times."""
    wait_elements = (
        element(
            "wait",
            waitType=name,
            waits=1,
            averageWaitTime=avg_time,
            maxWaitTime=max_time,
        )
        for name, (avg_time, max_time) in waits.items()
    )
    return element(
        "topWaits", element("nonPreemptive", element("byDuration", *wait_elements))
    )


def snapshot(time, *children, cpu=40, lacking=None, **columns):
    """Build a snapshot's four component rows, omitting the one named by ``lacking``, if any.

    ``children`` are nested in the ``queryProcessing`` element.
    """
    components = {
        "system": element("system", systemCpuUtilization=55, sqlCpuUtilization=cpu),
        "resource": element("resource", outOfMemoryExceptions=0),
        "ioSubsystem": element("ioSubsystem", intervalLongIos=0),
        "queryProcessing": element(
            "queryProcessing", *children, maxWorkers=512, pendingTasks=0
        ),
    }
    return [
        component(time, xml, **columns)
        for tag, xml in components.items()
        if tag != lacking
    ]


def reading(time, cpu=10, **columns):
    """Build a scheduler monitor log row with one CPU reading."""
    return make_log_row(
        feeds.SCHEDULER_MONITOR,
        time,
        make_fields_xml(process_utilization=cpu),
        **columns,
    )


def make_history_row(time, server="alpha", **metrics):
    """Build a history row from ``metrics``. Summary columns default to 0, other metrics to null."""
    return (
        {"sql_instance": server, "event_time": parse_utc(time)}
        | dict.fromkeys(SUMMARY_COLUMNS, 0)
        | metrics
    )


def make_arrow_table(name, rows):
    """Build an Arrow table from ``rows`` with the schema of the input table ``name``."""
    columns = {
        column: _ARROW_TYPES[dtype]
        for column, dtype in schemas.TABLE_SCHEMAS[name].items()
    }
    return pa.Table.from_pylist(list(rows), pa.schema(columns))


def table(spark, name, rows):
    """Build a DataFrame from ``rows`` with the schema of the input table ``name``."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(directory, **tables):
    """Write every input table to ``directory`` as Parquet. Omitted tables are written empty."""
    for name in schemas.TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{directory}/{name}.parquet"
        )
    return str(directory)
