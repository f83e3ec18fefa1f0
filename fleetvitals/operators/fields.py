"""Extract typed fields from the flat feeds: waits, errors, scheduler, brokers and replicas."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from fleetvitals.functions import xml
from fleetvitals.functions.text import (
    digest,
    parse_integer,
    let,
    quote,
    struct,
    trim_whitespace,
)
from fleetvitals.functions.xml import Repeated, Value
from fleetvitals.operators.feeds import Feed, select_feeds
from fleetvitals.operators.parsing import with_struct_fields

# Fields parsed as integers. All others are strings.
INTEGER_FIELDS = frozenset(
    {
        "currently_allocated",
        "database_id",
        "duration",
        "error_number",
        "login_time_ms",
        "new_target",
        "os_error",
        "process_utilization",
        "session_id",
        "severity",
        "signal_duration",
        "system_idle",
    }
)

ENVELOPE = {"name": Value("@name", "string")}
_FIELDS = {
    "data": Repeated("data", {**ENVELOPE, "text": Value("value/text()", "string")})
}


def data_value_sql(root: str, field_name: str) -> str:
    """Return SQL selecting the first ``data[@name=...]/value`` of the parsed event ``root``."""
    data_expr = f"get(filter({root}.data, d -> d.`@name` = '{field_name}' AND d.value IS NOT NULL), 0)"
    return xml.first(data_expr, "value")


def with_fields(events: DataFrame, *field_names: str) -> DataFrame:
    """Drop malformed events and add a column for each named field.

    Each value is the trimmed text of the event's first ``data[@name=...]/value``. Missing values,
    empty values and unparseable integers become null.
    """
    root = xml.parse("event_data", "event", _FIELDS if field_names else ENVELOPE)
    fields_struct = struct(
        {
            "_sound": "root IS NOT NULL",
            **{name: _field_sql(name) for name in field_names},
        }
    )
    return (
        with_struct_fields(events, let("root", root, fields_struct))
        .filter("_sound")
        .drop("_sound")
    )


def with_validated_fields(
    events: DataFrame, fields_by_feed: Mapping[Feed, Sequence[str]]
) -> DataFrame:
    """Add each feed's fields (null for other feeds) and a ``reason`` for malformed rows."""
    feeds_by_field = {}
    for feed, field_names in fields_by_feed.items():
        for name in field_names:
            feeds_by_field.setdefault(name, []).append(quote(feed.name))
    field_exprs = {
        name: f"IF(feed IN ({', '.join(feed_names)}), {_field_sql(name)}, NULL)"
        for name, feed_names in feeds_by_field.items()
    }
    reason_expr = """CASE WHEN event_data IS NULL OR event_data = '' THEN 'no_data'
                     WHEN root IS NULL THEN 'bad_xml'
                     WHEN event_ts IS NULL THEN 'no_time'
                END"""
    root = xml.parse("event_data", "event", _FIELDS)
    return with_struct_fields(
        events, let("root", root, struct({"reason": reason_expr, **field_exprs}))
    )


def select_valid_events(
    raw_events: DataFrame, feeds: Sequence[Feed], *field_names: str
) -> DataFrame:
    """Return valid events from ``feeds`` with the named fields. Duplicates are retained."""
    events = with_fields(select_feeds(raw_events, feeds), *field_names)
    return events.selectExpr(
        "sql_instance", "feed", "event_ts", "event_data", *field_names
    )


def select_distinct_events(
    raw_events: DataFrame, feeds: Sequence[Feed], *field_names: str
) -> DataFrame:
    """Return the deduplicated output of :func:`select_valid_events`.

    ``event_digest`` replaces ``event_data`` to avoid shuffling the XML.
    """
    events = select_valid_events(raw_events, feeds, *field_names)
    events = events.selectExpr(
        "* EXCEPT (event_data)", f"{digest('event_data')} AS event_digest"
    )
    return events.distinct()


def _field_sql(field_name: str) -> str:
    text_expr = trim_whitespace(xml.first(data_value_sql("root", field_name), "text()"))
    if field_name in INTEGER_FIELDS:
        return parse_integer(text_expr)
    return let("text", text_expr, "IF(text = '', NULL, text)")
