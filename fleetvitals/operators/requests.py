"""Build reports and feeds for each server's current log file or for a batch of requests.

A request specifies a server, a file selector per session, a time window and whether to include
XML. Requests are independent, but an event shared by several of them is parsed only once.

Events are joined to requests on file and day. This spreads a frequently requested file across many
tasks and avoids comparing an event with requests for other days. The days in each file are found
without reading XML, and partition pruning skips all other days if the log is partitioned by date.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, expr, isnull, lit, when

from fleetvitals.functions.text import file_name
from fleetvitals.functions.time import (
    MIN_TIMESTAMP,
    MAX_TIMESTAMP,
    timestamp_literal,
    round_event_time,
    utc_date,
)
from fleetvitals.operators import report
from fleetvitals.operators.condensed import CondensedLog
from fleetvitals.operators.feeds import (
    AVAILABILITY_FEEDS,
    HEALTH_SESSION,
    REPORT_FEEDS,
    SCHEDULER_MONITOR,
    Feed,
    feed_predicate,
    select_feeds,
)
from fleetvitals.operators.joins import join_skewed
from fleetvitals.operators.screening import LENIENT_POLICY, InputPolicy
from fleetvitals.schemas import XML_COLUMNS
from fleetvitals.sources.catalogue import (
    SELECTOR_COLUMNS,
    SESSIONS,
    Catalogue,
    resolve_current_file,
    resolve_request_files,
)
from fleetvitals.storage.workspace import materialize_lookup, materialize

Selector = str | int | None

_FILE_KEY = ["sql_instance", "session_name", "file_name"]
_FILE_DAY_KEY = [*_FILE_KEY, "day"]
_REQUEST_COLUMNS = ["request_id", "date_from", "date_to", "include_xml"]

_LEAD_START = f"date_from - INTERVAL {SCHEDULER_MONITOR.lead.seconds} SECONDS"
_IS_SCHEDULER_EVENT = f"feed = '{SCHEDULER_MONITOR.name}'"
_IN_WINDOW = (
    f"event_ts BETWEEN IF({_IS_SCHEDULER_EVENT}, {_LEAD_START}, date_from) AND date_to"
)


def current_file_report(
    raw_events: DataFrame,
    sessions: DataFrame,
    targets: DataFrame,
    policy: InputPolicy = LENIENT_POLICY,
) -> DataFrame:
    """Build the health report for the file each server's health session is currently writing."""
    current_files = resolve_current_file(
        sessions.filter(col("name") == HEALTH_SESSION), targets
    )
    current_files = current_files.withColumn("file_name", expr(file_name("path")))
    return report.health_report(
        filter_events_by_files(raw_events, current_files), policy=policy
    )


def resolve_requests(
    requests: DataFrame, catalogue: Catalogue, sessions: Sequence[str] = SESSIONS
) -> DataFrame:
    """Apply request defaults, resolve the file selectors and materialize the result."""
    requests = requests.withColumns(
        {
            "date_from": coalesce("date_from", timestamp_literal(MIN_TIMESTAMP)),
            "date_to": coalesce("date_to", timestamp_literal(MAX_TIMESTAMP)),
            "include_xml": coalesce("include_xml", lit(True)),
        }
    )
    return materialize(resolve_request_files(requests, catalogue, sessions))


def rejected_requests(resolved: DataFrame) -> DataFrame:
    """Return the requests that reference a missing file."""
    return resolved.filter("status = 'missing'").selectExpr(
        "request_id", "sql_instance", "session_name", "selector AS missing_path"
    )


def filter_events_by_files(events: DataFrame, selected_files: DataFrame) -> DataFrame:
    """Return the log rows that came from any of ``selected_files``."""
    events = join_skewed(
        events,
        materialize_lookup(selected_files.select(*_FILE_KEY)),
        _FILE_KEY,
        "left_semi",
    )
    return _prune_date_partitions(events, _with_day(events))


def filter_events_by_selectors(
    raw_events: DataFrame,
    catalogue: Catalogue | None,
    selectors: Mapping[str, Selector],
) -> DataFrame:
    """Return the log rows from the files matching each session's selector on every server.

    Raises ``FileNotFoundError`` if a path is not found on any server. Without a ``catalogue``, the
    file list is derived from the log and the latest file is treated as current.
    """
    if catalogue is None:
        catalogue = Catalogue.of_log(raw_events)
        selectors = {
            name: 1 if _is_current(value) else value
            for name, value in selectors.items()
        }
    servers = catalogue.sessions.select("sql_instance").union(
        catalogue.log_files.select("sql_instance")
    )
    requests = servers.distinct().withColumns(
        {
            SELECTOR_COLUMNS[name]: lit(value).cast("string")
            for name, value in selectors.items()
        }
    )
    resolved = materialize(resolve_request_files(requests, catalogue, list(selectors)))
    selector_status = resolved.groupBy("session_name", "selector").agg(
        expr("every(status = 'missing') AS nowhere")
    )
    if missing := selector_status.filter("nowhere").first():
        raise FileNotFoundError(
            f"no server has the {missing.session_name} file {missing.selector}"
        )
    return filter_events_by_files(raw_events, resolved.filter("status = 'ok'"))


def retrospective_report(
    raw_events: DataFrame, resolved: DataFrame, policy: InputPolicy = LENIENT_POLICY
) -> DataFrame:
    """Build the health report for each resolved request. XML columns are null unless requested."""
    log = condense_by_request(
        raw_events, resolved, report.parse_for_report, policy, "include_xml"
    )
    return report_by_request(log)


def condense_by_request(
    raw_events: DataFrame,
    resolved: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
    policy: InputPolicy = LENIENT_POLICY,
    scheduler_predicate: str = "true",
) -> CondensedLog:
    """Build a condensed log of each request's components and scheduler events.

    Scheduler events are included only where the SQL expression ``scheduler_predicate`` is true.
    """
    events, requests = _prepare_request_join(raw_events, resolved, REPORT_FEEDS)
    is_requested = expr(
        f"{_IN_WINDOW} AND (NOT {_IS_SCHEDULER_EVENT} OR {scheduler_predicate})"
    )
    events = join_skewed(
        events, requests, _FILE_DAY_KEY, "left_semi", is_requested | isnull("event_ts")
    )
    # Malformed events match no request here, so the left join emits each once for the input policy.
    parsed = join_skewed(
        parse(events), requests, _FILE_DAY_KEY, "left", is_requested & isnull("reason")
    )
    group_keys = ("request_id", "sql_instance", "include_xml", "date_from")
    return CondensedLog.store(parsed, policy, group_keys)


def report_by_request(log: CondensedLog) -> DataFrame:
    """Build the report from a :func:`condense_by_request` log with summarized components."""
    interval_rows = log.rows.filter(col("event_time") >= round_event_time("date_from"))
    report_df = report.assemble_report(CondensedLog(interval_rows, log.by[:-1]))
    optional_xml_columns = {
        name: when(col("include_xml"), col(name)) for name in XML_COLUMNS
    }
    return report_df.withColumns(optional_xml_columns).drop("include_xml")


def select_requested_feeds(
    raw_events: DataFrame, resolved: DataFrame, feeds: Sequence[Feed]
) -> DataFrame:
    """Select the rows of ``feeds`` in each request's files and window, with its ``request_id``."""
    events, requests = _prepare_request_join(raw_events, resolved, feeds)
    return join_skewed(events, requests, _FILE_DAY_KEY, where=expr(_IN_WINDOW))


def availability_feeds(raw_events: DataFrame, resolved: DataFrame) -> DataFrame:
    """Return the replica, DDL and error events in each resolved request's files and window."""
    return select_requested_feeds(raw_events, resolved, AVAILABILITY_FEEDS).select(
        "request_id", "sql_instance", "feed", "event_ts", "event_data"
    )


def _is_current(selector: Selector) -> bool:
    return selector is None or str(selector).lower() == "current"


def _prepare_request_join(
    raw_events: DataFrame, resolved: DataFrame, feeds: Sequence[Feed]
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate events of ``feeds`` and the requests to join them to.

    Each request is expanded to one row per file and day in its window on which that file has
    events. If a file has events with an unknown day, the request also gets a row with a null day.
    """
    events = _with_day(raw_events.filter(feed_predicate(feeds)))
    valid_requests = resolved.filter(
        f"status = 'ok' AND {_LEAD_START} <= date_to"
    ).select(*_FILE_KEY, *_REQUEST_COLUMNS)
    events = events.filter(_in_date_range(*map(lit, _get_date_range(valid_requests))))
    file_days = events.select(*_FILE_DAY_KEY).distinct()
    in_window = _in_date_range(utc_date(_LEAD_START), utc_date("date_to"))
    requests = materialize_lookup(
        join_skewed(valid_requests.distinct(), file_days, _FILE_KEY, where=in_window)
    )
    return (
        select_feeds(
            _prune_date_partitions(events, requests), feeds, keep_untimed=True
        ),
        requests,
    )


def _get_date_range(requests: DataFrame) -> tuple:
    return requests.agg(
        F.min(utc_date(_LEAD_START)), F.max(utc_date("date_to"))
    ).first()


def _in_date_range(first_day: Column, last_day: Column) -> Column:
    return isnull("day") | col("day").between(first_day, last_day)


def _with_day(raw_events: DataFrame) -> DataFrame:
    """Add a ``day`` column, which is null if it cannot be derived without reading XML."""
    if "event_date" in raw_events.columns:
        return raw_events.withColumn("day", col("event_date"))
    has_valid_ts = col("event_ts").between(
        timestamp_literal(MIN_TIMESTAMP), timestamp_literal(MAX_TIMESTAMP)
    )
    return raw_events.withColumn("day", when(has_valid_ts, utc_date("event_ts")))


def _prune_date_partitions(events: DataFrame, requested_days: DataFrame) -> DataFrame:
    """Prune a date-partitioned log to ``requested_days``, assumed few enough to collect."""
    if "event_date" not in events.columns:
        return events
    (days,) = requested_days.agg(collect_set("day")).first()
    return events.filter(isnull("event_date") | col("event_date").isin(days))
