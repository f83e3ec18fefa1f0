"""Incremental processing index for an event log, used to avoid reparsing events on every run.

The index has two row types. A *watermark* row holds the latest export time processed for a server
(``mark``) and a checksum of the rows up to it. A *minute* row holds the first export time, the
components present and the wait list for one server, feed and minute. The index stores no XML.

A run reads each server's rows after its watermark. Older rows are reread only if their minute
received a new row or is needed by a snapshot that has not been stored yet. If the checksum no
longer matches, e.g. because of a late-arriving export, that server is fully reprocessed. The index
is therefore only an optimization: results are the same whether it is current, stale or missing.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from fleetvitals.functions.time import (
    TimestampLike,
    timestamp_literal,
    round_event_time,
)
from fleetvitals.operators import report, scheduler, waits
from fleetvitals.operators.components import IS_COMPLETE, QUERY_PROCESSING
from fleetvitals.operators.condensed import CondensedLog
from fleetvitals.operators.feeds import (
    COMPONENT_RESULTS,
    REPORT_FEEDS,
    SCHEDULER_MONITOR,
    feed_predicate,
)
from fleetvitals.operators.joins import join_skewed
from fleetvitals.operators.screening import LENIENT_POLICY, InputPolicy
from fleetvitals.schemas import INSTANCE_KEY
from fleetvitals.storage.history import FIRST_COLLECTION, resume_points
from fleetvitals.storage.workspace import materialize_lookup

LOG_INDEX_SCHEMA = {
    "sql_instance": "string",
    "mark": "timestamp",
    "checksum": "decimal(38, 0)",
    "feed": "string",
    "event_time": "timestamp",
    "first_export": "timestamp",
    "present": "int",
    "waits": (
        "array<struct<wait_type: string, waits: bigint,"
        " average_wait_time: bigint, max_wait_time: bigint>>"
    ),
}

_MINUTE_KEY = ["sql_instance", "feed", "event_time"]
_RESUME_COLUMNS = ("sql_instance", "date_from")


@dataclass(frozen=True)
class Increment:
    """An incremental batch: the parsed rows (``log``) and skipped index minutes (``unread``)."""

    log: CondensedLog
    servers: DataFrame
    unread: DataFrame | None

    @classmethod
    def read(
        cls,
        raw_events: DataFrame,
        history: DataFrame,
        index: DataFrame | None = None,
        *,
        date_to: TimestampLike | None = None,
        include_xml: bool = True,
        cutoff: datetime | None = None,
        policy: InputPolicy = LENIENT_POLICY,
    ) -> "Increment":
        """Parse the events needed for snapshots newer than ``history`` and not before ``cutoff``.

        ``policy`` is applied to every row that ``index`` does not cover, regardless of event time.
        """
        servers = _compute_watermarks(raw_events, index, f"{date_to} {include_xml}")
        servers = materialize_lookup(_with_resume_point(servers, history, cutoff))
        events = report.select_report_events(raw_events, None, date_to, include_xml)
        events = join_skewed(
            events, servers.select(*_RESUME_COLUMNS, "read_after"), INSTANCE_KEY
        )
        events = events.withColumn(
            "is_new", expr("(exported_at <= read_after) IS NOT TRUE")
        )
        unread = None
        if index is not None:
            resumed = servers.filter("read_after IS NOT NULL").select(
                *_RESUME_COLUMNS, "first_new"
            )
            minutes = join_skewed(
                index.filter("feed IS NOT NULL"), resumed, INSTANCE_KEY
            )
            events, unread = _select_events_to_parse(events, servers, minutes)
        parsed = report.parse_for_report(events).filter("is_new OR reason IS NULL")
        extra_aggs = ["min(exported_at) AS first_export"]
        return cls(
            CondensedLog.store(
                parsed, policy, _RESUME_COLUMNS, include_xml, extra_aggs
            ),
            servers,
            unread,
        )

    def new_snapshots(self) -> DataFrame:
        """Return the report rows at or after each server's resume point."""
        prior_state = {}
        if self.unread is not None:
            indexed = self.unread.withColumn(QUERY_PROCESSING.column, struct("waits"))
            samples = waits.wait_details(indexed, _RESUME_COLUMNS)
            baseline_samples = waits.get_latest_samples(
                samples.filter("event_time < date_from"), by=_RESUME_COLUMNS
            )
            window_samples = samples.filter("event_time >= date_from").withColumn(
                "appearances", lit(1)
            )
            prior_state["earlier_waits"] = baseline_samples.union(
                window_samples.select(baseline_samples.columns)
            )
            prior_state["earlier_ends"] = scheduler.interval_ends(
                indexed.filter("is_open"), _RESUME_COLUMNS
            )
        report_df = report.assemble_report(self.log, **prior_state)
        return report_df.filter("event_time >= date_from").drop("date_from")

    def updated_index(self) -> DataFrame:
        """Return the index rows for the next run."""
        snapshots = self.log.snapshots().withColumns(
            {
                "feed": lit(COMPONENT_RESULTS.name),
                "waits": col("query_processing.waits"),
            }
        )
        scheduler_minutes = (
            self.log.rows.filter("reading.event_ts IS NOT NULL")
            .groupBy(
                "sql_instance", lit(SCHEDULER_MONITOR.name).alias("feed"), "event_time"
            )
            .agg(F.min("first_export").alias("first_export"))
        )
        minutes = snapshots.select(*_MINUTE_KEY, "first_export", "present", "waits")
        if self.unread is not None:
            minutes = minutes.union(self.unread.select(minutes.columns))
        watermarks = self.servers.select("sql_instance", "mark", "checksum")
        minutes = minutes.unionByName(scheduler_minutes, allowMissingColumns=True)
        return minutes.unionByName(watermarks, allowMissingColumns=True).hint(
            "rebalance"
        )


def _compute_watermarks(
    raw_events: DataFrame, index: DataFrame | None, options: str
) -> DataFrame:
    """Return each server's new watermark, its old one (``read_after``) if valid, and ``first_new``.

    Scans the whole log without reading its XML. Changing ``options`` invalidates all watermarks.
    """
    events = raw_events.filter(feed_predicate(REPORT_FEEDS))
    if index is None:
        events = events.selectExpr("*", "timestamp(NULL) AS mark", "NULL AS checksum")
    else:
        watermarks = index.filter("feed IS NULL").select(
            "sql_instance", "mark", "checksum"
        )
        events = join_skewed(
            events, materialize_lookup(watermarks), INSTANCE_KEY, "left"
        )
    row_hash = xxhash64(
        "file_name", "object_name", "event_ts", "exported_at", lit(options)
    )
    checksum_matches = "sum(IF(exported_at <= mark, trace, 0)) = max(checksum)"
    first_new_export = "min(exported_at) FILTER (WHERE exported_at > mark)"
    return (
        events.withColumn("trace", row_hash.cast("decimal(28, 0)"))
        .groupBy("sql_instance")
        .agg(
            expr(f"IF({checksum_matches}, max(mark), NULL) AS read_after"),
            expr(
                f"IF({checksum_matches}, {first_new_export}, min(exported_at)) AS first_new"
            ),
            F.max("exported_at").alias("mark"),
            F.sum("trace").alias("checksum"),
        )
    )


def _with_resume_point(
    servers: DataFrame, history: DataFrame, cutoff: datetime | None
) -> DataFrame:
    start = coalesce("date_from", timestamp_literal(FIRST_COLLECTION))
    start = greatest(start, timestamp_literal(cutoff)) if cutoff else start
    return servers.join(resume_points(history), "sql_instance", "left").withColumn(
        "date_from", start
    )


def _select_events_to_parse(
    events: DataFrame, servers: DataFrame, minutes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the events to parse and the indexed ``minutes`` that do not need reparsing."""
    events = events.withColumn("event_time", round_event_time())
    new_events = _filter_events_since(events, servers.select("first_new")).filter(
        "is_new"
    )
    changed_minutes = (
        new_events.select(*_MINUTE_KEY).distinct().withColumn("is_touched", lit(True))
    )

    is_pending = f"{IS_COMPLETE} AND event_time >= date_from"
    is_prior_end = f"{QUERY_PROCESSING.is_present} AND event_time < date_from"
    server_state = minutes.groupBy("sql_instance").agg(
        expr(f"max(event_time) FILTER (WHERE {is_prior_end}) AS last_end"),
        expr(f"any(first_new IS NOT NULL OR {is_pending}) AS has_work"),
    )
    minutes = join_skewed(
        minutes, materialize_lookup(server_state), INSTANCE_KEY
    ).withColumn("is_open", expr("(event_time < last_end) IS NOT TRUE"))
    is_unassigned = f"feed = '{SCHEDULER_MONITOR.name}' AND is_open AND has_work"
    minutes_to_reparse = materialize_lookup(
        minutes.join(materialize_lookup(changed_minutes), _MINUTE_KEY, "left")
        .filter(f"is_touched OR {is_pending} OR {is_unassigned}")
        .select(*_MINUTE_KEY, "first_export")
    )
    export_times = servers.select("first_new").union(
        minutes_to_reparse.select("first_export")
    )
    events = join_skewed(
        _filter_events_since(events, export_times),
        minutes_to_reparse,
        _MINUTE_KEY,
        "left",
    )
    return (
        events.filter("is_new OR first_export IS NOT NULL").drop(
            "event_time", "first_export"
        ),
        minutes.join(minutes_to_reparse, _MINUTE_KEY, "left_anti"),
    )


def _filter_events_since(events: DataFrame, export_times: DataFrame) -> DataFrame:
    """Return the events exported at or after the earliest of ``export_times``.

    The bound is collected as a literal so that the predicate is pushed down to the scan.
    """
    (earliest,) = export_times.agg(unix_micros(F.min(export_times.columns[0]))).first()
    return events.filter(
        col("exported_at") >= timestamp_micros(lit(earliest).cast("long"))
    )
