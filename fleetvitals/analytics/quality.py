"""Data quality checks on the event log and history: completeness, timeliness and consistency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, floor, isnull

from fleetvitals.functions.text import digest
from fleetvitals.functions.time import seconds_between, utc_date
from fleetvitals.operators.components import ALL_PRESENT_MASK, COMPONENTS, IS_COMPLETE
from fleetvitals.operators.feeds import with_event_ts
from fleetvitals.operators.series import Series
from fleetvitals.schemas import (
    COMPACT_REPORT_SCHEMA,
    EVENT_KEY,
    INSTANCE_KEY,
    SNAPSHOT_KEY,
)
from fleetvitals.sources.catalogue import list_rollover_files


def incomplete_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the incomplete snapshots that the report drops, with their missing components.

    ``split_by_rounding`` flags a snapshot that straddled the half-minute rounding boundary: its
    remaining components are in the previous or next minute.
    """
    series = Series(INSTANCE_KEY, "event_time")
    partial_snapshots = snapshots.filter(f"NOT {IS_COMPLETE}").select(
        *SNAPSHOT_KEY, "present"
    )
    partial_snapshots = series.with_previous_and_next(
        partial_snapshots, "event_time", "present"
    )
    missing_sql = ", ".join(
        f"IF({c.is_present}, NULL, '{c.element}')" for c in COMPONENTS
    )

    def is_completed_by(neighbour: str, offset_minutes: int) -> str:
        return f"""{neighbour}.event_time = event_time + INTERVAL {offset_minutes} MINUTES
                   AND {neighbour}.present + present = {ALL_PRESENT_MASK}"""

    is_split = (
        f"({is_completed_by('previous', -1)} OR {is_completed_by('next', 1)}) IS TRUE"
    )
    return partial_snapshots.selectExpr(
        *SNAPSHOT_KEY,
        f"concat_ws(',', {missing_sql}) AS missing",
        f"{is_split} AS split_by_rounding",
    )


def audit_late_events(raw_events: DataFrame, late_after_minutes: int = 60) -> DataFrame:
    """Count raw rows, deduplicated events and late-arriving events per server and day."""
    events = (
        with_event_ts(raw_events)
        .filter("event_ts IS NOT NULL")
        .withColumn("event_data", expr(digest("event_data")))
        .groupBy(*EVENT_KEY)
        .agg(count("*").alias("copies"), F.min("exported_at").alias("arrived_at"))
        .withColumn("lag", seconds_between("event_ts", "arrived_at"))
    )
    return events.groupBy("sql_instance", utc_date("event_ts").alias("event_date")).agg(
        F.sum("copies").alias("raw_rows"),
        count("*").alias("events"),
        count_if(col("lag") > late_after_minutes * 60).alias("late_events"),
        F.max("lag").alias("max_lag_seconds"),
    )


def audit_log_file_coverage(log_files: DataFrame, raw_events: DataFrame) -> DataFrame:
    """Report each rollover file's rank and time range, and whether it is listed and exported."""
    file_key = ["sql_instance", "session_name", "file_name"]
    listed_files = (
        list_rollover_files(log_files)
        .groupBy(*file_key)
        .agg(F.min("file_rank").alias("file_rank"))
    )
    exported_files = (
        with_event_ts(raw_events)
        .groupBy(*file_key)
        .agg(
            count("*").alias("exported_rows"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
        )
    )
    return listed_files.join(exported_files, file_key, "full").selectExpr(
        *file_key,
        "file_rank",
        "coalesce(exported_rows, 0) AS event_rows",
        "first_ts",
        "last_ts",
        """CASE WHEN file_rank IS NULL THEN 'not_listed'
                WHEN exported_rows IS NULL THEN 'not_exported'
                ELSE 'exported'
           END AS status""",
    )


def find_history_gaps(history: DataFrame, threshold_minutes: int = 10) -> DataFrame:
    """Find periods longer than ``threshold_minutes`` in which a server has no stored snapshot.

    A server that has stopped reporting has a gap flagged ``still_open``, which ends at the latest
    timestamp stored for any server.
    """
    max_event_time = history.agg(F.max("event_time")).scalar()
    snapshot_times = Series(INSTANCE_KEY, "event_time").with_next(
        history.select(*SNAPSHOT_KEY), "event_time"
    )
    gaps = snapshot_times.select(
        "sql_instance",
        col("event_time").alias("gap_start"),
        coalesce("next.event_time", max_event_time).alias("gap_end"),
        isnull("next").alias("still_open"),
    )
    gap_minutes = seconds_between("gap_start", "gap_end") / 60
    return gaps.filter(gap_minutes > threshold_minutes).select(
        "sql_instance",
        "gap_start",
        "gap_end",
        floor(gap_minutes).alias("gap_minutes"),
        "still_open",
    )


def reconcile_history(report: DataFrame, history: DataFrame) -> DataFrame:
    """Summarize mismatches between stored snapshots and a new ``report``, per server and metric.

    Stored rows are immutable, so late-arriving or corrected events show up only here.
    """
    metric_columns = [
        name for name in COMPACT_REPORT_SCHEMA if name not in SNAPSHOT_KEY
    ]
    mismatches_sql = ", ".join(
        f"IF(new.{name} <=> stored.{name}, NULL, '{name}')" for name in metric_columns
    )
    return (
        report.alias("new")
        .join(history.alias("stored").hint("merge"), list(SNAPSHOT_KEY))
        .selectExpr(
            *SNAPSHOT_KEY, f"explode(array_compact(array({mismatches_sql}))) AS figure"
        )
        .groupBy("sql_instance", "figure")
        .agg(
            count("*").alias("differing_snapshots"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
    )
