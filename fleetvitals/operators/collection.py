"""Jobs that keep the stored history and the status table up to date with the event log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull

from fleetvitals import schemas
from fleetvitals.functions.time import (
    TimestampLike,
    timestamp_literal,
    round_event_time,
)
from fleetvitals.operators import report
from fleetvitals.operators.components import (
    COUNTERS,
    COUNTERS_AND_BLOCKING,
    IS_COMPLETE,
    align_components,
    snapshots,
    parse_valid_components,
)
from fleetvitals.operators.feeds import COMPONENT_RESULTS, select_feeds
from fleetvitals.operators.figures import select_complete_metrics
from fleetvitals.operators.joins import join_skewed
from fleetvitals.operators.log_index import LOG_INDEX_SCHEMA, Increment
from fleetvitals.operators.screening import LENIENT_POLICY, InputPolicy
from fleetvitals.schemas import INSTANCE_KEY, SNAPSHOT_KEY
from fleetvitals.storage.history import (
    DEFAULT_RETENTION_DAYS,
    FIRST_COLLECTION,
    HistoryTable,
    resume_points,
    retention_cutoff,
)
from fleetvitals.storage.tables import side_by_side
from fleetvitals.storage.versioned import VersionedTable
from fleetvitals.storage.workspace import materialize_lookup

STATUS_METRICS = (
    "sql_cpu_utilization",
    "os_cpu_utilization",
    "pending_tasks",
    "out_of_memory_exceptions",
    "interval_long_ios",
    "blocking_tasks_list",
)
STATUS_SCHEMA = {
    **{name: schemas.REPORT_SCHEMA[name] for name in (*SNAPSHOT_KEY, *STATUS_METRICS)},
    "change": "string",
}


def collect_incremental(
    raw_events: DataFrame,
    history: HistoryTable,
    *,
    date_to: TimestampLike | None = None,
    include_xml: bool = True,
    retention_days: int | None = DEFAULT_RETENTION_DAYS,
    now: TimestampLike | None = None,
    policy: InputPolicy = LENIENT_POLICY,
) -> None:
    """Append each server's snapshots after its last stored one, then purge expired rows.

    Wait deltas and scheduler intervals continue across the resume point. A log index is stored
    next to the table, so each run parses and applies ``policy`` to the rows that arrived since the
    previous run. The job is idempotent and can safely be interrupted and restarted at any point.
    """
    cutoff = retention_cutoff(retention_days, now)
    history.publish()
    index = VersionedTable(
        history.spark, f"{history.path.rstrip('/')}_log_index", LOG_INDEX_SCHEMA
    )
    version = index.version()
    increment = Increment.read(
        raw_events,
        history.read(),
        None if version is None else index.read(),
        date_to=date_to,
        include_xml=include_xml,
        cutoff=cutoff,
        policy=policy,
    )
    writes = (
        lambda: history.append(increment.new_snapshots()),
        lambda: index.write(increment.updated_index(), (version or 0) + 1),
    )
    side_by_side(history.spark, writes)
    history.purge(cutoff)


def backfill_history(
    raw_events: DataFrame,
    history: HistoryTable,
    date_from: TimestampLike | None,
    date_to: TimestampLike | None,
    *,
    include_xml: bool = True,
    policy: InputPolicy = LENIENT_POLICY,
) -> DataFrame:
    """Insert the report rows missing from history in a date range and return the inserted rows."""
    report_df = report.health_report(
        raw_events,
        date_from,
        date_to,
        include_xml=include_xml,
        policy=policy,
        ordered=False,
    )
    return history.insert(report_df)


def collection_backlog(raw_events: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return each server's resume point and counts of its logged complete snapshots by status.

    A snapshot is ``already_stored``, ``waiting`` for the next collection, or ``missed``. Missed
    snapshots precede the resume point, so only a backfill will load them.
    """
    complete_df = snapshots(raw_events, *COUNTERS).filter(IS_COMPLETE)
    logged_df = complete_df.selectExpr(*SNAPSHOT_KEY, "true AS logged")
    stored_df = history_df.selectExpr(*SNAPSHOT_KEY, "true AS stored")
    joined_df = logged_df.join(stored_df, list(SNAPSHOT_KEY), "full").unionByName(
        raw_events.select("sql_instance").distinct(), allowMissingColumns=True
    )
    joined_df = join_skewed(
        joined_df, resume_points(history_df), INSTANCE_KEY, "left"
    ).withColumn(
        "date_from", coalesce("date_from", timestamp_literal(FIRST_COLLECTION))
    )
    return joined_df.groupBy("sql_instance", "date_from").agg(
        expr("count(stored) AS stored_rows"),
        expr("count_if(logged AND stored) AS already_stored"),
        expr("count_if(stored IS NULL AND event_time >= date_from) AS waiting"),
        expr("count_if(stored IS NULL AND event_time < date_from) AS missed"),
    )


def initialize_status(status: VersionedTable, history_df: DataFrame) -> None:
    """Create the status table from each server's latest history row, if it does not exist."""
    if status.version() is None:
        latest_df = _latest_per_server(history_df, "latest")
        status.write(
            latest_df.selectExpr("sql_instance", "latest.*", "'unchanged' AS change"), 0
        )


def upsert_latest_status(raw_events: DataFrame, status: VersionedTable) -> None:
    """Upsert each server's latest complete snapshot into the status table, if it is newer.

    ``change`` records the outcome for each row: ``inserted``, ``updated`` or ``unchanged``.
    Events that are no newer than their server's current row are not parsed.
    """
    current_df = status.read()
    watermarks_df = materialize_lookup(
        current_df.selectExpr("sql_instance", "event_time AS known_until")
    )
    events = join_skewed(
        select_feeds(raw_events, [COMPONENT_RESULTS]),
        watermarks_df,
        INSTANCE_KEY,
        "left",
    )
    events = events.filter(
        isnull("known_until") | (round_event_time() > col("known_until"))
    )
    new_snapshots_df = align_components(
        parse_valid_components(events, COUNTERS_AND_BLOCKING)
    )
    updates_df = select_complete_metrics(new_snapshots_df, *STATUS_METRICS)
    merged_df = (
        _latest_per_server(current_df, "old")
        .join(_latest_per_server(updates_df, "new"), "sql_instance", "full")
        .selectExpr(
            "*",
            """CASE WHEN old IS NULL THEN 'inserted'
                    WHEN new.event_time > old.event_time THEN 'updated'
                    ELSE 'unchanged'
               END AS change""",
        )
        .selectExpr(
            "sql_instance", "IF(change = 'unchanged', old, new) AS latest", "change"
        )
    )
    status.write(
        merged_df.select("sql_instance", "latest.*", "change"),
        (status.version() or 0) + 1,
    )


def _latest_per_server(df: DataFrame, alias: str) -> DataFrame:
    latest_sql = f"max(struct(event_time, {', '.join(STATUS_METRICS)})) AS {alias}"
    return df.groupBy("sql_instance").agg(expr(latest_sql))
