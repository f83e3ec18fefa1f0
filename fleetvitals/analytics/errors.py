"""Error analysis: bursts, fleet-wide errors, server state enrichment and errors around DDL."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    sequence,
    when,
)

from fleetvitals.functions.time import HOUR, MINUTE, floor_time, time_bucket
from fleetvitals.operators.components import COUNTERS_AND_BLOCKING, snapshots
from fleetvitals.operators.feeds import AVAILABILITY_DDL, ERROR_FEEDS
from fleetvitals.operators.fields import select_distinct_events
from fleetvitals.operators.figures import select_complete_metrics
from fleetvitals.operators.series import Series
from fleetvitals.schemas import INSTANCE_KEY
from fleetvitals.storage.workspace import materialize

SERVER_STATE_METRICS = (
    "sql_cpu_utilization",
    "pending_tasks",
    "interval_long_ios",
    "blocking_tasks_list",
)


def find_error_bursts(raw_events: DataFrame, max_gap_minutes: int = 5) -> DataFrame:
    """Sessionize errors into bursts per server and feed, splitting on gaps > ``max_gap_minutes``.

    Errors in one time bucket of that length always belong to the same burst. They are therefore
    pre-aggregated by bucket and only the buckets are sorted, regardless of error volume.
    """
    feed_key = ["sql_instance", "feed"]
    bucket_seconds = max_gap_minutes * MINUTE
    error_counts = materialize(
        select_distinct_events(raw_events, ERROR_FEEDS, "error_number", "severity")
        .groupBy(
            *feed_key,
            time_bucket("event_ts", bucket_seconds).alias("slot"),
            "error_number",
        )
        .agg(
            count("*").alias("errors"),
            F.max("severity").alias("severity"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
        )
    )
    buckets = error_counts.groupBy(*feed_key, "slot").agg(
        F.min("first_ts").alias("started_at"), F.max("last_ts").alias("ended_at")
    )
    bursts = Series(feed_key, "started_at").collapse_runs(
        buckets,
        continues=f"started_at <= previous.ended_at + INTERVAL {max_gap_minutes} MINUTES",
        merge={"ended_at": "max"},
    )
    bucket_range = sequence(
        time_bucket("started_at", bucket_seconds),
        time_bucket("ended_at", bucket_seconds),
    )
    top_error_sql = (
        "min(nvl2(error_number, struct(-errors, error_number), NULL)).error_number"
    )
    return (
        error_counts.join(
            bursts.withColumn("slot", explode(bucket_range)), [*feed_key, "slot"]
        )
        .groupBy(*feed_key, "started_at", "ended_at", "error_number")
        .agg(F.sum("errors").alias("errors"), F.max("severity").alias("severity"))
        .groupBy(*feed_key, "started_at", "ended_at")
        .agg(
            F.sum("errors").alias("errors"),
            count("error_number").alias("distinct_errors"),
            F.max("severity").alias("max_severity"),
            expr(f"{top_error_sql} AS top_error_number"),
        )
    )


def find_fleet_wide_errors(raw_events: DataFrame, min_servers: int = 2) -> DataFrame:
    """Find runs of consecutive hours where an error hit at least ``min_servers`` servers per hour.

    An error that many servers report at once has a shared cause: storage, network or a release.
    """
    hourly_errors = (
        select_distinct_events(raw_events, ERROR_FEEDS, "error_number")
        .filter("error_number IS NOT NULL")
        .groupBy("error_number", floor_time("event_ts", HOUR).alias("started_at"))
        .agg(
            count("*").alias("errors"),
            count_distinct("sql_instance").alias("peak_instances"),
        )
        .filter(col("peak_instances") >= min_servers)
        .selectExpr("*", "started_at + INTERVAL 1 HOUR AS ended_at")
    )
    return Series(["error_number"], "started_at").collapse_runs(
        hourly_errors,
        continues="started_at = previous.ended_at",
        merge={"ended_at": "max", "errors": "sum", "peak_instances": "max"},
    )


def enrich_errors_with_server_state(
    raw_events: DataFrame, max_age_minutes: int = 15
) -> DataFrame:
    """As-of join each error to its server's latest complete snapshot within ``max_age_minutes``.

    Each snapshot is exploded into the minutes for which it is the latest, so an equi-join on the
    error's minute matches at most one snapshot.
    """
    max_age_sql = f"INTERVAL {max_age_minutes} MINUTES"
    last_minute_sql = (
        f"least(event_time + {max_age_sql}, next.event_time - INTERVAL 1 MINUTE)"
    )
    metrics = select_complete_metrics(
        snapshots(raw_events, *COUNTERS_AND_BLOCKING), *SERVER_STATE_METRICS
    )
    states = (
        Series(INSTANCE_KEY, "event_time")
        .with_next(metrics, "event_time")
        .selectExpr(
            "sql_instance AS state_instance",
            f"explode(sequence(event_time, {last_minute_sql}, INTERVAL 1 MINUTE)) AS state_minute",
            "event_time AS snapshot_time",
            *SERVER_STATE_METRICS,
        )
    )
    errors = select_distinct_events(raw_events, ERROR_FEEDS, "error_number", "severity")
    join_condition = (floor_time("event_ts", MINUTE) == col("state_minute")) & expr(
        f"sql_instance = state_instance AND event_ts <= snapshot_time + {max_age_sql}"
    )
    return errors.join(states.hint("merge"), join_condition, "left").select(
        *INSTANCE_KEY,
        "feed",
        "event_ts",
        "error_number",
        "severity",
        "snapshot_time",
        *SERVER_STATE_METRICS,
    )


def errors_after_ddl(raw_events: DataFrame, window_minutes: int = 10) -> DataFrame:
    """Count a server's errors ``window_minutes`` before and after each committed availability DDL.

    Avoids a range join between changes and errors. Time is bucketed by the window length, so each
    window covers the end of one bucket and the start of the next. Three probe rows per change, at
    its timestamp and one window to either side, read those parts from per-bucket running totals.
    """
    errors_and_probes = _build_errors_and_probes(raw_events, window_minutes)
    bucket_window = Window.partitionBy("sql_instance", "slot")
    asc_window = bucket_window.orderBy("moment")
    desc_window = bucket_window.orderBy(desc("moment"))
    side, error_count = col("side"), F.sum("errors")

    def aggregate_after_change(aggregate: Column) -> Column:
        rest_of_bucket = when(side == 0, aggregate.over(desc_window))
        return rest_of_bucket.when(side == 1, aggregate.over(asc_window))

    errors_before = when(side == -1, error_count.over(desc_window)).when(
        side == 0, error_count.over(bucket_window) - error_count.over(desc_window)
    )
    probes = errors_and_probes.select(
        "sql_instance",
        "change",
        errors_before.alias("errors_before"),
        aggregate_after_change(error_count).alias("errors_after"),
        aggregate_after_change(F.min("error_ts")).alias("first_error_ts"),
        aggregate_after_change(F.max("severity")).alias("max_severity"),
    ).filter("change IS NOT NULL")
    return (
        probes.groupBy("sql_instance", "change")
        .agg(
            F.sum("errors_before").alias("errors_before"),
            F.sum("errors_after").alias("errors_after"),
            F.min("first_error_ts").alias("first_error_ts"),
            F.max("max_severity").alias("max_severity"),
        )
        .selectExpr("sql_instance", "change.*", "* EXCEPT (sql_instance, change)")
        .drop("event_digest")
    )


def _build_errors_and_probes(raw_events: DataFrame, window_minutes: int) -> DataFrame:
    """Return error counts per timestamp, plus a probe row per change and ``side`` (-1, 0, 1)."""
    fields = ("ddl_phase", "group_id", "ddl_action", "severity")
    is_change = f"feed = '{AVAILABILITY_DDL.name}'"
    change_sql = "struct(event_ts, group_id, ddl_action, event_digest)"
    return (
        select_distinct_events(raw_events, [AVAILABILITY_DDL, *ERROR_FEEDS], *fields)
        .filter(f"NOT {is_change} OR ddl_phase = 'commit'")
        .selectExpr(
            "*",
            f"IF({is_change}, {change_sql}, NULL) AS change",
            f"explode(IF({is_change}, array(-1, 0, 1), array(0))) AS side",
        )
        .selectExpr(
            "*", f"event_ts + side * INTERVAL {window_minutes} MINUTES AS moment"
        )
        .groupBy("sql_instance", "moment", "change", "side")
        .agg(
            expr("count_if(change IS NULL) AS errors"),
            expr("min(IF(change IS NULL, event_ts, NULL)) AS error_ts"),
            expr("max(IF(change IS NULL, severity, NULL)) AS severity"),
        )
        .withColumn("slot", time_bucket("moment", window_minutes * MINUTE))
    )
