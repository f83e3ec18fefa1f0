"""CPU and worker load over time, from the stored history and the scheduler's readings."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    lit,
    median,
    trunc,
    try_divide,
    unix_date,
)

from fleetvitals.functions.time import (
    HOUR,
    MICROS_PER_SECOND,
    round_event_time,
    utc_date,
    utc_hour,
)
from fleetvitals.operators.components import QUERY_PROCESSING, SYSTEM, snapshots
from fleetvitals.operators.feeds import SCHEDULER_MONITOR
from fleetvitals.operators.fields import select_distinct_events
from fleetvitals.operators.joins import join_skewed
from fleetvitals.operators.series import Series, sum_between
from fleetvitals.schemas import INSTANCE_KEY, SNAPSHOT_KEY

CORRELATED_METRICS = (
    "average_wait_time_delta",
    "blocking_tasks_list",
    "interval_long_ios",
    "pending_tasks",
    "sql_cpu_utilization",
)


def compute_hourly_load_profile(history: DataFrame) -> DataFrame:
    """Compute each server's typical load by UTC hour of day.

    The median is exact. Its aggregation buffer holds one count per distinct value, and a
    percentage has only about a hundred distinct values regardless of row count.
    """
    busy_ratio_sql = (
        "IF(max_workers > 0, (workers_created - workers_idle) / max_workers, NULL)"
    )
    return history.groupBy(
        "sql_instance", utc_hour("event_time").alias("event_hour")
    ).agg(
        count("*").alias("snapshots"),
        avg("sql_cpu_utilization").alias("mean_sql_cpu"),
        median("sql_cpu_utilization").alias("median_sql_cpu"),
        F.max("sql_cpu_utilization").alias("max_sql_cpu"),
        avg("os_cpu_utilization").alias("mean_os_cpu"),
        expr(f"avg({busy_ratio_sql}) AS mean_worker_share"),
        expr("count_if(blocking_tasks_list > 0) AS blocked_snapshots"),
    )


def cpu_pressure_episodes(
    history: DataFrame,
    threshold: int = 80,
    min_snapshots: int = 3,
    max_gap_minutes: int = 10,
) -> DataFrame:
    """Find runs of consecutive snapshots with database CPU at or above ``threshold``."""
    flagged_snapshots = history.selectExpr(
        "sql_instance",
        "event_time AS started_at",
        "event_time AS ended_at",
        f"(sql_cpu_utilization >= {threshold}) IS TRUE AS high",
        "1L AS snapshots",
        "sql_cpu_utilization AS total_cpu",
        "sql_cpu_utilization AS peak_sql_cpu",
        "pending_tasks AS peak_pending_tasks",
    )
    runs = Series(INSTANCE_KEY, "started_at").collapse_runs(
        flagged_snapshots,
        continues=f"""high = previous.high
                      AND started_at <= previous.ended_at + INTERVAL {max_gap_minutes} MINUTES""",
        merge={
            "ended_at": "max",
            "high": "max",
            "snapshots": "sum",
            "total_cpu": "sum",
            "peak_sql_cpu": "max",
            "peak_pending_tasks": "max",
        },
    )
    return runs.filter(f"high AND snapshots >= {min_snapshots}").selectExpr(
        "sql_instance",
        "started_at",
        "ended_at",
        "snapshots",
        "total_cpu / snapshots AS mean_sql_cpu",
        "peak_sql_cpu",
        "peak_pending_tasks",
    )


def compute_weekly_load_change(history: DataFrame) -> DataFrame:
    """Compute week-over-week CPU and wait ratios per server, plus the fleet's weekly mean CPU."""
    history_with_week = history.withColumn(
        "week_start", trunc(utc_date("event_time"), "week")
    )
    weekly_load = history_with_week.groupBy("sql_instance", "week_start").agg(
        count("*").alias("snapshots"),
        avg("sql_cpu_utilization").alias("mean_sql_cpu"),
        avg("average_wait_time").alias("mean_wait_time"),
    )
    week_window = Window.partitionBy("sql_instance").orderBy(unix_date("week_start"))

    def divide_by_previous_week(column: str) -> Column:
        return try_divide(column, F.max(column).over(week_window.rangeBetween(-7, -7)))

    weekly_load = weekly_load.withColumns(
        {
            "cpu_ratio": divide_by_previous_week("mean_sql_cpu"),
            "wait_ratio": divide_by_previous_week("mean_wait_time"),
        }
    )
    fleet_load = history_with_week.groupBy("week_start").agg(
        avg("sql_cpu_utilization").alias("fleet_mean_sql_cpu")
    )
    return join_skewed(weekly_load, fleet_load, ["week_start"])


def rolling_cpu_baseline(
    history: DataFrame, window_hours: int = 24, min_rows: int = 6
) -> DataFrame:
    """Compute each snapshot's CPU z-score against the same server's preceding ``window_hours``."""
    cpu = col("sql_cpu_utilization").cast("decimal(19, 0)")
    terms = {"n": lit(1), "total": cpu, "squares": cpu * cpu}
    start_offset_micros = -window_hours * HOUR * MICROS_PER_SECOND

    def build_rolling_sums(window: WindowSpec) -> dict[str, Column]:
        return {
            name: sum_between(term, window, start_offset_micros, -1)
            for name, term in terms.items()
        }

    cpu_history = history.filter("sql_cpu_utilization IS NOT NULL").select(
        *SNAPSHOT_KEY, "sql_cpu_utilization"
    )
    variance_sql = "try_divide(double(n * squares - total * total), n * (n - 1))"
    return (
        Series(INSTANCE_KEY, "event_time", block_seconds=window_hours * HOUR)
        .with_trailing(cpu_history, build_rolling_sums)
        .selectExpr(
            *cpu_history.columns,
            "n AS baseline_rows",
            f"IF(n >= {min_rows}, try_divide(double(total), n), NULL) AS baseline_mean",
            f"IF(n >= {min_rows}, sqrt({variance_sql}), NULL) AS baseline_stddev",
        )
        .selectExpr(
            "*",
            "try_divide(sql_cpu_utilization - baseline_mean, baseline_stddev) AS z_score",
        )
    )


def compute_metric_correlations(history: DataFrame) -> DataFrame:
    """Compute the Pearson correlation per server and metric pair, skipping rows missing either."""
    pair_exprs = [
        f"'{a}', '{b}', double({a}), double({b})"
        for a, b in combinations(CORRELATED_METRICS, 2)
    ]
    metric_pairs = history.selectExpr(
        "sql_instance",
        f"stack({len(pair_exprs)}, {', '.join(pair_exprs)}) AS (metric_a, metric_b, a, b)",
    ).selectExpr("* EXCEPT (a, b)", "nvl2(b, a, NULL) AS a", "nvl2(a, b, NULL) AS b")
    is_defined = "count(a) >= 3 AND min(a) < max(a) AND min(b) < max(b)"
    pearson_sql = "covar_pop(a, b) / sqrt(var_pop(a) * var_pop(b))"
    return metric_pairs.groupBy("sql_instance", "metric_a", "metric_b").agg(
        count("a").alias("pairs"),
        expr(
            f"IF({is_defined}, greatest(-1, least(1, {pearson_sql})), NULL) AS correlation"
        ),
    )


def compare_scheduler_cpu_peaks(raw_events: DataFrame) -> DataFrame:
    """Compare each snapshot's CPU with the scheduler's CPU readings over its interval.

    Readings are pre-aggregated by minute and unioned with the snapshots into one time series, in
    which each aggregate is assigned to the next snapshot.
    """
    readings = (
        select_distinct_events(raw_events, [SCHEDULER_MONITOR], "process_utilization")
        .filter("process_utilization IS NOT NULL")
        .groupBy("sql_instance", round_event_time().alias("minute"))
        .agg(
            count("*").alias("readings"),
            F.sum("process_utilization").alias("total_cpu"),
            F.max("process_utilization").alias("peak_cpu"),
        )
    )
    snapshot_cpu = (
        snapshots(raw_events, QUERY_PROCESSING.reading(), SYSTEM)
        .filter(QUERY_PROCESSING.is_present)
        .selectExpr(
            "sql_instance",
            "event_time AS minute",
            "0L AS readings",
            "system.sql_cpu_utilization",
        )
    )
    timeline = Series(INSTANCE_KEY, "minute", ties=("readings",)).with_running(
        snapshot_cpu.unionByName(readings, allowMissingColumns=True),
        "event_time",
        "min",
        "IF(readings = 0, minute, NULL)",
        backwards=True,
    )
    return (
        timeline.filter("event_time IS NOT NULL")
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.sum("readings").alias("readings"),
            expr("try_divide(sum(total_cpu), sum(readings)) AS mean_cpu"),
            F.max("peak_cpu").alias("peak_cpu"),
            F.max("sql_cpu_utilization").alias("sql_cpu_utilization"),
        )
        .selectExpr("*", "peak_cpu - sql_cpu_utilization AS hidden_peak")
    )


def long_running_cpu_requests(
    snapshots: DataFrame, max_gap_minutes: int = 10
) -> DataFrame:
    """Find CPU-intensive requests that appear in two or more consecutive snapshots."""
    request_key = ("sql_instance", "session_id", "request_id", "task_address")
    snapshot_requests = snapshots.filter(QUERY_PROCESSING.is_present).select(
        *SNAPSHOT_KEY, "query_processing.cpu_requests"
    )
    is_within_max_gap = (
        f"event_time <= previous.event_time + INTERVAL {max_gap_minutes} MINUTES"
    )
    request_samples = (
        Series(INSTANCE_KEY, "event_time")
        .with_previous(snapshot_requests, "event_time")
        .selectExpr(
            "sql_instance",
            "event_time AS first_time",
            f"IF({is_within_max_gap}, previous.event_time, event_time) AS follows",
            "inline(cpu_requests)",
        )
        .dropna(subset=list(request_key))
        .groupBy(*request_key, "first_time", "follows")
        .agg(
            F.max("cpu_utilization").alias("peak_cpu_utilization"),
            F.max("cpu_time_ms").alias("peak_cpu_time_ms"),
        )
        .selectExpr("*", "first_time AS last_time", "1L AS snapshots")
    )
    runs = Series(request_key, "first_time").collapse_runs(
        request_samples,
        continues="follows = previous.last_time",
        merge={
            "follows": "min",
            "last_time": "max",
            "snapshots": "sum",
            "peak_cpu_utilization": "max",
            "peak_cpu_time_ms": "max",
        },
    )
    return runs.filter("snapshots >= 2").drop("follows")


def summarize_queued_tasks(snapshots: DataFrame) -> DataFrame:
    """Summarize how often and how many tasks waited for a worker, per server and entry point."""
    return (
        snapshots.selectExpr(*SNAPSHOT_KEY, "inline(query_processing.entry_points)")
        .filter("entry_point IS NOT NULL AND tasks > 0")
        .groupBy(*SNAPSHOT_KEY, "entry_point")
        .agg(F.sum("tasks").alias("tasks"))
        .groupBy("sql_instance", "entry_point")
        .agg(
            count("*").alias("snapshots"),
            avg("tasks").alias("mean_tasks"),
            F.max("tasks").alias("peak_tasks"),
            F.max("event_time").alias("last_seen"),
        )
    )
