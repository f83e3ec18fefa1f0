"""Summaries of the stored history by server, day and fleet."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    get,
    grouping_id,
    lit,
    row_number,
)

from fleetvitals.functions.time import utc_date
from fleetvitals.operators.series import Series
from fleetvitals.schemas import INSTANCE_KEY, SNAPSHOT_KEY

TROUBLE_METRICS = (
    "sql_cpu_utilization",
    "pending_tasks",
    "blocking_tasks_list",
    "long_pending_requests_total_duration",
    "max_wait_time_delta",
    "intensive_queries_total_cpu_ms",
)
BANDED_METRICS = (
    "sql_cpu_utilization",
    "pending_tasks",
    "average_wait_time",
    "long_pending_requests_total_duration",
    "available_physical_memory",
)
# Counters that accumulate from server startup.
CUMULATIVE_COUNTERS = (
    "total_long_ios",
    "io_latch_timeouts",
    "bad_pages_detected",
    "bad_pages_fixed",
    "out_of_memory_exceptions",
    "page_faults",
)
# Metrics that are positive while a server is under memory pressure.
MEMORY_WARNINGS = (
    "system_physical_memory_low",
    "process_physical_memory_low",
    "process_virtual_memory_low",
    "process_out_of_memory_period",
)
UNDER_MEMORY_PRESSURE = f"greatest({', '.join(MEMORY_WARNINGS)}) > 0"

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def daily_health_rollup(history: DataFrame) -> DataFrame:
    """Aggregate health metrics per server and day, with server, day and fleet-wide totals."""
    levels = lit(["instance_day", "instance", "day", "fleet"])
    return (
        history.withColumn("event_date", utc_date("event_time"))
        .cube("sql_instance", "event_date")
        .agg(
            get(levels, grouping_id().cast("int")).alias("level"),
            count("*").alias("snapshots"),
            avg("sql_cpu_utilization").alias("mean_sql_cpu"),
            F.max("sql_cpu_utilization").alias("max_sql_cpu"),
            F.max("pending_tasks").alias("max_pending_tasks"),
            F.max("max_wait_time").alias("max_wait_time"),
            F.min("available_physical_memory").alias("min_available_memory"),
            F.sum("interval_long_ios").alias("long_ios"),
            F.sum("blocking_tasks_list").alias("blocked_tasks"),
        )
        .selectExpr("level", "* EXCEPT (level)")
    )


def find_memory_pressure_days(history: DataFrame) -> DataFrame:
    """Find each server's days with memory pressure and the time of lowest available memory."""
    memory_sample = "nvl2(available_physical_memory, struct(available_physical_memory, event_time), NULL)"
    return (
        history.groupBy("sql_instance", utc_date("event_time").alias("event_date"))
        .agg(
            count("*").alias("snapshots"),
            expr(f"count_if({UNDER_MEMORY_PRESSURE}) AS pressure_snapshots"),
            expr(
                f"min(IF({UNDER_MEMORY_PRESSURE}, event_time, NULL)) AS first_pressure"
            ),
            F.min("available_physical_memory").alias("min_available_memory"),
            expr(f"min({memory_sample}).event_time AS tightest_time"),
        )
        .filter("pressure_snapshots > 0")
    )


def worst_snapshots(history: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each server's ``top_n`` highest values per trouble metric, earliest first on ties.

    Spark also applies the rank limit before the shuffle, so each task shuffles at most ``top_n``
    rows per server and metric.
    """
    rank_window = Window.partitionBy(*INSTANCE_KEY, "metric").orderBy(
        desc("value"), "event_time"
    )
    return (
        _unpivot_metrics(history, TROUBLE_METRICS)
        .filter("value > 0")
        .withColumn("worst_rank", row_number().over(rank_window))
        .filter(col("worst_rank") <= top_n)
        .selectExpr(
            "sql_instance",
            "metric",
            "worst_rank",
            "event_time",
            "value AS metric_value",
        )
    )


def counter_increases(history: DataFrame) -> DataFrame:
    """Compute daily increases of the cumulative counters, treating a decrease as a reset to 0."""
    counter_values = _unpivot_metrics(history, CUMULATIVE_COUNTERS).withColumnRenamed(
        "metric", "counter"
    )
    return (
        Series(("sql_instance", "counter"), "event_time")
        .with_previous(counter_values, "value")
        .filter("previous IS NOT NULL")
        .groupBy("sql_instance", "counter", utc_date("event_time").alias("event_date"))
        .agg(
            count("*").alias("steps"),
            expr("count_if(value < previous.value) AS resets"),
            expr(
                "sum(IF(value < previous.value, value, value - previous.value)) AS increase"
            ),
        )
    )


def detect_server_restarts(history: DataFrame, min_counters: int = 2) -> DataFrame:
    """Find pairs of consecutive snapshots between which a server restarted.

    A restart resets all cumulative counters. A single counter can also decrease on overflow, so
    at least ``min_counters`` of them must decrease in the same snapshot.
    """
    reset_count_expr = " + ".join(
        f"IF({name} < previous.{name}, 1, 0)" for name in CUMULATIVE_COUNTERS
    )
    counters = history.select(*SNAPSHOT_KEY, *CUMULATIVE_COUNTERS)
    return (
        Series(INSTANCE_KEY, "event_time")
        .with_previous(counters, "event_time", *CUMULATIVE_COUNTERS)
        .selectExpr(
            "sql_instance",
            "previous.event_time AS last_seen",
            "event_time AS seen_again",
            f"{reset_count_expr} AS counters_reset",
        )
        .filter(col("counters_reset") >= min_counters)
    )


def fleet_metric_percentiles(history: DataFrame) -> DataFrame:
    """Compute approximate daily p05, p50 and p95 of the main metrics across all servers."""
    percentiles_expr = f"approx_percentile(value, array(0.05, 0.5, 0.95), {PERCENTILE_ACCURACY}) AS bands"
    return (
        _unpivot_metrics(history, BANDED_METRICS)
        .groupBy(utc_date("event_time").alias("event_date"), "metric")
        .agg(count("*").alias("samples"), expr(percentiles_expr))
        .selectExpr(
            "* EXCEPT (bands)", "bands[0] AS p05", "bands[1] AS p50", "bands[2] AS p95"
        )
    )


def audit_retention(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count history rows per server and day before and after a purge."""
    combined = before.selectExpr(*SNAPSHOT_KEY, "false AS kept").unionByName(
        after.selectExpr(*SNAPSHOT_KEY, "true AS kept")
    )
    return combined.groupBy(
        "sql_instance", utc_date("event_time").alias("event_date")
    ).agg(
        expr("count_if(NOT kept) AS rows_before"),
        expr("count_if(kept) AS rows_after"),
        expr("min(IF(kept, event_time, NULL)) AS oldest_kept"),
    )


def _unpivot_metrics(history: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Unpivot ``metrics`` into (``metric``, ``value``) rows, dropping null values."""
    unpivoted = history.unpivot(list(SNAPSHOT_KEY), list(metrics), "metric", "value")
    return unpivoted.filter("value IS NOT NULL")
