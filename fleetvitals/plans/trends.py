"""Analyses of the stored history."""

from pyspark.sql import DataFrame, SparkSession

from fleetvitals.analytics import load, quality, summaries, waits
from fleetvitals.sources.tables import read_history, read_table_parallel
from fleetvitals.storage.tables import replace_table
from fleetvitals.storage.workspace import output_folder


def daily_health_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the daily rollup, including totals, to ``output_dir/daily_health`` and return it."""
    folder = output_folder(spark, output_dir, "daily_health_rollup")
    summary = summaries.daily_health_rollup(read_history(spark, data_dir))
    return replace_table(summary, f"{folder}/daily_health")


def hourly_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each server's typical load by hour of day."""
    return load.compute_hourly_load_profile(read_history(spark, data_dir))


def cpu_pressure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sustained periods of high database CPU utilization."""
    return load.cpu_pressure_episodes(read_history(spark, data_dir))


def weekly_load_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each server's weekly load with its previous week and with the fleet."""
    return load.compute_weekly_load_change(read_history(spark, data_dir))


def rolling_cpu_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each snapshot's CPU utilization with its server's trailing 24-hour baseline."""
    return load.rolling_cpu_baseline(read_history(spark, data_dir))


def metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between health metrics for each server."""
    return load.compute_metric_correlations(read_history(spark, data_dir))


def memory_pressure_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which each server was under memory pressure."""
    return summaries.find_memory_pressure_days(read_history(spark, data_dir))


def worst_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three worst snapshots per server and issue type."""
    return summaries.worst_snapshots(read_history(spark, data_dir))


def counter_increases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily increases in the counters that are cumulative since server startup."""
    return summaries.counter_increases(read_history(spark, data_dir))


def server_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect server restarts from simultaneous drops in cumulative counters."""
    return summaries.detect_server_restarts(read_history(spark, data_dir))


def fleet_metric_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily percentiles of the main metrics across the fleet."""
    return summaries.fleet_metric_percentiles(read_history(spark, data_dir))


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each server's snapshot history."""
    return quality.find_history_gaps(read_history(spark, data_dir))


def stored_wait_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all four wait groups across the fleet, using the XML in the history table."""
    return waits.compare_stored_wait_groups(
        read_table_parallel(spark, data_dir, "snapshot_history")
    )
