"""Long-term trends in server metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr

from fleetvitals.functions.time import DAY, MICROS_PER_SECOND


def memory_trend(
    history: DataFrame, min_samples: int = 12, min_hours: int = 24
) -> DataFrame:
    """Fit a linear trend to each server's free memory to find slow leaks and project 30 days ahead.

    The regression aggregates use centred moments, so byte counts in the billions lose no precision.
    """
    day_sql = f"unix_micros(event_time) / {DAY * MICROS_PER_SECOND}"
    samples_df = history.filter("available_physical_memory IS NOT NULL").selectExpr(
        "sql_instance",
        "event_time",
        f"{day_sql} AS day",
        "available_physical_memory AS free",
    )
    trends_df = samples_df.groupBy("sql_instance").agg(
        count("*").alias("samples"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        expr("IF(min(free) < max(free), regr_slope(free, day), 0) AS slope_per_day"),
        expr("IF(min(free) < max(free), regr_r2(free, day), NULL) AS r_squared"),
        avg("free").alias("mean_free"),
        expr("max(day) - avg(day) AS days_since_mean"),
    )
    return trends_df.filter(
        f"samples >= {min_samples} AND last_time >= first_time + INTERVAL {min_hours} HOURS"
    ).selectExpr(
        "sql_instance",
        "samples",
        "last_time",
        "slope_per_day",
        "mean_free + slope_per_day * days_since_mean AS fitted_now",
        "mean_free + slope_per_day * (days_since_mean + 30) AS fitted_in_30_days",
        "r_squared",
    )
