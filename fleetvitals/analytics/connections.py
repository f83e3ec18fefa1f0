"""Client connection failures, based on the health session's connectivity records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from fleetvitals.functions.time import utc_date
from fleetvitals.operators.feeds import CONNECTIVITY
from fleetvitals.operators.fields import select_distinct_events


def summarize_connection_failures(raw_events: DataFrame) -> DataFrame:
    """Count failed connections and affected servers for each day and client host with a failure.

    A connection counts as failed if the operating system reported an error. Failures on many
    servers indicate a client-side fault; failures on a single server indicate a server-side one.
    """
    is_failure = col("os_error") != 0
    return (
        select_distinct_events(
            raw_events, [CONNECTIVITY], "remote_host", "os_error", "login_time_ms"
        )
        .filter("remote_host IS NOT NULL")
        .groupBy(utc_date("event_ts").alias("event_date"), "remote_host")
        .agg(
            count("*").alias("connections"),
            count_if(is_failure).alias("failures"),
            count_distinct(when(is_failure, col("sql_instance"))).alias(
                "failing_instances"
            ),
            F.max("login_time_ms").alias("max_login_time_ms"),
        )
        .filter("failures > 0")
    )
