"""Streaming jobs that compute error rates and correlate errors with preceding waits."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, lit, pmod, window

from fleetvitals.functions.time import time_bucket
from fleetvitals.operators.feeds import ERROR_FEEDS, ERRORS, WAIT_FEEDS, Feed
from fleetvitals.operators.fields import with_fields
from fleetvitals.streaming.job import AppendingJob
from fleetvitals.streaming.source import with_event_time_column, filter_on_time_events

SEVERE_ERROR_THRESHOLD = 20
JOIN_WINDOW_SECONDS = 60

# Number of salt values used to spread the waits of one session and minute across tasks.
WAIT_SALT_BUCKETS = 8


def deduplicate_stream_events(
    stream: DataFrame, feeds: Sequence[Feed], lateness: timedelta, *field_names: str
) -> DataFrame:
    """Deduplicate the valid, on-time events of ``feeds`` and extract the named fields.

    Each event stays in state until a duplicate can no longer arrive on time, and is then emitted.
    Unlike streaming ``dropDuplicates``, an aggregation combines duplicates before the shuffle.
    """
    events = with_event_time_column(
        filter_on_time_events(stream, feeds, lateness), "event_ts"
    )
    deduplicated = events.groupBy(
        "sql_instance", "feed", "event_ts", "event_data"
    ).count()
    return with_fields(deduplicated, *field_names)


class ErrorRateStream(AppendingJob):
    """Counts errors per server in ten-minute windows that slide every five minutes."""

    feeds = ERROR_FEEDS

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            deduplicate_stream_events(stream, ERROR_FEEDS, self.lateness, "severity")
            .groupBy("sql_instance", window("event_ts", "10 minutes", "5 minutes"))
            .agg(
                count("*").alias("errors"),
                expr(
                    f"count_if(severity >= {SEVERE_ERROR_THRESHOLD}) AS severe_errors"
                ),
                F.max("severity").alias("max_severity"),
            )
            .selectExpr(
                "sql_instance",
                "window.start AS window_start",
                "* EXCEPT (sql_instance, window)",
            )
        )


class WaitsBeforeErrorsStream(AppendingJob):
    """Joins each error to the same session's long waits in the preceding minute.

    The time range condition lets Spark evict state that can no longer match. The join key includes
    a minute bucket, so each error is compared only with nearby waits. It also includes a salt to
    reduce skew within a busy minute: each wait gets one salt value, and each error is replicated
    across all of them.
    """

    feeds = (ERRORS, *WAIT_FEEDS)

    def transform(self, stream: DataFrame) -> DataFrame:
        minute_bucket = time_bucket("event_ts", JOIN_WINDOW_SECONDS)
        errors = deduplicate_stream_events(
            stream, [ERRORS], self.lateness, "session_id", "error_number"
        ).select(
            "sql_instance",
            "session_id",
            col("event_ts").alias("error_ts"),
            "error_number",
            explode(array(minute_bucket - 1, minute_bucket)).alias("slot"),
        )
        errors = errors.withColumn("lane", explode(lit(list(range(WAIT_SALT_BUCKETS)))))
        waits = deduplicate_stream_events(
            stream, WAIT_FEEDS, self.lateness, "session_id", "wait_type", "duration"
        ).select(
            col("sql_instance").alias("wait_instance"),
            col("session_id").alias("wait_session"),
            minute_bucket.alias("wait_slot"),
            pmod(F.hash("event_ts", "event_data"), lit(WAIT_SALT_BUCKETS)).alias(
                "wait_lane"
            ),
            col("event_ts").alias("wait_ts"),
            "wait_type",
            "duration",
        )
        join_condition = expr(
            f"""sql_instance = wait_instance AND session_id = wait_session AND slot = wait_slot
                AND lane = wait_lane AND error_ts >= wait_ts
                AND error_ts <= wait_ts + INTERVAL {JOIN_WINDOW_SECONDS} SECONDS"""
        )
        joined = errors.join(waits, join_condition)
        return joined.drop(
            "slot", "lane", "wait_instance", "wait_session", "wait_slot", "wait_lane"
        )
