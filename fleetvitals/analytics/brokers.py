"""Analysis of memory broker GROW and SHRINK notifications."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from fleetvitals.functions.text import digest
from fleetvitals.operators.feeds import MEMORY_BROKER
from fleetvitals.operators.fields import select_valid_events
from fleetvitals.operators.series import Series
from fleetvitals.storage.workspace import materialize_lookup, materialize


def memory_broker_summary(raw_events: DataFrame) -> DataFrame:
    """Summarize shrinks, grow/shrink reversals and memory sizes per server and broker.

    Distinct events with the same timestamp are ordered by ``event_data``. The payload is nulled
    out for all other events to reduce shuffle size.
    """
    fields = ("broker", "notification", "currently_allocated", "new_target")
    timestamp_key = ["sql_instance", "broker", "event_ts"]
    hashed_events = materialize(
        select_valid_events(raw_events, [MEMORY_BROKER], *fields)
        .filter("broker IS NOT NULL")
        .withColumn("digest", expr(digest("event_data")))
    )
    ties = (
        hashed_events.groupBy(timestamp_key)
        .agg(expr("min(digest) < max(digest) AS tied"))
        .filter("tied")
    )
    events = (
        hashed_events.join(materialize_lookup(ties), timestamp_key, "left")
        .withColumn("event_data", expr("IF(tied, event_data, NULL)"))
        .drop("digest", "tied")
        .distinct()
        .selectExpr("*", "(notification IN ('GROW', 'SHRINK')) IS TRUE AS resizes")
    )
    series = Series(
        ("sql_instance", "broker", "resizes"),
        "event_ts",
        ("event_data",),
        block_seconds=None,
    )
    last_target_sql = "max(nvl2(new_target, struct(event_ts, event_data, new_target), NULL)).new_target"
    return (
        series.with_previous(events, "notification")
        .groupBy("sql_instance", "broker")
        .agg(
            count("*").alias("events"),
            expr("count_if(notification = 'SHRINK') AS shrinks"),
            expr(
                "count_if(resizes AND notification <> previous.notification) AS reversals"
            ),
            F.max("currently_allocated").alias("peak_allocated"),
            expr(f"{last_target_sql} AS last_target"),
        )
    )
