"""Shred the eight flat feeds into typed tables for querying individual waits, errors and changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull, struct, when

from fleetvitals import schemas
from fleetvitals.functions.text import digest
from fleetvitals.operators import feeds
from fleetvitals.operators.fields import INTEGER_FIELDS, with_validated_fields
from fleetvitals.operators.screening import (
    LENIENT_POLICY,
    QUARANTINE_SCHEMA,
    InputPolicy,
    exported_columns,
)
from fleetvitals.storage import files
from fleetvitals.storage.tables import replace_table
from fleetvitals.storage.workspace import scratch_space

# The fields that the servers write in each feed's events.
_WAIT_FIELDS = (
    "wait_type",
    "duration",
    "signal_duration",
    "wait_resource",
    "session_id",
    "sql_text",
)
_ERROR_FIELDS = ("error_number", "severity", "session_id", "message")
FEED_FIELDS = {
    feeds.SCHEDULER_MONITOR: ("process_utilization", "system_idle"),
    feeds.WAIT_INFO: _WAIT_FIELDS,
    feeds.WAIT_INFO_EXTERNAL: _WAIT_FIELDS,
    feeds.MEMORY_BROKER: (
        "broker",
        "currently_allocated",
        "new_target",
        "notification",
    ),
    feeds.ERRORS: _ERROR_FIELDS,
    feeds.REPLICA_SYNC_STATE: ("group_id", "database_id", "sync_state"),
    feeds.AVAILABILITY_DDL: ("group_id", "ddl_action", "ddl_phase", "statement"),
    feeds.AVAILABILITY_ERRORS: _ERROR_FIELDS,
}
_ALL_FIELDS = list(
    dict.fromkeys(name for names in FEED_FIELDS.values() for name in names)
)


def shred_event_fields(
    raw_events: DataFrame, folder: str, policy: InputPolicy = LENIENT_POLICY
) -> DataFrame:
    """Overwrite the typed feeds in ``folder`` with valid, deduplicated events.

    Returns all feeds as one table, where a column is null for feeds that lack that field. Events
    are parsed map-side, so the deduplication shuffle carries a hash instead of the full XML.
    """
    spark = raw_events.sparkSession
    events = feeds.select_feeds(raw_events, list(FEED_FIELDS), keep_untimed=True)
    parsed = with_validated_fields(events, FEED_FIELDS).select(
        "feed",
        "sql_instance",
        "event_ts",
        *_ALL_FIELDS,
        expr(digest("event_data")).alias("digest"),
        when(isnotnull("reason"), struct(*exported_columns(QUARANTINE_SCHEMA))).alias(
            "rejected"
        ),
    )
    with scratch_space(spark) as scratch:
        parsed = scratch.table(parsed)
        policy.handle_malformed(
            parsed.filter("rejected.reason IS NOT NULL").select("rejected.*")
        )
        deduplicated = (
            parsed.filter("rejected.reason IS NULL")
            .drop("rejected")
            .distinct()
            .drop("digest")
        )
        typed_feeds = replace_table(deduplicated, f"{folder}/typed_feeds", ["feed"])
    for feed in FEED_FIELDS:
        files.make_folder(spark, _path(folder, feed))
    return typed_feeds


def read_typed_feed(spark: SparkSession, folder: str, feed: feeds.Feed) -> DataFrame:
    """Read one feed written by :func:`shred_event_fields` using its own schema; it may be empty."""
    field_types = {
        name: "bigint" if name in INTEGER_FIELDS else "string"
        for name in FEED_FIELDS[feed]
    }
    schema = {"sql_instance": "string", "event_ts": "timestamp", **field_types}
    return spark.read.schema(schemas.to_ddl(schema)).parquet(_path(folder, feed))


def _path(folder: str, feed: feeds.Feed) -> str:
    return f"{folder}/typed_feeds/feed={feed.name}"
