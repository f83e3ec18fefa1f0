"""Event log ingestion jobs: landing, merging exports, validation and staging."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, xxhash64

from fleetvitals import schemas
from fleetvitals.functions.time import TimestampLike, round_event_time, utc_date
from fleetvitals.operators.components import COUNTERS, parse_events
from fleetvitals.operators.condensed import CondensedLog, explode_copies
from fleetvitals.operators.detail_tables import build_detail_tables
from fleetvitals.operators.feeds import ALL_FEEDS, Feed, select_feeds, with_event_ts
from fleetvitals.operators.report import select_report_events
from fleetvitals.operators.resends import dealt_out
from fleetvitals.operators.screening import (
    LENIENT_POLICY,
    QUARANTINE_SCHEMA,
    InputPolicy,
    exported_columns,
)
from fleetvitals.schemas import EVENT_KEY, SNAPSHOT_KEY
from fleetvitals.session import rebind_to_session, with_settings, with_sized_shuffles
from fleetvitals.storage import files
from fleetvitals.storage.tables import (
    DatedTable,
    replace_table,
    append_to_quarantine,
    side_by_side,
)
from fleetvitals.storage.workspace import materialize

FEED_COLUMNS = {
    name: schemas.RAW_EVENTS_SCHEMA[name]
    for name in ("sql_instance", "file_name", "event_ts", "event_data")
}

_LANDING_SORT_COLUMNS = ("event_date", "object_name", "sql_instance", "event_ts")

# Allowing more concurrent writers than verdict partitions lets tasks skip the sort before writing.
_UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def land_event_log(raw_events: DataFrame, output_dir: str) -> DataFrame:
    """Fill timestamps, deduplicate events and write them to ``output_dir/log``, partitioned by day.

    Each event keeps the file name and arrival time of its first export; ``copies`` counts its
    exports. Rows missing a timestamp or payload go to ``output_dir/quarantine``.
    The task count scales with the log to keep task size bounded, and large days are split across
    tasks by hash. Returns the stored log.
    """
    validated_df = with_event_ts(raw_events, keep_given=True).selectExpr(
        "*",
        """CASE WHEN event_data IS NULL OR event_data = '' THEN 'no_data'
                WHEN event_ts IS NULL THEN 'no_time'
           END AS reason""",
    )
    rejected_df = validated_df.filter("reason IS NOT NULL").select(
        *exported_columns(schemas.RAW_EVENTS_SCHEMA), "reason"
    )
    replace_table(rejected_df, f"{output_dir}/quarantine")
    valid_df = with_sized_shuffles(
        validated_df.filter("reason IS NULL").select(*schemas.RAW_EVENTS_SCHEMA)
    )
    preaggregated_df = (
        dealt_out(valid_df)
        .groupBy(*EVENT_KEY, "split")
        .agg(
            expr("min(struct(exported_at, file_name)) AS first"),
            expr("count(*) AS copies"),
        )
        .withColumns({"event_date": utc_date("event_ts"), "hash": xxhash64(*EVENT_KEY)})
    )
    # Group in output sort order so the aggregation and the write share one shuffle and one sort.
    deduplicated_df = (
        preaggregated_df.repartitionByRange("event_date", "hash")
        .groupBy(*_LANDING_SORT_COLUMNS, "hash", "session_name", "event_data")
        .agg(F.min("first").alias("first"), F.sum("copies").alias("copies"))
        .select("*", "first.*")
        .select(
            *schemas.RAW_EVENTS_SCHEMA,
            round_event_time().alias("event_time"),
            "event_date",
            "copies",
        )
        .sortWithinPartitions(*_LANDING_SORT_COLUMNS)
    )
    stored_df = replace_table(deduplicated_df, f"{output_dir}/log", ["event_date"])
    return rebind_to_session(raw_events.sparkSession, stored_df)


def event_log_table(spark: SparkSession, path: str) -> DatedTable:
    """Return an appendable table of raw events, partitioned by event date."""
    return DatedTable(
        spark,
        path,
        schemas.RAW_EVENTS_SCHEMA,
        EVENT_KEY,
        "event_ts",
        complete=with_event_ts,
    )


def merge_exports(
    records: DataFrame, log_table: DatedTable, quarantine: str
) -> DataFrame:
    """Append exported events missing from ``log_table`` and return them as read back from it.

    Each event keeps the file name and arrival time of its first export. Corrupt records and those
    without a timestamp are written to ``quarantine``. The merge is idempotent, even after a crash.
    """
    records = materialize(
        records.withColumn(
            "reason", expr("nvl(reason, IF(event_ts IS NULL, 'no_time', NULL))")
        )
    )
    append_to_quarantine(records.filter("reason IS NOT NULL"), quarantine)
    valid_df = records.filter("reason IS NULL")
    new_events = materialize(
        log_table.missing(valid_df, first_by=["exported_at", "export_id"])
    )
    log_table.append(new_events)
    return log_table.matching(new_events)


def quarantine_malformed_events(
    raw_events: DataFrame, output_dir: str, *, strict: bool = False
) -> DataFrame:
    """Split the log into clean and quarantined rows, unmodified, and return the quarantined rows.

    A single pass writes the ``verdict=clean`` and ``verdict=quarantine`` partitions of
    ``output_dir/events``. With ``strict``, a malformed event raises ``MalformedEventError`` and
    nothing is written.
    """
    events = parse_events(with_event_ts(raw_events, keep_given=True), COUNTERS)
    events = events.select(*exported_columns(schemas.RAW_EVENTS_SCHEMA), "reason")
    if strict:
        events = materialize(events)
        InputPolicy(on_malformed="fail").handle_malformed(
            events.filter("reason IS NOT NULL")
        )
    events = events.selectExpr(
        "*", "IF(reason IS NULL, 'clean', 'quarantine') AS verdict"
    )
    spark = raw_events.sparkSession
    events = rebind_to_session(with_settings(spark, _UNSORTED_WRITE_SETTINGS), events)
    stored_df = rebind_to_session(
        spark, replace_table(events, f"{output_dir}/events", ["verdict"])
    )
    return stored_df.filter("verdict = 'quarantine'").select(*QUARANTINE_SCHEMA)


def stage_event_feeds(
    raw_events: DataFrame,
    staging_dir: str,
    date_from: TimestampLike | None = None,
    date_to: TimestampLike | None = None,
    feeds: Sequence[Feed] = ALL_FEEDS,
) -> DataFrame:
    """Overwrite the staged feeds with the window's events in one scan and return all rows."""
    events = select_feeds(raw_events, feeds, date_from, date_to).select(
        "feed", *FEED_COLUMNS
    )
    stored_df = replace_table(events, f"{staging_dir}/feeds", ["feed"])
    for feed in feeds:
        files.make_folder(raw_events.sparkSession, _feed_path(staging_dir, feed))
    return stored_df


def read_staged_feed(spark: SparkSession, staging_dir: str, feed: Feed) -> DataFrame:
    """Read a feed written by :func:`stage_event_feeds`. The result may be empty."""
    return spark.read.schema(schemas.to_ddl(FEED_COLUMNS)).parquet(
        _feed_path(staging_dir, feed)
    )


def stage_detail_tables(
    raw_events: DataFrame,
    staging_dir: str,
    policy: InputPolicy = LENIENT_POLICY,
    date_from: TimestampLike | None = None,
    date_to: TimestampLike | None = None,
) -> dict[str, DataFrame]:
    """Parse events once, overwrite the sixteen staged detail tables, and return them by name."""
    log = CondensedLog.store(
        parse_events(select_report_events(raw_events, date_from, date_to)), policy
    )
    tables = build_detail_tables(
        log.snapshots(), explode_copies(log.scheduler_events())
    )
    writes = (
        partial(replace_table, df, f"{staging_dir}/{name}")
        for name, df in tables.items()
    )
    return dict(zip(tables, side_by_side(raw_events.sparkSession, writes)))


def describe_detail_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Return the row count and time range per detail table and server."""
    key_dfs = (
        df.selectExpr(f"'{name}' AS detail_table", *SNAPSHOT_KEY)
        for name, df in tables.items()
    )
    return (
        reduce(DataFrame.unionByName, key_dfs)
        .groupBy("detail_table", "sql_instance")
        .agg(
            count("*").alias("row_count"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
    )


def _feed_path(staging_dir: str, feed: Feed) -> str:
    return f"{staging_dir}/feeds/feed={feed.name}"
