"""Build the drill-down tables for a batch of requests: reports, feeds and detail tables."""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, min_by, struct

from fleetvitals.operators import requests
from fleetvitals.operators.components import parse_events
from fleetvitals.operators.condensed import explode_copies
from fleetvitals.operators.detail_tables import build_detail_tables
from fleetvitals.operators.feeds import ALL_FEEDS
from fleetvitals.operators.figures import summarize_components
from fleetvitals.operators.ingestion import FEED_COLUMNS
from fleetvitals.operators.screening import LENIENT_POLICY, InputPolicy
from fleetvitals.schemas import SNAPSHOT_KEY
from fleetvitals.storage.tables import replace_table, side_by_side


def store_drilldowns(
    raw_events: DataFrame,
    resolved_requests: DataFrame,
    output_dir: str,
    policy: InputPolicy = LENIENT_POLICY,
) -> dict[str, DataFrame]:
    """Overwrite ``report``, the sixteen detail tables and the nine feeds in ``output_dir``.

    Each table contains every resolved request's rows, tagged with ``request_id`` and derived only
    from that request's files and time window. Events are parsed once across all requests. The
    server-assigned ID of a CPU-intensive request is renamed to ``cpu_request_id``.
    Returns the tables by name.
    """
    log = requests.condense_by_request(
        raw_events, resolved_requests, parse_events, policy
    )
    scheduler_events = explode_copies(log.scheduler_events()).drop(
        "include_xml", "date_from"
    )
    detail_tables = build_detail_tables(
        *map(_nest_request_key, (log.snapshots(), scheduler_events))
    )
    tables = {name: _unnest_request_key(df) for name, df in detail_tables.items()}
    tables["report"] = requests.report_by_request(
        replace(log, rows=summarize_components(log.rows))
    )
    feeds_df = requests.select_requested_feeds(raw_events, resolved_requests, ALL_FEEDS)
    feeds_df = feeds_df.select("feed", "request_id", *FEED_COLUMNS)

    writes = [partial(replace_table, feeds_df, f"{output_dir}/feeds", ["feed"])]
    writes += [
        partial(replace_table, df, f"{output_dir}/{name}")
        for name, df in tables.items()
    ]
    feeds_df, *stored_tables = side_by_side(raw_events.sparkSession, writes)
    feed_tables = {
        feed.name: feeds_df.filter(feeds_df.feed == feed.name).drop("feed")
        for feed in ALL_FEEDS
    }
    return dict(zip(tables, stored_tables)) | feed_tables


def describe_drilldowns(
    resolved_requests: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the row count and time range per request and table, including zero counts."""
    timestamp_dfs = [
        df.select(
            "request_id",
            lit(name).alias("table_name"),
            col("event_time" if "event_time" in df.columns else "event_ts").alias(
                "time"
            ),
        )
        for name, df in tables.items()
    ]
    placeholders = resolved_requests.select("request_id").distinct()
    placeholders = placeholders.select("*", explode(lit(list(tables))), lit(None))
    return (
        reduce(DataFrame.union, [*timestamp_dfs, placeholders])
        .groupBy("request_id", "table_name")
        .agg(
            count("time").alias("row_count"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )


def deduplicate_snapshots(report: DataFrame) -> DataFrame:
    """Return one history row per snapshot, keeping the row with the lowest ``request_id``."""
    first_row = min_by(struct(*report.drop("request_id").columns), "request_id")
    return report.groupBy(*SNAPSHOT_KEY).agg(first_row.alias("first")).select("first.*")


def _nest_request_key(rows: DataFrame) -> DataFrame:
    """Nest ``request_id`` in ``sql_instance`` so per-server operations also isolate requests."""
    return rows.withColumn("sql_instance", struct("request_id", "sql_instance")).drop(
        "request_id"
    )


def _unnest_request_key(rows: DataFrame) -> DataFrame:
    rows = rows.withColumnRenamed("request_id", "cpu_request_id")
    return rows.select("sql_instance.*", *rows.drop("sql_instance").columns)
