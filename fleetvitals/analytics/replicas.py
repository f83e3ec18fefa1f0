"""Replica group analysis: database synchronization states and clusters of connected servers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, max_by, sequence, when

from fleetvitals.functions.time import (
    DAY,
    MINUTE,
    seconds_between,
    time_bucket,
    utc_date,
)
from fleetvitals.operators.feeds import (
    AVAILABILITY_ERRORS,
    AVAILABILITY_FEEDS,
    REPLICA_SYNC_STATE,
)
from fleetvitals.operators.fields import select_distinct_events, select_valid_events
from fleetvitals.operators.graph import connected_components
from fleetvitals.operators.joins import join_skewed
from fleetvitals.operators.series import Series
from fleetvitals.storage.workspace import materialize

SYNCHRONIZED = "SYNCHRONIZED"

_DATABASE_KEY = ("sql_instance", "group_id", "database_id")


def replica_state_periods(raw_events: DataFrame) -> DataFrame:
    """Return the sync state periods of each replicated database; the last one is open-ended.

    Ties between events with the same timestamp go to the greatest ``event_data``.
    """
    states = (
        select_valid_events(
            raw_events, [REPLICA_SYNC_STATE], "group_id", "database_id", "sync_state"
        )
        .dropna()
        .groupBy(*_DATABASE_KEY, col("event_ts").alias("valid_from"))
        .agg(max_by("sync_state", "event_data").alias("sync_state"))
        .selectExpr("*", "1L AS events")
    )
    series = Series(_DATABASE_KEY, "valid_from", block_seconds=MINUTE)
    periods = series.collapse_runs(
        states,
        "sync_state = previous.sync_state",
        {"sync_state": "min", "events": "sum"},
    )
    return series.with_next(periods, "valid_from").select(
        *_DATABASE_KEY,
        "valid_from",
        col("next.valid_from").alias("valid_to"),
        "sync_state",
        seconds_between("valid_from", "next.valid_from").alias("seconds"),
        "events",
    )


def compute_replica_sync_ratios(periods: DataFrame) -> DataFrame:
    """Compute the fraction of time each replicated database was synchronized, per day.

    Only a synchronized database can fail over without data loss. ``periods`` are split at UTC
    midnight; the last, open-ended period is excluded.
    """
    day_range = sequence(time_bucket("valid_from", DAY), time_bucket("valid_to", DAY))
    start_sql = f"greatest(valid_from, timestamp_seconds(day * {DAY}))"
    end_sql = f"least(valid_to, timestamp_seconds((day + 1) * {DAY}))"
    synchronized_seconds = when(
        col("sync_state") == SYNCHRONIZED, col("seconds")
    ).otherwise(0)
    return (
        periods.withColumn("day", explode(day_range))
        .withColumn("seconds", seconds_between(start_sql, end_sql))
        .filter("seconds > 0")
        .groupBy(*_DATABASE_KEY, utc_date(start_sql).alias("event_date"))
        .agg(
            F.sum("seconds").alias("known_seconds"),
            (F.sum(synchronized_seconds) / F.sum("seconds")).alias(
                "synchronized_share"
            ),
        )
    )


def find_replica_clusters(raw_events: DataFrame) -> DataFrame:
    """Cluster the servers that share replica groups, directly or transitively.

    Each cluster is identified by its lowest server name and includes server, group and error counts.
    """
    is_error = f"feed = '{AVAILABILITY_ERRORS.name}'"
    server_group_stats = materialize(
        select_distinct_events(raw_events, AVAILABILITY_FEEDS, "group_id")
        .groupBy("sql_instance", expr(f"IF({is_error}, NULL, group_id) AS group_id"))
        .agg(expr(f"count_if({is_error}) AS errors"))
    )
    members = server_group_stats.filter("group_id IS NOT NULL")
    # Link each member to its group's lowest member: one edge per member instead of one per pair.
    leaders = members.groupBy("group_id").agg(F.min("sql_instance").alias("leader"))
    edges = join_skewed(members, leaders, ["group_id"])
    component_labels = connected_components(edges.select("sql_instance", "leader"))
    servers = (
        edges.unionByName(
            server_group_stats.filter("group_id IS NULL"), allowMissingColumns=True
        )
        .groupBy("sql_instance")
        .agg(
            count("group_id").alias("memberships"),
            expr("count_if(leader = sql_instance) AS groups_led"),
            F.sum("errors").alias("errors"),
        )
        .filter("memberships > 0")
        .join(component_labels.toDF("sql_instance", "label"), "sql_instance", "left")
        .selectExpr("*", "coalesce(label, sql_instance) AS cluster_id")
    )
    clusters = servers.groupBy("cluster_id").agg(
        count("*").alias("cluster_instances"),
        F.sum("groups_led").alias("cluster_groups"),
        F.sum("errors").alias("cluster_errors"),
    )
    return join_skewed(servers, clusters, ["cluster_id"]).select(
        "sql_instance", *clusters.columns
    )
