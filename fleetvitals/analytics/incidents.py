"""Incident detection and root cause analysis.

An *incident* is a run of snapshots that each show a symptom. *Evidence* is anything logged during
it or shortly before: wait time, head blockers, slow files, memory pressure, errors and availability
changes. A cause is likely if it far exceeds the same server's baseline, so constant background
waits and errors do not rank high. The baseline covers only the minutes in which that kind of
evidence was observable: history is retained longer than the log, but its only evidence is memory
pressure.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    desc,
    explode,
    expr,
    row_number,
    sequence,
    try_sum,
)

from fleetvitals.analytics.blocking import find_head_blockers
from fleetvitals.analytics.summaries import MEMORY_WARNINGS, UNDER_MEMORY_PRESSURE
from fleetvitals.functions.text import alias_expressions, struct
from fleetvitals.functions.time import round_event_time
from fleetvitals.operators import feeds
from fleetvitals.operators.components import (
    COMPONENTS,
    IO_SUBSYSTEM,
    IS_COMPLETE,
    QUERY_PROCESSING,
    snapshots,
)
from fleetvitals.operators.details import pending_io_details
from fleetvitals.operators.fields import select_distinct_events
from fleetvitals.operators.figures import ALL_METRICS
from fleetvitals.operators.joins import join_skewed
from fleetvitals.operators.memory import MEMORY_METRICS, bind_counters_sql
from fleetvitals.operators.parsing import with_struct_fields
from fleetvitals.operators.series import Series
from fleetvitals.operators.waits import wait_details, with_wait_growth
from fleetvitals.schemas import INSTANCE_KEY, SNAPSHOT_KEY
from fleetvitals.storage.workspace import materialize

SYMPTOMS = {
    "high_cpu": "sql_cpu_utilization >= 80",
    "queued_tasks": "pending_tasks > 0",
    "blocking": "blocking_tasks_list >= 2",
    "slow_io": "interval_long_ios >= 2",
    "low_memory": UNDER_MEMORY_PRESSURE,
}

_HEALTH_METRICS = (
    "sql_cpu_utilization",
    "pending_tasks",
    "blocking_tasks_list",
    "interval_long_ios",
    *MEMORY_WARNINGS,
)
_INCIDENT_KEY = ["sql_instance", "started_at"]
_CAUSE_KEY = ["sql_instance", "cause_kind", "cause"]


def incident_root_causes(
    raw_events: DataFrame,
    history: DataFrame,
    lookback_minutes: int = 10,
    min_snapshots: int = 1,
) -> DataFrame:
    """Rank each incident's likely causes, including evidence up to ``lookback_minutes`` before it.

    Incidents with fewer than ``min_snapshots`` snapshots are excluded.

    ``observed`` and ``expected`` are in the cause's own unit: milliseconds for waits and slow
    files, otherwise a count. ``score`` is their Poisson log-likelihood ratio, normalized by the
    mean amount for that kind of evidence so that kinds are comparable. An incident with no cause
    above baseline, e.g. because its logs have rolled off, gets the single cause ``unknown``.
    """
    log_snapshots = materialize(
        snapshots(raw_events).drop(*(c.source_column for c in COMPONENTS))
    )
    health_metrics = _get_health_metrics(log_snapshots, history)
    incidents = materialize(find_incidents(health_metrics, min_snapshots))
    evidence = materialize(
        _aggregate_cause_evidence(raw_events, log_snapshots, health_metrics)
    )

    first_minute = round_event_time(f"started_at - INTERVAL {lookback_minutes} MINUTES")
    minute_range = sequence(
        first_minute, round_event_time("ended_at"), expr("INTERVAL 1 MINUTE")
    )
    incident_totals = (
        incidents.select(*_INCIDENT_KEY, explode(minute_range).alias("event_time"))
        .join(evidence, list(SNAPSHOT_KEY))
        .groupBy("started_at", *_CAUSE_KEY)
        .agg(try_sum("amount").alias("observed"))
    )
    rank_window = Window.partitionBy(*_INCIDENT_KEY).orderBy(
        desc("score"), "cause_kind", "cause"
    )
    ranked_causes = _score_causes(incident_totals, evidence).withColumn(
        "cause_rank", row_number().over(rank_window)
    )
    return incidents.join(ranked_causes, _INCIDENT_KEY, "left").selectExpr(
        *incidents.columns,
        "coalesce(cause_rank, 1) AS cause_rank",
        "coalesce(cause_kind, 'unknown') AS cause_kind",
        "cause",
        "observed",
        "expected",
        "score",
    )


def find_incidents(
    health_metrics: DataFrame, min_snapshots: int = 1, max_gap_minutes: int = 10
) -> DataFrame:
    """Group snapshots that show symptoms and are at most ``max_gap_minutes`` apart."""
    unhealthy_snapshots = health_metrics.selectExpr(
        "sql_instance",
        "event_time AS started_at",
        "event_time AS ended_at",
        "1L AS snapshots",
        *alias_expressions(SYMPTOMS),
    ).filter(" OR ".join(SYMPTOMS))
    runs = Series(INSTANCE_KEY, "started_at").collapse_runs(
        unhealthy_snapshots,
        continues=f"started_at <= previous.ended_at + INTERVAL {max_gap_minutes} MINUTES",
        merge={"ended_at": "max", "snapshots": "sum", **dict.fromkeys(SYMPTOMS, "max")},
    )
    symptom_names_sql = ", ".join(f"IF({name}, '{name}', NULL)" for name in SYMPTOMS)
    return runs.filter(f"snapshots >= {min_snapshots}").selectExpr(
        *_INCIDENT_KEY,
        "ended_at",
        "snapshots",
        f"concat_ws(',', {symptom_names_sql}) AS symptoms",
    )


def _get_health_metrics(log_snapshots: DataFrame, history: DataFrame) -> DataFrame:
    """Union the symptom metrics from history with those of complete snapshots not yet stored."""
    metric_exprs = {
        name: (ALL_METRICS | MEMORY_METRICS)[name] for name in _HEALTH_METRICS
    }
    new_metrics = (
        with_struct_fields(
            log_snapshots.filter(IS_COMPLETE), bind_counters_sql(struct(metric_exprs))
        )
        .select(*SNAPSHOT_KEY, *_HEALTH_METRICS)
        .join(history, list(SNAPSHOT_KEY), "left_anti")
    )
    return history.select(*SNAPSHOT_KEY, *_HEALTH_METRICS).unionByName(new_metrics)


def _aggregate_cause_evidence(
    raw_events: DataFrame, log_snapshots: DataFrame, health_metrics: DataFrame
) -> DataFrame:
    """Return the evidence amounts for each cause by server and minute.

    A row with a null cause marks a minute in which that kind of evidence was observable.
    """
    fields = ("error_number", "ddl_action", "ddl_phase", "group_id", "sync_state")
    events = select_distinct_events(
        raw_events, [feeds.ERRORS, *feeds.AVAILABILITY_FEEDS], *fields
    )
    events = materialize(events.withColumn("event_time", round_event_time()))
    is_error = f"feed IN {tuple(feed.name for feed in feeds.ERROR_FEEDS)}"
    event_cause_sql = f"""CASE
        WHEN {is_error} THEN concat_ws(' ', 'error', error_number)
        WHEN ddl_phase = 'commit' THEN concat_ws(' ', ddl_action, 'of group', group_id)
        WHEN sync_state <> 'SYNCHRONIZED' THEN concat_ws(' ', sync_state, 'in group', group_id)
    END"""
    memory_warnings = health_metrics.unpivot(
        list(SNAPSHOT_KEY), list(MEMORY_WARNINGS), "warning", "level"
    )
    blocker_cause_sql = "coalesce('session ' || head_spid, 'lock cycle')"
    evidence_sources = (
        (
            with_wait_growth(wait_details(log_snapshots)),
            "'wait'",
            "wait_type",
            "added_wait_time",
        ),
        (find_head_blockers(log_snapshots), "'blocker'", blocker_cause_sql, "1"),
        (pending_io_details(log_snapshots), "'slow_file'", "file_path", "duration"),
        (memory_warnings, "'memory_pressure'", "warning", "sign(level)"),
        (
            events,
            f"IF({is_error}, 'error', 'availability_change')",
            event_cause_sql,
            "1",
        ),
    )
    evidence_dfs = (
        df.selectExpr(
            *SNAPSHOT_KEY,
            *alias_expressions(
                {"cause_kind": kind, "cause": cause, "amount": f"bigint({amount})"}
            ),
        )
        for df, kind, cause, amount in evidence_sources
    )
    evidence = reduce(DataFrame.unionByName, evidence_dfs).filter(
        "cause IS NOT NULL AND amount > 0"
    )

    logged_minutes = (
        log_snapshots.select(*SNAPSHOT_KEY)
        .union(events.select(*SNAPSHOT_KEY))
        .distinct()
    )
    coverage_sources = (
        (log_snapshots.filter(QUERY_PROCESSING.is_present), "'wait', 'blocker'"),
        (log_snapshots.filter(IO_SUBSYSTEM.is_present), "'slow_file'"),
        (health_metrics, "'memory_pressure'"),
        (logged_minutes, "'error', 'availability_change'"),
    )
    coverage_dfs = (
        df.selectExpr(*SNAPSHOT_KEY, f"explode(array({kinds}))", "NULL", "1")
        for df, kinds in coverage_sources
    )
    return reduce(DataFrame.union, coverage_dfs, evidence)


def _score_causes(incident_totals: DataFrame, evidence: DataFrame) -> DataFrame:
    """Keep and score the causes that exceed the server's baseline outside the incident."""
    kind_key = ["sql_instance", "cause_kind"]
    overall_totals = evidence.groupBy(*_CAUSE_KEY).agg(
        try_sum("amount").alias("overall")
    )
    mean_amounts = (
        evidence.filter("cause IS NOT NULL")
        .groupBy(kind_key)
        .agg(avg("amount").alias("typical"))
    )
    joined_totals = join_skewed(incident_totals, overall_totals, _CAUSE_KEY)
    # Ratio of observable minutes inside the incident to those outside it.
    exposure = joined_totals.filter("cause IS NULL").selectExpr(
        *_INCIDENT_KEY, "cause_kind", "observed / (overall - observed + 1) AS exposure"
    )
    return (
        join_skewed(joined_totals.filter("cause IS NOT NULL"), mean_amounts, kind_key)
        .join(exposure, [*_INCIDENT_KEY, "cause_kind"])
        .selectExpr("*", "(overall - observed + typical / 2) * exposure AS expected")
        .filter("observed > expected")
        .selectExpr(
            "*",
            "(observed * ln(observed / expected) - observed + expected) / typical AS score",
        )
        .filter("score > 0")
    )
