"""Tests for the health report using handcrafted logs and manually computed expected values."""

import pytest

from fleetvitals import (
    DuplicateComponentError,
    InputPolicy,
    MalformedEventError,
    health_report,
)
from fleetvitals.operators import scheduler
from fleetvitals.operators.condensed import explode_copies
from fleetvitals.plans import details, reports
from fleetvitals.schemas import COMPACT_REPORT_SCHEMA, REPORT_SCHEMA, SNAPSHOT_KEY
from tests.builders import (
    SUMMARY_COLUMNS,
    parse_utc,
    component,
    element,
    make_history_row,
    reading,
    snapshot,
    table,
    make_top_waits_xml,
    write_tables,
)
from tests.compare import assert_same_rows, column, collect_rows

WAIT_METRICS = (
    "average_wait_time",
    "average_wait_time_delta",
    "max_wait_time",
    "max_wait_time_delta",
)
READINGS = {
    t: reading(t) for t in ("09:58:00", "09:59:45", "10:04:29", "10:04:31", "10:11:00")
}

# Synthetic malformed events: an invalid number, truncated XML and a missing timestamp.
MALFORMED = [
    component("10:00:20", '<system sqlCpuUtilization="99" pageFaults="x"/>'),
    reading("09:59", event_data="<event><data"),
    component("10:00", "<system/>", event_ts=None, event_data="<event/>"),
]


def make_three_snapshots(lacking=None):
    return [
        *snapshot(
            "10:00:10.000", make_top_waits_xml(A=(10, 100), B=(4, 40), C=(7, 70))
        ),
        *snapshot(
            "10:05:29.997", make_top_waits_xml(A=(15, 100), B=(2, 55)), lacking=lacking
        ),
        *snapshot(
            "10:10:30.000", make_top_waits_xml(A=(12, 130), C=(10, 75), D=(9, 9))
        ),
        *READINGS.values(),
    ]


def summarize_report(report_df):
    """Return each row's event time, wait metrics and scheduler event times."""
    return [
        (
            f"{row['event_time']:%H:%M}",
            *map(row.get, WAIT_METRICS),
            [
                t
                for t, r in READINGS.items()
                if r["event_data"] in (row["scheduler_monitor_events"] or "")
            ],
        )
        for row in collect_rows(report_df)
    ]


def test_report_uses_previous_sample_waits_and_preceding_interval_readings(spark):
    report_df = health_report(table(spark, "raw_events", make_three_snapshots()))
    assert report_df.dtypes == list(REPORT_SCHEMA.items())
    assert summarize_report(report_df) == [
        ("10:00", 0, 0, 0, 0, ["09:58:00"]),
        ("10:05", 7, 2, 100, 15, ["09:59:45", "10:04:29"]),
        ("10:11", 11, 1, 100, 30, ["10:04:31"]),
    ]


def test_incomplete_snapshot_is_dropped_with_its_readings_but_used_for_next_delta(
    spark,
):
    report_df = health_report(
        table(spark, "raw_events", make_three_snapshots(lacking="ioSubsystem"))
    )
    assert summarize_report(report_df) == [
        ("10:00", 0, 0, 0, 0, ["09:58:00"]),
        ("10:11", 11, 1, 100, 30, ["10:04:31"]),
    ]


def test_time_range_is_inclusive_and_resets_wait_series(spark):
    events_df = table(spark, "raw_events", make_three_snapshots())
    assert summarize_report(
        health_report(events_df, parse_utc("10:05:29.997"), parse_utc("10:10:30"))
    ) == [
        ("10:05", 0, 0, 0, 0, []),
        ("10:11", 15, 0, 100, 30, ["10:04:31"]),
    ]


def test_compact_report_is_sorted_and_drops_snapshot_split_by_rounding(spark):
    rows = [
        r
        for s in ("b", "B", "a")
        for t in ("11:00", "09:00")
        for r in snapshot(t, server=s)
    ]
    rows += [
        *snapshot("10:00:29.900", lacking="system"),
        component("10:00:30.100", "<system/>"),
    ]
    report_df = health_report(table(spark, "raw_events", rows), include_xml=False)
    assert report_df.dtypes == list(COMPACT_REPORT_SCHEMA.items())
    keys = [(row["sql_instance"], row["event_hour"]) for row in collect_rows(report_df)]
    assert keys == [("B", 9), ("B", 11), ("a", 9), ("a", 11), ("b", 9), ("b", 11)]


def test_malformed_events_are_quarantined_once_and_do_not_replace_valid_events(
    spark, tmp_path
):
    events_df = table(
        spark, "raw_events", [*snapshot("10:00", cpu=40), *MALFORMED, MALFORMED[0]]
    )
    policy = InputPolicy.quarantining_in(str(tmp_path))
    health_report(events_df, policy=policy)
    report_df = health_report(
        events_df, parse_utc("09:00"), parse_utc("11:00"), policy=policy
    )
    assert column(report_df, "sql_cpu_utilization") == [40]
    reasons = column(spark.read.parquet(policy.quarantine), "reason")
    assert sorted(reasons) == ["bad_number", "bad_number", "bad_xml", "no_time"]


def test_fail_policy_raises_on_malformed_event(spark):
    events_df = table(spark, "raw_events", [*snapshot("10:00"), MALFORMED[0]])
    with pytest.raises(
        MalformedEventError, match="bad_number.* alpha in system_health_0_1.xel"
    ):
        health_report(events_df, policy=InputPolicy(on_malformed="fail"))


def test_fail_policy_raises_on_duplicate_component_but_allows_redelivery(spark):
    strict_policy = InputPolicy(on_malformed="fail", on_duplicate="fail")
    health_report(
        table(spark, "raw_events", snapshot("10:00") * 2), policy=strict_policy
    )
    duplicate_df = table(
        spark, "raw_events", [*snapshot("10:00"), component("10:00:05", "<system/>")]
    )
    with pytest.raises(DuplicateComponentError, match="alpha logged system 2 times"):
        health_report(duplicate_df, policy=strict_policy)


def test_unknown_policy_is_rejected():
    with pytest.raises(ValueError, match="on_malformed"):
        InputPolicy(on_malformed="ignore")


def test_quarantine_preserves_original_event_ts(spark, tmp_path):
    rows = [
        reading("10:00", event_ts=parse_utc("2150-01-01")),
        MALFORMED[0] | {"event_ts": None},
    ]
    policy = InputPolicy.quarantining_in(str(tmp_path))
    health_report(table(spark, "raw_events", rows), policy=policy)
    quarantined_df = spark.read.parquet(policy.quarantine).orderBy("reason")
    assert column(quarantined_df, "event_ts") == [None, parse_utc("2150-01-01")]


def test_explode_copies_emits_one_row_per_copy_across_batches(spark):
    counts_df = spark.range(1, 8).selectExpr("id", "id AS copies")
    expected = [n for n in range(1, 8) for _ in range(n)]
    assert sorted(column(explode_copies(counts_df, batch=3), "id")) == expected


def test_joined_detail_tables_match_report(spark, fleet):
    joined_df = details.align_components(spark, fleet.folder).drop("page_faults")
    for detail_plan in (
        details.memory_pivot,
        details.pending_io_summary,
        details.cpu_request_summary,
        details.blocking_summary,
        details.wait_summary,
        details.attach_xml_details,
        details.scheduler_events_xml,
    ):
        joined_df = joined_df.join(
            detail_plan(spark, fleet.folder), list(SNAPSHOT_KEY), "left"
        )
    report_df = reports.health_report(spark, fleet.folder)
    assert_same_rows(joined_df.fillna(0, SUMMARY_COLUMNS), report_df.drop("event_hour"))


def test_extreme_values_on_one_server_do_not_affect_others(spark):
    max_long = 2**63 - 1
    cpu_requests_xml = element(
        "cpuIntensiveRequests", *[element("request", cpuTimeMs=max_long)] * 2
    )
    overflow_xml = element(
        "system", systemCpuUtilization=max_long, sqlCpuUtilization=-1
    )
    extreme_rows = [
        *snapshot(
            "10:00",
            make_top_waits_xml(A=(max_long, -max_long), B=(max_long, 0)),
            server="extreme",
        ),
        *snapshot(
            "10:05",
            make_top_waits_xml(A=(0, max_long), B=(0, 0)),
            cpu_requests_xml,
            server="extreme",
        ),
        component("10:05:01", overflow_xml, server="extreme"),
    ]
    *other_rows, _, last_row = collect_rows(
        health_report(table(spark, "raw_events", make_three_snapshots() + extreme_rows))
    )
    assert other_rows == collect_rows(
        health_report(table(spark, "raw_events", make_three_snapshots()))
    )
    metrics = (
        "average_wait_time",
        "max_wait_time_delta",
        "intensive_queries_total_cpu_ms",
    )
    assert (last_row["os_cpu_utilization"], *map(last_row.get, metrics)) == (
        None,
        max_long,
        max_long,
        max_long,
    )


def test_oversized_scheduler_interval_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(scheduler, "MAX_INTERVAL_BYTES", 1000)
    events_df = table(
        spark, "raw_events", [*snapshot("10:05"), *[reading("10:01")] * 10]
    )
    with pytest.raises(
        Exception, match="scheduler events of alpha up to 2024-01-20 .* bytes"
    ):
        health_report(events_df).collect()


def test_order_report_sorts_history_by_server_and_time(spark, tmp_path):
    keys = [
        (server, parse_utc(time))
        for server in ("Beta", "alpha")
        for time in ("09:00", "10:00")
    ]
    history_rows = [make_history_row(time, server) for server, time in reversed(keys)]
    sorted_rows = collect_rows(
        reports.order_report(
            spark, write_tables(tmp_path, snapshot_history=history_rows)
        )
    )
    assert [(row["sql_instance"], row["event_time"]) for row in sorted_rows] == keys
