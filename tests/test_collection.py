"""Tests for incremental collection on a growing synthetic event log."""

import pytest

from fleetvitals import HistoryTable, InputPolicy, collect_incremental
from fleetvitals.operators import report
from fleetvitals.plans import collection
from fleetvitals.sources.tables import read_events
from tests.brute_force import reports, snapshots
from tests.brute_force.log import Event
from tests.builders import (
    parse_utc,
    component,
    element,
    reading,
    snapshot,
    table,
    make_top_waits_xml,
)
from tests.compare import assert_same_rows, column


@pytest.fixture
def history(spark, tmp_path):
    return HistoryTable(spark, f"{tmp_path}/history")


@pytest.fixture
def parsed(monkeypatch):
    """Capture the DataFrame passed to the parser on each run."""
    captured_inputs = []
    original_parse = report.parse_for_report

    def parse_spy(events):
        captured_inputs.append(events)
        return original_parse(events)

    monkeypatch.setattr(report, "parse_for_report", parse_spy)
    return captured_inputs


def collect_and_verify_deliveries(spark, history, batches):
    """Collect incrementally after each batch and compare with a report on all rows so far."""
    all_rows, expected = [], []
    for batch in batches:
        all_rows += batch
        collect_incremental(
            table(spark, "raw_events", all_rows), history, retention_days=None
        )
        expected = reports.collect(
            expected, snapshots.report([Event(row) for row in all_rows])
        )
        assert_same_rows(history.read(), expected)


def test_subsequent_runs_read_parse_and_validate_only_new_rows(
    spark, history, parsed, tmp_path, capsys
):
    policy = InputPolicy.quarantining_in(str(tmp_path))
    initial_rows = [
        *snapshot("09:00", make_top_waits_xml(A=(5, 50))),
        reading("09:01"),
        *snapshot("09:05"),
    ]
    initial_rows.append(reading("09:02", event_data="<event "))
    new_rows = [reading("09:58"), *snapshot("10:00", make_top_waits_xml(A=(9, 70)))]
    new_rows.append(
        component("08:00", "<system pageFaults='x'/>", exported_at=parse_utc("10:02"))
    )
    for rows in (initial_rows, new_rows, []):
        table(spark, "raw_events", rows).write.mode("append").parquet(f"{tmp_path}/log")
        events = spark.read.parquet(f"{tmp_path}/log")
        collect_incremental(events, history, retention_days=None, policy=policy)
        assert sorted(column(parsed[-1], "event_data")) == sorted(
            row["event_data"] for row in rows
        )
    assert column(history.read().orderBy("event_time"), "max_wait_time_delta") == [
        0,
        0,
        20,
    ]
    assert sorted(column(spark.read.parquet(policy.quarantine), "reason")) == [
        "bad_number",
        "bad_xml",
    ]
    parsed[1].explain("formatted")
    assert "GreaterThanOrEqual(exported_at," in capsys.readouterr().out


def test_late_rows_before_watermark_affect_later_snapshots(spark, history):
    def make_late_waits_event(event_time, **waits):
        xml = element("queryProcessing", make_top_waits_xml(**waits))
        return component(event_time, xml, exported_at=parse_utc("11:00"))

    *on_time_components, late_component = snapshot(
        "09:20", make_top_waits_xml(C=(1, 1))
    )
    first_batch = [
        *snapshot("09:00:10", make_top_waits_xml(A=(1, 10), B=(2, 20))),
        *snapshot("09:05:10", make_top_waits_xml(A=(3, 30))),
        *snapshot("09:10:10", make_top_waits_xml(C=(4, 40))),
        *map(reading, ("09:06", "09:11", "09:16", "09:21")),
        *snapshot("09:15", make_top_waits_xml(C=(5, 50)), lacking="system"),
        *on_time_components,
    ]
    # The first late event supersedes the wait list containing the last occurrence of A.
    # The second is superseded by a previously loaded row.
    late_rows = [
        make_late_waits_event("09:05:20", D=(6, 60)),
        make_late_waits_event("09:10:05", B=(7, 70)),
    ]
    final_batch = snapshot(
        "12:00", make_top_waits_xml(A=(9, 90), B=(9, 90), C=(9, 90), D=(9, 90))
    )
    collect_and_verify_deliveries(
        spark,
        history,
        [
            first_batch,
            [*late_rows, late_component | {"exported_at": parse_utc("11:00")}],
            final_batch,
        ],
    )


def test_collects_backfilled_rows_with_old_export_time(spark, history):
    first_batch = [
        *snapshot("09:00"),
        reading("12:00"),
        *snapshot("09:00", server="beta"),
    ]
    collect_and_verify_deliveries(spark, history, [first_batch, snapshot("10:00")])


def test_incremental_runs_over_fleet_match_brute_force(spark, fleet, history):
    export_times = sorted(event.row["exported_at"] for event in fleet.events)
    events = read_events(spark, fleet.folder)
    expected = []
    for cutoff in export_times[:: -max(len(export_times) // 4, 1)][::-1]:
        collect_incremental(
            events.filter(events.exported_at <= cutoff), history, retention_days=None
        )
        exported_events = [
            event for event in fleet.events if event.row["exported_at"] <= cutoff
        ]
        expected = reports.collect(expected, snapshots.report(exported_events))
    assert_same_rows(history.read(), expected)


def test_quarantines_all_malformed_rows_including_before_watermark(
    spark, small_sample, tmp_path
):
    collection.collect_incremental(spark, small_sample.folder, str(tmp_path))
    report_feeds = ("component_results", "scheduler_monitor")
    expected = [
        event.reason
        for event in small_sample.events
        if event.feed in report_feeds and event.reason
    ]
    assert sorted(
        column(spark.read.parquet(f"{tmp_path}/quarantine"), "reason")
    ) == sorted(expected)
