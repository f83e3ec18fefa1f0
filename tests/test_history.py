"""Tests for history table idempotency and recovery from injected failures."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fleetvitals import HistoryTable, backfill_history, collect_incremental
from fleetvitals.operators import collection
from fleetvitals.schemas import REPORT_SCHEMA
from fleetvitals.storage import history as history_module
from fleetvitals.storage.history import retention_cutoff
from fleetvitals.storage.tables import DatedTable
from fleetvitals.storage.versioned import VersionedTable
from tests.builders import (
    parse_utc,
    make_history_row,
    snapshot,
    table,
    make_top_waits_xml,
)
from tests.compare import assert_same_rows, column, collect_rows

DAYS = ("2024-01-18 10:00", "2024-01-19 11:59", "2024-01-19 12:00", "2024-01-20 10:00")
NOW = parse_utc("2024-01-20 12:00")


class SimulatedCrash(Exception):
    pass


@pytest.fixture
def history(spark, tmp_path):
    return HistoryTable(spark, str(tmp_path / "stored history"))


@pytest.fixture
def filled(spark, history):
    rows = [
        make_history_row(time, sql_cpu_utilization=n) for n, time in enumerate(DAYS)
    ]
    return history.initialize(table(spark, "snapshot_history", rows))


@pytest.fixture
def log(spark):
    snapshots = (
        snapshot(f"{t}:10", make_top_waits_xml(A=(n, 10 * n)))
        for n, t in enumerate(DAYS, 1)
    )
    return table(spark, "raw_events", [row for rows in snapshots for row in rows])


def times(history):
    return sorted(column(history.read(), "event_time"))


def test_missing_table_is_created_empty(history):
    assert history.read().dtypes == list(REPORT_SCHEMA.items())
    assert history.read().count() == 0


def test_incremental_runs_preserve_wait_deltas_without_duplicates(log, history):
    for date_to in (parse_utc(DAYS[2]), None, None):
        collect_incremental(
            log, history, date_to=date_to, include_xml=False, retention_days=None
        )
    assert times(history) == [parse_utc(time) for time in DAYS]
    assert column(history.read().orderBy("event_time"), "max_wait_time") == [
        0,
        10,
        20,
        30,
    ]


def test_next_run_completes_partial_append(log, history, monkeypatch):
    original_append = DatedTable.append

    def append_latest_partition_then_crash(self, df):
        original_append(self, df.filter(df.event_time >= parse_utc(DAYS[3])))
        raise SimulatedCrash

    options = {"include_xml": False, "retention_days": 1, "now": NOW}
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(DatedTable, "append", append_latest_partition_then_crash)
        collect_incremental(log, history, **options)
    assert times(history) == [parse_utc(DAYS[3])]
    collect_incremental(log, history, **options)
    assert times(history) == [parse_utc(DAYS[2]), parse_utc(DAYS[3])]


def test_purge_deletes_expired_rows_from_disk_without_rewriting_later_partitions(
    spark, filled
):
    filled.append(
        table(spark, "snapshot_history", [make_history_row("2024-01-17", "beta")])
    )
    latest_partition_files = set(Path(filled.path).glob("event_date=2024-01-20/*"))
    expected = [
        row
        for row in collect_rows(filled.read())
        if row["event_time"] >= parse_utc(DAYS[2])
    ]
    for _ in range(2):
        filled.purge(retention_cutoff(1, NOW))
        assert_same_rows(filled.read(), expected)
    assert (
        set(Path(filled.path).glob("event_date=2024-01-20/*")) == latest_partition_files
    )
    parquet_tables = (
        pq.read_table(file) for file in Path(filled.path).rglob("*.parquet")
    )
    assert {
        n for rows in parquet_tables for n in rows["sql_cpu_utilization"].to_pylist()
    } == {2, 3}


def test_purge_deletes_expired_rows_from_disk_when_cutoff_date_has_no_rows(
    spark, history
):
    rows = [make_history_row("2024-01-01"), make_history_row("2024-01-20")]
    history.append(table(spark, "snapshot_history", rows))
    history.purge(parse_utc("2024-01-10"))
    parquet_tables = (
        pq.read_table(file) for file in Path(history.path).rglob("*.parquet")
    )
    assert [
        time for rows in parquet_tables for time in rows["event_time"].to_pylist()
    ] == [parse_utc("2024-01-20")]


def test_purge_recovers_rows_after_crash_truncates_cutoff_partition(
    filled, monkeypatch
):
    def truncate_partition_then_crash(spark, writes):
        filled.read().limit(0).write.mode("overwrite").parquet(
            f"{filled.path}/event_date=2024-01-19"
        )
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(history_module, "side_by_side", truncate_partition_then_crash)
        filled.purge(retention_cutoff(1, NOW))
    assert parse_utc(DAYS[2]) not in times(filled)
    filled.purge(retention_cutoff(1, NOW))
    assert times(filled) == [parse_utc(DAYS[2]), parse_utc(DAYS[3])]


@pytest.mark.parametrize("days", [None, 0, -1])
def test_retention_is_disabled_unless_days_is_positive(days):
    assert retention_cutoff(days, NOW) is None


def test_backfill_is_idempotent_and_inserts_only_missing_rows(spark, log, history):
    history.initialize(
        table(
            spark,
            "snapshot_history",
            [make_history_row(DAYS[2], sql_cpu_utilization=1)],
        )
    )
    inserted_df = backfill_history(
        log, history, parse_utc(DAYS[1]), NOW, include_xml=False
    )
    assert sorted(column(inserted_df, "event_time")) == [
        parse_utc(DAYS[1]),
        parse_utc(DAYS[3]),
    ]
    assert (
        backfill_history(
            log, history, parse_utc(DAYS[1]), NOW, include_xml=False
        ).count()
        == 0
    )
    assert column(history.read().orderBy("event_time"), "sql_cpu_utilization") == [
        40,
        1,
        40,
    ]


def test_registered_table_can_be_queried_by_name(spark, filled):
    filled.register("fleet_history")
    filled.append(table(spark, "snapshot_history", [make_history_row("2024-01-25")]))
    filled.register("fleet_history")
    recent_df = spark.sql(
        "SELECT * FROM fleet_history WHERE event_date >= '2024-01-20'"
    )
    assert recent_df.count() == 2


def test_upserting_older_events_leaves_status_unchanged(spark, log, tmp_path):
    status_table = VersionedTable(spark, str(tmp_path), collection.STATUS_SCHEMA)
    collection.upsert_latest_status(log, status_table)
    [initial_row] = collect_rows(status_table.read())
    collection.upsert_latest_status(
        log.filter(log.event_ts < parse_utc(DAYS[3])), status_table
    )
    assert (initial_row["event_time"], initial_row["change"]) == (
        parse_utc(DAYS[3]),
        "inserted",
    )
    assert collect_rows(status_table.read()) == [initial_row | {"change": "unchanged"}]


def test_purge_rejects_unmanaged_directory(spark, tmp_path):
    df = table(spark, "snapshot_history", [make_history_row(DAYS[0])])
    df.write.parquet(f"{tmp_path}/event_date=2024-01-18")
    paths_before = set(tmp_path.rglob("*"))
    with pytest.raises(FileExistsError):
        HistoryTable(spark, str(tmp_path)).purge(NOW)
    assert set(tmp_path.rglob("*")) == paths_before


def test_orphaned_task_output_does_not_create_duplicates(spark, history):
    df = table(spark, "snapshot_history", [make_history_row(DAYS[3])])
    history.stage(df)
    # Simulate a killed append: completed task output stays here until the job commits.
    df.write.parquet(
        f"{history.path}/_temporary/0/task_1_0001_m_000000/event_date=2024-01-20"
    )
    history.publish()
    assert times(history) == [parse_utc(DAYS[3])]


def test_null_in_required_column_fails_entire_append(spark, history):
    rows = [make_history_row(DAYS[0]), make_history_row(DAYS[1], max_wait_time=None)]
    with pytest.raises(Exception, match="a history row needs max_wait_time"):
        history.append(table(spark, "snapshot_history", rows))
    history.publish()
    assert times(history) == []
