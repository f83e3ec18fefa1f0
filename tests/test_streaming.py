"""Streaming tests with manually delivered input. Each delivery restarts from the checkpoint."""

import uuid
from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fleetvitals import health_report
from fleetvitals.operators import feeds
from fleetvitals.plans.defaults import NOW
from fleetvitals.sources.tables import read_table
from fleetvitals.storage.versioned import VersionedTable
from fleetvitals.streaming import source
from fleetvitals.streaming.alerts import CpuAlertStream
from fleetvitals.streaming.errors import ErrorRateStream, WaitsBeforeErrorsStream
from fleetvitals.streaming.history import HistoryStream
from fleetvitals.streaming.job import AppendingJob, OutOfOrderError
from fleetvitals.streaming.replay import replay_events
from fleetvitals.streaming.routing import FeedStream
from fleetvitals.streaming.snapshots import SnapshotStream, WaitDeltaStream
from fleetvitals.streaming.source import send_heartbeat
from tests.brute_force import streams
from tests.builders import (
    make_arrow_table,
    parse_utc,
    make_fields_xml,
    make_log_row,
    reading,
    snapshot,
    table,
    make_top_waits_xml,
)
from tests.compare import assert_same_rows, column, collect_rows


@pytest.fixture
def deliver(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def write_and_process(job, rows=(), heartbeat=None):
        """Write the rows, process all available input and return the job's state row count."""
        if rows:
            pq.write_table(
                make_arrow_table("raw_events", rows),
                input_dir / f"{uuid.uuid4()}.parquet",
            )
        if heartbeat:
            send_heartbeat(spark, f"{input_dir}/heartbeats", parse_utc(heartbeat))
        progress = job.catch_up(str(input_dir)).lastProgress
        return sum(operator.numRowsTotal for operator in progress.stateOperators)

    return write_and_process


def test_snapshots_are_emitted_when_final_despite_clock_skew(spark, tmp_path, deliver):
    job = SnapshotStream(spark, f"{tmp_path}/job")
    *early_rows, last_row = snapshot("10:00", cpu=1)
    future_rows = snapshot(
        "2031-01-01", cpu=2, server="fast clock", exported_at=parse_utc("10:02")
    )
    assert deliver(job, [*early_rows, *future_rows], heartbeat="11:00") == 2
    assert job.read().count() == 0

    late_rows = snapshot("10:00:05", cpu=3, exported_at=parse_utc("11:00:05.001"))
    assert (
        deliver(
            job,
            [last_row | {"exported_at": parse_utc("11:00")}, *late_rows],
            heartbeat="11:02",
        )
        == 1
    )
    assert column(job.read(), "sql_cpu_utilization") == [1]


def test_file_arriving_out_of_export_order_fails_job(spark, tmp_path, deliver):
    job = SnapshotStream(spark, f"{tmp_path}/job")
    deliver(job, snapshot("14:00"))
    with pytest.raises(OutOfOrderError, match="before 2024-01-20T13:00"):
        deliver(job, snapshot("10:00", server="slow uploader"))
    deliver(job, heartbeat="16:00")
    assert column(job.read(), "sql_instance") == ["alpha"]


def test_backlog_is_processed_in_bounded_batches_with_rocksdb_state(
    spark, fleet, tmp_path, monkeypatch
):
    queries = []
    original_catch_up = SnapshotStream.catch_up
    monkeypatch.setattr(source, "BATCH_BYTES_PER_CORE", 1)
    monkeypatch.setattr(
        SnapshotStream,
        "catch_up",
        lambda *args: queries.append(original_catch_up(*args)),
    )
    events_df = read_table(spark, fleet.folder, "raw_events")
    original_conf = spark.conf.getAll
    result_df = replay_events(events_df, SnapshotStream(spark, f"{tmp_path}/job"))
    assert_same_rows(result_df, streams.stream_snapshots(fleet))
    assert spark.conf.getAll == original_conf
    if fleet.events:
        assert len(queries) == 2 and all(
            len(query.recentProgress) >= 4 for query in queries
        )
    assert "rocksdbGetCount" in queries[0].lastProgress.stateOperators[0].customMetrics


def test_large_replay_files_are_split_across_tasks(spark, tmp_path):
    class TaskTrackingJob(AppendingJob):
        feeds = (feeds.ERRORS,)

        def transform(self, stream):
            non_null_df = stream.filter("event_data IS NOT NULL")
            return non_null_df.selectExpr(
                "input_file_name() AS file", "spark_partition_id() AS task"
            )

    # Use hash digests as synthetic payloads so that the files do not compress.
    events_df = spark.range(16_000).selectExpr(
        f"'{feeds.ERRORS.session_name}' AS session_name",
        f"'{feeds.ERRORS.object_name}' AS object_name",
        "array_join(transform(sequence(1, 32), n -> sha2(id || ':' || n, 512)), '') AS event_data",
        "timestamp_seconds(id) AS exported_at",
    )
    result_df = replay_events(events_df, TaskTrackingJob(spark, f"{tmp_path}/job"))
    assert result_df.count() == 16_000
    assert min(column(result_df.distinct().groupBy("file").count(), "count")) > 1


def test_error_joins_later_arriving_waits_and_state_is_evicted(
    spark, tmp_path, deliver
):
    job = WaitsBeforeErrorsStream(spark, f"{tmp_path}/job")
    deliver(
        job, [make_log_row(feeds.ERRORS, "10:01", make_fields_xml(session_id=7))] * 2
    )
    waits = [
        make_log_row(
            feeds.WAIT_INFO,
            time,
            make_fields_xml(session_id=7),
            exported_at=parse_utc("10:59"),
        )
        for time in ("09:59:59.999", "10:00", "10:01", "10:01:00.001")
    ]
    assert deliver(job, waits, heartbeat="11:10") == 0
    assert sorted(column(job.read(), "wait_ts")) == [
        parse_utc("10:00"),
        parse_utc("10:01"),
    ]


def test_alert_stays_open_across_restarts_until_low_cpu_reading(
    spark, tmp_path, deliver
):
    job = CpuAlertStream(spark, f"{tmp_path}/job", lateness=timedelta(minutes=5))
    deliver(
        job, [reading("10:00", 79), reading("10:01", 80), reading("10:02", 60)], "10:30"
    )
    alert = {
        "sql_instance": "alpha",
        "opened_at": parse_utc("10:01"),
        "closed_at": None,
    }
    assert collect_rows(job.read()) == [alert | {"readings": 2, "peak_cpu": 80}]
    deliver(
        job, [reading("15:01", 59), reading("15:00", 95), reading("15:02", 70)], "15:30"
    )
    assert collect_rows(job.read()) == [
        alert | {"closed_at": parse_utc("15:01"), "readings": 3, "peak_cpu": 95}
    ]


def test_feed_deduplicates_event_redelivered_weeks_later(spark, tmp_path, deliver):
    job = FeedStream(spark, f"{tmp_path}/job")
    deliver(job, [reading("10:00")])
    redelivery_fields = {
        "exported_at": parse_utc("2024-03-01"),
        "event_ts": None,
        "file_name": "resent.xel",
    }
    deliver(
        job,
        [reading("10:00") | redelivery_fields, reading("10:01") | redelivery_fields],
    )
    feed_df = spark.read.parquet(f"{tmp_path}/job/feeds/feed=scheduler_monitor")
    assert sorted(column(feed_df, "event_ts")) == [
        parse_utc("10:00"),
        parse_utc("10:01"),
    ]
    with pytest.raises(FileExistsError):
        replay_events(table(spark, "raw_events", []), job)


def test_history_recovers_from_crash_between_output_and_state_writes(
    spark, tmp_path, deliver, monkeypatch
):
    job = HistoryStream(spark, f"{tmp_path}/job", retention_days=None)
    morning_rows = [
        *snapshot("08:00", make_top_waits_xml(A=(5, 50))),
        reading("08:00"),
        reading("08:03"),
    ]
    evening_rows = [
        *snapshot("18:00", make_top_waits_xml(A=(9, 70))),
        reading("17:59"),
        reading("17:59"),
    ]
    # Intentionally invalid: one late row and one with truncated XML.
    invalid_rows = [
        reading("08:04", exported_at=parse_utc("18:00")),
        reading("17:58", event_data="<event "),
    ]
    deliver(job, morning_rows, heartbeat="12:00")
    assert job.read().count() == 1

    def fail_write(*_):
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk full"
    ):
        patch.setattr(VersionedTable, "write", fail_write)
        deliver(job, evening_rows + invalid_rows, heartbeat="22:00")
    assert deliver(job) == 0
    assert_same_rows(
        job.read(),
        health_report(table(spark, "raw_events", morning_rows + evening_rows)),
    )
    assert sorted(column(job.rejected(), "reason")) == ["bad_xml", "late"]


@pytest.mark.parametrize(
    ("make_job", "expected"),
    [
        (partial(HistoryStream, now=NOW), streams.stream_to_history),
        (WaitDeltaStream, streams.stream_wait_deltas),
        (CpuAlertStream, streams.stream_cpu_alerts),
        (ErrorRateStream, streams.stream_error_rates),
        (WaitsBeforeErrorsStream, streams.stream_waits_before_errors),
    ],
    ids=["history", "wait deltas", "alerts", "error rates", "waits before errors"],
)
def test_result_is_independent_of_batch_count(
    spark, fleet, tmp_path, make_job, expected
):
    events_df = read_table(spark, fleet.folder, "raw_events")
    result_df = replay_events(
        events_df, make_job(spark, f"{tmp_path}/job"), deliveries=5
    )
    assert_same_rows(result_df, expected(fleet))
