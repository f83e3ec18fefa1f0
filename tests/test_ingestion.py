"""Tests for readers and ingestion jobs. Records are synthetic; some are deliberately malformed."""

import csv
import gzip
import json
import re

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from fleetvitals import InputPolicy, MalformedEventError
from fleetvitals.operators import feeds, ingestion, shredding
from fleetvitals.sources.exports import scan_event_log
from tests.builders import (
    make_arrow_table,
    parse_utc,
    make_fields_xml,
    make_log_row,
    reading,
    stamp,
    table,
)
from tests.compare import assert_same_rows, column, collect_rows

RECORD_FIELDS = ("object_name", "event_ts", "event_data")
ERRORS = [
    make_log_row(
        feeds.ERRORS, "10:00:00.123", make_fields_xml(message='a "b",\r\nc \\ <é> 🙂')
    ),
    make_log_row(feeds.ERRORS, "10:01", make_fields_xml(message="x" * 200_000)),
]


def to_json_line(row):
    return json.dumps({name: row[name] for name in RECORD_FIELDS}, default=stamp) + "\n"


def export(export_id, content, file_format="jsonl"):
    source_fields = {
        name: ERRORS[0][name]
        for name in ("sql_instance", "session_name", "exported_at")
    }
    file_fields = {
        "file_name": f"{export_id}.xel",
        "file_format": file_format,
        "content": content,
    }
    return {"export_id": export_id} | source_fields | file_fields


@pytest.mark.parametrize("file_format", ["jsonl", "csv", "xml", "parquet"])
def test_events_round_trip_in_every_format(spark, tmp_path, file_format):
    for index, row in enumerate(ERRORS):
        (tmp_path / f"{index}.jsonl").write_text(to_json_line(row))
        (tmp_path / f"{index}.xml").write_bytes(
            f"<events>{row['event_data']}</events>".encode()
        )
        pq.write_table(
            make_arrow_table("raw_events", [row]), tmp_path / f"{index}.parquet"
        )
        with open(tmp_path / f"{index}.csv", "w", newline="", encoding="utf-8") as file:
            csv.writer(file).writerows(
                [RECORD_FIELDS, (row["object_name"], "", row["event_data"])]
            )
    records_df = scan_event_log(spark, f"{tmp_path}/*.{file_format}", file_format)
    expected = [
        {name: row[name] for name in RECORD_FIELDS} | {"reason": None} for row in ERRORS
    ]
    assert_same_rows(records_df.drop("source_file"), expected)
    assert (
        scan_event_log(spark, f"{tmp_path}/0.{file_format}", file_format).count() == 1
    )


@pytest.mark.parametrize("cut", [0, 1, len("</event>")])
def test_large_xml_file_is_split_across_partitions(spark, tmp_path, stored_steps, cut):
    events = [reading("10:00", cpu)["event_data"] for cpu in range(500)]
    events[-1] = events[-1][: len(events[-1]) - cut]
    (tmp_path / "large.xml").write_text(
        "\ufeff<events>" + "\n".join(events), encoding="utf-8"
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 9_999)
    records_df = scan_event_log(session, f"{tmp_path}/large.xml", "xml").select(
        "event_data", "reason"
    )
    expected_reasons = [None] * 499 + ["cut_short" if cut else None]
    assert sorted(map(tuple, records_df.collect())) == sorted(
        zip(events, expected_reasons)
    )
    assert stored_steps[0].rdd.getNumPartitions() > 5


def test_compressed_xml_scan_includes_last_event(spark, tmp_path):
    (tmp_path / "a.xml.gz").write_bytes(
        gzip.compress(ERRORS[1]["event_data"].encode() * 2)
    )
    assert column(scan_event_log(spark, str(tmp_path), "xml"), "reason") == [None, None]


def test_csv_header_is_resolved_without_shuffle(spark, tmp_path, capsys):
    (tmp_path / "a.csv").write_text(
        "event_data,object_name,event_ts\n<event ></event>,a,\n"
    )
    records_df = scan_event_log(spark, str(tmp_path), "csv")
    records_df.explain()
    assert not re.search("Window|hashpartitioning", capsys.readouterr().out)
    assert records_df.select("object_name", "reason").collect() == [("a", None)]


def test_typed_feeds_are_overwritten_and_individually_readable(spark, tmp_path):
    log_df = table(
        spark,
        "raw_events",
        [ERRORS[0], reading("10:00", 7), reading("10:01", event_data="<")],
    )
    policy = InputPolicy.quarantining_in(str(tmp_path))
    for events_df in (log_df, log_df.filter("object_name <> 'error_reported'")):
        shredding.shred_event_fields(events_df, str(tmp_path), policy)
    assert shredding.read_typed_feed(spark, str(tmp_path), feeds.ERRORS).count() == 0
    [row] = collect_rows(
        shredding.read_typed_feed(spark, str(tmp_path), feeds.SCHEDULER_MONITOR)
    )
    assert list(row.values()) == ["alpha", parse_utc("10:00"), 7, None]
    assert column(spark.read.parquet(policy.quarantine), "reason") == ["bad_xml"]


def test_scan_raises_on_missing_path_or_unknown_format(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        scan_event_log(spark, f"{tmp_path}/absent.csv", "csv")
    with pytest.raises(ValueError, match="yaml"):
        scan_event_log(spark, str(tmp_path), "yaml")


def test_append_rejects_externally_written_log(spark, tmp_path):
    log_df = table(spark, "raw_events", ERRORS[:1])
    log_df.write.parquet(f"{tmp_path}/log")
    with pytest.raises(FileExistsError):
        ingestion.event_log_table(spark, f"{tmp_path}/log").append(log_df)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/log"), log_df)


def test_land_event_log_is_idempotent(spark, tmp_path):
    log_df = table(
        spark, "raw_events", [ERRORS[0], ERRORS[0], ERRORS[0] | {"event_data": ""}]
    )
    for _ in range(2):
        assert column(ingestion.land_event_log(log_df, str(tmp_path)), "copies") == [2]
        assert column(spark.read.parquet(f"{tmp_path}/quarantine"), "reason") == [
            "no_data"
        ]
    assert (tmp_path / "log" / "event_date=2024-01-20").is_dir()


def test_malformed_rows_are_quarantined_or_raise_in_strict_mode(spark, tmp_path):
    rows = [ERRORS[0] | {"event_ts": None}, ERRORS[0] | {"event_data": "<event"}]
    log_df = table(spark, "raw_events", rows)
    with pytest.raises(MalformedEventError):
        ingestion.quarantine_malformed_events(log_df, str(tmp_path), strict=True)
    assert not list(tmp_path.iterdir())
    quarantine_df = ingestion.quarantine_malformed_events(log_df, str(tmp_path))
    assert column(quarantine_df, "reason") == ["bad_xml"]
    clean_df = spark.read.parquet(f"{tmp_path}/events/verdict=clean")
    assert collect_rows(clean_df.drop("reason")) == rows[:1]


def test_staging_overwrites_all_feeds_and_empty_feed_is_readable(spark, tmp_path):
    rows = [
        ERRORS[0],
        *map(reading, ("10:53:59.999", "10:54", "12:00", "12:00:00.001")),
    ]
    log_df = table(spark, "raw_events", rows)
    staging_dir = str(tmp_path)
    ingestion.stage_event_feeds(log_df, staging_dir)
    assert ingestion.read_staged_feed(spark, staging_dir, feeds.ERRORS).count() == 1
    ingestion.stage_event_feeds(
        log_df, staging_dir, parse_utc("11:00"), parse_utc("12:00")
    )
    assert ingestion.read_staged_feed(spark, staging_dir, feeds.ERRORS).count() == 0
    readings_df = ingestion.read_staged_feed(
        spark, staging_dir, feeds.SCHEDULER_MONITOR
    )
    assert sorted(column(readings_df, "event_ts")) == [
        parse_utc("10:54"),
        parse_utc("12:00"),
    ]
