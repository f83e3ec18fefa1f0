from datetime import date

import pytest

from fleetvitals.functions.time import as_utc, round_event_time, utc_date, utc_hour
from fleetvitals.operators.feeds import with_event_ts
from tests.builders import parse_utc, table
from tests.compare import column, collect_rows


def test_minutes_round_up_from_29_999_seconds(spark):
    cases = {
        "00:04:29.998": "00:04",
        "00:04:29.998999": "00:04",
        "00:04:29.999": "00:05",
        "23:59:30": "2024-01-21 00:00",
        "1969-12-31 23:58:29.998": "1969-12-31 23:58",
        "1969-12-31 23:58:29.999": "1969-12-31 23:59",
    }
    events_df = table(
        spark, "raw_events", [{"event_ts": parse_utc(time)} for time in cases]
    )
    rounded = column(events_df.select(round_event_time().alias("minute")), "minute")
    assert rounded == [parse_utc(minute) for minute in cases.values()]


def test_date_and_hour_are_utc_regardless_of_session_timezone(spark):
    events_df = table(spark, "raw_events", [{"event_ts": parse_utc("23:59:59.999")}])
    date_parts_df = events_df.select(
        utc_date("event_ts").alias("day"), utc_hour("event_ts").alias("hour")
    )
    assert collect_rows(date_parts_df) == [{"day": date(2024, 1, 20), "hour": 23}]


def test_missing_event_ts_falls_back_to_first_xml_timestamp(spark):
    cases = {
        '<event timestamp="2024-01-20T10:00:01.250Z"': parse_utc("10:00:01.250"),
        '<event timestamp="soon"><a timestamp="2024-01-20T10:00:01.250Z"/>': None,
        '<event timestamp="2024-01-20T10:00:01Z"/>': None,
        '<event timestamp="2024-02-30T10:00:01.250Z"/>': None,
        '<event timestamp="2024-01-20T24:00:00.000Z"/>': None,
        '<event timestamp="1900-01-01T00:00:00.000Z"/>': parse_utc("1900-01-01"),
        '<event timestamp="2099-12-31T00:00:00.001Z"/>': None,
        "<event/>": None,
        None: None,
    }
    events_df = table(spark, "raw_events", [{"event_data": xml} for xml in cases])
    assert column(with_event_ts(events_df), "event_ts") == list(cases.values())


def test_out_of_range_event_ts_does_not_fall_back_to_xml_timestamp(spark):
    row = {
        "event_ts": parse_utc("1899-12-31"),
        "event_data": '<e timestamp="2024-01-20T10:00:01.250Z"/>',
    }
    assert column(with_event_ts(table(spark, "raw_events", [row])), "event_ts") == [
        None
    ]


@pytest.mark.parametrize("text", ["2024-01-20 10:00", "2024-01-20T11:00+01:00"])
def test_as_utc_normalizes_naive_and_offset_timestamps(text):
    assert as_utc(text) == parse_utc("10:00")
