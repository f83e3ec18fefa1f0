"""Helpers for comparing a DataFrame with expected rows, ignoring row order."""

import math
from datetime import UTC, datetime


def collect_rows(df):
    """Collect rows as dicts. Arrow keeps timestamps in UTC regardless of the local time zone."""
    return df.toArrow().to_pylist()


def column(df, name):
    """Collect one column's values in DataFrame order."""
    return [row[name] for row in collect_rows(df)]


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, including duplicates. Floats use a small tolerance."""
    actual, expected = (
        rows if isinstance(rows, list) else collect_rows(rows)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        mismatches = {
            n: (actual_row[n], expected_row[n])
            for n in actual_row
            if not _values_match(actual_row[n], expected_row[n])
        }
        assert not mismatches, f"(actual, expected): {mismatches} in {expected_row}"
    assert len(actual) == len(expected)


def _values_match(actual, expected):
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-7, abs_tol=1e-9)
    return actual == expected


def _row_sort_key(row):
    key_columns = ("request_id", "sql_instance", "event_time")
    names = sorted(row, key=lambda name: (name not in key_columns, name))
    values = (row[name] for name in names if not isinstance(row[name], float))
    return [str(v.astimezone(UTC) if isinstance(v, datetime) else v) for v in values]
