"""Block-partitioned windows must match standard window functions for any block boundaries."""

import random
from datetime import timedelta
from itertools import groupby

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetvitals.operators.series import Series
from tests.builders import parse_utc
from tests.compare import assert_same_rows, collect_rows

REFERENCE_WINDOW_SPEC = "PARTITION BY key ORDER BY time {0}, tie {0}"


@pytest.fixture(scope="module")
def points(spark):
    """Build series spanning the Unix epoch with a null key, null values, ties and long gaps."""
    rng = random.Random(1)
    start = parse_utc("1969-12-31 23:55")
    rows = [
        {
            "key": rng.choice(["a", "a", "a", "b", None]),
            "time": start
            + timedelta(seconds=rng.randrange(60) * rng.choice([1, 10, 500])),
            "tie": tiebreaker,
            "value": rng.choice([1, 1, 1, 2, -3, None]),
        }
        for tiebreaker in range(400)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


@pytest.fixture(params=[1, 60, 86_400], ids="{}s blocks".format)
def series(request):
    return Series(["key"], "time", ["tie"], block_seconds=request.param)


def test_previous_and_next_match_lag_and_lead(points, series):
    actual = series.with_next(series.with_previous(points, "tie", "value"), "value")
    expected = points.selectExpr(
        "*",
        f"lag(struct(tie, value)) OVER ({REFERENCE_WINDOW_SPEC.format('ASC')}) AS previous",
        f"lead(struct(value)) OVER ({REFERENCE_WINDOW_SPEC.format('ASC')}) AS next",
    )
    assert_same_rows(actual.drop("_block"), expected)


def test_running_aggregates(points, series):
    actual = series.with_running(
        series.with_row_number(points, "n"), "total", "sum", "value"
    )
    actual = series.with_running(actual, "low", "min", "value * tie", backwards=True)
    expected = points.selectExpr(
        "*",
        f"row_number() OVER ({REFERENCE_WINDOW_SPEC.format('ASC')}) AS n",
        f"sum(value) OVER ({REFERENCE_WINDOW_SPEC.format('ASC')}) AS total",
        f"min(value * tie) OVER ({REFERENCE_WINDOW_SPEC.format('DESC')}) AS low",
    )
    assert_same_rows(actual.drop("_block"), expected)


def test_with_totals_matches_running_sum_and_lag(points, series):
    actual = series.with_totals(points, {"n": "1", "ties": "tie"}, previous=["value"])
    expected = points.selectExpr(
        "*",
        f"row_number() OVER ({REFERENCE_WINDOW_SPEC.format('ASC')}) AS n",
        f"sum(tie) OVER ({REFERENCE_WINDOW_SPEC.format('ASC')}) AS ties",
        f"lag(struct(value)) OVER ({REFERENCE_WINDOW_SPEC.format('ASC')}) AS previous",
    )
    assert_same_rows(actual.drop("_block"), expected)


def test_with_upcoming_backward_fills_nulls(points, series):
    sparse_df = points.selectExpr("*", "IF(value = 2, tie, NULL) AS rare")
    reference_expr = (
        f"last(rare, true) OVER ({REFERENCE_WINDOW_SPEC.format('DESC')}) AS found"
    )
    actual = series.with_upcoming(sparse_df, "found", "rare")
    assert_same_rows(actual.drop("_block"), sparse_df.selectExpr("*", reference_expr))


def test_collapse_runs_merges_consecutive_equal_values(points, series):
    deduplicated_df = (
        points.groupBy("key", "time").min("value").toDF("key", "time", "value")
    )
    runs_df = Series(["key"], "time", block_seconds=series.block_seconds).collapse_runs(
        deduplicated_df.selectExpr("*", "1 AS size"),
        "value <=> previous.value",
        {"value": "min", "size": "sum"},
    )
    sorted_rows = collect_rows(deduplicated_df.orderBy("key", "time"))
    groups = (
        list(run)
        for _, run in groupby(sorted_rows, lambda row: (row["key"], row["value"]))
    )
    assert_same_rows(runs_df, [run[0] | {"size": len(run)} for run in groups])


def test_with_trailing_matches_range_frame(points, series):
    lookback_micros = series.block_seconds * 1_000_000
    actual = series.with_trailing(
        points,
        lambda window: {
            "recent": F.sum("value").over(window.rangeBetween(-lookback_micros, 0))
        },
    )
    frame = f"RANGE {lookback_micros} PRECEDING"
    reference_expr = f"sum(value) OVER (PARTITION BY key ORDER BY unix_micros(time) {frame}) AS recent"
    assert_same_rows(actual.drop("_block"), points.selectExpr("*", reference_expr))


def test_blocks_of_another_series_are_not_reused(points):
    numbered_df = Series(["key"], "time", ["tie"], block_seconds=60).with_row_number(
        points, "n"
    )
    reversed_df = numbered_df.selectExpr("*", "timestamp_seconds(-n) AS reversed")
    rows = collect_rows(
        Series(["key"], "reversed", block_seconds=60).with_previous(reversed_df, "n")
    )
    assert all(row["previous"] in (None, {"n": row["n"] + 1}) for row in rows)


def test_sampled_blocks_support_non_timestamp_ordering(spark, points):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 9)
    names = points.selectExpr("key", "tie", "string(value) AS name").toArrow()
    names = session.createDataFrame(names)
    series = Series(["key"], "name", ["tie"], block_seconds=None)
    actual = series.with_previous(
        series.with_row_number(names, "n", backwards=True), "tie"
    )
    expected = names.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY key ORDER BY name DESC, tie DESC) AS n",
        "lag(struct(tie)) OVER (PARTITION BY key ORDER BY name, tie) AS previous",
    )
    assert (
        actual.filter("key = 'a' AND name = '1'").select("_block").distinct().count()
        > 1
    )
    assert_same_rows(actual.drop("_block"), expected)
