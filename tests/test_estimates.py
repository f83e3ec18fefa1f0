"""Validate approximate aggregations against exact results."""

from datetime import timedelta

from fleetvitals.analytics import summaries
from fleetvitals.plans import investigations, trends
from tests.brute_force.analyses import WAIT_FEEDS
from tests.brute_force.log import group_by, drop_nulls, deduplicate_events
from tests.compare import collect_rows


def assert_within_one_percent_of_rank(row, values, **percentiles):
    for name, p in percentiles.items():
        assert row[name] in values
        assert sum(value < row[name] for value in values) <= (p + 0.01) * len(values)
        assert sum(value <= row[name] for value in values) >= (p - 0.01) * len(values)


def test_wait_duration_percentiles(spark, fleet):
    waits = (
        e
        for e in deduplicate_events(fleet.events, *WAIT_FEEDS)
        if e.number("duration") is not None
    )
    groups = group_by(waits, lambda e: (e.feed, e.text("wait_type")))
    rows = collect_rows(investigations.wait_duration_percentiles(spark, fleet.folder))
    assert len(rows) == sum(wait_type is not None for _, wait_type in groups)
    for row in rows:
        durations = [
            e.number("duration") for e in groups[row["feed"], row["wait_type"]]
        ]
        assert (row["waits"], row["max_duration"]) == (len(durations), max(durations))
        assert_within_one_percent_of_rank(row, durations, p50=0.5, p95=0.95, p99=0.99)


def test_fleet_metric_percentiles(spark, fleet):
    groups = {
        (day, metric): values
        for day, day_rows in group_by(
            fleet.history, lambda row: row["event_time"].date()
        ).items()
        for metric in summaries.BANDED_METRICS
        if (values := drop_nulls(row[metric] for row in day_rows))
    }
    rows = collect_rows(trends.fleet_metric_percentiles(spark, fleet.folder))
    assert len(rows) == len(groups)
    for row in rows:
        values = groups[row["event_date"], row["metric"]]
        assert row["samples"] == len(values)
        assert_within_one_percent_of_rank(row, values, p05=0.05, p50=0.5, p95=0.95)


def test_percentiles_stay_within_error_bound_after_sketch_compression(spark):
    num_rows = 200_003
    metric_exprs = (
        f"id * 7919 % {num_rows} AS {metric}" for metric in summaries.BANDED_METRICS
    )
    history_df = spark.range(num_rows).selectExpr(
        "string(id) AS sql_instance",
        "timestamp_seconds(0) AS event_time",
        *metric_exprs,
    )
    for row in collect_rows(summaries.fleet_metric_percentiles(history_df)):
        assert_within_one_percent_of_rank(
            row, range(num_rows), p05=0.05, p50=0.5, p95=0.95
        )


def test_distinct_waiting_statements(spark, fleet):
    waits = (
        e for e in deduplicate_events(fleet.events, *WAIT_FEEDS) if e.text("sql_text")
    )
    waits_by_date = group_by(waits, lambda e: e.time.date())
    rows = collect_rows(investigations.distinct_waiting_statements(spark, fleet.folder))
    assert {r["event_date"]: r["waits"] for r in rows} == {
        d: len(e) for d, e in waits_by_date.items()
    }
    for row in rows:
        for name, window_days in (("statements", 1), ("statements_7d", 7)):
            daily_waits = (
                waits_by_date.get(row["event_date"] - timedelta(offset), [])
                for offset in range(window_days)
            )
            exact_count = len(
                {e.text("sql_text") for events in daily_waits for e in events}
            )
            assert abs(row[name] - exact_count) <= max(2, 0.05 * exact_count)
