"""Tests for physical plan properties that affect job scalability."""

import re

import pytest
from pyspark.sql.functions import count, spark_partition_id

from fleetvitals import health_report
from fleetvitals.functions.text import quote
from fleetvitals.operators import feeds
from fleetvitals.operators.ingestion import event_log_table
from fleetvitals.operators.series import Series
from fleetvitals.plans import all_jobs
from fleetvitals.sources.catalogue import CATALOGUE_TABLES
from fleetvitals.sources.tables import SPREAD_SMALL_TABLES, read_events, read_table
from tests.brute_force import reports
from tests.compare import assert_same_rows

JOBS = all_jobs()


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def find_operators(plan, name_pattern):
    """Return the description of each operator matching ``name_pattern`` in a formatted plan."""
    return re.findall(
        rf"^\(\d+\) {name_pattern}\b.*?(?=\n\n)", plan, re.MULTILINE | re.DOTALL
    )


def find_event_log_scans(plan):
    return [
        scan
        for scan in find_operators(plan, "Scan parquet")
        if "raw_events.parquet" in scan
    ]


@pytest.mark.parametrize(
    "job",
    [
        "component_metrics",
        "contended_resources",
        "drilldown_fragments",
        "errors_after_ddl",
        "health_report",
        "incomplete_snapshots",
        "long_running_cpu_requests",
        "memory_broker_summary",
        "memory_pivot",
        "replica_state_periods",
        "top_wait_types",
        "wait_deltas",
    ],
)
def test_log_filter_is_pushed_down_and_xml_is_parsed_once_in_jvm(
    spark, small_sample, capsys, stored_steps, job
):
    result_df = JOBS[job](spark, small_sample.folder)
    plan = "".join(get_query_plan(df, capsys) for df in (*stored_steps, result_df))
    [scan] = find_event_log_scans(plan)
    assert "EqualTo(object_name," in scan and "exported_at" not in scan
    assert sum("from_xml" in operator for operator in find_operators(plan, r"\w+")) == 1
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.fixture(scope="module")
def landed_folder(spark, small_sample, tmp_path_factory):
    """Return a directory of sample tables with the event log partitioned by date."""
    folder = tmp_path_factory.mktemp("landed")
    for name in (*CATALOGUE_TABLES, "report_requests"):
        (folder / f"{name}.parquet").symlink_to(f"{small_sample.folder}/{name}.parquet")
    log_df = read_table(spark, small_sample.folder, "raw_events")
    event_log_table(spark, f"{folder}/raw_events.parquet").initialize(log_df)
    return str(folder)


@pytest.mark.parametrize(
    "job", ["availability_feeds", "current_file_report", "retrospective_report"]
)
def test_selected_files_are_scanned_once_with_partition_pruning(
    spark, small_sample, landed_folder, capsys, stored_steps, job
):
    result_df = JOBS[job](spark, landed_folder)
    plan = "".join(get_query_plan(df, capsys) for df in (*stored_steps, result_df))
    [scan] = [scan for scan in find_event_log_scans(plan) if "event_data" in scan]
    assert re.search(r"PartitionFilters: .*event_date#\d+ IN", scan)
    assert_same_rows(result_df, getattr(reports, job)(small_sample))


@pytest.mark.parametrize("job", ["snapshot_intervals", "wait_deltas", "wait_details"])
def test_series_numbering_shuffles_rows_once(spark, small_sample, capsys, job):
    exchanges = find_operators(
        get_query_plan(JOBS[job](spark, small_sample.folder), capsys), "Exchange"
    )
    assert sum("event_time#" in exchange for exchange in exchanges) == 1


def test_small_log_is_repartitioned_only_when_enabled(spark, small_sample, capsys):
    repartition_session = spark.newSession()
    repartition_session.conf.set(SPREAD_SMALL_TABLES, "true")
    default_df, repartitioned_df = (
        read_events(session, small_sample.folder)
        for session in (spark, repartition_session)
    )
    assert "Exchange" not in get_query_plan(
        default_df, capsys
    ) and "Exchange" in get_query_plan(repartitioned_df, capsys)
    assert_same_rows(
        health_report(repartitioned_df), reports.health_report(small_sample)
    )


def test_health_report_shuffles_each_branch_by_minute_once(spark, small_sample, capsys):
    plan = get_query_plan(JOBS["health_report"](spark, small_sample.folder), capsys)
    minute_shuffle_pattern = (
        r"hashpartitioning\(sql_instance#\d+, event_time#\d+, \d+\)"
    )
    branches = ("snapshots", "wait figures", "scheduler XML")
    assert len(re.findall(minute_shuffle_pattern, plan)) == len(branches)
    assert not re.search("Broadcast|Python|Cartesian|SinglePartition|from_xml", plan)
    assert not re.search(
        r"hashpartitioning\(sql_instance#\d+, (wait_type#\d+, )?\d+\)", plan
    )


@pytest.mark.parametrize(
    "job", ["contended_resources", "top_wait_types", "worst_snapshots"]
)
def test_rank_limits_apply_before_shuffle(spark, small_sample, capsys, job):
    limits = find_operators(
        get_query_plan(JOBS[job](spark, small_sample.folder), capsys),
        "WindowGroupLimit",
    )
    assert any("Partial" in limit for limit in limits)


@pytest.mark.parametrize(
    "job", ["counter_increases", "cpu_pressure_episodes", "rolling_cpu_baseline"]
)
def test_history_jobs_prune_xml_columns(spark, small_sample, capsys, job):
    [scan] = find_operators(
        get_query_plan(JOBS[job](spark, small_sample.folder), capsys), "Scan parquet"
    )
    assert "top_waits_list" not in scan


def test_select_feeds_does_not_shuffle(spark, small_sample, capsys):
    feeds_df = feeds.select_feeds(read_table(spark, small_sample.folder, "raw_events"))
    assert "Exchange" not in get_query_plan(feeds_df, capsys)


def test_single_long_series_is_distributed_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = session.range(50_000).selectExpr(
        "'hot' AS key", "timestamp_seconds(id * 300) AS time"
    )
    result_df = Series(["key"], "time").with_previous(df, "time")
    partition_sizes = [
        row[1]
        for row in result_df.groupBy(spark_partition_id())
        .agg(count("previous"))
        .collect()
    ]
    assert sum(partition_sizes) == 49_999 and max(partition_sizes) < 0.35 * sum(
        partition_sizes
    )


def test_quoted_sql_literal_preserves_special_characters(spark):
    text = 'it\'s C:\\new\\ ${spark.app.name} "%_" \n 🙂'
    assert spark.range(1).selectExpr(quote(text)).first()[0] == text
