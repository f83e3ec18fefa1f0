"""Tests for `health_check` and the CLI, using a server with three synthetic log files."""

import pytest

from fleetvitals import Catalogue, HistoryTable, health_check, read_events
from fleetvitals.cli import main
from fleetvitals.plans import all_jobs, details, feeds, reports
from fleetvitals.sources.catalogue import select_explicit_file
from tests.builders import parse_utc, element, reading, snapshot, write_tables
from tests.compare import column, collect_rows

SESSION = {"sql_instance": "alpha", "session_name": "system_health"}
FILES = {f"system_health_0_{hour}.xel": hour for hour in (8, 9, 10)}


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    xml = element(
        "EventFileTarget", element("File", name="/log/system_health_0_10.xel")
    )
    target = {
        "event_session_address": b"1",
        "target_name": "event_file",
        "target_data": xml,
    }
    return write_tables(
        tmp_path_factory.mktemp("three files"),
        raw_events=[
            r
            for name, h in FILES.items()
            for r in snapshot(f"{h:02}:00", file_name=name)
        ],
        trace_sessions=[SESSION | {"name": "system_health", "address": b"1"}],
        session_targets=[SESSION | target],
        log_files=[
            SESSION
            | {"path": f"/log/{name}", "file_name": name, "depth": 1, "is_file": True}
            for name in FILES
        ],
        report_requests=[
            {
                "request_id": 1,
                "sql_instance": "alpha",
                "health_selector": "/log/lost.xel",
            },
            {
                "request_id": 2,
                "sql_instance": "alpha",
                "availability_selector": "/log/gone.xel",
            },
        ],
    )


def check(spark, data, **options):
    events = read_events(spark, data)
    catalogue = Catalogue.read(spark, data)
    return health_check(events, catalogue, include_xml=False, **options)


@pytest.mark.parametrize(
    ("selector", "hours"),
    [
        (None, [10]),
        ("*", [8, 9, 10]),
        (1, [9]),
        (4, []),
        ("/log/system_health_0_8.xel", [8]),
    ],
)
def test_report_includes_only_selected_files(spark, data, selector, hours):
    check(spark, data, health_files=selector).create_views()
    assert column(spark.table("health_report"), "event_hour") == hours
    assert spark.table("component_results").count() == 4 * len(hours)
    assert spark.table("availability_errors").count() == 0
    assert spark.table("system").count() == len(hours)


@pytest.mark.parametrize(
    ("selector", "hours"), [("current", [9]), ("system_health_0_8.xel", [8])]
)
def test_files_are_inferred_from_events_without_catalogue(spark, data, selector, hours):
    result = health_check(
        read_events(spark, data), health_files=selector, include_xml=False
    )
    assert column(result.report, "event_hour") == hours


@pytest.mark.parametrize("option", ["health_files", "availability_files"])
def test_missing_file_raises_error(spark, data, option):
    with pytest.raises(FileNotFoundError, match="/log/lost.xel"):
        check(spark, data, **{option: "/log/lost.xel"})


def test_selects_explicit_file_by_path(spark, data):
    log_files = Catalogue.read(spark, data).log_files
    assert select_explicit_file(log_files, "/log/system_health_0_8.xel").count() == 1
    with pytest.raises(FileNotFoundError):
        select_explicit_file(log_files, "C:\\it's ${gone}.xel")


def test_history_loads_date_range_or_resumes_then_applies_retention(
    spark, data, tmp_path
):
    options = {"health_files": "*", "history": HistoryTable(spark, str(tmp_path))}
    result = check(
        spark,
        data,
        date_from=parse_utc("09:00"),
        date_to=parse_utc("09:00"),
        now=parse_utc("12:00"),
        **options,
    )
    assert column(result.report, "event_hour") == [9]
    result = check(
        spark, data, retention_days=1, now=parse_utc("2024-01-21 09:01"), **options
    )
    assert column(result.report, "event_hour") == [10]


def test_named_history_table_shows_new_rows_immediately(spark, data, tmp_path):
    check(spark, data, health_files=2, history="kept_reports", retention_days=None)
    assert column(spark.table("kept_reports"), "event_hour") == [8]
    for _ in range(2):
        reports.health_check_drilldown(
            spark, data, str(tmp_path), history_table="kept_reports"
        )
        assert sorted(column(spark.table("kept_reports"), "event_hour")) == [8, 10]
        assert spark.table("system").select(
            "request_id", "sql_cpu_utilization"
        ).collect() == [(2, 40)]


def test_feeds_and_detail_tables_filter_by_date_range_and_files(spark, data, tmp_path):
    filtered_metrics = details.system_metrics(spark, data, date_from=parse_utc("09:00"))
    assert sorted(column(filtered_metrics, "event_time")) == [
        parse_utc("09:00"),
        parse_utc("10:00"),
    ]
    assert column(details.system_metrics(spark, data, files=2), "event_time") == [
        parse_utc("08:00")
    ]

    readings = map(reading, ("09:53:59.999", "09:54", "10:01", "10:05:00.001"))
    scheduler_dir = write_tables(tmp_path, raw_events=[*readings, *snapshot("10:05")])
    date_range = {"date_from": parse_utc("10:00"), "date_to": parse_utc("10:05")}
    feed_with_lookback = feeds.feed_scheduler_monitor(
        spark, scheduler_dir, **date_range
    )
    assert sorted(column(feed_with_lookback, "event_ts")) == [
        parse_utc("09:54"),
        parse_utc("10:01"),
    ]
    assert column(
        details.assign_scheduler_events(spark, scheduler_dir, **date_range), "event_ts"
    ) == [parse_utc("10:01")]


def test_cli_check_accepts_table_and_availability_files_options(spark, data, capsys):
    main(
        [
            "check",
            "--data",
            data,
            "--no-xml",
            "--availability-files",
            "*",
            "--table",
            "component_results",
        ]
    )
    assert capsys.readouterr().out.count("alpha") == 4
    with pytest.raises(SystemExit, match="1"):
        main(["check", "--data", data, "--availability-files", "/log/gone.xel"])


@pytest.mark.parametrize(
    ("job", "rejected"),
    [(reports.retrospective_report, 1), (reports.availability_feeds, 2)],
)
def test_request_for_missing_file_is_recorded_as_rejected(
    spark, data, tmp_path, job, rejected
):
    job(spark, data, str(tmp_path))
    assert column(
        spark.read.parquet(f"{tmp_path}/rejected_requests"), "request_id"
    ) == [rejected]


def test_cli_runs_job_with_options(spark, data, tmp_path):
    main(
        [
            "run",
            "select_nth_file",
            "--data",
            data,
            "--set",
            "n=3",
            "--save",
            f"{tmp_path}/out",
        ]
    )
    [row] = collect_rows(spark.read.parquet(f"{tmp_path}/out"))
    assert row["file_name"] == "system_health_0_10.xel"


def test_cli_loads_export_files_idempotently_and_reports_on_them(
    spark, tmp_path, capsys
):
    events = [row["event_data"] for row in snapshot("10:00", cpu=77)]
    # The last event in the file is deliberately truncated.
    (tmp_path / "system_health_0_1.xml").write_text("".join(events) + events[0][:50])
    data_args = ["--data", f"{tmp_path}/fleet"]
    for expected_added in (4, 0):
        main(
            [
                "load",
                f"{tmp_path}/*.xml",
                "--format",
                "xml",
                "--server",
                "beta",
                *data_args,
            ]
        )
        assert f"added {expected_added} events" in capsys.readouterr().out
    [row] = collect_rows(reports.health_report_compact(spark, f"{tmp_path}/fleet"))
    assert (row["sql_instance"], row["sql_cpu_utilization"]) == ("beta", 77)
    rejected = spark.read.parquet(f"{tmp_path}/fleet/rejected_records.parquet")
    [record] = collect_rows(rejected)
    assert (record["file_name"], record["reason"]) == (
        "system_health_0_1.xel",
        "cut_short",
    )
    main(["check", "--files", "*", "--no-xml", *data_args])
    assert capsys.readouterr().out.count("beta") == 1


def test_cli_check_prints_report(spark, data, capsys):
    main(
        [
            "check",
            "--data",
            data,
            "--files",
            "*",
            "--from",
            "2024-01-20 08:30",
            "--no-xml",
        ]
    )
    assert capsys.readouterr().out.count("alpha") == 2


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["no_such_job"], "no job called"),
        (["wait_deltas", "--set", "n=1"], "has no option n"),
    ],
)
def test_cli_reports_invalid_arguments(data, capsys, arguments, message):
    with pytest.raises(SystemExit, match="1"):
        main(["run", *arguments, "--data", data])
    assert message in capsys.readouterr().err


def test_cli_lists_all_jobs(capsys):
    main(["list"])
    listed_jobs = {
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line[0] != " "
    }
    assert listed_jobs == all_jobs().keys()
