"""Task count must scale with log size so that per-task memory stays bounded."""

import re
import uuid

import pyarrow.parquet as pq
import pytest

from fleetvitals.operators import feeds
from fleetvitals.sources.tables import read_table
from tests.builders import (
    make_arrow_table,
    parse_utc,
    make_fields_xml,
    make_log_row,
    snapshot,
    table,
)
from tests.compare import column

SPLIT_SIZE_KEY = "spark.sql.files.maxPartitionBytes"

# Spark adds a 4 MiB open cost per file, so these files count as 256 MiB of input.
NUM_FILES = 64

SMALL_TASK_BYTES = 64 * 1024

NARROW_OPERATORS = {"Scan", "Filter", "Project", "Generate"}


@pytest.fixture(scope="module")
def long_log(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("long_log")
    (data_dir / "raw_events.parquet").mkdir()
    for file_index in range(NUM_FILES):
        arrow_table = make_arrow_table(
            "raw_events", snapshot("10:00", server=f"server {file_index // 2}")
        )
        pq.write_table(
            arrow_table, data_dir / "raw_events.parquet" / f"{file_index}.parquet"
        )
    return str(data_dir)


@pytest.fixture
def most_tasks(spark):
    """Yield a function that returns the maximum task count across the test's stages so far."""
    context = spark.sparkContext
    job_group = uuid.uuid4().hex

    def get_max_task_count():
        tracker = context.statusTracker()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stages = (
            tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
        )
        return max(stage.numTasks for stage in stages if stage)

    context.setLocalProperty("spark.jobGroup.id", job_group)
    yield get_max_task_count
    context.setLocalProperty("spark.jobGroup.id", None)


@pytest.fixture(params=[500, 1500])
def storm(request, monkeypatch):
    """Build distinct errors for one server and timestamp, with enough XML for many small tasks."""
    monkeypatch.setattr("fleetvitals.session.TASK_BYTES", SMALL_TASK_BYTES)
    bodies = (
        make_fields_xml(error_number=number, message="x" * 1000)
        for number in range(request.param)
    )
    return [make_log_row(feeds.ERRORS, "10:00", body) for body in bodies]


def count_xml_bytes(rows):
    return sum(len(row["event_data"]) for row in rows)


def get_scan_stage_operators(df, capsys):
    """Return the physical plan operators from the scan up to the first shuffle."""
    df.explain("formatted")
    operators = re.findall(r"^\(\d+\) (\w+)", capsys.readouterr().out, re.MULTILINE)
    return set(operators[: operators.index("Exchange")])


@pytest.mark.parametrize(
    ("size", "splits"), [("1g", 16), ("134217728b", 16), ("8MB", 32)]
)
def test_log_scan_caps_split_size_without_changing_session_config(
    spark, long_log, size, splits
):
    session = spark.newSession()
    session.conf.set(SPLIT_SIZE_KEY, size)
    events_df = read_table(session, long_log, "raw_events")
    assert events_df.rdd.getNumPartitions() == splits
    assert (
        events_df.sparkSession is session and session.conf.get(SPLIT_SIZE_KEY) == size
    )
    assert session.catalog.listTables("global_temp") == []
