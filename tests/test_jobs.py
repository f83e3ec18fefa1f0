"""Compare jobs with exact results against their DuckDB SQL or brute-force reference."""

from functools import partial
from pathlib import Path

import duckdb
import pytest

from fleetvitals import schemas
from fleetvitals.plans import all_jobs, equivalent_sql
from tests.brute_force import analyses, details, ingestion, reports, streams
from tests.brute_force.log import Fleet
from tests.compare import assert_same_rows

JOBS = all_jobs()

# These jobs are tested separately against error bounds or holdout accuracy.
APPROXIMATE_JOBS = {
    "distinct_waiting_statements",
    "error_message_templates",
    "fleet_metric_percentiles",
    "forecast_cpu",
    "incident_root_causes",
    "predict_worker_starvation",
    "wait_duration_percentiles",
    "workload_clusters",
}


def run_sql(sql, fleet):
    with duckdb.connect() as connection:
        for name in schemas.TABLE_SCHEMAS:
            connection.read_parquet(f"{fleet.folder}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table().to_pylist()


def get_reference_implementation(job):
    if sql := equivalent_sql(job):
        return partial(run_sql, sql)
    if job.startswith("feed_"):
        return partial(ingestion.feed_rows, feed=job.removeprefix("feed_"))
    modules = (analyses, details, ingestion, reports, streams)
    return next(getattr(module, job) for module in modules if hasattr(module, job))


@pytest.mark.parametrize(
    "job", ["collect_incremental", "health_check_drilldown", "health_report"]
)
def test_reports_match_reference_on_sample_fleet(spark, small_sample, job):
    assert_same_rows(
        JOBS[job](spark, small_sample.folder),
        get_reference_implementation(job)(small_sample),
    )


@pytest.mark.parametrize(
    "job", ["current_file_report", "health_report", "retrospective_report"]
)
def test_reports_match_reference_with_nulls_and_duplicates(spark, small_sample, job):
    dirty_sample = Fleet(Path(small_sample.folder).with_name("odd"))
    if not Path(dirty_sample.folder).is_dir():
        pytest.skip("TEST_DATA_DIR has no folder called odd")
    assert_same_rows(
        JOBS[job](spark, dirty_sample.folder),
        get_reference_implementation(job)(dirty_sample),
    )
