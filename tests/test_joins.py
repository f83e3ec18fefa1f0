"""Tests for skewed joins, with size thresholds lowered so Spark treats small tables as large."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from fleetvitals.operators import joins
from fleetvitals.plans import all_jobs
from fleetvitals.storage import workspace
from tests.brute_force import reports
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 40)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    return session


@pytest.fixture
def rows(session):
    """Return a skewed DataFrame in which a third of the rows have join key 0."""
    return session.range(90_000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )


def get_executed_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.partition("Initial Plan")[0]


def test_skew_join_applies_between_aggregations_on_join_key(rows, capsys):
    max_id_df = rows.groupBy("key").agg(F.max("id").alias("highest"))

    def sum_distances_to_max(joined_df):
        return (
            joined_df.groupBy("key")
            .agg(expr("sum(highest - id) AS total"))
            .filter("total > 0")
        )

    baseline_df = sum_distances_to_max(rows.join(max_id_df, "key"))
    skew_join_df = sum_distances_to_max(joins.join_skewed(rows, max_id_df, ["key"]))
    assert "skew=true" not in get_executed_plan(baseline_df, capsys)
    assert "skew=true" in get_executed_plan(skew_join_df, capsys)
    assert skew_join_df.collect() == baseline_df.collect()


@pytest.mark.parametrize(
    ("limit", "operator"), [(1000, "BroadcastHashJoin"), (10, "skew=true")]
)
def test_lookup_is_broadcast_only_within_size_threshold(
    rows, capsys, monkeypatch, limit, operator
):
    monkeypatch.setattr(workspace, "BROADCAST_BYTES", limit)
    lookup_df = rows.sparkSession.range(3).selectExpr("id AS key", "'known' AS label")
    joined_df = joins.join_skewed(
        rows, workspace.materialize_lookup(lookup_df), ["key"], "left"
    )
    totals_df = joined_df.agg(count("label"), F.max("id"))
    assert operator in get_executed_plan(totals_df, capsys)
    assert totals_df.collect() == [(30_002, 89_999)]


@pytest.mark.parametrize(
    "job",
    [
        "availability_feeds",
        "collect_incremental",
        "current_file_report",
        "retrospective_report",
    ],
)
def test_jobs_match_reference_with_broadcast_disabled(session, fleet, monkeypatch, job):
    monkeypatch.setattr(workspace, "BROADCAST_BYTES", -1)
    assert_same_rows(
        all_jobs()[job](session, fleet.folder), getattr(reports, job)(fleet)
    )
