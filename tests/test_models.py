"""Tests for model accuracy on holdout data and recovery of known patterns in synthetic data."""

import random
from datetime import timedelta

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fleetvitals import read_history
from fleetvitals.analytics.incidents import incident_root_causes
from fleetvitals.models import next_snapshot
from fleetvitals.models.change_points import load_change_points, find_steady_segments
from fleetvitals.models.states import FEATURES, WorkloadModel, snapshot_anomaly_scores
from fleetvitals.models.templates import error_message_templates
from fleetvitals.operators import feeds
from fleetvitals.plans import investigations, models
from tests.brute_force import analyses
from tests.brute_force.log import group_by, deduplicate_events
from tests.brute_force.snapshots import key_of
from tests.builders import (
    parse_utc,
    component,
    element,
    make_fields_xml,
    make_history_row,
    make_log_row,
    table,
)
from tests.compare import assert_same_rows, column, collect_rows

CUTOFF = parse_utc("2024-01-20 00:00")


def step_to_timestamp(step):
    return CUTOFF + timedelta(minutes=5 * step)


def successors(fleet, column_name):
    """Map each holdout row's key to its instance's next value within 10 minutes, or None."""
    next_values = {key_of(row): None for row in fleet.history}
    for row, next_row in zip(fleet.history, fleet.history[1:]):
        gap = next_row["event_time"] - row["event_time"]
        if next_row["sql_instance"] == row["sql_instance"] and gap <= timedelta(
            minutes=10
        ):
            next_values[key_of(row)] = next_row[column_name]
    return {key: value for key, value in next_values.items() if key[1] >= CUTOFF}


def compute_roc_auc(scores, labels):
    scores = np.array(scores, dtype=float)
    labels = np.array(labels)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_holdout_rows_have_label_and_probability(spark, fleet):
    rows = collect_rows(models.predict_worker_starvation(spark, fleet.folder))
    next_pending_tasks = successors(fleet, "pending_tasks").items()
    assert {key_of(r): r["label"] for r in rows} == {
        k: None if n is None else n > 0 for k, n in next_pending_tasks
    }
    assert all(0 <= row["probability"] <= 1 for row in rows)


def test_holdout_rows_with_non_null_cpu_have_target_and_forecast(spark, fleet):
    rows = collect_rows(models.forecast_cpu(spark, fleet.folder))
    keys_with_cpu = {
        key_of(row) for row in fleet.history if row["sql_cpu_utilization"] is not None
    }
    expected = successors(fleet, "sql_cpu_utilization").items()
    assert {key_of(r): r["next_cpu"] for r in rows} == {
        k: v for k, v in expected if k in keys_with_cpu
    }
    assert all(0 <= row["forecast"] <= 100 for row in rows)


def test_starvation_model_outperforms_current_queue_baseline(
    spark, large_sample, tmp_path
):
    rows = collect_rows(
        models.predict_worker_starvation(spark, large_sample.folder, str(tmp_path))
    )
    rows = [row for row in rows if row["label"] is not None]
    has_pending_tasks = {
        key_of(row): (row["pending_tasks"] or 0) > 0 for row in large_sample.history
    }
    labels = [row["label"] for row in rows]
    auc = compute_roc_auc([row["probability"] for row in rows], labels)
    baseline_auc = compute_roc_auc(
        [has_pending_tasks[key_of(row)] for row in rows], labels
    )
    assert auc >= baseline_auc + 0.04
    expected_metrics = {"area_under_roc": auc, "baseline_area_under_roc": baseline_auc}
    assert_same_rows(spark.read.parquet(f"{tmp_path}/metrics"), [expected_metrics])


def test_cpu_forecast_outperforms_last_value_baseline(spark, large_sample, tmp_path):
    rows = collect_rows(
        models.forecast_cpu(spark, large_sample.folder, str(tmp_path)).dropna()
    )
    rmse, baseline_rmse = (
        np.sqrt(np.mean([(row[name] - row["next_cpu"]) ** 2 for row in rows]))
        for name in ("forecast", "sql_cpu_utilization")
    )
    assert rmse <= 0.99 * baseline_rmse
    expected_metrics = {"rmse": rmse, "baseline_rmse": baseline_rmse}
    assert_same_rows(spark.read.parquet(f"{tmp_path}/metrics"), [expected_metrics])


@pytest.mark.parametrize(
    "learn", [next_snapshot.forecast_cpu, next_snapshot.predict_worker_starvation]
)
def test_future_rows_do_not_leak_into_model_or_earlier_predictions(
    spark, tmp_path, learn
):
    randrange = random.Random(0).randrange
    rows = [
        make_history_row(
            step_to_timestamp(step),
            sql_cpu_utilization=randrange(100),
            pending_tasks=randrange(2),
        )
        for step in range(-60, 20)
    ]
    full_run, truncated_run, train_only_run = (
        learn(table(spark, "snapshot_history", subset), CUTOFF)
        for subset in (rows, rows[:70], rows[:60])
    )
    assert full_run.model.weights == pytest.approx(train_only_run.model.weights)
    earlier_df = full_run.predictions.filter(
        full_run.predictions.event_time < step_to_timestamp(10)
    )
    assert_same_rows(
        earlier_df.drop("label", "next_cpu"),
        truncated_run.predictions.drop("label", "next_cpu"),
    )
    full_run.save(str(tmp_path))
    assert next_snapshot.LinearModel.load(spark, f"{tmp_path}/model") == full_run.model


def test_workload_clusters_are_compact_and_model_can_be_reloaded(
    spark, large_sample, tmp_path
):
    assignments_df = models.workload_clusters(spark, large_sample.folder, str(tmp_path))
    keys, features = analyses.build_feature_matrix(large_sample)
    cluster_by_key = {
        key_of(row): row["cluster"] for row in collect_rows(assignments_df)
    }
    assert cluster_by_key.keys() == set(keys) and set(cluster_by_key.values()) == set(
        range(5)
    )

    clusters = np.array([cluster_by_key[key] for key in keys])
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array([points[clusters == n].mean(axis=0) for n in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == clusters).mean() >= 0.97
    assert ((points - centroids[clusters]) ** 2).sum() <= 0.6 * (points**2).sum()

    reloaded_model = WorkloadModel.load(spark, f"{tmp_path}/model")
    assert_same_rows(
        reloaded_model.assign(read_history(spark, large_sample.folder)), assignments_df
    )


@pytest.mark.parametrize(
    ("levels", "clusters", "rank"),
    [([], 0, 0), ([3], 1, 0), ([3] * 7, 1, 0), ([0, 9, 9, -4], 2, 1)],
)
def test_models_handle_degenerate_histories(spark, levels, clusters, rank):
    rows = [
        make_history_row(step_to_timestamp(i), **dict.fromkeys(FEATURES, n))
        for i, n in enumerate(levels)
    ]
    history_df = table(spark, "snapshot_history", rows)
    assert (
        len(set(column(WorkloadModel.fit(history_df).assign(history_df), "cluster")))
        == clusters
    )
    scores = column(snapshot_anomaly_scores(history_df), "score")
    assert len(scores) == len(levels) and sum(scores) == pytest.approx(
        rank * (len(levels) - 1)
    )


@given(st.lists(st.sampled_from([0, 0, 10, 50, 50, 100]), min_size=1, max_size=60))
def test_steady_segments_match_recursive_reference(values):
    lengths = [stop - start for start, stop in find_steady_segments(values, 2500, 2)]
    assert lengths == analyses.compute_segment_lengths(values, 2500, 2)


def test_distributed_segmentation_matches_single_task_result(spark):
    series = {
        "tie": [0] * 8 + [60] * 4 + [0] * 8,
        "gain equals the penalty": [0] * 8 + [25] * 8,
        "just above it": [0] * 8 + [25] * 7 + [26],
        "steps": [level + n % 3 for level in (10, 90, 30, 70) for n in range(9)],
        "short": [0, 100],
    }
    rows = [
        make_history_row(
            step_to_timestamp(100 * step), server, sql_cpu_utilization=value
        )
        for server, values in series.items()
        for step, value in enumerate(values)
    ]
    history_df = table(spark, "snapshot_history", rows)
    segments = collect_rows(
        load_change_points(history_df, rows_per_task=13).orderBy("started_at")
    )
    for server, values in series.items():
        lengths = [
            row["snapshots"] for row in segments if row["sql_instance"] == server
        ]
        assert lengths == analyses.compute_segment_lengths(values)
    assert_same_rows(load_change_points(history_df), segments)


def test_templates_recover_original_message_formats(spark):
    # The messages are synthetic. Parameters include plain words, numbers and quoted strings.
    rng = random.Random(0)
    words = "ant bee cat dog eel fox gnu hen".split()
    template_by_format = {
        "Copy from {0} to {1} was refused": "Copy from <*> to <*> was refused",
        "Table {0} lost {2} of its pages": "Table <*> lost <*> of its pages",
        "Pool '{0} {1}' can't grow past {2} KB.": "Pool '<*>' can't grow past <*> KB.",
        "Host node{2}.example is\n not answering": "Host <*> is not answering",
    }
    expected = {
        message_format.format(*rng.choices(words, k=2), rng.randrange(999)): template
        for message_format, template in template_by_format.items()
        for _ in range(40)
    }
    expected["The journal was found to be torn"] = "The journal was found to be torn"
    log = [
        make_log_row(feeds.ERRORS, step_to_timestamp(n), make_fields_xml(message=m))
        for n, m in enumerate(expected)
    ]
    rows = collect_rows(
        error_message_templates(table(spark, "raw_events", log * 2)).orderBy("event_ts")
    )
    assert [(row["message"], row["template"]) for row in rows] == list(expected.items())
    assert sum(row["is_first_of_kind"] for row in rows) == 5
    assert (rows[-1]["template_errors"], rows[-1]["is_first_of_kind"]) == (1, True)


def test_each_error_is_assigned_one_template(spark, fleet):
    rows = collect_rows(models.error_message_templates(spark, fleet.folder))
    assert len(rows) == len(deduplicate_events(fleet.events, *analyses.ERROR_FEEDS))
    for group in group_by(rows, lambda row: row["template_id"]).values():
        template_stats = {
            (row["template_errors"], row["template_first_seen"]) for row in group
        }
        assert template_stats == {(len(group), min(row["event_ts"] for row in group))}


def test_root_causes_rank_anomalies_above_background_noise(spark):
    slow_io_steps = range(20, 24)
    unlogged_steps = range(100, 102)
    history, log = [], []
    for step in (*range(40), *unlogged_steps):
        metrics = {
            "interval_long_ios": 5 * (step in slow_io_steps),
            "pending_tasks": int(step in unlogged_steps),
        }
        history.append(make_history_row(step_to_timestamp(step), **metrics))
    for step in range(40):
        duration_by_file = {
            "always.mdf": 90_000,
            "failing.mdf": 30_000 * (step in slow_io_steps),
        }
        pending = (
            element("pendingRequest", filePath=f, duration=ms)
            for f, ms in duration_by_file.items()
        )
        xml = element("ioSubsystem", element("longestPendingRequests", *pending))
        log.append(component(step_to_timestamp(step), xml))
        log.append(
            make_log_row(
                feeds.ERRORS, step_to_timestamp(step), make_fields_xml(error_number=1)
            )
        )
    log = table(spark, "raw_events", log)
    causes_df = incident_root_causes(log, table(spark, "snapshot_history", history))
    for days in (1, 30):
        healthy_rows = [
            make_history_row(step_to_timestamp(-step)) for step in range(1, 288 * days)
        ]
        extended_history_df = table(spark, "snapshot_history", healthy_rows + history)
        assert_same_rows(incident_root_causes(log, extended_history_df), causes_df)
    top_causes_df = causes_df.filter("cause_rank = 1").orderBy("started_at")
    assert top_causes_df.select(
        "snapshots", "symptoms", "cause_kind", "cause"
    ).collect() == [
        (4, "slow_io", "slow_file", "failing.mdf"),
        (2, "queued_tasks", "unknown", None),
    ]


def test_single_snapshot_incident_reports_all_causes(spark):
    history = [
        make_history_row(step_to_timestamp(n), pending_tasks=int(n == 9))
        for n in range(20)
    ]
    log = [component(step_to_timestamp(n), "<system/>") for n in range(20)]
    log += [
        make_log_row(
            feeds.ERRORS, step_to_timestamp(9), make_fields_xml(error_number=n)
        )
        for n in range(8)
    ]
    causes_df = incident_root_causes(
        table(spark, "raw_events", log), table(spark, "snapshot_history", history)
    )
    assert sorted(column(causes_df, "cause")) == [f"error {n}" for n in range(8)]


def test_incident_causes_are_ranked_by_score(spark, fleet):
    causes_df = investigations.incident_root_causes(spark, fleet.folder).orderBy(
        "cause_rank"
    )
    for rows in group_by(
        collect_rows(causes_df), lambda r: (r["sql_instance"], r["started_at"])
    ).values():
        assert [row["cause_rank"] for row in rows] == list(range(1, len(rows) + 1))
        assert all(a["score"] >= b["score"] > 0 for a, b in zip(rows, rows[1:]))
