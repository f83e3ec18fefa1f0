"""Machine learning jobs on fleet data. Trained models are saved to ``output_dir/model``."""

import logging

from pyspark.sql import DataFrame, SparkSession

from fleetvitals.functions.time import TimestampLike
from fleetvitals.models import change_points, next_snapshot, states, templates, trends
from fleetvitals.plans.defaults import TRAINING_CUTOFF
from fleetvitals.sources.tables import read_events, read_history
from fleetvitals.storage.workspace import output_folder

logger = logging.getLogger(__name__)


def workload_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit five workload clusters and assign every snapshot to one."""
    history = read_history(spark, data_dir)
    model = states.WorkloadModel.fit(history)
    model.save(spark, f"{output_folder(spark, output_dir, 'workload_clusters')}/model")
    return model.assign(history)


def predict_worker_starvation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: TimestampLike = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict the next-snapshot probability of queued tasks for snapshots from ``cutoff`` on."""
    result = next_snapshot.predict_worker_starvation(
        read_history(spark, data_dir), cutoff
    )
    return _save_training_result(
        result, output_folder(spark, output_dir, "predict_worker_starvation")
    )


def forecast_cpu(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: TimestampLike = TRAINING_CUTOFF,
) -> DataFrame:
    """Forecast next-snapshot database CPU utilization for snapshots from ``cutoff`` on."""
    result = next_snapshot.forecast_cpu(read_history(spark, data_dir), cutoff)
    return _save_training_result(
        result, output_folder(spark, output_dir, "forecast_cpu")
    )


def snapshot_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate anomaly score for each snapshot, relative to the fleet."""
    return states.snapshot_anomaly_scores(read_history(spark, data_dir))


def load_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each server's CPU history at change points into periods of stable load."""
    return change_points.load_change_points(read_history(spark, data_dir))


def memory_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each server's free memory trend and project it one month ahead."""
    return trends.memory_trend(read_history(spark, data_dir))


def error_message_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every error with its learned message template."""
    return templates.error_message_templates(read_events(spark, data_dir))


def _save_training_result(
    result: next_snapshot.TrainingResult, folder: str
) -> DataFrame:
    result.save(folder)
    logger.info("stored a model in %s; on held-out rows: %s", folder, result.metrics)
    return result.predictions
