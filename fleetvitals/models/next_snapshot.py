"""Models that predict worker starvation and database CPU for a server's next snapshot.

The next snapshot is the server's next stored one, provided it follows within ten minutes. To
avoid leakage, models are trained only on data known before a cutoff, are evaluated on rows from
the cutoff onward, and use no feature that is later than the row it describes.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql.functions import col, expr, isnotnull, try_divide

from fleetvitals.functions.text import alias_expressions, number
from fleetvitals.functions.time import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    TimestampLike,
    timestamp_literal,
)
from fleetvitals.operators.series import Series, sum_between
from fleetvitals.schemas import INSTANCE_KEY, SNAPSHOT_KEY
from fleetvitals.storage.tables import replace_table
from fleetvitals.storage.workspace import materialize

_SERIES = Series(INSTANCE_KEY, "event_time")
_HAS_SUCCESSOR = "next.event_time <= event_time + INTERVAL 10 MINUTES"
_INTERCEPT = "(intercept)"

# A small ridge penalty keeps weights finite under collinearity or perfect separation.
_RIDGE_PENALTY = 1e-3

_BUSY_WORKER_RATIO = (
    "least(greatest(try_divide(workers_created - workers_idle, max_workers), 0), 1)"
)
STARVATION_FEATURES = {
    "is_queueing": "double((pending_tasks > 0) IS TRUE)",
    "queue_length": "log1p(greatest(pending_tasks, 0))",
    "busy_workers": _BUSY_WORKER_RATIO,
    "busy_above_half": f"greatest({_BUSY_WORKER_RATIO} - 0.5, 0)",
    "cpu": "least(greatest(sql_cpu_utilization, 0), 100) / 100",
    "blocked_tasks": "log1p(greatest(blocking_tasks_list, 0))",
}

# Forecast features: mean CPU over each of these trailing windows, minus the current CPU.
FORECAST_PERIODS = {
    "below_quarter_hour": 15 * MINUTE,
    "below_hour": HOUR,
    "below_shift": 8 * HOUR,
}


@dataclass(frozen=True)
class LinearModel:
    """An intercept and a weight for each feature column."""

    intercept: float
    weights: Mapping[str, float]

    @property
    def score(self) -> str:
        """SQL expression for the intercept plus the weighted sum of the features."""
        terms = (
            f"{name} * {number(weight)}"
            for name, weight in sorted(self.weights.items())
        )
        return f"({' + '.join((number(self.intercept), *terms))})"

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a table of features and weights."""
        weights = {_INTERCEPT: self.intercept, **self.weights}
        table = pa.table({"feature": list(weights), "weight": list(weights.values())})
        replace_table(spark.createDataFrame(table), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load a saved model."""
        weights = {
            row.feature: row.weight for row in spark.read.parquet(path).collect()
        }
        return cls(weights.pop(_INTERCEPT), weights)


@dataclass(frozen=True)
class TrainingResult:
    """A trained model with its test set predictions and evaluation metrics."""

    model: LinearModel
    predictions: DataFrame
    metrics: Mapping[str, float | None]

    def save(self, output_dir: str) -> None:
        """Save the model to ``output_dir/model`` and the test metrics to ``output_dir/metrics``."""
        spark = self.predictions.sparkSession
        self.model.save(spark, f"{output_dir}/model")
        metrics = {
            name: pa.array([value], pa.float64())
            for name, value in self.metrics.items()
        }
        replace_table(spark.createDataFrame(pa.table(metrics)), f"{output_dir}/metrics")


def predict_worker_starvation(
    history: DataFrame, cutoff: TimestampLike
) -> TrainingResult:
    """Train a logistic regression for the probability that the next snapshot has pending tasks.

    The metrics are the area under the ROC curve for the model and for a no-change baseline.
    """
    features_df = history.selectExpr(
        *SNAPSHOT_KEY, "pending_tasks", *alias_expressions(STARVATION_FEATURES)
    )
    train_df, test_df = _train_test_split(features_df, "pending_tasks", cutoff)
    train_df = train_df.selectExpr(*STARVATION_FEATURES, "double(target > 0) AS label")
    positives, negatives = train_df.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    if positives and negatives:
        model = _fit(LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-4), train_df)
    else:
        model = LinearModel(math.log((positives + 1) / (negatives + 1)), {})

    scored_df = test_df.selectExpr(
        *SNAPSHOT_KEY,
        "target > 0 AS label",
        f"1 / (1 + exp(-{model.score})) AS probability",
        "is_queueing",
    )
    labelled_df = scored_df.filter("label IS NOT NULL").withColumn(
        "label", expr("double(label)")
    )
    metrics = dict.fromkeys(("area_under_roc", "baseline_area_under_roc"))
    if labelled_df.selectExpr("min(label) < max(label)").first()[0]:
        for name, column in zip(metrics, ("probability", "is_queueing")):
            evaluator = BinaryClassificationEvaluator(
                rawPredictionCol=column, numBins=0
            )
            metrics[name] = evaluator.evaluate(labelled_df)
    return TrainingResult(model, scored_df.drop("is_queueing"), metrics)


def forecast_cpu(history: DataFrame, cutoff: TimestampLike) -> TrainingResult:
    """Train a linear regression for the one-step reversion of CPU towards its rolling means.

    The metrics are the RMSE of the model and of a baseline that repeats the current value.
    """
    cpu = col("sql_cpu_utilization")

    def rolling_mean(window: WindowSpec, seconds: int) -> Column:
        count = sum_between(
            cpu.isNotNull().cast("int"), window, -seconds * MICROS_PER_SECOND, 0
        )
        return try_divide(
            sum_between(cpu, window, -seconds * MICROS_PER_SECOND, 0), count
        )

    def build_features(window: WindowSpec) -> dict[str, Column]:
        return {
            name: rolling_mean(window, seconds) - cpu
            for name, seconds in FORECAST_PERIODS.items()
        }

    features_df = _SERIES.with_trailing(
        history.select(*SNAPSHOT_KEY, cpu), build_features
    )
    train_df, test_df = _train_test_split(features_df, "sql_cpu_utilization", cutoff)
    cpu_delta = (col("target") - cpu).cast("double")
    train_df = train_df.select(*FORECAST_PERIODS, cpu_delta.alias("label")).dropna()
    if train_df.selectExpr("min(label) < max(label)").first()[0]:
        model = _fit(
            LinearRegression(regParam=_RIDGE_PENALTY, solver="normal"), train_df
        )
    else:
        model = LinearModel(0.0, {})

    predictions_df = test_df.filter("sql_cpu_utilization IS NOT NULL").selectExpr(
        *SNAPSHOT_KEY,
        "sql_cpu_utilization",
        "target AS next_cpu",
        f"least(greatest(sql_cpu_utilization + {model.score}, 0), 100) AS forecast",
    )
    metrics_df = predictions_df.selectExpr(
        "sqrt(avg(pow(forecast - next_cpu, 2))) AS rmse",
        "sqrt(avg(pow(sql_cpu_utilization - next_cpu, 2))) AS baseline_rmse",
    )
    return TrainingResult(model, predictions_df, metrics_df.first().asDict())


def _train_test_split(
    df: DataFrame, column: str, cutoff: TimestampLike
) -> tuple[DataFrame, DataFrame]:
    """Add the next snapshot's ``column`` as ``target`` and return the training and test sets."""
    df = materialize(
        _SERIES.with_next(df, "event_time", column).selectExpr(
            "* EXCEPT (next, _block)",
            "next.event_time AS target_time",
            f"IF({_HAS_SUCCESSOR}, next.{column}, NULL) AS target",
        )
    )
    train_df = df.filter(
        isnotnull("target") & (col("target_time") < timestamp_literal(cutoff))
    )
    return train_df, df.filter(col("event_time") >= timestamp_literal(cutoff))


def _fit(
    estimator: LinearRegression | LogisticRegression, train_df: DataFrame
) -> LinearModel:
    feature_cols = [name for name in train_df.columns if name != "label"]
    fitted = estimator.fit(
        VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
            train_df
        )
    )
    weights = fitted.coefficients.toArray().tolist()
    return LinearModel(fitted.intercept, dict(zip(feature_cols, weights)))
