"""Fleet-wide workload clustering and snapshot anomaly scoring.

Both models use five health metrics as features, transformed with ``ln(1 + value)`` so that a few
extreme queue lengths or wait times do not dominate. Snapshots with a null metric are dropped.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fleetvitals.functions.text import alias_expressions, number
from fleetvitals.schemas import SNAPSHOT_KEY
from fleetvitals.storage.tables import replace_table

FEATURES = (
    "sql_cpu_utilization",
    "pending_tasks",
    "interval_long_ios",
    "blocking_tasks_list",
    "average_wait_time",
)

# Eigenvalues below this fraction of the largest are treated as zero.
_RANK_TOLERANCE = 1e-10


@dataclass(frozen=True)
class Moments:
    """The features' mean vector and sample covariance matrix."""

    rows: int
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, features_df: DataFrame) -> "Moments":
        """Compute the moments in one aggregation. Constant features get a variance of exactly 0."""
        pairs = list(combinations_with_replacement(range(len(FEATURES)), 2))
        covariances = (
            f"nvl(covar_samp({FEATURES[i]}, {FEATURES[j]}), 0)" for i, j in pairs
        )
        stats = features_df.selectExpr(
            "count(*) AS n",
            f"array({', '.join(f'nvl(avg({name}), 0)' for name in FEATURES)}) AS mean",
            f"array({', '.join(f'min({name}) < max({name})' for name in FEATURES)}) AS varies",
            f"array({', '.join(covariances)}) AS covariance",
        ).first()
        covariance = np.zeros((len(FEATURES), len(FEATURES)))
        for (i, j), value in zip(pairs, stats.covariance):
            if stats.varies[i] and stats.varies[j]:
                covariance[i, j] = covariance[j, i] = value
        return cls(stats.n, np.array(stats.mean), covariance)

    @property
    def scale(self) -> np.ndarray:
        """The factor that scales each feature to unit variance, or 0 for a constant feature."""
        stddev = np.sqrt(np.diag(self.covariance))
        return np.divide(1, stddev, out=np.zeros_like(stddev), where=stddev > 0)


@dataclass(frozen=True)
class WorkloadModel:
    """Cluster centres in the standardized feature space, ``(feature - mean) * scale``."""

    mean: np.ndarray
    scale: np.ndarray
    centres: np.ndarray

    @classmethod
    def fit(
        cls, history: DataFrame, num_clusters: int = 5, seed: int = 0
    ) -> "WorkloadModel":
        """Fit k-means on the distinct feature vectors, weighted by their counts."""
        features_df = build_log_features(history)
        moments = Moments.of(features_df)
        if not moments.scale.any():
            return cls(moments.mean, moments.scale, np.zeros((1, len(FEATURES))))
        scaled_sql = ", ".join(
            _scaled_feature_exprs(moments.mean, moments.scale).values()
        )
        feature_vector = array_to_vector(expr(f"array({scaled_sql})")).alias("features")
        train_df = (
            features_df.groupBy(*FEATURES).count().select(feature_vector, "count")
        )
        # The default solver fails when there are fewer distinct points than clusters.
        kmeans = KMeans(
            k=num_clusters,
            seed=seed,
            maxIter=50,
            tol=1e-3,
            weightCol="count",
            solver="row",
        )
        centres = sorted(map(tuple, kmeans.fit(train_df).clusterCenters()))
        return cls(moments.mean, moments.scale, np.array(centres))

    def assign(self, history: DataFrame) -> DataFrame:
        """Assign each snapshot to its nearest cluster. Clusters are numbered by ascending CPU."""
        distances_sql = ", ".join(
            " + ".join(
                f"pow({name} - {number(coord)}, 2)"
                for name, coord in zip(FEATURES, centre)
            )
            for centre in self.centres
        )
        return (
            build_log_features(history)
            .selectExpr(
                *SNAPSHOT_KEY,
                *alias_expressions(_scaled_feature_exprs(self.mean, self.scale)),
            )
            .selectExpr(*SNAPSHOT_KEY, f"array({distances_sql}) AS away")
            .selectExpr(
                *SNAPSHOT_KEY,
                "int(array_position(away, array_min(away))) - 1 AS cluster",
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a table with one row per feature."""
        columns = {
            "mean": self.mean,
            "scale": self.scale,
            "centres": self.centres.T.tolist(),
        }
        replace_table(
            spark.createDataFrame(pa.table({"feature": FEATURES, **columns})), path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "WorkloadModel":
        """Load a saved model."""
        rows_by_feature = {
            row.feature: row for row in spark.read.parquet(path).collect()
        }
        mean, scale, centres = (
            np.array([rows_by_feature[name][column] for name in FEATURES])
            for column in ("mean", "scale", "centres")
        )
        return cls(mean, scale, centres.T)


def snapshot_anomaly_scores(history: DataFrame) -> DataFrame:
    """Score each snapshot by its squared Mahalanobis distance from the fleet mean.

    The 5x5 correlation matrix is eigendecomposed once. Each score is then a sum of squares along
    the eigenvectors, skipping those with zero variance, as the pseudo-inverse does.
    """
    features_df = build_log_features(history)
    moments = Moments.of(features_df)
    eigenvalues, eigenvectors = np.linalg.eigh(
        moments.covariance * np.outer(moments.scale, moments.scale)
    )
    terms = [
        f"pow({_dot_product_sql(eigenvector / np.sqrt(eigenvalue))}, 2)"
        for eigenvalue, eigenvector in zip(eigenvalues, eigenvectors.T)
        if eigenvalue > _RANK_TOLERANCE * eigenvalues.max()
    ]
    scaled_df = features_df.selectExpr(
        *SNAPSHOT_KEY,
        *alias_expressions(_scaled_feature_exprs(moments.mean, moments.scale)),
    )
    return scaled_df.select(
        *SNAPSHOT_KEY, expr(" + ".join(terms) or "0D").alias("score")
    )


def build_log_features(history: DataFrame) -> DataFrame:
    """Log-transform the features, dropping snapshots with nulls and clamping negatives to 0."""
    return history.dropna(subset=list(FEATURES)).selectExpr(
        *SNAPSHOT_KEY, *(f"log1p(greatest({name}, 0)) AS {name}" for name in FEATURES)
    )


def _scaled_feature_exprs(mean: np.ndarray, scale: np.ndarray) -> dict[str, str]:
    return {
        name: f"({name} - {number(feature_mean)}) * {number(factor)}"
        for name, feature_mean, factor in zip(FEATURES, mean, scale)
    }


def _dot_product_sql(weights: Sequence[float]) -> str:
    return " + ".join(
        f"{name} * {number(weight)}" for name, weight in zip(FEATURES, weights)
    )
