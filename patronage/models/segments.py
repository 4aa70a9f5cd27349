"""Customer segmentation using k-means on log-transformed, standardized recency, frequency and spend."""

from __future__ import annotations

import sys
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, greatest, least, lit, log1p

from patronage.models.versions import get_latest_version_path, new_version
from patronage.session import run_concurrently
from patronage.sources.scratch import checkpoint

RFM_COLUMNS = ("days_since_last_transaction", "transaction_count", "total_spend")

_MAX_PASSES = 1_000


def train_segments(
    customers: DataFrame, model_path: str, segments: int = 5, starts: int = 4
) -> None:
    """Train the segmentation model on a non-empty DataFrame containing ``RFM_COLUMNS``.

    K-means can converge to a poor local optimum, so the lowest-cost run of several initializations is saved.

    Raises:
        ArithmeticError: If the best run did not converge.
    """
    features = _with_feature_vector(customers)
    scaler = StandardScaler(inputCol="point", outputCol="scaled", withMean=True).fit(
        features
    )
    scaled = checkpoint(scaler.transform(features).select("scaled"))
    # MLlib's block solver fails when there are fewer distinct points than clusters.
    k_means = partial(
        KMeans, featuresCol="scaled", predictionCol="segment", k=segments, solver="row"
    )
    estimators = [
        k_means(seed=seed, maxIter=_MAX_PASSES, tol=5e-3) for seed in range(starts)
    ]
    models = run_concurrently(
        customers.sparkSession,
        *(partial(estimator.fit, scaled) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= _MAX_PASSES:
        raise ArithmeticError(f"K-means had not converged after {_MAX_PASSES} passes.")
    with new_version(customers.sparkSession, model_path) as path:
        PipelineModel([scaler, best_model]).save(path)


def assign_segments(customers: DataFrame, model_path: str) -> DataFrame:
    """Assign each customer with a non-null recency to the nearest ``segment`` of the saved model."""
    model = PipelineModel.load(
        get_latest_version_path(customers.sparkSession, model_path)
    )
    return model.transform(_with_feature_vector(customers)).select(
        "customer_id", *RFM_COLUMNS, "segment"
    )


def _with_feature_vector(customers: DataFrame) -> DataFrame:
    clamped_columns = [
        least(greatest(col(name), lit(0)), lit(sys.float_info.max))
        for name in RFM_COLUMNS
    ]
    feature_vector = array_to_vector(array(*map(log1p, clamped_columns)))
    return customers.filter(col("days_since_last_transaction").isNotNull()).withColumn(
        "point", feature_vector
    )
