"""Jobs that train each model on all final transactions and later score with the saved model."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from patronage.features.activity import daily_activity, latest_day
from patronage.features.rfm import basic_rfm
from patronage.models.forecasts import (
    Forecast,
    churn_forecast,
    build_examples_as_of,
    spend_forecast,
)
from patronage.models.imputation import predict_categories, train_imputer
from patronage.models.lifetime_value import (
    lifetime_values,
    train_lifetime_model,
    visit_histories,
)
from patronage.models.recommendations import (
    PurchaseHistory,
    recommend,
    train_recommender,
)
from patronage.models.segments import assign_segments, train_segments
from patronage.settings import DEFAULTS, MISSING
from patronage.sources.scratch import stage

SPEND_HORIZON_DAYS = 90


class ModelJob(NamedTuple):
    """A model's training and scoring steps. Both take the final transactions and the model path."""

    train: Callable[[DataFrame, str], None]
    score: Callable[[DataFrame, str], DataFrame]


def _make_job(prepare: Callable, train: Callable, score: Callable) -> ModelJob:
    return ModelJob(
        lambda sales, path: train(prepare(sales), path),
        lambda sales, path: score(prepare(sales), path),
    )


def _make_forecast_job(forecast: Forecast) -> ModelJob:
    def score(activity: DataFrame, path: str) -> DataFrame:
        customers = build_examples_as_of(
            activity, latest_day(activity), forecast.horizon_days
        )
        return forecast.score(customers.drop("churned", "actual_spend"), path)

    def train(activity: DataFrame, path: str) -> None:
        forecast.train(activity, latest_day(activity), path)

    return _make_job(lambda sales: stage(daily_activity(sales)), train, score)


def _predict_missing_categories(sales: DataFrame, path: str) -> DataFrame:
    uncategorized = sales.filter(col("category") == MISSING).select(
        "transaction_id", "customer_id", "amount_in_eur"
    )
    return predict_categories(stage(uncategorized), path)


# Jobs are built lazily because some hold Column expressions, which require an active SparkSession.
MODEL_JOBS: dict[str, Callable[[], ModelJob]] = {
    "segments": lambda: _make_job(basic_rfm, train_segments, assign_segments),
    "churn": lambda: _make_forecast_job(churn_forecast(DEFAULTS.churn_days)),
    "spend": lambda: _make_forecast_job(spend_forecast(SPEND_HORIZON_DAYS)),
    "categories": lambda: ModelJob(train_imputer, _predict_missing_categories),
    "recommendations": lambda: _make_job(
        PurchaseHistory.of, train_recommender, recommend
    ),
    "lifetime-value": lambda: _make_job(
        visit_histories, train_lifetime_model, lifetime_values
    ),
}
