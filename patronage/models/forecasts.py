"""Per-customer churn and spend forecasts for the period after a cutoff date.

Models train on the last period that is fully observed at the cutoff: features are computed as of one horizon
earlier, and labels come from the activity since then. Data after the cutoff is excluded to prevent leakage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    count_if,
    date_sub,
    exp,
    expm1,
    greatest,
    lit,
    log1p,
    try_divide,
    when,
)

from patronage.functions.numbers import clamp_to_finite, total_eur
from patronage.functions.times import calendar_days
from patronage.models.versions import get_latest_version_path, new_version
from patronage.sources.scratch import checkpoint

_RIDGE_PENALTY = 1e-3
_PRIOR_WEIGHT = 1e-3


@dataclass(frozen=True)
class Forecast:
    """A generalized linear model over ``daily_activity``.

    Attributes:
        horizon_days: The number of days to forecast after the cutoff.
        family: The MLlib name of the error distribution.
        label: The training target, as an expression over the columns of ``build_examples_as_of``.
        output: The result column, as an expression over MLlib's ``prediction``.
    """

    horizon_days: int
    family: str
    label: Column
    output: Column

    def train(self, activity: DataFrame, cutoff: Column, model_path: str) -> None:
        """Fit the model on activity up to and including ``cutoff``, and save it."""
        history = activity.filter(col("day") <= cutoff)
        customers = build_examples_as_of(
            history, date_sub(cutoff, self.horizon_days), self.horizon_days
        )
        examples = customers.select(
            "features",
            self.label.cast("double").alias("label"),
            lit(1.0).alias("weight"),
        )
        # Two pseudo-observations with negligible weight, labelled 0 and 1, keep the fit well defined when the
        # history is too short to produce any examples or contains only one label value.
        zero_features = array_repeat(
            lit(0.0), len(_feature_aggregates(self.horizon_days))
        )
        prior = activity.sparkSession.range(2, numPartitions=1).select(
            zero_features, col("id") * 1.0, lit(_PRIOR_WEIGHT)
        )
        estimator = GeneralizedLinearRegression(
            family=self.family, weightCol="weight", regParam=_RIDGE_PENALTY
        )
        with new_version(activity.sparkSession, model_path) as path:
            estimator.fit(_vectorize_features(checkpoint(examples.union(prior)))).save(
                path
            )

    def score(self, customers: DataFrame, model_path: str) -> DataFrame:
        """Add the saved model's output column to the result of ``build_examples_as_of``."""
        model = GeneralizedLinearRegressionModel.load(
            get_latest_version_path(customers.sparkSession, model_path)
        )
        return (
            model.transform(_vectorize_features(customers))
            .select(*customers.columns, self.output)
            .drop("features")
        )


def churn_forecast(horizon_days: int) -> Forecast:
    """Build a logistic regression for ``churn_probability``, the probability of no purchase within the horizon."""
    return Forecast(
        horizon_days,
        "binomial",
        col("churned"),
        col("prediction").alias("churn_probability"),
    )


def spend_forecast(horizon_days: int) -> Forecast:
    """Build a ridge regression for ``predicted_spend`` within the horizon, fitted on log-transformed spend."""
    spend_eur = clamp_to_finite(greatest(expm1("prediction"), lit(0.0)))
    return Forecast(
        horizon_days,
        "gaussian",
        _log_spend(col("actual_spend")),
        spend_eur.alias("predicted_spend"),
    )


def build_examples_as_of(
    activity: DataFrame, cutoff: Column, horizon_days: int
) -> DataFrame:
    """Build one row of features and labels per customer with a purchase on or before ``cutoff``.

    ``features``, ``days_inactive`` and ``recent_spend`` are computed as of the cutoff. ``churned`` and
    ``actual_spend`` are labels for training and evaluation, derived from any later rows of ``activity``.
    """
    age = col("age")
    return (
        activity.withColumn("age", calendar_days(col("day"), cutoff))
        .groupBy("customer_id")
        .agg(
            array(*_feature_aggregates(horizon_days)).alias("features"),
            F.min(when(age >= 0, age)).alias("days_inactive"),
            _spend_in_period(age.between(0, horizon_days - 1)).alias("recent_spend"),
            (F.min(age) >= 0).alias("churned"),
            _spend_in_period(age < 0).alias("actual_spend"),
        )
        .filter(col("days_inactive").isNotNull())
    )


def _feature_aggregates(horizon_days: int) -> list[Column]:
    """Return the per-customer feature aggregates. To prevent leakage, they must use only rows with ``age >= 0``."""
    age = col("age")
    is_observed = age >= 0
    days_inactive = F.min(when(is_observed, age))
    tenure = F.max(when(is_observed, age))
    visits = count_if(is_observed)
    daily_rate = visits / (tenure - days_inactive + horizon_days)
    missed_visits = daily_rate * days_inactive
    # Probability of a gap this long for a customer who still buys at their historical rate.
    gap_probability = exp(-missed_visits)
    log_baseline_spend = _log_spend(
        try_divide(_spend_in_period(is_observed), visits) * daily_rate * horizon_days
    )
    lookback_periods = [
        age.between(0, num_horizons * horizon_days - 1) for num_horizons in (1, 3)
    ]
    return [
        *map(
            log1p,
            (days_inactive, tenure, visits, daily_rate * horizon_days, missed_visits),
        ),
        *(log1p(count_if(in_period)) for in_period in lookback_periods),
        *(_log_spend(_spend_in_period(in_period)) for in_period in lookback_periods),
        gap_probability,
        log_baseline_spend,
        log_baseline_spend * gap_probability,
    ]


def _spend_in_period(in_period: Column) -> Column:
    return total_eur(when(in_period, col("cents")))


def _log_spend(spend_eur: Column) -> Column:
    return log1p(clamp_to_finite(spend_eur))


def _vectorize_features(customers: DataFrame) -> DataFrame:
    return customers.withColumn("features", array_to_vector(col("features")))
