"""Queries that train each model on the tables in a data directory, save it to scratch space, and score with it.

The predictive models are trained as of a cutoff before the latest purchase, so that their predictions can be
backtested against the actual outcomes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_sub, lit, nullif

from patronage.etl.views import purchases
from patronage.features.activity import daily_activity, latest_day
from patronage.features.rfm import basic_rfm
from patronage.models import (
    forecasts,
    imputation,
    lifetime_value,
    recommendations,
    segments,
)
from patronage.session import run_concurrently
from patronage.settings import DEFAULTS, MISSING
from patronage.sources.scratch import checkpoint, create_scratch_folder, stage

# The most recent days are held out from training to evaluate the spend, category and recommendation models.
HOLDOUT_DAYS = 90


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and spend."""
    customers = basic_rfm(purchases(spark, data_dir)).filter(
        col("last_transaction_date").isNotNull()
    )
    if customers.isEmpty():
        return customers.select(
            "customer_id", *segments.RFM_COLUMNS, lit(0).alias("segment")
        )
    path = _model_path(spark)
    segments.train_segments(customers, path)
    return segments.assign_segments(customers, path)


def churn_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's churn probability as of 50 days before the latest purchase, with the actual outcome."""
    scores = _backtest(spark, data_dir, forecasts.churn_forecast(DEFAULTS.churn_days))
    return scores.select("customer_id", "days_inactive", "churned", "churn_probability")


def future_spend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's predicted and actual spend for the 90-day holdout period."""
    scores = _backtest(spark, data_dir, forecasts.spend_forecast(HOLDOUT_DAYS))
    return scores.select(
        "customer_id", "recent_spend", "actual_spend", "predicted_spend"
    )


def impute_missing_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories for uncategorized transactions, and for holdout transactions to measure accuracy."""
    transactions = _with_holdout(
        spark, data_dir, "transaction_id", "customer_id", "category", "amount_in_eur"
    )
    path = _model_path(spark)
    imputation.train_imputer(transactions.filter(~col("held_out")), path)
    rows_to_score = transactions.filter(col("held_out") | (col("category") == MISSING))
    return imputation.predict_categories(rows_to_score, path).select(
        "transaction_id",
        nullif("category", lit(MISSING)).alias("known_category"),
        "predicted_category",
    )


def category_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top three categories that each customer had not bought before the 90-day holdout period."""
    transactions = _with_holdout(spark, data_dir, "customer_id", "category")
    baskets = recommendations.PurchaseHistory.of(transactions.filter(~col("held_out")))
    path = _model_path(spark)
    recommendations.train_recommender(baskets, path)
    return recommendations.recommend(baskets, path)


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of being active and the discounted future value of customers with a dated purchase."""
    histories = lifetime_value.visit_histories(purchases(spark, data_dir))
    path = _model_path(spark)
    lifetime_value.train_lifetime_model(histories, path)
    return lifetime_value.lifetime_values(histories, path)


def _backtest(
    spark: SparkSession, data_dir: str, forecast: forecasts.Forecast
) -> DataFrame:
    activity = checkpoint(
        daily_activity(purchases(spark, data_dir)).select("customer_id", "day", "cents")
    )
    cutoff = date_sub(latest_day(activity), forecast.horizon_days)
    path = _model_path(spark)
    _, customers = run_concurrently(
        spark,
        lambda: forecast.train(activity, cutoff, path),
        lambda: checkpoint(
            forecasts.build_examples_as_of(activity, cutoff, forecast.horizon_days)
        ),
    )
    return forecast.score(customers, path)


def _with_holdout(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Select columns of the final transactions and add ``held_out``: true in the holdout period, null if undated."""
    transactions = stage(
        purchases(spark, data_dir).select(
            *columns, col("timestamp").cast("date").alias("day")
        )
    )
    return transactions.withColumn(
        "held_out", col("day") > date_sub(latest_day(transactions), HOLDOUT_DAYS)
    )


def _model_path(spark: SparkSession) -> str:
    return f"{create_scratch_folder(spark, 'model')}/fitted"
