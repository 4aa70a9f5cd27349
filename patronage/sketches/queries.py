"""Approximate reports on the tables in a data directory, using the default settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronage.etl.queries import clean_transactions
from patronage.etl.views import purchases
from patronage.features.table import customer_spend
from patronage.settings import DEFAULTS
from patronage.sketches import buyers, estimates
from patronage.sources.scratch import create_scratch_folder
from patronage.sources.tables import read_table, replace_table


def approx_transaction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a low-cost approximate profile of the cleaned transactions per currency."""
    return estimates.approx_transaction_profile(clean_transactions(spark, data_dir))


def approx_high_value_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag high-value customers using an approximate threshold with a rank error of at most 0.1%."""
    return estimates.approx_high_value_flags(
        customer_spend(purchases(spark, data_dir)), DEFAULTS.high_value_percentile
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing 50-day and cumulative buyers per country from stored daily sketches."""
    path = f"{create_scratch_folder(spark, 'sketches')}/daily_buyers"
    sketches = replace_table(
        buyers.daily_buyer_sketches(purchases(spark, data_dir)), path
    )
    return buyers.estimate_active_customers(sketches, DEFAULTS.churn_days)


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter customer ids, such as house accounts, with 0.2% or more of the raw transactions."""
    return estimates.find_heavy_hitters(
        read_table(spark, data_dir, "raw_transactions"), "customer_id"
    )
