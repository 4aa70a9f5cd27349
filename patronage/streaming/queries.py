"""Run the streaming jobs on the feeds in a data directory until all available messages are processed."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from patronage.etl.queries import clean_customers
from patronage.sources.schemas import TRANSACTIONS
from patronage.sources.scratch import create_scratch_folder
from patronage.sources.store import Store
from patronage.sources.tables import stream_table
from patronage.streaming import customers, daily, onboarding, transactions
from patronage.streaming.runner import process_available


def stream_etl_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, deduplicate and convert the feed's transactions as they arrive, and return the stored result."""
    store = _process_available_transactions(
        spark, data_dir, transactions.update_transactions
    )
    return transactions.current_transactions(store).select(
        *TRANSACTIONS.names, "feed_no", "received_at"
    )


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored revenue per purchase date and country, corrected for late arrivals."""
    return daily.daily_revenue(
        _process_available_transactions(spark, data_dir, daily.update_revenue)
    )


def stream_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's RFM features over the feed, updated with every micro-batch."""
    return customers.current_features(
        _process_available_transactions(spark, data_dir, customers.update_features)
    )


def stream_churn_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a stored alert for each time a customer in the feed went 50 days without a purchase."""
    return _process_available_transactions(
        spark, data_dir, customers.update_alerts
    ).read("churn_alerts")


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored counts of redeliveries, invalid rows, missing values and late messages per arrival date."""
    stream = stream_table(spark, data_dir, "transaction_feed")
    return process_available(
        stream, _create_store(spark), daily.update_feed_quality
    ).read("feed_quality")


def stream_onboarding_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each new customer in the feed with their purchase totals within two weeks of registering."""
    stream = onboarding.union_feeds(
        stream_table(spark, data_dir, "customer_feed"),
        stream_table(spark, data_dir, "transaction_feed"),
    )
    update = partial(
        onboarding.update_onboarding, customers=clean_customers(spark, data_dir)
    )
    return process_available(stream, _create_store(spark), update).read("onboarding")


def _process_available_transactions(
    spark: SparkSession, data_dir: str, update: Callable[..., object]
) -> Store:
    stream = stream_table(spark, data_dir, "transaction_feed")
    return process_available(
        stream,
        _create_store(spark),
        partial(update, customers=clean_customers(spark, data_dir)),
    )


def _create_store(spark: SparkSession) -> Store:
    return Store(spark, create_scratch_folder(spark, "stream"))
