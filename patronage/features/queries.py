"""Queries that compute customer features and flags from the tables in a data directory, using the default settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronage.etl.queries import clean_customers
from patronage.etl.views import purchases
from patronage.features import flags, rfm, snapshots, table
from patronage.sources.schemas import FLAGS
from patronage.sources.scratch import create_scratch_folder


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 22-column feature table directly from the raw tables, without intermediate files."""
    return table.customer_features(
        clean_customers(spark, data_dir), purchases(spark, data_dir)
    )


def interevent_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gaps, in whole days, between each customer's consecutive purchases."""
    return rfm.interevent_gaps(purchases(spark, data_dir))


def rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM, purchase-interval and preference features for every customer with a purchase."""
    return rfm.rfm_features(purchases(spark, data_dir))


def customer_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four business flags for every customer with a purchase."""
    return _load_customer_flags(spark, data_dir).select("customer_id", *FLAGS.names)


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of flags, spend, frequency and recency across all customers."""
    return table.feature_summary(_load_customer_flags(spark, data_dir))


def high_value_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the high-value spend threshold at the default percentile and three alternatives."""
    return flags.high_value_thresholds(
        table.customer_spend(purchases(spark, data_dir)), (50, 80, 90, 99)
    )


def high_value_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag high-value customers within their own country and overall."""
    transactions = purchases(spark, data_dir).withColumnRenamed(
        "customer_country", "country"
    )
    return flags.high_value_by_country(table.customer_spend(transactions, "country"))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 for recency, frequency and spend."""
    return flags.rfm_scores(rfm.basic_rfm(purchases(spark, data_dir)))


def monthly_feature_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill month-end features and flags into a table partitioned by snapshot date."""
    return snapshots.backfill_snapshots(
        purchases(spark, data_dir), create_scratch_folder(spark, "snapshots")
    )


def monthly_flag_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly rates at which customers become high-value, start churning and reactivate."""
    return snapshots.state_transitions(
        snapshots.build_monthly_snapshots(purchases(spark, data_dir))
    )


def _load_customer_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return flags.add_customer_flags(rfm.compute_flag_inputs(purchases(spark, data_dir)))
