"""Data quality reports on the tables in a data directory, using the default settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronage.etl import cleaning
from patronage.etl.queries import clean_customers, clean_transactions
from patronage.etl.views import load_enriched_transactions, purchases
from patronage.quality import anomalies, audit, drift, profiles, rejects
from patronage.sources.schemas import FEED_ORDER
from patronage.sources.scratch import create_scratch_folder
from patronage.sources.tables import read_table


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate ids and rows removed by cleaning, for customers and for transactions."""
    return audit.cleaning_audit(
        read_table(spark, data_dir, "raw_customers"),
        read_table(spark, data_dir, "raw_transactions"),
    )


def etl_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of counts that accounts for every raw transaction."""
    raw = read_table(spark, data_dir, "raw_transactions")
    return audit.reconciliation(raw, load_enriched_transactions(spark, data_dir))


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the cleaned customers: row count, countries, signup range and email quality."""
    return profiles.customer_profile(clean_customers(spark, data_dir))


def transaction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact profile of the cleaned transactions, before and after currency inference."""
    return profiles.transaction_profile(load_enriched_transactions(spark, data_dir))


def country_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned customers per country."""
    return profiles.country_distribution(clean_customers(spark, data_dir))


def currency_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned transactions per currency, before and after currency inference."""
    return profiles.currency_distribution(
        profiles.label_counts(
            load_enriched_transactions(spark, data_dir).drop("category")
        )
    )


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned transactions per category."""
    return profiles.category_distribution(
        profiles.label_counts(clean_transactions(spark, data_dir).drop("currency"))
    )


def customer_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the accepted and the rejected customer rows, and return the rejected ones with their reasons."""
    result = rejects.split_customers(read_table(spark, data_dir, "raw_customers"))
    return result.write(create_scratch_folder(spark, "customer-rejects")).rejected


def transaction_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the accepted and the rejected transaction rows, and return the rejected ones with their reasons."""
    raw = read_table(spark, data_dir, "raw_transactions")
    result = rejects.split_transactions(raw, clean_customers(spark, data_dir))
    return result.write(create_scratch_folder(spark, "transaction-rejects")).rejected


def duplicate_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate transaction ids, distinguishing exact duplicates from conflicting records."""
    raw = read_table(spark, data_dir, "raw_transactions")
    return anomalies.duplicate_id_conflicts(raw, clean_customers(spark, data_dir))


def orphan_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer ids whose transactions are dropped as orphans, with the reason and the lost spend."""
    raw_customers = read_table(spark, data_dir, "raw_customers")
    return anomalies.orphan_customer_ids(
        load_enriched_transactions(spark, data_dir), raw_customers
    )


def shared_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the email addresses shared by multiple customers."""
    return anomalies.shared_emails(clean_customers(spark, data_dir))


def suspected_double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions that charge a customer the same amount again within a minute."""
    return anomalies.suspected_double_charges(purchases(spark, data_dir))


def currency_inference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per country, how accurate the home-currency rule is and how much revenue depends on it."""
    return anomalies.currency_inference_check(purchases(spark, data_dir))


def unusual_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions that are high outliers relative to the customer's prior amounts."""
    return anomalies.unusual_amounts(purchases(spark, data_dir))


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the currency and category distributions of the transaction feed with those of the export."""
    feed = cleaning.clean_transactions(
        read_table(spark, data_dir, "transaction_feed"), FEED_ORDER
    )
    return drift.distribution_drift(clean_transactions(spark, data_dir), feed)
