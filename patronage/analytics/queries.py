"""Customer and revenue reports on the tables of a data folder, with the default settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronage.analytics import categories, churn, cohorts, identity, refunds, spend
from patronage.etl.dated_rates import convert_at_dated_rates
from patronage.etl.queries import clean_customers
from patronage.etl.views import purchases
from patronage.features.queries import customer_features
from patronage.features.table import customer_spend
from patronage.sources.tables import read_table


def churn_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the fixed and personalized churn rules against customer activity in the last 50 days."""
    return churn.churn_rule_backtest(purchases(spark, data_dir))


def churn_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer count and spend that churn periods from 10 to 180 days would flag, per country."""
    return churn.sweep_churn_thresholds(purchases(spark, data_dir))


def retention_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each country's top 100 high-value customers who are at risk of churning and have an email."""
    return churn.retention_targets(customer_features(spark, data_dir))


def activity_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize customer activity on gaps of at least the churn period to show churn and reactivation."""
    return churn.activity_spells(purchases(spark, data_dir))


def repurchase_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the survival curve of days to repurchase per country, to help choose a churn period."""
    return churn.repurchase_survival(purchases(spark, data_dir))


def rolling_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer's trailing 30-day and lifetime purchase count and spend at each transaction."""
    return spend.rolling_spend(purchases(spark, data_dir))


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by spend, with the cumulative share of revenue at each rank."""
    return spend.spend_concentration(customer_spend(purchases(spark, data_dir)))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, transactions and buyers by month, country and category, with all subtotals."""
    return spend.revenue_cube(purchases(spark, data_dir))


def dated_rate_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer's spend and high-value flag at fixed and historical exchange rates."""
    rates = read_table(spark, data_dir, "exchange_rates")
    return spend.dated_rate_impact(
        convert_at_dated_rates(purchases(spark, data_dir), rates)
    )


def refund_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each refund with its original purchase, EUR credit and a status explaining any uncredited amount."""
    return refunds.refund_ledger(
        read_table(spark, data_dir, "raw_refunds"), purchases(spark, data_dir)
    )


def net_spend_after_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's spend and high-value flag before and after refunds."""
    return refunds.compute_net_spend(
        read_table(spark, data_dir, "raw_refunds"), purchases(spark, data_dir)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for each signup cohort."""
    return cohorts.cohort_retention(
        clean_customers(spark, data_dir), purchases(spark, data_dir)
    )


def onboarding_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conversion to first and second purchase, and the median days to each, per signup month and country."""
    return cohorts.onboarding_funnel(
        clean_customers(spark, data_dir), purchases(spark, data_dir)
    )


def monthly_customer_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and lapsed customers per month."""
    return cohorts.monthly_movements(purchases(spark, data_dir))


def category_spend_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's purchase count and spend share per category, for personalization."""
    return categories.category_spend_mix(purchases(spark, data_dir))


def category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category pairs bought by the same customers, for cross-selling."""
    return categories.category_affinity(purchases(spark, data_dir))


def clipped_amount_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline EUR amount per category after removing outliers."""
    return categories.compute_clipped_amount_baselines(purchases(spark, data_dir))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts linked directly or transitively by shared emails, with their combined spend."""
    return identity.identity_clusters(
        read_table(spark, data_dir, "raw_customers"), purchases(spark, data_dir)
    )
