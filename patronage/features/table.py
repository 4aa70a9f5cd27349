"""The customer feature table and its summary statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, try_divide

from patronage.features.flags import add_customer_flags
from patronage.features.rfm import rfm_features
from patronage.functions.columns import alias_columns
from patronage.functions.numbers import to_cents, round_half_even, total_eur
from patronage.operators.joins import with_constants
from patronage.operators.quantiles import exact_quantiles, median
from patronage.settings import DEFAULTS, Settings
from patronage.sources.schemas import CUSTOMER_FEATURES, CUSTOMERS
from patronage.sources.scratch import checkpoint


def customer_features(
    customers: DataFrame,
    transactions: DataFrame,
    settings: Settings = DEFAULTS,
    *,
    stored: bool = False,
) -> DataFrame:
    """Build the 22-column feature table from cleaned inputs. Customers with no transactions are excluded.

    See ``rfm_features`` for ``stored``.
    """
    return finalize_features(
        rfm_features(transactions, settings.reference_date, stored=stored),
        customers,
        settings,
    )


def finalize_features(
    rfm: DataFrame, customers: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add flags and customer master data to RFM features to produce the feature table."""
    return enrich_with_customers(add_customer_flags(rfm, settings), customers).select(
        CUSTOMER_FEATURES.names
    )


def enrich_with_customers(features: DataFrame, customers: DataFrame) -> DataFrame:
    """Add country, signup date and email; these are null for customers missing from the master data."""
    return features.join(customers.select(CUSTOMERS.names), "customer_id", "left")


def customer_spend(transactions: DataFrame, *group_cols: str) -> DataFrame:
    """Compute and checkpoint ``total_spend`` per customer, for reports that need no other feature."""
    return checkpoint(
        transactions.groupBy("customer_id", *group_cols).agg(
            total_eur(to_cents()).alias("total_spend")
        )
    )


def feature_summary(features: DataFrame) -> DataFrame:
    """Summarize flagged features in one row: customer counts per flag, and spend, frequency and recency statistics."""
    totals = {
        "total_customers": count("*"),
        "high_value_customers": count_if("is_high_value"),
        "churning_customers": count_if("is_churning"),
        "churning_customers_based_on_z_score": count_if("is_churning_2"),
        "single_transaction_customers": count_if("has_single_transaction"),
        "total_spend_min": round_half_even(F.min("total_spend"), 2),
        "total_spend_max": round_half_even(F.max("total_spend"), 2),
        "total_spend_mean": round_half_even(
            try_divide(total_eur(to_cents("total_spend")), count("*")), 2
        ),
    }
    frequency = {
        "transaction_count_min": F.min("transaction_count"),
        "transaction_count_max": F.max("transaction_count"),
        "transaction_count_mean": round_half_even(avg("transaction_count"), 2),
    }
    recency = {
        "avg_days_since_last_transaction": round_half_even(
            avg("days_since_last_transaction"), 1
        )
    }
    medians = exact_quantiles(
        features, {"spend": median("total_spend"), "count": median("transaction_count")}
    )
    return with_constants(
        features.agg(*alias_columns(totals | frequency | recency)), medians
    ).select(
        *totals,
        round_half_even(col("spend"), 2).alias("total_spend_median"),
        *frequency,
        col("count").alias("transaction_count_median"),
        *recency,
    )
