"""Enrichment of cleaned transactions with customer data: currency inference, orphan removal and EUR conversion.

One join serves both inference and orphan removal. It adds ``customer_country``, which is null if and only if
the transaction is an orphan, meaning it has no matching cleaned customer.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from patronage.etl.cleaning import clean_transactions
from patronage.functions.columns import lookup
from patronage.functions.numbers import convert_currency
from patronage.operators.joins import (
    fits_broadcast,
    join_lookup,
    semi_join,
    packed_lookup,
)
from patronage.settings import DEFAULTS, MISSING, Settings
from patronage.sources.schemas import EXPORT_ORDER

# Columns that enrichment adds besides the EUR amount. They are excluded from the cleaned output.
MATCH_COLUMNS = ("customer_country", "currency_inferred")


def select_customer_countries(customers: DataFrame) -> DataFrame:
    """Select the lookup side of the join: ``customer_id`` and ``customer_country``."""
    return customers.select("customer_id", col("country").alias("customer_country"))


def semi_join_customers(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Filter a customer master too large to broadcast to the customers in a batch, to reduce shuffle volume."""
    customers = customers.select("customer_id", "country")
    if fits_broadcast(customers):
        return customers
    return semi_join(
        customers, transactions.select("customer_id").distinct(), ["customer_id"]
    )


def attach_country(
    transactions: DataFrame, customers: DataFrame, key_source: DataFrame | None = None
) -> DataFrame:
    """Add ``customer_country``. ``key_source``, typically the raw transactions, is passed to ``join_lookup``."""
    countries = select_customer_countries(customers)
    return join_lookup(
        transactions,
        countries,
        "customer_id",
        "left",
        spread_by="transaction_id",
        key_source=key_source,
    )


def make_country_lookup(
    customers: DataFrame,
) -> Callable[[DataFrame], DataFrame] | None:
    """Build an equivalent of ``attach_country`` that does not shuffle the transactions.

    ``customers`` should be materialized. Returns None if there are too many customers.
    """
    return packed_lookup(
        select_customer_countries(customers), "customer_id", "customer_country"
    )


def has_customer() -> Column:
    """Return a predicate that excludes orphan transactions. Use after ``attach_country``."""
    return col("customer_country").isNotNull()


def fill_home_currency(
    transactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fill missing currencies based on ``customer_country``, and flag the filled rows in ``currency_inferred``."""
    currency_by_country = (
        settings.home_currencies if settings.infer_missing_currency else {}
    )
    inferred = when(
        col("currency") == MISSING,
        lookup(col("customer_country"), currency_by_country, "string"),
    )
    return transactions.withColumns(
        {
            "currency": coalesce(inferred, "currency"),
            "currency_inferred": inferred.isNotNull(),
        }
    )


def original_currency() -> Column:
    """Return the currency as it was before ``fill_home_currency``."""
    return when(col("currency_inferred"), MISSING).otherwise(col("currency"))


def infer_currency(
    transactions: DataFrame, customers: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fill missing currencies of cleaned transactions from the customer's country; adds ``MATCH_COLUMNS``."""
    return fill_home_currency(attach_country(transactions, customers), settings)


def remove_orphans(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Keep only the transactions that have a matching row in ``customers``."""
    customer_ids = customers.select("customer_id")
    return join_lookup(
        transactions,
        customer_ids,
        "customer_id",
        "left_semi",
        spread_by="transaction_id",
    )


def add_amount_in_eur(
    transactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add ``amount_in_eur`` at the fixed rates. Rows whose currency has no rate are kept with a null EUR amount."""
    rate = lookup(col("currency"), settings.rates_to_eur, "double")
    return transactions.withColumn(
        "amount_in_eur", convert_currency(col("amount"), rate)
    )


def with_eur_amounts(
    transactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Infer missing currencies, then convert amounts to EUR. Requires the ``customer_country`` column."""
    return add_amount_in_eur(fill_home_currency(transactions, settings), settings)


def clean_and_enrich_transactions(
    raw: DataFrame,
    customers: DataFrame,
    settings: Settings = DEFAULTS,
    order: Sequence[str] = EXPORT_ORDER,
) -> DataFrame:
    """Clean raw transactions, join them to cleaned customers and convert amounts to EUR. Orphans are retained."""
    return with_eur_amounts(
        attach_country(clean_transactions(raw, order), customers, key_source=raw),
        settings,
    )


def final_transactions(
    raw: DataFrame,
    customers: DataFrame,
    settings: Settings = DEFAULTS,
    order: Sequence[str] = EXPORT_ORDER,
) -> DataFrame:
    """Return the cleaned, enriched transactions for analysis, without orphans.

    Orphans are removed after deduplication, so a transaction whose first valid row is an orphan is dropped entirely.
    """
    return clean_and_enrich_transactions(raw, customers, settings, order).filter(
        has_customer()
    )
