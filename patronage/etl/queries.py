"""Queries that run the cleaning steps on the tables in a data directory, using the default settings."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from patronage.etl import cleaning, dated_rates, enrichment
from patronage.etl.deliveries import CsvSource
from patronage.etl.views import load_enriched_transactions, purchases
from patronage.session import run_concurrently
from patronage.sources.schemas import CUSTOMERS, RAW_TRANSACTIONS, TRANSACTIONS
from patronage.sources.tables import read_table

log = logging.getLogger(__name__)


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardized customer master, keeping the first valid row per customer."""
    return cleaning.clean_customers(
        read_table(spark, data_dir, "raw_customers")
    ).select(CUSTOMERS.names)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardized purchase history, keeping the first valid row per transaction."""
    raw = read_table(spark, data_dir, "raw_transactions")
    return cleaning.clean_transactions(raw).select(RAW_TRANSACTIONS.names)


def infer_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned transactions with missing currencies inferred from the customer's country and flagged."""
    return load_enriched_transactions(spark, data_dir).select(
        *RAW_TRANSACTIONS.names, "currency_inferred"
    )


def remove_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned transactions that have a matching customer, without currency inference or conversion."""
    matched = enrichment.remove_orphans(
        clean_transactions(spark, data_dir), clean_customers(spark, data_dir)
    )
    return matched.select(RAW_TRANSACTIONS.names)


def transactions_in_eur(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final transactions, with orphans removed and amounts converted to EUR at the fixed rates."""
    return purchases(spark, data_dir).select(TRANSACTIONS.names)


def convert_at_dated_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the final transactions to EUR at the published rate as of each transaction date."""
    transactions = transactions_in_eur(spark, data_dir).drop(
        "category", "amount_in_eur"
    )
    return dated_rates.convert_at_dated_rates(
        transactions, read_table(spark, data_dir, "exchange_rates")
    )


def exchange_rate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where gaps in the published rates leave revenue unconverted or converted at a stale rate."""
    return dated_rates.rate_coverage(convert_at_dated_rates(spark, data_dir))


def load_customer_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the parseable records from the customer CSV files and log how many were skipped."""
    return _get_readable_records(_parse_customer_csv(spark, data_dir))


def load_transaction_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the parseable records from the transaction CSV files and log how many were skipped."""
    return _get_readable_records(_parse_transaction_csv(spark, data_dir))


def csv_file_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each CSV file's error counts and whether it passes strict validation."""
    customers, transactions = _parse_csv_sources(spark, data_dir)
    return customers.file_verdicts().unionByName(transactions.file_verdicts())


def quarantined_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined CSV records with their raw text and reason, to send back to the originating shop."""
    customers, transactions = _parse_csv_sources(spark, data_dir)
    return customers.quarantined().unionByName(transactions.quarantined())


def _parse_csv_sources(spark: SparkSession, data_dir: str) -> list[CsvSource]:
    return run_concurrently(
        spark,
        lambda: _parse_customer_csv(spark, data_dir),
        lambda: _parse_transaction_csv(spark, data_dir),
    )


def _parse_customer_csv(spark: SparkSession, data_dir: str) -> CsvSource:
    return CsvSource.parse(
        read_table(spark, data_dir, "customer_csv_lines"), "customers"
    )


def _parse_transaction_csv(spark: SparkSession, data_dir: str) -> CsvSource:
    return CsvSource.parse(
        read_table(spark, data_dir, "transaction_csv_lines"), "transactions"
    )


def _get_readable_records(csv_source: CsvSource) -> DataFrame:
    unreadable_count = csv_source.count_unreadable()
    level = logging.WARNING if unreadable_count else logging.INFO
    log.log(
        level,
        "Left out %d unreadable record(s) of the delivered %s.",
        unreadable_count,
        csv_source.source,
    )
    return csv_source.readable()
