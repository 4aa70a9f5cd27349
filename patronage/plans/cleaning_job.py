"""Cleaning job: reads raw exports and writes cleaned customers, cleaned transactions and data quality reports."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from patronage.etl import cleaning
from patronage.etl.enrichment import (
    MATCH_COLUMNS,
    attach_country,
    make_country_lookup,
    has_customer,
    with_eur_amounts,
)
from patronage.etl.exports import load_customers, load_transactions
from patronage.plans.reports import publish_reports
from patronage.quality import audit, profiles
from patronage.session import run_concurrently
from patronage.settings import DEFAULTS, Settings
from patronage.sources.csv_files import declared_first, read_csv, write_sorted
from patronage.sources.csv_records import MalformedInput
from patronage.sources.schemas import CUSTOMERS, EXPORT_ORDER, TRANSACTIONS
from patronage.sources.scratch import stage_with_totals

CUSTOMERS_OUTPUT = "customers_cleaned"
TRANSACTIONS_OUTPUT = "transactions_cleaned"

# Differs from the usual ``row_no`` so that an input column with that name passes through unchanged.
_FILE_ORDER = "_row_no"


class CleaningResult(NamedTuple):
    """The cleaned DataFrames, ready for downstream use, and the run's reports keyed by name."""

    customers: DataFrame
    transactions: DataFrame
    reports: dict[str, DataFrame]


def run_cleaning(
    spark: SparkSession,
    customers_path: str,
    transactions_path: str,
    output_dir: str,
    settings: Settings = DEFAULTS,
) -> CleaningResult:
    """Clean the customer and transaction CSV exports and write to ``output_dir``. See ``clean_tables``.

    Raises:
        MalformedInput: If either export has an invalid header, record, number or date. No output is written.
    """
    raw_customers, raw_transactions = run_concurrently(
        spark,
        lambda: load_customers(spark, customers_path, _FILE_ORDER),
        lambda: load_transactions(spark, transactions_path, _FILE_ORDER),
    )
    return clean_tables(
        raw_customers, raw_transactions, output_dir, settings, [_FILE_ORDER]
    )


def clean_tables(
    raw_customers: DataFrame,
    raw_transactions: DataFrame,
    output_dir: str,
    settings: Settings = DEFAULTS,
    order: Sequence[str] = EXPORT_ORDER,
) -> CleaningResult:
    """Clean raw tables, infer currencies, drop orphan transactions, convert to EUR, and write outputs and reports.

    Both outputs are CSV with a header, sorted by key, and overwrite any previous or partial output.
    Input columns that are not in the schema pass through.
    """
    _check_reserved_columns("customers", raw_customers, [cleaning.ROW_COUNTS_COLUMN])
    _check_reserved_columns(
        "transactions", raw_transactions, [cleaning.ROW_COUNTS_COLUMN, *MATCH_COLUMNS]
    )

    customers, customer_counts = _stage_customers(raw_customers, settings, order)
    enriched, transaction_counts = _stage_matched(
        raw_transactions, customers, settings, order
    )
    transactions = declared_first(
        enriched.filter(has_customer()).drop(*MATCH_COLUMNS), TRANSACTIONS
    )

    def publish_audit_reports() -> dict[str, DataFrame]:
        return publish(
            cleaning_audit=lambda: audit.build_audit_from_counts(
                customer_counts, transaction_counts
            ),
            reconciliation=lambda: audit.build_reconciliation_from_counts(
                transaction_counts
            ),
        )

    def publish_customer_reports() -> dict[str, DataFrame]:
        return publish(
            customer_profile=lambda: profiles.customer_profile(customers),
            country_distribution=lambda: profiles.country_distribution(customers),
        )

    def publish_transaction_reports() -> dict[str, DataFrame]:
        counts = profiles.TransactionCounts.of(
            enriched
            if settings.infer_missing_currency
            else enriched.drop("currency_inferred")
        )
        return publish(
            # Currency and category are free text with unbounded cardinality, so the distribution reports list them.
            transaction_profile=lambda: profiles.transaction_statistics(counts),
            currency_distribution=lambda: profiles.currency_distribution(counts.labels),
            category_distribution=lambda: profiles.category_distribution(counts.labels),
        )

    publish = partial(publish_reports, customers.sparkSession, output_dir)
    _, _, *report_groups = run_concurrently(
        customers.sparkSession,
        lambda: write_sorted(
            transactions, f"{output_dir}/{TRANSACTIONS_OUTPUT}", ["transaction_id"]
        ),
        lambda: write_sorted(
            customers, f"{output_dir}/{CUSTOMERS_OUTPUT}", ["customer_id"]
        ),
        publish_audit_reports,
        publish_customer_reports,
        publish_transaction_reports,
    )
    return CleaningResult(
        customers,
        transactions,
        {name: report for group in report_groups for name, report in group.items()},
    )


def read_cleaned_customers(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the cleaned customers from ``output_dir`` using the customer schema."""
    return read_csv(spark, f"{output_dir}/{CUSTOMERS_OUTPUT}", CUSTOMERS)


def read_cleaned_transactions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the cleaned transactions from ``output_dir`` using the transaction schema."""
    return read_csv(spark, f"{output_dir}/{TRANSACTIONS_OUTPUT}", TRANSACTIONS)


def _check_reserved_columns(
    source_name: str, raw_df: DataFrame, reserved_cols: Sequence[str]
) -> None:
    if conflicts := sorted(
        set(reserved_cols) & {name.lower() for name in raw_df.columns}
    ):
        raise MalformedInput(
            f"The {source_name} use the reserved column name(s) {', '.join(conflicts)}."
        )


def _stage_customers(
    raw_df: DataFrame, settings: Settings, order: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    deduplicated = cleaning.deduplicate_with_counts(
        raw_df, "customer_id", cleaning.customer_checks(settings), order
    )
    return _stage_valid(
        declared_first(cleaning.standardize_customers(deduplicated), CUSTOMERS)
    )


def _stage_matched(
    raw_df: DataFrame, customers: DataFrame, settings: Settings, order: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    standardized = cleaning.standardize_transactions(raw_df)
    join_country = make_country_lookup(customers)
    deduplicated = cleaning.deduplicate_with_counts(
        standardized, "transaction_id", cleaning.transaction_checks(), order
    )
    enriched = (
        join_country(deduplicated)
        if join_country
        else attach_country(deduplicated, customers, key_source=raw_df)
    )
    return _stage_valid(with_eur_amounts(enriched, settings), **audit.match_counts())


def _stage_valid(
    deduplicated: DataFrame, **counts: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the staged valid rows and one row of counts. Counts come from write tasks only, so retries are safe."""
    staged, totals = stage_with_totals(
        deduplicated, compact=True, **audit.id_counts(), **counts
    )
    return (
        staged.filter(cleaning.has_valid_row()).drop(cleaning.ROW_COUNTS_COLUMN),
        totals,
    )
