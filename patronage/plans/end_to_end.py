"""End-to-end cleaning and feature pipelines that either fail on malformed records or quarantine them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronage.etl.deliveries import CsvSource
from patronage.plans.cleaning_job import clean_tables, run_cleaning
from patronage.plans.feature_job import FeatureJobResult, run_features
from patronage.session import run_concurrently
from patronage.settings import DEFAULTS, Settings
from patronage.sources.scratch import short_lived_scratch
from patronage.sources.tables import replace_table

QUARANTINE_OUTPUT = "quarantine"


@short_lived_scratch()
def run_all(
    spark: SparkSession,
    customers_path: str,
    transactions_path: str,
    output_dir: str,
    settings: Settings = DEFAULTS,
) -> FeatureJobResult:
    """Build both cleaned tables, the feature table and all reports from the two raw CSV exports.

    Raises:
        MalformedInput: If either export has an invalid header, record, number or date. No output is written.
    """
    cleaned = run_cleaning(
        spark, customers_path, transactions_path, output_dir, settings
    )
    return run_features(
        cleaned.customers, cleaned.transactions, output_dir, settings, stored=True
    )


@short_lived_scratch()
def run_with_quarantine(
    customer_lines: DataFrame,
    transaction_lines: DataFrame,
    output_dir: str,
    settings: Settings = DEFAULTS,
) -> FeatureJobResult:
    """Run the ``run_all`` pipeline on tables of raw CSV lines, quarantining malformed records instead of failing.

    Malformed records are moved to the ``quarantine`` Parquet table before cleaning, so deduplication never
    keeps one in place of a later valid record with the same key.
    """
    customers, transactions = run_concurrently(
        customer_lines.sparkSession,
        lambda: CsvSource.parse(customer_lines, "customers"),
        lambda: CsvSource.parse(transaction_lines, "transactions"),
    )
    replace_table(
        customers.quarantined().unionByName(transactions.quarantined()),
        f"{output_dir}/{QUARANTINE_OUTPUT}",
    )
    cleaned = clean_tables(
        customers.sound(), transactions.sound(), output_dir, settings, order=["line_no"]
    )
    return run_features(
        cleaned.customers, cleaned.transactions, output_dir, settings, stored=True
    )
