"""Queries that run the batch jobs on the tables in a data directory, writing outputs to scratch space."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from patronage.etl.queries import clean_customers
from patronage.etl.views import purchases
from patronage.plans.cleaning_job import read_cleaned_transactions, run_cleaning
from patronage.plans.end_to_end import run_all, run_with_quarantine
from patronage.plans.feature_job import run_features, run_features_from_files
from patronage.session import run_concurrently, with_one_file_per_task
from patronage.settings import DEFAULTS, Settings
from patronage.sources.csv_files import write_export
from patronage.sources.schemas import EXPORT_ORDER
from patronage.sources.scratch import create_scratch_folder, short_lived_scratch
from patronage.sources.tables import read_table

# Stricter settings for a past quarter end: high value is the top 10% by spend, churn is 90 days without a purchase.
QUARTER_END_SETTINGS = Settings(
    reference_date=date(2024, 9, 30), high_value_percentile=0.9, churn_days=90
)


def raw_files_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw tables to CSV, run the full pipeline and return the output feature table."""
    return run_all(
        spark,
        *_export_raw_csv(spark, data_dir),
        create_scratch_folder(spark, "outputs"),
    ).table


def etl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw tables to CSV, run the cleaning job and return the output transactions."""
    return read_cleaned_transactions(spark, _write_cleaned_files(spark, data_dir))


def etl_job_without_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``etl_job`` with currency inference disabled, so a missing currency yields a null EUR amount."""
    return read_cleaned_transactions(
        spark,
        _write_cleaned_files(spark, data_dir, Settings(infer_missing_currency=False)),
    )


def features_from_cleaned_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job using only the cleaning job's output files and return the output feature table."""
    output_dir = _write_cleaned_files(spark, data_dir)
    return run_features_from_files(spark, output_dir, output_dir).table


def features_with_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job with ``QUARTER_END_SETTINGS`` and return the output feature table."""
    customers = clean_customers(spark, data_dir)
    transactions = purchases(spark, data_dir)
    return run_features(
        customers,
        transactions,
        create_scratch_folder(spark, "outputs"),
        QUARTER_END_SETTINGS,
    ).table


def landed_csv_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the shops' raw CSV lines, quarantining malformed records, and return the features."""
    customer_lines = read_table(spark, data_dir, "customer_csv_lines")
    transaction_lines = read_table(spark, data_dir, "transaction_csv_lines")
    return run_with_quarantine(
        customer_lines, transaction_lines, create_scratch_folder(spark, "outputs")
    ).table


def _export_raw_csv(spark: SparkSession, data_dir: str) -> list[str]:
    export_dir = create_scratch_folder(spark, "exports")

    def export_table(table_name: str) -> str:
        df = read_table(with_one_file_per_task(spark), data_dir, table_name)
        write_export(df, f"{export_dir}/{table_name}", EXPORT_ORDER, compression="gzip")
        return f"{export_dir}/{table_name}"

    return run_concurrently(
        spark,
        partial(export_table, "raw_customers"),
        partial(export_table, "raw_transactions"),
    )


def _write_cleaned_files(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> str:
    output_dir = create_scratch_folder(spark, "outputs")
    with short_lived_scratch():
        run_cleaning(spark, *_export_raw_csv(spark, data_dir), output_dir, settings)
    return output_dir
