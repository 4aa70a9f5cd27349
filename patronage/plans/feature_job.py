"""Feature job: builds the customer feature table and its summary from cleaned customers and transactions."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from patronage.features.table import customer_features, feature_summary
from patronage.plans.cleaning_job import (
    read_cleaned_customers,
    read_cleaned_transactions,
)
from patronage.plans.reports import publish_report
from patronage.session import run_concurrently
from patronage.settings import DEFAULTS, Settings
from patronage.sources.csv_files import read_csv, write_csv
from patronage.sources.schemas import CUSTOMER_FEATURES
from patronage.sources.scratch import checkpoint

FEATURES_OUTPUT = "customer_features"


class FeatureJobResult(NamedTuple):
    """The feature table's output path and single-row summary."""

    path: str
    summary: DataFrame

    @property
    def table(self) -> DataFrame:
        """The feature table, read from the output path."""
        return read_csv(self.summary.sparkSession, self.path, CUSTOMER_FEATURES)


def run_features(
    customers: DataFrame,
    transactions: DataFrame,
    output_dir: str,
    settings: Settings = DEFAULTS,
    stored: bool = False,
) -> FeatureJobResult:
    """Build the feature table from cleaned inputs, publish its summary and overwrite its CSV output.

    See ``rfm_features`` for the meaning of ``stored``.
    """
    path = f"{output_dir}/{FEATURES_OUTPUT}"
    features = checkpoint(
        customer_features(customers, transactions, settings, stored=stored)
    )
    _, summary = run_concurrently(
        features.sparkSession,
        lambda: write_csv(features, path),
        lambda: publish_report(
            feature_summary(features), output_dir, "feature_summary"
        ),
    )
    return FeatureJobResult(path, summary)


def run_features_from_files(
    spark: SparkSession,
    cleaned_dir: str,
    output_dir: str,
    settings: Settings = DEFAULTS,
) -> FeatureJobResult:
    """Run the feature job on existing cleaned files in ``cleaned_dir``, without rerunning the cleaning job."""
    customers = read_cleaned_customers(spark, cleaned_dir)
    transactions = read_cleaned_transactions(spark, cleaned_dir)
    return run_features(customers, transactions, output_dir, settings, stored=True)
