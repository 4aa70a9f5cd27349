"""Split raw rows into accepted and rejected records, with a reason for every rejection."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from patronage.etl import cleaning, enrichment
from patronage.operators.joins import join_lookup
from patronage.session import run_concurrently
from patronage.settings import DEFAULTS, Settings
from patronage.sources.schemas import CUSTOMERS, TRANSACTIONS
from patronage.sources.scratch import stage
from patronage.sources.tables import replace_table


class ValidationResult(NamedTuple):
    """Accepted rows (cleaned) and rejected rows (with raw values). Every raw row is in exactly one of the two."""

    accepted: DataFrame
    rejected: DataFrame

    def write(self, output_dir: str) -> ValidationResult:
        """Overwrite the Parquet tables ``accepted`` and ``rejected`` in ``output_dir``, and return them."""
        tables = run_concurrently(
            self.accepted.sparkSession,
            lambda: replace_table(self.accepted, f"{output_dir}/accepted"),
            lambda: replace_table(self.rejected, f"{output_dir}/rejected"),
        )
        return ValidationResult(*tables)


def split_customers(raw: DataFrame, settings: Settings = DEFAULTS) -> ValidationResult:
    """Validate and split a customer export. Rejected rows reference their customer's kept row in ``kept_row_no``."""
    checks = cleaning.customer_checks(settings)
    first_valid = _first_valid_rows(raw, "customer_id", checks).drop("copies")
    validated = join_lookup(raw, first_valid, "customer_id", "left", spread_by="row_no")
    validated = stage(validated.withColumn("reason", _rejection_reason(checks)))
    return ValidationResult(
        cleaning.standardize_customers(validated.filter(col("reason").isNull())).select(
            CUSTOMERS.names
        ),
        validated.filter(col("reason").isNotNull()).select(
            *raw.columns, "reason", "kept_row_no"
        ),
    )


def split_transactions(
    raw: DataFrame, customers: DataFrame, settings: Settings = DEFAULTS
) -> ValidationResult:
    """Validate and split a transaction export, rejecting invalid rows, duplicates and orphans."""
    checks = cleaning.transaction_checks()
    # Only duplicated ids need a ``kept_row_no``. They are rare, so the lookup table stays small.
    first_valid = (
        _first_valid_rows(raw, "transaction_id", checks)
        .filter(col("copies") > 1)
        .drop("copies")
    )
    countries = enrichment.select_customer_countries(customers)
    validated = join_lookup(
        raw, stage(first_valid), "transaction_id", "left", spread_by="row_no"
    )
    validated = join_lookup(
        validated, countries, "customer_id", "left", spread_by="row_no", key_source=raw
    )
    reason = coalesce(
        _rejection_reason(checks), when(~enrichment.has_customer(), "orphan")
    )
    validated = stage(validated.withColumn("reason", reason))
    accepted = cleaning.standardize_transactions(
        validated.filter(col("reason").isNull())
    )
    return ValidationResult(
        enrichment.with_eur_amounts(accepted, settings).select(TRANSACTIONS.names),
        validated.filter(col("reason").isNotNull()).select(*raw.columns, "reason"),
    )


def _first_valid_rows(raw: DataFrame, key: str, checks: dict[str, Column]) -> DataFrame:
    valid = raw.filter(cleaning.passes_all_checks(checks))
    return valid.groupBy(key).agg(
        F.min("row_no").alias("kept_row_no"), count("*").alias("copies")
    )


def _rejection_reason(checks: dict[str, Column]) -> Column:
    duplicate_reason = when(col("row_no") > col("kept_row_no"), "duplicate_id")
    return coalesce(cleaning.first_failure_reason(checks), duplicate_reason)
