"""Audit and reconciliation counts that account for every raw row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from patronage.etl.cleaning import (
    ROW_COUNTS_COLUMN,
    customer_checks,
    row_counts_agg,
    passes_all_checks,
    transaction_checks,
)
from patronage.etl.enrichment import has_customer, original_currency
from patronage.functions.columns import alias_columns
from patronage.functions.numbers import total_count
from patronage.operators.joins import with_constants
from patronage.settings import DEFAULTS, MISSING, Settings


def cleaning_audit(
    raw_customers: DataFrame, raw_transactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per input with counts of duplicate ids and of rows removed by cleaning.

    Duplicates are counted before validation, treating null as one id: three null ids count as two duplicates.
    """
    return build_audit_from_counts(
        _count_ids(
            raw_customers, "customer_id", passes_all_checks(customer_checks(settings))
        ),
        _count_ids(
            raw_transactions, "transaction_id", passes_all_checks(transaction_checks())
        ),
    )


def reconciliation(raw_transactions: DataFrame, enriched: DataFrame) -> DataFrame:
    """Return one row reconciling raw row counts through ``clean_and_enrich_transactions`` and orphan removal."""
    raw_counts = raw_transactions.agg(
        count("*").alias("raw_rows"),
        count_if(passes_all_checks(transaction_checks())).alias("valid_rows"),
    )
    return build_reconciliation_from_counts(
        with_constants(enriched.agg(*alias_columns(match_counts())), raw_counts)
    )


def id_counts() -> dict[str, Column]:
    """Return the audit aggregates for the output of ``deduplicate_with_counts``."""
    row_count = col(ROW_COUNTS_COLUMN)["rows"]
    valid_count = col(ROW_COUNTS_COLUMN)["valid"]
    return {
        "raw_rows": total_count(row_count),
        "valid_rows": total_count(valid_count),
        "ids": count("*"),
        "valid_ids": count_if(valid_count > 0),
    }


def match_counts() -> dict[str, Column]:
    """Return the reconciliation aggregates for the output of ``clean_and_enrich_transactions``, ignoring blank rows."""
    is_cleaned = col("amount").isNotNull()
    return {
        "cleaned_rows": count_if(is_cleaned),
        "na_currency_before": count_if(is_cleaned & (original_currency() == MISSING)),
        "currencies_inferred": count_if("currency_inferred"),
        "na_currency_after": count_if(is_cleaned & (col("currency") == MISSING)),
        "final_rows": count_if(has_customer()),
        "unconverted_rows": count_if(has_customer() & col("amount_in_eur").isNull()),
    }


def build_audit_from_counts(
    customer_counts: DataFrame, transaction_counts: DataFrame
) -> DataFrame:
    """Build the ``cleaning_audit`` report from one row of ``id_counts`` per input."""
    counts = customer_counts.withColumn("source", lit("customers")).unionByName(
        transaction_counts.withColumn("source", lit("transactions")),
        allowMissingColumns=True,
    )
    return counts.selectExpr(
        "source",
        "raw_rows AS rows_in",
        "raw_rows - ids AS duplicate_ids",
        "valid_ids AS rows_out",
        "raw_rows - valid_ids AS rows_removed",
        "rint(try_divide(1000 * (raw_rows - valid_ids), raw_rows)) / 10 AS removed_pct",
    )


def build_reconciliation_from_counts(counts: DataFrame) -> DataFrame:
    """Build the ``reconciliation`` report from one row with ``raw_rows``, ``valid_rows`` and the ``match_counts``."""
    return counts.selectExpr(
        "raw_rows",
        "raw_rows - valid_rows AS removed_invalid",
        "valid_rows - cleaned_rows AS removed_duplicates",
        "cleaned_rows",
        "na_currency_before",
        "currencies_inferred",
        "na_currency_after",
        "cleaned_rows - final_rows AS removed_orphans",
        "raw_rows - final_rows AS removed_total",
        "final_rows",
        "unconverted_rows",
    )


def _count_ids(raw: DataFrame, key: str, is_valid: Column) -> DataFrame:
    # Cleaning keeps one row per id that has a valid row, so all counts can be derived by grouping on the id.
    return (
        raw.groupBy(key).agg(row_counts_agg(is_valid)).agg(*alias_columns(id_counts()))
    )
