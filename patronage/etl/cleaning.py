"""Standardization, validation and deduplication of raw rows.

Validation runs before deduplication, so an invalid first occurrence never displaces a valid later one. Columns
not covered by these rules pass through. Cleaning is not idempotent and must only run on raw rows: a second pass
would turn the missing-category marker ``NA`` into the ordinary category ``na``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    lower,
    min_by,
    struct,
    upper,
    when,
)
from pyspark.sql.types import StructType

from patronage.functions.columns import verbatim
from patronage.functions.times import parse_date, parse_timestamp
from patronage.operators.dedup import keep_first
from patronage.operators.joins import is_null_or_hot_key
from patronage.operators.ranges import repartition_by_range
from patronage.settings import DEFAULTS, MISSING, Settings
from patronage.sources.schemas import EXPORT_ORDER, RAW_CUSTOMERS

# The column in which ``deduplicate_with_counts`` stores the input row counts for each key.
ROW_COUNTS_COLUMN = "_delivered"


def customer_checks(settings: Settings = DEFAULTS) -> dict[str, Column]:
    """Return the customer validation checks, keyed by rejection reason."""
    return {
        "null_customer_id": col("customer_id").isNotNull(),
        "invalid_country": upper("country").isin(list(settings.valid_countries)),
    }


def transaction_checks() -> dict[str, Column]:
    """Return the transaction validation checks, keyed by rejection reason. Refunds are invalid."""
    return {
        "null_transaction_id": col("transaction_id").isNotNull(),
        "null_customer_id": col("customer_id").isNotNull(),
        "invalid_amount": col("amount") > 0,
    }


def passes_all_checks(checks: dict[str, Column]) -> Column:
    """Combine the checks into a plain conjunction that Spark can push down to the scan."""
    return reduce(and_, checks.values())


def first_failure_reason(checks: dict[str, Column]) -> Column:
    """Return the rejection reason of the first failed check, or null for a valid row."""
    return coalesce(
        *(when(~check.eqNullSafe(True), reason) for reason, check in checks.items())
    )


def unparseable_time(schema: StructType) -> Column:
    """Return the raw signup date or timestamp (depending on ``schema``) if it fails to parse, otherwise null."""
    name, parse = (
        ("signup_date", parse_date)
        if schema == RAW_CUSTOMERS
        else ("timestamp", parse_timestamp)
    )
    return when(parse(col(name)).isNull(), col(name))


def standardize_customers(raw: DataFrame) -> DataFrame:
    """Upper-case the country, lower-case the email and parse the signup date. Whitespace is not trimmed."""
    return raw.withColumns(
        {
            "country": upper("country"),
            "signup_date": parse_date(col("signup_date")),
            "email": lower("email"),
        }
    )


def standardize_transactions(raw: DataFrame) -> DataFrame:
    """Upper-case the currency, lower-case the category, mark either if missing and parse the timestamp."""

    def normalize_label(name: str, convert_case: Callable[[str], Column]) -> Column:
        return when(col(name) != "", convert_case(name)).otherwise(MISSING)

    return raw.withColumns(
        {
            "currency": normalize_label("currency", upper),
            "timestamp": parse_timestamp(col("timestamp")),
            "category": normalize_label("category", lower),
        }
    )


def get_valid_customers(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return all valid customer rows, standardized but not deduplicated."""
    return standardize_customers(
        raw.filter(passes_all_checks(customer_checks(settings)))
    )


def get_valid_transactions(raw: DataFrame) -> DataFrame:
    """Return all valid transaction rows, standardized but not deduplicated."""
    return standardize_transactions(raw.filter(passes_all_checks(transaction_checks())))


def clean_customers(
    raw: DataFrame, settings: Settings = DEFAULTS, order: Sequence[str] = EXPORT_ORDER
) -> DataFrame:
    """Standardize and deduplicate customers, keeping the first valid row by the ``order`` columns."""
    return keep_first(get_valid_customers(raw, settings), ["customer_id"], order)


def clean_transactions(
    raw: DataFrame, order: Sequence[str] = EXPORT_ORDER
) -> DataFrame:
    """Standardize and deduplicate transactions, keeping the first valid row by the ``order`` columns."""
    return keep_first(get_valid_transactions(raw), ["transaction_id"], order)


def deduplicate_with_counts(
    raw: DataFrame, key: str, checks: dict[str, Column], order: Sequence[str]
) -> DataFrame:
    """Return the first valid row per ``key`` (null included), or a placeholder row if the key has no valid row.

    Adds the counts from ``row_counts_agg`` and drops the ``order`` columns. Rows are range-partitioned by key, so
    one shuffle serves cleaning, auditing and sorted output. Hot keys are pre-aggregated to one row before that
    shuffle. ``raw`` should be materialized.
    """
    is_valid = passes_all_checks(checks)
    value_columns = [
        verbatim(name) for name in raw.columns if name not in (key, *order)
    ]
    first_valid = min_by(
        struct(*value_columns, *order), when(is_valid, struct(*order))
    ).alias("first")

    def aggregate_by_key(df: DataFrame, counts: Column) -> DataFrame:
        return (
            df.groupBy(key)
            .agg(first_valid, counts)
            .select(key, "first.*", ROW_COUNTS_COLUMN)
        )

    is_null_or_hot = is_null_or_hot_key(raw, key)
    preaggregated = aggregate_by_key(
        raw.filter(is_null_or_hot), row_counts_agg(is_valid)
    )
    regular_rows = raw.filter(~is_null_or_hot).select(
        key, *value_columns, *order, lit(None).alias(ROW_COUNTS_COLUMN)
    )
    default_counts = {"rows": lit(1), "valid": when(is_valid, 1).otherwise(0)}
    total_counts = (
        F.sum(coalesce(col(ROW_COUNTS_COLUMN)[name], count)).alias(name)
        for name, count in default_counts.items()
    )
    return aggregate_by_key(
        repartition_by_range(regular_rows.union(preaggregated), [key], raw),
        struct(*total_counts).alias(ROW_COUNTS_COLUMN),
    ).drop(*order)


def row_counts_agg(is_valid: Column) -> Column:
    """Build the ``ROW_COUNTS_COLUMN`` aggregate: a struct of a group's total (``rows``) and ``valid`` row counts."""
    return struct(F.count("*").alias("rows"), count_if(is_valid).alias("valid")).alias(
        ROW_COUNTS_COLUMN
    )


def has_valid_row() -> Column:
    """Return a predicate that excludes the count-only placeholder rows from ``deduplicate_with_counts``."""
    return col(ROW_COUNTS_COLUMN)["valid"] > 0
