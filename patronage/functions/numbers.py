"""Column expressions for rounding, monetary amounts and numeric comparison.

Amounts are summed as whole cents stored in doubles. These sums are exact up to 2**53 cents, so they are
independent of partitioning, and unlike integer sums they cannot overflow on a mistyped amount.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, when

# Relative tolerance for floating-point error in a mean plus a few standard deviations.
ROUNDING_TOLERANCE = 1e-14


def round_half_even(value: Column, scale: int) -> Column:
    """Round the binary double half to even. Spark's ``round`` and ``bround`` use its decimal string and can differ."""
    return rint(value * 10**scale) / 10**scale


def convert_currency(amount: Column, rate: Column) -> Column:
    """Convert an amount at the given exchange rate, rounding to the nearest cent."""
    return round_half_even(amount * rate, 2)


def to_cents(amount_col: str = "amount_in_eur") -> Column:
    """Convert the named amount column to whole cents."""
    return rint(col(amount_col) * 100)


def total_eur(cents: Column | str) -> Column:
    """Sum whole cents and convert to EUR, returning 0 if there are no non-null values."""
    return coalesce(F.sum(cents), lit(0.0)) / 100


def total_count(counts: Column | str) -> Column:
    """Sum counts, returning 0 if there are no non-null values."""
    return coalesce(F.sum(counts), lit(0))


def clamp_to_finite(value: Column) -> Column:
    """Replace positive infinity and NaN with the largest finite double, since models cannot train on them."""
    return when(value > sys.float_info.max, sys.float_info.max).otherwise(value)


def exceeds_with_tolerance(value: Column, threshold: Column) -> Column:
    """Check ``value > threshold`` for a computed threshold; exact ties stay false despite floating-point error."""
    return value > threshold + F.abs(threshold) * ROUNDING_TOLERANCE
