"""Skew-resistant partial aggregates of purchases, from which all customer features are derived.

Purchases on the same calendar day are less than 24 hours apart, so the whole-day gaps between them are all 0.
Each day's first timestamp, last timestamp and count therefore fully determine a customer's gaps.
Daily aggregation happens before the shuffle and bounds a customer's row count by the number of days,
even for a hot key that accounts for a third of all purchases.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    lit,
    sqrt,
    try_divide,
    var_pop,
)

from patronage.functions.numbers import to_cents
from patronage.functions.times import elapsed_days
from patronage.operators.joins import is_null_or_hot_key

# The three dimensions by which ``activity_cells`` groups a customer's purchases.
BY_DAY, BY_CATEGORY, BY_CURRENCY = range(3)

CELL_KEY = ("customer_id", "facet", "label", "day")


def with_transaction_day(transactions: DataFrame) -> DataFrame:
    """Drop transactions with a null timestamp and add the transaction date as ``day``."""
    return transactions.filter(col("timestamp").isNotNull()).withColumn(
        "day", col("timestamp").cast("date")
    )


def daily_activity(transactions: DataFrame) -> DataFrame:
    """Compute the transaction count, total cents and first and last timestamps per customer and ``day``."""
    by_customer_day = with_transaction_day(transactions).groupBy("customer_id", "day")
    return by_customer_day.agg(
        count("*").alias("transactions"),
        F.sum(to_cents()).alias("cents"),
        F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"),
    )


def latest_day(df: DataFrame, column: str = "day") -> Column:
    """Return the latest date in a stored or checkpointed table as a scalar subquery, or null if there is none."""
    return df.agg(F.max(column).cast("date")).scalar()


def activity_cells(transactions: DataFrame, preferences: bool = True) -> DataFrame:
    """Aggregate each customer's purchases in one pass by day and, if ``preferences``, by category and by currency.

    Each output row (cell) is a partial aggregate whose dimension is given by ``facet``. Daily cells hold timestamp
    and amount statistics; the others only count purchases per ``label``. Cells from separate transaction batches
    can be combined in any order with ``merge_cells``.
    """
    stack_rows = [f"{BY_DAY}, string(NULL), date(timestamp), timestamp, _cents"]
    if preferences:
        stack_rows += [
            f"{BY_CATEGORY}, category, NULL, NULL, NULL",
            f"{BY_CURRENCY}, currency, NULL, NULL, NULL",
        ]
    stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (facet, label, day, timestamp, cents)"
    grouped = (
        transactions.withColumn("_cents", to_cents())
        .selectExpr("customer_id", stack_expr)
        .groupBy(*CELL_KEY)
    )
    return grouped.agg(
        count("*").alias("transactions"),
        F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"),
        count("cents").alias("priced"),
        F.sum("cents").alias("cents"),
        var_pop("cents").alias("variance"),
        F.min("cents").alias("min_cents"),
        F.max("cents").alias("max_cents"),
    )


def aggregate_by_customer(
    transactions: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    *,
    by_range: bool = False,
) -> DataFrame:
    """Compute ``aggregate(transactions)`` with less shuffling by handling hot keys separately.

    ``aggregate`` must group by customer, and ``transactions`` must be materialized. Most customers have more cells
    than purchases, so their purchases are shuffled instead, and only once. Hot keys are still pre-aggregated before
    the shuffle. ``by_range`` uses range partitioning to keep adjacent customer IDs together.
    """
    purchases = transactions.select(
        "customer_id", "timestamp", "amount_in_eur", "currency", "category"
    )
    is_null_or_hot = is_null_or_hot_key(purchases, "customer_id")
    regular_rows = purchases.filter(~is_null_or_hot)
    repartitioned = (
        regular_rows.repartitionByRange("customer_id")
        if by_range
        else regular_rows.repartition("customer_id")
    )
    return aggregate(repartitioned).union(aggregate(purchases.filter(is_null_or_hot)))


def merge_cells(cells: DataFrame, other_cells: DataFrame) -> DataFrame:
    """Merge ``other_cells`` into ``cells`` on ``CELL_KEY``, keeping only the keys present in ``cells``.

    The result is range-partitioned, which keeps adjacent customer IDs together.
    """
    mean = "try_divide(cents, priced)"
    # Combine the variances using the difference of means; a raw sum of squares would lose cent precision.
    between_group_ss = f"pow(max({mean}) - min({mean}), 2) * min(priced) * try_divide(max(priced), sum(priced))"
    combined = cells.withColumn("wanted", lit(True)).unionByName(
        other_cells.withColumn("wanted", lit(False))
    )
    grouped = combined.repartitionByRange(*CELL_KEY).groupBy(*CELL_KEY)
    merged = grouped.agg(
        expr("sum(transactions) AS transactions"),
        expr("min(first_at) AS first_at"),
        expr("max(last_at) AS last_at"),
        expr("sum(priced) AS priced"),
        expr("sum(cents) AS cents"),
        expr(
            f"try_divide(sum(priced * variance) + {between_group_ss}, sum(priced)) AS variance"
        ),
        expr("min(min_cents) AS min_cents"),
        expr("max(max_cents) AS max_cents"),
        expr("bool_or(wanted) AS wanted"),
    )
    return merged.filter("wanted").drop("wanted")


def days_since_previous_purchase(customer_window: WindowSpec) -> Column:
    """Return whole days from the previous purchase to ``first_at``, or 0 if there is none or it is on the same day."""
    preceding_window = customer_window.orderBy("first_at").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return greatest(
        elapsed_days(F.max("last_at").over(preceding_window), col("first_at")), lit(0)
    )


def gap_statistics(
    purchase_count: Column, gap_sum: Column, gap_sum_squares: Column
) -> dict[str, Column]:
    """Compute the mean and sample standard deviation of whole-day purchase gaps from their sum and sum of squares.

    ``purchase_count`` must count only purchases that have a timestamp.
    """
    gap_count = (purchase_count - 1).cast("double")
    variance = try_divide(
        gap_count * gap_sum_squares - gap_sum.cast("double") * gap_sum,
        gap_count * (gap_count - 1),
    )
    return {
        "mean_interevent_days": try_divide(gap_sum, gap_count),
        "std_interevent_days": sqrt(variance),
    }
