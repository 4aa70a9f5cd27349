"""Recency, frequency, spend, purchase-interval and preference features."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct

from patronage.features.activity import (
    BY_CATEGORY,
    BY_CURRENCY,
    BY_DAY,
    activity_cells,
    with_transaction_day,
    gap_statistics,
    latest_day,
    aggregate_by_customer,
)
from patronage.functions.columns import alias_columns
from patronage.functions.numbers import to_cents, total_eur
from patronage.functions.times import SECONDS_PER_DAY, calendar_days, elapsed_days
from patronage.operators.running import with_previous
from patronage.sources.schemas import RFM_MEASURES
from patronage.sources.scratch import checkpoint

# Merging variances in a different order changes a standard deviation by less than this fraction of the largest amount.
_POOLING_TOLERANCE = 1e-11


def rfm_features(
    transactions: DataFrame, reference_date: date | None = None, *, stored: bool = False
) -> DataFrame:
    """Compute one feature row per customer with a transaction; see ``customer_statistics`` and ``recency``.

    Set ``stored`` if the transactions are cheap to rescan, which lets ``aggregate_by_customer`` shuffle far less.
    """

    def compute_statistics(purchases: DataFrame) -> DataFrame:
        return customer_statistics(activity_cells(purchases))

    statistics = (
        aggregate_by_customer(transactions, compute_statistics)
        if stored
        else compute_statistics(transactions)
    )
    return with_recency(checkpoint(statistics), reference_date)


def compute_flag_inputs(
    transactions: DataFrame, reference_date: date | None = None
) -> DataFrame:
    """Compute only the features that the flags need, skipping the category and currency counts."""
    statistics = customer_statistics(activity_cells(transactions, preferences=False))
    measures = (
        "total_spend",
        "transaction_count",
        "mean_interevent_days",
        "std_interevent_days",
    )
    customers = checkpoint(
        statistics.select("customer_id", *measures, "last_transaction_date")
    )
    return customers.withColumn(
        "days_since_last_transaction", recency(customers, reference_date)
    )


def basic_rfm(
    transactions: DataFrame, *attributes: str, reference_date: date | None = None
) -> DataFrame:
    """Compute total spend, transaction count and recency per customer and ``attributes`` in one cheap aggregation."""
    customers = checkpoint(
        transactions.groupBy("customer_id", *attributes).agg(
            total_eur(to_cents()).alias("total_spend"),
            count("*").alias("transaction_count"),
            F.max("timestamp").alias("last_transaction_date"),
        )
    )
    return customers.withColumn(
        "days_since_last_transaction", recency(customers, reference_date)
    )


def customer_statistics(cells: DataFrame) -> DataFrame:
    """Compute the features that depend only on a customer's own purchases, from the output of ``activity_cells``.

    Monetary statistics skip amounts that could not be converted, while the count includes them. Statistics with no
    input values are null, except total spend, which is 0. Preference ties are broken by the lowest value.
    """
    return statistics_from_totals(customer_totals(cells))


def customer_totals(cells: DataFrame) -> DataFrame:
    """Aggregate cells into one row per customer with the unrounded totals used by ``customer_statistics``.

    This takes one shuffle. Partial aggregation keeps only the most frequent labels before the shuffle, and each
    customer's collected list is bounded by the number of calendar days.
    """
    day_struct = "struct(first_at, last_at, priced, cents)"
    totals = cells.groupBy("customer_id").agg(
        expr(f"sum(transactions) FILTER (WHERE facet = {BY_DAY}) AS transactions"),
        expr("sum(transactions) FILTER (WHERE first_at IS NOT NULL) AS dated"),
        expr("sum(priced) AS priced"),
        expr("sum(cents) AS cents"),
        expr("sum(priced * variance) AS within_days"),
        expr("min(min_cents) AS min_cents"),
        expr("max(max_cents) AS max_cents"),
        expr("min(first_at) AS first_at"),
        expr("max(last_at) AS last_at"),
        expr(
            f"sort_array(collect_list({day_struct}) FILTER (WHERE facet = {BY_DAY})) AS days"
        ),
        expr(
            f"min(struct(-transactions, label)) FILTER (WHERE facet = {BY_CATEGORY}) AS category"
        ),
        expr(
            f"min(struct(-transactions, label)) FILTER (WHERE facet = {BY_CURRENCY}) AS currency"
        ),
    )
    gap = (
        f"nvl(bigint(day.first_at - get(days, i - 1).last_at) DIV {SECONDS_PER_DAY}, 0)"
    )
    # Combine the variances around the mean; a raw sum of squares would lose cent precision for large amounts.
    between_group_ss = "nvl(day.priced * pow(try_divide(day.cents, day.priced) - try_divide(cents, priced), 2), 0)"
    totals = totals.selectExpr(
        "*", f"transform(days, (day, i) -> {gap}) AS gaps"
    ).selectExpr(
        "*",
        "aggregate(gaps, 0L, (total, gap) -> total + gap) AS gap_sum",
        "aggregate(gaps, 0L, (total, gap) -> total + gap * gap) AS gap_squares",
        f"aggregate(days, within_days, (total, day) -> total + {between_group_ss}) AS scatter",
    )
    return totals.drop("within_days", "days", "gaps")


def merge_totals(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Merge earlier ``customer_totals`` into later ones, whose label counts must already include earlier purchases.

    ``exact`` is false if purchases arrived out of order, or if the standard deviation is so close to a half-cent
    boundary that merge order could change its rounding. Such rows must be recomputed from all the customer's cells.
    """
    joined = later.join(
        earlier.select("customer_id", struct("*").alias("old")), "customer_id", "left"
    )
    gap = f"nvl(bigint(first_at - old.last_at) DIV {SECONDS_PER_DAY}, 0)"
    mean_delta = "try_divide(cents, priced) - try_divide(old.cents, old.priced)"
    between_group_ss = f"nvl(pow({mean_delta}, 2) * priced * try_divide(old.priced, priced + old.priced), 0)"

    def build_sum_expr(name: str) -> str:
        return f"coalesce({name} + old.{name}, {name}, old.{name})"

    totals = joined.selectExpr(
        "customer_id",
        *(
            f"{build_sum_expr(name)} AS {name}"
            for name in ("transactions", "dated", "priced", "cents")
        ),
        *(
            f"least({name}, old.{name}) AS {name}"
            for name in ("min_cents", "first_at", "category", "currency")
        ),
        *(
            f"greatest({name}, old.{name}) AS {name}"
            for name in ("max_cents", "last_at")
        ),
        f"{build_sum_expr('gap_sum')} + {gap} AS gap_sum",
        f"{build_sum_expr('gap_squares')} + {gap} * {gap} AS gap_squares",
        f"{build_sum_expr('scatter')} + {between_group_ss} AS scatter",
        "nvl(first_at >= old.last_at, true) AS in_order",
    )
    tolerance = f"{_POOLING_TOLERANCE} * greatest(abs(min_cents), abs(max_cents))"
    is_rounding_stable = (
        f"nvl(abs(sqrt(try_divide(scatter, priced - 1)) % 1 - 0.5) > {tolerance}, true)"
    )
    return totals.selectExpr(
        *later.columns, f"in_order AND {is_rounding_stable} AS exact"
    )


def statistics_from_totals(totals: DataFrame) -> DataFrame:
    """Derive the ``customer_statistics`` columns from the output of ``customer_totals``."""
    return totals.select(
        "customer_id",
        expr("coalesce(cents, 0) / 100 AS total_spend"),
        expr("rint(try_divide(cents, priced)) / 100 AS avg_transaction_amount"),
        expr(
            "rint(sqrt(try_divide(scatter, priced - 1))) / 100 AS std_transaction_amount"
        ),
        expr("min_cents / 100 AS min_transaction_amount"),
        expr("max_cents / 100 AS max_transaction_amount"),
        expr("transactions AS transaction_count"),
        expr("first_at AS first_transaction_date"),
        expr("last_at AS last_transaction_date"),
        calendar_days(col("first_at"), col("last_at")).alias("customer_tenure_days"),
        *alias_columns(
            gap_statistics(col("dated"), col("gap_sum"), col("gap_squares"))
        ),
        expr("category.label AS preferred_category"),
        expr("currency.label AS preferred_currency"),
    )


def recency(statistics: DataFrame, reference_date: date | None = None) -> Column:
    """Return the calendar days from ``last_transaction_date`` to ``reference_date``.

    ``reference_date`` defaults to the latest purchase date across all customers. An explicit date does not filter
    rows, so a customer who purchased after it has a negative recency.
    """
    as_of_date = (
        lit(reference_date)
        if reference_date
        else latest_day(statistics, "last_transaction_date")
    )
    return calendar_days(col("last_transaction_date"), as_of_date)


def with_recency(
    statistics: DataFrame, reference_date: date | None = None
) -> DataFrame:
    """Add recency, the only feature that also depends on other customers, to materialized ``customer_statistics``."""
    features = statistics.withColumn(
        "days_since_last_transaction", recency(statistics, reference_date)
    )
    return features.select("customer_id", *RFM_MEASURES.names)


def interevent_gaps(transactions: DataFrame) -> DataFrame:
    """Compute the whole 24-hour periods between each transaction and the customer's previous one.

    Transactions without a timestamp or a previous transaction are excluded.
    """
    events = with_transaction_day(transactions).select(
        "transaction_id", "customer_id", "timestamp"
    )
    repeat_purchases = with_previous(
        events, ["customer_id"], ["timestamp", "transaction_id"]
    ).dropna(subset="previous")
    return repeat_purchases.select(
        *events.columns,
        col("previous.transaction_id").alias("previous_transaction_id"),
        elapsed_days(col("previous.timestamp"), col("timestamp")).alias(
            "interevent_days"
        ),
    )
