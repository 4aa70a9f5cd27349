"""Revenue analytics by time, customer and reporting dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    lit,
    try_divide,
    when,
)

from patronage.features.activity import with_transaction_day
from patronage.functions.numbers import to_cents, total_eur
from patronage.functions.times import hours_interval, month_label
from patronage.operators.joins import with_constants
from patronage.operators.quantiles import exact_quantiles, nearest_rank
from patronage.operators.running import with_running_sums
from patronage.settings import DEFAULTS, Settings
from patronage.sources.scratch import checkpoint

# Dimension value that marks subtotal rows in the revenue cube.
TOTAL_LABEL = "ALL"

# Amounts of ten billion EUR or more are summed separately, so a data entry error cannot cost other sums precision.
_LARGE_AMOUNT_CENTS = 1e12


def rolling_spend(transactions: DataFrame, days: int = 30) -> DataFrame:
    """Compute the customer's purchase count and spend over the trailing ``days`` and to date, per dated transaction.

    A sliding window would re-aggregate its frame for each row. Instead, each purchase is added to a running total
    at its timestamp and subtracted ``days`` later, which is linear in the customer's transaction count.
    """
    sign = col("sign")
    is_purchase = sign > 0
    events = with_transaction_day(transactions).select(
        "transaction_id",
        "customer_id",
        "timestamp",
        to_cents().alias("cents"),
        explode(lit([1, -1])).alias("sign"),
    )
    events = events.withColumn(
        "timestamp",
        col("timestamp")
        + when(is_purchase, hours_interval(0)).otherwise(hours_interval(24 * days)),
    )
    # Sum very large amounts separately to avoid permanent floating-point precision loss in the running total.
    is_large_amount = col("cents") >= _LARGE_AMOUNT_CENTS
    sum_exprs = {
        "recent_count": sign,
        "recent_cents": when(~is_large_amount, sign * col("cents")),
        "vast_count": when(is_large_amount, sign),
        "vast_cents": when(is_large_amount, sign * col("cents")),
        "all_count": when(is_purchase, 1),
        "all_cents": when(is_purchase, col("cents")),
    }
    sums = col("to_date")
    recent_cents = sums["recent_cents"] + when(
        sums["vast_count"] > 0, sums["vast_cents"]
    ).otherwise(0)
    return (
        with_running_sums(events, ["customer_id"], ["timestamp"], sum_exprs)
        .filter(is_purchase)
        .select(
            "transaction_id",
            "customer_id",
            "timestamp",
            sums["recent_count"].alias(f"transactions_{days}d"),
            (recent_cents / 100).alias(f"spend_{days}d"),
            sums["all_count"].alias("transactions_to_date"),
            (sums["all_cents"] / 100).alias("spend_to_date"),
        )
    )


def spend_concentration(spend: DataFrame) -> DataFrame:
    """Rank customers by ``total_spend``, with the cumulative share of customers and spend at each rank."""
    customers = spend.select(
        "customer_id", "total_spend", (-col("total_spend")).alias("descending")
    )
    sum_exprs = {"customers": lit(1), "cents": to_cents("total_spend")}
    ranked = with_running_sums(
        customers, [], ["descending"], sum_exprs, ["earlier", "to_date", "overall"]
    )
    return ranked.select(
        "customer_id",
        "total_spend",
        (col("earlier.customers") + 1).alias("spend_rank"),
        (col("to_date.customers") / col("overall.customers")).alias(
            "top_customer_share"
        ),
        try_divide("to_date.cents", "overall.cents").alias("top_spend_share"),
    )


def revenue_cube(transactions: DataFrame) -> DataFrame:
    """Aggregate transactions, exact distinct buyers and revenue by month, country and category, with all subtotals.

    Each customer has one country, so buyer counts are additive across countries. Only month and category are cubed
    per customer, which halves the rows to shuffle; country totals are rolled up from that small aggregate.
    """
    sales = transactions.select(
        month_label(col("timestamp")).alias("month"),
        col("customer_country").alias("country"),
        "category",
        "customer_id",
        to_cents().alias("cents"),
    )
    by_country = (
        _with_subtotals(sales, "month", "category")
        .groupBy("month", "country", "category")
        .agg(
            count("*").alias("transactions"),
            count_distinct("customer_id").alias("customers"),
            F.sum("cents").alias("cents"),
            count("cents").alias("converted"),
        )
    )
    return (
        _with_subtotals(by_country, "country")
        .groupBy("month", "country", "category")
        .agg(
            F.sum("transactions").alias("transactions"),
            F.sum("customers").alias("customers"),
            total_eur("cents").alias("revenue_eur"),
            (F.sum("transactions") - F.sum("converted")).alias("unconverted"),
        )
    )


def dated_rate_impact(converted: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compare customer spend and high-value flags at fixed and historical rates, after ``convert_at_dated_rates``."""
    spend = checkpoint(
        converted.groupBy("customer_id").agg(
            total_eur(to_cents()).alias("fixed_spend"),
            total_eur(to_cents("dated_amount_in_eur")).alias("dated_spend"),
        )
    )
    quantile_specs = {
        basis: nearest_rank(f"{basis}_spend", settings.high_value_percentile)
        for basis in ("fixed", "dated")
    }
    return with_constants(spend, exact_quantiles(spend, quantile_specs)).select(
        *spend.columns,
        ((to_cents("dated_spend") - to_cents("fixed_spend")) / 100).alias("difference"),
        *(
            (col(f"{basis}_spend") >= col(basis)).alias(f"high_value_{basis}")
            for basis in quantile_specs
        ),
    )


def _with_subtotals(df: DataFrame, *dimensions: str) -> DataFrame:
    for dimension in dimensions:
        df = df.withColumn(dimension, explode(array(dimension, lit(TOTAL_LABEL))))
    return df
