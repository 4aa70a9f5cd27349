"""Monthly customer lifecycle analytics: cohort retention, onboarding and growth accounting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    lag,
    lit,
    sequence,
    when,
)

from patronage.features.activity import with_transaction_day
from patronage.functions.numbers import to_cents, total_eur
from patronage.functions.times import calendar_months, month_label, month_start
from patronage.operators.quantiles import exact_quantiles, median
from patronage.sources.scratch import checkpoint


def cohort_retention(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute retention and revenue by signup month and months since signup, which can be negative."""
    cohort_members = customers.dropna(subset="signup_date").select(
        "customer_id", month_start(col("signup_date")).alias("cohort_month")
    )
    # Small enough to broadcast: one row per calendar month.
    cohort_sizes = broadcast(
        cohort_members.groupBy("cohort_month").agg(count("*").alias("cohort_size"))
    )
    activity = (
        with_transaction_day(transactions)
        .groupBy("customer_id", month_start(col("day")).alias("month"))
        .agg(F.sum(to_cents()).alias("cents"))
        .join(cohort_members, "customer_id")
        .groupBy(
            "cohort_month",
            calendar_months(col("cohort_month"), col("month")).alias(
                "months_since_signup"
            ),
        )
        .agg(
            count("*").alias("active_customers"),
            total_eur("cents").alias("revenue_eur"),
        )
    )
    return activity.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "months_since_signup",
        "cohort_size",
        "active_customers",
        (col("active_customers") / col("cohort_size")).alias("retention"),
        "revenue_eur",
    )


def onboarding_funnel(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Report conversion to first and second purchase, and the median days to each, per signup month and country."""
    running_count = F.sum("count").over(
        Window.partitionBy("customer_id").orderBy(asc_nulls_last("day"))
    )
    buyers = (
        transactions.groupBy("customer_id", col("timestamp").cast("date").alias("day"))
        .count()
        .withColumn("so_far", running_count)
        .groupBy("customer_id")
        .agg(
            F.sum("count").alias("purchases"),
            F.min("day").alias("first_day"),
            F.min(when(col("so_far") >= 2, col("day"))).alias("second_day"),
        )
    )
    customer_funnel = checkpoint(
        customers.join(buyers, "customer_id", "left").select(
            month_label(col("signup_date")).alias("signup_month"),
            "country",
            coalesce("purchases", lit(0)).alias("purchases"),
            datediff("first_day", "signup_date").alias("to_first"),
            datediff("second_day", "first_day").alias("to_second"),
        )
    )
    cohort_keys = ["signup_month", "country"]
    counts = customer_funnel.groupBy(cohort_keys).agg(
        count("*").alias("customers"),
        count_if(col("purchases") == 0).alias("no_purchase"),
        count_if(col("purchases") == 1).alias("single_purchase"),
        count_if(col("purchases") > 1).alias("repeat_purchase"),
    )
    medians = {
        "median_days_to_first": median("to_first"),
        "median_days_to_second": median("to_second"),
    }
    return counts.join(
        exact_quantiles(customer_funnel, medians, cohort_keys), cohort_keys, "left"
    )


def monthly_movements(transactions: DataFrame) -> DataFrame:
    """Count new, retained, reactivated and lapsed customers per month, including months with no activity."""
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    inactive_months = col("months_away")
    counts = checkpoint(
        with_transaction_day(transactions)
        .select("customer_id", month_start(col("day")).alias("month"))
        .distinct()
        .withColumn(
            "months_away",
            calendar_months(lag("month").over(customer_window), col("month")) - 1,
        )
        .groupBy("month")
        .agg(
            count("*").alias("active_customers"),
            count_if(inactive_months.isNull()).alias("new_customers"),
            count_if(inactive_months == 0).alias("retained_customers"),
            count_if(inactive_months > 0).alias("reactivated_customers"),
        )
    )
    month_spine = (
        counts.agg(F.min("month").alias("first"), F.max("month").alias("last"))
        .withColumn(
            "step",
            explode(sequence(lit(0), calendar_months(col("first"), col("last")))),
        )
        .select(add_months("first", "step").alias("month"))
    )
    previous_month = counts.select(
        add_months("month", 1).alias("month"), col("active_customers").alias("before")
    )
    months = (
        month_spine.join(counts, "month", "left")
        .join(previous_month, "month", "left")
        .fillna(0)
    )
    return months.select(
        *counts.columns,
        (col("before") - col("retained_customers")).alias("lapsed_customers"),
    )
