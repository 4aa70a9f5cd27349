"""Churn analytics: rule tuning, backtesting and retention targeting.

Per-customer windows run on one row per active day, so partition size is bounded by the date range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    desc,
    explode,
    inline,
    lag,
    lead,
    lit,
    max_by,
    product,
    row_number,
    struct,
    try_divide,
    when,
)

from patronage.features.activity import (
    daily_activity,
    with_transaction_day,
    days_since_previous_purchase,
    gap_statistics,
    latest_day,
)
from patronage.features.flags import activity_flags, is_high_value
from patronage.features.rfm import basic_rfm
from patronage.functions.columns import alias_columns
from patronage.functions.numbers import to_cents, total_count, total_eur
from patronage.functions.times import calendar_days
from patronage.settings import DEFAULTS, Settings
from patronage.sources.scratch import checkpoint


def churn_rule_backtest(
    transactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply both churn rules as of one churn period ago and return their confusion matrices, precision and recall."""
    activity = checkpoint(daily_activity(transactions).drop("cents"))
    activity = activity.withColumns(
        {
            "cutoff": date_sub(latest_day(activity), settings.churn_days),
            "gap": days_since_previous_purchase(Window.partitionBy("customer_id")),
        }
    )

    def mask_after_cutoff(col_name: str) -> Column:
        return when(col("day") <= col("cutoff"), col(col_name))

    purchase_count = F.sum(mask_after_cutoff("transactions"))
    gap = mask_after_cutoff("gap")
    predictions = (
        activity.groupBy("customer_id")
        .agg(
            calendar_days(F.max(mask_after_cutoff("day")), F.max("cutoff")).alias(
                "days_since_last_transaction"
            ),
            purchase_count.alias("transaction_count"),
            *alias_columns(
                gap_statistics(purchase_count, F.sum(gap), F.sum(gap * gap))
            ),
            (F.max("day") <= F.max("cutoff")).alias("churned"),
        )
        .filter(col("days_since_last_transaction").isNotNull())
        .withColumns(activity_flags(settings))
    )

    def build_confusion_matrix(rule: str) -> Column:
        flagged, churned = col(rule), col("churned")
        return struct(
            lit(rule).alias("rule"),
            count_if(flagged & churned).alias("true_positives"),
            count_if(flagged & ~churned).alias("false_positives"),
            count_if(~flagged & churned).alias("false_negatives"),
            count_if(~flagged & ~churned).alias("true_negatives"),
            count_if(flagged.isNull()).alias("undecided"),
        )

    rule_metrics = predictions.agg(
        array(
            build_confusion_matrix("is_churning"),
            build_confusion_matrix("is_churning_2"),
        ).alias("rules")
    )
    true_positives = col("true_positives")
    return rule_metrics.select(inline("rules")).withColumns(
        {
            "precision": try_divide(
                true_positives, true_positives + col("false_positives")
            ),
            "recall": try_divide(
                true_positives, true_positives + col("false_negatives")
            ),
        }
    )


def sweep_churn_thresholds(
    transactions: DataFrame,
    settings: Settings = DEFAULTS,
    periods: Sequence[int] = range(10, 181, 10),
) -> DataFrame:
    """Compute the customer count and spend that each candidate churn period would flag, per country."""
    customers = basic_rfm(
        transactions, "customer_country", reference_date=settings.reference_date
    )
    flagged = customers.withColumn("is_high_value", is_high_value(customers, settings))
    by_recency = flagged.groupBy(
        col("customer_country").alias("country"), "days_since_last_transaction"
    ).agg(
        count("*").alias("customers"),
        count_if("is_high_value").alias("high_value"),
        F.sum(to_cents("total_spend")).alias("cents"),
    )

    def when_churning(col_name: str) -> Column:
        return when(
            col("days_since_last_transaction") >= col("churn_days"), col(col_name)
        )

    return (
        by_recency.withColumn("churn_days", explode(lit(list(periods))))
        .groupBy("country", "churn_days")
        .agg(
            F.sum("customers").alias("customers"),
            total_count(when_churning("customers")).alias("churning_customers"),
            total_count(when_churning("high_value")).alias("churning_high_value"),
            total_eur(when_churning("cents")).alias("churning_spend_eur"),
        )
    )


def retention_targets(features: DataFrame, max_per_country: int = 100) -> DataFrame:
    """Select each country's top spenders who are high-value, flagged by either churn rule and have an email.

    Spark also applies the rank limit before the shuffle, so no single task receives all of a country's rows.
    """
    at_risk = col("is_churning") | col("is_churning_2")
    spend_rank = row_number().over(
        Window.partitionBy("country").orderBy(desc("total_spend"), "customer_id")
    )
    return (
        features.filter(col("is_high_value") & at_risk & (col("email") != ""))
        .withColumn("position", spend_rank)
        .filter(col("position") <= max_per_country)
        .select(
            "country",
            col("position").cast("bigint"),
            "customer_id",
            "email",
            "total_spend",
            "days_since_last_transaction",
            "preferred_category",
        )
    )


def activity_spells(
    transactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split each customer's activity into sessions separated by gaps of at least the churn period."""
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    is_same_session = (
        datediff("day", lag("day").over(customer_window)) < settings.churn_days
    )
    sessions = checkpoint(
        daily_activity(transactions)
        .withColumns(
            {
                "starts": when(is_same_session, 0).otherwise(1),
                "next_day": lead("day").over(customer_window),
            }
        )
        .withColumn("spell_no", F.sum("starts").over(customer_window))
        .groupBy("customer_id", "spell_no")
        .agg(
            F.min("first_at").alias("started_at"),
            F.max("last_at").alias("ended_at"),
            F.sum("transactions").alias("transactions"),
            total_eur("cents").alias("spend_eur"),
            max_by("next_day", "day").alias("resumed_on"),
        )
    )
    idle_until = coalesce("resumed_on", latest_day(sessions, "ended_at"))
    return (
        sessions.withColumn("idle_days", calendar_days(col("ended_at"), idle_until))
        .withColumn("churned", col("idle_days") >= settings.churn_days)
        .drop("resumed_on")
    )


def repurchase_survival(transactions: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of days to repurchase, per country.

    Each purchase day starts an interval. A customer's last interval is still open and is right-censored.
    """
    country = col("customer_country").alias("country")
    purchase_days = (
        with_transaction_day(transactions)
        .select("customer_id", country, "day")
        .distinct()
    )
    next_day = lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    intervals = checkpoint(
        purchase_days.withColumn("wait", calendar_days(col("day"), next_day))
        .groupBy(
            "country",
            "wait",
            when(col("wait").isNull(), col("day")).alias("waiting_since"),
        )
        .count()
    )
    censored_duration = calendar_days(
        col("waiting_since"), latest_day(intervals, "waiting_since")
    )
    has_repurchase = col("wait").isNotNull()
    duration_counts = (
        intervals.withColumn("days", coalesce("wait", censored_duration))
        .groupBy("country", "days")
        .agg(
            F.sum("count").alias("waits"),
            total_count(when(has_repurchase, col("count"))).alias("repurchases"),
        )
    )
    country_window = Window.partitionBy("country")
    risk_table = duration_counts.select(
        "country",
        "days",
        F.sum("waits").over(country_window.orderBy(desc("days"))).alias("at_risk"),
        "repurchases",
        (col("waits") - col("repurchases")).alias("censored"),
    )
    conditional_survival = 1 - col("repurchases") / col("at_risk")
    return risk_table.withColumn(
        "survival", product(conditional_survival).over(country_window.orderBy("days"))
    )
