"""Point-in-time features and flags at each month end, with no leakage from later transactions."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lag,
    last_day,
    lead,
    lit,
)

from patronage.features.activity import (
    daily_activity,
    days_since_previous_purchase,
    gap_statistics,
)
from patronage.features.flags import activity_flags, spend_threshold
from patronage.functions.columns import alias_columns
from patronage.functions.times import calendar_days
from patronage.settings import DEFAULTS, Settings
from patronage.sources.scratch import checkpoint
from patronage.sources.tables import replace_partitions


def build_monthly_snapshots(
    transactions: DataFrame,
    settings: Settings = DEFAULTS,
    only: Collection[date] | None = None,
) -> DataFrame:
    """Return one row per month end and customer with a purchase on or before that date.

    Covers every month that has a purchase, optionally restricted to the month ends in ``only``.

    The history is scanned once. Running totals are computed over each customer's active months and
    forward-filled to every month end before that customer's next active month.
    """
    running_totals = checkpoint(_monthly_running_totals(transactions))
    month_ends = running_totals.select("month_end").distinct()
    if only is not None:
        month_ends = month_ends.filter(col("month_end").isin(list(only)))
    # The month-end array and the thresholds below are both small: one entry per calendar month.
    calendar = month_ends.agg(collect_list("month_end")).scalar()
    start = col("month_end")
    end = col("next_month_end")
    snapshot_dates = F.filter(
        "calendar", lambda day: (day >= start) & (end.isNull() | (day < end))
    )
    snapshots = (
        running_totals.withColumn("calendar", calendar)
        .withColumn("snapshot_date", explode(snapshot_dates))
        .withColumn(
            "days_since_last_transaction",
            calendar_days(col("last_day"), col("snapshot_date")),
        )
    )
    thresholds = spend_threshold(snapshots, settings, ["snapshot_date"])
    return snapshots.join(broadcast(thresholds), "snapshot_date").select(
        "snapshot_date",
        "customer_id",
        "total_spend",
        "transaction_count",
        "days_since_last_transaction",
        "mean_interevent_days",
        "std_interevent_days",
        (col("total_spend") >= col("threshold")).alias("is_high_value"),
        *alias_columns(activity_flags(settings)),
    )


def backfill_snapshots(
    transactions: DataFrame,
    path: str,
    settings: Settings = DEFAULTS,
    only: Collection[date] | None = None,
) -> DataFrame:
    """Write snapshots, overwriting only the computed ``snapshot_date`` partitions, and return the table."""
    return replace_partitions(
        build_monthly_snapshots(transactions, settings, only), path, "snapshot_date"
    )


def state_transitions(snapshots: DataFrame) -> DataFrame:
    """Count customer state transitions at each month end. A state combines the high-value and churn flags.

    A customer's first snapshot counts as a transition from ``new``.
    """
    state = expr(
        "concat(if(is_churning, 'churning', 'active'), if(is_high_value, '_high_value', ''))"
    )
    previous_state = lag(state, default="new").over(
        Window.partitionBy("customer_id").orderBy("snapshot_date")
    )
    transitions = snapshots.select(
        "snapshot_date", previous_state.alias("from_state"), state.alias("to_state")
    )
    counts = transitions.groupBy(transitions.columns).agg(count("*").alias("customers"))
    from_state_total = F.sum("customers").over(
        Window.partitionBy("snapshot_date", "from_state")
    )
    return counts.withColumn("share_of_from_state", col("customers") / from_state_total)


def _monthly_running_totals(transactions: DataFrame) -> DataFrame:
    customer_window = Window.partitionBy("customer_id")
    monthly_activity = (
        daily_activity(transactions)
        .withColumn("gap", days_since_previous_purchase(customer_window))
        .groupBy("customer_id", last_day("day").alias("month_end"))
        .agg(
            F.max("day").alias("last_day"),
            F.sum("transactions").alias("transactions"),
            coalesce(F.sum("cents"), lit(0.0)).alias("cents"),
            F.sum("gap").alias("gap_sum"),
            F.sum(col("gap") * col("gap")).alias("gap_squares"),
        )
    )
    window = customer_window.orderBy("month_end")
    running_count = F.sum("transactions").over(window)
    return monthly_activity.select(
        "customer_id",
        "month_end",
        lead("month_end").over(window).alias("next_month_end"),
        "last_day",
        (F.sum("cents").over(window) / 100).alias("total_spend"),
        running_count.alias("transaction_count"),
        *alias_columns(
            gap_statistics(
                running_count,
                F.sum("gap_sum").over(window),
                F.sum("gap_squares").over(window),
            )
        ),
    )
