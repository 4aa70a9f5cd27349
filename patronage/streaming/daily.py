"""Daily metrics from the transaction stream: revenue by purchase date and feed quality by arrival date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from patronage.etl.cleaning import standardize_transactions
from patronage.features.activity import with_transaction_day
from patronage.functions.columns import alias_columns
from patronage.functions.numbers import to_cents, total_count
from patronage.functions.times import hours_interval
from patronage.incremental.aggregates import accumulate
from patronage.incremental.ledger import filter_new_rows
from patronage.settings import DEFAULTS, MISSING, Settings
from patronage.sources.store import Store
from patronage.streaming.transactions import update_transactions

# A purchase counts as late if it is received more than this long after its event time.
LATE_AFTER_HOURS = 24


def update_revenue(
    store: Store,
    messages: DataFrame,
    customers: DataFrame,
    settings: Settings = DEFAULTS,
) -> None:
    """Upsert ``daily_revenue`` for each date and country affected by a batch, however old the date is."""
    sign = col("sign")
    deltas = (
        with_transaction_day(
            update_transactions(store, messages, customers, settings).signed()
        )
        .groupBy(
            col("day").alias("purchase_date"), col("customer_country").alias("country")
        )
        .agg(
            F.sum(sign).alias("transactions"),
            F.sum(sign * to_cents()).alias("cents"),
            total_count(when(_is_late(), sign)).alias("late_transactions"),
        )
    )
    accumulate(store, "daily_revenue", deltas, ["purchase_date", "country"])


def daily_revenue(store: Store) -> DataFrame:
    """Return the transaction count, revenue and late arrivals per purchase date and country."""
    totals = store.read("daily_revenue").filter(col("transactions") > 0)
    revenue = coalesce("cents", lit(0.0)) / 100
    return totals.select(
        "purchase_date",
        "country",
        "transactions",
        revenue.alias("revenue_eur"),
        "late_transactions",
    )


def update_feed_quality(store: Store, messages: DataFrame) -> None:
    """Add a batch's counts to ``feed_quality``. Every delivery counts, but failed checks count once per message."""
    checks = {
        "null_ids": col("transaction_id").isNull() | col("customer_id").isNull(),
        "invalid_amounts": col("amount").isNull() | (col("amount") <= 0),
        "na_currencies": col("currency") == MISSING,
        "na_categories": col("category") == MISSING,
        "null_timestamps": col("time_text").isNull(),
        "bad_timestamps": col("time_text").isNotNull() & col("timestamp").isNull(),
        "late_messages": _is_late(),
        "future_messages": col("timestamp") > col("received_at"),
    }
    deliveries = standardize_transactions(
        messages.withColumn("time_text", col("timestamp"))
    ).select(
        "feed_no",
        col("received_at").cast("date").alias("received_date"),
        *alias_columns(checks),
    )
    new_messages = filter_new_rows(
        store, "messages", deliveries.distinct(), messages.select("feed_no")
    )
    new_messages = store.append("messages", new_messages, ranged_by="feed_no")

    metrics = new_messages.groupBy("received_date").agg(
        count("*").alias("messages"), *(count_if(name).alias(name) for name in checks)
    )
    totals = deliveries.groupBy("received_date").agg(count("*").alias("deliveries"))
    accumulate(
        store,
        "feed_quality",
        totals.join(metrics, "received_date", "left").fillna(0),
        ["received_date"],
    )


def _is_late() -> Column:
    return col("received_at") > col("timestamp") + hours_interval(LATE_AFTER_HOURS)
