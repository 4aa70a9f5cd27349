"""Conversion to EUR at the published exchange rate in effect on the transaction date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    get,
    max_by,
    size,
    sort_array,
    struct,
    upper,
    when,
)

from patronage.functions.numbers import to_cents, convert_currency, total_eur
from patronage.functions.times import calendar_days, month_label
from patronage.operators.joins import join_lookup
from patronage.operators.search import with_search_position
from patronage.sources.scratch import stage


def get_effective_rates(published_rates: DataFrame) -> DataFrame:
    """Return the last valid rate published per currency and day, so corrections override earlier rates."""
    rate = col("rate_to_eur")
    return (
        published_rates.dropna(subset=["currency", "rate_date"])
        .filter((rate > 0) & (rate < float("inf")))
        .groupBy(upper("currency").alias("currency"), "rate_date")
        .agg(max_by(rate, "rate_no").alias("rate_to_eur"))
    )


def convert_at_dated_rates(
    transactions: DataFrame, published_rates: DataFrame
) -> DataFrame:
    """Add ``rate_date``, ``rate_to_eur`` and ``dated_amount_in_eur`` using the rate as of the transaction date.

    EUR always has rate 1 and no rate date. For other currencies, all three are null if no rate was in effect yet.
    The as-of lookup searches a per-currency history array with at most one rate per calendar day, which avoids
    sorting the transactions and the row explosion of a range join.
    """
    rate_histories = stage(
        get_effective_rates(published_rates)
        .filter(col("currency") != "EUR")
        .groupBy("currency")
        .agg(
            sort_array(collect_list(struct("rate_date", "rate_to_eur"))).alias(
                "history"
            )
        )
        .selectExpr(
            "currency", "history.rate_date AS _dates", "history.rate_to_eur AS _rates"
        )
    )
    max_history_length = rate_histories.agg(F.max(size("_dates"))).first()[0] or 0
    with_day = transactions.withColumn("_day", col("timestamp").cast("date"))
    joined = join_lookup(
        with_day, rate_histories, "currency", "left", spread_by="transaction_id"
    )
    rate_index = col("_known") - 1
    rate = when(col("currency") == "EUR", 1.0).otherwise(get("_rates", rate_index))
    return with_search_position(
        joined, "_known", "_dates", "_day", max_history_length
    ).select(
        *transactions.columns,
        get("_dates", rate_index).alias("rate_date"),
        rate.alias("rate_to_eur"),
        convert_currency(col("amount"), rate).alias("dated_amount_in_eur"),
    )


def rate_coverage(converted: DataFrame, stale_after_days: int = 4) -> DataFrame:
    """Summarize missing and stale rates in the output of ``convert_at_dated_rates``, per currency and month.

    The default staleness threshold allows for a long weekend without published rates.
    """
    rate_age_days = calendar_days(col("rate_date"), col("timestamp"))
    is_stale = rate_age_days > stale_after_days
    return converted.groupBy(
        "currency", month_label(col("timestamp")).alias("month")
    ).agg(
        count("*").alias("transactions"),
        count_if(col("rate_to_eur").isNull()).alias("without_rate"),
        count_if(is_stale).alias("at_stale_rate"),
        total_eur(when(is_stale, to_cents("dated_amount_in_eur"))).alias("stale_eur"),
        F.max(rate_age_days).alias("oldest_rate_days"),
    )
