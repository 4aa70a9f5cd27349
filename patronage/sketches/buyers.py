"""Approximate distinct buyer counts over any date range, from one stored sketch per country and day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    unix_date,
)

from patronage.features.activity import with_transaction_day
from patronage.sketches.estimates import HLL_PRECISION


def daily_buyer_sketches(transactions: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the ``buyers`` per ``country`` and ``activity_date``, at most 16 kB each."""
    grouped = with_transaction_day(transactions).groupBy(
        col("customer_country").alias("country"), col("day").alias("activity_date")
    )
    return grouped.agg(hll_sketch_agg("customer_id", HLL_PRECISION).alias("buyers"))


def estimate_buyers_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct buyers per country over an inclusive date range, without scanning transactions."""
    in_range = sketches.filter(col("activity_date").between(start_date, end_date))
    return in_range.groupBy("country").agg(
        hll_sketch_estimate(hll_union_agg("buyers")).alias("customers")
    )


def estimate_active_customers(sketches: DataFrame, trailing_days: int) -> DataFrame:
    """Estimate daily, trailing-window and cumulative distinct buyers for each country and day with a sketch."""
    date_window = Window.partitionBy("country").orderBy(unix_date("activity_date"))
    trailing_window = date_window.rangeBetween(1 - trailing_days, Window.currentRow)
    return sketches.select(
        "country",
        "activity_date",
        hll_sketch_estimate("buyers").alias("customers_1d"),
        hll_sketch_estimate(hll_union_agg("buyers").over(trailing_window)).alias(
            f"customers_{trailing_days}d"
        ),
        hll_sketch_estimate(hll_union_agg("buyers").over(date_window)).alias(
            "customers_to_date"
        ),
    )
