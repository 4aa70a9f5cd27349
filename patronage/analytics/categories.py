"""Category analytics: spend mix, cross-sell affinity and baseline amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit, try_divide

from patronage.functions.numbers import to_cents, total_eur
from patronage.operators.clipping import clip_outliers
from patronage.operators.cooccurrence import cooccurrence
from patronage.operators.running import with_running_sums
from patronage.settings import MISSING
from patronage.sources.scratch import checkpoint


def category_spend_mix(transactions: DataFrame) -> DataFrame:
    """Compute each customer's spend share per category, ranked by purchase count (1 is the preferred category)."""
    category_totals = transactions.groupBy("customer_id", "category").agg(
        count("*").alias("transactions"), total_eur(to_cents()).alias("spend_eur")
    )
    # Categories are free text, so one customer can have too many for a single window partition.
    ranked = with_running_sums(
        category_totals.withColumn("rarity", -col("transactions")),
        ["customer_id"],
        ["rarity", "category"],
        {"categories": lit(1), "cents": to_cents("spend_eur")},
        ["to_date", "overall"],
    )
    return ranked.select(
        *category_totals.columns,
        try_divide(to_cents("spend_eur"), "overall.cents").alias("spend_share"),
        col("to_date.categories").alias("preference_rank"),
    )


def category_affinity(transactions: DataFrame) -> DataFrame:
    """Compute cross-sell confidence and lift for each ordered pair of known categories with a common buyer."""
    customer_categories = checkpoint(
        transactions.filter(col("category") != MISSING)
        .select("customer_id", "category")
        .distinct()
    )
    buyer_count = customer_categories.agg(count_distinct("customer_id")).scalar()
    confidence = col("shared_owners") / col("owners")
    return cooccurrence(customer_categories, "customer_id", "category").select(
        col("item").alias("category"),
        col("other_item").alias("other_category"),
        col("shared_owners").alias("customers_both"),
        confidence.alias("confidence"),
        (confidence * buyer_count / col("other_owners")).alias("lift"),
    )


def compute_clipped_amount_baselines(
    transactions: DataFrame, z_limit: float = 3.0
) -> DataFrame:
    """Compute EUR amount statistics per category after iteratively sigma-clipping outliers such as entry errors."""
    return clip_outliers(transactions, col("category"), to_cents(), z_limit).select(
        col("group").alias("category"),
        col("passes").alias("rounds"),
        "kept",
        "removed",
        (col("mean") / 100).alias("mean_eur"),
        (col("deviation") / 100).alias("std_eur"),
        (col("maximum") / 100).alias("max_eur"),
    )
