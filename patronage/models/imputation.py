"""Impute missing categories using naive Bayes on the customer and the transaction amount.

A category's score is the customer's purchase count for it, smoothed towards its global frequency, times the
fraction of its purchases that fall in the amount's price band. The model consists of two count tables.

Among categories that a customer has never bought, the most frequent one in the price band always scores
highest. Comparing it with the customer's purchased categories is therefore enough to find the global best.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    lit,
    log1p,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from patronage.functions.numbers import clamp_to_finite
from patronage.models.versions import get_latest_version_path, new_version
from patronage.operators.joins import join_lookup
from patronage.session import run_concurrently
from patronage.settings import MISSING
from patronage.sources.scratch import stage

# Smoothing pseudo-count: the weight, in purchases, of the global category distribution in a customer's counts.
_PRIOR_PURCHASES = 4.0


def train_imputer(transactions: DataFrame, model_path: str) -> None:
    """Compute and save category counts per customer and per price band, excluding missing categories."""
    labelled = transactions.filter(col("category") != MISSING).withColumn(
        "band", _price_band()
    )
    customer_counts = labelled.groupBy("customer_id", "category").count()
    band_counts = labelled.groupBy("category", "band").count()
    with new_version(transactions.sparkSession, model_path) as path:
        run_concurrently(
            transactions.sparkSession,
            lambda: customer_counts.write.parquet(f"{path}/tastes"),
            lambda: band_counts.write.parquet(f"{path}/prices"),
        )


def predict_categories(transactions: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_category`` to stored or checkpointed transactions; null only if the training set was empty."""
    reader = transactions.sparkSession.read
    path = get_latest_version_path(transactions.sparkSession, model_path)
    customer_counts = reader.parquet(f"{path}/tastes")
    band_counts = reader.parquet(f"{path}/prices")
    banded = transactions.withColumn("band", _price_band())

    prior_weight = _PRIOR_PURCHASES / band_counts.agg(F.sum("count")).scalar()
    # Safe to broadcast: one row per price band, and fewer than 1,500 bands cover the whole double range.
    band_modes = band_counts.groupBy("band").agg(
        F.max(struct("count", "category")).alias("common")
    )
    category_totals = band_counts.groupBy("category").agg(F.sum("count").alias("count"))
    global_mode = category_totals.agg(
        F.max(struct("count", "category"))["category"]
    ).scalar()
    best_by_customer = stage(
        _best_purchased_categories(banded, customer_counts, band_counts, prior_weight)
    )

    best_purchased = try_element_at("own", "band")
    customer_category = when(
        best_purchased["score"]
        >= coalesce(prior_weight * col("common.count"), lit(0.0)),
        best_purchased["category"],
    )
    candidates = join_lookup(
        banded, best_by_customer, "customer_id", "left", spread_by="transaction_id"
    )
    prediction = coalesce(customer_category, "common.category", global_mode)
    return candidates.join(broadcast(band_modes), "band", "left").select(
        *transactions.columns, prediction.alias("predicted_category")
    )


def _best_purchased_categories(
    banded: DataFrame,
    customer_counts: DataFrame,
    band_counts: DataFrame,
    prior_weight: Column,
) -> DataFrame:
    """Build a per-customer map ``own`` from each price band being scored to their top-scoring purchased category."""
    requested_bands = banded.groupBy("customer_id").agg(
        collect_set("band").alias("bands")
    )
    category_stats = band_counts.groupBy("category").agg(
        F.sum("count").alias("overall"),
        map_from_entries(collect_list(struct("band", "count"))).alias("by_band"),
    )
    candidates = join_lookup(
        customer_counts, requested_bands, "customer_id", spread_by="category"
    )
    candidates = join_lookup(
        candidates,
        category_stats,
        "category",
        spread_by="customer_id",
        key_source=customer_counts,
    )
    band_likelihood = coalesce(try_element_at("by_band", "band"), lit(0)) / col(
        "overall"
    )
    return (
        candidates.withColumn("band", explode("bands"))
        .withColumn(
            "score", (col("count") + prior_weight * col("overall")) * band_likelihood
        )
        .groupBy("customer_id", "band")
        .agg(F.max(struct("score", "count", "category")).alias("best"))
        .groupBy("customer_id")
        .agg(map_from_entries(collect_list(struct("band", "best"))).alias("own"))
    )


def _price_band() -> Column:
    """Bin amounts into log-scale bands whose upper bounds grow by about 65%; -1 if currency conversion failed."""
    amount = col("amount_in_eur")
    return when(amount.isNull(), -1).otherwise(
        floor(2 * log1p(clamp_to_finite(amount)))
    )
