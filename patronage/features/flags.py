"""Business flags and scores that compare each customer with the population.

These functions scan their input several times. ``rfm_features`` returns a checkpointed table, which makes that cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    struct,
)

from patronage.functions.columns import alias_columns
from patronage.functions.numbers import exceeds_with_tolerance
from patronage.operators.joins import with_constants
from patronage.operators.quantiles import exact_quantiles, nearest_rank
from patronage.settings import DEFAULTS, Settings
from patronage.sources.schemas import FLAGS

_QUINTILES = (0.2, 0.4, 0.6, 0.8)


def activity_flags(settings: Settings = DEFAULTS) -> dict[str, Column]:
    """Return the flags that depend only on the customer's own row. A flag with null inputs is null, not false."""
    days_inactive = col("days_since_last_transaction")
    gap_threshold = col("mean_interevent_days") + settings.churn_z_score * col(
        "std_interevent_days"
    )
    return {
        "is_churning": days_inactive >= settings.churn_days,
        "is_churning_2": exceeds_with_tolerance(days_inactive, gap_threshold),
        "has_single_transaction": col("transaction_count") == 1,
    }


def spend_threshold(
    features: DataFrame, settings: Settings = DEFAULTS, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``threshold``, the minimum total spend of a high-value customer, overall or per group."""
    return exact_quantiles(
        features,
        {"threshold": nearest_rank("total_spend", settings.high_value_percentile)},
        group_by,
    )


def is_high_value(features: DataFrame, settings: Settings = DEFAULTS) -> Column:
    """Return whether total spend meets the threshold computed over ``features``. Ties at the threshold qualify."""
    return col("total_spend") >= spend_threshold(features, settings).scalar()


def add_customer_flags(features: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the four flags: high value, churn by fixed threshold, churn by purchase-gap z-score and single purchase."""
    return features.withColumns(
        {"is_high_value": is_high_value(features, settings), **activity_flags(settings)}
    )


def high_value_thresholds(features: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Compute the spend threshold at each percentile and count the customers at or above it."""
    quantile_specs = {
        f"p{percentile}": nearest_rank("total_spend", percentile / 100)
        for percentile in percentiles
    }
    threshold_structs = [
        struct(lit(percentile).alias("percentile"), col(name).alias("threshold"))
        for percentile, name in zip(percentiles, quantile_specs)
    ]
    return (
        with_constants(features, exact_quantiles(features, quantile_specs))
        .select("total_spend", inline(array(*threshold_structs)))
        .groupBy("percentile", "threshold")
        .agg(
            count("*").alias("customers"),
            count_if(col("total_spend") >= col("threshold")).alias(
                "customers_at_or_above"
            ),
        )
    )


def high_value_by_country(
    features: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag high-value customers against both the per-``country`` threshold and the overall threshold."""
    # Small enough to broadcast: one row per valid country.
    thresholds = broadcast(spend_threshold(features, settings, ["country"]))
    return features.join(thresholds, "country").select(
        "customer_id",
        "country",
        "total_spend",
        col("threshold").alias("country_threshold"),
        (col("total_spend") >= col("threshold")).alias("high_value_in_country"),
        is_high_value(features, settings).alias("is_high_value"),
    )


def rfm_scores(features: DataFrame) -> DataFrame:
    """Score recency, frequency and spend from 1 to 5 by quintile. Equal values get equal scores."""
    measures = ("days_since_last_transaction", "transaction_count", "total_spend")
    quantile_specs = {
        f"{name}_{i}": nearest_rank(name, quantile)
        for name in measures
        for i, quantile in enumerate(_QUINTILES)
    }

    def score_by_quintile(name: str, direction: int) -> Column:
        cutoff_checks = (
            direction * col(name) >= direction * col(f"{name}_{i}")
            for i in range(len(_QUINTILES))
        )
        return 1 + sum(check.cast("int") for check in cutoff_checks)

    scores = {
        "recency_score": score_by_quintile("days_since_last_transaction", direction=-1),
        "frequency_score": score_by_quintile("transaction_count", direction=1),
        "monetary_score": score_by_quintile("total_spend", direction=1),
    }
    scored = with_constants(features, exact_quantiles(features, quantile_specs)).select(
        "customer_id", *alias_columns(scores)
    )
    return scored.withColumn(
        "rfm_code", concat(*(col(name).cast("string") for name in scores))
    )


def flag_changes(old_features: DataFrame, new_features: DataFrame) -> DataFrame:
    """Diff two feature tables, returning one row per customer and changed flag for downstream systems."""
    old, new = col("old"), col("new")
    joined = new_features.select("customer_id", struct(*FLAGS.names).alias("new")).join(
        old_features.select("customer_id", struct(*FLAGS.names).alias("old")),
        "customer_id",
        "full",
    )
    flag_structs = [
        struct(
            lit(name).alias("flag"),
            old[name].alias("old_value"),
            new[name].alias("new_value"),
        )
        for name in FLAGS.names
    ]
    changes = joined.select(
        "customer_id", inline(array(*flag_structs)), old.isNull().alias("new_customer")
    )
    return changes.filter(~col("old_value").eqNullSafe(col("new_value")))
