"""Low-cost approximations of distinct counts, quantiles and key frequencies.

Sketches are merged in two stages, first across adjacent partitions and then globally, so that no task has to
merge one sketch from each of several hundred thousand input partitions.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    when,
)

# HyperLogLog with 2**14 buckets has a standard error of 0.8%, a sixth of the reports' 5% tolerance.
HLL_PRECISION = 14

# A KLL sketch of this size has a rank error under 0.04% at 99% confidence; the reports' tolerance is 0.1%.
_KLL_SIZE = 8192

_PARTITIONS_PER_MERGE = 512
_AMOUNT_QUANTILES = {"amount_median": 0.5, "amount_p90": 0.9, "amount_p99": 0.99}


def approx_transaction_profile(transactions: DataFrame) -> DataFrame:
    """Return exact row counts with estimated distinct customers and amount quantiles, per currency and for ``all``."""
    sketches = transactions.groupBy("currency", _merge_group()).agg(
        count("*").alias("rows"),
        hll_sketch_agg("customer_id", HLL_PRECISION).alias("customers"),
        kll_sketch_agg_double("amount", _KLL_SIZE).alias("amounts"),
    )
    merged = sketches.rollup("currency").agg(
        F.sum("rows").alias("transactions"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("unique_customers"),
        kll_merge_agg_double("amounts", _KLL_SIZE).alias("amounts"),
    )
    quantiles = {
        name: _quantile(col("amounts"), probability)
        for name, probability in _AMOUNT_QUANTILES.items()
    }
    return merged.fillna({"currency": "all"}).withColumns(quantiles).drop("amounts")


def approx_high_value_flags(spend: DataFrame, percentile: float) -> DataFrame:
    """Flag high-value customers using a ``total_spend`` threshold estimated in one pass instead of two."""
    sketches = spend.groupBy(_merge_group()).agg(
        kll_sketch_agg_double("total_spend", _KLL_SIZE).alias("spend")
    )
    threshold = sketches.agg(
        _quantile(kll_merge_agg_double("spend", _KLL_SIZE), percentile)
    ).scalar()
    with_threshold = spend.select(
        "customer_id", "total_spend", threshold.alias("threshold")
    )
    return with_threshold.withColumn(
        "is_high_value", col("total_spend") >= col("threshold")
    )


def find_heavy_hitters(df: DataFrame, key: str, min_share: float = 0.002) -> DataFrame:
    """Return every non-null key with at least ``min_share`` of the rows, and none with less than half that share.

    The frequent-items sketch has an error below ``min_share / 5`` for any row order, and avoids shuffling by key.
    """
    max_items = ceil(20 / min_share)
    sketches = (
        df.filter(col(key).isNotNull())
        .groupBy(_merge_group())
        .agg(
            count("*").alias("rows"),
            call_function("approx_top_k_accumulate", col(key), lit(max_items)).alias(
                "keys"
            ),
        )
    )
    # Group by a constant to skip the merge on empty input, where it would fail.
    merged = sketches.groupBy(lit(True)).agg(
        F.sum("rows").alias("total_rows"),
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(keys, {max_items}), {max_items})"
        ).alias("top"),
    )
    estimates = merged.select(inline("top"), "total_rows").toDF(
        key, "estimated_rows", "total_rows"
    )
    return estimates.filter(
        col("estimated_rows") >= 0.75 * min_share * col("total_rows")
    )


def _merge_group() -> Column:
    return floor(spark_partition_id() / _PARTITIONS_PER_MERGE).alias("neighbourhood")


def _quantile(sketch: Column, probability: float) -> Column:
    is_non_empty = kll_sketch_get_n_double(sketch) > 0
    return when(
        is_non_empty, kll_sketch_get_quantile_double(sketch, lit(float(probability)))
    )
