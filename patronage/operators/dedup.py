"""Deterministic deduplication by sort order, unlike ``dropDuplicates``, which keeps an arbitrary row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number

from patronage.operators.joins import is_null_or_hot_key


def keep_first(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row according to ``order_by``.

    Spark applies the rank limit both before and after the shuffle, so at most one row per key is shuffled
    from each input partition, regardless of the number of duplicates.
    """
    rank = row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn("_copy", rank).filter(col("_copy") == 1).drop("_copy")


def keep_first_by_range(
    df: DataFrame, key: str, order_by: Sequence[str | Column]
) -> DataFrame:
    """Deduplicate like ``keep_first`` and range-partition by key in the same shuffle. Scans ``df`` several times."""
    is_skewed = is_null_or_hot_key(df, key)
    partially_deduplicated = df.filter(~is_skewed).union(
        keep_first(df.filter(is_skewed), [key], order_by)
    )
    return keep_first(partially_deduplicated.repartitionByRange(key), [key], order_by)
