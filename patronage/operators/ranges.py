"""Range partitioning, with partitions small enough to sort without spilling to disk."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame

from patronage.operators.joins import fits_broadcast
from patronage.session import get_shuffle_partitions

# Sorting this many transactions uses about 130 MB.
_ROWS_PER_TASK = 2**20


def repartition_by_range(
    df: DataFrame, key: Sequence[str], size_source: DataFrame
) -> DataFrame:
    """Range-partition by ``key``, exceeding the session's partition count if partitions would be too large.

    Spark coalesces small partitions but never splits a large one before a sort. The row count is estimated
    from ``size_source``, a materialized table with about as many rows as ``df``.
    """
    num_partitions = (
        0 if fits_broadcast(size_source) else ceil(size_source.count() / _ROWS_PER_TASK)
    )
    if num_partitions > get_shuffle_partitions(df.sparkSession):
        return df.repartitionByRange(num_partitions, *key)
    return df.repartitionByRange(*key)
