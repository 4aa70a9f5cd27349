"""Range partitioning of tables on an integer key, so that lookups can prune partitions.

Each range is a partition folder whose files are sorted by key. Range IDs wrap around, which bounds the number
of partitions for any key distribution while keeping consecutive keys co-located.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from patronage.operators.joins import KEYS_PER_FILTER, probably_matching
from patronage.session import get_shuffle_partitions
from patronage.sources.scratch import stage

KEY_RANGE = "key_range"

_RANGE_BITS = 22
_NUM_RANGES = 1024

# Each task writes one file per range it holds. Above this many tasks, rebalance by range first to limit small files.
_FEW_TASKS = 16


def partition_by_key_range(
    rows: DataFrame, divided_by: Sequence[str], key: str, gathered: bool = False
) -> DataFrame:
    """Add ``KEY_RANGE`` and prepare the rows for a write partitioned by ``divided_by`` and then by key range.

    Set ``gathered`` if the rows are already clustered by key, to avoid a shuffle.
    """
    rows = rows.withColumn(KEY_RANGE, _range_id(key))
    if not gathered and get_shuffle_partitions(rows.sparkSession) > _FEW_TASKS:
        rows = rows.hint("rebalance", *divided_by, KEY_RANGE)
    return rows.sortWithinPartitions(*divided_by, KEY_RANGE, key)


def build_scan_filters(
    keys: DataFrame, ranged_by: str
) -> list[Callable[[DataFrame], DataFrame]]:
    """Build scan filters for a range-partitioned table that together keep every row matching ``keys``.

    A few false positives may also pass. The filters cover disjoint ranges, each with few enough keys for one Bloom
    filter. Regardless of the number of keys, no range is scanned twice and rows are filtered before any shuffle.
    Collects one row per range to the driver.
    """
    by_range = keys.groupBy(_range_id(ranged_by).alias("number"))
    key_count = approx_count_distinct(xxhash64(*keys.columns))
    ranges = by_range.agg(
        key_count.alias("size"),
        F.min(ranged_by).alias("low"),
        F.max(ranged_by).alias("high"),
    )
    groups = [[]]
    for key_range in sorted(ranges.collect()):
        if (
            groups[-1]
            and sum(member.size for member in [*groups[-1], key_range])
            > KEYS_PER_FILTER
        ):
            groups.append([])
        groups[-1].append(key_range)

    if len(groups) > 1:
        keys_with_range = stage(
            partition_by_key_range(keys, (), ranged_by), [KEY_RANGE]
        )
    else:
        keys_with_range = keys.withColumn(KEY_RANGE, _range_id(ranged_by))
    return [
        partial(_filter_scan, keys_with_range, ranged_by, group) for group in groups
    ]


def _filter_scan(
    keys: DataFrame, ranged_by: str, ranges: Sequence[Row], scan: DataFrame
) -> DataFrame:
    if not ranges:
        return scan.limit(0)
    range_ids, key_counts, min_keys, max_keys = zip(*ranges)
    in_ranges = col(KEY_RANGE).isin(*range_ids)
    in_bounds = col(ranged_by).between(min(min_keys), max(max_keys))
    return probably_matching(
        scan.filter(in_ranges & in_bounds),
        keys.filter(in_ranges).drop(KEY_RANGE),
        sum(key_counts),
    )


def _range_id(key: str) -> Column:
    return pmod(shiftright(key, _RANGE_BITS), lit(_NUM_RANGES)).cast("int")
