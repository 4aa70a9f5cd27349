"""Corpus sharding by best-fit-decreasing bin packing, keeping each group of documents in a single shard.

Bin packing is sequential, so the groups are hashed into bounded-size partitions (the ``lane`` column) that are
packed in parallel. The resulting bins are then packed again as indivisible items. Packing uses only keys and sizes.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, crc32, desc, length, lit, pmod, xxhash64

from patronage.llm.best_fit import best_fit_decreasing, balanced_capacity
from patronage.llm.expressions import null_to_empty
from patronage.llm.rows import build_manifest, join_manifest
from patronage.operators.joins import join_lookup
from patronage.operators.running import with_running_sums
from patronage.sources.scratch import stage

# Minimum partition size in items per shard, which keeps an intermediate bin under 1% of a shard.
_ITEMS_PER_SHARD = 400

# Bin id = partition number * stride + bin index within the partition.
_PARTITION_STRIDE = 2**32


def plan_shards(
    docs: DataFrame,
    *,
    capacity: int | None = None,
    shards: int | None = None,
    group: Column | str | None = None,
    lane_items: int = 16_384,
) -> DataFrame:
    """Build a manifest with each row's ``size``, ``text_crc32``, and zero-based ``shard`` and ``slot``.

    Pass either a shard ``capacity``, to approximately minimise the shard count, or a number of ``shards``, to
    balance their sizes. A row's size is the UTF-8 byte length of its text plus one for a separator, with null text
    treated as empty. Rows with the same ``group`` (by default, the same text) share a shard and get consecutive
    slots in id order. An oversized group gets its own shard, and trailing shards stay empty if there are fewer
    groups than ``shards``. Duplicate rows each get a slot. Size ties are broken by a hash of the group, so the
    result is independent of input partitioning. Each task packs at most roughly ``lane_items`` items.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "Give either a positive capacity or a positive number of shards."
        )
    text_bytes = null_to_empty("text").cast("binary")
    # Hash collisions are harmless: the colliding groups just share a shard.
    group_hash = xxhash64(text_bytes if group is None else group)
    manifest = build_manifest(
        docs,
        item=group_hash,
        size=length(text_bytes).cast("bigint") + 1,
        text_crc32=crc32(text_bytes),
    )
    groups = stage(manifest.groupBy("item").agg(F.sum("size").alias("size")))
    assignments = (
        _pack_by_capacity(groups, capacity, lane_items)
        if capacity
        else _pack_by_shard_count(groups, shards, lane_items)
    )

    sharded = join_lookup(
        manifest,
        stage(assignments.selectExpr("item", "int(bin) AS shard")),
        "item",
        spread_by="row_no",
    )
    numbered = with_running_sums(
        sharded, ["shard"], ["item", "doc_id", "row_key", "row_no"], {"rows": lit(1)}
    )
    return numbered.selectExpr(
        "row_key",
        "row_no",
        "doc_id",
        "size",
        "text_crc32",
        "shard",
        "to_date.rows - 1 AS slot",
    )


def with_shards(
    docs: DataFrame,
    *,
    capacity: int | None = None,
    shards: int | None = None,
    group: Column | str | None = None,
) -> DataFrame:
    """Add the ``shard`` and ``slot`` assigned by ``plan_shards`` to every row of ``docs``."""
    return join_manifest(
        docs,
        plan_shards(docs, capacity=capacity, shards=shards, group=group),
        ["shard", "slot"],
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet files partitioned by ``shard`` and sorted by ``slot``. ``path`` must not already exist."""
    sorted_docs = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def _pack_by_capacity(groups: DataFrame, capacity: int, lane_items: int) -> DataFrame:
    """Pack groups in two levels. The second merges the partially filled bins left by the first level's partitions."""
    levels, items = [], groups
    for _ in range(2):
        levels.append(
            _pack(
                items,
                -(-items.count() // lane_items),
                lambda sizes: best_fit_decreasing(sizes, capacity),
            )
        )
        items = _aggregate_bin_sizes(levels[-1])
    numbered = with_running_sums(items, [], ["item"], {"bins": lit(1)})
    return _resolve_final_bins(
        [*levels, numbered.selectExpr("item", "to_date.bins - 1 AS bin")]
    )


def _pack_by_shard_count(groups: DataFrame, shards: int, lane_items: int) -> DataFrame:
    """Pack groups into intermediate bins until those fit in one partition, then pack that partition into shards."""
    lane_items = max(lane_items, _ITEMS_PER_SHARD * shards)
    n_items, total_size = groups.agg(count("*"), F.sum("size")).first()
    largest_sizes = [group.size for group in groups.orderBy(desc("size")).take(shards)]
    # All but one of a partition's bins are over half full, so a level outputs at most lane_items / 2 bins,
    # plus one per partition.
    bin_capacity = (
        4 * shards * balanced_capacity(largest_sizes, shards, total_size) // lane_items
        + 1
    )
    levels, items = [], groups
    while not levels or n_items > lane_items:
        levels.append(
            _pack(
                items,
                -(-n_items // lane_items),
                lambda sizes: best_fit_decreasing(sizes, bin_capacity),
            )
        )
        items = _aggregate_bin_sizes(levels[-1])
        n_items = items.count()
    final_level = _pack(
        items,
        1,
        lambda sizes: best_fit_decreasing(
            sizes, balanced_capacity(sizes, shards), shards
        ),
    )
    return _resolve_final_bins([*levels, final_level])


def _pack(
    items: DataFrame, n_partitions: int, packer: Callable[[list[int]], list[int]]
) -> DataFrame:
    """Assign each ``item`` to a ``bin`` by ``size``, packing each hash partition independently."""

    def pack_partition(partition: pa.Table) -> pa.Table:
        partition = partition.sort_by("item")
        bin_offset = partition["lane"][0].as_py() * _PARTITION_STRIDE
        bins = pa.array(
            [
                bin_offset + bin_index
                for bin_index in packer(partition["size"].to_pylist())
            ],
            pa.int64(),
        )
        return partition.select(["item", "size"]).append_column("bin", bins)

    partitioned = items.withColumn(
        "lane", pmod(xxhash64("item"), lit(max(n_partitions, 1)))
    )
    return stage(
        partitioned.groupBy("lane").applyInArrow(
            pack_partition, "item bigint, size bigint, bin bigint"
        )
    )


def _aggregate_bin_sizes(packed: DataFrame) -> DataFrame:
    return stage(
        packed.groupBy(col("bin").alias("item")).agg(F.sum("size").alias("size"))
    )


def _resolve_final_bins(levels: list[DataFrame]) -> DataFrame:
    """Map each first-level ``item`` to its ``bin`` in the final level."""
    assignments = levels[-1]
    for packed in reversed(levels[:-1]):
        item_bins = packed.selectExpr("item", "bin AS parcel")
        assignments = item_bins.join(
            assignments.selectExpr("item AS parcel", "bin"), "parcel"
        ).select("item", "bin")
    return assignments
