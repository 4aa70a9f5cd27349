"""Exact item co-occurrence counts, without generating every item pair for each owner.

Items are indexed by descending frequency and each owner's items are packed into 64-bit masks, so the most
frequent items share a single mask. Each owner-item row is joined to its owner's masks, and the bits are
summed into 64 counters before the shuffle. Pairs are exploded into rows only after aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, posexplode

from patronage.operators.joins import join_lookup
from patronage.operators.running import with_running_sums
from patronage.sources.scratch import stage

_MASK_BITS = 64


def cooccurrence(owner_items: DataFrame, owner_col: str, item_col: str) -> DataFrame:
    """Return one row per ordered pair of distinct items that share an owner.

    ``owner_items`` must be materialized, with one row per owner and item. The result has ``item`` and
    ``other_item``, their owner counts ``owners`` and ``other_owners``, and ``shared_owners``.
    """
    items = _index_items(owner_items, item_col)
    indexed = join_lookup(
        owner_items, items.select(item_col, "number"), item_col, spread_by=owner_col
    ).select(owner_col, "number")
    masks = stage(
        indexed.groupBy(owner_col, expr(f"number div {_MASK_BITS}").alias("block")).agg(
            expr(f"bit_or(shiftleft(1L, int(number % {_MASK_BITS})))").alias("mask")
        )
    )
    bit_sums_sql = ", ".join(
        f"sum(shiftright(mask, {bit}) & 1)" for bit in range(_MASK_BITS)
    )
    pairs = stage(
        join_lookup(
            indexed, masks, owner_col, spread_by="number", key_source=owner_items
        )
        .groupBy("number", "block")
        .agg(expr(f"array({bit_sums_sql})").alias("counters"))
        .select("number", "block", posexplode("counters").alias("bit", "shared_owners"))
        .select(
            "number",
            (col("block") * _MASK_BITS + col("bit")).alias("other_number"),
            "shared_owners",
        )
        .filter((col("shared_owners") > 0) & (col("number") != col("other_number")))
    )
    left_items = items.toDF("item", "owners", "number")
    right_items = items.toDF("other_item", "other_owners", "other_number")
    with_left_item = join_lookup(pairs, left_items, "number", spread_by="other_number")
    with_both_items = join_lookup(
        with_left_item,
        right_items,
        "other_number",
        spread_by="number",
        key_source=pairs,
    )
    return with_both_items.select(
        "item", "other_item", "owners", "other_owners", "shared_owners"
    )


def _index_items(owner_items: DataFrame, item_col: str) -> DataFrame:
    counts = owner_items.groupBy(item_col).agg((-count("*")).alias("rarity"))
    ranked = with_running_sums(
        counts, [], ["rarity", item_col], {"number": lit(1)}, ["earlier"]
    )
    return stage(
        ranked.select(item_col, (-col("rarity")).alias("owners"), "earlier.number")
    )
