"""Recommend categories by their popularity within a customer's peer group.

Peers are customers with the same most-purchased category. The model ranks categories by buyer count within
each peer group, and globally as a fallback when a group has too few candidates. For a customer who has bought n
categories, the top k new ones lie within the first n + k ranks, so scoring joins only those ranks and
avoids a cross join of customers and categories.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    concat_ws,
    explode,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from patronage.models.versions import get_latest_version_path, new_version
from patronage.operators.joins import join_lookup
from patronage.operators.running import with_running_sums
from patronage.settings import MISSING
from patronage.sources.scratch import stage

# Sentinel for the group of all customers. It cannot collide with a real group, as missing categories are filtered out.
_GLOBAL_PEER_GROUP = MISSING


class PurchaseHistory(NamedTuple):
    """Aggregated purchases: ``owned`` has one row per customer and category, ``profiles`` one per customer."""

    owned: DataFrame
    profiles: DataFrame

    @classmethod
    def of(cls, transactions: DataFrame) -> PurchaseHistory:
        """Aggregate the transactions that have a category into a purchase history."""
        purchase_counts = stage(
            transactions.filter(col("category") != MISSING)
            .groupBy("customer_id", "category")
            .count()
        )
        top_category = F.min(struct(-col("count"), "category"))["category"]
        profiles = purchase_counts.groupBy("customer_id").agg(
            array(top_category, lit(_GLOBAL_PEER_GROUP)).alias("groups"),
            F.count("*").alias("categories"),
        )
        return cls(purchase_counts, stage(profiles))


def train_recommender(baskets: PurchaseHistory, model_path: str) -> None:
    """Compute and save the popularity ``rank`` of each ``category`` within each group of ``peers``."""
    popularity = (
        join_lookup(
            baskets.owned, baskets.profiles, "customer_id", spread_by="category"
        )
        .withColumn("peers", explode("groups"))
        .groupBy("peers", "category")
        .agg((-F.count("*")).alias("rarity"), (-F.sum("count")).alias("disuse"))
    )
    ranked = with_running_sums(
        popularity, ["peers"], ["rarity", "disuse", "category"], {"rank": lit(1)}
    )
    with new_version(ranked.sparkSession, model_path) as path:
        ranked.select("peers", "to_date.rank", "category").write.parquet(path)


def recommend(baskets: PurchaseHistory, model_path: str, count: int = 3) -> DataFrame:
    """Return the top ``count`` categories that each customer has not bought, or fewer if no more exist."""
    spark = baskets.owned.sparkSession
    ranks = spark.read.parquet(get_latest_version_path(spark, model_path)).select(
        _rank_peer_key(), "category"
    )
    lookup_keys = (
        baskets.profiles.withColumn("peers", explode("groups"))
        .withColumn("rank", explode(sequence(lit(1), col("categories") + count)))
        .select(
            "customer_id",
            _rank_peer_key(),
            (col("peers") == _GLOBAL_PEER_GROUP).alias("fallback"),
            "rank",
        )
    )
    candidates = join_lookup(lookup_keys, ranks, "slot", spread_by="customer_id")
    ranking_window = Window.partitionBy("customer_id").orderBy(
        asc_nulls_last("peer_rank"), "rank"
    )
    return (
        candidates.unionByName(baskets.owned, allowMissingColumns=True)
        .groupBy("customer_id", "category")
        .agg(
            F.min(when(~col("fallback"), col("rank"))).alias("peer_rank"),
            F.min("rank").alias("rank"),
            F.max("count").alias("bought"),
        )
        .filter(col("bought").isNull())
        .select(
            "customer_id",
            row_number().over(ranking_window).alias("position"),
            "category",
        )
        .filter(col("position") <= count)
    )


def _rank_peer_key() -> Column:
    return concat_ws(" ", "rank", "peers").alias("slot")
