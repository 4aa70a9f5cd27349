"""Maintain a stream's cleaned transactions table and expose its changes to downstream tables."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from patronage.etl.enrichment import (
    semi_join_customers,
    has_customer,
    clean_and_enrich_transactions,
)
from patronage.settings import DEFAULTS, Settings
from patronage.sources.schemas import FEED_ORDER
from patronage.sources.scratch import stage
from patronage.sources.store import Store


class Changes(NamedTuple):
    """The rows that a batch added and retracted. ``withdrawn`` is ``None`` in the usual case of no retractions."""

    added: DataFrame
    withdrawn: DataFrame | None = None

    def transform(self, fn: Callable[[DataFrame], DataFrame]) -> Changes:
        """Apply a row-wise transformation to both the added and the retracted rows."""
        return Changes(*(fn(df) for df in self if df is not None))

    def signed(self) -> DataFrame:
        """Union the changes, with a ``sign`` of 1 for added rows and -1 for retracted rows."""
        added = self.added.withColumn("sign", lit(1))
        return (
            added
            if self.withdrawn is None
            else added.unionByName(self.withdrawn.withColumn("sign", lit(-1)))
        )


def upsert_earliest(store: Store, table: str, messages: DataFrame, key: str) -> Changes:
    """Merge messages, which must be unique by key, into a table that keeps the earliest message per key.

    Batches may arrive out of order, so a message can replace a stored one. Unless that happens, only the key
    and ordering columns of the affected key ranges are read.
    """
    if not store.has(table):
        return Changes(store.append(table, messages, ranged_by=key))

    sort_key = struct(*FEED_ORDER)
    messages = stage(messages)
    existing = store.candidates(table, messages.select(key), [key, *FEED_ORDER]).select(
        key, sort_key.alias("rival")
    )
    upserts = stage(
        messages.join(existing, key, "left").filter(
            col("rival").isNull() | (sort_key < col("rival"))
        )
    )

    replaced_keys = upserts.filter(col("rival").isNotNull()).select(key)
    retracted = None
    if not replaced_keys.isEmpty():
        retracted = stage(store.lookup(table, replaced_keys))
        store.withdraw(table, replaced_keys)
    return Changes(store.append(table, upserts.select(messages.columns)), retracted)


def update_transactions(
    store: Store,
    messages: DataFrame,
    customers: DataFrame,
    settings: Settings = DEFAULTS,
) -> Changes:
    """Clean, deduplicate, enrich and convert a batch, and return the changes to the final transactions.

    Orphan transactions are stored too, because an orphan still suppresses later duplicates of its id.
    """
    enriched = clean_and_enrich_transactions(
        messages, semi_join_customers(messages, customers), settings, FEED_ORDER
    )
    return upsert_earliest(store, "transactions", enriched, "transaction_id").transform(
        _drop_orphans
    )


def current_transactions(store: Store) -> DataFrame:
    """Return the final transactions from all batches processed so far."""
    return _drop_orphans(store.read("transactions"))


def _drop_orphans(transactions: DataFrame) -> DataFrame:
    return transactions.filter(has_customer())
