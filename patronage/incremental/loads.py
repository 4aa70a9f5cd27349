"""Loads: named batches of raw customers and transactions, each applied to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from patronage.functions.times import time_literal
from patronage.settings import DEFAULTS, Settings
from patronage.sources.store import Store

# Sort order of rows across loads. Export rows have only a ``row_no``, so they sort before all feed messages.
LOAD_ORDER = ("received_at", "feed_no", "row_no")


class Load(NamedTuple):
    """A batch of raw rows with all ``LOAD_ORDER`` columns. Customer-only jobs can omit ``transactions``."""

    name: str
    customers: DataFrame
    transactions: DataFrame | None = None

    @classmethod
    def of(cls, name: str, *tables: DataFrame) -> Load:
        """Create a load of raw customers and, optionally, raw transactions, from an export or from the feeds."""
        return cls(name, *map(in_load_order, tables))


def in_load_order(*parts: DataFrame) -> DataFrame:
    """Union export rows and feed messages, filling missing ``LOAD_ORDER`` columns with nulls."""
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts
    )
    types = {"received_at": "timestamp_ntz", "feed_no": "bigint", "row_no": "bigint"}
    missing_cols = [
        lit(None).cast(types[name]).alias(name)
        for name in LOAD_ORDER
        if name not in combined.columns
    ]
    return combined.select("*", *missing_cols)


def split_into_loads(*feeds: DataFrame, count: int) -> list[Load]:
    """Split a backlog of the customer feed and optional transaction feed into equal ``received_at`` intervals."""
    arrival_times = reduce(
        DataFrame.union, (feed.select("received_at") for feed in feeds)
    )
    earliest, latest = arrival_times.agg(
        F.min("received_at"), F.max("received_at")
    ).first()
    if earliest is None:
        return []

    received_at = col("received_at")
    loads, after_previous = [], lit(True)
    for load_number in range(1, count + 1):
        end = earliest + (latest - earliest) * load_number // count
        in_interval = after_previous & (received_at <= time_literal(end))
        loads.append(
            Load.of(
                f"feed-until-{end:%Y%m%dT%H%M%S.%f}",
                *(feed.filter(in_interval) for feed in feeds),
            )
        )
        after_previous = received_at > time_literal(end)
    return loads


def apply_loads(
    store: Store,
    loads: Iterable[Load],
    merge: Callable[[Store, Load, Settings], object],
    settings: Settings = DEFAULTS,
) -> Store:
    """Run ``merge`` for each load not yet committed to the store. Call again to resume after an interruption."""
    for load in loads:
        store.apply(load.name, partial(merge, store, load, settings))
    return store
