"""Transaction aggregates, updated incrementally without rescanning historical transactions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if

from patronage.features.activity import (
    BY_DAY,
    activity_cells,
    with_transaction_day,
    merge_cells,
    aggregate_by_customer,
)
from patronage.features.rfm import (
    customer_totals,
    merge_totals,
    statistics_from_totals,
    with_recency,
)
from patronage.features.table import finalize_features
from patronage.functions.numbers import to_cents, total_eur
from patronage.functions.times import month_start
from patronage.incremental.ledger import merge_transactions
from patronage.incremental.loads import Load
from patronage.settings import Settings
from patronage.sources.scratch import stage, stage_with_metrics
from patronage.sources.store import Store

_ACTIVITY_KEY = ("customer_id", "cell")


def accumulate(
    store: Store, table: str, updates: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Add ``updates`` (one row per key) to the sums in a stored table and return the upserted rows."""
    if store.has(table):
        updates = stage(updates)
        existing = store.lookup(table, updates.select(*key_cols))
        sums = [
            F.sum(name).alias(name) for name in updates.columns if name not in key_cols
        ]
        updates = updates.unionByName(existing).groupBy(*key_cols).agg(*sums)
    return store.upsert(table, updates, key_cols)


def update_statistics(store: Store, transactions: DataFrame) -> None:
    """Merge new transactions into the ``statistics`` table, upserting only the affected customers.

    The ``activity`` table holds one aggregate row (cell) per customer and day, category or currency across all loads,
    so a late-arriving purchase still splits the correct inter-purchase gap. Only changed cells are written.
    The ``totals`` table holds per-customer sums, which in-order purchases update without reading older cells.
    ``transactions`` is read several times, so it should be materialized.
    """
    cells = aggregate_by_customer(transactions, activity_cells, by_range=True)
    is_initial_load = not store.has("activity")
    if is_initial_load:
        store.upsert("activity", _with_cell_key(cells), _ACTIVITY_KEY, gathered=True)
        totals = aggregate_by_customer(
            transactions, lambda df: customer_totals(activity_cells(df)), by_range=True
        )
    else:
        cells = stage(cells)
        existing_cells = store.candidates(
            "activity", _with_cell_key(cells).select(*_ACTIVITY_KEY), cells.columns
        )
        merged_cells = store.upsert(
            "activity",
            _with_cell_key(merge_cells(cells, existing_cells)),
            _ACTIVITY_KEY,
            gathered=True,
        )
        totals = (
            _compute_updated_totals(store, cells, merged_cells)
            if store.has("totals")
            else customer_totals(store.read("activity"))
        )
    totals = store.upsert("totals", totals, ["customer_id"], gathered=is_initial_load)
    store.upsert(
        "statistics", statistics_from_totals(totals), ["customer_id"], gathered=True
    )


def delete_customer_statistics(store: Store, customers: DataFrame) -> None:
    """Delete the given customers, by ``customer_id``, from all tables maintained by ``update_statistics``."""
    store.withdraw(
        "activity", store.lookup("activity", customers).select(*_ACTIVITY_KEY)
    )
    store.withdraw("totals", customers)
    store.withdraw("statistics", customers)


def refresh_features(store: Store, load: Load, settings: Settings) -> None:
    """Merge a load and refresh the ``customer_features`` table.

    The reference date and the high-value threshold change with every load, so recency and flags are
    recomputed for all customers, using only the stored statistics.
    """
    update_statistics(store, merge_transactions(store, load, settings))
    rfm = with_recency(stage(store.read("statistics")), settings.reference_date)
    store.replace(
        "customer_features", finalize_features(rfm, store.read("customers"), settings)
    )


def restate_revenue(store: Store, load: Load, settings: Settings) -> None:
    """Merge a load and overwrite the affected months in the ``monthly_revenue`` table.

    Values from the initial load are preserved in the ``previous_*`` columns, and
    ``restated`` flags rows whose transaction count has changed since then.
    """
    revenue = stage(
        with_transaction_day(merge_transactions(store, load, settings))
        .groupBy(
            month_start(col("day")).alias("month"),
            col("customer_country").alias("country"),
        )
        .agg(
            count("*").alias("transactions"), total_eur(to_cents()).alias("revenue_eur")
        )
    )
    if store.has("monthly_revenue"):
        existing_revenue = store.read("monthly_revenue").join(
            revenue, "month", "left_semi"
        )
        revenue = revenue.unionByName(existing_revenue, allowMissingColumns=True)
    else:
        revenue = revenue.withColumns(
            {f"previous_{name}": col(name) for name in ("transactions", "revenue_eur")}
        )

    monthly_revenue = revenue.groupBy("month", "country").agg(
        F.sum("transactions").alias("transactions"),
        total_eur(to_cents("revenue_eur")).alias("revenue_eur"),
        F.max("previous_transactions").alias("previous_transactions"),
        F.max("previous_revenue_eur").alias("previous_revenue_eur"),
        (F.sum("transactions") != F.max("previous_transactions"))
        .eqNullSafe(True)
        .alias("restated"),
    )
    store.upsert("monthly_revenue", monthly_revenue, ["month"], divided_by=["month"])


def _compute_updated_totals(
    store: Store, new_cells: DataFrame, merged_cells: DataFrame
) -> DataFrame:
    """Compute updated totals for the customers in ``new_cells``; ``merged_cells`` are those cells after the upsert."""
    is_daily = col("facet") == BY_DAY
    new_totals = customer_totals(
        new_cells.filter(is_daily).unionByName(
            merged_cells.filter(~is_daily).drop("cell")
        )
    )
    existing_totals = store.candidates(
        "totals", new_cells.filter(is_daily).select("customer_id")
    )
    merged_totals, metrics = stage_with_metrics(
        merge_totals(existing_totals, new_totals), inexact=count_if(~col("exact"))
    )
    exact_totals = merged_totals.filter("exact").drop("exact")
    inexact_ids = merged_totals.filter("NOT exact").select("customer_id")
    if not metrics["inexact"]:
        return exact_totals
    recomputed_totals = customer_totals(
        store.candidates("activity", inexact_ids, new_cells.columns)
    )
    return exact_totals.unionByName(
        recomputed_totals.join(inexact_ids, "customer_id", "left_semi")
    )


def _with_cell_key(cells: DataFrame) -> DataFrame:
    # Store keys must be non-null, but a cell's label and day are nullable.
    return cells.withColumn("cell", concat_ws(" ", "facet", "label", "day"))
