"""Data retention: erase long-inactive customers from the stored outputs while preserving their revenue."""

from __future__ import annotations

import logging
from functools import partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, lit, when

from patronage.features.activity import latest_day
from patronage.features.flags import is_high_value
from patronage.features.table import customer_features
from patronage.functions.times import calendar_days
from patronage.operators.joins import join_lookup
from patronage.plans.cleaning_job import CUSTOMERS_OUTPUT, TRANSACTIONS_OUTPUT
from patronage.plans.feature_job import FEATURES_OUTPUT
from patronage.settings import DEFAULTS, Settings
from patronage.sources.schemas import CUSTOMERS, TRANSACTIONS
from patronage.sources.scratch import stage
from patronage.sources.store import Store

log = logging.getLogger(__name__)


class ErasureResult(NamedTuple):
    """Per-customer erasure decisions, and the stale directories that may still contain erased data."""

    decisions: DataFrame
    leftovers: list[str]


def store_outputs(
    store: Store,
    customers: DataFrame,
    transactions: DataFrame,
    settings: Settings = DEFAULTS,
) -> None:
    """Overwrite the three output tables with cleaned customers, final transactions and the derived features."""

    def write_outputs() -> None:
        stored_customers = store.replace(
            CUSTOMERS_OUTPUT, customers.select(CUSTOMERS.names)
        )
        stored_transactions = store.replace(
            TRANSACTIONS_OUTPUT, transactions.select(TRANSACTIONS.names)
        )
        store.replace(
            FEATURES_OUTPUT,
            customer_features(stored_customers, stored_transactions, settings),
        )

    store.apply(f"outputs-{uuid4().hex}", write_outputs)


def erase_inactive(
    store: Store, retention_days: int = 365, settings: Settings = DEFAULTS
) -> ErasureResult:
    """Erase customers with no signup or purchase within ``retention_days`` of the reference date.

    Deletes their customer and feature rows, nulls ``customer_id`` on their transactions, and recomputes the
    high-value flag for the remaining customers. The three tables are updated atomically, and are left unchanged
    if there is nobody to erase. Older copies written by ``store`` are deleted. The library never deletes data
    from other runs, so those copies are returned as ``leftovers`` and must be removed to complete the erasure.
    """
    if retention_days < 1:
        raise ValueError("retention_days must be at least 1.")
    by_customer = store.read(TRANSACTIONS_OUTPUT).groupBy("customer_id")
    activity = stage(
        by_customer.agg(
            count("*").alias("transactions"),
            F.max("timestamp").cast("date").alias("day"),
        )
    )
    reference_date = (
        lit(settings.reference_date)
        if settings.reference_date
        else latest_day(activity)
    )
    decisions = stage(
        store.read(CUSTOMERS_OUTPUT)
        .join(activity, "customer_id", "left")
        .withColumn("last_activity", greatest("signup_date", "day"))
        .withColumn(
            "erased",
            (
                calendar_days(col("last_activity"), reference_date) >= retention_days
            ).eqNullSafe(True),
        )
        .withColumn(
            "unlinked_transactions", expr("if(erased, nvl(transactions, 0), 0)")
        )
        .select("customer_id", "last_activity", "erased", "unlinked_transactions")
    )
    erased = decisions.filter("erased").select("customer_id", "erased")
    if not erased.isEmpty():
        store.apply(f"erasure-{uuid4().hex}", partial(_erase, store, erased, settings))
    if stale_paths := store.expire():
        log.warning(
            "Remove these folders of earlier runs to complete the erasure: %s",
            ", ".join(stale_paths),
        )
    return ErasureResult(decisions, stale_paths)


def verify_erasure(store: Store, decisions: DataFrame) -> DataFrame:
    """Join each decision to the customer's remaining data: linked transaction count, email and high-value flag."""
    linked_counts = (
        store.read(TRANSACTIONS_OUTPUT)
        .groupBy("customer_id")
        .agg(count("*").alias("linked_transactions"))
    )
    return (
        decisions.join(linked_counts, "customer_id", "left")
        .join(
            store.read(CUSTOMERS_OUTPUT).select("customer_id", "email"),
            "customer_id",
            "left",
        )
        .join(
            store.read(FEATURES_OUTPUT).select("customer_id", "is_high_value"),
            "customer_id",
            "left",
        )
        .fillna(0, ["linked_transactions"])
    )


def _erase(store: Store, erased: DataFrame, settings: Settings) -> None:
    store.replace(
        CUSTOMERS_OUTPUT,
        store.read(CUSTOMERS_OUTPUT).join(erased, "customer_id", "left_anti"),
    )

    flagged = join_lookup(
        store.read(TRANSACTIONS_OUTPUT),
        erased,
        "customer_id",
        "left",
        spread_by="transaction_id",
    )
    unlinked = flagged.withColumn(
        "customer_id", when(col("erased").isNull(), col("customer_id"))
    )
    store.replace(TRANSACTIONS_OUTPUT, unlinked.select(TRANSACTIONS.names))

    retained = stage(
        store.read(FEATURES_OUTPUT).join(erased, "customer_id", "left_anti")
    )
    store.replace(
        FEATURES_OUTPUT,
        retained.withColumn("is_high_value", is_high_value(retained, settings)),
    )
