"""Per-customer results from the transaction stream: current features and churn alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, lead, lit

from patronage.features.activity import with_transaction_day
from patronage.features.rfm import with_recency
from patronage.incremental.aggregates import (
    accumulate,
    delete_customer_statistics,
    update_statistics,
)
from patronage.operators.joins import join_lookup, probably_matching
from patronage.settings import DEFAULTS, Settings
from patronage.sources.scratch import stage
from patronage.sources.store import Store
from patronage.streaming.transactions import current_transactions, update_transactions

_CUSTOMER_DAY = ("customer_id", "day")


def update_features(
    store: Store,
    messages: DataFrame,
    customers: DataFrame,
    settings: Settings = DEFAULTS,
) -> None:
    """Upsert the statistics of the customers affected by a batch.

    A purchase cannot be retracted from a minimum or a gap incrementally, so customers with retractions are
    recomputed from their full history.
    """
    added, retracted = update_transactions(store, messages, customers, settings)
    if retracted is not None:
        recompute_ids = stage(retracted.select("customer_id").distinct())
        delete_customer_statistics(store, recompute_ids)
        incremental = join_lookup(
            added, recompute_ids, "customer_id", "left_anti", spread_by="transaction_id"
        )
        history = stage(probably_matching(current_transactions(store), recompute_ids))
        added = incremental.unionByName(
            join_lookup(
                history, recompute_ids, "customer_id", spread_by="transaction_id"
            )
        )
    update_statistics(store, added)


def current_features(store: Store, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each customer's RFM features. Recency is computed on read, so inactive customers need no update."""
    return with_recency(store.read("statistics"), settings.reference_date)


def update_alerts(
    store: Store,
    messages: DataFrame,
    customers: DataFrame,
    settings: Settings = DEFAULTS,
) -> None:
    """Maintain one row in ``churn_alerts`` for each purchase gap of at least the churn period.

    Event time is the latest purchase date in the stream. Alerts are recomputed for the customers in the batch,
    which retracts alerts invalidated by a late purchase, and for inactive customers when event time crosses
    their alert date.
    """
    changes = with_transaction_day(
        update_transactions(store, messages, customers, settings).signed()
    )
    previous_as_of = _latest_purchase_date(store)
    purchases = F.sum("sign").alias("purchases")
    accumulate(store, "calendar", changes.groupBy("day").agg(purchases), ["day"])
    days = accumulate(
        store,
        "purchase_days",
        changes.groupBy(*_CUSTOMER_DAY).agg(purchases),
        _CUSTOMER_DAY,
    )
    as_of = _latest_purchase_date(store)
    alert_date = date_add("day", settings.churn_days)

    if store.has("churn_alerts"):
        status_changed = store.read("last_purchases").filter(
            (alert_date <= as_of) != (alert_date <= previous_as_of)
        )
        affected_ids = stage(
            days.select("customer_id")
            .union(status_changed.select("customer_id"))
            .distinct()
        )
        store.withdraw("churn_alerts", affected_ids)
        days = store.lookup("purchase_days", affected_ids)

    returned_on = lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    gaps = stage(
        days.filter(col("purchases") > 0).select(
            "customer_id", "day", returned_on.alias("returned_on")
        )
    )
    store.upsert(
        "last_purchases",
        gaps.filter("returned_on IS NULL").select("customer_id", "day"),
        ["customer_id"],
    )
    alerts = gaps.filter(alert_date <= coalesce("returned_on", as_of)).select(
        "customer_id",
        col("day").alias("last_purchase_date"),
        alert_date.alias("alert_date"),
        "returned_on",
    )
    store.append("churn_alerts", alerts)


def _latest_purchase_date(store: Store) -> Column:
    """Return the latest purchase date as a literal, read from the daily counts in ``calendar``."""
    latest = None
    if store.has("calendar"):
        latest = (
            store.read("calendar").filter("purchases > 0").agg(F.max("day")).first()[0]
        )
    return lit(latest).cast("date")
