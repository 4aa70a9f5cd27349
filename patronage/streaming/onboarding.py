"""Track each new customer's first two weeks by joining the customer and transaction streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from patronage.etl.cleaning import clean_customers, clean_transactions
from patronage.etl.enrichment import with_eur_amounts
from patronage.functions.numbers import to_cents, total_eur
from patronage.functions.times import hours_interval, time_literal
from patronage.operators.joins import join_lookup, probably_matching, filter_new_keys
from patronage.settings import DEFAULTS, Settings
from patronage.sources.schemas import FEED_ORDER
from patronage.sources.scratch import stage
from patronage.sources.store import Store
from patronage.streaming.transactions import upsert_earliest

# Purchases count within this many hours before or after a registration, since either may arrive first.
WINDOW_HOURS = 14 * 24


def union_feeds(customer_stream: DataFrame, transaction_stream: DataFrame) -> DataFrame:
    """Union the two feeds into one stream, so that a single query and checkpoint track both."""
    return customer_stream.withColumn("is_customer", lit(True)).unionByName(
        transaction_stream.withColumn("is_customer", lit(False)),
        allowMissingColumns=True,
    )


def update_onboarding(
    store: Store,
    messages: DataFrame,
    customers: DataFrame,
    settings: Settings = DEFAULTS,
) -> None:
    """Upsert the ``onboarding`` rows affected by a batch from ``union_feeds``.

    The table has one row per customer not already in ``customers``, with or without purchases.
    Both sides of the join are stored, so it does not matter which stream runs ahead.
    """
    is_first_batch = not store.has("onboarding")
    signups = clean_customers(messages.filter("is_customer"), settings, FEED_ORDER)
    signups = filter_new_keys(
        signups.select("customer_id", "country", *FEED_ORDER), customers, "customer_id"
    )
    transactions = clean_transactions(messages.filter("NOT is_customer"), FEED_ORDER)
    transactions = transactions.select(
        "transaction_id", "customer_id", "amount", "currency", "timestamp", *FEED_ORDER
    )
    registration_changes = upsert_earliest(
        store, "registrations", signups, "customer_id"
    )
    purchase_changes = upsert_earliest(
        store, "purchases", transactions, "transaction_id"
    )

    new_customers = _as_new_customers(store.read("registrations"))
    purchases = store.read("purchases")
    if not is_first_batch:
        changed_purchases = purchase_changes.signed()
        candidates = _as_new_customers(
            store.candidates("registrations", changed_purchases.select("customer_id"))
        )
        buyer_ids = _filter_registration_window(changed_purchases, candidates).select(
            "customer_id"
        )
        affected_ids = stage(
            buyer_ids.union(registration_changes.added.select("customer_id")).distinct()
        )
        new_customers = stage(
            _as_new_customers(store.lookup("registrations", affected_ids))
        )
        earliest, latest = new_customers.agg(
            F.min("registered_at"), F.max("registered_at")
        ).first()
        if earliest is None:
            return
        # Literal bounds let Parquet predicate pushdown skip purchases outside the time range.
        bounds = time_literal(earliest) - hours_interval(WINDOW_HOURS), time_literal(
            latest
        ) + hours_interval(WINDOW_HOURS)
        purchases = probably_matching(
            purchases.filter(col("timestamp").between(*bounds)), affected_ids
        )

    totals = (
        with_eur_amounts(
            _filter_registration_window(purchases, new_customers), settings
        )
        .groupBy("customer_id")
        .agg(
            count("*").alias("purchases"),
            F.min("timestamp").alias("first_purchase_at"),
            total_eur(to_cents()).alias("spend_eur"),
        )
    )
    store.upsert(
        "onboarding",
        new_customers.join(totals, "customer_id", "left").fillna(0),
        ["customer_id"],
    )


def _as_new_customers(registrations: DataFrame) -> DataFrame:
    return registrations.selectExpr(
        "customer_id", "country", "received_at AS registered_at"
    )


def _filter_registration_window(
    purchases: DataFrame, new_customers: DataFrame
) -> DataFrame:
    customer_lookup = new_customers.withColumnRenamed("country", "customer_country")
    registered_at = col("registered_at")
    window = hours_interval(WINDOW_HOURS)
    joined = join_lookup(
        purchases, customer_lookup, "customer_id", spread_by="transaction_id"
    )
    return joined.filter(
        col("timestamp").between(registered_at - window, registered_at + window)
    )
