"""Append-only tables of cleaned data. The first valid record per key is kept, so loads must be applied in order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from patronage.etl.cleaning import (
    clean_customers,
    clean_transactions,
    get_valid_transactions,
)
from patronage.etl.enrichment import (
    attach_country,
    make_country_lookup,
    has_customer,
    with_eur_amounts,
    remove_orphans,
)
from patronage.incremental.loads import LOAD_ORDER, Load
from patronage.operators.dedup import keep_first_by_range
from patronage.settings import Settings
from patronage.sources.schemas import CUSTOMERS, RAW_TRANSACTIONS
from patronage.sources.store import Store


def filter_new_rows(
    store: Store, table: str, df: DataFrame, keys: DataFrame
) -> DataFrame:
    """Return rows of ``df`` whose key is not in ``table``. ``keys`` has every key in ``df`` and is cheaper to read."""
    if not store.has(table):
        return df
    return df.join(
        store.candidates(table, keys, keys.columns), keys.columns, "left_anti"
    ).select(df.columns)


def merge_customers(store: Store, load: Load, settings: Settings) -> DataFrame:
    """Append the load's new customers to the ``customers`` table and return them."""
    cleaned = clean_customers(load.customers, settings, LOAD_ORDER).select(
        *CUSTOMERS.names, "feed_no"
    )
    new_customers = filter_new_rows(
        store, "customers", cleaned, load.customers.select("customer_id")
    )
    return store.append("customers", new_customers, ranged_by="customer_id")


def merge_transactions(store: Store, load: Load, settings: Settings) -> DataFrame:
    """Merge the load's customers and transactions, and return the newly accepted transactions.

    These are new transactions of known customers, plus earlier orphans whose customer arrives in this load.
    Orphans have their own partition, so finding them does not scan the full history. Resolved orphans remain
    in that partition, but are never reprocessed because each customer is inserted only once.
    """
    if load.transactions is None:
        raise ValueError(f"The load {load.name} has no table of transactions.")
    had_customers = store.has("customers")
    had_transactions = store.has("transactions")
    new_customers = merge_customers(store, load, settings)
    columns = [*RAW_TRANSACTIONS.names, "feed_no"]
    customer_ids = load.transactions.select("customer_id")
    if had_transactions:
        incoming = clean_transactions(load.transactions, LOAD_ORDER).select(columns)
        resolved_orphans = remove_orphans(
            store.read("transactions").filter("is_orphan"), new_customers
        ).select(columns)
        incoming = filter_new_rows(
            store, "transactions", incoming, load.transactions.select("transaction_id")
        ).union(resolved_orphans)
        customer_ids = customer_ids.union(resolved_orphans.select("customer_id"))
    else:
        incoming = keep_first_by_range(
            get_valid_transactions(load.transactions), "transaction_id", LOAD_ORDER
        )
        incoming = incoming.select(columns)

    customers = (
        store.candidates("customers", customer_ids, ["customer_id", "country"])
        if had_customers
        else new_customers
    )
    country_lookup = make_country_lookup(customers)
    enriched = with_eur_amounts(
        (
            country_lookup(incoming)
            if country_lookup
            else attach_country(incoming, customers, customer_ids)
        ),
        settings,
    )
    flagged = enriched.withColumn("is_orphan", ~has_customer())
    is_clustered = bool(country_lookup) and not had_transactions
    return _drop_orphans(
        store.append(
            "transactions",
            flagged,
            ["is_orphan"],
            "transaction_id",
            gathered=is_clustered,
        )
    )


def read_stored_transactions(store: Store) -> DataFrame:
    """Read the final transactions from all applied loads, excluding orphans."""
    return _drop_orphans(store.read("transactions"))


def _drop_orphans(transactions: DataFrame) -> DataFrame:
    return transactions.filter(~col("is_orphan")).drop("is_orphan")
