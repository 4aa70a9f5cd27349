"""Incremental jobs over a data directory: load the export first, then apply the feeds in batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from patronage.etl.cleaning import clean_customers, clean_transactions
from patronage.etl.enrichment import final_transactions
from patronage.features.flags import add_customer_flags, flag_changes
from patronage.features.queries import customer_flags
from patronage.features.rfm import compute_flag_inputs
from patronage.incremental import aggregates, customer_changes, erasure, ledger
from patronage.incremental.loads import (
    LOAD_ORDER,
    Load,
    apply_loads,
    split_into_loads,
    in_load_order,
)
from patronage.session import run_concurrently
from patronage.settings import Settings
from patronage.sources.schemas import TRANSACTIONS
from patronage.sources.scratch import create_scratch_folder
from patronage.sources.store import Store
from patronage.sources.tables import read_table

# Number of loads to split a feed backlog into.
FEED_LOADS = 2


def incremental_customer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the customer feed and return the cleaned customers, keeping the first valid record for each."""
    return _apply_backlog(spark, data_dir, ledger.merge_customers, "customer").read(
        "customers"
    )


def incremental_transaction_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both feeds and return the final transactions, with replays deduplicated and resolved orphans included."""
    store = _apply_backlog(
        spark, data_dir, ledger.merge_transactions, "customer", "transaction"
    )
    return ledger.read_stored_transactions(store).select(*TRANSACTIONS.names, "feed_no")


def incremental_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the feature table after each load and return the final result."""
    return _apply_backlog(
        spark, data_dir, aggregates.refresh_features, "customer", "transaction"
    ).read("customer_features")


def restate_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per month and country, restated for late-arriving transactions, alongside the original values."""
    return _apply_backlog(
        spark, data_dir, aggregates.restate_revenue, "customer", "transaction"
    ).read("monthly_revenue")


def customer_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each customer's latest valid record and return the customer master table."""
    return _apply_backlog(
        spark, data_dir, customer_changes.upsert_latest, "customer"
    ).read("current_customers")


def customer_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each customer record with its validity period (SCD Type 2)."""
    return _apply_backlog(
        spark, data_dir, customer_changes.update_history, "customer"
    ).read("customer_history")


def infer_currency_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all final transactions, inferring missing currencies from the customer's country at purchase time."""
    changelog = customer_changes.build_customer_changelog(
        _read_export_and_feed(spark, data_dir, "customer")
    )
    transactions = clean_transactions(
        _read_export_and_feed(spark, data_dir, "transaction"), LOAD_ORDER
    )
    converted = customer_changes.convert_to_eur_as_of(
        transactions.drop("category", *LOAD_ORDER),
        customer_changes.build_customer_versions(changelog),
    )
    return converted.select(
        "transaction_id",
        "customer_id",
        "timestamp",
        "version",
        "country",
        "amount",
        "currency",
        "amount_in_eur",
    )


def flag_changes_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flags that differ between a feature run on the export alone and one that includes the feeds."""

    def compute_flags_with_feeds() -> DataFrame:
        customers = clean_customers(
            _read_export_and_feed(spark, data_dir, "customer"), order=LOAD_ORDER
        )
        raw_transactions = _read_export_and_feed(spark, data_dir, "transaction")
        return add_customer_flags(
            compute_flag_inputs(
                final_transactions(raw_transactions, customers, order=LOAD_ORDER)
            )
        )

    return flag_changes(
        *run_concurrently(
            spark, lambda: customer_flags(spark, data_dir), compute_flags_with_feeds
        )
    )


def erase_inactive_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase customers inactive for a year from the stored outputs, and report the data remaining for each customer."""
    store = Store(spark, create_scratch_folder(spark, "store"))
    customers = clean_customers(read_table(spark, data_dir, "raw_customers"))
    transactions = final_transactions(
        read_table(spark, data_dir, "raw_transactions"), customers
    )
    erasure.store_outputs(store, customers, transactions)
    return erasure.verify_erasure(store, erasure.erase_inactive(store).decisions)


def _apply_backlog(
    spark: SparkSession,
    data_dir: str,
    merge: Callable[[Store, Load, Settings], object],
    *subjects: str,
) -> Store:
    export = Load.of(
        "export",
        *(read_table(spark, data_dir, f"raw_{subject}s") for subject in subjects),
    )
    feeds = [read_table(spark, data_dir, f"{subject}_feed") for subject in subjects]
    loads = [export, *split_into_loads(*feeds, count=FEED_LOADS)]
    return apply_loads(
        Store(spark, create_scratch_folder(spark, "store")), loads, merge
    )


def _read_export_and_feed(
    spark: SparkSession, data_dir: str, subject: str
) -> DataFrame:
    return in_load_order(
        read_table(spark, data_dir, f"raw_{subject}s"),
        read_table(spark, data_dir, f"{subject}_feed"),
    )
