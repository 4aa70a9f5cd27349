"""Customer change tracking: latest records (SCD Type 1), version history (SCD Type 2) and as-of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_xor,
    col,
    desc,
    desc_nulls_last,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from patronage.etl.cleaning import get_valid_customers
from patronage.etl.enrichment import with_eur_amounts
from patronage.incremental.loads import Load
from patronage.operators.dedup import keep_first
from patronage.operators.joins import join_lookup
from patronage.operators.running import (
    with_previous,
    with_running_max,
    with_running_sums,
)
from patronage.settings import DEFAULTS, Settings
from patronage.sources.csv_records import MalformedInput
from patronage.sources.schemas import CUSTOMERS, FEED_ORDER, RAW_CUSTOMERS
from patronage.sources.scratch import checkpoint
from patronage.sources.store import Store

_TRACKED_COLUMNS = ("country", "signup_date", "email")


def upsert_latest(store: Store, load: Load, settings: Settings) -> None:
    """Upsert each customer's latest valid record into ``current_customers``. Loads may arrive in any order.

    Raises:
        MalformedInput: If the store already has a different export; see ``_ensure_single_export``.
    """
    _ensure_single_export(store, load)
    newest_first = [desc_nulls_last("received_at"), desc("feed_no"), "row_no"]
    latest = keep_first(
        get_valid_customers(load.customers, settings), ["customer_id"], newest_first
    ).select(*CUSTOMERS.names, "feed_no", col("received_at").alias("updated_at"))
    if store.has("current_customers"):
        sequence_key = struct("updated_at", "feed_no")
        stored_sequence_key = col("stored")
        existing = store.candidates(
            "current_customers", load.customers.select("customer_id")
        )
        joined = latest.join(
            existing.select("customer_id", sequence_key.alias("stored")),
            "customer_id",
            "left",
        )
        latest = joined.filter(
            stored_sequence_key.isNull() | (sequence_key > stored_sequence_key)
        ).drop("stored")
    store.upsert("current_customers", latest, ["customer_id"])


def build_customer_changelog(
    raw_customers: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each customer's first valid export row and their deduplicated valid feed messages.

    ``raw_customers`` must include the ``LOAD_ORDER`` columns.
    """
    changelog = keep_first(
        get_valid_customers(raw_customers, settings),
        ["customer_id", "feed_no"],
        ["row_no"],
    )
    return changelog.select(*CUSTOMERS.names, *FEED_ORDER)


def build_customer_versions(changelog: DataFrame) -> DataFrame:
    """Build an SCD Type 2 version for each changelog entry that differs from the customer's previous entry.

    ``valid_from`` is null for the export row. ``valid_to`` is exclusive, and null for the current version.
    """
    previous = col("previous")
    has_changed = previous.isNull() | (
        struct(*_TRACKED_COLUMNS)
        != struct(*(previous[name] for name in _TRACKED_COLUMNS))
    )
    changes = (
        with_previous(changelog, ["customer_id"], FEED_ORDER, carry=_TRACKED_COLUMNS)
        .filter(has_changed)
        .drop("previous")
    )
    versioned = with_running_sums(
        changes, ["customer_id"], FEED_ORDER, {"version": lit(1)}
    )
    return _with_validity_periods(
        checkpoint(versioned.select(*changes.columns, "to_date.version"))
    )


def update_history(store: Store, load: Load, settings: Settings) -> None:
    """Close superseded versions and insert new ones in ``customer_history``; unchanged versions are not rewritten.

    The changelog is also stored, so that out-of-order messages can be sequenced correctly.

    Raises:
        MalformedInput: If the store already has a different export; see ``_ensure_single_export``.
    """
    _ensure_single_export(store, load)
    incoming = build_customer_changelog(load.customers, settings)
    if not store.has("customer_entries"):
        changelog = store.append("customer_entries", incoming)
        # An export has one entry per customer, so no sorting is needed.
        is_export_only = changelog.filter(col("feed_no").isNotNull()).isEmpty()
        first_versions = changelog.withColumn("version", lit(1).cast("bigint"))
        store.append(
            "customer_history",
            (
                _with_validity_periods(first_versions)
                if is_export_only
                else build_customer_versions(changelog)
            ),
        )
        return

    affected_ids = checkpoint(incoming.select("customer_id").distinct())
    existing_entries, existing_versions = (
        join_lookup(
            store.candidates(table, affected_ids),
            affected_ids,
            "customer_id",
            "left_semi",
            spread_by=column,
        )
        for table, column in [
            ("customer_entries", "feed_no"),
            ("customer_history", "version"),
        ]
    )
    # A struct makes the join key null-safe, which is needed because export rows have a null ``feed_no``.
    join_key = struct("customer_id", "feed_no")
    new_entries = incoming.withColumn("entry", join_key).join(
        existing_entries.select(join_key.alias("entry")), "entry", "left_anti"
    )
    appended_entries = store.append("customer_entries", new_entries.drop("entry"))
    versions = build_customer_versions(existing_entries.unionByName(appended_entries))
    store.upsert(
        "customer_history",
        versions.exceptAll(existing_versions),
        ["customer_id", "version"],
    )


def convert_to_eur_as_of(
    transactions: DataFrame, versions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Infer currencies and convert cleaned transactions to EUR using the ``version`` and ``country`` at purchase time.

    A customer's first version also applies to earlier and undated purchases. Orphan transactions are dropped.
    The as-of join unions both inputs into one timeline, avoiding row explosion for customers with many of each.
    """
    changes = versions.select(
        "customer_id",
        when(col("version") > 1, col("valid_from")).alias("timestamp"),
        struct("version", col("country").alias("customer_country")).alias("change"),
    )
    timeline = transactions.unionByName(changes, allowMissingColumns=True)
    enriched = (
        with_running_max(timeline, ["customer_id"], ["timestamp"], "change")
        .filter(col("change").isNull() & col("highest").isNotNull())
        .select(*transactions.columns, "highest.*")
    )
    return with_eur_amounts(enriched, settings).withColumnRenamed(
        "customer_country", "country"
    )


def _ensure_single_export(store: Store, load: Load) -> None:
    """Exported rows carry no time, so a second export has no place among the messages. The same one may come again."""
    row_hash = xxhash64(to_json(struct("row_no", *RAW_CUSTOMERS.names)))
    digest = (
        load.customers.filter(col("feed_no").isNull()).agg(bit_xor(row_hash)).first()[0]
    )
    if digest is None:
        return
    if not store.has("export"):
        store.append(
            "export",
            store.spark.sql("SELECT bigint(:digest) AS digest", {"digest": digest}),
        )
    elif store.read("export").first().digest != digest:
        raise MalformedInput(
            f"The load {load.name} is a second export. Send changes as messages or use a new store."
        )


def _with_validity_periods(versioned: DataFrame) -> DataFrame:
    versions = versioned.select(
        "customer_id",
        "version",
        *_TRACKED_COLUMNS,
        col("received_at").alias("valid_from"),
    )
    end_times = versions.filter("version > 1").selectExpr(
        "customer_id", "version - 1 AS version", "valid_from AS valid_to"
    )
    history = versions.join(end_times, ["customer_id", "version"], "left")
    return history.withColumn("is_current", col("valid_to").isNull())
