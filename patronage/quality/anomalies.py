"""Drill-down reports for the audit counts, and anomaly checks on transactions that pass cleaning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    collect_list,
    count_if,
    isnan,
    lit,
    min_by,
    rint,
    sort_array,
    struct,
    try_divide,
    when,
)

from patronage.etl.cleaning import get_valid_transactions
from patronage.etl.enrichment import select_customer_countries, has_customer
from patronage.features.activity import with_transaction_day
from patronage.functions.columns import lookup
from patronage.functions.numbers import to_cents, exceeds_with_tolerance, total_eur
from patronage.functions.times import epoch_seconds, seconds_between
from patronage.operators.joins import join_lookup
from patronage.operators.running import with_previous, with_running_sums
from patronage.settings import DEFAULTS, Settings
from patronage.sources.scratch import stage

_COMPARED_FIELDS = ("amount", "category", "currency", "customer_id", "timestamp")

# Base used to split amounts in cents into high and low parts before squaring.
_SPLIT = 2**16


def duplicate_id_conflicts(
    raw_transactions: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return one row per transaction id with multiple valid rows, listing the fields that conflict.

    Empty ``differing_fields`` indicates a harmless exact duplicate. ``lost_to_orphan`` flags a transaction that
    is dropped only because deduplication keeps an earlier row with an unknown customer.
    """
    valid = get_valid_transactions(raw_transactions)
    duplicate_ids = stage(
        valid.groupBy("transaction_id").count().filter(col("count") > 1).drop("count")
    )
    versions = (
        join_lookup(
            valid, duplicate_ids, "transaction_id", "left_semi", spread_by="row_no"
        )
        .groupBy("transaction_id", *_COMPARED_FIELDS)
        .agg(F.count("*").alias("copies"), F.min("row_no").alias("row_no"))
    )
    versions = join_lookup(
        versions,
        select_customer_countries(customers),
        "customer_id",
        "left",
        spread_by="row_no",
        key_source=valid,
    )

    def get_name_if_conflicting(name: str) -> Column:
        # Wrap the column in a struct so that the comparison is null-safe.
        return when(F.min(struct(name)) != F.max(struct(name)), name)

    return versions.groupBy("transaction_id").agg(
        F.sum("copies").alias("copies"),
        F.min("row_no").alias("kept_row_no"),
        F.count("*").alias("versions"),
        array_compact(array(*map(get_name_if_conflicting, _COMPARED_FIELDS))).alias(
            "differing_fields"
        ),
        (~min_by(has_customer(), "row_no") & bool_or(has_customer())).alias(
            "lost_to_orphan"
        ),
    )


def orphan_customer_ids(
    enriched_transactions: DataFrame, raw_customers: DataFrame
) -> DataFrame:
    """Summarize spend lost to orphan transactions per customer id, marked ``rejected`` (by cleaning) or ``unknown``."""
    orphans = (
        enriched_transactions.filter(~has_customer())
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("transactions"),
            total_eur(to_cents()).alias("lost_eur"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
    )
    raw_customer_ids = raw_customers.select(
        "customer_id", lit("rejected").alias("reason")
    ).distinct()
    orphans_with_reason = orphans.join(raw_customer_ids, "customer_id", "left").fillna(
        {"reason": "unknown"}
    )
    return orphans_with_reason.select("customer_id", "reason", *orphans.columns[1:])


def shared_emails(customers: DataFrame) -> DataFrame:
    """Return the email addresses shared by two or more cleaned customers."""
    per_country = (
        customers.filter(col("email") != "")
        .groupBy("email", "country")
        .agg(
            F.count("*").alias("customers"),
            F.min("customer_id").alias("first_customer_id"),
        )
    )
    emails = per_country.groupBy("email").agg(
        F.sum("customers").alias("customers"),
        F.min("first_customer_id").alias("first_customer_id"),
        sort_array(collect_list("country")).alias("countries"),
    )
    return emails.filter(col("customers") > 1)


def suspected_double_charges(
    transactions: DataFrame, within_seconds: int = 60
) -> DataFrame:
    """Return transactions that repeat a customer, amount and currency under a new id within ``within_seconds``."""
    charge_keys = ["customer_id", "amount", "currency"]
    charges = with_transaction_day(transactions).select(
        "transaction_id", *charge_keys, "timestamp"
    )
    charge_pairs = with_previous(
        charges, charge_keys, ["timestamp", "transaction_id"]
    ).select(
        "transaction_id",
        col("previous.transaction_id").alias("previous_transaction_id"),
        *charge_keys,
        "timestamp",
        seconds_between(col("previous.timestamp"), col("timestamp")).alias(
            "seconds_apart"
        ),
    )
    return charge_pairs.filter(col("seconds_apart") <= within_seconds)


def currency_inference_check(
    transactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each country's home-currency share of stated currencies, and its revenue with an inferred currency."""
    is_inferred = col("currency_inferred")
    home_currency = lookup(col("customer_country"), settings.home_currencies, "string")
    stated_rows = count_if(~is_inferred)
    home_rows = count_if(~is_inferred & (col("currency") == home_currency))
    return transactions.groupBy(col("customer_country").alias("country")).agg(
        stated_rows.alias("stated_rows"),
        home_rows.alias("home_currency_rows"),
        try_divide(home_rows, stated_rows).alias("home_share"),
        count_if(is_inferred).alias("inferred_rows"),
        total_eur(when(is_inferred, to_cents())).alias("inferred_eur"),
    )


def unusual_amounts(
    transactions: DataFrame, z_threshold: float = 3.0, min_prior_count: int = 5
) -> DataFrame:
    """Return transactions more than ``z_threshold`` standard deviations above the customer's prior mean amount."""
    amounts = with_transaction_day(transactions).filter(
        col("amount_in_eur").isNotNull()
    )
    epoch_second = epoch_seconds(col("timestamp")).alias("second")
    prior_stats = _with_past_moments(
        amounts.select("transaction_id", "customer_id", epoch_second, "amount_in_eur")
    )
    count = col("past_count")
    total = col("past_cents")
    stddev = col("past_deviation")
    scored = prior_stats.filter(count >= min_prior_count).select(
        "transaction_id",
        "customer_id",
        "amount_in_eur",
        count,
        (try_divide(total, count) / 100).alias("past_mean"),
        (stddev / 100).alias("past_std"),
        try_divide(count * to_cents() - total, count * stddev).alias("z_score"),
    )
    return scored.filter(
        ~isnan("z_score") & exceeds_with_tolerance(col("z_score"), lit(z_threshold))
    )


def _with_past_moments(amounts: DataFrame) -> DataFrame:
    """Add the count, sum and sample standard deviation, in cents, of each customer's strictly earlier amounts."""
    # Squaring large amounts loses cent precision in a double. Squaring the high and low parts separately
    # preserves it, so equal amounts have a standard deviation of exactly 0.
    high = rint(to_cents() / _SPLIT)
    low = to_cents() - high * _SPLIT
    terms = {
        "n": lit(1),
        "h": high,
        "l": low,
        "hh": high * high,
        "hl": high * low,
        "ll": low * low,
    }
    prior_sums = with_running_sums(
        amounts, ["customer_id"], ["second"], terms, ["earlier"]
    ).select("*", "earlier.*")
    variance_numerator = f"((n * hh - h * h) * {_SPLIT} + 2 * (n * hl - h * l)) * {_SPLIT} + (n * ll - l * l)"
    return prior_sums.selectExpr(
        *amounts.columns,
        "n AS past_count",
        f"h * {_SPLIT} + l AS past_cents",
        f"sqrt(try_divide({variance_numerator}, n * (n - 1D))) AS past_deviation",
    )
