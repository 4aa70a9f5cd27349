"""Refund reconciliation: match refunds to purchases and compute net customer spend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from patronage.functions.columns import lookup
from patronage.functions.numbers import to_cents, convert_currency, total_eur
from patronage.functions.times import parse_timestamp
from patronage.operators.dedup import keep_first
from patronage.operators.joins import join_lookup, with_constants
from patronage.operators.quantiles import exact_quantiles, nearest_rank
from patronage.operators.running import with_running_sums
from patronage.settings import DEFAULTS, Settings
from patronage.sources.schemas import EXPORT_ORDER
from patronage.sources.scratch import checkpoint, stage

_PURCHASE_COLUMNS = ("transaction_id", "customer_id", "currency", "amount_in_eur")


def refund_ledger(
    raw_refunds: DataFrame, transactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every raw refund with its EUR credit and a ``status`` explaining any uncredited amount.

    A refund is ``invalid`` unless it has both ids and a positive amount, ``duplicate_id`` if an earlier valid row
    has its id, ``unmatched`` if it matches no final transaction, and ``unconverted`` if the match has no EUR amount.
    The rest are credited in export order up to the purchase amount; any refund that goes over is marked ``excess``.
    """
    status = coalesce("status", when(_is_valid(), "duplicate_id").otherwise("invalid"))
    return raw_refunds.join(
        _compute_refund_credits(raw_refunds, transactions, settings), "row_no", "left"
    ).select(
        "row_no",
        "refund_id",
        "transaction_id",
        "amount",
        parse_timestamp(col("timestamp")).alias("timestamp"),
        status.alias("status"),
        "customer_id",
        "refund_eur",
        "credited_eur",
    )


def compute_net_spend(
    raw_refunds: DataFrame, transactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each buyer's spend and high-value flag before and after the credits in ``refund_ledger``."""
    purchases = stage(transactions.select(*_PURCHASE_COLUMNS))
    credits = (
        _compute_refund_credits(raw_refunds, purchases, settings)
        .filter("credited_eur > 0")
        .select("customer_id", "credited_eur")
    )
    totals = (
        purchases.unionByName(credits, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(
            total_eur(to_cents()).alias("gross_spend"),
            count("credited_eur").alias("refund_count"),
            total_eur(to_cents("credited_eur")).alias("refunded_eur"),
        )
    )
    spend = checkpoint(
        totals.withColumn(
            "net_spend", (to_cents("gross_spend") - to_cents("refunded_eur")) / 100
        )
    )
    quantile_specs = {
        basis: nearest_rank(f"{basis}_spend", settings.high_value_percentile)
        for basis in ("gross", "net")
    }
    return with_constants(spend, exact_quantiles(spend, quantile_specs)).select(
        *spend.columns,
        *(
            (col(f"{basis}_spend") >= col(basis)).alias(f"high_value_{basis}")
            for basis in quantile_specs
        ),
    )


def _is_valid() -> Column:
    return (
        col("refund_id").isNotNull()
        & col("transaction_id").isNotNull()
        & (col("amount") > 0)
    )


def _compute_refund_credits(
    raw_refunds: DataFrame, transactions: DataFrame, settings: Settings
) -> DataFrame:
    """Credit each refund's first valid row. Running sums are bucketed because refunds per purchase are unbounded."""
    deduplicated = keep_first(
        raw_refunds.filter(_is_valid()), ["refund_id"], EXPORT_ORDER
    ).drop("timestamp")
    purchases = transactions.select(*_PURCHASE_COLUMNS)
    joined = join_lookup(
        deduplicated,
        purchases,
        "transaction_id",
        "left",
        spread_by="refund_id",
        key_source=raw_refunds,
    )
    rate = lookup(col("currency"), settings.rates_to_eur, "double")
    converted = joined.withColumn("refund_eur", convert_currency(col("amount"), rate))

    # Cap each refund at the purchase amount, its maximum credit, so a data entry error cannot corrupt the running sum.
    sum_exprs = {"cents": least(to_cents("refund_eur"), to_cents())}
    running_totals = with_running_sums(
        converted, ["transaction_id"], EXPORT_ORDER, sum_exprs, ["earlier"]
    )
    credited_eur = (
        least(
            to_cents("refund_eur"),
            greatest(to_cents() - col("earlier.cents"), lit(0.0)),
        )
        / 100
    )
    status = (
        when(col("customer_id").isNull(), "unmatched")
        .when(col("amount_in_eur").isNull(), "unconverted")
        .when(col("credited_eur") < col("refund_eur"), "excess")
        .otherwise("credited")
    )
    credits = running_totals.withColumn(
        "credited_eur", when(col("amount_in_eur").isNotNull(), credited_eur)
    )
    return credits.select(
        "row_no", status.alias("status"), "customer_id", "refund_eur", "credited_eur"
    )
