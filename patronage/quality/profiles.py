"""Exact profiles and distributions of the cleaned tables. These are informational and never fail a job.

Transactions are profiled at the ``cleaned`` stage. Those that have been through currency inference, and so
have a ``currency_inferred`` column, are also profiled at the ``inferred`` stage.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    inline,
    least,
    lit,
    map_from_arrays,
    posexplode,
    sort_array,
    struct,
    when,
)

from patronage.etl.enrichment import original_currency
from patronage.functions.columns import alias_columns
from patronage.functions.numbers import round_half_even, total_count
from patronage.operators.joins import fits_broadcast, join_lookup, with_constants
from patronage.operators.quantiles import exact_quantiles, median
from patronage.settings import MISSING
from patronage.sources.scratch import stage, stage_with_totals

_LABEL_COLUMNS = ("currency", "currency_inferred", "category")


class TransactionCounts(NamedTuple):
    """Row counts (``len``) for three grouping sets, plus a totals row. All transaction reports derive from these."""

    labels: DataFrame
    customers: DataFrame
    amounts: DataFrame
    totals: DataFrame

    @classmethod
    def of(cls, transactions: DataFrame) -> TransactionCounts:
        """Count by currency and category, by customer and by amount in a single pass, and materialize the counts."""
        label_cols = [name for name in _LABEL_COLUMNS if name in transactions.columns]
        # Only the low-cardinality label grouping set carries timestamps through the shuffle.
        set_ids = {
            **dict.fromkeys([*label_cols, "timestamp"], 0),
            "customer_id": 1,
            "amount": 2,
        }
        exploded = transactions.select(*set_ids, explode(lit([0, 1, 2])).alias("way"))
        exploded = exploded.withColumns(
            {name: when(col("way") == i, col(name)) for name, i in set_ids.items()}
        )
        grouped = exploded.groupBy(*label_cols, "customer_id", "amount", "way")
        counts = grouped.agg(
            count("*").alias("len"),
            expr("min(timestamp) first"),
            expr("max(timestamp) last"),
        )
        staged, totals = stage_with_totals(counts, ["way"], **_total_aggregates(counts))
        return cls(*(staged.filter(col("way") == i) for i in range(3)), totals)


def label_counts(transactions: DataFrame) -> DataFrame:
    """Count transactions by currency and category only, which is sufficient for the distributions."""
    return transactions.groupBy(
        [name for name in _LABEL_COLUMNS if name in transactions.columns]
    ).agg(expr("count(*) len"))


def customer_profile(customers: DataFrame) -> DataFrame:
    """Summarize row count, countries, signup range, and null and duplicate emails. Null counts as one email."""
    null_emails = count_if(col("email").isNull())
    distinct_emails = count_distinct("email") + least(null_emails, lit(1))
    totals = customers.agg(
        count("*").alias("total_customers"),
        F.min("signup_date").cast("string").alias("min_signup_date"),
        F.max("signup_date").cast("string").alias("max_signup_date"),
        null_emails.alias("null_emails"),
        (count("*") - distinct_emails).alias("duplicate_emails"),
    )
    countries = customers.agg(_collect_sorted_set(col("country"))).scalar()
    return totals.select(
        "total_customers", countries.alias("countries"), *totals.columns[1:]
    )


def transaction_statistics(counts: TransactionCounts) -> DataFrame:
    """Return one row of summary statistics per stage. Amounts are unconverted and mix currencies.

    The stages differ only in their currencies, so everything else is computed once for both.
    """
    stages = [
        f"struct('{name}' AS stage, na_{name} AS na_currency_count)"
        for name in _currency_by_stage(counts.labels)
    ]
    quantiles = {"amount_median": median("amount")}
    is_large = not fits_broadcast(counts.amounts)
    statistics = with_constants(
        counts.totals,
        exact_quantiles(counts.amounts, quantiles, weight="len", refine=is_large),
    )
    amount_cols = ("amount_min", "amount_max", "amount_mean", "amount_median")
    return statistics.selectExpr("*", f"inline(array({', '.join(stages)}))").select(
        "stage",
        "total_transactions",
        "unique_customers",
        *(round_half_even(col(name), 2).alias(name) for name in amount_cols),
        "min_timestamp",
        "max_timestamp",
        "na_currency_count",
        "na_category_count",
    )


def transaction_profile(transactions: DataFrame) -> DataFrame:
    """Return ``transaction_statistics`` with the distinct ``currencies`` and ``categories`` as sorted arrays.

    Each array must fit in a single row. For high-cardinality free text, use the distributions (one row per value).
    """
    counts = TransactionCounts.of(transactions)
    currencies = _currency_by_stage(transactions)
    by_stage = map_from_arrays(
        lit(list(currencies)), array(*map(_collect_sorted_set, currencies.values()))
    )
    distinct_values = counts.labels.agg(
        *alias_columns(
            {"currencies": by_stage, "categories": _collect_sorted_set(col("category"))}
        )
    )
    statistics = transaction_statistics(counts)
    leading_cols = statistics.columns[:3]
    other_cols = statistics.columns[3:]
    # Only the fixed-size statistics are passed as a scalar subquery. The arrays stay on the executors.
    stages = statistics.agg(collect_list(struct("*")).alias("stages"))
    profile = with_constants(distinct_values, stages).select("*", inline("stages"))
    return profile.select(
        *leading_cols,
        col("currencies")[col("stage")].alias("currencies"),
        "categories",
        *other_cols,
    )


def country_distribution(customers: DataFrame) -> DataFrame:
    """Count customers per country, numbered alphabetically. The result has at most one row per valid country."""
    counts = customers.groupBy("country").agg(count("*").alias("len"))
    sorted_counts = counts.agg(
        _collect_sorted_set(struct("country", "len")).alias("countries")
    )
    return sorted_counts.select(posexplode("countries")).selectExpr(
        "col.*", "pos + 1L AS position"
    )


def currency_distribution(counts_by_label: DataFrame) -> DataFrame:
    """Rank currencies within each stage by descending transaction count, from ``label_counts``. Ties share a rank."""
    stage_structs = [
        struct(lit(name).alias("stage"), currency.alias("currency"))
        for name, currency in _currency_by_stage(counts_by_label).items()
    ]
    return _rank_by_count(
        counts_by_label.select(inline(array(*stage_structs)), "len"),
        ["stage"],
        "currency",
    )


def category_distribution(counts_by_label: DataFrame) -> DataFrame:
    """Rank categories by descending transaction count, from ``label_counts``. Ties share a rank."""
    return _rank_by_count(counts_by_label, [], "category")


def _total_aggregates(counts: DataFrame) -> dict[str, Column]:
    def count_missing(label: Column) -> Column:
        return total_count(when(label == MISSING, col("len")))

    return {
        "total_transactions": expr("coalesce(sum(if(way = 0, len, 0)), 0)"),
        "unique_customers": count("customer_id"),
        "amount_min": F.min("amount"),
        "amount_max": F.max("amount"),
        "amount_mean": expr("sum(amount * len) / sum(if(amount IS NULL, NULL, len))"),
        "min_timestamp": expr("string(min(first))"),
        "max_timestamp": expr("string(max(last))"),
        "na_category_count": count_missing(col("category")),
        **{
            f"na_{name}": count_missing(currency)
            for name, currency in _currency_by_stage(counts).items()
        },
    }


def _rank_by_count(
    counts_by_label: DataFrame, group_cols: Sequence[str], label_col: str
) -> DataFrame:
    # Free text has too many values for a ranking window, so rank the distinct counts: at most ~sqrt(2n) for n rows.
    counts = stage(
        counts_by_label.groupBy(*group_cols, label_col).agg(F.sum("len").alias("len"))
    )
    join_key = concat_ws(" ", *group_cols, "len").alias("size")
    rank_offset = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy(desc("len"))
    ) - col("count")
    ranks = (
        counts.groupBy(*group_cols, "len")
        .count()
        .coalesce(1)
        .select(join_key, (rank_offset + 1).alias("position"))
    )
    ranked = join_lookup(
        counts.select("*", join_key), ranks, "size", spread_by=label_col
    ).drop("size")
    return ranked.orderBy(*group_cols, "position", label_col)


def _currency_by_stage(transactions: DataFrame) -> dict[str, Column]:
    if "currency_inferred" not in transactions.columns:
        return {"cleaned": col("currency")}
    return {"cleaned": original_currency(), "inferred": col("currency")}


def _collect_sorted_set(value: Column) -> Column:
    return sort_array(collect_set(value))
