"""Mix sources to target weights using systematic sampling (Madow, 1949).

Within a source, a cumulative sum of expected copy counts plus a single random offset assigns each document an
interval. The document is sampled once per integer in that interval. Documents are ordered by size, so a source's
sampled word count differs from its target by less than the size of its largest document.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    expr,
    get,
    least,
    lit,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from patronage.llm.expressions import WORD_PATTERN, count_matches, null_to_empty
from patronage.llm.rows import build_manifest, join_manifest
from patronage.operators.joins import join_lookup
from patronage.operators.running import with_running_sums
from patronage.sources.scratch import stage

# Adds a ``weight`` column to a DataFrame with one (``source``, ``source_size``) row per source.
WeightFunction = Callable[[DataFrame], DataFrame]

# Fixed-point scale for expected copy counts, which makes their sums independent of summation order.
_UNITS = 10**12


def fixed_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Assign weights by source name. The ``None`` key matches the null source, and unlisted sources get weight 0."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("A weight cannot be negative.")
    cases = [
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", coalesce(*cases, lit(0.0)))


def cycling_weights(*weights: float) -> WeightFunction:
    """Assign ``weights`` round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_running_sums(
            sources.withColumn("place", _source_key()), [], ["place"], {"rank": lit(1)}
        )
        index = ((col("to_date.rank") - 1) % len(weights)).cast("int")
        return ranked.select(
            *sources.columns,
            get(lit([float(w) for w in weights]), index).alias("weight"),
        )

    return assign_weights


def with_source_targets(
    sources: DataFrame, budget: float = 1.0, max_epochs: float = 3.0
) -> DataFrame:
    """Add a ``target`` word count per source, allocating ``budget`` times the total word count by ``weight``.

    Each target is capped at ``max_epochs`` times ``source_size``, and the excess is iteratively redistributed to
    uncapped sources. If every source is capped, the remaining budget is unused.
    """
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = (weight > 0) & (cap <= weight * words_per_weight)
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", least(cap, weight * words_per_weight))
        words_per_weight = max(
            words_per_weight,
            (budget * total_words - (capped_words or 0)) / uncapped_weight,
        )
        prev_num_capped = num_capped


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budget: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Build a manifest with each row's ``size`` in words, ``copies``, and its source's ``source_size`` and ``target``.

    ``copies`` is ``target / source_size``, rounded up or down. Null is treated as a separate source. Null or empty
    text has size 0 and is sampled normally; a source with no words yields no copies. Ties in size are broken by a
    hash of ID, text and ``seed``, and duplicate rows are sampled separately, so the result does not depend on
    partitioning. Running sums over a large source are split across tasks.
    """
    size = count_matches(null_to_empty("text"), WORD_PATTERN)
    tiebreaker = xxhash64(lit(seed), "doc_id", "text")
    manifest = build_manifest(
        docs, source=col("source").cast("string"), size=size, lot=tiebreaker
    )
    sources = stage(manifest.groupBy("source").agg(F.sum("size").alias("source_size")))
    targets = with_source_targets(stage(weight_fn(sources)), budget, max_epochs)

    expected_copies = coalesce(
        try_divide("target", "source_size") * _UNITS, lit(0)
    ).cast("decimal(20, 0)")
    rates = targets.select(
        _source_key().alias("stratum"),
        "source_size",
        "target",
        expected_copies.alias("expected"),
    )
    joined = join_lookup(
        manifest.withColumn("stratum", _source_key()),
        rates,
        "stratum",
        spread_by="row_no",
    )
    running_sums = with_running_sums(
        joined,
        ["stratum"],
        ["size", "lot", "row_key", "row_no"],
        {"end": col("expected")},
    )
    offset = pmod(xxhash64(lit(seed), "stratum"), lit(_UNITS))
    copies = expr(f"end DIV {_UNITS} - (end - expected) DIV {_UNITS} AS copies")
    shifted = running_sums.withColumn("end", col("to_date.end") + offset)
    return shifted.select(
        "row_key", "row_no", "doc_id", "source", "size", "source_size", "target", copies
    )


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budget: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus, replicating each row of ``docs`` unchanged by its ``copies`` count from ``plan_mix``."""
    return join_manifest(
        docs, plan_mix(docs, weight_fn, budget, max_epochs, seed), copies=col("copies")
    )


def _source_key() -> Column:
    """Return a non-null join and sort key for ``source`` that orders the null source last."""
    return coalesce(concat(lit("0"), "source"), lit("1"))
