"""Joins that handle key skew and check table sizes before broadcasting."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    get,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from patronage.functions.columns import verbatim
from patronage.session import get_shuffle_partitions

# Hot keys are detected by sampling. Counts below the minimum could be sampling noise.
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLE_COUNT = 3

# Bloom filters are capped at 2**22 words. The false positive rate is 0.3% at 10 million keys, 9% at 50 million.
_FILTER_WORD_BITS = 22
KEYS_PER_FILTER = 2**24

# When the key count is known, the filter is sized for a false positive rate of about 2%.
_KEYS_PER_WORD = 6
_MIN_FILTER_WORDS = 2**12

# A filter sized this way is dense, so its words are broadcast in arrays. One row per word would double its size.
_WORDS_PER_ROW = 32

# A packed lookup uses about 12 bytes per key, so this limit caps it at roughly 200 MB.
_MAX_PACKED_KEYS = 2**24
_MAX_PACKED_LABELS = 127
_KEYS_PER_PACK = 32
_PACKING_GAIN = 8


def with_constants(rows: DataFrame, constants: DataFrame) -> DataFrame:
    """Add the columns of ``constants`` (at most one row) to every row using a scalar subquery."""
    subquery = constants.select(struct("*")).scalar()
    return (
        rows.withColumn("_constants", subquery)
        .select("*", "_constants.*")
        .drop("_constants")
    )


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread_by: str,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join a fact table to a lookup with few rows per key; ``how`` is inner, left, left_semi or left_anti.

    Spark broadcasts the lookup if it is within the session's broadcast threshold. Otherwise, hot keys are
    salted with a hash of the ``spread_by`` column, and only their lookup rows are replicated. Hot keys are
    estimated from ``key_source``, which can be any table that is cheaper to scan than ``facts`` and has a
    similar key distribution. The estimate affects performance only, not correctness.
    """
    if fits_broadcast(lookup):
        return facts.join(lookup, key, how)

    # Round salt counts up to powers of two, so any number of hot keys needs only a few hash set lookups.
    keys_by_salt_count = defaultdict(list)
    for hot_key, count in compute_hot_key_splits(key_source or facts, key).items():
        keys_by_salt_count[2 ** (count - 1).bit_length()].append(hot_key)
    salt_count = coalesce(
        *(
            when(col(key).isin(keys), count)
            for count, keys in keys_by_salt_count.items()
        ),
        lit(1),
    )
    # Null keys never match, so those rows can go to any partition.
    salt = when(col(key).isNull(), F.hash(spread_by)).otherwise(
        pmod(F.hash(spread_by), salt_count)
    )
    salted_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), salt_count - 1))
    )
    return (
        facts.withColumn("_salt", salt)
        .join(salted_lookup, [key, "_salt"], how)
        .drop("_salt")
    )


def packed_lookup(
    lookup: DataFrame, key: str, label_col: str
) -> Callable[[DataFrame], DataFrame] | None:
    """Return a function that left-joins a fact table to ``lookup`` without shuffling the fact table.

    ``lookup`` must be materialized, with one string label per key. Keys are broadcast in short arrays and labels
    are dictionary-encoded as one byte, which uses far less memory than one row per key. Returns None if there
    are too many keys or distinct labels to pack.
    """
    if fits_broadcast(lookup, _PACKING_GAIN):
        return lambda facts: facts.join(lookup, key, "left")
    label_counts = dict(lookup.groupBy(label_col).count().take(_MAX_PACKED_LABELS + 1))
    if (
        len(label_counts) > _MAX_PACKED_LABELS
        or sum(label_counts.values()) > _MAX_PACKED_KEYS
    ):
        return None

    labels = lit(sorted(label for label in label_counts if label is not None)).cast(
        "array<string>"
    )
    key_hash = xxhash64(col(key).cast(lookup.schema[key].dataType))
    bucket_id = pmod(key_hash, lit(sum(label_counts.values()) // _KEYS_PER_PACK + 1))
    entry = struct(
        col(key).alias("key"),
        array_position(labels, col(label_col)).cast("tinyint").alias("label"),
    )
    entries = lookup.groupBy(bucket_id.alias("_pack")).agg(
        sort_array(collect_list(entry)).alias("entries")
    )
    buckets = entries.selectExpr(
        "_pack", "entries.key AS _keys", "entries.label AS _labels"
    )
    label_code = get(
        buckets["_labels"], array_position(buckets["_keys"], col(key)).cast("int") - 1
    )

    def join_labels(facts: DataFrame) -> DataFrame:
        joined = facts.join(broadcast(buckets), bucket_id == buckets["_pack"], "left")
        non_key_cols = [verbatim(name) for name in facts.columns if name != key]
        return joined.select(
            key, *non_key_cols, get(labels, label_code - 1).alias(label_col)
        )

    return join_labels


def semi_join(stored: DataFrame, lookup: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the ``stored`` rows whose key is in ``lookup``, prefiltering a large table to reduce the shuffle.

    Neither side should have a hot key.
    """
    keys = lookup.select(*key)
    if not fits_broadcast(keys) and not fits_broadcast(stored):
        stored = probably_matching(stored, keys)
    return stored.join(keys, list(key), "left_semi").select(stored.columns)


def probably_matching(
    stored: DataFrame, keys: DataFrame, distinct_keys: int | None = None
) -> DataFrame:
    """Filter ``stored`` to the rows matching ``keys`` without shuffling it. May return false positives.

    ``keys`` contains only the join key columns. If it is too large to broadcast, a bounded-size Bloom filter is
    broadcast instead. Given a ``distinct_keys`` estimate, the filter is sized accordingly and is used for all
    but small key sets.
    """
    if (distinct_keys or 0) <= _MIN_FILTER_WORDS * _KEYS_PER_WORD and fits_broadcast(
        keys
    ):
        return stored.join(keys, keys.columns, "left_semi").select(stored.columns)
    return _apply_bloom_filter(stored, keys, "left_semi", distinct_keys)


def anti_join(stored: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the ``stored`` rows with no match in ``keys``, a materialized table of join key columns.

    If ``keys`` is too large to broadcast, ``stored`` is scanned twice so that only Bloom filter hits are shuffled.
    """
    if fits_broadcast(keys):
        return stored.join(keys, keys.columns, "left_anti").select(stored.columns)
    false_positives = _apply_bloom_filter(stored, keys, "left_semi").join(
        keys, keys.columns, "left_anti"
    )
    return _apply_bloom_filter(stored, keys, "left_anti").unionByName(false_positives)


def filter_new_keys(rows: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is not in ``stored``. ``rows`` should have one row per key."""
    existing_keys = stored.select(key)
    if not fits_broadcast(existing_keys):
        existing_keys = semi_join(existing_keys, rows, [key])
    return rows.join(existing_keys, key, "left_anti").select(rows.columns)


def fits_broadcast(rows: DataFrame, size_factor: int = 1) -> bool:
    """Check whether Spark's size estimate times ``size_factor`` is within the broadcast threshold. Runs no job."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        size_factor
        * int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


def compute_hot_key_splits(rows: DataFrame, key: str) -> dict[object, int]:
    """Return the number of splits for each hot key, targeting about an eighth of a partition per split.

    A key is hot if it fills at least a quarter of a partition, so there are at most four per shuffle partition.
    """
    counts = (
        rows.select(key).dropna().sample(_SAMPLE_FRACTION, seed=0).groupBy(key).count()
    )
    counts_with_total = with_constants(
        counts, counts.agg(F.sum("count").alias("total"))
    )
    num_splits = floor(
        col("count") / col("total") * 8 * get_shuffle_partitions(rows.sparkSession)
    )
    hot_keys = counts_with_total.filter(
        (col("count") >= _MIN_SAMPLE_COUNT) & (num_splits > 1)
    ).select(key, num_splits.alias("parts"))
    return dict(hot_keys.collect())


def is_null_or_hot_key(rows: DataFrame, key: str) -> Column:
    """Return a predicate for null or hot keys, whose rows should be reduced before partitioning by key."""
    hot_keys = [] if fits_broadcast(rows) else sorted(compute_hot_key_splits(rows, key))
    return col(key).isNull() | col(key).isin(hot_keys)


def _apply_bloom_filter(
    stored: DataFrame, keys: DataFrame, how: str, distinct_keys: int | None = None
) -> DataFrame:
    """Semi-join or anti-join ``stored`` against a Bloom filter built from ``keys``."""
    key_hash = xxhash64(*keys.columns)
    word_index = shiftrightunsigned(key_hash, 64 - _FILTER_WORD_BITS)
    if distinct_keys is not None:
        num_words = min(
            max(distinct_keys // _KEYS_PER_WORD, _MIN_FILTER_WORDS),
            2**_FILTER_WORD_BITS,
        )
        word_index = pmod(key_hash, lit(num_words))
    bits = (
        call_function("shiftleft", lit(1).cast("bigint"), F.hash(key_hash, lit(i)))
        for i in range(3)
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    cast_keys = keys.select(
        *(col(name).cast(stored.schema[name].dataType) for name in keys.columns)
    )
    bloom_filter = cast_keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    join_condition = word_index == col("_word")
    word_bits = col("_bits")
    if distinct_keys is not None:
        bloom_filter, join_condition, word_bits = _pack_filter_words(
            bloom_filter, word_index
        )
    return stored.join(
        broadcast(bloom_filter),
        join_condition & (word_bits.bitwiseAND(mask) == mask),
        how,
    )


def _pack_filter_words(
    bloom_filter: DataFrame, word_index: Column
) -> tuple[DataFrame, Column, Column]:
    """Return the filter with its words packed into arrays, plus the join condition and bits for ``word_index``."""
    grouped = bloom_filter.groupBy(expr(f"_word DIV {_WORDS_PER_ROW}").alias("_row"))
    slots = grouped.agg(
        expr(
            f"map_from_entries(collect_list((int(_word % {_WORDS_PER_ROW}), _bits))) slots"
        )
    )
    packed_filter = slots.selectExpr(
        "_row",
        f"transform(sequence(0, {_WORDS_PER_ROW - 1}), i -> nvl(slots[i], 0)) _bits",
    )
    join_condition = floor(word_index / _WORDS_PER_ROW) == col("_row")
    return (
        packed_filter,
        join_condition,
        get("_bits", (word_index % _WORDS_PER_ROW).cast("int")),
    )
