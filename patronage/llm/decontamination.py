"""Detect and remove benchmark contamination in training documents using exact word n-gram matching.

The benchmark's normalized n-grams are broadcast as a hash set. Each sliding window of each document is looked up
map-side, and hash matches are verified against the n-gram text, so only true matches are shuffled. Every step
uses built-in Spark functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    element_at,
    expr,
    flatten,
    least,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from patronage.llm.expressions import let, lower_ascii, null_to_empty
from patronage.llm.rows import row_key, unpack_rows, pack_row
from patronage.operators.joins import anti_join
from patronage.sources.scratch import stage

# Every non-alphanumeric ASCII character is a word delimiter.
_DELIMITERS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"

# Prefix filter: a full window is hashed only if its first words match the prefix of a benchmark n-gram.
_PREFIX_WORDS = 3

# Overhead per hash set entry, excluding the n-gram text and item ID.
_ENTRY_BYTES = 96
MAX_BROADCAST_BYTES = 128 * 2**20


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 13,
    min_percent: int = 5,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add columns describing each document's overlap with the ``benchmark`` items (``item_id``, ``text``).

    A word matches if it is part of an occurrence of ``ngram_size`` consecutive words from an item, or of an entire
    shorter item. Matching ignores ASCII case. The added columns are ``n_words``, ``hit_words`` (one-based positions
    of matched words), ``n_hit``, ``item_ids`` (sorted strings) and ``contaminated``, which is true if there are
    matches and they cover at least ``min_percent`` percent of the words.

    Null or empty text in either table has no words. Items with a null ID still match but are omitted from
    ``item_ids``. Duplicate items count once, and duplicate documents are preserved. If the benchmark n-grams exceed
    ``max_broadcast_bytes``, they are broadcast in chunks, with one pass over the documents per chunk.
    """
    # Count words before the join so that no text is shuffled when the caller selects only the metrics.
    counted = _pack_with_text_key(docs).withColumn(
        "n_words", size(_split_on_delimiters(null_to_empty("row.text"))).cast("bigint")
    )
    joined = _join_matches(
        counted, _find_matches(docs, benchmark, ngram_size, max_broadcast_bytes)
    )
    result_columns = {
        "hit_words": coalesce("hit_words", array()),
        "n_hit": coalesce("n_hit", lit(0)),
        "item_ids": coalesce("item_ids", array()),
        "contaminated": coalesce(
            100 * col("n_hit") >= min_percent * col("n_words"), lit(False)
        ),
    }
    return unpack_rows(joined.withColumns(result_columns), ["n_words", *result_columns])


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop the rows that ``with_contamination`` would flag as contaminated, leaving the rest unchanged."""
    matches = _find_matches(docs, benchmark, ngram_size, MAX_BROADCAST_BYTES)
    contaminated_keys = stage(
        matches.filter(100 * col("n_hit") >= min_percent * col("n_words")).select(
            "text_key"
        )
    )
    return unpack_rows(anti_join(_pack_with_text_key(docs), contaminated_keys))


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 13
) -> DataFrame:
    """Remove matched words and their trailing delimiters from ``text``, keeping all rows and preserving nulls."""

    def drop_matched_words(segments: Column) -> Column:
        unmatched_positions = array_except(
            sequence(lit(1), size(segments)), col("hit_words")
        )
        return array_join(
            transform(
                unmatched_positions, lambda position: element_at(segments, position)
            ),
            "",
        )

    text = col("row.text")
    leading_delimiters = regexp_extract(text, rf"\A[{_DELIMITERS}]*", 0)
    segments = regexp_extract_all(text, lit(f"[^{_DELIMITERS}]+[{_DELIMITERS}]*"), 0)
    cleaned_text = when(col("hit_words").isNull(), text).otherwise(
        concat(leading_delimiters, let(segments, drop_matched_words))
    )
    joined = _join_matches(
        _pack_with_text_key(docs),
        _find_matches(docs, benchmark, ngram_size, MAX_BROADCAST_BYTES),
    )
    return unpack_rows(
        joined.select(col("row").withField("text", cleaned_text).alias("row"))
    )


def _join_matches(keyed_docs: DataFrame, matches: DataFrame) -> DataFrame:
    # Staging gives the matches a known size, so Spark can broadcast them if they fit or else split skewed keys.
    return keyed_docs.join(stage(matches.drop("n_words")), "text_key", "left")


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int, max_broadcast_bytes: int
) -> DataFrame:
    """Return one row per distinct (``doc_id``, ``text``) pair with at least one benchmark match."""
    if ngram_size < 1:
        raise ValueError("A window needs at least one word.")
    ngrams = stage(_build_benchmark_ngrams(benchmark, ngram_size))
    entry_bytes = (
        octet_length("gram") + octet_length(null_to_empty("item_id")) + _ENTRY_BYTES
    )
    total_bytes, min_width = ngrams.agg(F.sum(entry_bytes), F.min("width")).first()
    num_chunks = (total_bytes or 0) // max_broadcast_bytes + 1
    prefix_length = min(min_width or 1, _PREFIX_WORDS)

    chunk_id = pmod(xxhash64("item_id", "gram"), lit(num_chunks))
    chunk_matches = [
        _find_ngram_occurrences(docs, ngrams.filter(chunk_id == i), prefix_length)
        for i in range(num_chunks)
    ]
    # Stage every pass except the last so that only one broadcast chunk is in memory at a time.
    occurrences = reduce(
        DataFrame.union, [*map(stage, chunk_matches[:-1]), chunk_matches[-1]]
    )

    grouped = occurrences.groupBy("text_key", "n_words").agg(
        collect_set(struct("start", "width")).alias("windows"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    positions = transform(
        "windows",
        lambda span: sequence(span["start"], span["start"] + span["width"] - 1),
    )
    matches = grouped.withColumn(
        "hit_words", sort_array(array_distinct(flatten(positions)))
    ).drop("windows")
    return matches.withColumn("n_hit", size("hit_words").cast("bigint"))


def _build_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    items = benchmark.select(
        col("item_id").cast("string"), _tokenize(col("text"))
    ).filter("size(words) > 0")
    items_with_width = items.withColumn("width", least(size("words"), lit(ngram_size)))
    windows = items_with_width.withColumn(
        "start", expr("explode(sequence(1, size(words) - width + 1))")
    )
    return windows.select("item_id", "width", _window_text().alias("gram")).distinct()


def _find_ngram_occurrences(
    docs: DataFrame, ngrams: DataFrame, prefix_length: int
) -> DataFrame:
    """Return ``text_key``, ``n_words``, ``start``, ``width`` and ``item_id`` for each n-gram occurrence."""
    prefixes = ngrams.selectExpr(
        f"xxhash64(slice(split(gram, ' '), 1, {prefix_length})) AS opening", "width"
    ).distinct()
    hash_set = ngrams.select(xxhash64("gram").alias("code"), "gram", "item_id")

    tokenized = _pack_with_text_key(docs).select("text_key", _tokenize(col("row.text")))
    starts = tokenized.withColumn(
        "start", expr("explode(sequence(1, greatest(size(words), 1)))")
    )
    prefix_matches = starts.join(
        broadcast(prefixes),
        expr(f"xxhash64(slice(words, start, {prefix_length})) = opening"),
    )
    windows = prefix_matches.select(
        "text_key",
        expr("bigint(size(words)) n_words"),
        "start",
        "width",
        _window_text(),
    )
    hash_matches = windows.join(broadcast(hash_set), xxhash64("window") == col("code"))
    return hash_matches.filter(col("window") == col("gram")).drop(
        "window", "code", "gram"
    )


def _pack_with_text_key(docs: DataFrame) -> DataFrame:
    return docs.select(
        row_key(docs.select("doc_id", "text")).alias("text_key"), pack_row()
    )


def _tokenize(text: Column) -> Column:
    return _split_on_delimiters(lower_ascii(text)).alias("words")


def _split_on_delimiters(text: Column) -> Column:
    # Java's regex engine matches the delimiter class about ten times faster than the negated class.
    return array_remove(split(text, f"[{_DELIMITERS}]+"), "")


def _window_text() -> Column:
    return array_join(F.slice("words", "start", "width"), " ").alias("window")
