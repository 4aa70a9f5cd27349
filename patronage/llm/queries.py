"""Queries that run each corpus operator on a full table in a data directory, returning one row per input row.

The directory contains ``documents``, ``pages``, ``benchmark`` and ``labels``. Trained operators hold out a fold of
the documents, selected by a checksum of the id, so that their accuracy can be evaluated from the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from patronage.llm import (
    credentials,
    decontamination,
    language,
    mixing,
    recipe,
    sharding,
    simhash,
    toxicity,
    urls,
)
from patronage.llm.quality_classifier import quality_score
from patronage.llm.quality_rules import score_by_rules
from patronage.llm.recipe import read_corpus_table


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    docs = read_corpus_table(spark, data_dir, "documents")
    plan = mixing.plan_mix(docs, recipe.SOURCE_WEIGHTS, max_epochs=recipe.MAX_EPOCHS)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of secrets in each document, with counts and a digest of the high-confidence matches."""
    scanned = credentials.with_secrets(read_corpus_table(spark, data_dir, "documents"))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return scanned.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in credentials.STRONG_KINDS
        ),
        sha2(format_spans(filter_by_kind(*credentials.STRONG_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and vote-based ``kept`` flag. Very short or repetitive texts fail."""
    scored = score_by_rules(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return scored.withColumn(
        "base_failed", expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    ).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "NOT base_failed AND quality_probability >= 0.5 AS kept",
        "quality_probability",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, from a model trained on confirmed positives and unlabelled text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = recipe.train_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    return _classify_fold(
        docs, recipe.TOXICITY_FOLD, toxicity.toxicity_score(col("text"), model)
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from the rank order of its character n-grams."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = recipe.LANGUAGE_FOLD.held_out()
    profiles = language.fit_language_profiles(docs.filter(~held_out))
    predictions = language.with_language(docs.select("doc_id", "text"), profiles)
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to a tree model trained on labels from curated lists."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    model = urls.fit_url_model(
        urls.label_urls(pages, recipe.URL_RULES, recipe.BLOCKED_HOST_WORDS)
    )
    return urls.classify_urls(pages, model, recipe.URL_RULES).drop("url")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, from subword embeddings trained on the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = recipe.train_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    return _classify_fold(docs, recipe.QUALITY_FOLD, quality_score(col("text"), model))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    docs = read_corpus_table(spark, data_dir, "documents")
    groups = simhash.near_duplicate_groups(
        docs, recipe.SHINGLE_WORDS, recipe.MAX_DIFFERING_BITS
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by bytes and co-locating identical texts."""
    plan = sharding.plan_shards(
        read_corpus_table(spark, data_dir, "documents"), shards=recipe.SHARDS
    )
    # Byte-balanced sharding does not guarantee stable assignments when a shard is added, so grown_shard is null.
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return plan.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarise the matching benchmark items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.with_contamination(
        docs.select("doc_id", "text"), benchmark
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def _classify_fold(docs: DataFrame, fold: recipe.Fold, score: Column) -> DataFrame:
    scored = docs.select(
        "doc_id", fold.held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= recipe.SCORE_THRESHOLD).cast("int")
    )
