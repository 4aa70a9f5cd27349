"""Classify URLs as allowed or blocked using a short rule list, falling back to gradient-boosted trees.

The trees use only features derived from the URL string, so they generalize from the labelled URLs to
unseen sites. Feature extraction, training and scoring all use built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
    xxhash64,
)

from patronage.functions.columns import alias_columns
from patronage.llm.boosting import BoostedTrees, fit_boosted_trees
from patronage.llm.expressions import count_matches, lower_ascii, null_to_empty
from patronage.llm.rows import unpack_rows, pack_row
from patronage.sources.scratch import stage

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# URL affixes that are count- and target-encoded as features, each mapped to its source column and extraction regex.
_AFFIXES = {
    "host_suffix": ("host", r"\.([^.:]*+)(?::\d*+)?\z"),
    "file_suffix": ("path", r"\.([^./]*+)\z"),
    "first_folder": ("path", r"\A/([^/]*+)/"),
}

# Rarer affixes are treated as unseen; otherwise their block rate would leak the example's own label.
_MIN_AFFIX_COUNT = 10


class UrlRule(NamedTuple):
    """A verdict for a host and all its subdomains, applied to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """The fitted trees and the lookup table of affix statistics used by some of their features."""

    trees: BoostedTrees
    affixes: DataFrame


def with_url_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add the ``host`` and ``path`` of ``url``, the longest matching ``rule``, and its ``verdict``.

    A URL that is null or has no ``://`` gets an empty host and path. If no rule matches, ``rule`` and ``verdict``
    are null. Ties between rules of equal length go to the first one listed.
    """
    host, path = col("host"), col("path")
    rule_names, verdicts = [], []
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        rule_names.append(when(is_match, rule.host + rule.path))
        verdicts.append(when(is_match, rule.verdict))
    null_string = lit(None).cast("string")
    return _with_host_and_path(pages).withColumns(
        {
            "rule": coalesce(*rule_names, null_string),
            "verdict": coalesce(*verdicts, null_string),
        }
    )


def label_urls(
    pages: DataFrame, rules: Sequence[UrlRule], blocked_words: Sequence[str] = ()
) -> DataFrame:
    """Label each ``url`` by its matching rule; if none matches, block it only if its host contains a blocked word."""
    has_blocked_word = arrays_overlap(
        split("host", "[^a-z]+"), lit(list(blocked_words)).cast("array<string>")
    )
    verdict = coalesce("verdict", when(has_blocked_word, BLOCK).otherwise(ALLOW))
    return with_url_rules(pages.select("url"), rules).select(
        "url", verdict.alias("verdict")
    )


def fit_url_model(
    labelled_urls: DataFrame,
    max_examples: int = 20_000,
    trees: int = 12,
    max_depth: int = 3,
) -> UrlModel:
    """Train on rows with a ``url`` and a ``verdict``, ignoring verdicts other than allow or block.

    At most ``max_examples`` distinct examples are sampled by hash. This also bounds the size of the affix table,
    which is broadcast. With no examples, every URL scores 0.5.
    """
    valid_rows = labelled_urls.filter(col("verdict").isin(ALLOW, BLOCK))
    deduplicated = valid_rows.select(
        "url", (col("verdict") == BLOCK).cast("int").alias("label")
    ).distinct()
    sample = stage(
        _with_host_and_path(
            deduplicated.orderBy(xxhash64("url", "label"), "url").limit(max_examples)
        )
    )

    by_affix = sample.select(
        explode(array(*map(_hash_affix, _AFFIXES))).alias("affix"), "label"
    ).groupBy("affix")
    affix_stats = by_affix.agg(
        count("*").alias("uses"),
        ((F.sum("label") + 1) / (count("*") + 2)).alias("block_rate"),
    )
    frequent_affixes = stage(
        affix_stats.filter(col("uses") >= _MIN_AFFIX_COUNT).coalesce(1)
    )

    examples = stage(
        _with_features(sample, frequent_affixes).drop("url", "host", "path")
    )
    feature_columns = [name for name in examples.columns if name != "label"]
    return UrlModel(
        fit_boosted_trees(examples, feature_columns, trees, max_depth), frequent_affixes
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Apply ``with_url_rules`` and add the model's ``block_score``, which sets the ``verdict`` if no rule matches.

    Only scores strictly above ``threshold`` are blocked. Null URLs are scored as empty strings, long URLs are not
    truncated, and duplicate rows get the same verdict. No shuffle is required.
    """
    rule_results = with_url_rules(pages.select(pack_row(), "url"), rules)
    scored = _with_features(rule_results, model.affixes).withColumn(
        "block_score", model.trees.probability()
    )
    verdict = coalesce(
        "verdict", when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    )
    return unpack_rows(
        scored.withColumn("verdict", verdict),
        ["host", "path", "rule", "verdict", "block_score"],
    )


def _with_host_and_path(pages: DataFrame) -> DataFrame:
    host, path = (
        regexp_extract(null_to_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return pages.withColumns({"host": lower_ascii(host), "path": path})


def _with_features(parsed_urls: DataFrame, affix_stats: DataFrame) -> DataFrame:
    url = null_to_empty("url")
    host = col("host")
    path = col("path")
    query = regexp_extract(url, r"\A[^?#]*+\?([^#]*)", 1)
    lexical_features = {
        "length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "query_length": length(query),
        "host_depth": count_matches(host, r"[^.]+"),
        "path_depth": count_matches(path, r"[^/]+"),
        "parameters": count_matches(query, r"[^&;]+"),
        "host_hyphens": count_matches(host, "-"),
        "digit_ratio": _digit_ratio(url),
        "host_digit_ratio": _digit_ratio(host),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
    }
    features = parsed_urls.select("*", *alias_columns(lexical_features))
    for name in _AFFIXES:
        lookup = broadcast(affix_stats.toDF(name, f"{name}_uses", f"{name}_block_rate"))
        features = (
            features.withColumn(name, _hash_affix(name))
            .join(lookup, name, "left")
            .drop(name)
        )
        features = features.fillna({f"{name}_uses": 0, f"{name}_block_rate": 0.5})
    return features


def _hash_affix(name: str) -> Column:
    source_column, pattern = _AFFIXES[name]
    return xxhash64(lit(name), regexp_extract(source_column, pattern, 1))


def _digit_ratio(text: Column) -> Column:
    return F.round(count_matches(text, "[0-9]") / greatest(length(text), lit(1)), 2)


def _entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy, in bits."""
    distinct_chars = array_distinct(regexp_extract_all(text, lit("(?s)."), 0))
    probabilities = transform(
        distinct_chars,
        lambda character: 1 - length(replace(text, character)) / length(text),
    )
    return F.round(
        aggregate(probabilities, lit(0.0), lambda acc, p: acc - p * log2(p)), 2
    )
