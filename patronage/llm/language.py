"""Language identification using rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

A profile ranks the most frequent n-grams of a document, or of all documents in a language. The out-of-place
distance from a document to a language sums the rank differences of the document's n-grams between the two profiles.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    desc,
    floor,
    log2,
    row_number,
    sort_array,
    struct,
)

from patronage.functions.columns import lookup
from patronage.llm.rows import with_struct_fields
from patronage.llm.text_arrays import TextBatch, iter_text_batches, count_unique
from patronage.sources.scratch import stage

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_NGRAM_ORDERS = (1, 2, 3, 4)

# An n-gram code packs (order - 1) into the high bits, followed by this many hash bits.
_HASH_BITS = 30
_CODE_BITS = 32
_COUNT_BITS = 21


@dataclass(frozen=True)
class LanguageProfiles:
    """One profile per entry in the sorted ``languages``, each with up to ``size`` n-gram codes, most frequent first."""

    languages: list[str]
    profiles: list[list[int]]
    size: int


def fit_language_profiles(
    docs: DataFrame, profile_size: int = 1_000
) -> LanguageProfiles:
    """Count the n-grams in ``text`` by ``lang`` and keep the ``profile_size`` most frequent per language.

    N-grams have one to four characters and come from lowercased, space-padded letter sequences. Rows with a null
    language or no letters are ignored, and duplicate rows are each counted. Frequency ties are broken by shorter
    n-gram, then by lower hash. Counts are pre-aggregated in each task before the shuffle.
    """
    labeled_docs = docs.select(
        col("lang").cast("string"), col("text").cast("string")
    ).dropna()
    partial_counts = labeled_docs.mapInArrow(
        _count_ngrams_by_language, "lang string, code bigint, count bigint"
    )
    counts = _filter_top_ngram_candidates(
        stage(
            partial_counts.groupBy("lang", "code").agg(F.sum("count").alias("count"))
        ),
        profile_size,
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "code"))
    ranked = counts.select("lang", "code", rank.alias("rank")).filter(
        col("rank") <= profile_size
    )
    rows = sorted(
        ranked.groupBy("lang")
        .agg(sort_array(collect_list(struct("rank", "code")))["code"])
        .collect()
    )
    return LanguageProfiles(
        [language for language, _ in rows],
        [profile for _, profile in rows],
        profile_size,
    )


def with_language(
    docs: DataFrame, model: LanguageProfiles, doc_profile_size: int = 300
) -> DataFrame:
    """Add ``lang_pred``, the nearest language based on the top ``doc_profile_size`` n-grams of the full text.

    Also adds ``lang_score``, defined as 1 - distance / maximum distance, so 0 means no n-gram was recognized. Ties
    go to the first language in code point order. Text that is null or has no letters gets ``und`` with score 0, as
    does all text if the model has no languages. Duplicate rows get the same result.
    """
    vocabulary = np.unique(
        np.array([code for profile in model.profiles for code in profile], np.int64)
    )
    # The last column is reserved for out-of-vocabulary n-grams.
    ranks = np.full(
        (len(model.languages), len(vocabulary) + 1), -1, np.min_scalar_type(-model.size)
    )
    for row, profile in zip(ranks, model.profiles):
        row[np.searchsorted(vocabulary, profile)] = np.arange(len(profile))
    labels = [*model.languages, UNDETERMINED]
    penalty = max(model.size, doc_profile_size)

    @arrow_udf("lang_pred string, lang_score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        predictions, scores = [], []
        for batch in _iter_letter_batches(texts):
            doc_indices, codes, doc_ranks = _build_document_profiles(
                batch, doc_profile_size
            )
            vocab_indices = np.searchsorted(vocabulary, codes)
            vocab_indices[np.append(vocabulary, -1)[vocab_indices] != codes] = len(
                vocabulary
            )
            max_distances = penalty * np.bincount(doc_indices, minlength=batch.size)
            rank_diffs = (
                np.where(lang_ranks < 0, penalty, abs(lang_ranks - doc_ranks))
                for lang_ranks in ranks[:, vocab_indices]
            )
            distances = np.array(
                [
                    *(
                        np.bincount(doc_indices, diff, batch.size)
                        for diff in rank_diffs
                    ),
                    max_distances,
                ]
            )
            predictions.extend(
                labels[index]
                for index in np.where(max_distances > 0, distances.argmin(axis=0), -1)
            )
            scores.extend(
                (max_distances - distances.min(axis=0)) / np.maximum(max_distances, 1)
            )
        columns = [pa.array(predictions, pa.string()), pa.array(scores, pa.float64())]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "lang_score"])

    return with_struct_fields(docs, predict_language(col("text").cast("string")))


def _filter_top_ngram_candidates(counts: DataFrame, profile_size: int) -> DataFrame:
    """Keep n-grams that could rank in their language's top ``profile_size``, to limit the rows ranked in one task.

    A log-scale histogram of the counts, with four buckets per power of two, identifies those too rare to qualify.
    """
    bucketed = counts.withColumn("grade", floor(4 * log2("count")))
    num_more_frequent = F.sum("count").over(
        Window.partitionBy("lang").orderBy(desc("grade"))
    ) - col("count")
    top_buckets = (
        bucketed.groupBy("lang", "grade")
        .count()
        .withColumn("ahead", num_more_frequent)
        .filter(col("ahead") < profile_size)
    )
    min_bucket_by_lang = dict(
        top_buckets.groupBy("lang").agg(F.min("grade")).take(MAX_LANGUAGES + 1)
    )
    if len(min_bucket_by_lang) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values, so it hardly names languages."
        )
    return bucketed.filter(
        col("grade") >= lookup(col("lang"), min_bucket_by_lang, "bigint")
    )


def _iter_letter_batches(texts: pa.Array) -> Iterator[TextBatch]:
    return iter_text_batches(texts, np.char.isalpha, lower=True)


def _count_ngrams(
    batch: TextBatch, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count n-grams by a packed key, with the text's group ID in the high bits and the n-gram code in the low bits."""
    keys = [
        group_ids[ngrams.texts] << _CODE_BITS
        | (order - 1) << _HASH_BITS
        | ngrams.buckets(_HASH_BITS)
        for order, ngrams in zip(_NGRAM_ORDERS, batch.character_ngrams(_NGRAM_ORDERS))
    ]
    return count_unique(np.concatenate(keys))


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sorted_batch = batch.sort_by("lang")
        languages = sorted_batch["lang"].dictionary_encode()
        offset = 0
        lang_ids = languages.indices.to_numpy().astype(np.int64)
        for text_batch in _iter_letter_batches(sorted_batch["text"]):
            keys, counts = _count_ngrams(
                text_batch, lang_ids[offset : offset + text_batch.size]
            )
            offset += text_batch.size
            labels = languages.dictionary.take(keys >> _CODE_BITS)
            yield pa.record_batch(
                {"lang": labels, "code": keys % 2**_CODE_BITS, "count": counts}
            )


def _build_document_profiles(
    batch: TextBatch, profile_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index, code and rank of each document's ``profile_size`` most frequent n-grams."""
    keys, counts = _count_ngrams(batch, np.arange(batch.size))
    # Only the order of the counts matters, so use their dense ranks, which are small enough to fit in the sort key.
    is_present = np.bincount(counts, minlength=1) > 0
    count_ranks = (is_present.sum() - is_present.cumsum())[counts]
    doc_indices = keys >> _CODE_BITS
    codes = (
        np.sort(
            (doc_indices << _COUNT_BITS | count_ranks) << _CODE_BITS
            | keys & 2**_CODE_BITS - 1
        )
        & 2**_CODE_BITS - 1
    )
    ranks = (
        np.arange(len(keys))
        - np.searchsorted(doc_indices, np.arange(batch.size))[doc_indices]
    )
    in_profile = ranks < profile_size
    return doc_indices[in_profile], codes[in_profile], ranks[in_profile]
