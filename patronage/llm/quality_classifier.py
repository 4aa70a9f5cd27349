"""A fastText-style quality classifier on supervised subword embeddings (Joulin et al., 2017; Bojanowski et al., 2017).

Words, word bigrams and character n-grams are hashed into an embedding table. Each document's embeddings are
mean-pooled and passed to a softmax layer. The table and layer are trained jointly by stochastic gradient descent.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from patronage.llm.samples import collect_sample, sample_labelled_texts
from patronage.llm.text_arrays import (
    HashedNgrams,
    TextBatch,
    iter_text_batches,
    mix_bits,
    sigmoid,
    count_unique,
)

_BUCKET_BITS = 18
_CHAR_NGRAM_ORDERS = (3, 4)
_MAX_EPOCHS = 30

# A document's sparse feature vector: (hash bucket indices, relative feature frequencies).
_FeatureBag = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class QualityModel:
    """One embedding per hash bucket, and the softmax layer weights for labels 0 and 1."""

    embeddings: np.ndarray
    output: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 4_000,
    max_bytes: int = 12 * 2**20,
    embedding_dim: int = 8,
    num_steps: int = 10_000,
    learning_rate: float = 0.7,
    seed: int = 0,
) -> QualityModel:
    """Train on the documents listed in ``labels``, which has a ``doc_id`` and a ``label`` (1 for good, 0 for bad).

    Training uses at most ``max_examples`` distinct, untruncated texts totaling at most ``max_bytes``, and needs
    about ten times that much memory. It runs for about ``num_steps`` updates, capped at 30 epochs. Rows with a null
    ID or label are ignored, and duplicates count once. Unless both classes are present, training is skipped and
    the model scores every text 0.5.
    """
    examples = sample_labelled_texts(
        docs, labels.filter("label IN (0, 1)"), max_examples
    )
    sample = collect_sample(examples, max_examples, max_bytes)
    return _fit(
        sample["text"].combine_chunks(),
        sample["label"].to_numpy(),
        embedding_dim,
        num_steps,
        learning_rate,
        seed,
    )


def quality_score(text: Column, model: QualityModel) -> Column:
    """Return the probability that the full text is good. Null or blank text has no features and scores 0.5."""
    # The output layer is linear, so each embedding's log-odds contribution can be precomputed before pooling.
    log_odds = model.embeddings @ (model.output[1] - model.output[0])

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(_score_texts(texts, log_odds))

    return score(text.cast("string"))


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Return the rows whose ``quality_score`` is at least ``threshold``, unchanged and including duplicates."""
    return docs.filter(quality_score(col("text"), model) >= threshold)


def _score_texts(texts: pa.Array, log_odds: np.ndarray) -> np.ndarray:
    means = [np.empty(0)]
    for batch in iter_text_batches(texts, _is_visible):
        sums = np.zeros(batch.size)
        counts = np.zeros(batch.size)
        for ngrams in _extract_features(batch):
            sums += np.bincount(
                ngrams.texts, log_odds[ngrams.buckets(_BUCKET_BITS)], batch.size
            )
            counts += np.diff(np.searchsorted(ngrams.texts, np.arange(batch.size + 1)))
        means.append(sums / np.maximum(counts, 1))
    return sigmoid(np.concatenate(means))


def _fit(
    texts: pa.Array,
    labels: np.ndarray,
    embedding_dim: int,
    num_steps: int,
    learning_rate: float,
    seed: int,
) -> QualityModel:
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((2**_BUCKET_BITS, embedding_dim), np.float32)
    output = rng.normal(0, embedding_dim**-0.5, (2, embedding_dim)).astype(np.float32)
    if len(np.unique(labels)) < 2:
        return QualityModel(embeddings, output)

    bags = _build_feature_bags(texts)
    # Mean pooling shrinks gradients. Rescale to compensate for the median document, and cap updates at that scale.
    median_sq_norm = (
        np.median([freqs @ freqs for _, freqs in bags]) + np.finfo(np.float32).eps
    )
    epochs = min(-(-num_steps // len(bags)), _MAX_EPOCHS)
    shuffled_indices = np.concatenate(
        [rng.permutation(len(bags)) for _ in range(epochs)]
    )
    for index, lr in zip(
        shuffled_indices,
        np.linspace(learning_rate, 0, len(shuffled_indices), dtype=np.float32),
    ):
        buckets, freqs = bags[index]
        vectors = embeddings.take(buckets, axis=0)
        doc_embedding = freqs @ vectors
        logits = output @ doc_embedding
        error = np.exp(logits - np.logaddexp.reduce(logits))
        error[labels[index]] -= 1
        embeddings[buckets] = vectors - np.outer(
            freqs, lr / max(median_sq_norm, freqs @ freqs) * (error @ output)
        )
        output -= (
            lr / (1 + doc_embedding @ doc_embedding) * np.outer(error, doc_embedding)
        )
    return QualityModel(embeddings, output)


def _build_feature_bags(texts: pa.Array) -> list[_FeatureBag]:
    bags = []
    for batch in iter_text_batches(texts, _is_visible):
        keys = [
            ngrams.texts << _BUCKET_BITS | ngrams.buckets(_BUCKET_BITS)
            for ngrams in _extract_features(batch)
        ]
        keys, counts = count_unique(np.concatenate(keys))
        buckets = (keys % 2**_BUCKET_BITS).astype(np.int32)
        for start, end in pairwise(
            np.searchsorted(keys >> _BUCKET_BITS, np.arange(batch.size + 1))
        ):
            bags.append(
                (
                    buckets[start:end],
                    (counts[start:end] / counts[start:end].sum()).astype(np.float32),
                )
            )
    return bags


def _extract_features(batch: TextBatch) -> list[HashedNgrams]:
    (words,) = batch.words()
    same_doc = words.texts[1:] == words.texts[:-1]
    # Hash each bigram by the difference of its word hashes, so all repeated-word bigrams (even unseen) share a vector.
    bigrams = HashedNgrams(
        words.texts[1:][same_doc], mix_bits(np.diff(words.hashes)[same_doc])
    )
    return [words, bigrams, *batch.character_ngrams(_CHAR_NGRAM_ORDERS)]


def _is_visible(characters: np.ndarray) -> np.ndarray:
    return characters.view("<u4") > ord(" ")
