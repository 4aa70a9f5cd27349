"""A toxicity classifier trained with non-negative positive-unlabelled (PU) learning (Kiryo et al., 2017).

No negative labels are needed. The unlabelled data contains a known fraction of toxic texts, the class prior, so the
negative-class risk is the risk on unlabelled texts minus the prior times that on confirmed positives. A flexible
model can drive this estimate below zero by overfitting, so the non-negative estimator clamps it at zero.

The classifier is a logistic regression on the densities (length-normalised counts) of words and word stems. Its
weights are sparse and non-negative, so benign words cannot offset toxic ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from patronage.llm.samples import collect_sample
from patronage.llm.text_arrays import iter_text_batches, sigmoid, count_unique

_TERM_BITS = 40
_STEM_LENGTHS = (4, 5, 6, 7)

# Term density is the count per _DENSITY_WORDS words, capped at 2. Text length is padded to smooth short texts.
_DENSITY_WORDS = 200
_PADDING_WORDS = 100
_FULL_DENSITY = 2.0

# Feature selection thresholds: a term's document frequency among confirmed positives, and its estimated precision.
_MIN_TEXTS, _MIN_PRECISION = 2, 0.25

_STEPS, _STEP_SIZE, _MOMENTUM = 300, 2.0, 0.9

# L1 penalty per unit of weight, in units of the loss on one confirmed positive.
_SPARSITY_PENALTY = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted hashes of the discriminative terms, their weights, and the bias (the log odds when no term matches)."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float


def fit_toxicity_model(
    confirmed: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    max_confirmed: int = 3_000,
    max_unlabelled: int = 6_000,
    max_bytes: int = 16 * 2**20,
) -> ToxicityModel:
    """Fit a model on the ``text`` of both tables. ``prior`` is the fraction of toxic texts in ``unlabelled``.

    Training uses at most ``max_confirmed`` and ``max_unlabelled`` distinct, untruncated texts, and at most
    ``max_bytes`` from each table. Null texts are treated as empty, and duplicates count once. If either table is
    empty, training is skipped and every text gets the same score, somewhat below the prior.
    """
    if not 0 < prior < 1:
        raise ValueError("The prior must lie between 0 and 1.")
    positive_texts = collect_sample(confirmed.select("text"), max_confirmed, max_bytes)[
        "text"
    ].combine_chunks()
    unlabelled_texts = collect_sample(
        unlabelled.select("text"), max_unlabelled, max_bytes
    )["text"].combine_chunks()
    terms = _select_discriminative_terms(positive_texts, unlabelled_texts, prior)
    weights, bias = _minimise_risk(
        _build_term_matrix(positive_texts, terms),
        _build_term_matrix(unlabelled_texts, terms),
        len(terms),
        prior,
    )
    return ToxicityModel(terms[weights > 0], weights[weights > 0], bias)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Return the probability that the full text is toxic. Null or empty text gets the lowest possible score."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(
                _build_term_matrix(texts, model.terms).times(model.weights) + model.bias
            )
        )

    return score(text.cast("string"))


class _SparseMatrix(NamedTuple):
    """A sparse document-term matrix of densities in coordinate (COO) format, with ``size`` rows."""

    size: int
    texts: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.texts, self.values * weights[self.terms], self.size)

    def mean_gradient(self, logit_gradients: np.ndarray, n_terms: int) -> np.ndarray:
        """Return the mean loss gradient for the weights followed by the bias, given each text's logit gradient."""
        return (
            np.append(
                np.bincount(
                    self.terms, self.values * logit_gradients[self.texts], n_terms
                ),
                logit_gradients.sum(),
            )
            / self.size
        )


def _minimise_risk(
    positives: _SparseMatrix, unlabelled: _SparseMatrix, n_terms: int, prior: float
) -> tuple[np.ndarray, float]:
    # Cap the bias so that a text with no discriminative terms scores below the class prior.
    max_bias = math.log(prior / (1 - prior)) - 1
    weights = np.zeros(n_terms)
    bias = max_bias
    velocity = np.zeros(n_terms + 1)
    for _ in range(_STEPS if positives.size and unlabelled.size else 0):
        positive_logits = positives.times(weights) + bias
        unlabelled_logits = unlabelled.times(weights) + bias
        negative_class_risk = (
            np.logaddexp(0, unlabelled_logits).mean()
            - prior * np.logaddexp(0, positive_logits).mean()
        )
        gradient = prior * positives.mean_gradient(
            sigmoid(positive_logits) - 1, n_terms
        )
        # The negative-class risk is clamped to max(0, estimate), so it only contributes a gradient above zero.
        if negative_class_risk > 0:
            gradient += unlabelled.mean_gradient(sigmoid(unlabelled_logits), n_terms)
            gradient -= prior * positives.mean_gradient(
                sigmoid(positive_logits), n_terms
            )

        velocity = _MOMENTUM * velocity + gradient
        shrinkage = _SPARSITY_PENALTY * prior / positives.size / (1 - _MOMENTUM)
        weights = np.maximum(weights - _STEP_SIZE * (velocity[:-1] + shrinkage), 0)
        bias = min(bias - _STEP_SIZE * velocity[-1], max_bias)
    return weights, float(bias)


def _select_discriminative_terms(
    positives: pa.Array, unlabelled: pa.Array, prior: float
) -> np.ndarray:
    terms, positive_counts = count_unique(
        np.concatenate(
            [
                np.empty(0, np.int64),
                *(batch.terms for batch in _iter_term_densities(positives)),
            ]
        )
    )
    terms = terms[positive_counts >= _MIN_TEXTS]
    positive_counts = positive_counts[positive_counts >= _MIN_TEXTS]
    unlabelled_counts = np.bincount(
        _build_term_matrix(unlabelled, terms).terms, minlength=len(terms)
    )
    return terms[
        prior * positive_counts * (len(unlabelled) + 1)
        >= _MIN_PRECISION * (unlabelled_counts + 1) * len(positives)
    ]


def _build_term_matrix(texts: pa.Array, vocabulary: np.ndarray) -> _SparseMatrix:
    """Build the term density matrix, indexing terms by their position in ``vocabulary``, which must be sorted."""
    padded_vocabulary = np.append(vocabulary, -1)
    n_texts = 0
    parts = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for batch in _iter_term_densities(texts):
        term_indices = np.searchsorted(vocabulary, batch.terms)
        in_vocabulary = padded_vocabulary[term_indices] == batch.terms
        parts.append(
            (
                n_texts + batch.texts[in_vocabulary],
                term_indices[in_vocabulary],
                batch.values[in_vocabulary],
            )
        )
        n_texts += batch.size
    return _SparseMatrix(n_texts, *map(np.concatenate, zip(*parts)))


def _iter_term_densities(texts: pa.Array) -> Iterator[_SparseMatrix]:
    for batch in iter_text_batches(texts, np.char.isalnum, lower=True):
        hashed_terms = list(batch.words(_STEM_LENGTHS))
        keys, counts = count_unique(
            np.concatenate(
                [
                    part.texts << _TERM_BITS | part.buckets(_TERM_BITS)
                    for part in hashed_terms
                ]
            )
        )
        text_indices = keys >> _TERM_BITS
        word_counts = np.bincount(hashed_terms[0].texts, minlength=batch.size)
        densities = (
            counts * _DENSITY_WORDS / (word_counts[text_indices] + _PADDING_WORDS)
        )
        yield _SparseMatrix(
            batch.size,
            text_indices,
            keys & (2**_TERM_BITS - 1),
            np.minimum(densities, _FULL_DENSITY),
        )
