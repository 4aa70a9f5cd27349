"""Estimate the reliability of labeling functions (LFs) from their votes on unlabeled data (Dawid and Skene, 1979).

Each row has a latent class, good or bad, and LFs are conditionally independent given that class. Each LF votes
good, votes bad or abstains with its own class-conditional probabilities. Rows with the same votes are
interchangeable, so Spark counts rows by vote pattern, and expectation-maximization (EM) needs only those counts:
at most 3 ** n values for n LFs.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, get, lit

BAD, GOOD, ABSTAIN = 0, 1, 2
MAX_LABELING_FUNCTIONS = 12

# Prior probabilities of voting (BAD, GOOD, ABSTAIN), first for a bad row and then for a good row. The prior
# prevents label switching and keeps the two classes distinct when the corpus contains only one.
_PRIOR_VOTE_PROBS = ((0.35, 0.45, 0.2), (0.01, 0.79, 0.2))
_PRIOR_GOOD_PROB = 0.8

# Prior strength in pseudo-counts: a fixed number of rows plus a fraction of the corpus.
_BELIEF_ROWS, _BELIEF_SHARE = 10, 0.002

_TOLERANCE, _MAX_PASSES = 1e-7, 10_000


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good rows and the conditional vote probabilities, ``chances[lf_name][true_label][vote]``."""

    good_share: float
    chances: Mapping[str, Sequence[Sequence[float]]]

    def accuracy(self, lf_name: str) -> float:
        """Return the estimated accuracy of a labeling function, excluding abstentions."""
        class_priors = {BAD: 1 - self.good_share, GOOD: self.good_share}
        vote_probs = self.chances[lf_name]
        correct_prob = sum(
            prior * vote_probs[label][label] for label, prior in class_priors.items()
        )
        return correct_prob / sum(
            prior * (1 - vote_probs[label][ABSTAIN])
            for label, prior in class_priors.items()
        )

    def posterior(self, votes: Mapping[str, Column]) -> Column:
        """Return the posterior probability that a row is good, given its votes."""
        log_ratios = (
            get(lit(self._evidence(lf_name)), vote) for lf_name, vote in votes.items()
        )
        return 1 / (1 + exp(-sum(log_ratios, lit(self._prior_evidence()))))

    def _prior_evidence(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def _evidence(self, lf_name: str) -> list[float]:
        return [
            math.log(p_given_good / p_given_bad)
            for p_given_bad, p_given_good in zip(*self.chances[lf_name])
        ]

    def _expect(self, patterns: Sequence[Sequence[int]]) -> list[float]:
        prior = self._prior_evidence()
        log_ratios = [self._evidence(lf_name) for lf_name in self.chances]
        log_odds = (
            prior + sum(weights[vote] for weights, vote in zip(log_ratios, votes))
            for votes in patterns
        )
        return [1 / (1 + math.exp(-value)) for value in log_odds]


def fit_label_model(df: DataFrame, votes: Mapping[str, Column]) -> LabelModel:
    """Estimate each LF's vote probabilities from its ``votes`` on all of ``df``. Empty input returns the prior."""
    if not 0 < len(votes) <= MAX_LABELING_FUNCTIONS:
        raise ValueError(f"There must be from 1 to {MAX_LABELING_FUNCTIONS} voters.")
    pattern_counts = sorted(df.groupBy(*votes.values()).count().collect())
    patterns = [row[:-1] for row in pattern_counts]
    counts = [row[-1] for row in pattern_counts]

    posteriors = LabelModel(
        _PRIOR_GOOD_PROB, dict.fromkeys(votes, _PRIOR_VOTE_PROBS)
    )._expect(patterns)
    for _ in range(_MAX_PASSES):
        model = _maximization_step(list(votes), patterns, counts, posteriors)
        prev_posteriors, posteriors = posteriors, model._expect(patterns)
        if all(
            abs(old - new) < _TOLERANCE for old, new in zip(prev_posteriors, posteriors)
        ):
            return model
    raise ArithmeticError(f"The label model did not converge in {_MAX_PASSES} passes.")


def _maximization_step(
    lf_names: list[str],
    patterns: list[tuple],
    counts: list[int],
    posteriors: list[float],
) -> LabelModel:
    prior_strength = _BELIEF_ROWS + _BELIEF_SHARE * sum(counts)
    counts_by_lf = {
        lf_name: [
            [prior_strength * prob for prob in probs] for probs in _PRIOR_VOTE_PROBS
        ]
        for lf_name in lf_names
    }
    for votes, count, p_good in zip(patterns, counts, posteriors):
        for vote_counts, vote in zip(counts_by_lf.values(), votes):
            vote_counts[BAD][vote] += count * (1 - p_good)
            vote_counts[GOOD][vote] += count * p_good
    good_count = prior_strength * _PRIOR_GOOD_PROB + sum(
        count * p_good for count, p_good in zip(counts, posteriors)
    )
    vote_probs = {
        lf_name: [[n / sum(row) for n in row] for row in vote_counts]
        for lf_name, vote_counts in counts_by_lf.items()
    }
    return LabelModel(good_count / (prior_strength + sum(counts)), vote_probs)
