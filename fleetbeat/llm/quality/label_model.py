"""Estimate each rule's accuracy from agreement between rules, without ground-truth labels."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetbeat.llm.quality.rules import ABSTAIN, BAD, GOOD
from fleetbeat.llm.support.arrays import logit, sigmoid

# Pseudo-count and mean of the prior on each rule's accuracy.
PRIOR_VOTES, PRIOR_ACCURACY = 5.0, 0.95
MAX_VOTE_PATTERNS = 1_000_000


@dataclass(frozen=True)
class LabelModel:
    """Naive Bayes model of rule votes. `good_share` is the prior probability of a good document,
    and each non-abstaining rule is independently correct with its own accuracy."""

    good_share: float
    accuracies: tuple[float, ...]
    converged: bool

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        evidence = (
            votes[i] * float(logit(accuracy))
            for i, accuracy in enumerate(self.accuracies)
        )
        return 1 / (1 + F.exp(-sum(evidence, F.lit(float(logit(self.good_share))))))


def fit_label_model(
    df: DataFrame,
    votes: list[Column],
    tolerance: float = 1e-9,
    max_iterations: int = 10_000,
) -> LabelModel:
    """Fit the label model on all rows using expectation-maximisation.

    The likelihood depends only on the count of each vote pattern, so one aggregation is reused
    across iterations. The rules bound the number of patterns: 18,432 for the default rules.
    """
    counts_df = df.groupBy(F.array(*votes).alias("pattern")).count()
    rows = sorted(counts_df.limit(MAX_VOTE_PATTERNS + 1).collect())
    if len(rows) > MAX_VOTE_PATTERNS:
        raise ValueError(
            f"the rules vote in over {MAX_VOTE_PATTERNS} patterns; use fewer rules"
        )
    patterns = np.array([pattern for pattern, _ in rows]).reshape(len(rows), len(votes))
    counts = np.array([count for _, count in rows], float)

    p_good = (patterns != BAD).all(axis=1).astype(float)
    for _ in range(max_iterations):
        good_share, accuracies = _maximisation_step(patterns, counts, p_good)
        prev_p_good = p_good
        p_good = sigmoid(logit(good_share) + patterns @ logit(accuracies))
        if converged := bool(np.abs(p_good - prev_p_good).max(initial=0) < tolerance):
            break
    return LabelModel(float(good_share), tuple(accuracies.tolist()), converged)


def _maximisation_step(
    patterns: np.ndarray, counts: np.ndarray, p_good: np.ndarray
) -> tuple[float, np.ndarray]:
    """Re-estimate the class prior and rule accuracies.

    Both are clipped to at least 0.5, so only a `BAD` vote can cause a document to be rejected.
    """
    correct_votes = (counts * p_good) @ (patterns == GOOD) + (counts * (1 - p_good)) @ (
        patterns == BAD
    )
    total_votes = counts @ (patterns != ABSTAIN)
    accuracies = (correct_votes + PRIOR_VOTES * PRIOR_ACCURACY) / (
        total_votes + PRIOR_VOTES
    )
    return max((counts @ p_good + 1) / (counts.sum() + 2), 0.5), accuracies.clip(
        min=0.5
    )
