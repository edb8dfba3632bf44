"""Estimate the accuracy of labelling rules from their agreement alone, using expectation-maximisation (EM).

Each row has a latent label, good or bad. A rule votes +1, -1 or abstains with 0. Each rule has its own
accuracy, and votes are conditionally independent given the label (Dawid and Skene, 1979;
Ratner et al., "Data Programming", 2016). The vote pattern counts are a sufficient statistic.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Priors and their weight as a pseudo-count of rows. They stabilise the estimates for rules that rarely vote.
_PRIOR_ACCURACY = 0.8
_PRIOR_GOOD_SHARE = 0.7
_PRIOR_ROWS = 10
_MAX_STEPS, _TOLERANCE = 200, 1e-9


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))


@dataclass(frozen=True)
class LabelModel:
    good_share: float
    accuracies: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, votes: Column, n_rules: int) -> "LabelModel":
        """Fit the model on all rows. Collects at most 3 ** n_rules counts, regardless of the input size."""
        pattern_counts = df.groupBy(votes).count().collect()
        return cls.from_counts(
            {tuple(pattern): count for pattern, count in sorted(pattern_counts)},
            n_rules,
        )

    @classmethod
    def from_counts(
        cls, counts: Mapping[tuple[int, ...], int], n_rules: int
    ) -> "LabelModel":
        model = cls(_PRIOR_GOOD_SHARE, (_PRIOR_ACCURACY,) * n_rules)
        for _ in range(_MAX_STEPS):
            prev, model = model, model._improved(counts)
            if (
                math.dist(
                    (prev.good_share, *prev.accuracies),
                    (model.good_share, *model.accuracies),
                )
                < _TOLERANCE
            ):
                break
        return model

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a row is good, given its array of votes."""
        return 1 / (1 + F.exp(-self._evidence(votes)))

    def _evidence(self, votes: Column | Sequence[int]) -> Column | float:
        weighted_votes = (
            votes[rule] * _log_odds(accuracy)
            for rule, accuracy in enumerate(self.accuracies)
        )
        return sum(weighted_votes, _log_odds(self.good_share))

    def _improved(self, counts: Mapping[tuple[int, ...], int]) -> "LabelModel":
        """Run one EM iteration. Accuracies are floored at 0.5 to prevent label switching."""
        n_good = _PRIOR_ROWS * _PRIOR_GOOD_SHARE
        n_correct = [_PRIOR_ROWS * _PRIOR_ACCURACY] * len(self.accuracies)
        n_votes = [_PRIOR_ROWS] * len(self.accuracies)
        for votes, count in counts.items():
            p_good = 1 / (1 + math.exp(-self._evidence(votes)))
            n_good += count * p_good
            for rule, vote in enumerate(votes):
                if vote:
                    n_votes[rule] += count
                    n_correct[rule] += count * (p_good if vote > 0 else 1 - p_good)
        accuracies = tuple(
            max(correct / total, 0.5) for correct, total in zip(n_correct, n_votes)
        )
        return LabelModel(n_good / (sum(counts.values()) + _PRIOR_ROWS), accuracies)
