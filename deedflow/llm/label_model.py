"""A generative label model for noisy, correlated labeling functions and a latent binary label (Ratner et al., 2016).

Dependencies between labeling functions (LFs), conditional on the label, are modelled as a Chow-Liu forest (Chow and
Liu, 1968) in which each LF has at most one parent. This avoids double counting correlated LFs. Each fitting step needs
only a contingency table per pair of LFs, which can be aggregated over any number of rows and tasks.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from deedflow.llm.boosting import sigmoid

_MAX_ITERATIONS, _TOLERANCE = 50, 1e-3
# The prior assumes that an LF fires on 1% of negative rows and 30% of positive rows, with a pseudocount of two rows
# per class.
_PRIOR_RATES = np.array([[0.99, 0.01], [0.7, 0.3]])
_PRIOR_PSEUDOCOUNT = 2.0
# Weaker correlations are not modelled. They could act as a proxy for the label and make it unidentifiable.
_MIN_CORRELATION = 0.3
_NO_PARENT = -1


@dataclass(frozen=True)
class LabelModel:
    """``joint[label, i, j, a, b]`` is the probability that LF ``i`` votes ``a`` and ``j`` votes ``b``, given the label."""

    shares: np.ndarray
    joint: np.ndarray

    @classmethod
    def fit(cls, expected_counts: Callable[[Self | None], np.ndarray]) -> Self:
        """Fit by expectation maximisation. ``expected_counts`` sums :meth:`VoteCounts.expected_counts` over all rows."""
        prior_counts = (
            _PRIOR_PSEUDOCOUNT
            * np.einsum("ya,yb->yab", _PRIOR_RATES, _PRIOR_RATES)[:, None, None]
        )
        model, counts = None, np.nan
        for _ in range(_MAX_ITERATIONS):
            prev_counts = counts
            counts = expected_counts(model) + prior_counts
            class_counts = counts[:, 0, 0].sum(axis=(1, 2))
            model = cls(
                class_counts / class_counts.sum(),
                counts / class_counts.reshape(2, 1, 1, 1, 1),
            )
            if np.allclose(counts, prev_counts, _TOLERANCE):
                break
        return model

    def log_odds(self, votes: np.ndarray) -> np.ndarray:
        """Return the log-odds of a positive label for each row of binary ``votes``."""
        log_conditional = np.log(self.joint / self.joint.sum(axis=3, keepdims=True))
        log_marginal = np.log(self.joint[:, :, 0].sum(axis=3))
        log_probs = np.tile(np.log(self.shares)[:, None], len(votes))
        for lf, parent in enumerate(self.parents()):
            if parent == _NO_PARENT:
                log_probs += log_marginal[:, lf, votes[:, lf]]
            else:
                log_probs += log_conditional[
                    :, lf, parent, votes[:, lf], votes[:, parent]
                ]
        return log_probs[1] - log_probs[0]

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of a positive label for each row of binary ``votes``."""
        return sigmoid(self.log_odds(votes))

    def firing_rates(self) -> np.ndarray:
        """Return each LF's firing rate per label: its false positive rate and its recall."""
        return self.joint[:, :, 0, 1].sum(axis=2)

    def accuracies(self) -> np.ndarray:
        """Return each LF's accuracy, counting an LF that does not fire as a negative vote."""
        false_positive_rate, recall = self.firing_rates()
        return self.shares @ [1 - false_positive_rate, recall]

    def correlations(self) -> np.ndarray:
        """Return the pairwise correlations between LFs, conditional on the label."""
        rates = self.firing_rates()
        covariance = np.tensordot(
            self.shares, self.joint[..., 1, 1] - rates[:, :, None] * rates[:, None], 1
        )
        stddev = np.sqrt(self.shares @ (rates * (1 - rates)))
        return np.where(np.eye(len(stddev)), 1.0, covariance / np.outer(stddev, stddev))

    def parents(self) -> np.ndarray:
        """Return each LF's parent in the forest of correlated LFs that maximises conditional mutual information."""
        independent_joint = self.joint.sum(axis=4, keepdims=True) * self.joint.sum(
            axis=3, keepdims=True
        )
        mutual_info = np.einsum(
            "y,yijab->ij",
            self.shares,
            self.joint * np.log(self.joint / independent_joint),
        )
        mutual_info[abs(self.correlations()) < _MIN_CORRELATION] = 0
        parents = np.full(len(mutual_info), _NO_PARENT)
        visited = np.arange(len(mutual_info)) == 0
        while not visited.all():
            cut_weights = np.where(np.outer(visited, ~visited), mutual_info, -np.inf)
            parent, lf = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
            parents[lf], visited[lf] = (
                parent if cut_weights.max() > 0 else _NO_PARENT
            ), True
        return parents


class VoteCounts(NamedTuple):
    """Distinct patterns of binary ``votes``, with counts of negative (``no``), positive (``yes``) and unlabelled rows.

    LFs that rarely overlap give little evidence of each other's accuracy. A pattern's posterior therefore has a lower
    bound of ``trust`` times its ``first_guess``, which decays as the number of labelled rows with that pattern grows.
    """

    votes: np.ndarray
    no: np.ndarray
    yes: np.ndarray
    unlabelled: np.ndarray
    first_guess: np.ndarray
    trust: float = 0.0

    def expected_counts(self, model: LabelModel | None) -> np.ndarray:
        """Return the expected row count for each cell of :attr:`LabelModel.joint`, using ``first_guess`` if no model."""
        min_posterior = self.trust * self.first_guess / (1 + self.no + self.yes)
        posterior = (
            self.first_guess
            if model is None
            else np.maximum(model.posterior(self.votes), min_posterior)
        )
        weights = np.stack(
            [
                self.no + (1 - posterior) * self.unlabelled,
                self.yes + posterior * self.unlabelled,
            ]
        )
        one_hot_votes = np.eye(2)[self.votes]
        return np.einsum(
            "yr,ria,rjb->yijab", weights, one_hot_votes, one_hot_votes, optimize=True
        )
