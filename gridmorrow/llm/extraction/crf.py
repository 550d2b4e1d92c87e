"""A linear-chain conditional random field with two labels: boilerplate (0) and content (1)."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, repeat
from typing import Self

import numpy as np

from gridmorrow.llm.descent import minimize_adam

Chain = Sequence[Sequence[str]]


@dataclass(frozen=True)
class ChainCrf:
    """A CRF with per-feature weights (positive favours content) and ``transitions[previous label][label]`` scores."""

    weights: dict[str, float]
    transitions: list[list[float]]

    @classmethod
    def fit(
        cls,
        chains: Sequence[Chain],
        labels: Sequence[Sequence[bool]],
        max_features: int = 50_000,
        l2_penalty: float = 0.1,
        steps: int = 150,
    ) -> Self:
        """Maximise the conditional likelihood of the labels with a Gaussian prior (L2 penalty) on all weights."""
        blocks = list(chain.from_iterable(chains))
        if not blocks:
            raise ValueError("There is no labelled block to learn from.")
        counts = Counter(chain.from_iterable(blocks))
        names = sorted(counts, key=lambda name: (-counts[name], name))[:max_features]
        name_to_id = {name: i for i, name in enumerate(names)}
        occurrences = [
            (i, name_to_id[name])
            for i, block in enumerate(blocks)
            for name in block
            if name in name_to_id
        ]
        block_ids, feature_ids = np.array(occurrences).T

        lengths = np.array([len(sequence) for sequence in chains])
        mask = np.arange(lengths.max()) < lengths[:, None]
        targets = np.zeros(mask.shape, int)
        targets[mask] = list(chain.from_iterable(labels))
        observed_transitions = np.bincount(
            (2 * targets[:, :-1] + targets[:, 1:])[mask[:, 1:]], minlength=4
        )

        def compute_gradient(params: np.ndarray) -> np.ndarray:
            emissions = np.zeros(mask.shape)
            emissions[mask] = np.bincount(block_ids, params[feature_ids], len(blocks))
            marginals, expected_transitions = forward_backward(
                emissions, params[-4:].reshape(2, 2), mask
            )
            feature_grad = np.bincount(
                feature_ids, (marginals - targets)[mask][block_ids], len(names)
            )
            return (
                np.concatenate(
                    [feature_grad, expected_transitions.ravel() - observed_transitions]
                )
                + l2_penalty * params
            )

        fitted = minimize_adam(
            compute_gradient, np.zeros(len(names) + 4), steps, rate=0.3
        )
        return cls(
            dict(zip(names, fitted[:-4].tolist())), fitted[-4:].reshape(2, 2).tolist()
        )

    def decode(self, blocks: Chain) -> list[bool]:
        """Return the most likely labels for a page's blocks using Viterbi decoding. Ties resolve to boilerplate."""
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions
        score_0, score_1, backpointers = 0.0, 0.0, []
        for i, features in enumerate(blocks):
            if i:
                backpointers.append(
                    (
                        score_1 + trans_10 > score_0 + trans_00,
                        score_1 + trans_11 > score_0 + trans_01,
                    )
                )
                score_0, score_1 = max(score_0 + trans_00, score_1 + trans_10), max(
                    score_0 + trans_01, score_1 + trans_11
                )
            score_1 += sum(map(self.weights.get, features, repeat(0.0)))
        path = [score_1 > score_0] if blocks else []
        for prev_labels in reversed(backpointers):
            path.append(prev_labels[path[-1]])
        return path[::-1]


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each block's marginal probability of content and the expected transition counts for padded chains.

    With two labels, each forward or backward message is a scalar: the log odds of content.
    """

    def propagate(log_odds: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return np.logaddexp(weights[0, 1], log_odds + weights[1, 1]) - np.logaddexp(
            weights[0, 0], log_odds + weights[1, 0]
        )

    forward = emissions.copy()
    backward = emissions.copy()
    length = emissions.shape[1]
    for i in range(1, length):
        forward_mask = mask[:, i]
        backward_mask = mask[:, length - i]
        forward[forward_mask, i] += propagate(forward[forward_mask, i - 1], transitions)
        backward[backward_mask, length - i - 1] += propagate(
            backward[backward_mask, length - i], transitions.T
        )
    left = forward[:, :-1][mask[:, 1:]]
    right = backward[:, 1:][mask[:, 1:]]
    pair_scores = np.stack(
        [np.zeros_like(left), right, left, left + right]
    ) + transitions.reshape(4, 1)
    pair_scores = np.exp(pair_scores - pair_scores.max(axis=0))
    marginals = (1 + np.tanh((forward + backward - emissions) / 2)) / 2
    return marginals, (pair_scores / pair_scores.sum(axis=0)).sum(axis=1).reshape(2, 2)
