"""A linear-chain conditional random field (CRF) that tags each token as clean or toxic.

The score of a tag sequence is the sum of the feature weights and bias for each toxic token, plus a transition
weight for each pair of adjacent toxic tokens. One transition weight is sufficient for binary tags, because the
other transition weights can be absorbed into the bias.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from wearlens.llm.token_features import FEATURE_BUCKETS

_CONVERGENCE_TOLERANCE = 1e-12
_MAX_ABS_SCORE = 60


class Chain(NamedTuple):
    features: np.ndarray
    is_toxic: np.ndarray


def _forward_messages(
    odds: np.ndarray, is_first: np.ndarray, transition_factor: float
) -> np.ndarray:
    """Compute forward messages: the factor by which the preceding tokens scale each token's odds of being toxic.

    Each message depends on the previous one. All are computed in a vectorised pass, then recomputed wherever the
    predecessor changed. This converges to the same result as a sequential forward pass.
    """

    def next_message(forward_odds: np.ndarray) -> np.ndarray:
        return (1 + transition_factor * forward_odds) / (1 + forward_odds)

    messages = np.ones(len(odds))
    has_predecessor = np.append(~is_first, False)
    stale_indices = np.flatnonzero(has_predecessor)
    while len(stale_indices):
        updated = next_message(odds[stale_indices - 1] * messages[stale_indices - 1])
        changed = (
            np.abs(updated - messages[stale_indices]) > _CONVERGENCE_TOLERANCE * updated
        )
        messages[stale_indices] = updated
        stale_indices = stale_indices[changed] + 1
        stale_indices = stale_indices[has_predecessor[stale_indices]]
    return messages


@dataclass
class Tagger:
    weights: np.ndarray
    bias: float
    transition: float

    def forward_backward(
        self, features: np.ndarray, is_first: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return P(token is toxic) and P(token and its predecessor are toxic) for concatenated chains."""
        scores = self.weights[features].sum(axis=0, dtype=np.float64) + self.bias
        odds = np.exp(np.minimum(scores, _MAX_ABS_SCORE))
        transition_factor = np.exp(self.transition)
        forward = _forward_messages(odds, is_first, transition_factor)
        backward = _forward_messages(
            odds[::-1], np.roll(is_first, -1)[::-1], transition_factor
        )[::-1]
        marginal_odds = forward * odds * backward
        marginals = marginal_odds / (1 + marginal_odds)
        prev_odds = np.where(
            is_first, 0, transition_factor * np.roll(forward * odds, 1)
        )
        return marginals, marginals * prev_odds / (1 + prev_odds)


def first_token_mask(lengths: Sequence[int]) -> np.ndarray:
    """Return a boolean mask marking the first token of each chain."""
    mask = np.zeros(int(np.sum(lengths)) + 1, bool)
    mask[np.cumsum([0, *lengths])] = True
    return mask[:-1]


def fit_tagger(
    chains: Sequence[Chain],
    num_steps: int,
    batch_size: int,
    learning_rate: float,
    seed: int,
) -> Tagger:
    """Fit a tagger by maximum likelihood with AdaGrad. The gradient is the observed minus the expected counts."""
    num_toxic = sum(c.is_toxic.sum() for c in chains)
    num_tokens = sum(len(c.is_toxic) for c in chains)
    tagger = Tagger(
        np.zeros(FEATURE_BUCKETS, np.float32),
        np.log((num_toxic + 1) / (num_tokens - num_toxic + 1)),
        0.0,
    )
    grad_sq_sum = np.ones(FEATURE_BUCKETS, np.float32)
    shared_grad_sq_sum = np.ones(2)
    rng = np.random.default_rng(seed)
    for _ in range(num_steps if num_toxic else 0):
        batch = [chains[index] for index in rng.integers(len(chains), size=batch_size)]
        features, tags = (np.concatenate(parts, axis=-1) for parts in zip(*batch))
        is_first = first_token_mask([len(chain.is_toxic) for chain in batch])
        marginals, pair_marginals = tagger.forward_backward(features, is_first)

        residuals = tags - marginals
        active_buckets, inverse_indices = np.unique(
            features.ravel(), return_inverse=True
        )
        grads = np.bincount(inverse_indices, np.tile(residuals, len(features)))
        grad_sq_sum[active_buckets] += grads**2
        tagger.weights[active_buckets] += (
            learning_rate * grads / np.sqrt(grad_sq_sum[active_buckets])
        )

        shared_grads = np.array(
            [
                residuals.sum(),
                (tags & np.roll(tags, 1) & ~is_first).sum() - pair_marginals.sum(),
            ]
        )
        shared_grad_sq_sum += shared_grads**2
        bias_step, transition_step = (
            learning_rate * shared_grads / np.sqrt(shared_grad_sq_sum)
        )
        tagger.bias += bias_step
        tagger.transition += transition_step
    return tagger
