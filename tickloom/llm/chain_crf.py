"""A binary linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

Each position is a feature bitmask. The emission score is the sum of the active feature weights for label 1, and zero
for label 0. Adjacent labels are scored by one of two transition matrices, selected by the ``switch`` feature.
"""

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 100
_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-5


@dataclass(frozen=True)
class ChainCrf:
    weights: np.ndarray
    # Indexed by [switch feature, previous label, current label].
    transitions: np.ndarray
    switch: int

    def _unpacked(self, features: np.ndarray) -> np.ndarray:
        return (features[..., None] >> np.arange(len(self.weights))) & 1

    def decode(self, features: Sequence[int]) -> list[bool]:
        """Return the most likely label sequence using Viterbi decoding. Ties resolve to label 0."""
        if not features:
            return []
        emissions = (self._unpacked(np.array(features)) @ self.weights).tolist()
        transitions = self.transitions.tolist()
        score_0 = 0.0
        score_1 = emissions[0]
        backpointers = []
        for bits, emission in zip(features[1:], emissions[1:]):
            from_0, from_1 = transitions[bool(bits & self.switch)]
            to_0 = (score_0 + from_0[0], score_1 + from_1[0])
            to_1 = (score_0 + from_0[1], score_1 + from_1[1])
            backpointers.append((to_0[1] > to_0[0], to_1[1] > to_1[0]))
            score_0, score_1 = max(to_0), max(to_1) + emission
        labels = [score_1 > score_0]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]

    def loss(self, chains: "Chains") -> tuple[float, np.ndarray]:
        """Compute the negative log-likelihood and its gradient using the forward-backward algorithm."""
        bits = self._unpacked(chains.kinds)
        emissions = np.outer(bits @ self.weights, [0, 1])
        switches = (chains.kinds & self.switch > 0).astype(int)
        forward = [emissions[chains.positions[0]]]
        log_potentials = [None]
        for mask_ids in chains.positions[1:]:
            log_potentials.append(
                self.transitions[switches[mask_ids]] + emissions[mask_ids][:, None, :]
            )
            forward.append(
                np.logaddexp.reduce(
                    forward[-1][: len(mask_ids), :, None] + log_potentials[-1], axis=1
                )
            )

        loss = 0.0
        emission_grad = np.zeros(len(bits))
        transition_grad = np.zeros_like(self.transitions)
        backward = np.zeros((len(chains.positions[0]), 2))
        for t in reversed(range(len(forward))):
            mask_ids, labels = chains.positions[t], chains.labels[t]
            batch_size = len(mask_ids)
            log_joint = forward[t] + backward[:batch_size]
            log_z = np.logaddexp.reduce(log_joint, axis=1)
            emission_grad += np.bincount(
                mask_ids, np.exp(log_joint[:, 1] - log_z) - labels, len(bits)
            )
            if t == 0:
                loss += log_z.sum() - emissions[mask_ids, labels].sum()
                break
            gold_indices = (
                np.arange(batch_size),
                chains.labels[t - 1][:batch_size],
                labels,
            )
            suffix_scores = log_potentials[t] + backward[:batch_size, None, :]
            residuals = np.exp(
                forward[t - 1][:batch_size, :, None]
                + suffix_scores
                - log_z[:, None, None]
            )
            residuals[gold_indices] -= 1
            transition_grad += [
                residuals[switches[mask_ids] == switch].sum(axis=0) for switch in (0, 1)
            ]
            loss -= log_potentials[t][gold_indices].sum()
            backward[:batch_size] = np.logaddexp.reduce(suffix_scores, axis=2)
        return loss, np.append(emission_grad @ bits, transition_grad)


class Chains:
    """Non-empty labelled chains, packed in time-major order with the longest first for batched processing.

    ``kinds`` holds the distinct feature bitmasks, and ``positions`` holds indices into it.
    """

    def __init__(
        self, features: Sequence[Sequence[int]], labels: Sequence[Sequence[bool]]
    ) -> None:
        lengths = np.array([len(chain) for chain in features])
        order = np.argsort(-lengths, kind="stable")
        starts = (np.cumsum(lengths) - lengths)[order]
        self.kinds, mask_ids = np.unique(np.concatenate(features), return_inverse=True)
        flat_labels = np.concatenate(labels).astype(int)
        step_indices = [
            starts[: np.count_nonzero(lengths > t)] + t for t in range(lengths.max())
        ]
        self.positions = [mask_ids[idx] for idx in step_indices]
        self.labels = [flat_labels[idx] for idx in step_indices]


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with backtracking line search."""
    value, gradient = objective(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = history[-1] if history else (None, None)
        direction = direction * (
            step @ grad_diff / (grad_diff @ grad_diff)
            if history
            else 1 / (1 + np.linalg.norm(gradient))
        )
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = direction + step * (
                alpha - grad_diff @ direction / (step @ grad_diff)
            )
        if -(gradient @ direction) <= _TOLERANCE * (1 + value):
            break
        while (trial := objective(params + direction))[0] > value + 1e-4 * (
            gradient @ direction
        ):
            direction = direction / 2
        history.append((direction, trial[1] - gradient))
        params, (value, gradient) = params + direction, trial
    return params


def train(prior: ChainCrf, chains: Chains, prior_strength: float) -> ChainCrf:
    """Fit the MAP model under a Gaussian prior centred on ``prior``. Unseen features keep their prior weights."""
    prior_mean = np.append(prior.weights, prior.transitions)

    def build_model(params: np.ndarray) -> ChainCrf:
        weights, transitions = np.split(params, [len(prior.weights)])
        return ChainCrf(
            weights, transitions.reshape(prior.transitions.shape), prior.switch
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = build_model(params).loss(chains)
        return loss + prior_strength / 2 * np.square(
            params - prior_mean
        ).sum(), gradient + prior_strength * (params - prior_mean)

    return build_model(_minimise(objective, prior_mean))
