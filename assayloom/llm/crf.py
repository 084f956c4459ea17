"""A batched linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

Score arrays have shape ``(n_tags, n_tokens)``, with tokens in ``PackedSequences`` order. Tag 0 is the
background tag, which is also the implicit start and end state of every sequence.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

from assayloom.llm.arrays import PackedSequences


class Features(NamedTuple):
    """A feature group: ``keys`` has one column of feature hashes per token type, and ``types`` maps tokens to types."""

    keys: np.ndarray
    types: np.ndarray


class Crf(NamedTuple):
    """A trained CRF with an emission weight per tag and known feature, and a transition weight per tag pair.

    The last column of ``weights`` is zero and is used for out-of-vocabulary features.
    """

    known: pd.Index
    weights: np.ndarray
    transitions: np.ndarray

    def best_tags(self, groups: Sequence[Features], lengths: np.ndarray) -> np.ndarray:
        """Decode the most likely tags for each sequence with the Viterbi algorithm. Ties go to the lower tag index."""
        packed = PackedSequences(lengths)
        transitions = self.transitions.astype(np.float32)
        scores = _compute_tag_scores(
            self.weights.astype(np.float32),
            transitions,
            _index_features(self.known, groups, packed),
            packed,
        )
        for prev, curr in packed.steps():
            incoming = (scores[:, None, prev] + transitions[:, :, None]).max(axis=0)
            scores[:, curr] += incoming - incoming[0]
        tags = scores.argmax(axis=0)
        for prev, curr in packed.steps(backwards=True):
            tags[prev] = (scores[:, prev] + transitions[:, tags[curr]]).argmax(axis=0)
        return packed.unpack(tags)

    def marginals(
        self, groups: Sequence[Features], lengths: np.ndarray, tag: int
    ) -> np.ndarray:
        """Compute the marginal probability of ``tag`` at each token with the forward-backward algorithm."""
        packed = PackedSequences(lengths)
        scores = _compute_tag_scores(
            self.weights,
            self.transitions,
            _index_features(self.known, groups, packed),
            packed,
        )
        return packed.unpack(
            _forward_backward(scores, self.transitions, packed)[0][tag]
        )


def fit_crf(
    groups: Sequence[Features],
    lengths: np.ndarray,
    tags: np.ndarray,
    n_tags: int,
    penalty: float,
    keys: np.ndarray | None = None,
    iterations: int = 40,
) -> Crf:
    """Fit a CRF by maximising the conditional likelihood of ``tags`` with an L2 ``penalty``.

    If ``keys`` is given, only those features are used.
    """
    keys = (
        np.concatenate([group.keys.ravel() for group in groups])
        if keys is None
        else keys
    )
    packed = PackedSequences(lengths)
    vocab = pd.Index(np.unique(keys))
    groups, tags = _index_features(vocab, groups, packed), tags[packed.order]
    token_indices = np.arange(len(tags))
    n_features = len(vocab) + 1
    observed_transitions = np.zeros((n_tags, n_tags))
    for prev, curr in packed.steps():
        np.add.at(observed_transitions, (tags[prev], tags[curr]), 1)

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:, :n_features]
        transitions = params[:, n_features:]
        scores = _compute_tag_scores(weights, transitions, groups, packed)
        residuals, expected_transitions, log_partition = _forward_backward(
            scores, transitions, packed
        )
        loss = (
            log_partition
            - scores[tags, token_indices].sum()
            - np.vdot(observed_transitions, transitions)
        )
        residuals[tags, token_indices] -= 1
        expected_transitions[0] += residuals[:, packed.firsts].sum(axis=1)
        expected_transitions[:, 0] += residuals[:, packed.lasts].sum(axis=1)
        gradient = np.hstack(
            [np.zeros_like(weights), expected_transitions - observed_transitions]
        )
        for columns, types in groups:
            for tag in range(n_tags):
                type_residuals = np.bincount(types, residuals[tag], columns.shape[1])
                gradient[tag, :n_features] += np.bincount(
                    columns.ravel(), np.tile(type_residuals, len(columns)), n_features
                )
        gradient[:, n_features - 1] = 0
        return loss + penalty / 2 * np.vdot(params, params), gradient + penalty * params

    best_params = minimise_lbfgs(
        loss_and_gradient, np.zeros((n_tags, n_features + n_tags)), iterations
    )
    return Crf(
        vocab, best_params[:, :n_features].copy(), best_params[:, n_features:].copy()
    )


def _index_features(
    vocab: pd.Index, groups: Sequence[Features], packed: PackedSequences
) -> list[Features]:
    """Map each group's feature hashes to weight column indices and put its tokens in packed order."""
    indexed = []
    for keys, types in groups:
        columns = vocab.get_indexer(keys.ravel()).reshape(keys.shape)
        indexed.append(
            Features(np.where(columns < 0, len(vocab), columns), types[packed.order])
        )
    return indexed


def _compute_tag_scores(
    weights: np.ndarray,
    transitions: np.ndarray,
    groups: Sequence[Features],
    packed: PackedSequences,
) -> np.ndarray:
    """Compute emission scores per tag and token, adding start and end transition scores at sequence boundaries."""
    scores = sum(
        weights.take(columns, axis=1).sum(axis=1).take(types, axis=1)
        for columns, types in groups
    )
    scores[:, packed.firsts] += transitions[0, :, None]
    scores[:, packed.lasts] += transitions[:, 0, None]
    return scores


def _forward_backward(
    scores: np.ndarray, transitions: np.ndarray, packed: PackedSequences
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the tag marginals, expected transition counts and sum of the log partition functions."""
    max_scores = scores.max(axis=0)
    emissions = np.exp(scores - max_scores)
    exp_transitions = np.exp(transitions)
    scale = emissions.sum(axis=0)
    forward = emissions / scale
    for prev, curr in packed.steps():
        unscaled = exp_transitions.T @ forward[:, prev] * emissions[:, curr]
        scale[curr] = unscaled.sum(axis=0)
        forward[:, curr] = unscaled / scale[curr]
    emissions /= scale
    backward = np.ones_like(forward)
    pair_sums = np.zeros_like(exp_transitions)
    for prev, curr in packed.steps(backwards=True):
        message = emissions[:, curr] * backward[:, curr]
        backward[:, prev] = exp_transitions @ message
        pair_sums += forward[:, prev] @ message.T
    return (
        forward * backward,
        pair_sums * exp_transitions,
        max_scores.sum() + np.log(scale).sum(),
    )


def minimise_lbfgs(
    objective: Callable, params: np.ndarray, iterations: int, history_size: int = 6
) -> np.ndarray:
    """Minimise ``objective`` using L-BFGS with a backtracking line search.

    The objective must be strictly convex and return ``(loss, gradient)``.
    """
    loss, gradient = objective(params)
    history = deque(maxlen=history_size)
    for _ in range(iterations):
        if np.linalg.norm(gradient) < 1e-3:
            break
        step, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(np.vdot(param_delta, step) / np.vdot(param_delta, grad_delta))
            step = step - alphas[-1] * grad_delta
        step *= (
            np.vdot(*history[-1]) / np.square(history[-1][1]).sum()
            if history
            else 1 / np.linalg.norm(gradient)
        )
        for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            step += (
                alpha - np.vdot(grad_delta, step) / np.vdot(param_delta, grad_delta)
            ) * param_delta
        while not (trial := objective(params + step))[0] <= loss + 1e-4 * np.vdot(
            gradient, step
        ):
            step /= 2
        if trial[0] >= loss:
            break
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params
