"""A linear-chain conditional random field (CRF) with binary inside/outside span tags.

The score of a tag sequence is the sum of its inside tokens' feature weights, plus ``coupling`` for each
pair of adjacent inside tokens. With two tags, this term and a bias are equivalent to a transition matrix.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_MAX_LOG_ODDS = 30.0


@dataclass(frozen=True)
class ChainCrf:
    """CRF parameters: weights by feature index, the inside-tag bias and the inside-to-inside transition score."""

    weights: np.ndarray
    bias: float
    coupling: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        tags: np.ndarray,
        offsets: np.ndarray,
        sample_weights: np.ndarray,
        n_features: int,
        l2_penalty: float,
    ) -> "ChainCrf":
        """Maximize the L2-regularized likelihood of tagged sequences, weighted by ``sample_weights``.

        ``features`` has one row of feature indices per token. If no training token is tagged inside,
        the model always predicts outside.
        """
        weights = np.zeros(n_features, np.float32)
        if not tags.any():
            return cls(weights, -_MAX_LOG_ODDS, 0.0)
        active_ids, columns = np.unique(features.T, return_inverse=True)
        token_weights = np.repeat(sample_weights, np.diff(offsets))
        both_inside = tags[:-1] & tags[1:] & _has_next_token(offsets)

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            coefs, (bias, coupling) = params[:-2], params[-2:]
            emissions = np.clip(
                coefs[columns].sum(axis=0) + bias, -_MAX_LOG_ODDS, _MAX_LOG_ODDS
            )
            marginals, pair_marginals, log_partition = forward_backward(
                emissions, coupling, offsets
            )
            errors = token_weights * (marginals - tags)
            loss = (
                token_weights * (log_partition - tags * emissions)
            ).sum() - coupling * token_weights[1:][both_inside].sum()
            coef_grad = (
                sum(np.bincount(column, errors, len(active_ids)) for column in columns)
                + l2_penalty * coefs
            )
            coupling_grad = (
                token_weights[1:] * (pair_marginals - both_inside)
            ).sum() + coupling
            regularized_loss = loss + (l2_penalty * (coefs**2).sum() + coupling**2) / 2
            return regularized_loss, np.append(coef_grad, (errors.sum(), coupling_grad))

        initial_params = np.append(
            np.zeros(len(active_ids)),
            (np.log(np.average(tags, weights=token_weights)), 0.0),
        )
        fitted_params = _minimize_lbfgs(objective, initial_params)
        weights[active_ids] = fitted_params[:-2]
        return cls(weights, *fitted_params[-2:].tolist())

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Return each token's emission score for the inside tag."""
        return np.clip(
            self.weights[features].sum(axis=1, dtype=float) + self.bias,
            -_MAX_LOG_ODDS,
            _MAX_LOG_ODDS,
        )


def forward_backward(
    emissions: np.ndarray, coupling: float, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Run exact forward-backward inference on a batch of sequences.

    Returns the marginal probability that each token is inside, the probability that it and the next
    token are both inside, and each token's contribution to its sequence's log partition function.
    """
    if not len(emissions):
        return emissions, emissions, emissions
    odds = np.exp(emissions)
    has_next = _has_next_token(offsets)
    transitions = np.where(
        has_next, np.exp(np.clip(coupling, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)), 1.0
    )
    forward = odds * _forward_messages(odds, transitions)
    backward = odds * _forward_messages(odds[::-1], transitions[::-1])[::-1]
    unary = forward * backward / odds
    pairwise = transitions * forward[:-1] * backward[1:]
    return (
        unary / (1 + unary),
        has_next * pairwise / (1 + forward[:-1] + backward[1:] + pairwise),
        np.log1p(forward),
    )


def _has_next_token(offsets: np.ndarray) -> np.ndarray:
    """Return whether each token except the last is followed by a token in the same sequence."""
    has_next = np.ones(offsets[-1] + 1, bool)
    has_next[offsets] = False
    return has_next[1:-1]


def _forward_messages(odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the factor by which all preceding tokens scale each token's odds."""
    return _prefix_scan(transitions * odds[:-1], np.ones(len(transitions)), odds[:-1])


def _prefix_scan(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Return every value of the recurrence ``m -> (a m + b) / (c m + 1)``, starting with 1.

    Two steps compose into one of the same form, so recursive halving replaces a sequential loop.
    """
    values = np.ones(len(a) + 1)
    if len(a) > 1:
        (a1, b1, c1), (a2, b2, c2) = (a[:-1:2], b[:-1:2], c[:-1:2]), (
            a[1::2],
            b[1::2],
            c[1::2],
        )
        scale = 1 / (c2 * b1 + 1)
        values[::2] = _prefix_scan(
            (a2 * a1 + b2 * c1) * scale, (a2 * b1 + b2) * scale, (c2 * a1 + c1) * scale
        )
    values[1::2] = (a[::2] * values[:-1:2] + b[::2]) / (c[::2] * values[:-1:2] + 1)
    return values


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int = 60,
) -> np.ndarray:
    """Minimize ``objective`` using limited-memory BFGS with a backtracking line search."""
    (loss, grad), history = objective(params), deque(maxlen=8)
    for _ in range(max_iter):
        direction, alphas = grad.copy(), []
        for step, grad_diff in reversed(history):
            alphas.append(np.sum(step * direction) / np.sum(step * grad_diff))
            direction -= alphas[-1] * grad_diff
        step, grad_diff = (
            history[-1] if history else (1.0, max(1.0, np.abs(grad).max()))
        )
        direction *= np.sum(step * grad_diff) / np.sum(grad_diff * grad_diff)
        for step, grad_diff in history:
            direction += (
                alphas.pop() - np.sum(grad_diff * direction) / np.sum(step * grad_diff)
            ) * step
        while (trial := objective(params - direction))[0] > loss and np.abs(
            direction
        ).max() > 1e-9:
            direction /= 2
        if loss - trial[0] < 1e-4 * abs(loss):
            break
        history.append((-direction, trial[1] - grad))
        params, (loss, grad) = params - direction, trial
    return params
