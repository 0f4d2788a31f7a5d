"""A binary linear-chain conditional random field (CRF), vectorised over many chains.

Chains are concatenated, and ``opens`` marks the first position of each. A label sequence's score is
the sum of the emission scores at positions labelled 1, plus ``coupling`` for each adjacent pair of
equal labels. Emission scores are linear in the features of the previous, current and next position.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_MAX_LOG_ODDS = 30.0
_LBFGS_HISTORY_SIZE = 20


@dataclass(frozen=True)
class ChainCrf:
    centre: np.ndarray
    scale: np.ndarray
    """``centre`` and ``scale`` standardise the features, so a missing neighbour acts as the mean."""
    weights: np.ndarray
    """Feature weights, with one column each for the previous, current and next position."""
    bias: float
    coupling: float

    def evidence(self, features: np.ndarray, opens: np.ndarray) -> np.ndarray:
        return _emission_log_odds(
            (features - self.centre) / self.scale, opens, self.weights, self.bias
        )

    def marginals(self, features: np.ndarray, opens: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 at each position."""
        return forward_backward(
            self.evidence(features, opens), opens, self.coupling
        ).marginals


@dataclass(frozen=True)
class Posterior:
    marginals: np.ndarray
    agreements: float
    """The expected number of adjacent pairs with equal labels."""
    log_partition: float


def fit_chain_crf(
    features: np.ndarray,
    labels: np.ndarray,
    opens: np.ndarray,
    l2: float,
    iterations: int,
) -> ChainCrf:
    """Fit a CRF by maximising the L2-regularised conditional log-likelihood of the labels."""
    centre = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 0.05)
    scaled_features = (features - centre) / scale
    agreements = np.sum((labels[1:] == labels[:-1]) & ~opens[1:])

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, float, float]:
        return params[:-2].reshape(-1, 3), float(params[-2]), float(params[-1])

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias, coupling = unpack_params(params)
        if abs(coupling) > _MAX_LOG_ODDS:
            return np.inf, params
        emissions = _emission_log_odds(scaled_features, opens, weights, bias)
        posterior = forward_backward(emissions, opens, coupling)
        loss = posterior.log_partition - emissions @ labels - coupling * agreements
        errors = (posterior.marginals - labels) * (np.abs(emissions) < _MAX_LOG_ODDS)
        window_errors = np.column_stack(
            [_lead(errors, opens), errors, _lag(errors, opens)]
        )
        gradient = np.append(
            scaled_features.T @ window_errors,
            [errors.sum(), posterior.agreements - agreements],
        )
        return loss + l2 * params @ params / 2, gradient + l2 * params

    best_params = _minimize(
        loss_and_gradient, np.zeros(3 * features.shape[1] + 2), iterations
    )
    return ChainCrf(centre, scale, *unpack_params(best_params))


def forward_backward(
    emissions: np.ndarray, opens: np.ndarray, coupling: float
) -> Posterior:
    """Run exact forward-backward inference. Messages are the odds of label 1 against label 0."""
    odds = np.exp(emissions)
    transition = np.exp(coupling)
    transitions = np.where(opens, 1.0, transition)
    forward = _forward_messages(odds, transitions)
    backward = _forward_messages(odds[::-1], np.roll(transitions, -1)[::-1])[::-1]
    belief = forward * backward / odds

    prev_forward = np.roll(forward, 1)
    agreement_weight = transitions * (1 + prev_forward * backward)
    p_agreement = agreement_weight / (agreement_weight + prev_forward + backward)
    normalisers = (
        transitions + prev_forward + odds * (1 + transitions * prev_forward)
    ) / (1 + prev_forward)
    return Posterior(
        belief / (1 + belief), p_agreement[~opens].sum(), np.log(normalisers).sum()
    )


def _forward_messages(odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Compute the odds at each position, conditioned on its chain up to that position.

    Each step is a 2 x 2 transfer matrix ``[[a, b], [c, d]]``, and messages are derived from their
    prefix products. These are computed with a parallel prefix scan, so a chain of n positions takes
    log n array operations. A transition potential of 1 resets the state, keeping chains independent.
    """
    a, b, c, d = matrices = np.array(
        [transitions, odds, np.ones(len(odds)), transitions * odds]
    )
    max_chain_length = np.diff(np.flatnonzero(transitions == 1), append=len(odds)).max(
        initial=0
    )
    stride = 1
    while stride < max_chain_length:
        a0, b0, c0, d0 = matrices[:, :-stride]
        a1, b1, c1, d1 = matrices[:, stride:]
        product = np.array(
            [a0 * a1 + b0 * c1, a0 * b1 + b0 * d1, c0 * a1 + d0 * c1, c0 * b1 + d0 * d1]
        )
        matrices[:, stride:] = product / product.sum(axis=0)
        stride *= 2
    return (b + d) / (a + c)


def _emission_log_odds(
    scaled_features: np.ndarray, opens: np.ndarray, weights: np.ndarray, bias: float
) -> np.ndarray:
    prev_scores, current_scores, next_scores = (scaled_features @ weights).T
    emissions = (
        bias + _lag(prev_scores, opens) + current_scores + _lead(next_scores, opens)
    )
    return emissions.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS)


def _lag(values: np.ndarray, opens: np.ndarray) -> np.ndarray:
    return np.where(opens, 0.0, np.roll(values, 1))


def _lead(values: np.ndarray, opens: np.ndarray) -> np.ndarray:
    return np.roll(np.where(opens, 0.0, values), -1)


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    iterations: int,
) -> np.ndarray:
    """Minimise ``objective`` using L-BFGS with a backtracking line search."""
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    for _ in range(iterations):
        step = -_newton_step(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * gradient @ step:
            step = step / 2
        grad_diff = trial[1] - gradient
        if step @ grad_diff > 0:
            history.append((step, grad_diff))
        improvement, params, (loss, gradient) = loss - trial[0], params + step, trial
        if improvement <= 1e-6 * loss:
            break
    return params


def _newton_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ gradient / (step @ grad_diff))
        gradient = gradient - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    gradient = gradient * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        gradient = gradient + (alpha - grad_diff @ gradient / (step @ grad_diff)) * step
    return gradient
