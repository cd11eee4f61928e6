"""A conditional random field that labels each node of a DOM tree as content or non-content.

Each parent-child edge has a potential for each pair of labels, log-linear in the child's
features. On a tree, one upward and one downward sum-product pass give exact marginals.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from fleetbeat.llm.extraction.dom import Forest
from fleetbeat.llm.support.arrays import sigmoid

L2_PENALTY = 0.3


@dataclass(frozen=True)
class ContentModel:
    """Tree CRF with a `weights` row per parent-child transition: content begins, ends, continues.

    An edge between non-content nodes has potential 1. Roots have an implicit non-content parent.
    """

    weights: np.ndarray

    @classmethod
    def fit(
        cls, forest: Forest, features: np.ndarray, labels: np.ndarray
    ) -> "ContentModel":
        """Maximise the L2-regularised log-likelihood of the labels, which is concave.

        The gradient is the difference between expected and observed features for each transition.
        """
        parent_labels = labels[forest.parent] & (forest.parent >= 0)
        observed = np.stack(
            [~parent_labels & labels, parent_labels & ~labels, parent_labels & labels]
        )

        def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
            log_potentials = weights @ features.T
            expected, log_partition = _sum_product(forest, log_potentials)
            neg_log_likelihood = log_partition - log_potentials[observed].sum(
                dtype=float
            )
            gradient = (expected - observed) @ features + L2_PENALTY * weights
            return (
                neg_log_likelihood + L2_PENALTY * np.vdot(weights, weights) / 2,
                gradient,
            )

        return cls(
            _minimise(
                loss_and_gradient, np.zeros((3, features.shape[1]), features.dtype)
            )
        )

    def marginals(self, forest: Forest, features: np.ndarray) -> np.ndarray:
        """Return the marginal probability that each node is content."""
        (begins, _, continues), _ = _sum_product(forest, self.weights @ features.T)
        return begins + continues


def _sum_product(
    forest: Forest, log_potentials: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return each node's begin, end and continue marginals, and the log partition function."""
    begins, ends, continues = log_potentials

    # Upward pass: `messages` sums the content log-odds that each node receives from its children.
    messages = np.zeros_like(begins)
    log_partition = 0.0
    for level in reversed(forest.levels):
        content_message = np.logaddexp(ends[level], continues[level] + messages[level])
        other_message = np.logaddexp(0, begins[level] + messages[level])
        np.add.at(messages, forest.parent[level], content_message - other_message)
        log_partition += other_message.sum(dtype=float)
    log_partition += np.logaddexp(0, (begins + messages)[forest.roots]).sum(dtype=float)

    # Downward pass: given its parent's label, a node depends only on its own subtree.
    p_given_other = sigmoid(begins + messages)
    p_given_content = sigmoid(continues + messages - ends)
    p_parent = np.zeros_like(messages)
    p_node = p_given_other.copy()
    for level in forest.levels:
        p_parent[level] = p_node[forest.parent[level]]
        p_node[level] += p_parent[level] * (
            p_given_content[level] - p_given_other[level]
        )
    edge_marginals = [
        (1 - p_parent) * p_given_other,
        p_parent * (1 - p_given_content),
        p_parent * p_given_content,
    ]
    return np.stack(edge_marginals), log_partition


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    tolerance: float = 1e-4,
) -> np.ndarray:
    """Run L-BFGS with backtracking until the predicted relative decrease is within `tolerance`."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=30)
    while True:
        step = -_apply_inverse_hessian(gradient, history)
        while True:
            predicted_decrease = -np.vdot(gradient, step)
            if predicted_decrease <= tolerance * loss:
                return params
            new_loss, new_gradient = objective(params + step)
            if new_loss <= loss - 1e-4 * predicted_decrease:
                break
            step /= 2
        history.append((step, new_gradient - gradient))
        params = params + step
        loss = new_loss
        gradient = new_gradient


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / (1 + np.linalg.norm(gradient))
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(np.vdot(step, result) / np.vdot(step, grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= np.vdot(step, grad_diff) / np.vdot(grad_diff, grad_diff)
    for step, grad_diff in history:
        result += (
            alphas.pop() - np.vdot(grad_diff, result) / np.vdot(step, grad_diff)
        ) * step
    return result
