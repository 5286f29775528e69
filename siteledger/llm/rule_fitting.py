"""Fit a sparse rule ensemble to a bounded sample, based on Friedman and Popescu's RuleFit (2008).

Shallow boosted trees generate one candidate rule per node path, and lasso logistic regression selects a subset.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

_NUM_BINS = 64
_LEARNING_RATE = 0.3
_MIN_NODE_SIZE = 2


@dataclass(frozen=True, order=True)
class Condition:
    """The predicate ``statistic > threshold`` if ``above`` is true, otherwise ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def fit_rules(
    features: np.ndarray,
    labels: np.ndarray,
    names: Sequence[str],
    trees: int,
    depth: int,
    penalty: float,
) -> tuple[float, dict[Rule, float]]:
    """Return the intercept and nonzero rule weights. ``features`` has a row per example and a column per name."""
    unique_rules = {}
    # Deduplicate rules that split the examples identically, keeping the shortest.
    for rule, mask in sorted(
        _iter_tree_paths(features, labels, names, trees, depth),
        key=lambda path: len(path[0]),
    ):
        unique_rules.setdefault(np.packbits(mask ^ mask[0]).tobytes(), (rule, mask))
    design_matrix = np.column_stack(
        [np.ones(len(labels), np.float32), *(mask for _, mask in unique_rules.values())]
    )
    intercept, *weights = _fit_lasso_logistic(design_matrix, labels, penalty).tolist()
    return intercept, {
        rule: weight
        for (rule, _), weight in zip(unique_rules.values(), weights)
        if weight
    }


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _iter_tree_paths(
    features: np.ndarray,
    labels: np.ndarray,
    names: Sequence[str],
    trees: int,
    depth: int,
) -> Iterator[tuple[Rule, np.ndarray]]:
    """Fit gradient-boosted trees, yielding the path to each non-root node and a mask of the examples in it."""
    if not len(labels):
        return
    quantiles = np.linspace(0, 1, _NUM_BINS + 1)[1:-1]
    bins = [
        np.searchsorted(np.quantile(column, quantiles), column) for column in features.T
    ]
    rng = np.random.default_rng(0)
    log_odds = np.zeros(len(labels))
    for _ in range(trees):
        probabilities = _sigmoid(log_odds)
        residuals = labels - probabilities
        hessians = probabilities * (1 - probabilities)
        # Subsample features for each tree to diversify the rules.
        sampled_bins = {
            column: bins[column]
            for column in rng.permutation(len(names))[: 2 * len(names) // 3 + 1]
        }
        nodes = [((), np.ones(len(labels), bool))]
        while nodes:
            path, node_mask = nodes.pop()
            split = (
                _find_best_split(features, sampled_bins, residuals, hessians, node_mask)
                if len(path) < depth
                else None
            )
            if split is None:
                log_odds[node_mask] += (
                    _LEARNING_RATE
                    * residuals[node_mask].sum()
                    / (hessians[node_mask].sum() + 1)
                )
                continue
            column, threshold = split
            for above in (True, False):
                condition = Condition(names[column], above, threshold)
                nodes.append(
                    (
                        (*path, condition),
                        node_mask & ((features[:, column] > threshold) == above),
                    )
                )
                yield nodes[-1]


def _find_best_split(
    features: np.ndarray,
    bins: dict[int, np.ndarray],
    residuals: np.ndarray,
    hessians: np.ndarray,
    node_mask: np.ndarray,
) -> tuple[int, float] | None:
    """Find the split that reduces the loss most, choosing the column by histogram and the threshold by sorting."""
    rows = np.flatnonzero(node_mask)
    row_stats = np.array([residuals[rows], hessians[rows], np.ones(len(rows))])

    def best_gain(column: int) -> float:
        return _split_gains(
            np.array(
                [np.bincount(bins[column][rows], stat, _NUM_BINS) for stat in row_stats]
            )
        ).max()

    column = max(bins, key=best_gain)
    unique_values, value_indices = np.unique(
        features[rows, column], return_inverse=True
    )
    gains = _split_gains(
        np.array([np.bincount(value_indices, stat) for stat in row_stats])
    )
    best_idx = gains.argmax()
    return (
        (column, float(unique_values[best_idx] + unique_values[best_idx + 1]) / 2)
        if gains[best_idx] > 0
        else None
    )


def _split_gains(histogram: np.ndarray) -> np.ndarray:
    """Compute the gain of splitting after each bin, from per-bin residual sums, Hessian sums and example counts."""
    left = histogram.cumsum(axis=1)
    parent = left[:, -1:]
    right = parent - left
    left_score, right_score, parent_score = (
        node[0] ** 2 / (node[1] + 1) for node in (left, right, parent)
    )
    return np.where(
        np.minimum(left[2], right[2]) >= _MIN_NODE_SIZE,
        left_score + right_score - parent_score,
        0,
    )


def _fit_lasso_logistic(
    design_matrix: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimise the total log loss plus ``penalty`` times the L1 norm of the weights, excluding the first (intercept).

    Each Newton step is solved by coordinate descent, as in Friedman, Hastie and Tibshirani (2010).
    """
    weights = np.zeros(design_matrix.shape[1])
    penalties = np.append(0, np.full(len(weights) - 1, penalty))

    def loss(candidate: np.ndarray) -> float:
        log_odds = design_matrix @ candidate.astype(np.float32)
        return (
            np.logaddexp(0, log_odds) - labels * log_odds
        ).sum() + penalties @ np.abs(candidate)

    for _ in range(20):
        probabilities = _sigmoid(design_matrix @ weights.astype(np.float32))
        neg_gradient = (
            design_matrix.T @ (labels - probabilities).astype(np.float32)
        ).astype(float)
        active = np.flatnonzero((weights != 0) | (np.abs(neg_gradient) > penalties))
        scaled = (
            design_matrix[:, active]
            * np.sqrt(probabilities * (1 - probabilities) + 1e-5)[:, None]
        )
        step = np.zeros(len(weights))
        step[active] = (
            _coordinate_descent(
                scaled.T @ scaled,
                neg_gradient[active],
                weights[active],
                penalties[active],
            )
            - weights[active]
        )
        prev_loss = loss(weights)
        while (new_loss := loss(weights + step)) > prev_loss and np.abs(
            step
        ).max() > 1e-6:
            step /= 2
        weights += step
        if prev_loss - new_loss < 1e-3:
            break
    return weights


def _coordinate_descent(
    hessian: np.ndarray,
    neg_gradient: np.ndarray,
    weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    for _ in range(30):
        for column, hessian_diag in enumerate(hessian.diagonal().tolist()):
            rho = neg_gradient[column] + hessian_diag * weights[column]
            delta = (
                np.sign(rho) * max(abs(rho) - penalties[column], 0) / hessian_diag
                - weights[column]
            )
            if delta:
                weights[column] += delta
                neg_gradient -= delta * hessian[column]
    return weights
