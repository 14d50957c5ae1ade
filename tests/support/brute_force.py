"""Brute-force reference implementations of the library's computations in plain Python and NumPy."""

from collections.abc import Sequence
from statistics import fmean, stdev

import numpy as np

Prices = Sequence[float | None]


def compute_features(prices: Prices, horizon: int) -> list[dict[str, float | None]]:
    """Compute the ten rolling-window features for each row."""
    windows = [
        [p for p in prices[max(0, end - horizon) : end] if p is not None]
        for end in range(1, len(prices) + 1)
    ]
    means = [fmean(window) if window else None for window in windows]
    rows = []
    for index, (price, window, mean) in enumerate(
        zip(prices, windows, means, strict=True)
    ):
        low = min(window, default=None)
        high = max(window, default=None)
        rows.append(
            {
                "pct_change": _forward_filled_pct_change(prices, index, horizon),
                "ma": mean,
                "support": low,
                "resistance": high,
                "ma_distance": _pct_change(price, mean),
                "sr_position": (
                    None
                    if price is None or low == high
                    else (price - low) / (high - low)
                ),
                "volatility": stdev(window) if len(window) > 1 else None,
                "price_vs_support": _pct_change(price, low),
                "price_vs_resistance": _pct_change(price, high),
                "ma_trend": _forward_filled_pct_change(means, index, 1),
            }
        )
    return rows


def ks_statistic(sample_a: Sequence[float], sample_b: Sequence[float]) -> float:
    sample_a, sample_b = np.round(sample_a, 8), np.round(sample_b, 8)
    return max(
        abs(np.mean(sample_a <= value) - np.mean(sample_b <= value))
        for value in (*sample_a, *sample_b)
    )


def roc_auc(scores: Sequence[float], labels: Sequence[int]) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    return (
        1 + np.sign(np.subtract.outer(scores[labels == 1], scores[labels == 0])).mean()
    ) / 2


def with_intercept(features: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), features])


def predict_probabilities(features: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -with_intercept(features) @ coefficients))


def fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, c: float = 1.0
) -> np.ndarray:
    """Minimize ``c * sum(log_loss) + 0.5 * ||weights||^2`` using damped Newton steps with step size 0.5."""
    design = with_intercept(features)
    penalty = np.diag([0.0] + [1 / c] * features.shape[1])
    coefficients = np.zeros(design.shape[1])
    for _ in range(200):
        probs = predict_probabilities(features, coefficients)
        gradient = design.T @ (probs - labels) + penalty @ coefficients
        if np.abs(gradient).max() < 1e-7:
            return coefficients
        coefficients -= (
            np.linalg.solve(
                design.T * (probs * (1 - probs)) @ design + penalty, gradient
            )
            / 2
        )
    raise AssertionError("no convergence")


def max_kkt_violation(
    features: np.ndarray,
    labels: np.ndarray,
    coefficients: np.ndarray,
    c: float,
    l1_ratio: float,
) -> float:
    """Return the largest violation of the elastic-net KKT optimality conditions, divided by the row count."""
    reg_strength = np.r_[0, np.full(features.shape[1], 1 / c)]
    l1 = reg_strength * l1_ratio
    l2 = reg_strength * (1 - l1_ratio)
    gradient = (
        with_intercept(features).T
        @ (predict_probabilities(features, coefficients) - labels)
        + l2 * coefficients
    )
    violations = np.where(
        coefficients == 0,
        np.abs(gradient) - l1,
        np.abs(gradient + l1 * np.sign(coefficients)),
    )
    return violations.max() / len(labels)


def _pct_change(new: float | None, old: float | None) -> float | None:
    return new / old - 1 if new is not None and old else None


def _forward_filled_pct_change(values: Prices, index: int, lag: int) -> float | None:
    def get_last_non_null(end: int) -> float | None:
        return next(
            (value for value in reversed(values[: max(end, 0)]) if value is not None),
            None,
        )

    return _pct_change(get_last_non_null(index + 1), get_last_non_null(index + 1 - lag))
