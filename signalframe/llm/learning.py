"""Shared utilities for the lightweight classifiers: bounded sampling, an optimizer and probability calibration."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HASH_RANGE = 1 << 62


def bounded_sample(df: DataFrame, keys: Sequence[str], sample_size: int) -> DataFrame:
    """Sample at most ``sample_size`` rows by hashing ``keys``, so the result is independent of partitioning.

    Rows are pre-filtered to about twice the sample size, so the final sort doesn't grow with the table.
    """
    return (
        df.filter(_sampling_hash(keys) < _sampling_threshold(sample_size, df.count()))
        .orderBy(_sampling_hash(keys))
        .limit(sample_size)
    )


def stratified_sample(
    df: DataFrame, keys: Sequence[str], label_col: str, rows_per_label: int
) -> DataFrame:
    """Take a ``bounded_sample`` of ``rows_per_label`` rows per value of ``label_col``, which must be low-cardinality."""
    label_counts = df.groupBy(label_col).count().collect()
    thresholds = F.create_map(
        *(
            F.lit(item)
            for label, n_rows in label_counts
            for item in (label, _sampling_threshold(rows_per_label, n_rows))
        )
    )
    row_number = F.row_number().over(
        Window.partitionBy(label_col).orderBy(_sampling_hash(keys))
    )
    ranked_df = df.filter(
        _sampling_hash(keys) < thresholds[F.col(label_col)]
    ).withColumn("_place", row_number)
    return ranked_df.filter(f"_place <= {rows_per_label}").drop("_place")


def _sampling_hash(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(_HASH_RANGE))


def _sampling_threshold(sample_size: int, n_rows: int) -> int:
    return min(_HASH_RANGE, _HASH_RANGE * (2 * sample_size + 100) // max(n_rows, 1))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


class Adam:
    """Adam optimizer that updates ``parameters`` in place."""

    def __init__(self, parameters: Sequence[np.ndarray]):
        self._states = [
            (parameter, np.zeros_like(parameter), np.zeros_like(parameter))
            for parameter in parameters
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], rate: float) -> None:
        self._steps += 1
        rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for (parameter, first_moment, second_moment), gradient in zip(
            self._states, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            parameter -= rate * first_moment / (np.sqrt(second_moment) + 1e-8)


def fit_platt_scaling(margins: np.ndarray, is_positive: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept that map ``margins`` to the log odds of the positive class.

    Platt's smoothed targets keep both coefficients finite when the classes are perfectly separable.
    """
    n_positive = is_positive.sum()
    targets = np.where(
        is_positive,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(is_positive) - n_positive + 2),
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])

    def log_loss(coefs: np.ndarray) -> float:
        return np.sum(np.logaddexp(0, inputs @ coefs) - targets * (inputs @ coefs))

    coefs = np.zeros(2)
    while True:
        probabilities = sigmoid(inputs @ coefs)
        hessian = (
            inputs.T * probabilities * (1 - probabilities)
        ) @ inputs + 1e-9 * np.eye(2)
        newton_step = np.linalg.solve(hessian, inputs.T @ (targets - probabilities))
        best_coefs = min(
            (coefs + newton_step / 2**halvings for halvings in range(8)), key=log_loss
        )
        if log_loss(coefs) - log_loss(best_coefs) < 1e-6:
            return best_coefs
        coefs = best_coefs
