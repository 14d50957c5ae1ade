"""Build a sequence packing plan from a histogram of chunk lengths.

Implements non-negative least squares histogram packing (Krell et al., "Efficient Sequence Packing without
Cross-contamination", 2021). The cost depends on the window size, not on the number of chunks.
"""

from collections import Counter, defaultdict

import numpy as np

Pattern = tuple[int, ...]


def plan_sequences(histogram: np.ndarray) -> Counter[Pattern]:
    """Return the number of sequences to build for each length pattern, using every chunk exactly once.

    ``histogram[n]`` is the number of chunks of length ``n``, for ``n`` from 0 to the window size.
    """
    remaining = histogram.astype(np.int64)
    remaining[0] = 0
    combinations = find_exact_combinations(remaining)
    repeats = np.rint(
        solve_repeat_counts(combinations, remaining.astype(float))
    ).astype(np.int64)
    plan = Counter()
    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        pattern = combinations[index][combinations[index] > 0]
        lengths, copies = np.unique_counts(pattern)
        # Cap the count, since rounding may require more chunks than are available.
        count = min(repeats[index], *(remaining[lengths] // copies))
        remaining[lengths] -= count * copies
        plan[tuple(pattern.tolist())] += int(count)
    return plan + pack_best_fit_decreasing(remaining)


def find_exact_combinations(histogram: np.ndarray) -> np.ndarray:
    """Return all combinations of up to three observed lengths that sum to the window, each descending and zero-padded."""
    window = len(histogram) - 1
    lengths = np.union1d(np.flatnonzero(histogram), [0])
    first, second = (grid.ravel() for grid in np.meshgrid(lengths, lengths))
    third = window - first - second
    return np.column_stack([first, second, third])[
        (first >= second) & (second >= third) & np.isin(third, lengths)
    ]


def solve_repeat_counts(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Solve for the non-negative repeat counts that best fit the histogram, using the Lawson-Hanson method.

    Stops when no combination would account for another 0.1 chunks, a gain that rounding would discard anyway.
    """
    active_set = _ActiveSet(combinations, len(histogram))
    length_columns = combinations.T.copy()
    repeats, residual, error = np.empty(0), histogram, np.inf
    while len(combinations) and residual @ residual < error:
        error = residual @ residual
        gains = sum(residual.take(lengths) for lengths in length_columns)
        if gains.max() < 0.1 + 1e-7 * histogram.max():
            break
        active_set.add(int(gains.argmax()))
        repeats = np.append(repeats, 0.0)
        while True:
            step = active_set.least_squares(histogram - active_set.pieces(repeats))
            blocking = np.flatnonzero(repeats + step < 0)
            if not len(blocking):
                break
            step_sizes = repeats[blocking] / -step[blocking]
            repeats = active_set.remove(
                blocking[step_sizes.argmin()],
                np.maximum(repeats + step_sizes.min() * step, 0),
            )
        repeats = repeats + step
        residual = histogram - active_set.pieces(repeats)
    return np.bincount(active_set.members, repeats, len(combinations))


class _ActiveSet:
    """The active combinations and the inverse of their Gram matrix, maintained with rank-one updates."""

    def __init__(self, combinations: np.ndarray, n_lengths: int):
        self._combinations = combinations
        self._inverse = np.zeros((n_lengths, n_lengths))
        self.members = np.empty(0, np.int64)

    def pieces(self, repeats: np.ndarray) -> np.ndarray:
        """Return the chunk length histogram of the active combinations, weighted by ``repeats``."""
        return self._histogram(self._combinations[self.members], repeats)

    def least_squares(self, target: np.ndarray) -> np.ndarray:
        size = len(self.members)
        return np.einsum(
            "ij,j",
            self._inverse[:size, :size],
            target[self._combinations[self.members]].sum(axis=1),
        )

    def add(self, member: int) -> None:
        column = self._histogram(self._combinations[[member]], np.ones(1))
        coefficients = self.least_squares(column)
        residual = column - self.pieces(coefficients)
        update = np.append(coefficients, -1.0)
        self._inverse[: len(update), : len(update)] += np.outer(
            update, update / (residual @ residual)
        )
        self.members = np.append(self.members, member)

    def remove(self, index: int, repeats: np.ndarray) -> np.ndarray:
        """Remove the member at ``index`` by swapping in the last one, and return ``repeats`` in the new order."""
        last = len(self.members) - 1
        inverse = self._inverse[: last + 1, : last + 1]
        inverse -= np.outer(inverse[index], inverse[index] / inverse[index, index])
        inverse[index] = inverse[last]
        inverse[:, index] = inverse[:, last]
        inverse[last] = inverse[:, last] = 0
        self.members[index], repeats[index] = self.members[last], repeats[last]
        self.members = self.members[:last]
        return repeats[:last]

    def _histogram(self, combinations: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        counts = np.bincount(
            combinations.ravel(),
            repeats.repeat(combinations.shape[1]),
            len(self._inverse),
        )
        counts[0] = 0
        return counts


def pack_best_fit_decreasing(histogram: np.ndarray) -> Counter[Pattern]:
    """Pack each chunk, longest first, into the fullest sequence that fits it. Identical sequences are updated in bulk."""
    window = len(histogram) - 1
    bins_by_capacity = defaultdict(list, {window: [((), int(histogram.sum()))]})
    for length in range(window, 0, -1):
        remaining = int(histogram[length])
        while remaining:
            capacity = next(
                capacity
                for capacity in range(length, window + 1)
                if bins_by_capacity[capacity]
            )
            pattern, n_available = bins_by_capacity[capacity].pop()
            copies = min(capacity // length, remaining)
            n_used = min(n_available, remaining // copies)
            bins_by_capacity[capacity - copies * length].append(
                (pattern + (length,) * copies, n_used)
            )
            if n_used < n_available:
                bins_by_capacity[capacity].append((pattern, n_available - n_used))
            remaining -= n_used * copies
    plan = Counter()
    for capacity in range(window):
        for pattern, count in bins_by_capacity[capacity]:
            plan[pattern] += count
    return plan
