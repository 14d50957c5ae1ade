"""DartMinHash signatures of sparse weighted sets (Christiani, "DartMinHash: Fast Sketching for Weighted Sets", 2020).

Each element has a weight-rank plane in which hashing generates pseudorandom points ("darts"), one per unit area on
average. A dart hits a set if it lies below the set's weight for that element. Each dart is assigned to one signature
coordinate, which keeps the lowest-ranked hit. The probability that two sets agree in a coordinate equals their weighted
Jaccard similarity, and a signature of k coordinates needs about k log k darts instead of k hashes per element.
"""

import math
from collections.abc import Iterator

import numpy as np

from signalframe.llm.text import GOLDEN_RATIO_64, expand_counts, mix64

# CDF of the Poisson distribution with mean 1, scaled to the 32-bit hash range.
_POISSON_CDF_THRESHOLDS = (
    np.cumsum([1 / math.factorial(n) for n in range(12)]) / math.e * 2**32
).astype(np.uint32)


def compute_signatures(
    elements: np.ndarray,
    weights: np.ndarray,
    set_ids: np.ndarray,
    n_sets: int,
    size: int,
) -> np.ndarray:
    """Compute a signature of ``size`` 64-bit values per set. ``elements`` are hashes, unique within each set."""
    total_weights = np.bincount(set_ids, weights, n_sets)
    min_ranks = np.full((n_sets, size), np.inf)
    expected_darts = size * (math.log(size) + 2)
    pending = total_weights > 0
    while pending.any():
        active = np.flatnonzero(pending[set_ids])
        active_sets = set_ids[active]
        for element_idx, coordinates, ranks in _iter_dart_hits(
            elements[active],
            weights[active],
            expected_darts / total_weights[active_sets],
            size,
        ):
            np.minimum.at(
                min_ranks.reshape(-1),
                active_sets[element_idx] * size + coordinates,
                ranks,
            )
        pending &= np.isinf(min_ranks).any(axis=1)
        expected_darts *= 2
    return mix64(min_ranks.view(np.uint64))


def _iter_dart_hits(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray, size: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the element indices, signature coordinates and ranks of all dart hits ranked below ``rank_limits``.

    Regions double in size along both axes and are split into unit-area cells, so few darts are rejected regardless of
    the scale of the weights.
    """
    for weight_level in range(math.ceil(weights.max()).bit_length()):
        min_weight = 2.0**weight_level - 1
        active = np.flatnonzero(weights > min_weight)
        for rank_level in range(math.ceil(rank_limits[active].max()).bit_length()):
            min_rank = 2.0**rank_level - 1
            active = active[rank_limits[active] > min_rank]
            cell_width = 2.0 ** (weight_level - rank_level)
            widths = np.minimum(
                (weights[active] - min_weight) / cell_width, 2**rank_level
            )
            heights = np.minimum(
                (rank_limits[active] - min_rank) * cell_width, 2**weight_level
            )
            region_hashes = mix64(
                elements[active] + np.uint64(weight_level << 32 | rank_level)
            )
            region_idx, dart_hashes, dart_heights = _generate_darts(
                region_hashes, widths, heights
            )
            coordinates = ((dart_hashes & 0xFFFF) * size >> 16).view(np.int64)
            yield active[region_idx], coordinates, min_rank + dart_heights / cell_width


def _generate_darts(
    region_hashes: np.ndarray, widths: np.ndarray, heights: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the region index, hash and height of each dart in a region's first ``widths`` by ``heights`` cells."""
    n_columns = np.ceil(widths).astype(np.int64)
    region_idx, cell_offset = expand_counts(
        n_columns * np.ceil(heights).astype(np.int64)
    )
    row, column = np.divmod(cell_offset, n_columns[region_idx])
    cell_hashes = mix64(
        region_hashes[region_idx]
        + (row << 32 | column).view(np.uint64) * GOLDEN_RATIO_64
    )
    uniform_draws = (cell_hashes >> 32).astype(np.uint32)
    cell_idx, dart_idx = expand_counts(
        sum(
            (uniform_draws > threshold).view(np.uint8)
            for threshold in _POISSON_CDF_THRESHOLDS
        )
    )
    dart_hashes = mix64(cell_hashes[cell_idx] + dart_idx.view(np.uint64))
    region_idx = region_idx[cell_idx]
    x = column[cell_idx] + (dart_hashes >> 16 & 0xFFFF).view(np.int64) / 2**16
    y = row[cell_idx] + (dart_hashes >> 32).view(np.int64) / 2**32
    in_bounds = np.flatnonzero((x < widths[region_idx]) & (y < heights[region_idx]))
    return region_idx[in_bounds], dart_hashes[in_bounds], y[in_bounds]
