"""Rolling price statistics for multiple window sizes at once.

Spark re-aggregates a sliding window for every row, so five horizons of 3 to 30 rows cost 75 updates per row. This
module aggregates only short chunks that way (12 updates for the same horizons) and builds longer windows by merging
lagged chunk statistics (Chan, Golub and LeVeque, 1979). Unlike differencing cumulative sums, this loses no precision
to outliers outside the window.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from signalframe.functions.numeric import safe_divide, total
from signalframe.functions.windows import Series
from signalframe.operators.relational import with_columns

CHUNK_ROWS = 7


class _ChunkStats(NamedTuple):
    """SQL expressions for the statistics of a chunk of consecutive prices."""

    size: str
    sum: str
    mean: str
    variance: str
    low: str
    high: str


_EMPTY_CHUNK_STATS = _ChunkStats("0D", "0D", "0D", "0D", "double(NULL)", "double(NULL)")


def add_rolling_statistics(
    prices: DataFrame, series: Series, window_sizes: Sequence[int]
) -> DataFrame:
    """Add ``count_<n>``, ``mean_<n>``, ``min_<n>``, ``max_<n>`` and ``deviation_<n>`` (sample standard deviation).

    Each statistic covers the non-null prices in the current row and the ``n - 1`` preceding rows. If the price is
    constant over a window, the mean is exactly that price and the standard deviation is exactly 0.
    """
    chunk_exprs = {}
    lag_exprs = {}
    merge_exprs = {}
    final_exprs = {}
    for window_size in window_sizes:
        chunks = []
        for offset in range(0, window_size, CHUNK_ROWS):
            chunk_size = min(CHUNK_ROWS, window_size - offset)
            base_chunk = _chunk_columns(chunk_size, 0)
            chunk = _chunk_columns(chunk_size, offset)
            chunk_exprs |= zip(
                base_chunk, _chunk_aggregates(series, chunk_size), strict=True
            )
            if offset:
                for name, column, default in zip(
                    chunk, base_chunk, _EMPTY_CHUNK_STATS, strict=True
                ):
                    lag_exprs[name] = series.lag(column, offset, default)
            chunks.append(chunk)
        merge_exprs |= _merge_chunk_stats(chunks, window_size)
        final_exprs |= _finalize_stats(chunks, window_size)
    for exprs in (chunk_exprs, lag_exprs, merge_exprs, final_exprs):
        prices = with_columns(prices, exprs)
    return prices.drop(*chunk_exprs, *lag_exprs)


def full_window_statistic(statistic: str, window_size: int) -> str:
    """Return SQL for the rolling ``mean``, ``min`` or ``max``, null unless the window has ``window_size`` prices."""
    return f"IF(count_{window_size} = {window_size}, {statistic}_{window_size}, NULL)"


def _chunk_columns(chunk_size: int, offset: int) -> _ChunkStats:
    """Return the column names for the chunk of ``chunk_size`` rows ending ``offset`` rows before the current row."""
    return _ChunkStats(
        *(f"_{statistic}_{chunk_size}_{offset}" for statistic in _ChunkStats._fields)
    )


def _chunk_aggregates(series: Series, chunk_size: int) -> _ChunkStats:
    count, sum_, variance, low, high = (
        series.trailing(f"{function}({series.price})", chunk_size)
        for function in ("count", "sum", "var_pop", "min", "max")
    )
    return _ChunkStats(
        *(
            f"coalesce({expr}, 0D)"
            for expr in (count, sum_, safe_divide(sum_, count), variance)
        ),
        low,
        high,
    )


def _merge_chunk_stats(
    chunks: Sequence[_ChunkStats], window_size: int
) -> dict[str, str]:
    counts, sums, _, _, lows, highs = zip(*chunks, strict=True)
    return {
        f"count_{window_size}": total(counts),
        f"mean_{window_size}": f"coalesce({safe_divide(total(sums), total(counts))}, 0D)",
        f"min_{window_size}": (
            f"least({', '.join(lows)})" if len(chunks) > 1 else lows[0]
        ),
        f"max_{window_size}": (
            f"greatest({', '.join(highs)})" if len(chunks) > 1 else highs[0]
        ),
    }


def _finalize_stats(chunks: Sequence[_ChunkStats], window_size: int) -> dict[str, str]:
    count = f"count_{window_size}"
    mean = f"mean_{window_size}"
    has_variance = f"min_{window_size} < max_{window_size}"
    sum_of_squares = total(
        [
            f"{chunk.size} * ({chunk.variance} + power({chunk.mean} - {mean}, 2))"
            for chunk in chunks
        ]
    )
    return {
        mean: f"IF({has_variance}, {mean}, min_{window_size})",
        f"deviation_{window_size}": f"IF({has_variance}, sqrt({sum_of_squares} / ({count} - 1)), IF({count} > 1, 0D, NULL))",
    }
