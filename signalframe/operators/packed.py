"""Daily histories packed into one row per fund, from which model inputs are computed on demand.

The inputs are about fifty times larger than the prices. Computing them from a fund's price array is cheap enough to
repeat in every pass, so they never need to be stored, cached or shuffled. A fund has at most one row per day, which
bounds the array size. The formulas match ``add_indicators`` and ``add_features``, with NaN in place of null.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from signalframe.functions.numeric import TOLERANCE, is_true
from signalframe.operators.features import HORIZONS, MODEL_INPUTS
from signalframe.operators.frames import CHUNK_ROWS
from signalframe.operators.indicators import RSI_ROWS
from signalframe.operators.relational import aggregate, with_columns
from signalframe.operators.scaling import MEANS, SCALES, collect_scaler_arrays

OUTPUT_MASK_COLUMN = "_wanted"
_COUNTS_COLUMN = "_counts"

# Approximate days per vectorized batch: large enough to amortize call overhead, small enough to fit in the CPU cache.
_DAYS_PER_BATCH = 8_000

# NaN padding inserted before each fund, so that rolling windows never cross fund boundaries.
_PADDING_ROWS = max(HORIZONS)


class FundInputs(NamedTuple):
    """A batch of packed ``funds``, the ``wanted`` mask over their days, and a row of ``inputs`` per selected day."""

    funds: pa.RecordBatch
    wanted: np.ndarray
    inputs: np.ndarray

    def column(self, name: str) -> pa.Array:
        """Return a packed column's values for the selected days."""
        return self.funds[name].flatten().filter(self.wanted)

    def owners(self) -> np.ndarray:
        """Return the index into ``funds`` for each selected day."""
        return np.repeat(np.arange(len(self.funds)), _history_lengths(self.funds))[
            self.wanted
        ]


def pack_histories(daily_df: DataFrame, wanted: str = "true") -> DataFrame:
    """Return one row per fund, with every other column collected into an array sorted by date.

    ``daily_df`` must contain complete histories. Rows that fail the ``wanted`` predicate serve only as window lookback.
    """
    names = [
        "price_date",
        *daily_df.drop("fund_id", "price_date").columns,
        OUTPUT_MASK_COLUMN,
    ]
    agg_exprs = {"days": f"sort_array(collect_list(struct({', '.join(names)})))"}
    funds = aggregate(
        with_columns(daily_df, {OUTPUT_MASK_COLUMN: is_true(wanted)}),
        ["fund_id"],
        agg_exprs,
    )
    return funds.selectExpr("fund_id", *(f"days.{name} AS {name}" for name in names))


def select_split(histories: DataFrame, split: str) -> DataFrame:
    """Set the output mask to select only the ``train`` or ``test`` days."""
    return with_columns(histories, {OUTPUT_MASK_COLUMN: _split_mask_expr(split)})


def with_scaler(histories: DataFrame, scaler: DataFrame) -> DataFrame:
    """Attach ``scaler`` so that computed inputs are standardized. Funds missing from it are dropped."""
    return histories.join(collect_scaler_arrays(scaler, MODEL_INPUTS), "fund_id")


def with_fitted_scaler(histories: DataFrame) -> DataFrame:
    """Keep the histories that have training days and attach the ``fit_scaler`` statistics for those days.

    A fund's scaler depends only on its own row, so no shuffle or join is needed.
    """

    @F.arrow_udf("array<struct<n_values: bigint, mean: double, scale: double>>")
    def fit(prices: pa.Array, is_train: pa.Array) -> pa.Array:
        chunks = iter_fund_inputs(
            [pa.record_batch({"navpu_value": prices, OUTPUT_MASK_COLUMN: is_train})]
        )
        statistics = pa.concat_arrays(
            [_compute_scaler_statistics(chunk) for chunk in chunks]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(prices) + 1) * len(MODEL_INPUTS), statistics
        )

    train_histories = histories.filter("array_contains(split, 'train')")
    fitted = train_histories.withColumn(
        "_fitted", fit("navpu_value", F.expr(_split_mask_expr("train")))
    )
    array_exprs = {
        _COUNTS_COLUMN: "_fitted.n_values",
        MEANS: "_fitted.mean",
        SCALES: "_fitted.scale",
    }
    return with_columns(fitted, array_exprs).drop("_fitted")


def scaler_table(histories: DataFrame) -> DataFrame:
    """Return the statistics from ``with_fitted_scaler`` in the ``fit_scaler`` output schema."""
    names = ", ".join(f"'{name}'" for name in MODEL_INPUTS)
    zip_expr = f"arrays_zip(array({names}), {_COUNTS_COLUMN}, {MEANS}, {SCALES})"
    return histories.selectExpr(
        "fund_id", f"inline({zip_expr}) AS (feature, n_values, mean, scale)"
    )


def unpack_histories(histories: DataFrame) -> DataFrame:
    """Return one row per selected day, with its packed columns and all model inputs."""
    packed_schema = histories.drop(
        "fund_id", OUTPUT_MASK_COLUMN, _COUNTS_COLUMN, MEANS, SCALES, *MODEL_INPUTS
    ).schema
    fields = [
        histories.schema["fund_id"],
        *(
            StructField(field.name, field.dataType.elementType)
            for field in packed_schema
        ),
        *(StructField(name, DoubleType()) for name in MODEL_INPUTS),
    ]
    return histories.mapInArrow(
        partial(_unpack_batches, packed_schema.names), StructType(fields)
    )


def iter_fund_inputs(batches: Iterable[pa.RecordBatch]) -> Iterator[FundInputs]:
    """Yield the model inputs for a task's packed histories, a few funds at a time."""
    for batch in batches:
        _, starts = np.unique(
            _history_lengths(batch).cumsum() // _DAYS_PER_BATCH, return_index=True
        )
        for start, end in pairwise([*starts, len(batch)]):
            funds = batch[start:end]
            wanted = flatten_values(funds[OUTPUT_MASK_COLUMN])
            if not wanted.any():
                continue
            with np.errstate(all="ignore"):
                columns = _compute_input_matrix(
                    flatten_values(funds["navpu_value"]),
                    _history_lengths(funds),
                    wanted,
                )
                chunk = FundInputs(funds, wanted, columns.T)
                if MEANS in funds.column_names:
                    sizes = np.bincount(chunk.owners(), minlength=len(funds))
                    columns -= (
                        flatten_values(funds[MEANS])
                        .reshape(len(funds), -1)
                        .T.repeat(sizes, axis=1)
                    )
                    columns /= (
                        flatten_values(funds[SCALES])
                        .reshape(len(funds), -1)
                        .T.repeat(sizes, axis=1)
                    )
            yield chunk


def flatten_values(arrays: pa.Array) -> np.ndarray:
    """Flatten an array column into a NumPy array. Null numbers become NaN."""
    return arrays.flatten().to_numpy(zero_copy_only=False)


def balanced_sum(summands: Sequence[np.ndarray]) -> np.ndarray:
    """Sum arrays pairwise in the same order as ``numeric.total``, so that floating-point rounding matches."""
    mid = len(summands) // 2
    return (
        balanced_sum(summands[:mid]) + balanced_sum(summands[mid:])
        if mid
        else summands[0]
    )


def _split_mask_expr(split: str) -> str:
    return f"transform(split, name -> name <=> '{split}')"


def _compute_scaler_statistics(chunk: FundInputs) -> pa.StructArray:
    """Compute the count, mean and scale of every input, ordered by fund. Each fund must have a selected day."""
    sizes = np.bincount(chunk.owners())
    sum_by_fund = partial(np.add.reduceat, indices=sizes.cumsum() - sizes, axis=1)
    columns = chunk.inputs.T
    is_valid = ~np.isnan(columns)
    counts = sum_by_fund(is_valid, dtype=np.int64)
    with np.errstate(all="ignore"):
        approx_means = sum_by_fund(np.where(is_valid, columns, 0)) / counts
        residuals = np.where(is_valid, columns - approx_means.repeat(sizes, axis=1), 0)
        # Correct the first pass's rounding error so that a constant input gets its exact mean and zero variance.
        errors = sum_by_fund(residuals) / counts
        stddevs = np.sqrt(np.maximum(sum_by_fund(residuals**2) / counts - errors**2, 0))
    statistics = [
        approx_means + np.nan_to_num(errors),
        np.where(stddevs < TOLERANCE, 1, stddevs),
    ]
    means, scales = (
        pa.array(values.T.ravel(), mask=counts.T.ravel() == 0) for values in statistics
    )
    return pa.StructArray.from_arrays(
        [counts.T.ravel(), means, scales], ["n_values", "mean", "scale"]
    )


def _history_lengths(funds: pa.RecordBatch) -> np.ndarray:
    return funds[OUTPUT_MASK_COLUMN].value_lengths().to_numpy()


def _unpack_batches(
    names: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_fund_inputs(batches):
        inputs = (pa.array(values, mask=np.isnan(values)) for values in chunk.inputs.T)
        columns = [
            chunk.funds["fund_id"].take(chunk.owners()),
            *map(chunk.column, names),
            *inputs,
        ]
        yield pa.record_batch(columns, ["fund_id", *names, *MODEL_INPUTS])


def _compute_input_matrix(
    prices: np.ndarray, lengths: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    """Compute a (model inputs, selected days) matrix from concatenated price histories of the given ``lengths``."""
    pad_indices = np.repeat(lengths.cumsum() - lengths, _PADDING_ROWS)
    price = np.insert(prices, pad_indices, np.nan)
    indices = np.arange(len(price))
    is_padding = np.insert(np.zeros(len(prices), bool), pad_indices, True)
    row_number = indices - np.maximum.accumulate(indices * is_padding)
    filled_price = price[
        np.maximum.accumulate(indices * (is_padding | ~np.isnan(price)))
    ]
    delta = price - _lag(price)
    gain, loss = (
        sum(_trailing_window(np.fmax(change, 0), RSI_ROWS)) / RSI_ROWS
        for change in (delta, -delta)
    )
    columns = {
        "navpu_value": price,
        "price_change": _safe_divide(filled_price, _lag(filled_price)) - 1,
        "rsi": np.where(
            row_number >= RSI_ROWS, 100 * _safe_divide(gain, gain + loss), np.nan
        ),
    }
    for horizon, (count, mean, low, high, stddev) in zip(
        HORIZONS, _iter_rolling_statistics(price), strict=True
    ):
        filled_mean = np.where(np.isnan(mean), filled_price, mean)
        features = {
            "pct_change": _safe_divide(filled_price, _lag(filled_price, horizon)) - 1,
            "ma": mean,
            "support": low,
            "resistance": high,
            "ma_distance": _safe_divide(price - mean, mean),
            "sr_position": _safe_divide(price - low, high - low),
            "volatility": stddev,
            "price_vs_support": _safe_divide(price - low, low),
            "price_vs_resistance": _safe_divide(price - high, high),
            "ma_trend": _safe_divide(filled_mean, _lag(filled_mean)) - 1,
        }
        columns |= {
            f"{prefix}_{horizon}d": values for prefix, values in features.items()
        }
        columns[f"ma_{horizon}"] = np.where(count == horizon, mean, np.nan)
    output_indices = indices[~is_padding][wanted]
    return np.array([columns[name][output_indices] for name in MODEL_INPUTS])


def _iter_rolling_statistics(price: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the ``add_rolling_statistics`` values per horizon, summing in the same order so that the means match."""
    stats_by_size = {}
    for horizon in HORIZONS:
        chunk_stats = []
        for offset in range(0, horizon, CHUNK_ROWS):
            chunk_size = min(CHUNK_ROWS, horizon - offset)
            if chunk_size not in stats_by_size:
                stats_by_size[chunk_size] = _compute_chunk_stats(price, chunk_size)
            chunk_stats.append(
                [_lag(statistic, offset) for statistic in stats_by_size[chunk_size]]
            )
        counts, sums, means, within_ss, lows, highs = zip(*chunk_stats, strict=True)
        count = balanced_sum(counts)
        low = reduce(np.fmin, lows)
        high = reduce(np.fmax, highs)
        mean, varies = balanced_sum(sums) / count, low < high
        between_ss = [
            n * (chunk_mean - mean) ** 2
            for n, chunk_mean in zip(counts, means, strict=True)
        ]
        stddev = np.sqrt(
            (balanced_sum(within_ss) + balanced_sum(between_ss)) / (count - 1)
        )
        fallback_stddev = np.where(count > 1, 0, np.nan)
        yield count, np.where(varies, mean, low), low, high, np.where(
            varies, stddev, fallback_stddev
        )


def _compute_chunk_stats(price: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Compute the count, sum, mean, sum of squared deviations, minimum and maximum of the trailing ``size`` prices."""
    is_valid = ~np.isnan(price)
    weights, values, prices = (
        _trailing_window(column, size)
        for column in (is_valid * 1.0, np.where(is_valid, price, 0), price)
    )
    count, total = sum(weights), sum(values)
    mean = total / np.maximum(count, 1)
    within_ss = sum(
        (weight * (value - mean)) ** 2
        for weight, value in zip(weights, values, strict=True)
    )
    return (
        count,
        total,
        mean,
        within_ss,
        reduce(np.fmin, prices),
        reduce(np.fmax, prices),
    )


def _lag(values: np.ndarray, offset: int = 1) -> np.ndarray:
    return np.concatenate([np.full(offset, np.nan), values[: len(values) - offset]])


def _trailing_window(values: np.ndarray, size: int) -> list[np.ndarray]:
    """Return shifted arrays holding the trailing ``size`` values at each position, oldest first."""
    padded = np.concatenate([np.full(size - 1, np.nan), values])
    return [padded[start : start + len(values)] for start in range(size)]


def _safe_divide(dividend: np.ndarray, divisor: np.ndarray) -> np.ndarray:
    quotient = dividend / divisor
    quotient[divisor == 0] = np.nan
    return quotient
