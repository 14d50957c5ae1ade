"""Signals, features and scaling for intraday quotes, where one fund's series may not fit on a single machine."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from signalframe.config import RulesConfig
from signalframe.functions.numeric import finite_or_null
from signalframe.functions.windows import TICKS
from signalframe.operators.features import add_features
from signalframe.operators.indicators import LOOKAHEAD, LOOKBACK
from signalframe.operators.long_series import BLOCK_COLUMN, apply_in_blocks
from signalframe.operators.ordering import POSITION_COLUMN, add_global_row_numbers
from signalframe.operators.relational import aggregate, with_columns
from signalframe.operators.scaling import apply_scaler, fit_scaler
from signalframe.operators.signals import signal_table
from signalframe.operators.skew import deduplicate_rows
from signalframe.operators.splitting import TRAIN_FILTER, split_name_expr

# Use several blocks per task to reduce skew from hash partitioning.
_BLOCKS_PER_TASK = 16


def deduplicate_ticks(ticks: DataFrame) -> DataFrame:
    """Set non-finite prices to null and drop duplicate ticks."""
    return with_columns(ticks, {"price": finite_or_null("price")}).distinct()


def get_valid_ticks(ticks: DataFrame) -> DataFrame:
    """Return deduplicated ticks with a finite price. Supports batch and streaming input."""
    return deduplicate_rows(ticks.filter(f"{finite_or_null('price')} IS NOT NULL"))


def compute_tick_signals(ticks: DataFrame, rules: RulesConfig) -> DataFrame:
    """Compute the signal table at tick granularity."""
    compute_signals = partial(signal_table, rules=rules)
    return apply_in_blocks(
        deduplicate_ticks(ticks),
        TICKS,
        compute_signals,
        before=LOOKBACK,
        after=LOOKAHEAD,
        forward_fill=True,
    )


def compute_tick_features(ticks: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Compute the technical features at tick granularity."""
    compute_features = partial(add_features, horizons=horizons)
    return apply_in_blocks(
        deduplicate_ticks(ticks),
        TICKS,
        compute_features,
        before=max(horizons),
        forward_fill=True,
    )


def split_and_scale(ticks: DataFrame, train_fraction: float) -> DataFrame:
    """Number each fund's valid ticks, split them chronologically and standardize prices using train split statistics.

    Per-fund statistics are replicated to each block of the fund's ticks, so no join sends a whole series to one task.
    """
    numbered, rows_per_task = add_global_row_numbers(
        get_valid_ticks(ticks), TICKS.identity
    )
    block_size = rows_per_task // _BLOCKS_PER_TASK + 1
    join_keys = ["fund_id", BLOCK_COLUMN]
    fund_blocks = aggregate(
        numbered,
        ["fund_id"],
        {"first": f"min({POSITION_COLUMN})", "n_ticks": "count(*)"},
    ).selectExpr(
        "*",
        f"explode(sequence(first div {block_size}, (first + n_ticks - 1) div {block_size})) AS {BLOCK_COLUMN}",
    )
    joined = with_columns(
        numbered, {BLOCK_COLUMN: f"{POSITION_COLUMN} div {block_size}"}
    ).join(fund_blocks, join_keys)
    row_index = f"{POSITION_COLUMN} - first"
    with_split = with_columns(
        joined,
        {
            "row_index": row_index,
            "split": split_name_expr(row_index, "n_ticks", train_fraction),
        },
    )
    scaler = fit_scaler(with_split.filter(TRAIN_FILTER), ["price"]).join(
        fund_blocks.select(*join_keys), "fund_id"
    )
    scaled = apply_scaler(with_split, scaler, ["price"], join_keys, how="left")
    return scaled.selectExpr(
        "tick_id", "fund_id", "row_index", "split", "price AS scaled_price"
    )
