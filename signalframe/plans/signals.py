"""Jobs for computing buy signals and their underlying indicators."""

from pyspark.sql import DataFrame, SparkSession

from signalframe.config import DEFAULTS, Settings
from signalframe.functions.windows import Series
from signalframe.operators import intraday
from signalframe.operators.history import DAY_KEY, get_undated_fetches
from signalframe.operators.indicators import add_indicators, rsi_zone
from signalframe.operators.relational import spread
from signalframe.operators.signals import RULE_NAMES, add_signals, signal_table
from signalframe.plans import inputs
from signalframe.plans.prices import date_range_scan
from signalframe.sources.tables import read_table
from signalframe.sources.workspace import Workspace


def buy_signals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the buy signal and its reason for each fund and day.

    Overwrites ``signals`` with the result and ``rejected_prices`` with the fetched rows that have no date.
    """
    workspace = Workspace(spark, output_dir)
    workspace.save(
        get_undated_fetches(read_table(spark, data_dir, "nav_prices")),
        "rejected_prices",
    )
    return workspace.save(inputs.load_signals(spark, data_dir, settings), "signals")


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's previous price, price difference, and relative change over 1, 7 and 30 rows."""
    change_columns = (
        "previous_price",
        "price_diff",
        "price_change",
        "price_change_7d",
        "price_change_30d",
    )
    return add_indicators(inputs.load_price_histories(spark, data_dir)).select(
        *DAY_KEY, "navpu_value", *change_columns
    )


def rolling_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full-window moving averages and the support and resistance levels used by the rules."""
    level_columns = ("ma_7", "ma_30", "ma_90", "low_30", "high_30")
    return add_indicators(inputs.load_price_histories(spark, data_dir)).select(
        *DAY_KEY, "navpu_value", *level_columns
    )


def relative_strength(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the relative strength index (RSI) with its average gain and loss, and flag oversold and overbought days."""
    return add_indicators(inputs.load_price_histories(spark, data_dir)).selectExpr(
        *DAY_KEY,
        "avg_gain",
        "avg_loss",
        "rsi",
        f"{rsi_zone(settings.rules)} AS rsi_zone",
    )


def rule_flags(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a flag column for each of the six rules, along with the resulting buy strength and buy signal."""
    signals = add_signals(
        inputs.load_price_histories(spark, data_dir), rules=settings.rules
    )
    return signals.select(*DAY_KEY, *RULE_NAMES, "buy_strength", "buy")


def requested_range_signals(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute signals for each request, treating its date range as the fund's entire history."""
    range_prices = spread(
        date_range_scan(spark, data_dir, settings=settings), "request_id"
    )
    return signal_table(range_prices, Series(keys=("request_id",)), settings.rules)


def tick_signals(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the signal table on intraday quotes. Supports arbitrarily long per-fund series."""
    return intraday.compute_tick_signals(
        read_table(spark, data_dir, "price_ticks"), settings.rules
    )
