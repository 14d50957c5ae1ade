"""Reporting jobs on the signal table: fund screens and backtests."""

from pyspark.sql import DataFrame, SparkSession

from signalframe.config import DEFAULTS, Settings
from signalframe.operators import backtests, screens
from signalframe.operators.incremental import keep_recent
from signalframe.operators.indicators import LOOKBACK
from signalframe.operators.signals import signal_table
from signalframe.plans import inputs
from signalframe.sources.tables import read_table

_MAX_DAYS_IN_MONTH = 31


def latest_signals(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each fund's latest signal and the time since its last buy signal.

    The first row of every month is a buy, so only each fund's last month and its lookback window need to be computed.
    """
    recent_prices = keep_recent(
        inputs.load_price_histories(spark, data_dir), _MAX_DAYS_IN_MONTH + LOOKBACK
    )
    return screens.latest_signals(
        signal_table(recent_prices, rules=settings.rules),
        read_table(spark, data_dir, "funds"),
    )


def daily_top_signals(
    spark: SparkSession,
    data_dir: str,
    *,
    places: int = 10,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each day's strongest buy signals across all funds."""
    return screens.daily_top_signals(
        inputs.load_signals(spark, data_dir, settings), places
    )


def bank_signal_summary(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize the signals by managing bank and month."""
    return screens.summarize_by_bank(
        inputs.load_signals(spark, data_dir, settings),
        read_table(spark, data_dir, "funds"),
    )


def approx_signal_breadth(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the number of distinct funds that trigger each rule per month."""
    breadth = screens.compute_signal_breadth(
        inputs.load_signals(spark, data_dir, settings)
    )
    return breadth.withColumnRenamed("n_funds", "approx_funds")


def rule_performance(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each rule's forward returns, with all buy days and all days as baselines."""
    return backtests.rule_performance(inputs.load_signals(spark, data_dir, settings))


def strength_performance(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare 30-row forward returns across signal strengths for each year."""
    return backtests.strength_performance(
        inputs.load_signals(spark, data_dir, settings)
    )


def signal_versus_monthly_buying(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each fund's return from buying on every signal with plain monthly cost averaging."""
    return backtests.compare_buying_strategies(
        inputs.load_signals(spark, data_dir, settings)
    )


def crossover_parameter_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    short_frames: tuple[int, ...] = (3, 7, 14, 21),
    long_frames: tuple[int, ...] = (30, 90),
) -> DataFrame:
    """Backtest the crossover rule with different pairs of moving average windows and compare their forward returns."""
    return backtests.run_crossover_sweep(
        inputs.load_price_histories(spark, data_dir), short_frames, long_frames
    )
