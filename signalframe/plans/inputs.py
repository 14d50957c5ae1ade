"""Shared job inputs: lazy transformations from the fetched prices to the split feature table."""

from pyspark.sql import DataFrame, SparkSession

from signalframe.config import Settings
from signalframe.functions.text import day
from signalframe.operators.features import add_features
from signalframe.operators.history import (
    DAY_KEY,
    get_latest_fetches_by_fund,
    get_current_prices,
)
from signalframe.operators.incremental import days_after, first_days, model_inputs_since
from signalframe.operators.monitoring import get_valid_predictions
from signalframe.operators.packed import pack_histories
from signalframe.operators.relational import aggregate, spread
from signalframe.operators.signals import signal_table
from signalframe.operators.splitting import (
    build_test_features,
    add_split_column,
    split_chronologically,
)
from signalframe.sources.tables import read_table
from signalframe.sources.workspace import Workspace
from signalframe.stores import PriceStore


def load_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current price for each fund and day from ``nav_prices``."""
    return get_current_prices(read_table(spark, data_dir, "nav_prices"))


def load_price_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current prices, partitioned by fund for window functions."""
    return spread(load_prices(spark, data_dir))


def load_training_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all current prices without their labels, partitioned by fund."""
    fetches = read_table(spark, data_dir, "nav_prices").drop("original_label")
    return get_latest_fetches_by_fund(fetches).select(*DAY_KEY, "navpu_value")


def load_merged_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current prices with ``price_updates`` merged in."""
    return get_current_prices(
        read_table(spark, data_dir, "nav_prices"),
        read_table(spark, data_dir, "price_updates"),
    )


def load_new_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load unscaled model inputs for the dates ``price_updates`` adds after each fund's last existing date, if any."""
    start_dates = days_after(read_table(spark, data_dir, "nav_prices")).union(
        first_days(read_table(spark, data_dir, "price_updates"))
    )
    return model_inputs_since(
        load_merged_prices(spark, data_dir),
        aggregate(start_dates, ["fund_id"], {"since": "max(since)"}),
    )


def open_price_store(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> PriceStore:
    """Open the price store in ``output_dir``, seeded from ``nav_prices``."""
    return PriceStore(
        Workspace(spark, output_dir), read_table(spark, data_dir, "nav_prices")
    )


def load_signals(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    return signal_table(load_price_histories(spark, data_dir), rules=settings.rules)


def load_features(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    return add_features(load_signals(spark, data_dir, settings))


def load_split_features(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return split_chronologically(
        load_features(spark, data_dir, settings), settings.training.train_share
    )


def build_split_features(prices: DataFrame, settings: Settings) -> DataFrame:
    """Build the split feature table from current prices. It is about 50 times larger, so persist ``prices`` instead."""
    features = add_features(signal_table(spread(prices), rules=settings.rules))
    return split_chronologically(features, settings.training.train_share)


def pack_split_histories(
    prices: DataFrame, settings: Settings, *columns: str
) -> DataFrame:
    """Pack current prices by fund with their split and the given signal ``columns``, flagging complete rows for output."""
    split_signals = add_split_column(
        signal_table(spread(prices), rules=settings.rules),
        settings.training.train_share,
    )
    return pack_histories(
        split_signals.select(*DAY_KEY, "navpu_value", "split", *columns),
        wanted="split IS NOT NULL",
    )


def held_out(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    return build_test_features(
        load_signals(spark, data_dir, settings), settings.training.train_share
    )


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid rows from ``prediction_log``."""
    return get_valid_predictions(read_table(spark, data_dir, "prediction_log"))


def in_monitoring_period(settings: Settings, time_column: str = "price_date") -> str:
    """Return a SQL predicate that checks whether a date or timestamp column falls in the monitoring period."""
    return f"{time_column} >= {day(settings.monitoring.period_start)}"
