"""Jobs for price history compaction, date range queries and data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from signalframe.config import DEFAULTS, Settings
from signalframe.operators import history, quality
from signalframe.operators.lookups import join_requested_ranges
from signalframe.plans import inputs
from signalframe.sources.tables import read_table
from signalframe.sources.workspace import Workspace


def price_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate fetches into a current, row-numbered history per fund, writing undated rows to ``rejected_prices``."""
    workspace = Workspace(spark, output_dir)
    fetches = read_table(spark, data_dir, "nav_prices")
    workspace.save(history.get_undated_fetches(fetches), "rejected_prices")
    return workspace.save(history.build_numbered_history(fetches), "price_history")


def date_range_scan(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each request in ``range_requests`` to the current prices for its fund and date range."""
    requests = read_table(spark, data_dir, "range_requests")
    return join_requested_ranges(
        requests, inputs.load_prices(spark, data_dir), settings.ingestion.start
    )


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every fetch that revised a previously fetched price."""
    return history.find_price_revisions(read_table(spark, data_dir, "nav_prices"))


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each fund's fetched rows: row count, date range, and missing dates and prices."""
    return quality.series_profile(read_table(spark, data_dir, "nav_prices"))


def data_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find funds with stale or missing prices, or with date gaps that make row-based windows span more time."""
    return quality.build_freshness_report(
        read_table(spark, data_dir, "nav_prices"), read_table(spark, data_dir, "funds")
    )


def data_quality_report(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count missing values and values outside the typical range for each fund and signal table column."""
    return quality.build_range_report(inputs.load_signals(spark, data_dir, settings))
