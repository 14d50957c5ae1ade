"""Deduplicate repeated fetches into one current price per fund and day."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from signalframe.config import IngestionConfig
from signalframe.functions.numeric import finite_or_null, pct_change
from signalframe.functions.text import day, month_start
from signalframe.functions.windows import DAILY, Series
from signalframe.operators.long_series import apply_in_blocks
from signalframe.operators.relational import (
    aggregate,
    latest_per_key,
    spread,
    repartition_latest_per_key,
    with_columns,
)

DAY_KEY = ["fund_id", "price_date"]
PRICE_COLUMNS = ("fund_id", "price_date", "original_label", "navpu_value")

# Deduplication order: for each fund and day, the row that sorts highest on these columns is current.
FETCH_PRECEDENCE = ("fetched_at", "is_update", "row_id")
POINT_PRECEDENCE = ("fetched_at", "payload_id", "point_index")

_DAILY_FETCH_SERIES = Series(
    keys=("fund_id", "price_date"), order=("fetched_at", "row_id")
)


def clean_fetches(fetches: DataFrame, is_update: bool = False) -> DataFrame:
    """Drop fetches without a date, set non-finite prices to null and add the ``is_update`` flag."""
    dated_fetches = fetches.filter("price_date IS NOT NULL")
    return with_columns(
        dated_fetches,
        {"navpu_value": finite_or_null("navpu_value"), "is_update": str(is_update)},
    )


def get_undated_fetches(fetches: DataFrame) -> DataFrame:
    """Return fetches with a null ``price_date``, which are excluded from the price history."""
    return fetches.filter("price_date IS NULL")


def get_latest_fetches(
    fetches: DataFrame, updates: DataFrame | None = None
) -> DataFrame:
    """Return the latest fetch per fund and day, even if its price is null. Prefer ``updates`` on timestamp ties."""
    cleaned = clean_fetches(fetches)
    if updates is not None:
        cleaned = cleaned.unionByName(clean_fetches(updates, is_update=True))
    return latest_per_key(cleaned, DAY_KEY, FETCH_PRECEDENCE)


def get_latest_fetches_by_fund(fetches: DataFrame) -> DataFrame:
    """Like ``get_latest_fetches``, but partitioned by fund in a single shuffle, for jobs that keep all input rows."""
    return repartition_latest_per_key(clean_fetches(fetches), DAY_KEY, FETCH_PRECEDENCE)


def get_current_prices(
    fetches: DataFrame, updates: DataFrame | None = None
) -> DataFrame:
    """Return the deduplicated price history used to compute signals and features."""
    return get_latest_fetches(fetches, updates).select(*PRICE_COLUMNS)


def filter_points_in_range(points: DataFrame, config: IngestionConfig) -> DataFrame:
    """Filter payload points to the ingestion date range."""
    end_date = day(config.end) if config.end else "CAST(fetched_at AS DATE)"
    return points.filter(f"price_date BETWEEN {day(config.start)} AND {end_date}")


def prices_from_points(points: DataFrame, config: IngestionConfig) -> DataFrame:
    """Build the price history from dated payload points, applying the date range filter before any computation."""
    return latest_per_key(
        filter_points_in_range(points, config), DAY_KEY, POINT_PRECEDENCE
    ).select(*PRICE_COLUMNS)


def compute_input_version(df: DataFrame, table_name: str) -> DataFrame:
    """Return a one-row fingerprint of the fetched data, with its row count and an order-independent checksum."""
    row_hash = (
        f"xxhash64({', '.join(f'{column}, {column} IS NULL' for column in df.columns)})"
    )
    version_exprs = {
        "input_table": f"'{table_name}'",
        "n_rows": "count(*)",
        "last_fetched_at": "max(fetched_at)",
        "checksum": f"string(sum(CAST({row_hash} AS DECIMAL(28))))",
    }
    return aggregate(df, [], version_exprs)


def build_numbered_history(fetches: DataFrame) -> DataFrame:
    """Return current prices with their fetch count and zero-based row index per fund and per fund-month."""
    daily_prices = aggregate(
        clean_fetches(fetches),
        DAY_KEY,
        {
            "last": "max((fetched_at, row_id, original_label, navpu_value))",
            "n_fetches": "count(DISTINCT row_id)",
        },
    )
    numbered = daily_prices.selectExpr(
        *DAY_KEY,
        "last.original_label",
        "last.navpu_value",
        "last.fetched_at",
        "n_fetches",
        f"{DAILY.row_index()} AS row_index",
        f"{is_first_in_month(DAILY)} AS opens_month",
    )
    month_start_index = DAILY.running("max(IF(opens_month, row_index, NULL))")
    return with_columns(
        numbered, {"month_position": f"int(row_index - {month_start_index})"}
    ).drop("opens_month")


def is_first_in_month(series: Series) -> str:
    """Return a SQL predicate that is true for the first row of each calendar month in a series."""
    month = month_start(series.time)
    return f"(NOT {month} <=> {series.lag(month)})"


def classify_changes(upserts: DataFrame, existing: DataFrame) -> DataFrame:
    """Classify each upserted day as ``inserted``, ``updated`` or ``unchanged`` by comparing price and label."""
    values = "(original_label, navpu_value)"
    old_values = existing.join(upserts, DAY_KEY, "left_semi").selectExpr(
        *DAY_KEY, f"{values} AS old"
    )
    change_kind = f"CASE WHEN old IS NULL THEN 'inserted' WHEN old <=> {values} THEN 'unchanged' ELSE 'updated' END"
    return upserts.join(old_values, DAY_KEY, "left").selectExpr(
        *DAY_KEY, f"{change_kind} AS change_kind"
    )


def get_price_versions(fetches: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Return each day's price versions as of the start of each cutoff date, plus the latest version.

    ``cutoff_dates`` lists the cutoffs at which a version was current, and ``is_final`` marks the latest version. Only
    the last fetch between two cutoffs can qualify, so the others are dropped before the first shuffle.
    """
    dates = sorted(set(cutoffs))
    period_expr = " + ".join(
        f"int(CAST(fetched_at AS DATE) >= {day(cutoff)})" for cutoff in dates
    )
    with_period = with_columns(clean_fetches(fetches), {"period": period_expr})
    versions = spread(
        latest_per_key(with_period, [*DAY_KEY, "period"], FETCH_PRECEDENCE)
    )
    with_next = with_columns(
        versions, {"next_period": Series(tuple(DAY_KEY), ("period",)).lead("period")}
    )
    cutoffs_expr = f"slice(array({', '.join(map(day, dates))}), period + 1, coalesce(next_period, {len(dates)}) - period)"
    return with_next.selectExpr(
        *DAY_KEY,
        "navpu_value",
        f"{cutoffs_expr} AS cutoff_dates",
        "next_period IS NULL AS is_final",
    )


def find_price_revisions(fetches: DataFrame) -> DataFrame:
    """Return fetches whose price differs from the previous fetch for the same fund and day.

    The number of fetches per day is unbounded, so they are processed in blocks.
    """

    def add_previous_fetch(df: DataFrame, series: Series) -> DataFrame:
        return with_columns(
            df,
            {
                "earlier_id": series.lag("row_id"),
                "old_price": series.lag("navpu_value"),
            },
        )

    deduplicated = (
        clean_fetches(fetches)
        .select(*_DAILY_FETCH_SERIES.identity, "navpu_value")
        .distinct()
    )
    with_previous = apply_in_blocks(
        deduplicated, _DAILY_FETCH_SERIES, add_previous_fetch, before=1
    )
    return with_previous.filter(
        "earlier_id IS NOT NULL AND NOT old_price <=> navpu_value"
    ).selectExpr(
        "row_id",
        *DAY_KEY,
        "fetched_at",
        "old_price",
        "navpu_value AS new_price",
        f"{pct_change('navpu_value', 'old_price')} AS relative_change",
    )
