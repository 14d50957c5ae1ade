"""Data quality profiles for prices. These only report issues and never reject rows."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalframe.functions.numeric import is_above, is_below, finite_or_null, is_true
from signalframe.functions.text import day
from signalframe.functions.windows import DAILY
from signalframe.operators.history import DAY_KEY
from signalframe.operators.relational import aggregate, with_columns

Bound = float | date

# Typical value ranges for the signal table's columns. Both bounds are inclusive.
TYPICAL_RANGES: dict[str, tuple[Bound, Bound]] = {
    "price_date": (date(2019, 1, 1), date.max),
    "navpu_value": (0.5, 3),
    "buy": (0, 1),
    "buy_strength": (0, 6),
    "price_change": (-0.1, 0.1),
    "ma_7": (0.5, 3),
    "ma_30": (0.5, 3),
    "rsi": (0, 100),
    "future_return_7d": (-0.2, 0.2),
    "future_return_30d": (-0.4, 0.4),
}


def series_profile(fetches: DataFrame) -> DataFrame:
    """Return each fund's date range and its counts of raw rows, undated rows, days and missing current prices."""
    daily_df = aggregate(
        fetches,
        DAY_KEY,
        {
            "n_raw": "count(*)",
            "price": f"max_by({finite_or_null('navpu_value')}, (fetched_at, row_id))",
        },
    )
    return aggregate(
        daily_df,
        ["fund_id"],
        {
            "n_raw": "sum(n_raw)",
            "n_undated": "sum(IF(price_date IS NULL, n_raw, 0))",
            "n_days": "count(price_date)",
            "n_missing_prices": "count_if(price_date IS NOT NULL AND price IS NULL)",
            "first_date": "min(price_date)",
            "last_date": "max(price_date)",
        },
    )


def build_range_report(
    signals: DataFrame, ranges: Mapping[str, tuple[Bound, Bound]] = TYPICAL_RANGES
) -> DataFrame:
    """Count the null, below-range and above-range values per fund and column."""

    def build_check_expr(column: str, low: Bound, high: Bound) -> str:
        if isinstance(low, date):
            too_low = f"{column} < {day(low)}"
            too_high = f"{column} > {day(high)}"
        else:
            too_low = is_below(column, low)
            too_high = is_above(column, high)
        return f"""struct('{column}' AS column_name, count(*) AS n_rows, count(*) - count({column}) AS n_missing,
                          count_if({too_low}) AS n_below, count_if({too_high}) AS n_above)"""

    checks = ", ".join(
        build_check_expr(column, *bounds) for column, bounds in ranges.items()
    )
    return aggregate(signals, ["fund_id"], {"checks": f"array({checks})"}).selectExpr(
        "fund_id", "inline_outer(checks)"
    )


def build_freshness_report(fetches: DataFrame, funds: DataFrame) -> DataFrame:
    """Report trading days behind, trading days missed and the longest calendar-day gap per listed or priced fund.

    A trading day is any date present for any fund. There is at most one per calendar day, so they are broadcast.
    """
    fund_dates = fetches.select(*DAY_KEY)
    calendar = aggregate(
        fund_dates, [], {"days": "array_sort(collect_set(price_date))"}
    ).selectExpr(
        "size(days) AS n_trading_days",
        "posexplode_outer(days) AS (day_number, trading_day)",
    )
    start_lookup = calendar.selectExpr(
        "trading_day AS first_date", "day_number AS first_number"
    )
    end_lookup = calendar.selectExpr(
        "trading_day AS last_date", "day_number AS last_number", "n_trading_days"
    )
    spans = aggregate(
        with_columns(
            fund_dates.distinct(),
            {"gap": f"datediff(price_date, {DAILY.lag('price_date')})"},
        ),
        ["fund_id"],
        {
            "first_date": "min(price_date)",
            "last_date": "max(price_date)",
            "n_days": "count(price_date)",
            "gap": "max(gap)",
        },
    )
    indexed = spans.join(F.broadcast(start_lookup), "first_date", "left").join(
        F.broadcast(end_lookup), "last_date", "left"
    )
    return indexed.join(
        funds.selectExpr("fund_id", "true AS listed"), "fund_id", "full"
    ).selectExpr(
        "fund_id",
        f"{is_true('listed')} AS listed",
        "last_date",
        "n_trading_days - 1 - last_number AS days_behind",
        "int(last_number - first_number + 1 - n_days) AS n_missed_days",
        "gap AS longest_gap_days",
    )
