"""Technical indicators used by the buy rules."""

from pyspark.sql import DataFrame

from signalframe.config import RulesConfig
from signalframe.functions.numeric import is_above, is_below, pct_change, safe_divide
from signalframe.functions.windows import DAILY, Series
from signalframe.operators.frames import add_rolling_statistics, full_window_statistic
from signalframe.operators.relational import with_columns

RSI_ROWS = 14
RETURN_HORIZONS = (7, 30)

# Number of preceding and following rows the indicators depend on, apart from forward filling.
LOOKBACK = 89
LOOKAHEAD = max(RETURN_HORIZONS)


def add_indicators(
    prices: DataFrame, series: Series = DAILY, rsi_period: int = RSI_ROWS
) -> DataFrame:
    """Add all indicators using three window passes and a single sort. Spark prunes any not selected downstream.

    - ``previous_price`` and ``price_diff``, without forward filling.
    - ``price_change``, ``price_change_7d`` and ``price_change_30d``, on forward-filled prices.
    - ``ma_7``, ``ma_30``, ``ma_90``, ``low_30`` and ``high_30``, null unless the window is full and has no null prices.
    - ``avg_gain``, ``avg_loss`` and ``rsi``, from simple moving averages that treat null differences as 0.
    - ``future_return_7d`` and ``future_return_30d``.
    """
    price = series.price
    with_shifted_prices = with_columns(
        prices,
        {
            "filled_price": series.forward_fill(price),
            "previous_price": series.lag(price),
            **{
                f"_price_in_{horizon}": series.lead(price, horizon)
                for horizon in RETURN_HORIZONS
            },
        },
    )
    with_rolling_stats = add_rolling_statistics(
        with_shifted_prices, series, [7, 30]
    ).selectExpr(
        *prices.columns,
        "filled_price",
        "previous_price",
        f"{price} - previous_price AS price_diff",
        f"{full_window_statistic('mean', 7)} AS ma_7",
        f"{full_window_statistic('mean', 30)} AS ma_30",
        f"{full_window_statistic('min', 30)} AS low_30",
        f"{full_window_statistic('max', 30)} AS high_30",
        *(
            f"{pct_change(f'_price_in_{horizon}', price)} AS future_return_{horizon}d"
            for horizon in RETURN_HORIZONS
        ),
    )

    def price_change_expr(horizon: int) -> str:
        return pct_change("filled_price", series.lag("filled_price", horizon))

    def rsi_average_expr(diff_expr: str) -> str:
        rolling_sum = series.trailing(f"sum(greatest({diff_expr}, 0))", rsi_period)
        return f"CASE WHEN {series.row_index()} >= {rsi_period - 1} THEN {rolling_sum} / {rsi_period} END"

    # The mean of three 30-row means, in a form that is exact when they are equal.
    ma_90 = f"ma_30 + (({series.lag('ma_30', 30)} - ma_30) + ({series.lag('ma_30', 60)} - ma_30)) / 3"
    indicators = with_columns(
        with_rolling_stats,
        {
            "price_change": price_change_expr(1),
            "price_change_7d": price_change_expr(7),
            "price_change_30d": price_change_expr(30),
            "ma_90": ma_90,
            "avg_gain": rsi_average_expr("price_diff"),
            "avg_loss": rsi_average_expr("-price_diff"),
        },
    )
    return with_columns(
        indicators, {"rsi": f"100 * {safe_divide('avg_gain', 'avg_gain + avg_loss')}"}
    ).drop("filled_price")


def rsi_zone(rules: RulesConfig) -> str:
    """Return SQL that classifies ``rsi`` as ``oversold``, ``overbought`` or ``neutral``, preserving nulls."""
    return f"""CASE WHEN {is_below("rsi", rules.rsi_oversold)} THEN 'oversold'
                    WHEN {is_above("rsi", rules.rsi_overbought)} THEN 'overbought'
                    WHEN rsi IS NOT NULL THEN 'neutral' END"""
