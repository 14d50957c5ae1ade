"""The six buy rules and the signal table built from them."""

from pyspark.sql import DataFrame

from signalframe.config import DEFAULTS, RulesConfig
from signalframe.functions.numeric import (
    is_above,
    is_at_most,
    is_below,
    as_flag,
    relative_gap,
)
from signalframe.functions.windows import DAILY, Series
from signalframe.operators.history import is_first_in_month
from signalframe.operators.indicators import add_indicators
from signalframe.operators.relational import with_columns

# Maps each rule's flag column to its name in `buy_reason`, in the order in which reasons are listed.
RULE_NAMES = {
    "golden_cross": "Golden Cross",
    "rsi_oversold_recovery": "RSI Recovery",
    "dip_recovery": "Dip Recovery",
    "near_support": "Near Support",
    "uptrend": "Strong Uptrend",
    "dca": "DCA Signal",
}
REASON_SEPARATOR = "; "

FUTURE_RETURNS = ("future_return_7d", "future_return_30d")
SIGNAL_COLUMNS = (
    "buy",
    "buy_strength",
    "price_change",
    "ma_7",
    "ma_30",
    "rsi",
    "buy_reason",
    *FUTURE_RETURNS,
)
SIGNAL_SCHEMA = (
    "fund_id BIGINT, price_date DATE, original_label STRING, navpu_value DOUBLE, buy INT, buy_strength INT, "
    "price_change DOUBLE, ma_7 DOUBLE, ma_30 DOUBLE, rsi DOUBLE, buy_reason STRING, future_return_7d DOUBLE, "
    "future_return_30d DOUBLE"
)

# Numeric signal table columns that are available as of the row's date (no look-ahead).
MAIN_INDICATORS = ("navpu_value", "price_change", "ma_7", "ma_30", "rsi")


def signal_table(
    prices: DataFrame, series: Series = DAILY, rules: RulesConfig = DEFAULTS.rules
) -> DataFrame:
    """Return the ``prices`` columns followed by the buy signal, its main indicators and the forward returns."""
    return add_signals(prices, series, rules).select(*prices.columns, *SIGNAL_COLUMNS)


def add_signals(
    prices: DataFrame, series: Series = DAILY, rules: RulesConfig = DEFAULTS.rules
) -> DataFrame:
    """Add the indicators, a 0/1 flag per rule, ``buy``, ``buy_strength`` and ``buy_reason``.

    ``near_support`` triggers a buy only when RSI is below ``rules.support_rsi``, but always counts toward strength and
    reasons. A row can therefore have strength 1 without being a buy.
    """
    conditions = _build_rule_conditions(series, rules)
    flagged = with_columns(
        add_indicators(prices, series),
        {rule: as_flag(conditions[rule]) for rule in RULE_NAMES},
    )
    strength = " + ".join(RULE_NAMES)
    buy_threshold = f"IF({is_below('rsi', rules.support_rsi)}, 0, near_support)"
    reasons = ", ".join(
        f"IF({rule} = 1, '{name}', NULL)" for rule, name in RULE_NAMES.items()
    )
    return with_columns(
        flagged,
        {
            "buy": as_flag(f"{strength} > {buy_threshold}"),
            "buy_strength": strength,
            "buy_reason": f"concat_ws('{REASON_SEPARATOR}', {reasons})",
        },
    )


def crosses_above(fast: str, slow: str, series: Series) -> str:
    """Return a SQL predicate that is true when ``fast`` is above ``slow`` and was at or below it one row earlier."""
    diff = f"{fast} - {slow}"
    return f"({is_above(diff, 0)} AND {is_at_most(series.lag(diff), 0)})"


def _build_rule_conditions(series: Series, rules: RulesConfig) -> dict[str, str]:
    price = series.price
    above_all_mas = " AND ".join(
        is_above(price, ma_column) for ma_column in ("ma_7", "ma_30", "ma_90")
    )
    was_oversold = is_at_most(series.lag("rsi"), rules.rsi_oversold)
    return {
        "golden_cross": crosses_above("ma_7", "ma_30", series),
        "rsi_oversold_recovery": f"{was_oversold} AND {is_above('rsi', rules.rsi_recovered)}",
        "dip_recovery": f"{is_below('price_change_7d', rules.dip_fall)} AND {is_above('price_change', rules.dip_rebound)}",
        "near_support": is_below(relative_gap(price, "low_30"), rules.support_margin),
        "uptrend": f"{above_all_mas} AND {is_above('price_change_7d', rules.uptrend_gain)}",
        "dca": is_first_in_month(series),
    }
