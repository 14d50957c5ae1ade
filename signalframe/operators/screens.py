"""Fund screening views over the signal table."""

from pyspark.sql import DataFrame

from signalframe.functions.numeric import fast_round
from signalframe.functions.text import month_start
from signalframe.functions.windows import DAILY
from signalframe.operators.relational import aggregate, with_columns
from signalframe.operators.signals import REASON_SEPARATOR

_MONTH_COLUMN = {"month_start": month_start("price_date")}


def latest_signals(signals: DataFrame, funds: DataFrame) -> DataFrame:
    """Return each fund's latest signal with its last buy date and fund metadata."""
    with_last_buy = with_columns(
        with_columns(signals, {"row_index": DAILY.row_index()}),
        {
            "last_buy_date": DAILY.running("max(IF(buy = 1, price_date, NULL))"),
            "rows_since_buy": f"row_index - {DAILY.running('max(IF(buy = 1, row_index, NULL))')}",
            "next_date": DAILY.lead("price_date"),
        },
    )
    latest = with_last_buy.filter("next_date IS NULL").join(funds, "fund_id", "left")
    signal_columns = (
        "price_date",
        "navpu_value",
        "rsi",
        "buy",
        "buy_strength",
        "buy_reason",
    )
    return latest.select(
        "fund_id",
        "bank_id",
        "fund_name",
        *signal_columns,
        "last_buy_date",
        "rows_since_buy",
    )


def daily_top_signals(signals: DataFrame, top_n: int) -> DataFrame:
    """Return each day's strongest buys, breaking ties by lowest RSI. Each task shuffles only its top rows per day."""
    order = f"buy_strength DESC, {fast_round('rsi', 8)} NULLS LAST, fund_id"
    ranked = signals.filter("buy = 1").selectExpr(
        "price_date",
        f"row_number() OVER (PARTITION BY price_date ORDER BY {order}) AS place",
        "fund_id",
        "buy_strength",
        "rsi",
        "buy_reason",
    )
    return ranked.filter(f"place <= {top_n}")


def summarize_by_bank(signals: DataFrame, funds: DataFrame) -> DataFrame:
    """Aggregate signals by bank and month. Funds without a known bank are grouped under a null ``bank_id``."""
    fund_months = aggregate(
        with_columns(signals, _MONTH_COLUMN),
        ["fund_id", "month_start"],
        {"n_rows": "count(*)", "n_buys": "sum(buy)", "strength": "sum(buy_strength)"},
    )
    return aggregate(
        fund_months.join(funds, "fund_id", "left"),
        ["bank_id", "month_start"],
        {
            "n_funds": "count(*)",
            "n_rows": "sum(n_rows)",
            "n_buys": "sum(n_buys)",
            "buy_share": "sum(n_buys) / sum(n_rows)",
            "mean_strength": "sum(strength) / sum(n_rows)",
        },
    )


def compute_signal_breadth(signals: DataFrame) -> DataFrame:
    """Count signals and distinct funds per month and rule.

    The input is partitioned by fund, so each task counts its funds locally and only those counts are shuffled. This is
    exact and shuffles less data than a sketch would.
    """
    triggered_rules = with_columns(signals, _MONTH_COLUMN).selectExpr(
        "fund_id",
        "month_start",
        f"explode(split(nullif(buy_reason, ''), '{REASON_SEPARATOR}')) AS rule_name",
    )
    keys = ["month_start", "rule_name"]
    per_fund = aggregate(triggered_rules, ["fund_id", *keys], {"n_signals": "count(*)"})
    return aggregate(
        per_fund, keys, {"n_signals": "sum(n_signals)", "n_funds": "count(*)"}
    )
