"""Signal backtests: forward returns by rule, signal strength and strategy."""

from collections.abc import Sequence
from itertools import product, starmap

from pyspark.sql import DataFrame

from signalframe.functions.numeric import is_above, pct_change, safe_divide
from signalframe.functions.windows import DAILY
from signalframe.operators.frames import add_rolling_statistics, full_window_statistic
from signalframe.operators.indicators import RETURN_HORIZONS
from signalframe.operators.quantiles import summarize_groups
from signalframe.operators.relational import aggregate, with_columns
from signalframe.operators.signals import REASON_SEPARATOR, RULE_NAMES, crosses_above
from signalframe.sources.tables import create_small_table
from signalframe.sources.workspace import materialize

ANY_BUY, ALL_DAYS = "Any Buy", "All Days"


def rule_performance(signals: DataFrame) -> DataFrame:
    """Compute the mean forward return and hit rate per horizon for each rule, for any buy signal and for all days."""
    horizon_stats_sql = ", ".join(
        f"""struct({horizon} AS horizon, count(*) AS n_signals, count(future_return_{horizon}d) AS n_returns,
                   sum(future_return_{horizon}d) AS total, count_if({is_above(f"future_return_{horizon}d", 0)}) AS hits)"""
        for horizon in RETURN_HORIZONS
    )
    stats_by_reason = aggregate(
        signals, ["buy", "buy_reason"], {"by_horizon": f"array({horizon_stats_sql})"}
    )
    rule_names_expr = f"concat(split(buy_reason, '{REASON_SEPARATOR}'), array(IF(buy = 1, '{ANY_BUY}', NULL), '{ALL_DAYS}'))"
    rule_stats = aggregate(
        stats_by_reason.selectExpr(
            f"explode({rule_names_expr}) AS rule_name", "by_horizon"
        ).selectExpr("rule_name", "inline_outer(by_horizon)"),
        ["rule_name", "horizon"],
        {
            "n_signals": "sum(n_signals)",
            "n_returns": "sum(n_returns)",
            "mean_return": safe_divide("sum(total)", "sum(n_returns)"),
            "hit_rate": safe_divide("sum(hits)", "sum(n_returns)"),
        },
    )
    rule_horizon_pairs = product(
        [*RULE_NAMES.values(), ANY_BUY, ALL_DAYS], RETURN_HORIZONS
    )
    all_pairs = create_small_table(
        signals.sparkSession, rule_horizon_pairs, "rule_name STRING, horizon INT"
    )
    return all_pairs.join(rule_stats, all_pairs.columns, "left").fillna(
        0, ["n_signals", "n_returns"]
    )


def strength_performance(signals: DataFrame) -> DataFrame:
    """Compute the mean and exact median 30-row forward return by year, buy flag and signal strength."""
    keys = ["price_year", "buy", "buy_strength"]
    returns = signals.filter("future_return_30d IS NOT NULL").selectExpr(
        "year(price_date) AS price_year",
        "buy",
        "buy_strength",
        "fund_id",
        "future_return_30d AS value",
    )
    statistics = {"n_funds": "count(DISTINCT fund_id)", "mean_return": "avg(value)"}
    summary = summarize_groups(
        materialize(returns), keys, {"median_return": 0.5}, statistics
    )
    return summary.withColumnRenamed("n_values", "n_rows")


def compare_buying_strategies(signals: DataFrame) -> DataFrame:
    """Compare, per fund, investing 1 on every buy signal with investing 1 on the first day of each month."""
    buy_conditions = {
        "signal": "buy = 1",
        "monthly": f"contains(buy_reason, '{RULE_NAMES['dca']}')",
    }
    strategies_sql = ", ".join(
        f"""struct('{name}' AS strategy, count_if({condition}) AS n_purchases,
                   sum(IF({condition}, 1 / navpu_value, 0)) AS units)"""
        for name, condition in buy_conditions.items()
    )
    holdings = aggregate(
        signals.filter("navpu_value > 0"),
        ["fund_id"],
        {
            "last_price": "max_by(navpu_value, price_date)",
            "strategies": f"array({strategies_sql})",
        },
    )
    return holdings.selectExpr(
        "fund_id", "last_price", "inline_outer(strategies)"
    ).selectExpr(
        "fund_id",
        "strategy",
        "n_purchases",
        "units",
        "units * last_price AS final_value",
        f"{pct_change('final_value', 'n_purchases')} AS total_return",
    )


def run_crossover_sweep(
    prices: DataFrame, short_windows: Sequence[int], long_windows: Sequence[int]
) -> DataFrame:
    """Count bullish moving average crossovers and average their 30-row forward returns for each window pair.

    All combinations of short and long windows share a single sort.
    """
    window_pairs = list(product(short_windows, long_windows))
    window_sizes = [*short_windows, *long_windows]
    moving_averages = with_columns(
        add_rolling_statistics(prices, DAILY, window_sizes),
        {f"mean_{size}": full_window_statistic("mean", size) for size in window_sizes}
        | {"future_return": pct_change(DAILY.lead(DAILY.price, 30), DAILY.price)},
    )

    def build_crossover_expr(short_window: int, long_window: int) -> str:
        crossed = crosses_above(f"mean_{short_window}", f"mean_{long_window}", DAILY)
        return f"IF({crossed}, ({short_window} AS short_rows, {long_window} AS long_rows), NULL)"

    flagged = with_columns(
        moving_averages,
        {"crossed": f"array({', '.join(starmap(build_crossover_expr, window_pairs))})"},
    )
    crossovers = flagged.selectExpr("fund_id", "future_return", "inline_outer(crossed)")
    all_pairs = create_small_table(
        prices.sparkSession, window_pairs, "short_rows INT, long_rows INT"
    )
    crossover_stats = aggregate(
        crossovers.filter("short_rows IS NOT NULL"),
        all_pairs.columns,
        {
            "n_crosses": "count(*)",
            "n_funds": "count(DISTINCT fund_id)",
            "n_returns": "count(future_return)",
            "mean_return": "avg(future_return)",
        },
    )
    return all_pairs.join(crossover_stats, all_pairs.columns, "left").fillna(
        0, ["n_crosses", "n_funds", "n_returns"]
    )
