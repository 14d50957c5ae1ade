"""Restatements of published signals caused by corrections and late-arriving prices."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from signalframe.config import RulesConfig
from signalframe.functions.windows import DAILY
from signalframe.operators.history import (
    DAY_KEY,
    get_current_prices,
    get_price_versions,
)
from signalframe.operators.incremental import first_days, keep_recent, recompute_since
from signalframe.operators.indicators import LOOKBACK
from signalframe.operators.relational import split_by_key_range, with_columns
from signalframe.operators.signals import signal_table


def get_point_in_time_signals(
    fetches: DataFrame, cutoffs: Sequence[date], rules: RulesConfig
) -> DataFrame:
    """Return each fund's latest signal as of the start of each cutoff date, alongside that signal's current version."""
    versions = get_price_versions(fetches, cutoffs)
    as_of_prices = versions.selectExpr(
        *DAY_KEY, "navpu_value", "explode(cutoff_dates) AS cutoff_date"
    )
    per_cutoff = DAILY.split_by("cutoff_date")
    recent = keep_recent(as_of_prices, LOOKBACK + 1, series=per_cutoff)
    as_of_signals = with_columns(
        signal_table(recent, per_cutoff, rules),
        {"next_date": per_cutoff.lead("price_date")},
    )
    final_signals = signal_table(versions.filter("is_final"), rules=rules).selectExpr(
        *DAY_KEY, "buy AS final_buy", "buy_reason AS final_reason"
    )
    joined = as_of_signals.filter("next_date IS NULL").join(final_signals, DAY_KEY)
    signal_columns = ("navpu_value", "rsi", "buy", "buy_reason")
    return joined.select(
        "cutoff_date", *DAY_KEY, *signal_columns, "final_buy", "final_reason"
    )


def find_restated_signals(
    fetches: DataFrame, updates: DataFrame, rules: RulesConfig
) -> DataFrame:
    """Find published days whose buy flag or reasons change after ``updates``. Neither depends on later prices."""
    start_dates = first_days(updates)
    # Joining on fund would shuffle all of a hot fund's fetches into one task before they are deduplicated by day.
    affected, _ = split_by_key_range(fetches, start_dates, ["fund_id"])

    def compute_signals(prices: DataFrame, version: str) -> DataFrame:
        return recompute_since(
            prices, start_dates, partial(signal_table, rules=rules), before=LOOKBACK
        ).selectExpr(
            *DAY_KEY,
            f"buy AS {version}_buy",
            f"buy_reason AS {version}_reason",
            f"navpu_value AS {version}_price",
        )

    joined = compute_signals(get_current_prices(affected), "old").join(
        compute_signals(get_current_prices(affected, updates), "new"), DAY_KEY
    )
    return joined.filter("old_buy <> new_buy OR old_reason <> new_reason").selectExpr(
        *DAY_KEY,
        "old_buy",
        "new_buy",
        "old_reason",
        "new_reason",
        "NOT old_price <=> new_price AS own_price_changed",
    )
