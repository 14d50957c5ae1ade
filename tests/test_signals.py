"""Tests for indicators and buy rules against hand-calculated values. Row numbers are 1-based."""

from dataclasses import replace
from datetime import date

import pytest

from signalframe import DEFAULTS, Series
from signalframe.operators.signals import add_signals, signal_table
from signalframe.sources.tables import create_small_table
from tests.support.compare import assert_tables_equal, column
from tests.support.rows import make_price_table, random_walk

CASES = {
    "flat": [1.1] * 100,
    "flat and dear": [123456789.123] * 100,
    "rising": [1 + index / 100 for index in range(100)],
    "falling": [2 - index / 100 for index in range(100)],
    "crossover": [1.0] * 30 + [1.1, 1.1],
    "rsi jump": [2 - index / 100 for index in range(15)] + [1.96],
    "dip": [1.0] * 6 + [0.90, 0.93],
    "dip of exactly five percent": [1.0] * 6 + [0.90, 0.95],
    "missing": [1.0, None, 1.1],
    "gap": [1.0] * 10 + [None] + [1.0] * 10,
    "zero": [1.0, 0.0, 1.0],
}


@pytest.fixture(scope="module")
def cases(spark):
    rows = (
        add_signals(make_price_table(spark, *CASES.values()))
        .orderBy("price_date")
        .collect()
    )
    return {
        name: [row for row in rows if row.fund_id == fund_id]
        for fund_id, name in enumerate(CASES)
    }


def get_flagged_row_numbers(rows, column_name):
    return [
        row_number for row_number, row in enumerate(rows, start=1) if row[column_name]
    ]


@pytest.mark.parametrize("case", ["flat", "flat and dear"])
def test_flat_series_triggers_only_monthly_dca_buys(cases, case):
    rows = cases[case]
    assert {row.rsi for row in rows} == {None}
    assert {
        row[ma_column] for row in rows for ma_column in ("ma_7", "ma_30", "ma_90")
    } == {None, CASES[case][0]}
    assert get_flagged_row_numbers(rows, "golden_cross") == []
    assert (
        get_flagged_row_numbers(rows, "buy")
        == get_flagged_row_numbers(rows, "dca")
        == [1, 18, 47, 78]
    )


def test_near_support_without_low_rsi_sets_reason_but_not_buy(cases):
    assert get_flagged_row_numbers(cases["flat"], "near_support") == list(
        range(30, 101)
    )
    row = cases["flat"][29]
    assert (row.buy, row.buy_strength, row.buy_reason) == (0, 1, "Near Support")


def test_buy_reasons_are_ordered_and_never_null(cases):
    assert cases["flat"][46].buy_reason == "Near Support; DCA Signal"
    assert cases["flat"][1].buy_reason == ""


def test_rising_series(cases):
    assert [row.rsi for row in cases["rising"]] == [None] * 13 + [100.0] * 87
    assert get_flagged_row_numbers(cases["rising"], "uptrend") == list(range(90, 101))
    assert get_flagged_row_numbers(cases["rising"], "golden_cross") == []


def test_falling_series(cases):
    assert [row.rsi for row in cases["falling"]] == [None] * 13 + [0.0] * 87
    assert get_flagged_row_numbers(cases["falling"], "buy") == [1, 18, *range(30, 101)]


def test_golden_cross_fires_once(cases):
    assert get_flagged_row_numbers(cases["crossover"], "golden_cross") == [31]


def test_rsi_recovery(cases):
    assert cases["rsi jump"][-1].rsi == pytest.approx(43.478261)
    assert get_flagged_row_numbers(cases["rsi jump"], "rsi_oversold_recovery") == [16]


def test_dip_must_exceed_threshold_by_more_than_rounding_error(cases):
    assert get_flagged_row_numbers(cases["dip"], "dip_recovery") == [8]
    assert (
        get_flagged_row_numbers(cases["dip of exactly five percent"], "dip_recovery")
        == []
    )


def test_price_change_forward_fills_nulls_but_price_diff_does_not(cases):
    assert [row.price_change for row in cases["missing"]] == pytest.approx(
        [None, 0, 0.1]
    )
    assert [row.price_diff for row in cases["missing"]] == [None] * 3


def test_moving_average_is_null_when_window_contains_null_price(cases):
    assert get_flagged_row_numbers(cases["gap"], "ma_7") == [
        7,
        8,
        9,
        10,
        18,
        19,
        20,
        21,
    ]


def test_price_change_is_null_after_zero_price(cases):
    assert [row.price_change for row in cases["zero"]] == [None, -1, None]


def test_future_returns_use_row_offsets(cases):
    rows = cases["rising"]
    assert (rows[0].future_return_7d, rows[0].future_return_30d) == pytest.approx(
        (0.07, 0.30)
    )
    assert get_flagged_row_numbers(rows, "future_return_30d") == list(range(1, 71))


def test_dca_signal_supports_custom_column_names(spark):
    days = [date(2024, 1, 15), date(2024, 1, 16), date(2024, 2, 5), date(2025, 2, 3)]
    df = create_small_table(
        spark,
        [("ABC", day, None) for day in days],
        "symbol STRING, traded DATE, close DOUBLE",
    )
    signals_df = add_signals(
        df, Series(keys=("symbol",), order=("traded",), price="close")
    )
    assert column(signals_df, "dca", order="traded") == [1, 0, 1, 1]


def test_thresholds_are_configurable(spark):
    signals_df = add_signals(
        make_price_table(spark, CASES["dip"]),
        rules=replace(DEFAULTS.rules, dip_fall=-0.08),
    )
    assert sum(column(signals_df, "dip_recovery")) == 0


def test_signals_are_independent_of_future_prices_other_funds_and_row_order(spark):
    history = random_walk(200, seed=1)
    prefix_df = signal_table(make_price_table(spark, history[:150]))
    full_df = signal_table(
        make_price_table(spark, history, random_walk(180, seed=2)).orderBy(
            "navpu_value"
        )
    )
    cols = [name for name in prefix_df.columns if not name.startswith("future")]
    assert_tables_equal(
        full_df.join(prefix_df, ["fund_id", "price_date"], "left_semi").select(cols),
        prefix_df.select(cols),
    )
