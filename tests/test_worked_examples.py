"""Test jobs on small inputs against expected results calculated by hand, independently of the SQL statements."""

from datetime import date, datetime, time, timedelta
from itertools import count

import pytest

from signalframe.plans.catalog import JOBS
from tests.support.rows import write_tables

NAN = float("nan")
JANUARY = date(2021, 1, 1)
FEBRUARY = date(2021, 2, 1)

_ids = count()


def day(day_number):
    """Return the date for a day number, where day 1 is 2021-01-01."""
    return JANUARY + timedelta(day_number - 1)


def morning(day_number):
    return datetime.combine(day(day_number), time(6))


def make_fetch_row(fund, day_number, price, fetched_at=None, row_id=None):
    price_date = None if day_number is None else day(day_number)
    return (
        next(_ids) if row_id is None else row_id,
        fund,
        price_date,
        None,
        price,
        fetched_at or morning((day_number or 0) + 1),
    )


def make_price_history(fund, prices):
    return [
        make_fetch_row(fund, day_number, price)
        for day_number, price in enumerate(prices, 1)
    ]


def make_prediction_row(day_number, score, outcome, fund=1, model=1):
    return (day_number, model, fund, morning(day_number), score, outcome)


# Fund 1 is priced at 1 for 30 days, then at 2 for 32 days. Signal reasons: DCA on days 1, 32 and 60; Golden Cross on
# day 31; and Near Support on days 30 and 60 to 62, where the price is flat, so RSI is null and support alone does not
# trigger a buy. The 30-row forward return is 1 on days 1 to 30 and 0 on days 31 and 32. The 7-row forward return is 1
# on days 24 to 30 and 0 on all other days through day 55.
STEP_HISTORY = make_price_history(1, [1.0] * 30 + [2.0] * 32)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given tables and collects sorted rows, rounding doubles to nine decimals."""

    def round_if_float(value):
        return round(value, 9) if isinstance(value, float) else value

    def run_job(job_name, **tables):
        result_df = JOBS[job_name](spark, write_tables(tmp_path, tables))
        return [
            tuple(map(round_if_float, row))
            for row in result_df.orderBy(result_df.columns).collect()
        ]

    return run_job


def test_latest_signals(run):
    funds = [(1, 5, " Step "), (3, 5, "Unpriced")]
    assert run(
        "latest_signals",
        nav_prices=[*STEP_HISTORY, make_fetch_row(2, 9, None)],
        funds=funds,
    ) == [
        (1, 5, " Step ", day(62), 2.0, None, 0, 1, "Near Support", day(60), 2),
        (2, None, None, day(9), None, None, 1, 1, "DCA Signal", day(9), 0),
    ]


def test_daily_top_signals_rank_by_strength_then_rsi_then_fund(run):
    new_fund_prices = [make_fetch_row(fund, 32, 1.0) for fund in range(10, 20)]
    falling_prices = [
        make_fetch_row(30, day_number, 100.0 - day_number)
        for day_number in range(18, 33)
    ]
    rows = run(
        "daily_top_signals",
        nav_prices=[
            *STEP_HISTORY,
            *new_fund_prices,
            *falling_prices,
            *make_price_history(40, [1.0] * 32),
        ],
    )
    assert [row[1:5] for row in rows if row[0] == FEBRUARY] == [
        (1, 40, 2, None),
        (2, 30, 1, 0.0),
        (3, 1, 1, 100.0),
        *((rank, 6 + rank, 1, None) for rank in range(4, 11)),
    ]


def test_bank_signal_summary_groups_funds_with_null_bank(run):
    prices = [
        *make_price_history(1, [1.0] * 30),
        make_fetch_row(2, 5, 1.0),
        *make_price_history(3, [1.0] * 3),
        make_fetch_row(3, 40, 1.0),
    ]
    assert run(
        "bank_signal_summary",
        nav_prices=prices,
        funds=[(1, 5, "Flat"), (2, None, "Bankless")],
    ) == [
        (None, JANUARY, 2, 4, 2, 0.5, 0.5),
        (None, FEBRUARY, 1, 1, 1, 1.0, 1.0),
        (5, JANUARY, 1, 30, 1, 0.033333333, 0.066666667),
    ]


def test_signal_breadth(run):
    assert run(
        "approx_signal_breadth", nav_prices=[*STEP_HISTORY, make_fetch_row(2, 9, 1.0)]
    ) == [
        (JANUARY, "DCA Signal", 2, 2),
        (JANUARY, "Golden Cross", 1, 1),
        (JANUARY, "Near Support", 1, 1),
        (FEBRUARY, "DCA Signal", 1, 1),
        (day(60), "DCA Signal", 1, 1),
        (day(60), "Near Support", 3, 1),
    ]


def test_rule_performance(run):
    rows = run("rule_performance", nav_prices=STEP_HISTORY)
    assert [row[2:] for row in rows if row[2] == 0] == [(0, 0, None, None)] * 6
    assert [row for row in rows if row[2] > 0] == [
        ("All Days", 7, 62, 55, 0.127272727, 0.127272727),
        ("All Days", 30, 62, 32, 0.9375, 0.9375),
        ("Any Buy", 7, 4, 3, 0.0, 0.0),
        ("Any Buy", 30, 4, 3, 0.333333333, 0.333333333),
        ("DCA Signal", 7, 3, 2, 0.0, 0.0),
        ("DCA Signal", 30, 3, 2, 0.5, 0.5),
        ("Golden Cross", 7, 1, 1, 0.0, 0.0),
        ("Golden Cross", 30, 1, 1, 0.0, 0.0),
        ("Near Support", 7, 4, 1, 1.0, 1.0),
        ("Near Support", 30, 4, 1, 1.0, 1.0),
    ]


def test_strength_performance_median_averages_two_middle_values(run):
    assert run(
        "strength_performance",
        nav_prices=[*STEP_HISTORY, *make_price_history(2, [1.0] * 30 + [10.0])],
    ) == [
        (2021, 0, 0, 28, 1, 1.0, 1.0),
        (2021, 0, 1, 1, 1, 1.0, 1.0),
        (2021, 1, 1, 4, 2, 2.5, 0.5),
    ]


def test_signal_versus_monthly_buying(run):
    prices = [
        *STEP_HISTORY,
        *make_price_history(2, [0.0, 4.0, -1.0]),
        make_fetch_row(3, 1, None),
    ]
    assert run("signal_versus_monthly_buying", nav_prices=prices) == [
        (1, "monthly", 3, 2.0, 4.0, 0.333333333),
        (1, "signal", 4, 2.5, 5.0, 0.25),
        (2, "monthly", 0, 0.0, 0.0, None),
        (2, "signal", 0, 0.0, 0.0, None),
    ]


def test_crossover_requires_both_moving_averages_on_previous_row(run):
    early_jump_prices = make_price_history(2, [1.0] * 29 + [2.0] * 5)
    rows = run(
        "crossover_parameter_sweep",
        nav_prices=[
            *STEP_HISTORY,
            *early_jump_prices,
            *make_price_history(3, [1.0] * 90 + [2.0]),
        ],
    )
    assert rows == [
        row
        for short_window in (3, 7, 14, 21)
        for row in [(short_window, 30, 2, 2, 1, 0.0), (short_window, 90, 1, 1, 0, None)]
    ]


def test_price_revisions(run):
    prices = [2.0, 2.0, 3.0, 2.0, NAN, None, 0.0, 1.0]
    fetches = [
        make_fetch_row(1, 1, price, morning(9), row_id)
        for row_id, price in enumerate(prices)
    ]
    assert [
        (row[0], *row[4:])
        for row in run("price_revisions", nav_prices=[*fetches, fetches[2]])
    ] == [
        (2, 2.0, 3.0, 0.5),
        (3, 3.0, 2.0, -0.333333333),
        (4, 2.0, None, None),
        (6, None, 0.0, None),
        (7, 0.0, 1.0, None),
    ]


def test_series_profile(run):
    fetches = [
        *[make_fetch_row(1, 3, 1.0)] * 2,
        make_fetch_row(1, 3, NAN, morning(9)),
        make_fetch_row(1, 7, 1.0),
        make_fetch_row(1, None, 1.0),
    ]
    assert run(
        "series_profile", nav_prices=[*fetches, make_fetch_row(2, None, 1.0)]
    ) == [
        (1, 5, 1, 2, 1, day(3), day(7)),
        (2, 1, 1, 0, 0, None, None),
    ]


def test_data_freshness_counts_trading_days_but_measures_gaps_in_calendar_days(run):
    days_by_fund = {1: [1, 10], 2: [4, 5, 20], 3: [4], 4: [None]}
    fetches = [
        make_fetch_row(fund, day_number, None)
        for fund, day_numbers in days_by_fund.items()
        for day_number in day_numbers
    ]
    assert run(
        "data_freshness",
        nav_prices=fetches,
        funds=[(1, 1, "Priced"), (5, 1, "Unpriced")],
    ) == [
        (1, True, day(10), 1, 2, 9),
        (2, False, day(20), 0, 1, 15),
        (3, False, day(4), 3, 0, None),
        (4, False, None, None, None, None),
        (5, True, None, None, None, None),
    ]


def test_data_quality_report_treats_bounds_as_inclusive(run):
    rows = run(
        "data_quality_report",
        nav_prices=[
            make_fetch_row(1, -731, 0.4),
            *make_price_history(1, [0.5, 0.55, 3.0, 3.1, None]),
        ],
    )
    assert {row[1]: row[2:] for row in rows} == {
        "price_date": (6, 0, 1, 0),
        "navpu_value": (6, 1, 1, 1),
        "price_change": (6, 1, 0, 2),
        **dict.fromkeys(["buy", "buy_strength"], (6, 0, 0, 0)),
        **dict.fromkeys(
            ["ma_7", "ma_30", "rsi", "future_return_7d", "future_return_30d"],
            (6, 6, 0, 0),
        ),
    }


def test_date_range_scan(run):
    ranges = [
        (1, day(2), day(3)),
        (1, day(3), day(2)),
        (1, None, None),
        (None, None, None),
        (9, None, None),
    ]
    requests = [
        (request_id, *range_params, morning(2))
        for request_id, range_params in enumerate(ranges)
    ]
    prices = [
        make_fetch_row(1, -731, 0.4),
        make_fetch_row(1, -730, 0.5),
        *make_price_history(1, [1.0, 2.0, NAN, 4.0]),
    ]
    assert [
        (row[0], row[2], row[4])
        for row in run("date_range_scan", nav_prices=prices, range_requests=requests)
    ] == [
        (0, day(2), 2.0),
        (0, day(3), None),
        (2, date(2019, 1, 1), 0.5),
        (2, day(1), 1.0),
        (2, day(2), 2.0),
    ]


def test_month_without_valid_predictions_resets_low_accuracy_streak(run):
    incorrect_rows = [
        make_prediction_row(1, 0.5, 0),
        make_prediction_row(32, 0.1, 1),
        make_prediction_row(32, 0.1, 1),
        make_prediction_row(91, 0.9, 0),
        make_prediction_row(121, 0.9, 0),
    ]
    correct_rows = [
        make_prediction_row(day_number, 0.5, 1) for day_number in range(122, 126)
    ]
    assert run(
        "performance_monitor",
        prediction_log=[
            *incorrect_rows,
            *correct_rows,
            make_prediction_row(60, NAN, 1),
            make_prediction_row(61, 0.9, -1),
        ],
    ) == [
        (1, JANUARY, 1, 0.0, True, 1),
        (1, FEBRUARY, 1, 0.0, True, 2),
        (1, day(91), 1, 0.0, True, 1),
        (1, day(121), 5, 0.8, False, 0),
    ]


def test_alerts_start_at_fiftieth_prediction_and_repeat_only_after_recovery(run):
    incorrect_days = {*range(1, 12), *range(62, 75)}
    predictions = [
        make_prediction_row(day_number, 0.9, int(day_number not in incorrect_days))
        for day_number in range(1, 75)
    ]
    partial_window_rows = [
        make_prediction_row(day_number, 0.9, 0, fund=2)
        for day_number in range(101, 150)
    ]
    assert run(
        "rolling_accuracy_alerts", prediction_log=predictions + partial_window_rows * 2
    ) == [
        (50, 1, morning(50), 0.78),
        (72, 1, morning(72), 0.78),
    ]


def test_served_predictions_are_labeled_with_signal_as_of_serving_date(run):
    predictions = [
        make_prediction_row(2, 0.9, None),
        make_prediction_row(3, 0.5, None),
        make_prediction_row(4, -1.0, 1),
        *[make_prediction_row(200, 0.9, 1)] * 2,
    ]
    assert run(
        "label_served_predictions",
        nav_prices=[make_fetch_row(1, 3, 1.0), make_fetch_row(1, 5, 1.0)],
        prediction_log=predictions,
    ) == [
        (2, 1, 1, None, None, 1, None),
        (3, 1, 1, day(3), 1, 1, True),
        (4, 1, 1, day(3), 1, None, None),
        (200, 1, 1, day(5), 0, 1, False),
    ]


def test_roc_curve_has_one_point_for_tied_scores(run):
    predictions = [
        make_prediction_row(1, 0.9, 1),
        make_prediction_row(2, 0.5, 1),
        make_prediction_row(3, 0.5, 0),
        make_prediction_row(4, 0.1, 0),
        make_prediction_row(5, 0.3, 1, model=2),
    ]
    assert run(
        "roc_curve",
        prediction_log=[
            *predictions,
            predictions[0],
            make_prediction_row(6, 0.7, None),
        ],
    ) == [
        (1, 0.1, 2, 2, 1.0, 1.0, 0.5),
        (1, 0.5, 2, 1, 1.0, 0.5, 0.666666667),
        (1, 0.9, 1, 0, 0.5, 0.0, 1.0),
        (2, 0.3, 1, 0, 1.0, None, 1.0),
    ]


def make_trial_rows(run_id, family, params, scores, logged=1):
    return [
        (next(_ids), run_id, 1, family, params, fold, score, morning(logged))
        for fold, score in enumerate(scores)
    ]


# In run 1, the top-scoring candidate has a failed retry and the next two candidates tie. In run 2, a retry succeeds
# and the boosted trees candidate is missing a fold.
TRIALS = [
    *make_trial_rows(1, "logistic", "C=1", [0.9] * 5),
    *make_trial_rows(1, "logistic", "C=1", [NAN], logged=2),
    *make_trial_rows(1, "logistic", "C=10", [0.6, 0.7, 0.8, 0.9, 1.0]),
    *make_trial_rows(1, "boosted_trees", "max_depth=3", [0.8] * 5),
    *make_trial_rows(2, "logistic", "C=1", [None, 0.7, 0.7, 0.7, 0.7]),
    *make_trial_rows(2, "logistic", "C=1", [0.7], logged=2),
    *make_trial_rows(2, "logistic", "C=10", [0.6] * 5),
    *make_trial_rows(2, "boosted_trees", "max_depth=3", [1.0] * 4),
]


def test_select_best_model(run):
    assert run("select_best_model", tuning_trials=TRIALS) == [
        (1, 1, "boosted_trees", "max_depth=3", 0.8, 2),
        (1, 2, "logistic", "C=1", 0.7, 2),
    ]


def test_candidate_leaderboard(run):
    assert run("candidate_leaderboard", tuning_trials=TRIALS) == [
        ("boosted_trees", "max_depth=3", 1, 1, 0.8, 0.0),
        ("logistic", "C=1", 1, 1, 0.7, 0.0),
        ("logistic", "C=10", 2, 0, 0.7, 0.05),
    ]
