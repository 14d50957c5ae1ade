"""Edge-case rows for every input table. All data, including the malformed text, is synthetic."""

import json
from datetime import date, datetime, time, timedelta
from itertools import count
from math import inf, nan

from tests.support.rows import random_walk

(
    FLAT,
    OUTAGE,
    DIRTY,
    ONE_TEST_ROW,
    SHORT,
    ONE_DAY,
    UNDATED,
    UNPRICED,
    NEWCOMER,
    FALLING,
) = range(2**40, 2**40 + 10)

_LAST_DAY = date(2021, 12, 31)
_NOON = datetime(2021, 11, 2, 12)
_HEADER = "date,original_label,navpu_value"


def make_edge_case_rows() -> dict[str, list[tuple]]:
    ids = count(7 * 10**9)
    return {
        "nav_prices": _make_nav_price_rows(ids),
        "price_updates": _make_update_rows(ids),
        "price_payloads": _make_payload_rows(ids),
        "price_files": _make_file_rows(ids),
        "price_ticks": _make_tick_rows(ids),
        "funds": [
            (FLAT, None, None),
            (UNDATED, 2**35, " Ünï "),
            (-5, 1, "never priced"),
        ],
        "range_requests": [
            (next(ids), fund_id, start, end, _NOON)
            for fund_id in (OUTAGE, DIRTY, UNDATED, None)
            for start, end in [
                (None, None),
                (_LAST_DAY, _LAST_DAY),
                (_LAST_DAY, None),
                (date.min, date.max),
            ]
        ],
        "model_registry": _make_model_rows(),
        "prediction_log": _make_prediction_rows(ids),
        "tuning_trials": _make_trial_rows(ids),
    }


def _morning_after(day: date) -> datetime:
    return datetime.combine(day + timedelta(1), time(6))


def _make_fetch_rows(
    ids: count, fund_id: int, prices: list, end_date: date = _LAST_DAY
) -> list[tuple]:
    days = [end_date - timedelta(offset) for offset in reversed(range(len(prices)))]
    return [
        (next(ids), fund_id, day, f"{day:%b %d, %Y}", price, _morning_after(day))
        for day, price in zip(days, prices, strict=True)
    ]


def _make_nav_price_rows(ids: count) -> list[tuple]:
    dirty_prices = random_walk(330, seed=2)
    for index, price in {
        0: None,
        1: nan,
        40: inf,
        41: -inf,
        130: 0.0,
        170: -1.25,
        200: 12.5,
        329: nan,
    }.items():
        dirty_prices[index] = price
    rows = [
        *_make_fetch_rows(ids, FLAT, [1.1] * 130),
        *_make_fetch_rows(ids, OUTAGE, random_walk(140, seed=1) + [None] * 170),
        *_make_fetch_rows(ids, DIRTY, dirty_prices),
        *_make_fetch_rows(ids, ONE_TEST_ROW, random_walk(61, seed=3)),
        *_make_fetch_rows(ids, SHORT, random_walk(67, seed=4)),
        *_make_fetch_rows(ids, ONE_DAY, [2.0], date(2020, 2, 29)),
        *_make_fetch_rows(ids, UNPRICED, [None] * 20),
        *_make_fetch_rows(ids, FALLING, [3 - index / 100 for index in range(150)]),
        (next(ids), UNDATED, None, "soon", 1.0, _NOON),
        (
            next(ids),
            SHORT,
            _LAST_DAY,
            ' "same time",\nlater row ',
            1.5,
            _morning_after(_LAST_DAY),
        ),
        (next(ids), SHORT, _LAST_DAY, "fetched before its day", 9.0, _NOON),
        (next(ids), DIRTY, date(2021, 3, 31), None, None, datetime(2021, 7, 1)),
    ]
    return rows + rows[::50] + rows[5:6] * 300


def _make_update_rows(ids: count) -> list[tuple]:
    updated_at = datetime(2022, 1, 20)
    rows = [
        *_make_fetch_rows(ids, OUTAGE, [None, 1.4, 1.5], date(2022, 1, 3)),
        *_make_fetch_rows(ids, NEWCOMER, random_walk(10, seed=5), date(2022, 1, 10)),
        *_make_fetch_rows(ids, UNDATED, [1.0], date(2022, 1, 3)),
        (-1, FLAT, _LAST_DAY, "same time, smaller row", 1.2, _morning_after(_LAST_DAY)),
        (next(ids), FLAT, date(2021, 12, 30), "replay", 7.0, _NOON),
        (next(ids), DIRTY, date(2021, 9, 1), "withdrawn", None, updated_at),
        (next(ids), DIRTY, _LAST_DAY, f"{_LAST_DAY:%b %d, %Y}", inf, updated_at),
        (next(ids), SHORT, date(2021, 10, 1), "before the first day", 0.9, updated_at),
        (next(ids), NEWCOMER, date(2022, 1, 2), "revised", 3.0, updated_at),
        (next(ids), FALLING, None, "", 1.0, updated_at),
    ]
    return rows + rows[::4]


def _make_payload_rows(ids: count) -> list[tuple]:
    labels = [
        "Jan 5, 2020",
        "jAN  06,   2020",
        " Jan 7, 2020",
        "Jan 8, 2020\n",
        "Jan 9,2020",
        "January 10, 2020",
    ]
    labels += [
        "Feb 30, 2020",
        "Jan 1, 0000",
        "Jan 1, 2090",
        "Dec 31, 2018",
        "2020-01-11",
        "",
        None,
        7,
        True,
        [1, "a"],
    ]
    labels += ['a "b", \\ c\r\nd', "\t", "#", "Foo 1, 2020"]
    prices = [
        None,
        "1.5",
        "-2e-3",
        "1.5f",
        "NaN",
        "Infinity",
        "1e999",
        "",
        "N/A",
        True,
        {"y": 1},
        [2],
        3,
        1e-7,
    ]
    points = [{"label": label, "y": 1.25} for label in labels]
    points += [
        {"label": f"Mar {index + 1}, 2020", "y": price}
        for index, price in enumerate(prices)
    ]
    points += [
        {},
        {"label": "Jan 5, 2020"},
        {"Label": "Apr 1, 2020", "Y": 2},
        None,
        5,
        "text",
        '{"y": 1}',
        [{"y": 1}],
    ]
    valid = json.dumps({"data_point": points}, indent=1)
    bodies = [
        valid,
        valid + " x",
        valid + valid,
        valid + "]",
        valid + ", 1",
        valid[:-9],
        "",
        " ",
        None,
        "null",
        "[]",
        "7",
    ]
    bodies += [
        '{"data_point": []}',
        '{"Data_Point": []}',
        '{"data_point": {}}',
        '{"data_point": "[]"}',
    ]
    bodies += ["{'data_point': []}", f"[{valid}]", f" \n{valid}\n"]
    rows = [(next(ids), DIRTY, _NOON, 200, body) for body in bodies]
    rows += [
        (next(ids), SHORT, _NOON.replace(microsecond=7), status, valid)
        for status in (None, 399, 400)
    ]
    rows += [(next(ids), UNDATED, _NOON, 200, '{"data_point": [{"label": "soon"}]}')]
    return rows + rows[:2]


def _make_file_rows(ids: count) -> list[tuple]:
    lines = [
        '2020-01-02,"Jan 02, 2020",1.5',
        "2020-01-02,b,2",
        "2020-01-02,B,2",
        "2020-01-02,,2",
        "2020-01-02,a,",
    ]
    lines += [
        '2020-01-03," say ""hi"" ","1e0"',
        '2020-01-04,"",N/A',
        '2020-01-05,open,"1.25',
    ]
    lines += [
        "",
        " ",
        ",,",
        "2020-01-07,a",
        "2020-01-07,a,1,",
        '2020-01-07,"a,1',
        "2020-1-8,a,1",
        "2020-02-30,a,1",
    ]
    lines += [
        " 2020-01-09,a,1",
        "2020-01-10,a,NaN",
        "2020-01-10,a,1e999",
        "2020-01-10,a,1d",
    ]
    lines += ["2020-01-06,back\\slash,3", "#2020-01-11,a,1", _HEADER]
    files_by_fund = {
        DIRTY: [
            "\n".join([_HEADER, "2019-01-01,replaced,1"]),
            "\r\n".join([_HEADER, *lines]),
        ],
        SHORT: ["\n".join(["", *lines]) + "\n"],
        FLAT: ["\n".join([_HEADER, *lines]), None],
        ONE_DAY: ["", _HEADER],
    }
    return [
        (next(ids), fund_id, _NOON, text)
        for fund_id, versions in files_by_fund.items()
        for text in versions
    ]


def _make_tick_rows(ids: count) -> list[tuple]:
    outage_prices = (
        random_walk(200, seed=6) + [None, nan] * 1200 + random_walk(100, seed=7)
    )
    rows = [(next(ids), OUTAGE, _NOON, price) for price in outage_prices]
    rows += [
        (next(ids), FLAT, _NOON - timedelta(hours=offset), 1.1) for offset in range(120)
    ]
    rows += [(next(ids), DIRTY, _NOON, price) for price in (inf, 0.0, -1.0)]
    rows += [(next(ids), ONE_DAY, _NOON, 2.0), (next(ids), UNPRICED, _NOON, None)]
    return rows + rows[:1] * 500


def _make_model_rows() -> list[tuple]:
    def term(*values: object) -> dict:
        return dict(zip(("feature", "center", "spread", "weight"), values, strict=True))

    terms = [
        term("rsi", 50.0, 20.0, -0.4),
        term("rsi", 45.0, -10.0, 0.1),
        term("sr_position_30d", 0.5, 0.4, -1.5),
    ]
    invalid_features = (
        "RSI",
        "buy",
        "future_return_7d",
        "sr_position_3d",
        "1); --",
        None,
    )
    terms += [None, *(term(name, 0.0, 1.0, 5.0) for name in invalid_features)]
    terms += [
        term("ma_7", *params)
        for params in [(nan, 1, 1), (0, 0, 1), (0, inf, 1), (0, 1, None), (None, 1, 1)]
    ]
    latest_timestamp = datetime(2022, 1, 1)
    return [
        (2**40, "production", latest_timestamp, 0.0, []),
        (2**40 + 1, "production", latest_timestamp, -0.3, terms),
        (2**40 + 2, "Production", latest_timestamp, -900.0, terms),
    ]


def _make_prediction_rows(ids: count) -> list[tuple]:
    rows = [
        (next(ids), 1, FLAT, _NOON, score, 1) for score in (None, nan, -1.0, 1.5, inf)
    ]
    rows += [(next(ids), 1, FLAT, _NOON, 0.5, outcome) for outcome in (None, -1, 2)]
    rows += [(next(ids), 2, -5, _NOON, score, 1) for score in (0.0, 0.5, 1.0)]
    rows += [
        (next(ids), 2, ONE_DAY, datetime(2020, month, 1), 0.1, 1)
        for month in (1, 2, 3, 5, 6)
    ]
    rows += [
        (next(ids), 3, fund_id, _NOON, 0.1, 1)
        for fund_id in (FALLING, ONE_TEST_ROW, SHORT)
    ]
    rows += [
        (next(ids), 3, DIRTY, _NOON, 0.5 + index * 1e-12, int(index % 70 > 11))
        for index in range(1500)
    ]
    return rows + rows[::9]


def _make_trial_rows(ids: count) -> list[tuple]:
    def make_fold_rows(
        run_id: int, params: str, scores: list, logged_at: datetime = _NOON
    ) -> list[tuple]:
        return [
            (next(ids), run_id, FLAT, "logistic", params, fold, auc, logged_at)
            for fold, auc in enumerate(scores)
        ]

    rows = [
        row
        for params in ("é", "z", "Z")
        for row in make_fold_rows(1, params, [0.7] * 5)
    ]
    rows += make_fold_rows(1, "sixth fold", [0.6] * 5 + [1.0]) + make_fold_rows(
        1, "four folds", [0.9] * 4
    )
    rows += make_fold_rows(1, "failed retry", [0.9] * 5) + make_fold_rows(
        1, "failed retry", [nan]
    )
    rows += make_fold_rows(1, "mended", [0.5] * 5) + make_fold_rows(
        1, "mended", [None], _NOON - timedelta(1)
    )
    rows += make_fold_rows(2, "out of range", [0.9, 0.9, 0.9, 0.9, 1.1])
    return rows + rows[::6]
