"""Tests for payloads, CSV files and stored tables. All malformed text in this module is synthetic."""

import json
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import strategies as st

from signalframe.functions.text import finite_number, iso_date, label_date
from signalframe.plans import signals
from signalframe.sources.price_files import get_invalid_lines, parse_lines
from signalframe.sources.tables import SCHEMAS, read_table, create_small_table
from signalframe.sources.workspace import Workspace, materialize, get_checkpoint_dir
from tests.support.compare import assert_tables_equal, column


def parse(spark, parser, texts):
    return dict(
        create_small_table(spark, zip(texts), "text STRING")
        .selectExpr("text", parser("text"))
        .collect()
    )


@pytest.mark.parametrize(
    ("reader", "value", "good", "bad"),
    [
        (
            label_date,
            date(2024, 1, 5),
            ["Jan 5, 2024", "JAN  05,  2024"],
            ["Feb 30, 2024", " Jan 5, 2024", "", None],
        ),
        (
            iso_date,
            date(2024, 1, 5),
            ["2024-01-05"],
            ["2024", "2024-1-5", "2024-01-05 x", "2024-02-30", "0000-01-01"],
        ),
        (
            finite_number,
            15.0,
            ["15", "+15.", "1.5e1", ".15E+2"],
            ["15d", "NaN", "Infinity", "1e999", "0xFp0", "."],
        ),
    ],
)
def test_parsers_accept_only_valid_input(spark, reader, value, good, bad):
    assert parse(spark, reader, good + bad) == dict.fromkeys(
        good, value
    ) | dict.fromkeys(bad)


def test_line_with_too_many_fields_is_quarantined(spark):
    commas, quotes = "," * 21_000, '""' * 21_000
    text = (
        f'header\n{commas}\n2024-01-05,"{commas}{quotes}",1.5\n2024-01-06,"a"{commas}'
    )
    lines_df = parse_lines(
        create_small_table(
            spark, [(1, 7, datetime(2024, 1, 6), text)], SCHEMAS["price_files"]
        )
    )
    assert column(lines_df, "status", order="line_index") == [
        "bad_shape",
        "ok",
        "bad_shape",
    ]
    assert (
        column(get_invalid_lines(lines_df), "bad_line", order="line_index")[0] == commas
    )


TEXTS = st.none() | st.text(alphabet=" ,\"\\\n\r\t#'aé年")


def test_prices_with_null_dates_are_written_to_rejects_table(spark, odd_dir, workspace):
    signals.buy_signals(spark, odd_dir, workspace.root)
    assert_tables_equal(
        workspace.load("rejected_prices").select("row_id"),
        read_table(spark, odd_dir, "nav_prices")
        .filter("price_date IS NULL")
        .select("row_id"),
    )


def test_temporary_tables_are_stored_in_checkpoint_dir(spark):
    assert Workspace(spark).root.startswith(get_checkpoint_dir(spark))
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=r"spark\.checkpoint\.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=sc))
