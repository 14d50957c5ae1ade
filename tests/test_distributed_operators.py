"""Tests comparing operators that distribute large groups across tasks with their single-task equivalents."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from signalframe import TICKS
from signalframe.operators.indicators import LOOKAHEAD, LOOKBACK
from signalframe.operators.long_series import apply_in_blocks
from signalframe.operators.ordering import (
    POSITION_COLUMN,
    add_global_row_numbers,
    running_totals,
    sliced_running_totals,
)
from signalframe.operators.quantiles import summarize_groups
from signalframe.operators.relational import with_columns
from signalframe.operators.signals import signal_table
from signalframe.operators.skew import broadcast_if_small, lookup_join, salted_join
from signalframe.sources.tables import create_small_table
from tests.support.compare import assert_tables_equal, column
from tests.support.rows import random_walk


@pytest.fixture(scope="module")
def ticks(spark):
    """Skewed ticks with identical timestamps. One fund has nearly all rows and a run of nulls spanning several blocks."""
    hot_prices = random_walk(400, seed=1) + [None] * 2500 + random_walk(900, seed=2)
    prices = (
        [(0, p) for p in random_walk(50, seed=3)]
        + [(1, p) for p in hot_prices]
        + [(2, None), (2, 1.0)]
    )
    rows = (
        (index, fund_id, datetime(2024, 1, 1), price)
        for index, (fund_id, price) in enumerate(prices)
    )
    return create_small_table(
        spark,
        rows,
        "tick_id BIGINT, fund_id BIGINT, quoted_at TIMESTAMP_NTZ, price DOUBLE",
    )


def test_blockwise_signals_match_full_series_signals(ticks):
    blockwise_df = apply_in_blocks(
        ticks, TICKS, signal_table, before=LOOKBACK, after=LOOKAHEAD, forward_fill=True
    )
    assert_tables_equal(blockwise_df, signal_table(ticks, TICKS), tolerance=0)


def test_apply_in_blocks_bounds_window_partition_size(ticks):
    def add_window_size(df, series):
        return with_columns(df, {"size": series.overall("count(*)")})

    sizes_df = apply_in_blocks(
        ticks, TICKS, add_window_size, before=10, after=5, forward_fill=True
    )
    assert sizes_df.agg(F.max("size")).first()[0] <= ticks.count() / 4 + 20


def test_global_row_numbers_are_consecutive(spark):
    numbered_df = add_global_row_numbers(
        spark.range(20_000).selectExpr("id * 7919 % 20011 AS value"), ["value"]
    ).rows
    assert column(numbered_df, POSITION_COLUMN, order="value") == list(range(20_000))


def test_apply_in_blocks_handles_empty_input(ticks):
    assert (
        apply_in_blocks(
            ticks.where("tick_id < 0"), TICKS, signal_table, before=3, forward_fill=True
        ).count()
        == 0
    )


def test_sliced_running_totals_match_unsliced_totals(spark):
    df = spark.range(20_000).selectExpr(
        "IF(id % 10 = 0, id % 7, -1) AS key", "sin(id) AS value", "id % 5 AS n"
    )
    assert_tables_equal(
        sliced_running_totals(df, ["key"], "value", ["n"]),
        running_totals(df, ["key"], "value", ["n"]),
    )


def test_quantiles_are_exact(spark):
    rng = np.random.default_rng(0)
    groups = {
        "smooth": rng.normal(size=20_001),
        "heavy tails": rng.standard_cauchy(6_000),
        "few values": rng.integers(0, 3, 5_000).astype(float),
        "two halves": np.repeat([1.0, 1e6], 1_000),
        "small": np.array([3.0, 1.0]),
        "single": np.array([5.0]),
    }
    rows = [
        (name, value) for name, values in groups.items() for value in (*values, None)
    ] + [("empty", None)]
    levels = {
        "lowest": 0.0,
        "third": 1 / 3,
        "median": 0.5,
        "close to it": 0.501,
        "highest": 1.0,
    }
    summary_df = summarize_groups(
        create_small_table(spark, rows, "name STRING, value DOUBLE"),
        ["name"],
        levels,
        {},
    )
    results = {
        row.name: [row[level] for level in levels] for row in summary_df.collect()
    }
    assert results.pop("empty") == [None] * len(levels)
    for name, values in groups.items():
        assert results[name] == pytest.approx(
            np.quantile(values, list(levels.values())), rel=1e-12
        )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = spark.range(3_000).selectExpr(
        "CASE WHEN id % 3 > 0 THEN 0 WHEN id > 30 THEN id % 40 END AS key", "id"
    )
    lookup_df = spark.range(50).selectExpr("id % 25 AS key", "id AS value")
    assert_tables_equal(
        salted_join(df, lookup_df, ["key"], "id", rows_per_salt=10, how=how),
        df.join(lookup_df, "key", how),
    )


@pytest.fixture
def without_automatic_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def max_partition_share(df):
    partition_ids = df.select(F.spark_partition_id().alias("task"), "*").toPandas().task
    return partition_ids.value_counts(normalize=True).max()


@pytest.mark.usefixtures("without_automatic_broadcast")
def test_salted_join_distributes_hot_key(spark):
    df = spark.range(40_000).selectExpr("id div 40000 AS key", "id")
    lookup_df = spark.range(10).toDF("key")
    assert max_partition_share(df.join(lookup_df, "key")) == 1
    assert (
        max_partition_share(salted_join(df, lookup_df, ["key"], "id", rows_per_salt=10))
        < 0.5
    )


@pytest.mark.usefixtures("without_automatic_broadcast")
def test_salted_join_distributes_null_keys(spark):
    df = spark.range(40_000).selectExpr("IF(id < 5, id, NULL) AS key", "id")
    lookup_df = spark.range(10).selectExpr("id AS key", "id AS value")
    assert max_partition_share(df.join(lookup_df, "key", "left")) > 0.99
    assert max_partition_share(salted_join(df, lookup_df, ["key"], "id", "left")) < 0.5


@pytest.mark.usefixtures("without_automatic_broadcast")
@pytest.mark.parametrize("sizes_known", [False, True])
def test_lookup_join_distributes_hot_key_when_too_large_to_broadcast(
    spark, sizes_known
):
    df = spark.range(300_000).selectExpr("id div 300000 AS key", "id")
    lookup_df = spark.range(100_001).selectExpr(
        "id AS key", "IF(id = 0, 300000, 0) AS size"
    )
    joined_df = lookup_join(
        df, lookup_df, ["key"], "id", sizes=lookup_df if sizes_known else None
    ).distinct()
    assert joined_df.count() == 300_000
    assert max_partition_share(joined_df) < 0.5


@pytest.mark.parametrize(("length", "is_broadcast"), [(10, True), (1_000_000, False)])
def test_broadcast_if_small_accounts_for_row_size(spark, length, is_broadcast):
    df = spark.range(40).selectExpr(
        f"repeat(char(65 + id), {length}) AS key", "binary(NULL) AS nothing"
    )
    assert (broadcast_if_small(df) is not df) == is_broadcast
