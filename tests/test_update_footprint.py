"""Tests that updates shuffle only the stored rows they can affect."""

from pathlib import Path

import pytest

from signalframe import DEFAULTS
from signalframe.operators import relational, restatements
from signalframe.sources.tables import create_small_table
from tests.support.footprint import count_shuffled_rows, without_automatic_broadcasts


def make_fetches_df(spark, n_rows, day_offset_expr, price):
    return spark.range(n_rows).selectExpr(
        "id AS row_id",
        "id % 2 AS fund_id",
        f"date_add(DATE '2000-01-01', int({day_offset_expr})) AS price_date",
        "'' AS original_label",
        f"double({price}) AS navpu_value",
        "TIMESTAMP_NTZ '2024-01-01' AS fetched_at",
    )


@pytest.fixture
def days(spark):
    return spark.range(10_000).selectExpr(
        "id % 10 AS fund_id", "id div 10 AS day", "0 AS rank"
    )


@pytest.mark.parametrize(
    ("slots", "expected"), [(1 << 20, [(1, 2), (1, 3)]), (1, [(1, 2), (1, 3), (2, 3)])]
)
def test_split_by_key_range_preserves_all_rows_and_matches(
    spark, monkeypatch, slots, expected
):
    monkeypatch.setattr(relational, "_RANGE_SLOTS", slots)
    rows = [(1, 1), (1, 1), (1, 2), (1, 3), (1, None), (2, 3), (None, 9)]
    df = create_small_table(spark, rows, "key BIGINT, day INT")
    keys_df = create_small_table(
        spark, [(1, 2), (1, 2), (1, 4), (None, None)], "key INT, day INT"
    )
    inside, outside = (
        list(map(tuple, part.collect()))
        for part in relational.split_by_key_range(df, keys_df, df.columns)
    )
    assert sorted(inside) == expected
    assert sorted(inside + outside, key=str) == sorted(rows, key=str)


def test_find_restated_signals_deduplicates_before_shuffle(spark):
    duplicates_df = make_fetches_df(spark, 20_000, "5 + id % 3", 1)
    updates_df = make_fetches_df(spark, 1, "id", 2)
    with without_automatic_broadcasts(spark):
        restated_df = restatements.find_restated_signals(
            duplicates_df, updates_df, DEFAULTS.rules
        )
        assert count_shuffled_rows(spark, restated_df.collect) < 200
    assert [
        (row.fund_id, row.old_reason, row.new_reason) for row in restated_df.collect()
    ] == [(0, "DCA Signal", "")]


def test_partitioned_write_uses_zstd_and_restores_session_config(
    spark, workspace, days
):
    df = days.selectExpr("*", "IF(day < 800, 'train', 'test') AS split")
    assert workspace.save(df, "rows", partition_by=["split"]).count() == 10_000
    assert {file.suffixes[-2] for file in Path(workspace.root).rglob("part-*")} == {
        ".zstd"
    }
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


@pytest.mark.parametrize("n_rows", [0, 1, 30_000])
def test_repartition_latest_per_key_deduplicates_before_shuffle(spark, n_rows):
    columns = [
        "nullif(id % 3, 0) AS fund_id",
        "id % 5 AS day",
        "nullif(id % 7, 6) AS rank",
        "id",
    ]
    df = (
        spark.range(n_rows, numPartitions=2)
        .filter("id % 3 > 0 OR id < 60")
        .selectExpr(*columns)
    )
    args = df, ["fund_id", "day"], ["rank", "id"]
    latest_df = relational.repartition_latest_per_key(*args)
    assert count_shuffled_rows(spark, latest_df.collect) <= 40
    assert sorted(latest_df.collect(), key=str) == sorted(
        relational.latest_per_key(*args).collect(), key=str
    )
