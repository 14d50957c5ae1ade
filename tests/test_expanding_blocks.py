"""Tests for overlapping cross-validation folds that share a single copy of the data."""

import pytest
from signalframe.operators.relational import spread
from signalframe.operators.scaling import apply_scaler
from signalframe.sources.tables import create_small_table
from tests.support.footprint import count_shuffled_rows, without_automatic_broadcasts


@pytest.fixture
def scaler(spark):
    statistics = [(0, 0, "navpu_value", 1.0, 2.0), (0, 1, "navpu_value", 2.0, 1.0)]
    return create_small_table(
        spark,
        statistics,
        "fund_id BIGINT, fold INT, feature STRING, mean DOUBLE, scale DOUBLE",
    )


def test_per_fold_scaling_does_not_reshuffle_input(spark, scaler):
    df = spread(
        spark.range(1_000).selectExpr(
            "id div 1000 AS fund_id", "int(id % 3) AS fold", "5D AS navpu_value"
        )
    )
    with without_automatic_broadcasts(spark):
        scaled_df = apply_scaler(df, scaler, ["navpu_value"], variants=["fold"])
        assert (
            count_shuffled_rows(spark, scaled_df.collect) == 1_000 + 2 * scaler.count()
        )
    assert sorted(scaled_df.collect()) == [(0, 0, 2.0)] * 334 + [(0, 1, 3.0)] * 333
