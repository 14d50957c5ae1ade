"""Tests for the shuffle cost of monthly quantile sketches."""

from signalframe.operators.distributions import approx_monthly_quantiles
from tests.support.footprint import count_shuffled_rows


def test_shuffled_sketch_count_is_bounded_with_many_partitions(spark):
    df = spark.range(0, 1_000, numPartitions=50).selectExpr(
        "date_add(DATE '2024-01-01', int(id % 31)) AS price_date", "double(id) AS rsi"
    )
    quantiles_df = approx_monthly_quantiles(df, ["rsi"])
    assert count_shuffled_rows(spark, quantiles_df.collect) == 16
    assert [(row.n_values, row.p50) for row in quantiles_df.collect()] == [(1_000, 499)]
