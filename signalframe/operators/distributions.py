"""Monthly distributions of features across all funds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from signalframe.functions.text import month_start
from signalframe.operators.quantiles import (
    summarize_groups,
    build_sketch,
    sketch_quantiles,
)
from signalframe.operators.relational import aggregate, melt, with_columns
from signalframe.sources.workspace import materialize

_MONTH_EXPR = f"{month_start('price_date')} AS month_start"
_QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
_TRACKED_QUANTILES = {"p01": 0.01, **_QUARTILES, "p99": 0.99}

# An autoscaling cluster may have very few cores when a job is planned.
_MIN_SKETCH_TASKS = 16


def compute_monthly_distribution(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute counts, mean, population standard deviation, min, max and exact quartiles per month and feature."""
    values = melt(
        materialize(df.selectExpr(_MONTH_EXPR, *features)), ["month_start"], features
    )
    statistics = {
        "n_missing": "count(*) - count(value)",
        "mean": "avg(value)",
        "deviation": "stddev_pop(value)",
        "min_value": "min(value)",
        "max_value": "max(value)",
    }
    return summarize_groups(
        values, ["month_start", "feature"], _QUARTILES, statistics
    ).select(
        "month_start",
        "feature",
        "n_values",
        "n_missing",
        "mean",
        "deviation",
        "min_value",
        *_QUARTILES,
        "max_value",
    )


def approx_monthly_quantiles(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute an exact count and five approximate quantiles per month and feature in a single pass.

    Groups with no values are omitted. Each task shuffles one sketch per month and feature, so the task count is based
    on the number of cores rather than the number of input partitions, which grows with the data.
    """
    n_tasks = max(
        2 * df.sparkSession.sparkContext.defaultParallelism, _MIN_SKETCH_TASKS
    )
    values = df.selectExpr(_MONTH_EXPR, *features).coalesce(n_tasks)
    sketches = aggregate(
        values, ["month_start"], {name: build_sketch(name) for name in features}
    )
    estimates = with_columns(
        melt(sketches, ["month_start"], features).filter("value.n > 0"),
        {"levels": sketch_quantiles("value", _TRACKED_QUANTILES.values())},
    )
    quantile_exprs = (
        f"levels[{index}] AS {name}" for index, name in enumerate(_TRACKED_QUANTILES)
    )
    return estimates.selectExpr(
        "month_start", "feature", "value.n AS n_values", *quantile_exprs
    )
