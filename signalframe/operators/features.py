"""Ten technical features per horizon, used as model inputs."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from signalframe.functions.numeric import pct_change, is_true, safe_divide, relative_gap
from signalframe.functions.windows import DAILY, Series
from signalframe.operators.frames import add_rolling_statistics
from signalframe.operators.relational import with_columns
from signalframe.operators.signals import MAIN_INDICATORS

HORIZONS = (3, 7, 14, 21, 30)

# Excluded from training: three rows are too few to give a meaningful position between support and resistance.
UNUSED_FEATURE = "sr_position_3d"


def _build_feature_exprs(series: Series, horizon: int) -> dict[str, str]:
    """Return the SQL expression for each feature of one horizon, in column order."""
    price = series.price
    mean = f"mean_{horizon}"
    low = f"min_{horizon}"
    high = f"max_{horizon}"
    # Equivalent to forward-filling the mean: the last window before an all-null one holds only the last known price.
    filled_mean = f"coalesce({mean}, filled_price)"
    return {
        "pct_change": pct_change("filled_price", series.lag("filled_price", horizon)),
        "ma": mean,
        "support": low,
        "resistance": high,
        "ma_distance": relative_gap(price, mean),
        "sr_position": safe_divide(f"{price} - {low}", f"{high} - {low}"),
        "volatility": f"deviation_{horizon}",
        "price_vs_support": relative_gap(price, low),
        "price_vs_resistance": relative_gap(price, high),
        "ma_trend": pct_change(filled_mean, series.lag(filled_mean)),
    }


def feature_names(horizons: Sequence[int] = HORIZONS) -> list[str]:
    """Return the feature column names, each suffixed with its horizon, e.g. ``ma_7d``."""
    return [
        f"{name}_{horizon}d"
        for horizon in horizons
        for name in _build_feature_exprs(DAILY, horizon)
    ]


# Training tables also contain future returns, which must be excluded to prevent data leakage.
MODEL_INPUTS = (
    *MAIN_INDICATORS,
    *(name for name in feature_names() if name != UNUSED_FEATURE),
)


def add_features(
    prices: DataFrame, series: Series = DAILY, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Add the ``feature_names(horizons)`` columns using three window passes and a single sort.

    Each window covers the current row and up to ``horizon - 1`` preceding rows. Unlike indicator windows, it may be
    partial or contain null prices. Apart from forward filling, the lookback is ``max(horizons)`` rows.
    """
    filled = with_columns(prices, {"filled_price": series.forward_fill(series.price)})
    feature_exprs = (
        f"{expr} AS {name}_{horizon}d"
        for horizon in horizons
        for name, expr in _build_feature_exprs(series, horizon).items()
    )
    return add_rolling_statistics(filled, series, horizons).selectExpr(
        *prices.columns, *feature_exprs
    )


def join_feature_sets(
    feature_sets: Mapping[str, DataFrame], series: Series = DAILY
) -> DataFrame:
    """Full outer join feature sets on series key and date. ``in_<name>`` flags which sets contain each row."""
    join_keys = list(series.identity)
    flagged_sets = [
        df.selectExpr("*", f"true AS in_{name}") for name, df in feature_sets.items()
    ]
    return reduce(
        lambda left, right: left.join(right, join_keys, "full"), flagged_sets
    ).selectExpr(
        *join_keys,
        *(f"{is_true(f'in_{name}')} AS in_{name}" for name in feature_sets),
        *(
            column
            for df in feature_sets.values()
            for column in df.columns
            if column not in join_keys
        ),
    )
