"""Standardization per series. A fitted scaler is a table, so it is saved, loaded and joined like any other."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalframe.functions.numeric import TOLERANCE, double_literal
from signalframe.functions.windows import DAILY
from signalframe.operators.relational import aggregate, aggregate_features, with_columns

MEANS, SCALES = "_means", "_scales"


def get_scalable_columns(df: DataFrame) -> list[str]:
    """Return the double columns, which hold the continuous values. Keys, labels and counts are integers."""
    return [name for name, dtype in df.dtypes if dtype == "double"]


def fit_scaler(
    df: DataFrame, features: Sequence[str], keys: Sequence[str] = DAILY.keys
) -> DataFrame:
    """Compute the count, mean and population standard deviation of non-null values per key and feature.

    A constant feature gets a scale of 1. An all-null feature gets a null mean and scale.
    """
    return aggregate_features(
        df,
        keys,
        features,
        {
            "n_values": "count(value)",
            "mean": "avg(value)",
            "scale": f"IF(stddev_pop(value) < {double_literal(TOLERANCE)}, 1D, stddev_pop(value))",
        },
    )


def collect_scaler_arrays(
    scaler: DataFrame, features: Sequence[str], keys: Sequence[str] = DAILY.keys
) -> DataFrame:
    """Return one row per key, with the ``MEANS`` and ``SCALES`` of ``features`` as arrays."""
    by_key = aggregate(
        scaler,
        keys,
        {"fitted": "map_from_entries(collect_list((feature, (mean, scale))))"},
    )
    lookups = ", ".join(f"fitted['{name}']" for name in features)
    return by_key.selectExpr(
        *keys,
        f"array({lookups}).mean AS {MEANS}",
        f"array({lookups}).scale AS {SCALES}",
    )


def apply_scaler(
    df: DataFrame,
    scaler: DataFrame,
    features: Sequence[str],
    keys: Sequence[str] = DAILY.keys,
    how: str = "inner",
    variants: Sequence[str] = (),
) -> DataFrame:
    """Replace ``features`` with their z-scores. Rows with unmatched keys are dropped unless ``how`` is ``left``.

    ``variants`` are additional low-cardinality keys. They are matched with range predicates after the equi-join on
    ``keys``, so input that is already partitioned by ``keys`` isn't shuffled.
    """
    all_keys = [*keys, *variants]
    statistics = collect_scaler_arrays(scaler, features, all_keys).withColumnsRenamed(
        {key: f"_fitted_{key}" for key in all_keys}
    )
    conditions = [f"{key} = _fitted_{key}" for key in keys]
    conditions += [
        f"{key} >= _fitted_{key} AND {key} <= _fitted_{key}" for key in variants
    ]
    z_scores = {
        name: f"({name} - {MEANS}[{i}]) / {SCALES}[{i}] AS {name}"
        for i, name in enumerate(features)
    }
    joined = df.join(statistics, F.expr(" AND ".join(conditions)), how)
    return joined.selectExpr(*(z_scores.get(name, name) for name in df.columns))


def invert_scaling(
    df: DataFrame, scaler: DataFrame, feature: str, keys: Sequence[str] = DAILY.keys
) -> DataFrame:
    """Restore ``feature`` to its original scale. Values without scaler statistics are left unchanged."""
    statistics = scaler.filter(f"feature = '{feature}'").selectExpr(
        *keys, "(mean, scale) AS _fitted"
    )
    inverse_exprs = {
        feature: f"coalesce({feature} * _fitted.scale + _fitted.mean, {feature})"
    }
    return with_columns(df.join(statistics, list(keys), "left"), inverse_exprs).select(
        *df.columns
    )
