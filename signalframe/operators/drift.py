"""Inject synthetic drift, and detect drift with the two-sample Kolmogorov-Smirnov (KS) test."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from signalframe.functions.numeric import (
    finite_or_null,
    is_true,
    double_literal,
    safe_divide,
    fast_round,
    deterministic_uniform,
)
from signalframe.functions.windows import Series
from signalframe.operators.history import DAY_KEY
from signalframe.operators.ordering import running_totals, sliced_running_totals
from signalframe.operators.quantiles import build_sketch, sketch_points
from signalframe.operators.relational import (
    aggregate,
    aggregate_features,
    melt,
    with_columns,
)
from signalframe.sources.tables import create_small_table

# Round to this precision before comparing, so floating-point noise doesn't make equal values look distinct.
DECIMALS = 8

_SAMPLE_EXPRS = {
    "baseline": "IF(is_current, NULL, value)",
    "current": "IF(is_current, value, NULL)",
}


def inject_drift(
    prices: DataFrame,
    fraction: float,
    multiplier: float,
    seed: int,
    among: str = "true",
) -> DataFrame:
    """Multiply the price in a random fraction of the rows matching ``among``. Sampling is deterministic per seed."""
    return _perturb_prices(
        prices, f"IF({among}, {double_literal(fraction)}, 0)", multiplier, seed
    )


def detect_fund_drift(
    df: DataFrame, features: Sequence[str], is_current: str, coefficient: float
) -> DataFrame:
    """Run a KS test per fund and daily feature, comparing rows matching ``is_current`` with the fund's other rows.

    Each fund has few values and duplicates are rare, so values are ranked directly without pre-aggregation.
    """
    window = Series(("fund_id", "feature"), ("value",))
    samples = melt(df, ["fund_id", f"{is_current} AS is_current"], features)
    count_exprs = {
        name: f"int({expr} IS NOT NULL)" for name, expr in _SAMPLE_EXPRS.items()
    }
    cumulative_counts = with_columns(
        with_columns(samples, count_exprs | {"value": fast_round("value", DECIMALS)}),
        {f"running_{name}": window.through_ties(f"sum({name})") for name in count_exprs}
        | {f"total_{name}": window.overall(f"sum({name})") for name in count_exprs},
    )
    return _add_drift_flag(
        _aggregate_max_cdf_gap(cumulative_counts, window.keys), coefficient
    )


def detect_pooled_drift(
    df: DataFrame, features: Sequence[str], is_current: str, coefficient: float
) -> DataFrame:
    """Test each feature for drift using the exact KS statistic, with all funds pooled."""
    samples = melt(df, [f"{is_current} AS is_current"], features)
    ks_stats = _compute_ks_statistic(samples, ["feature"], sliced_running_totals)
    return _add_drift_flag(_add_missing_features(ks_stats, features), coefficient)


def detect_pooled_drift_approx(
    df: DataFrame, features: Sequence[str], is_current: str, coefficient: float
) -> DataFrame:
    """Approximate ``detect_pooled_drift`` by shuffling quantile sketches instead of raw values.

    The KS statistic is within about 0.004 of the exact value.
    """
    flagged = with_columns(df, {"is_current": is_current})
    sketches = with_columns(
        aggregate_features(
            flagged, ["is_current"], features, {"summary": build_sketch("value")}
        ),
        {
            "baseline_size": "sum(IF(is_current, 0, summary.n)) OVER (PARTITION BY feature)",
            "current_size": "sum(IF(is_current, summary.n, 0)) OVER (PARTITION BY feature)",
        },
    )
    keys = ["feature", "baseline_size", "current_size"]
    sketch_samples = sketches.selectExpr(
        *keys, "is_current", f"explode({sketch_points('summary')}) AS value"
    )
    ks_stats = _compute_ks_statistic(sketch_samples, keys, running_totals).selectExpr(
        "feature",
        "baseline_size AS n_baseline",
        "current_size AS n_current",
        "ks_statistic",
    )
    return _add_drift_flag(_add_missing_features(ks_stats, features), coefficient).drop(
        "critical_value"
    )


def evaluate_detection_power(
    prices: DataFrame,
    percents: Sequence[int],
    multiplier: float,
    seed: int,
    coefficient: float,
) -> DataFrame:
    """Run a KS test per fund and ``drift_percent``, comparing prices with a copy that has that percentage perturbed."""
    keys = ["fund_id", "drift_percent"]
    non_null_prices = prices.filter("navpu_value IS NOT NULL")
    replicated = non_null_prices.selectExpr(
        "*", f"explode(array({', '.join(map(str, percents))})) AS drift_percent"
    )
    perturbed = with_columns(
        _perturb_prices(replicated, "drift_percent / 100", multiplier, seed),
        {"n_selected": "count_if(selected) OVER (PARTITION BY fund_id, drift_percent)"},
    )
    samples = perturbed.selectExpr(
        "*", "stack(2, false, original_price, true, navpu_value) AS (is_current, value)"
    )
    results = _add_drift_flag(
        _compute_ks_statistic(samples, [*keys, "n_selected"], running_totals),
        coefficient,
    )
    return results.selectExpr(
        *keys, "n_baseline AS n_prices", "n_selected", "ks_statistic", "drifted"
    )


def _perturb_prices(
    prices: DataFrame, fraction_expr: str, multiplier: float, seed: int
) -> DataFrame:
    is_selected = f"{deterministic_uniform(seed, *DAY_KEY)} < {fraction_expr}"
    return with_columns(
        prices,
        {
            "original_price": "navpu_value",
            "selected": is_selected,
            "navpu_value": f"IF({is_selected}, {finite_or_null(f'navpu_value * {double_literal(multiplier)}')}, navpu_value)",
        },
    )


def _compute_ks_statistic(
    samples: DataFrame, keys: Sequence[str], running_totals_fn: Callable[..., DataFrame]
) -> DataFrame:
    """Compute the maximum distance between the baseline and current empirical CDFs of ``value``, ignoring nulls."""
    counts = aggregate(
        with_columns(samples, {"value": fast_round("value", DECIMALS)}),
        [*keys, "value"],
        {name: f"count({expr})" for name, expr in _SAMPLE_EXPRS.items()},
    )
    return _aggregate_max_cdf_gap(
        running_totals_fn(counts, keys, "value", list(_SAMPLE_EXPRS)), keys
    )


def _aggregate_max_cdf_gap(
    cumulative_counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    gap_expr = "abs(double(running_baseline) * total_current - double(running_current) * total_baseline)"
    return aggregate(
        cumulative_counts,
        keys,
        {
            "n_baseline": "sum(baseline)",
            "n_current": "sum(current)",
            "ks_statistic": safe_divide(
                f"max({gap_expr})", "double(sum(baseline)) * sum(current)"
            ),
        },
    )


def _add_missing_features(ks_stats: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a row with zero counts for each feature missing from ``ks_stats``."""
    all_features = create_small_table(
        ks_stats.sparkSession, zip(features), "feature STRING"
    )
    return all_features.join(ks_stats, "feature", "left").fillna(
        0, ["n_baseline", "n_current"]
    )


def _add_drift_flag(ks_stats: DataFrame, coefficient: float) -> DataFrame:
    sample_size_factor = safe_divide(
        "n_baseline + n_current", "double(n_baseline) * n_current"
    )
    return ks_stats.selectExpr(
        "*",
        f"{double_literal(coefficient)} * sqrt({sample_size_factor}) AS critical_value",
        f"{is_true('ks_statistic > critical_value')} AS drifted",
    )
