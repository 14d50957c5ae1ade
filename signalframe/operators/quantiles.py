"""Quantiles of the ``value`` column for groups of any size."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from signalframe.functions.numeric import double_literal
from signalframe.operators.ordering import sliced_running_totals
from signalframe.operators.relational import aggregate, with_columns
from signalframe.operators.skew import broadcast_if_small
from signalframe.sources.workspace import materialize

# A KLL sketch of this size takes about 50 KB and has a rank error below 0.0015 with 99% confidence.
_SKETCH_SIZE = 2_000

# Number of evenly spaced quantiles that `sketch_points` uses to approximate a sample.
_NUM_QUANTILE_POINTS = 1_000

# The search for an exact quantile is limited to `_QUANTILE_MARGIN` on either side of its level. The bounds come from
# `approx_percentile`, whose relative rank error of 1 / `_EDGE_ACCURACY` is guaranteed rather than probabilistic. For a
# group of `_MIN_ROWS_TO_NARROW` values, this leaves a safety margin of four ranks.
_EDGE_ACCURACY = 1_000
_QUANTILE_MARGIN = 3 / _EDGE_ACCURACY
_MIN_ROWS_TO_NARROW = 2_000


def build_sketch(value: str) -> str:
    """Return an aggregate expression for a mergeable, bounded-size summary: the count ``n`` and a KLL sketch."""
    return f"struct(count({value}) AS n, kll_sketch_agg_double({value}, {_SKETCH_SIZE}) AS kll)"


def sketch_quantiles(sketch: str, levels: Iterable[float]) -> str:
    """Return SQL for an array of approximate quantiles of a ``build_sketch`` result. An empty sketch gives null."""
    return f"IF({sketch}.n > 0, kll_sketch_get_quantile_double({sketch}.kll, {_array_literal(levels)}), NULL)"


def sketch_points(sketch: str) -> str:
    """Return SQL for a fixed-size array whose CDF is within about 0.002 of the sketched sample's at every point."""
    return sketch_quantiles(
        sketch,
        ((index + 0.5) / _NUM_QUANTILE_POINTS for index in range(_NUM_QUANTILE_POINTS)),
    )


def summarize_groups(
    df: DataFrame,
    keys: Sequence[str],
    levels: Mapping[str, float],
    statistics: Mapping[str, str],
) -> DataFrame:
    """Compute ``n_values``, the ``statistics`` aggregates and exact, linearly interpolated quantiles per group.

    Spark's built-in exact percentile collects each group in one task. Instead, a first pass brackets every quantile
    with a sketch. A second pass clamps values outside the brackets to a bracket edge, which preserves the ranks inside
    them, and counts each distinct value. Only those counts are shuffled and ranked. ``df`` is read twice, so it should
    be materialized.
    """
    keys = list(keys)
    edges = [
        min(max(level + offset, 0.0), 1.0)
        for level in sorted(levels.values())
        for offset in (-_QUANTILE_MARGIN, _QUANTILE_MARGIN)
    ]
    edges_expr = f"approx_percentile(value, {_array_literal(edges)}, {_EDGE_ACCURACY})"
    summary = materialize(
        aggregate(
            df, keys, {"n_values": "count(value)", **statistics, "edges": edges_expr}
        )
    )
    clamp_exprs = ", ".join(
        f"IF(value >= edges[{i}], least(value, edges[{i + 1}]), NULL)"
        for i in range(0, len(edges), 2)
    )
    clamped = with_columns(
        df.filter("value IS NOT NULL").join(
            broadcast_if_small(summary.select(*keys, "n_values", "edges")), keys
        ),
        {
            "value": f"IF(n_values < {_MIN_ROWS_TO_NARROW}, value, greatest(edges[0], {clamp_exprs}))"
        },
    )
    ranked = sliced_running_totals(
        aggregate(clamped, [*keys, "value"], {"n": "count(*)"}), keys, "value", ["n"]
    )
    quantiles = aggregate(
        ranked,
        keys,
        {name: _interpolate_quantile(level) for name, level in levels.items()},
    )
    return summary.drop("edges").join(quantiles, keys, "left")


def _array_literal(levels: Iterable[float]) -> str:
    return f"array({', '.join(f'{level!r}D' for level in levels)})"


def _interpolate_quantile(level: float) -> str:
    rank = f"({double_literal(level)} * (total_n - 1))"
    lower, upper = (
        f"min(IF(running_n > {round_fn}({rank}), value, NULL))"
        for round_fn in ("floor", "ceil")
    )
    return f"{lower} + max({rank} - floor({rank})) * ({upper} - {lower})"
