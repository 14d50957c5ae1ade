"""Numeric SQL expressions. Null operands and zero divisors yield null; comparisons tolerate floating-point error."""

from collections.abc import Sequence

TOLERANCE = 1e-9


def double_literal(value: float) -> str:
    """Format ``value`` as a double literal with no loss of precision."""
    return f"double('{float(value)!r}')"


def finite_or_null(value: str) -> str:
    """Return ``value``, or null if it is NaN or infinite. Spark orders NaN above infinity."""
    return f"CASE WHEN abs({value}) < double('inf') THEN {value} END"


def total(terms: Sequence[str]) -> str:
    """Sum ``terms`` pairwise to keep the expression tree shallow."""
    if len(terms) == 1:
        return terms[0]
    mid = len(terms) // 2
    return f"({total(terms[:mid])} + {total(terms[mid:])})"


def safe_divide(dividend: str, divisor: str) -> str:
    """Return the quotient, or null if the divisor is zero."""
    return f"try_divide({dividend}, {divisor})"


def pct_change(new: str, old: str) -> str:
    """Return the fractional change from ``old`` to ``new``."""
    return f"({safe_divide(new, old)} - 1)"


def relative_gap(value: str, baseline: str) -> str:
    """Return ``value - baseline`` as a fraction of ``baseline``."""
    return safe_divide(f"({value}) - ({baseline})", baseline)


def is_above(left: str | float, right: str | float) -> str:
    """Check whether ``left > right`` by more than the tolerance."""
    return f"({_format_operand(left)} - {_format_operand(right)} > {double_literal(TOLERANCE)})"


def is_below(left: str | float, right: str | float) -> str:
    """Check whether ``left < right`` by more than the tolerance."""
    return is_above(right, left)


def is_at_most(left: str | float, right: str | float) -> str:
    """Check whether ``left <= right``, treating values within the tolerance as equal."""
    return f"(NOT {is_above(left, right)})"


def is_true(condition: str) -> str:
    """Return the condition as a boolean, treating null as false."""
    return f"coalesce({condition}, false)"


def as_flag(condition: str) -> str:
    """Convert the condition to 1 or 0, treating null as 0."""
    return f"IF({condition}, 1, 0)"


def fast_round(value: str, decimals: int) -> str:
    """Round in floating point, which is far cheaper than the decimal arithmetic used by ``round``."""
    return f"(rint(({value}) * 1e{decimals}) / 1e{decimals})"


def sigmoid(log_odds: str) -> str:
    """Convert log odds to a probability."""
    return f"(1 / (1 + exp(-({log_odds}))))"


def deterministic_uniform(seed: int, *key_columns: str) -> str:
    """Return a pseudorandom number in [0, 1) that depends only on the seed and the row's key columns."""
    return f"(shiftrightunsigned(xxhash64({seed}L, {', '.join(key_columns)}), 11) / {double_literal(2**53)})"


def _format_operand(value: str | float) -> str:
    return f"({value})" if isinstance(value, str) else double_literal(value)
