"""Shared helpers for assembling model inputs and adding prediction columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from signalframe.operators.metrics import predicted_class
from signalframe.operators.relational import with_columns

LABEL = "buy"
PREDICTION_COLUMNS = ("probability", "predicted")


def input_array(inputs: Sequence[str]) -> str:
    """Build a SQL array of standardized inputs, imputing nulls with 0 (the training mean)."""
    return f"array({', '.join(f'coalesce({name}, 0D)' for name in inputs)})"


def unscaled_array(inputs: Sequence[str]) -> str:
    """Build a SQL array of unscaled inputs, replacing nulls with NaN."""
    value_exprs = (f"coalesce({name}, double('nan'))" for name in inputs)
    return f"array({', '.join(value_exprs)})"


def count_training_rows(train_df: DataFrame) -> int:
    """Return the number of training rows. Raise ``ValueError`` if there are none."""
    n_rows = train_df.count()
    if n_rows == 0:
        raise ValueError("there are no rows to train on")
    return n_rows


def add_prediction(df: DataFrame, probability_expr: str) -> DataFrame:
    """Add a ``probability`` column from ``probability_expr`` and the corresponding ``predicted`` class."""
    scored = with_columns(df, {"probability": probability_expr})
    return with_columns(scored, {"predicted": predicted_class("probability")})


def to_metrics_input(predictions: DataFrame) -> DataFrame:
    """Copy the probability and label to the ``score`` and ``outcome`` columns that the metrics expect."""
    return with_columns(predictions, {"score": "probability", "outcome": LABEL})
