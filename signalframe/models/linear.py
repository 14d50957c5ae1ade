"""Linear classifiers in the model registry format, scored with native column expressions."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched
from math import isfinite
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from signalframe.functions.numeric import double_literal, sigmoid, total
from signalframe.models.scoring import LABEL, add_prediction
from signalframe.operators.features import MODEL_INPUTS
from signalframe.operators.metrics import (
    CONFUSION_CELLS,
    CONFUSION_RATIOS,
    meets_threshold,
    predicted_class,
)
from signalframe.operators.packed import balanced_sum
from signalframe.operators.relational import aggregate, with_columns
from signalframe.sources.tables import create_small_table

MODEL_SCHEMA = "intercept DOUBLE, terms ARRAY<STRUCT<feature: STRING, center: DOUBLE, spread: DOUBLE, weight: DOUBLE>>"

# Number of models compared in each pass over the data. Limits the number of margins held per row.
_MODELS_PER_PASS = 32


class Term(NamedTuple):
    """One feature's contribution to a model's log odds: ``weight * (feature - center) / spread``."""

    feature: str
    center: float
    spread: float
    weight: float


@dataclass(frozen=True)
class LinearModel:
    """A linear classifier defined by an intercept and terms. Missing inputs contribute zero to the log odds."""

    intercept: float
    terms: tuple[Term, ...]
    model_id: int | None = None

    @classmethod
    def from_coefficients(cls, inputs: Sequence[str], coefficients: np.ndarray) -> Self:
        """Build a model from an intercept followed by one weight per standardized input."""
        intercept, *weights = coefficients.tolist()
        return cls(
            intercept,
            tuple(
                Term(name, 0.0, 1.0, weight)
                for name, weight in zip(inputs, weights, strict=True)
            ),
        )

    @classmethod
    def from_row(cls, row: Row, inputs: Sequence[str] = MODEL_INPUTS) -> Self:
        """Load a stored model, keeping only terms with a feature in ``inputs``, finite values and a nonzero spread."""
        terms = (
            Term(*term)
            for term in row.terms
            if term is not None and term.feature in inputs
        )
        valid_terms = (
            term
            for term in terms
            if term.spread and all(x is not None and isfinite(x) for x in term[1:])
        )
        return cls(row.intercept, tuple(valid_terms), row.asDict().get("model_id"))

    @classmethod
    def from_table(cls, table: DataFrame) -> Self:
        return cls.from_row(table.first())

    def to_table(self, spark: SparkSession) -> DataFrame:
        return create_small_table(
            spark,
            [(self.intercept, [term._asdict() for term in self.terms])],
            MODEL_SCHEMA,
        )

    def probability(self) -> str:
        """Return a SQL expression for the probability of class 1."""
        term_exprs = [
            f"coalesce(({term.feature} - {double_literal(term.center)}) * {double_literal(term.weight / term.spread)}, 0D)"
            for term in self.terms
        ]
        return sigmoid(total([double_literal(self.intercept), *term_exprs]))

    def margins(self, inputs: np.ndarray) -> np.ndarray:
        """Compute the log odds for a feature matrix with one column per term."""
        centers, spreads, weights = np.array([term[1:] for term in self.terms]).T
        return self.intercept + (inputs - centers) @ (weights / spreads)

    def score(self, df: DataFrame) -> DataFrame:
        return add_prediction(df, self.probability())


def get_production_model(registry: DataFrame) -> LinearModel | None:
    """Return the most recently registered model in the ``production`` stage, or None if there isn't one."""
    row = (
        registry.filter("model_stage = 'production'")
        .orderBy(F.desc("registered_at"), F.desc("model_id"))
        .first()
    )
    return LinearModel.from_row(row) if row else None


def score_features(model: LinearModel | None, features: DataFrame) -> DataFrame:
    """Add a registered model's ID and predictions to unscaled features. Return no rows if ``model`` is None."""
    if model is None:
        return score_features(LinearModel(0.0, (), model_id=0), features).filter(
            "false"
        )
    return model.score(with_columns(features, {"model_id": f"{model.model_id}L"}))


def _compute_margins(models: Sequence[LinearModel]) -> Column:
    """Return an array column with each model's log odds.

    Uses an Arrow UDF because column expressions with hundreds of terms generate code too large to run efficiently.
    """
    input_cols = sorted({term.feature for model in models for term in model.terms}) or [
        LABEL
    ]

    @F.arrow_udf("array<double>")
    def margins(*inputs: pa.Array) -> pa.Array:
        values = {
            name: column.to_numpy(zero_copy_only=False)
            for name, column in zip(input_cols, inputs, strict=True)
        }

        def evaluate_term(term: Term) -> np.ndarray:
            value = values[term.feature]
            return np.where(
                np.isnan(value), 0, (value - term.center) * (term.weight / term.spread)
            )

        n_rows = len(inputs[0])
        model_margins = [
            balanced_sum(
                [np.full(n_rows, model.intercept), *map(evaluate_term, model.terms)]
            )
            for model in models
        ]
        return pa.ListArray.from_arrays(
            np.arange(n_rows + 1) * len(models), np.column_stack(model_margins).ravel()
        )

    return margins(*input_cols)


def compare_models(
    registry: DataFrame, test_df: DataFrame, threshold: float
) -> DataFrame:
    """Evaluate every registered model on the same labelled rows and count disagreements with the production model."""
    production_model = get_production_model(registry)
    production_score = sigmoid("margins[0]") if production_model else "double(NULL)"
    count_exprs = CONFUSION_CELLS | {
        "n_test": "count(*)",
        "n_disagree": f"count_if({predicted_class('score')} <> {predicted_class('rival')})",
    }

    def evaluate_batch(models: Sequence[LinearModel]) -> DataFrame:
        margins = _compute_margins([production_model or LinearModel(0.0, ()), *models])
        model_ids_sql = ", ".join(f"{model.model_id}L" for model in models)
        by_model = test_df.select(LABEL, margins.alias("margins")).selectExpr(
            f"{LABEL} AS outcome",
            f"{production_score} AS rival",
            f"posexplode(slice(margins, 2, {len(models)})) AS (place, own)",
        )
        scored = with_columns(
            by_model,
            {"model_id": f"array({model_ids_sql})[place]", "score": sigmoid("own")},
        )
        return aggregate(scored, ["model_id"], count_exprs)

    registered_models = map(LinearModel.from_row, registry.toLocalIterator())
    batch_counts = [
        evaluate_batch(models)
        for models in batched(registered_models, _MODELS_PER_PASS)
    ]
    counts = reduce(
        DataFrame.unionByName,
        batch_counts or [evaluate_batch([LinearModel(0.0, (), model_id=0)])],
    )
    all_model_counts = (
        registry.select("model_id")
        .join(counts, "model_id", "left")
        .fillna(0, list(count_exprs))
    )
    return with_columns(all_model_counts, CONFUSION_RATIOS).selectExpr(
        "model_id",
        f"{f'model_id = {production_model.model_id}L' if production_model else 'false'} AS is_production",
        "n_test",
        "accuracy",
        "f1_score",
        f"{meets_threshold('accuracy', threshold)} AS meets_threshold",
        f"{'n_disagree' if production_model else 'bigint(NULL)'} AS n_disagree",
    )
