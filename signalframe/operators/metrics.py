"""Binary classification metrics for rows with a ``score`` (probability of class 1) and an ``outcome`` of 1 or 0."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from signalframe.functions.numeric import (
    is_true,
    double_literal,
    safe_divide,
    fast_round,
)
from signalframe.operators.ordering import running_totals, sliced_running_totals
from signalframe.operators.quantiles import build_sketch, sketch_points
from signalframe.operators.relational import aggregate, with_columns

DECISION_THRESHOLD = 0.5


def predicted_class(score: str) -> str:
    return f"int({score} >= {double_literal(DECISION_THRESHOLD)})"


CONFUSION_CELLS = {
    "tp": f"count_if({predicted_class('score')} = 1 AND outcome = 1)",
    "fp": f"count_if({predicted_class('score')} = 1 AND outcome = 0)",
    "tn": f"count_if({predicted_class('score')} = 0 AND outcome = 0)",
    "fn": f"count_if({predicted_class('score')} = 0 AND outcome = 1)",
}
CONFUSION_RATIOS = {
    "accuracy": safe_divide("tp + tn", "tp + fp + tn + fn"),
    "precision_score": safe_divide("tp", "tp + fp"),
    "recall_score": safe_divide("tp", "tp + fn"),
    "f1_score": safe_divide("2 * tp", "2 * tp + fp + fn"),
}

_CLASS_COUNTS = {
    "positives": "count_if(outcome = 1)",
    "negatives": "count_if(outcome = 0)",
}

# Mann-Whitney U formulation: for each positive, count the negatives with a lower score, with ties counting as half.
_ROC_AUC_EXPR = safe_divide(
    "sum(positives * (running_negatives - negatives / 2))",
    "double(sum(positives)) * sum(negatives)",
)


def meets_threshold(accuracy: str, threshold: float) -> str:
    """Return a SQL predicate for ``accuracy >= threshold`` that is false when accuracy is null."""
    return is_true(f"{accuracy} >= {double_literal(threshold)}")


def evaluate(
    predictions: DataFrame, keys: Sequence[str], decimals: int = 6
) -> DataFrame:
    """Compute ``n_rows``, the confusion matrix, its derived metrics and ``roc_auc`` per group.

    ROC AUC uses scores rounded to ``decimals``, which bounds the number of distinct scores regardless of group size.
    """
    counts_by_score = aggregate(
        with_columns(predictions, {"level": fast_round("score", decimals)}),
        [*keys, "level"],
        CONFUSION_CELLS | _CLASS_COUNTS,
    )
    confusion_sums = {cell: f"sum({cell})" for cell in CONFUSION_CELLS}
    cumulative = running_totals(counts_by_score, keys, "level", ["negatives"])
    totals = aggregate(
        cumulative,
        keys,
        {
            "n_rows": "sum(positives + negatives)",
            **confusion_sums,
            "roc_auc": _ROC_AUC_EXPR,
        },
    )
    return with_columns(totals, CONFUSION_RATIOS)


def exact_roc_auc(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute exact ROC AUC for groups of any size, without rounding or binning scores."""
    return _compute_roc_auc(predictions, keys, sliced_running_totals)


def sketched_roc_auc(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Approximate ROC AUC to within about 0.004 using one quantile sketch per class, even for tightly clustered scores."""
    sketch_exprs = ", ".join(
        build_sketch(f"IF(outcome = {outcome}, score, NULL)") for outcome in (0, 1)
    )
    sketches = aggregate(
        predictions, keys, {"summaries": f"array({sketch_exprs})"}
    ).selectExpr(
        *keys,
        "summaries[1].n AS positive_size",
        "summaries[0].n AS negative_size",
        "posexplode_outer(summaries) AS (outcome, summary)",
    )
    group_keys = [*keys, "positive_size", "negative_size"]
    quantile_scores = sketches.selectExpr(
        *group_keys, "outcome", f"explode({sketch_points('summary')}) AS score"
    )
    return _compute_roc_auc(quantile_scores, group_keys, running_totals).selectExpr(
        *keys, "positive_size AS n_positive", "negative_size AS n_negative", "roc_auc"
    )


def roc_curve(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the ROC and precision-recall curves, using each distinct score as a decision threshold."""
    counts_by_score = aggregate(predictions, [*keys, "score"], _CLASS_COUNTS)
    return sliced_running_totals(
        counts_by_score, keys, "score", list(_CLASS_COUNTS)
    ).selectExpr(
        *keys,
        "score AS threshold",
        "total_positives - running_positives + positives AS true_positives",
        "total_negatives - running_negatives + negatives AS false_positives",
        f"{safe_divide('true_positives', 'total_positives')} AS recall_score",
        f"{safe_divide('false_positives', 'total_negatives')} AS false_positive_rate",
        f"{safe_divide('true_positives', 'true_positives + false_positives')} AS precision_score",
    )


def _compute_roc_auc(
    predictions: DataFrame,
    keys: Sequence[str],
    add_running_totals: Callable[..., DataFrame],
) -> DataFrame:
    cumulative = add_running_totals(
        aggregate(predictions, [*keys, "score"], _CLASS_COUNTS),
        keys,
        "score",
        ["negatives"],
    )
    return aggregate(
        cumulative,
        keys,
        {
            "n_positive": "sum(positives)",
            "n_negative": "sum(negatives)",
            "roc_auc": _ROC_AUC_EXPR,
        },
    )
