"""Monitor served predictions and decide which funds need model retraining."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from signalframe.functions.numeric import is_true, double_literal
from signalframe.functions.text import month_start
from signalframe.functions.windows import Series
from signalframe.operators.long_series import apply_in_blocks
from signalframe.operators.lookups import join_as_of
from signalframe.operators.metrics import (
    CONFUSION_CELLS,
    CONFUSION_RATIOS,
    meets_threshold,
    predicted_class,
)
from signalframe.operators.relational import aggregate, with_columns
from signalframe.operators.skew import deduplicate_rows

SERVED_MONTH = {"month_start": month_start("served_at")}

_IS_VALID_SCORE = "score BETWEEN 0 AND 1"
_IS_VALID_PREDICTION = f"{_IS_VALID_SCORE} AND outcome IN (0, 1)"
_IS_CORRECT = f"{predicted_class('score')} = outcome"


def get_valid_predictions(prediction_log: DataFrame) -> DataFrame:
    """Return deduplicated predictions with a score in [0, 1] and a 0/1 outcome. Supports batch and streaming input."""
    return deduplicate_rows(prediction_log.filter(_IS_VALID_PREDICTION))


def compute_group_accuracy(
    predictions: DataFrame, keys: Sequence[str], threshold: float
) -> DataFrame:
    """Compute prediction counts, accuracy and a below-threshold flag per group. Supports batch and streaming input."""
    counts = aggregate(
        predictions,
        keys,
        {"n_predictions": "count(*)", "n_correct": f"count_if({_IS_CORRECT})"},
    )
    return counts.selectExpr(
        "*",
        "n_correct / n_predictions AS accuracy",
        f"accuracy < {double_literal(threshold)} AS below_threshold",
    )


def build_model_scorecard(prediction_log: DataFrame, threshold: float) -> DataFrame:
    """Compute each model's invalid row count, confusion matrix, derived metrics and accuracy threshold check."""
    cleaned = prediction_log.selectExpr(
        "prediction_id",
        "model_id",
        f"IF({_IS_VALID_PREDICTION}, score, NULL) AS score",
        "outcome",
    )
    counts = aggregate(
        cleaned.distinct(),
        ["model_id"],
        {"n_unusable": "count(*) - count(score)"} | CONFUSION_CELLS,
    )
    threshold_check = {
        "meets_threshold": meets_threshold(CONFUSION_RATIOS["accuracy"], threshold)
    }
    return with_columns(counts, CONFUSION_RATIOS | threshold_check)


def compute_monthly_accuracy(predictions: DataFrame, threshold: float) -> DataFrame:
    """Compute each fund's monthly accuracy and the number of consecutive calendar months below the threshold."""
    series = Series(order=("month_start",))
    monthly_accuracy = compute_group_accuracy(
        with_columns(predictions, SERVED_MONTH), series.identity, threshold
    )
    previous_low_month = series.lag("IF(below_threshold, month_start, NULL)")
    flagged = with_columns(
        monthly_accuracy,
        {"continues": f"add_months({previous_low_month}, 1) <=> month_start"},
    )
    streak_start = series.running("max(IF(continues, NULL, month_start))")
    streak_length = (
        f"IF(below_threshold, int(months_between(month_start, {streak_start})) + 1, 0)"
    )
    return with_columns(flagged, {"months_below": streak_length}).drop(
        "continues", "n_correct"
    )


def find_rolling_accuracy_alerts(
    predictions: DataFrame, window_size: int, threshold: float
) -> DataFrame:
    """Return predictions where a fund's rolling accuracy over ``window_size`` rows first drops below the threshold."""

    def add_rolling_accuracy(df: DataFrame, series: Series) -> DataFrame:
        accuracy = f"IF({series.row_index()} >= {window_size - 1}, {series.trailing('sum(hit)', window_size)} / {window_size}, NULL)"
        with_accuracy = with_columns(df, {"rolling_accuracy": accuracy})
        return with_columns(
            with_accuracy, {"previous_accuracy": series.lag("rolling_accuracy")}
        )

    prediction_series = Series(order=("served_at", "prediction_id"))
    hits = predictions.selectExpr(
        *prediction_series.identity, f"int({_IS_CORRECT}) AS hit"
    )
    threshold_literal = double_literal(threshold)
    return (
        apply_in_blocks(
            hits, prediction_series, add_rolling_accuracy, before=window_size
        )
        .filter(
            f"rolling_accuracy < {threshold_literal} AND NOT {is_true(f'previous_accuracy < {threshold_literal}')}"
        )
        .select("prediction_id", "fund_id", "served_at", "rolling_accuracy")
    )


def label_predictions(prediction_log: DataFrame, signals: DataFrame) -> DataFrame:
    """Label each prediction with the rule-based buy signal as of its serving date, and flag whether they agree."""
    predictions = prediction_log.selectExpr(
        "prediction_id",
        "model_id",
        "fund_id",
        "served_at",
        f"IF({_IS_VALID_SCORE}, {predicted_class('score')}, NULL) AS predicted",
    ).distinct()
    return join_as_of(
        predictions, signals, "prediction_id", "served_at", ["buy"]
    ).selectExpr(
        "prediction_id",
        "model_id",
        "fund_id",
        "price_date",
        "buy",
        "predicted",
        "predicted = buy AS agrees",
    )


def decide_retraining(drift: DataFrame, accuracy: DataFrame) -> DataFrame:
    """Flag funds for retraining on either drift or degraded accuracy. Each input has one row per fund."""
    fund_metrics = drift.select("fund_id", "ks_statistic", "drifted").join(
        accuracy, "fund_id", "full"
    )
    return fund_metrics.selectExpr(
        "fund_id",
        "ks_statistic",
        f"{is_true('drifted')} AS drifted",
        "coalesce(n_predictions, 0) AS n_predictions",
        "accuracy",
        f"{is_true('below_threshold')} AS degraded",
    ).selectExpr(
        "*",
        "drifted OR degraded AS retrain",
        "concat_ws('; ', IF(drifted, 'drift', NULL), IF(degraded, 'accuracy', NULL)) AS reason",
    )
