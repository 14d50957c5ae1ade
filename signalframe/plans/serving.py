"""Jobs for batch scoring and validation of registered models."""

import logging

from pyspark.sql import DataFrame, SparkSession

from signalframe.config import DEFAULTS, Settings
from signalframe.models.linear import (
    compare_models,
    get_production_model,
    score_features,
)
from signalframe.models.scoring import LABEL, PREDICTION_COLUMNS, to_metrics_input
from signalframe.operators.history import DAY_KEY
from signalframe.operators.metrics import CONFUSION_RATIOS, evaluate, meets_threshold
from signalframe.operators.relational import spread
from signalframe.plans import inputs
from signalframe.runs import Run
from signalframe.sources.tables import read_table
from signalframe.sources.workspace import Workspace

_log = logging.getLogger(__name__)


def batch_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score every fund and day with the production model and save the predictions with the model ID."""
    model = get_production_model(read_table(spark, data_dir, "model_registry"))
    scored = score_features(model, inputs.load_features(spark, data_dir, settings))
    return Workspace(spark, output_dir).save(
        scored.select(*DAY_KEY, "model_id", *PREDICTION_COLUMNS), "predictions"
    )


def validate_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_id: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Validate the production model on each fund's test set.

    Accuracy below the threshold logs a warning but does not fail the job.
    """
    run = Run(Workspace(spark, output_dir), run_id)
    threshold = settings.monitoring.accuracy_threshold
    model = get_production_model(read_table(spark, data_dir, "model_registry"))
    scored = score_features(model, inputs.held_out(spark, data_dir, settings))
    predictions = run.record(
        scored.select(*DAY_KEY, "model_id", LABEL, *PREDICTION_COLUMNS),
        "validation_predictions",
    )
    metrics = evaluate(
        spread(to_metrics_input(predictions)), ["fund_id", "model_id"]
    ).selectExpr(
        "fund_id",
        "model_id",
        "n_rows AS n_test",
        *CONFUSION_RATIOS,
        "roc_auc",
        f"{meets_threshold('accuracy', threshold)} AS meets_threshold",
        f"IF(meets_threshold, '', format_string('accuracy %.4f is below {threshold}', accuracy)) AS warning_status",
    )
    saved_metrics = run.record(metrics, "validation_metrics")
    if n_below_threshold := saved_metrics.filter("NOT meets_threshold").count():
        _log.warning(
            "run %s: the model misses the accuracy of %s for %d funds",
            run.run_id,
            threshold,
            n_below_threshold,
        )
    return saved_metrics


def compare_registered_models(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare all registered models with the production model on the same pooled test set."""
    test_df = inputs.held_out(spark, data_dir, settings)
    return compare_models(
        read_table(spark, data_dir, "model_registry"),
        test_df,
        settings.monitoring.accuracy_threshold,
    )
