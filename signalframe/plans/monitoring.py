"""Jobs for monitoring served model performance and flagging funds for retraining."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from signalframe.config import DEFAULTS, Settings
from signalframe.operators import metrics, monitoring
from signalframe.operators.drift import detect_fund_drift
from signalframe.operators.relational import with_columns
from signalframe.plans import inputs
from signalframe.sources.tables import read_table
from signalframe.sources.workspace import Workspace


def classification_metrics(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each served model's confusion matrix, accuracy, precision, recall and F1, and check the accuracy threshold."""
    prediction_log = read_table(spark, data_dir, "prediction_log")
    return monitoring.build_model_scorecard(
        prediction_log, settings.monitoring.accuracy_threshold
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each served model's exact area under the ROC curve."""
    return metrics.exact_roc_auc(inputs.predictions(spark, data_dir), ["model_id"])


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each served model's full ROC and precision-recall curves for decision threshold selection."""
    return metrics.roc_curve(inputs.predictions(spark, data_dir), ["model_id"])


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate ROC AUC for each served model and month."""
    predictions = with_columns(
        inputs.predictions(spark, data_dir), monitoring.SERVED_MONTH
    )
    return metrics.sketched_roc_auc(predictions, ["model_id", "month_start"])


def performance_monitor(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the monthly accuracy of each fund's served predictions and flag months below the threshold."""
    return monitoring.compute_monthly_accuracy(
        inputs.predictions(spark, data_dir), settings.monitoring.accuracy_threshold
    )


def rolling_accuracy_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Save an alert each time a fund's rolling accuracy drops below the threshold."""
    window_size = settings.monitoring.rolling_predictions
    threshold = settings.monitoring.accuracy_threshold
    alerts = monitoring.find_rolling_accuracy_alerts(
        inputs.predictions(spark, data_dir), window_size, threshold
    )
    return Workspace(spark, output_dir).save(alerts, "accuracy_alerts")


def label_served_predictions(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Label each prediction with the rule-based signal as of serving time, to monitor the models against the rules."""
    prediction_log = read_table(spark, data_dir, "prediction_log")
    return monitoring.label_predictions(
        prediction_log, inputs.load_signals(spark, data_dir, settings)
    )


def drift_monitoring_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    period_start: date | None = None,
    accuracy_threshold: float | None = None,
    ks_coefficient: float | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Flag funds for retraining based on drift in daily price changes and the accuracy of served predictions.

    The period start and thresholds default to the values in ``settings``. Results and alerts are saved per period,
    so rerunning a period does not create duplicate alerts.
    """
    settings = settings.override(
        "monitoring",
        period_start=period_start,
        accuracy_threshold=accuracy_threshold,
        ks_coefficient=ks_coefficient,
    )
    workspace = Workspace(spark, output_dir)
    config = settings.monitoring

    def save_for_period(df: DataFrame, table_name: str) -> DataFrame:
        return workspace.record(df, table_name, period_start=config.period_start)

    signals = inputs.load_signals(spark, data_dir, settings)
    drift_results = detect_fund_drift(
        signals,
        ["price_change"],
        inputs.in_monitoring_period(settings),
        config.ks_coefficient,
    )
    predictions = inputs.predictions(spark, data_dir).filter(
        inputs.in_monitoring_period(settings, "served_at")
    )
    accuracy = monitoring.compute_group_accuracy(
        predictions, ["fund_id"], config.accuracy_threshold
    )
    decisions = monitoring.decide_retraining(
        save_for_period(drift_results, "drift_results"),
        save_for_period(accuracy, "performance_results"),
    )
    save_for_period(
        decisions.filter("retrain").select("fund_id", "reason"), "retrain_alerts"
    )
    return decisions
