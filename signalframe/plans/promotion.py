"""Jobs for registering a trained model, promoting it based on accuracy, and scoring new data."""

import logging

from pyspark.sql import DataFrame, SparkSession

from signalframe.config import DEFAULTS, Settings
from signalframe.models.linear import get_production_model
from signalframe.models.scoring import PREDICTION_COLUMNS, add_prediction
from signalframe.operators.features import MODEL_INPUTS
from signalframe.operators.history import DAY_KEY
from signalframe.operators.metrics import meets_threshold
from signalframe.operators.relational import aggregate, with_columns
from signalframe.operators.scaling import apply_scaler
from signalframe.plans import features, inputs, training
from signalframe.runs import Run, Stage
from signalframe.sources.tables import read_table, create_small_table
from signalframe.sources.workspace import Workspace, cached

_SERVING_VERSIONS_TABLE = "serving_versions"

_log = logging.getLogger(__name__)


def train_and_serve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_id: str | None = None,
    dataset_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit the logistic classifier, promote it for funds where it meets the accuracy threshold, and score new dates.

    Rerunning with the same ``output_dir`` and ``run_id`` does not refit or re-register the model.
    """
    run = Run(Workspace(spark, output_dir), run_id)

    def train_model() -> None:
        dataset = training.load_standardized_dataset(
            run.folder, data_dir, dataset_dir, settings
        )
        training.fit_and_evaluate(dataset, run)

    run.execute([Stage("train", [train_model])])
    predictions = serve_trained_model(
        spark, data_dir, run.workspace.root, run_id=run.run_id, settings=settings
    )
    return predictions.drop("version")


def serve_trained_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    *,
    run_id: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score new dates in ``price_updates`` with a previous run's model for funds where it meets the accuracy threshold.

    The run must come from ``deployment_run``, ``train_and_serve`` or ``tracked_training_run``. Its model and scaler are
    registered once, with the run ID as their version. Other funds fall back to the production model, or get null
    predictions if there is none. Accuracy below the threshold logs a warning but does not fail the job.
    """
    run = Run(Workspace(spark, output_dir), run_id)
    candidate_model = training.load_model(run)
    production_model = get_production_model(
        read_table(spark, data_dir, "model_registry")
    )
    fallback_version = (
        f"'production-{production_model.model_id}'" if production_model else "NULL"
    )
    promotion_exprs = {
        "promoted": meets_threshold(
            "test_accuracy", settings.monitoring.accuracy_threshold
        )
    }
    version_exprs = {"version": f"IF(promoted, '{run.run_id}', {fallback_version})"}

    def register_model() -> None:
        artifact_paths = [
            (run.folder.path(training.BEST_MODEL), run.folder.path(features.SCALER))
        ]
        version_entry = create_small_table(
            spark, artifact_paths, "model_path STRING, scaler_path STRING"
        )
        run.record(
            with_columns(version_entry, {"registered_at": "current_timestamp()"}),
            "model_versions",
        )
        test_predictions = run.recorded(training.TEST_PREDICTIONS)
        test_metrics = aggregate(
            test_predictions,
            ["fund_id"],
            {"n_test": "count(*)", "test_accuracy": "avg(int(predicted = buy))"},
        )
        if (
            n_below_threshold := run.record(
                with_columns(test_metrics, promotion_exprs | version_exprs),
                _SERVING_VERSIONS_TABLE,
            )
            .filter("NOT promoted")
            .count()
        ):
            _log.warning(
                "run %s: the model misses the accuracy gate for %d funds",
                run.run_id,
                n_below_threshold,
            )

    run.execute([Stage("register", [register_model])])
    new_features = inputs.load_new_day_features(spark, data_dir).join(
        run.recorded(_SERVING_VERSIONS_TABLE), "fund_id", "left"
    )
    with cached(
        with_columns(
            new_features.fillna({"n_test": 0, "promoted": False}), version_exprs
        )
    ) as scoring_df:
        candidate_scores = candidate_model.score(
            apply_scaler(
                scoring_df.filter("promoted"),
                run.folder.load(features.SCALER),
                MODEL_INPUTS,
            )
        )
        fallback_scores = add_prediction(
            scoring_df.filter("NOT promoted"),
            production_model.probability() if production_model else "double(NULL)",
        )
        columns = [
            *DAY_KEY,
            "n_test",
            "test_accuracy",
            "promoted",
            *PREDICTION_COLUMNS,
            "version",
        ]
        return run.record(
            candidate_scores.select(columns).union(fallback_scores.select(columns)),
            "served_predictions",
        )
