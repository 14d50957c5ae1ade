"""Model training, tuning and comparison jobs. Models are never fitted on test rows or given future returns as features.

Jobs that accept ``dataset_dir`` can reuse the tables that ``training_dataset`` wrote there. If it is omitted, they
build their own dataset.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from datetime import date
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from signalframe.config import DEFAULTS, Settings
from signalframe.models import baselines
from signalframe.models.blocks import HistoryBlocks, TrainingBlocks
from signalframe.models.boosting import BoostedFit, TreeEnsemble, fit_boosted
from signalframe.models.linear import LinearModel
from signalframe.models.logistic import LogisticFit, fit_logistic
from signalframe.models.per_fund import (
    fit_fund_models,
    fit_history_models,
    retraining_report,
    score_by_fund,
)
from signalframe.models.scoring import LABEL, PREDICTION_COLUMNS
from signalframe.models.tuning import (
    Model,
    Tuned,
    blocks_in_folds,
    model_from_table,
    tune_blocks,
)
from signalframe.models.walk_forward import walk_forward
from signalframe.operators import trials
from signalframe.operators.features import MODEL_INPUTS
from signalframe.operators.history import DAY_KEY
from signalframe.operators.packed import (
    select_split,
    scaler_table,
    unpack_histories,
    with_fitted_scaler,
)
from signalframe.operators.scaling import invert_scaling
from signalframe.operators.splitting import TEST_FILTER, TRAIN_FILTER
from signalframe.plans import inputs
from signalframe.plans.features import SCALER, TRAINING_DATASET
from signalframe.plans.monitoring import drift_monitoring_run
from signalframe.runs import Run
from signalframe.sources.tables import read_table, create_small_table
from signalframe.sources.workspace import Workspace, cached, materialize

BEST_MODEL = "best_model"
CANDIDATES = "tuning_candidates"
TEST_PREDICTIONS = "test_predictions"
QUARTERS = (date(2021, 1, 1), date(2021, 4, 1), date(2021, 7, 1), date(2021, 10, 1))

_RETURN_TARGET = "future_return_30d"
_TRAINING_COLUMNS = (*DAY_KEY, "split", LABEL, _RETURN_TARGET, *MODEL_INPUTS)
_PREDICTED_DAY = (*DAY_KEY, LABEL, *PREDICTION_COLUMNS)


class Dataset(NamedTuple):
    """Standardized train and test sets, plus training blocks without and with cross-validation folds.

    Each field is evaluated lazily.
    """

    train: DataFrame
    test: DataFrame
    blocks: TrainingBlocks
    folded: TrainingBlocks


def train_logistic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    c: float = 1.0,
    dataset_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit the baseline logistic classifier on the pooled training set, save it, and score the test set."""
    workspace = Workspace(spark, output_dir).folder("logistic")
    dataset = load_standardized_dataset(workspace, data_dir, dataset_dir, settings)
    with dataset.blocks as blocks:
        [fitted_model] = fit_logistic(blocks, [LogisticFit(c)])
    model = LinearModel.from_table(
        workspace.save(fitted_model.to_table(spark), "model")
    )
    return model.score(dataset.test).select(*_PREDICTED_DAY)


def train_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    trees: int = 100,
    depth: int = 3,
    dataset_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit gradient-boosted trees on the pooled training set, save the model, and score the test set."""
    workspace = Workspace(spark, output_dir).folder("boosted_trees")
    dataset = load_standardized_dataset(workspace, data_dir, dataset_dir, settings)
    with dataset.blocks as blocks:
        [fitted_model] = fit_boosted(
            blocks, [BoostedFit(depth, trees, classic=True)], settings.training.seed
        )
    model = TreeEnsemble.from_table(
        workspace.save(fitted_model.to_table(spark), "model")
    )
    return model.score(dataset.test).select(*_PREDICTED_DAY)


def forward_return_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    dataset_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit a ridge regression of the 30-row forward return, save it, and predict that return for the test set."""
    workspace = Workspace(spark, output_dir).folder("forward_return")
    train, test, *_ = load_standardized_dataset(
        workspace, data_dir, dataset_dir, settings
    )
    if dataset_dir:
        train, test = (
            invert_scaling(df, workspace.load(SCALER), _RETURN_TARGET)
            for df in (train, test)
        )
    model = baselines.fit_and_save(
        baselines.build_ridge_regression(train, _RETURN_TARGET),
        train,
        workspace.path("model"),
    )
    predictions = baselines.add_regression_prediction(model, test, "predicted_return")
    return predictions.select(*DAY_KEY, _RETURN_TARGET, "predicted_return")


def train_best_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_id: str | None = None,
    dataset_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Cross-validate the configured grid for both model families, then refit and save the best candidate."""
    run = Run(Workspace(spark, output_dir), run_id)
    dataset = load_standardized_dataset(run.folder, data_dir, dataset_dir, settings)
    return save_tuning_results(
        tune_blocks(spark, dataset.folded, settings.training), run
    )


def logistic_penalty_path(
    spark: SparkSession,
    data_dir: str,
    *,
    dataset_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the regularization path: the logistic coefficients for every C value and penalty in the grid."""
    dataset = load_standardized_dataset(
        Workspace(spark), data_dir, dataset_dir, settings
    )
    param_grid = [
        LogisticFit(c, penalty)
        for c, penalty in product(
            settings.training.c_values, settings.training.penalties
        )
    ]
    with dataset.blocks as blocks:
        models = fit_logistic(blocks, param_grid)
    coefficients = (
        (float(params.c), params.penalty, name, value)
        for params, model in zip(param_grid, models, strict=True)
        for name, value in [
            ("intercept", model.intercept),
            *((term.feature, term.weight) for term in model.terms),
        ]
    )
    return create_small_table(
        spark,
        coefficients,
        "c_value DOUBLE, penalty STRING, term STRING, coefficient DOUBLE",
    )


def walk_forward_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    quarters: Sequence[date] = QUARTERS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backtest the pooled classifier, retraining it each quarter on earlier data only."""
    features = inputs.build_split_features(
        _materialize_history(spark, data_dir), settings
    ).select(*_TRAINING_COLUMNS)
    return materialize(
        walk_forward(features, quarters, settings.monitoring.accuracy_threshold)
    )


def per_fund_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit and save one classifier per fund that has both classes, and use it to score that fund's test rows."""
    workspace = Workspace(spark, output_dir)
    with _cache_training_features(
        inputs.load_split_features(spark, data_dir, settings)
    ) as features:
        models = workspace.save(
            fit_fund_models(features.filter(TRAIN_FILTER)), "fund_models"
        )
        return workspace.save(
            score_by_fund(features.filter(TEST_FILTER), models).select(*_PREDICTED_DAY),
            "fund_predictions",
        )


def triggered_retraining(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_id: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Retrain only the funds flagged by monitoring, using the updated prices, and validate the new models.

    Each new model is saved with its scaler and versioned by the run ID.
    """
    run = Run(Workspace(spark, output_dir), run_id)
    decisions = drift_monitoring_run(
        spark, data_dir, run.workspace.root, settings=settings
    )
    flagged_funds = run.folder.save(
        decisions.filter("retrain").select("fund_id", "reason"), "flagged_funds"
    )
    prices = inputs.load_merged_prices(spark, data_dir).join(
        flagged_funds, "fund_id", "left_semi"
    )
    with cached(inputs.pack_split_histories(prices, settings, LABEL)) as histories:
        models = run.record(
            fit_history_models(select_split(histories, "train")), "fund_model_versions"
        )
        report = retraining_report(
            flagged_funds, histories, models, settings.monitoring.accuracy_threshold
        )
        return run.record(report, "retraining_log")


def select_best_model(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select the best candidate in each logged tuning run based on its fold scores."""
    tuning_trials = read_table(spark, data_dir, "tuning_trials")
    return trials.select_best_candidates(
        trials.compute_candidate_scores(tuning_trials, settings.training.cv_folds)
    )


def candidate_leaderboard(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare candidates across all logged tuning runs to show which are worth keeping in the grid."""
    tuning_trials = read_table(spark, data_dir, "tuning_trials")
    return trials.build_leaderboard(
        trials.compute_candidate_scores(tuning_trials, settings.training.cv_folds)
    )


def save_tuning_results(tuning_result: Tuned, run: Run) -> DataFrame:
    """Save the tuning scores and the best model under the run, and return the candidates."""
    run.record(tuning_result.fold_scores, "tuning_fold_scores")
    run.folder.save(tuning_result.model.to_table(run.folder.spark), BEST_MODEL)
    return run.record(tuning_result.candidates, CANDIDATES)


def fit_and_evaluate(
    dataset: Dataset, run: Run, params: LogisticFit = LogisticFit()
) -> DataFrame:
    """Fit and save the run's model, then score the test set. An empty training set yields a model with no terms.

    Emptiness is checked on the run's saved scaler to avoid computing the training set just for that check.
    """
    model = LinearModel(0.0, ())
    if not run.folder.load(SCALER).isEmpty():
        with dataset.blocks as blocks:
            [model] = fit_logistic(blocks, [params])
    run.folder.save(model.to_table(run.folder.spark), BEST_MODEL)
    return record_test_predictions(dataset.test, run)


def load_model(run: Run) -> Model:
    return model_from_table(run.folder.load(BEST_MODEL))


def record_test_predictions(df: DataFrame, run: Run) -> DataFrame:
    """Score the standardized test rows with the run's saved model and record the predictions."""
    return run.record(
        load_model(run).score(df.filter(TEST_FILTER)).select("split", *_PREDICTED_DAY),
        TEST_PREDICTIONS,
    )


def load_standardized_dataset(
    workspace: Workspace, data_dir: str, dataset_dir: str | None, settings: Settings
) -> Dataset:
    """Load or build the standardized train and test sets, saving the scaler in ``workspace`` alongside the model."""
    if dataset_dir is None:
        return build_standardized_dataset(
            inputs.load_training_prices(workspace.spark, data_dir), workspace, settings
        )
    dataset_workspace = Workspace(workspace.spark, dataset_dir)
    if dataset_workspace.root != workspace.root:
        workspace.save(dataset_workspace.load(SCALER), SCALER)
    df = dataset_workspace.load(TRAINING_DATASET)
    train = df.filter(TRAIN_FILTER)
    cv_blocks = blocks_in_folds(train, MODEL_INPUTS, settings.training.cv_folds)
    return Dataset(
        train, df.filter(TEST_FILTER), TrainingBlocks(train, MODEL_INPUTS), cv_blocks
    )


def build_standardized_dataset(
    history: DataFrame, workspace: Workspace, settings: Settings
) -> Dataset:
    """Build the dataset columns that models need from current prices, and save the scaler in ``workspace``.

    Only the packed histories are materialized; each consumer computes the features from them. If the workspace is
    persistent, the unpacked rows are also saved for later jobs to reuse.
    """
    packed_histories = with_fitted_scaler(
        inputs.pack_split_histories(history, settings, LABEL, _RETURN_TARGET)
    )
    saved_histories = Workspace(workspace.spark).save_compact(
        packed_histories, "histories"
    )
    workspace.save(scaler_table(saved_histories), SCALER)
    if not workspace.is_scratch:
        workspace.save(
            unpack_histories(saved_histories), TRAINING_DATASET, partition_by=["split"]
        )
    train = select_split(saved_histories, "train")
    test = select_split(saved_histories, "test")
    return Dataset(
        unpack_histories(train),
        unpack_histories(test),
        HistoryBlocks(train),
        HistoryBlocks(train, settings.training.cv_folds),
    )


def _materialize_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(inputs.load_prices(spark, data_dir).drop("original_label"))


def _cache_training_features(split: DataFrame) -> AbstractContextManager[DataFrame]:
    """Cache the features, preserving their partitioning by fund so that scaling needs no shuffle."""
    return cached(split.select(*_TRAINING_COLUMNS))
