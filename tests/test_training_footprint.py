"""Tests that training does not materialize the feature table, which is much larger than the price table."""

from datetime import datetime

import pytest

from signalframe import DEFAULTS
from signalframe.models.linear import LinearModel
from signalframe.operators.features import MODEL_INPUTS
from signalframe.plans import inputs, training
from signalframe.plans.catalog import JOBS
from signalframe.sources.tables import SCHEMAS, read_table, create_small_table
from signalframe.streaming.retraining import RetrainingLoop
from tests.support.footprint import (
    cached_bytes,
    feature_copies,
    count_shuffled_rows,
    write_small_market,
    without_automatic_broadcasts,
)
from tests.support.rows import write_tables

TRAIN_INPUT_BYTES = 432 * len(MODEL_INPUTS) * 8


@pytest.mark.parametrize(
    ("name", "n_rows", "kept"),
    [
        ("forward_return_model", 108, []),
        ("training_dataset", 540, ["saved"]),
        ("train_and_serve", 0, ["cached"]),
        ("logistic_penalty_path", 990, []),
        ("train_logistic", 108, []),
    ],
)
def test_features_are_materialized_only_as_job_output(
    spark, tmp_path, name, n_rows, kept
):
    """Serving caches features for new dates only."""
    with feature_copies(spark) as copies:
        assert JOBS[name](spark, write_small_market(tmp_path)).count() == n_rows
    assert copies == kept


def test_boosted_trees_do_not_materialize_features(spark, tmp_path):
    with feature_copies(spark) as copies:
        assert (
            training.train_boosted_trees(
                spark, write_small_market(tmp_path), trees=2
            ).count()
            == 108
        )
    assert copies == []


def test_penalty_path_caches_fraction_of_input_size(spark, tmp_path):
    with cached_bytes(spark) as sizes:
        training.logistic_penalty_path(spark, write_small_market(tmp_path))
    assert 0 < max(sizes) < TRAIN_INPUT_BYTES / 8


@pytest.mark.parametrize("lasting", [False, True])
def test_logistic_fit_caches_fraction_of_input_size(
    spark, tmp_path, workspace, lasting
):
    with cached_bytes(spark) as sizes:
        training.train_logistic(
            spark, write_small_market(tmp_path), workspace.root if lasting else None
        )
    assert 0 < max(sizes) < TRAIN_INPUT_BYTES / 8


def test_retraining_loop_does_not_materialize_features(spark, tmp_path, workspace):
    data_dir = write_small_market(tmp_path)
    loop = RetrainingLoop(
        inputs.open_price_store(spark, data_dir, workspace.root),
        LinearModel(-5.0, (), model_id=1),
    )
    misclassified_df = create_small_table(
        spark, [(0, 1, 1, datetime(2021, 9, 1), 0.0, 1)] * 30, SCHEMAS["prediction_log"]
    )
    with feature_copies(spark) as copies:
        loop.process(read_table(spark, data_dir, "price_updates"), misclassified_df, 0)
    assert loop.decisions().first().new_accuracy is not None
    assert copies == []


def test_triggered_retraining_does_not_materialize_features(spark, tmp_path):
    misclassified = [
        (index, 1, 1, datetime(2021, 11, 1), 0.0, 1) for index in range(30)
    ]
    data_dir = write_tables(
        tmp_path / "logged",
        {"prediction_log": misclassified},
        base=write_small_market(tmp_path),
    )
    with feature_copies(spark) as copies:
        report_df = training.triggered_retraining(spark, data_dir)
    assert report_df.select("fund_id", "status", "n_train", "n_test").collect() == [
        (1, "retrained", 144, 36)
    ]
    assert copies == []


def test_boosted_trees_cache_bins_instead_of_raw_features(spark, tmp_path):
    with cached_bytes(spark) as sizes:
        training.train_boosted_trees(spark, write_small_market(tmp_path), trees=2)
    assert sizes and max(sizes) < TRAIN_INPUT_BYTES / 4


def test_logistic_fit_shuffles_prices_once_without_shuffling_scaler(spark, tmp_path):
    data_dir = write_small_market(tmp_path)
    with without_automatic_broadcasts(spark):
        assert (
            count_shuffled_rows(
                spark, lambda: training.train_logistic(spark, data_dir).collect()
            )
            < 720 + 10
        )


def test_tuning_does_not_shuffle_features_or_individual_scores(spark, tmp_path):
    settings = DEFAULTS.override(
        "training", c_values=(1,), penalties=("l2",), tree_counts=(5,), tree_depths=(2,)
    )
    data_dir = write_small_market(tmp_path)
    with without_automatic_broadcasts(spark):
        assert (
            count_shuffled_rows(
                spark,
                lambda: training.train_best_model(spark, data_dir, settings=settings),
            )
            < 720 + 100
        )
