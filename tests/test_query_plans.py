"""Tests for the physical plan properties that jobs rely on to scale."""

import re

import pytest

from signalframe.plans import (
    drift,
    features,
    monitoring,
    prices,
    reports,
    serving,
    signals,
)


@pytest.fixture
def plan(spark, sample_dir, capsys):
    def explain(job, condition="true"):
        job(spark, sample_dir).filter(condition).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan_text, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan_text, re.MULTILINE))


@pytest.mark.parametrize(
    "job",
    [signals.rule_flags, features.multi_horizon_features, features.temporal_split],
)
def test_daily_windows_share_one_shuffle_and_sort_after_deduplication(plan, job):
    plan_text = plan(job)
    assert count_plan_nodes(plan_text, "Exchange") == 2
    assert count_plan_nodes(plan_text.partition("REPARTITION_BY_NUM")[2], "Sort") == 1
    assert "Python" not in plan_text


@pytest.mark.parametrize(
    "job",
    [
        prices.data_quality_report,
        features.label_distribution,
        drift.drift_test,
        drift.injected_drift_detection,
    ],
)
def test_per_fund_reports_add_no_shuffle(plan, job):
    assert count_plan_nodes(plan(job), "Exchange") == 2


def test_drift_test_ranks_values_without_pre_aggregation(plan):
    assert count_plan_nodes(plan(drift.drift_test), "HashAggregate") == 2


def test_model_comparison_skips_rolling_variance(plan):
    assert "var_pop" not in plan(serving.compare_registered_models)


def test_scaler_reuse_skips_rolling_variance(plan):
    assert "var_pop" not in plan(features.scaler_reuse)


def test_deduplication_and_daily_top_n_apply_limits_before_shuffle(plan):
    assert re.findall(
        r"row_number\(\), (\d+), Partial", plan(reports.daily_top_signals)
    ) == ["1", "10"]


def test_scan_uses_predicate_pushdown_and_column_pruning(plan):
    plan_text = plan(signals.rolling_levels, "fund_id = 7")
    assert re.search(r"PushedFilters: .*EqualTo\(fund_id,7\)", plan_text)
    assert "original_label" not in plan_text


def test_unused_features_are_not_computed(plan):
    assert "var_pop" in plan(features.technical_features)
    assert "var_pop" not in plan(features.cleaning_report)


@pytest.mark.parametrize(
    "job",
    [
        signals.tick_signals,
        features.tick_features,
        prices.price_revisions,
        monitoring.roc_curve,
    ],
)
def test_unbounded_groups_are_split_across_window_partitions(plan, job):
    plan_text = plan(job)
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan_text)
    assert windows and all(
        "_block" in window or "_slice" in window for window in windows
    )
    assert "SinglePartition" not in plan_text


@pytest.mark.parametrize(
    "job",
    [
        prices.date_range_scan,
        prices.data_freshness,
        monitoring.label_served_predictions,
    ],
)
def test_lookups_use_equi_joins(plan, job):
    assert not re.search("NestedLoop|Cartesian", plan(job))
