"""Tests for failure recovery, retries and idempotency of the batch jobs."""

from datetime import date
from pathlib import Path

import pytest
from signalframe.plans import features, inputs, monitoring
from signalframe.sources.tables import read_table
from tests.support.compare import assert_tables_equal


def test_rerunning_monitoring_period_does_not_duplicate_alerts(
    spark, sample_dir, workspace
):
    for options in (
        {},
        {"period_start": date(2021, 12, 1), "accuracy_threshold": 1.01},
        {},
    ):
        decisions_df = monitoring.drift_monitoring_run(
            spark, sample_dir, workspace.root, **options
        )
    alerts_df = workspace.load("retrain_alerts")
    assert_tables_equal(
        alerts_df.filter("period_start = '2021-10-01'").select("fund_id", "reason"),
        decisions_df.filter("retrain").select("fund_id", "reason"),
    )
    assert not alerts_df.filter("period_start = '2021-12-01'").isEmpty()
