"""Tests for the model impact of injected drift, against the standard jobs' SQL run on the drifted prices."""

from datetime import date, datetime

import pandas as pd
import pytest

from signalframe.plans.drift import drift_impact_run
from tests.support.compare import run_sql
from tests.support.rows import write_tables

DAY_KEY = ["fund_id", "price_date"]


def run_scenario(data_dir, labels_pdf):
    """Return each labelled day's predicted probability with its fund's accuracy, drift and retraining results."""
    pdf = labels_pdf.merge(run_sql(data_dir, "batch_score").to_pandas(), on=DAY_KEY)
    pdf["accuracy"] = (pdf.predicted == pdf.buy).groupby(pdf.fund_id).transform("mean")
    pdf = pdf.merge(
        run_sql(data_dir, "drift_test").to_pandas().query("feature == 'price_change'"),
        on="fund_id",
    )
    pdf = pdf.assign(
        degraded=pdf.accuracy < 0.8, retrain=pdf.drifted | (pdf.accuracy < 0.8)
    )
    return pdf.sort_values(DAY_KEY, ignore_index=True)


def test_only_drift_can_trigger_retraining_without_production_model(spark, tmp_path):
    prices = [
        (day, 1, date(2021, 10, day), None, 1.0, datetime(2021, 11, 1))
        for day in (1, 2)
    ]
    impact_df = drift_impact_run(
        spark, write_tables(tmp_path, {"nav_prices": prices}), share=1.0
    ).orderBy("price_date")
    assert impact_df.first()[2:] == (
        True,
        1.5,
        1,
        None,
        None,
        None,
        None,
        None,
        False,
        False,
        False,
        False,
    )
