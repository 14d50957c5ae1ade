"""Tests for settings files and the command-line interface."""

from datetime import date
from pathlib import Path

import pytest

from signalframe import DEFAULTS, load_settings
from signalframe.cli import main
from signalframe.plans.catalog import JOBS

ROOT = Path(__file__).parent.parent


def write_settings_file(output_dir, text):
    path = output_dir / "settings.toml"
    path.write_text(text)
    return str(path)


def test_settings_file_overrides_only_specified_keys(tmp_path):
    text = "[training]\ntree_depths = [2]\n[monitoring]\nperiod_start = 2022-01-01\n"
    settings = load_settings(write_settings_file(tmp_path, text))
    assert (settings.training.tree_depths, settings.monitoring.period_start) == (
        (2,),
        date(2022, 1, 1),
    )
    assert (settings.training.cv_folds, settings.rules) == (5, DEFAULTS.rules)


@pytest.mark.parametrize(
    "text",
    [
        "[trianing]",
        "[rules]\nrsi = 1",
        "[training]\ncv_folds = 1",
        "[training]\nscoring_metric = 'luck'",
    ],
)
def test_invalid_settings_raise_value_error(tmp_path, text):
    with pytest.raises(ValueError):
        load_settings(write_settings_file(tmp_path, text))


def test_example_settings_match_defaults():
    assert load_settings(str(ROOT / "settings.example.toml")) == DEFAULTS


def test_readme_lists_every_job():
    readme = (ROOT / "README.md").read_text()
    assert [name for name in JOBS if f"`{name}`" not in readme] == []


def test_cli_runs_job_with_settings_and_writes_result(spark, sample_dir, tmp_path):
    settings_path = write_settings_file(
        tmp_path, "[monitoring]\naccuracy_threshold = 0.0\n"
    )
    main(
        [
            "classification_metrics",
            sample_dir,
            "--settings",
            settings_path,
            "--result-dir",
            str(tmp_path / "result"),
        ]
    )
    rows = (
        spark.read.parquet(str(tmp_path / "result"))
        .filter("accuracy IS NOT NULL")
        .collect()
    )
    assert rows and all(row.meets_threshold for row in rows)
