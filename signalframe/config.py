"""Job settings. Defaults are defined here and can be overridden by a TOML file with one table per section."""

import tomllib
from collections.abc import Iterable
from dataclasses import dataclass, fields, replace
from datetime import date
from typing import Self

SCORING_METRICS = ("roc_auc", "accuracy", "precision_score", "recall_score", "f1_score")

# Elastic net mixing ratio per penalty: the weight of the L1 term. The rest goes to L2 (half the sum of squares).
L1_RATIOS = {"l1": 1.0, "l2": 0.0, "elasticnet": 0.5}


@dataclass(frozen=True)
class IngestionConfig:
    """Inclusive date range to ingest. If ``end`` is unset, each price's fetch date is its upper bound."""

    start: date = date(2019, 1, 1)
    end: date | None = None


@dataclass(frozen=True)
class RulesConfig:
    """Buy rule thresholds. Changes and margins are fractions of the price."""

    rsi_oversold: float = 30.0
    rsi_recovered: float = 35.0
    rsi_overbought: float = 70.0
    dip_fall: float = -0.05
    dip_rebound: float = 0.02
    support_margin: float = 0.02
    support_rsi: float = 50.0
    uptrend_gain: float = 0.02


@dataclass(frozen=True)
class TrainingConfig:
    """Train/test split, hyperparameter grids for both model families, and model selection settings."""

    train_share: float = 0.8
    c_values: tuple[float, ...] = (0.001, 0.01, 0.1, 1, 10, 100)
    penalties: tuple[str, ...] = ("l1", "l2", "elasticnet")
    tree_counts: tuple[int, ...] = (100, 200, 300)
    tree_depths: tuple[int, ...] = (3, 4, 5, 6)
    cv_folds: int = 5
    scoring_metric: str = "roc_auc"
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 < self.train_share < 1:
            raise ValueError("train_share must lie between 0 and 1")
        if self.cv_folds < 2:
            raise ValueError("cv_folds must be at least 2")
        if not all(1 <= depth <= 16 for depth in self.tree_depths):
            raise ValueError("tree_depths must lie from 1 to 16")
        if self.scoring_metric not in SCORING_METRICS:
            raise ValueError(f"scoring_metric must be one of {SCORING_METRICS}")
        if not set(self.penalties) <= set(L1_RATIOS):
            raise ValueError(f"penalties must be among {tuple(L1_RATIOS)}")


@dataclass(frozen=True)
class MonitoringConfig:
    """Thresholds for detecting low model accuracy and distribution drift.

    The default ``ks_coefficient`` gives the Kolmogorov-Smirnov test a significance level of 5 percent. The retraining
    loop evaluates a model's accuracy on a fund only once ``min_outcomes`` outcomes are available.
    """

    accuracy_threshold: float = 0.8
    period_start: date = date(2021, 10, 1)
    ks_coefficient: float = 1.358
    rolling_predictions: int = 50
    min_outcomes: int = 20


@dataclass(frozen=True)
class Settings:
    """Top-level container for all configuration sections."""

    ingestion: IngestionConfig = IngestionConfig()
    rules: RulesConfig = RulesConfig()
    training: TrainingConfig = TrainingConfig()
    monitoring: MonitoringConfig = MonitoringConfig()

    def override(self, section: str, **values: object) -> Self:
        """Return a copy with the given values overridden in one section. ``None`` values are ignored."""
        _validate_setting_names([section], self)
        _validate_setting_names(values, getattr(self, section))
        overrides = {name: value for name, value in values.items() if value is not None}
        return replace(self, **{section: replace(getattr(self, section), **overrides)})


DEFAULTS = Settings()


def load_settings(path: str) -> Settings:
    """Load settings from a TOML file. Omitted settings keep their defaults; unknown names raise ``ValueError``."""
    with open(path, "rb") as file:
        raw_config = tomllib.load(file)
    settings = DEFAULTS
    for section, entries in raw_config.items():
        values = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in entries.items()
        }
        settings = settings.override(section, **values)
    return settings


def _validate_setting_names(names: Iterable[str], section: object) -> None:
    unknown = sorted(set(names) - {field.name for field in fields(section)})
    if unknown:
        raise ValueError(f"unknown settings: {', '.join(unknown)}")
