"""Jobs for tracking feature distributions and detecting drift."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from signalframe.config import DEFAULTS, Settings
from signalframe.functions.numeric import is_true, double_literal
from signalframe.models.linear import get_production_model
from signalframe.models.scoring import add_prediction
from signalframe.operators import distributions, drift
from signalframe.operators.features import MODEL_INPUTS
from signalframe.operators.history import DAY_KEY
from signalframe.operators.indicators import add_indicators
from signalframe.operators.packed import pack_histories, unpack_histories
from signalframe.operators.relational import aggregate
from signalframe.operators.signals import MAIN_INDICATORS
from signalframe.operators.splitting import TEST_FILTER
from signalframe.plans import inputs
from signalframe.sources.tables import read_table
from signalframe.sources.workspace import Workspace, cached


def feature_distribution(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the exact monthly distribution of the main indicators across all funds."""
    return distributions.compute_monthly_distribution(
        inputs.load_signals(spark, data_dir, settings), MAIN_INDICATORS
    )


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute approximate monthly quantiles of every model input across all funds."""
    return distributions.approx_monthly_quantiles(
        inputs.load_features(spark, data_dir, settings), MODEL_INPUTS
    )


def drift_test(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run a KS test on each fund's main indicators, comparing the monitoring period with earlier data."""
    signals = inputs.load_signals(spark, data_dir, settings)
    return drift.detect_fund_drift(
        signals,
        MAIN_INDICATORS,
        inputs.in_monitoring_period(settings),
        settings.monitoring.ks_coefficient,
    )


def pooled_drift_test(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run an exact KS test between the train and test splits, pooled across all funds."""
    split_features = inputs.load_split_features(spark, data_dir, settings)
    return drift.detect_pooled_drift(
        split_features, MAIN_INDICATORS, TEST_FILTER, settings.monitoring.ks_coefficient
    )


def approx_feature_drift(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check every model input for market-wide drift in the monitoring period, using an approximate KS statistic."""
    features = inputs.load_features(spark, data_dir, settings)
    return drift.detect_pooled_drift_approx(
        features,
        MODEL_INPUTS,
        inputs.in_monitoring_period(settings),
        settings.monitoring.ks_coefficient,
    )


def inject_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    share: float = 0.1,
    multiplier: float = 1.5,
    seed: int = 42,
) -> DataFrame:
    """Simulate drift by scaling the price in a random fraction of the price history rows."""
    drifted = drift.inject_drift(
        inputs.load_prices(spark, data_dir), share, multiplier, seed
    )
    return drifted.select(*DAY_KEY, "original_price", "selected", "navpu_value")


def injected_drift_detection(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: tuple[int, ...] = (0, 10, 50, 100),
    multiplier: float = 1.5,
    seed: int = 42,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Measure the drift test's sensitivity per fund by injecting drift into different percentages of its prices."""
    prices = inputs.load_price_histories(spark, data_dir)
    return drift.evaluate_detection_power(
        prices, percents, multiplier, seed, settings.monitoring.ks_coefficient
    )


def drift_impact_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    share: float = 0.1,
    multiplier: float = 1.5,
    seed: int = 42,
    period_start: date | None = None,
    accuracy_threshold: float | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Measure how injected drift affects the production model's accuracy and the retraining trigger.

    Drift is injected into the monitoring period only. Each day in it is scored on both clean and drifted prices, and
    both predictions are evaluated against the clean label. Per-fund results are saved; source prices are not modified.
    The clean and drifted histories are co-located in the same partitions, so only the period's scores need a join.
    """
    settings = settings.override(
        "monitoring", period_start=period_start, accuracy_threshold=accuracy_threshold
    )
    workspace = Workspace(spark, output_dir)
    config = settings.monitoring
    period_filter = inputs.in_monitoring_period(settings)
    model = get_production_model(read_table(spark, data_dir, "model_registry"))
    probability_expr = model.probability() if model else "double(NULL)"
    comparison_columns = ("price_change", "probability", "predicted")

    clean = inputs.load_signals(spark, data_dir, settings).selectExpr(
        *DAY_KEY, "navpu_value", "buy", "price_change AS clean_price_change"
    )
    drifted = add_indicators(
        drift.inject_drift(clean, share, multiplier, seed, among=period_filter)
    )

    def score_period(history: DataFrame, *columns: str) -> DataFrame:
        return add_prediction(
            unpack_histories(
                pack_histories(history.selectExpr(*DAY_KEY, *columns), period_filter)
            ),
            probability_expr,
        )

    def evaluate_funds(
        history: DataFrame, predictions: DataFrame, prefix: str
    ) -> DataFrame:
        drift_results = drift.detect_fund_drift(
            history, [f"{prefix}price_change"], period_filter, config.ks_coefficient
        )
        accuracy = aggregate(
            predictions, ["fund_id"], {"accuracy": f"avg(int({prefix}predicted = buy))"}
        )
        below_threshold = is_true(
            f"accuracy < {double_literal(config.accuracy_threshold)}"
        )
        decisions = accuracy.join(
            drift_results.select("fund_id", "ks_statistic", "drifted"), "fund_id"
        ).selectExpr(
            "*", f"{below_threshold} AS degraded", "drifted OR degraded AS retrain"
        )
        return decisions.toDF(
            "fund_id", *(f"{prefix}{name}" for name in decisions.columns[1:])
        )

    with cached(
        drifted.select(*clean.columns, "original_price", "selected", "price_change")
    ) as history:
        clean_scores = score_period(
            history, "original_price AS navpu_value", "buy"
        ).selectExpr(
            *DAY_KEY,
            "buy",
            *(f"{column} AS clean_{column}" for column in comparison_columns),
        )
        drifted_scores = score_period(history, "navpu_value", "selected")
        joined_scores = clean_scores.join(drifted_scores, DAY_KEY).select(
            *DAY_KEY,
            "navpu_value",
            *clean_scores.columns[2:],
            "selected",
            *comparison_columns,
        )
        predictions = workspace.save(joined_scores, "drift_impact_days")
        comparison = evaluate_funds(history, predictions, "clean_").join(
            evaluate_funds(history, predictions, ""), "fund_id"
        )
        fund_results = workspace.save(comparison, "drift_impact")
    return predictions.join(fund_results, "fund_id").select(
        *(
            *DAY_KEY,
            "selected",
            "navpu_value",
            "buy",
            "clean_probability",
            "probability",
        ),
        *(
            "clean_accuracy",
            "accuracy",
            "ks_statistic",
            "drifted",
            "degraded",
            "clean_retrain",
            "retrain",
        ),
    )
