"""Jobs for computing technical features and building cleaned, split and standardized training datasets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from signalframe.config import DEFAULTS, Settings
from signalframe.functions.text import day
from signalframe.operators import intraday, splitting
from signalframe.operators.features import (
    MODEL_INPUTS,
    UNUSED_FEATURE,
    add_features,
    join_feature_sets,
    feature_names,
)
from signalframe.operators.history import DAY_KEY
from signalframe.operators.packed import select_split, unpack_histories
from signalframe.operators.relational import get_shuffle_partitions, spread
from signalframe.operators.scaling import apply_scaler, fit_scaler, get_scalable_columns
from signalframe.operators.signals import FUTURE_RETURNS, SIGNAL_SCHEMA
from signalframe.plans import inputs
from signalframe.session import clone_session
from signalframe.sources.tables import read_table
from signalframe.sources.workspace import Workspace, materialize

SCALER = "scaler"
TRAINING_DATASET = "training_dataset"
TRAINING_DATASET_SCHEMA = ", ".join(
    [
        SIGNAL_SCHEMA,
        *(f"{name} DOUBLE" for name in feature_names() if name != UNUSED_FEATURE),
        "split STRING",
    ]
)

# Lets a join on fund and date use bucketing by fund. In a shared session this would defeat the salting of other joins.
_BUCKETED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def technical_features(
    spark: SparkSession, data_dir: str, *, horizon: int = 7
) -> DataFrame:
    """Compute the ten technical features at a single horizon for every fund and day."""
    return add_features(
        inputs.load_price_histories(spark, data_dir).drop("original_label"),
        horizons=[horizon],
    )


def multi_horizon_features(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the signal table with all fifty features across the five horizons."""
    return inputs.load_features(spark, data_dir, settings)


def align_feature_sets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Save two feature sets with different date coverage and join them on fund and date.

    The short set uses horizon 7 on the stored prices. The long set uses horizon 30 on the updated prices from the
    ingestion start date onward. Both are bucketed by fund and joined without a shuffle. This needs a config override,
    so the result is bound to a cloned session.
    """
    workspace = Workspace(clone_session(spark, _BUCKETED_JOIN_CONF), output_dir)

    def save_feature_set(prices: DataFrame, horizon: int) -> DataFrame:
        features = add_features(spread(prices), horizons=[horizon]).drop(
            "original_label", "navpu_value"
        )
        return workspace.save_in_buckets(
            features,
            f"features_{horizon}d",
            "fund_id",
            get_shuffle_partitions(features),
        )

    updated_prices = inputs.load_merged_prices(spark, data_dir).filter(
        f"price_date >= {day(settings.ingestion.start)}"
    )
    return join_feature_sets(
        {
            "short": save_feature_set(inputs.load_prices(spark, data_dir), 7),
            "long": save_feature_set(updated_prices, 30),
        }
    )


def temporal_split(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split each fund's complete rows chronologically into train and test sets."""
    return inputs.load_split_features(spark, data_dir, settings).select(
        *DAY_KEY, "row_index", "split", "buy"
    )


def cleaning_report(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the number of rows dropped by cleaning and the resulting train and test sizes for each fund."""
    return splitting.build_cleaning_report(
        inputs.load_features(spark, data_dir, settings), settings.training.train_share
    )


def label_distribution(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the class balance of the buy label in each fund's train and test splits."""
    return splitting.compute_label_balance(
        inputs.load_split_features(spark, data_dir, settings)
    )


def scaler_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit a per-fund standard scaler on the training rows only and save it."""
    histories = inputs.pack_split_histories(
        inputs.load_prices(spark, data_dir), settings, *FUTURE_RETURNS
    )
    train_df = unpack_histories(
        select_split(histories, "train").drop("price_date", "split")
    )
    return Workspace(spark, output_dir).save(
        fit_scaler(train_df, get_scalable_columns(train_df)), SCALER
    )


def scaler_reuse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Apply the saved scaler to the model inputs for new dates, fitting it first only if none exists."""
    workspace = Workspace(spark, output_dir)
    if not workspace.finished(SCALER):
        scaler_fit(spark, data_dir, workspace.root, settings=settings)
    return apply_scaler(
        inputs.load_new_day_features(spark, data_dir),
        workspace.load(SCALER),
        MODEL_INPUTS,
    )


def training_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the standardized train and test tables and save them with their scaler.

    Funds with too little history to have a training row are excluded because they have no scaler statistics.
    """
    split_features = inputs.build_split_features(
        materialize(inputs.load_prices(spark, data_dir)), settings
    )
    return write_training_dataset(split_features, Workspace(spark, output_dir))


def tick_features(
    spark: SparkSession, data_dir: str, *, horizon: int = 30
) -> DataFrame:
    """Compute the ten technical features on intraday quotes. Supports arbitrarily long per-fund series."""
    return intraday.compute_tick_features(
        read_table(spark, data_dir, "price_ticks"), [horizon]
    )


def tick_split_scaling(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Index, chronologically split and standardize each fund's intraday quotes."""
    return intraday.split_and_scale(
        read_table(spark, data_dir, "price_ticks"), settings.training.train_share
    )


def write_training_dataset(
    split: DataFrame, workspace: Workspace, unscaled_columns: Sequence[str] = ()
) -> DataFrame:
    """Save the scaler, then write the scaled rows partitioned by train/test split.

    ``split`` is computed twice to avoid writing a second copy to disk. If it is partitioned by fund, its wide rows are
    never shuffled.
    """
    return workspace.save(
        standardize(split, workspace, unscaled_columns),
        TRAINING_DATASET,
        partition_by=["split"],
    )


def standardize(
    split: DataFrame, workspace: Workspace, unscaled_columns: Sequence[str] = ()
) -> DataFrame:
    """Fit a scaler on the training rows, save it, and apply the saved scaler to all rows."""
    df = split.drop(UNUSED_FEATURE, "row_index")
    columns = [
        name for name in get_scalable_columns(df) if name not in unscaled_columns
    ]
    scaler = workspace.save(
        fit_scaler(df.filter(splitting.TRAIN_FILTER), columns), SCALER
    )
    return apply_scaler(df, scaler, columns)
