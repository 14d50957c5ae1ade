"""Pooled baseline models, fitted with MLlib on standardized features and saved in MLlib's native format."""

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalframe.models.scoring import count_training_rows, input_array
from signalframe.operators.features import MODEL_INPUTS


def build_ridge_regression(
    train_df: DataFrame, target: str, alpha: float = 1.0
) -> Estimator:
    """Build a ridge regression estimator that is solved exactly in a single pass.

    The objective is the sum of squared errors plus ``alpha`` times the squared weights. MLlib averages the error and
    divides the penalty by the target's standard deviation, so ``regParam`` is rescaled to cancel both.
    """
    target_stddev = train_df.agg(F.stddev_pop(target)).first()[0]
    reg_param = alpha * (target_stddev or 1.0) / count_training_rows(train_df)
    return LinearRegression(
        labelCol=target, regParam=reg_param, standardization=False, solver="normal"
    )


def fit_and_save(estimator: Estimator, train_df: DataFrame, path: str) -> Model:
    """Fit the estimator, save the model to ``path`` and return the reloaded model."""
    model = estimator.fit(_add_feature_vector(train_df))
    model.write().overwrite().save(path)
    return type(model).load(path)


def add_regression_prediction(
    model: Model, df: DataFrame, output_col: str
) -> DataFrame:
    """Add a regression model's prediction as the column ``output_col``."""
    return model.transform(_add_feature_vector(df)).select(
        *df.columns, F.col("prediction").alias(output_col)
    )


def _add_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.expr(input_array(MODEL_INPUTS))))
