"""Shared model training helpers. They succeed on any input, including an empty DataFrame."""

from collections.abc import Iterable

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_repeat, coalesce, col, count_if, lit, md5

from tenantry.sources.storage import materialize

# Enough regularization to avoid a singular matrix when features are constant or collinear.
_L2_PENALTY = 1e-6


def to_feature_array(columns: Iterable[Column]) -> Column:
    """Combine numeric and boolean columns into an array of doubles, replacing nulls with zero."""
    return array(*(coalesce(column.cast("double"), lit(0.0)) for column in columns))


def is_held_out(key: Column | str) -> Column:
    """Flag a deterministic 25% of keys as the holdout set for model evaluation."""
    return md5(key).rlike("^[0-3]")


def fit_linear_regression(
    train_df: DataFrame, num_features: int
) -> GeneralizedLinearRegressionModel:
    """Fit weighted least squares in one pass on the ``features``, ``label`` and ``weight`` columns."""
    return _fit_glm(
        "gaussian",
        train_df.unionByName(
            _build_prior_examples(train_df, num_features, label=0.0, count=1)
        ),
    )


def fit_logistic_regression(
    train_df: DataFrame, num_features: int
) -> GeneralizedLinearRegressionModel:
    """Fit a logistic regression of a boolean ``label`` on binary ``features``.

    Examples are pre-aggregated by feature combination, so the input is scanned once, the solver
    iterates over at most ``2 ** num_features`` rows, and the model does not depend on partitioning.
    """
    # Additive smoothing keeps the coefficients finite when a combination has only one class.
    positive_rate = (count_if("label") + 0.01) / (F.count("*") + 0.02)
    combinations = train_df.groupBy("features").agg(
        positive_rate.alias("label"), F.count("*").alias("weight")
    )
    combinations = combinations.unionByName(
        _build_prior_examples(train_df, num_features, label=0.5, count=2)
    )
    return _fit_glm(
        "binomial",
        materialize(
            combinations.repartition(1).sortWithinPartitions("features", "weight")
        ),
    )


def predict(model: GeneralizedLinearRegressionModel, df: DataFrame) -> DataFrame:
    """Add the model's ``prediction`` for each row's ``features``."""
    return model.transform(with_feature_vector(df))


def with_feature_vector(df: DataFrame) -> DataFrame:
    """Convert the ``features`` array to an MLlib vector."""
    return df.withColumn("features", array_to_vector(col("features")))


def _build_prior_examples(
    df: DataFrame, num_features: int, label: float, count: int
) -> DataFrame:
    """Build examples with near-zero weight that determine the prediction only when there is no training data.

    The first has all features set to 0. The second, if requested, has all set to 1 so that no feature is constant.
    """
    features = array_repeat(col("id").cast("double"), num_features)
    return df.sparkSession.range(count, numPartitions=1).select(
        features.alias("features"), lit(label).alias("label"), lit(1e-6).alias("weight")
    )


def _fit_glm(family: str, train_df: DataFrame) -> GeneralizedLinearRegressionModel:
    return GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=_L2_PENALTY
    ).fit(with_feature_vector(train_df))
