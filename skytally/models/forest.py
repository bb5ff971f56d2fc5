"""Random forest regression of the hourly flight count on the hour index.

Trees cannot extrapolate: any index beyond the training range gets the prediction for the last one,
roughly the level of the most recent hours. All functions expect a trend indexed by `index_hours`.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from skytally.functions.numbers import clamp_round
from skytally.operators.trend import next_hour_index

# Default hyperparameters.
TREE_COUNT = 100
MAX_DEPTH = 6

SEED = 42


def _with_features(hours: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=["hour_index"], outputCol="features").transform(
        hours
    )


def build_training_frame(indexed_trend: DataFrame) -> DataFrame:
    """Convert the trend to MLlib format: a `features` vector with the hour index, and a `label`."""
    return _with_features(indexed_trend).select(
        "features", col("flights_per_hour").alias("label")
    )


def fit_forest(
    indexed_trend: DataFrame,
    tree_count: int = TREE_COUNT,
    max_depth: int = MAX_DEPTH,
    seed: int = SEED,
) -> RandomForestRegressionModel | None:
    """Train a random forest on all hours, or return None if the trend is empty.

    MLlib samples per partition, so a seed alone does not make training reproducible. The hourly
    counts are a small dataset, so they are sorted into a single partition first.
    """
    if indexed_trend.isEmpty():
        return None
    sorted_trend = indexed_trend.repartition(1).sortWithinPartitions("hour_index")
    regressor = RandomForestRegressor(
        numTrees=tree_count, maxDepth=max_depth, seed=seed
    )
    return regressor.fit(build_training_frame(sorted_trend))


def score_hours(
    model: RandomForestRegressionModel | None, hours: DataFrame
) -> DataFrame:
    """Add the model's `prediction` for each `hour_index`. Return no rows if `model` is None."""
    if model is None:
        return hours.withColumn("prediction", lit(None).cast("double")).filter(
            lit(False)
        )
    return model.transform(_with_features(hours)).drop("features")


def forecast_forest(indexed_trend: DataFrame) -> DataFrame:
    """Return the next hour's `prediction`, clamped at zero and rounded to two decimal places."""
    predictions = score_hours(fit_forest(indexed_trend), next_hour_index(indexed_trend))
    return predictions.withColumn("prediction", clamp_round("prediction"))


def fitted_series(
    model: RandomForestRegressionModel | None, indexed_trend: DataFrame
) -> DataFrame:
    """Return each hour's count and unrounded fitted value, plus the forecast for the next hour."""
    hours = indexed_trend.unionByName(
        next_hour_index(indexed_trend), allowMissingColumns=True
    )
    return score_hours(model, hours).select(
        "hour_index",
        "hour_slot",
        col("flights_per_hour").alias("label"),
        col("prediction").alias("fitted"),
    )
