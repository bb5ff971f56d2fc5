"""Compare the linear and random forest models on a holdout set."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skytally.models.forest import fit_forest, score_hours
from skytally.models.linear import linear_prediction
from skytally.sources.scratch import materialize

# Maps each model name to its prediction column.
COMPARED_MODELS = {"linear": "linear_prediction", "forest": "forest_prediction"}


def holdout_predictions(indexed_trend: DataFrame) -> DataFrame:
    """Train both models on the first 80% of an indexed trend and predict the remaining hours."""
    indexed_trend = materialize(indexed_trend, "numbered-trend")
    is_training = col("hour_index") < 4 * indexed_trend.count() // 5
    train_df = indexed_trend.filter(is_training)
    return score_hours(fit_forest(train_df), indexed_trend.filter(~is_training)).select(
        "hour_index",
        col("flights_per_hour").alias("actual"),
        linear_prediction(train_df).alias("linear_prediction"),
        col("prediction").alias("forest_prediction"),
    )
