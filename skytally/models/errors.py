"""Error metrics for model predictions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, inline, lit, sqrt, struct


def compute_model_errors(
    predictions: DataFrame, prediction_cols: Mapping[str, str]
) -> DataFrame:
    """Return each model's MAE and RMSE against `actual`, given its name and prediction column."""
    metrics = []
    for model, column in prediction_cols.items():
        error = col(column) - col("actual")
        metrics.append(
            struct(
                lit(model).alias("model"),
                avg(F.abs(error)).alias("mean_absolute_error"),
                sqrt(avg(error * error)).alias("root_mean_squared_error"),
            )
        )
    return predictions.agg(array(*metrics).alias("measures")).select(inline("measures"))
