"""Forecast from the published trend, persist trained models and record their error metrics."""

import logging
from collections.abc import Callable, Mapping

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id

from skytally import schemas
from skytally.functions.numbers import round_whole
from skytally.models.comparison import COMPARED_MODELS, holdout_predictions
from skytally.models.errors import compute_model_errors
from skytally.models.forest import fit_forest, fitted_series, forecast_forest
from skytally.models.landing import predict_time_to_landing
from skytally.models.linear import forecast_linear, forecast_series
from skytally.models.missing_speeds import estimate_speeds
from skytally.models.seasonal import forecast_final_week
from skytally.operators.responses import MAX_STATE_ENTRIES
from skytally.operators.trend import index_hours
from skytally.plans.analysis import refresh_store_analysis
from skytally.plans.collector import collect_responses
from skytally.sources.exports import read_csv
from skytally.sources.scratch import materialize, scratch_scope
from skytally.sources.store import Store

log = logging.getLogger(__name__)


def read_indexed_trend(spark: SparkSession, trend_csv: str) -> DataFrame:
    """Read a published trend and add `hour_index`, using file order if `hour_slot` is absent.

    If the file or its `flights_per_hour` column is missing, raises an error that names it.
    """
    trend = read_csv(spark, trend_csv, schemas.TREND_SCHEMA)
    schemas.require_columns(trend, "flights_per_hour", source=trend_csv)
    if "hour_slot" in trend.columns:
        return index_hours(trend)
    # With a single partition, the generated ids are consecutive and start at 0.
    indexed_trend = trend.coalesce(1).withColumn(
        "hour_index", monotonically_increasing_id()
    )
    return indexed_trend.withColumn("hour_slot", lit(None).cast("string"))


def forecast_with_line(spark: SparkSession, trend_csv: str) -> DataFrame:
    """Forecast the next hour's count with linear regression, as both raw and rounded values."""
    forecast = forecast_linear(read_indexed_trend(spark, trend_csv)).drop(
        "observations"
    )
    return forecast.withColumn("rounded_prediction", round_whole("prediction"))


def forecast_with_forest(spark: SparkSession, trend_csv: str) -> DataFrame:
    """Forecast the next hour's count with a random forest."""
    return forecast_forest(read_indexed_trend(spark, trend_csv))


def collect_and_forecast(
    store: Store, responses: DataFrame, zone: str = "UTC", cap: int = MAX_STATE_ENTRIES
) -> DataFrame:
    """Run the batch pipeline: load responses, publish the analysis and return the forecast series."""
    collect_responses(store, responses, cap=cap)
    refresh_store_analysis(store, zone)
    return forecast_series(read_indexed_trend(store.spark, store.trend_csv))


def train_and_save_forest(trend: DataFrame, model_path: str) -> DataFrame:
    """Train a random forest, save it to a new path, and score the trend with the reloaded model."""
    indexed_trend = materialize(index_hours(trend), "numbered-trend")
    model = fit_forest(indexed_trend)
    if model is not None:
        model.save(model_path)
        model = RandomForestRegressionModel.load(model_path)
    return fitted_series(model, indexed_trend)


def compare_models(store: Store, trend: DataFrame) -> DataFrame:
    """Evaluate the linear and random forest models on a holdout of the trend's last 20%.

    Records each model's error metrics and returns the predictions.
    """
    indexed_trend = index_hours(trend)
    return _evaluate_models(
        store, "model_comparison", holdout_predictions, indexed_trend, COMPARED_MODELS
    )


def forecast_country_week(store: Store, flights: DataFrame) -> DataFrame:
    """Forecast each country's final week from the preceding weeks, and record error metrics."""
    prediction_cols = {"seasonal": "prediction", "baseline": "baseline"}
    return _evaluate_models(
        store, "country_week", forecast_final_week, flights, prediction_cols
    )


def estimate_missing_speeds(store: Store, flights: DataFrame) -> DataFrame:
    """Impute missing speeds, and record error metrics by also estimating the last week's speeds."""
    prediction_cols = {"track_median": "estimate", "baseline": "baseline"}
    return _evaluate_models(
        store, "speed_estimates", estimate_speeds, flights, prediction_cols
    )


def predict_landings(store: Store, flights: DataFrame) -> DataFrame:
    """Predict time to landing for the last week's airborne points, and record error metrics."""
    prediction_cols = {"likely_destination": "prediction", "baseline": "baseline"}
    return _evaluate_models(
        store, "landing_times", predict_time_to_landing, flights, prediction_cols
    )


def _evaluate_models(
    store: Store,
    table_name: str,
    predict: Callable[[DataFrame], DataFrame],
    df: DataFrame,
    prediction_cols: Mapping[str, str],
) -> DataFrame:
    """Save predictions to `table_name` and each model's error metrics to `{table_name}_errors`."""
    with scratch_scope(store.spark):
        predictions = store.save(table_name, predict(df))
    for metrics in store.save(
        f"{table_name}_errors", compute_model_errors(predictions, prediction_cols)
    ).take(len(prediction_cols)):
        log.info("Errors of %s: %s", table_name, metrics.asDict())
    return predictions
