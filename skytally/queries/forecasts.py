"""Forecasting and estimation queries: end-to-end jobs, followed by their individual steps."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skytally.functions import numbers
from skytally.models import forest, linear
from skytally.operators import trend
from skytally.plans import forecasts
from skytally.queries._inputs import (
    create_empty_store,
    export_scratch_trend,
    flights,
    snapshots,
    create_store_with_flights,
)
from skytally.queries._sql import RESPONSE_CTES, TREND_CTES, build_trend_ctes, utc_slot
from skytally.sources.scratch import materialize, new_scratch_path

_FORECAST_SERIES_SELECT = """
SELECT hour_index, 'actual' AS kind, hour_slot, flights_per_hour::DOUBLE AS value FROM trend
UNION ALL SELECT points, 'forecast', NULL, prediction FROM line
"""


def forecast_next_hour_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next hour's count with a random forest trained on the published trend."""
    return forecasts.forecast_with_forest(spark, export_scratch_trend(spark, data_dir))


def forecast_next_hour_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next hour's count with a linear regression fitted to the published trend."""
    return forecasts.forecast_with_line(spark, export_scratch_trend(spark, data_dir))


FORECAST_NEXT_HOUR_LINEAR_SQL = f"""
WITH {TREND_CTES}
SELECT points AS hour_index, slope, intercept, prediction,
       round_even(round(prediction, 9), 0)::BIGINT AS rounded_prediction
FROM line
"""


def responses_to_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch pipeline: ingest responses, refresh the analysis and forecast from it."""
    store = create_store_with_flights(spark, data_dir)
    return forecasts.collect_and_forecast(store, snapshots(spark, data_dir))


RESPONSES_TO_FORECAST_SQL = f"""
WITH {RESPONSE_CTES}, {build_trend_ctes("(FROM flights UNION ALL FROM incoming)")} {_FORECAST_SERIES_SELECT}
"""


def forecast_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the actual hourly counts and the linear forecast into one series for charting."""
    series_df = linear.forecast_series(index_hours(spark, data_dir))
    return series_df.select("hour_index", "value", "kind")


FORECAST_SERIES_SQL = (
    f"WITH {TREND_CTES} SELECT hour_index, value, kind FROM ({_FORECAST_SERIES_SELECT})"
)


def forest_fitted_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a random forest, then score all observed hours and the next hour with it."""
    trend_df = trend.hourly_trend(flights(spark, data_dir))
    return forecasts.train_and_save_forest(trend_df, new_scratch_path(spark, "forest"))


def forecast_linear_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next hour's count with a separate linear regression per country."""
    return linear.forecast_by_country(flights(spark, data_dir))


FORECAST_LINEAR_BY_COUNTRY_SQL = f"""
WITH series AS (
    SELECT origin_country, count(*) AS y,
           row_number() OVER (PARTITION BY origin_country ORDER BY min(timestamp)) - 1 AS x
    FROM flights WHERE timestamp IS NOT NULL GROUP BY origin_country, {utc_slot()})
SELECT origin_country, count(*) AS hour_index, if(count(*) > 1, regr_slope(y, x), 0) AS slope,
       avg(y) - slope * avg(x) AS intercept, intercept + slope * hour_index AS prediction
FROM series GROUP BY origin_country
"""


def forecast_linear_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the linear model against a naive last-value baseline."""
    return linear.backtest(index_hours(spark, data_dir))


FORECAST_LINEAR_BACKTEST_SQL = f"""
WITH {TREND_CTES},
replay AS (
    SELECT hour_index, hour_slot, flights_per_hour AS actual,
           if(hour_index = 1, lag(actual) OVER earlier,
              regr_intercept(actual, hour_index) OVER earlier
              + regr_slope(actual, hour_index) OVER earlier * hour_index) AS prediction,
           lag(actual) OVER earlier AS previous
    FROM trend
    WINDOW earlier AS (ORDER BY hour_index ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT *, avg(abs(prediction - actual)) OVER (ORDER BY hour_index) AS linear_mae,
       avg(abs(previous - actual)) OVER (ORDER BY hour_index) AS previous_mae
FROM replay WHERE hour_index > 0
"""


def compare_forecast_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the random forest and linear models on a holdout of the latest 20% of hours."""
    trend_df = trend.hourly_trend(flights(spark, data_dir))
    return forecasts.compare_models(create_empty_store(spark), trend_df)


def forecast_country_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model each country's seasonality and forecast its hourly counts for a held-out final week."""
    forecast_df = forecasts.forecast_country_week(
        create_empty_store(spark), flights(spark, data_dir)
    )
    return forecast_df.drop("baseline")


# Selects the test rows, with the baseline in place of the model's prediction.
COUNTRY_WEEK_BASELINE_SQL = """
WITH counts AS (
    SELECT origin_country, timestamp // 3600 AS hour, count(*) AS n FROM flights
    WHERE timestamp IS NOT NULL AND origin_country IS NOT NULL GROUP BY ALL),
grid AS (
    SELECT *, hour > max(hour) OVER () - 168 AS is_test
    FROM (SELECT hour, unnest((SELECT list(DISTINCT origin_country) FROM counts))
          FROM counts GROUP BY hour) t(hour, origin_country)
    LEFT JOIN counts USING (origin_country, hour))
SELECT origin_country, make_timestamp(hour * 3600000000)::VARCHAR AS hour_slot,
       coalesce(n, 0) AS actual,
       coalesce(avg(actual) FILTER (NOT is_test)
                OVER (PARTITION BY origin_country, hour % 24), 0) AS baseline
FROM grid
QUALIFY is_test AND count(n) FILTER (NOT is_test) OVER (PARTITION BY origin_country) > 0
"""


def estimate_missing_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null and non-finite speeds, using the last week's known speeds as the test set."""
    estimates_df = forecasts.estimate_missing_speeds(
        create_empty_store(spark), flights(spark, data_dir)
    )
    return estimates_df.drop("baseline")


# Selects the rows to score (missing and test), without the model's predictions.
SPEED_ROLES_SQL = """
SELECT id, if(isfinite(velocity), 'test', 'missing') AS role,
       if(isfinite(velocity), velocity, NULL) AS actual
FROM flights
WHERE role = 'missing' OR timestamp > (SELECT max(timestamp) - 604800 FROM flights)
"""


def index_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly trend with a zero-based `hour_index`."""
    return trend.index_hours(trend.hourly_trend(flights(spark, data_dir)))


INDEX_HOURS_SQL = f"WITH {TREND_CTES} SELECT * FROM trend"


def next_hour_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index of the hour to forecast."""
    return trend.next_hour_index(index_hours(spark, data_dir))


NEXT_HOUR_INDEX_SQL = f"WITH {TREND_CTES} SELECT points AS hour_index FROM line"


def fit_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares linear regression to the hourly trend."""
    return linear.fit_linear(index_hours(spark, data_dir))


FIT_LINEAR_SQL = f"WITH {TREND_CTES} SELECT slope, intercept, points FROM line"


def forecast_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear forecast directly from the observations, without publishing a trend."""
    return linear.forecast_linear(index_hours(spark, data_dir)).select(
        "hour_index", "prediction"
    )


FORECAST_LINEAR_SQL = (
    f"WITH {TREND_CTES} SELECT points AS hour_index, prediction FROM line"
)


def round_whole(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each country's linear forecast to an integer for display."""
    rounded_col = numbers.round_whole("prediction").alias("rounded_prediction")
    return forecast_linear_by_country(spark, data_dir).select(
        "origin_country", rounded_col
    )


ROUND_WHOLE_SQL = f"""
SELECT origin_country, round_even(round(prediction, 9), 0)::BIGINT AS rounded_prediction
FROM ({FORECAST_LINEAR_BY_COUNTRY_SQL})
"""


def clamp_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp each country's linear forecast to be non-negative and round it to two decimals."""
    clamped_col = numbers.clamp_round("prediction").alias("prediction")
    return forecast_linear_by_country(spark, data_dir).select(
        "origin_country", clamped_col
    )


CLAMP_ROUND_SQL = f"""
SELECT origin_country, round_even(round(greatest(prediction, 0) * 100, 7), 0) / 100 AS prediction
FROM ({FORECAST_LINEAR_BY_COUNTRY_SQL})
"""


def training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's training data: its single feature as a scalar, and the label."""
    feature_col = vector_to_array(col("features"))[0].alias("feature")
    return forest.build_training_frame(index_hours(spark, data_dir)).select(
        feature_col, "label"
    )


TRAINING_FRAME_SQL = f"""
WITH {TREND_CTES} SELECT hour_index::DOUBLE AS feature, flights_per_hour AS label FROM trend
"""


def fit_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest on the hourly trend and return each tree's depth and node count."""
    model = forest.fit_forest(
        materialize(index_hours(spark, data_dir), "numbered-trend")
    )
    tree_stats = [
        (i, tree.depth, tree.numNodes)
        for i, tree in enumerate(model.trees if model else [])
    ]
    return spark.createDataFrame(tree_stats, "tree int, depth int, nodes int")


def forecast_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the random forest forecast from the observations, without publishing a trend."""
    return forest.forecast_forest(
        materialize(index_hours(spark, data_dir), "numbered-trend")
    )


def predict_time_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the remaining time to landing for the last week's airborne observations."""
    predictions_df = forecasts.predict_landings(
        create_empty_store(spark), flights(spark, data_dir)
    )
    return predictions_df.selectExpr(
        "icao24",
        "timestamp",
        "actual AS actual_seconds",
        "prediction AS predicted_seconds",
    )
