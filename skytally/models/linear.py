"""Least-squares linear regression on the hourly trend, computed with Spark aggregates.

All functions take a trend indexed by `index_hours`. The "next hour" is the next index, so an
outage leaves no gap in the series. A negative slope may produce a negative forecast.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lag, lit, struct, try_divide

from skytally.functions.clock import hour_slot, hour_start
from skytally.operators.cleaning import filter_has_timestamp
from skytally.operators.trend import index_hours


@dataclass(frozen=True)
class _Line:
    """A least-squares fit of the counts at indexes 0 to `points` - 1. One point gives slope 0.

    With evenly spaced indexes the fit needs only two sums, and each result is a single division
    of whole numbers. A forecast ending in exactly .5 therefore has no floating-point error that
    could affect rounding.
    """

    points: Column
    total: Column
    moment: Column

    @classmethod
    def fitted(cls, window: WindowSpec | None = None) -> "_Line":
        count = col("flights_per_hour").cast("double")
        aggs = (F.count("*"), F.sum(count), F.sum(col("hour_index") * count))
        return cls(
            *((agg.over(window) if window else agg).cast("double") for agg in aggs)
        )

    @property
    def slope(self) -> Column:
        return coalesce(try_divide(6 * self._tilt, self._scale), lit(0.0))

    def at(self, index: Column | int) -> Column:
        n = self.points
        numerator = (n * n - 1) * self.total + 3 * (2 * index - (n - 1)) * self._tilt
        return coalesce(try_divide(numerator, self._scale), self.total)

    @property
    def _tilt(self) -> Column:
        return 2 * self.moment - (self.points - 1) * self.total

    @property
    def _scale(self) -> Column:
        return self.points * (self.points * self.points - 1)


def fit_linear(trend: DataFrame) -> DataFrame:
    """Regress count on hour index and return the `slope`, `intercept` and number of `points`."""
    num_points = col("hour_index").alias("points")
    return forecast_linear(trend).select("slope", "intercept", num_points)


def forecast_linear(trend: DataFrame, *group_cols: str) -> DataFrame:
    """Return the fit and its `prediction` for the next `hour_index`, or no rows if empty."""
    line = _Line.fitted()
    return (
        trend.groupBy(*group_cols)
        .agg(
            F.count("*").alias("hour_index"),
            F.sum("flights_per_hour").alias("observations"),
            line.slope.alias("slope"),
            line.at(0).alias("intercept"),
            line.at(line.points).alias("prediction"),
        )
        .filter(col("hour_index") > 0)
    )


def forecast_series(trend: DataFrame) -> DataFrame:
    """Return the chart series: hourly counts as 'actual' and the next hour as 'forecast'."""
    actual = trend.select(
        "hour_index",
        lit("actual").alias("kind"),
        "hour_slot",
        col("flights_per_hour").cast("double").alias("value"),
    )
    forecast = forecast_linear(trend).select(
        "hour_index", lit("forecast").alias("kind"), col("prediction").alias("value")
    )
    return actual.unionByName(forecast, allowMissingColumns=True)


def linear_prediction(training: DataFrame) -> Column:
    """Fit a line to `training` and return its prediction at each row's `hour_index`."""
    coefficients = fit_linear(training).select(struct("slope", "intercept")).scalar()
    return coefficients["intercept"] + coefficients["slope"] * col("hour_index")


def forecast_by_country(flights: DataFrame) -> DataFrame:
    """Fit and forecast each country separately, using only the hours in which it has rows."""
    trend = (
        filter_has_timestamp(flights)
        .groupBy("origin_country", hour_start().alias("hour"))
        .agg(F.count("*").alias("flights_per_hour"))
        .withColumn("hour_slot", hour_slot("hour"))
    )
    indexed_trend = index_hours(trend, "origin_country")
    return forecast_linear(indexed_trend, "origin_country").drop("observations")


def backtest(trend: DataFrame) -> DataFrame:
    """Compare one-step-ahead linear forecasts with a naive baseline that repeats the last count.

    Running sums over an expanding window refit the line for every hour in a single pass.
    """
    hour_window = Window.orderBy("hour_index")
    line = _Line.fitted(hour_window.rowsBetween(Window.unboundedPreceding, -1))

    def running_mae(prediction_col: str) -> Column:
        return avg(F.abs(col(prediction_col) - col("actual"))).over(hour_window)

    return (
        trend.select(
            "hour_index",
            "hour_slot",
            col("flights_per_hour").alias("actual"),
            line.at(col("hour_index")).alias("prediction"),
            lag("flights_per_hour").over(hour_window).alias("previous"),
        )
        .filter(col("hour_index") > 0)
        .withColumns(
            {
                "linear_mae": running_mae("prediction"),
                "previous_mae": running_mae("previous"),
            }
        )
    )
