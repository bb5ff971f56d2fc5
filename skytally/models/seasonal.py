"""Daily and weekly seasonality per country, evaluated on a held-out final week.

A forecast is the product of four factors: the overall traffic level for the hour of day, the
weekday effect, the country's share of traffic, and the country's deviation from the overall daily
profile. The weekday and country profile effects are shrunk towards 1 where data is sparse.
Hours with faster polling are normalized to the standard rate so they are not mistaken for peaks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    greatest,
    inline,
    lit,
    map_from_entries,
    struct,
    try_divide,
    try_element_at,
    when,
)

from skytally.functions.clock import (
    HOUR,
    POLL_INTERVAL,
    WEEK,
    hour_of_day,
    hour_slot,
    hour_start,
    weekday,
)
from skytally.operators.cleaning import filter_has_timestamp
from skytally.sources.scratch import materialize

# A country's profile gets 50% weight when this many observations are expected for an hour of day.
PROFILE_PRIOR_OBSERVATIONS = 50.0

# A weekday's effect gets 50% weight when its training data amounts to this many average hours.
WEEKDAY_PRIOR_HOURS = 24.0


def forecast_final_week(flights: DataFrame) -> DataFrame:
    """Return `actual`, `prediction` and `baseline` per known country and hour of the final week.

    Hours with no data at all are excluded from both training and forecasting. The baseline is the
    country's mean count for that hour of day.
    """
    valid_flights = filter_has_timestamp(flights).filter(
        col("origin_country").isNotNull()
    )
    country_hours = valid_flights.groupBy("origin_country", hour_start().alias("hour"))
    counts = materialize(country_hours.agg(count("*").alias("actual")), "country-hours")
    last_training_hour = counts.agg(F.max("hour") - WEEK).first()[0]
    is_training = col("hour") <= lit(last_training_hour)

    test_hours = _build_test_hour_features(valid_flights, is_training).agg(
        collect_list(struct("*"))
    )
    grid = (
        _build_country_hourly_profiles(counts.filter(is_training))
        .withColumn("test_hours", test_hours.scalar())
        .select("origin_country", "country_total", "rhythm", inline("test_hours"))
        .join(counts.filter(~is_training), ["origin_country", "hour"], "left")
    )

    observed = coalesce(try_element_at("rhythm", hour_of_day("hour")), lit(0))
    share = col("country_total") / col("total")
    expected = share * col("like_traffic")
    profile_effect = (observed + PROFILE_PRIOR_OBSERVATIONS) / (
        expected + PROFILE_PRIOR_OBSERVATIONS
    )
    return grid.select(
        "origin_country",
        hour_slot("hour").alias("hour_slot"),
        coalesce("actual", lit(0)).alias("actual"),
        (col("level") * col("weekday_effect") * share * profile_effect).alias(
            "prediction"
        ),
        coalesce(try_divide(observed, "like_hours"), lit(0.0)).alias("baseline"),
    )


def _build_country_hourly_profiles(training: DataFrame) -> DataFrame:
    """Return each country's total observation count and a map from hour of day to count."""
    return (
        training.groupBy("origin_country", hour_of_day("hour").alias("hour_of_day"))
        .agg(F.sum("actual").alias("seen"))
        .groupBy("origin_country")
        .agg(
            F.sum("seen").alias("country_total"),
            map_from_entries(collect_list(struct("hour_of_day", "seen"))).alias(
                "rhythm"
            ),
        )
    )


def _build_test_hour_features(flights: DataFrame, is_training: Column) -> DataFrame:
    """Compute features for each test hour (at most 168) from the training data of all countries.

    `like_hours` and `like_traffic` are the number of training hours with the same hour of day and
    their total traffic.
    """
    traffic = when(is_training, col("traffic"))
    normalized_traffic = traffic / greatest(col("polls") * POLL_INTERVAL / HOUR, lit(1))
    # A fixed summation order makes the floating-point results deterministic.
    hour_window = Window.orderBy("hour")
    full_window = hour_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    hour_of_day_window = full_window.partitionBy(hour_of_day("hour"))
    weekday_window = full_window.partitionBy(weekday("hour"))

    prior = WEEKDAY_PRIOR_HOURS * col("mean")
    observed = F.sum(normalized_traffic).over(weekday_window)
    expected = F.sum(when(is_training, col("level"))).over(weekday_window)
    return (
        flights.groupBy(hour_start().alias("hour"))
        .agg(count("*").alias("traffic"), count_distinct("timestamp").alias("polls"))
        .withColumn("total", F.sum(traffic).over(full_window))
        .withColumn("mean", avg(normalized_traffic).over(full_window))
        .withColumns(
            {
                "like_hours": count(traffic).over(hour_of_day_window),
                "like_traffic": coalesce(
                    F.sum(traffic).over(hour_of_day_window), lit(0)
                ),
                "level": coalesce(
                    avg(normalized_traffic).over(hour_of_day_window), "mean"
                ),
            }
        )
        .withColumn(
            "weekday_effect",
            coalesce((observed + prior) / (expected + prior), lit(1.0)),
        )
        .filter(~is_training)
        .select(
            "hour", "total", "like_hours", "like_traffic", "level", "weekday_effect"
        )
    )
