"""Hourly rollups that replace expired observations, and reports over rollups and detail rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from skytally.functions.clock import hour_slot, hour_start
from skytally.functions.speeds import (
    merge_speed_total_aggs,
    avg_speed,
    speed_total_aggs,
)
from skytally.schemas import SPEED_TOTALS_SCHEMA


def aggregate_hourly_totals(
    flights: DataFrame, *group_cols: str, zone: str = "UTC"
) -> DataFrame:
    """Aggregate speed totals per hour and country, enough to compute the summary and trend."""
    # Format hour labels after aggregating. Hours in other time zones may not align with UTC hours,
    # so those are pre-aggregated by poll timestamp.
    time = hour_start() if zone == "UTC" else col("timestamp")
    totals = flights.groupBy(*group_cols, time.alias("time"), "origin_country").agg(
        *speed_total_aggs()
    )
    keys = [*group_cols, hour_slot("time", zone).alias("hour_slot"), "origin_country"]
    if zone == "UTC":
        return totals.select(*keys, *SPEED_TOTALS_SCHEMA.names)
    return totals.groupBy(*keys).agg(*merge_speed_total_aggs())


def summary_from_totals(totals: DataFrame) -> DataFrame:
    """Compute the same summary of all countries from totals as from the raw observations."""
    return (
        totals.groupBy("origin_country")
        .agg(*merge_speed_total_aggs())
        .filter(col("speed_rows") > 0)
        .select("origin_country", col("speed_rows").alias("total_flights"), avg_speed())
    )


def trend_from_totals(totals: DataFrame) -> DataFrame:
    """Compute the same hourly trend from totals as from the raw observations."""
    totals_with_hour = totals.filter(col("hour_slot").isNotNull())
    return totals_with_hour.groupBy("hour_slot").agg(
        F.sum("observations").alias("flights_per_hour")
    )
