"""Hourly traffic time series.

Observations are first aggregated by an integer hour key, and only the aggregated rows get a
string label. The ordered windows below run on those aggregates alone: at most 8,784 rows per year,
regardless of traffic volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    explode,
    greatest,
    lead,
    least,
    lit,
    median,
    row_number,
    sequence,
    when,
)

from skytally.functions.clock import (
    HOUR,
    WEEK,
    hour_of_day,
    hour_slot,
    hour_start,
    parse_hour_slot,
    weekday,
)
from skytally.functions.numbers import floor_to_multiple
from skytally.operators.cleaning import filter_has_timestamp

# An hour is anomalous if its count is more than this many median absolute deviations (MAD) from
# the median for the same hour of day.
ANOMALY_THRESHOLD = 5

MOVING_MEAN_HOURS = 24

_FILL_BLOCK_SECONDS = 4 * WEEK


def hourly_counts(flights: DataFrame) -> DataFrame:
    """Count observations per UTC hour. `hour` is the start of the hour in epoch seconds."""
    return (
        filter_has_timestamp(flights)
        .groupBy(hour_start().alias("hour"))
        .agg(F.count("*").alias("flights_per_hour"))
        .select("hour", hour_slot("hour").alias("hour_slot"), "flights_per_hour")
    )


def poll_counts(flights: DataFrame) -> DataFrame:
    """Count `observations` per poll, i.e. per distinct timestamp."""
    return (
        filter_has_timestamp(flights)
        .groupBy("timestamp")
        .agg(F.count("*").alias("observations"))
    )


def hourly_trend(flights: DataFrame, zone: str = "UTC") -> DataFrame:
    """Count observations per local hour in `zone`, regardless of speed. Empty hours are omitted."""
    if zone == "UTC":
        return hourly_counts(flights).drop("hour")
    return trend_by_zone(flights, [zone]).drop("zone")


def trend_by_zone(flights: DataFrame, zones: Sequence[str]) -> DataFrame:
    """Compute the hourly trend for several time zones in a single scan.

    A local hour that occurs twice, as at the end of DST, maps to a single slot.
    """
    return (
        poll_counts(flights)
        .withColumn("zone", explode(lit(list(zones))))
        .groupBy("zone", hour_slot("timestamp", col("zone")).alias("hour_slot"))
        .agg(F.sum("observations").alias("flights_per_hour"))
    )


def trend_sort_order() -> list[Column]:
    """Return the sort keys that order a trend chronologically."""
    return [parse_hour_slot(), col("hour_slot")]


def sort_trend(trend: DataFrame, limit: int | None = None) -> DataFrame:
    """Sort the trend chronologically, optionally keeping only the first `limit` hours."""
    sorted_trend = trend.orderBy(*trend_sort_order())
    return sorted_trend if limit is None else sorted_trend.limit(limit)


def index_hours(trend: DataFrame, *partition_cols: str) -> DataFrame:
    """Add a zero-based `hour_index`. Empty hours are skipped, so the index is contiguous."""
    time_window = Window.partitionBy(*partition_cols).orderBy(*trend_sort_order())
    return trend.withColumn(
        "hour_index", (row_number().over(time_window) - 1).cast("long")
    )


def next_hour_index(indexed_trend: DataFrame) -> DataFrame:
    """Return the `hour_index` to forecast as a single row, or no rows if the trend is empty."""
    return indexed_trend.agg((F.max("hour_index") + 1).alias("hour_index")).dropna()


def fill_trend_gaps(flights: DataFrame) -> DataFrame:
    """Return a continuous hourly trend with linearly interpolated gaps and a moving mean.

    A single outlier timestamp can make the time range huge, so the range is partitioned into
    blocks, each including the lookback hours that its moving mean needs.
    """
    time_window = Window.orderBy("hour")
    count = col("flights_per_hour")
    intervals = hourly_counts(flights).select(
        col("hour").alias("start"),
        coalesce(lead("hour").over(time_window), col("hour") + HOUR).alias("end"),
        count,
        coalesce(lead(count).over(time_window) - count, lit(0)).alias("rise"),
    )
    start, end, block, hour = map(col, ("start", "end", "block", "hour"))
    lookback = (MOVING_MEAN_HOURS - 1) * HOUR
    blocks = sequence(
        floor_to_multiple(start, _FILL_BLOCK_SECONDS),
        end - HOUR + lookback,
        lit(_FILL_BLOCK_SECONDS),
    )
    hours = sequence(
        greatest(start, block - lookback),
        least(end, block + _FILL_BLOCK_SECONDS) - HOUR,
        lit(HOUR),
    )
    block_intervals = intervals.withColumn("block", explode(blocks)).repartition(
        "block"
    )

    is_gap = hour > start
    interpolated = count + col("rise") * ((hour - start) / (end - start))
    moving_window = (
        Window.partitionBy(block)
        .orderBy(hour)
        .rangeBetween(-lookback, Window.currentRow)
    )
    return (
        block_intervals.withColumn("hour", explode(hours))
        .withColumn("moving_mean", avg(interpolated).over(moving_window))
        .filter(hour >= block)
        .select(
            hour_slot(hour).alias("hour_slot"),
            when(is_gap, 0).otherwise(count).alias("flights_per_hour"),
            is_gap.alias("is_gap"),
            interpolated.alias("filled"),
            "moving_mean",
        )
    )


def aircraft_per_poll(flights: DataFrame) -> DataFrame:
    """Count polls and distinct aircraft per hour, to distinguish more traffic from faster polling."""
    hour_and_poll_counts = (
        filter_has_timestamp(flights)
        .withColumn("hour", hour_start())
        .groupingSets([["hour"], ["hour", "timestamp"]], "hour", "timestamp")
        .agg(F.count("*").alias("rows"), count_distinct("icao24").alias("aircraft"))
    )
    is_poll = col("timestamp").isNotNull()
    row_count = F.sum(when(is_poll, col("rows")))
    poll_count = F.count("timestamp")
    return hour_and_poll_counts.groupBy(hour_slot("hour").alias("hour_slot")).agg(
        row_count.alias("flights_per_hour"),
        poll_count.alias("polls"),
        (row_count / poll_count).alias("rows_per_poll"),
        F.max(when(~is_poll, col("aircraft"))).alias("aircraft"),
        F.max(when(is_poll, col("aircraft"))).alias("peak_aircraft"),
    )


def weekly_profile(flights: DataFrame) -> DataFrame:
    """Summarize counts by hour of the week. Empty hours are excluded rather than counted as 0."""
    count = col("flights_per_hour")
    global_window = Window.partitionBy()
    overall_mean = F.sum("total").over(global_window) / F.sum("observed_hours").over(
        global_window
    )
    return (
        hourly_counts(flights)
        .groupBy(
            weekday("hour").alias("weekday"), hour_of_day("hour").alias("hour_of_day")
        )
        .agg(
            F.count("*").alias("observed_hours"),
            avg(count).alias("mean_count"),
            F.min(count).alias("min_count"),
            F.max(count).alias("max_count"),
            F.sum(count).alias("total"),
        )
        .withColumn("relative_level", col("mean_count") / overall_mean)
        .drop("total")
    )


def detect_traffic_anomalies(
    flights: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Classify each hour as 'high', 'low' or 'normal' relative to the same hour of day.

    Uses the median and the median absolute deviation so that outliers do not skew the baseline.
    """
    hour_of_day_window = Window.partitionBy("hour_of_day")
    deviation = col("flights_per_hour") - col("typical")
    tolerance = threshold * col("spread")
    label = (
        when(deviation > tolerance, "high")
        .when(deviation < -tolerance, "low")
        .otherwise("normal")
    )
    return (
        hourly_counts(flights)
        .withColumn("hour_of_day", hour_of_day("hour"))
        .withColumn("typical", median("flights_per_hour").over(hour_of_day_window))
        .withColumn("spread", median(F.abs(deviation)).over(hour_of_day_window))
        .select(
            "hour_slot", "flights_per_hour", "typical", "spread", label.alias("verdict")
        )
    )
