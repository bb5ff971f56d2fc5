"""Exact and approximate traffic aggregations by time and by country."""

from pyspark.sql import DataFrame, SparkSession

from skytally.operators import countries, sketches, trend
from skytally.plans.dashboard import publish_aircraft_sketches
from skytally.queries._inputs import create_empty_store, flights
from skytally.queries._sql import TREND_CTES, utc_date, utc_slot


def hourly_trend_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly trend with gaps linearly interpolated and a 24-hour moving average."""
    return trend.fill_trend_gaps(flights(spark, data_dir))


HOURLY_TREND_FILLED_SQL = f"""
WITH {TREND_CTES},
known AS (SELECT epoch(hour_slot::TIMESTAMP)::BIGINT AS hour, flights_per_hour AS n FROM trend),
axis AS (SELECT unnest(generate_series(min(hour), max(hour), 3600)) AS hour FROM known)
SELECT {utc_slot("axis.hour")} AS hour_slot, if(a.hour = b.hour, a.n, 0) AS flights_per_hour,
       a.hour < b.hour AS is_gap,
       if(is_gap, a.n + (b.n - a.n) * (axis.hour - a.hour) / (b.hour - a.hour), a.n) AS filled,
       avg(filled) OVER (ORDER BY axis.hour ROWS 23 PRECEDING) AS moving_mean
FROM axis ASOF JOIN known a ON axis.hour >= a.hour ASOF JOIN known b ON axis.hour <= b.hour
"""


def hourly_aircraft_per_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize hourly counts by the number of polls to separate traffic from polling frequency."""
    return trend.aircraft_per_poll(flights(spark, data_dir))


HOURLY_AIRCRAFT_PER_POLL_SQL = f"""
SELECT {utc_slot()} AS hour_slot, count(*) AS flights_per_hour, count(DISTINCT timestamp) AS polls,
       flights_per_hour / polls AS rows_per_poll, count(DISTINCT icao24) AS aircraft,
       max(in_poll) AS peak_aircraft
FROM flights
JOIN (SELECT timestamp, count(DISTINCT icao24) AS in_poll FROM flights GROUP BY timestamp)
USING (timestamp)
GROUP BY hour_slot
"""


def weekly_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean hourly count for each weekday and hour of day."""
    return trend.weekly_profile(flights(spark, data_dir))


WEEKLY_TRAFFIC_PROFILE_SQL = f"""
WITH {TREND_CTES}
SELECT isodow(hour_slot::TIMESTAMP)::INT AS weekday, hour(hour_slot::TIMESTAMP)::INT AS hour_of_day,
       count(*) AS observed_hours, avg(flights_per_hour) AS mean_count,
       min(flights_per_hour) AS min_count, max(flights_per_hour) AS max_count,
       mean_count / (SELECT avg(flights_per_hour) FROM trend) AS relative_level
FROM trend GROUP BY 1, 2
"""


def hourly_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hourly counts that are outliers for their hour of day, by median absolute deviation."""
    return trend.detect_traffic_anomalies(flights(spark, data_dir))


HOURLY_TRAFFIC_ANOMALIES_SQL = f"""
WITH {TREND_CTES},
levels AS (
    SELECT *, hour(hour_slot::TIMESTAMP) AS peers,
           median(flights_per_hour) OVER (PARTITION BY peers) AS typical
    FROM trend)
SELECT hour_slot, flights_per_hour, typical,
       median(abs(flights_per_hour - typical)) OVER (PARTITION BY peers) AS spread,
       CASE WHEN flights_per_hour > typical + 5 * spread THEN 'high'
            WHEN flights_per_hour < typical - 5 * spread THEN 'low' ELSE 'normal' END AS verdict
FROM levels
"""


def daily_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries per day, with their traffic share and previous day's rank."""
    return countries.daily_top_countries(flights(spark, data_dir))


DAILY_TOP_COUNTRIES_SQL = f"""
WITH daily AS (
    SELECT {utc_date()} AS day,
           row_number() OVER (PARTITION BY day
                              ORDER BY count(*) DESC, origin_country NULLS LAST)::INT AS place,
           origin_country, count(*) AS total_flights, avg(velocity) AS avg_speed,
           count(*) / sum(count(*)) OVER (PARTITION BY day) AS share
    FROM flights WHERE isfinite(velocity) AND timestamp IS NOT NULL GROUP BY day, origin_country)
SELECT daily.*, earlier.place AS previous_place
FROM daily LEFT JOIN daily earlier
  ON earlier.day = daily.day - 1
 AND earlier.origin_country IS NOT DISTINCT FROM daily.origin_country
WHERE daily.place <= 10
"""


def traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute a cube of dashboard metrics over country, day and on-ground status."""
    return countries.traffic_cube(flights(spark, data_dir))


TRAFFIC_CUBE_SQL = f"""
SELECT grouping(origin_country) = 0 AS by_country, grouping(day) = 0 AS by_day,
       grouping(on_ground) = 0 AS by_ground, origin_country, day, on_ground,
       count(*) AS observations, count(DISTINCT icao24) AS aircraft,
       avg(velocity) FILTER (isfinite(velocity)) AS avg_speed
FROM (SELECT *, {utc_date()} AS day FROM flights)
GROUP BY CUBE (origin_country, day, on_ground) HAVING count(*) > 0
"""


def country_speed_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact speed quartiles and summary statistics by country and on-ground status."""
    return countries.speed_distribution(flights(spark, data_dir))


COUNTRY_SPEED_DISTRIBUTION_SQL = """
SELECT origin_country, on_ground, count(*) AS observations, avg(velocity) AS avg_speed,
       stddev_samp(velocity) AS stddev_speed, min(velocity) AS min_speed,
       quantile_cont(velocity, 0.25) AS q1_speed, quantile_cont(velocity, 0.5) AS median_speed,
       quantile_cont(velocity, 0.75) AS q3_speed, max(velocity) AS max_speed
FROM flights WHERE isfinite(velocity) GROUP BY ALL
"""


def busiest_aircraft_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most observed aircraft per country, each with its most frequent callsign."""
    return countries.busiest_aircraft(flights(spark, data_dir))


BUSIEST_AIRCRAFT_BY_COUNTRY_SQL = f"""
WITH usual AS (
    SELECT origin_country, icao24, trim(callsign, ' ') AS usual_callsign FROM flights
    WHERE usual_callsign NOT IN ('', 'UNKNOWN') GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY origin_country, icao24
                               ORDER BY count(*) DESC, usual_callsign) = 1),
ranked AS (
    SELECT origin_country,
           row_number() OVER (PARTITION BY origin_country ORDER BY count(*) DESC, icao24)::INT
               AS place,
           icao24, count(*) AS observations, count(DISTINCT {utc_date()}) AS active_days
    FROM flights WHERE origin_country IS NOT NULL AND icao24 IS NOT NULL
    GROUP BY origin_country, icao24)
SELECT * FROM ranked LEFT JOIN usual USING (origin_country, icao24) WHERE place <= 10
"""


def approx_distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct aircraft per country by day, week and overall from stored daily sketches."""
    sketches_df = publish_aircraft_sketches(
        create_empty_store(spark), flights(spark, data_dir)
    )
    return sketches.aircraft_by_period(sketches_df)


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median, 90th and 99th percentiles of airborne speed."""
    return sketches.daily_speed_quantiles(flights(spark, data_dir))


def approx_frequent_callsigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unusually frequent callsigns (heavy hitters), such as defaults and test values."""
    return sketches.frequent_callsigns(flights(spark, data_dir))
