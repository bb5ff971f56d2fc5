"""Analysis queries: end-to-end jobs, followed by their individual steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from skytally import schemas
from skytally.functions import clock
from skytally.operators import cleaning, countries, quality, trend
from skytally.plans import analysis
from skytally.plans.dashboard import load_chart_data
from skytally.plans.retention import roll_up_expired
from skytally.queries._inputs import (
    create_empty_store,
    flights,
    create_store_with_flights,
    table_path,
)
from skytally.queries._sql import HAS_POSITION, SUMMARY_CTE, TREND_CTES, utc_slot
from skytally.queries.storage import EXPORT_JSON_SAFE_SQL
from skytally.sources.store import Store

VIEWER_ZONES = ("UTC", "Asia/Kolkata", "America/New_York")

# Two example ad hoc Spark SQL queries over the cleaned views.
GROUND_STATE_COMPARISON = """
SELECT on_ground, sum(speed_rows) AS speed_rows, max(avg_speed) AS avg_speed,
       sum(timed_rows) AS timed_rows, sum(active_hours) AS active_hours
FROM (SELECT on_ground, count(*) AS speed_rows, avg(velocity) AS avg_speed,
             0 AS timed_rows, 0 AS active_hours
      FROM flights_clean GROUP BY on_ground
      UNION ALL
      SELECT on_ground, 0, NULL, count(*), count(DISTINCT timestamp - pmod(timestamp, 3600))
      FROM flights_time_clean GROUP BY on_ground)
GROUP BY on_ground
"""

TIME_SPAN_BY_COUNTRY = """
SELECT origin_country, count(*) AS observations,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM flights_time_clean GROUP BY origin_country
"""


def refresh_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the top ten countries and the hourly trend, each as a table and a CSV file."""
    return _read_published_results(_create_store_with_analysis(spark, data_dir))


REFRESH_ANALYSIS_SQL = f"""
WITH {SUMMARY_CTE}, {TREND_CTES}
SELECT 'summary' AS result, place, origin_country, total_flights, avg_speed
FROM summary WHERE place <= 10
UNION ALL BY NAME
SELECT 'trend' AS result, (hour_index + 1)::INT AS place, hour_slot, flights_per_hour FROM trend
"""


def analysis_after_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up expired rows, then publish the same analysis from the rollup and retained rows."""
    store = create_store_with_flights(spark, data_dir)
    roll_up_expired(store)
    analysis.refresh_store_analysis(store)
    return _read_published_results(store)


ANALYSIS_AFTER_ROLLUP_SQL = REFRESH_ANALYSIS_SQL


def load_dashboard_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the analysis and load its CSV files as typed chart data."""
    store = _create_store_with_analysis(spark, data_dir)
    return load_chart_data(spark, store.summary_csv, store.trend_csv)


LOAD_DASHBOARD_DATA_SQL = f"""
WITH {SUMMARY_CTE}, {TREND_CTES}
SELECT 'countries' AS chart, nullif(origin_country, '') AS origin_country,
       NULL::TIMESTAMP AS hour_start, total_flights AS observations, avg_speed
FROM summary WHERE place <= 10
UNION ALL SELECT 'hours', NULL, hour_slot::TIMESTAMP, flights_per_hour, NULL FROM trend
"""


def country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all countries by count of finite-velocity observations and compute their mean speed."""
    summary_df = countries.country_summary(flights(spark, data_dir))
    return countries.with_country_rank(summary_df, "total_flights")


COUNTRY_SUMMARY_SQL = f"WITH {SUMMARY_CTE} SELECT * FROM summary"


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries by observation count, with their mean speeds."""
    return countries.top_countries(flights(spark, data_dir))


TOP_COUNTRIES_SQL = f"""
WITH {SUMMARY_CTE} SELECT * EXCLUDE place FROM summary WHERE place <= 10 ORDER BY place
"""


def hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations per UTC hour, omitting hours with no data."""
    return trend.hourly_trend(flights(spark, data_dir))


HOURLY_TREND_SQL = f"WITH {TREND_CTES} SELECT hour_slot, flights_per_hour FROM trend"


def ordered_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly trend in chronological order."""
    return trend.sort_trend(hourly_trend(spark, data_dir))


ORDERED_TREND_SQL = f"{HOURLY_TREND_SQL} ORDER BY hour_index"


def hourly_trend_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations per local hour for each time zone in `VIEWER_ZONES`."""
    return trend.trend_by_zone(flights(spark, data_dir), VIEWER_ZONES)


HOURLY_TREND_BY_ZONE_SQL = f"""
SELECT zone, strftime(timezone(zone, to_timestamp(timestamp)), '%Y-%m-%d %H:00:00') AS hour_slot,
       count(*) AS flights_per_hour
FROM (SELECT timestamp, unnest({list(VIEWER_ZONES)}) AS zone FROM flights)
WHERE timestamp IS NOT NULL GROUP BY ALL
"""


def sql_over_clean_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ad hoc query that compares the two cleaned views by `on_ground`."""
    return cleaning.sql_over_views(flights(spark, data_dir), GROUND_STATE_COMPARISON)


SQL_OVER_CLEAN_VIEWS_SQL = f"""
SELECT on_ground, count(*) FILTER (isfinite(velocity)) AS speed_rows,
       avg(velocity) FILTER (isfinite(velocity)) AS avg_speed,
       count(timestamp) AS timed_rows, count(DISTINCT {utc_slot()}) AS active_hours
FROM flights WHERE isfinite(velocity) OR timestamp IS NOT NULL GROUP BY on_ground
"""


def sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ad hoc query that returns the first and last timestamp for each country."""
    return cleaning.sql_over_views(flights(spark, data_dir), TIME_SPAN_BY_COUNTRY)


SQL_OVER_VIEWS_SQL = f"""
WITH flights_time_clean AS (SELECT * FROM flights WHERE timestamp IS NOT NULL)
{TIME_SPAN_BY_COUNTRY}
"""


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the observations with the inferred Parquet schema and check for missing columns."""
    path = table_path(data_dir, "flights")
    return schemas.require_columns(
        spark.read.parquet(path), *schemas.FLIGHTS.names, source=path
    )


REQUIRE_COLUMNS_SQL = "SELECT * FROM flights"


def filter_finite_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observations with a finite velocity, as required by the country summary."""
    return cleaning.filter_finite_velocity(flights(spark, data_dir))


FILTER_FINITE_VELOCITY_SQL = "SELECT * FROM flights WHERE isfinite(velocity)"


def filter_timed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observations with a non-null timestamp, as required by the hourly trend."""
    return cleaning.filter_has_timestamp(flights(spark, data_dir))


FILTER_TIMED_SQL = "SELECT * FROM flights WHERE timestamp IS NOT NULL"


def null_non_finite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace NaN and infinite values in the observations with null."""
    return cleaning.nullify_non_finite(flights(spark, data_dir))


NULL_NON_FINITE_SQL = EXPORT_JSON_SAFE_SQL


def positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latitude and longitude of observations that have both coordinates."""
    return cleaning.positions(flights(spark, data_dir))


POSITIONS_SQL = f"SELECT latitude, longitude FROM flights WHERE {HAS_POSITION}"


def country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations per non-null country, without filtering on velocity."""
    return countries.country_counts(flights(spark, data_dir))


COUNTRY_COUNTS_SQL = """
SELECT origin_country, count(*) AS observations FROM flights
WHERE origin_country IS NOT NULL GROUP BY origin_country
"""


def ranked_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank non-null countries by descending observation count."""
    return countries.rank_country_counts(country_counts(spark, data_dir))


RANKED_COUNTS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY observations DESC, origin_country)::INT AS place
FROM ({COUNTRY_COUNTS_SQL}) ORDER BY place
"""


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows per poll timestamp."""
    return quality.count_rows(flights(spark, data_dir), "timestamp")


ROW_COUNTS_SQL = (
    "SELECT timestamp, count(*) AS observations FROM flights GROUP BY timestamp"
)


def hour_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the formatted UTC hour bucket of each observation."""
    return flights(spark, data_dir).select("id", clock.hour_slot().alias("hour_slot"))


HOUR_SLOT_SQL = f"SELECT id, {utc_slot()} AS hour_slot FROM flights"


def parse_hour_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly trend with `hour_slot` parsed into a timestamp for charting."""
    return hourly_trend(spark, data_dir).withColumn(
        "hour_start", clock.parse_hour_slot()
    )


PARSE_HOUR_SLOT_SQL = (
    f"SELECT *, hour_slot::TIMESTAMP AS hour_start FROM ({HOURLY_TREND_SQL})"
)


def _create_store_with_analysis(spark: SparkSession, data_dir: str) -> Store:
    store = create_empty_store(spark)
    # Infer the schema from the files; an explicit schema would read missing columns as nulls.
    analysis.refresh_analysis(
        store, spark.read.parquet(table_path(data_dir, "flights"))
    )
    return store


def _read_published_results(store: Store) -> DataFrame:
    summary_df = countries.with_country_rank(
        store.summary.read(), "total_flights"
    ).select(lit("summary").alias("result"), "place", *schemas.SUMMARY_SCHEMA.names)
    trend_df = trend.index_hours(store.trend.read()).select(
        lit("trend").alias("result"),
        (col("hour_index") + 1).cast("int").alias("place"),
        *schemas.TREND_SCHEMA.names,
    )
    return summary_df.unionByName(trend_df, allowMissingColumns=True)
