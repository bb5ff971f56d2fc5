"""Table and file export round trips. Each function writes data, reads it back and returns it."""

from pyspark.sql import DataFrame, SparkSession

from skytally import schemas
from skytally.operators.countries import (
    country_rank_order,
    country_summary,
    top_countries,
)
from skytally.operators.responses import normalize_snapshots
from skytally.queries._inputs import (
    create_empty_store,
    export_scratch_trend,
    flights,
    snapshots,
    create_store_with_flights,
)
from skytally.queries._sql import RESPONSE_CTES, SUMMARY_CTE, TREND_CTES
from skytally.sources import exports
from skytally.sources.landed import read_files
from skytally.sources.scratch import new_scratch_path
from skytally.sources.store import Store


def export_json_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the observations as strictly valid JSON Lines, with non-finite numbers as null."""
    export_dir = new_scratch_path(spark, "json-export")
    exports.write_json_lines(flights(spark, data_dir), export_dir)
    return read_files(spark, export_dir, schemas.FLIGHTS, "json")


EXPORT_JSON_SAFE_SQL = """
SELECT * REPLACE (if(isfinite(longitude), longitude, NULL) AS longitude,
                  if(isfinite(latitude), latitude, NULL) AS latitude,
                  if(isfinite(velocity), velocity, NULL) AS velocity)
FROM flights
"""


def ensure_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate the observations table, then reopen it, which preserves its rows."""
    store = create_store_with_flights(spark, data_dir)
    return Store(spark, store.root.path, store.database).flights.read()


ENSURE_TABLE_SQL = "SELECT * FROM flights"


def append_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the observations parsed from API responses to the table, without deduplicating."""
    table = create_store_with_flights(spark, data_dir).flights
    table.append(normalize_snapshots(snapshots(spark, data_dir)))
    return table.read()


APPEND_FLIGHTS_SQL = (
    f"WITH {RESPONSE_CTES} SELECT * FROM flights UNION ALL SELECT * FROM incoming"
)


def scan_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full observations table by its catalog name, as any SQL client can."""
    return spark.read.table(create_store_with_flights(spark, data_dir).flights.name)


SCAN_FLIGHTS_SQL = "SELECT * FROM flights"


def overwrite_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the summary of all countries, then overwrite it with the top ten."""
    table = create_empty_store(spark).summary
    flights_df = flights(spark, data_dir)
    table.replace(country_summary(flights_df))
    table.replace(top_countries(flights_df))
    return table.read()


OVERWRITE_TABLE_SQL = (
    f"WITH {SUMMARY_CTE} SELECT * EXCLUDE place FROM summary WHERE place <= 10"
)


def write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full country summary as one sorted CSV file, preserving special characters."""
    path = f"{new_scratch_path(spark, 'csv-export')}/summary.csv"
    exports.write_csv(
        country_summary(flights(spark, data_dir)), path, country_rank_order()
    )
    return exports.read_csv(spark, path, schemas.SUMMARY_SCHEMA)


WRITE_CSV_SQL = f"""
WITH {SUMMARY_CTE}
SELECT nullif(origin_country, '') AS origin_country, total_flights, avg_speed FROM summary
"""


def read_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read an exported trend CSV file with an explicit schema."""
    return exports.read_csv(
        spark, export_scratch_trend(spark, data_dir), schemas.TREND_SCHEMA
    )


READ_CSV_SQL = f"WITH {TREND_CTES} SELECT hour_slot, flights_per_hour FROM trend"
