"""Store maintenance queries: import, CDC merge, deduplication, archival and retention."""

from pyspark.sql import DataFrame, SparkSession

from skytally.functions.speeds import avg_speed
from skytally.operators.trend import hourly_trend
from skytally.plans import analysis, maintenance, retention, upkeep
from skytally.queries._inputs import (
    read_change_feed,
    dump_lines,
    create_empty_store,
    flights,
    snapshots,
    create_store_with_flights,
)
from skytally.queries._sql import (
    CHANGE_CTES,
    OBSERVED_COLUMN_LIST,
    RESPONSE_CTES,
    utc_date,
    utc_slot,
)
from skytally.sources.daily import DayPartitionedTable
from skytally.sources.scratch import new_scratch_path


def import_store_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import text dumps into a typed table, deduplicating by ID and quarantining corrupt lines."""
    store = create_empty_store(spark)
    maintenance.import_dump(store, dump_lines(spark, data_dir))
    return store.imported_flights.read()


IMPORT_STORE_EXPORT_SQL = """
SELECT document ->> 'id' AS id, document ->> 'icao24' AS icao24,
       document ->> 'callsign' AS callsign, document ->> 'origin_country' AS origin_country,
       try_cast(document ->> 'longitude' AS DOUBLE) AS longitude,
       try_cast(document ->> 'latitude' AS DOUBLE) AS latitude,
       try_cast(document ->> 'velocity' AS DOUBLE) AS velocity,
       try_cast(document ->> 'on_ground' AS BOOLEAN) AS on_ground,
       try_cast(document ->> 'timestamp' AS BIGINT) AS timestamp
FROM (SELECT line_id, if(json_valid(doc), doc, NULL)::JSON AS document FROM flight_docs)
WHERE json_type(document, '$.id') = 'VARCHAR'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id DESC) = 1
"""


def apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed's inserts, updates and deletes into the stored observations."""
    store = create_store_with_flights(spark, data_dir)
    maintenance.apply_changes(store, read_change_feed(spark, data_dir))
    return store.flights.read()


APPLY_CHANGES_SQL = f"WITH {CHANGE_CTES} SELECT * FROM merged"


def dedupe_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the observations without the duplicates caused by repeated responses."""
    return maintenance.write_distinct_flights(
        create_empty_store(spark), flights(spark, data_dir)
    )


DEDUPE_OBSERVATIONS_SQL = f"""
SELECT min(id) AS id, {OBSERVED_COLUMN_LIST}, count(*) AS copies FROM flights GROUP BY {OBSERVED_COLUMN_LIST}
"""


def update_trend_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the hourly trend, then update it incrementally from the new responses."""
    store = create_empty_store(spark)
    store.trend.replace(hourly_trend(flights(spark, data_dir)))
    return analysis.update_trend(store, snapshots(spark, data_dir))


UPDATE_TREND_INCREMENTALLY_SQL = f"""
WITH {RESPONSE_CTES}
SELECT {utc_slot()} AS hour_slot, count(*) AS flights_per_hour, count(*) FILTER (is_new) AS added
FROM (SELECT timestamp, false AS is_new FROM flights UNION ALL SELECT timestamp, true FROM incoming)
WHERE timestamp IS NOT NULL GROUP BY hour_slot
"""


def update_summary_from_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full country summary, then update the countries affected by the change feed."""
    flights_df = flights(spark, data_dir)
    changes_df = read_change_feed(spark, data_dir)
    return analysis.update_summary(
        create_empty_store(spark), flights_df, changes_df
    ).read()


UPDATE_SUMMARY_FROM_CHANGES_SQL = f"""
WITH {CHANGE_CTES}
SELECT origin_country, count(*) FILTER (NOT is_current) AS total_before,
       count(*) FILTER (is_current) AS total_flights, avg(velocity) FILTER (is_current) AS avg_speed
FROM (SELECT *, false AS is_current FROM flights UNION ALL SELECT *, true FROM merged)
WHERE isfinite(velocity) GROUP BY origin_country
"""


def archive_flights_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive observations by day, reload the latest partition and return per-partition stats."""
    archive = DayPartitionedTable(spark, new_scratch_path(spark, "archive"))
    flights_df = flights(spark, data_dir)
    maintenance.archive_flights(archive, flights_df)
    maintenance.reload_latest_day(archive, flights_df)
    return maintenance.describe_archive(archive)


ARCHIVE_FLIGHTS_BY_DAY_SQL = f"""
SELECT {utc_date()} AS day, count(*) AS observations, count(DISTINCT timestamp) AS polls,
       min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM flights GROUP BY day
"""


def rollup_expired_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retain seven days of raw observations and roll up older rows by hour and country."""
    store = create_store_with_flights(spark, data_dir)
    retention.roll_up_expired(store)
    return retention.expired_totals(store).select("*", avg_speed()).drop("speed_sum")


ROLLUP_EXPIRED_OBSERVATIONS_SQL = f"""
SELECT {utc_slot()} AS hour_slot, origin_country, count(*) AS observations,
       count(*) FILTER (isfinite(velocity)) AS speed_rows,
       avg(velocity) FILTER (isfinite(velocity)) AS avg_speed
FROM flights WHERE {utc_date()} <= (SELECT max({utc_date()}) - 7 FROM flights) GROUP BY ALL
"""


def document_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 audit history: every document version with its validity interval."""
    return maintenance.write_document_versions(
        create_empty_store(spark), read_change_feed(spark, data_dir)
    )


DOCUMENT_VERSIONS_SQL = f"""
WITH {CHANGE_CTES},
chained AS (
    SELECT *, count(new_val) OVER history AS version, lead(received_at) OVER history AS valid_to,
           lead(if(new_val IS NULL, 'deleted', 'replaced'), 1, 'current') OVER history AS state
    FROM records WINDOW history AS (PARTITION BY document ORDER BY change_id))
SELECT change_id, version::INT AS version, unnest(new_val), received_at AS valid_from, valid_to,
       state
FROM chained WHERE new_val IS NOT NULL
"""


def maintain_shared_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion, CDC merge and rollup on one store; return its published summary and trend."""
    store = create_store_with_flights(spark, data_dir)
    upkeep.maintain_store(
        store, snapshots(spark, data_dir), read_change_feed(spark, data_dir)
    )
    summary_df = (
        store.country_summary.read()
        .filter("total_flights > 0")
        .selectExpr(
            "'summary' AS result",
            "origin_country",
            "string(NULL) AS hour_slot",
            "total_flights AS observations",
            "avg_speed",
        )
    )
    trend_df = store.trend.read().selectExpr(
        "'trend' AS result", "hour_slot", "flights_per_hour AS observations"
    )
    return summary_df.unionByName(trend_df, allowMissingColumns=True)


MAINTAIN_SHARED_STORE_SQL = f"""
WITH {RESPONSE_CTES}, {CHANGE_CTES}, observed AS (SELECT * FROM merged UNION ALL SELECT * FROM incoming)
SELECT 'summary' AS result, origin_country, NULL::VARCHAR AS hour_slot, count(*) AS observations,
       avg(velocity) AS avg_speed
FROM observed WHERE isfinite(velocity) GROUP BY origin_country
UNION ALL
SELECT 'trend', NULL, {utc_slot()} AS slot, count(*), NULL
FROM observed WHERE timestamp IS NOT NULL GROUP BY slot
"""
