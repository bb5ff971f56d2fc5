"""Data quality reports covering completeness, freshness and validity."""

from pyspark.sql import DataFrame, SparkSession

from skytally.operators import changes, dumps, quality
from skytally.queries._inputs import read_change_feed, dump_lines, flights, snapshots
from skytally.queries._sql import (
    CHANGE_CTES,
    HAS_POSITION,
    RECEIVED_CTE,
    RESPONSE_CTES,
    utc_date,
    utc_slot,
)


def export_schema_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields in the dumped documents, with their JSON types and frequencies."""
    return dumps.schema_audit(dump_lines(spark, data_dir))


EXPORT_SCHEMA_AUDIT_SQL = """
WITH objects AS (
    SELECT line_id, if(json_valid(doc), doc, NULL)::JSON AS document FROM flight_docs
    WHERE json_type(document) = 'OBJECT'),
fields AS (SELECT *, unnest(list_distinct(json_keys(document))) AS field FROM objects),
typed AS (SELECT *, lower(json_type(document, '/' || field)) AS kind FROM fields)
SELECT field,
       CASE WHEN kind IN ('bigint', 'ubigint', 'double') THEN 'number'
            WHEN kind = 'varchar' THEN 'string' ELSE kind END AS json_type,
       count(*) AS documents, count(*) / (SELECT count(*) FROM objects) AS share,
       min(line_id) AS first_line_id
FROM typed GROUP BY 1, 2
"""


def flight_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column for null, non-finite, blank and out-of-range values."""
    return quality.profile_columns(flights(spark, data_dir))


def _profile_sql(
    column: str, is_text: bool = False, possible: str | None = None
) -> str:
    is_non_finite = f"NOT isfinite({column})" if possible else "false"
    is_out_of_range = (
        f"isfinite({column}) AND NOT {column} {possible}" if possible else "false"
    )
    is_blank = f"regexp_full_match({column}, ' *')" if is_text else "false"
    return f"""
    SELECT '{column}' AS column_name, count(*) AS total_rows, count(*) - count({column}) AS null_rows,
           count(*) FILTER ({is_non_finite}) AS non_finite_rows,
           count(*) FILTER ({is_blank}) AS blank_rows,
           count(*) FILTER ({is_out_of_range}) AS out_of_range_rows,
           count(DISTINCT {column}) AS distinct_values
    FROM flights"""


FLIGHT_QUALITY_PROFILE_SQL = " UNION ALL ".join(
    [
        _profile_sql("id", is_text=True),
        _profile_sql("icao24", is_text=True),
        _profile_sql("callsign", is_text=True),
        _profile_sql("origin_country", is_text=True),
        _profile_sql("longitude", possible="BETWEEN -180 AND 180"),
        _profile_sql("latitude", possible="BETWEEN -90 AND 90"),
        _profile_sql("velocity", possible=">= 0"),
        _profile_sql("on_ground"),
        _profile_sql("timestamp"),
    ]
)


def count_coverage_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile per-country row counts across the summary, trend, live counts and map."""
    return quality.coverage_by_country(flights(spark, data_dir))


COUNT_COVERAGE_BY_COUNTRY_SQL = f"""
SELECT origin_country, count(*) AS observations, count(*) FILTER (isfinite(velocity)) AS in_summary,
       count(timestamp) AS in_trend, count(origin_country) AS in_live_counts,
       count(*) FILTER ({HAS_POSITION}) AS on_map,
       count(*) FILTER (isfinite(velocity) AND timestamp IS NOT NULL
                        AND origin_country IS NOT NULL AND {HAS_POSITION}) AS in_all
FROM flights GROUP BY origin_country
"""


def country_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants that split one country's traffic across several rows of a ranking."""
    return quality.country_name_variants(flights(spark, data_dir))


COUNTRY_NAME_VARIANTS_SQL = """
SELECT origin_country,
       first(origin_country) OVER (PARTITION BY lower(nfc_normalize(trim(origin_country, ' ')))
                                   ORDER BY count(*) DESC, origin_country) AS usual_name,
       count(*) AS observations
FROM flights GROUP BY origin_country QUALIFY origin_country <> usual_name
"""


def shared_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transponder addresses used by multiple aircraft in the same poll."""
    return quality.shared_addresses(flights(spark, data_dir))


SHARED_ADDRESSES_SQL = """
SELECT icao24, count(*) AS polls, count(*) FILTER (senders > 1) AS shared_polls,
       max(senders) AS peak_senders
FROM (SELECT icao24, timestamp, count(DISTINCT name) AS senders
      FROM (SELECT *, upper(trim(callsign, ' ')) AS name FROM flights)
      WHERE icao24 IS NOT NULL AND timestamp IS NOT NULL AND name NOT IN ('', 'UNKNOWN')
      GROUP BY ALL)
GROUP BY icao24 HAVING shared_polls > 0
"""


def collector_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of failed, unusable, loaded and stale (duplicate body) responses."""
    return quality.collector_health(snapshots(spark, data_dir))


COLLECTOR_HEALTH_DAILY_SQL = f"""
WITH {RESPONSE_CTES},
copies AS (
    SELECT *, row_number() OVER (PARTITION BY body, reason ORDER BY fetched_at, snapshot_id) AS nth
    FROM verdicts)
SELECT {utc_date("fetched_at")} AS day, count(*) AS requests,
       count(*) FILTER (reason = 'http_status') AS http_failures,
       count(*) FILTER (reason <> 'http_status') AS unusable,
       count(*) FILTER (reason IS NULL) AS loaded,
       sum(if(reason IS NULL, copies.loaded, 0))::BIGINT AS rows_loaded,
       count(*) FILTER (reason IS NULL AND nth > 1) AS stale
FROM copies GROUP BY day
"""


def collection_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in data collection, so that they are not mistaken for periods of zero traffic."""
    return quality.find_outages(flights(spark, data_dir))


COLLECTION_OUTAGES_SQL = """
SELECT timestamp AS last_poll, lead(timestamp) OVER polls AS next_poll,
       next_poll - last_poll AS gap_seconds,
       greatest(floor(next_poll / 3600) - floor(last_poll / 3600) - 1, 0)::BIGINT AS empty_hours,
       count(*) AS rows_before, lead(count(*)) OVER polls AS rows_after
FROM flights WHERE timestamp IS NOT NULL GROUP BY timestamp
WINDOW polls AS (ORDER BY timestamp) QUALIFY gap_seconds > 1800
"""


def live_count_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift between the live counts and the table's actual row counts."""
    return changes.live_count_drift(
        flights(spark, data_dir), read_change_feed(spark, data_dir)
    )


LIVE_COUNT_DRIFT_SQL = f"""
WITH {CHANGE_CTES}, {RECEIVED_CTE}
SELECT origin_country, live_count, coalesce(stored, 0) AS table_count,
       live_count - table_count AS excess
FROM (SELECT origin_country, count(*) AS live_count
      FROM (FROM flights UNION ALL FROM received) WHERE origin_country IS NOT NULL GROUP BY ALL)
LEFT JOIN (SELECT origin_country, count(*) AS stored FROM merged GROUP BY ALL)
USING (origin_country)
"""


def change_feed_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly statistics on the latency from event time to arrival in the change feed."""
    return quality.compute_feed_delay(read_change_feed(spark, data_dir))


CHANGE_FEED_DELAY_SQL = f"""
WITH delays AS (
    SELECT DISTINCT change_id, received_at, received_at - new_val.timestamp AS delay
    FROM flight_changes WHERE old_val IS NULL AND new_val.timestamp IS NOT NULL)
SELECT {utc_slot("received_at")} AS hour_slot, count(*) AS records,
       list(delay ORDER BY delay)[(records + 1) // 2] AS median_delay,
       list(delay ORDER BY delay)[(95 * records + 99) // 100] AS p95_delay,
       max(delay) AS max_delay, count(*) FILTER (delay > 600) AS late_records
FROM delays GROUP BY hour_slot
"""
