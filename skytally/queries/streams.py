"""Streaming queries. Each processes all available input, then reads back its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skytally.operators.changes import extract_upserts
from skytally.operators.responses import normalize_snapshots
from skytally.plans.collector import collect_responses
from skytally.plans.maintenance import apply_changes
from skytally.plans.retention import roll_up_expired
from skytally.queries._inputs import (
    read_change_feed,
    create_empty_store,
    flights,
    snapshots,
    create_store_with_flights,
)
from skytally.queries._sql import (
    CHANGE_CTES,
    HAS_POSITION,
    HAS_VALID_COORDINATES,
    RECEIVED_CTE,
    RESPONSE_CTES,
    SUMMARY_CTE,
    TREND_CTES,
    build_points_cte,
)
from skytally.sources.scratch import materialize
from skytally.streaming.collector import start_collector
from skytally.streaming.feed import RecentRecords, Replica
from skytally.streaming.live import (
    CountryCounts,
    History,
    PositionFeed,
    run_live_pipeline,
    start_live_view,
)
from skytally.streaming.published import HourlyTrend, NextHourForecast, TopCountries
from skytally.streaming.running import TRIGGER_AVAILABLE_NOW, await_queries
from skytally.streaming.traffic import (
    AircraftSessions,
    DeduplicatedObservations,
    LatestPositions,
    SlidingCountryCounts,
)


def _live_counts_sql(relation: str) -> str:
    return f"""
    SELECT origin_country, count(*) AS observations,
           row_number() OVER (ORDER BY count(*) DESC, origin_country)::INT AS place
    FROM {relation} WHERE origin_country IS NOT NULL GROUP BY origin_country"""


def collect_snapshots_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collector as a streaming query that tolerates invalid responses and restarts."""
    store = create_empty_store(spark)
    await_queries(
        start_collector(
            store, snapshots(spark, data_dir, streaming=True), TRIGGER_AVAILABLE_NOW
        )
    )
    return store.flights.read()


COLLECT_SNAPSHOTS_STREAM_SQL = f"WITH {RESPONSE_CTES} SELECT * FROM incoming"


def follow_live_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all live view queries on the change feed and return the ranked country counts."""
    store = create_empty_store(spark)
    upserts_df = extract_upserts(read_change_feed(spark, data_dir, streaming=True))
    await_queries(*start_live_view(store, upserts_df, TRIGGER_AVAILABLE_NOW))
    return CountryCounts(store).read()


FOLLOW_LIVE_CHANGES_SQL = f"WITH {RECEIVED_CTE} {_live_counts_sql('received')}"


def responses_to_live_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collector and the live view together, counting both existing and appended rows."""
    store = create_store_with_flights(spark, data_dir)
    run_live_pipeline(
        store, snapshots(spark, data_dir, streaming=True), until_caught_up=True
    )
    return CountryCounts(store).read()


RESPONSES_TO_LIVE_VIEW_SQL = f"""
WITH {RESPONSE_CTES} {_live_counts_sql("(FROM flights UNION ALL FROM incoming)")}
"""


def stream_flight_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the observations, starting with existing rows, and append each to the history."""
    return History(create_empty_store(spark)).catch_up(
        flights(spark, data_dir, streaming=True)
    )


STREAM_FLIGHT_HISTORY_SQL = "SELECT * FROM flights"


def stream_map_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the position of every change feed upsert to the live map."""
    upserts_df = extract_upserts(read_change_feed(spark, data_dir, streaming=True))
    return PositionFeed(create_empty_store(spark)).catch_up(upserts_df)


STREAM_MAP_POSITIONS_SQL = f"""
WITH {RECEIVED_CTE} SELECT latitude, longitude FROM received WHERE {HAS_POSITION}
"""


def stream_hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the published hourly trend, updating past hours when late data arrives."""
    return HourlyTrend(create_empty_store(spark)).catch_up(
        flights(spark, data_dir, streaming=True)
    )


STREAM_HOURLY_TREND_SQL = (
    f"WITH {TREND_CTES} SELECT hour_slot, flights_per_hour FROM trend"
)


def stream_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the published top ten countries and their mean speeds."""
    return TopCountries(create_empty_store(spark)).catch_up(
        flights(spark, data_dir, streaming=True)
    )


STREAM_TOP_COUNTRIES_SQL = f"""
WITH {SUMMARY_CTE} SELECT place, * EXCLUDE place FROM summary WHERE place <= 10
"""


def stream_next_hour_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the linear next-hour forecast automatically as new data arrives."""
    return NextHourForecast(create_empty_store(spark)).catch_up(
        flights(spark, data_dir, streaming=True)
    )


STREAM_NEXT_HOUR_FORECAST_SQL = f"""
WITH {TREND_CTES} SELECT points AS hour_index, observations, prediction FROM line
"""


def stream_latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest position per aircraft. Late data never overwrites a newer position."""
    return LatestPositions(create_empty_store(spark)).catch_up(
        flights(spark, data_dir, streaming=True)
    )


STREAM_LATEST_POSITIONS_SQL = f"""
WITH {build_points_cte(HAS_VALID_COORDINATES)}
SELECT * FROM points QUALIFY timestamp = max(timestamp) OVER (PARTITION BY icao24)
"""


def stream_recent_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the 200 most recent records from the change feed."""
    return RecentRecords(create_empty_store(spark)).catch_up(
        read_change_feed(spark, data_dir, streaming=True)
    )


STREAM_RECENT_RECORDS_SQL = """
SELECT row_number() OVER (ORDER BY change_id DESC)::INT AS place, *
FROM (SELECT DISTINCT change_id, unnest(new_val) FROM flight_changes WHERE new_val IS NOT NULL)
QUALIFY place <= 200
"""


def stream_distinct_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate observations, even when a duplicate arrives much later with a new id."""
    return DeduplicatedObservations(create_empty_store(spark)).catch_up(
        flights(spark, data_dir, streaming=True)
    )


def stream_table_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table replica from the change feed alone, applying upserts and deletes."""
    return Replica(create_empty_store(spark)).catch_up(
        read_change_feed(spark, data_dir, streaming=True)
    )


STREAM_TABLE_REPLICA_SQL = f"""
WITH {CHANGE_CTES} SELECT unnest(new_val), change_id FROM deciding WHERE new_val IS NOT NULL
"""


def stream_sliding_country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations per country in one-hour windows that slide every ten minutes."""
    view = SlidingCountryCounts(create_empty_store(spark))
    return view.catch_up(flights(spark, data_dir, streaming=True))


STREAM_SLIDING_COUNTRY_COUNTS_SQL = """
SELECT window_start, origin_country, count(*) AS observations,
       avg(velocity) FILTER (isfinite(velocity)) AS avg_speed
FROM (SELECT *, (floor(timestamp / 600)::BIGINT - unnest(range(6))) * 600 AS window_start
      FROM flights WHERE timestamp IS NOT NULL AND origin_country IS NOT NULL)
GROUP BY ALL
"""


def stream_aircraft_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each aircraft's observations, recording when it was first and last seen."""
    return AircraftSessions(create_empty_store(spark)).catch_up(
        flights(spark, data_dir, streaming=True)
    )


STREAM_AIRCRAFT_SESSIONS_SQL = """
WITH marked AS (
    SELECT *, coalesce(timestamp - lag(timestamp) OVER track > 1800, true) AS opens
    FROM flights WHERE icao24 IS NOT NULL AND timestamp IS NOT NULL
    WINDOW track AS (PARTITION BY icao24 ORDER BY timestamp))
SELECT icao24, min(timestamp) AS first_seen, max(timestamp) AS last_seen, count(*) AS observations,
       count(*) FILTER (NOT on_ground) AS airborne_observations
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY icao24 ORDER BY timestamp) AS nth FROM marked)
GROUP BY icao24, nth
"""


def change_new_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the new row from each insert or update in the change feed, skipping deletes."""
    return extract_upserts(read_change_feed(spark, data_dir))


CHANGE_NEW_VALUES_SQL = f"WITH {RECEIVED_CTE} SELECT * FROM received"


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse streamed responses directly into observation files, without recording load metadata."""
    observations_df = normalize_snapshots(snapshots(spark, data_dir, streaming=True))
    return History(create_empty_store(spark)).catch_up(observations_df)


STREAM_INGEST_SQL = COLLECT_SNAPSHOTS_STREAM_SQL


def stream_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the table, stop, append the parsed responses, and resume to process the new rows."""
    store = create_store_with_flights(spark, data_dir)
    History(store).catch_up(store.flights.stream())
    store.flights.append(normalize_snapshots(snapshots(spark, data_dir)))
    return History(store).catch_up(store.flights.stream())


STREAM_FLIGHTS_SQL = f"WITH {RESPONSE_CTES} FROM flights UNION ALL FROM incoming"


def stream_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every change feed upsert to the history."""
    upserts_df = extract_upserts(read_change_feed(spark, data_dir, streaming=True))
    return History(create_empty_store(spark)).catch_up(upserts_df)


STREAM_HISTORY_SQL = CHANGE_NEW_VALUES_SQL


def stream_country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain ranked country counts from a stream of the stored observations."""
    return CountryCounts(create_empty_store(spark)).catch_up(
        flights(spark, data_dir, streaming=True)
    )


STREAM_COUNTRY_COUNTS_SQL = _live_counts_sql("flights")


def stream_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the map's position feed from a stream of the stored observations."""
    return PositionFeed(create_empty_store(spark)).catch_up(
        flights(spark, data_dir, streaming=True)
    )


STREAM_POSITIONS_SQL = f"SELECT latitude, longitude FROM flights WHERE {HAS_POSITION}"


def live_view_across_rewrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows the live view receives across a change merge, a rollup and an append."""
    store = create_store_with_flights(spark, data_dir)

    def refresh_counts(count_column: str) -> DataFrame:
        await_queries(
            *start_live_view(store, store.flights.stream(), TRIGGER_AVAILABLE_NOW)
        )
        counts_df = CountryCounts(store).read().select("origin_country", "observations")
        return materialize(
            counts_df.toDF("origin_country", count_column), "live-counts"
        )

    initial_counts_df = refresh_counts("initial_rows")
    apply_changes(store, read_change_feed(spark, data_dir))
    roll_up_expired(store)
    post_rewrite_counts_df = refresh_counts("rewritten")
    collect_responses(store, snapshots(spark, data_dir))
    return (
        refresh_counts("observations")
        .join(post_rewrite_counts_df, "origin_country", "left")
        .join(initial_counts_df, "origin_country", "left")
        .fillna(0)
        .select(
            "origin_country",
            "initial_rows",
            (col("rewritten") - col("initial_rows")).alias("changed_rows"),
            (col("observations") - col("rewritten")).alias("collected_rows"),
            "observations",
        )
    )


LIVE_VIEW_ACROSS_REWRITES_SQL = f"""
WITH {RESPONSE_CTES}, {CHANGE_CTES}
SELECT origin_country, count(*) FILTER (step = 1) AS initial_rows,
       count(*) FILTER (step = 2) AS changed_rows, count(*) FILTER (step = 3) AS collected_rows,
       count(*) AS observations
FROM (SELECT origin_country, 1 AS step FROM flights
      UNION ALL SELECT origin_country, 2 FROM (SELECT * FROM merged EXCEPT SELECT * FROM flights)
      UNION ALL SELECT origin_country, 3 FROM incoming)
WHERE origin_country IS NOT NULL GROUP BY origin_country
"""
