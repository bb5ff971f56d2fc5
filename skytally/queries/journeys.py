"""Queries that reconstruct flights from each aircraft's observations."""

from pyspark.sql import DataFrame, SparkSession

from skytally.models.unusual import score_flight_anomalies
from skytally.operators import hubs, journeys
from skytally.queries._inputs import flights
from skytally.queries._sql import (
    HAS_VALID_COORDINATES,
    TRIP_CTES,
    great_circle_km,
    build_points_cte,
    utc_date,
)


def flight_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each aircraft's observations into one row per continuous airborne segment."""
    return journeys.flight_legs(flights(spark, data_dir))


FLIGHT_LEGS_SQL = f"""
WITH {build_points_cte("on_ground IS NOT NULL")},
linked AS (
    SELECT *,
           if(timestamp - lag(timestamp) OVER track <= 1800, lag(on_ground) OVER track, NULL)
               AS ground_before,
           if(lead(timestamp) OVER track - timestamp <= 1800, lead(on_ground) OVER track, NULL)
               AS ground_after
    FROM points WINDOW track AS (PARTITION BY icao24 ORDER BY timestamp)),
legs AS (
    SELECT *, sum(coalesce(ground_before, true)::INT) OVER (PARTITION BY icao24 ORDER BY timestamp)
                  AS leg
    FROM linked WHERE NOT on_ground)
SELECT icao24, min(timestamp) AS first_seen, max(timestamp) AS last_seen, count(*) AS points,
       first(callsign ORDER BY timestamp) AS callsign,
       first(origin_country ORDER BY timestamp) AS origin_country,
       avg(velocity) FILTER (isfinite(velocity)) AS avg_speed,
       coalesce(first(ground_before ORDER BY timestamp) AND last(ground_after ORDER BY timestamp),
                false) AS complete
FROM legs GROUP BY icao24, leg
"""


def takeoffs_and_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect takeoffs and landings, with their coordinates and turnaround time."""
    return journeys.detect_takeoffs_and_landings(flights(spark, data_dir))


TAKEOFFS_AND_LANDINGS_SQL = f"""
WITH {build_points_cte("on_ground IS NOT NULL")},
moves AS (
    SELECT icao24, timestamp, on_ground,
           if(on_ground, latitude, lag(latitude) OVER track) AS north,
           if(on_ground, longitude, lag(longitude) OVER track) AS east
    FROM points WINDOW track AS (PARTITION BY icao24 ORDER BY timestamp)
    QUALIFY on_ground <> lag(on_ground) OVER track
        AND timestamp - lag(timestamp) OVER track <= 1800)
SELECT icao24, timestamp, if(on_ground, 'landing', 'takeoff') AS movement,
       if(isfinite(north), north, NULL) AS latitude, if(isfinite(east), east, NULL) AS longitude,
       if(NOT on_ground AND lag(on_ground) OVER own, timestamp - lag(timestamp) OVER own, NULL)
           AS turnaround_seconds
FROM moves WINDOW own AS (PARTITION BY icao24 ORDER BY timestamp)
"""


def aircraft_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tracked distance and duration per aircraft and day."""
    return journeys.daily_distance(flights(spark, data_dir))


AIRCRAFT_DAILY_DISTANCE_SQL = f"""
WITH {build_points_cte(HAS_VALID_COORDINATES)},
steps AS (
    SELECT b.icao24, {utc_date("b.timestamp")} AS day, {great_circle_km("a", "b")} AS km,
           b.timestamp - a.timestamp AS seconds, km * 1000 / seconds > 400 AS is_jump
    FROM points b ASOF JOIN points a ON a.icao24 = b.icao24 AND b.timestamp > a.timestamp)
SELECT icao24, day, count(*) FILTER (NOT is_jump) AS good_steps, count(*) FILTER (is_jump) AS jumps,
       sum(if(is_jump, 0, km)) AS distance_km,
       sum(if(is_jump, 0, seconds))::BIGINT AS tracked_seconds
FROM steps WHERE seconds <= 1800 GROUP BY ALL
"""


def route_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips and distinct aircraft per origin-destination cell pair, with mean duration."""
    return journeys.route_flows(flights(spark, data_dir))


ROUTE_FLOWS_SQL = f"""
WITH {TRIP_CTES}
SELECT from_x, from_y, to_x, to_y, count(*) AS trips, count(DISTINCT icao24) AS aircraft,
       avg(seconds) AS avg_seconds
FROM trips GROUP BY ALL
"""


def hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each grid cell in the graph of observed trips."""
    return hubs.compute_hub_pagerank(journeys.trips(flights(spark, data_dir)))


def _hub_scores_sql(iteration: int) -> str:
    return f"""scores_{iteration} AS MATERIALIZED (
    SELECT cells.*, 0.85 * coalesce(received, 0) + (
               SELECT (0.15 + 0.85 * sum(if(departures = 0, score, 0))) / count(*)
               FROM scores_{iteration - 1}) AS score
    FROM cells LEFT JOIN (
        SELECT to_x AS cell_x, to_y AS cell_y, sum(score / departures) AS received
        FROM trips JOIN scores_{iteration - 1} ON from_x = cell_x AND from_y = cell_y
        GROUP BY to_x, to_y) USING (cell_x, cell_y))"""


HUB_RANK_SQL = f"""
WITH {TRIP_CTES},
cells AS MATERIALIZED (
    SELECT cell_x, cell_y, count(*) FILTER (leaves) AS departures,
           count(*) FILTER (NOT leaves) AS arrivals
    FROM (SELECT from_x AS cell_x, from_y AS cell_y, true AS leaves FROM trips
          UNION ALL SELECT to_x, to_y, false FROM trips)
    GROUP BY ALL),
scores_0 AS MATERIALIZED (SELECT *, 1 / count(*) OVER () AS score FROM cells),
{", ".join(_hub_scores_sql(iteration) for iteration in range(1, 21))}
SELECT * FROM scores_20
"""


def unusual_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flight's anomaly score from its deviation from local course and speed norms."""
    return score_flight_anomalies(flights(spark, data_dir))
