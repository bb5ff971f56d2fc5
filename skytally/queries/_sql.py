"""Shared DuckDB SQL expressions and CTEs."""

OBSERVED_COLUMN_LIST = "icao24, callsign, origin_country, longitude, latitude, velocity, on_ground, timestamp"

HAS_VALID_COORDINATES = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"

HAS_POSITION = "NOT isnan(latitude) AND NOT isnan(longitude)"


def utc_time(epoch_seconds: str = "timestamp") -> str:
    return f"make_timestamp({epoch_seconds} * 1000000)"


def utc_slot(epoch_seconds: str = "timestamp") -> str:
    return f"strftime({utc_time(epoch_seconds)}, '%Y-%m-%d %H:00:00')"


def utc_date(epoch_seconds: str = "timestamp") -> str:
    return f"{utc_time(epoch_seconds)}::DATE"


def great_circle_km(start: str, end: str) -> str:
    """Return SQL for the haversine distance in km between two rows or structs with coordinates."""
    return f"""2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians({end}.latitude - {start}.latitude) / 2), 2)
        + cos(radians({start}.latitude)) * cos(radians({end}.latitude))
        * pow(sin(radians({end}.longitude - {start}.longitude) / 2), 2))))"""


def build_points_cte(condition: str) -> str:
    """Build the `points` CTE: rows matching `condition`, deduplicated by aircraft and timestamp."""
    return f"""points AS (
    SELECT * FROM flights WHERE icao24 IS NOT NULL AND timestamp IS NOT NULL AND {condition}
    QUALIFY row_number() OVER (PARTITION BY icao24, timestamp ORDER BY id) = 1)"""


# Defines `summary`: ranked per-country aggregates, with no top-N limit.
SUMMARY_CTE = """summary AS (
    SELECT origin_country, count(*) AS total_flights, avg(velocity) AS avg_speed,
           row_number() OVER (ORDER BY count(*) DESC, origin_country NULLS LAST)::INT AS place
    FROM flights WHERE isfinite(velocity) GROUP BY origin_country)"""


def build_trend_ctes(relation: str) -> str:
    """Build the `trend` (indexed hourly counts) and `line` (least-squares fit) CTEs."""
    return f"""trend AS (
    SELECT {utc_slot()} AS hour_slot, count(*) AS flights_per_hour,
           row_number() OVER (ORDER BY min(timestamp)) - 1 AS hour_index
    FROM {relation} WHERE timestamp IS NOT NULL GROUP BY hour_slot),
line AS (
    SELECT count(*) AS points, sum(flights_per_hour)::BIGINT AS observations,
           if(count(*) > 1, regr_slope(flights_per_hour, hour_index), 0) AS slope,
           avg(flights_per_hour) - slope * avg(hour_index) AS intercept,
           intercept + slope * points AS prediction
    FROM trend HAVING count(*) > 0)"""


TREND_CTES = build_trend_ctes("flights")

# Defines `bodies` (parsed responses), `entries` (exploded states), `verdicts` (validation result
# per response) and `incoming` (observations to load).
RESPONSE_CTES = """bodies AS (
    SELECT *, json_type(document, '$.states') AS states_type,
           coalesce(json_type(document) = 'OBJECT'
                    AND coalesce(states_type, 'NULL') IN ('ARRAY', 'NULL'), false) AS parsed,
           CASE WHEN json_type(document, '$.time') IS NULL THEN fetched_at
                WHEN json_type(document, '$.time') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(document ->> '$.time' AS BIGINT) END AS timestamp
    FROM (SELECT *, if(json_valid(body), body, NULL)::JSON AS document FROM snapshots)),
entries AS (
    SELECT *, position < 80000 AS within_cap, json_array_length(state) >= 10 AS is_vector,
           state::VARCHAR IN ('null', '[]') AS is_empty
    FROM (SELECT snapshot_id, coalesce(unnest(states), 'null') AS state,
                 (generate_subscripts(states, 1) - 1)::INT AS position
          FROM (SELECT snapshot_id, json_extract(document, '$.states[*]') AS states
                FROM bodies WHERE parsed))),
verdicts AS (
    SELECT snapshot_id, fetched_at, body, timestamp,
           coalesce(vectors, 0) AS loaded, coalesce(empties, 0) AS skipped,
           coalesce(later, 0) AS beyond_cap,
           CASE WHEN status_code IS DISTINCT FROM 200 THEN 'http_status'
                WHEN NOT parsed THEN 'bad_json'
                WHEN states_type = 'NULL' THEN 'null_states'
                WHEN faults > 0 THEN 'short_vector' END AS reason
    FROM bodies LEFT JOIN (
        SELECT snapshot_id, count(*) FILTER (within_cap AND is_vector) AS vectors,
               count(*) FILTER (within_cap AND is_empty) AS empties,
               count(*) FILTER (within_cap AND NOT is_vector AND NOT is_empty) AS faults,
               count(*) FILTER (NOT within_cap) AS later
        FROM entries GROUP BY snapshot_id) USING (snapshot_id)),
incoming AS (
    SELECT snapshot_id || ':' || position AS id, state ->> 0 AS icao24,
           coalesce(nullif(state ->> 1, ''), 'UNKNOWN') AS callsign, state ->> 2 AS origin_country,
           try_cast(state ->> 5 AS DOUBLE) AS longitude,
           try_cast(state ->> 6 AS DOUBLE) AS latitude,
           try_cast(state ->> 9 AS DOUBLE) AS velocity,
           try_cast(state ->> 8 AS BOOLEAN) AS on_ground, timestamp
    FROM entries JOIN verdicts USING (snapshot_id)
    WHERE reason IS NULL AND within_cap AND is_vector)"""

# Defines `received`: the inserted and updated rows that the live view reads from the change feed.
RECEIVED_CTE = (
    "received AS (SELECT unnest(new_val) FROM flight_changes WHERE new_val IS NOT NULL)"
)

# Defines `records` (deduplicated change feed), `deciding` (latest change per document) and
# `merged` (flights with the changes applied).
CHANGE_CTES = """records AS (
    SELECT *, if(new_val IS NULL, old_val.id, new_val.id) AS document FROM flight_changes
    WHERE document IS NOT NULL QUALIFY row_number() OVER (PARTITION BY change_id) = 1),
deciding AS (
    SELECT * FROM records
    QUALIFY row_number() OVER (PARTITION BY document ORDER BY change_id DESC) = 1),
merged AS (
    SELECT * FROM flights WHERE id NOT IN (SELECT document FROM deciding)
    UNION ALL SELECT unnest(new_val) FROM deciding WHERE new_val IS NOT NULL)"""

# Defines `trips`: sessionize each track on gaps over 30 minutes, then pair consecutive ground
# points in a session that have airborne points between them.
TRIP_CTES = f"""{build_points_cte(f"on_ground IS NOT NULL AND {HAS_VALID_COORDINATES}")},
numbered AS (
    SELECT *, row_number() OVER track AS number, sum(silence::INT) OVER track AS silences
    FROM (SELECT *, coalesce(timestamp - lag(timestamp) OVER track > 1800, true) AS silence
          FROM points WINDOW track AS (PARTITION BY icao24 ORDER BY timestamp))
    WINDOW track AS (PARTITION BY icao24 ORDER BY timestamp)),
trips AS (
    SELECT icao24, floor(longitude)::INT AS from_x, floor(latitude)::INT AS from_y,
           lead(from_x) OVER stops AS to_x, lead(from_y) OVER stops AS to_y,
           lead(timestamp) OVER stops - timestamp AS seconds
    FROM numbered WHERE on_ground
    WINDOW stops AS (PARTITION BY icao24, silences ORDER BY timestamp)
    QUALIFY lead(number) OVER stops - number > 1)"""
