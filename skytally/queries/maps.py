"""Geospatial queries: density grids, replay frames, samples, ground sites, regions and corridors."""

from pyspark.sql import DataFrame, SparkSession

from skytally.models.corridors import find_air_corridors
from skytally.models.regions import describe_regions, fit_regions
from skytally.operators import maps, networks, proximity, simplify, sites
from skytally.plans.dashboard import publish_density_grid
from skytally.queries._inputs import flights, relay_flights
from skytally.queries._sql import (
    HAS_VALID_COORDINATES,
    great_circle_km,
    build_points_cte,
)
from skytally.sources.scratch import new_scratch_path


def map_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write observation count, aircraft count and mean speed per cell, partitioned by zoom level."""
    return publish_density_grid(
        flights(spark, data_dir), new_scratch_path(spark, "density-grid")
    )


MAP_DENSITY_GRID_SQL = f"""
SELECT zoom, floor(longitude / size)::INT AS cell_x, floor(latitude / size)::INT AS cell_y,
       count(*) AS observations, count(DISTINCT icao24) AS aircraft,
       avg(velocity) FILTER (isfinite(velocity)) AS avg_speed
FROM (SELECT *, unnest([0, 1, 2]) AS zoom, unnest([8, 1, 0.125]) AS size FROM flights)
WHERE {HAS_VALID_COORDINATES} GROUP BY ALL
"""


def relay_coverage_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure, per grid cell, how often the relay network covers hours the primary one misses."""
    return networks.coverage_gain(
        flights(spark, data_dir), relay_flights(spark, data_dir)
    )


RELAY_COVERAGE_GAIN_SQL = f"""
WITH seen AS (
    SELECT longitude, latitude, timestamp, false AS relayed FROM flights
    UNION ALL SELECT longitude, latitude, timestamp, true FROM relay_flights),
cells AS (
    SELECT floor(longitude / 2)::INT AS cell_x, floor(latitude / 2)::INT AS cell_y,
           count(*) FILTER (NOT relayed) AS own_observations,
           count(*) FILTER (relayed) AS relay_observations,
           count(DISTINCT hour) AS hours,
           count(DISTINCT hour) FILTER (NOT relayed) AS own_hours,
           count(DISTINCT hour) FILTER (relayed) AS relay_hours
    FROM (SELECT *, floor(timestamp / 3600) AS hour FROM seen)
    WHERE hour IS NOT NULL AND {HAS_VALID_COORDINATES} GROUP BY ALL)
SELECT cell_x, cell_y, own_observations, relay_observations, hours - relay_hours AS own_only_hours,
       own_hours + relay_hours - hours AS shared_hours, hours - own_hours AS relay_only_hours,
       (hours - own_hours) / hours AS gain
FROM cells
"""


def map_replay_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build replay frames with each aircraft's last known position at ten-minute intervals."""
    return maps.build_replay_frames(flights(spark, data_dir))


MAP_REPLAY_FRAMES_SQL = f"""
WITH {build_points_cte(HAS_VALID_COORDINATES)}
SELECT frame_time, icao24, callsign, latitude, longitude, frame_time - timestamp AS age_seconds
FROM (SELECT *, (ceil(timestamp / 600)::BIGINT + unnest([0, 1, 2])) * 600 AS frame_time FROM points)
QUALIFY row_number() OVER (PARTITION BY frame_time, icao24 ORDER BY timestamp DESC) = 1
"""


def nearby_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airborne aircraft within ten kilometres of another in the same poll."""
    return proximity.nearby_aircraft(flights(spark, data_dir))


NEARBY_AIRCRAFT_SQL = f"""
WITH {build_points_cte(f"NOT on_ground AND {HAS_VALID_COORDINATES}")},
pairs AS (
    SELECT timestamp, a.icao24, b.icao24 AS other, {great_circle_km("a", "b")} AS km
    FROM points a JOIN points b USING (timestamp)
    WHERE a.icao24 <> b.icao24 AND abs(a.latitude - b.latitude) < 0.1)
SELECT timestamp, icao24, count(*) AS neighbours,
       first(other ORDER BY round(km, 9), other) AS nearest_icao24, min(km) AS nearest_km
FROM pairs WHERE km <= 10 GROUP BY ALL
"""


def ground_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect airfields as connected components of grid cells with on-ground observations."""
    return sites.ground_sites(flights(spark, data_dir))


GROUND_SITES_SQL = f"""
WITH RECURSIVE grounded AS (
    SELECT *, [floor(longitude * 128)::INT, floor(latitude * 128)::INT] AS cell
    FROM flights WHERE on_ground AND {HAS_VALID_COORDINATES}),
cells AS (SELECT DISTINCT cell FROM grounded),
touches AS (
    SELECT cell, [cell[1] + way // 3 - 1, cell[2] + way % 3 - 1]::INT[] AS other
    FROM (SELECT cell, unnest(range(9)) AS way FROM cells) WHERE other IN (FROM cells)),
reached(cell, origin) AS (
    SELECT cell, cell FROM cells
    UNION SELECT other, origin FROM reached JOIN touches USING (cell) WHERE origin < other),
sites AS (SELECT cell, min(origin) AS site FROM reached GROUP BY cell)
SELECT site[1] AS cell_x, site[2] AS cell_y, count(DISTINCT cell) AS cells,
       count(*) AS observations, count(DISTINCT icao24) AS aircraft,
       avg(latitude) AS latitude, avg(longitude) AS longitude
FROM grounded JOIN sites USING (cell) GROUP BY site
"""


def sample_map_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the position history to a weighted sample that preserves low-traffic areas."""
    return maps.sample_positions(flights(spark, data_dir))


def simplify_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each track to the points needed to preserve its shape on a map."""
    return simplify.simplify_tracks(flights(spark, data_dir))


def cluster_map_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the full position history into twenty traffic regions."""
    flights_df = flights(spark, data_dir)
    return describe_regions(flights_df, fit_regions(flights_df))


def track_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster airborne tracks with similar courses into corridors, each with a centre line."""
    return find_air_corridors(flights(spark, data_dir))
