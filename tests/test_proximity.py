import random

import pytest

from skytally.operators.proximity import nearby_aircraft
from tests.building import make_flight, make_df
from tests.comparing import assert_same_rows, great_circle_km


def make_dense_polls():
    """Build two polls with dense clusters at the antimeridian, the North Pole and the default (0, 0)."""
    rng, rows = random.Random(4), []
    for timestamp in (0, 600):
        positions = (
            [(0.0, 0.0)] * 40
            + [(5.0, 5.0)] * 2
            + [(20.0, 20.0), (3.0, 180.0), (3.0, -180.0)]
        )
        positions += [(90.0, 10.0), (90.0, -70.0), (90.0, -70.0)]
        for _ in range(50):
            positions.append((rng.gauss(0, 0.1), rng.gauss(0, 0.1)))
            positions.append((rng.gauss(3, 0.2), rng.gauss(0, 0.2) % 360 - 180))
            positions.append((90 - abs(rng.gauss(0, 0.2)), rng.uniform(-180, 180)))
        rng.shuffle(positions)
        rows += [
            make_flight(
                icao24=f"{n:06x}", timestamp=timestamp, latitude=lat, longitude=lon
            )
            for n, (lat, lon) in enumerate(positions)
        ]
    return rows


def brute_force_proximity(rows, radius_km):
    for row in rows:
        others = (
            o for o in rows if o is not row and o["timestamp"] == row["timestamp"]
        )
        distances = [
            (round(great_circle_km(row, other), 9), other["icao24"]) for other in others
        ]
        if neighbours := [pair for pair in distances if pair[0] <= radius_km]:
            nearest_km, nearest_icao24 = min(neighbours)
            yield row["timestamp"], row["icao24"], len(
                neighbours
            ), nearest_icao24, nearest_km


@pytest.mark.parametrize(
    ("radius_km", "block_size"), [(10, 512), (10, 8), (10, 2), (500, 30)]
)
def test_nearby_aircraft_matches_brute_force(spark, radius_km, block_size):
    rows = make_dense_polls()
    ignored_rows = [
        make_flight(timestamp=0, latitude=0.0, longitude=0.0, **overrides)
        for overrides in ({"on_ground": True}, {"on_ground": None}, {"icao24": None})
    ]
    ignored_rows.append(
        rows[0] | {"id": "~ a later id", "latitude": 20.0, "longitude": 20.0}
    )
    actual_df = nearby_aircraft(
        make_df(spark, rows + ignored_rows), radius_km, block_size
    )
    assert_same_rows(actual_df, brute_force_proximity(rows, radius_km))
