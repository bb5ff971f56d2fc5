"""Synthetic observations and change records with a high density of edge cases.

Tracks cross midnight and the antimeridian, with time steps on both sides of the maximum allowed
gap. Rows are duplicated, conflicting and out of order. Keys are skewed: one ICAO address has about
a third of the rows, and one document about a third of the change records.
"""

import math
import random
from functools import cache

from tests.building import MIDNIGHT_EPOCH, make_change_record, make_flight

EDGE_CASE_VALUES = {
    "icao24": [None, "", "ABC000"],
    "callsign": ["UNKNOWN", " UNKNOWN ", "        ", "", " test1", "X" * 1_100],
    "origin_country": [None, "", "aland", "Aland ", 'A, "B"', "Å", "Å", "Ａ", "𐐀"],
    "longitude": [None, math.nan, math.inf, 180.0, -180.0, 180.5, 0.0, -0.0],
    "latitude": [None, math.nan, -math.inf, 90.0, -90.0, -91.0, 0.0],
    "velocity": [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -30.0, 2_900.0],
    "on_ground": [None],
    "timestamp": [None],
}


@cache
def messy_flights() -> list[dict]:
    rng = random.Random(1)
    rows = _generate_track(
        rng, "000000", points=500, steps=[1, 300, 600, 1_800], landing_odds=0.002
    )
    for i in range(14):
        steps = [600] * 12 + [1, 1_799, 1_800, 1_800, 1_801, 90_000]
        rows += _generate_track(
            rng, f"abc{i:03d}", points=70, steps=steps, landing_odds=0.25
        )
    rows = [_corrupt_row(rng, row, odds=0.03) for row in rows]
    rows += [
        _corrupt_row(rng, row, odds=0.1) | {"id": None}
        for row in rng.choices(rows, k=200)
    ]
    rng.shuffle(rows)
    return [row | {"id": f"{rng.getrandbits(64):016x}"} for row in rows]


@cache
def messy_changes() -> list[dict]:
    rng, flights = random.Random(2), messy_flights()
    ids = [row["id"] for row in flights[:60]] + [f"new-{n}" for n in range(60)]
    ids += ["hot"] * 60 + [None]
    records = [make_change_record(i, new=row) for i, row in enumerate(flights[60:80])]
    for change_id in sorted(rng.sample(range(100, 20_000), 500)):
        document_key = {"id": rng.choice(ids)}
        old, new = (rng.choice(flights) | document_key for _ in range(2))
        image_pairs = [
            (None, new),
            (None, new),
            (old, new),
            (old, new),
            (old, None),
            (None, None),
        ]
        records.append(make_change_record(change_id, *rng.choice(image_pairs)))
    records += rng.choices(records, k=60)
    rng.shuffle(records)
    return records


def _generate_track(
    rng: random.Random, icao24: str, points: int, steps: list[int], landing_odds: float
) -> list[dict]:
    timestamp = MIDNIGHT_EPOCH - 7_200
    on_ground = False
    longitude, latitude = rng.choice([(179.9, 10.0), (-0.05, -0.05), (30.0, 89.9)])
    country = rng.choice(["Aland", "Aland", "Beland", "Celand", "Deland"])
    rows = []
    for _ in range(points):
        timestamp += rng.choice(steps)
        on_ground = rng.random() < (0.5 if on_ground else landing_odds)
        step_stddev = 0.006 if on_ground else 0.08
        longitude = round((longitude + rng.gauss(0, step_stddev) + 180) % 360 - 180, 4)
        latitude = round(min(latitude + rng.gauss(0, step_stddev), 89.99), 4)
        rows.append(
            make_flight(
                icao24=icao24,
                callsign=f"TEST{rng.randrange(3)}   ",
                origin_country=country,
                longitude=longitude,
                latitude=latitude,
                velocity=round(
                    rng.uniform(0, 12) if on_ground else rng.gauss(200, 20), 2
                ),
                on_ground=on_ground,
                timestamp=timestamp,
            )
        )
    return rows


def _corrupt_row(rng: random.Random, row: dict, odds: float) -> dict:
    columns_to_corrupt = [name for name in EDGE_CASE_VALUES if rng.random() < odds]
    return row | {
        name: rng.choice(EDGE_CASE_VALUES[name]) for name in columns_to_corrupt
    }
