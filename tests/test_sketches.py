"""Test that sketch estimates stay within their stated error bounds of the exact results."""

import bisect
import datetime
import math
import random
from collections import Counter, defaultdict

import pytest

from skytally.operators import sketches
from skytally.plans.dashboard import publish_aircraft_sketches
from tests.building import MIDNIGHT_EPOCH, make_flight, make_df
from tests.messy_data import messy_flights


@pytest.fixture(scope="module")
def rows():
    """Return rows with more distinct aircraft, speeds and callsigns than a sketch stores exactly."""
    rng = random.Random(7)
    return messy_flights() + [
        make_flight(
            icao24=f"{rng.randrange(40_000):06x}",
            callsign=f" C{n if n % 2 else int(rng.paretovariate(0.5))}  ",
            origin_country=rng.choice(["Aland", "Aland", "Aland", None]),
            velocity=rng.lognormvariate(5, 1),
            timestamp=MIDNIGHT_EPOCH + rng.choice([-1, 0, 0, 0, 86_400]),
        )
        for n in range(90_000)
    ]


@pytest.fixture(scope="module")
def flights(spark, rows):
    return make_df(spark, rows).repartition(5)


def get_event_date(row):
    return datetime.date(1970, 1, 1) + datetime.timedelta(seconds=row["timestamp"])


def test_distinct_aircraft_within_error_bounds(store, rows, flights):
    addresses_by_group = defaultdict(list)
    for row in rows:
        if row["icao24"] is not None and row["timestamp"] is not None:
            day = get_event_date(row)
            week_start = day - datetime.timedelta(day.weekday())
            for period in (("day", day), ("week", week_start), ("all", None)):
                addresses_by_group[(row["origin_country"], *period)].append(
                    row["icao24"]
                )

    estimates = sketches.aircraft_by_period(
        publish_aircraft_sketches(store, flights)
    ).collect()
    assert Counter(tuple(row[:3]) for row in estimates) == Counter(
        addresses_by_group.keys()
    )
    for *key, observations, aircraft in estimates:
        addresses = addresses_by_group[tuple(key)]
        assert observations == len(addresses)
        assert aircraft >= 1 and aircraft == pytest.approx(
            len(set(addresses)), rel=0.05, abs=2
        )


def test_speed_quantiles_within_error_bounds(rows, flights):
    speeds_by_day = defaultdict(list)
    for row in rows:
        has_time_and_speed = (
            row["timestamp"] is not None and row["velocity"] is not None
        )
        if (
            has_time_and_speed
            and row["on_ground"] is False
            and math.isfinite(row["velocity"])
        ):
            speeds_by_day[get_event_date(row)].append(row["velocity"])

    estimates = sketches.daily_speed_quantiles(flights).collect()
    assert sorted(row.day for row in estimates) == sorted(speeds_by_day)
    for day, row_count, *quantiles in estimates:
        sorted_speeds = sorted(speeds_by_day[day])
        assert row_count == len(sorted_speeds) and quantiles == sorted(quantiles)
        for probability, speed in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = sorted_speeds.index(speed) + 1
            max_rank = bisect.bisect_right(sorted_speeds, speed)
            tolerance = 0.002 * row_count + 1
            assert (
                min_rank - tolerance <= probability * row_count <= max_rank + tolerance
            )


def test_frequent_callsigns_within_error_bounds(rows, flights):
    counts = Counter(row["callsign"].strip(" ") for row in rows)
    total = len(rows)
    estimates = sketches.frequent_callsigns(flights).collect()
    assert {name for name, n in counts.items() if n >= 0.002 * total} <= {
        r[0] for r in estimates
    }
    for callsign, estimate, total_rows in estimates:
        assert counts[callsign] >= 0.001 * total and total_rows == total
        assert abs(estimate - counts[callsign]) <= 0.001 * total
