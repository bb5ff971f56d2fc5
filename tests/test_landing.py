from collections import defaultdict

import numpy as np
import pytest

from skytally.functions.geo import has_valid_coordinates
from skytally.models.landing import landing_cases, predict_time_to_landing
from skytally.session import session_settings
from skytally.sources import scratch
from tests.building import MIDNIGHT_EPOCH, make_flight, make_df
from tests.comparing import assert_same_rows
from tests.measuring import movements
from tests.messy_data import messy_flights

SECONDS_PER_DAY = 86_400


def brute_force_cases(rows):
    tracks = defaultdict(dict)
    for row in sorted(rows, key=lambda row: row.id):
        tracks[row.icao24].setdefault(row.timestamp, row.on_ground)
    for icao24, track in tracks.items():
        landing_time = next_time = None
        for time in sorted(track, reverse=True):
            if next_time is not None and next_time - time > 1_800:
                landing_time = None
            if track[time]:
                landing_time = time
            elif landing_time is not None:
                yield icao24, time, landing_time - time
            next_time = time


def trip(icao24, day, num_steps, lon_step, lat_step):
    return [
        make_flight(
            icao24=icao24,
            timestamp=MIDNIGHT_EPOCH + day * SECONDS_PER_DAY + 600 * step,
            longitude=0.5 + lon_step * step,
            latitude=0.5 + lat_step * step,
            on_ground=step in (0, num_steps),
        )
        for step in range(num_steps + 1)
    ]


def test_landing_cases_match_brute_force(spark):
    three_day_trip = trip("endless", 0, 450, 0.01, 0)
    valid_df = make_df(spark, [*messy_flights(), *three_day_trip]).filter(
        has_valid_coordinates()
    )
    valid_df = valid_df.dropna(subset=["icao24", "timestamp", "on_ground"])
    cases_df = landing_cases(valid_df).select("icao24", "timestamp", "actual")
    assert_same_rows(cases_df, brute_force_cases(valid_df.collect()))


def test_predicts_known_routes_without_data_leakage(spark):
    routes = {"east": (8, 1, 0), "north": (4, 0, 1)}
    past_trips = [
        trip(name, day, *route)
        for day in range(-40, -10)
        for name, route in routes.items()
    ]
    recent_trips = [trip(name, 0, *route) for name, route in routes.items()] + [
        trip("early", 0, 3, 1, 0)
    ]
    predictions = predict_time_to_landing(
        make_df(spark, sum(past_trips + recent_trips, []))
    ).collect()

    known_route_rows = [row for row in predictions if row.icao24 in routes]
    assert len(known_route_rows) == 7 + 3
    assert np.mean([abs(row.prediction - row.actual) for row in known_route_rows]) < 100
    assert np.mean([abs(row.baseline - row.actual) for row in known_route_rows]) > 900
    eastbound = {
        row.timestamp: row.prediction for row in predictions if row.icao24 == "east"
    }
    assert all(
        row.prediction == eastbound[row.timestamp]
        for row in predictions
        if row.icao24 == "early"
    )


def test_predicts_rare_destination_among_many_frequent_ones(spark):
    rows = [row for day in (*range(-30, -10), 0) for row in trip("rare", day, 4, 0, 1)]
    # Synthetic flights that hold over the same area for a long time, then land at distant destinations.
    for i in range(60):
        *holding, landing = trip(f"busy-{i}", -20, 70, 0, 0)
        rows += [*holding, landing | {"longitude": i + 0.5, "latitude": -70.5}]
    predictions = (
        predict_time_to_landing(make_df(spark, rows)).orderBy("actual").collect()
    )
    assert (
        [row.prediction for row in predictions]
        == [row.actual for row in predictions]
        == [600, 1_200, 1_800]
    )


@pytest.mark.parametrize("broadcast_rows", [scratch.BROADCAST_ROWS, 0])
def test_cases_are_not_sorted_or_shuffled_once_per_destination(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(scratch, "BROADCAST_ROWS", broadcast_rows)
    rows = trip("recent", 0, 8, 1, 0)
    # Synthetic flights that cross the same area, then land at distinct destinations.
    for i in range(100):
        *en_route, landing = trip(f"past-{i}", -20, 8, 1, 0)
        rows += [*en_route, landing | {"longitude": i + 20.5, "latitude": 30.5}]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with movements() as metrics:
            assert predict_time_to_landing(make_df(spark, rows)).count() == 7
    assert max(metrics.rows("sort") + metrics.rows("shuffle")) <= 2 * len(rows)
