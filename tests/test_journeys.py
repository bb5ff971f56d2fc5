"""Edge cases at day boundaries. See `test_queries` for the full comparison with reference SQL."""

import math

import numpy as np
import pytest

from skytally.operators import journeys
from skytally.operators.hubs import compute_hub_pagerank
from tests.building import make_flight, make_df
from tests.comparing import assert_same_rows

SECONDS_PER_DAY = 86_400


def test_multi_day_leg_is_not_split_at_day_boundaries(spark):
    airborne_times = range(-SECONDS_PER_DAY + 1_800, 2 * SECONDS_PER_DAY, 1_800)
    rows = [
        make_flight(timestamp=-SECONDS_PER_DAY, on_ground=True, longitude=-0.5),
        *(
            make_flight(timestamp=time, origin_country=None if time < 0 else "A")
            for time in airborne_times
        ),
        make_flight(timestamp=2 * SECONDS_PER_DAY, on_ground=True),
        make_flight(timestamp=2 * SECONDS_PER_DAY + 1_801, velocity=math.nan),
    ]
    assert_same_rows(
        journeys.flight_legs(make_df(spark, rows)).drop("icao24", "callsign"),
        [
            (
                airborne_times[0],
                airborne_times[-1],
                len(airborne_times),
                None,
                200.0,
                True,
            ),
            (
                2 * SECONDS_PER_DAY + 1_801,
                2 * SECONDS_PER_DAY + 1_801,
                1,
                "Aland",
                None,
                False,
            ),
        ],
    )
    assert journeys.route_flows(make_df(spark, rows)).collect() == [
        (-1, 50, 10, 50, 1, 1, 3 * SECONDS_PER_DAY)
    ]


def test_turnaround_spans_days_without_observations(spark):
    on_ground_by_time = {
        0: False,
        600: True,
        5 * SECONDS_PER_DAY: True,
        5 * SECONDS_PER_DAY + 600: False,
        6 * SECONDS_PER_DAY - 1: True,
    }
    rows = [
        make_flight(timestamp=time, on_ground=on_ground)
        for time, on_ground in on_ground_by_time.items()
    ]
    rows += [
        make_flight(id="a", timestamp=6 * SECONDS_PER_DAY),
        make_flight(id="b", timestamp=6 * SECONDS_PER_DAY, on_ground=True),
    ]
    movements_df = journeys.detect_takeoffs_and_landings(make_df(spark, rows))
    assert_same_rows(
        movements_df.select("timestamp", "movement", "turnaround_seconds"),
        [
            (600, "landing", None),
            (5 * SECONDS_PER_DAY + 600, "takeoff", 5 * SECONDS_PER_DAY),
            (6 * SECONDS_PER_DAY, "takeoff", None),
        ],
    )


def test_hub_pagerank_matches_numpy_power_iteration(spark):
    # Cell 0 has no incoming edges, cell 2 has a self-loop and cell 3 is a dangling node.
    edges = [(0, 1), (0, 1), (0, 2), (1, 2), (2, 2), (2, 1), (2, 3)]
    adjacency = np.zeros((4, 4))
    np.add.at(adjacency, tuple(zip(*edges)), 1)
    adjacency[3] = 1
    scores = np.full(4, 1 / 4)
    for _ in range(7):
        scores = 0.15 / 4 + 0.85 * scores @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )

    trips_df = spark.createDataFrame(
        [(src, -90, dst, -90) for src, dst in edges],
        "from_x int, from_y int, to_x int, to_y int",
    )
    hubs = compute_hub_pagerank(trips_df, iterations=7).orderBy("cell_x").collect()
    assert [row.score for row in hubs] == pytest.approx(scores, rel=1e-12)
    assert [(row.departures, row.arrivals) for row in hubs] == [
        (3, 0),
        (1, 3),
        (3, 3),
        (0, 1),
    ]
