import itertools
import math

import pytest

from skytally.operators.simplify import MAX_SEGMENT_POINTS, simplify_tracks
from tests.building import make_flight, make_df
from tests.comparing import assert_same_rows
from tests.messy_data import messy_flights


def group_into_tracks(rows):
    def is_valid_point(row):
        values = [
            row[name] for name in ("icao24", "timestamp", "latitude", "longitude")
        ]
        return (
            None not in values
            and abs(row["latitude"]) <= 90
            and abs(row["longitude"]) <= 180
        )

    sorted_rows = sorted(
        filter(is_valid_point, rows), key=lambda row: row["id"], reverse=True
    )
    points = [
        row
        for _, row in sorted(
            {(r["icao24"], r["timestamp"]): r for r in sorted_rows}.items()
        )
    ]
    tracks = [[points[0]]]
    for previous, current in itertools.pairwise(points):
        if (
            previous["icao24"] != current["icao24"]
            or current["timestamp"] - previous["timestamp"] > 1_800
            or abs(current["longitude"] - previous["longitude"]) > 180
        ):
            tracks.append([])
        tracks[-1].append(current)
    return tracks


def offset(point, start, end):
    p, a, b = (
        complex(row["longitude"], row["latitude"]) for row in (point, start, end)
    )
    projection = min(max(((p - a) / (b - a)).real, 0), 1) if a != b else 0
    return abs(p - a - projection * (b - a))


def simplify_track(track):
    if len(track) <= 2:
        return track
    farthest = max(
        range(1, len(track) - 1), key=lambda n: offset(track[n], track[0], track[-1])
    )
    if offset(track[farthest], track[0], track[-1]) <= 0.05:
        return [track[0], track[-1]]
    return simplify_track(track[: farthest + 1]) + simplify_track(track[farthest:])[1:]


@pytest.mark.parametrize("stretch_limit", [MAX_SEGMENT_POINTS, 40])
def test_simplify_tracks_matches_recursive_douglas_peucker(spark, stretch_limit):
    shapes = {
        "straight": [(n / 8, n / 16) for n in range(300)],
        "parked": [(1.0, 1.0)] * 200,
        "spiral": [
            (n * math.cos(n / 17) / 99, n * math.sin(n / 17) / 99) for n in range(300)
        ],
        "there and back": [(0.0, 0.0), (1.0, 0.0), (2.0, 0.0), (1.0, 0.0), (0.0, 0.0)],
        "tied": [(0.0, 0.0), (1.0, 0.0625), (2.0, 0.0625), (3.0, 0.0)],
    }
    rows = messy_flights() + [
        make_flight(icao24=name, timestamp=1_800 * n, longitude=x, latitude=y)
        for name, shape in shapes.items()
        for n, (x, y) in enumerate(shape)
    ]
    expected = [
        (
            row["icao24"],
            row["timestamp"],
            track[0]["timestamp"],
            row["latitude"],
            row["longitude"],
        )
        for track in group_into_tracks(rows)
        for row in simplify_track(track)
    ]
    assert_same_rows(
        simplify_tracks(make_df(spark, rows), stretch_limit=stretch_limit), expected
    )
