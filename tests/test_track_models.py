"""Test corridor detection and flight anomaly scoring on synthetic traffic with known structure."""

import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from skytally.models.corridors import (
    MIN_OVERLAP,
    CORRIDOR_RADIUS_KM,
    _compute_footprints,
    _assign_leaders,
    _resolve_leader_links,
    find_air_corridors,
    track_pieces,
)
from skytally.models.unusual import score_flight_anomalies
from skytally.operators.journeys import flight_legs
from skytally.session import session_settings
from tests.building import MIDNIGHT_EPOCH, make_flight, make_df
from tests.comparing import assert_same_rows, great_circle_km
from tests.measuring import movements
from tests.messy_data import messy_flights


def make_route_flights(name, count, start, end, seconds_per_step=600):
    """Build 11-point flights spanning midnight, each offset a few km from the straight route."""
    rng, rows = random.Random(name), []
    for flight_index in range(count):
        offset = rng.gauss(0, 0.05)
        for step in range(11):
            lon, lat = (a + (b - a) * step / 10 + offset for a, b in zip(start, end))
            rows.append(
                make_flight(
                    icao24=f"{name}-{flight_index}",
                    timestamp=MIDNIGHT_EPOCH + (step - 5) * seconds_per_step,
                    longitude=(lon + 180) % 360 - 180,
                    latitude=lat,
                )
            )
    return rows


def test_corridors_match_known_routes(spark):
    rows = [
        *make_route_flights("east", 30, (175, 0), (185, 0)),
        *make_route_flights("west", 20, (185, 0), (175, 0)),
        *make_route_flights("north", 10, (0, -5), (0, 5)),
        *make_route_flights("alone", 1, (50, 5), (50, -5)),
        *make_route_flights("circuit", 5, (20, 20), (20.2, 20)),
        make_flight(icao24="east-0", timestamp=MIDNIGHT_EPOCH + 3_600, latitude=70.0),
        make_flight(icao24=None),
    ]
    corridors = (
        find_air_corridors(make_df(spark, rows))
        .orderBy("points", ascending=False)
        .collect()
    )

    expected = [
        ("shared", 30),
        ("shared", 20),
        ("shared", 10),
        ("shared", 5),
        ("lone", 1),
    ]
    assert [(row.kind, row.tracks) for row in corridors] == [
        *expected,
        ("stationary", 1),
    ]
    assert all(row.aircraft == row.tracks and row.near_share == 1 for row in corridors)
    del corridors[3]
    for row, course in zip(corridors, (90, 270, 0, 180)):
        assert (row.course_degrees - course + 180) % 360 == pytest.approx(180, abs=1)
        assert row.length_km == pytest.approx(1_112, rel=0.05)
        assert 10 < row.width_km < 40 or row.tracks == 1
    vertices = re.findall(r"(-?[\d.]+) (-?[\d.]+)", corridors[0].centre_line)
    assert corridors[0].centre_line.startswith("LINESTRING (") and len(vertices) == 9
    for lon, lat in vertices:
        vertex = {"longitude": float(lon), "latitude": float(lat)}
        assert abs(vertex["longitude"]) > 174.9
        assert great_circle_km(vertex, vertex | {"latitude": 0}) < 5


def test_short_crossing_tracks_form_separate_corridors(spark):
    rows = [
        *make_route_flights("east", 3, (-0.5, 0), (0.5, 0)),
        *make_route_flights("north", 2, (0, -0.5), (0, 0.5)),
    ]
    assert sorted(
        row.tracks for row in find_air_corridors(make_df(spark, rows)).collect()
    ) == [2, 3]


def test_split_track_segments_cluster_with_complete_tracks(spark):
    split_track = make_route_flights("cut", 1, (0, 0), (10, 0))
    outbound = make_route_flights("trip", 1, (0, 30), (10, 30))
    inbound = make_route_flights("trip", 1, (10, 30), (0, 30))
    round_trip = outbound + [
        row | {"timestamp": row["timestamp"] + 6_600} for row in inbound
    ]
    rows = [
        *make_route_flights("east", 5, (0, 0), (10, 0)),
        *split_track[:4],
        *split_track[7:],
        *round_trip,
    ]
    lone, shared = find_air_corridors(make_df(spark, rows)).orderBy("tracks").collect()
    assert (shared.kind, shared.tracks, shared.aircraft) == ("shared", 7, 6)
    assert lone.kind == "lone" and lone.length_km > 1_500


def test_route_overlapping_two_busier_corridors_is_not_split(spark):
    rows = [
        *make_route_flights("inbound", 10, (-15, 0), (5, 0), seconds_per_step=1_200),
        *make_route_flights("outbound", 10, (5, 0), (25, 0), seconds_per_step=1_200),
        *make_route_flights("between", 3, (0, 0), (10, 0)),
    ]
    actual = sorted(
        (row.kind, row.tracks)
        for row in find_air_corridors(make_df(spark, rows)).collect()
    )
    assert actual == [("shared", 3), ("shared", 10), ("shared", 10)]


def test_follower_halos_are_not_shuffled_or_broadcast(spark):
    rows = [
        *make_route_flights("east", 200, (0, 0), (10, 0)),
        *make_route_flights("alone", 1, (50, 5), (50, -5)),
    ]
    segments_df = track_pieces(make_df(spark, rows))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with movements() as metrics:
            assignments = _assign_leaders(segments_df, CORRIDOR_RADIUS_KM).collect()
    assert sorted(Counter(row.leader for row in assignments).values()) == [1, 200]
    assert sum(metrics.rows("shuffle", "halo") + metrics.rows("broadcast", "halo")) < 50
    assert (
        metrics.rows("sort", "cell", "strength")
        == metrics.rows("sort", "cells", "halo")
        == []
    )


def test_lone_sample_tracks_are_below_overlap_threshold(spark, medium_dir):
    segments_df = track_pieces(spark.read.parquet(f"{medium_dir}/flights.parquet"))
    leader_by_track = dict(_assign_leaders(segments_df, CORRIDOR_RADIUS_KM).collect())
    footprints = _compute_footprints(segments_df, CORRIDOR_RADIUS_KM).collect()
    cluster_sizes = Counter(leader_by_track.values())
    halo_by_track = {row.track: set(row.halo) for row in footprints}
    lone_track_cells = {
        row.track: set(row.cells)
        for row in footprints
        if cluster_sizes[leader_by_track[row.track]] == 1
    }
    assert lone_track_cells and leader_by_track.keys() == halo_by_track.keys()
    for track, cells in lone_track_cells.items():
        max_overlap = max(
            len(cells & halo)
            for other_track, halo in halo_by_track.items()
            if other_track != track
        )
        assert max_overlap < MIN_OVERLAP * len(cells)


def test_leader_chains_and_cycles_each_resolve_to_one_leader(spark):
    cycle = [(1, 2), (2, 3), (3, 1), (4, 1)]
    chain = [(9, 8), (8, 7), (7, 6), (6, 5)]
    resolved_df = _resolve_leader_links(
        spark.createDataFrame(cycle + chain, "leader long, target long")
    )
    assert dict(resolved_df.collect()) == {1: 3, 2: 3, 4: 3, 6: 5, 7: 5, 8: 5, 9: 5}


def test_sample_tracks_are_all_assigned_and_near_centre_lines(spark, medium_dir):
    flights_df = spark.read.parquet(f"{medium_dir}/flights.parquet")
    corridors = find_air_corridors(flights_df).collect()
    segments = track_pieces(flights_df).collect()
    assert sum(row.tracks for row in corridors) == len(
        {segment.track for segment in segments}
    )
    assert sum(row.points for row in corridors) == sum(
        len(segment.path) for segment in segments
    )
    shared = [row for row in corridors if row.kind == "shared"]
    assert sum(row.tracks for row in shared) > sum(
        row.kind == "lone" for row in corridors
    )
    assert sum(row.near_share * row.points for row in shared) > 0.85 * sum(
        r.points for r in shared
    )


def test_injected_anomalies_rank_in_top_five_percent(spark, medium_dir):
    start, end = (-140.5, -41), (-128.5, -41)
    detour = [
        row | {"latitude": row["latitude"] - 1.5 * offset}
        for row, offset in zip(
            make_route_flights("detour", 1, start, end),
            (0, 1, 2, 3, 2, 3, 2, 3, 2, 1, 0),
        )
    ]
    anomalies = [
        *detour,
        *make_route_flights("wrong way", 1, end, start),
        *make_route_flights("fast", 1, start, end, seconds_per_step=290),
        *(
            row | {"velocity": 20.0}
            for row in make_route_flights("misreporting", 1, start, end)
        ),
    ]
    rows = pq.read_table(f"{medium_dir}/flights.parquet").to_pylist()
    scored_df = score_flight_anomalies(
        make_df(spark, rows + make_route_flights("lane", 60, start, end) + anomalies)
    )
    ranked = (
        scored_df.filter("score IS NOT NULL")
        .orderBy("score", ascending=False)
        .collect()
    )
    assert {row["icao24"] for row in anomalies} <= {
        row.icao24 for row in ranked[: len(ranked) // 20]
    }


def test_anomalous_flights_score_highest(spark):
    rows = [
        *make_route_flights("east", 30, (0.5, 1), (10.5, 1)),
        *make_route_flights("west", 30, (10.5, 1), (0.5, 1)),
        *make_route_flights("slow", 1, (0.5, 1), (10.5, 1), seconds_per_step=1_800),
        *make_route_flights("crossing", 1, (5, 0.2), (5, 1.8), seconds_per_step=96),
        *make_route_flights("jumping", 1, (0.5, 1), (10.5, 1), seconds_per_step=10),
    ]
    scored = {
        row.icao24: row
        for row in score_flight_anomalies(make_df(spark, rows)).collect()
    }
    slow, crossing, jumping = (
        scored.pop(f"{name}-0") for name in ("slow", "crossing", "jumping")
    )

    assert len(scored) == 60 and max(row.score for row in scored.values()) < 0.5
    assert slow.speed_surprise > 4 and slow.course_surprise < 0.5
    assert crossing.course_surprise > 2 and crossing.speed_surprise < 0.5
    assert (jumping.steps, jumping.jumps, jumping.score) == (0, 10, None)


def test_course_reversal_is_anomalous_but_small_speed_deviation_is_not(spark):
    start, end = (0.5, 1), (10.5, 1)
    outbound = make_route_flights("return", 1, start, end)
    inbound = make_route_flights("return", 1, end, start)
    speeds = [177.0, 183.0, 189.0, 195.0, 201.0, 207.0]
    rows = [
        *(
            row | {"velocity": 192.0}
            for row in make_route_flights("east", 30, start, end) + outbound
        ),
        *(
            row | {"velocity": 192.0}
            for row in make_route_flights("west", 30, end, start)
        ),
        *(
            row | {"velocity": 192.0, "timestamp": row["timestamp"] + 6_000}
            for row in inbound[1:]
        ),
        *(
            row | {"velocity": speed}
            for speed in speeds
            for row in make_route_flights(speed, 1, start, end)
        ),
    ]
    scores = {
        row.icao24: row.score
        for row in score_flight_anomalies(make_df(spark, rows)).collect()
    }
    assert scores.pop("return-0") > 4 and max(scores.values()) < 0.5


def test_scoring_returns_one_row_per_flight_leg(spark):
    flights_df = make_df(spark, messy_flights())
    valid_positions_df = flights_df.filter(
        "abs(latitude) <= 90 AND abs(longitude) <= 180"
    )
    columns = ["icao24", "first_seen", "last_seen"]
    assert_same_rows(
        score_flight_anomalies(flights_df).select(columns),
        flight_legs(valid_positions_df).select(columns),
    )
