"""Test report edge cases on small synthetic inputs against hand-computed results."""

import math
from datetime import date

import pytest

from skytally import schemas
from tests.building import (
    MIDNIGHT_EPOCH,
    make_change_record,
    make_flight,
    write_landing_file,
)
from tests.comparing import assert_same_rows
from tests.comparing_queries import QUERIES

HOUR, DAY = 3_600, 86_400
FIRST, SECOND, FOURTH = (date(2024, 1, day) for day in (1, 2, 4))


@pytest.fixture
def report(spark, tmp_path):
    def run_query(name, flights=(), changes=()):
        write_landing_file(tmp_path / "flights.parquet", flights, schemas.FLIGHTS)
        write_landing_file(
            tmp_path / "flight_changes.parquet", changes, schemas.CHANGES
        )
        return QUERIES[name](spark, str(tmp_path))

    return run_query


def at(seconds, count=1, **overrides):
    timestamp = None if seconds is None else MIDNIGHT_EPOCH + seconds
    return [make_flight(timestamp=timestamp, **overrides) for _ in range(count)]


def test_daily_ranks_break_ties_and_compare_only_consecutive_days(report):
    rows = (
        at(0, origin_country=None)
        + at(DAY - 1, origin_country="b")
        + at(5, origin_country="Z")
    )
    rows += at(DAY, 3, origin_country=None) + at(
        DAY, origin_country="new", velocity=10.0
    )
    rows += at(3 * DAY, origin_country=None) + at(None) + at(0, velocity=math.inf)
    assert_same_rows(
        report("daily_top_countries", rows),
        [
            (FIRST, 1, "Z", 1, 200.0, 1 / 3, None),
            (FIRST, 2, "b", 1, 200.0, 1 / 3, None),
            (FIRST, 3, None, 1, 200.0, 1 / 3, None),
            (SECOND, 1, None, 3, 200.0, 0.75, 3),
            (SECOND, 2, "new", 1, 10.0, 0.25, None),
            (FOURTH, 1, None, 1, 200.0, 1.0, None),
        ],
    )


def test_cube_distinguishes_null_group_from_total(report):
    rows = at(0, origin_country=None, velocity=100.0) + at(0)
    rows += at(0, icao24=None, velocity=math.nan)
    groups = [
        (False, None, 3, 1, 150.0),
        (True, None, 1, 1, 100.0),
        (True, "Aland", 2, 1, 200.0),
    ]
    assert_same_rows(
        report("traffic_cube", rows),
        [
            (
                by_country,
                day is not None,
                on_ground is not None,
                country,
                day,
                on_ground,
                *metrics,
            )
            for by_country, country, *metrics in groups
            for day in (None, FIRST)
            for on_ground in (None, False)
        ],
    )


def test_busiest_aircraft_break_ties_and_skip_placeholder_callsigns(report):
    rows = at(0, icao24="a", callsign=" Y ") + at(DAY, icao24="a", callsign="X")
    rows += at(None, icao24="B", callsign="UNKNOWN") + at(
        None, icao24="B", callsign="  "
    )
    rows += at(0, 5, icao24=None) + at(0, 5, origin_country=None)
    expected = [("Aland", 1, "B", 2, 0, None), ("Aland", 2, "a", 2, 2, "X")]
    assert_same_rows(report("busiest_aircraft_by_country", rows), expected)


def test_weekly_profile_excludes_empty_hours(report):
    rows = at(0) + at(14 * DAY + HOUR - 1, 3) + at(-1, 8) + at(None)
    expected = [(1, 0, 2, 2.0, 1, 3, 0.5), (7, 23, 1, 8.0, 8, 8, 2.0)]
    assert_same_rows(report("weekly_traffic_profile", rows), expected)


def test_hour_exactly_at_anomaly_threshold_is_normal(report):
    counts = [4, 5, 9, 10, 10, 10, 11, 15, 16]
    rows = [row for day, count in enumerate(counts) for row in at(day * DAY, count)]
    anomaly_labels = {4: "low", 16: "high"}
    assert_same_rows(
        report("hourly_traffic_anomalies", rows),
        [
            (
                f"2024-01-0{day} 00:00:00",
                count,
                10.0,
                1.0,
                anomaly_labels.get(count, "normal"),
            )
            for day, count in enumerate(counts, start=1)
        ],
    )


def test_aircraft_per_poll_is_case_sensitive_and_ignores_nulls(report):
    rows = (
        at(0, 2, icao24="a")
        + at(0, icao24="A")
        + at(600, icao24="b")
        + at(HOUR, icao24=None)
    )
    assert_same_rows(
        report("hourly_aircraft_per_poll", rows),
        [
            ("2024-01-01 00:00:00", 4, 2, 2.0, 3, 2),
            ("2024-01-01 01:00:00", 1, 1, 1.0, 0, 0),
        ],
    )


def test_quality_profile_counts_each_invalid_value_in_one_category(report):
    rows = at(0, velocity=-0.0, latitude=90.0, callsign=" ", longitude=math.nan)
    rows += at(0, velocity=0.0, latitude=90.5, callsign="\t", longitude=math.nan)
    rows += at(
        None, velocity=-1.0, latitude=-math.inf, origin_country="", longitude=None
    )
    assert_same_rows(
        report("flight_quality_profile", rows),
        [
            ("id", 3, 0, 0, 0, 0, 3),
            ("icao24", 3, 0, 0, 0, 0, 1),
            ("callsign", 3, 0, 0, 1, 0, 3),
            ("origin_country", 3, 0, 0, 1, 0, 2),
            ("longitude", 3, 1, 2, 0, 0, 1),
            ("latitude", 3, 0, 1, 0, 1, 3),
            ("velocity", 3, 0, 0, 0, 1, 2),
            ("on_ground", 3, 0, 0, 0, 0, 1),
            ("timestamp", 3, 1, 0, 0, 0, 1),
        ],
    )


def test_coverage_distinguishes_null_country_from_empty_string(report):
    rows = at(0, origin_country=None) + at(0, origin_country="", latitude=math.inf)
    rows += at(None, origin_country="", velocity=None)
    rows += at(None, origin_country="", latitude=math.nan)
    expected = [(None, 1, 1, 1, 0, 1, 0), ("", 3, 2, 1, 3, 2, 1)]
    assert_same_rows(report("count_coverage_by_country", rows), expected)


def test_gap_of_exactly_30_minutes_is_not_an_outage(report):
    rows = at(0) + at(1_800, 2) + at(3_601, 3) + at(4 * HOUR) + at(None)
    assert_same_rows(
        report("collection_outages", rows),
        [
            (MIDNIGHT_EPOCH + 1_800, MIDNIGHT_EPOCH + 3_601, 1_801, 0, 2, 3),
            (MIDNIGHT_EPOCH + 3_601, MIDNIGHT_EPOCH + 4 * HOUR, 10_799, 2, 3, 1),
        ],
    )


def test_feed_delay_deduplicates_inserts_and_keeps_negative_delays(report):
    delays = enumerate([-5, 600, 601, 9_000])
    inserts = [
        make_change_record(sequence, new=at(sequence - delay)[0])
        for sequence, delay in delays
    ]
    ignored_records = [
        inserts[3],
        make_change_record(8, make_flight(), make_flight()),
        make_change_record(9, new=make_flight(timestamp=None)),
    ]
    expected = [("2024-01-01 00:00:00", 4, 600, 9_000, 9_000, 2)]
    assert_same_rows(
        report("change_feed_delay", changes=inserts + ignored_records), expected
    )


def test_drift_counts_duplicate_deliveries_and_deleted_rows(report):
    updated_flight = make_flight()
    deleted_flight = make_flight(origin_country="")
    update = make_change_record(
        1, updated_flight, updated_flight | {"origin_country": "B"}
    )
    records = [
        update,
        update,
        make_change_record(2, old=deleted_flight),
        make_change_record(3, new=make_flight(origin_country=None)),
    ]
    expected = [("Aland", 1, 0, 1), ("B", 2, 1, 1), ("", 1, 0, 1)]
    assert_same_rows(
        report("live_count_drift", [updated_flight, deleted_flight], records), expected
    )


def test_replay_position_expires_at_30_minutes(report):
    rows = (
        at(-1, latitude=1.0)
        + at(600, id="a", latitude=2.0)
        + at(600, id="b", latitude=3.0)
    )
    frames_df = report("map_replay_frames", rows + at(700, latitude=91.0))
    relative_frames = [
        (0, 1.0, 1),
        (600, 2.0, 0),
        (1_200, 2.0, 600),
        (1_800, 2.0, 1_200),
    ]
    expected = [
        (MIDNIGHT_EPOCH + offset, latitude, age)
        for offset, latitude, age in relative_frames
    ]
    assert_same_rows(
        frames_df.select("frame_time", "latitude", "age_seconds"), expected
    )


def test_daily_distance_handles_antimeridian_and_assigns_step_to_end_day(report):
    track = {-1_800: 179.5, 0: -179.5, 10: -170.0, 1_811: -169.0}
    rows = [at(offset, latitude=0.0, longitude=lon)[0] for offset, lon in track.items()]
    expected = [("abc123", FIRST, 1, 1, 6_371 * math.pi / 180, 1_800)]
    assert_same_rows(report("aircraft_daily_distance", rows), expected)


def test_linear_forecast_skips_missing_hours_per_country(report):
    rows = at(0, 5) + at(9 * HOUR, 1) + at(HOUR, 2, origin_country=None)
    rows += at(None, origin_country="C")
    expected = [("Aland", 2, -4.0, 5.0, -3.0), (None, 1, 0.0, 2.0, 2.0)]
    assert_same_rows(report("forecast_linear_by_country", rows), expected)


def test_backtest_fits_only_on_earlier_hours(report):
    rows = at(0, 1) + at(HOUR, 3) + at(5 * HOUR, 2) + at(6 * HOUR, 6)
    assert_same_rows(
        report("forecast_linear_backtest", rows),
        [
            (1, "2024-01-01 01:00:00", 3, 1.0, 1, 2.0, 2.0),
            (2, "2024-01-01 05:00:00", 2, 5.0, 3, 2.5, 1.5),
            (3, "2024-01-01 06:00:00", 6, 3.0, 2, 8 / 3, 7 / 3),
        ],
    )


def test_name_variants_map_to_most_frequent_spelling(report):
    decomposed = "Co\u0302te"
    counts = {"Côte": 3, "côte ": 2, decomposed: 1, "Cote": 1, "B": 1, "b": 1, None: 4}
    rows = [
        row
        for name, count in counts.items()
        for row in at(0, count, origin_country=name)
    ]
    expected = [("côte ", "Côte", 2), (decomposed, "Côte", 1), ("b", "B", 1)]
    assert_same_rows(report("country_name_variants", rows), expected)


def test_shared_address_requires_distinct_valid_callsigns_in_same_poll(report):
    observations = [
        (0, "A"),
        (0, "a  "),
        (0, "UNKNOWN"),
        (0, " "),
        (600, "B"),
        (None, "C"),
        (None, "D"),
    ]
    rows = [
        at(offset, icao24=address, callsign=callsign)[0]
        for offset, callsign in observations
        for address in ("x", "y")
    ]
    rows += at(600, icao24="y", callsign="C")
    assert_same_rows(report("shared_addresses", rows), [("y", 2, 1, 2)])


def test_relay_coverage_gain_counts_hours_not_rows(report, tmp_path):
    position = {"longitude": -0.5, "latitude": 2.0}
    boundary_position = {"longitude": 180.0, "latitude": -90.0}
    primary_rows = (
        at(0, **position) + at(HOUR, 2, **position) + at(None, **boundary_position)
    )
    relay_rows = (
        at(HOUR - 1, 5, **position)
        + at(2 * HOUR, **position)
        + at(3 * HOUR, **position)
        + at(0, **boundary_position)
    )
    relay_rows += (
        at(0, latitude=math.nan) + at(0, longitude=180.5) + at(0, latitude=None)
    )
    relay_rows_with_ids = [
        row | {"id": row_id} for row_id, row in enumerate(relay_rows)
    ]
    write_landing_file(
        tmp_path / "relay_flights.parquet", relay_rows_with_ids, schemas.RELAY_FLIGHTS
    )
    expected = [(-1, 1, 3, 7, 1, 1, 2, 0.5), (90, -45, 0, 1, 0, 0, 1, 1.0)]
    assert_same_rows(report("relay_coverage_gain", primary_rows), expected)
