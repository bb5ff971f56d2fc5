import datetime
import json
import math

import pytest

from skytally.plans.dashboard import load_chart_data, publish_density_grid
from skytally.schemas import FLIGHTS, SUMMARY_SCHEMA, TREND_SCHEMA
from skytally.sources.exports import (
    UnreadableFileError,
    read_csv,
    write_csv,
    write_json_lines,
)
from skytally.sources.landed import read_files, read_snapshots
from tests.building import as_tuples, make_flight, make_df, response
from tests.comparing import assert_same_rows


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    names = ['A, "B"', " spaced ", "back\\slash\\", "two\nlines", "#hash", "Đảo 𐐀"]
    names += ["null", " ", None, "a\r\nb\rc", '"', '""', "\tx\t", "nul\0"]
    rows = [
        dict(zip(SUMMARY_SCHEMA.names, (name, n, 1e7 / 3)))
        for n, name in enumerate(names)
    ]
    path = str(tmp_path / "summary.csv")
    write_csv(make_df(spark, rows, SUMMARY_SCHEMA), path, ["total_flights"])
    assert read_csv(spark, path, SUMMARY_SCHEMA).collect() == as_tuples(rows)


def test_csv_columns_are_matched_by_name(spark, tmp_path):
    path = tmp_path / "trend.csv"
    path.write_bytes(b"note,flights_per_hour,hour_slot\r\nx,3,2024-01-01 00:00:00\r\n")
    assert read_csv(spark, str(path), TREND_SCHEMA).collect() == [
        ("2024-01-01 00:00:00", 3)
    ]


def test_missing_or_unreadable_csv_error_includes_filename(spark, tmp_path):
    path = tmp_path / "trend.csv"
    with pytest.raises(FileNotFoundError, match="trend.csv"):
        read_csv(spark, str(path), TREND_SCHEMA)
    path.write_text("hour_slot,flights_per_hour\n2024-01-01 00:00:00,many\n")
    with pytest.raises(UnreadableFileError, match="trend.csv"):
        read_csv(spark, str(path), TREND_SCHEMA)


def test_hours_chart_requires_hour_slot_column(spark, tmp_path):
    summary_path = tmp_path / "summary.csv"
    trend_path = tmp_path / "trend.csv"
    summary_path.write_text("origin_country,total_flights,avg_speed\nAland,2,1.5\n")
    countries_row = ("countries", "Aland", None, 2, 1.5)

    trend_path.write_text("hour_slot,flights_per_hour\n2024-01-01 07:00:00,3\n")
    hours_row = ("hours", None, datetime.datetime(2024, 1, 1, 7), 3, None)
    assert load_chart_data(spark, str(summary_path), str(trend_path)).collect() == [
        countries_row,
        hours_row,
    ]

    trend_path.write_text("flights_per_hour\n3\n")
    assert load_chart_data(spark, str(summary_path), str(trend_path)).collect() == [
        countries_row
    ]


def test_json_export_nulls_non_finite_values_and_round_trips(spark, tmp_path):
    non_finite_row = make_flight(
        longitude=math.nan, latitude=-math.inf, velocity=math.inf, origin_country=""
    )
    finite_row = make_flight(
        origin_country=None, velocity=-5.0, latitude=95.0, callsign=' "x" '
    )
    expected = [
        non_finite_row | dict.fromkeys(("longitude", "latitude", "velocity")),
        finite_row,
    ]
    first_dir = tmp_path / "first"
    second_dir = tmp_path / "second"

    for _ in range(2):
        write_json_lines(make_df(spark, [non_finite_row, finite_row]), str(first_dir))
    write_json_lines(
        read_files(spark, str(first_dir), FLIGHTS, "json"), str(second_dir)
    )

    for output_dir in (first_dir, second_dir):
        lines = [
            line
            for part_file in output_dir.glob("*.json")
            for line in part_file.read_text().splitlines()
        ]
        assert sorted(map(json.loads, lines), key=lambda row: row["id"]) == expected


def test_export_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_json_lines(make_df(spark, [make_flight()]), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_read_snapshots_supports_json_lines(spark, tmp_path):
    responses = [response({"time": 1}), response(None, status_code=None)]
    (tmp_path / "landed.json").write_text("\n".join(map(json.dumps, responses)))
    assert_same_rows(read_snapshots(spark, str(tmp_path), "json"), as_tuples(responses))


def test_density_grid_is_partitioned_by_zoom_level(spark, tmp_path):
    publish_density_grid(make_df(spark, [make_flight()]), str(tmp_path / "grid"))
    assert sorted(path.name for path in tmp_path.glob("grid/*/")) == [
        "zoom=0",
        "zoom=1",
        "zoom=2",
    ]
