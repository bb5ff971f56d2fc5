import datetime
import math

import pytest
from pyspark.sql.functions import lit, struct

from skytally.functions import clock, geo, numbers, text
from skytally.schemas import MissingColumnError, require_columns
from tests.building import MIDNIGHT_EPOCH, make_flight, make_df


def evaluate(spark, *expressions):
    return list(spark.range(1).select(*expressions).first())


def place(latitude, longitude):
    return struct(lit(latitude).alias("latitude"), lit(longitude).alias("longitude"))


@pytest.mark.parametrize(
    ("seconds", "zone", "slot"),
    [
        (MIDNIGHT_EPOCH + 3_599, "UTC", "2024-01-01 00:00:00"),
        (-1, "UTC", "1969-12-31 23:00:00"),
        (MIDNIGHT_EPOCH, "Asia/Ho_Chi_Minh", "2024-01-01 07:00:00"),
        (MIDNIGHT_EPOCH + 1_799, "Asia/Kolkata", "2024-01-01 05:00:00"),
        (MIDNIGHT_EPOCH + 1_800, "Asia/Kolkata", "2024-01-01 06:00:00"),
        (1_730_611_800, "America/New_York", "2024-11-03 01:00:00"),
        (1_730_615_400, "America/New_York", "2024-11-03 01:00:00"),
        # This hour falls in the DST gap of the test session's time zone.
        (1_710_037_800, "UTC", "2024-03-10 02:00:00"),
        (2**62, "UTC", None),
        (None, "UTC", None),
    ],
)
def test_hour_slot(spark, seconds, zone, slot):
    assert evaluate(spark, clock.hour_slot(lit(seconds).cast("long"), zone)) == [slot]


def test_date_parts_use_utc_before_and_after_epoch(spark):
    def extract_date_parts(seconds):
        extractors = (clock.utc_day, clock.weekday, clock.hour_of_day, clock.hour_start)
        return evaluate(
            spark, *(extract(lit(seconds).cast("long")) for extract in extractors)
        )

    assert extract_date_parts(-1) == [datetime.date(1969, 12, 31), 3, 23, -3_600]
    assert extract_date_parts(MIDNIGHT_EPOCH) == [
        datetime.date(2024, 1, 1),
        1,
        0,
        MIDNIGHT_EPOCH,
    ]


def test_parse_hour_slot(spark):
    slots = (lit("2024-03-10 02:00:00"), lit("soon"))
    assert evaluate(spark, *map(clock.parse_hour_slot, slots)) == [
        datetime.datetime(2024, 3, 10, 2),
        None,
    ]


def test_forecasts_are_rounded_half_to_even(spark):
    def apply(function, *values):
        return evaluate(
            spark, *(function(lit(value).cast("double")) for value in values)
        )

    assert apply(numbers.round_whole, 2.5, 3.5, -15.2, None) == [2, 4, -15, None]
    assert apply(numbers.clamp_round, -1.0, 0.125, 0.375, None) == [
        0.0,
        0.12,
        0.38,
        None,
    ]


def test_default_callsign_replaces_only_null_or_empty_values(spark):
    callsigns = [lit(value).cast("string") for value in (None, "", "   ", "AA1  ")]
    actual = evaluate(spark, *map(text.default_callsign, callsigns))
    assert actual == ["UNKNOWN", "UNKNOWN", "   ", "AA1  "]


def test_body_preview_truncates_by_code_points(spark):
    assert evaluate(spark, text.body_preview(lit("🛠" * 400))) == ["🛠" * 300]


def test_distances_and_courses(spark):
    km_per_degree = math.pi * 6_371 / 180
    actual = evaluate(
        spark,
        geo.distance_km(place(0.0, 179.5), place(0.0, -179.5)),
        geo.distance_km(place(89.5, 0.0), place(89.5, 180.0)),
        geo.distance_km(place(10.0, 20.0), place(-10.0, -160.0)),
        geo.course_degrees(place(0.0, 179.5), place(0.0, -179.5)),
        geo.course_degrees(place(10.0, 5.0), place(9.0, 5.0)),
    )
    assert actual == pytest.approx(
        [km_per_degree, km_per_degree, 180 * km_per_degree, 90, 180]
    )


def test_require_columns_reports_missing_column(spark):
    df = make_df(spark, [make_flight()])
    assert require_columns(df, "timestamp") is df
    with pytest.raises(MissingColumnError, match="the table has no column altitude"):
        require_columns(df, "timestamp", "altitude", source="the table")
