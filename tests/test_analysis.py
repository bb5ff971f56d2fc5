import math

import pytest

from skytally.operators import cleaning, countries, trend
from skytally.plans.analysis import refresh_analysis, update_summary, update_trend
from skytally.schemas import CHANGES, SNAPSHOTS, MissingColumnError
from tests.building import (
    MIDNIGHT_EPOCH,
    make_change_record,
    crash_at,
    make_flight,
    make_df,
    response,
    make_state_vector,
)
from tests.comparing import assert_same_rows

ROWS = [
    make_flight(id="r1", origin_country="A", velocity=100.0),
    make_flight(id="r2", origin_country="A", timestamp=MIDNIGHT_EPOCH + 3_599),
    make_flight(
        id="r3",
        origin_country="A",
        longitude=None,
        velocity=None,
        timestamp=MIDNIGHT_EPOCH + 3_600,
    ),
    make_flight(
        id="r4",
        origin_country="B",
        latitude=math.nan,
        velocity=math.nan,
        timestamp=None,
    ),
    make_flight(
        id="r5",
        origin_country="B",
        velocity=0.0,
        on_ground=True,
        timestamp=MIDNIGHT_EPOCH + 14_400,
    ),
    make_flight(id="r6", origin_country="C", velocity=math.inf, timestamp=None),
    make_flight(id="r7", origin_country="C", latitude=math.inf, velocity=-math.inf),
    make_flight(id="r8", origin_country=None, velocity=50.0),
    make_flight(id="r9", origin_country="A", velocity=-30.0, timestamp=None),
]
HOURLY_COUNTS = [
    ("2024-01-01 00:00:00", 4),
    ("2024-01-01 01:00:00", 1),
    ("2024-01-01 04:00:00", 1),
]


@pytest.fixture
def flights(spark):
    return make_df(spark, ROWS)


def ids(df):
    return " ".join(sorted(row.id for row in df.collect()))


def test_cleaning_filters_apply_independently(flights):
    assert ids(cleaning.filter_finite_velocity(flights)) == "r1 r2 r5 r8 r9"
    assert ids(cleaning.filter_has_timestamp(flights)) == "r1 r2 r3 r5 r7 r8"
    assert ids(flights.filter(cleaning.has_position())) == "r1 r2 r5 r6 r7 r8 r9"
    join_query = "SELECT id FROM flights_clean JOIN flights_time_clean USING (id)"
    assert ids(cleaning.sql_over_views(flights, join_query)) == "r1 r2 r5 r8"


def test_rankings_and_trend_are_sorted(flights):
    expected_top = [("A", 3, 90.0), ("B", 1, 0.0), (None, 1, 50.0)]
    assert countries.top_countries(flights).collect() == expected_top
    assert countries.top_countries(flights, k=2).collect() == expected_top[:2]
    ranked_df = countries.rank_country_counts(countries.country_counts(flights))
    assert ranked_df.collect() == [("A", 4, 1), ("B", 2, 2), ("C", 2, 3)]
    assert trend.sort_trend(trend.hourly_trend(flights)).collect() == HOURLY_COUNTS
    assert (
        trend.sort_trend(trend.hourly_trend(flights), limit=2).collect()
        == HOURLY_COUNTS[:2]
    )


def test_hourly_trend_uses_time_zone_hour_boundaries(flights):
    assert_same_rows(
        trend.hourly_trend(flights, "Asia/Kolkata"),
        [
            ("2024-01-01 05:00:00", 3),
            ("2024-01-01 06:00:00", 2),
            ("2024-01-01 09:00:00", 1),
        ],
    )


def test_multi_year_gap_is_linearly_interpolated(spark):
    hours = 20_000
    rows = [
        make_flight(timestamp=-3_600),
        *(make_flight(timestamp=3_600 * (hours - 1)) for _ in range(3)),
    ]
    filled = trend.fill_trend_gaps(make_df(spark, rows)).orderBy("hour_slot").collect()

    assert [row.flights_per_hour for row in filled] == [1, *[0] * (hours - 1), 3]
    interpolated = [1 + 2 * hour / hours for hour in range(hours + 1)]
    assert [row.filled for row in filled] == pytest.approx(interpolated, rel=1e-12)
    moving_means = [
        (interpolated[max(hour - 23, 0)] + interpolated[hour]) / 2
        for hour in range(hours + 1)
    ]
    assert [row.moving_mean for row in filled] == pytest.approx(moving_means, rel=1e-12)


def test_refresh_is_idempotent(store, flights, tmp_path):
    for _ in range(2):
        assert refresh_analysis(store, flights) == len(ROWS)
        assert_same_rows(store.trend.read(), HOURLY_COUNTS)
        assert (tmp_path / "store/summary.csv").read_text() == (
            "origin_country,total_flights,avg_speed\nA,3,90.0\nB,1,0.0\n,1,50.0\n"
        )
        assert (tmp_path / "store/trend.csv").read_text().splitlines() == [
            "hour_slot,flights_per_hour",
            *(f"{slot},{count}" for slot, count in HOURLY_COUNTS),
        ]


def test_refresh_without_timestamp_column_fails_before_writing(store, flights):
    with pytest.raises(MissingColumnError, match="timestamp"):
        refresh_analysis(store, flights.drop("timestamp"))
    assert store.root.names() == []


def test_overflowing_mean_is_written_as_null(spark, store):
    refresh_analysis(
        store,
        make_df(spark, [make_flight(velocity=1e308), make_flight(velocity=1e308)]),
    )
    assert store.summary.read().collect() == [("Aland", 2, None)]


@pytest.mark.parametrize("step", [("replace", "trend"), ("append", "trend_responses")])
def test_update_trend_counts_each_response_exactly_once(spark, store, flights, step):
    store.trend.replace(trend.hourly_trend(flights))
    first_batch = [
        response(
            {
                "time": MIDNIGHT_EPOCH,
                "states": [make_state_vector(), make_state_vector()],
            }
        ),
        response({"time": MIDNIGHT_EPOCH + 7_200, "states": []}),
        response({"time": None, "states": [make_state_vector()]}),
    ]
    second_batch_df = make_df(
        spark,
        [*first_batch, response({"states": [make_state_vector()]}, fetched_at=0)],
        SNAPSHOTS,
    )

    with crash_at(*step):
        update_trend(store, make_df(spark, first_batch, SNAPSHOTS))
    for _ in range(2):
        assert_same_rows(
            update_trend(store, second_batch_df),
            [
                ("1970-01-01 00:00:00", 1, 1),
                ("2024-01-01 00:00:00", 6, 2),
                ("2024-01-01 01:00:00", 1, 0),
                ("2024-01-01 04:00:00", 1, 0),
            ],
        )


def test_update_summary_is_exact_and_idempotent(spark, store):
    outlier = make_flight(origin_country="A", velocity=1e30)
    pre_update = make_flight(origin_country="B")
    inserted = make_flight(origin_country="C")
    unchanged = make_flight(origin_country="A", velocity=0.25)
    post_update = pre_update | {"origin_country": None}
    change_log = [
        make_change_record(1, old=outlier),
        make_change_record(2, pre_update, post_update),
        make_change_record(3, new=inserted),
    ]
    initial_df = make_df(spark, [outlier, pre_update, inserted, unchanged])
    changes_df = make_df(spark, change_log, CHANGES)
    expected_changed = [("A", 2, 1, 0.25), ("B", 1, 0, None), (None, 0, 1, 200.0)]

    for flights_df in (
        initial_df,
        initial_df,
        make_df(spark, [post_update, inserted, unchanged]),
    ):
        table = update_summary(store, flights_df, changes_df)
        assert_same_rows(table.read(), [*expected_changed, ("C", 1, 1, 200.0)])
