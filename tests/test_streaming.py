"""Test that streaming views match the batch SQL regardless of micro-batching and restarts."""

import time

import pytest

from skytally import schemas
from skytally.operators.changes import extract_upserts
from skytally.operators.copies import deduplicate_observations
from skytally.queries import streams
from skytally.sources.landed import read_snapshots, stream_files
from skytally.sources.tables import KeyedTable
from skytally.streaming import feed, live, published, running, traffic
from tests.building import (
    MIDNIGHT_EPOCH,
    as_tuples,
    make_change_record,
    make_flight,
    make_df,
    write_landing_file,
    response,
    make_state_vector,
)
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.messy_data import messy_changes, messy_flights

OBSERVATION_VIEWS = {
    live.History: streams.STREAM_FLIGHT_HISTORY_SQL,
    live.PositionFeed: streams.STREAM_POSITIONS_SQL,
    live.CountryCounts: streams.STREAM_COUNTRY_COUNTS_SQL,
    published.HourlyTrend: streams.STREAM_HOURLY_TREND_SQL,
    published.TopCountries: streams.STREAM_TOP_COUNTRIES_SQL,
    published.NextHourForecast: streams.STREAM_NEXT_HOUR_FORECAST_SQL,
    traffic.LatestPositions: streams.STREAM_LATEST_POSITIONS_SQL,
    traffic.SlidingCountryCounts: streams.STREAM_SLIDING_COUNTRY_COUNTS_SQL,
    traffic.AircraftSessions: streams.STREAM_AIRCRAFT_SESSIONS_SQL,
}
FEED_VIEWS = {
    feed.Replica: streams.STREAM_TABLE_REPLICA_SQL,
    feed.RecentRecords: streams.STREAM_RECENT_RECORDS_SQL,
}


@pytest.fixture
def deliver_in_parts(spark, store, tmp_path, monkeypatch):
    """Run a view over four micro-batches, with a restart halfway that replays the second."""
    monkeypatch.setattr(KeyedTable, "COMPACT_AFTER", 2)

    def run_with_restart(view, rows, schema):
        def process_batches(*batch_ids):
            for batch_id in batch_ids:
                landing_dir = write_landing_file(
                    tmp_path / "landed", rows[batch_id::4], schema
                )
            return view(store).catch_up(
                stream_files(spark, landing_dir, schema, files_per_batch=1)
            )

        process_batches(0, 1)
        # Simulate a crash after the batch's output is written but before Spark commits it.
        for filename in ("1", ".1.crc"):
            (tmp_path / "store/checkpoints" / view.name / "commits" / filename).unlink()
        return process_batches(2, 3)

    return run_with_restart


@pytest.mark.parametrize("view", OBSERVATION_VIEWS)
def test_observation_views_match_batch_sql(deliver_in_parts, messy_dir, view):
    result_df = deliver_in_parts(view, messy_flights(), schemas.FLIGHTS)
    assert_matches_sql(result_df, OBSERVATION_VIEWS[view], messy_dir)


@pytest.mark.parametrize("view", FEED_VIEWS)
def test_change_feed_views_match_batch_sql(deliver_in_parts, messy_dir, view):
    result_df = deliver_in_parts(view, messy_changes(), schemas.CHANGES)
    assert_matches_sql(result_df, FEED_VIEWS[view], messy_dir)


def test_deduplication_emits_each_observation_once_with_a_source_id(
    spark, deliver_in_parts
):
    result_df = deliver_in_parts(
        traffic.DeduplicatedObservations, messy_flights(), schemas.FLIGHTS
    )
    rows_by_id = {row["id"]: row for row in messy_flights()}
    assert_same_rows(
        result_df, as_tuples(rows_by_id[row.id] for row in result_df.collect())
    )
    expected_df = deduplicate_observations(make_df(spark, messy_flights()))
    assert_same_rows(result_df.drop("id"), expected_df.drop("id", "copies"))


def test_deduplication_reads_only_day_partitions_in_batch(spark, store, tmp_path):
    def process_row(row):
        landing_dir = write_landing_file(tmp_path / "landed", [row], schemas.FLIGHTS)
        return traffic.DeduplicatedObservations(store).catch_up(
            stream_files(spark, landing_dir, schemas.FLIGHTS)
        )

    process_row(make_flight(timestamp=0))
    next(tmp_path.glob("store/*/day=1970-01-01/*.parquet")).write_text(
        "spoiled for the test"
    )
    assert (
        process_row(make_flight(timestamp=MIDNIGHT_EPOCH))
        .filter("day = '2024-01-01'")
        .count()
        == 1
    )


def test_late_rows_extend_and_merge_sessions(spark, store, tmp_path):
    def process_timestamps(*timestamps):
        rows = [make_flight(timestamp=timestamp) for timestamp in timestamps]
        stream_df = stream_files(
            spark,
            write_landing_file(tmp_path / "in", rows, schemas.FLIGHTS),
            schemas.FLIGHTS,
        )
        sessions_df = traffic.AircraftSessions(store).catch_up(stream_df)
        return sorted(
            sessions_df.select("first_seen", "last_seen", "observations").collect()
        )

    assert process_timestamps(0, 3_600, 5_401) == [
        (0, 0, 1),
        (3_600, 3_600, 1),
        (5_401, 5_401, 1),
    ]
    assert process_timestamps(7_201) == [
        (0, 0, 1),
        (3_600, 3_600, 1),
        (5_401, 7_201, 2),
    ]
    assert process_timestamps(1_800, -1_800) == [(-1_800, 3_600, 4), (5_401, 7_201, 2)]
    assert process_timestamps(5_400) == [(-1_800, 7_201, 7)]


def test_sliding_window_counts_accumulate_across_in_order_batches(
    spark, store, tmp_path
):
    for timestamp in (0, 3_599, 3_600):
        landing_dir = write_landing_file(
            tmp_path / "landed", [make_flight(timestamp=timestamp)], schemas.FLIGHTS
        )
        windows_df = traffic.SlidingCountryCounts(store).catch_up(
            stream_files(spark, landing_dir, schemas.FLIGHTS)
        )
    counts = {row.window_start: row.observations for row in windows_df.collect()}
    assert counts == {
        start: 2 if 0 <= start < 3_600 else 1 for start in range(-3_000, 3_601, 600)
    }


def test_live_view_never_retracts_rows(spark, store, tmp_path):
    flight = make_flight(origin_country="A")
    unlocated_flight = make_flight(origin_country="B", latitude=None)
    records = [
        make_change_record(1, new=flight),
        make_change_record(2, flight, flight),
        make_change_record(3, old=flight),
    ]
    for batch in (records, [records[0], make_change_record(4, new=unlocated_flight)]):
        landing_dir = write_landing_file(tmp_path / "landed", batch, schemas.CHANGES)
        upserts_df = extract_upserts(stream_files(spark, landing_dir, schemas.CHANGES))
        running.await_queries(
            *live.start_live_view(store, upserts_df, running.TRIGGER_AVAILABLE_NOW)
        )

    assert live.CountryCounts(store).read().collect() == [("A", 3, 1), ("B", 1, 2)]
    assert_same_rows(
        live.History(store).read(),
        as_tuples([flight, flight, flight, unlocated_flight]),
    )
    assert live.PositionFeed(store).read().collect() == [(50.0, 10.0)] * 3


def test_live_pipeline_resumes_ingestion_and_views_from_checkpoints(
    spark, store, tmp_path
):
    store.flights.append(make_df(spark, [make_flight(origin_country="A")]))
    for country in ("B", "B", "C"):
        snapshots = [
            response({"states": [make_state_vector(origin_country=country)]}),
            response("<html>"),
        ]
        landing_dir = write_landing_file(
            tmp_path / "landed", snapshots, schemas.SNAPSHOTS
        )
        responses_df = read_snapshots(spark, landing_dir, streaming=True)
        live.run_live_pipeline(store, responses_df, until_caught_up=True)

    assert live.CountryCounts(store).read().collect() == [
        ("B", 2, 1),
        ("A", 1, 2),
        ("C", 1, 3),
    ]
    assert (live.PositionFeed(store).read().count(), store.rejects.read().count()) == (
        4,
        3,
    )


def test_running_view_processes_new_appends(spark, store):
    view = live.CountryCounts(store)
    store.flights.append(make_df(spark, [make_flight()]))
    query = view.start(store.flights.stream(), every="200 milliseconds")
    try:
        query.processAllAvailable()
        assert view.read().collect() == [("Aland", 1, 1)]
        store.flights.append(make_df(spark, [make_flight()]))
        deadline = time.monotonic() + 60
        while view.read().collect() != [("Aland", 2, 1)]:
            assert time.monotonic() < deadline
    finally:
        query.stop()
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_query_failure_stops_other_queries(spark, store):
    def fail_batch(_batch_df, _batch_id):
        raise RuntimeError("simulated crash")

    store.flights.append(make_df(spark, [make_flight()]))
    stream_df = store.flights.stream()
    healthy_query = live.History(store).start(stream_df)
    failing_query = running.start_foreach_batch(
        stream_df, fail_batch, store.checkpoint("failing"), "1 second"
    )
    with pytest.raises(Exception, match="simulated crash"):
        running.await_queries(healthy_query, failing_query)
    assert not healthy_query.isActive
