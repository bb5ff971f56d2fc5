import math

import pytest

from skytally.plans.collector import LoadReport, collect_responses
from skytally.plans.forecasts import collect_and_forecast
from skytally.schemas import SNAPSHOTS
from skytally.sources.landed import read_snapshots
from skytally.sources.tables import Table
from skytally.streaming.collector import start_collector
from skytally.streaming.running import TRIGGER_AVAILABLE_NOW, await_queries
from tests.building import (
    MIDNIGHT_EPOCH,
    crash_at,
    make_flight,
    make_df,
    write_landing_file,
    response,
    make_state_vector,
)
from tests.comparing import assert_same_rows


def make_poll_response(*addresses, time=MIDNIGHT_EPOCH):
    return response(
        {
            "time": time,
            "states": [make_state_vector(icao24=address) for address in addresses],
        }
    )


def get_stored_addresses(store):
    return sorted(row.icao24 for row in store.flights.read().collect())


def test_load_records_every_response_and_is_idempotent(spark, store):
    valid = make_poll_response("a", "b")
    empty = make_poll_response()
    malformed = response("<html>")
    snapshots_df = make_df(spark, [valid, empty, malformed], SNAPSHOTS)

    assert collect_responses(store, snapshots_df) == LoadReport(
        2, 1, rows_inserted=2, rows_skipped=0
    )
    assert collect_responses(store, snapshots_df) == LoadReport(
        0, 0, rows_inserted=0, rows_skipped=0
    )

    assert get_stored_addresses(store) == ["a", "b"]
    assert store.rejects.read().collect() == [
        (malformed["snapshot_id"], "bad_json", "<html>")
    ]
    assert_same_rows(
        store.loads.read().select("snapshot_id", "loaded"),
        [(valid["snapshot_id"], 2), (empty["snapshot_id"], 0)],
    )


@pytest.mark.parametrize("table", ["flights", "rejects", "loads"])
def test_interrupted_load_is_recovered_before_next_load(spark, store, table):
    responses = [make_poll_response("a"), response("<html>")]
    with crash_at("append", table):
        collect_responses(store, make_df(spark, responses, SNAPSHOTS))
    collect_responses(
        store, make_df(spark, [*responses, make_poll_response("b")], SNAPSHOTS)
    )

    assert get_stored_addresses(store) == ["a", "b"]
    assert (store.loads.read().count(), store.rejects.read().count()) == (2, 1)


def test_processed_responses_are_skipped_after_compaction(spark, store, monkeypatch):
    monkeypatch.setattr(Table, "GATHER_AFTER", 2)
    responses = []
    for address in "abcd":
        responses += [make_poll_response(address), response("<html>")]
        collect_responses(store, make_df(spark, responses, SNAPSHOTS))

    assert get_stored_addresses(store) == ["a", "b", "c", "d"]
    assert (len(store.loads.read().inputFiles()), store.rejects.read().count()) == (
        1,
        4,
    )


def test_table_rewrite_does_not_duplicate_interrupted_load(spark, store):
    snapshots_df = make_df(spark, [make_poll_response("a")], SNAPSHOTS)
    with crash_at("append", "loads"):
        collect_responses(store, snapshots_df)
    for label in ("once", "twice"):
        store.flights.rewrite(label, ["2024-01-01"], kept=store.flights.read())
    collect_responses(store, snapshots_df)
    assert get_stored_addresses(store) == ["a"]


def test_deduplication_inserts_each_new_observation_once(spark, store):
    existing_rows = [
        make_flight(icao24="same"),
        make_flight(icao24="untimed", timestamp=None),
        make_flight(icao24="nan", velocity=math.nan),
    ]
    store.flights.append(make_df(spark, existing_rows))
    bodies = [
        {
            "time": MIDNIGHT_EPOCH,
            "states": [
                make_state_vector(icao24=address) for address in ("same", "new", "new")
            ],
        },
        {"time": None, "states": [make_state_vector(icao24="untimed")]},
        {
            "time": MIDNIGHT_EPOCH,
            "states": [make_state_vector(icao24="nan", velocity=None)],
        },
    ]
    for expected_inserts in (2, 0):
        replay_df = make_df(spark, map(response, bodies), SNAPSHOTS)
        report = collect_responses(store, replay_df, skip_copies=True)
        assert (report.rows_inserted, report.rows_skipped) == (
            expected_inserts,
            5 - expected_inserts,
        )
    assert get_stored_addresses(store) == ["nan", "nan", "new", "same", "untimed"]


def test_streaming_collector_resumes_after_stop_and_crash(spark, store, tmp_path):
    def ingest_responses(*responses):
        landing_dir = write_landing_file(tmp_path / "landed", responses, SNAPSHOTS)
        stream_df = read_snapshots(spark, landing_dir, streaming=True)
        await_queries(start_collector(store, stream_df, TRIGGER_AVAILABLE_NOW))

    ingest_responses(make_poll_response("a"), response(None, status_code=503))
    with crash_at("append", "loads"):
        ingest_responses(make_poll_response("b"))
    ingest_responses(make_poll_response("a", time=MIDNIGHT_EPOCH - 9_000))

    assert get_stored_addresses(store) == ["a", "a", "b"]
    assert store.rejects.read().count() == 1


def test_batch_pipeline_can_be_rerun_after_crash(spark, store):
    store.flights.append(make_df(spark, [make_flight()]))
    snapshots_df = make_df(
        spark,
        [make_poll_response("a", "b", "c", time=MIDNIGHT_EPOCH + 7_200)],
        SNAPSHOTS,
    )
    with crash_at("replace", "trend"):
        collect_and_forecast(store, snapshots_df)
    assert_same_rows(
        collect_and_forecast(store, snapshots_df),
        [
            (0, "actual", "2024-01-01 00:00:00", 1.0),
            (1, "actual", "2024-01-01 02:00:00", 3.0),
            (2, "forecast", None, 5.0),
        ],
    )
