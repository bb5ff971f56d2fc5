"""Integration tests for jobs that share a store, run in any order and crash between writes."""

from pathlib import Path

import pytest

from skytally.operators.copies import find_duplicate_candidates
from skytally.operators.responses import UNLIMITED_ENTRIES
from skytally.plans import analysis
from skytally.plans.collector import collect_responses
from skytally.plans.maintenance import apply_changes
from skytally.plans.retention import expired_totals, roll_up_expired
from skytally.plans.upkeep import maintain_store
from skytally.schemas import CHANGES, SNAPSHOTS
from skytally.session import session_settings
from skytally.sources import scratch
from skytally.streaming import live
from skytally.streaming.running import TRIGGER_AVAILABLE_NOW, await_queries
from skytally.streaming.traffic import AircraftSessions
from tests.building import (
    MIDNIGHT_EPOCH,
    as_tuples,
    make_change_record,
    crash_at,
    make_flight,
    make_df,
    response,
    make_state_vector,
)
from tests.comparing import assert_same_rows
from tests.measuring import movements

SECONDS_PER_DAY = 86_400
OLD_HOUR = "2023-12-22 00:00:00"
NEW_HOUR = "2024-01-01 00:00:00"


def old(**overrides):
    return make_flight(timestamp=MIDNIGHT_EPOCH - 10 * SECONDS_PER_DAY, **overrides)


def polls(spark, *sizes):
    bodies = [
        {"time": MIDNIGHT_EPOCH, "states": [make_state_vector()] * size}
        for size in sizes
    ]
    return make_df(spark, map(response, bodies), SNAPSHOTS)


def log(spark, *records):
    return make_df(spark, records, CHANGES)


@pytest.mark.parametrize("keeps_running", [True, False])
def test_live_view_processes_each_row_exactly_once_across_rewrites(
    spark, store, keeps_running
):
    expired, original, deleted, unchanged, second, third = old(), *(
        make_flight() for _ in range(5)
    )
    updated = original | {"origin_country": "Borduria"}
    changes_df = log(
        spark,
        make_change_record(1, original, updated),
        make_change_record(2, deleted),
        make_change_record(3, new=unchanged),
    )
    steps = [
        lambda: store.flights.append(
            make_df(spark, [expired, original, deleted, unchanged])
        ),
        lambda: roll_up_expired(store),
        lambda: store.flights.append(make_df(spark, [second])),
        lambda: apply_changes(store, changes_df),
        lambda: store.flights.append(make_df(spark, [third])),
    ]
    stream_df = store.flights.stream()
    active_queries = (
        live.start_live_view(store, stream_df, "500 milliseconds")
        if keeps_running
        else []
    )
    try:
        for step in steps:
            step()
            for query in active_queries:
                query.processAllAvailable()
            if not active_queries:
                await_queries(
                    *live.start_live_view(
                        store, store.flights.stream(), TRIGGER_AVAILABLE_NOW
                    )
                )
    finally:
        for query in active_queries:
            query.stop()

    ingested_rows = [expired, original, deleted, unchanged, second, updated, third]
    assert_same_rows(live.History(store).read(), as_tuples(ingested_rows))
    assert_same_rows(
        live.CountryCounts(store).read(), [("Aland", 6, 1), ("Borduria", 1, 2)]
    )
    assert live.PositionFeed(store).read().count() == len(ingested_rows)
    assert_same_rows(
        spark.table(store.flights.name), as_tuples([unchanged, second, updated, third])
    )


def test_rewrites_leave_other_partitions_untouched(spark, store, tmp_path):
    def list_data_files():
        return set(tmp_path.glob("store/flights/*/*/*/*.parquet"))

    deleted = make_flight()
    untouched = [
        make_flight(timestamp=MIDNIGHT_EPOCH - SECONDS_PER_DAY),
        make_flight(timestamp=None),
        make_flight(),
    ]
    store.flights.append(make_df(spark, [old(), deleted, *untouched]))
    files_before = list_data_files()
    apply_changes(store, log(spark))
    roll_up_expired(store)
    assert list_data_files() == files_before

    apply_changes(store, log(spark, make_change_record(1, old=deleted)))
    assert {file.parent.name for file in list_data_files() ^ files_before} == {
        "day=2024-01-01"
    }
    assert_same_rows(store.flights.read(), as_tuples(untouched))
    superseded_partitions = [
        Path(partition_dir).name for partition_dir in store.flights.superseded()
    ]
    assert superseded_partitions == ["day=2023-12-22", "day=2024-01-01"]


def test_merge_does_not_commit_interrupted_rollup(spark, store):
    expired = old()
    store.flights.append(make_df(spark, [old(), expired, make_flight()]))
    with crash_at("rewrite", "flights"):
        roll_up_expired(store)
    apply_changes(
        store, log(spark, make_change_record(1, expired, expired | {"velocity": 100.0}))
    )
    roll_up_expired(store)
    assert expired_totals(store).collect() == [(OLD_HOUR, "Aland", 2, 2, 300.0)]
    assert analysis.refresh_store_analysis(store) == 3


def test_maintain_store_is_idempotent_and_recovers_from_crash(spark, store):
    outlier = make_flight(velocity=1e30)
    store.flights.append(make_df(spark, [old(), outlier]))
    inputs = polls(spark, 2), log(
        spark,
        make_change_record(1, new=old(velocity=100.0)),
        make_change_record(2, old=outlier),
    )
    with crash_at("append", "expired_totals"):
        maintain_store(store, *inputs)
    for _ in range(2):
        maintain_store(store, *inputs)
        assert_same_rows(store.trend.read(), [(OLD_HOUR, 2), (NEW_HOUR, 2)])
        assert store.summary.read().collect() == [("Aland", 4, 175.0)]
    assert store.flights.read().count() == 2


def test_update_trend_adds_only_rows_not_in_last_refresh(spark, store):
    collected_df = polls(spark, 2)
    pending_df = polls(spark, 5)
    snapshots_df = collected_df.union(pending_df)
    with crash_at("append", "loads"):
        collect_responses(store, collected_df)
    for _ in range(2):
        analysis.refresh_store_analysis(store)
        assert analysis.update_trend(store, snapshots_df).collect() == [
            (NEW_HOUR, 7, 5)
        ]

    collect_responses(store, snapshots_df)
    analysis.refresh_store_analysis(store)
    assert analysis.update_trend(store, snapshots_df).collect() == [(NEW_HOUR, 7, 0)]


@pytest.mark.parametrize("merges", [True, False])
def test_incremental_summary_updates_match_full_recompute(spark, store, merges):
    original = make_flight()
    store.flights.append(make_df(spark, [old(), original]))
    roll_up_expired(store)
    analysis.update_summary(store, store.flights.read(), log(spark))
    for record in (
        make_change_record(1, original, original | {"origin_country": None}),
        make_change_record(2, new=make_flight()),
    ):
        if merges:
            apply_changes(store, log(spark, record))
        summary = analysis.update_summary(
            store, store.flights.read(), log(spark, record)
        )
    assert_same_rows(summary.read(), [("Aland", 1, 2, 200.0), (None, 0, 1, 200.0)])


def test_late_data_rereads_only_affected_rows(spark, store):
    times = [None, *(MIDNIGHT_EPOCH + hour * 3_600 for hour in range(24))]
    rows = [
        make_flight(icao24=f"{n:06x}", timestamp=time)
        for n in range(50)
        for time in times
    ]
    store.flights.append(make_df(spark, rows))
    sessions = AircraftSessions(store)
    assert sessions.catch_up(store.flights.stream()).count() == 50 * 24

    late_df = make_df(
        spark, [make_flight(icao24="000007", timestamp=time) for time in times[:2]]
    )
    batch_df = late_df.union(
        make_df(spark, [make_flight(icao24="000008", timestamp=times[-1] + 1_800)])
    )
    assert sessions.within_reach(batch_df).count() == 24 + 1
    assert find_duplicate_candidates(batch_df, store.flights.read()).count() == 2


@pytest.mark.parametrize(("cap", "rows"), [(2, 2), (UNLIMITED_ENTRIES, 3)])
def test_entry_cap_can_be_set_or_disabled(spark, store, cap, rows):
    assert collect_responses(store, polls(spark, 3), cap=cap).rows_inserted == rows


def test_change_log_above_broadcast_threshold_does_not_shuffle_table_by_id(
    spark, store, monkeypatch
):
    monkeypatch.setattr(scratch, "BROADCAST_ROWS", 50)
    rows = [*(make_flight() for _ in range(5_000)), make_flight(id=None)]
    inserted = make_flight()
    deleted = rows[:30]
    unchanged = rows[30:60]
    originals = rows[60:90]
    unmatched = rows[90:]
    updated = [row | {"velocity": 1.0} for row in originals]
    change_pairs = [
        *((row, None) for row in deleted),
        *zip(unchanged + originals, unchanged + updated),
    ]
    records = [
        make_change_record(seq, *pair)
        for seq, pair in enumerate([*change_pairs, (None, inserted)])
    ]
    store.flights.append(make_df(spark, rows))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with movements() as metrics:
            report = apply_changes(store, log(spark, *records))
    assert (report.inserted, report.replaced, report.deleted) == (1, 30, 30)
    assert_same_rows(
        store.flights.read(), as_tuples([*unchanged, *updated, *unmatched, inserted])
    )
    # The rewritten day partition is shuffled once.
    assert len(unmatched) < sum(metrics.rows("shuffle")) < 1.5 * len(rows)
