import math
from unittest import mock

import pytest

from skytally.operators.changes import document_versions
from skytally.plans import maintenance, retention
from skytally.queries.maintenance import DOCUMENT_VERSIONS_SQL
from skytally.schemas import CHANGES
from skytally.sources.daily import DayPartitionedTable, count_rows_by_day
from tests.building import (
    MIDNIGHT_EPOCH,
    as_tuples,
    make_change_record,
    crash_at,
    make_flight,
    make_df,
)
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.messy_data import messy_changes

SECONDS_PER_DAY = 86_400


def test_apply_changes_is_idempotent_and_recovers_from_crash(spark, store):
    unchanged, original, deleted, inserted = (make_flight() for _ in range(4))
    updated = original | {"velocity": None}
    store.flights.append(make_df(spark, [unchanged, original, deleted]))
    change_records = [
        make_change_record(9, original, updated),
        make_change_record(2, old=original),
        make_change_record(5, old=deleted),
        make_change_record(5, old=deleted),
        make_change_record(4, new=deleted),
        make_change_record(6, new=inserted),
        make_change_record(7, old=make_flight()),
        make_change_record(8),
    ]
    changes_df = make_df(spark, change_records, CHANGES)

    with crash_at("rewrite", "flights"):
        maintenance.apply_changes(store, changes_df)
    for expected_report in (
        maintenance.MergeReport(1, 1, 1),
        maintenance.MergeReport(0, 0, 0),
    ):
        assert maintenance.apply_changes(store, changes_df) == expected_report
        assert_same_rows(
            store.flights.read(), as_tuples([unchanged, updated, inserted])
        )


@pytest.mark.parametrize("long_history", [0, 20])
def test_splitting_long_histories_preserves_document_versions(
    spark, messy_dir, long_history
):
    versions_df = document_versions(
        make_df(spark, messy_changes(), CHANGES), long_history
    )
    assert_matches_sql(versions_df, DOCUMENT_VERSIONS_SQL, messy_dir)


def test_deduplication_groups_null_and_nan_separately(spark, store, caplog):
    velocity_by_id = {
        "b": math.nan,
        "a": math.nan,
        "d": None,
        "c": None,
        "e": None,
        "f": -0.0,
        "g": 0.0,
    }
    flights_df = make_df(
        spark,
        [
            make_flight(id=row_id, velocity=velocity)
            for row_id, velocity in velocity_by_id.items()
        ],
    )
    with caplog.at_level("INFO", "skytally"):
        distinct_rows = (
            maintenance.write_distinct_flights(store, flights_df)
            .orderBy("id")
            .collect()
        )
    assert [(row.id, str(row.velocity), row.copies) for row in distinct_rows] == [
        ("a", "nan", 2),
        ("c", "None", 3),
        ("f", "-0.0", 2),
    ]
    assert "Removed 4 copies" in caplog.text


def test_reload_latest_day_leaves_other_partitions_untouched(spark, tmp_path):
    archive = DayPartitionedTable(spark, str(tmp_path))
    rows = [
        make_flight(timestamp=time)
        for time in (
            None,
            MIDNIGHT_EPOCH - 1,
            MIDNIGHT_EPOCH,
            MIDNIGHT_EPOCH + SECONDS_PER_DAY - 1,
        )
    ]
    maintenance.archive_flights(archive, make_df(spark, rows))
    original_files = set(tmp_path.glob("*/*.parquet"))

    late_row = make_flight(timestamp=MIDNIGHT_EPOCH + 5)
    maintenance.reload_latest_day(archive, make_df(spark, [*rows, late_row]))

    untouched_partitions = {
        file.parent.name for file in original_files if file.exists()
    }
    assert untouched_partitions == {"day=2023-12-31", "day=__HIVE_DEFAULT_PARTITION__"}
    assert_same_rows(archive.read().drop("day"), as_tuples([*rows, late_row]))


def test_reading_selected_days_prunes_other_partitions(spark, tmp_path):
    archive = DayPartitionedTable(spark, str(tmp_path))
    # One timestamp is mistakenly in milliseconds, which puts it outside Python's date range.
    expected_rows = [
        make_flight(timestamp=time) for time in (None, -1, MIDNIGHT_EPOCH * 1_000)
    ]
    maintenance.archive_flights(
        archive, make_df(spark, [*expected_rows, make_flight()])
    )
    next(tmp_path.glob("day=2024-01-01/*.parquet")).write_text("spoiled for the test")
    days = count_rows_by_day(make_df(spark, expected_rows))
    assert_same_rows(archive.read(days).drop("day"), as_tuples(expected_rows))
    assert archive.read(["1969-12-31"]).count() == 1


def test_single_late_row_does_not_overwrite_archived_partition(spark, tmp_path):
    archive = DayPartitionedTable(spark, str(tmp_path))
    late_df = make_df(spark, [make_flight()])
    maintenance.archive_flights(archive, make_df(spark, [make_flight(), make_flight()]))
    with pytest.raises(
        maintenance.ArchiveMismatchError, match="2024-01-01 would shrink from 2"
    ):
        maintenance.archive_flights(archive, late_df)
    assert archive.read().count() == 2

    maintenance.archive_flights(archive, late_df, allow_fewer=True)
    assert archive.read().count() == 1


def test_archive_raises_on_row_count_mismatch(spark, tmp_path):
    archive = DayPartitionedTable(spark, str(tmp_path))
    with mock.patch.object(archive, "replace_days"):
        with pytest.raises(maintenance.ArchiveMismatchError, match="0 of the 1 rows"):
            maintenance.archive_flights(archive, make_df(spark, [make_flight()]))


def test_interrupted_rollup_does_not_lose_or_double_count_rows(spark, store):
    def read_totals():
        return retention.expired_totals(store).drop("origin_country")

    expired = make_flight(timestamp=MIDNIGHT_EPOCH - 1)
    at_cutoff = make_flight(timestamp=MIDNIGHT_EPOCH)
    null_timestamp = make_flight(timestamp=None)
    latest = make_flight(timestamp=MIDNIGHT_EPOCH + 7 * SECONDS_PER_DAY - 1)
    store.flights.append(make_df(spark, [expired, at_cutoff, null_timestamp, latest]))
    with crash_at("rewrite", "flights"):
        retention.roll_up_expired(store)
    assert read_totals().count() == 0

    store.flights.append(
        make_df(spark, [make_flight(timestamp=MIDNIGHT_EPOCH - 2, velocity=math.nan)])
    )
    for _ in range(2):
        retention.roll_up_expired(store)
        assert read_totals().collect() == [("2023-12-31 23:00:00", 2, 1, 200.0)]

    store.flights.append(
        make_df(spark, [make_flight(timestamp=MIDNIGHT_EPOCH - 3, velocity=100.0)])
    )
    retention.roll_up_expired(store)
    assert read_totals().collect() == [("2023-12-31 23:00:00", 3, 2, 300.0)]
    assert_same_rows(
        store.flights.read(), as_tuples([at_cutoff, null_timestamp, latest])
    )
