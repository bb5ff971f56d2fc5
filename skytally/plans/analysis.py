"""Publish the country summary and the hourly trend, and keep them up to date.

Full refreshes and incremental updates can run in any order. Each trend write is labeled with a
checkpoint of the loads and response batches it covers, which prevents double counting.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from skytally import schemas
from skytally.functions.clock import hour_slot
from skytally.functions.speeds import speed_total_aggs
from skytally.operators.changes import (
    apply_change_records,
    flatten_change_records,
    find_summary_corrections,
)
from skytally.operators.cleaning import filter_has_timestamp, nullify_non_finite
from skytally.operators.countries import get_top_countries, country_rank_order
from skytally.operators.picking import max_row_per_key
from skytally.operators.responses import (
    MAX_STATE_ENTRIES,
    validate_responses,
    load_counts,
)
from skytally.operators.retention import (
    aggregate_hourly_totals,
    summary_from_totals,
    trend_from_totals,
)
from skytally.operators.trend import trend_sort_order
from skytally.plans.loads import (
    get_last_load_number,
    format_load_label,
    read_loaded_snapshot_ids,
    filter_pending_responses,
)
from skytally.plans.maintenance import filter_unmerged_records
from skytally.plans.retention import expired_totals
from skytally.sources.exports import write_csv
from skytally.sources.scratch import (
    materialize_lookup_table,
    materialize,
    scratch_scope,
)
from skytally.sources.store import Store
from skytally.sources.tables import Table

log = logging.getLogger(__name__)


class _Coverage(NamedTuple):
    """Trend checkpoint: the last load in the full refresh and the last response batch added since."""

    load: int = 0
    batch: int = 0

    @classmethod
    def of(cls, trend: Table) -> "_Coverage":
        latest_label = max(trend.labels(), default="")
        return (
            cls(*map(int, latest_label.split("-")[2:]))
            if latest_label.startswith("covers-")
            else cls()
        )

    def label(self, trend: Table) -> str:
        return f"covers-{trend.generation:010d}-{self.load}-{self.batch}"


def refresh_analysis(store: Store, flights: DataFrame, zone: str = "UTC") -> int:
    """Publish the summary and the trend in a single scan, and return the observation count.

    Assumes that `flights` includes everything the store has loaded.
    """
    schemas.require_columns(
        flights,
        "timestamp",
        "origin_country",
        "velocity",
        source="the observations table",
    )
    return _refresh_from_totals(
        store, aggregate_hourly_totals(flights, zone=zone), _get_last_stored_load(store)
    )


def refresh_store_analysis(store: Store, zone: str = "UTC") -> int:
    """Run a full refresh over all of the store's observations, including rolled-up ones."""
    if zone != "UTC" and store.has_table("expired_totals"):
        raise ValueError(
            "expired observations are kept by UTC hour, so the trend must use UTC"
        )
    last_load = _get_last_stored_load(store)
    return _refresh_from_totals(
        store,
        _union_expired_totals(
            store, aggregate_hourly_totals(store.flights.read(), zone=zone)
        ),
        last_load,
    )


def update_store_analysis(store: Store) -> None:
    """Incrementally compute the UTC result of `refresh_store_analysis`, reading only new writes.

    Totals are stored per write and day. They are immutable and are filtered out once their day is
    superseded, so nothing has to be subtracted. Also updates the summary of all countries.
    """
    write_totals = store.table("write_totals", schemas.WRITE_TOTALS_SCHEMA)
    last_load = _get_last_stored_load(store)
    latest_write = max(store.flights.writes(), default="")
    if latest_write > (last_processed := max(write_totals.labels(), default="")):
        is_new = (col("write") > last_processed) & (col("write") <= latest_write)
        write_totals.append(
            aggregate_hourly_totals(
                store.flights.read_partitioned().filter(is_new), "write", "day"
            ),
            latest_write,
        )
    totals = _union_expired_totals(
        store, write_totals.read().filter(store.flights.is_current())
    )
    _publish_totals(store, totals, last_load)
    _upsert_summary_corrections(store, summary_from_totals(totals))


def publish_summary(store: Store, summary: DataFrame) -> None:
    """Overwrite the summary table, then export the CSV from the table to avoid recomputation."""
    store.summary.replace(nullify_non_finite(summary))
    write_csv(store.summary.read(), store.summary_csv, country_rank_order())


def export_trend(store: Store) -> None:
    """Export the trend table to its CSV file."""
    write_csv(store.trend.read(), store.trend_csv, trend_sort_order())


def update_trend(
    store: Store, responses: DataFrame, zone: str = "UTC", cap: int = MAX_STATE_ENTRIES
) -> DataFrame:
    """Incrementally add responses not covered by the last full refresh to the published trend.

    Stored observations are not read, and each response is parsed and counted at most once. Returns
    the trend with an `added` column: the observations added to each hour since that refresh.
    """
    ledger = store.table("trend_responses", schemas.LOADS)
    coverage = _Coverage.of(store.trend)

    def count_added_after(batch: int) -> DataFrame:
        counts = ledger.read().filter((col("load") > batch) & (col("loaded") > 0))
        if coverage.load:
            counts = counts.join(
                read_loaded_snapshot_ids(store, coverage.load),
                "snapshot_id",
                "left_anti",
            )
        by_hour = filter_has_timestamp(counts).groupBy(
            hour_slot("timestamp", zone).alias("hour_slot")
        )
        return by_hour.agg(F.sum("loaded").alias("added"))

    batch = get_last_load_number(ledger.labels()) + 1
    with scratch_scope(store.spark):
        counts = load_counts(
            validate_responses(filter_pending_responses(responses, ledger), cap)
        )
        ledger.append(counts.withColumn("load", lit(batch)), format_load_label(batch))
    total = coalesce("flights_per_hour", lit(0)) + col("added")
    affected_hours = count_added_after(coverage.batch).join(
        store.trend.read(), "hour_slot", "left"
    )
    label = coverage._replace(batch=batch).label(store.trend)
    store.trend.upsert(
        affected_hours.withColumn("flights_per_hour", total), ["hour_slot"], label
    )
    export_trend(store)
    ledger.gather_small_files()
    return (
        store.trend.read()
        .join(count_added_after(0), "hour_slot", "left")
        .fillna(0, ["added"])
    )


def update_summary(store: Store, flights: DataFrame, changes: DataFrame) -> Table:
    """Apply a change log to the summary of all countries, and return the summary table.

    The summary is initialized from `flights` if it has never been published. Change records are
    retained until the store merges them, so the merge can happen before, after or not at all.
    Finding the replaced rows requires a scan anyway, so the totals are recomputed in that scan:
    subtracting an extreme speed from a stored sum would cause catastrophic cancellation.
    """
    summary_input_cols = ("origin_country", "velocity")

    def compute_summary(df: DataFrame) -> DataFrame:
        totals = df.groupBy("origin_country").agg(*speed_total_aggs())
        return summary_from_totals(_union_expired_totals(store, totals))

    if not store.country_summary.labels():
        initial_summary = compute_summary(flights).withColumn(
            "total_before", col("total_flights")
        )
        store.country_summary.replace(nullify_non_finite(initial_summary))
    pending_changes = store.table("summary_changes", schemas.SUMMARY_CHANGES)
    with scratch_scope(store.spark):
        records = (
            flatten_change_records(changes, summary_input_cols)
            .drop("received_at")
            .unionByName(pending_changes.read())
        )
        pending_changes.replace(
            filter_unmerged_records(
                store, max_row_per_key(records, ["id"], "change_id")
            )
        )
        latest_changes = materialize_lookup_table(
            pending_changes.read(), "deciding-records"
        )
        _upsert_summary_corrections(
            store,
            compute_summary(
                apply_change_records(
                    flights.select("id", *summary_input_cols), latest_changes
                )
            ),
        )
    return store.country_summary


def _refresh_from_totals(store: Store, totals: DataFrame, last_load: int) -> int:
    with scratch_scope(store.spark):
        totals = materialize(totals, "totals")
        observation_count = (
            totals.coalesce(1).agg(F.sum("observations")).first()[0] or 0
        )
        log.info("Analysing %d observations", observation_count)
        _publish_totals(store, totals, last_load)
    return observation_count


def _publish_totals(store: Store, totals: DataFrame, last_load: int) -> None:
    publish_summary(store, get_top_countries(summary_from_totals(totals)))
    store.trend.replace(
        trend_from_totals(totals), _Coverage(last_load).label(store.trend)
    )
    export_trend(store)


def _upsert_summary_corrections(store: Store, new_summary: DataFrame) -> None:
    table = store.country_summary
    table.upsert(
        find_summary_corrections(table.read(), nullify_non_finite(new_summary)),
        ["origin_country"],
    )


def _union_expired_totals(store: Store, totals: DataFrame) -> DataFrame:
    if not store.has_table("expired_totals"):
        return totals
    return totals.unionByName(expired_totals(store), allowMissingColumns=True)


def _get_last_stored_load(store: Store) -> int:
    return (
        get_last_load_number(store.flights.labels())
        if store.has_table("flights")
        else 0
    )
