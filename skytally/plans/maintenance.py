"""Maintenance jobs for the observations table: import, merge, deduplicate and archive."""

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    struct,
    when,
)

from skytally.functions.clock import DAY
from skytally.functions.numbers import floor_to_multiple
from skytally.operators.changes import deciding_records, document_versions
from skytally.operators.copies import deduplicate_observations
from skytally.operators.dumps import get_latest_documents, parse_lines
from skytally.operators.sieving import sieve
from skytally.schemas import OBSERVED_COLUMNS
from skytally.sources.daily import DayPartitionedTable, count_rows_by_day
from skytally.sources.scratch import (
    materialize_lookup_table,
    materialize,
    scratch_scope,
)
from skytally.sources.store import Store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ImportReport:
    """Line counts by outcome for a dump import."""

    lines_read: int
    imported: int
    superseded: int
    quarantined: int


@dataclass(frozen=True)
class MergeReport:
    """Row counts by operation for a change log merge."""

    inserted: int
    replaced: int
    deleted: int


class ArchiveMismatchError(RuntimeError):
    """Raised when the archive's row count is wrong, or a write would remove archived rows."""


def import_dump(store: Store, lines: DataFrame) -> ImportReport:
    """Overwrite `imported_flights` with a dump's documents and `quarantine` with its invalid lines."""
    with scratch_scope(store.spark):
        parsed = materialize(parse_lines(lines), "dump-lines")
        store.quarantine.replace(parsed.filter(col("reason").isNotNull()))
        store.imported_flights.replace(get_latest_documents(parsed))
        lines_read, quarantined = parsed.agg(count("*"), count("reason")).first()

    imported = store.imported_flights.read().count()
    report = ImportReport(
        lines_read, imported, lines_read - quarantined - imported, quarantined
    )
    log.info("Imported into %s: %s", store.imported_flights.name, report)
    return report


def apply_changes(store: Store, changes: DataFrame) -> MergeReport:
    """Merge a change log into the observations, rewriting only days with replaced or deleted rows.

    No-op, already merged and superseded records are ignored, so a log can be replayed even after
    its rows have been rolled up. Subscribers of the table receive each inserted or replacement row
    once. Stored rows are prefiltered to candidate matches before the join, so a large log does not
    shuffle the whole table by id.
    """
    target_df = store.flights.read_partitioned()
    label = f"merge-{uuid.uuid4().hex}"
    is_matched = col("day").isNotNull()
    is_delete = col("deleted")
    with scratch_scope(store.spark):
        latest_changes = materialize_lookup_table(
            filter_unmerged_records(store, deciding_records(changes)), "deciding"
        )
        if latest_changes.isEmpty():
            return MergeReport(0, 0, 0)
        candidates, non_candidates = sieve(target_df, latest_changes, "id")
        current_values = candidates.select(
            "id", "day", struct(*OBSERVED_COLUMNS).alias("stored")
        )
        is_changed = ~col("stored").eqNullSafe(struct(*OBSERVED_COLUMNS))
        effective_changes = latest_changes.join(current_values, "id", "left").filter(
            when(is_delete, is_matched).otherwise(is_changed)
        )
        effective_changes = materialize_lookup_table(
            effective_changes.drop("stored"), "effective-records"
        )
        *counts, affected_days = effective_changes.agg(
            count_if(~is_matched),
            count_if(is_matched & ~is_delete),
            count_if(is_delete),
            collect_set("day"),
        ).first()
        unchanged_candidates = candidates.join(
            effective_changes.select("id"), "id", "left_anti"
        )
        retained_df = non_candidates.unionByName(unchanged_candidates).filter(
            col("day").isin(affected_days)
        )
        store.merged_records.append(latest_changes, label)
        store.flights.rewrite(
            label,
            affected_days,
            new=effective_changes.filter(~is_delete),
            kept=retained_df,
        )
    report = MergeReport(*counts)
    log.info("Merged into %s: %s", store.flights.name, report)
    return report


def filter_unmerged_records(store: Store, records: DataFrame) -> DataFrame:
    """Return the change records that are newer than every change merged for the same document."""
    if not store.has_table("merged_records"):
        return records
    min_change_id = records.agg(F.min("change_id")).first()[0]
    merged = store.flights.committed(store.merged_records).toDF(
        "merged_id", "merged_change"
    )
    merged = merged.filter(col("merged_change") >= lit(min_change_id))
    is_stale = expr("id = merged_id AND change_id <= merged_change")
    return records.join(merged, is_stale, "left_anti")


def write_document_versions(store: Store, changes: DataFrame) -> DataFrame:
    """Overwrite the audit history in `document_versions`, and return it."""
    with scratch_scope(store.spark):
        return store.save("document_versions", document_versions(changes))


def write_distinct_flights(store: Store, flights: DataFrame) -> DataFrame:
    """Overwrite `distinct_flights` with the deduplicated observations, and return it."""
    deduplicated = store.save("distinct_flights", deduplicate_observations(flights))
    duplicate_count = deduplicated.agg(F.sum(col("copies") - 1)).first()[0]
    log.info("Removed %d copies", duplicate_count or 0)
    return deduplicated


def archive_flights(
    archive: DayPartitionedTable, flights: DataFrame, allow_fewer: bool = False
) -> None:
    """Overwrite the archive's day partitions that occur in `flights`, and verify the row count.

    Once a day has expired from the table, a single late-arriving row would overwrite its entire
    archived partition. A partition may therefore shrink only with `allow_fewer`, which is
    appropriate after deletions.
    """
    input_counts = count_rows_by_day(flights)
    if not allow_fewer:
        for day, existing_count in count_rows_by_day(
            archive.read(input_counts)
        ).items():
            if input_counts[day] < existing_count:
                raise ArchiveMismatchError(
                    f"{day} would shrink from {existing_count} to {input_counts[day]} rows"
                )

    archive.replace_days(flights)
    archived_count = archive.read(input_counts).count()
    expected_count = sum(input_counts.values())
    if archived_count != expected_count:
        raise ArchiveMismatchError(
            f"{archive.path} holds {archived_count} of the {expected_count} rows"
        )
    log.info(
        "Archived %d rows of %d days in %s",
        archived_count,
        len(input_counts),
        archive.path,
    )


def reload_latest_day(archive: DayPartitionedTable, flights: DataFrame) -> None:
    """Re-archive the latest UTC day to pick up new rows. Files for earlier days are skipped."""
    day_start = flights.agg(floor_to_multiple(F.max("timestamp"), DAY)).first()[0]
    archive_flights(archive, flights.filter(col("timestamp") >= lit(day_start)))


def describe_archive(archive: DayPartitionedTable) -> DataFrame:
    """Return the observation count, poll count and timestamp range of each archived day."""
    return (
        archive.read()
        .groupBy("day")
        .agg(
            count("*").alias("observations"),
            count_distinct("timestamp").alias("polls"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
    )
