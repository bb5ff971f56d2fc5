"""Change data capture (CDC) for observations: inserts, updates and deletes.

Records may be duplicated, arrive out of order or be lost. Only the id of `old_val` is therefore
used, and the record with the highest `change_id` determines each document's state.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lag,
    lead,
    lit,
    min_by,
    row_number,
    sqrt,
    struct,
    when,
)

from skytally.operators.picking import max_row_per_key
from skytally.schemas import FLIGHTS, OBSERVED_COLUMNS
from skytally.sources.scratch import materialize_lookup_table

# Number of records in the live list of recent changes.
RECENT_COUNT = 200

# Documents with more records than this are sorted across multiple tasks to avoid skew.
LONG_HISTORY_THRESHOLD = 100_000

# Relative tolerance for comparing means, to ignore floating-point noise from the summation order.
_MEAN_TOLERANCE = 1e-11


def extract_upserts(changes: DataFrame) -> DataFrame:
    """Return one observation per insert or update for the live view, ignoring deletes."""
    return changes.filter(col("new_val").isNotNull()).select("new_val.*")


def flatten_change_records(
    changes: DataFrame, columns: tuple[str, ...] = OBSERVED_COLUMNS
) -> DataFrame:
    """Flatten records to `id`, `deleted` and the new `columns`, dropping those without an id."""
    is_delete = col("new_val").isNull()
    return changes.select(
        "change_id",
        "received_at",
        is_delete.alias("deleted"),
        when(is_delete, col("old_val.id")).otherwise(col("new_val.id")).alias("id"),
        *(col("new_val")[name].alias(name) for name in columns),
    ).filter(col("id").isNotNull())


def deciding_records(
    changes: DataFrame, columns: tuple[str, ...] = OBSERVED_COLUMNS
) -> DataFrame:
    """Return the latest record for each document, as flattened by `flatten_change_records`."""
    records = flatten_change_records(changes, columns).drop("received_at")
    return max_row_per_key(records, ["id"], "change_id")


def apply_change_records(flights: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Merge each document's latest change into the observations as an upsert or a delete."""
    unchanged = flights.join(latest_changes.select("id"), "id", "left_anti")
    return unchanged.unionByName(
        latest_changes.filter(~col("deleted")).select(*flights.columns)
    )


def find_summary_corrections(published: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Return countries whose published and recomputed metrics differ, with their `total_before`."""

    def nest_metrics(summary: DataFrame, name: str) -> DataFrame:
        metrics = struct("total_flights", "avg_speed").alias(name)
        return summary.select(struct("origin_country").alias("country"), metrics)

    old_total, new_total = (
        coalesce(f"{name}.total_flights", lit(0)) for name in ("old", "new")
    )
    old_speed = col("old.avg_speed")
    new_speed = col("new.avg_speed")
    is_close = F.abs(new_speed - old_speed) <= _MEAN_TOLERANCE * F.abs(old_speed)
    is_unchanged = (old_total == new_total) & coalesce(
        is_close, old_speed.eqNullSafe(new_speed)
    )
    return (
        nest_metrics(published, "old")
        .join(nest_metrics(recomputed, "new"), "country", "full")
        .filter(~is_unchanged)
        .select(
            "country.*",
            old_total.alias("total_before"),
            new_total.alias("total_flights"),
            new_speed,
        )
    )


def live_count_drift(flights: DataFrame, changes: DataFrame) -> DataFrame:
    """Return, per country, how much the append-only live count exceeds the table's row count."""
    stored = flights.select("id", "origin_country")
    live = stored.unionByName(extract_upserts(changes).select(*stored.columns))
    latest_changes = materialize_lookup_table(
        deciding_records(changes, ("origin_country",)), "deciding-records"
    )
    is_live = col("is_live")
    return (
        live.withColumn("is_live", lit(True))
        .unionByName(
            apply_change_records(stored, latest_changes).withColumn(
                "is_live", lit(False)
            )
        )
        .filter(col("origin_country").isNotNull())
        .groupBy("origin_country")
        .agg(
            count_if(is_live).alias("live_count"),
            count_if(~is_live).alias("table_count"),
        )
        .withColumn("excess", col("live_count") - col("table_count"))
    )


def get_latest_records(records: DataFrame, limit: int = RECENT_COUNT) -> DataFrame:
    """Return the latest `limit` records, deduplicated by `change_id` and ranked in `place`."""
    newest_first = desc("change_id")
    ranked_ids = (
        records.select("change_id")
        .distinct()
        .orderBy(newest_first)
        .limit(limit)
        .withColumn("place", row_number().over(Window.orderBy(newest_first)))
    )
    return records.join(broadcast(ranked_ids), "change_id").dropDuplicates(
        ["change_id"]
    )


def document_versions(
    changes: DataFrame, skew_threshold: int = LONG_HISTORY_THRESHOLD
) -> DataFrame:
    """Return every version of each document with its validity interval and state (SCD Type 2)."""
    records = flatten_change_records(changes)
    change_id_range = F.max("change_id").cast("double") - F.min("change_id")
    skewed_ids = materialize_lookup_table(
        records.groupBy("id")
        .agg(
            count("*").alias("records"),
            ceil(sqrt(change_id_range + 1)).alias("slice_width"),
        )
        .filter(col("records") > skew_threshold)
        .drop("records"),
        "long-histories",
    )
    versions = _link_versions(records.join(skewed_ids, "id", "left_anti"), "id")
    if not skewed_ids.isEmpty():
        versions = versions.unionByName(
            _link_versions_in_slices(records.join(skewed_ids, "id"))
        )

    successor = col("successor")
    state = (
        when(successor.isNull(), "current")
        .when(successor["deleted"], "deleted")
        .otherwise("replaced")
    )
    return versions.filter(~col("deleted")).select(
        "change_id",
        col("version").cast("int"),
        *FLIGHTS.names,
        col("received_at").alias("valid_from"),
        successor["received_at"].alias("valid_to"),
        state.alias("state"),
    )


def _successor_struct() -> Column:
    return struct("received_at", "deleted")


def _link_versions(records: DataFrame, *partition_cols: str) -> DataFrame:
    """Deduplicate records by `change_id`, then add each one's `version` number and `successor`."""
    change_window = Window.partitionBy(*partition_cols).orderBy("change_id")
    is_duplicate = lag("change_id").over(change_window).eqNullSafe(col("change_id"))
    return (
        records.withColumn("is_repeat", is_duplicate)
        .filter(~col("is_repeat"))
        .select(
            *records.columns,
            count_if(~col("deleted")).over(change_window).alias("version"),
            lead(_successor_struct()).over(change_window).alias("successor"),
        )
    )


def _link_versions_in_slices(records: DataFrame) -> DataFrame:
    """Link versions within each slice of a long history, then across slice boundaries.

    The slice width is the square root of the `change_id` range. This bounds both the records per
    slice and the slices per document, regardless of how the ids are distributed.
    """
    sliced = (
        max_row_per_key(records, ["change_id"], "received_at")
        .withColumn("slice", expr("change_id div slice_width"))
        .drop("slice_width")
    )
    slice_window = Window.partitionBy("id").orderBy("slice")
    slice_boundaries = (
        sliced.groupBy("id", "slice")
        .agg(
            count_if(~col("deleted")).alias("versions"),
            min_by(_successor_struct(), "change_id").alias("first_record"),
        )
        .select(
            "id",
            "slice",
            (F.sum("versions").over(slice_window) - col("versions")).alias(
                "versions_before"
            ),
            lead("first_record").over(slice_window).alias("record_after"),
        )
    )
    return (
        _link_versions(sliced, "id", "slice")
        .join(slice_boundaries, ["id", "slice"])
        .withColumn("version", col("version") + col("versions_before"))
        .withColumn("successor", coalesce("successor", "record_after"))
        .drop("slice", "versions_before", "record_after")
    )
