"""Deduplication of observations that repeated responses stored under new ids.

Rows are duplicates if they match on every column except `id`. Null equals null, NaN equals NaN
and strings are compared exactly.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, xxhash64

from skytally.operators.picking import min_row_per_key
from skytally.schemas import OBSERVED_COLUMNS
from skytally.sources.scratch import materialize_lookup_table


def deduplicate_observations(flights: DataFrame) -> DataFrame:
    """Keep the row with the smallest id in each duplicate group, with the group size as `copies`."""
    return min_row_per_key(flights, OBSERVED_COLUMNS, "id", count_as="copies")


def find_new_observations(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the deduplicated incoming observations that are not already in `stored`.

    Only stored rows whose hash matches an incoming row are shuffled. Both sides are then compared
    exactly in a single aggregation, which avoids skew from large duplicate groups.
    """
    candidates = find_duplicate_candidates(incoming, stored)
    # Stored rows get a null id. Nulls sort first, so they take precedence over incoming duplicates.
    combined = incoming.unionByName(
        candidates.select(*OBSERVED_COLUMNS), allowMissingColumns=True
    )
    return min_row_per_key(combined, OBSERVED_COLUMNS, struct("id")).filter(
        col("id").isNotNull()
    )


def find_duplicate_candidates(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the stored rows whose content hash matches that of an incoming row."""
    ts = col("timestamp")
    row_hash = xxhash64(*OBSERVED_COLUMNS)
    incoming_hashes = materialize_lookup_table(
        incoming.select(ts, row_hash.alias("digest")).distinct(), "digests"
    )
    min_ts, max_ts, has_null_ts = incoming_hashes.agg(
        F.min(ts), F.max(ts), bool_or(ts.isNull())
    ).first()
    # Literal bounds enable predicate pushdown, so Parquet files outside the time range are skipped.
    in_time_range = ts.between(lit(min_ts), lit(max_ts)) | (
        ts.isNull() & bool(has_null_ts)
    )
    return stored.filter(in_time_range).join(
        incoming_hashes.select("digest"), row_hash == col("digest"), "semi"
    )
