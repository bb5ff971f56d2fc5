"""Large tables maintained incrementally from the observation stream.

Without a watermark, window, session and deduplication state would grow unbounded in Spark's state
store. The result table serves as the state instead: each batch reads back the rows it may affect
and writes only the rows it changes.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, lit, struct
from pyspark.sql.streaming import StreamingQuery

from skytally import schemas
from skytally.functions.clock import HOUR, MAX_GAP_SECONDS
from skytally.functions.speeds import merge_speed_total_aggs, avg_speed
from skytally.operators.copies import find_new_observations
from skytally.operators.countries import sliding_window_totals
from skytally.operators.maps import get_latest_positions
from skytally.operators.sessions import compute_session_changes, build_session_fragments
from skytally.sources.daily import DayPartitionedTable, count_rows_by_day
from skytally.sources.scratch import materialize_lookup_table
from skytally.streaming.running import REFRESH_INTERVAL, start_foreach_batch
from skytally.streaming.views import UpsertView, StreamingView


def _min_timestamp_literal(batch_df: DataFrame) -> Column:
    """Return the minimum timestamp as a literal, so predicate pushdown can skip older files."""
    return lit(batch_df.agg(F.min("timestamp")).first()[0]).cast("long")


class LatestPositions(UpsertView):
    """The latest position per aircraft by event time, for the map. State grows with fleet size."""

    name = "markers"
    schema = schemas.FLIGHTS
    keys = ("icao24",)

    def start(
        self, stream_df: DataFrame, every: str | None = REFRESH_INTERVAL
    ) -> StreamingQuery:
        positions_df = get_latest_positions(stream_df)
        return start_foreach_batch(
            positions_df, self._add_batch, self.checkpoint, every, "update"
        )

    def _add_batch(self, positions_df: DataFrame, batch_id: int) -> None:
        if self.table.holds_batch(batch_id):
            # Spark commits state only when a batch is evaluated, so a replayed batch must run too.
            positions_df.write.format("noop").mode("append").save()
        else:
            self.table.upsert(positions_df, batch_id)


class SlidingCountryCounts(UpsertView):
    """Observation count and mean speed per country in one-hour windows with a ten-minute slide."""

    name = "sliding_counts"
    schema = schemas.WINDOW_TOTALS_SCHEMA
    keys = ("window_start", "origin_country")

    def start(
        self, stream_df: DataFrame, every: str | None = REFRESH_INTERVAL
    ) -> StreamingQuery:
        return start_foreach_batch(stream_df, self._add_batch, self.checkpoint, every)

    def read(self) -> DataFrame:
        return self.table.read().select(*self.table.keys, "observations", avg_speed())

    def _add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_totals_df = materialize_lookup_table(
            sliding_window_totals(batch_df, length=HOUR), "added-totals"
        )
        batch_keys_df = batch_totals_df.select(struct(*self.keys).alias("touched"))
        is_recent = col("window_start") > _min_timestamp_literal(batch_df) - HOUR
        join_condition = struct(*self.keys) == col("touched")
        existing_df = self.table.read(
            lambda log_df: log_df.filter(is_recent).join(
                batch_keys_df, join_condition, "semi"
            )
        )
        updated_df = (
            batch_totals_df.withColumn("changed", lit(True))
            .unionByName(existing_df, allowMissingColumns=True)
            .groupBy(*self.table.keys)
            .agg(*merge_speed_total_aggs(), bool_or("changed").alias("changed"))
            .filter("changed")
        )
        self.table.upsert(updated_df, batch_id)


class AircraftSessions(UpsertView):
    """Aircraft sessions with first and last seen times. A late row may merge two sessions."""

    name = "sessions"
    schema = schemas.SESSIONS_SCHEMA
    keys = ("icao24", "first_seen")

    def start(
        self, stream_df: DataFrame, every: str | None = REFRESH_INTERVAL
    ) -> StreamingQuery:
        return start_foreach_batch(stream_df, self._add_batch, self.checkpoint, every)

    def within_reach(self, batch_df: DataFrame) -> DataFrame:
        """Return the stored sessions that the batch may extend or merge.

        These end no more than `MAX_GAP_SECONDS` before their aircraft's earliest row in the batch.
        """
        cutoff = (F.min("timestamp") - MAX_GAP_SECONDS).alias("reach")
        cutoffs_df = materialize_lookup_table(
            batch_df.groupBy(col("icao24").alias("seen")).agg(cutoff), "aircraft"
        )
        is_recent = (
            col("last_seen") >= _min_timestamp_literal(batch_df) - MAX_GAP_SECONDS
        )
        join_condition = expr("icao24 = seen AND last_seen >= reach")
        return self.table.read(
            lambda log_df: log_df.filter(is_recent).join(
                cutoffs_df, join_condition, "semi"
            )
        )

    def _add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        changes_df = compute_session_changes(
            build_session_fragments(batch_df), self.within_reach(batch_df)
        )
        self.table.upsert(changes_df, batch_id, deleted=col("deleted"))


class DeduplicatedObservations(StreamingView):
    """Unique observations. Batches are deduplicated against the table, so replays add nothing."""

    name = "first_sightings"

    @cached_property
    def table(self) -> DayPartitionedTable:
        return DayPartitionedTable(self.store.spark, self.store.path(self.name))

    def start(
        self, stream_df: DataFrame, every: str | None = REFRESH_INTERVAL
    ) -> StreamingQuery:
        return start_foreach_batch(stream_df, self._add_batch, self.checkpoint, every)

    def read(self) -> DataFrame:
        return self.table.read().drop("day")

    def _add_batch(self, batch_df: DataFrame, _batch_id: int) -> None:
        self.table.append(
            find_new_observations(
                batch_df, self.table.read(count_rows_by_day(batch_df))
            )
        )
