"""Live views of all received observations: full history, counts per country and positions.

The views are cumulative: every received observation is added and none is ever retracted.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skytally import schemas
from skytally.operators.cleaning import positions
from skytally.operators.countries import country_counts, rank_country_counts
from skytally.operators.responses import MAX_STATE_ENTRIES
from skytally.sources.landed import read_files
from skytally.sources.store import Store
from skytally.streaming.collector import start_collector
from skytally.streaming.running import (
    REFRESH_INTERVAL,
    SMALL_STATE_PARTITIONS,
    TRIGGER_AVAILABLE_NOW,
    start_parquet_sink,
    start_foreach_batch,
    await_queries,
)
from skytally.streaming.views import StreamingView, OverwriteView


class History(StreamingView):
    """All received observations, retained indefinitely in an append-only directory."""

    name = "history"

    def start(
        self, stream_df: DataFrame, every: str | None = REFRESH_INTERVAL
    ) -> StreamingQuery:
        return start_parquet_sink(
            stream_df, self.store.path(self.name), self.checkpoint, every
        )

    def read(self) -> DataFrame:
        return read_files(self.store.spark, self.store.path(self.name), schemas.FLIGHTS)


class PositionFeed(StreamingView):
    """The position of every received observation that has both coordinates."""

    name = "positions"

    def start(
        self, stream_df: DataFrame, every: str | None = REFRESH_INTERVAL
    ) -> StreamingQuery:
        path = self.store.path(self.name)
        return start_parquet_sink(positions(stream_df), path, self.checkpoint, every)

    def read(self) -> DataFrame:
        return read_files(
            self.store.spark, self.store.path(self.name), schemas.POSITIONS_SCHEMA
        )


class CountryCounts(OverwriteView):
    """All named countries, ranked by observation count."""

    name = "live_counts"
    schema = schemas.LIVE_COUNTS_SCHEMA

    def start(
        self, stream_df: DataFrame, every: str | None = REFRESH_INTERVAL
    ) -> StreamingQuery:
        def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
            self.table.replace(rank_country_counts(batch_df))

        counts_df = country_counts(stream_df)
        return start_foreach_batch(
            counts_df,
            write_batch,
            self.checkpoint,
            every,
            "complete",
            SMALL_STATE_PARTITIONS,
        )


LIVE_VIEWS = (CountryCounts, History, PositionFeed)


def start_live_view(
    store: Store, observations: DataFrame, every: str | None = REFRESH_INTERVAL
) -> list[StreamingQuery]:
    """Start the country count, history and position feed queries on the same stream."""
    return [view_cls(store).start(observations, every) for view_cls in LIVE_VIEWS]


def run_live_pipeline(
    store: Store,
    responses_df: DataFrame,
    until_caught_up: bool = False,
    cap: int = MAX_STATE_ENTRIES,
) -> None:
    """Run the collector concurrently with the live views that read its output table."""
    trigger_kwargs = {"every": TRIGGER_AVAILABLE_NOW} if until_caught_up else {}
    observations_df = store.flights.stream()
    live_queries = start_live_view(store, observations_df, **trigger_kwargs)
    await_queries(
        start_collector(store, responses_df, cap=cap, **trigger_kwargs), *live_queries
    )
    if until_caught_up:
        # The views only processed rows available at startup. Rerun them for the collector's output.
        await_queries(*start_live_view(store, observations_df, **trigger_kwargs))
