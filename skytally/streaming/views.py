"""Base classes for streaming materialized views."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from skytally.sources.store import Store
from skytally.streaming.running import (
    REFRESH_INTERVAL,
    TRIGGER_AVAILABLE_NOW,
    await_queries,
)


class StreamingView(ABC):
    """A materialized view in a store, maintained by a streaming query.

    Views do not use watermarks, so late observations are never dropped. The result of `read` is
    therefore independent of batch boundaries, arrival order and restarts.
    """

    # Name of the view's checkpoint and of its own table or directory, if it has one.
    name: ClassVar[str]

    def __init__(self, store: Store):
        self.store = store
        self.checkpoint = store.checkpoint(self.name)

    @abstractmethod
    def start(
        self, stream_df: DataFrame, every: str | None = REFRESH_INTERVAL
    ) -> StreamingQuery:
        """Start the streaming query, resuming from this view's checkpoint."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop the query and return the result."""
        await_queries(self.start(stream_df, TRIGGER_AVAILABLE_NOW))
        return self.read()


class OverwriteView(StreamingView):
    """A small view backed by its own table, which each batch overwrites."""

    schema: ClassVar[StructType]

    def __init__(self, store: Store):
        super().__init__(store)
        self.table = store.table(self.name, self.schema)

    def read(self) -> DataFrame:
        return self.table.read()


class UpsertView(StreamingView):
    """A large view backed by its own keyed table, into which each batch upserts changed rows."""

    schema: ClassVar[StructType]
    keys: ClassVar[tuple[str, ...]]

    def __init__(self, store: Store):
        super().__init__(store)
        self.table = store.keyed_table(self.name, self.schema, self.keys)

    def read(self) -> DataFrame:
        return self.table.read()
