"""Tables maintained from the change feed, whose records may be duplicated or out of order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from skytally import schemas
from skytally.operators.changes import deciding_records, get_latest_records
from skytally.streaming.running import REFRESH_INTERVAL, start_foreach_batch
from skytally.streaming.views import UpsertView, OverwriteView


class Replica(UpsertView):
    """Observations rebuilt from the change feed alone, each with its last applied `change_id`."""

    name = "replica"
    schema = schemas.REPLICA_SCHEMA
    keys = ("id",)

    def start(
        self, stream_df: DataFrame, every: str | None = REFRESH_INTERVAL
    ) -> StreamingQuery:
        return start_foreach_batch(stream_df, self._add_batch, self.checkpoint, every)

    def _add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(
            deciding_records(batch_df),
            batch_id,
            sequence=col("change_id"),
            deleted=col("deleted"),
        )


class RecentRecords(OverwriteView):
    """The latest inserts and updates. The output table is the only state required."""

    name = "recent_records"
    schema = schemas.RECENT_RECORDS_SCHEMA

    def start(
        self, stream_df: DataFrame, every: str | None = REFRESH_INTERVAL
    ) -> StreamingQuery:
        upserts_df = stream_df.filter(col("new_val").isNotNull()).select(
            "change_id", "new_val.*"
        )
        return start_foreach_batch(upserts_df, self._add_batch, self.checkpoint, every)

    def _add_batch(self, batch_df: DataFrame, _batch_id: int) -> None:
        self.table.replace(
            get_latest_records(batch_df.unionByName(self.table.read().drop("place")))
        )
