"""Run the collector as a streaming job."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skytally.operators.responses import MAX_STATE_ENTRIES
from skytally.plans.collector import collect_responses
from skytally.sources.store import Store
from skytally.streaming.running import COLLECT_INTERVAL, start_foreach_batch


def start_collector(
    store: Store,
    responses: DataFrame,
    every: str | None = COLLECT_INTERVAL,
    skip_copies: bool = False,
    cap: int = MAX_STATE_ENTRIES,
) -> StreamingQuery:
    """Start a query that loads API responses as they arrive.

    Each micro-batch runs a regular batch load, and the store tracks processed responses. Loading is
    therefore idempotent across replayed batches, lost checkpoints and earlier batch runs.
    """

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        collect_responses(store, batch_df, skip_copies, cap)

    return start_foreach_batch(
        responses, load_batch, store.checkpoint("collector"), every
    )
