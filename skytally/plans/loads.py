"""Exactly-once ingestion of responses for loads that write to multiple tables.

Each load is parsed once into a staging folder, which freezes its contents. It is then published
table by table under a single label, and committed to a ledger last. A staged load that is missing
from the ledger was interrupted, and the next run completes it before processing new input.
"""

from collections.abc import Callable, Iterable
from functools import reduce
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from skytally.sources.filesystem import Folder
from skytally.sources.scratch import materialize_lookup_table
from skytally.sources.store import Store
from skytally.sources.tables import Table

Report = TypeVar("Report")


def run_load(
    store: Store,
    stage: Callable[[], DataFrame],
    publish: Callable[[DataFrame, int], Report],
) -> Report:
    """Stage and publish one load, and return the result of `publish`.

    `stage` returns the rows to load. `publish` receives the staged rows and the load number. It
    must be idempotent, and its last write must append to the store's `loads` table under the label
    from `format_load_label`.
    """
    load_number = get_last_load_number(store.loads.labels()) + 1
    if _staging_folder(store, load_number).exists():
        publish(
            store.spark.read.parquet(_staging_folder(store, load_number).path),
            load_number,
        )
        load_number += 1

    df = stage()
    with (store.root / "staging").draft() as staging_dir:
        df.write.parquet(staging_dir.path)
        staging_dir.publish_as(_staging_folder(store, load_number))
    report = publish(
        store.spark.read.schema(df.schema).parquet(staging_dir.path), load_number
    )
    staging_dir.discard()
    store.loads.gather_small_files()
    return report


def filter_pending_responses(responses: DataFrame, *ledgers: Table) -> DataFrame:
    """Return the responses whose `snapshot_id` is not in any ledger, partitioned for parsing.

    Already processed responses are identified by id alone, reading only the input's id range from
    the ledgers. Parsing a body costs far more than shuffling it, so an input with too few
    partitions to use most cores is repartitioned, while a large one keeps its partitioning.
    """
    input_ids = responses.select("snapshot_id")
    snapshot_id = col("snapshot_id")
    parallelism = responses.sparkSession.sparkContext.defaultParallelism
    if 2 * responses.rdd.getNumPartitions() < parallelism:
        responses = responses.repartition(parallelism, "snapshot_id")
    ledger_id_dfs = [
        ledger.read().select("snapshot_id") for ledger in ledgers if ledger.labels()
    ]
    if not ledger_id_dfs:
        return responses
    min_id, max_id = input_ids.agg(F.min(snapshot_id), F.max(snapshot_id)).first()
    ids_in_range = reduce(DataFrame.union, ledger_id_dfs).filter(
        snapshot_id.between(lit(min_id), lit(max_id))
    )
    processed_ids = materialize_lookup_table(
        ids_in_range.join(input_ids, "snapshot_id", "left_semi"), "repeated-responses"
    )
    return responses.join(processed_ids, "snapshot_id", "left_anti")


def read_loaded_snapshot_ids(store: Store, last_load: int) -> DataFrame:
    """Return the `snapshot_id`s of all loads through `last_load`, even if it was interrupted."""
    committed_ids = (
        store.loads.read().filter(col("load") <= last_load).select("snapshot_id")
    )
    if last_load <= get_last_load_number(store.loads.labels()):
        return committed_ids
    staged_df = store.spark.read.parquet(_staging_folder(store, last_load).path)
    return committed_ids.union(staged_df.filter("is_verdict").select("snapshot_id"))


def format_load_label(load_number: int) -> str:
    return f"load-{load_number:010d}"


def get_last_load_number(labels: Iterable[str]) -> int:
    """Return the highest load number among a table's write labels, or 0 if there is none."""
    load_numbers = (
        label.removeprefix("load-") for label in labels if label.startswith("load-")
    )
    return max(map(int, load_numbers), default=0)


def _staging_folder(store: Store, load_number: int) -> Folder:
    return store.root / "staging" / format_load_label(load_number)
