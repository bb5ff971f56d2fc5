"""Load landed API responses into the observations table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, lit

from skytally.operators.copies import find_new_observations
from skytally.operators.responses import (
    MAX_STATE_ENTRIES,
    normalize_with_validation,
    load_counts,
    rejected,
)
from skytally.plans.loads import format_load_label, filter_pending_responses, run_load
from skytally.schemas import FLIGHTS
from skytally.sources.scratch import scratch_scope
from skytally.sources.store import Store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Summary counts for one load. Per-response counts are in the store's `loads` table."""

    responses_loaded: int
    responses_rejected: int
    rows_inserted: int
    rows_skipped: int


def collect_responses(
    store: Store,
    responses: DataFrame,
    skip_copies: bool = False,
    cap: int = MAX_STATE_ENTRIES,
) -> LoadReport:
    """Append the observations from all responses that the store has not processed yet.

    Invalid responses are written to the `rejects` table with a reason and do not fail the load.
    With `skip_copies`, observations are deduplicated against the table, so replaying a response
    body under a new `snapshot_id` is also idempotent. Only the first `cap` entries of each response
    are processed; pass `UNLIMITED_ENTRIES` to disable the limit.
    """

    def stage() -> DataFrame:
        return normalize_with_validation(
            filter_pending_responses(responses, store.loads, store.rejects), cap
        )

    def publish(staged_df: DataFrame, load_number: int) -> LoadReport:
        label = format_load_label(load_number)
        observations = staged_df.filter("is_observation").select(*FLIGHTS.names)
        if skip_copies:
            observations = find_new_observations(observations, store.flights.read())
        validation_results = staged_df.filter("is_verdict")
        store.flights.append(observations, label)
        store.rejects.append(rejected(validation_results), label)
        store.loads.append(
            load_counts(validation_results).withColumn("load", lit(load_number)), label
        )

        response_count, rejected_count, observation_count = staged_df.agg(
            count_if("is_verdict"), count("reason"), count_if("is_observation")
        ).first()
        inserted_count = (
            store.flights.read(label).count() if skip_copies else observation_count
        )
        return LoadReport(
            response_count - rejected_count,
            rejected_count,
            inserted_count,
            observation_count - inserted_count,
        )

    with scratch_scope(store.spark):
        report = run_load(store, stage, publish)
    store.rejects.gather_small_files()
    log.info("Collected into %s: %s", store.flights.name, report)
    return report
